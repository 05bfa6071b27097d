"""Test suffix array construction and repeated passage removal against brute force."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwing.llm import repeats
from ledgerwing.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm.corpus import documents, edge_case_texts, generate_text


def compute_repeated_byte_masks(
    texts: dict[int, str | None], length: int
) -> dict[int, np.ndarray]:
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        masks[doc_id] = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                masks[doc_id][start : start + length] = True
        seen.update(windows)
    return masks


def assert_equals_brute_force(spark, texts: dict[int, str | None], length: int) -> None:
    masks = compute_repeated_byte_masks(texts, length)
    rows = repeats.find_repeats(documents(spark, list(texts.items())), length).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        mask = masks[row.doc_id]
        data = np.frombuffer((row.text or "").encode(), np.uint8)
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        assert [
            boundary for span in row.repeated_spans for boundary in span
        ] == boundaries.tolist()
        assert row.kept_bytes == data[~mask].tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 97, 98, 255]), max_size=90), st.integers(1, 100)
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(values, depth):
    data = np.array(values, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [
        bytes(values[start : start + depth]).ljust(depth, b"\0")
        for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(values)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_find_repeats_handles_edge_case_texts_and_boundary_lengths(spark):
    base = "".join(random.Random(3).choices("abcdefghij", k=200))
    boundary_texts = [
        base,
        f"1{base[:49]}2",
        f"3{base[60:110]}4",
        base[130:155],
        base[155:180],
        base[:50],
    ]
    assert_equals_brute_force(
        spark, dict(enumerate([*edge_case_texts(), *boundary_texts], -3)), 50
    )


@pytest.mark.parametrize("length", [8, 50])
def test_finds_all_repeats_of_frequent_passages_across_shards(
    spark, monkeypatch, length
):
    monkeypatch.setattr(repeats, "ANCHORS_PER_SHARD", 40_000 // length * 4)
    monkeypatch.setattr(repeats, "DOCUMENTS_PER_MEETING", 16)
    passage = generate_text(0, 30)
    rng = random.Random(length)
    texts = [
        f"{generate_text(i, 3)} {passage[rng.randrange(20) :]} {generate_text(i % 40, 6)}{' ha' * (i % 3 * 40)}"
        for i in range(400)
    ]
    assert_equals_brute_force(
        spark, dict(zip(rng.sample(range(10**12), 400), texts)), length
    )


def test_remove_repeats_keeps_valid_utf8_and_drops_only_emptied_documents(spark):
    shared = "x" + generate_text(5, 20) + "x"
    rows = [
        (1, f"é{shared}é"),
        (2, f"ĩ{shared}è"),
        (3, shared),
        (4, None),
        (5, ""),
        (None, shared),
    ]
    input_df = documents(spark, [*rows, (2, "ž second row"), rows[0]])
    result_df = repeats.remove_repeats(input_df)
    assert result_df.columns == input_df.columns
    assert sorted(((row.doc_id, row.text) for row in result_df.collect()), key=str) == [
        (1, f"é{shared}é"),
        (2, "ĩè"),
        (4, None),
        (5, ""),
        (None, shared),
    ]


def test_empty_table_has_no_repeats(spark):
    assert repeats.find_repeats(documents(spark, [])).collect() == []
