"""Test n-best segmentation against full enumeration, and decoding against the SentencePiece library."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerwing.llm import pieces
from ledgerwing.llm.lattice import Lattices, iter_n_best_paths
from ledgerwing.llm.vocabulary import DEFAULT_MODEL, load_vocabulary
from tests.llm.corpus import documents, edge_case_texts


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def enumerate_path_scores(edges, node, end):
    if node == end:
        return [0]
    outgoing = [(target, score) for source, target, score in edges if source == node]
    return [
        score + rest
        for target, score in outgoing
        for rest in enumerate_path_scores(edges, target, end)
    ]


def test_n_best_paths_match_enumeration_on_random_lattices_with_ties():
    rng, offsets, edges = random.Random(0), [0], []
    for _ in range(100):
        nodes = range(offsets[-1], offsets[-1] + rng.randint(1, 7))
        node_pairs = [(a, b) for a in nodes for b in nodes if b == a + 1]
        node_pairs += [
            (a, b) for a in nodes for b in nodes if a < b and rng.random() < 0.4
        ]
        edges += [(a, b, -float(rng.randint(1, 4))) for a, b in node_pairs]
        offsets.append(nodes.stop)
    ranked_paths = list(
        iter_n_best_paths(Lattices(np.array(offsets), *map(np.array, zip(*edges))), 6)
    )
    for i, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        path_scores = {
            tuple(paths.edges[paths.offsets[i] : paths.offsets[i + 1]]): paths.scores[i]
            for paths in ranked_paths
            if paths.scores[i] > -np.inf
        }
        assert (
            list(path_scores.values())
            == sorted(enumerate_path_scores(edges, start, stop - 1))[::-1][:6]
        )
        for path, score in path_scores.items():
            assert [start, *(edges[e][1] for e in path)] == [
                *(edges[e][0] for e in path),
                stop - 1,
            ]
            assert sum(edges[e][2] for e in path) == score


@pytest.mark.parametrize("n_best", [1, 7])
def test_encode_returns_n_best_segmentations(spark, vocabulary, library, n_best):
    texts = ["a", "7", "the the the", "Hello, world", "tion  ré in", "unbelievable"]
    input_df = documents(spark, list(enumerate(texts)))
    rows = (
        pieces.explode_segmentations(pieces.encode(input_df, vocabulary, n_best))
        .orderBy("rank")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        normalized = library.normalize(text)
        spans = [(a, b) for b in range(len(normalized) + 1) for a in range(b)]
        ids = {(a, b): library.piece_to_id(normalized[a:b]) for a, b in spans}
        edges = [
            (*span, vocabulary.scores[i])
            for span, i in ids.items()
            if i != library.unk_id()
        ]
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        expected = sorted(
            enumerate_path_scores(edges, 0, len(normalized)), reverse=True
        )[:n_best]
        assert [row.score for row in doc_rows] == pytest.approx(expected)
        assert [
            vocabulary.scores[row.piece_ids].sum() for row in doc_rows
        ] == pytest.approx(expected)
        assert len({tuple(row.piece_ids) for row in doc_rows}) == len(doc_rows)
        assert {library.decode(row.piece_ids) for row in doc_rows} == {text}


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    texts = [
        *edge_case_texts(),
        "<s> </s> <0x41>",
        "  two▁blanks  ",
        "a" * 20_000,
        "\U0010ffff\r\n",
    ]
    encoded_df = pieces.encode(
        documents(spark, [(None, text) for text in texts]), vocabulary
    )
    rows = pieces.decode(
        encoded_df.withColumnRenamed("text", "given"), vocabulary
    ).collect()
    assert [row.given for row in rows] == texts
    for row in rows:
        assert row.round_trip and row.text == library.decode(row.piece_ids) == (
            row.given or ""
        )
        assert row.given or (row.piece_ids, row.score, row.runners_up) == ([], 0, [])


def test_decode_handles_externally_encoded_and_invalid_ids(spark, vocabulary, library):
    id_lists = [[1, *library.encode("Déjà vu 😀"), 2], None, [None, 99_999], [3 + 0xC3]]
    input_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "piece_ids array<int>"
    )
    texts = [row.text for row in pieces.decode(input_df, vocabulary).collect()]
    assert texts == ["Déjà vu 😀", "", "⁇  ⁇ ", "\ufffd"]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_handles_empty_table_and_null_text(spark, vocabulary, rows):
    assert len(pieces.encode(documents(spark, rows), vocabulary).collect()) == len(rows)
