"""Test the corpus queries and pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerwing.llm import queries
from ledgerwing.llm.catalog import load_equivalent_sql
from ledgerwing.llm.frames import checkpoint
from ledgerwing.sources.tables import read_raw_table, table_path
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_texts, with_conflicting_columns
from tests.llm.test_repeats import compute_repeated_byte_masks


def read_column_by_doc_id(folder: str, table: str, column: str) -> dict:
    rows = pq.read_table(table_path(folder, table)).to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.url_verdicts, "pages"),
        (queries.embedding_neighbours, "embeddings"),
        (queries.near_duplicate_components, "documents"),
    ],
)
def test_query_matches_equivalent_sql(spark, sample_folder, query, table):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_folder, table)).create_view(table)
        expected = connection.sql(load_equivalent_sql(query.__name__))
        result_df = query(spark, sample_folder)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_repeated_passages_match_brute_force(spark, sample_folder):
    texts = read_column_by_doc_id(sample_folder, "documents", "text")
    expected = []
    for doc_id, mask in compute_repeated_byte_masks(texts, 50).items():
        kept_bytes = np.frombuffer(texts[doc_id].encode(), np.uint8)[~mask]
        n_spans = (np.diff(mask, prepend=False) & mask).sum()
        expected.append(
            (
                doc_id,
                len(mask),
                mask.sum(),
                n_spans,
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, sample_folder), expected)


def test_quality_predictions_are_accurate_on_holdout_set(spark, sample_folder):
    labels = read_column_by_doc_id(sample_folder, "labels", "quality")
    rows = queries.quality_scores(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1] > 20 * confusion[1, 0] and confusion[0, 0] > 2 * confusion[0, 1]
    )


def test_pipeline_outputs_token_ids_that_round_trip(spark, data_dir):
    rows = corpus_pipeline.run(spark, str(data_dir / "sf0.001")).collect()
    assert all(row.round_trip and row.piece_ids for row in rows)
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}


def test_each_stage_processes_synthetic_documents_alongside_edge_cases(
    spark, sample_folder
):
    # Build the synthetic documents by reversing the word order of three high-quality documents.
    texts = read_column_by_doc_id(sample_folder, "documents", "text")
    good_texts = [
        texts[key]
        for key, label in read_column_by_doc_id(
            sample_folder, "labels", "quality"
        ).items()
        if label
    ]
    text_a, text_b, text_c = [
        " ".join(text.split(" ")[::-1]) for text in good_texts if len(text) > 2000
    ][:3]
    synthetic = [
        text_a,
        f"{text_a} more",
        f"{text_b}~{text_a[:600]}",
        text_c.replace(" ", "### "),
    ]
    # Their source is so small that the mixing stage samples each of its documents twice.
    rows = [
        (key, text, "planted")
        for key, text in [*enumerate(synthetic, -100), (-100, text_a)]
    ]
    rows += [*enumerate(edge_case_texts(), -50), (None, text_c)]
    docs_df = read_raw_table(spark, sample_folder, "documents")
    docs_df, stage_outputs = (
        docs_df.union(documents(spark, rows).select(docs_df.columns)),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint(
            stage(spark, with_conflicting_columns(docs_df), sample_folder), name
        )
        assert tuple(docs_df.columns) == corpus_pipeline.COLUMNS
        stage_outputs.append(
            [row.text for row in sorted(docs_df.filter("doc_id < -96").collect())]
        )
    assert stage_outputs[:3] == [
        [text_a, *synthetic[:3]],
        [text_a, synthetic[2]],
        [text_a, f"{text_b}~"],
    ]
    assert stage_outputs[3] == [text_a, text_a, f"{text_b}~", f"{text_b}~"]
    encoded_df = corpus_pipeline.encode_pieces(
        spark, with_conflicting_columns(docs_df), sample_folder
    )
    assert encoded_df.filter("round_trip").count() == docs_df.count()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_accepts_empty_table(spark, sample_folder, stage):
    assert stage(spark, documents(spark, []), sample_folder).collect() == []
