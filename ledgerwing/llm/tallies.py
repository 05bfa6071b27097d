"""Count the tokens in a corpus, and sum a lookup table's values over each document's tokens.

The table may grow with the corpus, so only a bounded number of the most frequent tokens is
broadcast. Those are summed map-side, and only the remaining rare tokens are shuffled and joined.

When rare tokens make up too much of the corpus, each shard of documents looks up its distinct
tokens once instead of joining every occurrence.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgerwing.llm.arrays import (
    ArrowArray,
    iter_bounded_slices,
    byte_lengths,
    flatten_list_array,
    to_list_array,
    pack_by_key,
    reduce_lists,
)
from ledgerwing.llm.frames import checkpoint, has_duplicate_ids, total_bytes
from ledgerwing.operators.joins import join_summary

BYTES_PER_SHARD = 16_000_000
MOST_COMMON_TOKENS = 600_000

_BYTES_AT_ONCE = 3_000_000
_COUNT_BATCH_ROWS = 1_000_000
_MAX_COMMON_TOKEN_LENGTH = 32
_MIN_COMMON_TOKEN_COVERAGE = 0.9


@dataclass(frozen=True)
class Tokenizer:
    """Functions to tokenize texts and hash the tokens, along with the tokens' Spark type.

    ``cut`` returns a flat token array and the offsets of each text within it.
    """

    cut: Callable[[ArrowArray], tuple[pa.Array, np.ndarray]]
    hashes: Callable[[pa.Array], np.ndarray]
    spark_type: str


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, is_counted: Column
) -> DataFrame:
    """Return every ``token`` in any ``text``, with its ``count`` over the ``is_counted`` rows."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_bounded_slices(
                byte_lengths(batch["text"]), _BYTES_AT_ONCE
            ):
                tokens, offsets = tokenizer.cut(batch["text"][rows])
                row_mask = batch["counted"][rows].to_numpy(zero_copy_only=False)
                encoded = pc.dictionary_encode(tokens)
                codes = encoded.indices.to_numpy()[
                    np.repeat(row_mask, np.diff(offsets))
                ]
                counts = np.bincount(codes, minlength=len(encoded.dictionary))
                yield pa.record_batch({"token": encoded.dictionary, "count": counts})

    texts = documents.select(
        _text_or_empty(), is_counted.eqNullSafe(True).alias("counted")
    )
    partial_counts = texts.mapInArrow(
        lambda batches: _combine_counts(count_batches(batches)),
        f"token {tokenizer.spark_type}, count long",
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def sum_over_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    token_table: DataFrame,
    frequency: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and the sum of each value column over its tokens.

    ``token_table`` has one row for every ``token`` in the texts, followed by long or double value
    columns. ``frequency`` names an additional count column, which is not summed and is used to
    choose the tokens to broadcast. It only affects performance; without it, the texts are shuffled
    into shards.

    If there are duplicate ids, each distinct text is summed once and joined back by its digest.
    """
    common_tokens = None
    if frequency:
        common_tokens, token_table = _collect_common_tokens(
            token_table, frequency
        ), token_table.drop(frequency)

    def sum_by_id(texts: DataFrame) -> DataFrame:
        if common_tokens is None:
            return _sum_by_shard(texts, tokenizer, token_table)
        return _sum_map_side(texts, tokenizer, token_table, common_tokens)

    if not has_duplicate_ids(documents):
        return sum_by_id(documents)
    with_digest = documents.select("doc_id", _text_or_empty()).withColumn(
        "digest", F.sha2("text", 256)
    )
    texts = checkpoint(
        with_digest.select(F.col("digest").alias("doc_id"), "text").distinct(), "texts"
    )
    sums = sum_by_id(texts).withColumnRenamed("doc_id", "digest")
    return join_summary(with_digest.drop("text"), sums, "digest").drop("digest")


def _combine_counts(counts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts by token, about ``_COUNT_BATCH_ROWS`` rows at a time."""

    def aggregate(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        encoded = pc.dictionary_encode(table["token"].combine_chunks())
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(totals, encoded.indices.to_numpy(), table["count"].to_numpy())
        return pa.record_batch({"token": encoded.dictionary, "count": totals})

    buffered = []
    for batch in counts:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _COUNT_BATCH_ROWS:
            yield aggregate(buffered)
            buffered = []
    if buffered:
        yield aggregate(buffered)


def _collect_common_tokens(token_table: DataFrame, frequency: str) -> pa.Table | None:
    """Collect up to ``MOST_COMMON_TOKENS`` frequent tokens, or ``None`` if coverage is too low."""
    is_short = F.octet_length(F.col("token").cast("string")) <= _MAX_COMMON_TOKEN_LENGTH
    bucket = F.when(is_short, F.floor(8 * F.log2(F.col(frequency) + 1)))
    histogram = (
        token_table.groupBy(bucket).agg(F.count("*"), F.sum(frequency)).collect()
    )
    min_bucket, n_entries, n_covered = None, 0, 0
    for bucket_id, size, occurrences in sorted(
        (row for row in histogram if row[0] is not None), reverse=True
    ):
        if (n_entries := n_entries + size) > MOST_COMMON_TOKENS:
            break
        min_bucket = bucket_id
        n_covered = n_covered + occurrences
    if n_covered <= _MIN_COMMON_TOKEN_COVERAGE * sum(
        occurrences for *_, occurrences in histogram
    ):
        return None
    return (
        token_table.filter(bucket >= min_bucket)
        .drop(frequency)
        .toArrow()
        .combine_chunks()
    )


def _sum_map_side(
    documents: DataFrame,
    tokenizer: Tokenizer,
    token_table: DataFrame,
    common_tokens: pa.Table,
) -> DataFrame:
    """Sum ``common_tokens`` map-side to avoid shuffling the texts, then join in the rare tokens."""
    value_cols = token_table.columns[1:]
    broadcast_tokens = documents.sparkSession.sparkContext.broadcast(common_tokens)

    def sum_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lookup, chunks = broadcast_tokens.value, []
        for rows in iter_bounded_slices(byte_lengths(batch["text"]), _BYTES_AT_ONCE):
            tokens, offsets = tokenizer.cut(batch["text"][rows])
            chunks.append(
                (batch["doc_id"][rows], pc.dictionary_encode(tokens), offsets)
            )
        # Each index_in call rehashes the whole lookup table, so use one call for all chunks.
        # Missing tokens get index -1, which points to the appended zero.
        chunk_tokens = pa.chunked_array(
            [encoded.dictionary for _, encoded, _ in chunks]
        )
        indices = pc.index_in(chunk_tokens, lookup["token"]).fill_null(-1).to_numpy()
        columns = {name: np.append(lookup[name].to_numpy(), 0) for name in value_cols}
        for doc_ids, encoded, offsets in chunks:
            chunk_indices, indices = np.split(indices, [len(encoded.dictionary)])
            codes = encoded.indices.to_numpy().astype(np.intp)
            sums = {
                name: reduce_lists(np.add, column[chunk_indices].take(codes), offsets)
                for name, column in columns.items()
            }
            misses = np.flatnonzero((chunk_indices < 0).take(codes))
            rare = to_list_array(
                encoded.dictionary.take(codes[misses]), np.searchsorted(misses, offsets)
            )
            lengths = np.diff(offsets)
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_tokens": lengths, **sums, "rare": rare}
            )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_bounded_slices(
                byte_lengths(batch["text"]), BYTES_PER_SHARD
            ):
                yield from sum_batch(batch[rows])

    schema = _build_sums_schema(documents, token_table).add(
        "rare", ArrayType(token_table.schema["token"].dataType)
    )
    partial_sums = checkpoint(
        documents.select("doc_id", _text_or_empty()).mapInArrow(sum_partition, schema),
        "sums",
    )
    rare_tokens = partial_sums.select("doc_id", F.explode("rare").alias("token"))
    rare_tokens = rare_tokens.join(token_table.hint("merge"), "token").drop("token")
    return (
        partial_sums.drop("rare")
        .unionByName(rare_tokens, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in ["n_tokens", *value_cols]))
    )


def _sum_by_shard(
    documents: DataFrame, tokenizer: Tokenizer, token_table: DataFrame
) -> DataFrame:
    spark = documents.sparkSession
    min_shards = math.ceil(total_bytes(documents, "text") / BYTES_PER_SHARD)
    n_shards = max(min_shards, spark.sparkContext.defaultParallelism)
    value_cols = token_table.columns[1:]
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in token_table.dtypes
    )

    def partition_by_token(columns: dict[str, pa.Array]) -> pa.Table:
        return pack_by_key(
            "part", tokenizer.hashes(columns["token"]) % n_shards, **columns
        )

    def tokenize(shard: pa.Table) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for rows in iter_bounded_slices(byte_lengths(shard["text"]), _BYTES_AT_ONCE):
            yield tokenizer.cut(shard["text"][rows])

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from partition_by_token(
                dict(zip(batch.column_names, batch.columns))
            ).to_batches()

    def build_requests(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        distinct_tokens = pc.unique(
            pa.chunked_array([pc.unique(tokens) for tokens, _ in tokenize(shard)])
        )
        requests = partition_by_token({"token": distinct_tokens})
        return requests.append_column("asker", [np.full(len(requests), key[0].as_py())])

    def look_up_values(requests: pa.Table, lookup: pa.Table) -> pa.Table:
        requested_tokens, offsets = flatten_list_array(requests["token"])
        indices = pc.index_in(requested_tokens, flatten_list_array(lookup["token"])[0])
        values = {
            name: to_list_array(
                flatten_list_array(lookup[name])[0].take(indices), offsets
            )
            for name in value_cols
        }
        return pa.table(
            {"asker": requests["asker"], "token": requests["token"], **values}
        )

    def sum_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        vocabulary = flatten_list_array(responses["token"])[0]
        columns = {
            name: flatten_list_array(responses[name])[0].to_numpy()
            for name in value_cols
        }
        totals = []
        for tokens, offsets in tokenize(shard):
            indices = pc.index_in(tokens, vocabulary).to_numpy()
            sums = {
                name: reduce_lists(np.add, columns[name][indices], offsets)
                for name in value_cols
            }
            totals.append(pa.table({"n_tokens": np.diff(offsets), **sums}))
        return pa.concat_tables(totals).add_column(0, "doc_id", shard["doc_id"])

    shard_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards)).alias("shard")
    shards = documents.select("doc_id", _text_or_empty(), shard_id).groupBy("shard")
    requests = shards.applyInArrow(
        build_requests, f"part long, token array<{tokenizer.spark_type}>, asker long"
    )
    responses = (
        requests.groupBy("part")
        .cogroup(
            token_table.mapInArrow(
                partition_batches, f"part long, {array_fields}"
            ).groupBy("part")
        )
        .applyInArrow(look_up_values, f"asker long, {array_fields}")
    )
    output_schema = _build_sums_schema(documents, token_table)
    return shards.cogroup(responses.groupBy("asker")).applyInArrow(
        sum_shard, output_schema
    )


def _build_sums_schema(documents: DataFrame, token_table: DataFrame) -> StructType:
    base_schema = (
        StructType()
        .add("doc_id", documents.schema["doc_id"].dataType)
        .add("n_tokens", "long")
    )
    return StructType([*base_schema, *token_table.schema[1:]])


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")
