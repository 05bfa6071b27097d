"""Suffix-array deduplication: remove substrings that already occur in an earlier document.

A *window* is a substring of ``min_length`` bytes within a document. Building one suffix array over
the corpus would shuffle many times its size, so the corpus is partitioned into blocks that
co-locate equal windows, and each block gets its own suffix array:

1. A window's *anchor* is its minimizer: the smallest hash of its shorter substrings. Equal windows
   have equal anchors, and adjacent windows usually share one.
2. Each shard of documents emits its distinct anchors. An anchor found in two or more documents is
   assigned a *routing key* (the ``meeting`` column), derived from the position of its first
   occurrence. Windows with any other anchor cannot be duplicates.
3. Windows are shuffled by routing key. A duplicated passage has the same routing key throughout,
   so it is shuffled as a single contiguous chunk.
4. The chunks of each block are suffix-sorted. Adjacent suffixes with a common prefix of
   ``min_length`` are equal windows, and all but those of the earliest document are duplicates.

Skewed routing keys are salted by document. Windows that occur first within their salt bucket are
searched again, this time anchored on the whole window, until no key is skewed. Hashes only
determine where bytes are compared, so the result is exact.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.llm.arrays import (
    GOLDEN_RATIO,
    from_byte_buffer,
    sliding_uint64,
    flatten_list_array,
    lengths_to_offsets,
    get_parent_indices,
    pack_by_key,
    concat_ranges,
    find_run_offsets,
    splitmix64,
    to_byte_buffer,
)
from ledgerwing.llm.frames import (
    bind,
    checkpoint,
    deduplicate_by_id,
    total_bytes,
    unique_column_name,
)
from ledgerwing.llm.memory import released
from ledgerwing.llm.suffix_array import compute_lcp_array, build_suffix_array

ANCHORS_PER_SHARD = 400_000
DOCUMENTS_PER_MEETING = 256

_BLOCKS_PER_SHARD = 4
_BYTES_PER_POSITION_BLOCK = 4096
_HASH_BATCH_BYTES = 32_768


def find_repeats(documents: DataFrame, min_length: int = 50) -> DataFrame:
    """Add ``repeated_spans`` and ``kept_bytes`` to documents with ``doc_id`` and ``text``.

    A UTF-8 byte is repeated if it lies in a substring of ``min_length`` bytes that also occurs in
    the original text of a document with a smaller ``doc_id``. Spans are the maximal runs of such
    bytes, given as sorted, zero-based, half-open ranges from ``start`` to ``end``.

    Null text is treated as empty. Texts shorter than ``min_length`` have no spans, and repetition
    within a single document is ignored. Rows with a null ``doc_id`` are excluded from matching and
    have no spans. Of rows that share a ``doc_id``, only the first by text is used and returned.
    """
    with_spans = _with_repeated_spans(documents, min_length, "repeated_spans")
    kept_bytes = bind(
        _to_utf8_bytes("text"),
        lambda data: _remove_spans(data, F.col("repeated_spans")),
    )
    return with_spans.withColumn("kept_bytes", kept_bytes.cast("binary"))


def remove_repeats(documents: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove the spans identified by :func:`find_repeats` from each document's ``text``.

    Partially repeated characters are kept so that the text remains valid UTF-8. Documents whose
    entire text is removed are dropped; those that were already null or empty are left unchanged.
    """
    spans_col = unique_column_name(documents, "_spans")
    spans = F.col(spans_col)

    def remove_trimmed_spans(data: Column) -> Column:
        return _remove_spans(
            data, F.transform(spans, lambda span: _trim_to_char_boundaries(data, span))
        )

    is_fully_repeated = F.get(spans, 0)["end"] - F.get(spans, 0)[
        "start"
    ] == F.octet_length("text")
    text = F.when(
        F.size(spans) > 0, bind(_to_utf8_bytes("text"), remove_trimmed_spans)
    ).otherwise(F.col("text"))
    with_spans = _with_repeated_spans(documents, min_length, spans_col)
    return (
        with_spans.filter(~is_fully_repeated.eqNullSafe(True))
        .withColumn("text", text)
        .drop(spans_col)
    )


def _with_repeated_spans(documents: DataFrame, min_length: int, name: str) -> DataFrame:
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    documents = deduplicate_by_id(documents)
    chunks = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.lit(0).cast("long").alias("start"),
        F.octet_length("text").cast("long").alias("end"),
        _to_utf8_bytes("text").alias("data"),
    )
    repeats = chunks.limit(0)
    anchor_length = max(8, min_length * 3 // 5)
    seed = 0
    while n_bytes := total_bytes(chunks, "data"):
        n_anchors = n_bytes * 2 / (min_length - anchor_length + 2)
        search = _RepeatSearch(
            min_length, anchor_length, math.ceil(n_anchors / ANCHORS_PER_SHARD), seed
        )
        result = checkpoint(search.run(chunks), "repeats")
        repeats = repeats.union(result.filter(F.col("data").isNull()))
        chunks = result.filter(F.col("data").isNotNull())
        anchor_length, seed = min_length, seed + 1
    spans = _merge_spans(repeats).toDF("doc_id", name)
    with_spans = documents.drop(name).join(spans, "doc_id", "left")
    return with_spans.withColumn(name, F.coalesce(name, F.array()))


class _AnchorRuns(NamedTuple):
    """Runs of adjacent windows with the same anchor, as offsets into a shard's byte buffer."""

    piece: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


class _DocumentChunks:
    """Document chunks concatenated into one buffer, sorted so task retries are deterministic."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        self.doc_ids = self.table["doc_id"].to_numpy()
        self.doc_ranks = get_parent_indices(find_run_offsets(self.doc_ids))
        self.data, self.offsets = to_byte_buffer(self.table["data"])

    def piece_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def cut(
        self, starts: np.ndarray, ends: np.ndarray, with_data: bool = True
    ) -> pa.Table:
        chunk_idx = self.piece_at(starts)
        lengths = ends - starts
        start = (
            self.table["start"].to_numpy()[chunk_idx] + starts - self.offsets[chunk_idx]
        )
        if with_data:
            data = from_byte_buffer(
                self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
        else:
            data = pa.nulls(len(starts), pa.binary())
        return pa.table(
            {
                "doc_id": self.doc_ids[chunk_idx],
                "start": start,
                "end": start + lengths,
                "data": data,
            }
        )


@dataclass(frozen=True)
class _RepeatSearch:
    """A single pass of the duplicate search over document chunks."""

    length: int
    anchor_length: int
    shards: int
    seed: int

    def run(self, chunks: DataFrame) -> DataFrame:
        """Return the repeated spans (with null ``data``) and the chunks that need another pass."""
        chunk_schema = "doc_id long, start long, end long, data binary"
        shard = F.pmod(F.xxhash64("doc_id"), F.lit(self.shards))
        by_shard = chunks.withColumn("shard", shard).groupBy("shard")
        anchor_stats = by_shard.applyInArrow(
            lambda key, rows: released(
                self._report(key[0].as_py(), _DocumentChunks(rows))
            ),
            "part long, tag array<int>, place array<short>, holders array<int>, load array<int>,"
            " sender long",
        )
        routes = anchor_stats.groupBy("part").applyInArrow(
            lambda key, rows: released(_route_shared_anchors(key[0].as_py(), rows)),
            "sender long, anchor array<long>, meeting array<long>, salts array<int>",
        )
        candidates = by_shard.cogroup(routes.groupBy("sender")).applyInArrow(
            lambda rows, shard_routes: released(
                self._dispatch(_DocumentChunks(rows), shard_routes)
            ),
            f"{chunk_schema}, salted boolean, block long",
        )
        return candidates.groupBy("block").applyInArrow(
            lambda rows: released(self._compare(_DocumentChunks(rows))), chunk_schema
        )

    def _report(self, shard: int, chunks: _DocumentChunks) -> pa.Table:
        """Return a shard's distinct anchors with their first positions and document counts."""
        runs = self._runs(chunks)
        encoded = pc.dictionary_encode(pa.array(runs.anchor))
        anchors = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.int64)
        first_positions = np.full(len(anchors), len(chunks.data))
        np.minimum.at(first_positions, codes, runs.start)
        anchor_doc_pairs = np.sort(codes << 32 | chunks.doc_ranks[runs.piece])
        pair_offsets = find_run_offsets(anchor_doc_pairs)
        pair_codes = anchor_doc_pairs[pair_offsets[:-1]] >> 32
        # Weight each document by its occurrences of the anchor, capped so that one document cannot
        # fill a salt bucket: every pass must reduce the number of documents per anchor.
        weights = np.minimum(np.diff(pair_offsets), max(DOCUMENTS_PER_MEETING // 16, 1))
        anchor_stats = pack_by_key(
            "part",
            anchors >> 32,
            tag=anchors.astype(np.int32),
            place=(first_positions // _BYTES_PER_POSITION_BLOCK).astype(np.int16),
            holders=np.bincount(pair_codes).astype(np.int32),
            load=np.bincount(pair_codes, weights).astype(np.int32),
        )
        return anchor_stats.append_column("sender", [np.full(len(anchor_stats), shard)])

    def _dispatch(self, chunks: _DocumentChunks, routes: pa.Table) -> pa.Table:
        """Extract windows with shared anchors, merging adjacent ones with the same shuffle key."""
        runs = self._runs(chunks)
        anchors, routing_keys, n_salts = (
            flatten_list_array(routes[name])[0]
            for name in ("anchor", "meeting", "salts")
        )
        route_idx = pc.index_in(pa.array(runs.anchor), anchors).fill_null(-1).to_numpy()
        runs, route_idx = (
            _AnchorRuns(*(values[route_idx >= 0] for values in runs)),
            route_idx[route_idx >= 0],
        )
        n_salts = n_salts.to_numpy()[route_idx].astype(np.uint64)
        salt = splitmix64(splitmix64(chunks.doc_ids) + self.seed)[runs.piece] % n_salts
        shuffle_key = splitmix64(
            splitmix64(routing_keys.to_numpy())[route_idx] + n_salts + salt
        )
        is_boundary = np.ones(len(shuffle_key) + 1, bool)
        is_boundary[1:-1] = (runs.start[1:] != runs.stop[:-1]) | (
            shuffle_key[1:] != shuffle_key[:-1]
        )
        first = np.flatnonzero(is_boundary[:-1])
        last = np.flatnonzero(is_boundary[1:])
        block = shuffle_key[first] % (self.shards * _BLOCKS_PER_SHARD)
        return (
            chunks.cut(runs.start[first], runs.stop[last] + self.length - 1)
            .append_column("salted", [n_salts[first] > 1])
            .append_column("block", [block.astype(np.int64)])
        )

    def _compare(self, block: _DocumentChunks) -> pa.Table:
        """Find the repeated windows in a block using its suffix array."""
        chunk_idx = get_parent_indices(block.offsets)
        is_window = (
            np.arange(len(chunk_idx)) + self.length <= block.offsets[1:][chunk_idx]
        )
        suffix_array = build_suffix_array(block.data, self.length)
        group_starts = np.flatnonzero(
            compute_lcp_array(block.data, suffix_array, self.length) < self.length
        )
        doc_ranks = np.where(
            is_window, block.doc_ranks[chunk_idx], len(block.doc_ranks)
        )[suffix_array]
        min_ranks = np.minimum.reduceat(doc_ranks, group_starts)
        is_duplicate = np.empty(len(suffix_array), bool)
        is_duplicate[suffix_array] = doc_ranks > np.repeat(
            min_ranks, np.diff(group_starts, append=len(suffix_array))
        )
        is_salted = block.table["salted"].to_numpy()[chunk_idx]

        def extract_spans(mask: np.ndarray, with_data: bool) -> pa.Table:
            boundaries = np.flatnonzero(
                np.diff(mask & is_window, prepend=False, append=False)
            )
            return block.cut(
                boundaries[::2], boundaries[1::2] + self.length - 1, with_data
            )

        repeated = extract_spans(is_duplicate, False)
        unresolved = extract_spans(is_salted & ~is_duplicate, True)
        return pa.concat_tables([repeated, unresolved])

    def _runs(self, chunks: _DocumentChunks) -> _AnchorRuns:
        """Group adjacent windows by anchor.

        An anchor's upper 32 bits identify the partition that counts it; its lower 32 are a tag.
        """
        n_bytes = len(chunks.data)
        stops = np.maximum(chunks.offsets[1:] - self.length + 1, chunks.offsets[:-1])
        is_start = np.zeros(n_bytes + 1, bool)
        is_start[chunks.offsets] = is_start[stops] = is_start[::_HASH_BATCH_BYTES] = (
            True
        )
        hashes = [np.zeros(0, np.uint64)]
        for begin in range(0, n_bytes, _HASH_BATCH_BYTES):
            end = min(begin + _HASH_BATCH_BYTES, n_bytes)
            minimizers = self._smallest_hashes(
                chunks.data[begin : end + self.length], end - begin
            )
            is_start[begin + 1 : end] |= minimizers[1:] != minimizers[:-1]
            hashes.append(minimizers[np.flatnonzero(is_start[begin:end])])
        boundaries = np.flatnonzero(is_start)
        chunk_idx = get_parent_indices(np.searchsorted(boundaries, chunks.offsets))
        valid = np.flatnonzero(boundaries[:-1] < stops[chunk_idx])
        anchor = splitmix64(np.concatenate(hashes)[valid]) % (self.shards << 32)
        return _AnchorRuns(
            chunk_idx[valid],
            boundaries[valid],
            boundaries[valid + 1],
            anchor.astype(np.int64),
        )

    def _smallest_hashes(self, data: np.ndarray, n_windows: int) -> np.ndarray:
        n_candidates = self.length - self.anchor_length + 1
        words = sliding_uint64(data, self.length) * GOLDEN_RATIO
        words ^= words >> 29
        hashes = np.full(n_windows + n_candidates - 1, self.seed, np.uint64)
        for offset in (*range(0, self.anchor_length - 8, 8), self.anchor_length - 8):
            hashes ^= words[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes


def _route_shared_anchors(partition_id: int, anchor_stats: pa.Table) -> pa.Table:
    """Return each shard's shared anchors with their routing keys and salt bucket counts."""
    tags, offsets = flatten_list_array(anchor_stats["tag"])
    tags = tags.to_numpy().view(np.uint32).astype(np.int64)
    shard_ids = anchor_stats["sender"].to_numpy()[get_parent_indices(offsets)]
    positions, doc_counts, weights = (
        flatten_list_array(anchor_stats[name])[0].to_numpy()
        for name in ("place", "holders", "load")
    )
    codes = pc.dictionary_encode(pa.array(tags)).indices.to_numpy()
    shared = np.flatnonzero(np.bincount(codes, doc_counts)[codes] > 1)
    codes = codes[shared]
    shard_ids = shard_ids[shared]
    routing_keys = np.full(len(tags), np.iinfo(np.int64).max)
    np.minimum.at(
        routing_keys, codes, shard_ids << 16 | positions[shared].view(np.uint16)
    )
    # Round up to a power of two so the salt count stays constant across a passage whose anchors
    # have slightly different counts.
    min_buckets = np.maximum(
        np.bincount(codes, weights[shared])[codes] / DOCUMENTS_PER_MEETING, 1
    )
    n_salts = (2 ** np.ceil(np.log2(min_buckets))).astype(np.int32)
    return pack_by_key(
        "sender",
        shard_ids,
        anchor=partition_id << 32 | tags[shared],
        meeting=routing_keys[codes],
        salts=n_salts,
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted list per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("is_apart").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))))
    )


def _to_utf8_bytes(name: str) -> Column:
    return F.coalesce(name, F.lit("")).cast("binary")


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted ``spans`` into a string."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(data).cast("long"))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")


def _trim_to_char_boundaries(data: Column, span: Column) -> Column:
    """Trim a span to the UTF-8 characters it fully contains."""

    def find_boundary(position: Column, direction: int) -> Column:
        def is_char_start(offset: Column) -> Column:
            return ~F.substring(data, offset + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        candidates = F.sequence(position, position + 3 * direction)
        return F.coalesce(F.get(F.filter(candidates, is_char_start), 0), position)

    start = find_boundary(span["start"], 1)
    end = find_boundary(span["end"], -1)
    return F.struct(start.alias("start"), end.alias("end"))
