"""Nearest neighbours by inner product, as a block matrix join with 8-bit screening.

Queries and candidates are cut into blocks, and every pair of blocks is one unit of work. It is
multiplied tile by tile on int8 codes, which bounds each inner product from both sides. Only pairs
whose upper bound reaches the k-th best lower bound are recomputed from the original vectors, and a
heap per query keeps the best. No true neighbour fails that test, so recall is 1. The work is
proportional to queries times candidates, while a task's memory is fixed by the block size.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerwing.llm.arrays import flattened, ranges, run_offsets
from ledgerwing.llm.frames import checkpoint

_TILE_QUERIES = 256
_TILE_CANDIDATES = 2048
_PRODUCTS_AT_ONCE = 1_000_000

# Widens the error bound by far more than rounding in double precision can take from it.
_ROUNDING_ALLOWANCE = 1e-9

_BEST = pa.schema(
    {
        "query_id": pa.int64(),
        "score": pa.list_(pa.float64()),
        "vec_id": pa.list_(pa.int64()),
    }
)
_BEST_COLUMNS = "query_id long, score array<double>, vec_id array<long>"

# Scores with negated ids, so that the root is the entry to give up first.
_Heap = list[tuple[float, int]]


class Quantized(NamedTuple):
    """Vectors beside their int8 codes; ``errors`` is how far ``codes * scales`` is from them."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_values: int = 1_000_000,
) -> DataFrame:
    """Each query's ``k`` nearest candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``. The score is the inner product in double
    precision, largest first, ties to the smaller id. A query is never matched with its own id, nor
    with a vector of another length; with fewer than ``k`` candidates it gets them all. A block
    holds about ``block_values`` vector components.

    Rows without id, and vectors that are null, empty, zero or hold a null or non-finite component,
    take no part. Of the remaining rows that share an id, the one with the smallest vector is used.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _usable(queries)
    candidates = _usable(candidates)
    counts = {
        "query_block": _count_blocks(queries, block_values),
        "candidate_block": _count_blocks(candidates, block_values),
    }

    def by_pair_of_blocks(rows: DataFrame, own: str, other: str) -> GroupedData:
        return rows.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(counts[own])).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(counts[other] - 1))).alias(other),
            F.size("embedding").alias("dimensions"),
            "vec_id",
            "embedding",
        ).groupBy(*counts, "dimensions")

    best = (
        by_pair_of_blocks(queries, "query_block", "candidate_block")
        .cogroup(by_pair_of_blocks(candidates, "candidate_block", "query_block"))
        .applyInArrow(
            lambda asked, offered: _search_blocks(asked, offered, k), _BEST_COLUMNS
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(lambda batches: _merge_blocks(batches, k), _BEST_COLUMNS)
    )
    ranked = best.select("query_id", F.posexplode(F.arrays_zip("vec_id", "score")))
    return ranked.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def quantize(ids: np.ndarray, vectors: np.ndarray) -> Quantized:
    """Code each non-zero vector in int8, with a scale of its own."""
    vectors = vectors.astype(np.float64)
    peaks = np.abs(vectors).max(axis=1)
    steps = vectors / peaks[:, None] * 127
    codes = np.rint(steps).astype(np.int8)
    scales = peaks / 127
    norms = np.linalg.norm(steps, axis=1) * scales
    errors = (
        np.linalg.norm(steps - codes, axis=1) * scales + _ROUNDING_ALLOWANCE * norms
    )
    return Quantized(ids, vectors, norms, codes, scales, errors)


def product_bounds(
    queries: Quantized, candidates: Quantized
) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds on all inner products of a tile, by the Cauchy-Schwarz inequality."""
    # The fast matrix routines take floats, which hold these whole numbers exactly.
    exact = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    products = queries.codes.astype(exact) @ candidates.codes.astype(exact).T
    estimates = products * np.outer(queries.scales, candidates.scales)
    margins = np.column_stack([queries.norms, queries.errors]) @ np.stack(
        [candidates.errors, candidates.norms + candidates.errors]
    )
    return estimates - margins, estimates + margins


def _usable(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_zero = F.forall("embedding", lambda value: value == 0)
    usable = rows.filter(F.col("vec_id").isNotNull() & is_finite & ~is_zero)
    unique = usable.groupBy(F.col("vec_id").cast("long")).agg(F.min("embedding"))
    return checkpoint(unique.toDF("vec_id", "embedding"), "vectors")


def _count_blocks(rows: DataFrame, block_values: int) -> int:
    return math.ceil(
        (rows.agg(F.sum(F.size("embedding"))).first()[0] or 1) / block_values
    )


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidate_tiles = list(_tiles(candidates, _TILE_CANDIDATES))
    found = []
    for asking in _tiles(queries, _TILE_QUERIES):
        heaps = [[] for _ in asking.ids]
        for offered in candidate_tiles:
            _search_tile(asking, offered, heaps, k)
        found.append(_best_first(zip(asking.ids.tolist(), heaps)))
    return pa.Table.from_batches(found, _BEST)


def _tiles(block: pa.Table, n_rows: int) -> Iterator[Quantized]:
    for start in range(0, len(block), n_rows):
        rows = block.slice(start, n_rows)
        values = flattened(rows["embedding"])[0].to_numpy()
        yield quantize(rows["vec_id"].to_numpy(), values.reshape(len(rows), -1))


def _search_tile(
    queries: Quantized, candidates: Quantized, heaps: list[_Heap], k: int
) -> None:
    lower, upper = product_bounds(queries, candidates)
    is_own = queries.ids[:, None] == candidates.ids
    lower[is_own] = -np.inf
    to_beat = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(candidates.ids) >= k:
        to_beat = np.maximum(to_beat, np.partition(lower, -k, axis=1)[:, -k])
    query, candidate = np.nonzero((upper >= to_beat[:, None]) & ~is_own)

    scores = np.empty(len(query))
    step = math.ceil(_PRODUCTS_AT_ONCE / queries.vectors.shape[1])
    for pairs in (slice(start, start + step) for start in range(0, len(query), step)):
        terms = queries.vectors[query[pairs]] * candidates.vectors[candidate[pairs]]
        scores[pairs] = terms.cumsum(axis=1)[:, -1]

    # A crowd of near-equal vectors survives whole, but only its best k can enter a heap.
    ids = candidates.ids[candidate]
    best = np.lexsort((ids, -scores, query))[ranges(0, np.diff(run_offsets(query))) < k]
    for row, score, vec_id in zip(
        *(values[best].tolist() for values in (query, scores, ids))
    ):
        _offer(heaps[row], score, vec_id, k)


def _merge_blocks(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Stream each query's lists, one per block of candidates, through a heap of size ``k``."""

    def merged() -> Iterator[tuple[int, _Heap]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for query_id, found in groupby(rows, itemgetter("query_id")):
            heap = []
            for row in found:
                for score, vec_id in zip(row["score"], row["vec_id"]):
                    _offer(heap, score, vec_id, k)
            yield query_id, heap

    heaps = merged()
    while some := list(islice(heaps, _TILE_QUERIES)):
        yield _best_first(some)


def _offer(heap: _Heap, score: float, vec_id: int, k: int) -> None:
    push = heapq.heappush if len(heap) < k else heapq.heappushpop
    push(heap, (score, -vec_id))


def _best_first(heaps: Iterable[tuple[int, _Heap]]) -> pa.RecordBatch:
    rows = []
    for query_id, heap in heaps:
        ranked = sorted(heap, reverse=True)
        scores = [score for score, _ in ranked]
        ids = [-negated for _, negated in ranked]
        rows.append({"query_id": query_id, "score": scores, "vec_id": ids})
    return pa.RecordBatch.from_pylist(rows, _BEST)
