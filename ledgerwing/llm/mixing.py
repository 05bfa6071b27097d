"""Mix sources by target weight into shuffled shards without a global sort.

Each source's documents are concatenated in pseudo-random order, repeated for every epoch, and split
into blocks with a fixed word count. A source's target determines its block quota. A binary tree
over the output shards splits those quotas with a multivariate hypergeometric draw at each node,
which is equivalent to shuffling all blocks. Each shard then takes its own range of each source's
permuted blocks and shuffles their documents locally.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwing.llm.arrays import concat_ranges, splitmix64
from ledgerwing.llm.frames import (
    WORD_PATTERN,
    checkpoint,
    column,
    deduplicate_by_id,
    unique_column_name,
)
from ledgerwing.operators.joins import join_summary

MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler needs a population below 1e9, so block size grows past this count.
_MAX_BLOCKS = 900_000_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. All sizes are measured in words.

    ``weights`` is either a mapping, where missing sources have weight 0, or a sequence that is
    cycled over the sources in code-point order, nulls last. The mix contains ``volume`` times the
    corpus word count, with each source capped at ``max_epochs`` epochs. With ``whole_documents``, a
    source stops at the document boundary nearest to its target; otherwise its last document is
    truncated at the target.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    whole_documents: bool = True
    block_words: int = 4096
    shard_words: int = 2_000_000
    seed: int = 0

    def __post_init__(self):
        if min(self.max_epochs, self.block_words, self.shard_words) < 1:
            raise ValueError(
                "max_epochs, block_words and shard_words must be at least 1"
            )
        if min(self.volume, self.seed) < 0:
            raise ValueError("volume and seed must not be negative")

    def weights_of(self, sources: Sequence[str | None]) -> list[float]:
        if isinstance(self.weights, Mapping):
            return [self.weights.get(source, 0) for source in sources]
        return list(islice(cycle(self.weights), len(sources)))


@dataclass(frozen=True)
class MixPlan:
    """The assignment of sampled documents to output shards.

    ``documents`` has one row per document, with ``doc_id``, ``source``, ``size``, ``source_size``
    and ``target``. ``draws`` has one row per sampled occurrence, with ``doc_id``, ``epoch``,
    ``taken`` (word count), ``is_cut``, ``shard`` and a one-based ``position``.
    """

    documents: DataFrame
    draws: DataFrame


def plan_mix(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of documents with ``doc_id``, ``source`` and ``text``, without shuffling the text.

    The plan depends only on the rows and the config, not on the input partitioning. Null is treated
    as a separate source. A text that is null or has no words has size 0 and is never sampled. Rows
    with a null ``doc_id`` are dropped, and duplicate IDs keep only the first row ordered by text.
    Raises ``ValueError`` above ``MAX_SOURCES`` sources, because every task needs all source quotas.
    """
    return _build_plan(deduplicate_by_id(documents), config)


def mix(
    documents: DataFrame, config: MixConfig, placement_col: str = "placement"
) -> DataFrame:
    """Return the documents sampled by :func:`plan_mix`, partitioned by shard and sorted by position.

    Adds a struct column named ``placement_col`` that holds the fields of each draw.
    """
    documents = deduplicate_by_id(documents).drop(placement_col)
    draws_df = _build_plan(documents, config).draws
    draws_df = draws_df.select(
        "doc_id", F.struct(*draws_df.columns[1:]).alias(placement_col)
    )
    draw = column(placement_col)
    shard_col = unique_column_name(documents, "_shard")
    words = F.regexp_extract_all(
        "text", F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    truncated_text = F.when(
        draw["is_cut"], F.array_join(F.slice(words, 1, draw["taken"].cast("int")), "")
    )
    return (
        documents.join(draws_df, "doc_id")
        .withColumns(
            {"text": truncated_text.otherwise(F.col("text")), shard_col: draw["shard"]}
        )
        .repartition(shard_col)
        .sortWithinPartitions(shard_col, draw["position"])
        .drop(shard_col)
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], config: MixConfig
) -> list[float]:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(config.volume) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    targets = [0.0] * len(sizes)
    for i in sorted(nonzero_weights, key=lambda i: sizes[i] / nonzero_weights[i]):
        target = min(
            remaining_words * nonzero_weights[i] / remaining_weight,
            config.max_epochs * sizes[i],
        )
        targets[i] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - nonzero_weights[i]
    return targets


def get_shard_slot_ranges(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's start slot and slot count for a shard, by repeatedly splitting quotas.

    Each split is seeded by its position in the tree, so shards agree without coordination.
    """
    total = int(quotas.sum())
    starts = np.zeros_like(quotas)
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // n_shards - total * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            starts = starts + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return starts, quotas


def feistel_permute(
    slots: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each slot through a keyed pseudo-random permutation of ``0 .. size - 1``.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = slots.astype(np.uint64)
    pending = np.arange(len(slots))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(4):
            left, right = right, left ^ (
                splitmix64(keys[pending] + 4 * right + round_index) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _build_plan(documents: DataFrame, config: MixConfig) -> MixPlan:
    spark = documents.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    with_id_df = documents.filter(F.col("doc_id").isNotNull())
    sizes_df = checkpoint(
        with_id_df.select(
            "doc_id", F.col("source").cast("string"), word_count.alias("size")
        ),
        "mix-sizes",
    )
    source_targets = _compute_source_targets(sizes_df, config)
    targets_df = F.broadcast(spark.createDataFrame(source_targets))
    sizes_df = sizes_df.join(targets_df, F.col("source").eqNullSafe(F.col("name")))

    word_quotas = source_targets["quota"].to_numpy()
    block_words = max(config.block_words, math.ceil(word_quotas.sum() / _MAX_BLOCKS))
    n_shards = math.ceil(word_quotas.sum() / config.shard_words)
    blocks_df = _assign_blocks_to_shards(
        spark, -(-word_quotas // block_words), n_shards, config.seed
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("doc_id", "epoch", F.lit(config.seed)), "doc_id", "epoch"
    )
    draws_df = (
        _expand_epochs_within_quota(
            _with_cumulative_offsets(sizes_df.filter(F.col("size") > 0), config.seed),
            config,
        )
        .withColumn("block", F.expr(f"begin div {block_words}"))
        .join(blocks_df, ["source_number", "block"])
        .withColumn("is_cut", F.col("taken") < F.col("size"))
        .withColumn("position", F.row_number().over(shuffle_window))
        .select("doc_id", "epoch", "taken", "is_cut", "shard", "position")
    )
    return MixPlan(
        sizes_df.select("doc_id", "source", "size", "source_size", "target"), draws_df
    )


def _compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> pa.Table:
    totals = sizes_df.groupBy("source").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    totals = totals.orderBy(F.col("source").asc_nulls_last()).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes {MAX_SOURCES} sources at most; group them first")
    names = [row.source for row in totals]
    sizes = [row.words for row in totals]
    targets = np.array(compute_capped_targets(sizes, config.weights_of(names), config))
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_number": np.arange(len(names)),
            "source_size": np.array(sizes, np.int64),
            "stripes": np.array([math.isqrt(row.rows) for row in totals], np.int64),
            "target": targets,
            "quota": np.rint(targets).astype(np.int64),
        }
    )


def _with_cumulative_offsets(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add each document's cumulative word ``offset`` in a pseudo-random ordering of its source.

    A source with n documents is hashed into sqrt(n) buckets (stripes) for a two-level prefix sum,
    which keeps the partitions of both windows to about sqrt(n) rows.
    """

    def exclusive_prefix_sum(
        partition_cols: list[str], *order_cols: Column | str
    ) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - F.col("size")

    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    bucket_keys = ["source_number", "stripe"]
    bucketed_df = sizes_df.withColumn("stripe", F.pmod(doc_hash, F.col("stripes")))
    buckets_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    buckets_df = buckets_df.select(
        *bucket_keys, exclusive_prefix_sum(["source_number"], "stripe").alias("offset")
    )
    return join_summary(bucketed_df, buckets_df, bucket_keys).withColumn(
        "offset",
        F.col("offset") + exclusive_prefix_sum(bucket_keys, doc_hash, "doc_id"),
    )


def _expand_epochs_within_quota(offsets_df: DataFrame, config: MixConfig) -> DataFrame:
    """Explode documents by epoch, keeping the occurrences that fall within the source's quota."""
    remaining_quota = F.col("quota") - F.col("begin")
    size = F.col("size")
    epochs_df = offsets_df.withColumn(
        "epoch", F.explode(F.lit(list(range(config.max_epochs))))
    )
    epochs_df = epochs_df.withColumn(
        "begin", F.col("epoch") * F.col("source_size") + F.col("offset")
    )
    if config.whole_documents:
        return epochs_df.filter(2 * remaining_quota >= size).withColumn("taken", size)
    return epochs_df.filter(remaining_quota > 0).withColumn(
        "taken", F.least(size, remaining_quota)
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Assign every block of every source to exactly one shard."""

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            starts, counts = get_shard_slot_ranges(quotas, shard, n_shards, seed)
            source_ids = np.repeat(np.arange(len(quotas)), counts)
            keys = splitmix64(splitmix64(source_ids) + seed)
            block_ids = feistel_permute(
                concat_ranges(starts, counts), quotas[source_ids], keys
            )
            yield pa.record_batch(
                {
                    "source_number": source_ids,
                    "block": block_ids,
                    "shard": np.full(len(block_ids), shard),
                }
            )

    return spark.range(n_shards).mapInArrow(
        generate_assignments, "source_number long, block long, shard long"
    )
