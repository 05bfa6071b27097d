"""Near-duplicate detection with MinHash LSH banding and star-shaped candidate edges.

1. Compute a signature per document and map exact duplicates to their smallest ``doc_id``.
2. Bucket documents by band. Each is paired only with the bucket's centre, so a bucket of n
   documents yields n - 1 candidate pairs. These are verified on their full shingle sets.
3. A star misses matches between two members that do not both match its centre. Where such members
   end up in different components, an exact prefix filter finds the pairs that could still match,
   and these are verified too. Bucket sizes are never capped and no match within a bucket is lost.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.llm.arrays import interleave_arrays, to_list_array
from ledgerwing.llm.frames import checkpoint, apply_in_batches, deduplicate_by_id
from ledgerwing.llm.minhash import Shingles, band_keys, signatures
from ledgerwing.operators.components import connected_components
from ledgerwing.operators.joins import tiled_join, join_summary

_BYTES_AT_ONCE = 500_000
_ENTRIES_PER_TILE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their word shingles is at least ``percent``.

    The number of bands is chosen so that a pair at the threshold shares no bucket with probability
    at most ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 80
    bins_per_band: int = 7
    miss_probability: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must lie in 1..100")
        if self.bins_per_band < 1 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "bands need a bin, and miss_probability must lie between 0 and 1"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.bins_per_band
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest
    ``doc_id`` in the connected component of matches, and that document is the one kept.

    A null text or one without words has no shingles and matches nothing. A row with a null
    ``doc_id`` matches nothing and is kept, with a null component. If rows share a ``doc_id``,
    only the first in text order is used and returned.
    """
    return _build_groups(deduplicate_by_id(documents), config)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, with all their columns."""
    documents = deduplicate_by_id(documents)
    duplicate_ids = (
        _build_groups(documents, config).filter(~F.col("kept")).select("doc_id")
    )
    return documents.join(duplicate_ids, "doc_id", "left_anti")


def _build_groups(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    documents = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    signatures_df = checkpoint(_compute_signatures(documents, config), "signatures")
    exact_duplicates = checkpoint(_copies(signatures_df), "copies")
    originals = signatures_df.filter(_is_matchable()).join(
        exact_duplicates, "doc_id", "left_anti"
    )
    members = checkpoint(_build_bucket_stars(originals), "buckets")
    candidates = members.select("doc_id", "n_shingles").distinct()
    texts = checkpoint(documents.join(candidates, "doc_id"), "candidate-texts")

    star_edges = members.filter(F.col("doc_id") != F.col("centre"))
    matches = _verify_candidate_pairs(
        star_edges.select("doc_id", "centre"), texts, config
    )
    components = connected_components(matches)
    prefixes = checkpoint(
        _build_prefix_index(
            _find_unresolved_documents(star_edges, components), texts, config
        ),
        "prefixes",
    )
    if not prefixes.isEmpty():
        matches = _verify_candidate_pairs(
            _generate_candidate_pairs(prefixes, config), texts, config
        )
        components = connected_components(components.union(matches))

    doc_nodes = signatures_df.join(exact_duplicates, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("original", "doc_id").alias("node")
    )
    component = F.coalesce("component", "node")
    return doc_nodes.join(components, "node", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_signatures(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(texts: pa.Array) -> pa.StructArray:
        shingles = Shingles(texts, config.shingle_words)
        n_bins = config.bands * config.bins_per_band
        signature_matrix = signatures(shingles.hashes(), shingles.offsets, n_bins)
        keys = band_keys(signature_matrix, config.bins_per_band).ravel()
        buckets = to_list_array(keys, np.arange(len(texts) + 1) * config.bands)
        return pa.StructArray.from_arrays(
            [shingles.count_distinct(), buckets], ["n_shingles", "buckets"]
        )

    schema = "struct<n_shingles: long, buckets: array<long>>"
    signature = apply_in_batches(
        compute_batch_signatures, schema, _BYTES_AT_ONCE, F.col("text")
    )
    digest = F.unhex(F.sha2("text", 256))
    signatures_df = documents.select(
        "doc_id", digest.alias("digest"), signature.alias("signature")
    )
    return signatures_df.select("doc_id", "digest", "signature.*")


def _is_matchable() -> Column:
    return F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)


def _copies(signatures_df: DataFrame) -> DataFrame:
    """Return exact duplicates, each with the smallest ``doc_id`` for its text as ``original``."""
    digests = signatures_df.filter(_is_matchable()).select("digest", "doc_id")
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    with_original = join_summary(digests, originals, "digest")
    return with_original.filter(F.col("doc_id") != F.col("original")).drop("digest")


def _build_bucket_stars(signatures_df: DataFrame) -> DataFrame:
    """Return the members of each bucket with two or more documents, along with its ``centre``.

    The centre is the member with the most collisions across all its buckets. It is the most
    representative variant and usually the same in every band, which leaves few distinct pairs.
    """
    entries = signatures_df.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    n_collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("doc_id"))
    members = checkpoint(
        join_summary(entries, shared_buckets, "bucket").withColumn(
            "company", n_collisions
        ),
        "bucket-members",
    )
    centre_id = F.min(F.struct(-F.col("company"), "doc_id"))["doc_id"]
    centres = members.groupBy("bucket").agg(centre_id.alias("centre"))
    return join_summary(members.drop("count", "company"), centres, "bucket")


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct matching pairs. The second id may be skewed, so its join is salted."""

    def compute_union_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
        shingles = Shingles(interleave_arrays([left, right]), config.shingle_words)
        return pa.array(shingles.count_distinct(texts_per_set=2))

    n_salts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.toDF("doc_id", "hub").distinct()
    pairs = pairs.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(n_salts)))
    hubs = texts.select("doc_id", "text", "n_shingles").toDF(
        "hub", "hub_text", "hub_shingles"
    )
    salted_hubs = pairs.select("hub", "salt").distinct().join(hubs, "hub")
    union_size = apply_in_batches(
        compute_union_sizes, "long", _BYTES_AT_ONCE, F.col("text"), F.col("hub_text")
    )
    total_size = F.col("n_shingles") + F.col("hub_shingles")
    # Since intersection = total_size - union_size, this is 100 * intersection >= percent * union_size.
    is_match = 100 * total_size >= (100 + config.percent) * union_size
    text_pairs = pairs.join(texts, "doc_id").join(salted_hubs, ["hub", "salt"])
    return text_pairs.filter(is_match).select("doc_id", "hub")


def _find_unresolved_documents(
    star_edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the non-centre members of buckets where those members span multiple components."""
    labelled = star_edges.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    mixed_buckets = (
        labelled.groupBy("bucket").agg(_has_multiple_components()).filter("is_mixed")
    )
    return (
        join_summary(labelled, mixed_buckets, "bucket")
        .select("doc_id", "component")
        .distinct()
    )


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("is_mixed")


def _build_prefix_index(
    unresolved: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest one shared with a match.

    ``rest`` counts a document's shingles from this one to its most frequent, among those that also
    occur in another component. It is an upper bound on the overlap, and a match requires an
    overlap of at least ``percent`` of the set.
    """

    def hash_shingles(batch: pa.Array) -> pa.ListArray:
        shingles = Shingles(batch, config.shingle_words)
        return to_list_array(shingles.hashes().view(np.int64), shingles.offsets)

    shingle_set = F.array_distinct(
        apply_in_batches(hash_shingles, "array<long>", _BYTES_AT_ONCE, F.col("text"))
    )
    shingle_sets = (
        texts.join(unresolved, "doc_id").withColumn("shingle", shingle_set).drop("text")
    )
    doc_shingles = checkpoint(shingle_sets, "shingle-sets").withColumn(
        "shingle", F.explode("shingle")
    )
    frequencies = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("frequency"), _has_multiple_components()
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), "shingle"
    )
    return (
        join_summary(doc_shingles, frequencies.filter("is_mixed"), "shingle")
        .select(
            *doc_shingles.columns,
            F.row_number().over(frequency_window).cast("long").alias("rest"),
        )
        .filter(100 * F.col("rest") >= config.percent * F.col("n_shingles"))
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and pass the positional filter.

    The component in which a shingle is most frequent is never joined with itself, and entries that
    could not match even the smallest set are pruned before the join.
    """

    def can_reach_threshold(max_overlap: Column, other_size: Column) -> Column:
        total_size = F.col("n_shingles") + other_size
        return (100 + config.percent) * max_overlap >= config.percent * total_size

    max_overlap = F.col("rest")
    size = F.col("n_shingles")
    shingle_stats = (
        prefixes.groupBy("shingle", "component")
        .agg(
            F.count("*").alias("n"),
            F.min(F.when(can_reach_threshold(max_overlap, size), size)).alias(
                "smallest"
            ),
        )
        .groupBy("shingle")
        .agg(
            F.min("smallest").alias("smallest"),
            F.max(F.struct("n", "component")).alias("main"),
        )
    )
    candidates = join_summary(prefixes, shingle_stats, "shingle")
    candidates = checkpoint(
        candidates.filter(can_reach_threshold(max_overlap, F.col("smallest"))),
        "hopeful-prefixes",
    )
    minority_entries = candidates.filter(F.col("component") != F.col("main.component"))
    partner = F.struct("doc_id", "component", "n_shingles", "rest").alias("partner")
    partners = candidates.select("shingle", partner)
    return (
        tiled_join(
            minority_entries, partners, "shingle", "partner.doc_id", _ENTRIES_PER_TILE
        )
        .filter(F.col("component") != F.col("partner.component"))
        .filter(
            can_reach_threshold(
                F.least(max_overlap, F.col("partner.rest")), F.col("partner.n_shingles")
            )
        )
        .select(
            F.greatest("doc_id", "partner.doc_id"), F.least("doc_id", "partner.doc_id")
        )
    )
