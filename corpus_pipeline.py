"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the source table directory.
All stages except the last return the ``documents`` schema and drop any other columns. See each
stage's operator for how it handles nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.llm import mixing, near_duplicates, pieces, quality, repeats
from ledgerwing.llm.frames import checkpoint
from ledgerwing.llm.queries import MIX_CONFIG, QUALITY_THRESHOLD
from ledgerwing.llm.vocabulary import load_vocabulary
from ledgerwing.sources.tables import read_raw_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table."""
    labels = read_raw_table(spark, sf_dir, "labels")
    model = quality.train_quality_model(docs, labels, metadata=["n_chars"])
    return quality.filter_by_quality(docs.select(*COLUMNS), model, QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on 5-word shingles)."""
    similarity_config = near_duplicates.SimilarityConfig(shingle_words=5, percent=80)
    return near_duplicates.drop_near_duplicates(
        docs.select(*COLUMNS), similarity_config
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document and recompute ``n_chars``."""
    deduplicated = repeats.remove_repeats(docs.select(*COLUMNS), min_length=50)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight and shuffle them. Repeat samples add extra rows."""
    return mixing.mix(docs.select(*COLUMNS), MIX_CONFIG).select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its best SentencePiece segmentations."""
    return pieces.encode(docs.select(*COLUMNS), load_vocabulary()).drop("text")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each intermediate result."""
    docs = read_raw_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
