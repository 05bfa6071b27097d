"""Queries that run the corpus operators with production settings on the tables in a folder."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.llm import (
    mixing,
    near_duplicates,
    neighbours,
    pieces,
    quality,
    repeats,
    url_filter,
)
from ledgerwing.llm.context_tree import context_tree_scores
from ledgerwing.llm.frames import checkpoint, deduplicate_by_id
from ledgerwing.llm.unigram import unigram_scores
from ledgerwing.llm.vocabulary import load_vocabulary
from ledgerwing.sources.tables import read_raw_table

URL_RULES = (
    (url_filter.BLOCK, "net/"),
    (url_filter.ALLOW, "example.net/en/"),
    (url_filter.BLOCK, "example.com/de/"),
    (url_filter.ALLOW, "org/fr/"),
)
MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
QUALITY_THRESHOLD = 0.7


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's overlap with 50-byte substrings of earlier documents."""
    repeats_df = repeats.find_repeats(
        _read_documents(spark, folder).select("doc_id", "text"), min_length=50
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return repeats_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    pages = read_raw_table(spark, folder, "pages")
    classified = url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the mix samples from each document and their shard positions."""
    plan = mixing.plan_mix(
        _read_documents(spark, folder), replace(MIX_CONFIG, whole_documents=False)
    )
    shard_positions = F.collect_list(F.concat_ws(":", "shard", "position"))
    draw_summary = plan.draws.groupBy("doc_id").agg(
        F.sum("taken").alias("taken"),
        F.array_join(F.sort_array(shard_positions), " ").alias("places"),
    )
    return (
        plan.documents.drop("source")
        .join(draw_summary, "doc_id", "left")
        .fillna({"taken": 0})
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained with a quarter of the labels held out."""
    documents = _read_documents(spark, folder)
    is_held_out = _is_held_out(folds=4)
    labels = read_raw_table(spark, folder, "labels").filter(~is_held_out)
    model = quality.train_quality_model(documents, labels, metadata=["n_chars"])
    return quality.score_quality(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_raw_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return neighbours.find_nearest_neighbours(queries, embeddings, k=20)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 85 percent Jaccard similarity on three-word shingles."""
    config = near_duplicates.SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.find_near_duplicate_groups(
        _read_documents(spark, folder), config
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a context-tree model and a unigram baseline, holding out a seventh.

    The scores are joined on ``doc_id``. If rows share an id, the first in text order is scored;
    rows with a null id are dropped.
    """
    documents = deduplicate_by_id(_read_documents(spark, folder)).dropna(
        subset=["doc_id"]
    )
    is_held_out = _is_held_out(folds=7)
    baseline = checkpoint(unigram_scores(documents, ~is_held_out), "unigram-scores")
    scored = baseline.join(context_tree_scores(documents, ~is_held_out), "doc_id")
    return scored.select("doc_id", is_held_out.alias("held_out"), *scored.columns[1:])


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's top three SentencePiece segmentations, round-trip checking the best."""
    encoded = pieces.encode(_read_documents(spark, folder), load_vocabulary(), n_best=3)
    n_pieces = F.size("piece_ids").cast("long").alias("n_pieces")
    return encoded.select(
        "doc_id", n_pieces, "piece_ids", "score", "runners_up", "round_trip"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_table(spark, folder, "documents")


def _is_held_out(folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
