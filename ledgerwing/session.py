"""Spark session setup and recommended configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from ledgerwing.sources.files import Location

# Results never depend on these settings; they only affect performance and network exposure.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when every build-side partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Jobs run many similar stages, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Shuffled rows are several times larger than they are in Parquet.
_INPUT_BYTES_PER_PARTITION = 64 * 1024 * 1024


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ledgerwing")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_dir: str) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    With Spark's fixed default, each partition of a large input would spill repeatedly.
    Adaptive query execution coalesces any partitions that turn out small.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        n_partitions = Location(spark, input_dir).size() // _INPUT_BYTES_PER_PARTITION
        spark.conf.set(
            _SHUFFLE_PARTITIONS,
            max(n_partitions, spark.sparkContext.defaultParallelism),
        )
