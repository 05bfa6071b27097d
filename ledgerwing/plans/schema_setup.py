"""Create a validated working copy of the retail tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.errors import KeyViolationError
from ledgerwing.operators.keys import summarize_key_constraints
from ledgerwing.retail.shop import Shop
from ledgerwing.sources.files import Location
from ledgerwing.sources.outputs import is_published, publish, run_concurrently
from ledgerwing.sources.schemas import (
    RETAIL_FOREIGN_KEYS,
    RETAIL_PRIMARY_KEYS,
    RETAIL_TABLES,
)
from ledgerwing.sources.tables import (
    read_raw_table,
    read_tables,
    table_path,
    validate_table_schemas,
)


def set_up_retail_schema(
    spark: SparkSession, source: str, target: str, *, strict: bool = False
) -> DataFrame:
    """Copy the five retail tables unchanged to ``target`` and check the copies' key constraints.

    Published tables are never overwritten, so a rerun copies only the missing ones. Rows that
    violate a constraint are kept; with ``strict``, violations raise :class:`KeyViolationError`.
    Any retail query can then be run on ``target``.
    """

    def copy_table(name: str) -> None:
        destination = Location(spark, table_path(target, name))
        if not is_published(destination):
            validate_table_schemas(spark, source, [name])
            publish(read_raw_table(spark, source, name), destination)

    run_concurrently(spark, [partial(copy_table, name) for name in RETAIL_TABLES])
    copied_tables = read_tables(spark, target, RETAIL_TABLES)
    summary = summarize_key_constraints(
        copied_tables, RETAIL_PRIMARY_KEYS, RETAIL_FOREIGN_KEYS
    )
    if strict and (violated_keys := summary.filter(~F.col("holds")).collect()):
        raise KeyViolationError(
            "; ".join(
                f"{key.key_type} key {key.table_name}.{key.column_name} "
                f"is violated by {key.n_violations} row(s)"
                for key in violated_keys
            )
        )
    return summary


def write_bucketed_tables(
    spark: SparkSession, source: str, database: str, buckets: int
) -> Shop:
    """Copy the retail tables into a catalog database, bucketing orders and lines by ``order_id``.

    Joining lines to orders is the largest shuffle in most analyses, and bucketing avoids shuffling
    the lines. A bucket cannot be split, so prefer the unbucketed copy when the data is heavily
    skewed toward a single order. Existing tables are left unchanged.
    """
    validate_table_schemas(spark, source, RETAIL_TABLES)
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for name in RETAIL_TABLES:
        table = read_raw_table(spark, source, name)
        writer = table.write
        if "order_id" in table.columns:
            writer = table.repartition(buckets, "order_id").write.bucketBy(
                buckets, "order_id"
            )
        writer.saveAsTable(f"{database}.{name}", format="parquet", mode="ignore")
    return Shop.from_catalog(spark, database)
