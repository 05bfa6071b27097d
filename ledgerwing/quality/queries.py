"""Data-quality queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.operators.keys import (
    find_foreign_key_violations,
    find_primary_key_violations,
)
from ledgerwing.operators.profile import estimated_profile, exact_profile
from ledgerwing.sources.schemas import (
    FLIGHT_TABLES,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RETAIL_TABLES,
)
from ledgerwing.sources.tables import read_raw_table, read_tables


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw flights and airports columns: data types, exact null and distinct counts."""
    return exact_profile(
        {name: read_raw_table(spark, folder, name) for name in FLIGHT_TABLES}
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the retail tables in a single scan, with approximate distinct counts."""
    profile = estimated_profile(read_tables(spark, folder, RETAIL_TABLES))
    return profile.drop("ordinal_position", "data_type")


def primary_key_audit(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Find null and duplicate values in primary key columns."""
    tables = read_tables(spark, folder, {key.table for key in PRIMARY_KEYS})
    return find_primary_key_violations(tables, PRIMARY_KEYS, strict=strict)


def foreign_key_audit(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Find foreign keys that reference missing customers, orders, products or airports."""
    table_names = {
        name for key in FOREIGN_KEYS for name in (key.table, key.parent.table)
    }
    return find_foreign_key_violations(
        read_tables(spark, folder, table_names), FOREIGN_KEYS, strict=strict
    )
