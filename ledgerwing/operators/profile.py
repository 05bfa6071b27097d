"""Column profiling: data types, null counts and distinct counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from ledgerwing.operators.joins import union_all

# 2^14 registers give a standard error of 0.8 percent in a sketch of at most 16 kB.
SKETCH_BITS = 14


def exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its position, type, and exact row, null and distinct counts.

    Columns of the same type are scanned and grouped together. This reads each column once and
    keeps the grouping key narrow, and low-cardinality columns shuffle very little data.
    """

    def column_stats(table_name: str, position: int, field: StructField) -> Column:
        count = F.when(F.col("position") == str(position), F.col("count"))
        is_null = F.col("value").isNull()
        return F.struct(
            *_metadata_columns(table_name, position, field),
            F.zeroifnull(F.sum(count)).alias("n_rows"),
            F.zeroifnull(F.sum(F.when(is_null, count))).alias("n_null"),
            F.count(F.when(~is_null, count)).alias("n_distinct"),
        )

    def profile_fields(table_name: str, fields: Mapping[int, StructField]) -> DataFrame:
        counts = _value_counts(tables[table_name], fields)
        stats = [
            column_stats(table_name, *indexed_field) for indexed_field in fields.items()
        ]
        return counts.agg(F.array(stats).alias("columns")).select(F.inline("columns"))

    return union_all(
        union_all(
            profile_fields(name, fields) for fields in _group_fields_by_type(table)
        ).orderBy("ordinal_position")
        for name, table in tables.items()
    )


def estimated_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`exact_profile`, but estimate ``n_distinct`` with HLL and shuffle no values."""

    def column_stats(table_name: str, position: int, field: StructField) -> Column:
        column = _quoted_column(field)
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS
        )
        return F.struct(
            *_metadata_columns(table_name, position, field),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(column)).alias("n_null"),
            F.hll_sketch_estimate(sketch).alias("n_distinct"),
        )

    def profile_table(table_name: str, table: DataFrame) -> DataFrame:
        stats = [
            column_stats(table_name, *indexed_field)
            for indexed_field in enumerate(table.schema, start=1)
        ]
        return table.agg(F.array(stats).alias("columns")).select(F.inline("columns"))

    return union_all(profile_table(name, table) for name, table in tables.items())


def _group_fields_by_type(table: DataFrame) -> list[dict[int, StructField]]:
    """Return one position-to-field mapping per data type in the table's schema."""
    groups: dict[DataType, dict[int, StructField]] = {}
    for position, field in enumerate(table.schema, start=1):
        groups.setdefault(field.dataType, {})[position] = field
    return list(groups.values())


def _value_counts(table: DataFrame, fields: Mapping[int, StructField]) -> DataFrame:
    """Count each ``value`` in columns of the same type, keyed by ``position`` as a string."""
    values = table.select(
        [
            _quoted_column(field).alias(str(position))
            for position, field in fields.items()
        ]
    )
    if len(fields) == 1:
        # A single column needs no position in its grouping key, saving memory at high cardinality.
        counts = values.toDF("value").groupBy("value").count()
        return counts.withColumn("position", F.lit(values.columns[0]))
    unpivoted = values.unpivot([], values.columns, "position", "value")
    return unpivoted.groupBy("position", "value").count()


def _quoted_column(field: StructField) -> Column:
    return F.col("`" + field.name.replace("`", "``") + "`")


def _metadata_columns(
    table_name: str, position: int, field: StructField
) -> list[Column]:
    return [
        F.lit(table_name).alias("table_name"),
        F.lit(position).alias("ordinal_position"),
        F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
    ]
