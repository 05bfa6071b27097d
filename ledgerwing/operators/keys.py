"""Query-based primary and foreign key validation, since Parquet cannot enforce constraints."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.errors import KeyViolationError
from ledgerwing.operators.joins import union_all
from ledgerwing.sources.schemas import ForeignKey, PrimaryKey

Tables = Mapping[str, DataFrame]


def find_primary_key_violations(
    tables: Tables, keys: Iterable[PrimaryKey], *, strict: bool = False
) -> DataFrame:
    """Return one row per null or duplicate primary key value.

    With ``strict``, any violation raises :class:`KeyViolationError`.
    """
    violation_type = F.when(F.col("key_value").isNull(), "null").otherwise("duplicate")
    violations = union_all(
        _select_violations(key, _flag_primary_key_violations(tables, key))
        for key in keys
    )
    if strict:
        _raise_on_violations(violations, "primary key")
    return violations.withColumn("violation", violation_type)


def find_foreign_key_violations(
    tables: Tables, keys: Iterable[ForeignKey], *, strict: bool = False
) -> DataFrame:
    """Return one row per non-null foreign key value with no matching parent row.

    With ``strict``, any violation raises :class:`KeyViolationError`.
    """
    violations = union_all(
        _select_violations(key, _flag_foreign_key_violations(tables, key))
        for key in keys
    )
    if strict:
        _raise_on_violations(violations, "foreign key")
    return violations


def summarize_key_constraints(
    tables: Tables,
    primary_keys: Iterable[PrimaryKey],
    foreign_keys: Iterable[ForeignKey],
) -> DataFrame:
    """Return one row per constraint with total and violating row counts, and whether it holds."""

    def summarize(
        key: PrimaryKey | ForeignKey, key_type: str, flagged: DataFrame
    ) -> DataFrame:
        return flagged.agg(
            *_key_label_columns(key),
            F.lit(key_type).alias("key_type"),
            F.zeroifnull(F.sum("count")).alias("n_rows"),
            F.zeroifnull(F.sum(F.when(F.col("offends"), F.col("count")))).alias(
                "n_violations"
            ),
        )

    summaries = [
        summarize(key, "primary", _flag_primary_key_violations(tables, key))
        for key in primary_keys
    ]
    summaries += [
        summarize(key, "foreign", _flag_foreign_key_violations(tables, key))
        for key in foreign_keys
    ]
    return union_all(summaries).withColumn("holds", F.col("n_violations") == 0)


def _value_counts(tables: Tables, key: PrimaryKey | ForeignKey) -> DataFrame:
    return tables[key.table].groupBy(F.col(key.column).alias("value")).count()


def _flag_primary_key_violations(tables: Tables, key: PrimaryKey) -> DataFrame:
    is_violation = F.col("value").isNull() | (F.col("count") > 1)
    return _value_counts(tables, key).withColumn("offends", is_violation)


def _flag_foreign_key_violations(tables: Tables, key: ForeignKey) -> DataFrame:
    """Flag orphaned values, aggregating both sides first so that a hot key joins as one row."""
    parent_counts = _value_counts(tables, key.parent).withColumnRenamed(
        "count", "n_parents"
    )
    is_violation = F.col("value").isNotNull() & F.col("n_parents").isNull()
    return (
        _value_counts(tables, key)
        .join(parent_counts, "value", "left")
        .withColumn("offends", is_violation)
    )


def _key_label_columns(key: PrimaryKey | ForeignKey) -> list[Column]:
    return [
        F.lit(key.table).alias("table_name"),
        F.lit(key.column).alias("column_name"),
    ]


def _select_violations(key: PrimaryKey | ForeignKey, flagged: DataFrame) -> DataFrame:
    return flagged.filter("offends").select(
        *_key_label_columns(key),
        F.col("value").cast("string").alias("key_value"),
        F.col("count").alias("n_rows"),
    )


def _raise_on_violations(violations: DataFrame, key_type: str) -> None:
    if violation := violations.first():
        raise KeyViolationError(
            f"{key_type} {violation.table_name}.{violation.column_name} does not hold: "
            f"{violation.n_rows} row(s) have the value {violation.key_value!r}"
        )
