"""Shared helpers for jobs that write multiple tables to a snapshot."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.operators.joins import union_all
from ledgerwing.sources.files import Location
from ledgerwing.sources.outputs import (
    commit_snapshot,
    is_published,
    open_snapshot,
    publish,
    run_concurrently,
)
from ledgerwing.sources.schemas import build_schema
from ledgerwing.sources.tables import table_path, validate_table_schemas


def prepare_snapshot(
    spark: SparkSession,
    source: str,
    inputs: Sequence[str],
    target: str,
    settings: str = "",
) -> Location:
    """Validate the input table schemas and open the snapshot for these inputs and settings."""
    validate_table_schemas(spark, source, inputs)
    paths = [table_path(source, name) for name in inputs]
    return open_snapshot(Location(spark, target), paths, settings)


def list_missing_tables(snapshot: Location, table_names: Iterable[str]) -> list[str]:
    """Return the names of the tables not yet published to the snapshot."""
    return [name for name in table_names if not is_published(_place(snapshot, name))]


def write_missing_tables(
    snapshot: Location, table_builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Compute and write the missing tables concurrently, then commit the snapshot."""

    def write_table(name: str) -> None:
        publish(table_builders[name](), _place(snapshot, name))

    run_concurrently(
        snapshot.spark,
        [
            partial(write_table, name)
            for name in list_missing_tables(snapshot, table_builders)
        ],
    )
    commit_snapshot(snapshot)


def count_answer_rows(
    snapshot: Location, label_by_table: Mapping[str, object], label_col: str
) -> DataFrame:
    """Return one row per table with its name (``answer``), label and row count (``n_rows``)."""
    return union_all(
        snapshot.spark.read.schema(build_schema())
        .parquet(_place(snapshot, name).path)
        .agg(
            F.lit(name).alias("answer"),
            F.lit(label).alias(label_col),
            F.count("*").alias("n_rows"),
        )
        for name, label in label_by_table.items()
    )


def _place(snapshot: Location, name: str) -> Location:
    return Location(snapshot.spark, table_path(snapshot.path, name))
