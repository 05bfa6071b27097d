"""Batch and streaming readers for a directory containing one ``<table>.parquet`` per table."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.errors import SchemaMismatchError
from ledgerwing.sources.files import Location
from ledgerwing.sources.outputs import run_concurrently
from ledgerwing.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without triggering a Spark job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables with their declared schemas."""
    return {name: read_table(spark, folder, name) for name in names}


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files."""
    return spark.read.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register every table in ``folder`` as a temporary view and return the view names."""
    entries = Location(spark, folder).names()
    names = [
        entry.removesuffix(".parquet")
        for entry in entries
        if entry.endswith(".parquet")
    ]
    for name in names:
        read_raw_table(spark, folder, name).createOrReplaceTempView(f"`{name}`")
    return names


def validate_table_schemas(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> None:
    """Raise :class:`SchemaMismatchError` if a declared column is missing or has the wrong type.

    Spark fills a missing column with nulls, which a job would otherwise write out as valid data.
    """

    def validate_table(name: str) -> None:
        actual_types = dict(read_raw_table(spark, folder, name).dtypes)
        mismatches = [
            f"{field.name} should be {expected} but is {actual_types.get(field.name, 'missing')}"
            for field in SCHEMAS[name]
            if actual_types.get(field.name)
            != (expected := field.dataType.simpleString())
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"{table_path(folder, name)}: {'; '.join(mismatches)}"
            )

    run_concurrently(spark, [partial(validate_table, name) for name in names])


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream with the declared schema, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, name)
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = path.removesuffix("parquet") + "{parquet}"
    return reader.parquet(path)
