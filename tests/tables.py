"""Helpers for building small test tables from inline rows.

A row is a tuple in column order or a dict; omitted columns are null. Dates, timestamps
and decimals may be given as strings.
"""

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwing.retail.shop import Shop
from ledgerwing.sources.schemas import SCHEMAS
from ledgerwing.sources.tables import table_path
from ledgerwing.sources.versioned import VersionedTable


def make_df(spark: SparkSession, table_or_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from rows, using a declared table's schema or a DDL string."""
    schema = SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_shop(spark: SparkSession, **tables) -> Shop:
    return Shop(lambda name: make_df(spark, name, tables.get(name, [])))


def write_tables(folder: Path, **tables) -> str:
    """Write each table as one Parquet file and return the folder."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(SCHEMAS[name], rows), table_path(folder, name))
    return str(folder)


def append_batch_files(folder: Path, name: str, *batches) -> None:
    """Add one Parquet file per batch to a table's directory, with increasing modification times."""
    directory = Path(table_path(folder, name))
    directory.mkdir(parents=True, exist_ok=True)
    for rows in batches:
        file_index = len(list(directory.iterdir()))
        staging_path = directory / "_incoming"
        pq.write_table(_to_arrow_table(SCHEMAS[name], rows), staging_path)
        os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
        staging_path.rename(directory / f"load-{file_index}.parquet")


def count_last_commit_rows(table: VersionedTable) -> int:
    """Return the number of rows written by the table's latest commit."""
    latest_commit = max(Path(table.location.path).glob("0*"))
    return sum(
        pq.read_metadata(file).num_rows for file in latest_commit.rglob("part-*")
    )


def make_flight(
    dep_time=800, arr_time=900, actual_elapsed_time=60, **overrides
) -> dict:
    """Return a row for a completed flight from AAA to BBB, with optional column overrides."""
    return {
        "flight_date": "2025-01-15",
        "airline": "XX",
        "flight_number": 1,
        "origin": "AAA",
        "dest": "BBB",
        "dep_time": dep_time,
        "arr_time": arr_time,
        "actual_elapsed_time": actual_elapsed_time,
        "cancelled": 0,
        "diverted": 0,
        "reported_at": "2025-01-15T12:00",
        **overrides,
    }


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    columns = [
        [_value(row.get(field.name), field.type) for row in records]
        for field in arrow_schema
    ]
    return pa.table(columns, schema=arrow_schema)


def _value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return dt.date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return dt.datetime.fromisoformat(value)
    return value
