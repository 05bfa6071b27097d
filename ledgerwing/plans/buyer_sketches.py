"""Persisted monthly sketches for estimating distinct buyers over any range of months."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.retail.estimates import buyers_by_month, monthly_buyer_sketches
from ledgerwing.retail.shop import Shop
from ledgerwing.sources.files import Location
from ledgerwing.sources.outputs import (
    get_current_snapshot,
    commit_snapshot,
    open_snapshot,
    publish,
)
from ledgerwing.sources.tables import read_raw_table, table_path, validate_table_schemas

_INPUTS = ("customers", "products", "shop_orders", "order_items")
_TABLE = "buyer_sketches"


def store_buyer_sketches(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write a buyer sketch per category and month to ``target`` and return the estimated counts."""
    validate_table_schemas(spark, source, _INPUTS)
    snapshot = open_snapshot(
        Location(spark, target), [table_path(source, name) for name in _INPUTS]
    )
    sketches = monthly_buyer_sketches(Shop.from_folder(spark, source))
    publish(sketches, Location(spark, table_path(snapshot.path, _TABLE)))
    commit_snapshot(snapshot)
    return buyers_by_month(read_buyer_sketches(spark, target))


def read_buyer_sketches(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest sketches, for use with :func:`ledgerwing.retail.estimates.buyers_between`."""
    return read_raw_table(spark, get_current_snapshot(spark, target), _TABLE)
