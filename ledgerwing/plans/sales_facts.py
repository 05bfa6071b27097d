"""Build a denormalized sales fact table for retail analysis, quarantining orphan order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerwing.functions.decimals import MONEY_TOTAL
from ledgerwing.operators.periods import get_covered_intervals
from ledgerwing.plans.editions import (
    prepare_snapshot,
    list_missing_tables,
    write_missing_tables,
)
from ledgerwing.retail.promotions import join_sales_to_periods, join_lines_to_periods
from ledgerwing.retail.shop import Shop, line_revenue, list_revenue, net_revenue
from ledgerwing.sources.schemas import RETAIL_TABLES
from ledgerwing.sources.scratch import materialize
from ledgerwing.sources.tables import read_raw_table


def load_sales_facts(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write each order line to a snapshot's ``sales`` or ``quarantine`` table and return the sales.

    A line whose order, product or customer does not exist is quarantined, with the first unmatched
    foreign key in ``missing_reference``. Each sale has its promotion count (``n_promotions``) and
    the id of the promotion with the largest discount, with ties broken by the smaller id. List,
    line and net revenue are not rounded.
    """
    snapshot = prepare_snapshot(spark, source, RETAIL_TABLES, target)
    shop = Shop.from_folder(spark, source)
    lines, is_orphan = (
        _flag_missing_references(shop),
        F.col("missing_reference").isNotNull(),
    )
    if list_missing_tables(snapshot, ["sales", "quarantine"]):
        lines = materialize(lines, "referenced-lines")
    orphans = lines.filter(is_orphan).select(*shop.lines.columns, "missing_reference")
    write_missing_tables(
        snapshot,
        {
            "sales": lambda: _build_sales_facts(shop, lines.filter(~is_orphan)),
            "quarantine": lambda: orphans,
        },
    )
    return read_raw_table(spark, snapshot.path, "sales")


def _flag_missing_references(shop: Shop) -> DataFrame:
    missing_reference = (
        F.when(F.col("has_order").isNull(), "order_id")
        .when(F.col("has_product").isNull(), "product_id")
        .when(F.col("has_customer").isNull(), "customer_id")
    )
    return shop.wide_lines.withColumn("missing_reference", missing_reference)


def _build_sales_facts(shop: Shop, lines: DataFrame) -> DataFrame:
    return join_lines_to_periods(
        shop, lines, _best_promotion_intervals(shop.promotions), "left"
    ).select(
        "order_item_id",
        "order_id",
        "order_date",
        "customer_id",
        "region",
        "product_id",
        "category",
        "quantity",
        F.zeroifnull("n_promotions").alias("n_promotions"),
        "promotion_id",
        list_revenue().cast(MONEY_TOTAL).alias("list_revenue"),
        line_revenue().cast(MONEY_TOTAL).alias("line_revenue"),
        net_revenue().cast(DecimalType(38, 4)).alias("net_revenue"),
    )


def _best_promotion_intervals(promotions: DataFrame) -> DataFrame:
    """Return the best promotion for each date interval with a constant set of active promotions.

    A product's intervals do not overlap, so each order line joins to at most one row.
    """
    intervals = get_covered_intervals(promotions, "product_id").toDF(
        "product_id", "order_date", "last_date", "n_promotions"
    )
    best_promotion_id = F.max_by(
        "promotion_id", F.struct("discount_percent", F.bitwise_not("promotion_id"))
    )
    return (
        join_sales_to_periods(intervals, promotions)
        .groupBy(intervals.columns)
        .agg(best_promotion_id)
        .toDF("product_id", "start_date", "end_date", "n_promotions", "promotion_id")
    )
