"""Batch job that answers the twenty retail business questions and writes one table per answer."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.plans.editions import (
    count_answer_rows,
    prepare_snapshot,
    list_missing_tables,
    write_missing_tables,
)
from ledgerwing.retail import baskets, customers, products, promotions, revenue
from ledgerwing.retail.shop import Shop
from ledgerwing.retail.thresholds import Thresholds
from ledgerwing.sources.files import Location
from ledgerwing.sources.outputs import find_uncommitted_snapshot
from ledgerwing.sources.schemas import RETAIL_TABLES

_DATE_MARKER = "_as-of-"


class Answer:
    """An analysis function and its arguments, mapped to a numbered business question."""

    def __init__(
        self, question: int, analysis: Callable[..., DataFrame], *arguments: object
    ):
        self.question = question
        self.name = analysis.__name__
        self._analysis = analysis
        self._arguments = arguments

    def compute(self, shop: Shop) -> DataFrame:
        return self._analysis(shop, *self._arguments)


def build_answers(report_date: dt.date, thresholds: Thresholds) -> list[Answer]:
    """Return the report's answers in question order; a question can have several answers."""
    lookback_args = (report_date, thresholds.recent_months)
    return [
        Answer(1, customers.customers_per_region),
        Answer(2, revenue.avg_order_by_region),
        Answer(3, products.avg_price_by_category),
        Answer(3, products.avg_price_by_region_category),
        Answer(4, revenue.monthly_revenue),
        Answer(5, products.top_products, thresholds.top_products),
        Answer(6, customers.repeat_customers, *lookback_args, thresholds.repeat_orders),
        Answer(7, products.high_discount_categories, thresholds.high_discount),
        Answer(8, revenue.order_value_summary, thresholds.large_order),
        Answer(8, revenue.regions_over_target, thresholds.regional_target),
        Answer(8, revenue.large_orders_by_region, thresholds.large_order),
        Answer(9, customers.above_average_customers, thresholds.top_customers),
        Answer(10, products.orders_per_product),
        Answer(10, products.unsold_products),
        Answer(
            11,
            revenue.recent_category_region_revenue,
            *lookback_args,
            thresholds.recent_revenue,
        ),
        Answer(12, customers.multi_category_customers, thresholds.many_categories),
        Answer(13, products.category_volume_discounts, thresholds.high_volume_units),
        Answer(14, promotions.promotion_orders),
        Answer(14, promotions.top_promotion_spenders, thresholds.top_customers),
        Answer(15, promotions.promotion_revenue),
        Answer(15, products.discounted_vs_full_price),
        Answer(15, promotions.incremental_revenue),
        Answer(16, products.underperforming_promoted),
        Answer(17, revenue.order_value_growth),
        Answer(18, customers.bought_all_categories, thresholds.cross_sell_categories),
        Answer(18, baskets.product_pairs, thresholds.top_pairs),
        Answer(19, customers.category_penetration, thresholds.category_buyers),
        Answer(20, products.most_discounted_products),
    ]


def write_business_report(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    report_date: dt.date | None = None,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Write each answer as ``<answer>.parquet`` in a snapshot of ``target`` and return row counts.

    A rerun computes only the answers missing from its snapshot; changing the source files, date or
    thresholds starts a new snapshot. If ``report_date`` is omitted, an interrupted run resumes with
    its original date, and any other run uses today's date.
    """
    thresholds = thresholds or Thresholds()

    def prepare_snapshot_for_date(as_of_date: dt.date) -> Location:
        return prepare_snapshot(
            spark, source, RETAIL_TABLES, target, f"{as_of_date} {thresholds}"
        )

    report_date = report_date or _resolve_default_report_date(
        Location(spark, target), prepare_snapshot_for_date
    )
    snapshot = prepare_snapshot_for_date(report_date)
    (snapshot / f"{_DATE_MARKER}{report_date}").touch()
    answers = build_answers(report_date, thresholds)
    question_by_table = {answer.name: answer.question for answer in answers}
    shop = Shop.from_folder(spark, source)
    if list_missing_tables(snapshot, question_by_table):
        # Analyses of unit price and discount need no join to orders, so they read the lines directly.
        shop = shop.with_stored_joins(unused=("unit_price", "discount"))
    # Submit in reverse order because the later questions take the longest.
    write_missing_tables(
        snapshot,
        {answer.name: partial(answer.compute, shop) for answer in answers[::-1]},
    )
    return count_answer_rows(snapshot, question_by_table, "question")


def _resolve_default_report_date(
    target: Location, prepare_snapshot_for_date: Callable[[dt.date], Location]
) -> dt.date:
    uncommitted = find_uncommitted_snapshot(target)
    for name in uncommitted.names() if uncommitted else []:
        if name.startswith(_DATE_MARKER):
            as_of_date = dt.date.fromisoformat(name.removeprefix(_DATE_MARKER))
            if prepare_snapshot_for_date(as_of_date) == uncommitted:
                return as_of_date
    return dt.date.today()
