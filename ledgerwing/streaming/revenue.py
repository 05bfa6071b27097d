"""Incremental revenue aggregations over streams of orders, order lines and corrections."""

from decimal import Decimal
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.dates import month_start
from ledgerwing.functions.decimals import MONEY_TOTAL, money_or_zero
from ledgerwing.operators.ranks import latest_per_key
from ledgerwing.plans.order_feed import (
    PRECEDENCE_COLUMNS,
    QUARANTINE_SCHEMA,
    orders_to_feed_rows,
    validate_feed,
)
from ledgerwing.retail.promotions import join_sales_to_periods
from ledgerwing.retail.thresholds import Thresholds
from ledgerwing.sources.keyed import KeyedTable
from ledgerwing.sources.outputs import run_concurrently
from ledgerwing.sources.schemas import SCHEMAS
from ledgerwing.sources.scratch import materialized
from ledgerwing.sources.versioned import VersionedTable, id_bucket
from ledgerwing.streaming.job import StreamJob, update_running_totals


class RegionRevenue(StreamJob):
    """Aggregate order count, large order count and revenue by customer region and month."""

    def __init__(
        self, *args, large_order_threshold: Decimal = Thresholds.large_order, **kwargs
    ):
        super().__init__(*args, **kwargs)
        self._large_order = large_order_threshold

    @cached_property
    def totals(self) -> VersionedTable:
        return self._table(
            "totals",
            "region string, month date, n_orders long, num_large_orders long, "
            "total_revenue decimal(38,2)",
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _input(self) -> DataFrame:
        return self._stream("shop_orders").drop("order_id")

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        # Pre-aggregate to avoid join skew: a guest account contributes only one row per month.
        deltas_df = (
            batch_df.groupBy("customer_id", month_start("order_date").alias("month"))
            .agg(
                F.count("*").alias("n_orders"),
                F.count_if(F.col("total_amount") > self._large_order).alias(
                    "num_large_orders"
                ),
                F.sum("total_amount").alias("total_revenue"),
            )
            .join(self._fixed("customers"), "customer_id")
        )
        totals_df = update_running_totals(
            self.totals.read(before=version), deltas_df, ["region", "month"]
        )
        self.totals.replace(totals_df, version)


class PromotionRevenue(StreamJob):
    """Aggregate line count and list-price revenue by promotion from separate order and line streams.

    The join state holds each order's date and any lines that arrive before their order. Each order
    arrives only once, so a buffered line is matched once and need not be removed until its
    partition is compacted.
    """

    @cached_property
    def totals(self) -> VersionedTable:
        schema = "promotion_id long, n_lines long, promo_revenue decimal(38,2)"
        return self._table_by_id("totals", schema, "promotion_id")

    @cached_property
    def order_dates(self) -> VersionedTable:
        return self._table(
            "order_dates", "order_id long, order_date date", id_bucket("order_id")
        )

    @cached_property
    def waiting_lines(self) -> VersionedTable:
        schema = "order_id long, product_id long, quantity int"
        return self._table("waiting_lines", schema, id_bucket("order_id"))

    def still_waiting(
        self, lines_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Return the buffered lines whose order has not arrived yet."""
        matched_orders_df = self.order_dates.matching(lines_df, ["order_id"], before)
        return lines_df.join(matched_orders_df, "order_id", "left_anti")

    def result(self) -> DataFrame:
        return self.totals.read()

    def _input(self) -> DataFrame:
        """Union the order and line streams; only line rows have a non-null ``product_id``."""
        orders_df = self._stream("shop_orders").select("order_id", "order_date")
        lines_df = self._stream("order_items").select(self.waiting_lines.schema.names)
        lines_df = lines_df.dropna(subset=["order_id", "product_id"])
        return orders_df.unionByName(lines_df, allowMissingColumns=True)

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        is_line = F.col("product_id").isNotNull()
        with materialized(batch_df, "orders-and-lines") as batch_df:
            new_orders_df = batch_df.filter(~is_line).select(
                self.order_dates.schema.names
            )
            new_lines_df = batch_df.filter(is_line).select(
                self.waiting_lines.schema.names
            )
            orders_df = self.order_dates.matching(
                new_lines_df, ["order_id"], version
            ).union(new_orders_df)
            lines_df = self.waiting_lines.matching(
                new_orders_df, ["order_id"], version
            ).union(new_lines_df)

            def update_join_state() -> None:
                unmatched_lines_df = new_lines_df.join(
                    orders_df, "order_id", "left_anti"
                )
                filter_unmatched = partial(self.still_waiting, before=version)
                self.waiting_lines.append(unmatched_lines_df, version, filter_unmatched)
                self.order_dates.append(new_orders_df, version)

            update_totals = partial(
                self._count, lines_df.join(orders_df, "order_id"), version
            )
            run_concurrently(self.spark, [update_totals, update_join_state])

    def _count(self, dated_lines_df: DataFrame, version: int) -> None:
        daily_sales_df = dated_lines_df.groupBy("product_id", "order_date").agg(
            F.count("*").alias("n_lines"), F.sum("quantity").alias("units")
        )
        revenue = (F.col("units") * F.col("unit_price")).cast(MONEY_TOTAL)
        deltas_df = (
            join_sales_to_periods(daily_sales_df, self._fixed("promotions"))
            .groupBy("promotion_id", "product_id")
            .agg(F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units"))
            .join(self._fixed("products"), "product_id")
            .select("promotion_id", "n_lines", revenue.alias("promo_revenue"))
        )
        with materialized(deltas_df, "promotion-changes") as deltas_df:
            totals_df = self.totals.matching(
                deltas_df, ["promotion_id"], before=version
            )
            self.totals.append(
                update_running_totals(totals_df, deltas_df, ["promotion_id"]), version
            )


class CorrectedRevenue(StreamJob):
    """Aggregate order count and revenue by month as the feed inserts and corrects orders.

    When a version supersedes an order's current one, the old amount is retracted from its month
    and the new amount is added, so a micro-batch never re-aggregates unchanged orders.
    """

    @cached_property
    def totals(self) -> VersionedTable:
        return self._table(
            "totals", "month date, n_orders long, total_revenue decimal(38,2)"
        )

    @cached_property
    def order_versions(self) -> KeyedTable:
        return self._table_by_id("order_versions", SCHEMAS["order_feed"], "order_id")

    @cached_property
    def quarantine(self) -> VersionedTable:
        return self._table("quarantine", QUARANTINE_SCHEMA)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _prepare(self) -> None:
        if self.totals.next_version == 0:
            self.order_versions.replace(
                orders_to_feed_rows(self._fixed("shop_orders")), 0
            )
            self._book(_to_signed_deltas(self.order_versions.read(), +1), 0)

    def _input(self) -> DataFrame:
        return self._stream("order_feed")

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        valid_df, rejected_df = validate_feed(batch_df, self._fixed("customers"))
        find_upserts = partial(
            self.order_versions.improvements,
            precedence=PRECEDENCE_COLUMNS,
            before=version,
        )
        with (
            materialized(
                latest_per_key(valid_df, ["order_id"], PRECEDENCE_COLUMNS), "load"
            ) as latest_df,
            materialized(find_upserts(latest_df), "winning-versions") as upserts_df,
        ):
            superseded_df = upserts_df.filter(F.col("old").isNotNull()).select("old.*")
            deltas_df = _to_signed_deltas(upserts_df, +1).union(
                _to_signed_deltas(superseded_df, -1)
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self._book(deltas_df, version),
                    lambda: self.order_versions.append(upserts_df, version),
                    lambda: self.quarantine.append(rejected_df, version),
                ],
            )

    def _book(self, deltas_df: DataFrame, version: int) -> None:
        totals_df = update_running_totals(
            self.totals.read(before=version), deltas_df, ["month"]
        )
        self.totals.replace(totals_df.filter(F.col("n_orders") > 0), version)


def _to_signed_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    """Convert orders to monthly deltas: additions if ``sign`` is +1, retractions if it is -1."""
    return orders_df.select(
        month_start("order_date").alias("month"),
        F.lit(sign).alias("n_orders"),
        money_or_zero(F.col("total_amount") * sign).alias("total_revenue"),
    )
