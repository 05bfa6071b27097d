"""Alerts for customers who become repeat buyers."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.functions.dates import first_day_outside_lookback
from ledgerwing.operators.joins import broadcast_if_small, null_safe_anti_join
from ledgerwing.retail.thresholds import Thresholds
from ledgerwing.sources.outputs import run_concurrently
from ledgerwing.sources.scratch import materialized
from ledgerwing.sources.versioned import VersionedTable, id_bucket
from ledgerwing.streaming.job import StreamJob


def first_qualifying_day(
    daily_orders_df: DataFrame, months: int, more_than: int
) -> DataFrame:
    """Return each customer's first date with over ``more_than`` orders in the trailing ``months``.

    ``daily_orders_df`` holds ``n_orders`` per customer and date. Orders are added to a running
    count on their order date and subtracted on leaving the lookback window, avoiding a self-join.
    """
    expiry_date = first_day_outside_lookback(F.col("order_date"), months)
    entry_event = F.struct(
        F.col("order_date").alias("day"), F.col("n_orders").alias("change")
    )
    expiry_event = F.struct(
        expiry_date.alias("day"), (-F.col("n_orders")).alias("change")
    )
    rolling_count = F.sum("change").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    return (
        daily_orders_df.select(
            "customer_id", F.inline(F.array(entry_event, expiry_event))
        )
        .withColumn("num_orders", rolling_count)
        .filter(F.col("num_orders") > more_than)
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("qualified_on"),
            F.min_by("num_orders", "day").alias("num_orders"),
        )
    )


class LoyaltyAlerts(StreamJob):
    """Maintain one alert per customer who places over ``more_than`` orders within ``months``.

    A late-arriving order can only move an alert earlier or raise its count. Orders dated after a
    customer's alert are therefore dropped on arrival, which bounds the state per alerted customer.
    """

    def __init__(
        self,
        *args,
        months: int = Thresholds.recent_months,
        more_than: int = Thresholds.repeat_orders,
        **kwargs,
    ):
        super().__init__(*args, **kwargs)
        self._months = months
        self._more_than = more_than

    @cached_property
    def alerts(self) -> VersionedTable:
        schema = "customer_id long, qualified_on date, num_orders long"
        return self._table_by_id("alerts", schema, "customer_id")

    @cached_property
    def order_days(self) -> VersionedTable:
        schema = "customer_id long, order_date date, n_orders long"
        return self._table("order_days", schema, id_bucket("customer_id"))

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _input(self) -> DataFrame:
        return self._stream("shop_orders").select("customer_id", "order_date").dropna()

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        daily_df = batch_df.groupBy("customer_id", "order_date").agg(
            F.count("*").alias("n_orders")
        )
        with materialized(daily_df, "order-days") as daily_df:
            current_alerts_df = self.alerts.matching(
                daily_df, ["customer_id"], before=version
            )
            customer_ids_df = broadcast_if_small(daily_df.select("customer_id"))
            customers_df = self._fixed("customers").join(
                customer_ids_df, "customer_id", "left_semi"
            )
            incoming_df = (
                daily_df.join(customers_df, "customer_id", "left_semi")
                .join(current_alerts_df, "customer_id", "left")
                .filter(F.col("order_date") <= F.coalesce("qualified_on", "order_date"))
                .select(self.order_days.schema.names)
            )
            history_df = self.order_days.matching(
                daily_df, ["customer_id"], before=version
            )
            updated_alerts_df = first_qualifying_day(
                history_df.union(incoming_df), self._months, self._more_than
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self.alerts.append(
                        null_safe_anti_join(updated_alerts_df, current_alerts_df),
                        version,
                    ),
                    lambda: self.order_days.append(incoming_df, version),
                ],
            )
