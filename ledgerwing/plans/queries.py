"""Query entry points that run the batch jobs on a folder of tables.

Jobs that write tables get a new scratch directory in the cluster's shared storage. To persist
tables across runs, call the job directly with a target location.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.plans import (
    business_report,
    buyer_sketches,
    duration_checks,
    flight_reports,
    flight_study,
    order_feed,
    sales_facts,
    schema_setup,
    timeline_load,
    validated_load,
)
from ledgerwing.retail.thresholds import YEAR_END
from ledgerwing.sources.scratch import new_scratch_path


def retail_schema_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Create a working copy of the retail tables and check its nine key constraints."""
    return schema_setup.set_up_retail_schema(
        spark, folder, new_scratch_path(spark, "retail-schema")
    )


def retail_business_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the answers to the twenty business questions and return their row counts."""
    target = new_scratch_path(spark, "business-report")
    return business_report.write_business_report(
        spark, folder, target, report_date=YEAR_END
    )


def approx_category_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per category from persisted sketches."""
    return buyer_sketches.store_buyer_sketches(
        spark, folder, new_scratch_path(spark, "sketches")
    )


def order_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and corrected orders into a copy of the orders, enforcing key constraints."""
    return order_feed.merge_order_feed(
        spark, folder, new_scratch_path(spark, "order-book")
    )


def flight_reports_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert duplicate, late and corrected reports, keeping the latest report per flight."""
    return flight_reports.merge_flight_reports(
        spark, folder, new_scratch_path(spark, "flight-log")
    )


def flights_validated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted and rejected flight reports separately and count them by month and outcome."""
    return validated_load.load_validated_flights(
        spark, folder, new_scratch_path(spark, "flight-load")
    )


def sales_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write each order line with its customer, product, promotion and revenue."""
    return sales_facts.load_sales_facts(
        spark, folder, new_scratch_path(spark, "sales-facts")
    )


def flight_timeline_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write each flight with full UTC timestamps for its scheduled and actual times."""
    return timeline_load.load_flight_timeline(
        spark, folder, new_scratch_path(spark, "timeline")
    )


def flight_study_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the twenty tables of the flight-duration study and return their row counts."""
    return flight_study.write_flight_study(
        spark, folder, new_scratch_path(spark, "flight-study")
    )


def flight_duration_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rate, bias and spread of mismatches between local and reported durations."""
    return duration_checks.audit_local_durations(spark, folder).summary


def flight_utc_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mismatch rate after correcting for time zones and midnight rollover."""
    return duration_checks.reconcile_utc_durations(spark, folder).summary


def route_schedule_review(spark: SparkSession, folder: str) -> DataFrame:
    """Rank January's busy routes by how often they take longer than scheduled."""
    return duration_checks.review_schedules(spark, folder)
