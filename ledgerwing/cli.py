"""Command-line interface for the named queries, batch jobs and streaming jobs."""

import argparse
import dataclasses
import datetime as dt
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerwing.catalog import get_named_queries
from ledgerwing.errors import LedgerwingError
from ledgerwing.plans.business_report import write_business_report
from ledgerwing.plans.buyer_sketches import store_buyer_sketches
from ledgerwing.plans.duration_checks import (
    DurationCheckResult,
    audit_local_durations,
    reconcile_utc_durations,
    review_schedules,
)
from ledgerwing.plans.flight_reports import merge_flight_reports
from ledgerwing.plans.flight_study import write_flight_study
from ledgerwing.plans.order_feed import merge_order_feed
from ledgerwing.plans.sales_facts import load_sales_facts
from ledgerwing.plans.schema_setup import set_up_retail_schema
from ledgerwing.plans.timeline_load import load_flight_timeline
from ledgerwing.plans.validated_load import load_validated_flights
from ledgerwing.retail.thresholds import Thresholds
from ledgerwing.session import build_session, tune_shuffle_partitions
from ledgerwing.sources.tables import register_views
from ledgerwing.streaming.flights import DailyMismatchRate, FlightDedup
from ledgerwing.streaming.loyalty import LoyaltyAlerts
from ledgerwing.streaming.revenue import (
    CorrectedRevenue,
    PromotionRevenue,
    RegionRevenue,
)

STREAMS = {
    "region-revenue": RegionRevenue,
    "promotion-revenue": PromotionRevenue,
    "corrected-revenue": CorrectedRevenue,
    "loyalty-alerts": LoyaltyAlerts,
    "daily-mismatch-rate": DailyMismatchRate,
    "flight-dedup": FlightDedup,
}

_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    if job is None:
        for name, query in get_named_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0
    spark = build_session()
    if job is not _run_stream:
        tune_shuffle_partitions(spark, options["source"])
    try:
        _show(job(spark, **options))
    except (LedgerwingError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_query(
    spark: SparkSession, name: str, source: str, output: str | None = None
) -> DataFrame:
    """Run a named query and show its first rows, optionally writing the full result to Parquet."""
    result = get_named_queries()[name](spark, source)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)


def _run_sql(spark: SparkSession, statement: str, source: str) -> DataFrame:
    """Run a Spark SQL statement against the tables in the source directory."""
    register_views(spark, source)
    return spark.sql(statement)


def _run_report(
    spark: SparkSession,
    source: str,
    target: str,
    report_date: dt.date | None = None,
    **thresholds,
) -> DataFrame:
    """Run the twenty retail business queries and write their results."""
    return write_business_report(
        spark,
        source,
        target,
        report_date=report_date,
        thresholds=Thresholds(**thresholds),
    )


def _run_stream(
    spark: SparkSession, name: str, every: str | None = None, **settings
) -> DataFrame:
    """Run a streaming job on the available data, or until stopped if given a trigger interval."""
    job = STREAMS[name](spark, **settings)
    job.start(every).awaitTermination()
    return job.result()


def _show(result: DataFrame | DurationCheckResult) -> None:
    if isinstance(result, DurationCheckResult):
        for column, data_type in result.source_columns:
            print(f"{column}: {data_type}")
        result.preview().show(truncate=False)
        result.histogram.orderBy("num_flights", ascending=False).show()
        result = result.summary
    result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerwing", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(job=None)

    def add_command(
        name: str, job: Callable, *, requires_target: bool = False
    ) -> argparse.ArgumentParser:
        # Suppress omitted options so that each job's own defaults apply.
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source", required=True, help="folder with the input tables"
        )
        if requires_target:
            subparser.add_argument(
                "--target", required=True, help="folder for the job's tables"
            )
        return subparser

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--output", help="new Parquet directory for the whole result"
    )

    add_command("sql", _run_sql).add_argument("statement")

    setup_parser = add_command(
        "set-up-schema", set_up_retail_schema, requires_target=True
    )
    setup_parser.add_argument(
        "--strict", action="store_true", help="fail on a violated key"
    )

    report_parser = add_command("business-report", _run_report, requires_target=True)
    report_parser.add_argument(
        "--report-date", type=dt.date.fromisoformat, help="default: today"
    )
    for field in dataclasses.fields(Thresholds):
        is_list = isinstance(field.default, tuple)
        report_parser.add_argument(
            "--" + field.name.replace("_", "-"),
            type=(
                (lambda text: tuple(text.split(",")))
                if is_list
                else type(field.default)
            ),
            help=f"default: {','.join(field.default) if is_list else field.default}",
        )

    add_command("merge-orders", merge_order_feed, requires_target=True)
    add_command("buyer-sketches", store_buyer_sketches, requires_target=True)
    add_command("merge-flights", merge_flight_reports, requires_target=True)
    add_command("load-flights", load_validated_flights, requires_target=True)
    add_command("load-timeline", load_flight_timeline, requires_target=True)
    add_command("load-sales", load_sales_facts, requires_target=True)

    audit_parser = add_command("audit-durations", audit_local_durations)
    reconcile_parser = add_command("reconcile-durations", reconcile_utc_durations)
    reconcile_parser.add_argument(
        "--histogram-output", help="folder for editions of the histogram"
    )
    for check_parser in (audit_parser, reconcile_parser):
        check_parser.add_argument("--tolerance-seconds", type=int, help="default: 60")
        check_parser.add_argument(
            "--strict", action="store_true", help="fail on an impossible clock"
        )

    study_parser = add_command("flight-study", write_flight_study, requires_target=True)
    study_parser.add_argument("--tolerance-seconds", type=int, help="default: 60")
    for review_parser in (
        add_command("review-schedules", review_schedules),
        study_parser,
    ):
        review_parser.add_argument(
            "--month", type=int, choices=range(1, 13), help="default: 1"
        )
        review_parser.add_argument("--min-flights", type=int, help="default: 30")

    stream_parser = add_command("stream", _run_stream, requires_target=True)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='interval between batches, such as "1 minute"'
    )
    stream_parser.add_argument("--files-per-batch", type=int, help="default: 1000")
    return parser
