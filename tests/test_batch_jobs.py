"""Test batch job outputs, idempotent reruns and recovery after a failure."""

from decimal import Decimal
from pathlib import Path

import pytest

from ledgerwing import cli
from ledgerwing.errors import InvalidClockTimeError, KeyViolationError
from ledgerwing.flights.queries import utc_mismatch_without_rollover
from ledgerwing.plans import duration_checks
from ledgerwing.plans.business_report import write_business_report
from ledgerwing.plans.flight_reports import FlightReportStore, merge_flight_reports
from ledgerwing.plans.flight_study import write_flight_study
from ledgerwing.plans.order_feed import OrderStore, merge_order_feed
from ledgerwing.plans.sales_facts import load_sales_facts
from ledgerwing.plans.schema_setup import set_up_retail_schema, write_bucketed_tables
from ledgerwing.plans.timeline_load import load_flight_timeline
from ledgerwing.plans.validated_load import load_validated_flights
from ledgerwing.quality.queries import foreign_key_audit, primary_key_audit
from ledgerwing.retail.promotions import (
    incremental_revenue,
    promotion_orders,
    promotion_revenue,
)
from ledgerwing.retail.shop import Shop
from ledgerwing.retail.thresholds import YEAR_END
from ledgerwing.sources.outputs import get_current_snapshot
from ledgerwing.sources.schemas import RETAIL_TABLES, SCHEMAS
from ledgerwing.sources.tables import read_raw_table, read_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    collect_rows,
    run_reference_sql,
)
from tests.odd_rows import generate_edge_case_tables
from tests.stops import stopping_before
from tests.tables import make_flight, make_df, count_last_commit_rows, write_tables


def list_data_files(folder) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def test_schema_setup_resumes_after_failure_without_rewriting_completed_tables(
    spark, odd_folder, tmp_path
):
    with stopping_before("order_items.parquet"):
        set_up_retail_schema(spark, odd_folder, str(tmp_path))
    committed_files = list_data_files(tmp_path / "customers.parquet")

    summary_df = set_up_retail_schema(spark, odd_folder, str(tmp_path))
    assert_matches_sql(summary_df, "retail_schema_setup", odd_folder)
    assert (
        committed_files
        and list_data_files(tmp_path / "customers.parquet") == committed_files
    )
    for name in RETAIL_TABLES:
        copied_df = read_raw_table(spark, str(tmp_path), name)
        assert copied_df.schema == SCHEMAS[name]
        assert_same_rows(
            copied_df, run_reference_sql(odd_folder, f"SELECT * FROM {name}")
        )


def test_strict_setup_reports_key_violation_in_copied_table(
    spark, odd_folder, empty_folder, tmp_path
):
    set_up_retail_schema(spark, odd_folder, str(tmp_path))
    with pytest.raises(KeyViolationError, match="foreign key order_items.product_id"):
        set_up_retail_schema(spark, empty_folder, str(tmp_path), strict=True)


def test_bucketed_tables_join_items_to_orders_without_shuffle(
    spark, odd_folder, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_bucketed_tables(spark, odd_folder, "retail", buckets=4)
    result_df = promotion_revenue(
        write_bucketed_tables(spark, odd_folder, "retail", buckets=4)
    )
    assert "hashpartitioning(order_id" not in explain_plan(result_df)
    assert_matches_sql(result_df, "promotion_revenue", odd_folder)


@pytest.mark.parametrize("audit", [primary_key_audit, foreign_key_audit])
def test_strict_audits_fail_only_on_key_violations(
    spark, odd_folder, empty_folder, audit
):
    assert collect_rows(audit(spark, empty_folder, strict=True)) == []
    with pytest.raises(KeyViolationError, match="does not hold"):
        audit(spark, odd_folder, strict=True)


def test_report_writes_each_result_once_despite_failure(spark, odd_folder, tmp_path):
    def run_report(report_date=YEAR_END):
        return write_business_report(
            spark, odd_folder, str(tmp_path), report_date=report_date
        )

    with stopping_before("top_products.parquet"):
        run_report()
    # Rerun on a later day without a date: the interrupted report resumes with its original report date.
    summary = collect_rows(run_report(None))
    files = list_data_files(tmp_path)
    assert collect_rows(run_report()) == summary and list_data_files(tmp_path) == files

    assert len(summary) == 28 and {row[1] for row in summary} == set(range(1, 21))
    for query_name, _, n_rows in summary:
        assert len(list(tmp_path.rglob(f"{query_name}.parquet"))) == 1
        stored_df = read_raw_table(
            spark, get_current_snapshot(spark, str(tmp_path)), query_name
        )
        assert len(assert_matches_sql(stored_df, query_name, odd_folder)) == n_rows


def test_queries_on_materialized_joins_do_not_rescan_order_tables(spark, odd_folder):
    shop = Shop.from_folder(spark, odd_folder).with_stored_joins()
    for query in (promotion_orders, promotion_revenue, incremental_revenue):
        assert not [
            file for file in query(shop).inputFiles() if "order" in Path(file).name
        ]


@pytest.mark.parametrize(
    "load, accepted, rejected",
    [
        (
            load_sales_facts,
            "purchases",
            "order_items ANTI JOIN purchases USING (order_item_id)",
        ),
        (
            load_flight_timeline,
            "current_flights",
            "flights WHERE flight_date || airline || flight_number || origin IS NULL",
        ),
    ],
)
def test_retried_load_does_not_duplicate_rows(
    spark, odd_folder, tmp_path, load, accepted, rejected
):
    with stopping_before("quarantine.parquet"):
        load(spark, odd_folder, str(tmp_path))
    stored_df = load(spark, odd_folder, str(tmp_path))
    quarantine_df = read_raw_table(
        spark, get_current_snapshot(spark, str(tmp_path)), "quarantine"
    )
    for df, from_clause in ((stored_df, accepted), (quarantine_df, rejected)):
        assert [(df.count(),)] == run_reference_sql(
            odd_folder, f"SELECT count(*) FROM {from_clause}"
        )


def test_incremental_merge_writes_only_changed_rows(spark, sample_folder, tmp_path):
    order_store = OrderStore(spark, str(tmp_path / "book"))
    order_store.start_from(read_table(spark, sample_folder, "shop_orders"))
    update_df = make_df(spark, "order_feed", [(5, None, None, 1, "2026-01-01")])
    for expected in (1, 0):
        order_store.merge(update_df, read_table(spark, sample_folder, "customers"))
        assert count_last_commit_rows(order_store.orders) == expected

    report_store = FlightReportStore(spark, str(tmp_path / "log"))
    report_store.merge(read_table(spark, sample_folder, "flights"))
    report_store.merge(make_df(spark, "flights", [make_flight()]))
    assert count_last_commit_rows(report_store.reports) == 1


def test_histogram_write_is_idempotent(spark, odd_folder, tmp_path):
    for _ in range(2):
        duration_checks.reconcile_utc_durations(
            spark, odd_folder, histogram_output=str(tmp_path)
        )
    stored_df = read_raw_table(
        spark, get_current_snapshot(spark, str(tmp_path)), "histogram"
    )
    assert_matches_sql(stored_df, "utc_diff_histogram", odd_folder)


def test_order_upsert_handles_out_of_order_and_replayed_batches(
    spark, odd_folder, tmp_path
):
    feed = generate_edge_case_tables()["order_feed"]
    customers_df = read_table(spark, odd_folder, "customers")
    for batch in (feed[150:], feed[:70], feed[60:160]):
        order_store = OrderStore(spark, str(tmp_path))
        order_store.start_from(read_table(spark, odd_folder, "shop_orders"))
        order_store.merge(make_df(spark, "order_feed", batch), customers_df)
    assert_matches_sql(order_store.read(), "order_feed_upsert", odd_folder)
    quarantined_rows = collect_rows(order_store.quarantine.read())

    replayed_df = merge_order_feed(spark, odd_folder, str(tmp_path))
    assert_matches_sql(replayed_df, "order_feed_upsert", odd_folder)
    assert_same_rows(
        OrderStore(spark, str(tmp_path)).quarantine.read(), quarantined_rows
    )


def test_failed_order_merge_preserves_previous_table_version(
    spark, odd_folder, tmp_path
):
    with stopping_before("orders/0000000001"):
        merge_order_feed(spark, odd_folder, str(tmp_path))
    original_rows = run_reference_sql(odd_folder, "SELECT *, 'kept' FROM shop_orders")
    assert_same_rows(OrderStore(spark, str(tmp_path)).read(), original_rows)

    merged_df = merge_order_feed(spark, odd_folder, str(tmp_path))
    assert_matches_sql(merged_df, "order_feed_upsert", odd_folder)
    rejected_rows = run_reference_sql(
        odd_folder,
        "SELECT *, if(order_id IS NULL, 'order_id', 'customer_id') FROM order_feed"
        " WHERE order_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers)",
    )
    assert_same_rows(OrderStore(spark, str(tmp_path)).quarantine.read(), rejected_rows)


def test_late_arriving_flight_reports_do_not_overwrite_newer_ones(
    spark, odd_folder, tmp_path
):
    newest_first = sorted(
        generate_edge_case_tables()["flights"],
        key=lambda report: report[-1],
        reverse=True,
    )
    FlightReportStore(spark, str(tmp_path)).merge(
        make_df(spark, "flights", newest_first[:700])
    )
    older_df = make_df(spark, "flights", newest_first[700:])
    with stopping_before("reports/0000000001"):
        FlightReportStore(spark, str(tmp_path)).merge(older_df)
    report_store = FlightReportStore(spark, str(tmp_path))
    report_store.merge(older_df)
    assert_matches_sql(report_store.read(), "flight_reports_upsert", odd_folder)
    quarantined_rows = collect_rows(report_store.quarantine.read())
    assert set(quarantined_rows) == {
        report for report in newest_first if None in report[:4]
    }

    replayed_df = merge_flight_reports(spark, odd_folder, str(tmp_path))
    assert_matches_sql(replayed_df, "flight_reports_upsert", odd_folder)
    assert_same_rows(
        FlightReportStore(spark, str(tmp_path)).quarantine.read(), quarantined_rows
    )


def test_validated_load_accepts_or_quarantines_each_row_exactly_once(
    spark, odd_folder, tmp_path
):
    with stopping_before("quarantine.parquet"):
        load_validated_flights(spark, odd_folder, str(tmp_path))
    for _ in range(2):
        counts_df = load_validated_flights(spark, odd_folder, str(tmp_path))
        assert_matches_sql(counts_df, "flights_validated_load", odd_folder)

    snapshot = get_current_snapshot(spark, str(tmp_path))
    accepted_df = read_raw_table(spark, snapshot, "flights")
    assert accepted_df.schema == SCHEMAS["flights"]
    combined_df = accepted_df.union(
        read_raw_table(spark, snapshot, "quarantine").drop("outcome")
    )
    assert_same_rows(
        combined_df, run_reference_sql(odd_folder, "SELECT * FROM flights")
    )


def test_validated_load_picks_up_source_changes(spark, tmp_path):
    airports = [("AAA", None, 0), ("BBB", None, 0)]
    for count in (1, 2):
        source = write_tables(
            tmp_path / "source", flights=[make_flight()] * count, airports=airports
        )
        counts_df = load_validated_flights(spark, source, str(tmp_path / "target"))
        assert collect_rows(counts_df.drop("month")) == [("accepted", count)]


def test_local_audit_creates_view_with_preview(spark, odd_folder):
    result = duration_checks.audit_local_durations(
        spark, odd_folder, tolerance_seconds=2**40
    )
    assert ("dep_time", "int") in result.source_columns and len(
        result.source_columns
    ) == 13
    assert result.preview().count() == 10
    total = spark.sql(f"SELECT flight_duration FROM {result.view}").count()
    assert [row[1:4] for row in collect_rows(result.summary)] == [
        (total, 0, Decimal(0))
    ] * 2


def test_reconciliation_creates_nested_views_and_returns_histogram(spark, odd_folder):
    result = duration_checks.reconcile_utc_durations(spark, odd_folder)
    histogram = assert_matches_sql(result.histogram, "utc_diff_histogram", odd_folder)
    assert sum(count for _, count in histogram) == result.summary.first().total_flights
    [(query_plan,)] = collect_rows(
        spark.sql(f"EXPLAIN EXTENDED SELECT * FROM {result.view}")
    )
    assert duration_checks.UTC_TIMES_VIEW in query_plan


def test_standalone_utc_mismatch_query_leaves_no_views(spark, odd_folder):
    session = spark.newSession()
    tables_before = session.catalog.listTables()
    utc_mismatch_without_rollover(session, odd_folder).collect()
    assert session.catalog.listTables() == tables_before


@pytest.mark.parametrize(
    "check",
    [duration_checks.audit_local_durations, duration_checks.reconcile_utc_durations],
)
def test_strict_checks_fail_on_invalid_clock_time(
    spark, odd_folder, empty_folder, check
):
    check(spark, empty_folder, strict=True)
    with pytest.raises(InvalidClockTimeError):
        check(spark, odd_folder, strict=True)


class TestCommandLine:
    @pytest.fixture(autouse=True)
    def shared_session(self, spark, monkeypatch):
        monkeypatch.setattr(cli, "build_session", lambda: spark)

    def test_lists_queries(self, capsys):
        assert cli.main(["list"]) == 0
        assert "monthly_revenue: Total the order revenue" in capsys.readouterr().out

    def test_writes_query_result(self, spark, odd_folder, tmp_path):
        output = str(tmp_path / "result")
        assert (
            cli.main(
                ["query", "top_products", "--source", odd_folder, "--output", output]
            )
            == 0
        )
        assert_matches_sql(spark.read.parquet(output), "top_products", odd_folder)

    def test_runs_sql_on_source_tables(self, odd_folder, capsys):
        assert (
            cli.main(
                ["sql", "SELECT count(*) FROM order_items", "--source", odd_folder]
            )
            == 0
        )
        assert "2400" in capsys.readouterr().out

    def test_passes_thresholds_to_report(self, spark, odd_folder, tmp_path):
        path_args = ["--source", odd_folder, "--target", str(tmp_path)]
        assert cli.main(["business-report", *path_args, "--top-products", "3"]) == 0
        snapshot = get_current_snapshot(spark, str(tmp_path))
        assert read_raw_table(spark, snapshot, "top_products").count() == 3

    def test_runs_streaming_job(self, odd_folder, tmp_path, capsys):
        path_args = ["--source", odd_folder, "--target", str(tmp_path)]
        assert cli.main(["stream", "region-revenue", *path_args]) == 0
        assert "num_large_orders" in capsys.readouterr().out

    def test_reports_failed_check(self, odd_folder, capsys):
        assert cli.main(["reconcile-durations", "--source", odd_folder]) == 0
        assert (
            cli.main(["reconcile-durations", "--source", odd_folder, "--strict"]) == 1
        )
        captured = capsys.readouterr()
        assert (
            "percent_different" in captured.out
            and "impossible HHMM clock" in captured.err
        )
