"""Tests for initial and incremental loads into the flight report store."""

from ledgerwing.plans.flight_reports import FlightReportStore
from ledgerwing.sources import versioned
from ledgerwing.sources.tables import read_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    collect_rows,
)
from tests.stops import stopping_before
from tests.tables import make_flight, make_df


def test_only_incremental_loads_are_staged_before_commit(
    spark, odd_folder, tmp_path, monkeypatch
):
    commits, original_publish = [], versioned.publish

    def spy_publish(df, destination, *partition_by):
        if destination.parent.path.endswith("reports"):
            commits.append((df.inputFiles(), explain_plan(df)))
        original_publish(df, destination, *partition_by)

    monkeypatch.setattr(versioned, "publish", spy_publish)
    batch_df = read_table(spark, odd_folder, "flights")
    store = FlightReportStore(spark, str(tmp_path))
    for _ in range(2):
        store.merge(batch_df)
        assert_matches_sql(store.read(), "flight_reports_upsert", odd_folder)
    (initial_files, initial_plan), (incremental_files, _) = commits
    assert initial_files == batch_df.inputFiles()
    assert initial_plan.count("ReadSchema") == 1 and "Join" not in initial_plan
    assert not set(incremental_files) & set(batch_df.inputFiles())


def test_retried_initial_load_handles_nulls_ties_and_duplicates(spark, tmp_path):
    # Synthetic reports: the latest supersedes an older one and ties on reported_at with one whose dest is null.
    latest = make_flight(None, None, None, reported_at="2025-01-16T00:00")
    superseded = [make_flight(), make_flight(dest=None, reported_at="2025-01-16T00:00")]
    other_airline = make_flight(airline="xx")
    rejected = [make_flight(airline=None)] * 2 + [make_flight(flight_date=None)]
    batch_df = make_df(
        spark, "flights", [latest, *superseded, latest, other_airline, *rejected]
    )

    FlightReportStore(spark, str(tmp_path)).merge(make_df(spark, "flights", []))
    with stopping_before("reports/0000000001"):
        FlightReportStore(spark, str(tmp_path)).merge(batch_df)
    store = FlightReportStore(spark, str(tmp_path))
    assert collect_rows(store.read()) == []
    store.merge(batch_df)
    assert_same_rows(
        store.read(), collect_rows(make_df(spark, "flights", [latest, other_airline]))
    )
    assert_same_rows(
        store.quarantine.read(), collect_rows(make_df(spark, "flights", rejected))
    )
