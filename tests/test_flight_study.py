"""Tests for scan reuse across the flight study's outputs."""

import pytest

from ledgerwing.flights import mismatches, times
from ledgerwing.operators.profile import exact_profile
from ledgerwing.plans import editions
from ledgerwing.plans.flight_study import write_flight_study
from ledgerwing.sources import scratch
from ledgerwing.sources.tables import read_table
from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.tables import make_flight, make_df

MAX_DURATION = 2**31 - 1

# Synthetic reports and airports; BBB is listed twice and CCC has no UTC offset.
AIRPORTS = [
    ("AAA", None, 0),
    ("BBB", None, 1),
    ("BBB", None, -5.5),
    ("CCC",),
    (None, None, 2),
]
REPORT_CASES = {
    "none": [],
    "one": [make_flight()],
    "equal": [make_flight(800, 900, 53)] * 3,
    "unknown": [make_flight(999)] * 2,
    "huge": [make_flight(800, 900, MAX_DURATION)] * 3
    + [make_flight(800, 900, -MAX_DURATION - 1)],
    "mixed": [
        *[make_flight(), make_flight(2330, 45, 74), make_flight(2400, 0, 0)] * 2,
        *[
            make_flight(800, 900, 120),
            make_flight(999),
            make_flight(None),
            make_flight(800, 900, None),
        ],
        *[
            make_flight(origin=None),
            make_flight(dest="CCC"),
            make_flight(dest="ZZZ"),
            make_flight(cancelled=None),
        ],
    ],
}


def test_nine_summaries_reuse_two_materialized_aggregates(
    spark, odd_folder, tmp_path, monkeypatch
):
    published_dfs, materialized_dfs = [], []
    original_publish = editions.publish
    original_write = scratch._write_to_new_folder

    def spy_publish(df, destination):
        published_dfs.append(df)
        original_publish(df, destination)

    def spy_write(df, purpose):
        materialized_dfs.append(df)
        return original_write(df, purpose)

    monkeypatch.setattr(editions, "publish", spy_publish)
    monkeypatch.setattr(scratch, "_write_to_new_folder", spy_write)
    [source_file] = read_table(spark, odd_folder, "flights").inputFiles()
    # The rerun skips outputs that are already published, so neither list grows.
    for _ in range(2):
        write_flight_study(spark, odd_folder, str(tmp_path))
        assert sum(source_file not in df.inputFiles() for df in published_dfs) == 9
        assert len(materialized_dfs) == 2


@pytest.mark.parametrize("reports", REPORT_CASES)
def test_preaggregation_preserves_summaries(spark, reports):
    flights = make_df(spark, "flights", REPORT_CASES[reports])
    airports = make_df(spark, "airports", AIRPORTS)
    local_df = times.compute_local_differences(flights)
    utc_df = times.compute_utc_differences(flights, airports)
    for differences, summarize in [
        (local_df, mismatches.duration_audit),
        (local_df, mismatches.paired_t_statistic),
        (utc_df, mismatches.mismatch_rate),
        (utc_df, mismatches.histogram),
        (utc_df, mismatches.overnight_count),
        (utc_df, mismatches.mismatch_causes),
    ]:
        assert_same_rows(
            summarize(mismatches.tally(differences)),
            collect_rows(summarize(differences)),
        )
    aggregates = mismatches.tally(local_df), mismatches.tally(utc_df)
    expected = collect_rows(mismatches.exact_match_rates(flights, airports))
    assert_same_rows(
        mismatches.exact_match_rates(flights, airports, aggregates), expected
    )


def test_profile_scans_once_per_column_type(spark, odd_folder):
    flights = read_table(spark, odd_folder, "flights")
    assert explain_plan(exact_profile({"flights": flights})).count("ReadSchema") == 5


def test_profile_reports_same_type_columns_separately_in_schema_order(spark):
    schema = "`a.b` int, value string, position int, count int"
    rows = [(1, "", 1), (1, "", 1), (None, None, 2)]
    tables = {"full": make_df(spark, schema, rows), "empty": make_df(spark, schema, [])}
    assert collect_rows(exact_profile(tables).drop("table_name", "data_type")) == [
        (1, "a.b", 3, 1, 1),
        (2, "value", 3, 1, 1),
        (3, "position", 3, 0, 2),
        (4, "count", 3, 3, 0),
        *(
            (position, name, 0, 0, 0)
            for position, name in enumerate(tables["empty"].columns, start=1)
        ),
    ]
