"""Example-based tests of the flight analyses, plus checks for those with no SQL equivalent."""

import datetime as dt
from collections import Counter
from itertools import product
from zoneinfo import ZoneInfo

import pytest

from ledgerwing.errors import InvalidClockTimeError
from ledgerwing.flights import (
    daylight,
    durations,
    mismatches,
    offsets,
    queries,
    times,
    zones,
)
from ledgerwing.flights.punctuality import compute_punctuality
from ledgerwing.flights.repairs import propose_duration_repairs
from ledgerwing.flights.routes import (
    find_dst_periods,
    find_duration_outliers,
    propose_scheduled_durations,
)
from ledgerwing.flights.timeline import build_flight_timeline
from tests.compare import assert_same_rows, day, collect_rows, run_reference_sql
from tests.tables import make_flight, make_df


def make_flights_df(spark, *reports):
    return make_df(spark, "flights", reports)


def make_airports_df(spark, **offsets_by_code):
    return make_df(
        spark, "airports", [(code, None, tz) for code, tz in offsets_by_code.items()]
    )


def test_local_durations_across_hour_and_midnight_boundaries(spark):
    cases = {
        (845, 930): (45, 45),
        (2200, 200): (-1200, 240),
        (2400, 100): (-1380, 60),
        (0, 2400): (1440, 1440),
        (999, 1200): (None, None),
    }
    result = durations.local_clock_durations(
        make_flights_df(spark, *(make_flight(*pair) for pair in cases))
    )
    assert collect_rows(result.select("raw_duration", "true_duration")) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "clocks, origin_tz, dest_tz, expected",
    [
        ((1800, 2100), -5, -8, (-1080, 360)),
        ((1000, 955), -5, -6, (55, 55)),
        ((800, 1230), -5, -3.5, (180, 180)),
        ((800, 1000), None, -5, (None, None)),
    ],
)
def test_utc_durations(spark, clocks, origin_tz, dest_tz, expected):
    airports = make_airports_df(spark, AAA=origin_tz, BBB=dest_tz)
    result = times.compute_utc_differences(
        make_flights_df(spark, make_flight(*clocks)), airports
    )
    assert collect_rows(result.select("signed_duration", "flight_duration")) == [
        expected
    ]


def test_one_minute_and_null_differences_are_not_mismatches(spark):
    reports = [make_flight(800, arrival, 60) for arrival in (901, 902, 999)] + [
        make_flight(diverted=1)
    ]
    differences = times.compute_local_differences(make_flights_df(spark, *reports))
    assert collect_rows(mismatches.mismatch_rate(differences))[0][:2] == (3, 1)
    assert collect_rows(mismatches.mismatch_rate(differences, tolerance_seconds=59))[0][
        :2
    ] == (3, 2)


def test_t_statistic_is_null_for_zero_variance(spark):
    differences = times.compute_local_differences(
        make_flights_df(spark, *[make_flight(800, 907, 60)] * 199)
    )
    assert collect_rows(mismatches.paired_t_statistic(differences))[0] == (
        False,
        199,
        7,
        0,
        None,
        198,
    )


def test_strict_mode_validates_only_operated_flights(spark):
    valid_df = make_flights_df(
        spark, make_flight(999, cancelled=1), make_flight(diverted=1)
    )
    assert durations.typed_flights(valid_df, strict=True).count() == 1
    with pytest.raises(InvalidClockTimeError, match="1275"):
        durations.typed_flights(
            make_flights_df(spark, make_flight(800, 1275)), strict=True
        )


def test_zoned_durations_across_dst_transitions_and_date_line(spark):
    new_york = "America/New_York"
    kiritimati = "Pacific/Kiritimati"
    pago_pago = "Pacific/Pago_Pago"
    cases = {
        ("2024-11-03", 130, 230, new_york, new_york): 120,
        ("2024-11-03", 145, 115, new_york, new_york): 1470,
        ("2025-03-09", 230, 400, new_york, new_york): 30,
        ("2025-03-08", 2400, 300, new_york, new_york): 120,
        ("2025-01-10", 105, 35, kiritimati, pago_pago): 30,
        ("2025-01-10", 5, 2335, kiritimati, pago_pago): 1470,
        ("2025-01-10", 2300, 200, pago_pago, kiritimati): 120,
        ("2025-07-01", 800, 900, "EST", new_york): 0,
        ("2025-01-10", 800, 900, "PST", new_york): None,
        ("2025-01-10", 800, 900, new_york, "Unknown/Zone"): None,
        (None, 800, 900, new_york, new_york): None,
    }
    reports = [
        make_flight(dep, arr, flight_date=date, origin=origin, dest=dest)
        for date, dep, arr, origin, dest in cases
    ]
    reports = [report | {"flight_number": n} for n, report in enumerate(reports)]
    airports = [
        (zone, None, None, zone)
        for zone in {zone for case in cases for zone in case[3:]}
    ]
    result = zones.compute_zoned_differences(
        make_flights_df(spark, *reports), make_df(spark, "airports", airports)
    )
    assert_same_rows(
        result.select("flight_number", "flight_duration"), enumerate(cases.values())
    )


@pytest.mark.parametrize(
    "zone, around",
    [
        ("Europe/London", "2024-10-27"),
        ("Australia/Lord_Howe", "2024-10-06"),
        ("Pacific/Apia", "2011-12-30"),
    ],
)
def test_zoned_durations_match_zoneinfo(spark, zone, around):
    def to_epoch_seconds(date: dt.date, days: int, hhmm: int) -> float:
        midnight = dt.datetime.combine(date, dt.time(), ZoneInfo(zone))
        return (
            midnight + dt.timedelta(days, hours=hhmm // 100, minutes=hhmm % 100)
        ).timestamp()

    clock_times = [0, 59, 100, 159, 200, 229, 230, 2359, 2400]
    cases = list(
        product(
            (day(around) + dt.timedelta(n) for n in range(-4, 4)),
            clock_times,
            clock_times,
        )
    )
    expected = []
    for date, dep, arr in cases:
        deltas = [
            to_epoch_seconds(date, days, arr) - to_epoch_seconds(date, 0, dep)
            for days in (-1, 0, 1, 2)
        ]
        expected.append(
            (date, dep, arr, int(min(delta for delta in deltas if delta >= 0)) // 60)
        )
    reports = [
        make_flight(dep, arr, flight_date=date, dest="AAA") for date, dep, arr in cases
    ]
    airports = make_df(spark, "airports", [("AAA", None, None, zone)])
    result = zones.compute_zoned_differences(make_flights_df(spark, *reports), airports)
    actual = result.select("flight_date", "dep_time", "arr_time", "flight_duration")
    assert_same_rows(actual, expected)


def test_offsets_propagate_along_routes_by_majority_vote(spark):
    reports = [
        *[make_flight(800, 1000, origin="AAA", dest="B")] * 2,
        make_flight(800, 1100, origin="AAA", dest="B"),
        make_flight(800, 830, origin="C", dest="B"),
        make_flight(800, 800, origin="C", dest="B"),
        make_flight(800, 2100, origin="C", dest="D"),
        make_flight(origin="X", dest="Y"),
        make_flight(origin="Z", dest="Z"),
    ]
    result = offsets.infer_missing_offsets(
        make_flights_df(spark, *reports), make_airports_df(spark, AAA=1)
    )
    unreachable = [(code, None, None, None) for code in "XY"]
    assert_same_rows(
        result, [("B", 120, 1, 2), ("C", 150, 2, 1), ("D", -570, 3, 1), *unreachable]
    )


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_offset_inference_matches_per_flight_majority_vote(spark, request, tables):
    folder = request.getfixturevalue(tables)
    offsets_sql = "SELECT faa, round(60 * min(tz))::INT FROM airports GROUP BY faa"
    known_offsets = dict(
        run_reference_sql(folder, f"{offsets_sql} HAVING count(DISTINCT tz) = 1")
    )
    edges = run_reference_sql(
        folder,
        "SELECT origin, dest, signed_diff_minutes AS step FROM local_flights "
        "WHERE origin <> dest AND step IS NOT NULL",
    )
    edges += [(dest, origin, -delta) for origin, dest, delta in edges]
    expected = {
        code: (code, None, None, None)
        for code, _, _ in edges
        if code not in known_offsets
    }
    for distance in range(1, len(expected) + 1):
        votes = Counter(
            (target, (known_offsets[source] + delta + 720) % 1440 - 720)
            for source, target, delta in edges
            if source in known_offsets and target not in known_offsets
        )
        for code, offset in sorted(votes, key=lambda vote: (-votes[vote], vote)):
            if code not in known_offsets:
                known_offsets[code] = offset
                expected[code] = (code, offset, distance, votes[code, offset])
    assert_same_rows(queries.airport_offset_inference(spark, folder), expected.values())


def test_dst_calendar_covers_all_airports_in_disconnected_networks(spark):
    # HUB, FAR and ISLE start DST on 11 March; SUN and COVE do not. FAR never shows a
    # mismatch and has no listed offset, and X and Y are missing from the airports table.
    reports = [make_flight(origin="X", dest="Y")]
    for day_of_month in range(1, 21):
        date = dt.date(2025, 3, day_of_month)
        arrival = 800 if day_of_month >= 11 else 900
        reports += [
            make_flight(800, arrival, flight_date=date, origin="HUB", dest="SUN"),
            make_flight(800, arrival, flight_date=date, origin="ISLE", dest="COVE"),
            make_flight(flight_date=date, origin="FAR", dest="HUB"),
        ]
    airports = make_airports_df(spark, HUB=0, FAR=None, SUN=0, ISLE=3, COVE=3)
    calendar = daylight.infer_dst_calendar(make_flights_df(spark, *reports), airports)
    standard_period = (day("2025-03-01"), day("2025-03-10"), 0, False)
    dst_period = (day("2025-03-11"), day("2025-03-20"), 60, True)
    assert_same_rows(
        calendar.drop("n_flights"),
        [
            (code, *period)
            for code in ("HUB", "FAR", "ISLE")
            for period in (standard_period, dst_period)
        ]
        + [
            (code, day("2025-03-01"), day("2025-03-20"), 0, False)
            for code in ("SUN", "COVE")
        ]
        + [(code, None, None, None, None) for code in "XY"],
    )


def test_dst_transition_is_detected_from_one_route_across_months_without_flights(spark):
    reports = [make_flight()] * 3 + [
        make_flight(800, 1000, flight_date="2025-07-01")
    ] * 3
    calendar = daylight.infer_dst_calendar(
        make_flights_df(spark, *reports), make_airports_df(spark, AAA=0, BBB=0)
    )
    dst_starts = calendar.filter("daylight_saving").select("faa", "first_date")
    assert collect_rows(dst_starts) == [("BBB", day("2025-07-01"))]


def test_offset_audit_flags_exactly_the_offsets_that_contradict_zoneinfo(
    spark, data_dir
):
    folder = str(data_dir / "sf0.1")
    airports_sql = (
        "SELECT faa, tz, tzone FROM airports JOIN pg_timezone_names() ON name = tzone"
    )
    incorrect_offsets = set()
    for code, hours, zone in run_reference_sql(
        folder, f"{airports_sql} WHERE tz IS NOT NULL"
    ):
        noon = dt.datetime(2025, 1, 15, 12, tzinfo=ZoneInfo(zone))
        if (
            standard_offset := (noon.utcoffset() - noon.dst())
            // dt.timedelta(minutes=1)
        ) != hours * 60:
            incorrect_offsets.add((code, round(hours * 60), standard_offset))
    assert len(incorrect_offsets) == 3
    assert {
        row[:3] for row in collect_rows(queries.airport_offset_audit(spark, folder))
    } == incorrect_offsets


def test_inferred_dst_calendar_agrees_with_zoneinfo(spark, sample_folder):
    valid_zones_sql = (
        "SELECT faa, tzone FROM airports JOIN pg_timezone_names() ON name = tzone"
    )
    zone_by_airport = dict(run_reference_sql(sample_folder, valid_zones_sql))
    confusion_matrix = Counter()
    periods = queries.dst_calendar_inference(spark, sample_folder).collect()
    served_airports = run_reference_sql(
        sample_folder, "SELECT origin FROM flights UNION SELECT dest FROM flights"
    )
    assert {period.faa for period in periods} == {
        code for (code,) in served_airports
    } - {None}
    for period in periods:
        if period.faa in zone_by_airport and period.first_date:
            zone = ZoneInfo(zone_by_airport[period.faa])
            noon = dt.datetime.combine(period.first_date, dt.time(12), zone)
            for offset in range((period.last_date - period.first_date).days + 1):
                confusion_matrix[
                    bool((noon + dt.timedelta(offset)).dst()), period.daylight_saving
                ] += 1
    for is_dst in (True, False):
        n_errors = confusion_matrix[is_dst, not is_dst] + confusion_matrix[is_dst, None]
        assert confusion_matrix[is_dst, is_dst] > max(10_000, 50 * n_errors)


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_review_sample_contains_up_to_ten_mismatches_per_airline(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    all_mismatches = run_reference_sql(
        folder,
        "SELECT airline, count(*) OVER (PARTITION BY airline), flight_date, flight_number, origin,"
        " dest, dep_time, arr_time, actual_elapsed_time, diff_minutes"
        " FROM utc_flights WHERE abs(diff_minutes) > 1",
    )
    sample = collect_rows(queries.mismatch_review_sample(spark, folder))
    assert Counter(sample) <= Counter(all_mismatches)
    assert Counter(row[0] for row in sample) == {
        row[0]: min(row[1], 10) for row in all_mismatches
    }


def make_airports_with_timezones(spark):
    """Return airports with AAA in New York, BBB in London and CCC listed in both time zones."""
    airport_zones = [
        ("AAA", "America/New_York"),
        ("AAA", "Nowhere"),
        ("BBB", "Europe/London"),
    ]
    airport_zones += [("CCC", "America/New_York"), ("CCC", "Europe/London")]
    return make_df(
        spark, "airports", [(code, None, None, zone) for code, zone in airport_zones]
    )


def test_residual_mismatches_are_counted_classified_and_repaired(spark):
    # Leaving New York at 8:00 in January and landing in London at 20:00 takes 420 minutes.
    reported_minutes = [420, 420, 421, 999, 0, -5, 1861, 3300, 425, 480, 100]
    reports = [make_flight(800, 2000, minutes) for minutes in reported_minutes] + [
        make_flight(800, 2300, 420)
    ]
    flights = make_flights_df(spark, *reports)
    airports = make_airports_with_timezones(spark).filter("tzone < 'N'")
    differences = zones.compute_zoned_differences(flights, airports)
    assert collect_rows(mismatches.mismatch_rate(differences)) == [(12, 9, 75)]
    assert_same_rows(
        mismatches.classify_residual_mismatches(differences).drop("percent"),
        [(cause, 2, True) for cause in ("default_value", "multi_day", "other")]
        + [(cause, 1, False) for cause in ("negative_elapsed", "rounding", "one_hour")],
    )
    repaired = propose_duration_repairs(flights, airports).select(
        "suspect", "repaired_minutes"
    )
    assert Counter(collect_rows(repaired)) == {
        ("elapsed_time", 420): 8,
        ("clocks", 420): 1,
    }


def test_mismatch_causes_with_and_without_rollover(spark):
    reports = [
        make_flight(),
        make_flight(800, 1000),
        make_flight(2330, 30),
        make_flight(999),
        make_flight(800, 915),
    ]
    flights = make_flights_df(spark, *reports)
    airports = make_airports_df(spark, AAA=0, BBB=0)
    causes = mismatches.mismatch_causes(
        times.compute_utc_differences(flights, airports)
    )
    assert_same_rows(
        causes.drop("percent"),
        [
            (False, cause, 1)
            for cause in ("match", "dst", "rollover", "missing", "other")
        ]
        + [
            (True, "match", 2),
            (True, "dst", 1),
            (True, "missing", 1),
            (True, "other", 1),
        ],
    )


def test_route_duration_proposal_and_outliers(spark):
    schedule = {"sched_dep_time": 800, "sched_arr_time": 900}
    elapsed_minutes = [50, 60, 62, 64, 66, 84, 500]
    flights = make_flights_df(
        spark,
        *(make_flight(800, 900, minutes, **schedule) for minutes in elapsed_minutes),
    )
    proposal = propose_scheduled_durations(
        flights, make_airports_df(spark, AAA=0, BBB=0), min_flights=7
    )
    assert_same_rows(
        proposal, [("AAA", "BBB", day("2025-01-01"), 7, 64, 486 / 7, 478 / 7)]
    )
    assert [row[-3:] for row in collect_rows(find_duration_outliers(flights, 7))] == [
        (500, 60, 84)
    ]


def test_route_dst_periods_span_days_without_flights(spark):
    arrivals = {1: 1000, 4: 1000, 5: 900, 6: 1000, 7: 800}
    reports = [
        make_flight(800, arrival, flight_date=f"2025-03-0{n}")
        for n, arrival in arrivals.items()
    ]
    rows = find_dst_periods(
        make_flights_df(spark, *reports), make_airports_df(spark, AAA=0, BBB=0)
    ).collect()
    periods = sorted(
        (row.first_date.day, row.last_date.day, row.shift_minutes) for row in rows
    )
    assert periods == [(1, 4, 60), (6, 6, 60), (7, 7, -60)]


def test_delays_wrap_around_midnight_and_use_latest_report(spark):
    schedule = {"sched_dep_time": 2350, "sched_arr_time": 50}
    reports = [
        make_flight(2350, 50, **schedule),
        make_flight(20, 115, **schedule, reported_at="2025-01-16T09:00"),
        make_flight(2340, 105, **schedule, flight_number=2),
        make_flight(**schedule, flight_number=3, cancelled=1),
    ]
    [row] = collect_rows(compute_punctuality(make_flights_df(spark, *reports)))
    assert row[3:] == (3, 1, 0, 2, 2, 1, 10, 20)


def test_timeline_infers_dates_across_dst_transition(spark):
    # DST ends in New York at 06:00 UTC on 3 November, so 1:30 local time is ambiguous.
    schedule = {
        "flight_date": "2024-11-02",
        "sched_dep_time": 2400,
        "sched_arr_time": 1100,
    }
    cases = [
        (
            make_flight(2330, 1030, 420),
            ["03 04:00", "03 11:00", "03 03:30", "03 10:30"],
        ),
        (
            make_flight(130, 1230, 1861),
            ["03 04:00", "03 11:00", "03 05:30", "04 12:30"],
        ),
        (
            make_flight(2159, 100, None),
            ["03 04:00", "03 11:00", "04 02:59", "05 01:00"],
        ),
        (make_flight(2200, 999), ["03 04:00", "03 11:00", "03 02:00", None]),
        (make_flight(0, diverted=1), ["03 04:00", "03 11:00", "03 04:00", None]),
        (make_flight(cancelled=None), ["03 04:00", "03 11:00", None, None]),
        (make_flight(0, dest="CCC"), ["03 04:00", None, "03 04:00", None]),
    ]
    reports = [
        report | schedule | {"flight_number": n} for n, (report, _) in enumerate(cases)
    ]
    rows = sorted(
        collect_rows(
            build_flight_timeline(
                make_flights_df(spark, *reports), make_airports_with_timezones(spark)
            )
        )
    )
    actual = [
        [timestamp and f"{timestamp:%d %H:%M}" for timestamp in row[5:]] for row in rows
    ]
    assert actual == [expected for _, expected in cases]
