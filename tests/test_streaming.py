"""Test the streaming jobs across micro-batches, including late data, stops and restarts."""

import pytest

from ledgerwing.sources.files import Location
from ledgerwing.streaming.flights import DailyMismatchRate, FlightDedup
from ledgerwing.streaming.loyalty import LoyaltyAlerts
from ledgerwing.streaming.revenue import (
    CorrectedRevenue,
    PromotionRevenue,
    RegionRevenue,
)
from tests.compare import assert_same_rows, day, collect_rows
from tests.tables import (
    append_batch_files,
    make_flight,
    count_last_commit_rows,
    write_tables,
)

# Job name -> (job class, streaming source tables, output table).
JOBS = {
    "stream_region_revenue": (RegionRevenue, ["shop_orders"], "totals"),
    "stream_promotion_revenue": (
        PromotionRevenue,
        ["shop_orders", "order_items"],
        "totals",
    ),
    "stream_corrected_revenue": (CorrectedRevenue, ["order_feed"], "totals"),
    "stream_loyalty_alerts": (LoyaltyAlerts, ["shop_orders"], "alerts"),
    "stream_daily_mismatch_rate": (DailyMismatchRate, ["flights"], "rates"),
    "stream_flight_dedup": (FlightDedup, ["flights"], "reports"),
}


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source"


@pytest.fixture
def open_job(spark, source, tmp_path):
    return lambda job_cls: job_cls(
        spark, str(source), str(tmp_path / "target"), files_per_batch=1
    )


def test_unmatched_line_is_buffered_until_its_order_arrives(
    open_job, source, monkeypatch
):
    promotion = (7, 1, "2025-01-01", "2025-01-31")
    write_tables(source, products=[(1, "Toys", "Ball", 10)], promotions=[promotion])
    append_batch_files(source, "shop_orders", [(1, 1, "2025-01-05")])
    append_batch_files(source, "order_items", [(1, 2, 1, 3)])
    job = open_job(PromotionRevenue)
    assert collect_rows(job.catch_up()) == [] and collect_rows(
        job.waiting_lines.read()
    ) == [(2, 1, 3)]

    append_batch_files(source, "shop_orders", [(2, 1, "2025-01-06")])
    assert collect_rows(job.catch_up()) == [(7, 1, 30)]
    assert collect_rows(job.still_waiting(job.waiting_lines.read())) == []

    monkeypatch.setattr(job.waiting_lines, "_compact_after", 1)
    append_batch_files(source, "order_items", [(2, 1, 1, 1), (3, 9, 1, 5)])
    assert collect_rows(job.catch_up()) == [(7, 2, 40)]
    assert collect_rows(job.waiting_lines.read()) == [(9, 1, 5)]


@pytest.mark.parametrize(
    "job, table, row, written",
    [
        (
            LoyaltyAlerts,
            "shop_orders",
            (900, 5, "2025-01-01"),
            {"alerts": 1, "order_days": 1},
        ),
        (
            PromotionRevenue,
            "order_items",
            (-1, 5, 5, 1),
            {"totals": 1, "waiting_lines": 0},
        ),
        (
            CorrectedRevenue,
            "order_feed",
            (5, 5, None, 1, "2026-02-01"),
            {"order_versions": 1},
        ),
    ],
)
def test_single_row_batch_writes_only_changed_rows(
    open_job, source, job, table, row, written
):
    tables = {
        "customers": [(n,) for n in range(200)],
        "products": [(n, None, None, 1) for n in range(200)],
        "promotions": [(n, n, "2025-01-01", "2025-01-31") for n in range(200)],
        "shop_orders": [(n, n % 200, "2025-01-05") for n in range(600)],
        "order_items": [(n, n, n % 200, 1) for n in range(800)],
        "order_feed": [(n, 1, "2025-01-06", 1, "2026-01-01") for n in range(3)],
    }
    for name, rows in tables.items():
        append_batch_files(source, name, rows)
    job_instance = open_job(job)
    job_instance.catch_up()
    append_batch_files(source, table, [row])
    with pytest.MonkeyPatch.context() as patch:
        # In tables this small, Parquet footer overhead alone would trigger compaction.
        patch.setattr(Location, "size", lambda location: 0)
        job_instance.catch_up()
    assert {
        name: count_last_commit_rows(getattr(job_instance, name)) for name in written
    } == written


def test_correction_moves_order_to_another_month(open_job, source):
    write_tables(source, customers=[(1,)], shop_orders=[(1, 1, "2025-11-05", 100)])
    invalid_row = (1, 99, "2025-10-01", 1, "2026-03-01T00:00")
    append_batch_files(
        source,
        "order_feed",
        [(1, 1, "2025-12-05", 70, "2026-02-01T00:00"), invalid_row],
    )
    job = open_job(CorrectedRevenue)
    assert collect_rows(job.catch_up()) == [(day("2025-12-01"), 1, 70)]

    append_batch_files(
        source, "order_feed", [(1, 1, "2025-09-05", 5, "2026-01-01T00:00")]
    )
    assert collect_rows(job.catch_up()) == [(day("2025-12-01"), 1, 70)]
    assert collect_rows(job.quarantine.read().select("broken_key")) == [
        ("customer_id",)
    ]


def test_late_arriving_order_backdates_alert(open_job, source):
    write_tables(source, customers=[(1,)])
    job = open_job(LoyaltyAlerts)
    batches = [
        (["2025-02-28", "2025-08-31"], []),
        (["2025-09-01"], []),
        (["2025-10-01", "2025-12-01"], [(1, day("2025-10-01"), 3)]),
        (["2025-08-31", "2025-12-02"], [(1, day("2025-08-31"), 3)]),
        (["2025-08-31"], [(1, day("2025-08-31"), 4)]),
    ]
    for batch_id, (dates, expected_alerts) in enumerate(batches):
        append_batch_files(
            source,
            "shop_orders",
            [(batch_id * 10 + n, 1, date) for n, date in enumerate(dates)],
        )
        assert collect_rows(job.catch_up()) == expected_alerts


def test_running_job_drops_duplicates_and_keeps_corrections(open_job, source):
    append_batch_files(source, "flights", [make_flight(dest=None)] * 2)
    job = open_job(FlightDedup)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_rows(job.result()) == [(day("2025-01-15"), 1, 0)]
        correction = make_flight(dest=None, reported_at="2025-01-18T00:00")
        append_batch_files(source, "flights", [correction], [make_flight(dest=None)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [(day("2025-01-15"), 2, 1)])
