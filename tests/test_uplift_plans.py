"""Test which DataFrames the promotion uplift query broadcasts."""

import re

from ledgerwing.models.queries import promotion_causal_uplift
from ledgerwing.sources import scratch
from tests.compare import explain_plan
from tests.tables import write_tables


def test_promoted_days_are_never_broadcast(spark, monkeypatch, tmp_path):
    plans = []
    original_write = scratch._write_to_new_folder

    def write_spy(df, purpose):
        plans.append(explain_plan(df))
        return original_write(df, purpose)

    monkeypatch.setattr(scratch, "_write_to_new_folder", write_spy)
    folder = write_tables(
        tmp_path,
        products=[(product,) for product in range(2000)],
        shop_orders=[(0, 1, "2024-01-01"), (1, 1, "2025-12-31")],
        order_items=[(n, n % 2, n // 2, 1, 10) for n in range(4000)],
        promotions=[(n, n, "2024-01-02", "2025-12-31") for n in range(20)],
    )
    result = promotion_causal_uplift(spark, folder)
    assert [row.observed_days for row in result.collect()] == [1] * 20
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", "\n".join(plans)
    )
    assert broadcast_inputs
    assert not [
        columns
        for columns in broadcast_inputs
        if "product_id" in columns and "order_date" in columns
    ]
