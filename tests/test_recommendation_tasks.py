"""Test how the recommendation workload is partitioned across Spark tasks."""

import random
import re

from ledgerwing.models import recommendations
from tests.compare import assert_same_rows, day, explain_plan, collect_rows
from tests.tables import make_shop


def test_repartitioning_by_candidate_count_preserves_recommendations(
    spark, monkeypatch
):
    rng = random.Random(0)
    lines = [
        (n, n % 10 * 5 + item) for n in range(600) for item in rng.sample(range(6), 3)
    ]
    shop = make_shop(
        spark,
        customers=[(customer,) for customer in range(40)],
        products=[(product,) for product in range(60)],
        shop_orders=[(n, rng.randrange(40), "2025-01-01") for n in range(600)],
        order_items=[(n, *line) for n, line in enumerate(lines)],
    )
    expected = collect_rows(recommendations.recommend_products(shop, day("2025-10-01")))
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(recommendations, "_PURCHASES_PER_PART", 4)
    result = recommendations.recommend_products(shop, day("2025-10-01"))
    (n_tasks,) = re.findall(
        r"\(customer_id#\w+, part#\w+, (\d+)\), REPARTITION", explain_plan(result)
    )
    assert int(n_tasks) > 16
    assert_same_rows(result, expected)
