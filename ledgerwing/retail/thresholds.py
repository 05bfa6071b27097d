"""Business thresholds for the retail analyses."""

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

# Default report date for the named queries.
YEAR_END = dt.date(2025, 12, 31)


@dataclass(frozen=True)
class Thresholds:
    """Cutoffs for large orders, recency, loyalty, etc. The class attributes are the defaults."""

    large_order: Decimal = Decimal(1500)
    regional_target: Decimal = Decimal(150_000)
    recent_months: int = 6
    recent_revenue: Decimal = Decimal(1000)
    repeat_orders: int = 2
    high_discount: Decimal = Decimal("0.1")
    high_volume_units: int = 500
    many_categories: int = 3
    category_buyers: int = 40
    cross_sell_categories: tuple[str, ...] = ("Electronics", "Sports")
    top_products: int = 10
    top_customers: int = 5
    top_pairs: int = 10
