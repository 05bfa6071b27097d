"""Small synthetic test tables made up largely of edge cases.

They contain nulls in every nullable column, duplicate rows, orphaned foreign keys, ties, extreme
values and skew: one customer, order, product and route each account for about a third of their table.
"""

import datetime as dt
import random

INT_MAX = 2**31 - 1
MAX_AMOUNT = "9999999999.99"

_REGIONS = ["North", "North", "north", "North ", "", "Süd", "Süd"]
_CATEGORIES = [
    "Electronics",
    "Sports",
    "Sports",
    "sports",
    "Sports ",
    "Toys",
    "",
    "\U0001f9f8",
]
_ORDER_DATES = [
    "2024-02-29",
    "2024-08-28",
    "2024-08-29",
    "2024-08-31",
    "2024-12-31",
    "2025-01-01",
    "2025-02-28",
    "2025-03-01",
    "2025-06-29",
    "2025-06-30",
    "2025-07-01",
    "2025-09-30",
    "2025-10-01",
    "2025-12-31",
    "2026-01-01",
]
_FLIGHT_DATES = [
    "2024-01-31",
    "2024-10-05",
    "2024-10-27",
    "2024-11-02",
    "2024-11-03",
    "2025-01-01",
    "2025-01-15",
    "2025-01-31",
    "2025-03-08",
    "2025-03-09",
    "2025-03-30",
]
_AIRPORTS = [
    ("NYC", "East", -5.0, "America/New_York"),
    ("PHX", "Desert", -7.0, "America/Phoenix"),
    ("YYT", "Half", -3.5, "America/St_Johns"),
    ("KTM", "Quarter", 5.75, "Asia/Kathmandu"),
    ("ADL", "South", 9.5, "Australia/Adelaide"),
    ("CXI", "Date line", 14.0, "Pacific/Kiritimati"),
    ("LON", "Twice", 0.0, "Europe/London"),
    ("LON", "Twice", 0.0, "Europe/London"),
    ("TWO", "New", -8.0, "America/Los_Angeles"),
    ("TWO", "Old", -9.0, ""),
    ("NUL", "", None, "Pacific/Pago_Pago"),
    ("ODD", None, 1.01, "+01:00"),
    ("ODD", None, None, "europe/paris"),
    (None, "No code", -5.0, None),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def choose_or_null(*values):
        return maybe_null(rng.choice(values))

    def skewed_id(count: int):
        return maybe_null(1 if rng.random() < 0.33 else rng.randrange(-2, count + 3))

    def random_order_date():
        if rng.random() < 0.6:
            return choose_or_null(*_ORDER_DATES)
        return dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(730))

    def random_amount():
        if rng.random() < 0.005:
            return MAX_AMOUNT
        return choose_or_null(
            0, -20, "0.01", "19.99", 1500, "1500.01", rng.randrange(300_000) / 100
        )

    def make_order_item(order_item_id: int) -> tuple:
        order_id = skewed_id(300)
        is_correlated = rng.random() < 0.5 and order_id is not None and order_id != 1
        product_id = (
            order_id % 9 * 4 + rng.randrange(5) if is_correlated else skewed_id(100)
        )
        quantity = (
            INT_MAX if rng.random() < 0.003 else choose_or_null(1, 1, 2, 3, 0, -1, 40)
        )
        return (
            order_item_id,
            order_id,
            product_id,
            quantity,
            random_amount(),
            choose_or_null(0, 0, "0.05", "0.10", "0.15"),
        )

    def make_promotion(promotion_id: int) -> tuple:
        start = dt.date.fromisoformat(rng.choice(_ORDER_DATES))
        start -= dt.timedelta(rng.choice([0, 1, 9]))
        end = start + dt.timedelta(rng.choice([-1, 0, 0, 1, 8, 30, 89]))
        end = dt.date.max if rng.random() < 0.02 else end
        return (
            promotion_id,
            skewed_id(40),
            maybe_null(start),
            maybe_null(end),
            choose_or_null(5, 10),
        )

    def make_feed_row() -> tuple:
        received_at = dt.datetime(2026, 3, 8, rng.randrange(1, 4), 30)
        return (
            skewed_id(340),
            skewed_id(70),
            random_order_date(),
            random_amount(),
            received_at,
        )

    def to_noisy_hhmm(minutes: int):
        if rng.random() < 0.06:
            return choose_or_null(0, 2400, 999, 2430, -1, INT_MAX, -INT_MAX, None, None)
        return minutes % 1440 // 60 * 100 + minutes % 60

    utc_offsets = {
        code: round(60 * (tz or 0)) for code, _, tz, _ in reversed(_AIRPORTS) if code
    }
    utc_offsets |= {"NUL": -660, "ZZZ": 120, "nyc": -300, "NYC ": -300}

    def make_flight_report() -> tuple:
        origin, dest = (
            ("NYC", "PHX")
            if rng.random() < 0.33
            else rng.choices(list(utc_offsets), k=2)
        )
        flight_date = dt.date.fromisoformat(rng.choice(_FLIGHT_DATES))
        dep_minutes = rng.choice([90, 150, 1380, rng.randrange(1440)])
        arr_minutes = dep_minutes + 120 + utc_offsets[dest] - utc_offsets[origin]
        delay = rng.randrange(-5, 6)
        error = rng.choice([0, 0, 0, 0, 1, -1, 2]) + {3: -60, 10: 60}.get(
            flight_date.month, 0
        )
        elapsed = (
            choose_or_null(0, 999, -45, INT_MAX, -INT_MAX)
            if rng.random() < 0.06
            else 120 + delay
        )
        return (
            *map(
                maybe_null,
                (
                    flight_date,
                    rng.choice(["AA", "aa", "BB"]),
                    rng.randrange(9),
                    origin,
                    dest,
                ),
            ),
            *map(
                to_noisy_hhmm,
                (dep_minutes, arr_minutes, dep_minutes, arr_minutes + delay + error),
            ),
            elapsed,
            choose_or_null(*[0] * 30, 1, 2),
            choose_or_null(*[0] * 30, 1, -1),
            dt.datetime.combine(flight_date, dt.time(2, 30))
            + dt.timedelta(rng.randrange(5)),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        return rng.sample(rows, len(rows))

    return {
        "customers": [
            (
                n,
                choose_or_null("Ann", ""),
                choose_or_null("Lee"),
                choose_or_null(*_REGIONS),
                random_order_date(),
            )
            for n in range(-1, 70)
        ],
        "products": [
            (
                n,
                choose_or_null(*_CATEGORIES),
                choose_or_null("Ball", "ball", "Ａ", "\U0001f3c0"),
                random_amount(),
            )
            for n in (*range(-1, 100), *range(200, 206))
        ],
        "shop_orders": [
            (n, skewed_id(70), random_order_date(), random_amount())
            for n in range(-1, 300)
        ],
        "order_items": [make_order_item(n) for n in range(2400)],
        "promotions": [make_promotion(n) for n in range(150)],
        "order_feed": with_duplicates([make_feed_row() for _ in range(200)]),
        "flights": with_duplicates([make_flight_report() for _ in range(1500)]),
        "airports": list(_AIRPORTS),
    }
