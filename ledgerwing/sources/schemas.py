"""Schemas, primary keys and foreign keys of the source tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerwing.functions.decimals import MONEY


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by nullable columns, in the order given."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


SCHEMAS = {
    "customers": build_schema(
        customer_id=LongType(),
        first_name=StringType(),
        last_name=StringType(),
        region=StringType(),
        signup_date=DateType(),
    ),
    "products": build_schema(
        product_id=LongType(),
        category=StringType(),
        product_name=StringType(),
        unit_price=MONEY,
    ),
    "shop_orders": build_schema(
        order_id=LongType(),
        customer_id=LongType(),
        order_date=DateType(),
        total_amount=MONEY,
    ),
    "order_items": build_schema(
        order_item_id=LongType(),
        order_id=LongType(),
        product_id=LongType(),
        quantity=IntegerType(),
        unit_price=MONEY,
        discount=DecimalType(4, 2),
    ),
    "promotions": build_schema(
        promotion_id=LongType(),
        product_id=LongType(),
        start_date=DateType(),
        end_date=DateType(),
        discount_percent=DecimalType(5, 2),
    ),
    "order_feed": build_schema(
        order_id=LongType(),
        customer_id=LongType(),
        order_date=DateType(),
        total_amount=MONEY,
        received_at=TimestampNTZType(),
    ),
    "flights": build_schema(
        flight_date=DateType(),
        airline=StringType(),
        flight_number=LongType(),
        origin=StringType(),
        dest=StringType(),
        sched_dep_time=IntegerType(),
        sched_arr_time=IntegerType(),
        dep_time=IntegerType(),
        arr_time=IntegerType(),
        actual_elapsed_time=IntegerType(),
        cancelled=IntegerType(),
        diverted=IntegerType(),
        reported_at=TimestampNTZType(),
    ),
    "airports": build_schema(
        faa=StringType(),
        airport_name=StringType(),
        tz=DoubleType(),
        tzone=StringType(),
    ),
}

RETAIL_TABLES = ("customers", "products", "shop_orders", "order_items", "promotions")
FLIGHT_TABLES = ("flights", "airports")

# The natural key of a flight. One flight can have multiple reports.
FLIGHT_KEY_COLUMNS = ("flight_date", "airline", "flight_number", "origin")


class PrimaryKey(NamedTuple):
    """A column whose values should be non-null and unique."""

    table: str
    column: str


class ForeignKey(NamedTuple):
    """A column whose non-null values should exist in the parent table's primary key."""

    table: str
    column: str
    parent: PrimaryKey


CUSTOMER_KEY = PrimaryKey("customers", "customer_id")
PRODUCT_KEY = PrimaryKey("products", "product_id")
ORDER_KEY = PrimaryKey("shop_orders", "order_id")
AIRPORT_KEY = PrimaryKey("airports", "faa")

RETAIL_PRIMARY_KEYS = (
    CUSTOMER_KEY,
    PRODUCT_KEY,
    ORDER_KEY,
    PrimaryKey("order_items", "order_item_id"),
    PrimaryKey("promotions", "promotion_id"),
)
RETAIL_FOREIGN_KEYS = (
    ForeignKey("shop_orders", "customer_id", CUSTOMER_KEY),
    ForeignKey("order_items", "order_id", ORDER_KEY),
    ForeignKey("order_items", "product_id", PRODUCT_KEY),
    ForeignKey("promotions", "product_id", PRODUCT_KEY),
)

# The order feed and airports do not guarantee uniqueness, but jobs treat these columns as keys.
PRIMARY_KEYS = (*RETAIL_PRIMARY_KEYS, PrimaryKey("order_feed", "order_id"), AIRPORT_KEY)
FOREIGN_KEYS = (
    *RETAIL_FOREIGN_KEYS,
    ForeignKey("flights", "origin", AIRPORT_KEY),
    ForeignKey("flights", "dest", AIRPORT_KEY),
)
