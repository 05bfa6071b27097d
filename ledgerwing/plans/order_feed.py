"""Upsert new and corrected orders into a working copy of the orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerwing.operators.joins import null_safe_anti_join
from ledgerwing.operators.ranks import latest_per_key
from ledgerwing.sources.files import Location
from ledgerwing.sources.keyed import KeyedTable
from ledgerwing.sources.outputs import run_concurrently
from ledgerwing.sources.schemas import SCHEMAS, build_schema
from ledgerwing.sources.scratch import materialized
from ledgerwing.sources.tables import read_table, validate_table_schemas
from ledgerwing.sources.versioned import VersionedTable, id_bucket

# Versions of an order are compared by these columns, in order. Original orders have a null
# received_at, so any version from the feed takes precedence.
PRECEDENCE_COLUMNS = ("received_at", "total_amount", "order_date", "customer_id")

QUARANTINE_SCHEMA = build_schema(*SCHEMAS["order_feed"], broken_key=StringType())


def validate_feed(feed: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into accepted and rejected rows; ``broken_key`` names the violated key."""
    known_customers = customers.select("customer_id", F.lit(True).alias("is_known"))
    is_orphan = F.col("customer_id").isNotNull() & F.col("is_known").isNull()
    broken_key = F.when(F.col("order_id").isNull(), "order_id").when(
        is_orphan, "customer_id"
    )
    validated = feed.join(known_customers, "customer_id", "left").select(
        *feed.columns, broken_key.alias("broken_key")
    )
    is_accepted = F.col("broken_key").isNull()
    return validated.filter(is_accepted).drop("broken_key"), validated.filter(
        ~is_accepted
    )


def orders_to_feed_rows(orders: DataFrame) -> DataFrame:
    """Convert original orders to the feed schema by adding a null ``received_at``."""
    return orders.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))


class OrderStore:
    """A working copy of the orders table, plus a quarantine for rejected feed rows.

    Each order records when its version was received, so merges are idempotent and independent of
    batch order. Each merge writes only the orders that it changes.
    """

    def __init__(self, spark: SparkSession, target: str):
        root = Location(spark, target)
        schema = build_schema(*SCHEMAS["order_feed"], status=StringType())
        self.orders = KeyedTable(
            root / "orders", schema, ["order_id"], id_bucket("order_id")
        )
        self.quarantine = VersionedTable(root / "quarantine", QUARANTINE_SCHEMA)

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the table with the original orders, unless it is already initialized."""
        if self.orders.next_version == 0:
            self.orders.replace(
                orders_to_feed_rows(orders).withColumn("status", F.lit("kept")), 0
            )

    def merge(self, feed: DataFrame, customers: DataFrame) -> None:
        """Upsert a feed batch, quarantining rows that would violate a key constraint."""
        accepted, rejected = validate_feed(feed, customers)
        run_concurrently(
            feed.sparkSession,
            [
                lambda: self._apply(accepted),
                lambda: self.quarantine.append(
                    null_safe_anti_join(rejected, self.quarantine.read())
                ),
            ],
        )

    def read(self) -> DataFrame:
        """Return each order's current version, with a ``status`` of kept, updated or inserted."""
        return self.orders.read().drop("received_at")

    def _apply(self, accepted: DataFrame) -> None:
        status = F.when(F.col("old.status") != "inserted", "updated").otherwise(
            "inserted"
        )
        with materialized(
            latest_per_key(accepted, ["order_id"], PRECEDENCE_COLUMNS), "load"
        ) as incoming:
            changes = self.orders.improvements(incoming, PRECEDENCE_COLUMNS)
            self.orders.append(changes.withColumn("status", status))


def merge_order_feed(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Upsert the order feed into the working copy at ``target`` and return the merged table."""
    validate_table_schemas(spark, source, ["shop_orders", "order_feed", "customers"])
    store = OrderStore(spark, target)
    store.start_from(read_table(spark, source, "shop_orders"))
    store.merge(
        read_table(spark, source, "order_feed"), read_table(spark, source, "customers")
    )
    return store.read()
