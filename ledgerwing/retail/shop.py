"""The five retail tables and the joins shared across analyses."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.sources.scratch import materialize
from ledgerwing.sources.tables import read_table


class Shop:
    """The retail tables, each loaded lazily by name.

    ``load`` can be any source of DataFrames, such as a JDBC reader. Each table's first column
    is assumed to be unique; foreign keys may be null or orphaned.
    """

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = load

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Shop":
        """Create a shop from a directory of Parquet tables."""
        return cls(partial(read_table, spark, folder))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Shop":
        """Create a shop from a database in the session catalog."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    @cached_property
    def customers(self) -> DataFrame:
        return self._load("customers")

    @cached_property
    def products(self) -> DataFrame:
        """The product catalog, with ``list_price`` distinguishing its price from a line's."""
        return self._load("products").withColumnRenamed("unit_price", "list_price")

    @cached_property
    def orders(self) -> DataFrame:
        return self._load("shop_orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self._load("order_items")

    @cached_property
    def promotions(self) -> DataFrame:
        return self._load("promotions")

    @cached_property
    def known_orders(self) -> DataFrame:
        """Orders inner-joined to customers."""
        return self.orders.join(self.customers, "customer_id")

    @cached_property
    def dated_lines(self) -> DataFrame:
        """Order lines inner-joined to orders."""
        return self.lines.join(self.orders, "order_id")

    @cached_property
    def purchases(self) -> DataFrame:
        """Order lines inner-joined to orders, customers and products.

        Customers are joined to orders first, so the lines, by far the largest table, are shuffled
        at most twice. Each join reads both sides from a shuffle, so it can split a skewed key.
        """
        orders = self.known_orders.select(
            "order_id", "order_date", "customer_id", "region"
        )
        return (
            self.lines.select("order_id", "product_id", "quantity", "unit_price")
            .join(orders, "order_id")
            .join(
                self.products.select("product_id", "category", "list_price"),
                "product_id",
            )
        )

    @cached_property
    def customer_lines(self) -> DataFrame:
        """Order lines inner-joined to orders that have a matching customer."""
        return self.lines.join(self.known_orders, "order_id")

    @cached_property
    def wide_lines(self) -> DataFrame:
        """All order lines, left-joined to their order, customer region and product.

        ``has_order``, ``has_customer`` and ``has_product`` are true or null.
        """
        matched = F.lit(True)
        customers = self.customers.select(
            "customer_id", "region", matched.alias("has_customer")
        )
        orders = self.orders.withColumn("has_order", matched).join(
            customers, "customer_id", "left"
        )
        products = self.products.drop("product_name").withColumn("has_product", matched)
        return self.lines.join(orders, "order_id", "left").join(
            products, "product_id", "left"
        )

    def with_stored_joins(self, unused: Sequence[str] = ()) -> "Shop":
        """Return a copy that materializes joins and shared transforms for reuse across analyses.

        The ``unused`` columns are dropped from the joins, so no analysis may read them from there.
        """
        shop = _MaterializingShop(self._load)
        wide_df = materialize(
            self.wide_lines.filter("has_order").drop(*unused), "wide-lines"
        )
        dated_cols, purchase_cols = (
            df.drop(*unused).columns for df in (self.dated_lines, self.purchases)
        )
        shop.dated_lines = wide_df.select(dated_cols)
        shop.customer_lines = wide_df.filter("has_customer").select(dated_cols)
        shop.purchases = wide_df.filter("has_customer AND has_product").select(
            purchase_cols
        )
        return shop

    def shared(
        self, transform: Callable[["Shop"], DataFrame], alone: DataFrame | None = None
    ) -> DataFrame:
        """Return the result of a transform shared by several analyses.

        ``alone`` is a cheaper substitute for this caller, used when the result is not materialized.
        """
        return transform(self) if alone is None else alone

    def stored(self, transform: Callable[["Shop"], DataFrame]) -> DataFrame:
        """Materialize a shared transform that even a single analysis reads repeatedly."""
        return materialize(transform(self), f"shared-{transform.__name__}")

    def per_customer(
        self, *aggregates: Column, where: Column | None = None
    ) -> DataFrame:
        """Aggregate orders per known customer and add the customer's columns.

        Orders are aggregated before the join, so a hot key such as a guest account is a single row.
        """
        orders = self.orders if where is None else self.orders.filter(where)
        return (
            orders.groupBy("customer_id")
            .agg(*aggregates)
            .join(self.customers, "customer_id")
        )

    def per_product(
        self,
        *aggregates: Column,
        where: Column | None = None,
        keep_unlisted: bool = False,
    ) -> DataFrame:
        """Aggregate order lines per catalog product and add the product's columns.

        Lines are aggregated before the join, so a hot key such as a best seller is a single row.
        ``keep_unlisted`` includes IDs missing from the catalog, with a null ``has_product``.
        """
        lines = self.lines if where is None else self.lines.filter(where)
        sales = lines.groupBy("product_id").agg(*aggregates)
        if not keep_unlisted:
            return sales.join(self.products, "product_id")
        return sales.join(
            self.products.withColumn("has_product", F.lit(True)), "product_id", "left"
        )


class _MaterializingShop(Shop):
    """A shop that materializes each shared transform on first use, in a thread-safe way."""

    def __init__(self, load: Callable[[str], DataFrame]):
        super().__init__(load)
        self._locks: dict[Callable, Lock] = {}
        self._stored: dict[Callable, DataFrame] = {}

    def shared(
        self, transform: Callable[[Shop], DataFrame], alone: DataFrame | None = None
    ) -> DataFrame:
        return self.stored(transform)

    def stored(self, transform: Callable[[Shop], DataFrame]) -> DataFrame:
        with self._locks.setdefault(transform, Lock()):
            if transform not in self._stored:
                self._stored[transform] = super().stored(transform)
            return self._stored[transform]


def list_revenue(units_col: str = "quantity") -> Column:
    """Return units times list price. The price is fixed per product, so units may be pre-summed."""
    return F.col(units_col) * F.col("list_price")


def line_revenue() -> Column:
    """Return a line's quantity times its selling price, before discount."""
    return F.col("quantity") * F.col("unit_price")


def net_revenue() -> Column:
    """Return line revenue after discount, treating a null discount as 0."""
    return line_revenue() * (1 - F.coalesce("discount", F.lit(0).cast("decimal(1,0)")))


def is_discounted() -> Column:
    """Return whether a line has a discount above 0; never null."""
    return F.coalesce(F.col("discount") > 0, F.lit(False))
