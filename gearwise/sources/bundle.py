"""A lazily evaluated bundle of the raw, staged and shared frames of one source set."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gearwise.operators.orders import current_orders, order_totals, priced_lines
from gearwise.sources import staging
from gearwise.sources.readers import read_source

#: Rows of the order log whose orders one task joins with their lines.
ORDERS_PER_TASK = 100_000


class ShopSources:
    """Raw extracts under ``location`` and the staged frames built from them.

    Nothing is read until a frame is used; every frame is a lazy plan, so a
    query that touches three tables scans three tables.  ``raw`` frames can be
    replaced (for example by a batch of newly extracted rows) through
    :meth:`with_raw`.
    """

    def __init__(self, spark: SparkSession, location: str | None = None,
                 fmt: str = "parquet", raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._raw = dict(raw or {})

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.location is None:
                raise KeyError(f"no raw frame for {name}")
            self._raw[name] = read_source(self.spark, name, self.location, self.fmt)
        return self._raw[name]

    def with_raw(self, **frames: DataFrame) -> "ShopSources":
        merged = {name: self.raw(name) for name in self._raw}
        merged.update(frames)
        return ShopSources(self.spark, self.location, self.fmt, merged)

    def shared(self) -> "ShopSources":
        """The same sources with current orders and order totals computed once.

        Both frames are checkpointed into the shared checkpoint folder, so a job
        that builds several outputs from them reads them instead of re-deriving
        them per output, and a lost executor does not replay the order log.

        They are stored divided and sorted by order, so joins with them shuffle only
        the other side.  A task gets the orders of some ``ORDERS_PER_TASK`` log rows,
        however long the log is.
        """
        from gearwise.session import checkpoint_root, checkpointed_by
        checkpoint_root(self.spark)
        copy = ShopSources(self.spark, self.location, self.fmt, dict(self._raw))
        parts = self.order_parts()
        copy.__dict__["orders"] = checkpointed_by(self.orders, "order_id", parts)
        copy.__dict__["totals"] = checkpointed_by(self.totals, "order_id", parts)
        return copy

    def order_parts(self) -> int:
        """In how many parts tasks can hold the orders and their lines."""
        return self.order_log.count() // ORDERS_PER_TASK + 1

    @cached_property
    def brands(self) -> DataFrame:
        return staging.clean_brands(self.raw("shop_brands"))

    @cached_property
    def categories(self) -> DataFrame:
        return staging.clean_categories(self.raw("shop_categories"))

    @cached_property
    def customers(self) -> DataFrame:
        return staging.clean_customers(self.raw("shop_customers"))

    @cached_property
    def products(self) -> DataFrame:
        return staging.clean_products(self.raw("shop_products"))

    @cached_property
    def staffs(self) -> DataFrame:
        return staging.clean_staffs(self.raw("shop_staffs"))

    @cached_property
    def stocks(self) -> DataFrame:
        return staging.clean_stocks(self.raw("shop_stocks"))

    @cached_property
    def stores(self) -> DataFrame:
        return staging.clean_stores(self.raw("shop_stores"))

    @cached_property
    def order_log(self) -> DataFrame:
        """All staged order versions (the extract log)."""
        return staging.clean_orders(self.raw("shop_orders"))

    @cached_property
    def items(self) -> DataFrame:
        return staging.clean_order_items(self.raw("shop_order_items"))

    @cached_property
    def orders(self) -> DataFrame:
        """Current orders: latest extracted version per order_id."""
        return current_orders(self.order_log)

    @cached_property
    def lines(self) -> DataFrame:
        return priced_lines(self.items)

    @cached_property
    def totals(self) -> DataFrame:
        return order_totals(self.lines)


class StoredSources(ShopSources):
    """The same frames, read from a built warehouse instead of recomputed.

    Staged tables, current orders and order totals are read from their
    stored versions, so every table built after them shares one computation.
    """

    def __init__(self, spark: SparkSession, read_table):
        super().__init__(spark, None)
        self._read = read_table

    brands = cached_property(lambda self: self._read("stg_brands"))
    categories = cached_property(lambda self: self._read("stg_categories"))
    customers = cached_property(lambda self: self._read("stg_customers"))
    products = cached_property(lambda self: self._read("stg_products"))
    staffs = cached_property(lambda self: self._read("stg_staffs"))
    stocks = cached_property(lambda self: self._read("stg_stocks"))
    stores = cached_property(lambda self: self._read("stg_stores"))
    order_log = cached_property(lambda self: self._read("stg_orders"))
    items = cached_property(lambda self: self._read("stg_order_items"))
    orders = cached_property(lambda self: self._read("int_current_orders"))
    totals = cached_property(lambda self: self._read("int_order_totals"))
