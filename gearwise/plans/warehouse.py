"""The whole warehouse: full build, incremental refresh and the declared data tests.

Tables are listed once, in dependency order, with their layer, how they are
built, how they are stored and how an incremental run loads them.  A full
build stores every table as a new version (growing facts as month
partitions); shared frames (staged sources, current orders, order totals) are
stored first and read back, so every later table reuses them instead of
recomputing them.  An incremental run recomputes each table from the new
sources and applies its load rule against what is stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwise.functions.columns import literal, with_audit
from gearwise.operators import incremental, quality
from gearwise.operators.orders import order_totals
from gearwise.plans import analytics, dimensions, inventory, loads, operations, reports, sales
from gearwise.session import shuffle_files_removed
from gearwise.sources.bundle import ShopSources, StoredSources
from gearwise.sources.tables import PartitionedTable, VersionedTable

Builder = Callable[[ShopSources, Callable[[str], DataFrame]], DataFrame]


@dataclass(frozen=True)
class Table:
    name: str
    layer: str
    build: Builder
    rule: str = "rebuild"            # rebuild | replace_by_key | append_after_watermark |
    keys: tuple[str, ...] = ()       # append_new_periods | append_new_or_changed | insert_new_keys
    partition_by: tuple[str, ...] = field(default_factory=tuple)
    needs: tuple[str, ...] = ()      # stored tables read besides the staged and shared ones

    @property
    def shared(self) -> bool:
        """Staged tables and the shared frames every later table reads."""
        return self.layer == "staging" or self.name.startswith("int_")


def _staged(attr: str) -> Builder:
    return lambda s, t: getattr(s, attr)


TABLES: list[Table] = [
    Table("stg_brands", "staging", _staged("brands")),
    Table("stg_categories", "staging", _staged("categories")),
    Table("stg_customers", "staging", _staged("customers")),
    Table("stg_products", "staging", _staged("products")),
    Table("stg_staffs", "staging", _staged("staffs")),
    Table("stg_stocks", "staging", _staged("stocks")),
    Table("stg_stores", "staging", _staged("stores")),
    Table("stg_orders", "staging", _staged("order_log")),
    Table("stg_order_items", "staging", _staged("items")),
    Table("int_current_orders", "intermediate", lambda s, t: loads.merge_current_orders(
        None, t("stg_orders")), needs=("stg_orders",)),
    Table("int_order_totals", "intermediate", lambda s, t: order_totals(s.lines),
          needs=("stg_order_items",)),
    Table("customer_orders", "intermediate",
          lambda s, t: sales.customer_orders(s.customers, s.orders, s.totals),
          "replace_by_key", ("customer_id",)),
    Table("product_performance", "intermediate",
          lambda s, t: sales.product_performance(s.products, s.brands, s.categories, s.lines,
                                                 s.orders), "replace_by_key", ("product_id",)),
    Table("product_profitability", "intermediate",
          lambda s, t: sales.product_profitability(s.products, s.brands, s.categories, s.lines,
                                                   s.orders), "replace_by_key", ("product_id",)),
    Table("store_performance", "intermediate",
          lambda s, t: sales.store_performance(s.stores, s.orders, s.totals),
          "replace_by_key", ("store_id",)),
    Table("monthly_store_trends", "intermediate",
          lambda s, t: sales.monthly_store_trends(s.orders, s.stores, s.totals),
          "replace_by_key", ("year_month",)),
    Table("category_revenue", "intermediate",
          lambda s, t: sales.category_revenue(s.categories, s.products, s.lines, s.orders,
                                              s.stocks),
          "replace_by_key", ("category_id", "store_id", "year_month")),
    Table("product_stock", "intermediate",
          lambda s, t: inventory.product_stock(s.products, s.brands, s.categories, s.stocks),
          "replace_by_key", ("product_id",)),
    Table("low_stock_alerts", "intermediate",
          lambda s, t: inventory.low_stock_alerts(s.stocks, s.stores, s.products, s.brands,
                                                  s.categories),
          "replace_by_key", ("store_id", "product_id")),
    Table("stock_optimization", "intermediate",
          lambda s, t: inventory.stock_optimization(s.stocks, s.stores, s.products, s.lines,
                                                    s.orders),
          "replace_by_key", ("store_id", "product_id")),
    Table("order_fulfillment", "intermediate",
          lambda s, t: operations.order_fulfillment(s.orders, s.customers, s.staffs, s.stores,
                                                    s.totals),
          "replace_by_key", ("order_id",)),
    Table("staff_performance", "intermediate",
          lambda s, t: operations.staff_performance(s.staffs, s.stores, s.orders, s.totals),
          "replace_by_key", ("staff_id",)),
    Table("staff_revenue_ranking", "intermediate",
          lambda s, t: operations.staff_revenue_ranking(s.staffs, s.stores, s.orders, s.totals),
          "replace_by_key", ("staff_id",)),
    Table("dim_customers", "dimension",
          lambda s, t: dimensions.dim_customers(t("customer_orders")),
          needs=("customer_orders",)),
    Table("dim_products", "dimension",
          lambda s, t: dimensions.dim_products(s.products, s.brands, s.categories)),
    Table("dim_stores", "dimension", lambda s, t: dimensions.dim_stores(s.stores)),
    Table("dim_staff", "dimension", lambda s, t: dimensions.dim_staff(s.staffs, s.stores)),
    Table("dim_time", "dimension", lambda s, t: dimensions.dim_time(s.spark)),
    Table("fct_sales", "fact", lambda s, t: sales.fct_sales(s.lines, s.orders),
          "append_after_watermark", ("order_date",), ("order_year_month",)),
    Table("fct_sales_trends", "fact",
          lambda s, t: reports.fct_sales_trends(t("monthly_store_trends")),
          "append_new_periods", ("year_month",), ("year_month",), ("monthly_store_trends",)),
    Table("fct_category_performance", "fact",
          lambda s, t: reports.fct_category_performance(sales.category_revenue_groups(
              s.categories, s.products, s.lines, s.orders, s.stocks))),
    Table("fct_product_profitability", "fact",
          lambda s, t: reports.fct_product_profitability(t("product_profitability")),
          needs=("product_profitability",)),
    Table("fct_inventory", "fact",
          lambda s, t: inventory.fct_inventory(t("stock_optimization"), s.products),
          needs=("stock_optimization",)),
    Table("fct_stock_alerts", "fact",
          lambda s, t: inventory.fct_stock_alerts(t("low_stock_alerts")),
          needs=("low_stock_alerts",)),
    Table("fct_operations_performance", "fact",
          lambda s, t: operations.fct_operations_performance(
              t("order_fulfillment"), t("staff_performance"), t("staff_revenue_ranking")),
          needs=("order_fulfillment", "staff_performance", "staff_revenue_ranking")),
    Table("fct_staff_performance", "fact",
          lambda s, t: operations.fct_staff_performance(t("staff_performance")),
          needs=("staff_performance",)),
    Table("rpt_sales_summary", "report",
          lambda s, t: sales.rpt_sales_summary(s.orders, s.lines, s.stores, s.products,
                                               s.brands, s.categories),
          "append_new_periods", ("year_month",), ("year_month",)),
    Table("rpt_category_growth", "report",
          lambda s, t: sales.rpt_category_growth(s.orders, s.lines, s.products, s.brands,
                                                 s.categories)),
    Table("rpt_customer_ltv", "report",
          lambda s, t: reports.rpt_customer_ltv(t("dim_customers")),
          "append_new_or_changed", ("customer_id", "last_order_date"), needs=("dim_customers",)),
    Table("rpt_inventory_status", "report",
          lambda s, t: inventory.rpt_inventory_status(s.stocks, s.stores, s.products, s.brands,
                                                      s.categories, s.lines, s.orders),
          "insert_new_keys", ("store_name", "product_name")),
    Table("on_time_rate", "report",
          lambda s, t: analytics.on_time_rate(t("order_fulfillment")),
          needs=("order_fulfillment",)),
]
TABLE_BY_NAME = {t.name: t for t in TABLES}
MART_LAYERS = ("dimension", "fact", "report")


def _built(table: Table, src: ShopSources, read, run_ts: dt.datetime) -> DataFrame:
    """Build a table; stored marts (except the calendar) carry the audit columns."""
    df = table.build(src, read)
    if table.layer in MART_LAYERS and table.name != "dim_time":
        df = with_audit(df, run_ts)
    return df


# Staged extracts that only grow, rules that only add rows, and the table merged order by order.
LOGS = ("stg_orders", "stg_order_items")
APPENDED = ("append_new_or_changed", "insert_new_keys")
CURRENT_ORDERS = "int_current_orders"


class Warehouse:
    """Stored tables under one root folder: versioned tables and month-partitioned facts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._stores: dict[str, object] = {}
        self._sources: StoredSources | None = None

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _store(self, table: Table):
        if table.name not in self._stores:
            path = self._path(table.name)
            if table.name == CURRENT_ORDERS:
                store = loads.current_orders_table(self.spark, path)
            elif table.name in LOGS or table.partition_by or table.rule in APPENDED:
                store = PartitionedTable(self.spark, path, list(table.partition_by))
            else:
                store = VersionedTable(self.spark, path)
            self._stores[table.name] = store
        return self._stores[table.name]

    def read(self, name: str) -> DataFrame:
        df = self._store(TABLE_BY_NAME[name]).read()
        if df is None:
            raise KeyError(f"table {name} has not been built")
        return df

    def sources(self) -> StoredSources:
        """Stored staged tables and shared frames; rebuilt after those tables change."""
        if self._sources is None:
            self._sources = StoredSources(self.spark, self.read)
        return self._sources

    def write_new(self, table: Table, df: DataFrame) -> None:
        if table.shared:
            self._sources = None
        store = self._store(table)
        if isinstance(store, PartitionedTable):
            if store.exists():
                store.overwrite_all(df)
            else:
                store.append(df)
        else:
            store.write(df)

    def count(self, name: str) -> int:
        return self.read(name).count()


def _summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, layer string, load_rule string, "
                                       "rows_before bigint, rows_after bigint")


# Concurrent table builds, as many as the project's build threads.
BUILD_THREADS = 4
SHARED_NAMES = tuple(t.name for t in TABLES if t.shared)


def _dependencies(table: Table) -> set[str]:
    deps = set(table.needs)
    if not table.shared:
        deps |= set(SHARED_NAMES)
    return deps


def _run_in_order(step: Callable[[Table], tuple], threads: int) -> list[tuple]:
    """Run ``step`` for every table once all tables it reads are done; independent
    tables run as concurrent Spark jobs."""
    done: dict[str, tuple] = {}
    pending = list(TABLES)
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        running = {}
        while pending or running:
            for table in [t for t in pending if _dependencies(t) <= done.keys()]:
                pending.remove(table)
                running[pool.submit(step, table)] = table
            finished, _ = wait(running, return_when=FIRST_COMPLETED)
            for future in finished:
                done[running.pop(future).name] = future.result()
    return [done[t.name] for t in TABLES]


def full_warehouse_build(src: ShopSources, root: str, run_ts: dt.datetime | None = None,
                         threads: int = BUILD_THREADS) -> DataFrame:
    """Rebuild every table from the raw sources in dependency order; one row per table."""
    run_ts = run_ts or dt.datetime.now()
    wh = Warehouse(src.spark, root)

    def build(table: Table) -> tuple:
        source = src if table.shared else wh.sources()
        wh.write_new(table, _built(table, source, wh.read, run_ts))
        return (table.name, table.layer, "rebuild", None, wh.count(table.name))

    with shuffle_files_removed(src.spark):
        return _summary(src.spark, _run_in_order(build, threads))


def incremental_warehouse_refresh(src: ShopSources, root: str,
                                  run_ts: dt.datetime | None = None,
                                  threads: int = BUILD_THREADS) -> DataFrame:
    """Refresh every stored table from new sources with its load rule; one row per table.

    The order extracts are logs: rows that aren't stored yet are added to them, so new
    sources may hold either new rows alone or the whole history.  All other
    sources are snapshots and replace what is stored.
    """
    run_ts = run_ts or dt.datetime.now()
    wh = Warehouse(src.spark, root)

    def refresh(table: Table) -> tuple:
        before = wh.count(table.name)
        if table.name in LOGS:
            wh._store(table).append(_unseen_rows(wh.read(table.name), _built(table, src, wh.read, run_ts)))
        elif table.name == CURRENT_ORDERS:
            wh._store(table).update(src.order_log, loads.merge_current_orders)
        elif table.rule == "rebuild" or table.layer == "staging":
            source = src if table.layer == "staging" else wh.sources()
            wh.write_new(table, _built(table, source, wh.read, run_ts))
        else:
            _apply_rule(wh, table, _built(table, wh.sources(), wh.read, run_ts))
        return (table.name, table.layer, table.rule, before, wh.count(table.name))

    with shuffle_files_removed(src.spark):
        return _summary(src.spark, _run_in_order(refresh, threads))


def _unseen_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The rows of ``incoming`` that ``stored`` lacks; a row counts as often as either has it."""
    since = incoming.agg(F.min("extracted_at")).first()[0]
    incoming = incoming.select(*stored.columns)
    return incoming if since is None else incoming.exceptAll(stored.where(F.col("extracted_at") >= literal(since)))


def _apply_rule(wh: Warehouse, table: Table, incoming: DataFrame) -> None:
    store = wh._store(table)
    existing = store.read()
    keys = list(table.keys)
    if table.rule == "replace_by_key":
        store.write(incremental.replace_by_key(existing, incoming, keys))
    elif table.rule == "append_after_watermark":
        store.append(incremental.append_after_watermark(existing, incoming, keys[0],
                                                        loads.FIRST_WATERMARK,
                                                        partition=table.partition_by[0]))
    elif table.rule == "append_new_periods":
        store.append(incremental.append_new_periods(existing, incoming, keys[0],
                                                    loads.FIRST_PERIOD))
    elif table.rule == "append_new_or_changed":
        store.append(incremental.append_new_or_changed(existing, incoming, keys[0], keys[1]))
    elif table.rule == "insert_new_keys":
        store.append(incremental.insert_new_keys(existing, incoming, keys))
    else:
        raise ValueError(f"unknown load rule {table.rule}")


# --------------------------------------------------------------------------
# Declared data tests
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class DataTest:
    table: str
    kind: str                 # not_null | unique | unique_combination | expression |
    columns: tuple[str, ...]  # non_negative | upper_bound | relationship
    severity: str = "error"
    argument: object = None


def _declared_tests() -> list[DataTest]:
    from gearwise.plans.checks import REVENUE_CAP, SOURCE_NOT_NULL, SOURCE_UNIQUE
    tests = []
    for source, cols in SOURCE_NOT_NULL.items():
        staged = "stg_" + source.removeprefix("shop_")
        tests += [DataTest(staged, "not_null", (c,)) for c in cols]
    for source, col in SOURCE_UNIQUE.items():
        tests.append(DataTest("stg_" + source.removeprefix("shop_"), "unique", (col,)))
    keyed = {
        "product_performance": (("product_id",), "total_revenue"),
        "store_performance": (("store_id",), "total_revenue"),
        "product_profitability": (("product_id",), "net_revenue"),
        "category_revenue": (("category_id", "store_id", "year_month"), "net_revenue"),
        "product_stock": (("product_id",), "total_stock_quantity"),
        "staff_performance": (("staff_id",), "total_sales_revenue"),
        "staff_revenue_ranking": (("staff_id",), "total_revenue"),
    }
    for table, (key, amount) in keyed.items():
        tests += [DataTest(table, "unique_combination", key),
                  DataTest(table, "expression", (amount,), argument=">= 0"),
                  DataTest(table, "not_null", (key[0],))]
    tests += [
        DataTest("monthly_store_trends", "expression", ("total_revenue",), argument=">= 0"),
        DataTest("monthly_store_trends", "not_null", ("year_month",)),
        DataTest("low_stock_alerts", "expression", ("current_stock",), argument=">= 0"),
        DataTest("low_stock_alerts", "not_null", ("product_id",)),
        DataTest("stock_optimization", "expression", ("months_of_stock_coverage",),
                 argument=">= 0"),
        DataTest("stock_optimization", "not_null", ("product_id",)),
        DataTest("order_fulfillment", "unique_combination", ("order_id",)),
        DataTest("order_fulfillment", "not_null", ("order_id",)),
        DataTest("fct_sales", "unique_combination", ("order_id", "item_id"), "warn"),
        DataTest("rpt_category_growth", "not_null", ("year_month",)),
        DataTest("rpt_category_growth", "not_null", ("category_name",)),
        DataTest("rpt_category_growth", "not_null", ("net_revenue",)),
        DataTest("rpt_category_growth", "not_null", ("revenue_12m_rolling_avg",)),
        DataTest("rpt_category_growth", "not_null", ("revenue_ytd",)),
        DataTest("rpt_category_growth", "non_negative", ("net_revenue",)),
        DataTest("rpt_category_growth", "non_negative", ("revenue_12m_rolling_avg",)),
        DataTest("rpt_category_growth", "non_negative", ("revenue_ytd",)),
        DataTest("rpt_category_growth", "unique_combination",
                 ("year_month", "category_name", "brand_name", "price_tier")),
        DataTest("rpt_sales_summary", "not_null", ("net_revenue",)),
        DataTest("rpt_sales_summary", "expression", ("net_revenue",), argument=">= 0"),
        DataTest("rpt_sales_summary", "upper_bound", ("net_revenue",), argument=REVENUE_CAP),
        DataTest("rpt_sales_summary", "unique_combination",
                 ("year_month", "city", "state", "brand_name", "category_name", "price_tier"),
                 "warn"),
        DataTest("rpt_customer_ltv", "not_null", ("customer_id",)),
        DataTest("rpt_customer_ltv", "unique", ("customer_id",)),
        DataTest("rpt_customer_ltv", "not_null", ("lifetime_value",)),
        DataTest("rpt_customer_ltv", "expression", ("lifetime_value",), argument=">= 0"),
        DataTest("rpt_inventory_status", "not_null", ("current_stock",)),
        DataTest("rpt_inventory_status", "expression", ("current_stock",), argument=">= 0"),
        DataTest("rpt_inventory_status", "unique_combination", ("store_name", "product_name"),
                 "warn"),
        DataTest("rpt_category_growth", "relationship", ("category_name",),
                 argument="dim_products"),
        DataTest("rpt_sales_summary", "relationship", ("category_name", "brand_name"),
                 argument="dim_products"),
        DataTest("rpt_inventory_status", "relationship", ("product_name",),
                 argument="dim_products"),
        DataTest("rpt_inventory_status", "relationship", ("store_name",),
                 argument="dim_stores"),
    ]
    return tests


DECLARED_TESTS = _declared_tests()


def _violations(wh: Warehouse, test: DataTest) -> DataFrame:
    df = wh.read(test.table)
    cols = list(test.columns)
    if test.kind == "not_null":
        return quality.find_nulls(df, cols[0])
    if test.kind in ("unique", "unique_combination"):
        scoped = df.where(F.col(cols[0]).isNotNull()) if test.kind == "unique" else df
        return quality.find_repeated_keys(scoped, cols)
    if test.kind == "expression":
        return quality.find_false(df, F.expr(f"`{cols[0]}` {test.argument}"))
    if test.kind == "non_negative":
        return quality.find_negative(df, cols[0])
    if test.kind == "upper_bound":
        return quality.find_above(df, cols[0], test.argument)
    if test.kind == "relationship":
        return quality.find_orphans(df.select(*cols), wh.read(test.argument), cols)
    raise ValueError(f"unknown test kind {test.kind}")


def warehouse_test_run(spark: SparkSession, root: str,
                       tests: list[DataTest] | None = None) -> DataFrame:
    """Run the declared tests over the stored tables; one graded row per test."""
    wh = Warehouse(spark, root)
    frames = []
    for test in tests or DECLARED_TESTS:
        v = _violations(wh, test)
        frames.append(v.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
            F.lit(test.table).alias("table_name"), F.lit(test.kind).alias("test_name"),
            F.lit(",".join(test.columns)).alias("columns"),
            F.lit(test.severity).alias("severity"), "failures"))
    results = quality.union_all(frames)
    return results.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")))


# Stored tables and the column holding their net revenue, for reconciliation.
REVENUE_COLUMNS = {
    "fct_sales": "net_amount", "customer_orders": "total_amount",
    "product_performance": "total_revenue", "store_performance": "total_revenue",
    "monthly_store_trends": "total_revenue", "order_fulfillment": "order_total",
    "staff_performance": "total_sales_revenue", "rpt_sales_summary": "net_revenue",
    "rpt_category_growth": "net_revenue",
}


def warehouse_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Total net revenue of each stored output, read from the built tables."""
    from gearwise.plans.checks import revenue_reconciliation
    wh = Warehouse(spark, root)
    return revenue_reconciliation({name: (wh.read(name), column)
                                   for name, column in REVENUE_COLUMNS.items()})
