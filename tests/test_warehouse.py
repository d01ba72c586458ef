"""Whole-warehouse refreshes against a full build, and changes of files behind a frame."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gearwise.operators.joins import broadcast_if_small
from gearwise.plans import warehouse
from gearwise.sources.bundle import ShopSources
from gearwise.sources.tables import PartitionedTable

CUT = "timestamp_ntz '2022-01-01'"
REPLACED = ["int_current_orders", "int_order_totals", "customer_orders", "store_performance", "staff_performance"]


def test_refresh_with_new_rows_alone_keeps_the_history(spark, sf_dir, tmp_path):
    folder = sf_dir.replace("sf0.01", "sf0.001")
    full = ShopSources(spark, folder)
    logs = {name: full.raw(name) for name in ("shop_orders", "shop_order_items")}
    part = lambda rule: ShopSources(spark, folder).with_raw(
        **{name: log.where(f"extracted_at {rule} {CUT}") for name, log in logs.items()})
    run_ts = dt.datetime(2025, 1, 6)
    warehouse.full_warehouse_build(full, str(tmp_path / "full"), run_ts)
    warehouse.full_warehouse_build(part("<"), str(tmp_path / "grown"), run_ts)
    want = warehouse.Warehouse(spark, str(tmp_path / "full"))
    for _ in range(2):
        warehouse.incremental_warehouse_refresh(part(">="), str(tmp_path / "grown"), run_ts)
        found = warehouse.Warehouse(spark, str(tmp_path / "grown"))
        for name in REPLACED:
            a, b = want.read(name), found.read(name)
            assert a.exceptAll(b.select(*a.columns)).count() == b.select(*a.columns).exceptAll(a).count() == 0, name


def test_broadcast_follows_a_replaced_file(spark, tmp_path):
    path = str(tmp_path / "t")
    plan = lambda: broadcast_if_small(spark.read.parquet(path), 100)._jdf.queryExecution().logical().toString()
    spark.range(10).write.parquet(path)
    assert "broadcast" in plan()
    spark.range(5000).write.mode("overwrite").parquet(path)
    assert "broadcast" not in plan()


def test_a_damaged_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    assert PartitionedTable(spark, str(tmp_path / "none"), ["m"]).read() is None
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="footer"):
        PartitionedTable(spark, str(tmp_path / "damaged"), ["m"]).read()


def test_numbers_and_dates_end_where_the_text_ends(spark):
    from gearwise.functions.columns import INTEGER_PATTERN, ISO_DATE_PATTERN
    row = spark.createDataFrame([("12\n", "2024-01-02\n", "12", "2024-01-02")], "a string, b string, c string, d string").select(
        F.col("a").rlike(INTEGER_PATTERN), F.col("b").rlike(ISO_DATE_PATTERN),
        F.col("c").rlike(INTEGER_PATTERN), F.col("d").rlike(ISO_DATE_PATTERN)).first()
    assert tuple(row) == (False, False, True, True)


def test_sales_trends_are_built_from_the_stored_monthly_trends(spark):
    """The stored months are enough: orders and lines aren't joined again."""
    stored = spark.createDataFrame(
        [(1, 2024, 1, "2024-01", 100.0, None), (1, 2024, 2, "2024-02", 150.0, 100.0)],
        "store_id long, sales_year int, sales_month int, year_month string, total_revenue double, prev_month_revenue double")
    stored = stored.selectExpr(
        "*", "1 AS sales_quarter", "'s' AS store_name", "'c' AS city", "'x' AS state", "2L AS total_orders", "1L AS unique_customers",
        "3L AS total_items_sold", "0D AS total_discounts_given", "5D AS avg_order_value", "50D AS revenue_growth_pct")
    table = warehouse.TABLE_BY_NAME["fct_sales_trends"]
    assert table.needs == ("monthly_store_trends",)
    rows = table.build(None, {"monthly_store_trends": stored}.__getitem__).collect()
    assert sorted(row.year_month for row in rows) == ["2024-01", "2024-02"]
