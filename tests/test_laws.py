"""Laws of the load rules, the order merge, parsing and labelling, on small made-up frames."""

import datetime as dt

import pytest

from gearwise.functions import labels
from gearwise.functions.columns import literal, parse_integer_text, parse_iso_date, round2
from gearwise.plans.loads import merge_current_orders
from gearwise.sources.tables import VersionedTable

T = dt.datetime


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


ORDER_SCHEMA = ("order_id bigint, customer_id bigint, order_status string, "
                "order_date timestamp_ntz, required_date date, shipped_date date, "
                "store_id bigint, staff_id bigint, extracted_at timestamp_ntz")


def _orders(spark, data):
    return spark.createDataFrame(data, ORDER_SCHEMA)


def test_merge_current_orders_is_order_independent_and_replay_safe(spark):
    # made-up order versions: an early unshipped one, a later shipped one, an exact repeat
    early = (1, 7, "1", T(2021, 1, 1), None, None, 1, 2, T(2021, 1, 2))
    final = (1, 7, "4", T(2021, 1, 1), dt.date(2021, 1, 9), dt.date(2021, 1, 5), 1, 2,
             T(2021, 3, 1))
    other = (2, 8, "2", T(2021, 2, 1), None, None, 3, 4, T(2021, 2, 2))
    all_rows = [early, final, final, other]
    one_go = merge_current_orders(None, _orders(spark, all_rows))
    stepwise = merge_current_orders(merge_current_orders(None, _orders(spark, [final])),
                                    _orders(spark, [early, other]))
    replayed = merge_current_orders(stepwise, _orders(spark, [early, other]))
    expect = [(1, "4", T(2021, 3, 1)), (2, "2", T(2021, 2, 2))]
    for df in (one_go, stepwise, replayed):
        assert rows(df, "order_id", "order_status", "extracted_at") == expect


def test_versioned_table_switches_atomically(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.write(spark.range(3))
    first = table.current_version()
    table.write(table.read().where("id > 0"))
    assert table.current_version() != first
    assert sorted(r.id for r in table.read().collect()) == [1, 2]


@pytest.mark.parametrize("text,expected", [
    ("2021-02-28", dt.date(2021, 2, 28)), ("2021-02-31", None), ("NULL", None), ("", None),
    (None, None), ("02/28/2021", None), ("2021-2-28", None), (" 2021-02-28", None),
])
def test_parse_iso_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_iso_date("s").alias("d"))
    assert got.first().d == expected


@pytest.mark.parametrize("text,expected", [
    ("12", 12), ("NULL", None), ("", None), (None, None), (" 12", None), ("1.5", None),
])
def test_parse_integer_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_integer_text("s").alias("v"))
    assert got.first().v == expected


def test_round2_is_half_to_even(spark):
    got = spark.createDataFrame([(1.015,), (2.5 / 100,), (0.125,)], "x double") \
        .select(round2("x").alias("r")).collect()
    assert [r.r for r in got] == [1.01, 0.02, 0.12]


@pytest.mark.parametrize("rule,cases", [
    (labels.customer_segment, [(30, "Active"), (31, "Recent"), (90, "Recent"), (180, "At Risk"),
                               (181, "Lost"), (None, "Lost")]),
    (labels.price_tier, [(5000, "Premium"), (4999.99, "High"), (2000, "High"), (500, "Medium"),
                         (499.99, "Entry"), (None, "Entry")]),
    (labels.growth_price_tier, [(5000, "Premium"), (1000, "Mid-Range"), (999, "Entry-Level"),
                                (499, "Budget")]),
    (labels.inventory_stock_status, [(0, "Out of Stock"), (-1, "Critical"), (5, "Critical"),
                                     (15, "Low"), (50, "Normal"), (51, "High")]),
    (labels.growth_category, [(20, "Strong Growth"), (10, "Good Growth"), (0, "Stable"),
                              (-10, "Declining"), (-10.01, "Strong Decline"),
                              (None, "Strong Decline")]),
    (labels.shipping_speed_category, [(1, "Very Fast"), (2, "Fast"), (7, "Normal"), (8, "Slow"),
                                      (None, "Slow")]),
])
def test_label_thresholds(spark, rule, cases):
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v, _ in cases],
                               "v double")
    got = [r.label for r in df.select(rule("v").alias("label")).collect()]
    assert got == [label for _, label in cases]


def test_fulfillment_status_all_labels(spark):
    cut = literal(T(2024, 12, 30))
    # made-up order dates: overdue, pending, on time, late, unknown
    data = [(T(2024, 12, 1), None, None), (T(2025, 1, 2), None, None),
            (T(2024, 1, 1), dt.date(2024, 1, 9), dt.date(2024, 1, 9)),
            (T(2024, 1, 1), dt.date(2024, 1, 9), dt.date(2024, 1, 10)),
            (T(2024, 1, 1), None, dt.date(2024, 1, 10))]
    df = spark.createDataFrame(data, "o timestamp_ntz, r date, s date")
    got = [r.f for r in df.select(labels.fulfillment_status("o", "r", "s", cut).alias("f"))
           .collect()]
    assert got == ["Overdue", "Pending", "On Time", "Late", "Unknown"]


def test_read_source_formats_agree(spark, sf_dir, tmp_path):
    from gearwise.sources.readers import read_source
    from gearwise.sources.staging import clean_stores
    parquet = read_source(spark, "shop_stores", sf_dir)
    parquet.write.option("header", "true").csv(str(tmp_path / "shop_stores.csv"))
    from_csv = read_source(spark, "shop_stores", str(tmp_path), "csv")
    parquet.createOrReplaceTempView("shop_stores")
    from_table = read_source(spark, "shop_stores", None, "table")
    want = sorted(map(str, clean_stores(parquet).collect()))
    assert sorted(map(str, clean_stores(from_table).collect())) == want
    assert clean_stores(from_csv).count() == len(want)


def test_write_table_and_publish_view(spark, sf_dir, tmp_path):
    from gearwise import jobs
    from gearwise.sources.readers import publish_view, write_table
    summary = jobs.rpt_sales_summary(spark, sf_dir)
    target = write_table(summary, str(tmp_path / "summary"), ["year_month"])
    stored = spark.read.parquet(target)
    assert stored.count() == summary.count()
    publish_view(stored, "sales_summary_view")
    months = spark.sql("SELECT count(DISTINCT year_month) AS n FROM sales_summary_view").first().n
    assert months == summary.select("year_month").distinct().count()
