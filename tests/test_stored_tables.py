"""Stored tables: reruns and replays change nothing, appends keep what is stored."""

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gearwise import jobs
from gearwise.plans import loads
from gearwise.session import shuffle_files_removed
from gearwise.sources.tables import PartitionedTable, VersionedTable


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [jobs.fct_sales, jobs.fct_sales_trends, jobs.build_current_orders])
def test_a_rerun_on_the_same_target_changes_nothing(spark, odd_dir, tmp_path, job):
    first = _rows(job(spark, odd_dir, str(tmp_path)))
    assert first
    assert _rows(job(spark, odd_dir, str(tmp_path))) == first


def test_the_sales_fact_is_stored_by_month(spark, odd_dir, tmp_path):
    jobs.fct_sales(spark, odd_dir, str(tmp_path))
    assert list(tmp_path.glob("v-*/order_year_month=*"))


@pytest.mark.parametrize("load", [loads.load_customer_ltv, loads.load_inventory_status])
def test_a_replayed_load_appends_nothing_and_keeps_stored_files(spark, odd_dir, tmp_path, load):
    src = jobs.sources(spark, odd_dir)
    first = _rows(load(src, str(tmp_path)))
    files = set(tmp_path.rglob("*.parquet"))
    assert first and _rows(load(src, str(tmp_path))) == first
    assert files <= set(tmp_path.rglob("*.parquet"))


def test_a_backfill_replaces_the_latest_months_only(spark, odd_dir, tmp_path):
    src = jobs.sources(spark, odd_dir)
    whole = _rows(loads.backfill_recent_months(src, str(tmp_path)))
    months = sorted(tmp_path.glob("year_month=2*"))
    before = {month: set(month.glob("*.parquet")) for month in months}
    assert _rows(loads.backfill_recent_months(src, str(tmp_path))) == whole
    assert [m for m in months if set(m.glob("*.parquet")) != before[m]] == months[-2:]


def test_a_partitioned_write_makes_one_file_for_a_small_partition(spark, tmp_path):
    df = spark.range(800).selectExpr("id", "id % 4 AS part").repartition(8)
    PartitionedTable(spark, str(tmp_path / "table"), ["part"]).append(df)
    assert len(list((tmp_path / "table").rglob("*.parquet"))) == 4


def test_an_empty_table_stored_by_partition_can_be_read(spark, tmp_path):
    df = spark.range(0).selectExpr("id", "id AS part")
    table = VersionedTable(spark, str(tmp_path))
    table.write(df, ["part"])
    assert table.read(df.schema).count() == 0


def test_shuffle_files_go_when_a_query_ends(spark, tmp_path):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files():
        return {path.name for folder in folders for path in Path(folder).rglob("shuffle_*.data")}

    before = files()
    with shuffle_files_removed(spark):
        spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().write.parquet(str(tmp_path / "rows"))
    end = time.monotonic() + 10
    while files() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not files() - before
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 7
