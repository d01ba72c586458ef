"""Ingestion: read the raw extracts with declared schemas and store the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gearwise.sources.readers import read_source
from gearwise.sources.schemas import SOURCE_NAMES
from gearwise.sources.staging import STAGING_RULES
from gearwise.sources.tables import VersionedTable

REPORT_SCHEMA = StructType([StructField("table_name", StringType(), False),
                            StructField("rows_read", LongType(), False),
                            StructField("rows_written", LongType(), False)])


def ingest_raw_sources(spark: SparkSession, location: str, target_dir: str,
                       fmt: str = "parquet") -> DataFrame:
    """Stage the nine sources into ``target_dir/<name>`` and report rows read and written.

    Each staged table replaces its earlier version once it is whole; rows with a null key are
    the only rows dropped.  The written tables are read back for the count,
    so the report states what is actually stored.
    """
    report = []
    for name in SOURCE_NAMES:
        rule, _ = STAGING_RULES[name]
        raw = read_source(spark, name, location, fmt)
        table = VersionedTable(spark, f"{target_dir.rstrip('/')}/{name}")
        table.write(rule(raw))
        report.append((name, raw.count(), table.read().count()))
    return spark.createDataFrame(report, REPORT_SCHEMA)
