"""Readers for raw extracts and stored tables, and writers for built tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearwise.sources.schemas import RAW_SCHEMAS


def source_path(location: str, name: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, name: str, location: str,
                fmt: str = "parquet") -> DataFrame:
    """Scan one raw extract with its declared schema.

    ``fmt`` may be ``parquet`` (one file or folder per table), ``csv`` (with a
    header line) or ``table`` (a catalog table ``location.name``, cast to the
    declared schema).
    """
    schema = RAW_SCHEMAS[name]
    if fmt == "table":
        table = spark.table(f"{location}.{name}" if location else name)
        return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in schema])
    reader = spark.read.schema(schema)
    path = source_path(location, name, fmt)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL users under ``name``."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, target: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Build or fully refresh a stored Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target
