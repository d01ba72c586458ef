"""Stored tables in a shared folder: versioned snapshots and partitioned append tables.

A Parquet folder cannot be overwritten while a plan still reads it.  A
:class:`VersionedTable` therefore writes every new state into a fresh version
folder and then appends a pointer record naming it; readers follow the
pointer with the highest sequence number.  Pointer records are written by
Spark like any other table, so this works on every file system Spark writes
to, and a job stopped before the pointer is written leaves the previous
version current - a rerun simply writes another version.  A
:class:`PartitionedTable` is for tables that only grow by appending or by
replacing whole partitions.  A :class:`PartedTable` holds rows that are updated by
key: an update reads and rewrites only the parts that its keys fall into.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTERS = "_pointers"


POINTER_SCHEMA = "seq bigint, version string"


def _try_read(spark: SparkSession, path: str, fmt: str = "parquet",
              schema: str | None = None) -> DataFrame | None:
    """The table at ``path``; None if nothing has been written there.  A damaged table raises."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def gathered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Rows of each partition in few tasks, so that a write makes few files; Spark splits large ones."""
    return df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df


class VersionedTable:
    """A table whose every write is a new version; the version in use is cached per object."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._resolved = False
        self._version: str | None = None
        self._seq = -1

    def _pointers(self) -> DataFrame | None:
        return _try_read(self.spark, f"{self.root}/{POINTERS}", "json", POINTER_SCHEMA)

    def current_version(self) -> str | None:
        if not self._resolved:
            pointers = self._pointers()
            latest = None if pointers is None else \
                pointers.orderBy(F.col("seq").desc()).first()
            if latest is not None:
                self._version, self._seq = latest["version"], latest["seq"]
            self._resolved = True
        return self._version

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        """The current version; a table stored by partitions may be empty only if its schema is given."""
        version = self.current_version()
        if version is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/{version}")

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version, then make it current."""
        version = f"v-{uuid.uuid4().hex}"
        writer = gathered(df, partition_by).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{version}")
        self.current_version()
        seq = self._seq + 1
        (self.spark.createDataFrame([(seq, version)], POINTER_SCHEMA)
         .coalesce(1).write.mode("append").json(f"{self.root}/{POINTERS}"))
        self._version, self._seq = version, seq
        return version


def write_in_order(table: VersionedTable, rows: DataFrame, order_by: list[Column]) -> DataFrame:
    """Store rows so that the table's files, read in name order, give them sorted; returns the stored rows.

    Each task sorts and writes one range of the order.  Sort columns that end in a unique key let
    Spark cut ranges anywhere, also among many rows that are alike in the first ones.
    """
    table.write(rows.orderBy(*order_by))
    return table.read()


def with_position(stored: DataFrame, name: str = "position") -> DataFrame:
    """Number the rows of an ordered table from 1, by their place in its files."""
    placed = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (placed.groupBy("_file").agg(F.count("*").alias("_rows"))
             .select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    return (placed.join(files, "_file").withColumn(name, F.col("_before") + F.col("_row") + 1)
            .drop("_file", "_row", "_before"))


class PartitionedTable:
    def __init__(self, spark: SparkSession, root: str, partition_by: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by

    def exists(self) -> bool:
        return self.read() is not None

    def read(self) -> DataFrame | None:
        return _try_read(self.spark, self.root)

    def append(self, df: DataFrame) -> None:
        """Add rows; ``df`` may read this table."""
        gathered(df, self.partition_by).write.mode("append").partitionBy(*self.partition_by).parquet(self.root)

    def overwrite_all(self, df: DataFrame) -> None:
        """Replace the whole table; ``df`` must not read this table."""
        (gathered(df, self.partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "static")
         .partitionBy(*self.partition_by).parquet(self.root))

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
        (gathered(df, self.partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by).parquet(self.root))


class PartedTable:
    """A table in numbered parts, each with its own current version.

    ``part`` gives a row's part from its key, such as a hash of it, or a range of keys
    that grow with time.  An update writes new versions of the parts it touches into a
    fresh folder, then appends a record that names them; files of other parts stay as they
    are, and a running reader keeps the versions it began with.  Rows are gathered by part
    before they are written, unless ``gather`` is off: for rows that come divided by ranges of
    the key, each task has few parts anyway.
    """

    def __init__(self, spark: SparkSession, root: str, part: Column, gather: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.part = part.cast("bigint")
        self.gather = gather

    def _folders(self, before: int | None = None) -> dict[int, str]:
        records = _try_read(self.spark, f"{self.root}/{POINTERS}", "json", "seq bigint, version string, parts array<bigint>")
        if records is None:
            return {}
        if before is not None:
            records = records.where(F.col("seq") < before)
        latest = (records.select("seq", "version", F.explode("parts").alias("part"))
                  .groupBy("part").agg(F.max_by("version", "seq").alias("version")).collect())
        return {row["part"]: f"{self.root}/{row['version']}/_part={row['part']}" for row in latest}

    def parts_of(self, rows: DataFrame) -> set[int]:
        """The parts that hold the keys of some rows: one number for each, however many rows there are."""
        return {row[0] for row in rows.select(self.part).distinct().collect()}

    def exists(self) -> bool:
        return _try_read(self.spark, f"{self.root}/{POINTERS}", "json", "seq bigint") is not None

    def stored_parts(self) -> set[int]:
        """The parts that have rows, from the table's records alone."""
        return set(self._folders())

    def read(self, parts: set[int] | None = None, before: int | None = None) -> DataFrame | None:
        """All rows, or those of some parts, or as they were ``before`` a numbered update; None if nothing is stored there."""
        folders = [path for part, path in self._folders(before).items() if parts is None or part in parts]
        return self.spark.read.parquet(*folders) if folders else None

    def write(self, rows: DataFrame, number: int | None = None) -> None:
        """Make the rows the new version of every part that they fall into, by the next number or a given one."""
        version = f"v-{uuid.uuid4().hex}"
        (gathered(rows.withColumn("_part", self.part), ["_part"] if self.gather else None)
         .write.partitionBy("_part").parquet(f"{self.root}/{version}"))
        written = _try_read(self.spark, f"{self.root}/{version}")
        if written is None:
            return
        if number is None:
            records = _try_read(self.spark, f"{self.root}/{POINTERS}", "json", "seq bigint")
            last = None if records is None else records.agg(F.max("seq")).first()[0]
            number = 0 if last is None else last + 1
        (written.agg(F.collect_set(F.col("_part").cast("bigint")).alias("parts"))
         .select(F.lit(number).alias("seq"), F.lit(version).alias("version"), "parts")
         .coalesce(1).write.mode("append").json(f"{self.root}/{POINTERS}"))

    def update(self, incoming: DataFrame, rule: Callable[[DataFrame | None, DataFrame], DataFrame],
               number: int | None = None) -> set[int]:
        """Merge rows into the parts they touch by ``rule(stored, incoming)``; returns those parts.

        An update given again by the same ``number`` starts from the rows before it, so it counts once.
        """
        parts = self.parts_of(incoming)
        if parts:
            self.write(rule(self.read(parts, number), incoming), number)
        return parts
