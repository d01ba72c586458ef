"""Spark session settings and the shared work folder used for stored tables.

The warehouse never picks a machine-local folder on a cluster: stored tables,
table versions and streaming checkpoints live under the folder named by
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh scratch folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for every job: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, skew-join splitting handles the hot
# store / product / walk-in customer keys, and the session zone is pinned so
# calendar functions never depend on the host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # MIN / MAX / COUNT over stored tables (load watermarks) read file footers.
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Per-key streaming state (one row per order) lives in RocksDB on local
    # disk instead of the JVM heap, so it can grow with the order history.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "gearwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a scratch one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; stored tables and "
                "streaming state are kept there")
        root = tempfile.mkdtemp(prefix="gearwise-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one job run's stored tables."""
    root = checkpoint_root(spark)
    path = _join(root, f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


#: Has Spark drop a query's shuffle files when the query ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How many rows Spark hands to a Python function at once.
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    kept = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if kept is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, kept)


@contextmanager
def fixed_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """Queries inside shuffle into so many partitions, and Spark doesn't merge small ones: compressed rows may take far more memory."""
    with (_setting(spark, "spark.sql.shuffle.partitions", str(number)),
          _setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")):
        yield


def checkpointed_by(df: DataFrame, key: str, parts: int) -> DataFrame:
    """A checkpoint of a frame that is grouped by a key, in so many parts, sorted; joins on the key leave its rows in place.

    Spark remembers how rows are divided only for plans that aren't adaptive, and only by columns
    that the plan names itself, so the key gets another name while it is stored.
    """
    spark = df.sparkSession
    with _setting(spark, "spark.sql.adaptive.enabled", "false"), _setting(spark, "spark.sql.shuffle.partitions", str(parts)):
        stored = df.withColumnRenamed(key, "_key").sortWithinPartitions("_key").checkpoint()
    return stored.withColumnRenamed("_key", key)


def shuffle_files_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Shuffle files of each query inside go when it ends: no later one reads them once its rows are stored."""
    return _setting(spark, _CLEAN_UP, "true")


def small_batches(spark: SparkSession, rows: int = 500) -> AbstractContextManager[None]:
    """Python functions of the queries inside get few rows at once: whole texts of many rows fill a worker's memory for good."""
    return _setting(spark, _BATCH_ROWS, str(rows))


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name
