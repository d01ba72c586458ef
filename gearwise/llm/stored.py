"""Intermediate tables in the shared work folder, so that a lost executor costs one stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gearwise.session import new_work_dir, shuffle_files_removed


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The same rows, written as Parquet and read from there."""
    return StoredStep(rows, label).rows


class StoredStep:
    """A step's rows in a folder of its own, which can go once the steps that read it are stored."""

    def __init__(self, rows: DataFrame, label: str):
        spark = rows.sparkSession
        self.folder = new_work_dir(spark, label)
        with shuffle_files_removed(spark):
            rows.write.option("compression", "zstd").parquet(self.folder + "/rows")
        self.rows = spark.read.schema(rows.schema).parquet(self.folder + "/rows")

    def remove(self) -> None:
        context = self.rows.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
