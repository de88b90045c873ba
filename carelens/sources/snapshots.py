"""Tables that a later run replaces as a whole."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from .fs import FileStore


class Snapshots:
    """One folder per run under ``root``; readers take the newest one whose write has ended.

    A run that stops half-way is never seen, and readers of an older run aren't disturbed. Old runs
    stay until the owner of the folder clears them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        run = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.partitionBy(*partition_by).parquet(f"{self.root}/{run}")

    def read(self) -> DataFrame:
        runs = FileStore(self.spark).finished_folders(self.root)
        if not runs:
            raise FileNotFoundError(f"no finished run under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{runs[-1]}")
