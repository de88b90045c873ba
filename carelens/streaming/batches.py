"""What the micro-batches of a stream have written, for jobs that combine it on reading."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..sources.fs import FileStore


class BatchResults:
    """One folder of Parquet files per micro-batch, under ``root``.

    A batch that is repeated after a stop writes to a new folder. Readers take one finished folder
    of each batch, so a half-written result is never seen and a repeated one counts once.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def write(self, batch_id: int, rows: DataFrame) -> None:
        folder = f"{self.root}/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)

    def read(self, before: int | None = None, only: int | None = None) -> DataFrame:
        """The rows of all batches, of those with an id below ``before``, or of one."""
        folders = {int(name.split("-")[0]): name for name in FileStore(self.spark).finished_folders(self.root)}
        paths = [f"{self.root}/{name}" for batch_id, name in folders.items() if (before is None or batch_id < before) and only in (None, batch_id)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def run_file_stream(
    spark: SparkSession,
    source: DataFrame,
    checkpoint: str,
    process: Callable[[DataFrame, int], None],
) -> None:
    """Runs a streaming source through ``process`` for every micro-batch until the
    data available at start is consumed; the checkpoint lets a later run resume."""
    query = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
