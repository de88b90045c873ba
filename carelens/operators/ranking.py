"""Top-k listings and distributed row numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_groups(df: DataFrame, key: str, k: int, count_name: str = "Cant") -> DataFrame:
    """The k largest groups of a raw column with rank 1..k; ties by key ascending,
    nulls last. Planned as a partial/final aggregation and a bounded top-k."""
    order = [F.desc(count_name), F.asc_nulls_last(key)]
    top = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).orderBy(*order).limit(k)
    # At most k rows remain, so an unpartitioned window is bounded here.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


_INDEX_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "listing_no", number_type: str = "int") -> DataFrame:
    """Numbers rows 1..n in the given order without moving them to one task. Listings
    that may pass two billion rows take ``long`` as ``number_type``.

    Rows are range-partitioned and sorted on the order; each partition's rows are
    numbered locally and shifted by the row count of the partitions before it.
    The partitioned rows are checkpointed (written once to the session's
    checkpoint folder) so that the counting pass and the numbering pass read the
    very same partitions. The order should be total (end with a unique key) for
    the numbering to be reproducible.
    """
    from ..session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    parts = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _INDEX_BITS))
        .checkpoint(eager=True)
    )
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: bounded by the number of shuffle partitions.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _INDEX_BITS)
    return (
        parts.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast(number_type))
        .drop("_mid", "_part", "_offset")
    )
