"""Groups that may hold a large share of the rows: connected components, and group-wise work in bounded units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.common import join_skewed, saved


def block_pairs(rows: DataFrame, member: str, blocks: Column) -> DataFrame:
    """Each row in the ``block`` that the hash of ``member`` gives it among ``blocks``, once for every pair (``low``, ``high``) that the block is in."""
    placed = rows.withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


def work_units(rows: DataFrame, group: str, member: str, weight: Column, capacity: int) -> DataFrame:
    """Divides groups so that no task needs all members of a large one, yet any two members meet.

    A group heavier than ``capacity`` is cut into blocks by the hash of ``member``. Each pair of blocks
    (``low``, ``high``) is a unit of work; a row is in every unit of its own ``block``. Members of the
    same block are to be compared in the unit where ``low = high``, others where their blocks meet.
    """
    sizes = saved(rows.groupBy(group).agg(F.sum(weight).alias("group_weight"), F.count("*").alias("group_rows")).where("group_rows > 1"))
    total = sizes.agg(F.coalesce(F.sum("group_rows"), F.lit(0))).first()[0]
    blocks = F.ceil(F.col("group_weight") / capacity).cast("int")
    return block_pairs(join_skewed(rows, sizes, [group], "group_rows", total), member, blocks).drop("group_weight", "group_rows")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for the nodes of ``edges`` (``a``, ``b``: long).

    Large-star and small-star steps alternate until every node hangs on its root alone; their number
    grows with the logarithm of the nodes. Roots are not listed themselves. Both sides of each join
    are stored rows, so adaptive execution can split the partition of a node with many neighbours.
    """

    def with_lowest(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        low = saved(pairs.groupBy("a").agg(F.min("b").alias("low")))
        return pairs.join(low, "a"), low

    now = saved(edges.where("a <> b").select("a", "b").distinct())
    while True:
        joined, _ = with_lowest(now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        large = saved(joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        joined, low = with_lowest(large)
        rest = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = saved(rest.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        several = now.groupBy("a").count().where("count > 1").select("a")
        inner = now.select(F.col("b").alias("a")).distinct().join(now, "a", "left_semi")
        if several.unionByName(inner).isEmpty():
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
