"""Small helpers shared by the corpus operations."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import ensure_checkpoint_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_shipped: set[str] = set()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text, as an array; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def saved(df: DataFrame) -> DataFrame:
    """The rows written once to the session's shared checkpoint folder, so that later steps reread
    them instead of computing them again, also after an executor is lost."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def join_skewed(
    rows: DataFrame, found: DataFrame, on: list[str], count: str, total: int, wanted: Column | None = None, parts: int = 4096
) -> DataFrame:
    """Inner join of rows with the keys found among them, safe for keys that hold a large share of the rows.

    ``count`` says how many of the ``total`` rows a key has. Keys with more than a ``parts``-th of
    all rows are fewer than ``parts``, so they are broadcast; no key of the others is large enough
    to burden a shuffle partition. ``found`` must hold every frequent key; ``wanted`` selects those to join.
    """
    wanted = F.lit(True) if wanted is None else wanted
    heavy = found.where(F.col(count) * parts > total)
    light = found.where((F.col(count) * parts <= total) & wanted)
    rest = rows.join(F.broadcast(heavy.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(heavy.where(wanted)), on).unionByName(rest.join(light, on))


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, as ``--py-files`` does, so that their Python workers can import it."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='carelens-')}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
