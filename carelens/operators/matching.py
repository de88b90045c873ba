"""Assigning records to care-package items.

A record is evidence for an item when its cleaned code equals the item code and,
where the item requires a value, its trimmed value equals it exactly. Spark knows
the size of a catalog read by ``read_catalog``: it broadcasts one of usual size, so
the large record table is not shuffled for the match, and shuffles for a huge one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_code, clean_value


def with_match_keys(df: DataFrame, upper_codes: bool) -> DataFrame:
    """Adds ``code_key`` (trimmed code, upper-cased when asked) and ``value_key``
    (trimmed value, null as '')."""
    return df.withColumns(
        {"code_key": clean_code("Codigo_Item", upper=upper_codes), "value_key": clean_value("Valor_Lab")}
    )


def _catalog_side(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("position").alias("item_position"),
        F.col("code").alias("item_code"),
        F.col("required_value").alias("item_required"),
    )


def match_condition(df: DataFrame, cat: DataFrame, extra: Column | None = None) -> Column:
    cond = (df["code_key"] == cat["item_code"]) & (
        cat["item_required"].isNull() | (cat["item_required"] == df["value_key"])
    )
    return cond & extra if extra is not None else cond


def match_catalog(
    df: DataFrame, catalog: DataFrame, how: str = "inner", evidence_if: Column | None = None
) -> DataFrame:
    """Joins records (with match keys) to the catalog.

    ``how='inner'`` keeps matched records only; ``how='left'`` keeps every record
    with a null ``position`` when it is not evidence. ``evidence_if`` adds a record
    condition, such as having a service date.
    """
    cat = _catalog_side(catalog)
    joined = df.join(cat, match_condition(df, cat, evidence_if), how)
    return joined.drop("item_code", "item_required").withColumnRenamed("item_position", "position")
