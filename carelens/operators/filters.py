"""Selections of the dashboard and the audits as Column predicates.

An empty choice means no filter: the predicate is left out rather than written as
``isin([])``, which would drop every row. Predicates on raw columns reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.dates import DATE_FORMATS, date_head, try_parse
from ..functions.text import month_text_variants, strip, valid_id

DEFAULT_BASE_YEAR = 2026


def base_year(df: DataFrame) -> DataFrame:
    """One row: the smallest non-null ``Anio``, or 2026 when there is none, when
    the column is absent, or when some value is not a whole number."""
    if "Anio" not in df.columns:
        return df.sparkSession.range(1).select(F.lit(DEFAULT_BASE_YEAR).alias("base_year"))
    year = F.col("Anio").try_cast("int")
    bad = F.count_if(F.col("Anio").isNotNull() & year.isNull())
    # A year that does not read as a whole number makes the column unusable.
    return df.agg(
        F.when(bad > 0, F.lit(DEFAULT_BASE_YEAR))
        .otherwise(F.coalesce(F.min(year), F.lit(DEFAULT_BASE_YEAR)))
        .alias("base_year")
    )


def service_date_column(df: DataFrame) -> str | None:
    """The service-date column of an export: the first whose lower-cased name
    contains 'fecha' and not 'regla' (the last-period date)."""
    for c in df.columns:
        low = c.lower()
        if "fecha" in low and "regla" not in low:
            return c
    return None


def choose_date_format(df: DataFrame, column: str) -> DataFrame:
    """One row: the first date style that parses at least one value of the column."""
    head = date_head(column)
    found = df.agg(*[F.max(try_parse(head, p).isNotNull().cast("int")).alias(f"f{i}") for i, (_, p) in enumerate(DATE_FORMATS)])
    choice = F.lit(None).cast("string")
    for i, (name, _) in reversed(list(enumerate(DATE_FORMATS))):
        choice = F.when(F.col(f"f{i}") == 1, F.lit(name)).otherwise(choice)
    return found.select(choice.alias("chosen_format"))


def parse_with_chosen_format(text: Column, chosen: Column) -> Column:
    head = F.substring(text.cast("string"), 1, 10)
    out = F.lit(None).cast("date")
    for name, p in DATE_FORMATS:
        out = F.when(chosen == name, try_parse(head, p)).otherwise(out)
    return out


@dataclass(frozen=True)
class DashboardSelection:
    """Choices of the dashboard: raw facilities, raw item codes, month numbers and,
    with exactly one month, an optional date range, which must lie inside that month
    of ``year`` or, without it, of the data's base year; other bounds fail the query."""

    facilities: tuple[str, ...] = ()
    codes: tuple[str, ...] = ()
    months: tuple[int, ...] = ()
    start: dt.date | None = None
    end: dt.date | None = None
    year: int | None = None
    date_column: str | None = None

    def __post_init__(self) -> None:
        bounds = [d for d in (self.start, self.end) if d is not None]
        years = {d.year for d in bounds} | ({self.year} - {None})
        if len(self.months) == 1 and bounds and (len(years) > 1 or {d.month for d in bounds} != set(self.months)):
            raise ValueError("start and end dates must lie in the selected month")

    def apply(self, df: DataFrame) -> DataFrame:
        out = df
        if self.facilities:
            out = out.where(F.col("Nombre_Establecimiento").isin(list(self.facilities)))
        if self.codes:
            out = out.where(F.col("Codigo_Item").isin(list(self.codes)))
        if self.months:
            variants = month_text_variants(list(self.months))
            out = out.where(strip(F.col("Mes").cast("string")).isin(variants))
        if len(self.months) == 1:
            out = self._date_range(df, out, self.months[0])
        return out

    def _date_range(self, whole: DataFrame, out: DataFrame, month: int) -> DataFrame:
        col = self.date_column or service_date_column(whole)
        if col is None or col not in out.columns:
            return out
        if isinstance(whole.schema[col].dataType, StringType):
            # The style is chosen over the rows the other choices kept.
            fmt = choose_date_format(out, col)
            out = out.crossJoin(F.broadcast(fmt)).withColumn(
                "_sel_date", parse_with_chosen_format(F.col(col), F.col("chosen_format"))
            )
            # When no style parses any value the date condition is skipped.
            keep_all = F.col("chosen_format").isNull()
        else:
            out = out.withColumn("_sel_date", F.col(col).cast("date"))
            keep_all = F.lit(False)
        if self.year is not None:
            yr = F.lit(self.year)
        else:
            out = out.crossJoin(F.broadcast(base_year(whole)))
            yr = F.col("base_year")
        first = F.make_date(yr, F.lit(month), F.lit(1))
        lo = F.lit(self.start) if self.start is not None else first
        hi = F.lit(self.end) if self.end is not None else F.last_day(first)
        cond = F.col("_sel_date").between(lo, hi)
        if bound := self.start or self.end:
            refused = F.raise_error(F.concat(F.lit(f"dates of {bound.year} are outside the base year "), yr.cast("string")))
            cond = F.when(yr == bound.year, cond).otherwise(refused.cast("boolean"))
        drop = [c for c in ("_sel_date", "chosen_format", "base_year") if c in out.columns and c not in whole.columns]
        return out.where(keep_all | cond).drop(*drop)


@dataclass(frozen=True)
class AuditSelection:
    """Choices of the audit pages: trimmed facilities, month numbers of the service
    date (any year), and a free-text list of documents or a document pattern."""

    facilities: tuple[str, ...] = ()
    months: tuple[int, ...] = ()
    id_text: str = ""
    id_pattern: str = ""

    def apply(self, df: DataFrame, date_column: str = "Fecha_Atencion") -> DataFrame:
        out = df
        if self.facilities:
            out = out.where(strip("Nombre_Establecimiento").isin(list(self.facilities)))
        if self.months:
            out = out.where(F.month(F.col(date_column)).isin(list(self.months)))
        ids = ids_in_text(self.id_text)
        if ids:
            out = out.where(strip("Numero_Documento_Paciente").isin(ids))
        if self.id_pattern:
            out = out.where(filter_id_pattern_expr(self.id_pattern))
        return out


def with_calendar(df: DataFrame, style: str = "latest", date_column: str = "Fecha_Atencion") -> DataFrame:
    """Adds ``Mes_Num`` and ``Mes_Nombre`` from the service date in the given spelling."""
    from ..functions.text import month_name

    m = F.month(F.col(date_column))
    return df.withColumns({"Mes_Num": m, "Mes_Nombre": month_name(m, style)})


def filter_month_names(df: DataFrame, names: list[str], date_column: str = "Fecha_Atencion") -> DataFrame:
    """Rows whose service month, in any year, is one of the named months; none named means no filter."""
    from ..functions.text import month_numbers_from_names

    if not names:
        return df
    return df.where(F.month(F.col(date_column)).isin(month_numbers_from_names(names)))


def filter_staff(df: DataFrame, surname: str, given: str = "") -> DataFrame:
    """Rows of one staff member by trimmed names; an empty name matches all. Each
    name applies where its column exists; without both columns the rows stay as they are."""
    for column, name in (("Apellido_Paterno_Personal", surname), ("Nombres_Personal", given)):
        if column in df.columns and name.strip():
            df = df.where(strip(column) == F.lit(name.strip()))
    return df


def ids_in_text(text: str) -> list[str]:
    """Every run of ASCII digits in a free-text list of documents, in order."""
    return re.findall(r"[0-9]+", text or "")


def filter_id_list(df: DataFrame, text: str) -> DataFrame:
    """Rows whose trimmed document equals one of the digit runs of ``text``;
    a text without digits means no filter."""
    ids = ids_in_text(text)
    if not ids:
        return df
    return df.where(strip("Numero_Documento_Paciente").isin(ids))


def filter_id_pattern_expr(pattern: str) -> Column:
    """Unanchored regular-expression search in the untrimmed document."""
    return F.col("Numero_Documento_Paciente").cast("string").rlike(pattern)


def filter_numeric_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("dni_clean", valid_id()).where(F.col("dni_clean").isNotNull())


def staff_condition(surname: Column, given: Column) -> Column:
    """Trimmed staff surname equals ``surname`` and, unless ``given`` is '', trimmed
    given names equal ``given``."""
    return (strip("Apellido_Paterno_Personal") == surname) & (
        (given == F.lit("")) | (F.coalesce(strip("Nombres_Personal"), F.lit("")) == given)
    )
