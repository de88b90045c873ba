"""Date expressions: lenient parsing of service-date text and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import BLANK_VALUES, col_, strip

# Service-date text styles in the order they are tried, as (name, Spark pattern).
# The names are the patterns as users write them; the Spark patterns accept one-
# or two-digit day and month.
DATE_FORMATS = (
    ("yyyy-MM-dd", "yyyy-M-d"),
    ("dd/MM/yyyy", "d/M/yyyy"),
    ("dd-MM-yyyy", "d-M-yyyy"),
)


def date_head(c: str | Column = "Fecha_Atencion") -> Column:
    """First 10 characters of a date text (drops a trailing time)."""
    return F.substring(col_(c).cast("string"), 1, 10)


def try_parse(text: Column, spark_pattern: str) -> Column:
    return F.try_to_date(text, spark_pattern)


def parse_date_per_row(c: str | Column = "Fecha_Atencion") -> Column:
    """Date from the first 10 characters with the first style that fits this row."""
    head = date_head(c)
    return F.coalesce(*[try_parse(head, p) for _, p in DATE_FORMATS])


def matching_format_per_row(c: str | Column = "Fecha_Atencion") -> Column:
    head = date_head(c)
    expr = F.lit(None).cast("string")
    for name, p in reversed(DATE_FORMATS):
        expr = F.when(try_parse(head, p).isNotNull(), F.lit(name)).otherwise(expr)
    return expr


def format_dmy(c: str | Column, sep: str = "/") -> Column:
    return F.date_format(col_(c), f"dd{sep}MM{sep}yyyy")


def iso_text_to_dmy(c: str | Column) -> Column:
    """'yyyy-MM-dd' text rewritten as 'dd-MM-yyyy'; anything else becomes ''."""
    t = col_(c).cast("string")
    d = F.when(t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))
    return F.coalesce(F.date_format(d, "dd-MM-yyyy"), F.lit(""))


def evidence_cell(date: Column, value: Column, blanks: tuple[str, ...] = BLANK_VALUES) -> Column:
    """Audit cell text: 'dd/MM/yyyy (value)', or the date alone for a blank value."""
    v = strip(value)
    d = format_dmy(date)
    return F.when(v.isNull() | v.isin(*blanks), d).otherwise(F.concat(d, F.lit(" ("), v, F.lit(")")))


def month_start(c: str | Column) -> Column:
    return F.trunc(col_(c), "month")
