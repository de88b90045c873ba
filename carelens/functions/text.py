"""Column expressions for the text columns of service records.

Every function here returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation and never call Python per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Texts that the audits read as "no value" in an evidence cell.
BLANK_VALUES = ("", "nan", "None", "NaN")

# Diagnosis types and their readable names.
DIAGNOSIS_LABELS = {
    "D": "Definitivo",
    "P": "Presuntivo",
    "R": "Repetitivo",
    "S": "Sintomático",
    "E": "Enfermedad crónica",
}

# Spanish month names in the audit spelling (upper case, SETIEMBRE).
MONTHS_UPPER = (
    "ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO",
    "JULIO", "AGOSTO", "SETIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE",
)

# Spanish month names in the workbook audit spelling (capitalised, Septiembre).
MONTHS_FIRST_AUDIT = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)

# Spanish month names in the dashboard spelling (capitalised, Setiembre).
MONTHS_TITLE = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Setiembre", "Octubre", "Noviembre", "Diciembre",
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove Unicode white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def rstrip(c: str | Column) -> Column:
    return F.rtrim(col_(c), F.lit(WHITE_SPACE))


def is_ascii_digits(c: str | Column) -> Column:
    return col_(c).rlike(r"\A[0-9]+\z")


def is_unicode_digits(c: str | Column) -> Column:
    return col_(c).rlike(r"\A\p{Nd}+\z")


def valid_id(c: str | Column = "Numero_Documento_Paciente") -> Column:
    """The trimmed patient document when it is made only of ASCII digits, else null.

    This is the identity used by every patient count of the dashboard.
    """
    t = strip(col_(c))
    return F.when(is_ascii_digits(t), t)


def roster_id(c: str | Column = "Numero_Documento_Paciente") -> Column:
    """The untrimmed document when it is only Unicode decimal digits, else null."""
    return F.when(is_unicode_digits(col_(c)), col_(c))


def audit_patient(c: str | Column = "Numero_Documento_Paciente") -> Column:
    """Patient key of the latest-evidence audit: the raw document, null read as 'None'."""
    return F.coalesce(col_(c), F.lit("None"))


def clean_code(c: str | Column = "Codigo_Item", upper: bool = True) -> Column:
    t = strip(col_(c))
    return F.upper(t) if upper else t


def clean_value(c: str | Column = "Valor_Lab") -> Column:
    """Trimmed result value, null read as the empty text."""
    return F.coalesce(strip(col_(c)), F.lit(""))


def full_name(*parts: str) -> Column:
    """Name parts joined by single spaces; null when any part is null."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(F.col(p))
    return F.concat(*pieces)


def _literal_map(mapping: dict) -> Column:
    kv: list[Column] = []
    for k, v in mapping.items():
        kv += [F.lit(k), F.lit(v)]
    return F.create_map(*kv)


def decode_diagnosis(c: str | Column = "Tipo_Diagnostico") -> Column:
    """Readable diagnosis type: D, P, R, S, E decoded after trim and upper-case;
    other codes keep their trimmed text; null reads 'None'."""
    t = strip(col_(c))
    return F.coalesce(
        F.try_element_at(_literal_map(DIAGNOSIS_LABELS), F.upper(t)), t, F.lit("None")
    )


def short_label(c: str | Column, n: int) -> Column:
    """Chart label: trimmed text (null as 'None'); longer than n keeps n-1 characters,
    right-trimmed, followed by an ellipsis."""
    t = F.coalesce(strip(col_(c)), F.lit("None"))
    return F.when(
        F.length(t) > n, F.concat(rstrip(F.substring(t, 1, n - 1)), F.lit("…"))
    ).otherwise(t)


def month_name_upper(month_number: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTHS_UPPER]), month_number)


def month_name_title(month_number: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTHS_TITLE]), month_number)


def month_name(month_number: Column, style: str = "latest") -> Column:
    """Spanish month name: 'latest' spells ENERO .. SETIEMBRE, 'first' spells
    Enero .. Septiembre, 'dashboard' spells Enero .. Setiembre."""
    names = {"latest": MONTHS_UPPER, "first": MONTHS_FIRST_AUDIT, "dashboard": MONTHS_TITLE}[style]
    return F.try_element_at(F.array(*[F.lit(m) for m in names]), month_number)


def month_numbers_from_names(names: list[str]) -> list[int]:
    """Month numbers of Spanish month names in any of the spellings above."""
    lookup = {}
    for table in (MONTHS_UPPER, MONTHS_FIRST_AUDIT, MONTHS_TITLE):
        for i, n in enumerate(table, start=1):
            lookup[n.upper()] = i
    out = []
    for n in names:
        key = n.strip().upper()
        if key not in lookup:
            raise ValueError(f"unknown month name: {n}")
        out.append(lookup[key])
    return out


def month_number_text(c: str | Column = "Mes") -> Column:
    """Whole month number 1 to 12 from text such as '3', '03', ' 3 ' or '3.0', else null."""
    t = strip(col_(c).cast("string"))
    as_int = F.when(t.rlike(r"\A[0-9]+(\.0+)?\z"), F.regexp_extract(t, r"\A([0-9]+)", 1).try_cast("int"))
    return F.when(as_int.between(1, 12), as_int)


def month_text_variants(months: list[int]) -> list[str]:
    """The texts of Mes that the dashboard's month selector accepts for the given months."""
    out: list[str] = []
    for m in months:
        if not 1 <= int(m) <= 12:
            raise ValueError(f"month out of range: {m}")
        out += [str(m), f"{m:02d}", f"{m}.0"]
    return sorted(set(out))
