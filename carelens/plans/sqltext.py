"""Pieces of DuckDB SQL shared by the reference queries that the tests run.

The reference queries restate each report in plain SQL so that the Spark plans
can be checked against an independent engine over the same tables.
"""

# Unicode white space as an RE2 character class: tab to carriage return, next
# line, and every space, line and paragraph separator.
WS_CLASS = r"[\t-\r\x{85}\p{Z}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def valid_id(expr: str = "Numero_Documento_Paciente") -> str:
    t = strip(expr)
    return f"(CASE WHEN regexp_matches({t}, '^[0-9]+$') THEN {t} END)"


def audit_patient(expr: str = "Numero_Documento_Paciente") -> str:
    return f"coalesce({expr}, 'None')"


def dmy(expr: str) -> str:
    return f"strftime({expr}, '%d/%m/%Y')"


def parse_date_text(expr: str) -> str:
    h = f"substr({expr}, 1, 10)"
    return (
        f"coalesce("
        f"CASE WHEN regexp_matches({h}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN try_strptime({h}, '%Y-%m-%d')::DATE END, "
        f"CASE WHEN regexp_matches({h}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN try_strptime({h}, '%d/%m/%Y')::DATE END, "
        f"CASE WHEN regexp_matches({h}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$') THEN try_strptime({h}, '%d-%m-%Y')::DATE END)"
    )


def mean_tenths_2dp(expr: str) -> str:
    """Mean of values with one decimal, rounded half up to two decimals, in exact
    integer arithmetic (null when there are no values)."""
    s = f"sum(CAST(round({expr} * 10) AS BIGINT))"
    n = f"nullif(count({expr}), 0)"
    return f"(floor((20 * {s} + {n}) / (2 * {n})) / 100.0)::DOUBLE"
