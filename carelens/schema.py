"""Declared schemas of the inputs and fixed names used inside the engine."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 record columns of a service record, in export order.
RECORD_FIELDS = (
    ("Fecha_Atencion", T.DateType()),
    ("Anio", T.IntegerType()),
    ("Mes", T.StringType()),
    ("Nombre_Establecimiento", T.StringType()),
    ("Codigo_Item", T.StringType()),
    ("Descripcion_Item", T.StringType()),
    ("Valor_Lab", T.StringType()),
    ("Tipo_Diagnostico", T.StringType()),
    ("Id_Condicion_Servicio", T.StringType()),
    ("Descripcion_Financiador", T.StringType()),
    ("Numero_Documento_Paciente", T.StringType()),
    ("Apellido_Paterno_Paciente", T.StringType()),
    ("Apellido_Materno_Paciente", T.StringType()),
    ("Nombres_Paciente", T.StringType()),
    ("Genero", T.StringType()),
    ("Edad_Reg", T.IntegerType()),
    ("Anio_Actual_Paciente", T.IntegerType()),
    ("Fecha_Ultima_Regla", T.StringType()),
    ("Apellido_Paterno_Personal", T.StringType()),
    ("Apellido_Materno_Personal", T.StringType()),
    ("Nombres_Personal", T.StringType()),
    ("Lote", T.StringType()),
    ("Num_Pag", T.IntegerType()),
    ("Num_Reg", T.IntegerType()),
)
RECORD_COLUMNS = tuple(n for n, _ in RECORD_FIELDS)

# Service records as exported to Parquet: a register sequence plus the 24 columns.
VISITS_SCHEMA = T.StructType(
    [T.StructField("row_seq", T.LongType(), False)]
    + [T.StructField(n, t, True) for n, t in RECORD_FIELDS]
)

# Workbook rows: the service date stays text as typed in the sheet.
REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("file_modified_at", T.TimestampType(), False),
        T.StructField("sheet_row", T.IntegerType(), False),
    ]
    + [
        T.StructField(n, T.StringType() if n == "Fecha_Atencion" else t, True)
        for n, t in RECORD_FIELDS
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("package", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("code", T.StringType(), False),
        T.StructField("required_value", T.StringType(), True),
        T.StructField("label", T.StringType(), False),
    ]
)

# Care-package audits cover this many items; item columns are item_01 .. item_30.
PACKAGE_SIZE = 30


def item_column(position: int) -> str:
    return f"item_{position:02d}"


ITEM_COLUMNS = tuple(item_column(p) for p in range(1, PACKAGE_SIZE + 1))
