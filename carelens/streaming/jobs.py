"""Incremental jobs over service records and workbook files that keep arriving.

Records arrive as Parquet files in a folder (in register order) and are read
with Structured Streaming, whose checkpoint fixes which files form each batch.
Each batch is aggregated and its partial result written inside ``foreachBatch``
(``batches.BatchResults``); reports combine the results of all batches. A batch that is
repeated after a stop replaces its own result, so none is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import strip, valid_id
from ..operators import audit as A
from ..operators.indicators import capture_ratio, condition_flag
from ..sources.parquet import catalog_items, trim_headers
from .batches import BatchResults, run_file_stream

# A file counts however old it is when it lands; by default a stream passes over
# files a week older than the newest one it has seen.
ANY_AGE = "36500d"


def record_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int = 1, schema: T.StructType | None = None
) -> DataFrame:
    """Service-record files of a folder as a stream, oldest file first. Without a
    schema, the schema of the files already in the folder is used. Column names
    are read as the files spell them, then trimmed."""
    schema = schema or spark.read.parquet(source_dir).schema
    files = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .parquet(source_dir)
    )
    return trim_headers(files)


# -- running dashboard indicators --------------------------------------------

def stream_dashboard_kpis(spark: SparkSession, source_dir: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """The dashboard indicators over all records received so far. Every batch leaves the row
    count and the new/continuing flags of each valid patient in it."""
    results = BatchResults(spark, f"{work}/kpi_batches", "vid string, n_rows long, n boolean, c boolean")

    def process(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(valid_id().alias("vid")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max(condition_flag("N").cast("boolean")).alias("n"),
            F.max(condition_flag("C").cast("boolean")).alias("c"),
        )
        results.write(batch_id, partial)

    run_file_stream(spark, record_stream(spark, source_dir, files_per_batch), f"{work}/kpi_checkpoint", process)
    patients = results.read().groupBy("vid").agg(F.sum("n_rows").alias("n_rows"), F.max("n").alias("n"), F.max("c").alias("c"))
    has = F.col("vid").isNotNull()
    totals = patients.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("services"),
        F.count("vid").alias("patients"),
        F.count_if(has & F.col("n")).alias("new_patients"),
        F.count_if(has & F.col("c")).alias("continuing_patients"),
    )
    return totals.withColumn("capture_ratio", capture_ratio(F.col("new_patients"), F.col("patients")))


# -- latest-evidence audit kept current --------------------------------------


def stream_latest_audit(
    spark: SparkSession, source_dir: str, catalog: DataFrame, work: str, files_per_batch: int = 1, band: A.AgeBand = A.ADULT
) -> DataFrame:
    """The latest-evidence audit over all records received so far.

    Every batch leaves, for each cohort patient in it, the most recent profile row and the latest
    evidence of each item, each a minimum of an ordering struct. One aggregation takes the minima of
    all batches, so the audit equals that over all records at once.
    """
    positions = [p for p, _, _, _ in catalog_items(catalog)]
    partial = lambda records: A.latest_audit_wide(A.latest_cohort_records(records, band), catalog, positions)
    results = BatchResults(spark, f"{work}/audit_batches", partial(spark.read.parquet(source_dir).limit(0)).schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        results.write(batch_id, partial(batch))

    run_file_stream(spark, record_stream(spark, source_dir, files_per_batch), f"{work}/audit_checkpoint", process)
    rows = results.read()
    patients = rows.groupBy("patient").agg(*(F.min(c).alias(c) for c in rows.columns if c != "patient"))
    return A.layout_latest(patients, positions)


def stream_audit_scores(
    spark: SparkSession, source_dir: str, catalog: DataFrame, work: str, files_per_batch: int = 1, band: A.AgeBand = A.ADULT
) -> DataFrame:
    """Audit scores over all records received so far. Every batch leaves one bit per
    patient and delivered item, and in ``scores`` the new scores of the patients it touched,
    from the bits of all batches. Items only add up, so a patient's highest score is the current one."""
    positions = [p for p, _, _, _ in catalog_items(catalog)]
    flags = lambda records: A.latest_item_flags(A.latest_cohort_records(records, band), catalog, positions)
    words = [c for c in flags(spark.read.parquet(source_dir).limit(0)).columns if c != "patient"]
    results = BatchResults(spark, f"{work}/score_batches", ", ".join(["patient string", *(f"{w} long" for w in words)]))

    scores = BatchResults(spark, f"{work}/scores", "Numero_Documento_Paciente string, Realizados long, Faltan long, Avance double, band string")

    def process(batch: DataFrame, batch_id: int) -> None:
        results.write(batch_id, flags(batch))
        touched = results.read(only=batch_id).select("patient")
        patients = results.read(before=batch_id + 1).join(touched, "patient", "left_semi").groupBy("patient").agg(*(F.bit_or(w).alias(w) for w in words))
        scores.write(batch_id, A.latest_scores(patients, A.count_flags(positions), len(positions)))

    run_file_stream(spark, record_stream(spark, source_dir, files_per_batch), f"{work}/score_checkpoint", process)
    current = F.max(F.struct("Realizados", "Faltan", "Avance", "band")).alias("score")
    return scores.read().groupBy("Numero_Documento_Paciente").agg(current).select("Numero_Documento_Paciente", "score.*")


# -- first appearance of each patient -----------------------------------------

def stream_new_patients(spark: SparkSession, source_dir: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Each valid patient once, from its first row in register order: a batch adds the
    patients that no batch before it has."""
    results = BatchResults(spark, f"{work}/new_patients", "id string, first_row_seq long, Fecha_Atencion date, facility string")

    def process(batch: DataFrame, batch_id: int) -> None:
        row = F.struct(F.col("row_seq").alias("first_row_seq"), "Fecha_Atencion", strip("Nombre_Establecimiento").alias("facility"))
        first = batch.select(valid_id().alias("id"), row.alias("row")).where("id is not null").groupBy("id").agg(F.min("row").alias("row"))
        results.write(batch_id, first.join(results.read(before=batch_id), "id", "left_anti").select("id", "row.*"))

    run_file_stream(spark, record_stream(spark, source_dir, files_per_batch), f"{work}/new_patients_checkpoint", process)
    return results.read()


# -- daily services with a lateness bound ------------------------------------


def late_after(first_rows: DataFrame, lateness_days: int) -> DataFrame:
    """``day`` and ``late_after``: rows of that day are late beyond this ``row_seq``, null if never.

    ``first_rows`` has the first ``row_seq`` of days. A row is late once a day more than
    ``lateness_days`` after its own has been entered. The window holds one row per calendar day.
    """
    days = first_rows.groupBy("day").agg(F.min("row_seq").alias("row_seq"))
    later = Window.orderBy(F.unix_date("day")).rangeBetween(lateness_days + 1, Window.unboundedFollowing)
    return days.select("day", F.min("row_seq").over(later).alias("late_after"))


def stream_facility_day_counts(
    spark: SparkSession, source_dir: str, work: str, lateness_days: int = 31, files_per_batch: int = 1
) -> DataFrame:
    """Daily services per trimmed facility, leaving out rows more than
    ``lateness_days`` older than the latest service date entered before them
    (undated rows are late); late rows are counted per facility instead."""
    # A null day holds the late rows. The first row of a day that matters to others is never late itself.
    results = BatchResults(spark, f"{work}/day_batches", "facility string, day date, n_rows long, row_seq long")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("row_seq", strip("Nombre_Establecimiento").alias("facility"), F.col("Fecha_Atencion").alias("day"))
        own = rows.groupBy("day").agg(F.min("row_seq").alias("row_seq"))
        known = results.read(before=batch_id).select("day", "row_seq").unionByName(own).where("day is not null")
        on_time = F.col("late_after").isNull() | (F.col("row_seq") <= F.col("late_after"))
        judged = rows.join(F.broadcast(late_after(known, lateness_days)), "day", "left")
        counts = judged.groupBy("facility", F.when(on_time, F.col("day")).alias("day"))
        results.write(batch_id, counts.agg(F.count(F.lit(1)).alias("n_rows"), F.min("row_seq").alias("row_seq")))

    run_file_stream(spark, record_stream(spark, source_dir, files_per_batch), f"{work}/day_checkpoint", process)
    counts = results.read().groupBy("facility", "day").agg(F.sum("n_rows").alias("n_rows"))
    late_rows = F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("n_rows"))), F.lit(0))
    late = counts.groupBy("facility").agg(late_rows.alias("late_rows"))
    return (
        counts.where("day is not null").select("facility", "day", F.col("n_rows").alias("services"), F.lit(None).cast("long").alias("late_rows"))
        .unionByName(late.select("facility", F.lit(None).cast("date").alias("day"), F.lit(None).cast("long").alias("services"), "late_rows"))
    )


# -- workbook files as they land ----------------------------------------------


def stream_register_ingest(spark: SparkSession, folder: str, output: str, checkpoint: str, files_per_batch: int = 50) -> DataFrame:
    """Ingests every new workbook of ``folder`` exactly once into the Parquet table
    at ``output`` (the file sink's log and the checkpoint make restarts safe)."""
    from ..plans.register import typed_register
    from ..sources.workbooks import decode_file_rows

    binary = "path string, modificationTime timestamp, length long, content binary"
    files = (
        spark.readStream.format("binaryFile")
        .schema(binary)
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .load(folder)
    )
    rows = typed_register(decode_file_rows(files, folder))
    query = (
        rows.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output)


# -- first-evidence audit kept current as workbooks land ----------------------


def stream_first_audit(
    spark: SparkSession, folder: str, catalog: DataFrame, work: str, files_per_batch: int = 50, band: A.AgeBand = A.ADULT
) -> DataFrame:
    """The first-evidence audit over all workbook files that have landed in ``folder``.

    Every batch leaves, for each patient in it, the last matched row in file order (a maximum)
    and the first match of each item (minima); one aggregation joins those of all batches.
    """
    from ..sources.workbooks import decode_file_rows

    positions = [p for p, _, _, _ in catalog_items(catalog)]
    binary = "path string, modificationTime timestamp, length long, content binary"
    partial = lambda files: A.first_audit_wide(A.first_matches(A.first_cohort_records(decode_file_rows(files, folder), band), catalog), positions)
    results = BatchResults(spark, f"{work}/first_audit_batches", partial(spark.createDataFrame([], binary)).schema)
    files = (
        spark.readStream.format("binaryFile")
        .schema(binary)
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .load(folder)
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        results.write(batch_id, partial(batch))

    run_file_stream(spark, files, f"{work}/first_audit_checkpoint", process)
    rows, patient = results.read(), "Numero_Documento_Paciente"
    patients = rows.groupBy(patient).agg(*((F.max if c == "profile" else F.min)(c).alias(c) for c in rows.columns if c != patient))
    return A.layout_first(patients, positions)
