"""Ready-to-run jobs: each takes a session and the folder holding the tables.

The folder holds ``service_records.parquet`` (the Parquet export of service
records), ``register_rows.parquet`` (the workbook exports, one row per sheet
row) and ``care_items.parquet`` (the two care-package catalogs). Each job
returns a DataFrame; jobs that keep tables or reports write them under a new
folder of the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .operators.filters import AuditSelection, DashboardSelection
from .plans import approx, audits, dashboard, followup, identity, quality, trends
from .plans import register as register_plans
from .sources.parquet import read_catalog, read_register_rows, read_visits

# Parameters of the standard reports.
ID_LIST_TEXT = "pacientes 00000000; 0000000-1 y 12"
ID_PATTERN = "^0{3}[1-9]"
AUDIT_ID_PATTERN = "00[1-4]"
DEFAULT_FACILITY_TEXT = "CENTRO DE SALUD"
AS_OF = dt.date(2026, 12, 31)
FORECAST_START = dt.date(2026, 7, 1)


def table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_visits(spark, table(data_dir, "service_records"))


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_register_rows(spark, table(data_dir, "register_rows"))


def catalog(spark: SparkSession, data_dir: str, package: str) -> DataFrame:
    return read_catalog(spark, table(data_dir, "care_items"), package)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows written as a table below the session's checkpoint folder."""
    from .session import work_dir

    path = f"{work_dir(df.sparkSession)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# -- dashboard ---------------------------------------------------------------


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard indicators with nothing selected."""
    return dashboard.dashboard_kpis(visits(spark, data_dir))


def dashboard_kpis_one_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard indicators for March, limited to March of the base year."""
    return dashboard.dashboard_kpis(visits(spark, data_dir), DashboardSelection(months=(3,)))


def dashboard_kpis_two_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard indicators for January and February of every year."""
    return dashboard.dashboard_kpis(visits(spark, data_dir), DashboardSelection(months=(1, 2)))


def dashboard_kpis_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard indicators for January with explicit start and end dates."""
    sel = DashboardSelection(months=(1,), start=dt.date(2025, 1, 10), end=dt.date(2025, 1, 20))
    return dashboard.dashboard_kpis(visits(spark, data_dir), sel)


def dashboard_kpis_facility_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard indicators for the busiest facility and two item codes as stored."""
    return dashboard.kpis_for_busiest_facility(visits(spark, data_dir), ("99801", "Z019"))


def top_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six most frequent activities with chart labels."""
    return dashboard.top_activities(visits(spark, data_dir))


def top_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six busiest facilities with chart labels."""
    return dashboard.top_facilities(visits(spark, data_dir))


def top_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest payer groups, null and 'None' payers removed after ranking."""
    return dashboard.top_payers(visits(spark, data_dir))


def diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services per raw diagnosis type with its readable label."""
    return dashboard.diagnosis_counts(visits(spark, data_dir))


def staff_workload_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services per staff member with a grand-total row."""
    return dashboard.staff_workload_total(visits(spark, data_dir))


def patient_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered patient list from each document's first record."""
    return dashboard.patient_roster(visits(spark, data_dir))


def staff_patient_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient list of the busiest staff member."""
    return dashboard.staff_patient_roster(visits(spark, data_dir))


def staff_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard indicators narrowed to the busiest staff member."""
    return dashboard.staff_dashboard_kpis(visits(spark, data_dir))


def roster_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster sizes before and after narrowing to the busiest staff member."""
    return dashboard.roster_size(visits(spark, data_dir))


def registered_patient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid patient documents in the whole table."""
    return dashboard.registered_patient_count(visits(spark, data_dir))


def records_for_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the documents named in a free-text list."""
    return dashboard.records_for_id_list(visits(spark, data_dir), ID_LIST_TEXT)


def dashboard_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choices of the dashboard selectors."""
    return dashboard.dashboard_facets(visits(spark, data_dir))


def base_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base year bounding a one-month date selection."""
    return dashboard.base_year_table(visits(spark, data_dir))


# -- latest-evidence audit ---------------------------------------------------


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records cleaned as the latest-evidence audit reads them."""
    return audits.clean_records(visits(spark, data_dir))


def audit_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the latest-evidence care-package audit, one row per cohort patient, and returns the table."""
    return written(audits.latest_audit(visits(spark, data_dir), catalog(spark, data_dir, "latest")), "audit_latest")


def audit_latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients, progress bands, mean progress and rating of the latest-evidence audit."""
    return audits.latest_summary(audit_latest_scores(spark, data_dir))


def audit_latest_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-evidence audit for the busiest facility in March."""
    return audits.latest_audit_selected(visits(spark, data_dir), catalog(spark, data_dir, "latest"))


def audit_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item counts, progress and band per cohort patient."""
    return audits.latest_scores(visits(spark, data_dir), catalog(spark, data_dir, "latest"))


def audit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit patients numbered by progress."""
    return audits.ranking(audit_latest_scores(spark, data_dir))


def latest_item_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest evidence per cohort patient and item, in long form."""
    from .operators.audit import latest_cohort_records, latest_item_evidence as evidence

    return evidence(latest_cohort_records(visits(spark, data_dir)), catalog(spark, data_dir, "latest"))


def patient_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent cohort record per patient."""
    from .operators.audit import latest_cohort_records, latest_profile

    return latest_profile(latest_cohort_records(visits(spark, data_dir)))


def match_catalog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service records matched to latest-evidence package items."""
    m = audits.match_catalog_all(visits(spark, data_dir), catalog(spark, data_dir, "latest"), upper_codes=True)
    return m.select("row_seq", "position", "Numero_Documento_Paciente", "Fecha_Atencion", m["value_key"].alias("value"))


def item_coverage_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cohort patients with evidence of each item."""
    return audits.item_coverage(visits(spark, data_dir), catalog(spark, data_dir, "latest"))


def item_coverage_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item coverage per profile facility."""
    return audits.item_coverage_by_facility(visits(spark, data_dir), catalog(spark, data_dir, "latest"))


def care_gaps_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items each cohort patient still lacks."""
    return audits.care_gaps(visits(spark, data_dir), catalog(spark, data_dir, "latest"))


def overdue_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items last delivered more than a year before the as-of date."""
    return audits.overdue_items(visits(spark, data_dir), catalog(spark, data_dir, "latest"), AS_OF)


def progress_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and mean progress per current age."""
    scores = audits.latest_scores(visits(spark, data_dir), catalog(spark, data_dir, "latest"), profile=("Anio_Actual_Paciente",))
    return audits.progress_by_age(scores)


def progress_by_sex_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients, mean progress and critical count per sex and payer."""
    profile = ("Genero", "Descripcion_Financiador")
    return audits.progress_by_sex_payer(audits.latest_scores(visits(spark, data_dir), catalog(spark, data_dir, "latest"), profile=profile))


def sampled_progress_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean progress estimated from a 10% sample of patients."""
    return audits.sampled_progress(visits(spark, data_dir), catalog(spark, data_dir, "latest"))


def cohort_patients_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort patients and services per facility and sex."""
    return audits.cohort_patients_by_facility(visits(spark, data_dir))


# -- first-evidence audit ----------------------------------------------------


def audit_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the first-evidence care-package audit over the workbook rows and returns the table."""
    return written(audits.first_audit(register(spark, data_dir), catalog(spark, data_dir, "first")), "audit_first")


def audit_first_id_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-evidence audit for the documents that match a regular expression."""
    selection = AuditSelection(id_pattern=AUDIT_ID_PATTERN)
    return audits.first_audit(register(spark, data_dir), catalog(spark, data_dir, "first"), selection)


def audit_month_end_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-evidence audit totals as they stood at the end of each month."""
    return followup.month_end_history(visits(spark, data_dir), catalog(spark, data_dir, "latest"))


def audit_gap_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items missing from the service records that the workbooks prove delivered."""
    return followup.audit_gap_recovery(visits(spark, data_dir), register(spark, data_dir), catalog(spark, data_dir, "latest"))


def audit_first_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-evidence audit for the busiest workbook facility in March."""
    return audits.first_audit_selected(register(spark, data_dir), catalog(spark, data_dir, "first"))


def audit_latest_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-evidence audit for the documents of a free-text list."""
    sel = AuditSelection(id_text=ID_LIST_TEXT)
    return audits.latest_audit(visits(spark, data_dir), catalog(spark, data_dir, "latest"), sel)


def facility_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients lacking each item, per profile facility."""
    return audits.facility_item_gaps(visits(spark, data_dir), catalog(spark, data_dir, "latest"))


def audit_first_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients, complete patients and mean progress of the first-evidence audit."""
    return audits.first_summary(audits.first_scores(register(spark, data_dir), catalog(spark, data_dir, "first")))


def match_catalog_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook rows matched to first-evidence package items."""
    m = audits.match_catalog_all(register(spark, data_dir), catalog(spark, data_dir, "first"), upper_codes=False)
    return m.select("source_file", "sheet_row", "position", "Numero_Documento_Paciente")


def first_item_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """First evidence per patient and item, in long form."""
    from .operators.audit import first_item_evidence as evidence

    return evidence(audits.first_matches(register(spark, data_dir), catalog(spark, data_dir, "first")))


def patient_last_matched_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last matched workbook row per first-evidence patient."""
    from .operators.audit import last_matched_profile

    return last_matched_profile(audits.first_matches(register(spark, data_dir), catalog(spark, data_dir, "first")))


# -- data quality ------------------------------------------------------------


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of records equal in every record column."""
    return quality.duplicate_records(visits(spark, data_dir))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values per record column."""
    return quality.column_quality_profile(visits(spark, data_dir))


def patient_id_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct documents per document problem."""
    return quality.patient_id_issues(visits(spark, data_dir))


def codes_outside_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes in use outside both care packages."""
    return quality.codes_outside_packages(visits(spark, data_dir), spark.read.parquet(table(data_dir, "care_items")))


def code_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result values per package code and whether the packages accept them."""
    return quality.code_value_profile(visits(spark, data_dir), spark.read.parquet(table(data_dir, "care_items")))


# -- activity over time ------------------------------------------------------


def facility_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services, patients and new patients per facility and month."""
    return trends.facility_month_activity(visits(spark, data_dir))


def monthly_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dashboard indicators."""
    return trends.monthly_capture(visits(spark, data_dir))


def staff_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services, patients, days and facilities per staff member."""
    return trends.staff_patient_counts(visits(spark, data_dir))


def staff_monthly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services and patients per staff member and month."""
    return trends.staff_monthly_workload(visits(spark, data_dir))


def payer_mix_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of services per payer within each facility."""
    return trends.payer_mix_by_facility(visits(spark, data_dir))


def diagnosis_mix_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services per decoded diagnosis type within each facility."""
    return trends.diagnosis_mix_by_facility(visits(spark, data_dir))


def patient_visit_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last visit, visit days and longest gap per patient."""
    return trends.patient_visit_span(visits(spark, data_dir))


def repeat_services_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat deliveries within 30 days per item code."""
    return trends.repeat_services_30d(visits(spark, data_dir))


def rolling_30d_facility_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-day services per facility and day."""
    return trends.rolling_30d_facility_services(visits(spark, data_dir))


def facility_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in services per facility."""
    return trends.facility_month_over_month(visits(spark, data_dir))


def patient_care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Care episodes per patient, split by gaps over 7 days."""
    return trends.patient_care_episodes(visits(spark, data_dir))


def new_patient_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients of each starting month who return in each later month."""
    return followup.new_patient_retention(visits(spark, data_dir))


def new_patient_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records calling a patient new despite an earlier service."""
    return followup.new_patient_flag_conflicts(visits(spark, data_dir))


# -- workbook exports --------------------------------------------------------


def parse_dates_column_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook service dates parsed with one style for the column."""
    return register_plans.parse_dates_column_format(register(spark, data_dir))


def parse_dates_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook service dates parsed with the first style that fits each row."""
    return register_plans.parse_dates_per_row(register(spark, data_dir))


def id_pattern_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook rows whose document matches a regular expression."""
    return register_plans.id_pattern_records(register(spark, data_dir), ID_PATTERN)


def register_month_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month choices of the workbook audit."""
    return register_plans.month_choices(register(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last modification time of the workbook files."""
    return register_plans.source_freshness(register(spark, data_dir))


def late_register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entered in a later month's workbook, per file."""
    return register_plans.late_register_rows(register(spark, data_dir))


def register_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per facility and month in both exports."""
    return register_plans.register_export_reconciliation(visits(spark, data_dir), register(spark, data_dir))


def audit_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and facility choices of the audit pages."""
    return register_plans.audit_facets(visits(spark, data_dir), DEFAULT_FACILITY_TEXT)


# -- estimates and identities ------------------------------------------------


def approx_patients_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per facility."""
    return approx.approx_patients_by_facility(visits(spark, data_dir))


def approx_monthly_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per month."""
    return approx.approx_monthly_patients(visits(spark, data_dir))


def approx_top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes above 1% of the rows."""
    return approx.frequent_codes(visits(spark, data_dir), 0.01)


def approx_age_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age quartiles per facility from a quantile sketch."""
    return approx.approx_age_quartiles(visits(spark, data_dir))


def patient_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document variants linked into one patient."""
    return identity.patient_identity_links(visits(spark, data_dir), register(spark, data_dir))


def code_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing item codes filled from activity descriptions."""
    return identity.code_from_description(visits(spark, data_dir))


# -- reports written to files ------------------------------------------------


def audit_latest_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the latest-evidence audit report and returns its rows, read back as text."""
    from .session import work_dir

    folder = work_dir(spark)
    audits.export_latest_csv(audit_latest(spark, data_dir), catalog(spark, data_dir, "latest"), f"{folder}/audit_latest.csv", f"{folder}/audit_latest_rows")
    return spark.read.parquet(f"{folder}/audit_latest_rows")


def audit_first_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the first-evidence audit report and returns its rows, read back as text."""
    from .session import work_dir

    folder = work_dir(spark)
    audits.export_first_csv(audit_first(spark, data_dir), catalog(spark, data_dir, "first"), f"{folder}/audit_first.csv", f"{folder}/audit_first_rows")
    return spark.read.parquet(f"{folder}/audit_first_rows")


def audit_facility_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the latest-evidence audit report of every facility; returns a summary line per facility."""
    from .plans.facility_reports import write_facility_reports
    from .session import work_dir

    return write_facility_reports(visits(spark, data_dir), catalog(spark, data_dir, "latest"), f"{work_dir(spark)}/facilities")


def publish_service_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the service table from the workbook exports and sets undated rows aside; returns the table."""
    from .plans import publish
    from .session import work_dir

    return publish.publish_service_table(register(spark, data_dir), f"{work_dir(spark)}/published")[0]


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the dashboard's indicators for every choice of facility, item and month; returns them."""
    from .plans.cube import write_cube
    from .session import work_dir

    return write_cube(visits(spark, data_dir), f"{work_dir(spark)}/cube")


def merged_care_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one care history per patient from the service records and the workbooks; returns it."""
    from .plans.history import publish_care_history
    from .session import work_dir

    return publish_care_history(visits(spark, data_dir), register(spark, data_dir), f"{work_dir(spark)}/history")


def missing_document_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the service table with documents found by name, sex and age; returns the candidates per unidentified record."""
    from .plans.unidentified import fill_missing_documents
    from .session import work_dir

    return fill_missing_documents(visits(spark, data_dir), f"{work_dir(spark)}/identified")[1]


def research_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the service table for research, with pseudonyms by the secret of the environment; returns it."""
    from .plans.research import pseudonym_secret, publish_research_extract
    from .session import work_dir

    return publish_research_extract(visits(spark, data_dir), pseudonym_secret(), f"{work_dir(spark)}/research")


def return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each patient returns in the third quarter of 2026, learned from the quarters before."""
    from .plans.forecast import return_forecast as forecast
    from .session import work_dir

    return forecast(visits(spark, data_dir), FORECAST_START, f"{work_dir(spark)}/forecast")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the indicators, breakdowns, staff workload and roster; returns their row counts."""
    from .plans.refresh import refresh_dashboard
    from .session import work_dir

    return refresh_dashboard(visits(spark, data_dir), f"{work_dir(spark)}/dashboard")


def dashboard_selection_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the dashboard for the eight busiest facilities, the package codes and March; returns its breakdowns."""
    from .plans.refresh import refresh_selection
    from .session import work_dir

    codes = spark.read.parquet(table(data_dir, "care_items"))
    return refresh_selection(visits(spark, data_dir), codes, f"{work_dir(spark)}/selection")


def audit_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes both audits, their CSV reports and summaries; returns one summary row per package."""
    from .plans.refresh import refresh_audits
    from .session import work_dir

    return refresh_audits(
        spark,
        visits(spark, data_dir),
        register(spark, data_dir),
        catalog(spark, data_dir, "latest"),
        catalog(spark, data_dir, "first"),
        f"{work_dir(spark)}/audits",
    )
