"""Each report against its reference SQL, run by DuckDB over the same tables."""

import pytest

from carelens import jobs
from carelens.plans import audits, cube, dashboard, followup, history, identity, quality, refresh, register, trends, unidentified

from helpers import assert_same, duck, sql_rows

CASES = {
    "dashboard_kpis": (jobs.dashboard_kpis, dashboard.DASHBOARD_KPIS_SQL),
    "dashboard_kpis_one_month": (jobs.dashboard_kpis_one_month, dashboard.DASHBOARD_KPIS_ONE_MONTH_SQL),
    "dashboard_kpis_two_months": (jobs.dashboard_kpis_two_months, dashboard.DASHBOARD_KPIS_TWO_MONTHS_SQL),
    "dashboard_kpis_date_range": (jobs.dashboard_kpis_date_range, dashboard.DASHBOARD_KPIS_DATE_RANGE_SQL),
    "dashboard_kpis_facility_code": (jobs.dashboard_kpis_facility_code, dashboard.DASHBOARD_KPIS_FACILITY_CODE_SQL),
    "top_activities": (jobs.top_activities, dashboard.TOP_ACTIVITIES_SQL),
    "top_facilities": (jobs.top_facilities, dashboard.TOP_FACILITIES_SQL),
    "top_payers": (jobs.top_payers, dashboard.TOP_PAYERS_SQL),
    "diagnosis_counts": (jobs.diagnosis_counts, dashboard.DIAGNOSIS_COUNTS_SQL),
    "staff_workload_total": (jobs.staff_workload_total, dashboard.STAFF_WORKLOAD_TOTAL_SQL),
    "patient_roster": (jobs.patient_roster, dashboard.PATIENT_ROSTER_SQL),
    "staff_patient_roster": (jobs.staff_patient_roster, dashboard.STAFF_PATIENT_ROSTER_SQL),
    "roster_size": (jobs.roster_size, dashboard.ROSTER_SIZE_SQL),
    "staff_dashboard_kpis": (jobs.staff_dashboard_kpis, dashboard.STAFF_DASHBOARD_KPIS_SQL),
    "registered_patient_count": (jobs.registered_patient_count, dashboard.REGISTERED_PATIENT_COUNT_SQL),
    "records_for_id_list": (jobs.records_for_id_list, dashboard.RECORDS_FOR_ID_LIST_SQL),
    "base_year": (jobs.base_year, dashboard.BASE_YEAR_SQL),
    "clean_records": (jobs.clean_records, audits.CLEAN_RECORDS_SQL),
    "parse_dates_column_format": (jobs.parse_dates_column_format, register.PARSE_DATES_COLUMN_FORMAT_SQL),
    "dashboard_refresh": (jobs.dashboard_refresh, refresh.DASHBOARD_REFRESH_SQL),
    "audit_refresh": (jobs.audit_refresh, refresh.AUDIT_REFRESH_SQL),
    "audit_latest": (jobs.audit_latest, audits.AUDIT_LATEST_SQL),
    "audit_latest_id_list": (jobs.audit_latest_id_list, audits.AUDIT_LATEST_ID_LIST_SQL),
    "audit_first_selected": (jobs.audit_first_selected, audits.AUDIT_FIRST_SELECTED_SQL),
    "facility_item_gaps": (jobs.facility_item_gaps, audits.FACILITY_ITEM_GAPS_SQL),
    "audit_latest_csv_export": (jobs.audit_latest_csv_export, audits.AUDIT_LATEST_CSV_EXPORT_SQL),
    "audit_first_csv_export": (jobs.audit_first_csv_export, audits.AUDIT_FIRST_CSV_EXPORT_SQL),
    "audit_latest_selected": (jobs.audit_latest_selected, audits.AUDIT_LATEST_SELECTED_SQL),
    "audit_latest_summary": (jobs.audit_latest_summary, audits.AUDIT_LATEST_SUMMARY_SQL),
    "audit_latest_scores": (jobs.audit_latest_scores, audits.AUDIT_LATEST_SCORES_SQL),
    "audit_ranking": (jobs.audit_ranking, audits.AUDIT_RANKING_SQL),
    "latest_item_evidence": (jobs.latest_item_evidence, audits.LATEST_ITEM_EVIDENCE_SQL),
    "patient_latest_profile": (jobs.patient_latest_profile, audits.PATIENT_LATEST_PROFILE_SQL),
    "match_catalog_latest": (jobs.match_catalog_latest, audits.MATCH_CATALOG_LATEST_SQL),
    "item_coverage_latest": (jobs.item_coverage_latest, audits.ITEM_COVERAGE_LATEST_SQL),
    "item_coverage_by_facility": (jobs.item_coverage_by_facility, audits.ITEM_COVERAGE_BY_FACILITY_SQL),
    "care_gaps_latest": (jobs.care_gaps_latest, audits.CARE_GAPS_LATEST_SQL),
    "overdue_items": (jobs.overdue_items, audits.OVERDUE_ITEMS_SQL),
    "progress_by_age": (jobs.progress_by_age, audits.PROGRESS_BY_AGE_SQL),
    "progress_by_sex_payer": (jobs.progress_by_sex_payer, audits.PROGRESS_BY_SEX_PAYER_SQL),
    "cohort_patients_by_facility": (jobs.cohort_patients_by_facility, audits.COHORT_PATIENTS_BY_FACILITY_SQL),
    "audit_first": (jobs.audit_first, audits.AUDIT_FIRST_SQL),
    "audit_first_summary": (jobs.audit_first_summary, audits.AUDIT_FIRST_SUMMARY_SQL),
    "match_catalog_first": (jobs.match_catalog_first, audits.MATCH_CATALOG_FIRST_SQL),
    "first_item_evidence": (jobs.first_item_evidence, audits.FIRST_ITEM_EVIDENCE_SQL),
    "patient_last_matched_profile": (jobs.patient_last_matched_profile, audits.PATIENT_LAST_MATCHED_PROFILE_SQL),
    "duplicate_records": (jobs.duplicate_records, quality.DUPLICATE_RECORDS_SQL),
    "column_quality_profile": (jobs.column_quality_profile, quality.COLUMN_QUALITY_PROFILE_SQL),
    "patient_id_issues": (jobs.patient_id_issues, quality.PATIENT_ID_ISSUES_SQL),
    "codes_outside_packages": (jobs.codes_outside_packages, quality.CODES_OUTSIDE_PACKAGES_SQL),
    "code_value_profile": (jobs.code_value_profile, quality.CODE_VALUE_PROFILE_SQL),
    "facility_month_activity": (jobs.facility_month_activity, trends.FACILITY_MONTH_ACTIVITY_SQL),
    "monthly_capture": (jobs.monthly_capture, trends.MONTHLY_CAPTURE_SQL),
    "staff_patient_counts": (jobs.staff_patient_counts, trends.STAFF_PATIENT_COUNTS_SQL),
    "staff_monthly_workload": (jobs.staff_monthly_workload, trends.STAFF_MONTHLY_WORKLOAD_SQL),
    "payer_mix_by_facility": (jobs.payer_mix_by_facility, trends.PAYER_MIX_BY_FACILITY_SQL),
    "diagnosis_mix_by_facility": (jobs.diagnosis_mix_by_facility, trends.DIAGNOSIS_MIX_BY_FACILITY_SQL),
    "patient_visit_span": (jobs.patient_visit_span, trends.PATIENT_VISIT_SPAN_SQL),
    "repeat_services_30d": (jobs.repeat_services_30d, trends.REPEAT_SERVICES_30D_SQL),
    "rolling_30d_facility_services": (jobs.rolling_30d_facility_services, trends.ROLLING_30D_FACILITY_SERVICES_SQL),
    "facility_month_over_month": (jobs.facility_month_over_month, trends.FACILITY_MONTH_OVER_MONTH_SQL),
    "patient_care_episodes": (jobs.patient_care_episodes, trends.PATIENT_CARE_EPISODES_SQL),
    "parse_dates_per_row": (jobs.parse_dates_per_row, register.PARSE_DATES_PER_ROW_SQL),
    "id_pattern_records": (jobs.id_pattern_records, register.ID_PATTERN_RECORDS_SQL),
    "source_freshness": (jobs.source_freshness, register.SOURCE_FRESHNESS_SQL),
    "late_register_rows": (jobs.late_register_rows, register.LATE_REGISTER_ROWS_SQL),
    "register_export_reconciliation": (jobs.register_export_reconciliation, register.REGISTER_EXPORT_RECONCILIATION_SQL),
    "audit_facets": (jobs.audit_facets, register.AUDIT_FACETS_SQL),
    "dashboard_facets": (jobs.dashboard_facets, register.DASHBOARD_FACETS_SQL),
    "audit_first_id_pattern": (jobs.audit_first_id_pattern, audits.AUDIT_FIRST_ID_PATTERN_SQL),
    "audit_month_end_history": (jobs.audit_month_end_history, followup.AUDIT_MONTH_END_HISTORY_SQL),
    "audit_gap_recovery": (jobs.audit_gap_recovery, followup.AUDIT_GAP_RECOVERY_SQL),
    "new_patient_retention": (jobs.new_patient_retention, followup.NEW_PATIENT_RETENTION_SQL),
    "new_patient_flag_conflicts": (jobs.new_patient_flag_conflicts, followup.NEW_PATIENT_FLAG_CONFLICTS_SQL),
    "register_month_choices": (jobs.register_month_choices, register.REGISTER_MONTH_CHOICES_SQL),
    "dashboard_selection_refresh": (jobs.dashboard_selection_refresh, refresh.DASHBOARD_SELECTION_REFRESH_SQL),
    "dashboard_cube": (jobs.dashboard_cube, cube.DASHBOARD_CUBE_SQL),
    "merged_care_history": (jobs.merged_care_history, history.MERGED_CARE_HISTORY_SQL),
    "missing_document_matches": (jobs.missing_document_matches, unidentified.MISSING_DOCUMENT_MATCHES_SQL),
    "patient_identity_links": (jobs.patient_identity_links, identity.PATIENT_IDENTITY_LINKS_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    cols, expected = sql_rows(con, sql)
    assert_same(job(spark, sf001), cols, expected)


@pytest.mark.parametrize("name", [
    "audit_latest", "audit_first", "dashboard_kpis", "patient_roster", "audit_ranking", "audit_month_end_history", "audit_gap_recovery",
    "new_patient_retention", "dashboard_selection_refresh", "register_month_choices", "item_coverage_latest", "audit_first_summary",
    "facility_month_over_month", "patient_care_episodes", "staff_patient_counts",
    "dashboard_cube", "merged_care_history", "missing_document_matches",
])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    cols, expected = sql_rows(duck(odd_dir), sql)
    assert_same(job(spark, odd_dir), cols, expected)
