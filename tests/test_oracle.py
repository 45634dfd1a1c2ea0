"""Jobs whose result SQL can state, compared with their reference SQL run by DuckDB."""

import pytest

from staffline.plans import access_jobs, change_jobs, directory, quality, statistics, support, traffic

from compare import duck, spark_rows

TABLES = ["employee", "catalog_codes", "intake_records", "change_requests", "logins", "request_log",
          "support_tickets", "app_users", "page_policy", "route_policy", "dump_lines"]

CASES = [
    (statistics.headcount_by_department, statistics.HEADCOUNT_BY_DEPARTMENT_SQL),
    (statistics.headcount_by_department_legacy_key, statistics.HEADCOUNT_BY_DEPARTMENT_LEGACY_KEY_SQL),
    (statistics.headcount_by_area, statistics.HEADCOUNT_BY_AREA_SQL),
    (statistics.headcount_by_sex, statistics.HEADCOUNT_BY_SEX_SQL),
    (statistics.headcount_by_marital_status, statistics.HEADCOUNT_BY_MARITAL_STATUS_SQL),
    (statistics.headcount_by_job, statistics.HEADCOUNT_BY_JOB_SQL),
    (statistics.staffing_by_department, statistics.STAFFING_BY_DEPARTMENT_SQL),
    (statistics.staffing_by_area, statistics.STAFFING_BY_AREA_SQL),
    (statistics.staffing_by_marital_status, statistics.STAFFING_BY_MARITAL_STATUS_SQL),
    (statistics.staffing_by_job, statistics.STAFFING_BY_JOB_SQL),
    (statistics.summary_totals, statistics.SUMMARY_TOTALS_SQL),
    (statistics.list_insurers, statistics.LIST_INSURERS_SQL),
    (statistics.list_areas, statistics.LIST_AREAS_SQL),
    (statistics.list_departments, statistics.LIST_DEPARTMENTS_SQL),
    (statistics.dashboard_series, statistics.DASHBOARD_SERIES_SQL),
    (directory.employee_lookups, directory.EMPLOYEE_LOOKUPS_SQL),
    (directory.employee_directory, directory.EMPLOYEE_DIRECTORY_SQL),
    (directory.drop_obsolete_columns, directory.DROP_OBSOLETE_COLUMNS_SQL),
    (quality.primary_key_violations, quality.PRIMARY_KEY_VIOLATIONS_SQL),
    (directory.current_age, directory.CURRENT_AGE_SQL),
    (directory.age_fallback, directory.AGE_FALLBACK_SQL),
    (directory.email_backfill, directory.EMAIL_BACKFILL_SQL),
    (quality.canonical_id_collisions, quality.CANONICAL_ID_COLLISIONS_SQL),
    (quality.orphan_code_report, quality.ORPHAN_CODE_REPORT_SQL),
    (quality.domain_violations, quality.DOMAIN_VIOLATIONS_SQL),
    (access_jobs.resolve_login_principals, access_jobs.RESOLVE_LOGIN_PRINCIPALS_SQL),
    (access_jobs.expired_session_requests, access_jobs.EXPIRED_SESSION_REQUESTS_SQL),
    (access_jobs.session_activity, access_jobs.SESSION_ACTIVITY_SQL),
    (change_jobs.name_corrections_truncated, change_jobs.NAME_CORRECTIONS_TRUNCATED_SQL),
    (quality.width_violations, quality.WIDTH_VIOLATIONS_SQL),
    (quality.catalog_key_collisions, quality.CATALOG_KEY_COLLISIONS_SQL),
    (quality.email_format_violations, quality.EMAIL_FORMAT_VIOLATIONS_SQL),
    (access_jobs.classify_page_views, access_jobs.CLASSIFY_PAGE_VIEWS_SQL),
    (support.ticket_intake_contact, support.TICKET_INTAKE_CONTACT_SQL),
    (traffic.rate_limit_windows_batch, traffic.RATE_LIMIT_WINDOWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, any_dir, job, sql):
    assert spark_rows(job(spark, any_dir)) == duck(any_dir, sql, TABLES)


def test_sorted_reports_are_ordered(spark, small_dir):
    rows = statistics.headcount_by_job(spark, small_dir).collect()
    counts = [r.headcount for r in rows]
    assert counts == sorted(counts, reverse=True)
    names = [r.name for r in statistics.list_departments(spark, small_dir).collect()]
    assert names == sorted(names, key=lambda n: (n is None, n or ""))


def test_fact_side_counts_sum_to_rows(spark, any_dir):
    n = spark.read.parquet(f"{any_dir}/employee.parquet").count()
    for job in (statistics.headcount_by_department, statistics.headcount_by_area, statistics.headcount_by_job,
                statistics.headcount_by_sex, statistics.headcount_by_marital_status):
        assert sum(r.headcount for r in job(spark, any_dir).collect()) == n
    series = statistics.dashboard_series(spark, any_dir).groupBy("dimension").sum("headcount").collect()
    assert {r[1] for r in series} == {n} and len(series) == 5
