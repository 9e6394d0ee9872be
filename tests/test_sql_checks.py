"""Every job that has a SQL statement of what it computes, compared with DuckDB on the same tables.

The odd tables carry nulls, repeated rows and repeated keys; the smallest scale tables are the
clean case.
"""

from __future__ import annotations

import pytest

from linework import jobs
from linework.plans import (devices, estimates, levels, nightly, quality, readings, repair, reports, salary, spelling,
                            turnover, twins)
from tests.sqlcheck import assert_matches_sql

CHECKS = {
    "dept_salary_total": (jobs.dept_salary_total, salary.DEPT_SALARY_TOTAL_SQL),
    "salary_total_by_deptno": (jobs.salary_total_by_deptno, salary.SALARY_TOTAL_BY_DEPTNO_SQL),
    "dept_salary_stats": (jobs.dept_salary_stats, salary.DEPT_SALARY_STATS_SQL),
    "top_earners_by_dept": (jobs.top_earners_by_dept, salary.TOP_EARNERS_BY_DEPT_SQL),
    "salary_share_by_dept": (jobs.salary_share_by_dept, salary.SALARY_SHARE_BY_DEPT_SQL),
    "salary_by_location": (jobs.salary_by_location, salary.SALARY_BY_LOCATION_SQL),
    "dept_lookup": (jobs.dept_lookup, salary.DEPT_LOOKUP_SQL),
    "emp_quarantine": (jobs.emp_quarantine, salary.EMP_QUARANTINE_SQL),
    "emp_orphan_depts": (jobs.emp_orphan_depts, salary.EMP_ORPHAN_DEPTS_SQL),
    "dept_without_staff": (jobs.dept_without_staff, salary.DEPT_WITHOUT_STAFF_SQL),
    "dept_name_collisions": (jobs.dept_name_collisions, salary.DEPT_NAME_COLLISIONS_SQL),
    "dept_key_conflicts": (jobs.dept_key_conflicts, salary.DEPT_KEY_CONFLICTS_SQL),
    "dept_records": (jobs.dept_records, salary.DEPT_RECORDS_SQL),
    "emp_records": (jobs.emp_records, salary.EMP_RECORDS_SQL),
    "emp_duplicate_lines": (jobs.emp_duplicate_lines, salary.EMP_DUPLICATE_LINES_SQL),
    "undated_total_by_type": (jobs.undated_total_by_type, devices.UNDATED_TOTAL_BY_TYPE_SQL),
    "undated_total_by_device": (jobs.undated_total_by_device, devices.UNDATED_TOTAL_BY_DEVICE_SQL),
    "daily_avg_by_type": (jobs.daily_avg_by_type, devices.DAILY_AVG_BY_TYPE_SQL),
    "device_registry": (jobs.device_registry, devices.DEVICE_REGISTRY_SQL),
    "device_records": (jobs.device_records, devices.DEVICE_RECORDS_SQL),
    "reading_records": (jobs.reading_records, devices.READING_RECORDS_SQL),
    "tagged_union_records": (jobs.tagged_union_records, devices.TAGGED_UNION_RECORDS_SQL),
    "device_type_counts": (jobs.device_type_counts, devices.DEVICE_TYPE_COUNTS_SQL),
    "device_type_conflicts": (jobs.device_type_conflicts, devices.DEVICE_TYPE_CONFLICTS_SQL),
    "orphan_reading_ids": (jobs.orphan_reading_ids, devices.ORPHAN_READING_IDS_SQL),
    "idle_devices": (jobs.idle_devices, devices.IDLE_DEVICES_SQL),
    "top_devices_by_type": (jobs.top_devices_by_type, devices.TOP_DEVICES_BY_TYPE_SQL),
    "device_reading_counts": (jobs.device_reading_counts, devices.DEVICE_READING_COUNTS_SQL),
    "device_missing_days": (jobs.device_missing_days, devices.DEVICE_MISSING_DAYS_SQL),
    "daily_avg_by_type_all_devices": (jobs.daily_avg_by_type_all_devices,
                                      readings.DAILY_AVG_BY_TYPE_ALL_DEVICES_SQL),
    "daily_avg_by_device": (jobs.daily_avg_by_device, readings.DAILY_AVG_BY_DEVICE_SQL),
    "daily_stats_by_type": (jobs.daily_stats_by_type, readings.DAILY_STATS_BY_TYPE_SQL),
    "total_by_type_all_readings": (jobs.total_by_type_all_readings, readings.TOTAL_BY_TYPE_ALL_READINGS_SQL),
    "monthly_avg_by_type": (jobs.monthly_avg_by_type, readings.MONTHLY_AVG_BY_TYPE_SQL),
    "type_date_rollup": (jobs.type_date_rollup, readings.TYPE_DATE_ROLLUP_SQL),
    "daily_device_count_by_type": (jobs.daily_device_count_by_type, readings.DAILY_DEVICE_COUNT_BY_TYPE_SQL),
    "moving_avg_7d_by_type": (jobs.moving_avg_7d_by_type, readings.MOVING_AVG_7D_BY_TYPE_SQL),
    "day_over_day_change_by_type": (jobs.day_over_day_change_by_type, readings.DAY_OVER_DAY_CHANGE_BY_TYPE_SQL),
    "daily_avg_gap_filled": (jobs.daily_avg_gap_filled, readings.DAILY_AVG_GAP_FILLED_SQL),
    "value_trend_by_type": (jobs.value_trend_by_type, readings.VALUE_TREND_BY_TYPE_SQL),
    "value_histogram_by_type": (jobs.value_histogram_by_type, readings.VALUE_HISTOGRAM_BY_TYPE_SQL),
    "outlier_readings": (jobs.outlier_readings, readings.OUTLIER_READINGS_SQL),
    "duplicate_readings": (jobs.duplicate_readings, quality.DUPLICATE_READINGS_SQL),
    "resent_files": (jobs.resent_files, quality.RESENT_FILES_SQL),
    "reading_lines_deduped": (jobs.reading_lines_deduped, quality.READING_LINES_DEDUPED_SQL),
    "daily_avg_by_type_deduped": (jobs.daily_avg_by_type_deduped, quality.DAILY_AVG_BY_TYPE_DEDUPED_SQL),
    "reading_quarantine": (jobs.reading_quarantine, quality.READING_QUARANTINE_SQL),
    "ingest_health_by_landed_day": (jobs.ingest_health_by_landed_day, quality.INGEST_HEALTH_BY_LANDED_DAY_SQL),
    "value_median_by_type": (jobs.value_median_by_type, estimates.VALUE_MEDIAN_BY_TYPE_SQL),
    "report_readback": (jobs.report_readback, salary.SALARY_REPORT_LINES_SQL),
    "reading_table_by_day": (jobs.reading_table_by_day, quality.READING_TABLE_BY_DAY_SQL),
    "salary_report_lines": (jobs.salary_report_lines, reports.SALARY_REPORT_LINES_SQL),
    "current_payroll_by_dept": (jobs.current_payroll_by_dept, salary.CURRENT_PAYROLL_BY_DEPT_SQL),
    "daily_avg_for_days": (jobs.daily_avg_for_days, reports.DAILY_AVG_FOR_APRIL_SQL),
    "daily_avg_revisions": (jobs.daily_avg_revisions, readings.DAILY_AVG_REVISIONS_SQL),
    "device_calibration": (jobs.device_calibration, levels.DEVICE_CALIBRATION_SQL),
    "device_level_shifts": (jobs.device_level_shifts, levels.DEVICE_LEVEL_SHIFTS_SQL),
    "nightly_reports": (jobs.nightly_reports, nightly.NIGHTLY_REPORTS_SQL),
    "odd_date_repair": (jobs.odd_date_repair, repair.ODD_DATE_REPAIR_SQL),
    "weekly_device_turnover": (jobs.weekly_device_turnover, turnover.WEEKLY_DEVICE_TURNOVER_SQL),
    "dept_spelling_splits": (jobs.dept_spelling_splits, spelling.DEPT_SPELLING_SPLITS_SQL),
    "device_twins": (jobs.device_twins, twins.DEVICE_TWINS_SQL),
    "reading_landing_delay": (jobs.reading_landing_delay, quality.READING_LANDING_DELAY_SQL),
}

ORDERED = {"dept_salary_total", "undated_total_by_type", "daily_avg_by_type"}


@pytest.mark.parametrize("name", sorted(CHECKS))
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue("odd" if folder == "odd" else "sf0001")
    job, sql = CHECKS[name]
    df = job(spark, data_dir)
    assert_matches_sql(df, sql, data_dir, ordered=name in ORDERED)
