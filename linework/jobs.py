"""Every report as a function of (spark, data_dir), reading the line tables in ``data_dir``.

``data_dir`` holds ``dept_file.parquet``, ``emp_file.parquet``, ``device_file.parquet`` and
``reading_file.parquet``. Each function returns a DataFrame; some store or
measure an intermediate table first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.plans import (devices, estimates, levels, models, nightly, quality, readings, repair, reports, salary,
                            silence, spelling, turnover, twins)
from linework.session import scratch_path
from linework.sources import tables
from linework.sources.versioned import VersionedStore


def dept_salary_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.dept_salary_total(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir))


def salary_total_by_deptno(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_total_by_deptno(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir))


def dept_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.dept_salary_stats(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir))


def top_earners_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.top_earners_by_dept(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir))


def salary_share_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_share_by_dept(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir))


def salary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by_location(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir))


def dept_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.dept_lookup(tables.dept_file(spark, data_dir))


def emp_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "employee-quarantine")
    return reports.emp_quarantine(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir), out)


def emp_orphan_depts(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.emp_orphan_depts(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir))


def dept_without_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.dept_without_staff(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir))


def dept_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.dept_name_collisions(tables.dept_file(spark, data_dir))


def dept_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.dept_key_conflicts(tables.dept_file(spark, data_dir))


def dept_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.dept_records_table(tables.dept_file(spark, data_dir))


def emp_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.emp_records_table(tables.emp_file(spark, data_dir))


def emp_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.emp_duplicate_lines(tables.emp_file(spark, data_dir))


def undated_total_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.undated_total_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def undated_total_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.undated_total_by_device(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def daily_avg_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.daily_avg_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def device_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.device_type_conflicts(tables.device_file(spark, data_dir))


def orphan_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.orphan_reading_ids(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def idle_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.idle_devices(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def top_devices_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.top_devices_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def tagged_union_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.tagged_union_records(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def device_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.device_type_counts(tables.device_file(spark, data_dir))


def device_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.device_registry(tables.device_file(spark, data_dir))


def device_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.device_records_table(tables.device_file(spark, data_dir))


def reading_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.reading_records_table(tables.reading_file(spark, data_dir))


def device_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.device_reading_counts(tables.reading_file(spark, data_dir))


def device_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return devices.device_missing_days(tables.reading_file(spark, data_dir))


def daily_avg_by_type_all_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.daily_avg_by_type_all_devices(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def daily_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.daily_stats_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def total_by_type_all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.total_by_type_all_readings(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def monthly_avg_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.monthly_avg_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def type_date_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.type_date_rollup(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def daily_device_count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.daily_device_count_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def moving_avg_7d_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.moving_avg_7d_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def day_over_day_change_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.day_over_day_change_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def daily_avg_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.daily_avg_gap_filled(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def value_trend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.value_trend_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def value_histogram_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.value_histogram_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.outlier_readings(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def daily_avg_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.daily_avg_by_device(tables.reading_file(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_readings(tables.reading_file(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resent_files(tables.reading_file(spark, data_dir))


def reading_lines_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reading_lines_deduped(tables.reading_file(spark, data_dir), scratch_path(spark, "reading-lines"))


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    rejected, clean = scratch_path(spark, "reading-quarantine"), scratch_path(spark, "clean-readings")
    return reports.reading_quarantine(tables.reading_file(spark, data_dir), rejected, clean)


def ingest_health_by_landed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingest_health_by_landed_day(tables.reading_file(spark, data_dir))


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_heavy_devices(tables.reading_file(spark, data_dir))


def daily_avg_by_type_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.daily_avg_by_type_deduped(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def approx_daily_device_count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_daily_device_count_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def approx_value_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_value_quantiles_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def reading_sample_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.read_table(spark, data_dir, "reading_file").select(
        "file", "line_no", "landed", "line", F.concat_ws(":", "_metadata.file_name", "_metadata.row_index").alias("stored_row"))
    return estimates.reading_sample_by_type(tables.device_file(spark, data_dir), lines)


def value_median_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.value_median_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def sigma_clipped_mean_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.sigma_clipped_mean_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def approx_salary_quantiles_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_salary_quantiles_by_dept(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir))


def daily_avg_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "daily-avg-report")
    return reports.daily_avg_report_lines(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir), out)


def report_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "salary-report")
    return reports.report_readback(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir), out)


def reading_table_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "readings-by-day")
    return reports.reading_table_by_day(tables.reading_file(spark, data_dir), out)


def device_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.device_profile_clusters(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def orphan_device_type_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.orphan_device_type_guess(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def daily_avg_forecast_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_avg_forecast_by_type(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def reading_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.reading_anomaly_model(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def salary_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "salary-report-lines")
    return reports.salary_report_lines(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir), out)


def undated_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "undated-report-lines")
    return reports.undated_report_lines(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir), out)


def reading_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_landing_delay(tables.reading_file(spark, data_dir))


def type_guess_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.type_guess_holdout_accuracy(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def current_payroll_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.current_payroll_by_dept(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir))


def daily_avg_for_days(spark: SparkSession, data_dir: str, first: str = "2025-04-01", last: str = "2025-04-30") -> DataFrame:
    """Stores the readings by day, then reads the days ``first`` to ``last``."""
    table = scratch_path(spark, "readings-by-day")
    reports.reading_table_by_day(tables.reading_file(spark, data_dir), table)
    return reports.daily_avg_for_days(tables.device_file(spark, data_dir), table, first, last)


def daily_avg_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.daily_avg_revisions(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def device_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.device_calibration(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def device_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.device_level_shifts(tables.reading_file(spark, data_dir))


def nightly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly.run_nightly(
        tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir), tables.device_file(spark, data_dir),
        tables.reading_file(spark, data_dir), VersionedStore(spark, scratch_path(spark, "nightly")),
    )


def odd_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorts rejected from clean readings, then repairs the dates that can be read."""
    table = scratch_path(spark, "clean-readings")
    rejected = reports.reading_quarantine(tables.reading_file(spark, data_dir), scratch_path(spark, "rejected"), table)
    return repair.repair_odd_dates(rejected, table, scratch_path(spark, "still-rejected"))


def weekly_device_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnover.weekly_device_turnover(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def dept_spelling_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return spelling.dept_spelling_splits(tables.emp_file(spark, data_dir), tables.dept_file(spark, data_dir))


def device_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    return twins.device_twins(tables.device_file(spark, data_dir), tables.reading_file(spark, data_dir))


def device_silence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return silence.device_silence_forecast(tables.reading_file(spark, data_dir))
