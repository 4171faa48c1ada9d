"""Per-device visit jobs: episodes, cadence, profiles and calendar roll-ups.

Each job takes ``(spark, data_dir)`` and reads the whole funnel log (and the
account export where needed).  Jobs that maintain a table also take its folder,
``table_root`` (a new one by default), and return the table as it is after the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelog.operators import visits
from gatelog.sources.tables import read_table
from gatelog.sources.writers import store_partitions, store_table, store_text


def _flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_flow")


def visit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.episodes(visits.visit_days(_flow(spark, data_dir)))


def visit_interval_features(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Clustering input, stored as tab-separated text."""
    return store_text(visits.visit_interval_features(_flow(spark, data_dir)), table_root, "visit-intervals")


def cadence_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.cadence_by_day(_flow(spark, data_dir))


def onset_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.onset_date(visits.cadence_by_day(_flow(spark, data_dir)))


def most_visited_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.most_visited_site(_flow(spark, data_dir))


def user_profile(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """One profile per device, stored as tab-separated text."""
    return store_text(visits.user_profile(_flow(spark, data_dir)), table_root, "user-profile")


def weekly_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.weekly_active_days(_flow(spark, data_dir))


def cadence_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.cadence_by_week(_flow(spark, data_dir))


def daily_stage_flags(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Login stages that each device reached, stored by day."""
    return store_partitions(visits.daily_stage_flags(_flow(spark, data_dir)), table_root, "stage-flags", "day")


def daily_visit_span(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """First and last sign of each device, stored by day."""
    return store_partitions(visits.daily_visit_span(_flow(spark, data_dir)), table_root, "visit-span", "day")


def weekly_stage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.weekly_stage_days(_flow(spark, data_dir))


def weekly_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.hour_histogram(_flow(spark, data_dir), "week")


def monthly_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.hour_histogram(_flow(spark, data_dir), "month")


def weekly_hour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly first/last-hour histogram in the paired layout."""
    return visits.hour_histogram_pairs(visits.hour_histogram(_flow(spark, data_dir), "week"), "week")


def user_active_days(spark: SparkSession, data_dir: str, month: str = "2025-10", table_root: str | None = None) -> DataFrame:
    """Days on which each device was active in the month; replaces the whole table."""
    return store_table(visits.user_active_days(_flow(spark, data_dir), month), table_root, "active-days")


def user_status(spark: SparkSession, data_dir: str, month: str = "2025-10",
                report_day: str = "2025-11-01", table_root: str | None = None) -> DataFrame:
    """Status of each portal user on the report day; replaces the whole table."""
    status = visits.user_status(_flow(spark, data_dir), read_table(spark, data_dir, "portal_users"), month, report_day)
    return store_table(status, table_root, "user-status")


def top_devices_by_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.top_devices_by_logins(_flow(spark, data_dir))
