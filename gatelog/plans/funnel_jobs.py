"""Daily funnel jobs over a folder of portal tables.

Each job takes ``(spark, data_dir)`` -- the folder holding the landed Parquet
tables.  Jobs that maintain a report table also take its folder, ``report_root``
(a new one by default), and return the table as it is after the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelog.operators import funnels
from gatelog.sources.tables import read_table
from gatelog.sources.writers import store_days, store_upserts

REPORT_KEYS = ["hosid", "suppid", "dat", "measure"]


def daily_login_funnel(spark: SparkSession, data_dir: str, report_root: str | None = None) -> DataFrame:
    """Six-stage PV/UV per landing day over the whole login funnel log; replaces these days in the report."""
    return store_days(funnels.daily_login_funnel(read_table(spark, data_dir, "login_flow")), report_root, "daily-login-funnel")


def login_funnel_detail(spark: SparkSession, data_dir: str, report_root: str | None = None) -> DataFrame:
    """22-measure PV/UV per (site, supplier, landing day), one row per measure, merged into the report."""
    return store_upserts(funnels.login_funnel_detail(read_table(spark, data_dir, "login_flow")), report_root,
                         "login-funnel-detail", REPORT_KEYS)


def auth_funnel(spark: SparkSession, data_dir: str, report_root: str | None = None) -> DataFrame:
    """Ten authorisation steps, PV/UV per (site, supplier, landing day), merged into the report."""
    return store_upserts(funnels.auth_funnel(read_table(spark, data_dir, "auth_flow")), report_root, "auth-funnel", REPORT_KEYS)


def ordered_login_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that pass the login stages in order, per site and day."""
    return funnels.ordered_login_funnel(read_table(spark, data_dir, "login_flow"))


def site_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.site_arrivals(read_table(spark, data_dir, "login_flow"))


def forecast_site_arrivals(spark: SparkSession, data_dir: str, first_day: str = "2025-11-17", days: int = 14) -> DataFrame:
    """Each site's expected arrivals for two weeks, from its history before them."""
    return funnels.forecast_site_arrivals(site_arrivals(spark, data_dir), first_day, days)


def site_arrival_anomalies(spark: SparkSession, data_dir: str, first_day: str = "2025-10-01", last_day: str = "2025-11-30") -> DataFrame:
    """Each site's daily arrivals beside those that its last weeks and the weekday lead to expect, with days far off marked."""
    return funnels.site_arrival_anomalies(site_arrivals(spark, data_dir), first_day, last_day)


def approx_daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.approx_daily_uv(read_table(spark, data_dir, "login_flow"))


def clean_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.clean_login_events(read_table(spark, data_dir, "login_flow"))
