"""Jobs over the raw login log, the ad logs and the subscriber tables.

Each job takes ``(spark, data_dir)``.  Jobs that maintain a table also take its
folder (a new one by default) and return the table as it is after the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.operators import ads, devices, loginlog, subscribers
from gatelog.session import scratch_path
from gatelog.sources.tables import read_table
from gatelog.sources.writers import store_partitions, store_table, store_text, store_upserts, upsert


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "login_log")


def _gateways(spark, data_dir):
    return read_table(spark, data_dir, "gateways")


def ingest_login_log(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The typed login table of all well-formed lines."""
    return store_table(loginlog.ingest_login_log(_lines(spark, data_dir)), table_root, "login-log")


def quarantine_malformed_lines(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Lines that do not parse, kept in ``malformed`` beside the typed table in ``clean``."""
    root = table_root or scratch_path(spark, "login-log")
    ingest_login_log(spark, data_dir, f"{root}/clean")
    return store_table(loginlog.quarantine_malformed_lines(_lines(spark, data_dir)), f"{root}/malformed", "malformed")


def harmonize_login_extract(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Logins of all log layouts in one."""
    return store_table(loginlog.harmonize_login_extract(_lines(spark, data_dir), _gateways(spark, data_dir)), table_root, "login-extract")


def combined_login_history(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Logins of the text log and the funnel log in one history, stored as tab-separated text."""
    history = loginlog.combined_login_history(_lines(spark, data_dir), read_table(spark, data_dir, "login_flow"), _gateways(spark, data_dir))
    return store_text(history, table_root, "login-history")


def lookup_site_by_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    return loginlog.lookup_site_by_gateway(_lines(spark, data_dir), _gateways(spark, data_dir))


def daily_sign_in(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Sign-ins by day, stored as tab-separated text."""
    return store_text(loginlog.daily_sign_in(_lines(spark, data_dir)), table_root, "sign-in")


def repeat_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return loginlog.repeat_logins(_lines(spark, data_dir), _gateways(spark, data_dir))


def repeat_login_totals(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Repeat logins of each site, in ``sites``, computed from those of each device, in ``devices``."""
    root = table_root or scratch_path(spark, "repeat-logins")
    devices = store_table(repeat_logins(spark, data_dir), f"{root}/devices", "devices")
    return store_table(loginlog.repeat_login_totals(devices), f"{root}/sites", "sites")


def peak_concurrent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most devices online at once per site and day, for sizing gateways."""
    return loginlog.peak_concurrent_users(_lines(spark, data_dir), _gateways(spark, data_dir))


def occasional_visitors(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Users who come rarely, stored as text."""
    return store_text(loginlog.occasional_visitors(_lines(spark, data_dir), _gateways(spark, data_dir)), table_root, "occasional-visitors")


def describe_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return loginlog.describe_download_volume(_lines(spark, data_dir))


def _ad_logs(spark, data_dir):
    return (read_table(spark, data_dir, "ad_loads"), read_table(spark, data_dir, "ad_plays"),
            read_table(spark, data_dir, "ad_clicks"))


def ad_funnel_by_site(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Ad counts per site, day and ad, merged into the report."""
    return store_upserts(ads.ad_funnel_by_site(*_ad_logs(spark, data_dir)), table_root, "ad-funnel-by-site", ["hosid", "day", "adid"])


def ad_funnel_daily(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Ad counts per day and ad, merged into the report."""
    return store_upserts(ads.ad_funnel_daily(*_ad_logs(spark, data_dir)), table_root, "ad-funnel-daily", ["day", "adid"])


def upsert_ad_report(spark: SparkSession, data_dir: str, cut_day: str = "20251101",
                     update_days: tuple[str, ...] = ("2025-10-31", "2025-11-01")) -> DataFrame:
    """Merge a day's load counts into a per-site report built from the loads before ``cut_day``.

    Existing keys take the new counts and keep their other columns; new keys
    are inserted with those columns NULL.
    """
    loads = read_table(spark, data_dir, "ad_loads")
    before, _ = ads.split_at_day(loads, cut_day)
    report = ads.load_counts(before).withColumn("note", F.lit("old"))
    update = ads.load_counts(loads).where(F.col("day").isin([F.lit(d).cast("date") for d in update_days]))
    return upsert(report, update, ["hosid", "day", "adid"], ["load_pv", "load_uv"])


def ad_exposure_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the click rate of each ad changes with the number of times a visitor has seen it."""
    loads, _, clicks = _ad_logs(spark, data_dir)
    return ads.ad_exposure_response(loads, clicks)


def device_registry(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """All devices that any log has seen, in ``devices``; rows with other ids are set apart in ``rejected``."""
    root = table_root or scratch_path(spark, "device-registry")
    seen = devices.device_sightings(*[read_table(spark, data_dir, name) for name in ("login_flow", "auth_flow", "login_log", "portal_users")])
    store_table(devices.unusable_sightings(seen), f"{root}/rejected", "rejected")
    return store_table(devices.device_registry(seen), f"{root}/devices", "devices")


def ingest_ad_load_log(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The typed ad load log, stored by day."""
    return store_partitions(ads.ingest_ad_load_log(read_table(spark, data_dir, "ad_loads")), table_root, "ad-loads", "day")


def _users(spark, data_dir):
    return read_table(spark, data_dir, "portal_users")


def first_seen_device(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """When each user was first seen with each device; replaces the whole table."""
    return store_table(subscribers.first_seen_device(_users(spark, data_dir)), table_root, "first-seen-device")


def first_seen_phone_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.first_seen_phone_device(_users(spark, data_dir))


def first_seen_across_exports(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """When each phone was first seen with each device, in bindings or logins; replaces the whole table."""
    return store_table(subscribers.first_seen_across_exports(_users(spark, data_dir), _lines(spark, data_dir)), table_root, "first-seen")


def merged_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each portal account."""
    return subscribers.merged_identities(_users(spark, data_dir))


def first_seen_social(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.first_seen_social(_users(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str, app_id: str = "wx3f9a0c71d2e4b6a8",
                     report_day: str = "2025-11-30") -> DataFrame:
    return subscribers.cohort_retention(spark, read_table(spark, data_dir, "subscriptions"), app_id, report_day)


def new_and_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.new_and_returning_users(read_table(spark, data_dir, "subscriptions"))
