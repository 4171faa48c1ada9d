"""The register of all devices that any log has seen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.functions.columns import colon_mac, digits_to_long, parse_local_time
from gatelog.operators.loginlog import login_fields
from gatelog.operators.subscribers import BOUND_AT_SQL
from gatelog.operators.tables_ops import valid_rows


def device_sightings(login_flow: DataFrame, auth_flow: DataFrame, login_lines: DataFrame, portal_users: DataFrame) -> DataFrame:
    """(source, id, seen_at): one row for each row that may name a device, with its id in one spelling and its time in epoch ms."""
    sightings = {
        "login_flow": (login_flow, "usermac", F.col("logtime")),
        "auth_flow": (auth_flow, "usermac", F.col("logtime")),
        "login_log": (login_fields(login_lines), "mac", digits_to_long("login_time", 13)),
        "portal_users": (portal_users, "user_mac", F.unix_millis(parse_local_time("bind_time")))}
    return reduce(DataFrame.union, [rows.select(F.lit(source).alias("source"), F.upper(F.trim(F.translate(device, '":-', ""))).alias("id"), time.alias("seen_at"))
                                    for source, (rows, device, time) in sightings.items()])


def device_registry(sightings: DataFrame) -> DataFrame:
    """(device, first_seen, last_seen, sightings, sources) of each id of 12 characters; sightings without a time count too."""
    known = valid_rows(sightings, {"id": {"length": 12}})
    return known.groupBy("id").agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"), F.count("*").alias("sightings"),
        F.size(F.collect_set("source")).alias("sources")) \
        .select(colon_mac("id", strict=True).alias("device"), "first_seen", "last_seen", "sightings", "sources")


def unusable_sightings(sightings: DataFrame) -> DataFrame:
    """The other rows: those without an id of 12 characters."""
    return sightings.where(F.coalesce(F.length("id") != 12, F.lit(True)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables registered under their names.
# --------------------------------------------------------------------------

DEVICE_REGISTRY_SQL = f"""
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM login_log),
s AS (SELECT 'login_flow' AS source, usermac AS id, logtime AS t FROM login_flow
  UNION ALL SELECT 'auth_flow', usermac, logtime FROM auth_flow
  UNION ALL SELECT 'login_log', f[8], CASE WHEN regexp_full_match(trim(f[6]), '[0-9]{{13}}') THEN CAST(trim(f[6]) AS BIGINT) END FROM f WHERE len(f) = 18
  UNION ALL SELECT 'portal_users', user_mac, epoch_ms({BOUND_AT_SQL}) FROM portal_users),
d AS (SELECT upper(trim(translate(id, '":-', ''))) AS id, source, t FROM s)
SELECT regexp_replace(id, '(..)(..)(..)(..)(..)(..)', '\\1:\\2:\\3:\\4:\\5:\\6') AS device, min(t) AS first_seen, max(t) AS last_seen,
  count(*) AS sightings, CAST(count(DISTINCT source) AS INTEGER) AS sources
FROM d WHERE length(id) = 12 GROUP BY id"""
