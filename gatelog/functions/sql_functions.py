"""The portal's scalar helpers as SQL functions.

``register_functions`` creates temporary SQL functions whose bodies are
built-in expressions (``CREATE TEMPORARY FUNCTION ... RETURN``), so SQL
written against the log tables can call them and Catalyst inlines them like
any other expression -- no Python worker is involved.  A prefix keeps them
apart from built-ins such as ``to_date``, ``hour`` and ``datediff``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_LOCAL_DAY = "date_from_unix_date(CAST(floor((ms + {off}) / 86400000) AS INT))"
_LOCAL_HOUR = "CAST(floor(pmod(ms + {off}, 86400000) / 3600000) AS INT)"


def function_bodies(offset_hours: int = 8) -> dict[str, tuple[str, str, str]]:
    """name -> (parameters, return type, body)."""
    off = offset_hours * 3_600_000
    day = _LOCAL_DAY.format(off=off)
    hour = _LOCAL_HOUR.format(off=off)
    colon = ("CASE WHEN length(upper(trim(mac))) = 12 THEN regexp_replace(upper(trim(mac)), '(..)(?!$)', '$1:') "
             "ELSE upper(trim(mac)) END")
    return {
        "day_key": ("ms BIGINT", "STRING", f"date_format({day}, 'yyyyMMdd')"),
        "hour_key": ("ms BIGINT", "STRING", f"concat(date_format({day}, 'yyyyMMdd'), lpad(CAST({hour} AS STRING), 2, '0'))"),
        "month_key": ("ms BIGINT", "STRING", f"date_format({day}, 'yyyyMM')"),
        "local_date": ("ms BIGINT", "DATE", day),
        "hour_of_day": ("ms BIGINT", "INT", hour),
        "parse_time": ("text STRING", "TIMESTAMP",
                       "CASE WHEN text RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$' "
                       f"THEN try_to_timestamp(concat(text, ' {'+' if offset_hours >= 0 else '-'}"
                       f"{abs(offset_hours):02d}00'), 'yyyy-MM-dd HH:mm:ss Z') END"),
        "to_epoch_ms": ("text STRING", "BIGINT",
                        "CASE WHEN text RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$' "
                        f"THEN unix_millis(try_to_timestamp(concat(text, ' {'+' if offset_hours >= 0 else '-'}"
                        f"{abs(offset_hours):02d}00'), 'yyyy-MM-dd HH:mm:ss Z')) END"),
        "day_diff": ("a BIGINT, b BIGINT", "BIGINT",
                     "CASE WHEN a IS NULL OR b IS NULL THEN 0 ELSE CAST(floor((a - b) / 86400000) AS BIGINT) END"),
        "seconds_diff": ("a BIGINT, b BIGINT", "BIGINT",
                         "CASE WHEN a IS NULL OR b IS NULL THEN 0 ELSE CAST(floor((b - a) / 1000) AS BIGINT) END"),
        "to_int": ("text STRING", "BIGINT",
                   "CASE WHEN trim(text) RLIKE '^[0-9]+$' THEN try_cast(trim(text) AS BIGINT) ELSE 0 END"),
        "to_str": ("value BIGINT", "STRING", "CAST(value AS STRING)"),
        "trimx": ("text STRING", "STRING", "trim(text)"),
        "to_mac": ("mac STRING", "STRING", colon),
        "compact_mac": ("mac STRING", "STRING", "translate(upper(trim(mac)), ':-', '')"),
    }


def register_functions(spark: SparkSession, prefix: str = "portal_", offset_hours: int = 8) -> list[str]:
    """Create the helpers as temporary SQL functions named ``<prefix><name>``; returns the names."""
    names = []
    for name, (params, returns, body) in function_bodies(offset_hours).items():
        full = f"{prefix}{name}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {full}({params}) RETURNS {returns} RETURN {body}")
        names.append(full)
    return names


# A query over the two log tables written with the registered helpers.
PORTAL_HELPERS_QUERY = """
SELECT 'login_flow' AS source, portal_day_key(logtime) AS day_key, portal_hour_key(logtime) AS hour_key,
  portal_hour_of_day(logtime) AS hour, portal_to_mac(usermac) AS device, portal_trimx(gwid) AS gwid,
  portal_day_diff(logtime, portal_to_epoch_ms('2025-09-01 00:00:00')) AS days_since_start
FROM login_flow WHERE logtime IS NOT NULL
UNION ALL
SELECT 'login_log', portal_day_key(t), portal_hour_key(t), portal_hour_of_day(t), portal_to_mac(element_at(f, 8)),
  portal_trimx(element_at(f, 3)), portal_day_diff(t, portal_to_epoch_ms('2025-09-01 00:00:00'))
FROM (SELECT f, CASE WHEN trim(element_at(f, 6)) RLIKE '^[0-9]{13}$' THEN portal_to_int(element_at(f, 6)) END AS t
      FROM (SELECT split(line, '\\t', -1) AS f FROM login_log) WHERE size(f) = 18)
WHERE t IS NOT NULL"""
