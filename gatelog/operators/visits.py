"""Per-device visit roll-ups: visit days, episodes, cadence segments and profiles.

Every per-device sequence operator first reduces the funnel log to one row
per (device, local day) -- a device has at most one row per calendar day, so
the window partitions that follow are bounded by the number of days in the
log, not by how many events a busy device produced.  Blank and NULL devices
(the log's one hot key) are dropped before any per-device shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelog.operators.sequences import previous_values
from gatelog.functions.columns import (DAY_MS, colon_device, compact_device, day_start_ms, device_id, is_present,
                                       local_day, local_hour, month_key, monday_of, week_index,
                                       year_week_monday)

LOGIN_TYPES = ["2-wechat-login", "2-mobile-login"]
FORWARD_TYPES = ["3-wechat-forward", "3-mobile-forward"]
ARRIVE_TYPES = ["5-wechat-arrive", "5-mobile-arrive"]

# Back-dating offsets in days per cadence segment; other segments get none.
ONSET_OFFSETS = {"first_visit": 30, "monthly": 30, "weekly": 270, "biweekly": 240}


def device_rows(login_flow: DataFrame) -> DataFrame:
    """Funnel rows with a time and a usable device: (device, hosid, logtype, logtime, day).

    device = usermac trimmed, upper-cased, with ':' and '-' removed.
    """
    return (login_flow.where(F.col("logtime").isNotNull() & is_present("usermac"))
            .select(compact_device("usermac").alias("device"), "hosid", "logtype", "logtime",
                    local_day("logtime").alias("day"))
            .where(F.col("device") != ""))


def visit_days(login_flow: DataFrame) -> DataFrame:
    """Distinct (device, day) pairs."""
    return device_rows(login_flow).select("device", "day").distinct()


def episodes(days: DataFrame, user: str = "device", day: str = "day", max_gap: int = 1) -> DataFrame:
    """Split each user's distinct days into runs whose neighbours are at most ``max_gap`` apart.

    Returns (user, start_day, end_day, n_days, median_day) with the lower
    median (index (n-1) div 2 of the sorted days).
    """
    w = Window.partitionBy(user).orderBy(day)
    marked = days.withColumn(
        "__new", F.when(F.datediff(F.col(day), F.lag(day).over(w)) <= max_gap, 0).otherwise(1))
    numbered = marked.withColumn(
        "__ep", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy(user, "__ep")
            .agg(F.min(day).alias("start_day"), F.max(day).alias("end_day"),
                 F.count(F.lit(1)).alias("n_days"),
                 F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_date({day}))").alias("__med"))
            .select(user, "start_day", "end_day", "n_days",
                    F.date_from_unix_date(F.col("__med").cast("int")).alias("median_day")))


def visit_interval_features(login_flow: DataFrame, max_gap: int = 1, by_episode: bool = True) -> DataFrame:
    """Per device: floored mean days between episode medians, visit days, earliest and latest hour.

    interval = (last median - first median) div (episodes - 1), 0 for one
    episode; devices with interval 0 are dropped.  With ``by_episode=False``
    every visit day is its own episode, so the interval is the floored mean
    gap between raw visit days.
    """
    rows = device_rows(login_flow)
    days = rows.select("device", "day").distinct()
    eps = episodes(days, max_gap=max_gap) if by_episode else days.select(
        "device", F.lit(1).cast("bigint").alias("n_days"), F.col("day").alias("median_day"))
    interval = (eps.groupBy("device")
                .agg(F.count(F.lit(1)).alias("n_ep"),
                     F.min("median_day").alias("first_med"), F.max("median_day").alias("last_med"),
                     F.sum("n_days").alias("days"))
                .select("device", "days",
                        F.when(F.col("n_ep") > 1,
                               F.floor(F.datediff("last_med", "first_med") / (F.col("n_ep") - 1)))
                        .otherwise(F.lit(0)).cast("bigint").alias("interval")))
    hours = (rows.groupBy("device")
             .agg(F.min(local_hour("logtime")).alias("first_hour"),
                  F.max(local_hour("logtime")).alias("last_hour")))
    return (interval.where(F.col("interval") != 0).join(hours, "device")
            .select("device", "interval", F.col("days").cast("bigint").alias("days"),
                    "first_hour", "last_hour"))


def day_gaps(days: DataFrame, user: str = "device", day: str = "day") -> DataFrame:
    """Per user: n_days, last_day and gap statistics over successive distinct days.

    ``max_pair`` is the largest sum of two adjacent gaps (NULL with fewer than two gaps).
    """
    w = Window.partitionBy(user).orderBy(day)
    g = days.withColumn("__g", F.datediff(F.col(day), F.lag(day).over(w)))
    g = g.withColumn("__pair", F.col("__g") + F.lag("__g").over(w))
    return g.groupBy(user).agg(
        F.count(F.lit(1)).alias("n_days"), F.max(day).alias("last_day"),
        F.min("__g").alias("min_g"), F.max("__g").alias("max_g"), F.max("__pair").alias("max_pair"))


def day_segment() -> F.Column:
    """Cadence segment from day_gaps columns; the first rule that holds wins."""
    lo, hi, pair = F.col("min_g"), F.col("max_g"), F.col("max_pair")
    return (F.when(F.col("n_days") == 1, "first_visit")
            .when((lo > 26) & (hi < 34), "monthly")
            .when((lo == 7) & (hi == 7), "weekly")
            .when((lo > 12) & (hi < 16), "biweekly")
            .when((hi < 8) & (pair.isNull() | (pair < 8)), "frequent")
            .when(hi < 8, "continuous")
            .otherwise("other"))


def cadence_by_day(login_flow: DataFrame) -> DataFrame:
    """(device, segment, n_days, last_day) from the gaps between a device's visit days."""
    gaps = day_gaps(visit_days(login_flow))
    return gaps.select("device", day_segment().alias("segment"), "n_days", "last_day")


def onset_date(segments: DataFrame, offsets: dict[str, int] = ONSET_OFFSETS) -> DataFrame:
    """Back-date each device's last visit day by its segment's offset; segments without one are dropped."""
    offset = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
    with_off = segments.withColumn("__off", F.try_element_at(offset, F.col("segment")))
    return (with_off.where(F.col("__off").isNotNull())
            .select("device", "segment", F.date_sub("last_day", F.col("__off")).alias("onset_day")))


def top_value(df: DataFrame, key: str, value: str, count_name: str = "rows") -> DataFrame:
    """Per key, the value with the most rows; ties go to the smallest value.

    Two aggregations (count per (key, value), then the best struct per key),
    both combined map-side, so a hot key never lands whole in one task.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("__n"))
    best = counts.groupBy(key).agg(F.min(F.struct((-F.col("__n")).alias("neg"), F.col(value).alias("v"))).alias("b"))
    return best.select(key, F.col("b.v").alias(value), (-F.col("b.neg")).alias(count_name))


def most_visited_site(login_flow: DataFrame) -> DataFrame:
    """(device, hosid, rows): the site with the most funnel rows per device, blank sites ignored."""
    rows = device_rows(login_flow).where(F.col("hosid").isNotNull() & (F.col("hosid") != ""))
    return top_value(rows, "device", "hosid")


def user_profile(login_flow: DataFrame) -> DataFrame:
    """Per device: cadence segment, onset day and most-visited site (devices present in both)."""
    onset = onset_date(cadence_by_day(login_flow))
    site = most_visited_site(login_flow)
    return onset.join(site.select("device", "hosid"), "device").select("device", "segment", "onset_day", "hosid")


def weekly_active_days(login_flow: DataFrame) -> DataFrame:
    """(device, week_start, days): distinct active days per device and Monday-started week."""
    days = visit_days(login_flow)
    return (days.groupBy("device", monday_of("day").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("days")))


def cadence_by_week(login_flow: DataFrame) -> DataFrame:
    """(device, segment, n_weeks) from runs of active calendar weeks and days per week."""
    weeks = (visit_days(login_flow).groupBy("device", week_index("day").alias("w"))
             .agg(F.count(F.lit(1)).alias("d")))
    w = Window.partitionBy("device").orderBy("w")
    gaps = weeks.withColumn("__g", F.col("w") - F.lag("w").over(w))
    s = gaps.groupBy("device").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.min("__g").alias("min_g"), F.max("__g").alias("max_g"),
        F.min("d").alias("min_d"), F.max("d").alias("max_d"))
    one_run = (F.col("n_weeks") == 1) | (F.col("max_g") == 1)
    one_day = F.col("max_d") == 1
    several = F.col("n_weeks") >= 2
    segment = (F.when(several & (F.col("min_g") == 4) & (F.col("max_g") == 4) & one_day, "monthly")
               .when(several & one_run & one_day, "weekly")
               .when(several & (F.col("min_g") == 2) & (F.col("max_g") == 2) & one_day, "biweekly")
               .when(one_run & (F.col("min_d") >= 3), "frequent")
               .when(one_run, "continuous")
               .otherwise("other"))
    return s.select("device", segment.alias("segment"), "n_weeks")


def _stage_flags(rows: DataFrame) -> list:
    t = F.col("logtype")
    return [F.max(F.when(t.isin(LOGIN_TYPES), 1).otherwise(0)).alias("login_page"),
            F.max(F.when(t.isin(FORWARD_TYPES), 1).otherwise(0)).alias("forward_page"),
            F.max(F.when(t.isin(ARRIVE_TYPES), 1).otherwise(0)).alias("arrive_page")]


def daily_stage_flags(login_flow: DataFrame) -> DataFrame:
    """(day yyyyMMdd, device, hosid, login_page, forward_page, arrive_page) as 0/1 flags."""
    rows = device_rows(login_flow)
    return (rows.groupBy(F.date_format("day", "yyyyMMdd").alias("day"), "device", "hosid")
            .agg(*_stage_flags(rows)))


def daily_visit_span(login_flow: DataFrame) -> DataFrame:
    """(day, device, hosid, first_time, last_time) with yyyyMMddHH local hours."""
    rows = device_rows(login_flow)
    span = rows.groupBy("day", "device", "hosid").agg(F.min("logtime").alias("t0"), F.max("logtime").alias("t1"))

    def hh(c):
        return F.concat(F.date_format("day", "yyyyMMdd"), F.lpad(local_hour(c).cast("string"), 2, "0"))
    return span.select(F.date_format("day", "yyyyMMdd").alias("day"), "device", "hosid",
                       hh("t0").alias("first_time"), hh("t1").alias("last_time"))


def weekly_stage_days(login_flow: DataFrame) -> DataFrame:
    """(device, hosid, week '%Y-%W', login_days, forward_days, arrive_days)."""
    rows = device_rows(login_flow)
    daily = rows.groupBy("day", "device", "hosid").agg(*_stage_flags(rows))
    return (daily.groupBy("device", "hosid", year_week_monday("day").alias("week"))
            .agg(F.sum("login_page").cast("bigint").alias("login_days"),
                 F.sum("forward_page").cast("bigint").alias("forward_days"),
                 F.sum("arrive_page").cast("bigint").alias("arrive_days")))


def hour_histogram(login_flow: DataFrame, period: str = "week") -> DataFrame:
    """How often each hour is a visit day's first or last active hour, per period, device and site.

    Long layout: (period, device, hosid, kind, hour, days); zero counts are absent.
    """
    rows = device_rows(login_flow)
    span = rows.groupBy("day", "device", "hosid").agg(
        local_hour(F.min("logtime")).alias("first"), local_hour(F.max("logtime")).alias("last"))
    if period == "week":
        label, key = "week", year_week_monday("day")
    elif period == "month":
        label, key = "month", month_key("day")
    else:
        raise ValueError(f"unknown period {period!r}")
    kinds = span.select(key.alias(label), "device", "hosid",
                        F.inline(F.array(F.struct(F.lit("first").alias("kind"), F.col("first").alias("hour")),
                                         F.struct(F.lit("last").alias("kind"), F.col("last").alias("hour")))))
    return kinds.groupBy(label, "device", "hosid", "kind", "hour").agg(F.count(F.lit(1)).alias("days"))


def hour_histogram_pairs(histogram: DataFrame, period: str = "week") -> DataFrame:
    """Paired layout of an hour histogram: the i-th first hour beside the i-th last hour.

    Per (period, device, site), first-hour and last-hour entries are each
    numbered in hour order and joined by position; the longer list is cut to
    the shorter one.  Output: (period, device, hosid, pos, first_hour,
    first_days, last_hour, last_days).
    """
    keys = [period, "device", "hosid"]
    w = Window.partitionBy(*keys, "kind").orderBy("hour")
    numbered = histogram.withColumn("pos", F.row_number().over(w))
    first = numbered.where(F.col("kind") == "first").select(
        *keys, "pos", F.col("hour").alias("first_hour"), F.col("days").alias("first_days"))
    last = numbered.where(F.col("kind") == "last").select(
        *keys, "pos", F.col("hour").alias("last_hour"), F.col("days").alias("last_days"))
    return first.join(last, keys + ["pos"])


def month_rows(login_flow: DataFrame, month: str, offset_hours: int = 8) -> DataFrame:
    """Rows whose time falls in a local calendar month 'yyyy-MM'.

    The month is turned into an epoch-ms range on the raw column, so the
    filter is pushed into the Parquet scan.
    """
    y, m = int(month[:4]), int(month[5:7])
    ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
    lo = day_start_ms(f"{y:04d}{m:02d}01", offset_hours)
    hi = day_start_ms(f"{ny:04d}{nm:02d}01", offset_hours)
    return login_flow.where((F.col("logtime") >= lo) & (F.col("logtime") < hi))


def user_active_days(login_flow: DataFrame, month: str = "2025-10") -> DataFrame:
    """(device, days): distinct local login days in a month per colon-formatted device."""
    rows = month_rows(login_flow, month).where(is_present("usermac"))
    return (rows.select(colon_device("usermac").alias("device"), local_day("logtime").alias("day"))
            .groupBy("device").agg(F.count_distinct("day").alias("days")))


def user_status(login_flow: DataFrame, portal_users: DataFrame, month: str = "2025-10",
                report_day: str = "2025-11-01", threshold: int = 7) -> DataFrame:
    """Registered users labelled '1' (fewer than ``threshold`` active days) or '0' (staff)."""
    days = user_active_days(login_flow, month)
    users = (portal_users.where(is_present("user_mac"))
             .select("user_id", colon_device("user_mac").alias("device")).distinct())
    return (users.join(days, "device")
            .select("user_id", "device", "days",
                    F.when(F.col("days") < threshold, "1").otherwise("0").alias("status"),
                    F.lit(report_day).cast("date").alias("report_day")))


def top_devices_by_logins(login_flow: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` devices with the most funnel rows (rows desc, device asc), ranked 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    n rows per partition, so only n x partitions rows reach the final task.
    """
    counts = (login_flow.where(is_present("usermac"))
              .groupBy(device_id("usermac").alias("device")).agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.col("rows").desc(), F.col("device").asc()).limit(n)
    w = Window.orderBy(F.col("rows").desc(), F.col("device").asc())
    return top.select(F.row_number().over(w).alias("rank"), "device", "rows")


def gateway_moves(login_flow: DataFrame) -> DataFrame:
    """Distinct (src, dst) gateway pairs where a device's next row (by time, gateway) is at another gateway.

    Successive rows come from a bucketed ordered scan (day buckets), so a
    device with a very long history is split across tasks.
    """
    rows = (login_flow.where(F.col("logtime").isNotNull() & is_present("usermac") & is_present("gwid"))
            .select(device_id("usermac").alias("device"), "logtime", "gwid"))
    moves = previous_values(rows, ["device"], ["logtime", "gwid"], ["gwid"], bucket_width=DAY_MS)
    return (moves.select(F.col("prev_gwid").alias("src"), F.col("gwid").alias("dst"))
            .where(F.col("src").isNotNull() & (F.col("src") != F.col("dst"))).distinct())


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables registered under their names.
# --------------------------------------------------------------------------

_DEV = "replace(replace(upper(trim(usermac)), ':', ''), '-', '')"
_DAY = "(DATE '1970-01-01' + CAST(floor((logtime + 28800000) / 86400000) AS INTEGER))"
_HOUR = "CAST(floor(((logtime + 28800000) % 86400000) / 3600000) AS INTEGER)"
_ROWS = f"""(SELECT {_DEV} AS device, hosid, logtype, logtime, {_DAY} AS day FROM login_flow
  WHERE logtime IS NOT NULL AND usermac IS NOT NULL AND trim(usermac) <> ''
    AND {_DEV} <> '')"""
_DAYS = f"(SELECT DISTINCT device, day FROM {_ROWS})"

_EPISODES = f"""
WITH g AS (SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY device ORDER BY day) <= 1 THEN 0 ELSE 1 END AS nw
           FROM {_DAYS}),
e AS (SELECT *, sum(nw) OVER (PARTITION BY device ORDER BY day ROWS UNBOUNDED PRECEDING) AS ep FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY device, ep ORDER BY day) AS rn,
             count(*) OVER (PARTITION BY device, ep) AS n FROM e)
SELECT device, min(day) AS start_day, max(day) AS end_day, count(*) AS n_days,
       max(CASE WHEN rn = (n - 1) // 2 + 1 THEN day END) AS median_day
FROM r GROUP BY device, ep"""

VISIT_EPISODES_SQL = _EPISODES

VISIT_INTERVAL_FEATURES_SQL = f"""
WITH ep AS ({_EPISODES}),
iv AS (SELECT device, CASE WHEN count(*) > 1 THEN CAST(floor((max(median_day) - min(median_day)) / (count(*) - 1)) AS BIGINT)
                      ELSE 0 END AS interval, sum(n_days) AS days FROM ep GROUP BY device),
hr AS (SELECT device, min({_HOUR}) AS first_hour, max({_HOUR}) AS last_hour FROM {_ROWS} GROUP BY device)
SELECT iv.device, iv.interval, CAST(iv.days AS BIGINT) AS days, hr.first_hour, hr.last_hour
FROM iv JOIN hr USING (device) WHERE iv.interval <> 0"""

_GAPS = f"""
WITH g AS (SELECT device, day, day - lag(day) OVER (PARTITION BY device ORDER BY day) AS gap FROM {_DAYS}),
p AS (SELECT *, gap + lag(gap) OVER (PARTITION BY device ORDER BY day) AS pair FROM g),
s AS (SELECT device, count(*) AS n_days, max(day) AS last_day, min(gap) AS lo, max(gap) AS hi, max(pair) AS mp
      FROM p GROUP BY device)
SELECT device, CASE WHEN n_days = 1 THEN 'first_visit'
  WHEN lo > 26 AND hi < 34 THEN 'monthly'
  WHEN lo = 7 AND hi = 7 THEN 'weekly'
  WHEN lo > 12 AND hi < 16 THEN 'biweekly'
  WHEN hi < 8 AND (mp IS NULL OR mp < 8) THEN 'frequent'
  WHEN hi < 8 THEN 'continuous' ELSE 'other' END AS segment, n_days, last_day FROM s"""

CADENCE_BY_DAY_SQL = _GAPS

_ONSET = f"""
SELECT device, segment, CAST(last_day - CAST(CASE segment WHEN 'first_visit' THEN 30 WHEN 'monthly' THEN 30
  WHEN 'weekly' THEN 270 WHEN 'biweekly' THEN 240 END AS INTEGER) AS DATE) AS onset_day
FROM ({_GAPS}) WHERE segment IN ('first_visit', 'monthly', 'weekly', 'biweekly')"""

ONSET_DATE_SQL = _ONSET

_MOST = f"""
SELECT device, arg_min(hosid, (-n, hosid)) AS hosid, max(n) AS rows FROM
  (SELECT device, hosid, count(*) AS n FROM {_ROWS} WHERE hosid IS NOT NULL AND hosid <> '' GROUP BY 1, 2)
GROUP BY device"""

MOST_VISITED_SITE_SQL = _MOST

USER_PROFILE_SQL = f"""
SELECT o.device, o.segment, o.onset_day, m.hosid FROM ({_ONSET}) o JOIN ({_MOST}) m USING (device)"""

WEEKLY_ACTIVE_DAYS_SQL = f"""
SELECT device, CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week_start, count(*) AS days
FROM {_DAYS} GROUP BY 1, 2"""

CADENCE_BY_WEEK_SQL = f"""
WITH wk AS (SELECT device, CAST(floor(((day - DATE '1970-01-01') + 3) / 7) AS INTEGER) AS w, count(*) AS d
            FROM {_DAYS} GROUP BY 1, 2),
g AS (SELECT *, w - lag(w) OVER (PARTITION BY device ORDER BY w) AS gap FROM wk),
s AS (SELECT device, count(*) AS n_weeks, min(gap) AS lo, max(gap) AS hi, min(d) AS mind, max(d) AS maxd
      FROM g GROUP BY device)
SELECT device, CASE
  WHEN n_weeks >= 2 AND lo = 4 AND hi = 4 AND maxd = 1 THEN 'monthly'
  WHEN n_weeks >= 2 AND hi = 1 AND maxd = 1 THEN 'weekly'
  WHEN n_weeks >= 2 AND lo = 2 AND hi = 2 AND maxd = 1 THEN 'biweekly'
  WHEN (n_weeks = 1 OR hi = 1) AND mind >= 3 THEN 'frequent'
  WHEN (n_weeks = 1 OR hi = 1) THEN 'continuous' ELSE 'other' END AS segment, n_weeks
FROM s"""

_FLAGS = """max(CASE WHEN logtype IN ('2-wechat-login', '2-mobile-login') THEN 1 ELSE 0 END) AS login_page,
  max(CASE WHEN logtype IN ('3-wechat-forward', '3-mobile-forward') THEN 1 ELSE 0 END) AS forward_page,
  max(CASE WHEN logtype IN ('5-wechat-arrive', '5-mobile-arrive') THEN 1 ELSE 0 END) AS arrive_page"""

DAILY_STAGE_FLAGS_SQL = f"""
SELECT strftime(day, '%Y%m%d') AS day, device, hosid, {_FLAGS} FROM {_ROWS} GROUP BY 1, 2, 3"""

DAILY_VISIT_SPAN_SQL = f"""
SELECT strftime(day, '%Y%m%d') AS day, device, hosid,
  strftime(day, '%Y%m%d') || lpad(CAST(CAST(floor(((min(logtime) + 28800000) % 86400000) / 3600000) AS INTEGER) AS VARCHAR), 2, '0') AS first_time,
  strftime(day, '%Y%m%d') || lpad(CAST(CAST(floor(((max(logtime) + 28800000) % 86400000) / 3600000) AS INTEGER) AS VARCHAR), 2, '0') AS last_time
FROM {_ROWS} GROUP BY day, device, hosid"""

WEEKLY_STAGE_DAYS_SQL = f"""
SELECT device, hosid, strftime(day, '%Y-%W') AS week, CAST(sum(login_page) AS BIGINT) AS login_days,
  CAST(sum(forward_page) AS BIGINT) AS forward_days, CAST(sum(arrive_page) AS BIGINT) AS arrive_days
FROM (SELECT day, device, hosid, {_FLAGS} FROM {_ROWS} GROUP BY 1, 2, 3) GROUP BY 1, 2, 3"""


def _hist_sql(label, key):
    return f"""
WITH s AS (SELECT day, device, hosid,
  CAST(floor(((min(logtime) + 28800000) % 86400000) / 3600000) AS INTEGER) AS f,
  CAST(floor(((max(logtime) + 28800000) % 86400000) / 3600000) AS INTEGER) AS l
  FROM {_ROWS} GROUP BY 1, 2, 3)
SELECT {label}, device, hosid, kind, hour, count(*) AS days FROM (
  SELECT {key} AS {label}, device, hosid, 'first' AS kind, f AS hour FROM s
  UNION ALL SELECT {key} AS {label}, device, hosid, 'last' AS kind, l AS hour FROM s)
GROUP BY ALL"""


WEEKLY_HOUR_HISTOGRAM_SQL = _hist_sql("week", "strftime(day, '%Y-%W')")
MONTHLY_HOUR_HISTOGRAM_SQL = _hist_sql("month", "strftime(day, '%Y%m')")

_COLON = ("CASE WHEN length(upper(trim({c}))) = 12 THEN "
          + " || ':' || ".join(f"substr(upper(trim({{c}})), {i}, 2)" for i in range(1, 13, 2))
          + " ELSE upper(trim({c})) END")

_ACTIVE = f"""
SELECT {_COLON.format(c='usermac')} AS device, count(DISTINCT {_DAY}) AS days
FROM login_flow
WHERE logtime >= 1759248000000 AND logtime < 1761926400000 AND usermac IS NOT NULL AND trim(usermac) <> ''
GROUP BY 1"""

USER_ACTIVE_DAYS_SQL = _ACTIVE

USER_STATUS_SQL = f"""
SELECT DISTINCT u.user_id, u.device, a.days, CASE WHEN a.days < 7 THEN '1' ELSE '0' END AS status,
  DATE '2025-11-01' AS report_day
FROM (SELECT user_id, {_COLON.format(c='user_mac')} AS device FROM portal_users
      WHERE user_mac IS NOT NULL AND trim(user_mac) <> '') u
JOIN ({_ACTIVE}) a USING (device)"""

TOP_DEVICES_BY_LOGINS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, device) AS INTEGER) AS rank, device, rows FROM (
  SELECT upper(trim(usermac)) AS device, count(*) AS rows FROM login_flow
  WHERE usermac IS NOT NULL AND trim(usermac) <> '' GROUP BY 1 ORDER BY rows DESC, device LIMIT 100)"""
