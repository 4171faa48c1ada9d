"""Account identities and subscriber retention.

Identity jobs reduce the account-binding export to the earliest binding time
per device, per (phone, device) and per (device, social id, app).  Times are
parsed first and then minimised, so junk text never wins the minimum.

Retention works on one row per (user, UTC+8 day) of subscribed activity: a
user's first day is an aggregate, and cohorts are grouped by first day and
joined to a small table of look-back periods -- one plan, no per-period loop.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelog.functions.columns import colon_device, day_start_ms, is_present, local_day, parse_local_time
from gatelog.operators.graph import connected_components
from gatelog.operators.loginlog import timed_logins
from gatelog.sources.tables import union_sources

#: Look-back days: each day of a week, then longer steps up to a year.
RETENTION_PERIODS = (*range(1, 8), 10, 14, 21, *range(30, 361, 30))


def bindings(portal_users: DataFrame) -> DataFrame:
    """Binding rows with a usable device and a real local bind time: adds ``device`` and ``bound_at``."""
    return (portal_users.where(is_present("user_mac"))
            .withColumn("device", colon_device("user_mac", unquote=True))
            .withColumn("bound_at", parse_local_time("bind_time"))
            .where(F.col("bound_at").isNotNull()))


def first_seen_device(portal_users: DataFrame) -> DataFrame:
    """(device, first_seen epoch seconds)."""
    return (bindings(portal_users).groupBy("device")
            .agg(F.unix_seconds(F.min("bound_at")).alias("first_seen")))


def first_seen_phone_device(portal_users: DataFrame, types: Sequence[str] = ("MAC", "MOBILE")) -> DataFrame:
    """(phone, device, first_seen epoch seconds) for MAC and MOBILE bindings with 11-character phones."""
    rows = (bindings(portal_users)
            .where(F.col("bind_type").isin(list(types)) & (F.length("phone") == 11)
                   & (F.length("bind_time") == 19)))
    return rows.groupBy("phone", "device").agg(F.unix_seconds(F.min("bound_at")).alias("first_seen"))


def first_seen_social(portal_users: DataFrame) -> DataFrame:
    """(device, open_id, app_id, first_seen timestamp)."""
    rows = bindings(portal_users).where(F.col("open_id").isNotNull() & F.col("app_id").isNotNull())
    return rows.groupBy("device", "open_id", "app_id").agg(F.min("bound_at").alias("first_seen"))


def active_days(subscriptions: DataFrame) -> DataFrame:
    """Distinct (app_id, open_id, day) of subscribed rows with a time."""
    return (subscriptions.where((F.col("subscribe") == 1) & F.col("create_time").isNotNull())
            .select("app_id", "open_id", local_day("create_time").alias("day")).distinct())


def cohort_retention(spark: SparkSession, subscriptions: DataFrame, app_id: str, report_day: str,
                     periods: Sequence[int] = RETENTION_PERIODS) -> DataFrame:
    """Share of each look-back day's new subscribers who are active on the report day.

    One row per period whose cohort day has any activity of the app;
    ``remain_rate`` is rounded to 4 digits and 0 for an empty cohort.
    """
    days = active_days(subscriptions.where(F.col("app_id") == app_id))
    report = F.lit(report_day).cast("date")
    users = days.groupBy("open_id").agg(
        F.min("day").alias("first_day"),
        F.max((F.col("day") == report).cast("int")).alias("on_report"))
    cohorts = users.groupBy("first_day").agg(F.count(F.lit(1)).alias("size"), F.sum("on_report").alias("kept"))
    active = days.select("day").distinct()
    period_df = spark.createDataFrame([(int(p),) for p in periods], "time_step int")
    wanted = (period_df.withColumn("day", F.date_sub(report, F.col("time_step")))
              .join(active, "day", "left_semi"))
    joined = wanted.join(cohorts, wanted["day"] == cohorts["first_day"], "left")
    size = F.coalesce(F.col("size"), F.lit(0)).cast("bigint")
    rate = F.when(size == 0, F.lit(0.0)).otherwise(F.round(F.col("kept") / F.col("size"), 4))
    start_ms = F.lit(day_start_ms("1970-01-01")) + F.unix_date("day").cast("bigint") * F.lit(86_400_000)
    return joined.select(F.lit(app_id).alias("app_id"), "time_step", size.alias("subscribe_add"),
                         rate.alias("remain_rate"), start_ms.alias("create_time"))


def new_and_returning_users(subscriptions: DataFrame) -> DataFrame:
    """(app_id, day, open_id, status): 'returning' when the user was active on an earlier day."""
    days = active_days(subscriptions)
    w = Window.partitionBy("app_id", "open_id")
    return days.select("app_id", "day", "open_id",
                       F.when(F.col("day") > F.min("day").over(w), "returning").otherwise("new").alias("status"))


def merged_identities(portal_users: DataFrame) -> DataFrame:
    """(user_id, person_id, accounts): accounts that share a device, a phone or a social id belong to one person.

    Links form chains of any length; ``person_id`` is the smallest account of
    the person.  Every identifier links its accounts to the smallest of them,
    so one that thousands share gives no pairs.
    """
    device = F.upper(F.trim(F.translate("user_mac", '":-', "")))

    def known(kind: str, usable: Column, value: Column, app: Column) -> Column:
        return F.when(usable, F.struct(F.lit(kind).alias("kind"), value.alias("value"), app.alias("app")))

    held = F.array(
        known("device", device != "", device, F.lit("")),
        known("phone", F.col("phone").rlike(r"\A[0-9]{11}\z"), F.col("phone"), F.lit("")),
        known("social", is_present("open_id") & is_present("app_id"), F.col("open_id"), F.col("app_id")))
    ids = portal_users.select("user_id", F.explode(held).alias("id")).where("id IS NOT NULL").distinct()
    least = ids.groupBy("id").agg(F.min("user_id").alias("least"))
    people = connected_components(ids.join(least, "id"), "user_id", "least")
    users = portal_users.select("user_id").distinct().join(people.withColumnRenamed("node", "user_id"), "user_id", "left") \
        .select("user_id", F.coalesce("component", "user_id").alias("person_id"))
    return users.join(users.groupBy("person_id").agg(F.count("*").alias("accounts")), "person_id") \
        .select("user_id", "person_id", "accounts")


def first_seen_across_exports(portal_users: DataFrame, login_lines: DataFrame) -> DataFrame:
    """(phone, device, first_seen epoch seconds) over account bindings and login records together.

    Login records count if they name an 11-character user, a device and a
    time in milliseconds.
    """
    logins = timed_logins(login_lines, exact_digits=13).where((F.length(F.trim("user_name")) == 11) & is_present("mac"))
    seen = union_sources([first_seen_phone_device(portal_users), logins], [
        {"phone": "phone", "device": "device", "first_seen": "first_seen"},
        {"phone": F.trim("user_name"), "device": colon_device("mac", unquote=True), "first_seen": F.floor(F.col("login_ms") / 1000)}])
    return seen.groupBy("phone", "device").agg(F.min("first_seen").alias("first_seen"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables registered under their names.
# --------------------------------------------------------------------------

_COLON = ("CASE WHEN length(upper(trim(replace(user_mac, '\"', '')))) = 12 THEN "
          + " || ':' || ".join(f"substr(upper(trim(replace(user_mac, '\"', ''))), {i}, 2)" for i in range(1, 13, 2))
          + " ELSE upper(trim(replace(user_mac, '\"', ''))) END")
BOUND_AT_SQL = ("CASE WHEN regexp_full_match(bind_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
          "THEN try_strptime(bind_time || ' +0800', '%Y-%m-%d %H:%M:%S %z') END")
_BIND = f"""(SELECT *, {_COLON} AS device, {BOUND_AT_SQL} AS bound_at FROM portal_users
  WHERE user_mac IS NOT NULL AND trim(user_mac) <> '')"""

FIRST_SEEN_DEVICE_SQL = f"""
SELECT device, CAST(epoch(min(bound_at)) AS BIGINT) AS first_seen FROM {_BIND} WHERE bound_at IS NOT NULL GROUP BY 1"""

FIRST_SEEN_PHONE_DEVICE_SQL = f"""
SELECT phone, device, CAST(epoch(min(bound_at)) AS BIGINT) AS first_seen FROM {_BIND}
WHERE bound_at IS NOT NULL AND bind_type IN ('MAC', 'MOBILE') AND length(phone) = 11 AND length(bind_time) = 19
GROUP BY 1, 2"""

FIRST_SEEN_SOCIAL_SQL = f"""
SELECT device, open_id, app_id, min(bound_at) AS first_seen FROM {_BIND}
WHERE bound_at IS NOT NULL AND open_id IS NOT NULL AND app_id IS NOT NULL GROUP BY 1, 2, 3"""

_SUBDAYS = """(SELECT DISTINCT app_id, open_id,
  DATE '1970-01-01' + CAST(floor((create_time + 28800000) / 86400000) AS INTEGER) AS day
  FROM subscriptions WHERE subscribe = 1 AND create_time IS NOT NULL)"""

COHORT_RETENTION_SQL = f"""
WITH d AS (SELECT * FROM {_SUBDAYS} WHERE app_id = 'wx3f9a0c71d2e4b6a8'),
u AS (SELECT open_id, min(day) AS first_day, max(CASE WHEN day = DATE '2025-11-30' THEN 1 ELSE 0 END) AS on_r
      FROM d GROUP BY 1),
c AS (SELECT first_day, count(*) AS size, sum(on_r) AS kept FROM u GROUP BY 1),
p AS (SELECT CAST(p AS INTEGER) AS time_step, CAST(DATE '2025-11-30' - CAST(p AS INTEGER) AS DATE) AS day
      FROM (VALUES {', '.join(f'({p})' for p in RETENTION_PERIODS)}) v(p))
SELECT 'wx3f9a0c71d2e4b6a8' AS app_id, p.time_step, coalesce(c.size, 0) AS subscribe_add,
  CASE WHEN coalesce(c.size, 0) = 0 THEN 0.0 ELSE round(c.kept / c.size, 4) END AS remain_rate,
  CAST((p.day - DATE '1970-01-01') AS BIGINT) * 86400000 - 28800000 AS create_time
FROM p LEFT JOIN c ON c.first_day = p.day WHERE p.day IN (SELECT day FROM d)"""

NEW_AND_RETURNING_USERS_SQL = f"""
SELECT app_id, day, open_id,
  CASE WHEN day > min(day) OVER (PARTITION BY app_id, open_id) THEN 'returning' ELSE 'new' END AS status
FROM {_SUBDAYS}"""

FIRST_SEEN_ACROSS_EXPORTS_SQL = f"""
WITH l AS (SELECT string_split(line, chr(9)) AS f FROM login_log),
s AS ({FIRST_SEEN_PHONE_DEVICE_SQL}
  UNION ALL SELECT trim(f[5]), {_COLON.replace("user_mac", "f[8]")}, CAST(trim(f[6]) AS BIGINT) // 1000 FROM l
  WHERE len(f) = 18 AND length(trim(f[5])) = 11 AND regexp_full_match(trim(f[6]), '[0-9]{{13}}') AND trim(f[8]) <> '')
SELECT phone, device, min(first_seen) AS first_seen FROM s GROUP BY 1, 2"""
