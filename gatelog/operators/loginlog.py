"""Raw login-log lines: parsing, quarantine, site lookup and per-user login patterns.

The login log lands as tab-separated text with 18 positional fields.  Lines
are split once with a literal separator that keeps empty and trailing fields;
the field count decides whether a line is parsed or quarantined.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelog.functions.columns import (HOUR_MS, device_id, digits_to_long, local_day, local_second_of_day,
                                       number_or_zero, week_index)
from gatelog.operators.sequences import running_totals
from gatelog.sources.tables import project_fields, union_sources, with_fields

LOGIN_LOG_FIELDS = ["portal", "id", "gw_id", "user_id", "user_name", "login_time", "logout_time", "mac",
                    "ip", "user_agent", "download_flow", "upload_flow", "os", "browser", "ratio",
                    "batch_no", "user_type", "supp_id"]

# Thresholds (minutes) of the quick repeat-login counts.
REPEAT_MINUTES = (2, 5, 10, 30, 60)


def split_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields`` (tab split, empty fields kept) and ``n_fields``."""
    return with_fields(lines, line_col, "\t")


def login_fields(lines: DataFrame) -> DataFrame:
    """Lines with exactly 18 fields as 18 raw string columns."""
    return (split_lines(lines).where(F.col("n_fields") == len(LOGIN_LOG_FIELDS))
            .select(*project_fields("fields", LOGIN_LOG_FIELDS)))


def ingest_login_log(lines: DataFrame, exclude_marker: str = "TEST") -> DataFrame:
    """Typed login table: 18-field lines whose batch number lacks the test marker.

    Strings are trimmed; times become bigint ms when all digits (else NULL);
    flows become bigint, 0 for blank or non-numeric values.
    """
    raw = login_fields(lines).where(~F.col("batch_no").contains(exclude_marker))
    out = []
    for name in LOGIN_LOG_FIELDS:
        if name in ("login_time", "logout_time"):
            out.append(digits_to_long(name).alias(name))
        elif name in ("download_flow", "upload_flow"):
            out.append(number_or_zero(name).alias(name))
        else:
            out.append(F.trim(name).alias(name))
    return raw.select(*out)


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """(line, n_fields, reason) for lines with a wrong field count or a non-numeric login time."""
    split = split_lines(lines)
    bad_time = ~F.trim(F.col("fields").getItem(5)).rlike("^[0-9]+$")
    reason = (F.when(F.col("n_fields") != len(LOGIN_LOG_FIELDS), "field_count")
              .when(bad_time, "bad_time"))
    return (split.select("line", F.col("n_fields").cast("int").alias("n_fields"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def timed_logins(lines: DataFrame, exact_digits: int | None = None) -> DataFrame:
    """18-field lines whose trimmed login_time is all digits (optionally of a fixed length)."""
    raw = login_fields(lines)
    return raw.withColumn("login_ms", digits_to_long("login_time", exact_digits)).where(F.col("login_ms").isNotNull())


def gateway_sites(gateways: DataFrame, ignore_case: bool = False) -> DataFrame:
    """One row per gateway key: the largest non-NULL site id (string order).

    With ``ignore_case`` the key is the lower-cased gateway id.  The
    dimension is small and fixed; after this reduction adaptive execution
    broadcasts it at run time when its measured size is under the broadcast
    threshold, and falls back to a sort-merge join otherwise.
    """
    key = F.lower(F.col("gw_id")) if ignore_case else F.col("gw_id")
    return (gateways.where(F.col("hospital_id").isNotNull())
            .groupBy(key.alias("__gw")).agg(F.max("hospital_id").alias("__site")))


def with_site(df: DataFrame, gw_col: str, gateways: DataFrame, ignore_case: bool, default) -> DataFrame:
    """Attach ``hosid`` from the gateway directory; misses get ``default`` (a Column)."""
    dim = gateway_sites(gateways, ignore_case)
    key = F.lower(F.col(gw_col)) if ignore_case else F.col(gw_col)
    joined = df.join(dim, key == F.col("__gw"), "left")
    return joined.withColumn("hosid", F.coalesce(F.col("__site"), default)).drop("__gw", "__site")


def harmonize_login_extract(lines: DataFrame, gateways: DataFrame) -> DataFrame:
    """Five-column login extract (mac, user_name, login_time, gwid, hosid); unknown gateways get ''."""
    rows = timed_logins(lines).select(
        device_id("mac").alias("mac"), F.trim("user_name").alias("user_name"),
        F.col("login_ms").alias("login_time"), F.trim("gw_id").alias("gwid"))
    return with_site(rows, "gwid", gateways, False, F.lit("")).select(
        "mac", "user_name", "login_time", "gwid", "hosid")


def lookup_site_by_gateway(lines: DataFrame, gateways: DataFrame) -> DataFrame:
    """(id, gw_id, hosid) per 18-field line; case-insensitive match, the gateway id itself on a miss."""
    rows = login_fields(lines).select("id", F.trim("gw_id").alias("gw_id"))
    return with_site(rows, "gw_id", gateways, True, F.col("gw_id")).select("id", "gw_id", "hosid")


def daily_sign_in(lines: DataFrame) -> DataFrame:
    """(device, gw_id, day, flag '1') for each device that logged in through a gateway on a day."""
    rows = timed_logins(lines, exact_digits=13).select(
        device_id("mac").alias("device"), F.trim("gw_id").alias("gw_id"),
        local_day("login_ms").alias("day")).where(F.col("device") != "")
    return rows.distinct().withColumn("flag", F.lit("1"))


def repeat_logins(lines: DataFrame, gateways: DataFrame, minutes: Sequence[int] = REPEAT_MINUTES,
                  bucket_ms: int = HOUR_MS) -> DataFrame:
    """Per (day, site, device): how many adjacent logins came within each threshold.

    Gaps are counted within buckets of ``bucket_ms`` (an hour by default;
    narrower ones split a busier device further), so a busy device-day is
    spread over many tasks; those between buckets are added from one row per
    bucket.  Gaps are whole seconds rounded down; repeated lines give gap 0.
    """
    rows = timed_logins(lines, exact_digits=13).select(
        device_id("mac").alias("device"), F.trim("gw_id").alias("gw"),
        F.col("login_ms")).where(F.col("device") != "")
    rows = (with_site(rows, "gw", gateways, True, F.lit("")).withColumn("day", local_day("login_ms"))
            .select("day", "hosid", "device", "login_ms"))
    keys = ["day", "hosid", "device"]

    def close(later: str, earlier: Column, within: int) -> Column:
        return F.coalesce(F.floor((F.col(later) - earlier) / 1000) <= within * 60, F.lit(False)).cast("bigint")

    inside = Window.partitionBy(*keys, "__bucket").orderBy("login_ms")
    buckets = (rows.withColumn("__bucket", F.floor(F.col("login_ms") / bucket_ms)).withColumn("before", F.lag("login_ms").over(inside))
               .groupBy(*keys, "__bucket").agg(F.min("login_ms").alias("first"), F.max("login_ms").alias("last"),
                                             *[F.sum(close("login_ms", F.col("before"), m)).alias(f"t{m}") for m in minutes]))
    across = buckets.withColumn("before", F.lag("last").over(Window.partitionBy(*keys).orderBy("__bucket")))
    return across.groupBy(*keys).agg(*[F.sum(F.col(f"t{m}") + close("first", F.col("before"), m)).alias(f"t{m}") for m in minutes])


def repeat_login_totals(device_counts: DataFrame, minutes: Sequence[int] = REPEAT_MINUTES) -> DataFrame:
    """Sum the per-device repeat counts per (day, site)."""
    return device_counts.groupBy("day", "hosid").agg(
        *[F.sum(f"t{m}").cast("bigint").alias(f"t{m}") for m in minutes])


def occasional_visitors(lines: DataFrame, gateways: DataFrame, day_start_s: int = 7 * 3600,
                        day_end_s: int = 17 * 3600, max_days_per_week: int = 3) -> DataFrame:
    """Users who come back, only in daytime, and not on a regular weekly pattern.

    Kept lines: 18 fields, a known gateway (exact id), an 11-character user
    name other than 'null', a 13-digit login time.  A user is dropped for a
    login outside [07:00:00, 17:00:00], a single login line, three successive
    active ISO weeks equally spaced, or more than three login days in a week.
    """
    known = gateways.select(F.col("gw_id").alias("__gw")).distinct()
    rows = (timed_logins(lines, exact_digits=13)
            .withColumn("__gw", F.trim("gw_id"))
            .join(known, "__gw", "left_semi")
            .where((F.col("user_name") != "") & (F.col("user_name") != "null") & (F.length("user_name") == 11))
            .select("user_name", "login_ms", local_day("login_ms").alias("day"),
                    local_second_of_day("login_ms").alias("sec")))
    per_user = rows.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when((F.col("sec") > day_end_s) | (F.col("sec") < day_start_s), 1).otherwise(0)).alias("night"))
    weeks = rows.groupBy("user_name", week_index("day").alias("w")).agg(F.count_distinct("day").alias("days"))
    ww = Window.partitionBy("user_name").orderBy("w")
    spaced = weeks.withColumn(
        "__even", (F.col("w") + F.lead("w", 2).over(ww)) == 2 * F.lead("w", 1).over(ww))
    per_week = spaced.groupBy("user_name").agg(
        F.max(F.coalesce(F.col("__even").cast("int"), F.lit(0))).alias("regular"),
        F.max("days").alias("max_days"))
    return (per_user.join(per_week, "user_name")
            .where((F.col("night") == 0) & (F.col("lines") != 1) & (F.col("regular") == 0)
                   & (F.col("max_days") <= max_days_per_week))
            .select("user_name"))


def peak_concurrent_users(lines: DataFrame, gateways: DataFrame, exclude_marker: str = "TEST") -> DataFrame:
    """(hosid, day, peak, peak_time): the most devices online at once at a site's login times of a day, and when first.

    A device is online from login up to its logout, or only for the moment of
    the login if there is no later logout.  Logins and logouts are steps up and
    down.  Their running total for a device tells when it comes and goes, so
    overlapping logins count once, and that of all devices gives those online
    at a site.  No user or site has to fit into one task.
    """
    rows = login_fields(lines).where(~F.col("batch_no").contains(exclude_marker)).select(
        device_id("mac").alias("device"), F.trim("gw_id").alias("gw"),
        digits_to_long("login_time", 13).alias("start"), digits_to_long("logout_time", 13).alias("end")).where("device <> '' AND start IS NOT NULL")
    rows = with_site(rows, "gw", gateways, True, F.lit(""))
    end = F.when(F.col("end") > F.col("start"), F.col("end")).otherwise(F.col("start") + 1)
    steps = rows.select("hosid", "device", F.explode(F.array(*[F.struct(t.alias("at"), F.lit(n).alias("step")) for t, n in ((F.col("start"), 1), (end, -1))])).alias("s"))
    of_device = steps.groupBy("hosid", "device", "s.at").agg(F.sum("s.step").alias("step"), F.max("s.step").alias("login"))
    online = running_totals(of_device, ["hosid", "device"], ["at"], "step", name="open")
    change = (F.col("open") > 0).cast("int") - (F.col("open") > F.col("step")).cast("int")
    of_site = online.withColumn("change", change).groupBy("hosid", "at").agg(F.sum("change").alias("change"), F.max("login").alias("login"))
    most = F.max(F.struct("online", (-F.col("at")).alias("before")))
    return running_totals(of_site, ["hosid"], ["at"], "change", name="online").where("login = 1") \
        .groupBy("hosid", local_day("at").alias("day")).agg(most.alias("most")) \
        .select("hosid", "day", F.col("most.online").alias("peak"), (-F.col("most.before")).alias("peak_time"))


def describe_by_key(df: DataFrame, key: str, value: str, percentile: int = 25) -> DataFrame:
    """Per key: n, sum, min, max, mean, sample stddev, upper median and a 0-based percentile element.

    median = element n div 2 of the sorted values; p = element
    floor(n * percentile / 100).  Order statistics come from cumulative counts
    over (key, value) pairs, computed by a range-partitioned running total, so
    neither a per-key list nor one key's whole sort lands in a single task.
    """
    stats = df.groupBy(key).agg(
        F.count(value).alias("n"), F.sum(value).alias("sum"), F.min(value).alias("min"),
        F.max(value).alias("max"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("stddev"))
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("__c"))
    cum = running_totals(counts, [key], [value], "__c", name="__hi").withColumn("__lo", F.col("__hi") - F.col("__c"))
    idx = cum.join(stats.select(key, "n"), key)
    med_i = F.floor(F.col("n") / 2)
    p_i = F.floor(F.col("n") * percentile / 100)
    picks = idx.groupBy(key).agg(
        F.max(F.when((F.col("__lo") <= med_i) & (med_i < F.col("__hi")), F.col(value))).alias("median"),
        F.max(F.when((F.col("__lo") <= p_i) & (p_i < F.col("__hi")), F.col(value))).alias(f"p{percentile}"))
    return stats.join(picks, key)


def describe_download_volume(lines: DataFrame) -> DataFrame:
    """Download-volume statistics per trimmed gateway over 18-field lines with an all-digit flow."""
    rows = login_fields(lines).select(F.trim("gw_id").alias("gw_id"),
                                      digits_to_long("download_flow").alias("x")).where(F.col("x").isNotNull())
    d = describe_by_key(rows, "gw_id", "x")
    return d.select("gw_id", "n", "sum", "min", "max", "mean", "stddev", "median", "p25")


def combined_login_history(lines: DataFrame, login_flow: DataFrame, gateways: DataFrame) -> DataFrame:
    """The logins of the text log and the timed events of the funnel log in one five-column history.

    Funnel events name no user and carry their own site.  Repeated rows stay.
    """
    def known(c):
        return F.coalesce(c, F.lit(""))

    return union_sources([harmonize_login_extract(lines, gateways), login_flow.where(F.col("logtime").isNotNull())], [
        {c: c for c in ("mac", "user_name", "login_time", "gwid", "hosid")},
        {"mac": known(device_id("usermac")), "user_name": F.lit(""), "login_time": "logtime",
         "gwid": known(F.trim("gwid")), "hosid": known(F.col("hosid"))}])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables registered under their names.
# --------------------------------------------------------------------------

_SPLIT = "(SELECT line, string_split(line, chr(9)) AS f, len(string_split(line, chr(9))) AS n FROM login_log)"
_F = "(SELECT * FROM " + _SPLIT + " WHERE n = 18)"
_DIG = "CASE WHEN regexp_full_match(trim({e}), '[0-9]+') THEN TRY_CAST(trim({e}) AS BIGINT) END"
_DAY = "(DATE '1970-01-01' + CAST(floor(({e} + 28800000) / 86400000) AS INTEGER))"


def _field(i):
    return f"f[{i + 1}]"


def _typed_login_sql():
    cols = []
    for i, name in enumerate(LOGIN_LOG_FIELDS):
        e = _field(i)
        if name in ("login_time", "logout_time"):
            cols.append(_DIG.format(e=e) + f" AS {name}")
        elif name in ("download_flow", "upload_flow"):
            cols.append(f"coalesce({_DIG.format(e=e)}, 0) AS {name}")
        else:
            cols.append(f"trim({e}) AS {name}")
    return "SELECT " + ", ".join(cols) + f" FROM {_F} WHERE NOT contains({_field(15)}, 'TEST')"


INGEST_LOGIN_LOG_SQL = _typed_login_sql()

QUARANTINE_MALFORMED_LINES_SQL = f"""
SELECT line, CAST(n AS INTEGER) AS n_fields, CASE WHEN n <> 18 THEN 'field_count' ELSE 'bad_time' END AS reason
FROM {_SPLIT} WHERE n <> 18 OR NOT regexp_full_match(trim(f[6]), '[0-9]+')"""

_TIMED = f"(SELECT *, {_DIG.format(e='f[6]')} AS ms FROM {_F} WHERE regexp_full_match(trim(f[6]), '[0-9]+'))"
_TIMED13 = f"(SELECT *, CAST(trim(f[6]) AS BIGINT) AS ms FROM {_F} WHERE regexp_full_match(trim(f[6]), '[0-9]{{13}}'))"

HARMONIZE_LOGIN_EXTRACT_SQL = f"""
SELECT upper(trim(f[8])) AS mac, trim(f[5]) AS user_name, ms AS login_time, trim(f[3]) AS gwid,
  coalesce(g.site, '') AS hosid
FROM {_TIMED} t LEFT JOIN (SELECT gw_id, max(hospital_id) AS site FROM gateways WHERE hospital_id IS NOT NULL
  GROUP BY gw_id) g ON g.gw_id = trim(t.f[3])"""

LOOKUP_SITE_BY_GATEWAY_SQL = f"""
SELECT f[2] AS id, trim(f[3]) AS gw_id, coalesce(g.site, trim(f[3])) AS hosid
FROM {_F} t LEFT JOIN (SELECT lower(gw_id) AS k, max(hospital_id) AS site FROM gateways
  WHERE hospital_id IS NOT NULL GROUP BY 1) g ON g.k = lower(trim(t.f[3]))"""

DAILY_SIGN_IN_SQL = f"""
SELECT DISTINCT upper(trim(f[8])) AS device, trim(f[3]) AS gw_id, {_DAY.format(e='ms')} AS day, '1' AS flag
FROM {_TIMED13} WHERE upper(trim(f[8])) <> ''"""

_REPEAT = f"""
WITH r AS (SELECT upper(trim(f[8])) AS device, coalesce(g.site, '') AS hosid, ms, {_DAY.format(e='ms')} AS day
           FROM {_TIMED13} t LEFT JOIN (SELECT lower(gw_id) AS k, max(hospital_id) AS site FROM gateways
             WHERE hospital_id IS NOT NULL GROUP BY 1) g ON g.k = lower(trim(t.f[3]))
           WHERE upper(trim(f[8])) <> ''),
gp AS (SELECT *, floor((ms - lag(ms) OVER (PARTITION BY day, hosid, device ORDER BY ms)) / 1000) AS gap FROM r)
SELECT day, hosid, device, count(*) FILTER (WHERE gap <= 120) AS t2, count(*) FILTER (WHERE gap <= 300) AS t5,
  count(*) FILTER (WHERE gap <= 600) AS t10, count(*) FILTER (WHERE gap <= 1800) AS t30,
  count(*) FILTER (WHERE gap <= 3600) AS t60
FROM gp GROUP BY 1, 2, 3"""

REPEAT_LOGINS_SQL = _REPEAT

REPEAT_LOGIN_TOTALS_SQL = f"""
SELECT day, hosid, CAST(sum(t2) AS BIGINT) AS t2, CAST(sum(t5) AS BIGINT) AS t5, CAST(sum(t10) AS BIGINT) AS t10,
  CAST(sum(t30) AS BIGINT) AS t30, CAST(sum(t60) AS BIGINT) AS t60 FROM ({_REPEAT}) GROUP BY 1, 2"""

OCCASIONAL_VISITORS_SQL = f"""
WITH r AS (SELECT f[5] AS u, ms, {_DAY.format(e='ms')} AS day,
             CAST(floor(((ms + 28800000) % 86400000) / 1000) AS INTEGER) AS sec
           FROM {_TIMED13} WHERE trim(f[3]) IN (SELECT gw_id FROM gateways)
             AND f[5] <> '' AND f[5] <> 'null' AND length(f[5]) = 11),
pu AS (SELECT u, count(*) AS lines, max(CASE WHEN sec > 61200 OR sec < 25200 THEN 1 ELSE 0 END) AS night FROM r GROUP BY u),
wk AS (SELECT u, CAST(floor(((day - DATE '1970-01-01') + 3) / 7) AS INTEGER) AS w, count(DISTINCT day) AS d FROM r GROUP BY 1, 2),
sp AS (SELECT u, d, CASE WHEN w + lead(w, 2) OVER (PARTITION BY u ORDER BY w) = 2 * lead(w, 1) OVER (PARTITION BY u ORDER BY w)
                    THEN 1 ELSE 0 END AS ev FROM wk),
pw AS (SELECT u, max(ev) AS regular, max(d) AS maxd FROM sp GROUP BY u)
SELECT pu.u AS user_name FROM pu JOIN pw USING (u) WHERE night = 0 AND lines <> 1 AND regular = 0 AND maxd <= 3"""

DESCRIBE_VALUES_SQL = f"""
WITH r AS (SELECT trim(f[3]) AS gw_id, {_DIG.format(e='f[11]')} AS x FROM {_F}),
v AS (SELECT * FROM r WHERE x IS NOT NULL),
o AS (SELECT gw_id, x, row_number() OVER (PARTITION BY gw_id ORDER BY x) - 1 AS i, count(*) OVER (PARTITION BY gw_id) AS n FROM v)
SELECT gw_id, count(*) AS n, CAST(sum(x) AS BIGINT) AS sum, min(x) AS min, max(x) AS max, avg(x) AS mean,
  stddev_samp(x) AS stddev, max(CASE WHEN i = n // 2 THEN x END) AS median,
  max(CASE WHEN i = CAST(floor(n * 25 / 100) AS BIGINT) THEN x END) AS p25
FROM o GROUP BY gw_id"""

COMBINED_LOGIN_HISTORY_SQL = f"""{HARMONIZE_LOGIN_EXTRACT_SQL}
UNION ALL SELECT coalesce(upper(trim(usermac)), ''), '', logtime, coalesce(trim(gwid), ''), coalesce(hosid, '')
FROM login_flow WHERE logtime IS NOT NULL"""

PEAK_CONCURRENT_USERS_SQL = """
WITH g AS (SELECT lower(gw_id) AS gw, max(hospital_id) AS site FROM gateways WHERE hospital_id IS NOT NULL GROUP BY 1),
l AS (SELECT DISTINCT coalesce(site, '') AS hosid, upper(trim(f[8])) AS device, CAST(trim(f[6]) AS BIGINT) AS a,
        CASE WHEN regexp_full_match(trim(f[7]), '[0-9]{13}') AND CAST(trim(f[7]) AS BIGINT) > CAST(trim(f[6]) AS BIGINT) THEN CAST(trim(f[7]) AS BIGINT)
        ELSE CAST(trim(f[6]) AS BIGINT) + 1 END AS b
      FROM (SELECT string_split(line, chr(9)) AS f FROM login_log) LEFT JOIN g ON gw = lower(trim(f[3]))
      WHERE len(f) = 18 AND NOT contains(f[16], 'TEST') AND regexp_full_match(trim(f[6]), '[0-9]{13}') AND trim(f[8]) <> ''),
n AS (SELECT t.hosid, t.a, count(DISTINCT o.device) AS online FROM (SELECT DISTINCT hosid, a FROM l) t
      JOIN l o ON o.hosid = t.hosid AND o.a <= t.a AND o.b > t.a GROUP BY 1, 2)
SELECT hosid, DATE '1970-01-01' + CAST(floor((a + 28800000) / 86400000) AS INTEGER) AS day, max(online) AS peak, arg_max(a, (online, -a)) AS peak_time
FROM n GROUP BY 1, 2"""
