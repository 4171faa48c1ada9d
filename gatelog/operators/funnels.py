"""Portal login and authorisation funnels.

Each funnel counts, per grouping key, page events (``num``, PV) and distinct
devices (``pnum``, UV).  Stages are counted independently: a device that
reaches ``arrive`` without a ``login`` row still counts as arriving.

Plan shape: one scan, a map from event type to stage (or to several
overlapping measures), one aggregation over (keys, stage) with a single
distinct column -- Spark pre-aggregates (keys, stage, device) map-side, so a
hot device such as the blank id collapses to one row per task before the
shuffle -- and a final pivot of the small aggregated table.  No data passes
through the driver.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelog.functions.columns import compact_device, device_id, is_present, local_day
from gatelog.session import checkpoint_root

# Six stages of the daily portal funnel and the event types of each.
DAILY_STAGES: list[tuple[str, list[str]]] = [
    ("prelogin", ["1-prelogin"]),
    ("login", ["2-wechat-login", "2-mobile-login", "2-olduser-login"]),
    ("login_click", ["2-wechat-login-click", "2-mobile-login-click", "2-mobile-login-click-success",
                     "2-mobile-login-click-fail", "2-olduser-login-click"]),
    ("forward", ["3-wechat-forward", "3-mobile-forward"]),
    ("pre_arrive", ["4-wechat-pre-arrive", "4-mobile-pre-arrive"]),
    ("arrive", ["5-wechat-arrive", "5-mobile-arrive"]),
]

# The 22 measures of the detailed funnel: 19 single event types and three
# overlapping groups.  An event counts in its own measure and in every group
# that lists it.
DETAIL_MEASURES: list[tuple[str, list[str]]] = [
    ("prelogin", ["1-prelogin"]),
    ("mobile_login", ["2-mobile-login"]),
    ("wechat_login", ["2-wechat-login"]),
    ("olduser_login", ["2-olduser-login"]),
    ("wechat_forward", ["3-wechat-forward"]),
    ("mobile_forward", ["3-mobile-forward"]),
    ("wechat_pre_arrive", ["4-wechat-pre-arrive"]),
    ("wechat_prearrive_authfail", ["4-wechat-prearrive-authfail"]),
    ("wechat_prearrive_authsuccess", ["4-wechat-prearrive-authsuccess"]),
    ("wechat_arrive", ["5-wechat-arrive"]),
    ("mobile_arrive", ["5-mobile-arrive"]),
    ("mobile_authfail_page", ["6-mobile-authfail-page"]),
    ("wechat_authfail_page", ["6-wechat-authfail-page"]),
    ("wechat_login_click", ["2-wechat-login-click"]),
    ("wechat_forward_change_click", ["3-wechat-forward-change-click"]),
    ("wechat_authurl", ["3-wechat-geturl"]),
    ("olduser_login_click", ["2-olduser-login-click"]),
    ("mobile_pre_arrive", ["4-mobile-pre-arrive"]),
    ("mobile_login_click_success", ["2-mobile-login-click-success"]),
    ("mobile_login_click", ["2-mobile-login-click-success", "2-mobile-login-click-fail"]),
    ("login", ["2-mobile-login", "2-wechat-login", "2-olduser-login"]),
    ("all_mobile_login", ["2-mobile-login", "2-olduser-login"]),
]

# The ten social-login authorisation steps.
AUTH_MEASURES: list[tuple[str, list[str]]] = [
    ("geturl", ["1-GETURL"]),
    ("authempty", ["1-AUTHEMPTY"]),
    ("accessurl", ["2-ACCESSURL"]),
    ("accessurl_wechatsuccess", ["2-ACCESSURL WECHATSUCCESS"]),
    ("getapi", ["3-GETAPI"]),
    ("getapi_param_empty", ["3-GETAPI-PARAM-EMPTY"]),
    ("apisuccess", ["4-APISUCCESS"]),
    ("apifail", ["5-APIFAIL"]),
    ("wechatsuccess", ["6-WECHATSUCCESS"]),
    ("wechatfail", ["7-WECHATFAIL"]),
]


def stage_of(event: Column | str, stages: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Map an event type to its stage by exact membership; unknown types give NULL."""
    e = F.col(event) if isinstance(event, str) else event
    expr = None
    for name, types in stages:
        cond = e.isin(list(types))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def measures_of(event: Column | str, measures: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Array of every measure an event type belongs to (empty when none)."""
    e = F.col(event) if isinstance(event, str) else event
    by_type: dict[str, list[str]] = {}
    for name, types in measures:
        for t in types:
            by_type.setdefault(t, []).append(name)
    lookup = F.create_map(*[x for t, names in by_type.items()
                            for x in (F.lit(t), F.array(*[F.lit(n) for n in names]))])
    return F.coalesce(F.try_element_at(lookup, e), F.array().cast("array<string>"))


def pv_uv(df: DataFrame, keys: Sequence[str], user: str) -> DataFrame:
    """Event count and exact distinct non-NULL users per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("num"),
                                 F.count_distinct(F.col(user)).alias("pnum"))


def _wide(long: DataFrame, keys: Sequence[str], names: Sequence[str], label: str) -> DataFrame:
    """Pivot (keys, label, num, pnum) to one row per key with <name>_num / <name>_pnum, 0 when absent."""
    aggs = []
    for n in names:
        aggs.append(F.coalesce(F.max(F.when(F.col(label) == n, F.col("num"))), F.lit(0)).cast("bigint").alias(f"{n}_num"))
        aggs.append(F.coalesce(F.max(F.when(F.col(label) == n, F.col("pnum"))), F.lit(0)).cast("bigint").alias(f"{n}_pnum"))
    return long.groupBy(*keys).agg(*aggs)


def _long(wide: DataFrame, keys: Sequence[str], names: Sequence[str], label: str) -> DataFrame:
    """Unpivot <name>_num / <name>_pnum columns back to (keys, label, num, pnum), one row per name."""
    pairs = F.array(*[F.struct(F.lit(n).alias(label), F.col(f"{n}_num").alias("num"),
                               F.col(f"{n}_pnum").alias("pnum")) for n in names])
    return (wide.select(*keys, F.inline(pairs)))


def daily_login_funnel(login_flow: DataFrame, stages=DAILY_STAGES, day_col: str = "dat") -> DataFrame:
    """One row per landing day: PV and UV of each portal stage, zero-filled.

    Rows without a time are dropped.  Devices are trimmed and upper-cased;
    the blank id counts as one device, NULL as none.  Days whose rows match no
    stage still get a row of zeros.
    """
    rows = (login_flow.where(F.col("logtime").isNotNull())
            .select(F.col(day_col).alias(day_col),
                    stage_of("logtype", stages).alias("stage"),
                    device_id("usermac").alias("device")))
    long = pv_uv(rows, [day_col, "stage"], "device")
    return _wide(long, [day_col], [s for s, _ in stages], "stage")


def login_funnel_detail(login_flow: DataFrame, measures=DETAIL_MEASURES,
                        keys: Sequence[str] = ("hosid", "suppid", "dat")) -> DataFrame:
    """Long table (keys, measure, num, pnum): all 22 measures for every key with a listed event.

    Each event is expanded into its own measure and the overlapping groups it
    belongs to, so group UVs are exact distinct counts rather than sums.
    """
    keys = list(keys)
    rows = (login_flow.where(F.col("logtime").isNotNull())
            .select(*keys, F.explode(measures_of("logtype", measures)).alias("measure"),
                    device_id("usermac").alias("device")))
    names = [m for m, _ in measures]
    wide = _wide(pv_uv(rows, keys + ["measure"], "device"), keys, names, "measure")
    return _long(wide, keys, names, "measure")


def auth_funnel(auth_flow: DataFrame, measures=AUTH_MEASURES,
                keys: Sequence[str] = ("hosid", "suppid", "dat")) -> DataFrame:
    """Long table (keys, measure, num, pnum) of the ten authorisation steps.

    Rows without a time or with a NULL or blank device are excluded.
    """
    keys = list(keys)
    rows = (auth_flow.where(F.col("logtime").isNotNull() & is_present("usermac"))
            .select(*keys, stage_of("type", measures).alias("measure"),
                    device_id("usermac").alias("device"))
            .where(F.col("measure").isNotNull()))
    names = [m for m, _ in measures]
    wide = _wide(pv_uv(rows, keys + ["measure"], "device"), keys, names, "measure")
    return _long(wide, keys, names, "measure")


def site_arrivals(login_flow: DataFrame, pattern: str = "5-%-arrive") -> DataFrame:
    """Per (site, gateway, local day): arrival events and distinct arriving devices."""
    rows = login_flow.where(F.col("logtype").like(pattern) & is_present("gwid")
                            & F.col("logtime").isNotNull())
    return (rows.groupBy("hosid", "gwid", local_day("logtime").alias("day"))
            .agg(F.count(F.lit(1)).alias("userlogintimes"),
                 F.count_distinct(device_id("usermac")).alias("userlogincount")))


#: Arrivals added to each weekday before weekdays are compared.
SAME_WEEKDAYS = 200


def forecast_site_arrivals(arrivals: DataFrame, first_day: str, days: int = 14, history: int = 28) -> DataFrame:
    """(hosid, day, arrivals, forecast): each site's expected arrivals on ``days`` days from ``first_day`` on, beside the true ones.

    ``arrivals`` are those of ``site_arrivals``.  A site is expected to have its
    mean of the last ``history`` days, times the weight of the weekday.  Weekdays
    are weighed over all sites together, as one site alone has too few of each,
    and ``SAME_WEEKDAYS`` arrivals are added to each, so that chance decides little.
    Sites without an earlier arrival are left out; later days influence nothing.
    """
    start = F.lit(first_day).cast("date")
    daily = arrivals.groupBy("hosid", "day").agg(F.sum("userlogintimes").alias("arrivals"))
    recent = F.when(F.col("day") >= F.date_sub(start, history), F.col("arrivals"))
    sites = daily.where(F.col("day") < start).groupBy("hosid").agg((F.coalesce(F.sum(recent), F.lit(0)) / history).alias("mean"))
    of_weekday = [F.coalesce(F.sum(F.when(F.weekday("day") == d, recent)), F.lit(0)) for d in range(7)]
    weights = daily.where(F.col("day") < start).agg(F.array(*of_weekday).alias("n"))  # one row
    share = (F.get("n", F.weekday("day")) + SAME_WEEKDAYS) / (F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b) + 7 * SAME_WEEKDAYS)
    expected = sites.select("hosid", "mean", F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day")).join(F.broadcast(weights)) \
        .select("hosid", "day", F.lit(0).cast("long").alias("arrivals"), (7 * share * F.col("mean")).alias("forecast"))
    return expected.union(daily.select("hosid", "day", "arrivals", F.lit(None).cast("double"))).groupBy("hosid", "day").agg(
        F.sum("arrivals").alias("arrivals"), F.max("forecast").alias("forecast")).where("forecast IS NOT NULL")


def site_arrival_anomalies(arrivals: DataFrame, first_day: str, last_day: str, history: int = 28, least_history: int = 14,
                           threshold: float = 3.5) -> DataFrame:
    """(hosid, day, arrivals, expected, score, anomaly): site days from ``first_day`` to ``last_day``, and which have far too few or too many arrivals.

    ``arrivals`` are those of ``site_arrivals``.  A day without any counts as 0
    from the site's first arrival on, as that is what a broken gateway looks like.
    Expected are the site's mean of the ``history`` days before, times the weight
    of the weekday, which is its median over the weeks of all sites together.  ``score`` is the distance in standard
    deviations of a count with that mean, below 0 for too few.  From ``threshold`` on
    ``anomaly`` says ``few`` or ``many``; else it is NULL.  Days with fewer than
    ``least_history`` days before them, and rows without a site, are left out.
    """
    begin, end = F.date_sub(F.lit(first_day).cast("date"), history), F.lit(last_day).cast("date")
    daily = arrivals.where((F.trim("hosid") != "") & (F.col("day") <= end)).groupBy("hosid", "day").agg(F.sum("userlogintimes").alias("arrivals"))
    # One row per site and day, whatever the size of the log.
    calendar = daily.groupBy("hosid").agg(F.min("day").alias("first")).select(
        "hosid", F.explode(F.sequence(F.greatest("first", begin), end)).alias("day"), F.lit(0).cast("long").alias("arrivals"))
    days = calendar.union(daily.where(F.col("day") >= begin)).groupBy("hosid", "day").agg(F.sum("arrivals").alias("arrivals"))
    # Medians over the weeks, so that one site's rush does not count as the habit of a weekday.
    totals = days.groupBy("day").agg(F.sum("arrivals").alias("total"))
    weights = totals.agg(F.array(*[F.coalesce(F.median(F.when(F.weekday("day") == d, F.col("total"))), F.lit(0.0)) for d in range(7)]).alias("of")) \
        .withColumn("usual", F.aggregate("of", F.lit(0.0), lambda a, b: a + b) / 7)
    before = Window.partitionBy("hosid").orderBy("day").rowsBetween(-history, -1)
    known = days.withColumns({"mean": F.avg("arrivals").over(before), "days": F.count("*").over(before)}) \
        .where((F.col("day") >= F.lit(first_day).cast("date")) & (F.col("days") >= least_history))
    expected = F.col("mean") * F.get("of", F.weekday("day")) / F.col("usual")
    score = 2 * (F.sqrt(F.col("arrivals") + 0.375) - F.sqrt(F.col("expected") + 0.375))
    return known.join(F.broadcast(weights.where("usual > 0"))).withColumn("expected", expected).select(
        "hosid", "day", "arrivals", F.round("expected", 6).alias("expected"), F.round(score, 6).alias("score"),
        F.when(score <= -threshold, "few").when(score >= threshold, "many").alias("anomaly"))


def approx_daily_uv(login_flow: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per (site, local day): exact rows and HyperLogLog++ distinct devices.

    The sketch is a fixed-size per-group buffer merged map-side, so it needs
    no shuffle of device ids; relative_sd 0.01 keeps the estimate well within
    5 percent.
    """
    rows = login_flow.where(F.col("logtime").isNotNull() & F.col("usermac").isNotNull())
    return (rows.groupBy("hosid", local_day("logtime").alias("day"))
            .agg(F.count(F.lit(1)).alias("pv"),
                 F.approx_count_distinct(device_id("usermac"), relative_sd).alias("uv_approx")))


def clean_login_events(login_flow: DataFrame) -> DataFrame:
    """Typed, trimmed funnel events with normalised devices; rows without a time dropped."""
    return (login_flow.where(F.col("logtime").isNotNull())
            .select(F.trim("logtype").alias("logtype"), F.trim("hosid").alias("hosid"),
                    F.trim("suppid").alias("suppid"), F.trim("gwid").alias("gwid"),
                    device_id("usermac").alias("usermac"),
                    F.timestamp_millis("logtime").alias("event_ts"),
                    local_day("logtime").alias("day")))


def ordered_login_funnel(login_flow: DataFrame, stages=DAILY_STAGES,
                         steps: Sequence[str] = ("prelogin", "login", "forward", "arrive")) -> DataFrame:
    """Per (day, site): devices that pass the steps in order, and the median seconds from first to last.

    A step counts from its earliest event at or after the one before.  Each
    step is an aggregate over its own events, joined to the devices that are
    that far, so a device with very many events is combined before it is
    shuffled, and its join can be split.
    """
    checkpoint_root(login_flow.sparkSession)
    types, keys = dict(stages), ["day", "hosid", "device"]
    device = compact_device("usermac")

    def events(step: str) -> DataFrame:
        rows = login_flow.where(F.col("logtime").isNotNull() & F.col("logtype").isin(types[step]) & (F.trim(device) != ""))
        return rows.select(local_day("logtime").alias("day"), "hosid", device.alias("device"), "logtime")

    reached = [events(steps[0]).groupBy(*keys).agg(F.min("logtime").alias("start")).withColumn("at", F.col("start")).checkpoint()]
    for step in steps[1:]:
        a, b = events(step).alias("a"), reached[-1].alias("b")
        later = a.join(b, (F.col("a.day") == F.col("b.day")) & (F.col("a.device") == F.col("b.device"))
                       & F.col("a.hosid").eqNullSafe(F.col("b.hosid")) & (F.col("a.logtime") >= F.col("b.at")))
        reached.append(later.groupBy("b.day", "b.hosid", "b.device").agg(F.min("b.start").alias("start"), F.min("a.logtime").alias("at")).checkpoint())
    passed = reduce(DataFrame.unionByName, [r.withColumn("step", F.lit(i)) for i, r in enumerate(reached)])
    seconds = F.when(F.col("step") == len(steps) - 1, (F.col("at") - F.col("start")) / 1000)
    names = ("started", "logged_in", "forwarded", "arrived")
    # A site's devices of one day are the people in a building, few enough for an exact median.
    return passed.groupBy("day", "hosid").agg(*[F.count_if(F.col("step") == i).alias(n) for i, n in enumerate(names)],
                                              F.median(seconds).alias("median_seconds"))


# Reference SQL (DuckDB) for the funnels above, over tables registered under
# their names.  UTC+8 days use the same integer arithmetic as the operators.

def _sql_stage_case(stages, col="logtype"):
    parts = []
    for name, types in stages:
        lst = ", ".join("'" + t + "'" for t in types)
        parts.append(f"WHEN {col} IN ({lst}) THEN '{name}'")
    return "CASE " + " ".join(parts) + " END"


def _sql_daily_funnel(where: str = "TRUE") -> str:
    cols = ",\n  ".join(
        f"count(*) FILTER (WHERE stage = '{s}') AS {s}_num, "
        f"count(DISTINCT dev) FILTER (WHERE stage = '{s}') AS {s}_pnum" for s, _ in DAILY_STAGES)
    return f"""
SELECT dat,
  {cols}
FROM (SELECT dat, {_sql_stage_case(DAILY_STAGES)} AS stage, upper(trim(usermac)) AS dev
      FROM login_flow WHERE logtime IS NOT NULL AND ({where}))
GROUP BY dat"""


DAILY_LOGIN_FUNNEL_SQL = _sql_daily_funnel()

SITE_ARRIVALS_SQL = """
SELECT hosid, gwid,
  DATE '1970-01-01' + CAST(floor((logtime + 28800000) / 86400000) AS INTEGER) AS day,
  count(*) AS userlogintimes, count(DISTINCT upper(trim(usermac))) AS userlogincount
FROM login_flow
WHERE logtype LIKE '5-%-arrive' AND gwid IS NOT NULL AND trim(gwid) <> '' AND logtime IS NOT NULL
GROUP BY 1, 2, 3"""

SITE_ARRIVAL_ANOMALIES_SQL = """
WITH daily AS (
  SELECT hosid, DATE '1970-01-01' + CAST(floor((logtime + 28800000) / 86400000) AS INTEGER) AS day, count(*) AS n
  FROM login_flow
  WHERE logtype LIKE '5-%-arrive' AND gwid IS NOT NULL AND trim(gwid) <> '' AND logtime IS NOT NULL AND trim(hosid) <> ''
  GROUP BY 1, 2),
sites AS (SELECT hosid, min(day) AS first FROM daily WHERE day <= DATE '2025-11-30' GROUP BY 1),
calendar AS (SELECT DATE '2025-09-03' + CAST(i AS INTEGER) AS day FROM range(89) r(i)),
days AS (
  SELECT s.hosid, c.day, coalesce(d.n, 0) AS arrivals
  FROM sites s JOIN calendar c ON c.day >= s.first LEFT JOIN daily d ON d.hosid = s.hosid AND d.day = c.day),
totals AS (SELECT day, sum(arrivals) AS total FROM days GROUP BY 1),
medians AS (SELECT dayofweek(day) AS weekday, median(total) AS usual FROM totals GROUP BY 1),
weekdays AS (SELECT weekday, usual / nullif((SELECT sum(usual) / 7 FROM medians), 0) AS weight FROM medians),
known AS (
  SELECT *, avg(arrivals) OVER before AS mean, count(*) OVER before AS known_days
  FROM days WINDOW before AS (PARTITION BY hosid ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
judged AS (
  SELECT hosid, day, CAST(arrivals AS BIGINT) AS arrivals, mean * weight AS expected,
    2 * (sqrt(arrivals + 0.375) - sqrt(mean * weight + 0.375)) AS score
  FROM known JOIN weekdays ON weekday = dayofweek(day) WHERE day >= DATE '2025-10-01' AND known_days >= 14)
SELECT hosid, day, arrivals, round(expected, 6) AS expected, round(score, 6) AS score,
  CASE WHEN score <= -3.5 THEN 'few' WHEN score >= 3.5 THEN 'many' END AS anomaly
FROM judged WHERE expected IS NOT NULL"""

CLEAN_LOGIN_EVENTS_SQL = """
SELECT trim(logtype) AS logtype, trim(hosid) AS hosid, trim(suppid) AS suppid, trim(gwid) AS gwid,
  upper(trim(usermac)) AS usermac, make_timestamp(logtime * 1000) AS event_ts,
  DATE '1970-01-01' + CAST(floor((logtime + 28800000) / 86400000) AS INTEGER) AS day
FROM login_flow WHERE logtime IS NOT NULL"""


def _sql_measures_long(table, measures, type_col, where):
    selects = []
    for name, types in measures:
        lst = ", ".join("'" + t + "'" for t in types)
        selects.append(f"SELECT hosid, suppid, dat, '{name}' AS measure, upper(trim(usermac)) AS dev "
                       f"FROM {table} WHERE {where} AND {type_col} IN ({lst})")
    return "\nUNION ALL\n".join(selects)


def _sql_funnel_long(table, measures, type_col, where):
    names = ", ".join(f"('{m}')" for m, _ in measures)
    return f"""
WITH ev AS ({_sql_measures_long(table, measures, type_col, where)}),
grp AS (SELECT DISTINCT hosid, suppid, dat FROM ev),
agg AS (SELECT hosid, suppid, dat, measure, count(*) AS num, count(DISTINCT dev) AS pnum
        FROM ev GROUP BY ALL),
m AS (SELECT * FROM (VALUES {names}) v(measure))
SELECT g.hosid, g.suppid, g.dat, m.measure, coalesce(a.num, 0) AS num, coalesce(a.pnum, 0) AS pnum
FROM grp g CROSS JOIN m
LEFT JOIN agg a ON a.hosid IS NOT DISTINCT FROM g.hosid AND a.suppid IS NOT DISTINCT FROM g.suppid
  AND a.dat IS NOT DISTINCT FROM g.dat AND a.measure = m.measure"""


LOGIN_FUNNEL_DETAIL_SQL = _sql_funnel_long("login_flow", DETAIL_MEASURES, "logtype", "logtime IS NOT NULL")
AUTH_FUNNEL_SQL = _sql_funnel_long(
    "auth_flow", AUTH_MEASURES, "type",
    "logtime IS NOT NULL AND usermac IS NOT NULL AND trim(usermac) <> ''")

# The daily funnel of days before 20251101 with day 20251031 recomputed over all its rows.
_BEFORE = "dat < '20251101'"
_SLICE_DAY = "dat = '20251031'"
REPLACE_DAY_SLICE_SQL = (f"SELECT * FROM ({_sql_daily_funnel(_BEFORE)}) WHERE dat <> '20251031' "
                         f"UNION ALL {_sql_daily_funnel(_SLICE_DAY)}")

ORDERED_LOGIN_FUNNEL_SQL = """
WITH e AS (SELECT DATE '1970-01-01' + CAST(floor((logtime + 28800000) / 86400000) AS INTEGER) AS day, coalesce(hosid, chr(1)) AS hosid,
  upper(trim(replace(replace(usermac, ':', ''), '-', ''))) AS device, logtype, logtime FROM login_flow
  WHERE logtime IS NOT NULL AND trim(replace(replace(usermac, ':', ''), '-', '')) <> ''),
a AS (SELECT day, hosid, device, min(logtime) AS t1 FROM e WHERE logtype = '1-prelogin' GROUP BY ALL),
b AS (SELECT day, hosid, device, t1, min(logtime) AS t2 FROM a JOIN e USING (day, hosid, device)
  WHERE logtype IN ('2-wechat-login', '2-mobile-login', '2-olduser-login') AND logtime >= t1 GROUP BY ALL),
c AS (SELECT day, hosid, device, t2, min(logtime) AS t3 FROM b JOIN e USING (day, hosid, device)
  WHERE logtype IN ('3-wechat-forward', '3-mobile-forward') AND logtime >= t2 GROUP BY ALL),
d AS (SELECT day, hosid, device, t3, min(logtime) AS t4 FROM c JOIN e USING (day, hosid, device)
  WHERE logtype IN ('5-wechat-arrive', '5-mobile-arrive') AND logtime >= t3 GROUP BY ALL)
SELECT a.day, nullif(a.hosid, chr(1)) AS hosid, count(*) AS started, count(t2) AS logged_in, count(t3) AS forwarded, count(t4) AS arrived,
  median((t4 - t1) / 1000) AS median_seconds
FROM a LEFT JOIN (SELECT day, hosid, device, t2 FROM b) USING (day, hosid, device) LEFT JOIN (SELECT day, hosid, device, t3 FROM c)
  USING (day, hosid, device) LEFT JOIN (SELECT day, hosid, device, t4 FROM d) USING (day, hosid, device) GROUP BY 1, 2"""
