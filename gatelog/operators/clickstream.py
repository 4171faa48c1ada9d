"""Portal clickstream: message routing, page-view enrichment, visits, dwell time and page links.

Page views arrive as 17-field tab-separated messages.  Enrichment is a single
projection of built-in expressions (URL rules and user-agent families are
``CASE`` chains of regular expressions), so it runs unchanged on a batch
DataFrame and inside a streaming micro-batch.

Visit annotation and dwell time are aggregate-then-join plans rather than
window functions: per-visit and per-pointer aggregates combine map-side, and
the join back to the views can be split by adaptive skew handling when one
visitor is very hot, which a window partition cannot.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelog.functions.columns import digits_to_long, local_day
from gatelog.sources.tables import project_fields, split_literal

PAGEVIEW_FIELDS = ["pid", "guuid", "guuidCTime", "uuid", "uuidCTime", "pageTitle", "url", "referer",
                   "language", "cookieEnabled", "sw", "sh", "prevPID", "prevTime", "ua", "ip", "createTime"]
TELEMETRY_FIELDS = ["supplier", "acid", "hosid", "wanip", "status", "apTotal", "apOnlineQty", "apOfflineQty",
                    "userOnlineQty", "userDetectedQty", "cpu", "ram", "onlineTime", "heartbeat", "upflow",
                    "downflow", "upspeed", "downspeed", "totalBandwidth", "usedBandwidth", "recordTime"]
PAGEVIEW_TOPIC = "site-sitePVv3"
TELEMETRY_TOPIC = "wifi-acdeviceinfo"
PORTAL_HOST = "portal.example.net"

URL_ATTRIBUTES = ["tag_key", "supp_id", "gw_id", "portal_version", "from_page", "channel_id",
                  "channel_list_id", "content_id", "advid", "appid"]

ENRICHED_COLUMNS = ["site_id", "site_uuid", "site_uuid_ctime", "ptitle", "url", "referrer", "prevpid", "attime",
                    "resolution", "ip", "ctime", "language", "cookie_enabled", "ua", "uuid", "uuid_ctime",
                    "browser", "os"] + URL_ATTRIBUTES
VISIT_COLUMNS = ["spenttime", "assingleaccess", "asfirstaccess", "aslastaccess"]


# --------------------------------------------------------------------------
# routing and parsing
# --------------------------------------------------------------------------

def route_messages(messages: DataFrame) -> DataFrame:
    """(msg_id, arrival_ts, topic, n_fields) of page-view and telemetry messages; others dropped."""
    n = F.size(split_literal("msg_value", "\t"))
    key = F.col("msg_key")
    topic = (F.when(key.contains(PAGEVIEW_TOPIC) & (n == len(PAGEVIEW_FIELDS)), "pageview")
             .when(key.contains(TELEMETRY_TOPIC) & (n == len(TELEMETRY_FIELDS)), "telemetry"))
    return (messages.select("msg_id", "arrival_ts", topic.alias("topic"), n.cast("int").alias("n_fields"))
            .where(F.col("topic").isNotNull()))


def topic_rows(messages: DataFrame, topic: str, fields: Sequence[str]) -> DataFrame:
    """Messages of a topic with exactly len(fields) fields, one column per field (plus msg_id, arrival_ts)."""
    split = split_literal("msg_value", "\t")
    return (messages.where(F.col("msg_key").contains(topic))
            .select("msg_id", "arrival_ts", split.alias("__f"))
            .where(F.size("__f") == len(fields))
            .select("msg_id", "arrival_ts", *project_fields("__f", fields)))


def first_delivery(rows: DataFrame, id_col: str = "msg_id", ts_col: str = "arrival_ts") -> DataFrame:
    """One row per message id: the earliest arrival (ties broken by the row's values)."""
    others = [c for c in rows.columns if c not in (id_col,)]
    best = F.min(F.struct(ts_col, *[c for c in others if c != ts_col])).alias("__b")
    return rows.groupBy(id_col).agg(best).select(id_col, *[F.col("__b").getField(c).alias(c) for c in others])


def pageviews(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Raw 17-field page views (one per message id unless ``dedupe`` is False)."""
    rows = topic_rows(messages, PAGEVIEW_TOPIC, PAGEVIEW_FIELDS)
    return first_delivery(rows) if dedupe else rows


def telemetry(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Raw 21-field gateway telemetry (one per message id unless ``dedupe`` is False)."""
    rows = topic_rows(messages, TELEMETRY_TOPIC, TELEMETRY_FIELDS)
    return first_delivery(rows) if dedupe else rows


# --------------------------------------------------------------------------
# URL rules
# --------------------------------------------------------------------------

def url_rules(host: str = PORTAL_HOST) -> list[tuple[str, str, dict]]:
    """Ordered (regex, tag_key, outputs) portal URL rules; the first match wins.

    In ``outputs`` an int is a capture group of the rule's regex and a str is
    a constant.  ``supp_id``/``gw_id`` fall back to the first supplier-gateway
    token of the URL and ``portal_version`` to the version segment.
    """
    h = re.escape(host)
    v = "(?:v[23]/)?"
    g = r"\d-(?:B|\w{10,64})"
    t = f"{h}/{v}{g}"          # host, optional version, supplier-gateway token
    return [
        (f"{t}/index\\.html", "homepage", {}),
        (f"{t}/pregnant_cjg/index\\.html", "cjg", {}),
        (f"{t}/emotional/53/55\\.html$", "qgjl", {}),
        (f"{t}/hotspot/58\\.html", "rdtj", {}),
        (f"{t}/hos/list\\.html", "yylb", {}),
        (f"{t}/emotional/53/54\\.html$", "tcbk", {}),
        (f"{t}/emotional/53/56\\.html$", "fqwy", {}),
        (f"{t}/emotional/53/57\\.html$", "ppmm", {}),
        (f"{t}/topic/\\d+-(\\d+)\\.html\\?from=home&adv=(\\d+)", "index_focus",
         {"content_id": 1, "advid": 2, "from_page": "advindexfocus"}),
        (f"{t}/topic/\\d+-(\\d+)\\.html\\?from=emotional&adv=(\\d+)", "qgjl_focus",
         {"content_id": 1, "advid": 2, "from_page": "advqgjlfocus"}),
        (f"{t}/video/\\d+-(\\d+)\\.html\\?pid=60&from=hotspot&adv=(\\d+)", "rmtj_focus",
         {"content_id": 1, "advid": 2, "from_page": "advrmtjfocus"}),
        (f"{t}/pregnant/cjglist/(\\d+)-(\\d+)\\.html$", "byzn", {"channel_id": 1, "channel_list_id": 2}),
        (f"{h}/welcome/(\\d)-(B|\\w{{10,64}})\\.html", "login_page",
         {"portal_version": "v3", "supp_id": 1, "gw_id": 2}),
        (f"{t}/topic/\\d+-(\\d+)\\.html\\?from=home$", "home_content_info",
         {"content_id": 1, "from_page": "homecontent"}),
        (f"{t}/topic/\\d+-(\\d+)\\.html$", "qgjl_content_info", {"content_id": 1}),
        (f"{t}/video/\\d+-(\\d+)\\.html\\?pid=", "hlg_content_info", {"content_id": 1}),
        (f"{t}/hos\\.html\\?from=hoslist$", "about_hos_msg_list", {"from_page": "abouthosmsglist"}),
        (f"{t}/topic/\\d+/\\d+/post\\.html$", "post_content_info", {}),
        (f"{t}/message/index\\.html", "user_msg_list", {}),
        (f"{t}/hos/room\\.html", "room_info", {}),
        (f"{t}/hos/about\\.html", "hos_info", {}),
        (f"{t}/pregnant/48\\.html", "hyzs_info", {}),
        (f"{t}/goto\\?.*&appId=(\\d+)", "app", {"appid": 1}),
        (f"{h}/forward/{v}{g}/(\\d+)\\.html", "forward_ad", {"advid": 1}),
        (f"{t}/goto\\?.*&adv=(\\d+)&from=advpage", "forward_ad", {"advid": 1}),
        (f"{h}/wechatforward/{v}{g}\\.html", "forward_ad", {}),
        (f"{t}/goto\\?.*&from=home&adv=(\\d+)", "index_focus", {"advid": 1}),
    ]


def url_attributes(views: DataFrame, url_col: str = "url", host: str = PORTAL_HOST) -> DataFrame:
    """Add the ten URL attributes as columns.

    First a rule-index column (the first matching rule, by one ``rlike`` chain),
    then one small ``CASE`` per attribute over the rules that set it, so each
    row runs at most one extraction regex per attribute and the generated code
    stays small.
    """
    rules = url_rules(host)
    u = F.coalesce(F.col(url_col), F.lit(""))
    idx = None
    for i, (pattern, _, _) in enumerate(rules):
        idx = F.when(u.rlike(pattern), F.lit(i)) if idx is None else idx.when(u.rlike(pattern), F.lit(i))
    token = r"/(\d)-(B|\w{10,64})"
    staged = (views.withColumn("__rule", idx)
              .withColumn("__v_host", F.regexp_extract(u, re.escape(host) + "/(v[23])/", 1))
              .withColumn("__v_any", F.regexp_extract(u, "/(v[23])/", 1)))
    version = (F.when(F.col("__v_host") != "", F.col("__v_host"))
               .when(F.col("__v_any") != "", F.col("__v_any")).otherwise(F.lit("v1")))
    fallback = {"supp_id": F.regexp_extract(u, token, 1), "gw_id": F.regexp_extract(u, token, 2),
                "portal_version": version}
    r = F.col("__rule")
    cols = []
    for name in URL_ATTRIBUTES:
        if name == "tag_key":
            expr = None
            for i, (_, tag, _) in enumerate(rules):
                expr = F.when(r == i, F.lit(tag)) if expr is None else expr.when(r == i, F.lit(tag))
            expr = expr.otherwise(F.lit(""))
        else:
            expr = None
            for i, (pattern, _, outputs) in enumerate(rules):
                if name in outputs:
                    o = outputs[name]
                    value = F.regexp_extract(u, pattern, o) if isinstance(o, int) else F.lit(o)
                    expr = F.when(r == i, value) if expr is None else expr.when(r == i, value)
            default = fallback.get(name, F.lit(""))
            expr = default if expr is None else expr.otherwise(default)
        cols.append(expr.alias(name))
    return staged.select(*views.columns, *cols)


def classify_urls(views: DataFrame, url_col: str = "url", host: str = PORTAL_HOST) -> DataFrame:
    """Add the ten URL attributes as columns."""
    return url_attributes(views, url_col, host)


# --------------------------------------------------------------------------
# user agents
# --------------------------------------------------------------------------

# Ordered (regex, family) rules for browsers and operating systems; the first
# match wins and anything else is 'Other'.
BROWSER_RULES = [
    ("MicroMessenger", "WeChat"),
    ("MiuiBrowser", "MiuiBrowser"),
    ("MQQBrowser|QQBrowser", "QQ Browser"),
    ("UCBrowser|UCWEB", "UC Browser"),
    ("SamsungBrowser", "Samsung Internet"),
    ("HuaweiBrowser", "Huawei Browser"),
    ("Edg(e|A|iOS)?/", "Edge"),
    ("OPR/|Opera", "Opera"),
    ("Firefox/|FxiOS", "Firefox"),
    ("CriOS/", "Chrome Mobile iOS"),
    ("Chrome/[0-9.]+ Mobile", "Chrome Mobile"),
    ("Chrome/", "Chrome"),
    ("(iPhone|iPad|iPod).*Version/[0-9.]+.*Mobile.*Safari", "Mobile Safari"),
    ("Version/[0-9.]+.*Safari/", "Safari"),
]
OS_RULES = [
    ("iPhone|iPad|iPod", "iOS"),
    ("Android", "Android"),
    ("Windows Phone", "Windows Phone"),
    ("Windows", "Windows"),
    ("Mac OS X|Macintosh", "Mac OS X"),
    ("CrOS", "Chrome OS"),
    ("Linux", "Linux"),
]


def _family(ua: Column, rules) -> Column:
    expr = None
    for pattern, family in rules:
        cond = ua.rlike(pattern)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return F.when(F.coalesce(F.trim(ua), F.lit("")) == "", F.lit("")).otherwise(expr.otherwise(F.lit("Other")))


def browser_family(ua: Column | str) -> Column:
    return _family(F.col(ua) if isinstance(ua, str) else ua, BROWSER_RULES)


def os_family(ua: Column | str) -> Column:
    return _family(F.col(ua) if isinstance(ua, str) else ua, OS_RULES)


def classify_agents(views: DataFrame, ua_col: str = "ua") -> DataFrame:
    """Add ``browser`` and ``os`` families; a blank user agent gives blank families."""
    return views.withColumn("browser", browser_family(ua_col)).withColumn("os", os_family(ua_col))


# --------------------------------------------------------------------------
# enrichment
# --------------------------------------------------------------------------

def _seconds(c: str) -> tuple[Column, Column]:
    """(epoch seconds or NULL, row-is-valid) of an epoch-ms text field; blank is valid and NULL."""
    t = F.trim(F.col(c))
    blank = F.coalesce(t, F.lit("")) == ""
    ms = digits_to_long(c)
    return F.floor(ms / 1000).cast("bigint"), blank | ms.isNotNull()


def enrich_pageviews(views: DataFrame, host: str = PORTAL_HOST) -> DataFrame:
    """17 raw fields -> 28 enriched columns (times in epoch seconds, WxH resolution, URL and agent attributes).

    A non-blank time that is not a number drops the row.  ``msg_id`` and
    ``arrival_ts`` are carried along when present.
    """
    ok = F.lit(True)
    secs = {}
    for c in ("guuidCTime", "uuidCTime", "createTime"):
        s, valid = _seconds(c)
        secs[c] = s
        ok = ok & valid
    extra = [c for c in ("msg_id", "arrival_ts") if c in views.columns]
    base = views.where(ok).select(
        *extra,
        F.col("pid").alias("site_id"), F.col("guuid").alias("site_uuid"),
        secs["guuidCTime"].alias("site_uuid_ctime"), F.col("pageTitle").alias("ptitle"), "url",
        F.col("referer").alias("referrer"), F.col("prevPID").alias("prevpid"), F.col("prevTime").alias("attime"),
        F.concat_ws("x", "sw", "sh").alias("resolution"), "ip", secs["createTime"].alias("ctime"),
        "language", F.col("cookieEnabled").alias("cookie_enabled"), "ua", "uuid",
        secs["uuidCTime"].alias("uuid_ctime"), browser_family("ua").alias("browser"), os_family("ua").alias("os"),
        digits_to_long("createTime").alias("__ct_ms"))
    out = url_attributes(base, "url", host)
    return out.select(*extra, *ENRICHED_COLUMNS, "__ct_ms")


# --------------------------------------------------------------------------
# visits and dwell time
# --------------------------------------------------------------------------

def timed_views(views: DataFrame) -> DataFrame:
    """Views with an all-digit createTime: adds ``ct`` (ms) and the UTC+8 ``day``."""
    return (views.withColumn("ct", digits_to_long("createTime")).where(F.col("ct").isNotNull())
            .withColumn("day", local_day("ct")))


def timed_pageviews(messages: DataFrame, fields: Sequence[str] = ("pid", "guuid")) -> DataFrame:
    """The ``timed_views`` of page-view messages, one per message id.

    The time is checked first, so a copy with a bad time never displaces a good
    one, and only the wanted ``fields`` go through the de-duplication.
    """
    rows = timed_views(pageviews(messages, dedupe=False))
    return first_delivery(rows.select("msg_id", "arrival_ts", *fields, "ct", "day"))


def visit_flags(views: DataFrame, visitor: str = "guuid", page: str = "pid", ts: str = "ct",
                tiebreak: str = "msg_id", day: str = "day") -> DataFrame:
    """Add single_access, first_access and last_access (0/1) per view of a (visitor, day) visit.

    Views are ordered by (time, page id), then by ``tiebreak`` (the message
    id) so that repeated views are ordered too; there is no inactivity
    timeout.  Views without a day get NULL flags.
    """
    order = [ts, page] + ([tiebreak] if tiebreak in views.columns else [])
    stats = (views.where(F.col(day).isNotNull()).groupBy(visitor, day).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min(F.struct(*order)).alias("__first"), F.max(F.struct(*order)).alias("__last"))
        .select(F.col(visitor).alias("__sv"), F.col(day).alias("__sd"), "__n", "__first", "__last"))
    j = views.join(stats, (F.col(visitor) == F.col("__sv")) & (F.col(day) == F.col("__sd")), "left") \
        .drop("__sv", "__sd")
    me = F.struct(*[F.col(c) for c in order])
    return (j.withColumn("single_access", (F.col("__n") == 1).cast("int"))
            .withColumn("first_access", (me == F.col("__first")).cast("int"))
            .withColumn("last_access", (me == F.col("__last")).cast("int"))
            .drop("__n", "__first", "__last"))


def dwell_seconds(views: DataFrame, visitor: str = "guuid", page: str = "pid", prev_page: str = "prevPID",
                  prev_time: str = "prevTime", ts: str = "ct", day: str = "day") -> DataFrame:
    """Add ``spent``: the prevTime of the visit's earliest view naming this view as previous page.

    0 when no view points to it or the visit has one view; NULL for views
    without a day.  The pointers are reduced to one row per (visitor, day,
    previous page) before the join, so the join never multiplies rows.  Views
    that have no visit flags yet get them too.
    """
    if "single_access" not in views.columns:
        views = visit_flags(views, visitor, page, ts, day=day)
    timed = views.where(F.col(day).isNotNull())
    order = [ts, page] + (["msg_id"] if "msg_id" in views.columns else [])
    pointers = (timed.groupBy(visitor, day, prev_page)
                .agg(F.min(F.struct(*order, prev_time)).getField(prev_time).alias("__pt"))
                .select(F.col(visitor).alias("__pv"), F.col(day).alias("__pd"),
                        F.col(prev_page).alias("__pp"), "__pt"))
    j = views.join(pointers, (F.col(visitor) == F.col("__pv")) & (F.col(day) == F.col("__pd"))
                   & (F.col(page) == F.col("__pp")), "left")
    spent = (F.when(F.col("single_access").isNull(), F.lit(None)).when(F.col("single_access") == 1, F.lit(0))
             .otherwise(F.coalesce(digits_to_long("__pt"), F.lit(0))))
    return j.withColumn("spent", spent.cast("bigint")).drop("__pv", "__pd", "__pp", "__pt")


def annotate_visits(views: DataFrame) -> DataFrame:
    """(pid, guuid, day, single_access, first_access, last_access) of each of the ``timed_pageviews``."""
    return visit_flags(views).select("pid", "guuid", "day", "single_access", "first_access", "last_access")


def dwell_time(views: DataFrame) -> DataFrame:
    """(pid, guuid, day, spent) of each of the ``timed_pageviews``, which need the previous page and its time."""
    return dwell_seconds(views).select("pid", "guuid", "day", "spent")


def frequent_page_sequences(views: DataFrame, least: float = 0.01, longest: int = 3) -> DataFrame:
    """(titles, visits, share): the sequences of up to ``longest`` page titles that a share of at least ``least`` of all visits contain.

    ``views`` are ``timed_pageviews`` with their ``pageTitle``.  Other views may
    lie between those of a sequence.  Without views there are no sequences.
    """
    order = F.struct("ct", "pid", "msg_id", "pageTitle")
    visits = views.groupBy("guuid", "day").agg(F.array_sort(F.collect_list(order)).alias("views")) \
        .select(F.transform("views", lambda v: F.array(v["pageTitle"])).alias("sequence")).persist()
    try:
        total = visits.count()
        if not total:
            return views.sparkSession.createDataFrame([], "titles array<string>, visits long, share double")
        # A little below the limit, so that rounding leaves no sequence out; the exact test follows.
        found = PrefixSpan(minSupport=least * (1 - 1e-9), maxPatternLength=longest).findFrequentSequentialPatterns(visits)
        return found.where(F.col("freq") >= F.lit(least * total - 1e-6)).select(
            F.flatten("sequence").alias("titles"), F.col("freq").alias("visits"), (F.col("freq") / F.lit(total)).alias("share"))
    finally:
        visits.unpersist()


def pageview_table(views: DataFrame, host: str = PORTAL_HOST) -> DataFrame:
    """The 32-column warehouse page view: enrichment plus dwell and visit flags, with a yyyyMMdd ``day``.

    Flags and dwell are computed on the enriched rows themselves (one
    aggregate per visit, one per pointer, two joins); views without a
    numeric createTime get dwell 0 and zero flags.
    """
    enriched = enrich_pageviews(views, host).withColumn("__vday", local_day("__ct_ms"))
    keys = dict(visitor="site_uuid", page="site_id", ts="__ct_ms", day="__vday")
    flagged = dwell_seconds(visit_flags(enriched, **keys), prev_page="prevpid", prev_time="attime", **keys)
    return flagged.select(
        *[c for c in ("msg_id", "arrival_ts") if c in views.columns], *ENRICHED_COLUMNS,
        F.coalesce("spent", F.lit(0)).cast("bigint").alias("spenttime"),
        F.coalesce("single_access", F.lit(0)).alias("assingleaccess"),
        F.coalesce("first_access", F.lit(0)).alias("asfirstaccess"),
        F.coalesce("last_access", F.lit(0)).alias("aslastaccess"),
        F.date_format("__vday", "yyyyMMdd").alias("day"))


# --------------------------------------------------------------------------
# tokens, links and page graph
# --------------------------------------------------------------------------

def token_counts(texts: DataFrame, text_col: str, sep: str = " ") -> DataFrame:
    """Count tokens split on a literal separator; empty tokens count (an empty text is one '' token)."""
    return (texts.select(F.explode(split_literal(F.coalesce(F.col(text_col), F.lit("")), sep)).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("count")))


def page_links(messages: DataFrame) -> DataFrame:
    """Distinct (src, dst) page transitions: (prevPID, pid) of page views with a previous page."""
    v = pageviews(messages, dedupe=False)
    return (v.where(F.col("prevPID") != "")
            .select(F.col("prevPID").alias("src"), F.col("pid").alias("dst")).distinct())


def outbound_links(flow: DataFrame, event_name: str = "outflow") -> DataFrame:
    """Views and unique visitors per (url, UTC day) of page-flow events named ``event_name``.

    ``flow`` has (url, name, guuid, createtime ms); binary columns are read as text.
    """
    rows = flow.where(F.col("name").cast("string") == event_name)
    return (rows.groupBy(F.col("url").cast("string").alias("url"),
                         local_day("createtime", 0).alias("day"))
            .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct(F.col("guuid").cast("string")).alias("uv")))


def daily_page_report(views: DataFrame) -> DataFrame:
    """Views, visitors, entries, exits, single-page visits and seconds spent per day and page.

    ``views`` are ``timed_pageviews`` with their url, previous page and its
    time.  A page is a url without its query and fragment.
    """
    page = F.substring_index(F.substring_index("url", "?", 1), "#", 1)
    return dwell_seconds(views).groupBy("day", page.alias("page")).agg(
        F.count("*").alias("views"), F.count_distinct("guuid").alias("visitors"),
        F.sum("first_access").alias("entries"), F.sum("last_access").alias("exits"),
        F.sum("single_access").alias("bounces"), F.sum("spent").alias("seconds"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables registered under their names.
# --------------------------------------------------------------------------

_PV = """(SELECT msg_id, arrival_ts, string_split(msg_value, chr(9)) AS f FROM portal_messages
  WHERE contains(msg_key, 'site-sitePVv3') AND len(string_split(msg_value, chr(9))) = 17)"""
_PV1 = f"""(SELECT msg_id, arg_min(f, (arrival_ts, f)) AS f FROM {_PV} GROUP BY msg_id)"""
_TV = f"""(SELECT msg_id, f[1] AS pid, f[2] AS guuid, f[13] AS prev, f[14] AS ptime, f[7] AS url, CAST(f[17] AS BIGINT) AS ct,
  DATE '1970-01-01' + CAST(floor((CAST(f[17] AS BIGINT) + 28800000) / 86400000) AS INTEGER) AS day
  FROM (SELECT msg_id, arg_min(f, (arrival_ts, f)) AS f FROM {_PV} WHERE regexp_full_match(f[17], '[0-9]+') GROUP BY msg_id))"""

ROUTE_MESSAGES_SQL = """
SELECT msg_id, arrival_ts, CASE WHEN contains(msg_key, 'site-sitePVv3') AND n = 17 THEN 'pageview' ELSE 'telemetry' END
  AS topic, CAST(n AS INTEGER) AS n_fields
FROM (SELECT *, len(string_split(msg_value, chr(9))) AS n FROM portal_messages)
WHERE (contains(msg_key, 'site-sitePVv3') AND n = 17) OR (contains(msg_key, 'wifi-acdeviceinfo') AND n = 21)"""

ANNOTATE_VISITS_SQL = f"""
SELECT pid, guuid, day,
  CASE WHEN count(*) OVER w = 1 THEN 1 ELSE 0 END AS single_access,
  CASE WHEN row_number() OVER (PARTITION BY guuid, day ORDER BY ct, pid, msg_id) = 1 THEN 1 ELSE 0 END AS first_access,
  CASE WHEN row_number() OVER (PARTITION BY guuid, day ORDER BY ct DESC, pid DESC, msg_id DESC) = 1 THEN 1 ELSE 0 END
    AS last_access
FROM {_TV} WINDOW w AS (PARTITION BY guuid, day)"""

DWELL_TIME_SQL = f"""
WITH v AS {_TV},
p AS (SELECT guuid, day, prev, arg_min(ptime, (ct, pid, msg_id)) AS pt FROM v GROUP BY 1, 2, 3),
n AS (SELECT guuid, day, count(*) AS n FROM v GROUP BY 1, 2)
SELECT v.pid, v.guuid, v.day, CAST(CASE WHEN n.n = 1 THEN 0
  ELSE coalesce(CASE WHEN regexp_full_match(trim(p.pt), '[0-9]+') THEN TRY_CAST(trim(p.pt) AS BIGINT) END, 0) END AS BIGINT) AS spent
FROM v JOIN n USING (guuid, day) LEFT JOIN p ON p.guuid = v.guuid AND p.day = v.day AND p.prev = v.pid"""

TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS count FROM (SELECT unnest(string_split(f[6], ' ')) AS token FROM {_PV1}) GROUP BY token"""

DAILY_PAGE_REPORT_SQL = f"""
WITH v AS {_TV},
p AS (SELECT guuid, day, prev, arg_min(ptime, (ct, pid, msg_id)) AS pt FROM v GROUP BY 1, 2, 3),
a AS (SELECT *, count(*) OVER (PARTITION BY guuid, day) AS n,
  row_number() OVER (PARTITION BY guuid, day ORDER BY ct, pid, msg_id) AS i FROM v)
SELECT a.day, regexp_replace(url, '[?#].*$', '', 's') AS page, count(*) AS views, count(DISTINCT a.guuid) AS visitors,
  count(*) FILTER (WHERE i = 1) AS entries, count(*) FILTER (WHERE i = n) AS exits, count(*) FILTER (WHERE n = 1) AS bounces,
  CAST(sum(CASE WHEN n > 1 AND regexp_full_match(trim(p.pt), '[0-9]+') THEN CAST(trim(p.pt) AS BIGINT) ELSE 0 END) AS BIGINT) AS seconds
FROM a LEFT JOIN p ON p.guuid = a.guuid AND p.day = a.day AND p.prev = a.pid GROUP BY 1, 2"""

FREQUENT_PAGE_SEQUENCES_SQL = """
WITH t AS (SELECT msg_id, arg_min(f, (arrival_ts, f)) AS f FROM (SELECT *, string_split(msg_value, chr(9)) AS f FROM portal_messages)
  WHERE contains(msg_key, 'site-sitePVv3') AND len(f) = 17 AND regexp_full_match(trim(f[17]), '[0-9]+') GROUP BY msg_id),
v AS (SELECT (f[2], CAST(floor((CAST(trim(f[17]) AS BIGINT) + 28800000) / 86400000) AS INTEGER)) AS visit, f[6] AS title,
        row_number() OVER (ORDER BY CAST(trim(f[17]) AS BIGINT), f[1], msg_id) AS n FROM t),
s AS (SELECT DISTINCT visit, [title] AS titles FROM v
  UNION ALL SELECT DISTINCT a.visit, [a.title, b.title] FROM v a JOIN v b ON b.visit = a.visit AND b.n > a.n
  UNION ALL SELECT DISTINCT a.visit, [a.title, b.title, c.title] FROM v a JOIN v b ON b.visit = a.visit AND b.n > a.n JOIN v c ON c.visit = a.visit AND c.n > b.n)
SELECT titles, count(*) AS visits, count(*) / (SELECT count(DISTINCT visit) FROM v) AS share FROM s GROUP BY titles
HAVING 100 * count(*) >= (SELECT count(DISTINCT visit) FROM v)"""
