"""Ad funnels: loads, plays and clicks per site, day and ad.

Plays and clicks carry no site; a visitor's site is the site of its earliest
ad load.  To keep joins small the play and click logs are first aggregated to
one row per (visitor, day, ad) -- the join then carries counts, not events --
and the per-site UV is a plain count of those visitor rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.functions.columns import day_start_ms, local_day, rate
from gatelog.operators.sequences import running_totals

AD_LOAD_FIELDS = ["uid", "adid", "guuid", "guuidctime", "url", "referer", "hosid", "gwid", "ua", "ip",
                  "createtime"]


def timed(df: DataFrame) -> DataFrame:
    """Rows with a creation time, with the UTC+8 ``day``."""
    return df.where(F.col("createtime").isNotNull()).withColumn("day", local_day("createtime"))


def visitor_sites(loads: DataFrame) -> DataFrame:
    """(guuid, hosid): the site of each visitor's earliest load, ties to the smallest site, no site last."""
    return (timed(loads).where(F.col("guuid").isNotNull())
            .groupBy("guuid")
            .agg(F.min(F.struct("createtime", F.col("hosid").isNull().alias("unknown"), "hosid")).getField("hosid").alias("hosid")))


def _per_visitor(events: DataFrame) -> DataFrame:
    return (timed(events).where(F.col("guuid").isNotNull())
            .groupBy("guuid", "day", "adid").agg(F.count(F.lit(1)).alias("__n")))


def _attributed(events: DataFrame, sites: DataFrame, prefix: str) -> DataFrame:
    per = _per_visitor(events).join(sites, "guuid")
    return per.groupBy("hosid", "day", "adid").agg(
        F.sum("__n").alias(f"{prefix}_pv"), F.count(F.lit(1)).alias(f"{prefix}_uv"))


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` treating NULL keys as equal; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])


def ad_funnel_by_site(loads: DataFrame, plays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per (site, day, ad) with a load: PV and UV of loads, attributed plays and attributed clicks.

    Loads without a visitor count in neither, but a group that has only such loads stays.
    """
    sites = visitor_sites(loads)
    base = timed(loads).groupBy("hosid", "day", "adid").agg(
        F.count("guuid").alias("load_pv"), F.count_distinct("guuid").alias("load_uv"))
    keys = ["hosid", "day", "adid"]
    out = left_join_null_safe(left_join_null_safe(base, _attributed(plays, sites, "play"), keys),
                              _attributed(clicks, sites, "click"), keys)
    return out.select(*keys, "load_pv", "load_uv",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("play_pv", "play_uv", "click_pv", "click_uv")])


def _daily(events: DataFrame, prefix: str) -> DataFrame:
    return timed(events).groupBy("day", "adid").agg(
        F.count("guuid").alias(f"{prefix}_pv"), F.count_distinct("guuid").alias(f"{prefix}_uv"))


def ad_funnel_daily(loads: DataFrame, plays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per (day, ad) with a load: PV (non-NULL visitors) and UV of each log, without site attribution."""
    keys = ["day", "adid"]
    out = (_daily(loads, "load").join(_daily(plays, "play"), keys, "left")
           .join(_daily(clicks, "click"), keys, "left"))
    return out.select(*keys, "load_pv", "load_uv",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("play_pv", "play_uv", "click_pv", "click_uv")])


def load_counts(loads: DataFrame) -> DataFrame:
    """(hosid, day, adid, load_pv, load_uv) of timed loads."""
    return timed(loads).groupBy("hosid", "day", "adid").agg(
        F.count(F.lit(1)).alias("load_pv"), F.count_distinct("guuid").alias("load_uv"))


def ad_exposure_response(loads: DataFrame, clicks: DataFrame) -> DataFrame:
    """(adid, exposure, shown, clicked, click_rate): how many of the visitors who saw an ad for the n-th time clicked on it then.

    An exposure is a distinct load time of a visitor and ad; a click belongs to
    the latest exposure at or before it.  Both are put in one order, in which
    the running number of exposures is the number of the exposure itself and of
    each click after it, so no click is joined to all loads of its visitor.
    """
    def seen(events: DataFrame, loaded: int) -> DataFrame:
        return events.where("createtime IS NOT NULL AND guuid IS NOT NULL") \
            .select("guuid", "adid", "createtime", F.lit(1 - loaded).alias("after"), F.lit(loaded).alias("loaded")).distinct()
    numbered = running_totals(seen(loads, 1).union(seen(clicks, 0)), ["guuid", "adid"], ["createtime", "after"], "loaded", name="exposure")
    visitors = numbered.where("exposure > 0").groupBy("adid", "exposure", "guuid").agg((F.min("loaded") == 0).alias("clicked"))
    return visitors.groupBy("adid", "exposure").agg(F.count("*").alias("shown"), F.count_if("clicked").alias("clicked")) \
        .withColumn("click_rate", rate("clicked", "shown", digits=None))


def ingest_ad_load_log(loads: DataFrame) -> DataFrame:
    """Typed 11-field ad-load rows with a time: trimmed strings (blank -> NULL) and a yyyyMMdd ``day``."""
    def text(c):
        t = F.trim(F.col(c))
        return F.when(t != "", t).alias(c)
    cols = [F.col(c).cast("bigint").alias(c) if c in ("guuidctime", "createtime") else text(c)
            for c in AD_LOAD_FIELDS]
    return (loads.where(F.col("createtime").isNotNull())
            .select(*cols, F.date_format(local_day("createtime"), "yyyyMMdd").alias("day")))


def split_at_day(loads: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """Loads before local midnight of ``day`` and loads from it on (createtime pushed to the scan)."""
    cut = day_start_ms(day)
    return loads.where(F.col("createtime") < cut), loads.where(F.col("createtime") >= cut)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables registered under their names.
# --------------------------------------------------------------------------

_DAY = "(DATE '1970-01-01' + CAST(floor((createtime + 28800000) / 86400000) AS INTEGER))"

AD_FUNNEL_BY_SITE_SQL = f"""
WITH vs AS (SELECT guuid, hosid FROM (
              SELECT guuid, hosid, row_number() OVER (PARTITION BY guuid ORDER BY createtime, hosid NULLS LAST) AS rn
              FROM ad_loads WHERE createtime IS NOT NULL AND guuid IS NOT NULL) WHERE rn = 1),
l AS (SELECT hosid, {_DAY} AS day, adid, count(guuid) AS load_pv, count(DISTINCT guuid) AS load_uv
      FROM ad_loads WHERE createtime IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT vs.hosid, {_DAY} AS day, adid, count(e.guuid) AS pv, count(DISTINCT e.guuid) AS uv
      FROM ad_plays e JOIN vs USING (guuid) WHERE createtime IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT vs.hosid, {_DAY} AS day, adid, count(e.guuid) AS pv, count(DISTINCT e.guuid) AS uv
      FROM ad_clicks e JOIN vs USING (guuid) WHERE createtime IS NOT NULL GROUP BY 1, 2, 3)
SELECT l.hosid, l.day, l.adid, l.load_pv, l.load_uv, coalesce(p.pv, 0) AS play_pv, coalesce(p.uv, 0) AS play_uv,
  coalesce(c.pv, 0) AS click_pv, coalesce(c.uv, 0) AS click_uv
FROM l LEFT JOIN p ON p.hosid IS NOT DISTINCT FROM l.hosid AND p.day = l.day AND p.adid = l.adid
LEFT JOIN c ON c.hosid IS NOT DISTINCT FROM l.hosid AND c.day = l.day AND c.adid = l.adid"""

AD_EXPOSURE_RESPONSE_SQL = """
WITH l AS (SELECT guuid, adid, createtime, lead(createtime) OVER w AS until, row_number() OVER w AS exposure
           FROM (SELECT DISTINCT guuid, adid, createtime FROM ad_loads WHERE createtime IS NOT NULL AND guuid IS NOT NULL)
           WINDOW w AS (PARTITION BY guuid, adid ORDER BY createtime)),
s AS (SELECT adid, exposure, count(*) AS shown, count(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM ad_clicks c WHERE c.guuid = l.guuid AND c.adid = l.adid AND c.createtime >= l.createtime
          AND (l.until IS NULL OR c.createtime < l.until))) AS clicked FROM l GROUP BY 1, 2)
SELECT adid, exposure, shown, clicked, clicked / shown AS click_rate FROM s"""

AD_FUNNEL_DAILY_SQL = f"""
WITH l AS (SELECT {_DAY} AS day, adid, count(guuid) AS pv, count(DISTINCT guuid) AS uv FROM ad_loads
           WHERE createtime IS NOT NULL GROUP BY 1, 2),
p AS (SELECT {_DAY} AS day, adid, count(guuid) AS pv, count(DISTINCT guuid) AS uv FROM ad_plays
      WHERE createtime IS NOT NULL GROUP BY 1, 2),
c AS (SELECT {_DAY} AS day, adid, count(guuid) AS pv, count(DISTINCT guuid) AS uv FROM ad_clicks
      WHERE createtime IS NOT NULL GROUP BY 1, 2)
SELECT l.day, l.adid, l.pv AS load_pv, l.uv AS load_uv, coalesce(p.pv, 0) AS play_pv, coalesce(p.uv, 0) AS play_uv,
  coalesce(c.pv, 0) AS click_pv, coalesce(c.uv, 0) AS click_uv
FROM l LEFT JOIN p USING (day, adid) LEFT JOIN c USING (day, adid)"""

UPSERT_AD_REPORT_SQL = f"""
WITH rep AS (SELECT hosid, {_DAY} AS day, adid, count(*) AS load_pv, count(DISTINCT guuid) AS load_uv, 'old' AS note
             FROM ad_loads WHERE createtime IS NOT NULL AND createtime < 1761926400000 GROUP BY 1, 2, 3),
upd AS (SELECT hosid, {_DAY} AS day, adid, count(*) AS load_pv, count(DISTINCT guuid) AS load_uv
        FROM ad_loads WHERE createtime IS NOT NULL AND {_DAY} IN (DATE '2025-10-31', DATE '2025-11-01')
        GROUP BY 1, 2, 3)
SELECT r.hosid, r.day, r.adid, r.load_pv, r.load_uv, r.note FROM rep r
WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.hosid IS NOT DISTINCT FROM r.hosid AND u.day = r.day AND u.adid = r.adid)
UNION ALL
SELECT u.hosid, u.day, u.adid, u.load_pv, u.load_uv, r.note FROM upd u
LEFT JOIN rep r ON u.hosid IS NOT DISTINCT FROM r.hosid AND u.day = r.day AND u.adid = r.adid"""

INGEST_AD_LOAD_LOG_SQL = """
SELECT """ + ", ".join(
    f"CAST({c} AS BIGINT) AS {c}" if c in ("guuidctime", "createtime")
    else f"CASE WHEN trim({c}) <> '' THEN trim({c}) END AS {c}" for c in AD_LOAD_FIELDS) + f""",
  strftime({_DAY}, '%Y%m%d') AS day
FROM ad_loads WHERE createtime IS NOT NULL"""
