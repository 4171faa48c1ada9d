"""Table maintenance and inspection: range extracts, cell layouts, overviews, samples.

These are the building blocks of the daily load: select a landing range,
write it as one partition, replace or merge report slices, convert between
wide-column cells and rows, and sample for inspection.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelog.functions.columns import day_key, device_id, is_present, local_day

LOGIN_FLOW_COLUMNS = ["dfrom", "logtype", "hosid", "suppid", "gwid", "usermac", "loginversion", "forwardversion",
                      "arriveversion", "logintype", "isnewuser", "logtime"]
AUTH_FLOW_COLUMNS = ["dfrom", "gwid", "hosid", "suppid", "usermac", "type", "logtime", "authtype"]


def extract_range(source: DataFrame, columns: Sequence[str], begin_ms: int, end_ms: int,
                  ts_col: str = "logtime", dfrom: str = "portal", offset_hours: int = 8) -> DataFrame:
    """Rows with begin <= ts < end as one landing partition: ``dfrom`` set, ``dat`` = the local day of begin.

    The half-open range is on the raw time column, so it reaches the scan as
    pushed filters.
    """
    rows = source.where((F.col(ts_col) >= begin_ms) & (F.col(ts_col) < end_ms))
    dat = day_key(F.lit(begin_ms), offset_hours)
    return rows.select(*[F.lit(dfrom).alias(c) if c == "dfrom" else F.col(c) for c in columns], dat.alias("dat"))


def rows_to_cells(df: DataFrame, key: str, qualifiers: Sequence[str], version: str) -> DataFrame:
    """Wide-column cells (row, qualifier, value as text, version); NULL values give no cell."""
    cells = F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(q).cast("string").alias("value"))
                      for q in qualifiers])
    return (df.select(F.col(key).alias("row"), F.col(version).alias("version"), F.inline(cells))
            .where(F.col("value").isNotNull())
            .select("row", "qualifier", "value", "version"))


def cells_to_rows(cells: DataFrame, key: str, qualifiers: Sequence[str]) -> DataFrame:
    """One row per cell row: each qualifier takes the value of its newest cell (NULL when none).

    ``max_by`` over (row, qualifier) is a combinable aggregate, followed by
    a fixed-list pivot, so no cell list is ever collected per row.
    """
    newest = cells.groupBy("row", "qualifier").agg(F.max_by("value", "version").alias("value"))
    wide = newest.groupBy("row").agg(*[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q)
                                      for q in qualifiers])
    return wide.withColumnRenamed("row", key)


def site_day_overview(login_flow: DataFrame, auth_flow: DataFrame, ad_loads: DataFrame) -> DataFrame:
    """One row per (site, UTC+8 day) present in any input: login and arrival UV, auth successes, ad loads.

    Each source is aggregated on its own; the three small aggregates are then
    unioned and summed per key -- one shuffle instead of two full outer joins.
    """
    logins = ["2-wechat-login", "2-mobile-login", "2-olduser-login"]
    arrives = ["5-wechat-arrive", "5-mobile-arrive"]
    user = F.when(is_present("usermac"), device_id("usermac"))
    lf = (login_flow.where(F.col("logtime").isNotNull())
          .groupBy("hosid", local_day("logtime").alias("day"), user.alias("user"))
          .agg(F.max(F.col("logtype").isin(logins)).alias("login"), F.max(F.col("logtype").isin(arrives)).alias("arrive"))
          .groupBy("hosid", "day")
          .agg(F.count_if(F.col("login") & F.col("user").isNotNull()).alias("login_uv"),
               F.count_if(F.col("arrive") & F.col("user").isNotNull()).alias("arrive_uv")))
    af = (auth_flow.where(F.col("logtime").isNotNull())
          .groupBy("hosid", local_day("logtime").alias("day"))
          .agg(F.count_if(F.col("type") == "6-WECHATSUCCESS").alias("auth_ok_pv")))
    ad = (ad_loads.where(F.col("createtime").isNotNull())
          .groupBy("hosid", local_day("createtime").alias("day"))
          .agg(F.count(F.lit(1)).alias("ad_load_pv"), F.count_distinct("guuid").alias("ad_load_uv")))
    measures = ["login_uv", "arrive_uv", "auth_ok_pv", "ad_load_pv", "ad_load_uv"]

    def widen(df):
        return df.select("hosid", "day", *[F.col(m) if m in df.columns else F.lit(0).cast("bigint").alias(m)
                                          for m in measures])
    both = widen(lf).unionByName(widen(af)).unionByName(widen(ad))
    return both.groupBy("hosid", "day").agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def sample_rows(df: DataFrame, fraction: float, seed: int, with_replacement: bool = False) -> DataFrame:
    """Independent Bernoulli (or Poisson, with replacement) sample of the rows."""
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def sample_n(df: DataFrame, n: int, seed: int, with_replacement: bool = False) -> DataFrame:
    """Exactly ``n`` rows, uniformly at random; without replacement all rows when there are fewer.

    Without replacement each row gets a seeded uniform key and the ``n``
    smallest are kept: Spark plans ``orderBy().limit()`` as a per-partition
    top-n, so only n rows per partition move.  With replacement, rows are
    first drawn with Poisson multiplicities at a rate giving about 1.5 n
    draws, and n of those draws are kept the same way; a draw that gave fewer
    than n is repeated.
    """
    if not with_replacement:
        return df.withColumn("__r", F.rand(seed)).orderBy("__r").limit(n).drop("__r")
    total = df.count()
    if total == 0:
        return df
    fraction = 1.5 * n / total + 10.0 / total
    drawn = df.sample(withReplacement=True, fraction=fraction, seed=seed)
    while drawn.limit(n).count() < n:
        seed += 1
        drawn = df.sample(withReplacement=True, fraction=fraction, seed=seed)
    return drawn.withColumn("__r", F.rand(seed + 1)).orderBy("__r").limit(n).drop("__r")


def valid_rows(df: DataFrame, rules: dict) -> DataFrame:
    """Keep rows that satisfy every rule; rules map a column to a dict of checks.

    Checks: ``allowed`` (list of values), ``not_blank`` (not '', 'null' or NULL),
    ``length`` (exact character length), ``like`` (SQL pattern), ``between``
    ((low, high), inclusive), ``min`` (inclusive lower bound).
    """
    cond = F.lit(True)
    for name, checks in rules.items():
        c = F.col(name)
        if "allowed" in checks:
            cond = cond & c.isin(list(checks["allowed"]))
        if checks.get("not_blank"):
            cond = cond & c.isNotNull() & (F.trim(c) != "") & (F.lower(F.trim(c)) != "null")
        if "length" in checks:
            cond = cond & (F.length(c) == checks["length"])
        if "like" in checks:
            cond = cond & c.like(checks["like"])
        if "between" in checks:
            lo, hi = checks["between"]
            cond = cond & c.between(lo, hi)
        if "min" in checks:
            cond = cond & (c >= checks["min"])
    return df.where(F.coalesce(cond, F.lit(False)))


def poisson_count(rate: float, seed: int) -> F.Column:
    """A seeded Poisson(rate) draw per row, by inverting the CDF of one uniform draw.

    The CDF is summed up to a cut-off where the remaining tail is below
    1e-12, as a fixed chain of comparisons of built-in expressions.
    """
    import math
    u = F.rand(seed)
    terms = int(rate + 12 * math.sqrt(rate) + 15)
    count = F.lit(0)
    p = math.exp(-rate)
    cdf = p
    for k in range(1, terms + 1):
        count = count + (u > F.lit(cdf)).cast("int")
        p *= rate / k
        cdf += p
    return count


def stratified_sample(df: DataFrame, key: str, fractions: dict, default_fraction: float, seed: int,
                      with_replacement: bool = False) -> DataFrame:
    """Per-key sample; keys not listed use ``default_fraction``.

    Without replacement each row draws a seeded uniform and is kept under
    its key's fraction (``sampleBy`` without collecting the key set to the
    driver).  With replacement each row is repeated a Poisson(fraction)
    number of times.
    """
    if with_replacement:
        rates = sorted(set(fractions.values()) | {default_fraction})
        draws = {r: poisson_count(r, seed + i) for i, r in enumerate(rates)}
        n = draws[default_fraction]
        for k, f in fractions.items():
            n = F.when(F.col(key) == k, draws[f]).otherwise(n)
        repeated = df.withColumn("__n", n).where(F.col("__n") > 0)
        return repeated.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("__n")))).drop("__n", "__i")
    frac = F.lit(default_fraction)
    for k, f in fractions.items():
        frac = F.when(F.col(key) == k, F.lit(f)).otherwise(frac)
    return df.where(F.rand(seed) < frac)


def sample_shares(df: DataFrame, sampled: DataFrame, key: str) -> DataFrame:
    """(key, rows_before, rows_after, share_before) for a stratified sample.

    The share divides by a total taken over the small per-key aggregate, not
    over the rows.
    """
    before = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows_before")).alias("b")
    after = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("rows_after")).alias("a")
    j = before.join(after, F.col(f"b.{key}").eqNullSafe(F.col(f"a.{key}")), "left")
    share = F.col("b.rows_before") / F.sum("b.rows_before").over(Window.partitionBy())
    return j.select(F.col(f"b.{key}").alias(key), F.col("b.rows_before"),
                    F.coalesce(F.col("a.rows_after"), F.lit(0)).alias("rows_after"), share.alias("share_before"))


def random_table(spark: SparkSession, rows: int, seed: int, partitions: int | None = None, size: int | None = None) -> DataFrame:
    """(id, x): ``rows`` independent N(0,1) draws, or vectors of ``size`` draws; the same arguments give the same table."""
    n_parts = partitions or (rows // 1_000_000 + 1)
    # Partition p draws from seed + p, so the positions of a vector take seeds that lie a partition count apart.
    draws = [F.randn(seed + i * n_parts) for i in range(size or 1)]
    return spark.range(0, rows, 1, n_parts).select(F.col("id"), (F.array(*draws) if size else draws[0]).alias("x"))


def drawn_shares(df: DataFrame, key: str, rate: float, seed: int) -> DataFrame:
    """Per key, what a sample with replacement draws, in which each row comes a Poisson(``rate``) number of times.

    ``rows_before`` counts the rows, ``rows_after`` every copy in the sample
    and ``rows_drawn`` the rows drawn at least once.  Keys of which nothing is
    drawn stay, with share 0.
    """
    drawn = df.select(key, poisson_count(rate, seed).alias("n")).groupBy(key).agg(
        F.count("*").alias("rows_before"), F.sum("n").alias("rows_after"), F.count_if(F.col("n") > 0).alias("rows_drawn"))
    # The totals are taken over one row per key.
    before, after = (F.sum(c).over(Window.partitionBy()) for c in ("rows_before", "rows_after"))
    return drawn.select(key, "rows_before", "rows_after", "rows_drawn", (F.col("rows_before") / before).alias("share_before"),
                        F.when(after > 0, F.col("rows_after") / after).otherwise(0.0).alias("share_after"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables registered under their names.
# --------------------------------------------------------------------------

SCAN_DAY_RANGE_SQL = "SELECT * FROM login_flow WHERE dat BETWEEN '20251001' AND '20251031'"

EXTRACT_LOGIN_FLOW_DAY_SQL = """
SELECT 'portal' AS dfrom, logtype, hosid, suppid, gwid, usermac, loginversion, forwardversion, arriveversion,
  logintype, isnewuser, logtime, '20251015' AS dat
FROM login_flow WHERE logtime >= 1760457600000 AND logtime < 1760544000000"""

EXTRACT_AUTH_FLOW_DAY_SQL = """
SELECT 'portal' AS dfrom, gwid, hosid, suppid, usermac, type, logtime, authtype, '20251015' AS dat
FROM auth_flow WHERE logtime >= 1760457600000 AND logtime < 1760544000000"""

CELLS_TO_ROWS_SQL = """
WITH g AS (SELECT *, row_number() OVER () - 1 AS v FROM gateways),
c AS (SELECT gw_id AS r, 'hospital_id' AS q, hospital_id AS val, v FROM g WHERE hospital_id IS NOT NULL
      UNION ALL SELECT gw_id, 'supplier_id', supplier_id, v FROM g WHERE supplier_id IS NOT NULL
      UNION ALL SELECT gw_id, 'gw_is_work', CAST(gw_is_work AS VARCHAR), v FROM g WHERE gw_is_work IS NOT NULL),
n AS (SELECT r, q, arg_max(val, v) AS val FROM c GROUP BY r, q)
SELECT r AS gw_id, max(val) FILTER (WHERE q = 'hospital_id') AS hospital_id,
  max(val) FILTER (WHERE q = 'supplier_id') AS supplier_id, max(val) FILTER (WHERE q = 'gw_is_work') AS gw_is_work
FROM n GROUP BY r"""

SITE_DAY_OVERVIEW_SQL = """
WITH lf AS (SELECT hosid, DATE '1970-01-01' + CAST(floor((logtime + 28800000) / 86400000) AS INTEGER) AS day,
    count(DISTINCT CASE WHEN logtype IN ('2-wechat-login', '2-mobile-login', '2-olduser-login')
      AND usermac IS NOT NULL AND trim(usermac) <> '' THEN upper(trim(usermac)) END) AS login_uv,
    count(DISTINCT CASE WHEN logtype IN ('5-wechat-arrive', '5-mobile-arrive')
      AND usermac IS NOT NULL AND trim(usermac) <> '' THEN upper(trim(usermac)) END) AS arrive_uv
  FROM login_flow WHERE logtime IS NOT NULL GROUP BY 1, 2),
af AS (SELECT hosid, DATE '1970-01-01' + CAST(floor((logtime + 28800000) / 86400000) AS INTEGER) AS day,
    count(*) FILTER (WHERE type = '6-WECHATSUCCESS') AS auth_ok_pv FROM auth_flow WHERE logtime IS NOT NULL GROUP BY 1, 2),
ad AS (SELECT hosid, DATE '1970-01-01' + CAST(floor((createtime + 28800000) / 86400000) AS INTEGER) AS day,
    count(*) AS ad_load_pv, count(DISTINCT guuid) AS ad_load_uv FROM ad_loads WHERE createtime IS NOT NULL GROUP BY 1, 2),
k AS (SELECT hosid, day FROM lf UNION SELECT hosid, day FROM af UNION SELECT hosid, day FROM ad)
SELECT k.hosid, k.day, coalesce(lf.login_uv, 0) AS login_uv, coalesce(lf.arrive_uv, 0) AS arrive_uv,
  coalesce(af.auth_ok_pv, 0) AS auth_ok_pv, coalesce(ad.ad_load_pv, 0) AS ad_load_pv,
  coalesce(ad.ad_load_uv, 0) AS ad_load_uv
FROM k LEFT JOIN lf ON lf.hosid IS NOT DISTINCT FROM k.hosid AND lf.day = k.day
LEFT JOIN af ON af.hosid IS NOT DISTINCT FROM k.hosid AND af.day = k.day
LEFT JOIN ad ON ad.hosid IS NOT DISTINCT FROM k.hosid AND ad.day = k.day"""
