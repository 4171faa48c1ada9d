"""Laws the results must obey on the sf0.01 tables: bounds, orderings, samples, models and writers."""

import datetime
import math
import os

from pyspark.sql import functions as F

from gatelog.operators import clickstream, funnels
from gatelog.plans import clickstream_jobs, funnel_jobs, log_jobs, ml_jobs, table_jobs, visit_jobs
from gatelog.session import scratch_path
from gatelog.sources.tables import read_day_range, read_table
from gatelog.sources.writers import publish_partitions, publish_snapshot, read_partitions, read_snapshot, upsert


def test_uv_never_exceeds_pv(spark, sf001):
    d = funnel_jobs.daily_login_funnel(spark, sf001)
    stages = [c[:-4] for c in d.columns if c.endswith("_num")]
    assert d.where(F.greatest(*[F.col(f"{s}_pnum") - F.col(f"{s}_num") for s in stages]) > 0).count() == 0
    assert funnel_jobs.login_funnel_detail(spark, sf001).where("pnum > num").count() == 0
    ads = log_jobs.ad_funnel_by_site(spark, sf001)
    assert ads.where("load_uv > load_pv or play_uv > play_pv or click_uv > click_pv").count() == 0


def test_repeat_thresholds_are_monotone(spark, sf001):
    r = log_jobs.repeat_logins(spark, sf001)
    assert r.where("not (t2 <= t5 and t5 <= t10 and t10 <= t30 and t30 <= t60)").count() == 0


def test_one_entry_and_exit_per_visit(spark, sf001):
    v = clickstream_jobs.annotate_visits(spark, sf001)
    per = v.groupBy("guuid", "day").agg(F.sum("first_access").alias("f"), F.sum("last_access").alias("l"),
                                        F.count(F.lit(1)).alias("n"), F.max("single_access").alias("s"))
    assert per.where("f != 1 or l != 1 or (n = 1) != (s = 1)").count() == 0


def test_approx_uv_within_bound(spark, sf001):
    approx = funnel_jobs.approx_daily_uv(spark, sf001)
    flow = read_table(spark, sf001, "login_flow").where("logtime is not null and usermac is not null")
    from gatelog.functions.columns import device_id, local_day
    exact = flow.groupBy("hosid", local_day("logtime").alias("day")).agg(
        F.count_distinct(device_id("usermac")).alias("u"), F.count(F.lit(1)).alias("pv_exact"))
    j = approx.join(exact, [approx.hosid.eqNullSafe(exact.hosid), approx.day == exact.day])
    assert j.count() == approx.count() == exact.count()
    assert j.where("abs(uv_approx - u) > 0.05 * u + 2 or pv != pv_exact").count() == 0
    again = funnel_jobs.approx_daily_uv(spark, sf001)
    assert approx.exceptAll(again).count() == 0


def test_sample_is_seeded_subset_within_bounds(spark, sf001):
    n = read_table(spark, sf001, "login_flow").count()
    a = table_jobs.sample_login_rows(spark, sf001)
    b = table_jobs.sample_login_rows(spark, sf001)
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 5
    assert a.exceptAll(b).count() == 0
    rows = read_table(spark, sf001, "login_flow").select("logtype", "hosid", "usermac", "logtime", "dat")
    assert a.exceptAll(rows).count() == 0


def test_stratified_sample_bounds(spark, sf001):
    r = table_jobs.stratified_sample_by_site(spark, sf001)
    frac = F.when(F.col("hosid") == "121", 0.5).otherwise(0.1)
    bad = r.where(F.abs(F.col("rows_after") - frac * F.col("rows_before"))
                  > 4 * F.sqrt(frac * F.col("rows_before")) + 3)
    assert bad.count() == 0
    assert abs(r.agg(F.sum("share_before")).first()[0] - 1.0) < 1e-9


def test_random_table_moments(spark, sf001):
    t = table_jobs.random_table(spark, sf001)
    n = read_table(spark, sf001, "login_flow").count()
    s = t.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.var_samp("x").alias("v"),
              F.min("id").alias("lo"), F.max("id").alias("hi"), F.count_distinct("id").alias("d")).first()
    assert (s.n, s.lo, s.hi, s.d) == (n, 0, n - 1, n)
    assert abs(s.m) <= 5 / math.sqrt(n) and abs(s.v - 1) <= 8 / math.sqrt(n)
    assert t.exceptAll(table_jobs.random_table(spark, sf001)).count() == 0


def test_visitor_clusters_laws(spark, sf001):
    c = ml_jobs.visitor_clusters(spark, sf001)
    per_interval = c.groupBy("interval").agg(F.count_distinct("cluster").alias("k"))
    assert per_interval.where("k > 1").count() == 0
    ranges = c.groupBy("cluster").agg(F.min("interval").alias("lo"), F.max("interval").alias("hi")).orderBy("lo").collect()
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi < b.lo
    assert len(ranges) <= 10
    features = visit_jobs.visit_interval_features(spark, sf001)
    assert c.count() == features.count()


def test_cluster_costs_laws(spark, sf001):
    costs = {r.k: r.cost for r in ml_jobs.visitor_cluster_costs(spark, sf001).collect()}
    assert sorted(costs) == list(range(1, 10))
    x = [r.interval for r in visit_jobs.visit_interval_features(spark, sf001).select("interval").collect()]
    mean = sum(x) / len(x)
    assert abs(costs[1] - sum((v - mean) ** 2 for v in x)) < 1e-6 * max(1.0, costs[1])
    for k in range(2, 10):
        assert costs[k] <= costs[k - 1] * 1.01


def test_recommender_fits_training_ratings(spark, sf001):
    r = ml_jobs.recommend_items(spark, sf001)
    s = r.agg(F.avg((F.col("rating") - F.col("prediction")) ** 2).alias("mse"), F.var_pop("rating").alias("var"),
              F.count(F.lit(1)).alias("n"), F.count_distinct("user", "item").alias("keys")).first()
    assert s.n == s.keys
    assert s.mse <= 0.5 * s.var


def test_agent_families_against_login_log_labels(spark, sf001):
    """Held-out check: the login log carries browser and OS families for its user agents."""
    lines = read_table(spark, sf001, "login_log")
    f = F.split("line", "\t", -1)
    labelled = lines.where(F.size(f) == 18).select(f[9].alias("ua"), f[13].alias("browser_label"),
                                                   f[12].alias("os_label"))
    got = clickstream.classify_agents(labelled)
    s = got.agg(F.avg((F.col("browser") == F.col("browser_label")).cast("int")).alias("b"),
                F.avg((F.col("os") == F.col("os_label")).cast("int")).alias("o")).first()
    assert s.b >= 0.95 and s.o >= 0.95


def test_partition_replacement_is_idempotent(spark, sf001):
    path = scratch_path(spark, "extract-test")
    a = table_jobs.extract_login_flow_day(spark, sf001, "20251015", path)
    want = sorted(map(repr, a.collect()))
    n = len(want)
    table_jobs.extract_login_flow_day(spark, sf001, "20251016", path)
    b = table_jobs.extract_login_flow_day(spark, sf001, "20251015", path)
    assert sorted(map(repr, b.collect())) == want
    assert read_day_range(spark, path, "20251015", "20251015").count() == n
    table = read_partitions(spark, path, "dat")
    assert table.select("dat").distinct().count() == 2
    empty = table.where("false")
    assert publish_partitions(empty, path, "dat") == []
    assert read_partitions(spark, path, "dat").where("dat = '20251015'").count() == n


def test_snapshot_publish_and_upsert(spark):
    root = scratch_path(spark, "snapshot-test")
    t = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v long, note string")
    publish_snapshot(t, root)
    u = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v long")
    merged = upsert(read_snapshot(spark, root), u, ["k"])
    publish_snapshot(merged, root)
    got = sorted(tuple(r) for r in read_snapshot(spark, root).collect())
    assert got == [("a", 1, "x"), ("b", 20, "y"), ("c", 30, None)]
    publish_snapshot(merged, root)
    assert sorted(tuple(r) for r in read_snapshot(spark, root).collect()) == got


def test_results_survive_repartitioning(spark, sf001):
    from gatelog.operators import funnels
    flow = read_table(spark, sf001, "login_flow")
    a = funnels.daily_login_funnel(flow)
    b = funnels.daily_login_funnel(flow.repartition(13, "usermac"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_promote_pageview_day_round_trip(spark, sf001):
    table = scratch_path(spark, "pageview-table-test")
    got = clickstream_jobs.promote_pageview_day(spark, sf001, "20251015", table)
    expected = clickstream_jobs.pageview_table(spark, sf001).where("day = '20251015'")
    assert got.count() == expected.count() > 0
    assert len(got.columns) == 33
    assert os.path.isdir(table.replace("file:", "")) or table.startswith("hdfs")


def test_stratified_sample_with_replacement(spark, sf001):
    from gatelog.operators.tables_ops import stratified_sample
    rows = read_table(spark, sf001, "login_flow")
    sampled = stratified_sample(rows, "hosid", {"121": 1.5}, 0.2, seed=9, with_replacement=True)
    before = rows.groupBy("hosid").count().withColumnRenamed("count", "b")
    after = sampled.groupBy("hosid").count().withColumnRenamed("count", "a")
    j = before.join(after, before.hosid.eqNullSafe(after.hosid), "left").fillna(0, ["a"])
    frac = F.when(before.hosid == "121", 1.5).otherwise(0.2)
    assert j.where(F.abs(F.col("a") - frac * F.col("b")) > 4 * F.sqrt(frac * F.col("b")) + 3).count() == 0
    assert sampled.subtract(rows).count() == 0
    assert sampled.exceptAll(stratified_sample(rows, "hosid", {"121": 1.5}, 0.2, seed=9, with_replacement=True)).count() == 0
    hot = sampled.where("hosid = '121'").groupBy(*rows.columns).count().where("count > 1").count()
    assert hot > 0


def test_raw_day_interval_variant(spark):
    import datetime as dt
    base = int(dt.datetime(2025, 10, 1, 4, tzinfo=dt.timezone.utc).timestamp() * 1000)
    flow = spark.createDataFrame(
        [("portal", "1-prelogin", "9", "1", "GW", "AABBCCDDEEFF", "", "", "", "", 1, base + d * 86_400_000, "x")
         for d in (0, 1, 2, 10)],
        "dfrom string, logtype string, hosid string, suppid string, gwid string, usermac string, loginversion string, "
        "forwardversion string, arriveversion string, logintype string, isnewuser int, logtime long, dat string")
    from gatelog.operators import visits
    by_ep = visits.visit_interval_features(flow).collect()[0]
    raw = visits.visit_interval_features(flow, by_episode=False).collect()[0]
    assert (by_ep.interval, by_ep.days) == (9, 4)
    assert (raw.interval, raw.days) == (3, 4)


def test_forecasts_beat_the_mean_and_see_no_later_day(spark, sf001):
    arrivals = funnel_jobs.site_arrivals(spark, sf001).toPandas()
    daily = arrivals.groupby(["hosid", "day"])["userlogintimes"].sum()
    first = datetime.date(2025, 11, 17)
    got = funnel_jobs.forecast_site_arrivals(spark, sf001).toPandas()
    earlier = {site for site, day in daily.index if day < first}
    assert len(got) == 14 * len(earlier) and set(got.hosid) == earlier and (got.forecast >= 0).all()
    assert {(r.hosid, r.day): r.arrivals for r in got.itertuples() if r.arrivals} == {
        (site, day): n for (site, day), n in daily.items() if site in earlier and 0 <= (day - first).days < 14}
    means = {site: sum(n for (s, day), n in daily.items() if s == site and 0 < (first - day).days <= 28) / 28 for site in earlier}
    assert (got.forecast - got.arrivals).abs().sum() < 1.02 * (got.hosid.map(means) - got.arrivals).abs().sum()
    flow = read_table(spark, sf001, "login_flow").where("logtime < 1763308800000")  # 2025-11-17 in UTC+8
    alone = funnels.forecast_site_arrivals(funnels.site_arrivals(flow), "2025-11-17").toPandas()
    assert alone.set_index(["hosid", "day"]).forecast.round(9).to_dict() == got.set_index(["hosid", "day"]).forecast.round(9).to_dict()


def test_arrival_anomalies_are_outages_and_rushes(spark):
    """Two steady sites; one has a day without any row and a day with three times as many arrivals."""
    first = datetime.date(2025, 9, 1)
    rows = [(site, first + datetime.timedelta(i), 20 * (3 if (site, i) == ("a", 60) else 1))
            for site in ("a", "b") for i in range(91) if (site, i) != ("a", 50)]
    rows += [("late", datetime.date(2025, 11, 25), 500), (None, first, 500), (" ", first, 500)]
    arrivals = spark.createDataFrame(rows, "hosid string, day date, userlogintimes long")
    judged = funnels.site_arrival_anomalies(arrivals, "2025-10-01", "2025-11-30")
    assert judged.count() == 2 * 61
    got = {(r.hosid, r.day): r for r in judged.where("anomaly IS NOT NULL").collect()}
    assert {key: r.arrivals for key, r in got.items()} == {("a", first + datetime.timedelta(50)): 0, ("a", first + datetime.timedelta(60)): 60}
    assert all(15 < r.expected < 30 and r.anomaly == ("many" if r.arrivals else "few") for r in got.values())
    assert funnels.site_arrival_anomalies(arrivals.limit(0), "2025-10-01", "2025-11-30").count() == 0
