"""Small hand-built cases with known answers, including odd rows (ties, blanks, NULLs, year ends)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gatelog.functions.columns import DAY_MS, HOUR_MS, colon_mac, compact_device, rate, year_week_monday
from gatelog.operators import ads, clickstream, funnels, graph, loginlog, subscribers, visits
from gatelog.operators.tables_ops import cells_to_rows, rows_to_cells, valid_rows

D0 = dt.datetime(2015, 12, 23, tzinfo=dt.timezone.utc)


def ms_local(y, mo, d, h=0, mi=0, s=0):
    """Epoch ms of a UTC+8 wall-clock time."""
    return int((dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc).timestamp() - 8 * 3600) * 1000)


def test_ad_funnel_attribution(spark):
    t = 1450823568766  # 2015-12-23 in UTC+8, 2015-12-22 in UTC
    loads = spark.createDataFrame(
        [("a", "aa", "132", t), ("b", "aa", "132", t + 1), ("c", "aa", "132", t + 2), ("d", "bb", "133", t + 3)],
        "adid string, guuid string, hosid string, createtime long")
    plays = spark.createDataFrame([("a", "aa", t + 5), ("b", "aa", t + 6), ("d", "bb", t + 7)],
                                  "adid string, guuid string, createtime long")
    clicks = spark.createDataFrame([("a", "aa", t + 9)], "adid string, guuid string, createtime long")
    got = {(r.hosid, r.adid): (r.load_pv, r.play_pv, r.click_pv, str(r.day))
           for r in ads.ad_funnel_by_site(loads, plays, clicks).collect()}
    assert got == {("132", "a"): (1, 1, 1, "2015-12-23"), ("132", "b"): (1, 1, 0, "2015-12-23"),
                   ("132", "c"): (1, 0, 0, "2015-12-23"), ("133", "d"): (1, 1, 0, "2015-12-23")}


def _login_lines(spark, rows):
    """Login-log lines (tab-separated, 18 fields) for (user_name, local time) pairs; all other values are made up."""
    lines = []
    for i, (user, when) in enumerate(rows):
        f = ["portal", str(i), "GW1", "1", user, str(when), "", "AABBCCDDEEFF", "10.0.0.1", "ua", "1", "1",
             "os", "br", "1.0", "B1", "1", "1"]
        lines.append(("\t".join(f),))
    return spark.createDataFrame(lines, "line string")


def test_occasional_visitors(spark):
    gws = spark.createDataFrame([("GW1", "1", "1", 1, 0)],
                                "gw_id string, hospital_id string, supplier_id string, gw_is_work int, gw_is_change int")
    u = {f"u{i}": f"1380000000{i}" for i in range(1, 7)}
    rows = [(u["u1"], ms_local(2015, 11, 30, 13, 38, 17)),
            (u["u2"], ms_local(2015, 11, 30, 18)), (u["u2"], ms_local(2015, 11, 29, 10)),
            (u["u3"], ms_local(2015, 11, 30, 4)), (u["u3"], ms_local(2015, 11, 29, 10)),
            (u["u4"], ms_local(2015, 11, 15, 10)), (u["u4"], ms_local(2015, 11, 15, 10)),
            (u["u4"], ms_local(2015, 11, 15, 11)), (u["u4"], ms_local(2015, 11, 16, 11)),
            (u["u4"], ms_local(2015, 11, 16, 14)),
            (u["u5"], ms_local(2015, 11, 17, 13)), (u["u5"], ms_local(2015, 11, 19, 13)),
            (u["u5"], ms_local(2015, 11, 20, 13)), (u["u5"], ms_local(2015, 11, 22, 13)),
            (u["u6"], ms_local(2015, 10, 7, 13)), (u["u6"], ms_local(2015, 11, 4, 13)),
            (u["u6"], ms_local(2015, 11, 10, 13)), (u["u6"], ms_local(2015, 11, 20, 13)),
            # boundary times are allowed
            ("13900000001", ms_local(2015, 11, 2, 7, 0, 0)), ("13900000001", ms_local(2015, 11, 3, 17, 0, 0))]
    kept = {r.user_name for r in loginlog.occasional_visitors(_login_lines(spark, rows), gws).collect()}
    assert kept == {u["u4"], "13900000001"}


def test_episodes_and_interval(spark):
    days = [8, 1, 3, 2, 2, 11, 21, 21, 23, 24, 25]
    df = spark.createDataFrame([("m", dt.date(2016, 1, d)) for d in days], "device string, day date").distinct()
    one = sorted((r.start_day.day, r.end_day.day, r.median_day.day) for r in visits.episodes(df, max_gap=1).collect())
    assert one == [(1, 3, 2), (8, 8, 8), (11, 11, 11), (21, 21, 21), (23, 25, 24)]
    two = sorted((r.start_day.day, r.end_day.day, r.median_day.day) for r in visits.episodes(df, max_gap=2).collect())
    assert two == [(1, 3, 2), (8, 8, 8), (11, 11, 11), (21, 25, 23)]


def _flow(spark, rows):
    """login_flow rows (logtype, usermac, hosid, logtime); made-up devices and sites."""
    full = [("portal", t, h, "1", "GW1", m, "", "", "", "", 1, ts, "20151201") for t, m, h, ts in rows]
    return spark.createDataFrame(full, "dfrom string, logtype string, hosid string, suppid string, gwid string, "
                                       "usermac string, loginversion string, forwardversion string, "
                                       "arriveversion string, logintype string, isnewuser int, logtime long, dat string")


def test_weekly_stage_days(spark):
    m = "aa:bb:cc:dd:ee:ff"
    rows = [("2-wechat-login", m, "9", ms_local(2015, 12, 1, 9)), ("2-mobile-login", m, "9", ms_local(2015, 12, 2, 9)),
            ("1-prelogin", m, "9", ms_local(2015, 12, 1, 8)), ("2-olduser-login", m, "9", ms_local(2015, 12, 1, 9)),
            ("3-wechat-forward", m, "9", ms_local(2015, 12, 1, 10)), ("5-mobile-arrive", m, "9", ms_local(2015, 12, 1, 11))]
    r = visits.weekly_stage_days(_flow(spark, rows)).collect()
    assert [(x.device, x.login_days, x.forward_days, x.arrive_days) for x in r] == [("AABBCCDDEEFF", 2, 1, 1)]


def test_detail_funnel_groups(spark):
    rows = [("2-mobile-login", "d1", "9", 1), ("2-wechat-login", "d1", "9", 2), ("2-wechat-login", None, "9", 3),
            ("2-wechat-login", " ", "9", 4), ("1-prelogin", "d2", "9", None)]
    got = {r.measure: (r.num, r.pnum) for r in funnels.login_funnel_detail(_flow(spark, rows)).collect()}
    assert got["login"] == (4, 2)            # blank is one device, NULL none
    assert got["all_mobile_login"] == (1, 1)
    assert got["prelogin"] == (0, 0)         # its only row has no time
    assert len(got) == 22


def test_visit_flags_and_dwell(spark):
    ct = ms_local(2025, 10, 1, 10)
    views = spark.createDataFrame(
        [(1, "p1", "v", "", "", str(ct)), (2, "p2", "v", "p1", "30", str(ct + 1000)),
         (3, "p3", "v", "p1", "99", str(ct + 2000)), (4, "q1", "w", "", "", str(ct))],
        "msg_id long, pid string, guuid string, prevPID string, prevTime string, createTime string")
    t = clickstream.timed_views(views)
    got = {r.pid: (r.spent, r.single_access, r.first_access, r.last_access)
           for r in clickstream.dwell_seconds(clickstream.visit_flags(t)).collect()}
    assert got == {"p1": (30, 0, 1, 0), "p2": (0, 0, 0, 0), "p3": (0, 0, 0, 1), "q1": (0, 1, 1, 1)}


def test_repeat_logins(spark):
    gws = spark.createDataFrame([("gw1", "7", "1", 1, 0)],
                                "gw_id string, hospital_id string, supplier_id string, gw_is_work int, gw_is_change int")
    times = [(9, 0), (9, 2), (9, 7), (9, 37), (11, 0)]
    lines = _login_lines(spark, [("13800000000", ms_local(2025, 10, 1, h, m)) for h, m in times])
    r = loginlog.repeat_logins(lines, gws).collect()
    assert [(x.hosid, x.t2, x.t5, x.t10, x.t30, x.t60) for x in r] == [("7", 1, 2, 2, 3, 3)]
    lone = loginlog.repeat_logins(_login_lines(spark, [("13800000000", ms_local(2025, 10, 1))]), gws).collect()
    assert (lone[0].t2, lone[0].t60, lone[0].hosid) == (0, 0, "7")


@pytest.mark.parametrize("gaps,segment", [((), "first_visit"), ((30, 28), "monthly"), ((7, 7), "weekly"),
                                          ((14, 13), "biweekly"), ((1, 2, 1), "frequent"), ((5, 5), "continuous"),
                                          ((12,), "other"), ((3,), "frequent")])
def test_day_segments(spark, gaps, segment):
    d = dt.date(2025, 9, 1)
    days = [d]
    for g in gaps:
        days.append(days[-1] + dt.timedelta(days=g))
    df = spark.createDataFrame([("m", x) for x in days], "device string, day date")
    r = visits.day_gaps(df).select(visits.day_segment().alias("s")).collect()
    assert r[0].s == segment


def test_retention(spark):
    def at(day):
        return ms_local(2025, 11, day, 12)
    rows = [("a", 1), ("b", 1), ("a", 2), ("c", 2), ("d", 2), ("a", 3), ("c", 3), ("d", 3)]
    subs = spark.createDataFrame([(u, "app", 1, at(d)) for u, d in rows],
                                 "open_id string, app_id string, subscribe int, create_time long")
    got = {r.time_step: (r.subscribe_add, r.remain_rate)
           for r in subscribers.cohort_retention(spark, subs, "app", "2025-11-03", [1, 2, 5]).collect()}
    assert got == {1: (2, 1.0), 2: (2, 0.5)}


def test_describe_order_statistics(spark):
    df = spark.createDataFrame([("g", x) for x in (1, 2, 3, 4)], "k string, x long")
    r = loginlog.describe_by_key(df, "k", "x").collect()[0]
    assert (r.median, r.p25, round(r.stddev, 4), r.n) == (3, 2, 1.291, 4)
    one = loginlog.describe_by_key(spark.createDataFrame([("g", 5)], "k string, x long"), "k", "x").collect()[0]
    assert one.stddev is None and one.median == 5


def test_page_rank_one_iteration(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("a", "b")], "src string, dst string")
    got = {r.page: round(r.rank, 3) for r in graph.page_rank(edges, iterations=1).collect()}
    assert got == {"b": 0.575, "c": 1.425}


def test_page_rank_matches_brute_force(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a"), ("c", "e")]
    ranks = {s: 1.0 for s, _ in pairs}
    out = {}
    for s, d in pairs:
        out.setdefault(s, set()).add(d)
    for _ in range(10):
        nxt = {}
        for s, ds in out.items():
            if s in ranks:
                for d in ds:
                    nxt[d] = nxt.get(d, 0.0) + ranks[s] / len(ds)
        ranks = {k: 0.15 + 0.85 * v for k, v in nxt.items()}
    got = {r.page: r.rank for r in graph.page_rank(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    assert got.keys() == ranks.keys()
    assert all(abs(got[k] - ranks[k]) < 1e-9 for k in ranks)


def test_transitive_closure_cycle(spark):
    edges = spark.createDataFrame([("1", "2"), ("2", "1"), ("2", "3")], "src string, dst string")
    got = sorted((r.src, r.dst) for r in graph.transitive_closure(edges).collect())
    assert got == [("1", "1"), ("1", "2"), ("1", "3"), ("2", "1"), ("2", "2"), ("2", "3")]


@pytest.mark.parametrize("path,expected", [
    ("/v3/0-B/index.html", {"tag_key": "homepage", "portal_version": "v3", "supp_id": "0", "gw_id": "B"}),
    ("/v2/0-B/ads/dsfds.html", {"tag_key": "", "portal_version": "v2", "supp_id": "0", "gw_id": "B"}),
    ("/v3/0-B/topic/55-17457.html?from=home&adv=288",
     {"tag_key": "index_focus", "content_id": "17457", "advid": "288", "from_page": "advindexfocus", "channel_id": ""}),
    ("/v3/0-B/video/60-18488.html?pid=60&from=hotspot&adv=313",
     {"tag_key": "rmtj_focus", "content_id": "18488", "advid": "313", "from_page": "advrmtjfocus"}),
    ("/welcome/0-B.html", {"tag_key": "login_page", "portal_version": "v3", "supp_id": "0", "gw_id": "B"}),
    ("/forward/0-B/257.html", {"tag_key": "forward_ad", "portal_version": "v1", "advid": "257"}),
    ("/v3/2-abcdefghij12/pregnant/cjglist/4-17.html", {"tag_key": "byzn", "channel_id": "4", "channel_list_id": "17",
                                                       "gw_id": "abcdefghij12", "supp_id": "2"}),
    ("/v3/0-B/topic/1/2/post.html", {"tag_key": "post_content_info"}),
    ("/v3/0-B/goto?url=x&appId=77", {"tag_key": "app", "appid": "77"}),
    ("/v3/0-B/goto?url=x&adv=5&from=advpage", {"tag_key": "forward_ad", "advid": "5"}),
    ("/v3/0-B/goto?url=x&from=home&adv=6", {"tag_key": "index_focus", "advid": "6"}),
    ("/wechatforward/v3/0-B.html", {"tag_key": "forward_ad", "portal_version": "v3"}),
    ("/v3/0-B/topic/9-10.html?from=home", {"tag_key": "home_content_info", "content_id": "10",
                                            "from_page": "homecontent"}),
    ("/v3/0-B/topic/9-10.html", {"tag_key": "qgjl_content_info", "content_id": "10"}),
    ("/v3/0-B/emotional/53/55.html?x=1", {"tag_key": ""}),
])
def test_url_rules(spark, path, expected):
    url = "http://wifi.example.com" + path
    df = spark.createDataFrame([(url,)], "url string")
    row = clickstream.classify_urls(df, host="wifi.example.com").collect()[0].asDict()
    for k, v in expected.items():
        assert row[k] == v, (k, row)


def test_every_url_rule_is_reachable(spark):
    samples = {
        "homepage": "/v3/0-B/index.html", "cjg": "/v3/0-B/pregnant_cjg/index.html", "qgjl": "/v3/0-B/emotional/53/55.html",
        "rdtj": "/v3/0-B/hotspot/58.html", "yylb": "/v3/0-B/hos/list.html", "tcbk": "/v3/0-B/emotional/53/54.html",
        "fqwy": "/v3/0-B/emotional/53/56.html", "ppmm": "/v3/0-B/emotional/53/57.html",
        "qgjl_focus": "/v3/0-B/topic/1-2.html?from=emotional&adv=3", "hlg_content_info": "/v3/0-B/video/1-2.html?pid=9",
        "about_hos_msg_list": "/v3/0-B/hos.html?from=hoslist", "user_msg_list": "/v3/0-B/message/index.html",
        "room_info": "/v3/0-B/hos/room.html", "hos_info": "/v3/0-B/hos/about.html", "hyzs_info": "/v3/0-B/pregnant/48.html",
    }
    df = spark.createDataFrame([(k, "http://h.example" + v) for k, v in samples.items()], "want string, url string")
    for r in clickstream.classify_urls(df, host="h.example").collect():
        assert r.tag_key == r.want


def test_agents_blank_and_families(spark):
    df = spark.createDataFrame([("",), (None,), ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36",),
                                ("curl/8.0",)], "ua string")
    got = [(r.browser, r.os) for r in clickstream.classify_agents(df).collect()]
    assert got == [("", ""), ("", ""), ("Chrome", "Windows"), ("Other", "Other")]


def test_device_helpers(spark):
    df = spark.createDataFrame([(" aa:bb-cc:dd:ee:ff ",), ("aabbccddeeff",), ("abc",), (None,)], "m string")
    got = [(r.c, r.k) for r in df.select(compact_device("m").alias("c"),
                                         colon_mac(F.upper(F.trim("m"))).alias("k")).collect()]
    assert got[0][0] == "AABBCCDDEEFF"
    assert got[1] == ("AABBCCDDEEFF", "AA:BB:CC:DD:EE:FF")
    assert got[2] == ("ABC", "ABC") and got[3] == (None, None)


@pytest.mark.parametrize("day,week", [(dt.date(2016, 1, 1), "2016-00"), (dt.date(2016, 1, 4), "2016-01"),
                                      (dt.date(2015, 12, 31), "2015-52"), (dt.date(2018, 1, 1), "2018-01")])
def test_year_week(spark, day, week):
    got = spark.createDataFrame([(day,)], "d date").select(year_week_monday("d").alias("w")).collect()[0].w
    assert got == week == day.strftime("%Y-%W")


def test_cells_newest_wins(spark):
    rows = spark.createDataFrame([("g1", "1", "s", 0), ("g1", None, "t", 1), ("g2", "2", None, 2), ("g1", "3", None, 3)],
                                 "gw_id string, hospital_id string, supplier_id string, v long")
    cells = rows_to_cells(rows, "gw_id", ["hospital_id", "supplier_id"], "v")
    got = {r.gw_id: (r.hospital_id, r.supplier_id) for r in cells_to_rows(cells, "gw_id",
                                                                          ["hospital_id", "supplier_id"]).collect()}
    assert got == {"g1": ("3", "t"), "g2": ("2", None)}


def test_local_time_arithmetic(spark):
    ms = ms_local(2025, 12, 31, 23, 59, 59)
    from gatelog.functions.columns import hour_key, local_day, local_hour
    r = spark.range(1).select(local_day(F.lit(ms)).alias("d"), local_hour(F.lit(ms)).alias("h"),
                              hour_key(F.lit(ms)).alias("k")).collect()[0]
    assert (r.d, r.h, r.k) == (dt.date(2025, 12, 31), 23, "2025123123")
    assert DAY_MS == 24 * HOUR_MS


def test_ordered_scans_match_windows_with_a_hot_group(spark):
    from pyspark.sql import Window

    from gatelog.operators.sequences import previous_values, running_totals
    rows = [("hot", i * 7 % 1000, i % 5) for i in range(1000)] + [(f"k{j}", j, 1) for j in range(40)] \
        + [(None, 3, 2), (None, 1, 4)]
    df = spark.createDataFrame(rows, "g string, t long, w long")
    for parts in (1, 3, 7, 16):
        got = previous_values(df, ["g"], ["t"], ["t"], bucket_width=parts * 17)
        w = Window.partitionBy("g").orderBy("t")
        want = df.withColumn("prev_t", F.lag("t").over(w))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        got = running_totals(df, ["g"], ["t"], "w", partitions=parts)
        want = df.withColumn("running", F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hour_pairs_cut_to_shorter_list(spark):
    hist = spark.createDataFrame(
        [("2025-40", "d", "9", "first", 8, 2), ("2025-40", "d", "9", "first", 10, 1), ("2025-40", "d", "9", "first", 9, 1),
         ("2025-40", "d", "9", "last", 18, 3), ("2025-40", "d", "9", "last", 12, 1)],
        "week string, device string, hosid string, kind string, hour int, days long")
    got = sorted((r.pos, r.first_hour, r.first_days, r.last_hour, r.last_days)
                 for r in visits.hour_histogram_pairs(hist, "week").collect())
    assert got == [(1, 8, 2, 12, 1), (2, 9, 1, 18, 3)]


def test_ad_loads_without_visitor_or_site(spark):
    """Loads made up for the test: ann's first two loads tie, one of them without a site, and one load has no visitor."""
    day = 1_760_500_000_000
    loads = spark.createDataFrame([("ann", "7", "x", day), ("ann", None, "x", day), ("ann", None, "x", day + 5), (None, "8", "x", day), (None, "7", "x", day)],
                                  "guuid string, hosid string, adid string, createtime long")
    plays = spark.createDataFrame([("ann", "x", day + 1)], "guuid string, adid string, createtime long")
    got = {tuple(r)[0]: tuple(r)[3:] for r in ads.ad_funnel_by_site(loads, plays, plays.limit(0)).collect()}
    assert got == {"7": (1, 1, 1, 1, 0, 0), None: (2, 1, 0, 0, 0, 0), "8": (0, 0, 0, 0, 0, 0)}


def test_retention_looks_back_up_to_a_year(spark):
    """Users made up for the test: two joined 120 days before the report day, one of whom is active on it."""
    end, step = 1_764_460_800_000, 86_400_000  # 2025-11-30 in UTC+8
    rows = [("a", end - 120 * step), ("b", end - 120 * step), ("a", end), ("c", end - 360 * step), ("d", end - 100 * step), ("e", end - 390 * step)]
    data = spark.createDataFrame([("app", user, 1, time) for user, time in rows], "app_id string, open_id string, subscribe int, create_time long")
    got = {r.time_step: (r.subscribe_add, r.remain_rate) for r in subscribers.cohort_retention(spark, data, "app", "2025-11-30").collect()}
    assert got == {120: (2, 0.5), 360: (1, 0.0)}


def _view(**fields):
    """A page-view message made up for the test."""
    values = dict(pid="p1", guuid="g1", guuidCTime="1760457600999", uuid="u1", uuidCTime="", pageTitle="Home", url="", referer="r", language="zh", cookieEnabled="1",
                  sw="360", sh="640", prevPID="", prevTime="", ua="", ip="10.0.0.1", createTime="1760457601999") | fields
    return "\t".join(values[f] for f in clickstream.PAGEVIEW_FIELDS)


def test_enriched_page_views(spark):
    host, phone = clickstream.PORTAL_HOST, "Mozilla/5.0 (iPhone; CPU iPhone OS 9_1) AppleWebKit MicroMessenger/6.3"
    values = [_view(url=f"http://{host}/v3/2-ABCDEFGHIJ12/topic/7-123.html?from=home&adv=45", ua=phone),
              _view(pid="p2", url=f"http://{host}/v2/1-B/pregnant/cjglist/48-9.html", createTime=" "), _view(pid="p3", createTime="soon"), _view(pid="p4", uuidCTime="x")]
    messages = spark.createDataFrame([(i, i, "site-sitePVv3_1", v) for i, v in enumerate(values)], "msg_id long, arrival_ts long, msg_key string, msg_value string")
    rows = {r.site_id: r.asDict() for r in clickstream.enrich_pageviews(clickstream.pageviews(messages)).collect()}
    assert sorted(rows) == ["p1", "p2"]
    want = dict(site_uuid="g1", site_uuid_ctime=1760457600, ptitle="Home", attime="", resolution="360x640", ctime=1760457601, uuid_ctime=None, language="zh",
                browser="WeChat", os="iOS", tag_key="index_focus", supp_id="2", gw_id="ABCDEFGHIJ12", portal_version="v3", from_page="advindexfocus",
                content_id="123", advid="45", channel_id="", appid="")
    assert {k: rows["p1"][k] for k in want} == want
    want = dict(ctime=None, browser="", os="", tag_key="byzn", supp_id="1", gw_id="B", portal_version="v2", channel_id="48", channel_list_id="9", content_id="")
    assert {k: rows["p2"][k] for k in want} == want


def test_ratios_rules_and_strict_device_ids(spark):
    row = spark.range(1).select(rate(F.lit(1), F.lit(3)).alias("a"), rate(F.lit(1), F.lit(3), None).alias("b"), rate(F.lit(1), F.lit(0)).alias("c"),
                                rate(F.lit(None).cast("int"), F.lit(3)).alias("d"), colon_mac(F.lit("AABBCCDDEEFF"), strict=True).alias("e"),
                                colon_mac(F.lit("AABBCC"), strict=True).alias("f"), colon_mac(F.lit("AABBCC")).alias("g")).first()
    assert tuple(row) == (0.3333, 1 / 3, 0.0, 0.0, "AA:BB:CC:DD:EE:FF", None, "AABBCC")
    rows = spark.createDataFrame([("a", 1), ("null", 2), (" ", 3), ("bc", 4), (None, 5), ("d", 9)], "s string, n int")
    assert [r.n for r in valid_rows(rows, {"s": {"not_blank": True, "length": 1}, "n": {"between": (1, 5)}}).collect()] == [1]


def test_most_users_online_at_once(spark):
    """Logins made up for the test: ann logs in twice at once, bob leaves as cat comes, and dan has no logout."""
    start = 1_760_500_000_000

    def line(device, login, logout, batch="B1"):
        fields = {"mac": device, "login_time": str(start + login), "logout_time": str(start + logout) if logout else "", "gw_id": " GW1", "batch_no": batch}
        return ("\t".join(fields.get(f, "") for f in loginlog.LOGIN_LOG_FIELDS),)
    lines = spark.createDataFrame([line("ann", 0, 500), line("ANN ", 100, 900), line("bob", 50, 200), line("cat", 200, 300), line("dan", 250, None),
                                   line("eve", 250, 260, "TEST"), line("", 250, 260), line("fay", 300, 299), line("dan", 250, None)], "line string")
    gateways = spark.createDataFrame([("gw1", "7")], "gw_id string, hospital_id string")
    assert [tuple(r)[0:1] + tuple(r)[2:] for r in loginlog.peak_concurrent_users(lines, gateways).collect()] == [("7", 3, start + 250)]
