"""Every main operator accepts empty inputs and returns an empty (or all-zero) result with its schema."""

import pytest
from pyspark.sql import functions as F

from gatelog.operators import ads, clickstream, funnels, loginlog, subscribers, tables_ops, telemetry, visits
from gatelog.sources.tables import read_table, split_literal


@pytest.fixture(scope="module")
def empty(spark, sf001):
    def load(name):
        return read_table(spark, sf001, name).where(F.lit(False))
    return load


CASES = [
    ("daily_login_funnel", lambda e, s: funnels.daily_login_funnel(e("login_flow"))),
    ("login_funnel_detail", lambda e, s: funnels.login_funnel_detail(e("login_flow"))),
    ("auth_funnel", lambda e, s: funnels.auth_funnel(e("auth_flow"))),
    ("cadence_by_day", lambda e, s: visits.cadence_by_day(e("login_flow"))),
    ("user_profile", lambda e, s: visits.user_profile(e("login_flow"))),
    ("visit_interval_features", lambda e, s: visits.visit_interval_features(e("login_flow"))),
    ("repeat_logins", lambda e, s: loginlog.repeat_logins(e("login_log"), e("gateways"))),
    ("occasional_visitors", lambda e, s: loginlog.occasional_visitors(e("login_log"), e("gateways"))),
    ("describe", lambda e, s: loginlog.describe_download_volume(e("login_log"))),
    ("ad_funnel_by_site", lambda e, s: ads.ad_funnel_by_site(e("ad_loads"), e("ad_plays"), e("ad_clicks"))),
    ("cohort_retention", lambda e, s: subscribers.cohort_retention(s, e("subscriptions"), "app", "2025-11-30")),
    ("annotate_visits", lambda e, s: clickstream.annotate_visits(clickstream.timed_pageviews(e("portal_messages")))),
    ("dwell_time", lambda e, s: clickstream.dwell_time(
        clickstream.timed_pageviews(e("portal_messages"), ("pid", "guuid", "prevPID", "prevTime")))),
    ("pageview_table", lambda e, s: clickstream.pageview_table(clickstream.pageviews(e("portal_messages")))),
    ("normalize_telemetry", lambda e, s: telemetry.normalize_telemetry(e("router_responses"))),
    ("metric_points", lambda e, s: telemetry.device_metric_points(e("portal_messages"), e("gateways"), e("sites"))),
    ("site_day_overview", lambda e, s: tables_ops.site_day_overview(e("login_flow"), e("auth_flow"), e("ad_loads"))),
]


@pytest.mark.parametrize("name,build", CASES, ids=[c[0] for c in CASES])
def test_empty_input_gives_empty_output(spark, empty, name, build):
    assert build(empty, spark).count() == 0


def test_split_keeps_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a\tb\t\t",), ("",), ("\t",)], "line string")
    got = [r.f for r in df.select(split_literal("line", "\t").alias("f")).collect()]
    assert got == [["a", "b", "", ""], [""], ["", ""]]
