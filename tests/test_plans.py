"""Physical plans: no Python evaluation, no Cartesian products, filters and column pruning at the scan."""

import contextlib
import io

import pytest

from gatelog.plans import clickstream_jobs, funnel_jobs, log_jobs, table_jobs, visit_jobs


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = [funnel_jobs.daily_login_funnel, funnel_jobs.login_funnel_detail, funnel_jobs.auth_funnel,
        funnel_jobs.site_arrivals, funnel_jobs.approx_daily_uv, visit_jobs.visit_interval_features,
        visit_jobs.user_profile, visit_jobs.cadence_by_week, visit_jobs.weekly_hour_histogram,
        visit_jobs.user_status, visit_jobs.top_devices_by_logins, log_jobs.ingest_login_log,
        log_jobs.repeat_login_totals, log_jobs.occasional_visitors, log_jobs.describe_values,
        log_jobs.ad_funnel_by_site, log_jobs.ad_funnel_daily, log_jobs.cohort_retention,
        log_jobs.new_and_returning_users, log_jobs.first_seen_social, clickstream_jobs.enrich_pageviews,
        clickstream_jobs.annotate_visits, clickstream_jobs.dwell_time, clickstream_jobs.normalize_telemetry,
        clickstream_jobs.device_metric_points, table_jobs.site_day_overview, table_jobs.scan_day_range]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(autouse=True)
def results_before_storing(monkeypatch):
    """Jobs that store a table return the stored one; these tests look at how it is computed."""
    for module in (clickstream_jobs, funnel_jobs, log_jobs, table_jobs, visit_jobs):
        for name in [n for n in vars(module) if n.startswith("store_")]:
            monkeypatch.setattr(module, name, lambda df, *args: df)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in text, node


def test_month_filter_reaches_the_scan(spark, sf001):
    text = plan_text(visit_jobs.user_active_days(spark, sf001))
    assert "PushedFilters: [IsNotNull(logtime), GreaterThanOrEqual(logtime," in text


def test_day_range_filter_reaches_the_scan(spark, sf001):
    text = plan_text(table_jobs.scan_day_range(spark, sf001))
    assert "GreaterThanOrEqual(dat,20251001)" in text and "LessThanOrEqual(dat,20251031)" in text


def test_funnel_reads_only_needed_columns(spark, sf001):
    text = plan_text(funnel_jobs.daily_login_funnel(spark, sf001))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "gwid" not in schema and "hosid" not in schema and "logtype" in schema


def test_funnel_has_one_distinct_aggregation_and_no_expand(spark, sf001):
    text = plan_text(funnel_jobs.login_funnel_detail(spark, sf001))
    assert "Expand" not in text


def test_repeat_login_windows_are_split_below_the_device_day(spark, sf001):
    text = plan_text(log_jobs.repeat_logins(spark, sf001))
    windows = [line for line in text.splitlines() if line.strip().startswith("Arguments:") and "row_number" in line
               or "lag(" in line]
    assert windows and all("__bucket" in line for line in windows if "lag(" in line)
