"""Jobs that maintain tables: a rerun doubles nothing, and other days and keys stay."""

import pytest
from pyspark.sql import functions as F

from gatelog.operators import telemetry
from gatelog.plans import clickstream_jobs, funnel_jobs, log_jobs, visit_jobs, warehouse
from gatelog.session import scratch_path
from gatelog.sources import writers

WHOLE = [log_jobs.ingest_login_log, log_jobs.quarantine_malformed_lines, log_jobs.harmonize_login_extract,
         log_jobs.daily_sign_in, log_jobs.repeat_login_totals, log_jobs.occasional_visitors, log_jobs.first_seen_device,
         visit_jobs.visit_interval_features, visit_jobs.user_profile, visit_jobs.user_active_days, visit_jobs.user_status]
MERGED = [(funnel_jobs.daily_login_funnel, "dat"), (funnel_jobs.login_funnel_detail, "dat"), (funnel_jobs.auth_funnel, "dat"),
          (log_jobs.ad_funnel_by_site, "adid"), (log_jobs.ad_funnel_daily, "adid")]
BY_DAY = [visit_jobs.daily_stage_flags, visit_jobs.daily_visit_span, log_jobs.ingest_ad_load_log]


def _rows(df):
    return sorted(map(repr, df.collect()))


def _path(spark, job):
    name = "report_root" if job.__module__.endswith("funnel_jobs") else "table_root"
    return name, scratch_path(spark, job.__name__)


@pytest.mark.parametrize("job", WHOLE, ids=lambda j: j.__name__)
def test_whole_tables_are_replaced(spark, odd_dir, job):
    name, path = _path(spark, job)
    first = _rows(job(spark, odd_dir, **{name: path}))
    assert _rows(job(spark, odd_dir, **{name: path})) == first != []


@pytest.mark.parametrize("job,key", MERGED, ids=lambda x: getattr(x, "__name__", x))
def test_reports_keep_other_keys(spark, odd_dir, job, key):
    name, path = _path(spark, job)
    fresh = job(spark, odd_dir)
    want = _rows(fresh)
    other = fresh.limit(1).withColumn(key, F.lit("19990101"))
    writers.publish_snapshot(other.union(fresh.limit(3)), path)
    for _ in range(2):
        assert _rows(job(spark, odd_dir, **{name: path})) == sorted(want + _rows(other))


@pytest.mark.parametrize("job", BY_DAY, ids=lambda j: j.__name__)
def test_day_tables_keep_other_days(spark, odd_dir, job):
    path = scratch_path(spark, job.__name__)
    fresh = job(spark, odd_dir)
    want = _rows(fresh)
    other = fresh.limit(1).withColumn("day", F.lit("1999-01-01").cast(fresh.schema["day"].dataType))
    kept = _rows(other)
    writers.publish_partitions(other, path, "day")
    for _ in range(2):
        assert _rows(job(spark, odd_dir, table_root=path)) == sorted(want + kept)
    assert writers.publish_partitions(fresh.where("false"), path, "day") == []
    assert spark.read.parquet(path).count() == len(want) + 1


def test_the_nightly_load_can_be_repeated(spark, odd_dir):
    path = scratch_path(spark, "nightly")
    first = _rows(warehouse.nightly_warehouse_load(spark, odd_dir, path))
    tables = ["login_log", "pageviews", "telemetry", "rejected"]
    before = {t: _rows(spark.read.parquet(f"{path}/{t}")) for t in tables}
    assert _rows(warehouse.nightly_warehouse_load(spark, odd_dir, path)) == first
    assert {t: _rows(spark.read.parquet(f"{path}/{t}")) for t in tables} == before
    reasons = {r.reason for r in spark.read.parquet(f"{path}/rejected").select("reason").distinct().collect()}
    assert reasons == {"no_time", "field_count", "test_batch", "bad_time", "unknown_message", "repeated_message"}


def test_an_unfinished_version_is_not_read(spark):
    root = scratch_path(spark, "unfinished")
    rows = spark.createDataFrame([(1,)], "n int")
    writers.publish_snapshot(rows, root)

    def stopped(folder):
        rows.write.parquet(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        writers._publish(spark, root, stopped)
    assert writers.read_snapshot(spark, root).collect() == rows.collect()


def test_a_stop_at_any_point_leaves_every_day_readable(spark, monkeypatch):
    """The publishing of two new days is stopped before each of its renames in turn."""
    def days(of, **rows):
        return spark.createDataFrame([(day, f"{of} {i}") for day, n in rows.items() for i in range(n)], "dat string, text string")

    def read(root):
        return sorted(tuple(r) for r in writers.read_partitions(spark, root).select("dat", "text").collect())

    rename, stopped = writers._rename, 0
    before, after = days("old", d1=2, d2=1, d3=3), days("new", d2=2, d3=1, d4=1)
    old, new = sorted(map(tuple, before.collect())), sorted(map(tuple, [*before.where("dat = 'd1'").collect(), *after.collect()]))
    for stop_at in range(20):
        root, calls = scratch_path(spark, "stopped"), iter(range(20))
        writers.publish_partitions(before, root)

        def stopping(*folders):
            if next(calls) == stop_at:
                raise KeyboardInterrupt
            rename(*folders)

        monkeypatch.setattr(writers, "_rename", stopping)
        try:
            writers.publish_partitions(after, root)
        except KeyboardInterrupt:
            stopped += 1
            assert read(root) == (old if stop_at == 0 else new)
        monkeypatch.setattr(writers, "_rename", rename)
        writers.publish_partitions(days("other", d5=1), root)
        assert read(root) == [*(old if stop_at == 0 else new), ("d5", "other 0")]
        assert spark.read.parquet(root).count() == len(read(root)) and not writers._ready(spark, root)
        if stop_at >= stopped:
            break
    assert stopped == 7  # one rename states that all days are there, two of the three replace one, and the empty folder goes last


def test_text_keeps_every_value(spark):
    rows = spark.createDataFrame([("a\tb", 1, 0.5), ("line\nbreak\r", None, None), ("\\t \\\\N", 2, 1e-9), ("", 3, 1e30), (None, 4, -0.0), ("\\N", 5, 2.0)],
                                 "s string, n int, x double")
    assert _rows(writers.store_text(rows, None, "text")) == _rows(rows)


def test_a_copy_with_a_bad_time_hides_no_view(spark, odd_dir):
    """Message 1 arrives twice, first with a broken time; all values are made up for the test."""
    def message(time, arrival):
        return 1, arrival, "site-sitePVv3", "\t".join(["page", "visitor", *["x"] * 14, time])

    messages = spark.createDataFrame([message("soon", 1), message("1760500000000", 2)], "msg_id long, arrival_ts long, msg_key string, msg_value string")
    from gatelog.operators.clickstream import annotate_visits, timed_pageviews
    assert [tuple(r)[3:] for r in annotate_visits(timed_pageviews(messages)).collect()] == [(1, 1, 1)]
    assert clickstream_jobs.annotate_visits(spark, odd_dir).count() == 3092


def test_promoted_day_has_the_types_of_the_table(spark, odd_dir):
    table = clickstream_jobs.pageview_table(spark, odd_dir).drop("msg_id", "arrival_ts")
    promoted = clickstream_jobs.promote_pageview_day(spark, odd_dir, "20251015")
    assert promoted.dtypes == table.dtypes
    assert _rows(promoted) == _rows(table.where("day = '20251015'")) != []


def test_telemetry_numbers_are_plain_and_bodies_whole(spark):
    """Polls made up for the test."""
    good = '{"errmsg": "success", "data": [{"gwid": "g", "total_up": 123456789.5, "total_down": 1e10, "cpu_used": 0.00001, "status": 7}]}'
    polls = spark.createDataFrame([("acme", good), ("acme", good + " x"), ("acme", good + good), ("acme", good[:-3]), ("acme", None), ("acme", "")],
                                  "vendor string, body string").withColumn("fetched_at", F.timestamp_seconds(F.lit(5)))
    rows = telemetry.normalize_telemetry(polls).select("upflow", "downflow", "cpu", "status", "ram").collect()
    assert [tuple(r) for r in rows] == [("123456789.5", "10000000000", "0.00001", "7", None)]
    values = {'"1.5E10"': "1.5E10", "1.5E10": "15000000000", "-2e-7": "-0.0000002", '"007"': "007", "12.0": "12.0", "null": None, "true": "true",
              "12345678901234567890": "12345678901234567890", '" x"': " x"}
    for text, plain in values.items():
        body = f'{{"errmsg": "success", "data": [{{"gwid": 5, "cpuUsed": {text}}}]}}'
        poll = spark.createDataFrame([("zenith", body)], "vendor string, body string").withColumn("fetched_at", F.timestamp_seconds(F.lit(5)))
        assert [tuple(r) for r in telemetry.normalize_telemetry(poll).select("acid", "cpu").collect()] == [("5", plain)], text
