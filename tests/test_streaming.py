"""Streams replayed from files: several micro-batches, restarts from a checkpoint, batch equivalence."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gatelog.operators import clickstream, telemetry
from gatelog.plans import stream_jobs
from gatelog.session import scratch_path
from gatelog.sources.tables import read_table
from gatelog.streaming import streams


def _land_in_parts(spark, messages, folder, parts):
    """Write the messages as ``parts`` separate files so that one file is one micro-batch."""
    for i in range(parts):
        messages.where(F.pmod(F.col("msg_id"), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)


def test_running_counts_over_batches_and_restart(spark, sf001):
    messages = read_table(spark, sf001, "portal_messages")
    base = scratch_path(spark, "stream-test")
    landing, out, ck = f"{base}/landing", f"{base}/out", f"{base}/ck"
    _land_in_parts(spark, messages.where("msg_id % 2 = 0"), landing, 3)
    streams.running_counts(streams.message_stream(spark, landing, messages.schema, max_files_per_trigger=1), out, ck)
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 3
    _land_in_parts(spark, messages.where("msg_id % 2 = 1"), landing, 2)
    streams.running_counts(streams.message_stream(spark, landing, messages.schema, max_files_per_trigger=1), out, ck)
    got = {r.msg_key: r["count"] for r in streams.latest_per_key(spark, out, ["msg_key"]).collect()}
    want = {r.msg_key: r["count"] for r in messages.where("msg_key is not null").groupBy("msg_key").count().collect()}
    assert got == want


def test_stream_routing_equals_batch(spark, sf001):
    messages = read_table(spark, sf001, "portal_messages")
    base = scratch_path(spark, "route-test")
    _land_in_parts(spark, messages, f"{base}/landing", 4)
    stream = streams.message_stream(spark, f"{base}/landing", messages.schema, max_files_per_trigger=2)
    streams.route_stream(stream, f"{base}/out", f"{base}/ck")
    got = spark.read.parquet(f"{base}/out")
    want = clickstream.route_messages(messages)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_pageview_counts_restart_without_double_counting(spark, sf001):
    messages = read_table(spark, sf001, "portal_messages")
    base = scratch_path(spark, "pv-count-test")
    landing, out, ck = f"{base}/landing", f"{base}/out", f"{base}/ck"
    _land_in_parts(spark, messages.where("msg_id % 3 = 0"), landing, 1)
    streams.pageview_counts(streams.message_stream(spark, landing, messages.schema), out, ck)
    _land_in_parts(spark, messages.where("msg_id % 3 != 0"), landing, 2)
    streams.pageview_counts(streams.message_stream(spark, landing, messages.schema), out, ck)
    points = streams.read_metric_lines(spark, out).withColumn("value", F.col("value").cast("bigint"))
    total = points.groupBy("epoch").agg(F.max_by("value", "batch_id").alias("v")).agg(F.sum("v")).first()[0]
    views = clickstream.topic_rows(messages, clickstream.PAGEVIEW_TOPIC, clickstream.PAGEVIEW_FIELDS).count()
    assert total == views


def test_batch_scoped_pageviews_and_tokens(spark, sf001):
    messages = read_table(spark, sf001, "portal_messages")
    base = scratch_path(spark, "pv-batch-test")
    _land_in_parts(spark, messages, f"{base}/landing", 2)
    stream = streams.message_stream(spark, f"{base}/landing", messages.schema, max_files_per_trigger=1)
    streams.pageviews_by_batch(stream, f"{base}/pv", f"{base}/ck1")
    pv = spark.read.parquet(f"{base}/pv")
    assert pv.select("batch_id").distinct().count() == 2
    for batch in [r.batch_id for r in pv.select("batch_id").distinct().collect()]:  # one file each, so visits end with it
        part = messages.where(F.pmod(F.col("msg_id"), F.lit(2)) == batch)
        want = clickstream.pageview_table(clickstream.pageviews(part)).drop("msg_id", "arrival_ts")
        got = pv.where(F.col("batch_id") == batch).select([F.col(c).cast(t) for c, t in want.dtypes])
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not got.isEmpty()
    stream = streams.message_stream(spark, f"{base}/landing", messages.schema, max_files_per_trigger=1)
    streams.batch_token_counts(stream, f"{base}/tok", f"{base}/ck2")
    tok = spark.read.parquet(f"{base}/tok")
    views = clickstream.topic_rows(messages, clickstream.PAGEVIEW_TOPIC, clickstream.PAGEVIEW_FIELDS)
    assert tok.agg(F.sum("count")).first()[0] == clickstream.token_counts(views, "pageTitle").agg(F.sum("count")).first()[0]


def test_directory_refresh_and_metric_points(spark, sf001):
    messages = read_table(spark, sf001, "portal_messages")
    now = [0.0]
    loads = []

    def loader():
        loads.append(now[0])
        return telemetry.gateway_names(telemetry.gateway_directory(read_table(spark, sf001, "gateways"),
                                                                   read_table(spark, sf001, "sites")))
    directory = streams.RefreshedTable(loader, max_age_s=86_400, clock=lambda: now[0])
    directory.get()
    now[0] = 3600.0
    directory.get()
    now[0] = 90_000.0
    directory.get()
    assert directory.loads == 2
    base = scratch_path(spark, "metrics-test")
    _land_in_parts(spark, messages, f"{base}/landing", 2)
    stream = streams.message_stream(spark, f"{base}/landing", messages.schema, max_files_per_trigger=1)
    streams.device_metrics(stream, directory, f"{base}/out", f"{base}/ck")
    lines = spark.read.text(f"{base}/out").count()
    tele = clickstream.telemetry(messages)
    assert lines == 5 * tele.where(F.trim("recordTime").rlike("^[0-9]+$")).count()


def test_continuous_trigger_returns_running_query(spark, sf001):
    messages = read_table(spark, sf001, "portal_messages")
    base = scratch_path(spark, "continuous-test")
    _land_in_parts(spark, messages, f"{base}/landing", 2)
    query = streams.running_counts(streams.message_stream(spark, f"{base}/landing", messages.schema), f"{base}/out",
                                   f"{base}/ck", trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = {r.msg_key: r["count"] for r in streams.latest_per_key(spark, f"{base}/out", ["msg_key"]).collect()}
    want = {r.msg_key: r["count"] for r in messages.where("msg_key is not null").groupBy("msg_key").count().collect()}
    assert got == want


def test_watermarked_counts_on_ordered_arrivals(spark, sf001):
    messages = read_table(spark, sf001, "portal_messages")
    lo, hi = messages.agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
    cut = lo + (hi - lo) / 2
    base = scratch_path(spark, "watermark-test")
    messages.where(F.col("arrival_ts") <= F.lit(cut)).coalesce(1).write.parquet(f"{base}/landing/a")
    messages.where(F.col("arrival_ts") > F.lit(cut)).coalesce(1).write.parquet(f"{base}/landing/b")
    stream = streams.message_stream(spark, f"{base}/landing/*", messages.schema, max_files_per_trigger=1)
    streams.pageview_counts(stream, f"{base}/out", f"{base}/ck", watermark="10 minutes")
    points = streams.read_metric_lines(spark, f"{base}/out").withColumn("value", F.col("value").cast("bigint"))
    total = points.groupBy("epoch").agg(F.max_by("value", "batch_id").alias("v")).agg(F.sum("v")).first()[0]
    assert total == clickstream.topic_rows(messages, clickstream.PAGEVIEW_TOPIC, clickstream.PAGEVIEW_FIELDS).count()


def test_redelivered_messages_dropped_across_batches(spark, sf001):
    messages = read_table(spark, sf001, "portal_messages")
    tele = messages.where(F.col("msg_key").contains("wifi-acdeviceinfo"))
    base = scratch_path(spark, "redelivery-test")
    tele.coalesce(1).write.parquet(f"{base}/landing/a")
    # The same messages arrive again a minute later in the next file: redelivered copies, made up for the test.
    tele.withColumn("arrival_ts", F.col("arrival_ts") + F.expr("INTERVAL 1 MINUTE")).coalesce(1) \
        .write.parquet(f"{base}/landing/b")
    names = telemetry.gateway_names(telemetry.gateway_directory(read_table(spark, sf001, "gateways"),
                                                                read_table(spark, sf001, "sites")))
    directory = streams.RefreshedTable(lambda: names)
    stream = streams.message_stream(spark, f"{base}/landing/*", messages.schema, max_files_per_trigger=1)
    streams.device_metrics(stream, directory, f"{base}/out", f"{base}/ck", redelivery_window="1 day")
    lines = spark.read.text(f"{base}/out").count()
    assert lines == 5 * clickstream.telemetry(tele).where(F.trim("recordTime").rlike("^[0-9]+$")).count()


def _report(msg_id, acid, at, status):
    """A gateway's telemetry message made up for the test."""
    fields = {"acid": acid, "status": status, "recordTime": str(at)}
    return msg_id, "wifi-acdeviceinfo_1", "\t".join(fields.get(f, "1") for f in clickstream.TELEMETRY_FIELDS)


def test_late_messages_split_and_join_outages_across_a_restart(spark):
    base, schema = scratch_path(spark, "outages"), "msg_id long, msg_key string, msg_value string"
    parts = [[(1, "a", 100, "0"), (2, "a", 300, "0"), (3, "a", 400, "1"), (4, "b", 90_000_000, "0")],
             [(5, "a", 200, "1"), (6, "a", 350, "0"), (2, "a", 300, "0"), (7, "b", 5, "1"), (8, "b", 90_000_000, "1"), (9, "c", 7, "1")]]
    names = spark.createDataFrame([("b", "Site B")], "gw_id string, site_slug string")
    found = []
    for n, part in enumerate(parts):
        rows = spark.createDataFrame([_report(*p) for p in part], schema).withColumn("arrival_ts", F.timestamp_seconds(F.lit(n)))
        rows.coalesce(1).write.mode("append").parquet(f"{base}/landing")
        streams.gateway_reports(streams.message_stream(spark, f"{base}/landing", rows.schema), f"{base}/out", f"{base}/ck")
        outages = telemetry.gateway_outages(spark.read.parquet(f"{base}/out").drop("batch_id"), names)
        found.append(sorted(map(tuple, outages.collect())))
    assert found == [[("a", "a", 100, 400, 2), ("b", "Site B", 90_000_000, None, 1)],
                     [("a", "a", 100, 200, 1), ("a", "a", 300, 400, 2), ("b", "Site B", 90_000_000, None, 1)]]


#: Jobs that replay the landed message table.
REPLAYED = [stream_jobs.route_messages_stream, stream_jobs.running_counts_by_key, stream_jobs.stream_batch_token_counts,
            stream_jobs.stream_device_metrics, stream_jobs.stream_gateway_outages, stream_jobs.stream_pageview_count,
            stream_jobs.stream_pageviews, stream_jobs.stream_site_load]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Two data folders with the same tables: messages in one file, and in a folder of two files. All rows are made up for the test."""
    view = {"pageTitle": "home page", "url": "http://portal.example.net/home", "createTime": "1760000000000", "prevTime": "0"}
    rows = [(n, f"site-sitePVv3_{n % 2}", "\t".join({**view, "pid": f"p{n}", "guuid": f"v{n % 2}"}.get(f, "1") for f in clickstream.PAGEVIEW_FIELDS))
            for n in range(4)] + [_report(10 + n, f"gw{n % 2}", 1_760_000_000 + 60 * n, str(n // 2 % 2)) for n in range(6)]
    messages = pa.table({"msg_id": [r[0] for r in rows], "msg_key": [r[1] for r in rows], "msg_value": [r[2] for r in rows],
                         "arrival_ts": pa.array([1_760_000_000_000_000 + r[0] for r in rows], pa.timestamp("us", "UTC"))})
    one, many = tmp_path_factory.mktemp("one"), tmp_path_factory.mktemp("many")
    pq.write_table(messages, one / "portal_messages.parquet")
    (many / "portal_messages.parquet").mkdir()
    for n, part in enumerate([messages.slice(0, 7), messages.slice(7)]):
        pq.write_table(part, many / "portal_messages.parquet" / f"part-{n}.parquet")
    for folder in (one, many):
        pq.write_table(pa.table({"gw_id": ["gw0"], "hospital_id": ["7"]}), folder / "gateways.parquet")
        pq.write_table(pa.table({"hospital_id": ["7"], "name_latin": ["North Site"]}), folder / "sites.parquet")
    return str(one), str(many)


@pytest.mark.parametrize("job", REPLAYED, ids=lambda job: job.__name__)
def test_messages_in_a_folder_of_files(spark, landed, job):
    one, many = (sorted(map(repr, job(spark, folder).collect())) for folder in landed)
    assert one == many != []
