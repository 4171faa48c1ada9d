"""Feature-file readers, fixed-size samples, row rules, source unions, overrides and per-batch SQL."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from gatelog.operators import clickstream, telemetry
from gatelog.operators.tables_ops import sample_n, valid_rows
from gatelog.session import scratch_path
from gatelog.sources.tables import read_features, read_table, union_sources
from gatelog.sources.writers import merge_statement
from gatelog.streaming import streams


def _embeddings(spark, sf001):
    return read_table(spark, sf001, "embeddings").select(
        F.col("label").cast("double").alias("label"), F.col("embedding").cast("array<double>").alias("x"))


def test_feature_layouts_round_trip(spark, sf001):
    emb = _embeddings(spark, sf001)
    want = sorted((r.label, tuple(r.x)) for r in emb.collect())
    texts = {
        "space": F.concat_ws(" ", F.col("label").cast("string"), F.concat_ws(" ", F.col("x").cast("array<string>"))),
        "tab_comma": F.concat(F.col("label").cast("string"), F.lit("\t"),
                              F.concat_ws(",", F.col("x").cast("array<string>"))),
        "comma_tab": F.concat(F.col("label").cast("string"), F.lit(","),
                              F.concat_ws("\t", F.col("x").cast("array<string>"))),
        "libsvm": F.concat_ws(" ", F.col("label").cast("string"),
                              F.concat_ws(" ", F.transform("x", lambda v, i: F.concat((i + 1).cast("string"),
                                                                                      F.lit(":"), v.cast("string"))))),
    }
    for layout, text in texts.items():
        path = scratch_path(spark, f"features-{layout}")
        emb.select(text.alias("value")).write.text(path)
        got = read_features(spark, path, layout, num_features=64 if layout == "libsvm" else None)
        rows = sorted((r.label, tuple(r.x)) for r in got.select("label", vector_to_array("features").alias("x")).collect())
        assert rows == want, layout


def test_feature_labels_minus_one_and_junk(spark):
    path = scratch_path(spark, "features-odd")
    spark.createDataFrame([("-1\t1,2",), ("1\t3,x",), ("",), ("0\t5,6",)], "value string").write.text(path)
    got = sorted((r.label, tuple(r.x)) for r in read_features(spark, path, "tab_comma")
                 .select("label", vector_to_array("features").alias("x")).collect())
    assert got == [(0.0, (1.0, 2.0)), (0.0, (5.0, 6.0))]


def test_sample_n_with_replacement_is_never_short(spark):
    rows = spark.range(3)
    assert all(sample_n(rows, 20, seed=seed, with_replacement=True).count() == 20 for seed in range(12))


def test_sample_n_exact_and_seeded(spark, sf001):
    flow = read_table(spark, sf001, "login_flow")
    a = sample_n(flow, 500, seed=3)
    assert a.count() == 500 and a.exceptAll(sample_n(flow, 500, seed=3)).count() == 0
    assert a.exceptAll(flow).count() == 0
    b = sample_n(flow, 700, seed=5, with_replacement=True)
    assert b.count() == 700 and b.subtract(flow).count() == 0


def test_valid_rows_rules(spark):
    df = spark.createDataFrame([("GW1", "13800000000", "1700000000000"), ("GW2", "13800000000", "1700000000000"),
                                ("GW1", "null", "1700000000000"), ("GW1", "1380000000", "1700000000000"),
                                ("GW1", "13800000000", "170000000000")], "gw string, user string, t string")
    rules = {"gw": {"allowed": ["GW1"]}, "user": {"not_blank": True, "length": 11}, "t": {"length": 13}}
    assert valid_rows(df, rules).count() == 1


def test_union_sources_aligns_columns(spark):
    a = spark.createDataFrame([("m1", "p1", "2025-01-01 00:00:00")], "mac string, phone string, t string")
    b = spark.createDataFrame([("x", "m2", "2025-02-01 00:00:00")], "other string, mac_addr string, ts string")
    out = union_sources([a, b], [{"mac": "mac", "phone": "phone", "time": "t"}, {"mac": "mac_addr", "time": "ts"}])
    assert sorted(tuple(r) for r in out.collect()) == [("m1", "p1", "2025-01-01 00:00:00"),
                                                       ("m2", None, "2025-02-01 00:00:00")]


def test_telemetry_user_count_override(spark, sf001):
    polls = read_table(spark, sf001, "router_responses")
    rows = telemetry.normalize_telemetry(polls)
    gw = rows.select("acid").first().acid
    overrides = spark.createDataFrame([(gw, 12345)], "gwid string, userOnlineQty bigint")
    fixed = telemetry.normalize_telemetry(polls, overrides=overrides)
    assert fixed.count() == rows.count()
    assert {r.userOnlineQty for r in fixed.where(F.col("acid") == gw).collect()} == {"12345"}


def test_messages_to_folder(spark, sf001):
    rows = telemetry.normalize_telemetry(read_table(spark, sf001, "router_responses"))
    path = scratch_path(spark, "messages")
    telemetry.write_messages(telemetry.to_messages(rows), path=path)
    back = spark.read.parquet(path)
    assert back.count() == rows.count()
    assert back.select(F.split("value", "\t", -1).alias("f")).where(F.size("f") != 21).count() == 0
    keys = {r.key for r in back.select("key").distinct().collect()}
    assert keys <= {f"wifi-acdeviceinfo_{i}" for i in range(11)} and len(keys) == 11


def test_merge_statement_shapes():
    ansi = merge_statement("report", "stage", ["hosid", "day"], ["pv"])
    assert ansi.startswith("MERGE INTO report t USING stage s ON t.\"hosid\" = s.\"hosid\" AND t.\"day\" = s.\"day\"")
    assert "UPDATE SET \"pv\" = s.\"pv\"" in ansi
    mysql = merge_statement("report", "stage", ["hosid"], ["pv"], dialect="mysql")
    assert mysql.endswith("ON DUPLICATE KEY UPDATE `pv` = VALUES(`pv`)")


def test_sql_per_micro_batch(spark, sf001):
    messages = read_table(spark, sf001, "portal_messages")
    base = scratch_path(spark, "batch-sql")
    for i in range(2):
        messages.where(F.pmod("msg_id", F.lit(2)) == i).coalesce(1).write.mode("append").parquet(f"{base}/in")
    stream = streams.message_stream(spark, f"{base}/in", messages.schema, max_files_per_trigger=1)
    streams.batch_sql(stream, "SELECT msg_key, count(*) AS n FROM batch GROUP BY msg_key", f"{base}/out", f"{base}/ck")
    out = spark.read.parquet(f"{base}/out")
    assert out.select("batch_id").distinct().count() == 2
    assert out.agg(F.sum("n")).first()[0] == messages.count()
    assert clickstream.PAGEVIEW_TOPIC


def test_cluster_conf_sizes_partitions():
    from gatelog.session import cluster_conf
    conf = cluster_conf(100 * 1024 ** 4, executors=1000, cores_per_executor=8)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    small = cluster_conf(10 * 1024 ** 2, executors=2, cores_per_executor=4)
    assert int(small["spark.sql.shuffle.partitions"]) == 24


def test_cells_to_rows_matches_file_order(spark, sf001, odd_dir):
    """The newest cell wins, where newer means later in the gateway file; checked with a plain Python pass."""
    import os

    import pyarrow.parquet as pq

    from gatelog.plans import table_jobs
    for folder in (sf001, odd_dir):
        rows = pq.read_table(os.path.join(folder, "gateways.parquet")).to_pylist()
        want = {}
        for r in rows:
            cur = want.setdefault(r["gw_id"], {"hospital_id": None, "supplier_id": None, "gw_is_work": None})
            for q in cur:
                if r[q] is not None:
                    cur[q] = str(r[q])
        got = {r.gw_id: {"hospital_id": r.hospital_id, "supplier_id": r.supplier_id, "gw_is_work": r.gw_is_work}
               for r in table_jobs.cells_to_rows(spark, folder).collect()}
        assert got == want
