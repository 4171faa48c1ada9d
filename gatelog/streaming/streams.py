"""Structured Streaming jobs over the portal message stream.

Sources: a file folder (or one landed table inside it) of (msg_id, msg_key,
msg_value, arrival_ts) messages, or Kafka with the same columns.  Sinks are
idempotent: every micro-batch writes to a location keyed by its batch id, and
a batch replayed after a failure finds its committed output and skips it.  State (running counts) lives in the query's checkpoint folder, which
must be on shared storage.

Stateful aggregations without a watermark (running counts, per-interval page
view counts) use update mode; the final value of a key is the row from the
highest batch id that touched it.
"""

from __future__ import annotations

import uuid
import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.operators import clickstream, telemetry

MESSAGE_COLUMNS = ["msg_id", "msg_key", "msg_value", "arrival_ts"]


# --------------------------------------------------------------------------
# sources
# --------------------------------------------------------------------------

def message_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Messages landed as files in ``folder`` (optionally only files matching ``file_glob``)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark knows is a folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory()


def kafka_stream(spark: SparkSession, servers: str, topics: str) -> DataFrame:
    """Messages from Kafka topics as (msg_id, msg_key, msg_value, arrival_ts).

    msg_id is a hash of topic, partition and offset, which together name a
    message.  A message that its producer sent twice has two ids.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).load())
    return raw.select(F.xxhash64("topic", "partition", "offset").alias("msg_id"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").alias("arrival_ts"))


# --------------------------------------------------------------------------
# running queries
# --------------------------------------------------------------------------

def run_available(writer, checkpoint: str, trigger: dict | None = None):
    """Start a streaming query with its checkpoint.

    By default it processes everything available now (in as many
    micro-batches as the source allows) and stops.  With ``trigger`` (for
    example ``{"processingTime": "2 seconds"}``) it keeps running and the
    started query is returned.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if trigger:
        return w.trigger(**trigger).start()
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return None


def _committed(spark: SparkSession, folder: str) -> bool:
    jvm = spark._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _rename(spark: SparkSession, old: str, new: str) -> bool:
    """Rename a folder if it exists; whether that was done."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(old).getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(path(old)) and fs.rename(path(old), path(new))


def batch_writer(path: str, fmt: str = "parquet", partition_by: tuple = ()) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch to ``path/batch_id=<id>``.

    A batch replayed after a failure finds its committed output (the
    ``_SUCCESS`` marker) and is skipped, so nothing is written twice.  Each
    attempt is written under a hidden name and renamed when it is complete.
    An incomplete folder that already has the batch's name is renamed to a
    hidden one, which readers ignore; nothing is deleted.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id}"
        if _committed(df.sparkSession, folder):
            return
        attempt = f"{path}/_attempt-{batch_id}-{uuid.uuid4().hex}"
        w = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(attempt)
        _rename(df.sparkSession, folder, f"{path}/_incomplete-{batch_id}-{uuid.uuid4().hex}")
        if not _rename(df.sparkSession, attempt, folder):
            raise OSError(f"could not publish batch {batch_id} as {folder}")
    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Final state of an update-mode output: per key, the row of the highest batch id."""
    out = spark.read.parquet(path)
    values = [c for c in out.columns if c not in keys and c != "batch_id"]
    best = F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
    return out.groupBy(*keys).agg(best).select(*keys, *[F.col("__v").getField(c).alias(c) for c in values])


# --------------------------------------------------------------------------
# stream jobs
# --------------------------------------------------------------------------

def route_stream(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Append routed (msg_id, arrival_ts, topic, n_fields) rows to a Parquet folder."""
    writer = clickstream.route_messages(stream).writeStream.format("parquet").option("path", out_path)
    return run_available(writer, checkpoint, trigger)


def running_counts(stream: DataFrame, out_path: str, checkpoint: str, key: str = "msg_key",
                   trigger: dict | None = None):
    """Running message count per key over the whole stream (state never expires).

    Each batch appends the keys it changed, keyed by batch id; the state
    store in ``checkpoint`` carries the totals across batches and restarts.
    """
    counts = stream.where(F.col(key).isNotNull()).groupBy(key).count()
    return run_available(counts.writeStream.outputMode("update").foreachBatch(batch_writer(out_path)), checkpoint,
                         trigger)


def pageview_counts(stream: DataFrame, out_path: str, checkpoint: str, interval: str = "60 seconds",
                    trigger: dict | None = None, watermark: str | None = None):
    """Valid page-view messages per tumbling arrival interval, emitted as 'path value epoch' lines.

    Update mode: each batch emits the intervals it changed with their new
    totals (a metric store keeps the latest value per timestamp).  On a live
    stream, whose arrival times only move forward, a ``watermark`` (for
    example "10 minutes") lets Spark drop finished intervals from the state;
    leave it unset when replaying files out of arrival order, where it would
    discard rows.
    """
    if watermark:
        stream = stream.withWatermark("arrival_ts", watermark)
    views = clickstream.topic_rows(stream, clickstream.PAGEVIEW_TOPIC, clickstream.PAGEVIEW_FIELDS)
    counts = views.groupBy(F.window("arrival_ts", interval).alias("w")).count().select(
        F.lit("wifi.stat.pv").alias("path"), F.col("count").alias("value"),
        F.unix_seconds(F.col("w.start")).alias("epoch"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(telemetry.plaintext_lines(batch).alias("value"))
        batch_writer(out_path, fmt="text")(lines, batch_id)
    return run_available(counts.writeStream.outputMode("update").foreachBatch(emit), checkpoint, trigger)


def read_metric_lines(spark: SparkSession, path: str) -> DataFrame:
    """(path, value, epoch[, batch_id]) from 'path value epoch' lines (the path may contain spaces)."""
    lines = spark.read.text(path)
    pattern = r"^(.*) (\S*) (\S+)$"
    extra = ["batch_id"] if "batch_id" in lines.columns else []
    return lines.select(F.regexp_extract("value", pattern, 1).alias("path"),
                        F.regexp_extract("value", pattern, 2).alias("value"),
                        F.regexp_extract("value", pattern, 3).cast("bigint").alias("epoch"), *extra)


def pageviews_by_batch(stream: DataFrame, out_path: str, checkpoint: str, host: str = clickstream.PORTAL_HOST,
                       trigger: dict | None = None):
    """Enrich, annotate and time page views inside each micro-batch and write them by day.

    Visits and dwell times are scoped to the batch (no state crosses
    batches); output lands in ``out_path/batch_id=<id>/day=<yyyyMMdd>``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        views = clickstream.pageviews(batch).persist()
        table = clickstream.pageview_table(views, host).drop("msg_id", "arrival_ts")
        batch_writer(out_path, partition_by=("day",))(table, batch_id)
        views.unpersist()
    return run_available(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


class RefreshedTable:
    """A small dimension reloaded when older than ``max_age_s`` (default 24 h), kept cached in between."""

    def __init__(self, loader: Callable[[], DataFrame], max_age_s: float = 86_400.0,
                 clock: Callable[[], float] = time.monotonic):
        self.loader, self.max_age_s, self.clock = loader, max_age_s, clock
        self._df: DataFrame | None = None
        self._loaded_at = 0.0
        self.loads = 0

    def get(self) -> DataFrame:
        now = self.clock()
        if self._df is None or now - self._loaded_at >= self.max_age_s:
            if self._df is not None:
                self._df.unpersist()
            self._df = self.loader().cache()
            self._loaded_at = now
            self.loads += 1
        return self._df


def without_redeliveries(stream: DataFrame, delay: str, id_col: str = "msg_id",
                         ts_col: str = "arrival_ts") -> DataFrame:
    """Drop redelivered copies of a message (same id) that arrive within ``delay`` of each other.

    The ids seen are kept in the query's state until the watermark passes
    them, so the state is bounded by the arrival rate times ``delay``.
    """
    return stream.withWatermark(ts_col, delay).dropDuplicatesWithinWatermark([id_col])


def device_metrics(stream: DataFrame, directory: RefreshedTable, out_path: str, checkpoint: str,
                   trigger: dict | None = None, redelivery_window: str | None = None):
    """Five site-named metric points per telemetry message, as 'path value epoch' text per batch.

    Copies of one message inside a batch count once; with
    ``redelivery_window`` (for example "1 hour") copies arriving in later
    batches within that window are dropped too.
    """
    if redelivery_window:
        stream = without_redeliveries(stream, redelivery_window)
    def handle(batch: DataFrame, batch_id: int) -> None:
        points = telemetry.metric_points(clickstream.telemetry(batch), directory.get())
        lines = points.select(telemetry.plaintext_lines(points).alias("value"))
        batch_writer(out_path, fmt="text")(lines, batch_id)
    return run_available(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def gateway_readings(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Store the hourly gateway readings of each micro-batch, for ``telemetry.site_load`` to report on.

    Readings are kept, not totals, so a message counts in its own hour however
    late it comes, and a copy that arrives in a later batch counts once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_writer(out_path)(telemetry.gateway_readings(batch), batch_id)
    return run_available(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def gateway_reports(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Store the gateway reports of each micro-batch, for ``telemetry.gateway_outages`` to find outages in.

    A late message can split, join or extend outages, so reports are kept, not
    outages; after a restart the stored batches are neither lost nor repeated.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_writer(out_path)(telemetry.gateway_reports(batch), batch_id)
    return run_available(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def batch_token_counts(stream: DataFrame, out_path: str, checkpoint: str, sep: str = " ",
                       trigger: dict | None = None):
    """Word counts of page titles within each micro-batch; no state is carried across batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        views = clickstream.topic_rows(batch, clickstream.PAGEVIEW_TOPIC, clickstream.PAGEVIEW_FIELDS)
        batch_writer(out_path)(clickstream.token_counts(views, "pageTitle", sep), batch_id)
    return run_available(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def batch_sql(stream: DataFrame, sql: str, out_path: str, checkpoint: str, view: str = "batch",
              trigger: dict | None = None):
    """Run a SQL query over each micro-batch (registered as ``view``) and write its result per batch id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView(view)
        batch_writer(out_path)(batch.sparkSession.sql(sql), batch_id)
    return run_available(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


# Reference SQL (DuckDB) of the final state of the counting streams.
RUNNING_COUNTS_BY_KEY_SQL = """
SELECT msg_key, count(*) AS count FROM portal_messages WHERE msg_key IS NOT NULL GROUP BY msg_key"""

STREAM_PAGEVIEW_COUNT_SQL = """
SELECT 'wifi.stat.pv' AS path, count(*) AS value, CAST(floor(epoch(arrival_ts) / 60) * 60 AS BIGINT) AS epoch
FROM portal_messages WHERE contains(msg_key, 'site-sitePVv3') AND len(string_split(msg_value, chr(9))) = 17
GROUP BY 3"""
