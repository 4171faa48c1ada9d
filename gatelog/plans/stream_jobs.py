"""Streaming jobs replayed over the landed message table.

Each job reads the folder's ``portal_messages`` table as a file stream,
processes everything available in micro-batches, writes to the session's
shared checkpoint folder and returns the final result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.operators import telemetry
from gatelog.session import scratch_path
from gatelog.sources.tables import read_table, table_path
from gatelog.streaming import streams


def messages(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed message table of ``data_dir``, one file or a folder of files, as a stream."""
    path = table_path(data_dir, "portal_messages")
    schema = spark.read.parquet(path).schema
    if streams.is_folder(spark, path):
        return streams.message_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return streams.message_stream(spark, data_dir.rstrip("/"), schema, "portal_messages.parquet",
                                  max_files_per_trigger)


def _paths(spark, name):
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def route_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "route-messages")
    streams.route_stream(messages(spark, data_dir), out, ck)
    return spark.read.parquet(out)


def running_counts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "running-counts")
    streams.running_counts(messages(spark, data_dir), out, ck)
    return streams.latest_per_key(spark, out, ["msg_key"])


def stream_pageview_count(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "pageview-count")
    streams.pageview_counts(messages(spark, data_dir), out, ck)
    points = streams.read_metric_lines(spark, out).withColumn("value", F.col("value").cast("bigint"))
    latest = points.groupBy("epoch").agg(F.max_by(F.struct("path", "value"), "batch_id").alias("v"))
    return latest.select("v.path", "v.value", "epoch")


def stream_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "stream-pageviews")
    streams.pageviews_by_batch(messages(spark, data_dir), out, ck)
    return spark.read.parquet(out)


def _gateway_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.gateway_names(telemetry.gateway_directory(
        read_table(spark, data_dir, "gateways"), read_table(spark, data_dir, "sites")))


def stream_site_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly load of each site's gateways, late messages included."""
    out, ck = _paths(spark, "gateway-readings")
    streams.gateway_readings(messages(spark, data_dir), out, ck)
    return telemetry.site_load(spark.read.parquet(out).drop("batch_id"), _gateway_names(spark, data_dir))


def stream_gateway_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gateway's outages with start, end and site, late messages included."""
    out, ck = _paths(spark, "gateway-reports")
    streams.gateway_reports(messages(spark, data_dir), out, ck)
    return telemetry.gateway_outages(spark.read.parquet(out).drop("batch_id"), _gateway_names(spark, data_dir))


def stream_device_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "device-metrics")
    directory = streams.RefreshedTable(lambda: _gateway_names(spark, data_dir))
    streams.device_metrics(messages(spark, data_dir), directory, out, ck)
    return streams.read_metric_lines(spark, out).select("path", "value", "epoch")


def stream_batch_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "batch-token-counts")
    streams.batch_token_counts(messages(spark, data_dir), out, ck)
    return spark.read.parquet(out)
