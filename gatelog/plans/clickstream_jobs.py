"""Batch jobs over the portal message stream: page views, visits, links and telemetry.

Each job takes ``(spark, data_dir)`` and reads the landed message table (and
the router polls or the gateway and site directories where needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.columns import digits_to_long, local_day
from gatelog.operators import clickstream, telemetry
from gatelog.session import checkpoint_root, scratch_path
from gatelog.sources.tables import read_table
from gatelog.sources.writers import store_partitions, store_text


def _messages(spark, data_dir):
    return read_table(spark, data_dir, "portal_messages")


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.route_messages(_messages(spark, data_dir))


def enrich_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """28-column enriched page views, one per message id."""
    enriched = clickstream.enrich_pageviews(clickstream.pageviews(_messages(spark, data_dir)))
    return enriched.select(*clickstream.ENRICHED_COLUMNS)


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    views = clickstream.pageviews(_messages(spark, data_dir)).select("msg_id", "pid", "url")
    return clickstream.classify_urls(views)


def classify_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    views = clickstream.pageviews(_messages(spark, data_dir)).select("msg_id", "pid", "ua")
    return clickstream.classify_agents(views)


def annotate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry, exit and single-page views; the views are checkpointed, as they are read twice."""
    checkpoint_root(spark)
    return clickstream.annotate_visits(clickstream.timed_pageviews(_messages(spark, data_dir)).checkpoint())


def dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    views = clickstream.timed_pageviews(_messages(spark, data_dir), ("pid", "guuid", "prevPID", "prevTime"))
    return clickstream.dwell_time(views.checkpoint())


def daily_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use of each page per day."""
    checkpoint_root(spark)
    views = clickstream.timed_pageviews(_messages(spark, data_dir), ("pid", "guuid", "prevPID", "prevTime", "url"))
    return clickstream.daily_page_report(views.checkpoint())


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page titles that visitors often open one after another within a visit."""
    return clickstream.frequent_page_sequences(clickstream.timed_pageviews(_messages(spark, data_dir), ("pid", "guuid", "pageTitle")))


def pageview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """32-column warehouse page views with a yyyyMMdd ``day``."""
    checkpoint_root(spark)
    return clickstream.pageview_table(clickstream.pageviews(_messages(spark, data_dir)).checkpoint())


def promote_pageview_day(spark: SparkSession, data_dir: str, day: str = "20251015",
                         table_root: str | None = None) -> DataFrame:
    """Stage one day of enriched page views as text and load it into its partition of the warehouse table.

    Only messages with a copy from that day are de-duplicated and enriched.
    """
    checkpoint_root(spark)
    copies = clickstream.pageviews(_messages(spark, data_dir), dedupe=False)
    of_day = copies.where(F.date_format(local_day(digits_to_long("createTime")), "yyyyMMdd") == day).select("msg_id").distinct()
    views = clickstream.first_delivery(copies.join(of_day, "msg_id", "left_semi")).checkpoint()
    rows = clickstream.pageview_table(views).where(F.col("day") == day).drop("msg_id", "arrival_ts")
    staged = store_text(rows, None, "pageview-staging")
    return store_partitions(staged, table_root, "pageview-table", "day").where(F.col("day") == day)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    views = clickstream.pageviews(_messages(spark, data_dir))
    return clickstream.token_counts(views, "pageTitle", " ")


def normalize_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.normalize_telemetry(read_table(spark, data_dir, "router_responses"))


def publish_telemetry_messages(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Telemetry rows as keyed tab-separated messages, written to a folder with (key, value) columns."""
    messages = telemetry.to_messages(normalize_telemetry(spark, data_dir))
    path = out_path or scratch_path(spark, "telemetry-messages")
    messages.write.parquet(path)
    return spark.read.parquet(path)


def gateway_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.gateway_directory(read_table(spark, data_dir, "gateways"), read_table(spark, data_dir, "sites"))


def device_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.device_metric_points(_messages(spark, data_dir), read_table(spark, data_dir, "gateways"),
                                          read_table(spark, data_dir, "sites"))
