"""The nightly load: every landed row goes into a table of its day or is set apart with a reason.

Each source says which of its rows are usable and on which day they belong.
Usable rows replace those of the same days in the source's table; the other
rows are kept as JSON with their source and the reason.  A second run over the
same landed rows gives the same tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelog.functions.columns import digits_to_long, local_day
from gatelog.operators.clickstream import PAGEVIEW_FIELDS, PAGEVIEW_TOPIC, TELEMETRY_FIELDS, TELEMETRY_TOPIC
from gatelog.operators.loginlog import LOGIN_LOG_FIELDS, split_lines
from gatelog.session import scratch_path, stored
from gatelog.sources.tables import project_fields, read_table, split_literal
from gatelog.sources.writers import publish_partitions, read_partitions

#: Tables whose rows only need a time, with the column that has it.
TIMED = {"login_flow": "logtime", "auth_flow": "logtime", "ad_loads": "createtime", "ad_plays": "createtime", "ad_clicks": "createtime"}


def _judged(rows: DataFrame, reason: Column, ms: Column) -> DataFrame:
    """``rows`` with the ``reason`` why one is not usable, or else the ``day`` of its time in epoch ms."""
    return rows.withColumn("reason", reason).withColumn("day", F.when(F.col("reason").isNull(), local_day(ms)))


def judged_lines(lines: DataFrame, exclude_marker: str = "TEST") -> DataFrame:
    """Login lines need 18 fields, a batch that is no test and a time in milliseconds."""
    fields = dict(zip(LOGIN_LOG_FIELDS, project_fields("fields", LOGIN_LOG_FIELDS)))
    time = digits_to_long(F.get("fields", F.lit(LOGIN_LOG_FIELDS.index("login_time"))), 13)
    reason = F.when(F.col("n_fields") != len(fields), "field_count").when(fields["batch_no"].contains(exclude_marker), "test_batch").when(time.isNull(), "bad_time")
    return _judged(split_lines(lines), reason, time)


def judged_messages(messages: DataFrame) -> DataFrame:
    """Messages need a known ``kind``, its number of fields and a time, which both kinds have last; only the first usable copy counts."""
    fields = split_literal("msg_value", "\t")
    kind = F.when(F.col("msg_key").contains(PAGEVIEW_TOPIC) & (F.size("fields") == len(PAGEVIEW_FIELDS)), "pageviews") \
        .when(F.col("msg_key").contains(TELEMETRY_TOPIC) & (F.size("fields") == len(TELEMETRY_FIELDS)), "telemetry")
    time = digits_to_long(F.element_at("fields", -1))
    rows = messages.withColumn("fields", fields).withColumn("kind", kind).withColumn("time", F.when(F.col("kind").isNotNull(), time))
    copy = F.row_number().over(Window.partitionBy("msg_id", "kind", F.col("time").isNull()).orderBy("arrival_ts", "msg_value"))
    reason = F.when(F.col("kind").isNull(), "unknown_message").when(F.col("time").isNull(), "bad_time").when(copy > 1, "repeated_message")
    return _judged(rows, reason, F.col("time") * F.when(F.col("kind") == "telemetry", 1000).otherwise(1))


def landed_rows(spark: SparkSession, data_dir: str) -> Iterator[tuple[str, str, DataFrame, list[str], list[Column | str]]]:
    """(source, table, judged rows, landed columns, columns of the warehouse table) for each warehouse table."""
    for source, time in TIMED.items():
        rows = read_table(spark, data_dir, source)
        yield source, source, _judged(rows, F.when(F.col(time).isNull(), "no_time"), F.col(time)), rows.columns, rows.columns
    yield "login_log", "login_log", judged_lines(read_table(spark, data_dir, "login_log")), ["line"], project_fields("fields", LOGIN_LOG_FIELDS)
    messages = read_table(spark, data_dir, "portal_messages")
    judged = stored(judged_messages(messages), "judged-messages")
    for kind, fields in (("pageviews", PAGEVIEW_FIELDS), ("telemetry", TELEMETRY_FIELDS)):
        rows = judged.where((F.col("kind") == kind) | (F.lit(kind == "pageviews") & F.col("kind").isNull()))  # unknown ones once
        yield "portal_messages", kind, rows, messages.columns, ["msg_id", "arrival_ts", *project_fields("fields", fields)]


def nightly_warehouse_load(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Load all landed logs into day tables below ``table_root`` and account for every row.

    Returns (source, day, row_count) with the rows loaded for each day, and a
    row without day for those of a source that were set apart in ``rejected``.
    """
    root = table_root or scratch_path(spark, "warehouse")
    tables = list(landed_rows(spark, data_dir))

    def load(table: str, rows: DataFrame, key: str) -> DataFrame:
        """Replace the partitions that ``rows`` has and return what they hold now."""
        touched = publish_partitions(rows, f"{root}/{table}", key)
        return read_partitions(spark, f"{root}/{table}", key).where(F.col(key).cast("string").isin(touched)) if touched else rows.where("false")

    def counted(source: str, table: str, rows: DataFrame, landed: list[str], columns: list[Column | str]) -> DataFrame:
        loaded = load(table, rows.where("reason IS NULL").select(*columns, "day"), "day")
        return loaded.groupBy("day").count().select(F.lit(source).alias("source"), F.col("day").cast("date"), "count")

    apart = reduce(DataFrame.union, [rows.where("reason IS NOT NULL").select(F.to_json(F.struct(*landed)).alias("row"), "reason", F.lit(source).alias("source"))
                                     for source, _, rows, landed, _ in tables])
    with ThreadPoolExecutor(len(tables) + 1) as pool:  # tables of their own, so their jobs can run side by side
        rejected = pool.submit(load, "rejected", apart, "source")
        counts = list(pool.map(lambda table: counted(*table), tables))
        counts.append(rejected.result().groupBy("source").count().select("source", F.lit(None).cast("date").alias("day"), "count"))
    return reduce(DataFrame.union, counts).groupBy("source", "day").agg(F.sum("count").alias("row_count"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables registered under their names.
# --------------------------------------------------------------------------

_MESSAGE_DAYS = """SELECT arg_min(time, (arrival_ts, msg_value)) AS t FROM (
    SELECT msg_id, arrival_ts, msg_value, {scale} * TRY_CAST(trim(string_split(msg_value, chr(9))[{n}]) AS BIGINT) AS time FROM portal_messages
    WHERE contains(msg_key, '{topic}') AND len(string_split(msg_value, chr(9))) = {n} AND regexp_full_match(trim(string_split(msg_value, chr(9))[{n}]), '[0-9]+'))
  WHERE time IS NOT NULL GROUP BY msg_id"""

NIGHTLY_WAREHOUSE_LOAD_SQL = f"""
WITH l AS (SELECT string_split(line, chr(9)) AS f FROM login_log),
u AS ({" UNION ALL ".join(f"SELECT '{source}' AS source, {time} AS t FROM {source} WHERE {time} IS NOT NULL" for source, time in TIMED.items())}
  UNION ALL SELECT 'login_log', CAST(trim(f[6]) AS BIGINT) FROM l WHERE len(f) = 18 AND NOT contains(f[16], 'TEST') AND regexp_full_match(trim(f[6]), '[0-9]{{13}}')
  UNION ALL SELECT 'portal_messages', t FROM ({_MESSAGE_DAYS.format(scale=1, n=17, topic=PAGEVIEW_TOPIC)})
  UNION ALL SELECT 'portal_messages', t FROM ({_MESSAGE_DAYS.format(scale=1000, n=21, topic=TELEMETRY_TOPIC)})),
a AS ({" UNION ALL ".join(f"SELECT '{source}' AS source, count(*) AS n FROM {source}" for source in [*TIMED, "login_log", "portal_messages"])})
SELECT source, DATE '1970-01-01' + CAST(floor((t + 28800000) / 86400000) AS INTEGER) AS day, count(*) AS row_count FROM u GROUP BY 1, 2
UNION ALL SELECT source, NULL, n - (SELECT count(*) FROM u WHERE u.source = a.source) FROM a WHERE n > (SELECT count(*) FROM u WHERE u.source = a.source)"""
