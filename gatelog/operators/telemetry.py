"""Gateway telemetry: vendor JSON polls to 21-column rows, message publishing and metric points.

Two router vendors report the same fields, one in snake_case and one in
camelCase.  Bodies are parsed with ``from_json`` into ``map<string,string>``
items, which keeps every value as the text of its JSON token, and the vendor
picks the key spelling.  The gateway-to-site directory is a small fixed
dimension, reduced to one name per gateway before it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelog.functions.columns import digits_to_long, slug
from gatelog.operators.clickstream import TELEMETRY_FIELDS, TELEMETRY_TOPIC, first_delivery, telemetry
from gatelog.operators.sequences import previous_values, running_totals
from gatelog.sources.writers import delimited_value

# Output column -> (snake_case key, camelCase key) of the poll's data items.
POLL_FIELDS = [
    ("wanip", "wan_ip", "wanIp"), ("status", "status", "status"), ("apTotal", "ap_count", "apCount"),
    ("apOnlineQty", "ap_online_count", "apOnlineCount"), ("apOfflineQty", "ap_offline_count", "apOfflineCount"),
    ("userOnlineQty", "online_user_count", "onlineUserCount"),
    ("userDetectedQty", "feel_user_count", "feelUserCount"), ("cpu", "cpu_used", "cpuUsed"),
    ("ram", "memory_used", "memoryUsed"), ("onlineTime", "starttime_long", "starttimeLong"),
    ("heartbeat", "heatbreak_time", "heatbreakTime"), ("upflow", "total_up", "totalUp"),
    ("downflow", "total_down", "totalDown"), ("upspeed", "up_speed", "upSpeed"),
    ("downspeed", "down_speed", "downSpeed"), ("totalBandwidth", "total_wideband", "totalWideband"),
    ("usedBandwidth", "wideband_perused", "widebandPerused"),
]
CAMEL_VENDORS = ("zenith",)
METRICS = [("users", "userOnlineQty"), ("upflow", "upflow"), ("downflow", "downflow"),
           ("upspeed", "upspeed"), ("downspeed", "downspeed")]
MESSAGE_BUCKETS = 11


EXPONENT = r"^-?[0-9]\.[0-9]+E-?[0-9]+$"


def _plain(text: Column, value: Column) -> Column:
    """A number in exponent form, as the JSON reader gives large and small ones, written out in digits; a string stays as it is."""
    digits = F.regexp_replace(F.format_string("%.330f", text.try_cast("double")), r"\.?0+$", "")
    return F.when(text.rlike(EXPONENT) & (F.schema_of_variant(value) != "STRING"), digits).otherwise(text)


def _items(item: str) -> Column:
    """The data items of each body, each a map from strings to ``item``; a body is a field of a larger document, whose last
    field is only reached if nothing follows the body's own end."""
    parsed = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit(',"complete":true}')),
                         f"body struct<errmsg string, data array<map<string,{item}>>>, complete boolean")
    return F.when(parsed["complete"] & (parsed["body"]["errmsg"] == "success"), parsed["body"]["data"])


def normalize_telemetry(responses: DataFrame, camel_vendors=CAMEL_VENDORS,
                        overrides: DataFrame | None = None) -> DataFrame:
    """One 21-column telemetry row per data item of each successful poll; invalid JSON gives nothing.

    Bodies with text like a number in exponent form are parsed again, to see which of these are strings.

    ``overrides`` (gwid, userOnlineQty) replaces the reported online-user count
    of listed gateways, for gateways whose own counter is known to be wrong.
    """
    parsed = responses.select("vendor", "fetched_at", "body", _items("string").alias("texts"))
    unclear = F.exists(F.flatten(F.transform("texts", F.map_values)), lambda v: v.rlike(EXPONENT))
    items = parsed.withColumn("values", F.when(unclear, _items("variant"))).select(
        "vendor", "fetched_at", F.posexplode("texts").alias("i", "d"), "values").withColumn("v", F.get("values", F.col("i")))
    camel = F.col("vendor").isin(list(camel_vendors))
    cols = [F.col("vendor").alias("supplier"), F.col("d").getItem("gwid").alias("acid"), F.lit("").alias("hosid")]
    for out, snake, camel_key in POLL_FIELDS:
        key = F.when(camel, F.lit(camel_key)).otherwise(F.lit(snake))
        cols.append(_plain(F.col("d")[key], F.col("v")[key]).alias(out))
    cols.append(F.unix_seconds("fetched_at").alias("recordTime"))
    rows = items.select(*cols)
    if overrides is None:
        return rows
    o = overrides.select(F.col("gwid").alias("__gw"), F.col("userOnlineQty").cast("string").alias("__users"))
    j = rows.join(o, rows["acid"] == o["__gw"], "left")
    return j.withColumn("userOnlineQty", F.coalesce("__users", "userOnlineQty")).select(*rows.columns)


def to_messages(rows: DataFrame, topic: str = TELEMETRY_TOPIC, buckets: int = MESSAGE_BUCKETS,
                columns=TELEMETRY_FIELDS) -> DataFrame:
    """(key, value): tab-joined columns (NULL as '') keyed by topic and a hash bucket of the value.

    The salted key spreads messages over ``buckets`` partitions of the
    message bus instead of one.
    """
    value = delimited_value(rows, "\t", list(columns))
    return rows.select(
        F.concat(F.lit(topic + "_"), F.pmod(F.xxhash64(value), F.lit(buckets)).cast("string")).alias("key"),
        value.alias("value"))


def write_messages(messages: DataFrame, fmt: str = "parquet", path: str | None = None,
                   servers: str | None = None, topic: str | None = None) -> None:
    """Publish (key, value) messages to Kafka (``fmt='kafka'``) or to a file folder with the same columns."""
    if fmt == "kafka":
        (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value").write
         .format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    else:
        messages.select("key", "value").write.mode("append").format(fmt).save(path)


def gateway_directory(gateways: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct (gw_id, hospital_id, site_slug) of gateways whose site has a romanised name."""
    named = sites.where(F.col("name_latin").isNotNull()).select("hospital_id", slug("name_latin").alias("site_slug"))
    return gateways.select("gw_id", "hospital_id").join(named, "hospital_id").select(
        "gw_id", "hospital_id", "site_slug").distinct()


def gateway_names(directory: DataFrame) -> DataFrame:
    """One name per gateway: the largest slug in string order."""
    return directory.groupBy("gw_id").agg(F.max("site_slug").alias("site_slug"))


def metric_points(rows: DataFrame, names: DataFrame, prefix: str = "wifi.stat") -> DataFrame:
    """Five (path, value, epoch) points per telemetry row named by its gateway's site (or the gateway id)."""
    timed = rows.withColumn("__epoch", digits_to_long("recordTime")).where(F.col("__epoch").isNotNull())
    j = timed.join(names, timed["acid"] == names["gw_id"], "left")
    name = F.coalesce(F.col("site_slug"), F.col("acid"))
    points = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(src).alias("value")) for m, src in METRICS])
    exploded = j.select(name.alias("__name"), "__epoch", F.inline(points))
    return exploded.select(F.concat_ws(".", F.lit(prefix), "__name", "metric").alias("path"),
                           F.col("value"), F.col("__epoch").alias("epoch"))


def device_metric_points(messages: DataFrame, gateways: DataFrame, sites: DataFrame) -> DataFrame:
    """Metric points of deduplicated telemetry messages."""
    return metric_points(telemetry(messages), gateway_names(gateway_directory(gateways, sites)))


def plaintext_lines(points: DataFrame) -> Column:
    """'path value epoch' lines of the plaintext metric protocol."""
    return F.concat_ws(" ", F.col("path"), F.col("value").cast("string"), F.col("epoch").cast("string"))


def gateway_readings(messages: DataFrame) -> DataFrame:
    """(msg_id, arrival_ts, acid, hour, users) of telemetry messages with a record time, one per message id.

    ``hour`` is the epoch second at which the hour of the record time starts;
    ``users`` is NULL if it is not a number.
    """
    at = digits_to_long("recordTime")
    rows = telemetry(messages, dedupe=False).where(at.isNotNull())
    return first_delivery(rows.select("msg_id", "arrival_ts", "acid", (at - at % 3600).alias("hour"),
                                      digits_to_long("userOnlineQty").alias("users")))


def site_load(readings: DataFrame, names: DataFrame) -> DataFrame:
    """Gateways, messages and users per site and hour; gateways without a named site stand for themselves."""
    named = first_delivery(readings).join(names, F.col("acid") == F.col("gw_id"), "left")
    return named.groupBy(F.coalesce("site_slug", "acid").alias("name"), "hour").agg(
        F.count_distinct("acid").alias("gateways"), F.count("*").alias("messages"),
        F.max("users").alias("users_peak"), F.avg("users").alias("users_mean"))


def gateway_reports(messages: DataFrame) -> DataFrame:
    """(msg_id, arrival_ts, acid, at, down) of telemetry messages with a record time ``at`` in epoch seconds, one per message id."""
    at = digits_to_long("recordTime")
    rows = telemetry(messages, dedupe=False).where(at.isNotNull())
    return first_delivery(rows.select("msg_id", "arrival_ts", "acid", at.alias("at"), F.coalesce(F.col("status") == "0", F.lit(False)).alias("down")))


def gateway_outages(reports: DataFrame, names: DataFrame) -> DataFrame:
    """(acid, name, started, ended, reports): the longest runs of successive reports in which a gateway is down.

    ``ended`` is the time of the first report after the run, NULL while there is
    none.  Messages of a gateway with the same time are one report, which is
    down if any of them is.  Neither the report before nor the number of a run
    needs all reports of a gateway in one task.
    """
    moments = first_delivery(reports).groupBy("acid", "at").agg(F.max("down").cast("int").alias("down"))
    steps = previous_values(moments, ["acid"], ["at"], ["down"], 86_400).withColumn("was_down", F.coalesce("prev_down", F.lit(0)))
    # Only reports in an outage and those that end one matter from here on.
    marked = steps.where("down = 1 OR was_down = 1").withColumn("starts", F.col("down") * (1 - F.col("was_down")))
    runs = running_totals(marked, ["acid"], ["at"], "starts", name="run").groupBy("acid", "run").agg(
        F.min(F.when(F.col("down") == 1, F.col("at"))).alias("started"), F.min(F.when(F.col("down") == 0, F.col("at"))).alias("ended"), F.sum("down").alias("reports"))
    return runs.join(names, F.col("acid") == F.col("gw_id"), "left").select("acid", F.coalesce("site_slug", "acid").alias("name"), "started", "ended", "reports")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables registered under their names.
# --------------------------------------------------------------------------

_ITEMS = """(SELECT vendor, fetched_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS d
  FROM router_responses WHERE json_valid(body) AND json_extract_string(body, '$.errmsg') = 'success')"""

NORMALIZE_TELEMETRY_SQL = ("SELECT vendor AS supplier, json_extract_string(d, '$.gwid') AS acid, '' AS hosid, "
                           + ", ".join(
                               f"CASE WHEN vendor = 'zenith' THEN json_extract_string(d, '$.{c}') "
                               f"ELSE json_extract_string(d, '$.{s}') END AS {o}" for o, s, c in POLL_FIELDS)
                           + f", CAST(floor(epoch(fetched_at)) AS BIGINT) AS recordTime FROM {_ITEMS}")

GATEWAY_DIRECTORY_SQL = """
SELECT DISTINCT g.gw_id, g.hospital_id, regexp_replace(s.name_latin, '[^a-zA-Z0-9 ]', '-', 'g') AS site_slug
FROM gateways g JOIN sites s ON s.hospital_id = g.hospital_id WHERE s.name_latin IS NOT NULL"""

DEVICE_METRIC_POINTS_SQL = """
WITH t AS (SELECT msg_id, arg_min(string_split(msg_value, chr(9)), (arrival_ts, msg_key, msg_value)) AS f
           FROM portal_messages WHERE contains(msg_key, 'wifi-acdeviceinfo')
             AND len(string_split(msg_value, chr(9))) = 21 GROUP BY msg_id),
n AS (SELECT g.gw_id, max(regexp_replace(s.name_latin, '[^a-zA-Z0-9 ]', '-', 'g')) AS slug
      FROM gateways g JOIN sites s ON s.hospital_id = g.hospital_id WHERE s.name_latin IS NOT NULL GROUP BY 1),
r AS (SELECT coalesce(n.slug, f[2]) AS name, CAST(trim(f[21]) AS BIGINT) AS epoch, f FROM t LEFT JOIN n ON n.gw_id = f[2]
      WHERE regexp_full_match(trim(f[21]), '[0-9]+'))
SELECT 'wifi.stat.' || name || '.' || m AS path, v AS value, epoch FROM (
  SELECT name, epoch, 'users' AS m, f[9] AS v FROM r UNION ALL SELECT name, epoch, 'upflow', f[15] FROM r
  UNION ALL SELECT name, epoch, 'downflow', f[16] FROM r UNION ALL SELECT name, epoch, 'upspeed', f[17] FROM r
  UNION ALL SELECT name, epoch, 'downspeed', f[18] FROM r)"""

STREAM_SITE_LOAD_SQL = """
WITH t AS (SELECT msg_id, arg_min(f, (arrival_ts, f)) AS f FROM (SELECT *, string_split(msg_value, chr(9)) AS f FROM portal_messages)
  WHERE contains(msg_key, 'wifi-acdeviceinfo') AND len(f) = 21 AND regexp_full_match(f[21], '[0-9]+') GROUP BY msg_id),
n AS (SELECT g.gw_id, max(regexp_replace(s.name_latin, '[^a-zA-Z0-9 ]', '-', 'g')) AS slug
  FROM gateways g JOIN sites s ON s.hospital_id = g.hospital_id WHERE s.name_latin IS NOT NULL GROUP BY 1),
r AS (SELECT coalesce(slug, f[2]) AS name, CAST(f[21] AS BIGINT) // 3600 * 3600 AS hour, f[2] AS acid,
  CASE WHEN regexp_full_match(f[9], '[0-9]+') THEN CAST(f[9] AS BIGINT) END AS users FROM t LEFT JOIN n ON gw_id = f[2])
SELECT name, hour, count(DISTINCT acid) AS gateways, count(*) AS messages, max(users) AS users_peak, avg(users) AS users_mean
FROM r GROUP BY 1, 2"""

STREAM_GATEWAY_OUTAGES_SQL = """
WITH t AS (SELECT msg_id, arg_min(f, (arrival_ts, f)) AS f FROM (SELECT *, string_split(msg_value, chr(9)) AS f FROM portal_messages)
  WHERE contains(msg_key, 'wifi-acdeviceinfo') AND len(f) = 21 AND regexp_full_match(f[21], '[0-9]+') GROUP BY msg_id),
n AS (SELECT g.gw_id, max(regexp_replace(s.name_latin, '[^a-zA-Z0-9 ]', '-', 'g')) AS slug
  FROM gateways g JOIN sites s ON s.hospital_id = g.hospital_id WHERE s.name_latin IS NOT NULL GROUP BY 1),
r AS (SELECT f[2] AS acid, CAST(f[21] AS BIGINT) AS moment, bool_or(f[5] = '0') AS down FROM t GROUP BY 1, 2),
o AS (SELECT *, lead(moment) OVER (PARTITION BY acid ORDER BY moment) AS following,
        row_number() OVER (PARTITION BY acid ORDER BY moment) - row_number() OVER (PARTITION BY acid, down ORDER BY moment) AS run FROM r)
SELECT acid, coalesce(any_value(slug), acid) AS name, min(moment) AS started, nullif(arg_max(coalesce(following, -1), moment), -1) AS ended, count(*) AS reports
FROM o LEFT JOIN n ON gw_id = acid WHERE down GROUP BY acid, run"""
