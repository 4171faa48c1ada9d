"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the beginning of a path.  It covers the host with all
its subdomains.  Turned around (``example.com/en/`` becomes ``com.example /en/``)
a rule is a prefix of the keys that it covers, so it covers an interval of the
sorted keys, and such intervals are nested or apart.  Every rule carries the
stack of rules that are active where it begins.  One sweep over the sorted
rules and keys then gives each key the last rule at or before it; the innermost
rule of that stack which still covers the key decides.

Each URL has one key for each of its host's parent domains that any rule names.
The longest rule among them wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelog.operators.sequences import PART, range_parts

#: (host, beginning of the path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: The verdict on a URL that no rule covers.
DEFAULT = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` with A-Z in lower case, and the path without query and fragment; both empty if there is none."""
    begin = F.instr(url, "://")
    rest = F.coalesce(F.when(begin > 0, F.substr(url, begin + 3)), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def turned(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


def _stacked(rules: DataFrame) -> DataFrame:
    """Rules by key, each with the ``stack`` of all rules whose keys are prefixes of its own, its own included."""
    keyed = rules.select(F.concat_ws(" ", turned(F.col("host")), "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict") \
        .groupBy("key").agg(F.min(F.struct("rule", "verdict")).alias("r")).select("key", "r.rule", "r.verdict")
    begins = keyed.select("key", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("key")), lambda n: F.substr(F.col("key"), F.lit(1), n))).alias("start"))
    outer = keyed.select(F.col("key").alias("start"), F.struct(F.length("key").alias("size"), F.col("key").alias("prefix"), "rule", "verdict").alias("entry"))
    return begins.join(outer, "start").groupBy("key").agg(F.collect_list("entry").alias("stack"))


def rule_of_each(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """The innermost rule (``size``, ``prefix``, ``rule``, ``verdict``) that covers each distinct ``key``, NULL for none."""
    merged = keys.select("key", F.lit(None).cast("array<struct<size:int,prefix:string,rule:string,verdict:string>>").alias("stack"), F.lit(1).alias("is_key")) \
        .unionByName(_stacked(rules).select("key", "stack", F.lit(0).alias("is_key")))
    parts = range_parts(merged, ["key", "is_key"])
    sweep = Window.partitionBy(PART).orderBy("key", "is_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # What is active where a range begins: the last rule of the ranges before it, one row per range.
    ends = parts.groupBy(PART).agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("last"))
    carried = ends.select(PART, F.last("last", ignorenulls=True).over(
        Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    swept = parts.withColumn("active", F.last("stack", ignorenulls=True).over(sweep)).where("is_key = 1").join(carried, PART, "left")
    covering = F.filter(F.coalesce("active", "carried"), lambda r: F.startswith(F.col("key"), r["prefix"]))
    return swept.select("key", F.array_max(covering).alias("found"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT) -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (host and path; NULL for none) and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; of repeated rules the
    verdict that sorts first counts.  A URL that is NULL or has no ``://`` has
    an empty host and path and gets ``default``.  Every row is kept, repeated
    ones too; columns that already have one of the four names are replaced.
    """
    host, path = host_and_path(F.col(url))
    others = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*others, host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels) - n + 1), "."))
    named = parsed.select("host", "path").distinct().withColumn("parent", F.explode(parents)) \
        .join(rules.select(F.col("host").alias("parent")).distinct(), "parent", "left_semi") \
        .withColumn("key", F.concat_ws(" ", turned(F.col("parent")), "path"))
    found = rule_of_each(named.select("key").distinct(), rules)
    best = named.join(found, "key").groupBy("host", "path").agg(F.max(F.struct(
        F.length("found.rule").alias("size"), F.length("parent").alias("host_size"), "found.rule", "found.verdict")).alias("__best"))
    return parsed.join(best, ["host", "path"], "left").select(
        *[F.col(f"`{c}`") for c in parsed.columns], F.col("__best.rule").alias("rule"),
        F.coalesce("__best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: the host and path of its URL, the rule that decides on it and the verdict."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
