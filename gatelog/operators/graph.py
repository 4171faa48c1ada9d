"""Iterative graph jobs: unnormalised PageRank and transitive closure.

Both are loops of joins and aggregations on DataFrames.  Lineage grows with
every iteration, so the working tables are checkpointed to the session's
shared checkpoint folder (reliable checkpoints survive executor loss), and
the loop condition of the closure is a scalar count, never a collect.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.session import checkpoint_root, shuffle_partitions


def page_rank(edges: DataFrame, iterations: int = 10, damping: float = 0.85,
              checkpoint_every: int = 5) -> DataFrame:
    """(page, rank) after ``iterations`` rounds of rank = (1 - d) + d * sum(rank(u) / outdeg(u)).

    Edges are deduplicated; every source starts at 1; a node that receives
    nothing drops out and dangling mass is not redistributed.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = edges.select("src", "dst").distinct()
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    # The edge table is the large side: hash-partition it by source once, so that each round joins
    # it with ranks (hash-partitioned by page by their aggregation) without shuffling the edges again.
    parts = shuffle_partitions(spark)
    weighted = (links.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"))
                .repartition(parts, "src").checkpoint())
    ranks = weighted.select(F.col("src").alias("page")).distinct().withColumn("rank", F.lit(1.0)) \
        .repartition(parts, "page")
    for i in range(iterations):
        contrib = weighted.join(ranks, weighted["src"] == ranks["page"]).select(
            F.col("dst").alias("page"), (F.col("rank") * F.col("w")).alias("c"))
        ranks = (contrib.groupBy("page").agg((F.lit(1.0 - damping) + F.lit(damping) * F.sum("c")).alias("rank"))
                 .repartition(parts, "page"))
        if (i + 1) % checkpoint_every == 0 and i + 1 < iterations:
            ranks = ranks.checkpoint()
    return ranks


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (src, dst) pairs joined by a directed path of one or more edges; cycles give (x, x).

    Semi-naive evaluation: each round extends only the pairs found in the
    previous round by one edge and keeps those not seen before, until there
    are none.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    parts = shuffle_partitions(spark)
    # Edges are joined on their source every round: partition them by source once.
    base = edges.select("src", "dst").distinct().repartition(parts, "src").checkpoint()
    step_edges = base.select(F.col("src").alias("__via"), F.col("dst").alias("__to"))
    closure = base
    delta = base
    for round_no in count(1):
        step = (delta.join(step_edges, delta["dst"] == step_edges["__via"])
                .select(delta["src"].alias("src"), F.col("__to").alias("dst")).distinct())
        seen = closure.select(F.col("src").alias("__s"), F.col("dst").alias("__d"))
        fresh = (step.join(seen, (step["src"] == seen["__s"]) & (step["dst"] == seen["__d"]), "left_anti")
                 .checkpoint())
        if fresh.isEmpty():
            break
        closure = closure.unionByName(fresh)
        if round_no % 4 == 0:
            closure = closure.checkpoint()
        delta = fresh
    return closure


# Reference SQL (DuckDB): closure over gateway moves with a recursive CTE.
TRANSITIVE_CLOSURE_SQL = """
WITH RECURSIVE r AS (
  SELECT device, gwid, lead(gwid) OVER (PARTITION BY device ORDER BY logtime, gwid) AS nxt FROM (
    SELECT upper(trim(usermac)) AS device, logtime, gwid FROM login_flow
    WHERE logtime IS NOT NULL AND usermac IS NOT NULL AND trim(usermac) <> '' AND gwid IS NOT NULL AND trim(gwid) <> '')),
e AS (SELECT DISTINCT gwid AS src, nxt AS dst FROM r WHERE nxt IS NOT NULL AND gwid <> nxt),
c(src, dst) AS (SELECT src, dst FROM e UNION SELECT c.src, e.dst FROM c JOIN e ON c.dst = e.src)
SELECT src, dst FROM c"""


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component): for every node of an edge, the smallest node that undirected edges connect it to.

    Each round links every node's larger neighbours to its smallest one, then
    every node and its smaller neighbours to the smallest of those.  Chains
    shorten at least by half, so the rounds grow with the logarithm of the
    longest chain.  A round is checkpointed; the loop ends when it changes
    nothing.  Edges with a NULL end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.greatest(src, dst), F.least(src, dst)
    links = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst))) \
        .select(a.alias("hi"), b.alias("lo")).distinct().checkpoint()
    nodes = links.select(F.explode(F.array("hi", "lo")).alias("node")).distinct()
    state = None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if summary == state:
            break
        state = summary
        both = links.select("hi", "lo").union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.col("hi"), F.min("lo")).alias("least"))
        large = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(least, "hi")
        links = small.select(F.explode(F.array(F.struct(F.col("hi"), F.col("least").alias("lo")),
                                               F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("e")) \
            .select("e.hi", "e.lo").where("hi != lo").distinct().checkpoint()
    return nodes.join(links.select(F.col("hi").alias("node"), F.col("lo").alias("component")), "node", "left") \
        .select("node", F.coalesce("component", "node").alias("component"))
