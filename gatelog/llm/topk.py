"""Exact nearest vectors by inner product with the threshold algorithm.

The vectors are cut into blocks.  In a block, every dimension has a list of the
vectors sorted by their value in it.  For a query, all lists are read downwards
from the end that scores high, some rows at a time, and every vector met for
the first time is scored in full.  No vector further down can score more than
the sum of the lists' next values, so the search stops once that bound is below
the k-th best score.  The best of all blocks are merged.

Queries are cut into blocks as well, so a task holds one block of each whatever
the number of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors and queries in a block, on average.
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 4_096
#: Rows read from each list at a time.
STEP = 64


def threshold_search(ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The (score, id) of the ``k`` vectors with the highest inner product, ties to smaller ids, without ``own``.

    ``lists[d]`` has the positions of ``vectors`` sorted by their value in
    dimension ``d``, upwards.
    """
    used = np.flatnonzero(query)
    down = query[used] > 0
    seen = ids == own
    best: list[tuple[int, int]] = []
    for at in range(0, len(ids), STEP):
        upto = min(at + STEP, len(ids))
        rows = np.concatenate([lists[used[down], len(ids) - upto:len(ids) - at].ravel(), lists[used[~down], at:upto].ravel()]) \
            if len(used) else np.arange(len(ids))
        new = np.unique(rows[~seen[rows]])
        seen[new] = True
        scores = vectors[new] @ query
        if len(scores) > 4 * k:
            top = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            new, scores = new[top], scores[top]
        best = sorted([*best, *zip(scores.tolist(), ids[new].tolist())], key=lambda s: (-s[0], s[1]))[:k]
        if upto == len(ids) or not len(used):
            break
        edge = np.where(down, lists[used, len(ids) - upto - 1], lists[used, upto])
        if len(best) == k and vectors[edge, used] @ query[used] < best[-1][0]:
            break
    return [(int(score), i) for score, i in best]


def _number(values: np.ndarray) -> type:
    """Floating point is faster and exact while all sums stay below 2**53."""
    return np.float64 if float(np.abs(values.astype(float)).max(initial=0)) ** 2 * values.shape[1] < 2 ** 53 else np.int64


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` highest inner products of each query.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers.  A
    query does not find rows with its own id.  Ties go to the smaller id, and
    ranks begin at 1.  Only vectors of a query's own length are compared.  Rows
    with a NULL id or vector take no part; of repeated ids the smallest vector counts.
    """
    def once(df: DataFrame) -> DataFrame:
        return df.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))

    queries, vectors = once(queries), once(vectors)
    n_queries, n_vectors = (max(1, -(-df.count() // size)) for df, size in ((queries, QUERY_BLOCK), (vectors, VECTOR_BLOCK)))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn("length", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    def search(asked: pa.Table, known: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, int]] = []
        if len(asked) and len(known):
            values, wanted = (np.stack(t["vector"].to_numpy()) for t in (known, asked))
            kind = np.float64 if _number(values) is _number(wanted) is np.float64 else np.int64
            ids, values, wanted = known["vec_id"].to_numpy(), values.astype(kind), wanted.astype(kind)
            lists = np.argsort(values, axis=0, kind="stable").T.astype(np.int32)
            for own, query in zip(asked["vec_id"].to_pylist(), wanted):
                rows += [(own, i, score) for score, i in threshold_search(ids, values, lists, query, own, k)]
        return pa.table({name: pa.array([r[n] for r in rows], pa.int64()) for n, name in enumerate(("query_id", "vec_id", "score"))})

    block = ["length", "query_block", "vector_block"]
    found = dealt(queries, "query_block", n_queries, "vector_block", n_vectors).groupBy(*block).cogroup(
        dealt(vectors, "vector_block", n_vectors, "query_block", n_queries).groupBy(*block)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 100, scale: int = 1024, k: int = 10) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, on components in whole 1024ths."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    return top_k(rows.where(F.col("vec_id") % every == 0), rows, k)
