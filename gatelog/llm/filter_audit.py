"""What each text filter removes, depending on the filters that ran before it.

Documents are counted once by part and by which of the filters they fail.  For
n filters that is a table of 2^n cells for each part, whatever the number of
documents.  Shaped as a tensor with one axis of length two for each filter, it
answers every question about any order of the filters: a contraction takes the
documents that pass, that fail, or all of them along each axis.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.session import stored

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
#: What is counted in each cell: documents, good ones and toxic ones.
MEASURES = ("documents", "good", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
DUPLICATE = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """For each filter on single texts, whether the text fails it: too short, repetitive, shouting, or with symbols of markup and code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals > 10 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """(``part``, ``cell``, and a count for each of ``MEASURES``): documents by the filters they fail.

    The cell is a binary number with a digit for each filter, the first filter
    first, 1 for a failure.  The last filter is that for duplicates: of equal
    texts, only the one with the smallest ``doc_id`` passes, a NULL id counting
    as the largest and a repeated row as a copy of the first.  No copies are
    joined: each text passes once, and all of its other rows fail.
    A NULL text counts as empty, a NULL part as the empty string, and documents
    without a label as neither good nor toxic.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    failed = text_failures(text)
    cell = sum((F.when(fails, 2 ** (len(failed) - i)).otherwise(0) for i, fails in enumerate(failed.values())), F.lit(0))
    judged = docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("digest"),
                         F.coalesce(F.col(part), F.lit("")).alias("part"), cell.alias("cell"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = stored(judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged-documents")
    traits = ("part", "cell", "good", "toxic")
    # Each text has one row in the second table, its first document, which moves from failing the last filter to passing it.
    first = marked.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *traits)).alias("first"))
    rows = marked.groupBy(*traits).agg(F.count("*").alias("n")).withColumn("cell", F.col("cell") + 1) \
        .union(first.select([f"first.{t}" for t in traits]).groupBy(*traits).agg(F.count("*").alias("n")).selectExpr(
            "part", "explode(array(struct(cell, n), struct(cell + 1 as cell, -n as n))) as moved", "good", "toxic")
            .select("part", "moved.cell", "good", "toxic", "moved.n"))
    return rows.groupBy("part", "cell").agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                            F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def contract(counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """For each row of ``chosen``, which has ``PASS``, ``FAIL`` or ``ALL`` for each filter, the sum of each measure over the chosen cells."""
    n = counts.ndim - 1
    operands = [counts, list(range(n + 1))]
    for axis in range(n):
        operands += [chosen[:, axis], [n + 1, axis + 1]]
    return np.einsum(*operands, [n + 1, 0], optimize=True)


def audit(counts: np.ndarray, orders: Sequence[Sequence[int]]) -> np.ndarray:
    """``COUNTS`` for each order of the filters and each step of it.

    ``counts`` has an axis for the measures and then one for each filter, with the passing documents first.
    """
    n = counts.ndim - 1
    steps = [(order[:i], order[i]) for order in orders for i in range(n)]

    def total(earlier: tuple[int, int], own: tuple[int, int], later: tuple[int, int]) -> np.ndarray:
        return contract(counts, np.array([[own if f == now else earlier if f in before else later for f in range(n)] for before, now in steps]))

    kept, removed = total(PASS, PASS, ALL)[:, 0], total(PASS, FAIL, ALL)
    failing, only = total(ALL, FAIL, ALL)[:, 0], total(PASS, FAIL, PASS)[:, 0]
    own = np.array([now for _, now in steps])
    shares = np.bincount(own, removed[:, 0], n).astype(np.int64)[own]
    return np.column_stack([kept, removed[:, 0], failing - removed[:, 0], only, removed[:, 1], removed[:, 2], shares])


def interactions(counts: DataFrame, filters: str) -> DataFrame:
    """For each part, order of the filters and step, the ``COUNTS`` of ``audit``; no part, no rows.

    ``counts`` is what ``failure_counts`` returns for these filters, one letter each.
    """
    orders = list(permutations(range(len(filters))))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tensor = np.zeros((len(MEASURES), 2 ** len(filters)), np.int64)
                for cell in row["cells"]:
                    tensor[:, cell["cell"]] = [cell[m] for m in MEASURES]
                found = audit(tensor.reshape(-1, *[2] * len(filters)), orders)
                yield pa.RecordBatch.from_pydict({
                    "part": [row["part"]] * len(found),
                    "filter_order": [name for order in orders for name in ["".join(filters[f] for f in order)] * len(filters)],
                    "step": pa.array(list(range(1, len(filters) + 1)) * len(orders), pa.int32()),
                    **dict(zip(COUNTS, found.T))})

    cells = counts.groupBy("part").agg(F.collect_list(F.struct("cell", *MEASURES)).alias("cells"))  # at most 2^n of a part
    return cells.mapInArrow(tables, f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in COUNTS)}")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters act together on ``documents``, for each language and each order of the filters.

    Documents count as ``kept`` after the step, ``removed`` by it, ``redundant`` if they fail its filter but had gone before,
    and under ``unique_fails`` if they fail no other filter.  ``good_lost`` and ``toxic_lost`` are labelled documents among
    the removed ones, and ``shapley`` is what the filter removes in all orders together.
    """
    counts = failure_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return interactions(counts, "".join(text_failures(F.lit(""))) + DUPLICATE)
