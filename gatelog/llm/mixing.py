"""Interleaving of sources so that every beginning of the corpus has the target mix.

The documents of a source are put in random order and cut into blocks of equal
size.  Slots take one block each.  Sources progress by their exact weights on a
common clock: with target weight w, block n of a source (from 1) may not come
before time (n - 1) / w and is due by n / w.  Of the blocks that may come, the
one due first does.  A source that runs out leaves its share to the others.

The schedule is cut into spans of slots.  How many blocks of each source come
before a span follows from the weights by the same rule, so no error is carried
along, and the spans are worked out independently on the executors.  At any time
each source has had its share of all slots, give or take less than one block
within a single span and less than two beyond.  Only one row per source reaches
the driver, and it makes at most ``SPANS`` spans.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.operators.sequences import running_totals

#: Characters in a block.
BLOCK = 65_536
#: Slots in a span, at least, and the most spans of a schedule.
SPAN, SPANS = 65_536, 1000
#: Differences that are rounding errors of the clock.
TINY = 1e-9


class Clock:
    """The time at which a number of slots is full, if every source gives by its weight until it has no block left."""

    def __init__(self, blocks: np.ndarray, weights: np.ndarray):
        ends = blocks / weights
        order = np.argsort(ends, kind="stable")
        rate = np.cumsum(weights[order][::-1])[::-1]
        self.times = np.concatenate(([0.0], ends[order]))
        self.full = np.concatenate(([0.0], np.cumsum(np.diff(self.times) * rate)))
        self.full *= blocks.sum() / self.full[-1]

    def at(self, slots: np.ndarray | int) -> np.ndarray:
        return np.interp(slots, self.full, self.times)


def spans(blocks: np.ndarray, weights: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first slot, blocks of each source before the span, blocks before its end) of all spans.

    Blocks that are due by the end of a span are in it; what room is left goes to those due next.
    """
    clock, total = Clock(blocks, weights), int(blocks.sum())
    before = np.zeros(len(blocks), np.int64)
    for begin in range(0, total, length):
        end = min(total, begin + length)
        share = np.minimum(clock.at(end) * weights, blocks)
        after = np.maximum(before, np.floor(share + TINY * (1 + share)).astype(np.int64)) if end < total else blocks.astype(np.int64)
        more = np.flatnonzero(after < blocks)
        late = after[more] >= share[more]
        after[more[np.lexsort(((after[more] + 1) / weights[more], late))[:end - int(after.sum())]]] += 1
        yield begin, before, after
        before = after


def span_slots(clock: Clock, weights: np.ndarray, begin: int, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The source and the block number of each slot of a span: the block due first among those that may come."""
    length = int((after - before).sum())
    times = clock.at(np.arange(begin + 1, begin + length + 1)).tolist()
    rate, block, stop = weights.tolist(), before.tolist(), after.tolist()
    waiting = [(block[s] / rate[s], s) for s in np.flatnonzero(after > before).tolist()]
    heapq.heapify(waiting)
    ready: list[tuple[float, int]] = []
    sources, numbers = np.empty(length, np.int64), np.empty(length, np.int64)
    for slot, time in enumerate(times):
        while waiting and (waiting[0][0] < time * (1 - TINY) or not ready):
            s = heapq.heappop(waiting)[1]
            heapq.heappush(ready, ((block[s] + 1) / rate[s], s))
        s = heapq.heappop(ready)[1]
        sources[slot], numbers[slot] = s, block[s]
        block[s] += 1
        if block[s] < stop[s]:
            heapq.heappush(waiting, (block[s] / rate[s], s))
    return sources, numbers


def schedule(spark: SparkSession, blocks: dict[str, int], weights: dict[str, float], length: int | None = None) -> DataFrame:
    """(``name``, ``block``, ``slot``) for every block of every source."""
    names = list(blocks)
    counts, rates = np.array([blocks[s] for s in names], np.int64), np.array([weights[s] for s in names], float)
    rates = rates / rates.sum() if names else rates
    length = length or max(SPAN, -(-int(counts.sum()) // SPANS))
    rows = [(begin, before.tolist(), after.tolist()) for begin, before, after in spans(counts, rates, length)] if names else []

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clock = Clock(counts, rates)
        for batch in batches:
            for row in batch.to_pylist():
                sources, numbers = span_slots(clock, rates, row["begin"], np.array(row["before"]), np.array(row["after"]))
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()).take(pa.array(sources)), pa.array(numbers),
                                                  pa.array(np.arange(len(numbers)) + row["begin"])], ["name", "block", "slot"])

    table = spark.createDataFrame(rows, "begin long, before array<long>, after array<long>")
    return table.repartition(max(1, len(rows)), "begin").mapInArrow(dealt, "name string, block long, slot long")


def with_slots(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", text: str = "text",
               doc_id: str = "doc_id", chars: Column | None = None, block: int = BLOCK, smoothing: float = 0.5, seed: int = 0) -> DataFrame:
    """``docs`` with ``slot`` and ``offset``; sorted by both, every beginning has the target mix.

    ``weights`` gives the target weight of each source.  Without it, a source
    weighs its size to the power of ``smoothing``, which lifts small sources.
    Sources that ``weights`` leaves out weigh as much as its smallest.  A NULL
    source is one of its own, the same as an empty name.  ``chars`` gives the
    size of a document if it isn't the length of ``text``.  ``offset`` is the
    number of characters of the source before the document, which is in the
    block where it begins; a longer one takes the time of the blocks that it
    fills.  Every row is kept, repeated ones and those with NULL or empty texts
    too.  Columns already called ``slot`` or ``offset`` are replaced.
    """
    name, size, order, total = "__source", "__size", "__order", "__total"
    rows = docs.drop("slot", "offset").withColumns({
        name: F.coalesce(F.col(source).cast("string"), F.lit("")), size: F.coalesce(F.length(text) if chars is None else chars, F.lit(0)).cast("long"),
        order: F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))})
    placed = running_totals(rows, [name], [order], size, name=total).withColumn("offset", F.col(total) - F.col(size)) \
        .withColumn("__block", F.floor(F.col("offset") / block))
    sizes = {r[0]: r[1] for r in rows.groupBy(name).agg(F.sum(size)).collect()}
    least = min((w for w in (weights or {}).values() if w > 0), default=1.0)
    target = {s: (weights.get(s) or least) if weights else max(1, n) ** smoothing for s, n in sizes.items()}
    plan = schedule(docs.sparkSession, {s: n // block + 1 for s, n in sizes.items()}, target) \
        .select(F.col("name").alias("__name"), F.col("block").alias("__number"), F.col("slot").alias("__slot"))
    own = [c for c in docs.columns if c.lower() not in ("slot", "offset")]
    return placed.join(plan, (F.col(name) == F.col("__name")) & (F.col("__block") == F.col("__number"))).select(
        *[F.col(f"`{c}`") for c in own], F.col("__slot").alias("slot"), "offset")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """``docs`` in the order of the mix, with the columns of ``with_slots``; takes the same options."""
    return with_slots(docs, **options).orderBy("slot", "offset")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mix of all sources: source, slot, offset in its source and size."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", F.length("text").alias("n_chars"), F.xxhash64("text").cast("string").alias("text"))
    return with_slots(sized, chars=F.col("n_chars")).select("doc_id", "source", "n_chars", "slot", "offset").orderBy("slot", "offset")
