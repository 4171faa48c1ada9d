"""Runs of words that repeat at a fixed distance, such as menus pasted again and again or text stuck in a loop.

A run is a stretch of words with smallest period q that holds the period at
least ``min_repeats`` times and ``min_length`` words, and that no neighbouring
word continues.  Each of its words therefore occurs ``min_repeats`` times in
it.  Words rarer than that in a segment of the text split the segment, and the
parts are split again by their own counts until nothing changes, which leaves
little of ordinary prose.  What survives is compared with itself at every
possible distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.llm.spans import digest

MIN_LENGTH, MIN_REPEATS = 6, 4
#: At long distances only this many words of each period are compared at first.
SAMPLES = 8
#: The words of a segment that is this many times shorter than the text are numbered anew.
SPARSE = 16
#: Distances are scanned together as long as they need about this many comparisons.
CELLS = 1 << 16
RUNS = "array<struct<start:long,length:long,period:long>>"
ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def numbered(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    numbers = dict(zip(dict.fromkeys(words), range(len(words))))
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(flags.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    return edges[::2], edges[1::2]


def segments(words: np.ndarray, min_length: int, min_repeats: int) -> Iterator[tuple[int, int]]:
    """The parts of a text, as (start, end), in which every word occurs often enough to belong to a run.

    Words are numbered from 0 without large gaps.
    """
    todo = [(0, len(words))]
    while todo:
        start, end = todo.pop()
        if end - start < min_length:
            continue
        own = words[start:end]
        if SPARSE * len(own) < len(words):  # so that counting takes no longer than the segment is
            own = np.unique(own, return_inverse=True)[1]
        frequent = (np.bincount(own) >= min_repeats)[own]
        if frequent.all():
            yield start, end
        else:
            todo += [(start + a, start + b) for a, b in zip(*map(np.ndarray.tolist, stretches(frequent))) if b - a >= min_length]


def lag_scan(words: np.ndarray, min_length: int, min_repeats: int) -> dict[tuple[int, int], int]:
    """The smallest period of each (start, length) at which the words of a segment agree with themselves at a distance."""
    size, most, low = len(words), len(words) // min_repeats, 1
    shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate((words, np.full(size, -1, words.dtype))), size)
    runs: dict[tuple[int, int], int] = {}
    around = np.zeros((size, 3), np.int64)  # start, end and period of a run that holds the word

    def add(start: int, length: int, period: int) -> None:
        if runs.setdefault((start, length), period) == period:
            around[start:start + length] = start, start + length, period

    while low <= most:
        step = max(1, low // SAMPLES)
        high = min(most, low + CELLS * step // size)
        agree = shifted[low:high + 1, ::step] == words[::step]  # the last value of each row is false
        first, last = stretches(agree.ravel())
        period = low + first // agree.shape[1]
        need = np.maximum(min_length, min_repeats * period) - period
        enough = last - first >= need // step
        first, last, period, need = first[enough], last[enough], period[enough], need[enough]
        last -= first - first % agree.shape[1]
        for a, b, q, least in zip((first % agree.shape[1]).tolist(), last.tolist(), period.tolist(), need.tolist()):
            if step == 1:
                add(a, b - a + q, q)
                continue
            start, end, known = around[(a + b) // 2 * step].tolist()
            if known and q % known == 0 and start <= a * step and (b - 1) * step + q < end:
                continue  # a multiple of a known period gives the same run
            begin = max(0, (a - 1) * step + 1)
            end = min(size - q, b * step)
            for c, d in zip(*map(np.ndarray.tolist, stretches(words[begin:end] == words[begin + q:end + q]))):
                if d - c >= least:
                    add(begin + c, d - c + q, q)
        low = high + 1
    return runs


def periodic_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a text of numbered words, by start and then period."""
    return sorted((start + own, length, period) for start, end in segments(words, min_length, min_repeats)
                  for (own, length), period in lag_scan(words[start:end], min_length, min_repeats).items())


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, with only the first period of each run."""
    if runs:
        depth = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            depth[start + period] += 1
            depth[start + length] -= 1
        words = list(compress(words, (np.cumsum(depth) == 0).tolist()))
    return b" ".join(words)


def with_periodic_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with ``runs``, the periodic runs in word numbers from 0, and ``collapsed``, the text without their repeats.

    Words are separated by ASCII white space and compared with case.  A NULL,
    empty or blank text has no runs and an empty ``collapsed``.  Every row is
    kept and judged on its own, repeated ones too; an empty table gives an
    empty one.  Columns already called ``runs`` or ``collapsed`` are replaced.
    """
    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def scan(texts: pa.Array) -> pa.Array:
        found, rest = [], []
        for one in texts.cast(pa.binary()):
            words = (one.as_py() or b"").split()
            runs = periodic_runs(numbered(words), min_length, min_repeats)
            found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
            rest.append(collapsed(words, runs))
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(ARROW_RUN)), pa.array(rest, pa.binary()).cast(pa.string())],
                                          names=["runs", "collapsed"])

    found = docs.withColumn("__periodic", scan(F.col(text)))
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return found.select(*own, "__periodic.runs", "__periodic.collapsed")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less"))))
    found = with_periodic_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length, period = F.col("longest.length"), -F.col("longest.less")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        digest(lines).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
