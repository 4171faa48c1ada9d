"""Passages that repeat anywhere in the corpus, removed byte by byte.

A byte goes if a string of ``length`` bytes around it also starts at another
place, in the same document or another.  Sorting every suffix would need many
times the corpus in disk space.  Here windows of ``length`` bytes are judged in
blocks of neighbours that have their anchor, the half-length string with the
smallest hash, at the same place.  Equal windows lie at the same distance from
their anchors, so blocks cut by that distance are alike wherever a passage stands.
All windows of a block share its core, and together they fill its hull:

* a core that stands nowhere else shows that no window of the block repeats
* a hull that stands elsewhere shows that all of them do
* else the block is cut into smaller ones, down to single windows

So only the edges of repeated passages are looked at window by window.  One
block of each hull that repeats is cut too, as a part of it may stand elsewhere.

Texts are packed into chunks.  A chunk asks for each hash once, in sorted
arrays dealt out by value, and is told which ones other chunks hold.  A passage
in a third of all documents therefore counts once for each chunk.  Strings are
compared by 64-bit hashes that combine two sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm.decontaminate import document_key
from gatelog.session import limit_python_batches, scratch_path, shuffle_partitions

LENGTH = 200
#: Most windows in a block of the second step; the first takes all with one anchor, the third single windows.
WIDTH = 10
#: Bytes of text in a chunk, about; longer texts are cut into pieces of this many windows.
CHUNK = 1 << 20
#: Bytes of text for each array of hashes that is compared in one go.
SHARE = 1 << 26
#: The chunk does not share the hash, shares it and is the first to hold it, or shares it with an earlier one.
ALONE, FIRST, LATER = 0, 1, 2
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _mixed(values: np.ndarray) -> np.ndarray:
    for shift, factor in zip((30, 27), (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Strings:
    """Hashes of any strings of ``data``, from running sums of its bytes times powers of an odd number."""

    def __init__(self, data: np.ndarray):
        room = 1 << len(data).bit_length()
        self.size, self.sums, self.back = len(data), [], []
        for n, base in enumerate(_FACTORS):
            codes = _mixed(np.arange(256, dtype=np.uint64) + np.uint64(256 * n + 1))
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(codes[data] * _powers(base, room)[:len(data)], out=sums[1:])
            self.sums.append(sums)
            self.back.append(_powers(pow(base, -1, 1 << 64), room))

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        one, two = ((sums[start + size] - sums[start]) * back[start] for sums, back in zip(self.sums, self.back))
        return _mixed(_mixed(one + np.asarray(size).astype(np.uint64)) + two)

    def anchors(self, size: int, width: int) -> np.ndarray:
        """Where the string of ``size`` bytes with the smallest hash is, the first of equals, among ``width`` from each position."""
        place = np.uint64((1 << self.size.bit_length()) - 1)
        sums, count = self.sums[0], self.size - size + 1
        least = (sums[size:] - sums[:count]) * self.back[0][:count] & ~place | np.arange(count, dtype=np.uint64)
        have = 1
        while have < width:
            step = min(have, width - have)
            least = np.minimum(least[:len(least) - step], least[step:])
            have += step
        return (least & place).astype(np.int64)


def anchored_blocks(strings: Strings, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(start, size, anchor) of the blocks of windows with one anchor, none across the ``ends`` of texts."""
    anchor = strings.anchors(length // 2, length - length // 2 + 1)
    inside = np.ones(len(anchor), bool)
    for end in ends[:-1].tolist():
        inside[end - length + 1:end] = False
    start = np.concatenate(([0], np.flatnonzero((anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])) + 1))
    size = np.diff(np.append(start, len(anchor)))
    kept = inside[start]
    return start[kept], size[kept], anchor[start[kept]]


def cut_blocks(start: np.ndarray, size: np.ndarray, anchor: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """(start, size, anchor, start of the core) of blocks cut wherever the distance to the anchor is a multiple of ``width``."""
    far = anchor - start
    near = far - size + 1
    pieces = far // width - near // width + 1
    own = np.repeat(np.arange(len(start)), pieces)
    begin = (far // width)[own] - np.arange(len(own)) + np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin *= width
    far, near, anchor = np.minimum(far[own], begin + width - 1), np.maximum(near[own], begin), anchor[own]
    return anchor - far, far - near + 1, anchor, anchor - begin


def judge(data: np.ndarray, ends: np.ndarray, replies: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, size) of the blocks known to repeat after these ``replies``, and the sorted hashes to ask for next."""
    strings = Strings(data)
    blocks = anchored_blocks(strings, ends, length)
    repeated = [(blocks[0][:0], blocks[1][:0])]
    for step, width in enumerate((length - length // 2 + 1, WIDTH, 1)):
        start, size, anchor, core = cut_blocks(*blocks, width)
        hulls = strings.of(start, size + length - 1)
        asked = hulls if width == 1 else np.concatenate((hulls, strings.of(core, length - width + 1)))
        hashes, first, place, count = np.unique(asked, return_index=True, return_inverse=True, return_counts=True)
        if step == len(replies):
            return *map(np.concatenate, zip(*repeated)), hashes
        reply = replies[step]
        shared = ((reply != ALONE) | (count > 1))[place]
        hull, n = place[:len(start)], len(start)
        whole = shared[:n]
        repeated.append((start[whole], size[whole]))
        further = shared[-n:] & (~whole | (reply[hull] != LATER) & (first[hull] == np.arange(n))) if n else whole
        blocks = start[further], size[further], anchor[further]
    return *map(np.concatenate, zip(*repeated)), hashes[:0]


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each part of an array."""
    offsets = np.concatenate(([0], ends)).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _stored(df: DataFrame) -> DataFrame:
    """The rows, kept as Parquet in the shared folder."""
    path = scratch_path(df.sparkSession, "repeats")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _chunks(texts: DataFrame, length: int, chunk: int) -> DataFrame:
    """Texts packed into chunks: their bytes, where each one ends there, its key and, for pieces of long texts, its place in the text."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, places, ends, parts, have = [], [], [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"keys": keys, "places": places, "ends": ends, "data": b"".join(parts)}], pa.schema(
                [("keys", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("data", pa.binary())]))

        for batch in batches:
            for key, one in zip(batch["key"].to_pylist(), batch["text"]):
                text = one.as_py()
                for at in range(0, len(text) - length + 1, chunk):
                    parts.append(text[at:at + chunk + length - 1])
                    have += len(parts[-1])
                    keys.append(key)
                    places.append(at)
                    ends.append(have)
                    if have >= chunk:
                        yield row()
                        keys, places, ends, parts, have = [], [], [], [], 0
        if parts:
            yield row()

    rows = texts.mapInArrow(packed, "keys array<long>, places array<long>, ends array<long>, data binary")
    return _stored(rows.withColumn("chunk", F.monotonically_increasing_id()))


def _judged(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Each chunk's row with what ``judge`` says after all replies that the row holds."""
    for batch in batches:
        for n in range(batch.num_rows):
            row = batch.slice(n, 1).to_pylist()[0]
            steps: list[list[bytes]] = [[] for _ in range(row["steps"])]
            for reply in row["replies"] or ():
                steps[reply["step"]].append(reply["codes"])
            replies = [np.frombuffer(b"".join(codes), np.uint8) for codes in steps]
            yield row, *judge(np.frombuffer(row["data"], np.uint8), np.array(row["ends"]), replies, length)


def _replies(asking: DataFrame, length: int, shares: int, step: int) -> DataFrame:
    """(``chunk``, ``share``, ``codes``, ``step``): for every hash that a chunk asks for, whether others hold it."""
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, _, hashes in _judged(batches, length):
            share = ((hashes >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int64)
            ends = np.append(np.flatnonzero(share[1:] != share[:-1]) + 1, len(share)) if len(share) else share
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ends), row["chunk"])), pa.array(share[ends - 1]), _binaries(hashes, ends)],
                                             ["chunk", "share", "hashes"])

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        parts = [np.frombuffer(h.as_buffer(), np.uint64) for h in table["hashes"].combine_chunks()]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        same = np.concatenate(([False], ordered[1:] == ordered[:-1], [False]))
        codes = np.empty(len(hashes), np.uint8)
        codes[order] = np.where(same[:-1], LATER, np.where(same[1:], FIRST, ALONE))
        return pa.table([table["chunk"], table["share"], _binaries(codes, np.cumsum([len(p) for p in parts]))], ["chunk", "share", "codes"])

    rows = asking.mapInArrow(asked, "chunk long, share long, hashes binary")
    return _stored(rows.groupBy("share").applyInArrow(compared, "chunk long, share long, codes binary").withColumn("step", F.lit(step)))


def repeated_runs(texts: DataFrame, length: int = LENGTH, chunk: int = CHUNK) -> DataFrame:
    """(``key``, ``runs``): the runs of bytes (start, end) that repeated strings of ``length`` bytes cover.

    ``texts`` has a ``key`` and a binary ``text``.  Rows with equal keys have
    equal texts and count as copies of each other.  Texts without repeats have
    no row.  Runs of a long text can touch or overlap.
    """
    chunks = _chunks(texts, length, chunk)
    size = chunks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    shares = max(2 * shuffle_partitions(texts.sparkSession), -(-size // SHARE))
    asking = chunks.withColumns({"replies": F.lit(None).cast("array<struct<step:int,share:long,codes:binary>>"), "steps": F.lit(0)})
    replies = None
    for step in range(3):
        fresh = _replies(asking, length, shares, step)
        replies = fresh if replies is None else replies.union(fresh)
        told = replies.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("step", "share", "codes"))).alias("replies"))
        asking = chunks.join(told, "chunk", "left").withColumn("steps", F.lit(step + 1))

    def covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, start, size, _ in _judged(batches, length):
            ends = np.array(row["ends"])
            change = np.bincount(start, minlength=ends[-1] + 1) - np.bincount(start + size + length - 1, minlength=ends[-1] + 1)
            inside = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
            # Runs end where their text does.
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            within = ends[:-1][inside[ends[:-1]] & inside[ends[:-1] + 1]]
            edges = np.sort(np.concatenate((edges, within, within)))
            begin, end = edges[::2], edges[1::2]
            own = np.searchsorted(ends, begin, "right")
            shift = np.array(row["places"]) - np.concatenate(([0], ends[:-1]))
            yield pa.RecordBatch.from_arrays([pa.array(np.array(row["keys"], np.int64)[own]), pa.array(begin + shift[own]), pa.array(end + shift[own])],
                                             ["key", "start", "end"])

    return asking.mapInArrow(covered, "key long, start long, end long").groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("runs"))


def _merged(runs: list[dict] | None) -> list[tuple[int, int]]:
    """The runs in order, those that touch or overlap as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in runs or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def without_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text", doc_id: str = "doc_id", chunk: int = CHUNK) -> DataFrame:
    """``docs`` with ``removed``, the runs of repeated bytes (start, end), and ``kept``, the bytes that remain.

    Texts count as UTF-8 bytes, NULL as empty; texts shorter than ``length``
    keep everything.  Every row stays, and repeated rows repeat each other.  An
    empty table gives an empty one.  Columns that are already called ``removed``
    or ``kept`` are replaced.
    """
    limit_python_batches(docs.sparkSession)
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    key = document_key(doc_id, text)
    runs = _stored(repeated_runs(docs.select(key.alias("key"), data.alias("text")).where(F.octet_length("text") >= length), length, chunk))

    @F.arrow_udf("struct<removed:array<struct<start:long,end:long>>,kept:binary>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for one, own in zip(texts, found):
            whole, gone = one.as_py(), _merged(own.as_py())
            edges = [0, *(x for run in gone for x in run), len(whole)]
            rows.append({"removed": [{"start": a, "end": b} for a, b in gone],
                         "kept": b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))})
        return pa.array(rows, pa.struct([("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    joined = docs.withColumn("__key", key).join(runs.withColumnsRenamed({"key": "__key", "runs": "__runs"}), "__key", "left")
    result = joined.withColumn("__cut", cut(data, F.col("__runs")))
    return result.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("removed", "kept")],
                         F.col("__cut.removed").alias("removed"), F.col("__cut.kept").alias("kept"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size in bytes, how much of it repeats elsewhere, in how many runs, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = without_repeats(docs)
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", (F.octet_length("kept") + size).cast("long").alias("n_bytes"), size.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
