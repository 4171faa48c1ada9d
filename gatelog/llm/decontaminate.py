"""Benchmark passages in training documents, found by winnowing.

A window of ``span`` consecutive words of a benchmark item that also occurs in
a document contaminates it.  Comparing every window would need a row for every
word.  Winnowing keeps, of each window, only the smallest hash of the runs of
words in it.  Equal windows keep equal hashes, so joining the kept hashes of
documents and benchmark finds every document with a common window.  The hits
are then extended: all windows of those few documents are compared with the
windows of the items, which tells each word that a common passage covers.

Everything runs in built-in functions.  What the benchmark and the hits leave
to join is broadcast only if it is counted to be at most ``BROADCAST_ROWS``
rows; more than that is joined by a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm.spans import digest
from gatelog.session import checkpoint_root

SPAN = 13
#: 1,000,000 rows of a few longs take about 50 MB on each executor.
BROADCAST_ROWS = 1_000_000
#: Words are letters, digits and everything outside ASCII; all else in ASCII separates them.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column) -> Column:
    """One hash per word, A-Z in lower case; an empty array for NULL."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + SEPARATORS, LOWER + " " * len(SEPARATORS))
    return F.array_remove(F.transform(F.split(plain, " "), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def _runs(array: Column, length: int, combine) -> Column:
    """``combine(array, index)`` for every run of ``length`` elements, NULL if there is none.

    The array is bound to a lambda variable, which is read once for a row and
    not once for every element.
    """
    runs = F.transform(F.array(array), lambda a: F.transform(F.sequence(F.lit(0), F.size(a) - length), lambda i: combine(a, i)))
    return F.when(F.size(array) >= length, runs[0])


def window_hashes(words: Column, span: int) -> Column:
    """A hash for every window of ``span`` words, by position."""
    return _runs(words, span, lambda a, i: F.xxhash64(*[F.get(a, i + j) for j in range(span)]))


def with_kept_hashes(rows: DataFrame, span: int) -> DataFrame:
    """Replaces ``words`` by ``kept``: the distinct smallest hashes of the windows of ``span`` words, NULL for fewer words.

    The hashes cover runs of over half a window.
    """
    length = span // 2 + 1
    hashed = rows.withColumn("words", _runs(F.col("words"), length, lambda a, i: F.xxhash64(*[F.get(a, i + j) for j in range(length)])))
    smallest = _runs(F.col("words"), span - length + 1, lambda a, i: F.array_min(F.slice(a, i + 1, span - length + 1)))
    return hashed.withColumn("kept", F.array_distinct(smallest)).drop("words")


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast if it has at most ``limit`` rows."""
    return F.broadcast(df) if df.count() <= limit else df


def document_key(doc_id: str, text: str) -> Column:
    """A hash of a document's id and text: repeated rows share it, NULL ids do no harm."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, frames)


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, text: str = "text", doc_id: str = "doc_id",
                  item_id: str = "item_id") -> DataFrame:
    """One row per distinct document: ``doc_id``, ``key``, ``copies``, ``n_words``, ``n_hit`` and ``items``.

    ``key`` is ``document_key``; rows that agree in id and text are one
    document with as many ``copies``.  ``n_hit`` counts the words inside
    windows that a benchmark item has too, ``items`` holds the ids of those
    items as sorted strings, without NULL.  An item of fewer than ``span``
    words, but not none, is one window.  A NULL text has no words.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), word_hashes(F.col(text)).alias("words")) \
        .where("size(words) > 0").checkpoint()
    sizes = [r[0] for r in items.select(F.least(F.size("words"), F.lit(span)).alias("n")).distinct().sort("n").collect()] or [span]
    by_size = {n: items if n == span else items.where(F.size("words") == n) for n in sizes}
    hashed = docs.select(F.col(doc_id).alias("doc_id"), document_key(doc_id, text).alias("key"), word_hashes(F.col(text)).alias("words"))

    scanned = []
    for n, own in by_size.items():
        # The first row of each document stays, whatever it holds, to carry the counts of its words and copies.
        kept = with_kept_hashes(hashed.withColumn("n_words", F.size("words")), n) \
            .select("doc_id", "key", "n_words", F.posexplode_outer("kept").alias("at", "hash")) \
            .select("doc_id", "key", "n_words", F.coalesce("at", F.lit(0)).alias("at"), F.coalesce("hash", "key").alias("hash"))
        known = with_kept_hashes(own.select("words"), n).select(F.explode_outer("kept").alias("hash")).distinct() \
            .withColumn("known", F.lit(True)).checkpoint()
        scanned.append(kept.join(small_side(known), "hash", "left").where("known or at = 0")
                       .select("doc_id", "key", "n_words", (F.lit(n == sizes[0]) & (F.col("at") == 0)).alias("first"), "known"))
    found = _union(scanned).groupBy("doc_id", "key").agg(
        F.count_if("first").alias("copies"), F.max("n_words").cast("long").alias("n_words"),
        F.coalesce(F.bool_or("known"), F.lit(False)).alias("hit")).checkpoint()

    near = docs.select(document_key(doc_id, text).alias("key"), F.col(text).alias("text")) \
        .join(small_side(found.where("hit").select("key").distinct()), "key", "left_semi").select("key", word_hashes(F.col("text")).alias("words"))
    shared = []
    for n, own in by_size.items():
        windows = own.select("item_id", F.explode_outer(window_hashes(F.col("words"), n)).alias("window")).distinct().checkpoint()
        shared.append(near.select("key", F.posexplode_outer(window_hashes(F.col("words"), n)).alias("start", "window"))
                      .join(small_side(windows), "window").select("key", "start", (F.col("start") + n).alias("end"), "item_id"))
    passages = _union(shared).groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("windows"), F.array_sort(F.collect_set("item_id")).alias("items"))
    covered = F.aggregate("windows", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda acc, w: F.struct(
        (acc["n"] + F.greatest(w["end"] - F.greatest(w["start"], acc["to"]), F.lit(0))).alias("n"),
        F.greatest(acc["to"], w["end"]).alias("to")))
    return found.join(passages.select("key", covered["n"].cast("long").alias("n_hit"), "items"), "key", "left").select(
        "doc_id", "key", "copies", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated(share: float) -> Column:
    """Whether hit words are at least ``share`` of all words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, span: int = SPAN, text: str = "text",
                         doc_id: str = "doc_id", item_id: str = "item_id") -> DataFrame:
    """``docs`` without the documents whose words lie to at least ``share`` in benchmark passages; columns unchanged.

    All other rows stay, repeated ones and those with a NULL id or text too.
    """
    bad = contamination(docs, benchmark, span, text, doc_id, item_id).where(is_contaminated(share)) \
        .select(F.col("key").alias("__key")).distinct().checkpoint()
    return docs.withColumn("__key", document_key(doc_id, text)).join(small_side(bad), "__key", "left_anti").drop("__key")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, the items these come from and the verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
    found = contamination(docs, benchmark).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        digest(F.array_join("items", ",")).alias("items_sha256"), is_contaminated(0.05).alias("contaminated"))
