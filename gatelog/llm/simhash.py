"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word
shingles, so similar texts differ in few bits.  Two fingerprints within
``max_distance`` bits meet in the middle: some word lies within half that
distance of both.  Every distinct fingerprint therefore stands for the ball of
all its variants with up to half the bits flipped, and fingerprints that share
a variant are linked.

Variants are dealt out by their leading bits.  A fingerprint travels once to
each group of leading bits that one of its variants has, and the variants are
made, sorted and compared inside the group, so the shuffle carries a few dozen
rows for a fingerprint instead of thousands.  Copies and hot groups cost
nothing there: equal fingerprints are merged before.  Where many distinct ones
agree in their leading bits, as those of texts from one template do, the group is
split by further bits until its variants fit into memory.  Groups of linked
fingerprints are the connected components of the links.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm.decontaminate import document_key
from gatelog.operators.graph import connected_components
from gatelog.session import checkpoint_root, stored

HASH_SEED = 42
#: Each group of leading bits holds the whole balls of about this many fingerprints.
GROUP_SIZE = 1024
#: A group with more variants than this is split by ``STEP`` further bits, up to ``DEEPEST`` leading bits.
MOST_VARIANTS, STEP, DEEPEST = 1 << 22, 8, 56


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The text's SimHash as a signed 64-bit number; 0 for a text without words.

    Words are split at ASCII white space, with A-Z in lower case.  A text of
    fewer words than a shingle is one shingle.  A bit is set if more than half
    of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(words_per_shingle, len(words)) - 1:]
    first = np.concatenate(([0], ends[:len(last) - 1] + 1))
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(first.tolist(), last.tolist())], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, words_per_shingle: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of each whole text; a column that is already called ``name`` is replaced."""
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words_per_shingle) for t in texts], pa.int64())

    return docs.withColumn(name, hashed(F.col(text)))


def flips(bits: int, most: int) -> list[int]:
    """All masks with at most ``most`` of the lowest ``bits`` bits set, fewest first."""
    return [sum(1 << b for b in chosen) for n in range(min(most, bits) + 1) for chosen in combinations(range(bits), n)]


def ball_links(prints: np.ndarray, group: int, lead: int, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints whose balls reach the variants with leading bits ``group``.

    Every variant has a centre, the smallest fingerprint within the smaller
    half of the distance.  All others that reach the variant are linked to it:
    the two halves add up to the distance, so no pair in between is needed.
    The links come back as (fingerprint, smallest one that it is connected to).
    """
    inner, outer = max_distance // 2, max_distance - max_distance // 2
    prints = np.sort(prints.astype(np.uint64))
    rest = np.uint64(64 - lead)
    spent = np.bitwise_count((prints >> rest) ^ np.uint64(group))
    low = prints & np.uint64((1 << (64 - lead)) - 1)
    made, owner, near = [], [], []
    for used in range(outer + 1):
        mine = np.flatnonzero(spent == used).astype(np.uint32)
        masks = np.array(flips(64 - lead, outer - used), np.uint64)
        cost = np.bitwise_count(masks) + used
        made.append((low[mine][:, None] ^ masks).ravel())
        owner.append(np.repeat(mine, len(masks)))
        near.append(np.tile(cost <= inner, len(mine)))
    made, owner, near = map(np.concatenate, (made, owner, near))
    ordered = np.sort(made)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return prints[:0], prints[:0]
    slot = np.minimum(np.searchsorted(shared, made), len(shared) - 1)
    hit = shared[slot] == made
    slot, owner, near = slot[hit], owner[hit], near[hit]
    centre = np.full(len(shared), len(prints), np.int64)
    np.minimum.at(centre, slot[near], owner[near])
    pairs = np.unique(np.stack([owner, centre[slot]], 1)[centre[slot] < len(prints)], axis=0).astype(np.int64)
    a, b = pairs[pairs[:, 0] != pairs[:, 1]].T
    close = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
    a, b = a[close], b[close]
    root = np.arange(len(prints))
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            break
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def ball_groups(prints: DataFrame, lead: int, outer: int, most: int = MOST_VARIANTS) -> DataFrame:
    """(``fingerprint``, ``lead``, ``group``): the groups of leading bits that variants with up to ``outer`` flips have."""
    masks = F.array(*[F.lit(m).cast("long") for m in flips(lead, outer)])
    rows = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.shiftrightunsigned("fingerprint", 64 - lead).bitwiseXOR(F.col("mask")).alias("group"), F.bit_count("mask").alias("spent"))
    fitting = []
    while lead < DEEPEST:
        variants = F.array(*[F.lit(len(flips(64 - lead, outer - used))) for used in range(outer + 1)])
        large = rows.groupBy("group").agg(F.sum(F.get(variants, F.col("spent"))).alias("variants")).where(F.col("variants") > most) \
            .select("group").checkpoint()
        if large.isEmpty():
            break
        fitting.append(rows.join(F.broadcast(large), "group", "left_anti").select("fingerprint", F.lit(lead).alias("lead"), "group"))
        step = min(STEP, DEEPEST - lead)
        lead += step
        masks = F.array(*[F.lit(m).cast("long") for m in flips(step, outer)])
        further = F.shiftrightunsigned("fingerprint", 64 - lead).bitwiseAND(F.lit((1 << step) - 1))
        rows = rows.join(F.broadcast(large), "group", "left_semi").select("fingerprint", "group", "spent", F.explode(masks).alias("mask")) \
            .where(F.col("spent") + F.bit_count("mask") <= outer) \
            .select("fingerprint", F.shiftleft("group", step).bitwiseOR(further.bitwiseXOR(F.col("mask"))).alias("group"),
                    (F.col("spent") + F.bit_count("mask")).alias("spent"))
    return reduce(DataFrame.union, fitting, rows.select("fingerprint", F.lit(lead).alias("lead"), "group"))


def fingerprint_links(prints: DataFrame, max_distance: int, most: int = MOST_VARIANTS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_distance`` bits; ``prints`` holds each once."""
    lead = min(32, max(8, (prints.count() // GROUP_SIZE).bit_length()))
    balls = ball_groups(prints, lead, max_distance - max_distance // 2, most)

    def links(key: tuple, table: pa.Table) -> pa.Table:
        a, b = ball_links(table["fingerprint"].to_numpy().view(np.uint64), key[1].as_py(), key[0].as_py(), max_distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return balls.groupBy("lead", "group").applyInArrow(links, "a long, b long").distinct()


def near_duplicate_groups(hashed: DataFrame, max_distance: int, doc_id: str = "doc_id") -> DataFrame:
    """One row per distinct fingerprint: its ``group`` and the group's smallest document id, ``component_id``.

    ``hashed`` has a document id and a ``fingerprint`` on every row.  Groups
    hold all fingerprints that chains of links within ``max_distance`` bits
    connect.  NULL ids are passed over for the smallest id, which is NULL only
    if the group has no other.
    """
    checkpoint_root(hashed.sparkSession)
    prints = hashed.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")).checkpoint()
    linked = connected_components(fingerprint_links(prints.select("fingerprint"), max_distance), "a", "b")
    grouped = prints.join(linked.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return grouped.select("fingerprint", "group").join(smallest, "group").select("fingerprint", "group", "component_id")


def keep_one_of_each_group(docs: DataFrame, words_per_shingle: int = 4, max_distance: int = 4, text: str = "text",
                           doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without near duplicates: the row with the smallest id of each group stays, columns unchanged.

    Rows of one group that share the smallest id, repeated rows among them,
    leave one.  Texts that are NULL, empty or blank have fingerprint 0 and are
    copies of each other.
    """
    key = "__key"
    hashed = stored(with_fingerprint(docs, words_per_shingle, text, "__fingerprint").select(
        document_key(doc_id, text).alias("key"), F.col(doc_id).alias("doc_id"), F.col("__fingerprint").alias("fingerprint")), "fingerprints")
    groups = near_duplicate_groups(hashed, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key"))
    of_print = hashed.groupBy("fingerprint").agg(first.alias("first"))
    kept = stored(of_print.join(groups, "fingerprint").groupBy("group").agg(F.min("first").alias("first")).select(F.col("first.key").alias(key)), "kept-documents")
    repeated = hashed.groupBy(F.col("key").alias(key)).agg(F.count("*").alias("n")).where("n > 1").join(kept, key, "left_semi").select(key)
    rows = docs.withColumn(key, document_key(doc_id, text)).join(kept, key, "left_semi")
    if not repeated.isEmpty():
        rows = rows.join(repeated, key, "left_anti").union(rows.join(repeated, key, "left_semi").dropDuplicates([key]))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_report(spark: SparkSession, data_dir: str, words_per_shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Per document: its fingerprint in hex and the smallest document id among all near copies that links reach."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    checkpoint_root(spark)
    hashed = with_fingerprint(docs, words_per_shingle).select("doc_id", "fingerprint").checkpoint()
    groups = near_duplicate_groups(hashed, max_distance)
    return hashed.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
