"""Language identification in two steps: first the family of languages, then the language within it.

A text is described by how often its letter trigrams fall into each of ``BINS``
hash bins, over the whole text.  Families are told apart by linear support
vector machines, one for each pair of families; the languages of the winning
family are then told apart the same way, so that close relatives get a
boundary of their own.  Most votes win, and the margins give the score.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Language families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
}
UNKNOWN = "und"
BINS = 2048
#: Every ASCII byte that is not a letter separates words.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """How many letter trigrams of the whole text fall into each bin; words are padded with one space."""
    words = b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split())
    b = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return np.bincount(codes >> np.uint32(21), minlength=BINS).astype(np.float32)


def _frequencies(text: str) -> np.ndarray:
    """Square roots of the bins' shares, a vector of length one."""
    counts = trigram_counts(text)
    return np.sqrt(counts / max(1.0, float(counts.sum())))


def has_letter(text: str | None) -> bool:
    return next(filter(str.isalpha, text or ""), None) is not None


class Votes(NamedTuple):
    """Separating planes between classes: each says first class (positive) or second class."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    planes: np.ndarray
    offsets: np.ndarray

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class with most votes, ties to the larger sum of margins, and how sure its weakest vote is."""
        if not self.pairs:
            return self.classes[0], 1.0
        margins = self.planes @ x + self.offsets
        votes = np.zeros((len(self.classes), 2))
        for (a, b), m in zip(self.pairs, margins.tolist()):
            votes[a if m > 0 else b, 0] += 1
            votes[a, 1] += m
            votes[b, 1] -= m
        best = max(range(len(self.classes)), key=lambda i: tuple(votes[i]))
        least = min(m if a == best else -m for (a, b), m in zip(self.pairs, margins.tolist()) if best in (a, b))
        return self.classes[best], float(1 / (1 + np.exp(-2 * np.clip(least, -30, 30))))


class LanguageModel(NamedTuple):
    """``families`` picks a family, ``languages[family]`` a language in it; None where nothing was learned."""

    families: Votes | None
    languages: dict[str, Votes]

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1); ``und`` with score 0 for a text without letters."""
        if self.families is None or not has_letter(text):
            return UNKNOWN, 0.0
        x = _frequencies(text)
        family, sure = self.families.predict(x)
        language, surer = self.languages[family].predict(x)
        return language, sure * surer


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def _one_versus_one(rows: DataFrame, label: str, classes: list[str]) -> Votes:
    pairs = list(combinations(range(len(classes)), 2))
    fitted = [LinearSVC(maxIter=30, regParam=1e-3, standardization=False).fit(
        rows.where(F.col(label).isin(classes[a], classes[b]))
        .select((F.col(label) == classes[a]).cast("double").alias("label"), "features")) for a, b in pairs]
    return Votes(classes, pairs, np.array([m.coefficients.toArray() for m in fitted]), np.array([m.intercept for m in fitted]))


def fit_languages(labelled: DataFrame, per_language: int = 1500, text: str = "text", lang: str = "lang",
                  seed: int = 7) -> LanguageModel:
    """Learn from a random sample of about ``per_language`` texts of each language.

    The sample bounds what is learned from, not what is judged.  Rows without
    language, text or letters are left out.  Nothing to learn from gives a
    model that answers ``und``.
    """
    known = labelled.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([_frequencies(t) if has_letter(t := x.as_py()) else None for x in texts], pa.list_(pa.float32()))

    sample = known.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in counts.items()}, seed)
    family = F.create_map(*[F.lit(x) for k in counts for x in (k, family_of(k))]) if counts else F.lit(None)
    rows = (sample.withColumn("features", features("text")).where(F.col("features").isNotNull())
            .select("lang", (family[F.col("lang")] if counts else family).alias("family"), array_to_vector("features").alias("features"))
            .persist())
    try:
        members: dict[str, list[str]] = {}
        for r in sorted(rows.select("lang").distinct().collect()):
            members.setdefault(family_of(r["lang"]), []).append(r["lang"])
        if not members:
            return LanguageModel(None, {})
        return LanguageModel(_one_versus_one(rows, "family", list(members)),
                             {f: _one_versus_one(rows, "lang", own) for f, own in members.items()})
    finally:
        rows.unpersist()


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with column ``name``: a struct of ``lang`` and ``score`` for each whole text.

    Texts that are NULL, empty or without letters are ``und`` with score 0.
    Only the text is read.  A column that is already called ``name`` is
    replaced; all others are kept as they are.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          ["lang", "score"])

    return docs.withColumn(name, predict(F.col(text)))


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of their id, is kept from learning to measure accuracy; NULL ids are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the predicted language and its score, and whether the document was kept from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
