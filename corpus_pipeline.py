"""From raw documents to a training corpus.

Each stage takes the documents that the one before has kept.  ``run`` applies
all of them; each stage's result is written as Parquet to the session's shared
checkpoint folder and read again, so that a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm.decontaminate import without_contaminated
from gatelog.llm.langid import UNKNOWN, fit_languages, is_held_out, with_language
from gatelog.llm.mixing import mixed
from gatelog.llm.pii import mask_personal_data
from gatelog.llm.simhash import keep_one_of_each_group
from gatelog.session import limit_python_batches, scratch_path


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled ones teach; those without letters go."""
    limit_python_batches(spark)
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    judged = with_language(docs, model, name="__language")
    return judged.where(F.col("__language.lang") != UNKNOWN).drop("__language")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of copies and near copies."""
    limit_python_batches(spark)
    return keep_one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with less than a twentieth of their words in passages of the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind and ``n_chars`` brought up to date."""
    limit_python_batches(spark)
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def in_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in an order in which every beginning has the target mix of sources, with their ``slot`` and ``offset``."""
    return mixed(docs)


STAGES = [
    ("language", in_a_known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("personal data", without_personal_data),
    ("source mix", in_target_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus made of ``documents``, in reading order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
