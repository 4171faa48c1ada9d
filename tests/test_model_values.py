"""Models learn what can be learnt, and stored tables and SQL helpers give the values they should."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from gatelog.functions.sql_functions import register_functions
from gatelog.operators import tables_ops
from gatelog.plans import table_jobs
from gatelog.session import scratch_path
from gatelog.sources.tables import read_avro, read_table, write_avro


@pytest.fixture(scope="module")
def vectors(spark):
    """Four classes of vectors, each near its own axis; made up for the test."""
    near = F.array(*[F.when(F.col("label") == i, 5.0).otherwise(0.0) + F.rand(i) for i in range(4)])
    rows = spark.range(400).select(F.col("id").alias("vec_id"), (F.col("id") % 4).cast("double").alias("label"))
    return rows.select("*", (F.col("label") >= 2).cast("double").alias("binary"), array_to_vector(near).alias("features")).checkpoint()


def _shuffled(vectors):
    """The same vectors with labels that have nothing to do with them."""
    label = F.pmod(F.xxhash64("vec_id"), F.lit(4)).cast("double")
    return vectors.withColumn("label", label).withColumn("binary", (label >= 2).cast("double")).checkpoint()


def _metrics(df):
    return {r["model"]: r["value"] for r in df.collect()}


def test_random_vectors_are_independent(spark):
    rows = np.array([r.x for r in tables_ops.random_table(spark, 20_000, 7, partitions=4, size=3).orderBy("id").collect()])
    assert rows.shape == (20_000, 3) and np.abs(np.corrcoef(rows.T) - np.eye(3)).max() < 0.05 and np.abs(rows.mean(0)).max() < 0.05
    assert len(np.unique(rows)) == rows.size
    assert rows[0].tolist() == tables_ops.random_table(spark, 20_000, 7, partitions=4, size=3).where("id = 0").first().x


def _area(rows):
    """The share of pairs that are in order, by trying all of them."""
    ones, zeros = [s for s, y in rows if y == 1], [s for s, y in rows if y == 0]
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / len(ones) / len(zeros) if ones and zeros else None


def test_avro_keeps_every_row(spark, odd_dir):
    flow = read_table(spark, odd_dir, "login_flow")
    path = scratch_path(spark, "avro")
    write_avro(flow, path)
    back = read_avro(spark, path)
    assert back.columns == flow.columns and back.exceptAll(flow).isEmpty() and flow.exceptAll(back).isEmpty()
    part = table_jobs.avro_round_trip(spark, odd_dir)
    assert part.exceptAll(flow.select(part.columns)).isEmpty() and part.count() == flow.count()


@pytest.mark.parametrize("call,want", [
    ("day_key(1760457600000)", "20251015"), ("hour_key(1760457599999)", "2025101423"), ("month_key(1761926400000)", "202511"),
    ("local_date(1760457600000)", "2025-10-15"), ("hour_of_day(1760461200000)", "1"), ("to_epoch_ms('2025-10-15 00:00:00')", "1760457600000"),
    ("to_epoch_ms('2025-13-15 00:00:00')", "None"), ("day_diff(172800000, 86400001)", "0"), ("day_diff(172800000, 86400000)", "1"), ("day_diff(NULL, 1)", "0"),
    ("seconds_diff(1000, 3999)", "2"), ("seconds_diff(1, NULL)", "0"), ("to_int(' 42 ')", "42"), ("to_int('4x')", "0"), ("to_str(7)", "7"),
    ("trimx(' a ')", "a"), ("to_mac(' aabbccddeeff ')", "AA:BB:CC:DD:EE:FF"), ("compact_mac('aa:bb-cc')", "AABBCC")])
def test_sql_helpers(spark, call, want):
    register_functions(spark)
    assert str(spark.sql(f"SELECT portal_{call}").first()[0]) == want
