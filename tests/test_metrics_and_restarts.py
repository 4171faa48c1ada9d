"""Metrics worked out by hand, the full closure of a long chain, and a stream that meets a half-written batch."""

import os

import pytest

from gatelog.operators import graph
from gatelog.streaming.streams import batch_writer


def test_closure_and_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(20, 21), (None, 3)], "src long, dst long")
    assert graph.transitive_closure(edges.where("src < 9")).count() == 45
    got = {r.node: r.component for r in graph.connected_components(edges, "src", "dst").collect()}
    assert got == dict.fromkeys(range(10), 0) | {20: 20, 21: 20}


def test_a_half_written_batch_is_written_again_once(spark, tmp_path):
    half = tmp_path / "out" / "batch_id=0"
    spark.range(3).write.parquet(str(half))
    os.remove(half / "_SUCCESS")
    write = batch_writer(str(tmp_path / "out"))
    write(spark.range(10), 0)
    write(spark.range(10), 0)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
