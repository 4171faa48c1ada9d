"""Periodic runs against a plain search of every start and period, on texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from gatelog.llm import periodic


def plain_runs(words, min_length=6, min_repeats=4):
    """(start, length, period) of every maximal stretch, found by extending each start at each distance."""
    n, found = len(words), {}
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, min_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(r, vocabulary):
    """Random words in which some stretches repeat, sometimes with one word changed."""
    words = []
    for _ in range(r.randrange(1, 7)):
        piece = [r.choice(vocabulary) for _ in range(r.randrange(1, 30))]
        words += piece * r.choice([1, 1, 3, 4, 5, 9])
        if r.random() < 0.3:
            words[r.randrange(len(words))] = r.choice(vocabulary)
    return words


@pytest.mark.parametrize("cells", [1, 300, periodic.CELLS])
def test_runs_equal_a_plain_search(monkeypatch, cells):
    monkeypatch.setattr(periodic, "CELLS", cells)
    r = random.Random(cells)
    for _ in range(300):
        words = random_words(r, [b"a", b"b"] if r.random() < 0.3 else [b"w%d" % i for i in range(r.choice([3, 12, 200]))])
        expected = plain_runs(words)
        assert periodic.periodic_runs(periodic.numbered(words)) == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert periodic.collapsed(words, expected) == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_long_periods_and_long_texts():
    r = random.Random(9)
    piece = [r.randrange(50_000) for _ in range(30_000)]
    words = np.array([*(r.randrange(50_000) for _ in range(1000)), *(piece * 5)[:125_000], 50_000] + [7] * 90_000, np.int32)
    assert periodic.periodic_runs(words) == [(1000, 125_000, 30_000), (126_001, 90_000, 1)]


def test_words_that_become_rare_split_again():
    words = numbers = np.array([1, 2, 3, 4] * 3 + [9] + [1, 2, 3, 4], np.int32)
    assert list(periodic.segments(words, 6, 4)) == []
    assert list(periodic.segments(np.append(numbers, [5] * 6), 6, 4)) == [(17, 23)]


def test_report_on_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "x y " * 6), (4, "x y " * 6), (None, "B b B b"), (5, "a b " * 5 + "c " * 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'own' as Runs", "1 as collapsed", "2 as __other")
    kept = periodic.with_periodic_runs(docs)
    assert kept.columns == ["doc_id", "text", "__other", "runs", "collapsed"] and kept.count() == len(rows)
    assert periodic.with_periodic_runs(docs.limit(0)).count() == 0

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()
    nothing = (0, None, None, None, None, sha(""))
    same = (4, 1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("x y"))
    assert sorted(map(tuple, periodic.periodic_run_report(docs).collect()), key=str) == sorted([
        (1, *nothing, sha("")), (2, *nothing, sha("")), (3, *nothing, sha("")), same, same, (None, *nothing, sha("B b B b")),
        (5, 2, 0, 10, 2, 5000, sha("0,10,2\n10,7,1\n"), sha("a b c"))], key=str)
