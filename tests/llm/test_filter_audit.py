"""The filter audit against filters that are applied one after the other to documents made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from gatelog.llm import filter_audit


def fails(text, repeated):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": repeated}


def applied(docs, labels):
    """The audit's rows, by running each order of the filters."""
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    judged = [(part or "", fails(text or "", first[text or ""] != doc_id), *labels.get(doc_id, (None, None))) for doc_id, text, part in docs]
    rows, shares = {}, Counter()
    for part in {j[0] for j in judged}:
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            for step, name in enumerate(order, 1):
                gone = [j for j in left if j[1][name]]
                left = [j for j in left if not j[1][name]]
                every = [j[1] for j in judged if j[0] == part and j[1][name]]
                shares[part, name] += len(gone)
                rows[part, "".join(order), step] = [len(left), len(gone), len(every) - len(gone), sum(sum(f.values()) == 1 for f in every),
                                                    sum(j[2] == 1 for j in gone), sum(j[3] == 1 for j in gone)]
    return {(*key, *values, shares[key[0], key[1][key[2] - 1]]) for key, values in rows.items()}


def made_up(n):
    r = random.Random(n)
    texts = [None, "", "same words", "SAME WORDS"]
    for _ in range(n):
        words = [f"w{r.randrange(r.choice([60, 5000]))}" for _ in range(r.choice([20, 99, 100, 130]))]
        if r.random() < 0.3:
            words = [w.upper() for w in words]
        texts.append("\x0b ".join(words) + r.choice(["", "", " é|", " \U0001F600" * 9]))
    return [(i, r.choice(texts), r.choice(["en", "de", "", None])) for i in range(3 * n)]


def test_counts_equal_filters_applied_in_every_order(spark, tmp_path):
    docs, r = made_up(60), random.Random(1)
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1, None])) for i in range(0, 200, 2)}
    spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 as good", "'own' as digest").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = filter_audit.filter_interactions(spark, str(tmp_path))
    assert got.columns == ["part", "filter_order", "step", *filter_audit.COUNTS]
    got = [tuple(row) for row in got.collect()]
    assert len(got) == 600 * 3 and set(got) == applied(docs, labels)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a", "en"), (3, "a", "en"), (3, "a", "en"), (None, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    counts = filter_audit.failure_counts(docs, labels).collect()
    assert {tuple(c) for c in counts if c.documents} == {("en", 0b10000, 1, 1, 1), ("en", 0b10001, 2, 1, 1), ("", 0b10000, 1, 0, 0)}
    empty = filter_audit.failure_counts(docs.limit(0), labels)
    assert filter_audit.interactions(empty, "ABCDE").count() == 0
