"""Merged accounts, samples with replacement and return visits, which SQL does not state."""

from collections import defaultdict

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F
from gatelog.operators.subscribers import merged_identities
from gatelog.operators.tables_ops import drawn_shares
from gatelog.plans import log_jobs, ml_jobs, table_jobs
from gatelog.session import scratch_path
from gatelog.sources.tables import read_table


def _people(rows):
    """The persons of (user_id, user_mac, phone, open_id, app_id) rows, merged one row at a time."""
    person, holders = {}, defaultdict(set)
    for user, mac, phone, open_id, app_id in rows:
        person[user] = user
        device = (mac or "").translate(str.maketrans("", "", '":-')).strip(" ").upper()
        if device:
            holders["device", device].add(user)
        if phone and len(phone) == 11 and phone.isascii() and phone.isdigit():
            holders["phone", phone].add(user)
        if (open_id or "").strip(" ") and (app_id or "").strip(" "):
            holders["social", open_id, app_id].add(user)

    def root(user):
        while person[user] != user:
            user = person[user]
        return user

    for users in holders.values():
        roots = {root(u) for u in users}
        for r in roots:
            person[r] = min(roots)
    found = {u: root(u) for u in person}
    sizes = defaultdict(int)
    for r in found.values():
        sizes[r] += 1
    return {(u, r, sizes[r]) for u, r in found.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_accounts_merge_as_one_by_one(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = read_table(spark, path, "portal_users").select("user_id", "user_mac", "phone", "open_id", "app_id").collect()
    got = [tuple(r) for r in log_jobs.merged_identities(spark, path).collect()]
    assert len(got) == len(set(got)) and set(got) == _people(rows)


def test_a_long_chain_is_one_person(spark):
    """Account n shares a phone with n - 1 and a device with n + 1; all made up for the test."""
    rows = [(n, f"{(n + 1) // 2:012x}", f"{n // 2:011d}", None, None) for n in range(300)]
    rows += [(900, " ", "1234567890", "x", None), (901, '":-', "12345678901\n", "x", " ")]
    users = spark.createDataFrame(rows, "user_id long, user_mac string, phone string, open_id string, app_id string")
    got = {tuple(r) for r in merged_identities(users).collect()}
    assert got == {(n, 0, 300) for n in range(300)} | {(900, 900, 1), (901, 901, 1)}
    assert merged_identities(users.where("false")).collect() == []


def test_sample_with_replacement_draws_as_expected(spark, sf001):
    first, again = (table_jobs.stratified_sample_with_replacement(spark, sf001).collect() for _ in range(2))
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    before, after, drawn = (sum(r[c] for r in first) for c in ("rows_before", "rows_after", "rows_drawn"))
    assert before == read_table(spark, sf001, "login_flow").count()
    for n, a, d in [(before, after, drawn), *[(r["rows_before"], r["rows_after"], r["rows_drawn"]) for r in first]]:
        assert abs(a - 0.1 * n) <= 5 * (0.1 * n) ** 0.5 + 5 and abs(d - 0.09516 * n) <= 5 * (0.09516 * n) ** 0.5 + 5 and d <= min(a, n)
    assert sum(r["share_before"] for r in first) == pytest.approx(1) == sum(r["share_after"] for r in first)


def test_an_empty_sample_has_share_zero(spark):
    rows = spark.createDataFrame([(None,), ("",)], "site string")
    got = {tuple(r) for r in drawn_shares(rows, "site", 0.0, 1).collect()}
    assert got == {(None, 1, 0, 0, 0.5, 0.0), ("", 1, 0, 0, 0.5, 0.0)}


def _area(pairs):
    """Chance that a returned device ranks above another, ties counting half."""
    ranked, below, good, total = defaultdict(lambda: [0, 0]), 0, 0, 0.0
    for returned, score in pairs:
        ranked[score][returned] += 1
    for score in sorted(ranked):
        no, yes = ranked[score]
        total, below, good = total + yes * (below + no / 2), below + no, good + yes
    return total / (below * good)


def test_return_scores_rank_like_the_latest_visit(spark, sf001):
    folder = scratch_path(spark, "returns")
    got = ml_jobs.predict_return_visits(spark, sf001, folder=folder).collect()
    days = ml_jobs.visits.visit_days(read_table(spark, sf001, "login_flow"))
    last = dict(map(tuple, days.where("day BETWEEN '2025-10-01' AND '2025-10-31'").groupBy("device").agg(F.max("day")).collect()))
    back = {r[0] for r in days.where("day >= '2025-11-01' AND day < '2025-12-01'").select("device").collect()}
    assert {r["device"]: r["returned"] for r in got} == {d: int(d in back) for d in last} and len(got) == len(last)
    area = _area((r["returned"], r["score"]) for r in got)
    assert area >= _area((r["returned"], last[r["device"]]) for r in got) - 0.05
    assert spark.read.parquet(f"{folder}/quality").first()["value"] == pytest.approx(area, abs=0.01)
    assert LogisticRegressionModel.load(f"{folder}/model").numFeatures == 4
