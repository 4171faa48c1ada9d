"""Randomised checks of the skew-safe ordered scans against a brute-force computation in Python."""

from hypothesis import given, settings
from hypothesis import strategies as st

from gatelog.operators.sequences import number_rows, previous_values, running_totals

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "hot", None]), st.integers(0, 200), st.integers(0, 9)),
                min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


def _brute(rows):
    prev, run = {}, {}
    for g in {r[0] for r in rows}:
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: r[1])
        total = 0
        for i, (_, t, w) in enumerate(ordered):
            prev[(g, t)] = ordered[i - 1][1] if i else None
            total += w
            run[(g, t)] = total
    return prev, run


@settings(max_examples=6, deadline=None)
@given(rows=ROWS, width=st.integers(1, 80), parts=st.integers(1, 9))
def test_ordered_scans_match_brute_force(spark, rows, width, parts):
    df = spark.createDataFrame(rows, "g string, t long, w long")
    prev, run = _brute(rows)
    got_prev = {(r.g, r.t): r.prev_t for r in previous_values(df, ["g"], ["t"], ["t"], width).collect()}
    got_run = {(r.g, r.t): r.running for r in running_totals(df, ["g"], ["t"], "w", partitions=parts).collect()}
    assert got_prev == prev
    assert got_run == run


def test_rows_are_numbered_in_order_without_gaps(spark):
    df = spark.range(1000).selectExpr("(id * 7919) % 1000 as n", "'own' as place")
    for parts in (1, 7):
        assert all(r.n == r.place_of for r in number_rows(df, ["n"], "place_of", parts).collect())
    assert number_rows(df.where("n < 0"), ["n"]).count() == 0


def _segment(days):
    """The day-cadence rules written out directly: first rule that holds wins."""
    gaps = [b - a for a, b in zip(days, days[1:])]
    if len(days) == 1:
        return "first_visit"
    if all(26 < g < 34 for g in gaps):
        return "monthly"
    if all(g == 7 for g in gaps):
        return "weekly"
    if all(12 < g < 16 for g in gaps):
        return "biweekly"
    if all(g < 8 for g in gaps) and all(a + b < 8 for a, b in zip(gaps, gaps[1:])):
        return "frequent"
    if all(g < 8 for g in gaps):
        return "continuous"
    return "other"


DEVICES = st.lists(st.lists(st.integers(0, 120), min_size=1, max_size=7, unique=True), min_size=1, max_size=12)


@settings(max_examples=5, deadline=None)
@given(devices=DEVICES)
def test_day_segments_match_brute_force(spark, devices):
    import datetime as dt

    from gatelog.operators import visits
    start = dt.date(2025, 9, 1)
    rows = [(f"d{i}", start + dt.timedelta(days=d)) for i, days in enumerate(devices) for d in days]
    df = spark.createDataFrame(rows, "device string, day date")
    got = {r.device: r.s for r in visits.day_gaps(df).select("device", visits.day_segment().alias("s")).collect()}
    want = {f"d{i}": _segment(sorted(days)) for i, days in enumerate(devices)}
    assert got == want
