"""Core operators against brute-force Python on random small inputs."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimweave.operators.activity import datelist_backfill, datelist_bitmask
from dimweave.operators.lifecycle import lifecycle_backfill
from dimweave.operators.ranking import rank_desc
from dimweave.operators.scd import scd2_backfill

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
KEYS = st.sampled_from(["k1", "k2", "k3"])
D0 = datetime.date(2023, 1, 1)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=25), st.integers(1, 4))
def test_rank_matches_counting_greater_values(spark, values, buckets):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.rank for r in rank_desc(df, "v", buckets=buckets).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        expected = 1 + (len(present) if v is None else sum(1 for u in present if u > v))
        assert got[i] == expected


def lifecycle_brute(active: dict[str, set[int]], through: int):
    out = set()
    for k, periods in active.items():
        first = min(periods)
        for p in range(first, through + 1):
            last = max(q for q in periods if q <= p)
            if p == first:
                state = "New"
            elif p in periods:
                state = "Continued Playing" if p - 1 in periods else "Returned from Retirement"
            else:
                state = "Retired" if p - 1 in periods else "Stayed Retired"
            out.add((k, first, last, state, p))
    return out


@SETTINGS
@given(st.lists(st.tuples(KEYS, st.integers(2000, 2008)), min_size=1, max_size=20))
def test_lifecycle_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows + rows[:2], "k string, p int")
    active: dict[str, set[int]] = {}
    for k, p in rows:
        active.setdefault(k, set()).add(p)
    through = max(p for _, p in rows) + 1
    got = {tuple(r) for r in lifecycle_backfill(df, ["k"], "p").collect()}
    assert got == lifecycle_brute(active, through)


@SETTINGS
@given(st.lists(st.tuples(KEYS, st.integers(0, 12)), min_size=1, max_size=20), st.integers(0, 14))
def test_date_lists_match_brute_force(spark, rows, extra):
    df = spark.createDataFrame([(k, D0 + datetime.timedelta(days=d)) for k, d in rows], "k string, day date")
    last = max(d for _, d in rows) + extra
    through = D0 + datetime.timedelta(days=last)
    got = {(r.k, r.today_date): list(r.datelist) for r in datelist_backfill(df, ["k"], through).collect()}
    expected = {}
    for k in {k for k, _ in rows}:
        days = sorted({d for kk, d in rows if kk == k}, reverse=True)
        for t in range(min(days), last + 1):
            expected[(k, D0 + datetime.timedelta(days=t))] = [D0 + datetime.timedelta(days=d) for d in days if d <= t]
    assert got == expected


@SETTINGS
@given(st.dictionaries(KEYS, st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([True, False, None])),
                                      min_size=1, max_size=8), min_size=1))
def test_history_runs_match_brute_force(spark, series):
    rows = [(k, 2000 + i, c, f) for k, vals in series.items() for i, (c, f) in enumerate(vals)]
    df = spark.createDataFrame(rows, "k string, p int, c string, f boolean")
    as_of = 2005
    got = {(r.k, r.c, r.f, r.start_date, r.end_date) for r in scd2_backfill(df, ["k"], "p", ["c", "f"], as_of).collect()}
    expected = set()
    for k, vals in series.items():
        vals = vals[: as_of - 2000 + 1]
        start = 0
        for i in range(1, len(vals) + 1):
            if i == len(vals) or vals[i] != vals[start]:
                expected.add((k, vals[start][0], vals[start][1], 2000 + start, 2000 + i - 1))
                start = i
    assert got == expected


@SETTINGS
@given(st.lists(st.sets(st.integers(0, 40), max_size=10), min_size=1, max_size=5))
def test_bitmask_matches_brute_force(spark, age_sets):
    as_of = datetime.date(2023, 3, 1)
    rows = [(i, [as_of - datetime.timedelta(days=a) for a in sorted(ages)], as_of) for i, ages in enumerate(age_sets)]
    df = spark.createDataFrame(rows, "i int, days array<date>, today_date date")
    got = {r.i: r for r in datelist_bitmask(df, "days").collect()}
    for i, ages in enumerate(age_sets):
        value = sum(2 ** (32 - a) for a in ages if a <= 32)
        low = value & 0xFFFFFFFF
        assert got[i].datelist_int == value
        assert got[i].datelist_int_binary == format(low, "032b")
        assert got[i].cnt_active_dates == bin(low).count("1")


@SETTINGS
@given(st.lists(st.tuples(KEYS, st.integers(0, 40)), min_size=1, max_size=25))
def test_weekly_retention_matches_brute_force(spark, rows):
    from dimweave.operators.activity import cohort_retention

    def monday(d):
        return d - datetime.timedelta(days=d.weekday())

    dated = [(k, D0 + datetime.timedelta(days=d)) for k, d in rows]
    df = spark.createDataFrame(dated, "k string, day date")
    got = {(r.cohort, r.offset): (r.size, r.active) for r in cohort_retention(df, ["k"]).collect()}
    firsts = {}
    for k, d in dated:
        firsts[k] = min(firsts.get(k, d), d)
    sizes = {}
    for k, d in firsts.items():
        sizes[monday(d)] = sizes.get(monday(d), 0) + 1
    active = {}
    for k, d in set(dated):
        cohort = monday(firsts[k])
        active.setdefault((cohort, (monday(d) - cohort).days // 7), set()).add(k)
    last = max(monday(d) for _, d in dated)
    every = [(c, o) for c in sizes for o in range((last - c).days // 7 + 1)]
    assert got == {key: (sizes[key[0]], len(active.get(key, ()))) for key in every}


@SETTINGS
@given(st.lists(st.tuples(KEYS, st.integers(0, 200)), min_size=1, max_size=25))
def test_monthly_retention_matches_brute_force(spark, rows):
    from dimweave.operators.activity import cohort_retention

    def month(d):
        return d.replace(day=1)

    def months_apart(a, b):
        return (a.year - b.year) * 12 + a.month - b.month

    dated = [(k, D0 + datetime.timedelta(days=d)) for k, d in rows]
    df = spark.createDataFrame(dated, "k string, day date")
    got = {(r.cohort, r.offset): (r.size, r.active) for r in cohort_retention(df, ["k"], unit="month").collect()}
    firsts = {}
    for k, d in dated:
        firsts[k] = min(firsts.get(k, d), d)
    sizes = {}
    for k, d in firsts.items():
        sizes[month(d)] = sizes.get(month(d), 0) + 1
    active = {}
    for k, d in set(dated):
        cohort = month(firsts[k])
        active.setdefault((cohort, months_apart(month(d), cohort)), set()).add(k)
    last = max(month(d) for _, d in dated)
    every = [(c, o) for c in sizes for o in range(months_apart(last, c) + 1)]
    assert got == {key: (sizes[key[0]], len(active.get(key, ()))) for key in every}
