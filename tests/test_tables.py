"""Stored tables: period partitions, resumable backfills, one-period advances and
versioned histories."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from dimweave.plans import basketball, films, web
from dimweave.sources.periods import completed_periods, read_period, run_resumable_backfill, write_periods
from dimweave.sources.tables import SCHEMAS
from tests.compare import same_rows
from tests.conftest import data_dir

ROOT = "sf0.01"


def assert_same(a, b):
    ok, msg = same_rows(a, b)
    assert ok, msg


def test_rewriting_a_period_replaces_only_that_period(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1, "a", 2000), (2, "b", 2000), (3, "c", 2001)], "k int, v string, p int")
    write_periods(df, path, "p")
    write_periods(spark.createDataFrame([(9, "z", 2000)], "k int, v string, p int"), path, "p")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "p").collect())
    assert got == [(3, "c", 2001), (9, "z", 2000)]


def test_backfill_resumes_after_a_stop(spark, scratch):
    root = data_dir(ROOT)
    path = f"{scratch}/actors"
    cr = films.keyed_credits(spark, root)
    lo, hi = cr.agg(F.min("year"), F.max("year")).first()
    rollup = films.yearly_rollup(cr)

    def build(first, last):
        from dimweave.operators.cumulative import cumulate_backfill

        return cumulate_backfill(rollup, "actorid", "year", through=hi + 1, first=first, last=last).select(
            *films.ACTOR_COLUMNS
        )

    # a first run that stopped after its first chunks
    first_years = list(range(lo, lo + 10))
    assert run_resumable_backfill(spark, build, first_years, path, "current_year", chunk=5) == first_years
    written = films.write_actors(spark, root, path, chunk=16)
    assert written == list(range(lo + 9, hi + 2))
    assert completed_periods(spark, path) == list(range(lo, hi + 1))
    assert_same(spark.read.parquet(path).select(*films.ACTOR_COLUMNS), films.actors_cumulative(spark, root))
    # the year after the last credits stays open for credits still to come
    assert films.write_actors(spark, root, path) == [hi + 1]
    assert films.write_actors(spark, root, path, since=hi) == [hi, hi + 1]


def test_actor_advance_reads_one_partition_and_replaces_one(spark, scratch):
    root = data_dir(ROOT)
    path = f"{scratch}/actors"
    write_periods(films.actors_cumulative(spark, root).where(F.col("current_year") <= 2020), path, "current_year")
    before = sorted(os.listdir(f"{path}/current_year=2019"))
    prev = read_period(spark, path, "current_year", 2020)
    assert "current_year=2020" in prev._jdf.queryExecution().executedPlan().toString()
    out = films.advance_actors(spark, root, path, 2021)
    assert_same(out.select(*films.ACTOR_COLUMNS), films.actors_cumulative_step(spark, root))
    assert sorted(os.listdir(f"{path}/current_year=2019")) == before
    rows = out.count()
    # rerunning the year replaces its folder; no key is duplicated
    again = films.advance_actors(spark, root, path, 2021)
    assert again.count() == rows


def test_date_list_tables_and_advances(spark, scratch):
    root = data_dir(ROOT)
    day = datetime.date(2023, 1, 10)
    users = f"{scratch}/user_devices"
    web.write_user_devices(spark, root, users, chunk=10)
    assert_same(spark.read.parquet(users).select(*web.USER_DEVICE_COLUMNS), web.user_devices_cumulated(spark, root))
    out = web.advance_user_devices(spark, root, users, day)
    assert_same(out.select(*web.USER_DEVICE_COLUMNS), web.user_devices_cumulated_step(spark, root))
    hosts = f"{scratch}/hosts"
    web.write_hosts(spark, root, hosts, chunk=40)
    out = web.advance_hosts(spark, root, hosts, day)
    assert_same(out.select(*web.HOST_COLUMNS), web.hosts_cumulated_step(spark, root))
    assert_same(spark.read.parquet(hosts).select(*web.HOST_COLUMNS), web.hosts_cumulated(spark, root))


def test_event_day_filter_reaches_the_scan(spark):
    root = data_dir(ROOT)
    plan = web.events_of_day(web.events(spark, root), datetime.date(2023, 1, 10))._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(event_time,2023-01-10)" in plan


def test_history_versions_live_side_by_side(spark, scratch):
    root = data_dir(ROOT)
    path = films.store_actor_history(spark, root, f"{scratch}/history")
    v2021 = read_period(spark, path, "current_year", 2021).collect()
    v2022 = films.advance_actor_history(spark, root, path, 2022)
    assert_same(v2022.drop("actor"), films.actors_history_scd_increment(spark, root).drop("actor"))
    again = read_period(spark, path, "current_year", 2021)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, v2021), key=repr)


def test_player_tables(spark, scratch):
    root = data_dir(ROOT)
    states = f"{scratch}/states"
    basketball.write_player_states(spark, root, states, chunk=7)
    assert_same(spark.read.parquet(states).select(*basketball.STATE_COLUMNS), basketball.player_state_change(spark, root))
    out = basketball.advance_player_states(spark, root, states, 2022)
    assert_same(out.select(*basketball.STATE_COLUMNS), basketball.player_state_change_step(spark, root))
    hist = f"{scratch}/player_history"
    basketball.store_player_history(spark, root, hist)
    nxt = basketball.advance_player_history(spark, root, hist, 2022)
    assert_same(nxt.select(*basketball.PLAYER_SCD_COLUMNS), basketball.players_history_scd_increment(spark, root))


def test_summary_and_dedupe_tables(spark, scratch):
    root = data_dir(ROOT)
    first = basketball.store_summary(spark, root, f"{scratch}/summary").count()
    # a second run replaces the table rather than appending to it
    second = basketball.store_summary(spark, root, f"{scratch}/summary").count()
    assert first == second == basketball.player_points_team_wins(spark, root).count()
    box = basketball.store_game_details_dedupe(spark, root, f"{scratch}/box")
    assert_same(box, basketball.game_details_dedupe(spark, root))
    bad, good = web.store_event_times(spark, root, f"{scratch}/events")
    assert spark.read.parquet(bad).count() + spark.read.parquet(good).count() == web.events(spark, root).count()


def test_days_that_arrive_later_reach_the_stored_lists(spark, scratch):
    # made-up requests: three days, then two more
    row = lambda d: ("/", None, None, None, "h", f"2023-01-0{d} 10:00:00")
    schema = SCHEMAS["web_events"]
    log, path = f"{scratch}/web_events.parquet", f"{scratch}/hosts"
    for days in (range(1, 4), range(4, 6)):
        spark.createDataFrame([row(d) for d in days], schema).write.mode("append").parquet(log)
        web.write_hosts(spark, scratch, path)
    stored = spark.read.parquet(path)
    assert_same(stored.select(*web.hosts_cumulated(spark, scratch).columns), web.hosts_cumulated(spark, scratch))
