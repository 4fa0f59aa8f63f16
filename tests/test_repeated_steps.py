"""Advancing a stored table one period at a time, from its first period, reproduces
the backfill of every period."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from dimweave.plans import basketball, films, web
from dimweave.sources.periods import write_periods
from tests.compare import same_rows
from tests.handmade import write_table


def assert_same(a, b):
    ok, msg = same_rows(a, b)
    assert ok, msg


def test_actor_steps_rebuild_the_dimension(spark, scratch):
    ratings = [8.5, None, 6.1, 7.2, 9.0, 5.0, 7.0]
    rows = []
    for i in range(24):
        year = 2000 + (i * 5) % 7
        rows.append({"actor": f"name {i % 5}" if i % 6 else None, "actorid": f"a{i % 4}", "film": f"film {i}",
                     "year": year, "votes": i, "rating": ratings[i % 7], "filmid": f"tt{i % 9}" if i % 8 else None})
    rows.append(dict(rows[0]))
    write_table(spark, scratch, "actor_films", rows)
    full = films.actors_cumulative(spark, scratch)
    path = f"{scratch}/actors"
    write_periods(full.where(F.col("current_year") == 2000), path, "current_year")
    for year in range(2001, 2008):
        films.advance_actors(spark, scratch, path, year)
    assert_same(spark.read.parquet(path).select(*films.ACTOR_COLUMNS), full)


def test_host_steps_rebuild_the_date_lists(spark, scratch):
    events = []
    for i in range(40):
        day = 1 + (i * 7) % 9
        events.append({"url": "/", "user_id": Decimal(i % 3), "device_id": Decimal(1),
                       "host": ["a.example", "B.example", "a.example.", None][i % 4],
                       "event_time": f"2023-01-{day:02d} 0{i % 10}:00:00"})
    write_table(spark, scratch, "web_events", events)
    write_table(spark, scratch, "devices", [{"device_id": Decimal(1), "browser_type": "Chrome"}])
    full = web.hosts_cumulated(spark, scratch)
    first = full.agg(F.min("today_date")).first()[0]
    last = full.agg(F.max("today_date")).first()[0]
    path = f"{scratch}/hosts"
    write_periods(full.where(F.col("today_date") == F.lit(first)), path, "today_date")
    day = first + datetime.timedelta(days=1)
    while day <= last:
        web.advance_hosts(spark, scratch, path, day)
        day += datetime.timedelta(days=1)
    assert_same(spark.read.parquet(path).select(*web.HOST_COLUMNS), full)


def test_player_steps_rebuild_the_states(spark, scratch):
    seasons = [{"player_name": f"p{i % 5}", "season": 2010 + (i * 3) % 8} for i in range(30)]
    seasons.append({"player_name": None, "season": 2012})
    write_table(spark, scratch, "player_seasons", seasons)
    full = basketball.player_state_change(spark, scratch)
    path = f"{scratch}/states"
    write_periods(full.where(F.col("current_season") == 2010), path, "current_season")
    for season in range(2011, 2019):
        basketball.advance_player_states(spark, scratch, path, season)
    assert_same(spark.read.parquet(path).select(*basketball.STATE_COLUMNS), full)
