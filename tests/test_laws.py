"""Laws that tie the operators together, checked on the sf0.01 and odd tables.

A one-period step equals the backfill's rows of that period; a type-2
increment equals the history rebuilt one period later; single-period
snapshots equal the backfill's rows; histories tile their periods; keys are
unique; date lists strictly descend; summary totals agree across levels.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from dimweave.operators.activity import datelist_as_of, datelist_backfill
from dimweave.operators.checks import check_key, check_tiling
from dimweave.operators.cumulative import cumulate_as_of, cumulate_backfill
from dimweave.operators.lifecycle import lifecycle_as_of, lifecycle_backfill
from dimweave.plans import basketball, films, web
from tests.compare import same_rows
from tests.conftest import data_dir

DATASETS = ["sf0.01", "odd"]
DAY = datetime.date(2023, 1, 10)


@pytest.fixture(params=DATASETS)
def root(request):
    return data_dir(request.param)


def assert_same(a, b):
    ok, msg = same_rows(a, b)
    assert ok, msg


def test_actor_step_equals_backfill(spark, root):
    full = films.actors_cumulative(spark, root).where(F.col("current_year") == 2021)
    assert_same(films.actors_cumulative_step(spark, root), full)


def test_actor_snapshot_of_one_year_equals_backfill(spark, root):
    cr = films.keyed_credits(spark, root)
    rollup = films.yearly_rollup(cr)
    full = cumulate_backfill(rollup, "actorid", "year")
    top = cr.agg(F.max("year")).first()[0]
    for year in (1975, 2000, top + 1):
        assert_same(cumulate_as_of(rollup, "actorid", "year", year), full.where(F.col("current_year") == year))


def test_user_browser_step_equals_backfill(spark, root):
    full = web.user_devices_cumulated(spark, root).where(F.col("today_date") == F.lit(DAY))
    assert_same(web.user_devices_cumulated_step(spark, root), full)


def test_host_step_equals_backfill(spark, root):
    full = web.hosts_cumulated(spark, root).where(F.col("today_date") == F.lit(DAY))
    assert_same(web.hosts_cumulated_step(spark, root), full)


def test_date_list_of_one_day_and_chunks_equal_backfill(spark, root):
    act = web.host_days(web.valid_events(web.events(spark, root)))
    through = datetime.date(2023, 2, 1)
    full = datelist_backfill(act, ["host"], through)
    for day in (datetime.date(2023, 1, 1), DAY, through):
        assert_same(datelist_as_of(act, ["host"], day), full.where(F.col("today_date") == F.lit(day)))
    chunks = datelist_backfill(act, ["host"], through, first=DAY, last=datetime.date(2023, 1, 20))
    window = full.where(F.col("today_date").between(F.lit(DAY), F.lit(datetime.date(2023, 1, 20))))
    assert_same(chunks, window)


def test_date_lists_descend_and_grow_by_today(spark, root):
    snaps = web.hosts_cumulated(spark, root)
    bad = snaps.where(
        F.exists(
            F.sequence(F.lit(2), F.greatest(F.size("host_activity_datelist"), F.lit(2))),
            lambda i: F.get("host_activity_datelist", i - 1) >= F.get("host_activity_datelist", i - 2),
        )
    )
    assert bad.count() == 0
    prev = snaps.select("host", F.date_add("today_date", 1).alias("today_date"),
                        F.col("host_activity_datelist").alias("_prev"))
    j = snaps.join(prev, ["host", "today_date"], "left")
    expected = F.when(F.element_at("host_activity_datelist", 1) == F.col("today_date"),
                      F.slice("host_activity_datelist", 2, 10_000)).otherwise(F.col("host_activity_datelist"))
    grown = j.where(F.col("_prev").isNotNull() & (F.col("_prev") != expected))
    assert grown.count() == 0


def test_player_step_equals_backfill(spark, root):
    full = basketball.player_state_change(spark, root).where(F.col("current_season") == 2022)
    assert_same(basketball.player_state_change_step(spark, root), full)


def test_lifecycle_of_one_period_equals_backfill(spark, root):
    seasons = basketball.player_seasons(spark, root)
    full = lifecycle_backfill(seasons, ["player_name"], "season", through=2023)
    for season in (1996, 2010, 2022, 2023):
        assert_same(lifecycle_as_of(seasons, ["player_name"], "season", season),
                    full.where(F.col("current_season") == season))


def test_actor_increment_equals_rebuild(spark, root):
    inc = films.actors_history_scd_increment(spark, root).drop("actor")
    rebuilt = films.actors_history_scd_backfill(spark, root, 2022).drop("actor")
    assert_same(inc, rebuilt)


def test_player_increment_equals_rebuild(spark, root):
    assert_same(basketball.players_history_scd_increment(spark, root),
                basketball.players_history_scd_backfill(spark, root, 2022))


def test_histories_tile_their_periods(spark, root):
    assert check_tiling(films.actors_history_scd_backfill(spark, root), "actorid").count() == 0
    assert check_tiling(films.actors_history_scd_increment(spark, root), "actorid").count() == 0
    players = basketball.players_history_scd_backfill(spark, root)
    assert check_tiling(players, "player_name", "start_season", "end_season", "current_season").count() == 0


def test_streaks_are_runs_of_equal_values(spark, root):
    streaks = films.actor_change_streaks(spark, root)
    runs = streaks.groupBy("actorid", "streak_identifier").agg(
        F.count_distinct(F.coalesce("quality_class", F.lit("<null>")), "is_active").alias("values"),
        (F.max("current_year") - F.min("current_year") + 1 - F.count(F.lit(1))).alias("holes"),
    )
    assert runs.where((F.col("values") != 1) | (F.col("holes") != 0)).count() == 0


def test_keys_are_unique(spark, root):
    assert check_key(films.actors_cumulative(spark, root), ["actorid", "current_year"]).count() == 0
    assert check_key(web.user_devices_cumulated(spark, root), ["user_id", "today_date", "browser_type"]).count() == 0
    assert check_key(basketball.player_state_change(spark, root), ["player_name", "current_season"]).count() == 0
    assert check_key(web.user_lifecycle_states(spark, root), ["user_id", "today_date"]).count() == 0


def test_points_total_the_same_at_every_level(spark, root):
    for summary in (basketball.player_points_team_wins(spark, root),
                    basketball.player_points_team_wins_deduped(spark, root)):
        totals = summary.groupBy("aggregation_level").agg(F.sum("total_pts_by_player").alias("t")).collect()
        assert len({r.t for r in totals}) == 1 and len(totals) == 3


def test_deduped_summary_never_exceeds_the_raw_one(spark, root):
    key = ["aggregation_level", "player_id", "player_name", "team_id", "team_city", "season"]
    raw = basketball.player_points_team_wins(spark, root)
    ded = basketball.player_points_team_wins_deduped(spark, root)
    j = raw.alias("r").join(ded.alias("d"), key)
    assert j.where((F.col("d.total_pts_by_player") > F.col("r.total_pts_by_player"))
                   | (F.col("d.total_wins_by_team") != F.col("r.total_wins_by_team"))).count() == 0
    assert j.count() == raw.count() == ded.count()


def test_state_counts_add_up_to_players_started(spark, root):
    counts = basketball.player_state_counts(spark, root).groupBy("current_season").agg(F.sum("players").alias("n"))
    states = basketball.player_state_change(spark, root)
    firsts = states.select("player_name", "first_active_season").distinct()
    seasons = states.select("current_season").distinct()
    started = seasons.join(firsts, F.col("first_active_season") <= F.col("current_season")).groupBy(
        "current_season").agg(F.count(F.lit(1)).alias("n"))
    assert_same(counts, started)


def test_leaderboards_are_sorted_and_ranked(spark, root):
    board = basketball.player_team_points_leaderboard(spark, root).collect()
    values = [r.total_pts_by_player for r in board]
    assert values == sorted(values, reverse=True)
    for r in board[:50]:
        assert r.rank == 1 + sum(1 for v in values if v > r.total_pts_by_player)
    assert len(board) == basketball.player_points_team_wins(spark, root).where(
        F.col("aggregation_level") == "player_pts_by_team").count()


def test_quarantine_and_valid_rows_make_the_input(spark, root):
    ev = web.events(spark, root)
    valid, bad = web.split_event_times(ev)
    assert valid.count() + bad.count() == ev.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
