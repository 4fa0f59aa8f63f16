"""Game outcomes, leaderboards and late player seasons over made-up rows with hand-computed results."""

from __future__ import annotations

import datetime

import pytest

from dimweave.plans import basketball, careers
from tests.handmade import write_table


@pytest.fixture()
def season(spark, scratch):
    """Three teams: 1 wins at home, 2 wins away, then 1 and 3 play a game without a result; game 9 is missing."""
    game = lambda i, home, away, won, year=2020: {
        "game_id": i, "home_team_id": home, "visitor_team_id": away, "home_team_wins": won, "season": year,
        "game_date_est": datetime.date(2020, 1, i), "game_status_text": "Final",
    }
    write_table(spark, scratch, "games", [game(1, 1, 2, 1), game(2, 1, 2, 0), game(3, 1, 3, None, 2021), game(4, 3, 1, 1, 2021), game(4, 3, 1, 1, 2021)])
    box = lambda g, team, player, pts: {
        "game_id": g, "team_id": team, "team_city": f"C{team}", "player_id": player, "player_name": f"P{player}", "pts": pts,
    }
    rows = [box(1, 1, 10, 7), box(1, 2, 20, 5), box(2, 1, 10, None), box(2, 2, 20, 9), box(3, 1, 10, 4), box(4, 3, 30, 6), box(9, 2, 20, 3)]
    write_table(spark, scratch, "game_details", rows)
    return scratch


def test_outcomes(spark, season):
    found = basketball.game_outcomes(spark, season).select("game_id", "team_id", "season", "player_pts", "win").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, 1, 2020, 7, 1),  # won at home
        (1, 2, 2020, 5, 0),
        (2, 1, 2020, 0, 0),  # no points recorded
        (2, 2, 2020, 9, 1),  # won away
        (3, 1, 2021, 4, 0),  # no result
        (4, 3, 2021, 6, 1), (4, 3, 2021, 6, 1),  # the game is listed twice
        (9, 2, None, 3, 0),  # the game is not listed
    ], key=str)


def test_teams_by_wins(spark, season):
    found = basketball.team_wins_leaderboard(spark, season).collect()
    assert sorted(map(tuple, found)) == [("1", "C1", 1, 1), ("2", "C2", 1, 1), ("3", "C3", 1, 1)]
    extra = {"game_id": 1, "team_id": 4, "team_city": "C4", "player_id": 40, "player_name": "P40", "pts": None}
    rows = [r.asDict() for r in basketball.game_details(spark, season).collect()]
    rows = [r for r in rows if (r["game_id"], r["team_id"]) != (2, 2)]
    write_table(spark, season, "game_details", [*rows, extra])
    found = basketball.team_wins_leaderboard(spark, season).collect()
    # two teams share the first rank, so the others are third
    assert sorted(map(tuple, found)) == [("1", "C1", 1, 1), ("2", "C2", 0, 3), ("3", "C3", 1, 1), ("4", "C4", 0, 3)]


def test_players_by_points_in_a_season(spark, season):
    found = basketball.player_season_points_leaderboard(spark, season).collect()
    assert [r.total_pts_by_player for r in found] == [14, 12, 7, 4, 3]
    assert {tuple(r) for r in found} == {
        ("20", "P20", "2020", 14, 1), ("30", "P30", "2021", 12, 2), ("10", "P10", "2020", 7, 3),
        ("10", "P10", "2021", 4, 4), ("20", "P20", "(Overall)", 3, 5),
    }


def test_late_seasons_split_and_join_intervals(spark, scratch):
    snap = lambda name, year, active, kind: {
        "player_name": name, "current_season": year, "is_active": active, "scoring_class": kind, "seasons": [], "years_since_last_season": 0,
    }
    stored = [snap("Ann", y, y != 2020, "good") for y in (2019, 2020, 2021, 2022)] + [snap("Bo", 2022, True, "bad")]
    write_table(spark, scratch, "players", stored)
    log = [("Ann", 2020, 18.0), ("Ann", 2020, 3.0), ("Ann", 2017, 25.0), ("Cy", 2021, None), ("Bo", 2022, 30.0), (None, 2020, 9.0), ("Bo", 2023, 9.0)]
    write_table(spark, scratch, "player_seasons", [{"player_name": n, "season": y, "pts": p} for n, y, p in log])
    found = careers.players_history_scd_catch_up(spark, scratch).collect()
    assert sorted(tuple(r)[:5] for r in found) == [
        ("Ann", "good", True, 2019, 2022),  # the late season closes the gap
        ("Ann", "star", False, 2018, 2018),
        ("Ann", "star", True, 2017, 2017),
        ("Bo", "bad", True, 2022, 2022),  # as stored
        ("Cy", "bad", False, 2022, 2022),
        ("Cy", "bad", True, 2021, 2021),
    ]
