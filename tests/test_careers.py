"""Player snapshots and best runs, against plain Python over made-up rows and the small tables."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest

from dimweave.plans import basketball, careers
from tests.conftest import data_dir
from tests.handmade import write_table

D = datetime.date


def season(name, year, pts, **more):
    return {"player_name": name, "season": year, "pts": pts, **more}


def test_snapshots_carry_the_last_season_played(spark, scratch):
    rows = [season("A", 2000, 21.0, gp=5), season("A", 2000, None, gp=9), season("A", 2002, 15.0), season("B", 2002, None)]
    write_table(spark, scratch, "player_seasons", [*rows, season(None, 2003, 1.0)])
    got = {
        (r.player_name, r.current_season): ([(s.season, s.gp) for s in r.seasons], r.scoring_class, r.years_since_last_season, r.is_active)
        for r in careers.players_cumulative(spark, scratch).collect()
    }
    assert got == {
        ("A", 2000): ([(2000, 5)], "star", 0, True),
        ("A", 2001): ([(2000, 5)], "star", 1, False),
        ("A", 2002): ([(2000, 5), (2002, None)], "average", 0, True),
        ("A", 2003): ([(2000, 5), (2002, None)], "average", 1, False),
        ("B", 2002): ([(2002, None)], "bad", 0, True),
        ("B", 2003): ([(2002, None)], "bad", 1, False),
    }


def test_snapshots_have_the_columns_of_the_stored_table(spark):
    root = data_dir("sf0.001")
    types = lambda df: [(f.name, f.dataType.simpleString()) for f in df.schema]
    assert types(careers.players_cumulative(spark, root)) == types(basketball.players(spark, root))


@pytest.mark.parametrize("length", [3, 90])
def test_best_stretch_equals_trying_every_stretch(spark, length):
    root = data_dir("sf0.01")
    by_team = defaultdict(list)
    for g in {r.game_id: r for r in basketball.games(spark, root).collect()}.values():
        if g.home_team_wins in (0, 1):
            by_team[g.home_team_id].append((g.game_date_est, g.game_id, g.home_team_wins))
            by_team[g.visitor_team_id].append((g.game_date_est, g.game_id, 1 - g.home_team_wins))
    expected = []
    for team, played in by_team.items():
        played.sort()
        size = min(length, len(played))
        stretches = [played[i : i + size] for i in range(len(played) - size + 1)]
        best = max(stretches, key=lambda s: sum(g[2] for g in s))
        expected.append((team, size, sum(g[2] for g in best), best[0][0], best[-1][0]))
    assert sorted(map(tuple, careers.team_best_90_game_stretch(spark, root, length).collect())) == sorted(expected)


def test_scoring_streaks_equal_a_plain_walk(spark):
    root = data_dir("sf0.01")
    dates = {r.game_id: r.game_date_est for r in basketball.games(spark, root).collect()}
    box = {(r.game_id, r.team_id, r.player_id): r.pts for r in basketball.game_details(spark, root).collect()}
    points = defaultdict(lambda: defaultdict(int))
    for (game, _, player), pts in box.items():
        if pts is not None and game in dates:
            points[player][dates[game], game] += pts
    expected = []
    for player, played in points.items():
        runs = [[]]
        for (date, _), pts in sorted(played.items()):
            if pts > 10:
                runs[-1].append((date, pts))
            else:
                runs.append([])
        best = max(runs, key=len)
        if best:
            expected.append((player, len(best), sum(p for _, p in best), best[0][0], best[-1][0]))
    assert sorted(map(tuple, careers.player_scoring_streaks(spark, root).collect())) == sorted(expected)
