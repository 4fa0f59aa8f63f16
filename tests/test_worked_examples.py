"""Small worked examples with hand-computed results, including odd rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from dimweave.operators.activity import datelist_bitmask
from dimweave.operators.ranking import rank_desc
from dimweave.operators.scd import scd2_increment
from dimweave.plans import basketball, films, web
from tests.handmade import write_table

D = datetime.date


def credit(actorid, year, filmid, rating, actor="Same Name"):
    return {"actor": actor, "actorid": actorid, "film": f"film {filmid}", "year": year, "votes": 10,
            "rating": rating, "filmid": filmid}


CREDITS = [
    credit("a1", 2019, "tt01", 8.0),
    credit("a1", 2019, "tt02", 9.0),
    credit("a1", 2021, "tt03", 7.0),
    credit("a2", 2020, "tt04", 8.0),
    credit("a2", 2021, "tt05", None),
    credit("a3", 2021, "tt06", 6.0),
]


def test_cumulative_dimension(spark, scratch):
    write_table(spark, scratch, "actor_films", CREDITS)
    rows = films.actors_cumulative(spark, scratch).collect()
    got = {(r.actorid, r.current_year): ([f.filmid for f in r.films], r.quality_class, r.is_active) for r in rows}
    assert got == {
        ("a1", 2019): (["tt02", "tt01"], "star", True),
        ("a1", 2020): (["tt02", "tt01"], "star", False),
        ("a1", 2021): (["tt03", "tt02", "tt01"], "average", True),
        ("a1", 2022): (["tt03", "tt02", "tt01"], "average", False),
        ("a2", 2020): (["tt04"], "good", True),
        ("a2", 2021): (["tt05", "tt04"], "good", True),
        ("a2", 2022): (["tt05", "tt04"], "good", False),
        ("a3", 2021): (["tt06"], "bad", True),
        ("a3", 2022): (["tt06"], "bad", False),
    }


def test_type2_history_ignores_shared_names(spark, scratch):
    # all three actors share one name; the history is keyed by id
    write_table(spark, scratch, "actor_films", CREDITS)
    rows = films.actors_history_scd_backfill(spark, scratch).collect()
    got = sorted((r.actorid, r.quality_class, r.is_active, r.start_date, r.end_date, r.current_year) for r in rows)
    assert got == [
        ("a1", "average", True, 2021, 2021, 2021),
        ("a1", "star", False, 2020, 2020, 2021),
        ("a1", "star", True, 2019, 2019, 2021),
        ("a2", "good", True, 2020, 2021, 2021),
        ("a3", "bad", True, 2021, 2021, 2021),
    ]


def test_rounding_is_half_up_on_the_rounded_mean(spark, scratch):
    # a mean of exactly 8 is not above 8; null ratings add nothing to the mean
    write_table(spark, scratch, "actor_films", [
        credit("b1", 2000, "tt1", 8.0), credit("b1", 2000, "tt2", 8.0), credit("b1", 2000, "tt3", 8.0),
        credit("b2", 2000, "tt4", 8.5), credit("b2", 2000, "tt5", 7.5), credit("b2", 2000, "tt6", None),
        credit("b3", 2000, "tt7", None),
    ])
    rows = {r.actorid: r for r in films.actor_year_rollup(spark, scratch).collect()}
    assert rows["b1"].avg_rating == 8.0 and rows["b1"].quality_class == "good"
    assert rows["b2"].avg_rating == 8.0 and rows["b2"].quality_class == "good"
    assert rows["b3"].avg_rating is None and rows["b3"].quality_class is None


def test_credit_order_puts_null_filmid_first_and_keeps_repeats(spark, scratch):
    write_table(spark, scratch, "actor_films", [
        credit("c1", 2000, "tt1", 5.0), credit("c1", 2000, None, 5.0),
        credit("c1", 2000, "tt3", 5.0), credit("c1", 2000, "tt3", 5.0),
    ])
    (row,) = films.actor_year_rollup(spark, scratch).collect()
    assert [f.filmid for f in row.films] == [None, "tt3", "tt3", "tt1"]


def _open(klass, active):
    return ("k", "name", klass, active, 2020, 2021)


def test_type2_increment_cases(spark):
    schema = "actorid string, actor string, quality_class string, is_active boolean, start_date int, end_date int"
    snap_schema = "actorid string, actor string, quality_class string, is_active boolean"
    cases = [
        (("good", True), [("good", True, 2020, 2022)]),
        (("star", True), [("good", True, 2020, 2021), ("star", True, 2022, 2022)]),
        (("good", False), [("good", True, 2020, 2021), ("good", False, 2022, 2022)]),
        ((None, True), [("good", True, 2020, 2021), (None, True, 2022, 2022)]),
        (None, [("good", True, 2020, 2021)]),
    ]
    for snap, expected in cases:
        hist = spark.createDataFrame([_open("good", True), ("k", "name", "bad", False, 2015, 2019)], schema)
        now = spark.createDataFrame([("k", "name", *snap)] if snap else [], snap_schema)
        out = scd2_increment(hist, now, ["actorid"], ["quality_class", "is_active"], 2022, label="actor").collect()
        got = sorted(((r.quality_class, r.is_active, r.start_date, r.end_date) for r in out), key=str)
        assert got == sorted([("bad", False, 2015, 2019), *expected], key=str), snap
        assert {r.current_year for r in out} == {2022}
    hist = spark.createDataFrame([], schema)
    now = spark.createDataFrame([("n", "new", "bad", True)], snap_schema)
    out = scd2_increment(hist, now, ["actorid"], ["quality_class", "is_active"], 2022, label="actor").collect()
    assert [(r.actorid, r.quality_class, r.is_active, r.start_date, r.end_date) for r in out] == [
        ("n", "bad", True, 2022, 2022)
    ]


U = Decimal("16665089995802500000")


def _events(spark, root):
    def ev(user, device, host, when):
        return {"url": "/", "referrer": None, "user_id": user, "device_id": device, "host": host, "event_time": when}

    write_table(spark, root, "web_events", [
        ev(U, Decimal(1), "h1", "2023-01-01 08:00:00"),
        ev(U, Decimal(1), "h1", "2023-01-01 08:00:00"),
        ev(U, Decimal(2), "h1", "2023-01-03T09:30:00.5"),
        ev(U, Decimal(3), "h2", "2023-01-02 10:00:00.123456"),
        ev(None, Decimal(1), "h1", "2023-01-02 11:00:00"),
        ev(Decimal(7), Decimal(9), None, "2023-01-03 12:00:00"),
        # made-up malformed and missing times, which every activity job ignores
        ev(U, Decimal(1), "h9", "2023-01-09 25:00:00"),
        ev(U, Decimal(1), "h9", "2023-02-30 10:00:00"),
        ev(U, Decimal(1), "h9", "2023-01-09 10:00:00.1234567"),
        ev(U, Decimal(1), "h9", None),
    ])
    write_table(spark, root, "devices", [
        {"device_id": Decimal(1), "browser_type": "Chrome"},
        {"device_id": Decimal(2), "browser_type": "Chrome"},
        {"device_id": Decimal(3), "browser_type": "Firefox"},
    ])


def test_user_browser_date_lists(spark, scratch):
    _events(spark, scratch)
    rows = web.user_devices_cumulated(spark, scratch).collect()
    got = {(r.user_id, r.browser_type, r.today_date.day): [d.day for d in r.device_activity_datelist] for r in rows}
    u = str(U)
    assert got == {
        (u, "Chrome", 1): [1], (u, "Chrome", 2): [1], (u, "Chrome", 3): [3, 1], (u, "Chrome", 4): [3, 1],
        (u, "Firefox", 2): [2], (u, "Firefox", 3): [2], (u, "Firefox", 4): [2],
    }


def test_host_date_lists_and_spine(spark, scratch):
    _events(spark, scratch)
    rows = web.hosts_cumulated(spark, scratch).collect()
    got = {(r.host, r.today_date.day): [d.day for d in r.host_activity_datelist] for r in rows}
    assert got == {
        ("h1", 1): [1], ("h1", 2): [2, 1], ("h1", 3): [3, 2, 1], ("h1", 4): [3, 2, 1],
        ("h2", 2): [2], ("h2", 3): [2], ("h2", 4): [2],
    }
    spine = [r.day for r in web.date_spine_days(spark, scratch).orderBy("day").collect()]
    assert spine == [D(2022, 12, 31), D(2023, 1, 1), D(2023, 1, 2), D(2023, 1, 3)]
    bad = web.web_events_quarantine(spark, scratch).collect()
    assert sorted((r.reason, r.event_time or "") for r in bad) == [
        ("malformed", "2023-01-09 10:00:00.1234567"),
        ("malformed", "2023-01-09 25:00:00"),
        ("malformed", "2023-02-30 10:00:00"),
        ("missing", ""),
    ]


def test_bitmask_ages(spark):
    as_of = D(2023, 1, 31)
    cases = [
        ([0], 4294967296, "0" * 32, 0, 2147483648),
        ([1], 2147483648, "1" + "0" * 31, 1, 1073741824),
        ([0, 2, 9], 5377097728, "01000000100000000000000000000000", 2, 2688548864),
        ([31], 2, "0" * 30 + "10", 1, 1),
        ([32], 1, "0" * 31 + "1", 1, 0),
        ([33], 0, "0" * 32, 0, 0),
    ]
    rows = [(i, [as_of - datetime.timedelta(days=a) for a in ages], as_of) for i, (ages, *_rest) in enumerate(cases)]
    df = spark.createDataFrame(rows, "k int, days array<date>, today_date date")
    got = {r.k: r for r in datelist_bitmask(df, "days").collect()}
    got31 = {r.k: r for r in datelist_bitmask(df, "days", top_bit=31).collect()}
    for i, (_ages, value, text, count, value31) in enumerate(cases):
        assert (got[i].datelist_int, got[i].datelist_int_binary, got[i].cnt_active_dates) == (value, text, count)
        assert got31[i].datelist_int == value31


def _seasons(spark, root):
    write_table(spark, root, "player_seasons", [
        {"player_name": "p1", "season": 2000}, {"player_name": "p1", "season": 2001},
        {"player_name": "p1", "season": 2001}, {"player_name": "p1", "season": 2004},
        {"player_name": "p2", "season": 2004}, {"player_name": None, "season": 2002},
    ])
    dense = [("p1", s, s in (2000, 2001, 2004)) for s in range(2000, 2005)] + [("p2", 2004, True)]
    write_table(spark, root, "players", [
        {"player_name": n, "current_season": s, "is_active": a, "scoring_class": "bad", "seasons": [],
         "years_since_last_season": 0} for n, s, a in dense
    ])


def test_lifecycle_from_the_season_log(spark, scratch):
    _seasons(spark, scratch)
    rows = basketball.player_state_change(spark, scratch).collect()
    got = sorted((r.player_name, r.current_season, r.first_active_season, r.last_active_season, r.season_state)
                 for r in rows)
    assert got == [
        ("p1", 2000, 2000, 2000, "New"),
        ("p1", 2001, 2000, 2001, "Continued Playing"),
        ("p1", 2002, 2000, 2001, "Retired"),
        ("p1", 2003, 2000, 2001, "Stayed Retired"),
        ("p1", 2004, 2000, 2004, "Returned from Retirement"),
        ("p1", 2005, 2000, 2004, "Retired"),
        ("p2", 2004, 2004, 2004, "New"),
        ("p2", 2005, 2004, 2004, "Retired"),
    ]


def test_reconcile_directions(spark, scratch):
    _seasons(spark, scratch)
    assert basketball.player_state_reconcile(spark, scratch).count() == 0
    sides = basketball.player_state_reconcile_symmetric(spark, scratch).collect()
    assert sorted((r.player_name, r.current_season, r.season_state, r.side) for r in sides) == [
        ("p1", 2005, "Retired", "seasons_only"),
        ("p2", 2005, "Retired", "seasons_only"),
    ]


def _box_scores(spark, root):
    write_table(spark, root, "games", [
        {"game_id": 1, "season": 2020, "home_team_id": 1, "visitor_team_id": 2, "home_team_wins": 1,
         "game_date_est": D(2020, 1, 1), "game_status_text": "Final"},
        {"game_id": 2, "season": 2020, "home_team_id": 1, "visitor_team_id": 2, "home_team_wins": 0,
         "game_date_est": D(2020, 1, 2), "game_status_text": "Final"},
    ])

    def line(game, team, player, pts):
        return {"game_id": game, "team_id": team, "team_city": {1: "Acity", 2: "Bcity"}[team],
                "team_abbreviation": "X", "player_id": player, "player_name": {10: "P", 11: "Q", 12: "R"}[player],
                "pts": pts}

    write_table(spark, root, "game_details", [
        line(1, 1, 10, 20), line(1, 1, 10, 20), line(1, 1, 11, None), line(1, 2, 12, 15),
        line(2, 2, 12, 30), line(3, 1, 10, 5),
    ])


def test_duplicates_and_grouping_sets(spark, scratch):
    _box_scores(spark, scratch)
    dups = basketball.game_details_duplicate_keys(spark, scratch).collect()
    assert [(r.game_id, r.team_id, r.player_id, r.count_dups) for r in dups] == [(1, 1, 10, 2)]
    assert basketball.game_details_dedupe(spark, scratch).count() == 5
    rows = basketball.player_points_team_wins(spark, scratch).collect()
    got = sorted((r.aggregation_level, r.player_name, r.team_id, r.season, r.total_pts_by_player, r.total_wins_by_team)
                 for r in rows)
    o = "(Overall)"
    assert got == sorted([
        ("player_pts_by_team", "P", "1", o, 45, 1),
        ("player_pts_by_team", "Q", "1", o, 0, 1),
        ("player_pts_by_team", "R", "2", o, 45, 1),
        ("player_pts_by_season", "P", o, "2020", 40, 1),
        ("player_pts_by_season", "P", o, o, 5, 0),
        ("player_pts_by_season", "Q", o, "2020", 0, 1),
        ("player_pts_by_season", "R", o, "2020", 45, 1),
        ("team", o, "1", o, 45, 1),
        ("team", o, "2", o, 45, 1),
    ])
    deduped = {(r.aggregation_level, r.player_name, r.team_id, r.season): r.total_pts_by_player
               for r in basketball.player_points_team_wins_deduped(spark, scratch).collect()}
    assert deduped[("player_pts_by_team", "P", "1", o)] == 25


def test_rank_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 3), (4, None), (5, 7)], "id int, v int")
    got = [(r.id, r.rank) for r in rank_desc(df, "v", buckets=3).collect()]
    assert dict(got) == {5: 1, 1: 2, 2: 2, 3: 4, 4: 5}
    assert [i for i, _ in got][0] == 5 and [i for i, _ in got][-1] == 4


def test_activity_windows_from_the_bitmask(spark):
    from dimweave.functions.bits import active_within

    as_of = D(2023, 1, 31)
    ages = {"a": [0], "b": [6], "c": [7], "d": [27], "e": [28], "f": [1, 30]}
    rows = [(k, [as_of - datetime.timedelta(days=a) for a in v], as_of) for k, v in ages.items()]
    df = datelist_bitmask(spark.createDataFrame(rows, "k string, days array<date>, today_date date"), "days")
    got = {r.k: (r.d1, r.d7, r.d28) for r in df.select(
        "k",
        active_within(F.col("datelist_int"), 1).alias("d1"),
        active_within(F.col("datelist_int"), 7).alias("d7"),
        active_within(F.col("datelist_int"), 28).alias("d28"),
    ).collect()}
    assert got == {
        "a": (True, True, True), "b": (False, True, True), "c": (False, False, True),
        "d": (False, False, True), "e": (False, False, False), "f": (False, True, True),
    }
