"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (rather than inferring one) keeps types stable
across files and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "actor_films": (
        "actor string, actorid string, film string, year int, votes int, rating float, filmid string"
    ),
    "web_events": (
        "url string, referrer string, user_id decimal(20,0), device_id decimal(20,0), "
        "host string, event_time string"
    ),
    "later_requests": "request_id bigint, host string, event_time string, status int",
    "devices": (
        "device_id decimal(20,0), browser_type string, browser_version_major int, "
        "os_type string, device_type string"
    ),
    "games": (
        "game_date_est date, game_id bigint, game_status_text string, home_team_id bigint, "
        "visitor_team_id bigint, season int, pts_home int, pts_away int, home_team_wins int"
    ),
    "game_details": (
        "game_id bigint, team_id bigint, team_abbreviation string, team_city string, "
        "player_id bigint, player_name string, start_position string, comment string, min string, "
        "fgm int, fga int, fg3m int, fg3a int, ftm int, fta int, reb int, ast int, stl int, "
        "blk int, tov int, pf int, pts int, plus_minus int"
    ),
    "teams": (
        "team_id bigint, abbreviation string, nickname string, city string, arena string, "
        "yearfounded int"
    ),
    "player_seasons": (
        "player_name string, age int, height string, weight int, college string, country string, "
        "draft_year string, draft_round string, draft_number string, gp int, pts float, reb float, "
        "ast float, netrtg float, usg_pct float, ts_pct float, ast_pct float, season int"
    ),
    "players": (
        "player_name string, height string, college string, country string, draft_year string, "
        "draft_round string, draft_number string, "
        "seasons array<struct<season:int,age:int,weight:int,gp:int,pts:float,reb:float,ast:float>>, "
        "scoring_class string, years_since_last_season int, current_season int, is_active boolean"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
