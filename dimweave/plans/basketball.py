"""Basketball: box-score summaries and leaderboards, game checks, player lifecycle
and the type-2 history of the players snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimweave.functions.bands import QUALITY_LABELS
from dimweave.operators.checks import check_domain, check_key, first_problem, reconcile, reconcile_sides
from dimweave.operators.dedupe import dedupe, find_duplicates
from dimweave.operators.lifecycle import (
    STATES,
    lifecycle_as_of,
    lifecycle_backfill,
    lifecycle_from_snapshots,
    lifecycle_step,
)
from dimweave.operators.ranking import rank_desc
from dimweave.operators.scd import scd2_backfill, scd2_increment
from dimweave.operators.summary import summarize
from dimweave.sources.periods import read_period, run_resumable_backfill, write_periods
from dimweave.sources.tables import read_table
from dimweave.sources.workspace import run_folder

BOX_KEY = ["game_id", "team_id", "player_id"]
SUMMARY_COLUMNS = ["player_id", "player_name", "team_id", "team_city", "season"]
SUMMARY_LEVELS = [
    ("player_pts_by_team", ["player_id", "player_name", "team_id", "team_city"]),
    ("player_pts_by_season", ["player_id", "player_name", "season"]),
    ("team", ["team_id", "team_city"]),
]
STATE_COLUMNS = ["player_name", "first_active_season", "last_active_season", "season_state", "current_season"]
PLAYER_TRACKED = ["scoring_class", "is_active"]
PLAYER_SCD_COLUMNS = ["player_name", "scoring_class", "is_active", "start_season", "end_season", "current_season"]
HISTORY_SEASON = 2021


def game_details(spark: SparkSession, root: str) -> DataFrame:
    """The box scores, read with their declared schema."""
    return read_table(spark, root, "game_details")


def games(spark: SparkSession, root: str) -> DataFrame:
    """The game results, read with their declared schema."""
    return read_table(spark, root, "games")


def player_seasons(spark: SparkSession, root: str) -> DataFrame:
    """The season log, read with its declared schema."""
    return read_table(spark, root, "player_seasons")


def players(spark: SparkSession, root: str) -> DataFrame:
    """The dense players snapshot, read with its declared schema."""
    return read_table(spark, root, "players")


# ------------------------------------------------------------ box scores


def attach_outcome(details: DataFrame, games_df: DataFrame) -> DataFrame:
    """Season and win flag per box-score row; missing points count as zero.

    Every box-score row is kept (a left join on game_id; a game present k
    times multiplies its rows k times).
    """
    g = games_df.select("game_id", "season", "home_team_id", "home_team_wins")
    j = details.join(g, "game_id", "left")
    home = F.col("team_id") == F.col("home_team_id")
    win = F.when(
        (home & (F.col("home_team_wins") == 1)) | (~home & (F.col("home_team_wins") == 0)), 1
    ).otherwise(0)
    return j.select(
        "game_id",
        "team_id",
        "team_city",
        "player_id",
        "player_name",
        "season",
        F.coalesce(F.col("pts"), F.lit(0)).alias("player_pts"),
        win.alias("win"),
    )


def points_and_wins(outcomes: DataFrame) -> DataFrame:
    """Points and distinct games won at the three levels, in one grouping-sets pass."""
    narrow = outcomes.select(*SUMMARY_COLUMNS, "game_id", "player_pts", "win")
    return summarize(
        narrow,
        SUMMARY_LEVELS,
        [
            F.sum("player_pts").cast("long").alias("total_pts_by_player"),
            F.count_distinct(F.when(F.col("win") == 1, F.col("game_id"))).cast("long").alias("total_wins_by_team"),
        ],
        SUMMARY_COLUMNS,
    )


def game_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every box-score row with its season, points (0 when missing) and win flag."""
    return attach_outcome(game_details(spark, root), games(spark, root))


def player_points_team_wins(spark: SparkSession, root: str) -> DataFrame:
    """Points and games won per player and team, per player and season, and per team."""
    return points_and_wins(game_outcomes(spark, root))


def player_points_team_wins_deduped(spark: SparkSession, root: str) -> DataFrame:
    """The same summary after repeated box-score rows are dropped."""
    return points_and_wins(attach_outcome(dedupe(game_details(spark, root), BOX_KEY), games(spark, root)))


def store_summary(spark: SparkSession, root: str, path: str, deduped: bool = False) -> DataFrame:
    """Replace the stored summary table at ``path`` and return it."""
    df = player_points_team_wins_deduped(spark, root) if deduped else player_points_team_wins(spark, root)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def summary_changes(details: DataFrame, games_df: DataFrame, season: int) -> DataFrame:
    """What the summary gains when ``season``'s box scores arrive and repeated ones are withdrawn.

    One copy always stays, so no group loses a game won; new games are of the
    arriving season alone, so their wins add to those stored.
    """
    arriving = games_df.where(F.col("season") == season).select("game_id").distinct()
    new = dedupe(details, BOX_KEY).join(arriving, "game_id", "left_semi")
    fields = ["team_city", "player_name", "pts"]
    copies = details.join(arriving, "game_id", "left_anti").groupBy(*BOX_KEY).agg(
        *[F.first(f).alias(f) for f in fields], (F.count("*") - 1).alias("copies")
    )
    withdrawn = attach_outcome(copies.where("copies > 0").withColumn("pts", -F.col("copies") * F.col("pts")), games_df)
    return points_and_wins(attach_outcome(new, games_df).unionByName(withdrawn.withColumn("win", F.lit(0))))


def refresh_summary(spark: SparkSession, stored: str, changes: DataFrame, out: str) -> None:
    """Write to ``out`` the summary stored at ``stored`` with ``changes`` added; untouched groups stay as they are."""
    keys = [*SUMMARY_COLUMNS, "aggregation_level"]
    measures = ["total_pts_by_player", "total_wins_by_team"]
    gained = changes.select(*keys, *[F.col(m).alias(f"_{m}") for m in measures])
    both = spark.read.parquet(stored).join(gained, keys, "full_outer")
    total = lambda m: (F.coalesce(m, F.lit(0)) + F.coalesce(f"_{m}", F.lit(0))).cast("bigint").alias(m)
    both.select(*SUMMARY_COLUMNS, *map(total, measures), "aggregation_level").write.parquet(out)


def player_points_team_wins_refresh(spark: SparkSession, root: str, season: int = HISTORY_SEASON + 1) -> DataFrame:
    """The summary stored before ``season``, brought up to date with its box scores and freed of repeated ones."""
    details, games_df = game_details(spark, root), games(spark, root)
    stored, out = run_folder(spark, "box-score-summary"), run_folder(spark, "box-score-summary-refreshed")
    arriving = games_df.where(F.col("season") == season).select("game_id").distinct()
    points_and_wins(attach_outcome(details.join(arriving, "game_id", "left_anti"), games_df)).write.parquet(stored)
    refresh_summary(spark, stored, summary_changes(details, games_df, season), out)
    return spark.read.parquet(out)


def _level(summary: DataFrame, level: str) -> DataFrame:
    return summary.where(F.col("aggregation_level") == F.lit(level))


def team_wins_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Teams by games won, highest first, with ties sharing a rank."""
    teams = _level(player_points_team_wins(spark, root), "team").select("team_id", "team_city", "total_wins_by_team")
    return rank_desc(teams, "total_wins_by_team")


def player_team_points_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Player-team pairs by points, highest first, with ties sharing a rank."""
    rows = _level(player_points_team_wins(spark, root), "player_pts_by_team").select(
        "player_id", "player_name", "team_id", "team_city", "total_pts_by_player"
    )
    return rank_desc(rows, "total_pts_by_player")


def player_season_points_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Player-season pairs by points, highest first, with ties sharing a rank."""
    rows = _level(player_points_team_wins(spark, root), "player_pts_by_season").select(
        "player_id", "player_name", "season", "total_pts_by_player"
    )
    return rank_desc(rows, "total_pts_by_player")


def game_details_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Box-score keys (game, team, player) held by more than one row."""
    return find_duplicates(game_details(spark, root), BOX_KEY)


def game_details_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One box-score row per game, team and player."""
    return dedupe(game_details(spark, root), BOX_KEY)


def game_details_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Box-score game ids (null as one value) with no games row, and their row count."""
    per_game = game_details(spark, root).groupBy("game_id").agg(F.count(F.lit(1)).alias("detail_rows"))
    known = games(spark, root).select("game_id").distinct()
    return per_game.join(known, "game_id", "left_anti")


def games_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Game ids held by more than one games row."""
    return find_duplicates(games(spark, root), ["game_id"])


def games_outcome_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Home-win flags outside 0/1, or disagreeing with the scores when both are present."""
    hw = F.col("home_team_wins")
    scored = F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()
    expected = F.when(F.col("pts_home") > F.col("pts_away"), 1).otherwise(0)
    problem = first_problem(
        (hw.isNotNull() & ~hw.isin(0, 1), "domain"),
        (hw.isNotNull() & scored & (hw != expected), "mismatch"),
    )
    return (
        games(spark, root)
        .select("game_id", "pts_home", "pts_away", "home_team_wins", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def team_season_wins(spark: SparkSession, root: str) -> DataFrame:
    """Games played and won per team and season; each game counts once for each side."""
    g = dedupe(games(spark, root), ["game_id"])
    sides = g.select(
        "game_id",
        "season",
        "home_team_wins",
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), (F.col("home_team_wins") == 1).alias("won")),
                F.struct(F.col("visitor_team_id").alias("team_id"), (F.col("home_team_wins") == 0).alias("won")),
            )
        ),
    )
    return sides.groupBy("team_id", "season").agg(
        F.count_distinct(F.when(F.col("home_team_wins").isNotNull(), F.col("game_id"))).cast("long").alias("games_played"),
        F.count(F.when(F.col("won"), 1)).cast("long").alias("wins"),
    )


# ------------------------------------------------------------- lifecycle


def player_state_change(spark: SparkSession, root: str) -> DataFrame:
    """Season states from the sparse season log through the season after the last."""
    seasons = player_seasons(spark, root)
    through = seasons.select(F.max("season") + 1).scalar()
    return lifecycle_backfill(seasons, ["player_name"], "season", through=through).select(*STATE_COLUMNS)


def player_state_change_step(spark: SparkSession, root: str, season: int = HISTORY_SEASON + 1) -> DataFrame:
    """The ``season`` states from the states of the season before and the ``season`` log."""
    seasons = player_seasons(spark, root)
    top = seasons.select(F.max("season") + 1).scalar()
    prev = lifecycle_as_of(seasons, ["player_name"], "season", season - 1).where(F.lit(season - 1) <= top)
    now = seasons.where((F.col("season") == F.lit(season)) & F.col("player_name").isNotNull())
    return lifecycle_step(prev, now, ["player_name"], season).select(*STATE_COLUMNS)


def player_state_from_players(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle states derived from the dense snapshot's activity flag."""
    snaps = players(spark, root).where(F.col("player_name").isNotNull())
    return lifecycle_from_snapshots(snaps, ["player_name"], "current_season", "is_active").select(
        "player_name", "current_season", "is_active", "season_state"
    )


TRIPLE = ["player_name", "season_state", "current_season"]


def player_state_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot-derived (player, state, season) triples the log-derived states lack."""
    return reconcile(player_state_from_players(spark, root), player_state_change(spark, root), TRIPLE)


def player_state_reconcile_symmetric(spark: SparkSession, root: str) -> DataFrame:
    """Triples found in only one of the two lifecycle derivations, tagged by side."""
    return reconcile_sides(
        player_state_from_players(spark, root),
        player_state_change(spark, root),
        TRIPLE,
        "players_only",
        "seasons_only",
    )


def player_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of players in each lifecycle state per season."""
    return (
        player_state_change(spark, root)
        .groupBy("current_season", "season_state")
        .agg(F.count(F.lit(1)).alias("players"))
    )


def store_player_states(spark: SparkSession, root: str, path: str | None = None) -> str:
    """Write the player states partitioned by current_season; returns the path."""
    path = path or run_folder(spark, "player_state_change")
    write_periods(player_state_change(spark, root), path, "current_season")
    return path


def player_state_change_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored player states that are null or outside the five labels."""
    stored = spark.read.parquet(store_player_states(spark, root))
    return check_domain(stored, "season_state", STATES, keep=["player_name", "current_season"], null_ok=False)


# ------------------------------------------------------- players history


def _named_players(spark: SparkSession, root: str) -> DataFrame:
    return players(spark, root).where(F.col("player_name").isNotNull())


def _player_history(snaps: DataFrame, season: int) -> DataFrame:
    return scd2_backfill(
        snaps,
        ["player_name"],
        "current_season",
        PLAYER_TRACKED,
        season,
        start="start_season",
        end="end_season",
        version="current_season",
    ).select(*PLAYER_SCD_COLUMNS)


def players_history_scd_backfill(spark: SparkSession, root: str, season: int = HISTORY_SEASON) -> DataFrame:
    """Type-2 history of each player's scoring class and activity flag as of ``season``."""
    return _player_history(_named_players(spark, root), season)


def players_history_scd_increment(spark: SparkSession, root: str, season: int = HISTORY_SEASON + 1) -> DataFrame:
    """The players history as of ``season`` from the history before and the ``season`` snapshot."""
    snaps = _named_players(spark, root)
    hist = _player_history(snaps, season - 1)
    now = snaps.where(F.col("current_season") == F.lit(season))
    return scd2_increment(
        hist,
        now,
        ["player_name"],
        PLAYER_TRACKED,
        season,
        start="start_season",
        end="end_season",
        version="current_season",
    ).select(*PLAYER_SCD_COLUMNS)


def player_seasons_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated (player_name, season) keys of the season log."""
    return check_key(player_seasons(spark, root), ["player_name", "season"])


def players_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated (player_name, current_season) keys of the players snapshot."""
    return check_key(players(spark, root), ["player_name", "current_season"])


def players_scoring_class_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows with a scoring class outside the four labels."""
    return check_domain(players(spark, root), "scoring_class", QUALITY_LABELS, keep=["player_name", "current_season"])


# ------------------------------------------------------------- table jobs


def store_game_details_dedupe(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the deduplicated box scores as a table and return it."""
    game_details_dedupe(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_player_states(spark: SparkSession, root: str, path: str, chunk: int = 16, since=None) -> list:
    """Write player_state_change partitioned by current_season, resumably."""
    seasons = player_seasons(spark, root)
    lo, hi = seasons.agg(
        F.min(F.when(F.col("player_name").isNotNull(), F.col("season"))), F.max("season")
    ).first()
    if lo is None:
        return []

    def build(first, last):
        out = lifecycle_backfill(seasons, ["player_name"], "season", through=hi + 1)
        return out.where(F.col("current_season").between(first, last)).select(*STATE_COLUMNS)

    return run_resumable_backfill(spark, build, list(range(lo, hi + 2)), path, "current_season", chunk, since=since)


def advance_player_states(spark: SparkSession, root: str, path: str, season: int) -> DataFrame:
    """Read the ``season - 1`` folder and that season's log; replace the ``season`` folder."""
    prev = read_period(spark, path, "current_season", season - 1)
    now = player_seasons(spark, root).where((F.col("season") == F.lit(season)) & F.col("player_name").isNotNull())
    write_periods(lifecycle_step(prev, now, ["player_name"], season).select(*STATE_COLUMNS), path, "current_season")
    return read_period(spark, path, "current_season", season)


def store_player_history(spark: SparkSession, root: str, path: str, season: int = HISTORY_SEASON) -> DataFrame:
    """Write the players type-2 history as its ``current_season = season`` version."""
    write_periods(players_history_scd_backfill(spark, root, season), path, "current_season")
    return read_period(spark, path, "current_season", season)


def advance_player_history(spark: SparkSession, root: str, path: str, season: int) -> DataFrame:
    """Read version ``season - 1``, write version ``season`` beside it, return it."""
    hist = read_period(spark, path, "current_season", season - 1)
    now = _named_players(spark, root).where(F.col("current_season") == F.lit(season))
    nxt = scd2_increment(
        hist, now, ["player_name"], PLAYER_TRACKED, season, start="start_season", end="end_season",
        version="current_season",
    ).select(*PLAYER_SCD_COLUMNS)
    write_periods(nxt, path, "current_season")
    return read_period(spark, path, "current_season", season)


def team_season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Teams ranked by wins within each season (ties share a rank), with the win share.

    The window is partitioned by season over one row per team and season, so
    each window partition holds only that season's teams.
    """
    wins = team_season_wins(spark, root)
    w = Window.partitionBy("season").orderBy(F.col("wins").desc())
    return wins.select(
        "season",
        "team_id",
        "games_played",
        "wins",
        F.when(F.col("games_played") > 0, F.col("wins") / F.col("games_played")).alias("win_share"),
        F.rank().over(w).alias("rank"),
    )


def player_scoring_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per season: how many players moved from one scoring class to another since
    their previous snapshot row (both classes known and different)."""
    snaps = _named_players(spark, root)
    w = Window.partitionBy("player_name").orderBy("current_season")
    paired = snaps.select(
        "player_name", "current_season", "scoring_class", F.lag("scoring_class").over(w).alias("from_class")
    )
    moved = paired.where(
        F.col("from_class").isNotNull() & F.col("scoring_class").isNotNull()
        & (F.col("from_class") != F.col("scoring_class"))
    )
    return moved.groupBy("current_season", "from_class", F.col("scoring_class").alias("to_class")).agg(
        F.count(F.lit(1)).alias("players")
    )
