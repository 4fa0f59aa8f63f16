"""Basketball over many seasons: yearly player snapshots and the best runs of players and teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimweave.functions.bands import band
from dimweave.operators.dedupe import dedupe
from dimweave.plans.basketball import (
    BOX_KEY,
    PLAYER_SCD_COLUMNS,
    game_details,
    games,
    player_seasons,
    players,
    players_history_scd_increment,
)
from dimweave.sources.periods import write_periods
from dimweave.sources.workspace import run_folder

# Points a game above which a season is of each scoring class, best first.
SCORING_BANDS = ((20.0, "star"), (15.0, "good"), (10.0, "average"))
SEASON_FIELDS = ["season", "age", "weight", "gp", "pts", "reb", "ast"]
PROFILE = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]


def players_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Every player's snapshot for each season from the first one played through the last of the log.

    Of several rows for one season the one with the most points counts.  Each
    season played starts a run of equal snapshots up to the next one.
    """
    log = player_seasons(spark, root)
    last = log.select(F.max("season")).scalar()
    best = F.max_by(F.struct(*SEASON_FIELDS, *PROFILE), F.struct("pts", "gp", "reb", "ast", "age", "weight"))
    played = log.where("player_name is not null").groupBy("player_name", "season").agg(best.alias("row"))
    careers = played.groupBy("player_name").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    runs = careers.select("player_name", "rows", F.posexplode("rows").alias("i", "row"))
    until = F.coalesce(F.get("rows", F.col("i") + 1)["season"] - 1, last)
    so_far = F.transform(F.slice("rows", F.lit(1), F.col("i") + 1), lambda r: F.struct(*[r[f].alias(f) for f in SEASON_FIELDS]))
    snapshots = runs.select(
        "player_name",
        "row",
        so_far.alias("seasons"),
        F.explode(F.sequence(F.col("row.season"), until)).alias("current_season"),
    )
    since = F.col("current_season") - F.col("row.season")
    return snapshots.select(
        "player_name",
        *[F.col(f"row.{f}").alias(f) for f in PROFILE],
        "seasons",
        F.coalesce(band(F.col("row.pts"), SCORING_BANDS), F.lit("bad")).alias("scoring_class"),
        since.alias("years_since_last_season"),
        "current_season",
        (since == 0).alias("is_active"),
    )


def write_players(spark: SparkSession, root: str, path: str, since: int | None = None) -> None:
    """Store the snapshots partitioned by current_season; ``since`` names the first season that late rows change."""
    rows = players_cumulative(spark, root)
    write_periods(rows if since is None else rows.where(F.col("current_season") >= since), path, "current_season")


def late_seasons(spark: SparkSession, root: str, season: int) -> DataFrame:
    """The seasons up to ``season`` that the log has and the snapshots lack, with the class of their most points."""
    stored = players(spark, root).where("is_active").select("player_name", F.col("current_season").alias("season"))
    log = player_seasons(spark, root).where(F.col("player_name").isNotNull() & (F.col("season") <= season))
    late = log.join(stored, ["player_name", "season"], "left_anti").groupBy("player_name", "season").agg(F.max("pts").alias("pts"))
    return late.select("player_name", "season", F.coalesce(band(F.col("pts"), SCORING_BANDS), F.lit("bad")).alias("scoring_class"))


def history_of_seasons(played: DataFrame, season: int) -> DataFrame:
    """The type-2 history through ``season`` of players with these seasons, one row each with its class.

    A player without a game keeps the class of the last season played.
    """
    in_order = Window.partitionBy("player_name").orderBy("season")
    before = lambda name: F.lag(name).over(in_order)
    goes_on = (before("season") == F.col("season") - 1) & (before("scoring_class") == F.col("scoring_class"))
    marked = played.withColumn("opens", F.when(goes_on, 0).otherwise(1)).withColumn("next", F.lead("season").over(in_order))
    runs = marked.withColumn("run", F.sum("opens").over(in_order)).groupBy("player_name", "scoring_class", "run").agg(
        F.min("season").alias("first"), F.max("season").alias("last"), F.max_by(F.coalesce("next", F.lit(season + 1)), "season").alias("next")
    )
    row = lambda active, start, end: F.struct(F.lit(active).alias("is_active"), start.alias("start_season"), end.alias("end_season"))
    playing, pausing = row(True, F.col("first"), F.col("last")), row(False, F.col("last") + 1, F.col("next") - 1)
    rows = F.when(F.col("next") > F.col("last") + 1, F.array(playing, pausing)).otherwise(F.array(playing))
    return runs.select("player_name", "scoring_class", F.inline(rows)).withColumn("current_season", F.lit(season)).select(*PLAYER_SCD_COLUMNS)


def catch_up_player_history(spark: SparkSession, root: str, stored: str, out: str, season: int = 2022) -> None:
    """Write to ``out`` the history stored in ``stored``, corrected for players with late seasons.

    Other players keep their rows as they are.  The stored history is only
    read, so it serves readers until they turn to the corrected one.
    """
    late = late_seasons(spark, root, season)
    touched = late.select("player_name").distinct()
    snapshots = players(spark, root).where(F.col("is_active") & (F.col("current_season") <= season))
    known = snapshots.join(touched, "player_name", "left_semi").select("player_name", F.col("current_season").alias("season"), "scoring_class")
    corrected = history_of_seasons(known.distinct().unionByName(late), season)
    kept = spark.read.parquet(stored).join(touched, "player_name", "left_anti")
    kept.select(*PLAYER_SCD_COLUMNS).unionByName(corrected).write.parquet(out)


def players_history_scd_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """The players' type-2 history of 2022, stored and then corrected for seasons that arrived late."""
    stored, out = run_folder(spark, "players-history"), run_folder(spark, "players-history-corrected")
    players_history_scd_increment(spark, root).write.parquet(stored)
    catch_up_player_history(spark, root, stored, out)
    return spark.read.parquet(out)


def team_best_90_game_stretch(spark: SparkSession, root: str, length: int = 90) -> DataFrame:
    """The most games each team won within ``length`` games in a row, and the first stretch with so many.

    A team with fewer games has one stretch, all of them.
    """
    played = dedupe(games(spark, root), ["game_id"]).where("home_team_wins in (0, 1)")
    side = lambda team, won: F.struct(F.col(team).alias("team_id"), won.cast("bigint").alias("won"))
    home = F.col("home_team_wins")
    sides = F.array(side("home_team_id", home), side("visitor_team_id", 1 - home))
    rows = played.select("game_id", F.col("game_date_est").alias("date"), F.inline(sides))
    in_order = Window.partitionBy("team_id").orderBy("date", "game_id")
    stretch = in_order.rowsBetween(1 - length, 0)
    ends = rows.select(
        "team_id",
        F.row_number().over(in_order).alias("n"),
        F.lead("game_id").over(in_order).isNull().alias("is_last"),
        F.count("*").over(stretch).alias("games"),
        F.sum("won").over(stretch).alias("wins"),
        F.first("date").over(stretch).alias("first_game_date"),
        F.col("date").alias("last_game_date"),
    ).where((F.col("games") == length) | F.col("is_last") & (F.col("n") < length))
    columns = ["games", "wins", "first_game_date", "last_game_date"]
    best = F.max_by(F.struct(*columns), F.struct("wins", -F.col("n")))
    return ends.groupBy("team_id").agg(best.alias("best")).select("team_id", "best.*")


def player_scoring_streaks(spark: SparkSession, root: str, above: int = 10) -> DataFrame:
    """Each player's longest run of games with more than ``above`` points, the earliest of equal ones.

    Games without points recorded, or missing from the results, neither extend
    nor break a run.
    """
    box = dedupe(game_details(spark, root), BOX_KEY).where("pts is not null").select("game_id", "player_id", "pts")
    dates = dedupe(games(spark, root), ["game_id"]).select("game_id", F.col("game_date_est").alias("date"))
    scored = box.groupBy("player_id", "game_id").agg(F.sum("pts").alias("pts")).join(dates, "game_id")
    in_order = Window.partitionBy("player_id").orderBy("date", "game_id")
    low_before = F.count(F.when(F.col("pts") <= above, 1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    runs = scored.withColumn("run", low_before).where(F.col("pts") > above).groupBy("player_id", "run").agg(
        F.count("*").alias("games"),
        F.sum("pts").alias("points"),
        F.min("date").alias("first_game_date"),
        F.max("date").alias("last_game_date"),
    )
    columns = ["games", "points", "first_game_date", "last_game_date"]
    best = F.max_by(F.struct(*columns), F.struct("games", -F.col("run")))
    return runs.groupBy("player_id").agg(best.alias("best")).select("player_id", "best.*")


def player_pair_games(spark: SparkSession, root: str) -> DataFrame:
    """For each two players, the games played together, against each other, and won together.

    A game's players meet through their game, some thirty at most; a few play for both teams.
    """
    box = game_details(spark, root).where("min is not null")
    played = box.groupBy("game_id", "player_id").agg(F.collect_set("team_id").alias("teams"))
    results = dedupe(games(spark, root), ["game_id"]).select("game_id", "home_team_id", "home_team_wins")
    side = lambda x: played.select("game_id", F.col("player_id").alias(f"player_{x}"), F.col("teams").alias(f"teams_{x}"))
    met = side("a").join(side("b"), "game_id").where("player_a < player_b").join(results, "game_id", "left")
    shared = F.array_intersect("teams_a", "teams_b")
    home_won = F.when(F.col("home_team_wins").isin(0, 1), F.col("home_team_wins") == 1)
    won = F.exists(shared, lambda team: F.coalesce((team == F.col("home_team_id")) == home_won, F.lit(False)))
    games_where = lambda cond: F.count(F.when(cond, 1))
    return met.groupBy("player_a", "player_b").agg(
        games_where(F.size(shared) > 0).alias("games_together"),
        games_where(F.size(F.array_union("teams_a", "teams_b")) > 1).alias("games_against"),
        games_where(won).alias("wins_together"),
    )
