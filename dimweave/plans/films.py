"""Film credits: yearly cumulative actor dimension, its type-2 history and checks.

The dimension is keyed by actor id; names are attributes (one id can carry
several names, and namesakes share one).  The yearly class comes from the
rounded mean rating of that year's rated credits and carries over otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.functions.bands import QUALITY_LABELS
from dimweave.operators.checks import check_domain, check_key, check_tiling
from dimweave.operators.cumulative import cumulate_as_of, cumulate_backfill, cumulate_step, period_rollup
from dimweave.operators.dedupe import distinct_rows
from dimweave.operators.lifecycle import lifecycle_backfill
from dimweave.operators.scd import change_streaks, scd2_backfill, scd2_diff, scd2_increment
from dimweave.sources.periods import read_period, run_resumable_backfill, write_periods, write_version
from dimweave.sources.tables import read_table
from dimweave.sources.workspace import run_folder

FILM_FIELDS = ["film", "votes", "rating", "filmid"]
ACTOR_COLUMNS = ["actorid", "actor", "films", "quality_class", "is_active", "current_year"]
SCD_COLUMNS = ["actorid", "actor", "quality_class", "is_active", "start_date", "end_date", "current_year"]
TRACKED = ["quality_class", "is_active"]
HISTORY_YEAR = 2021
STEP_YEAR = 2021


def credits(spark: SparkSession, root: str) -> DataFrame:
    """The credit log, read with its declared schema."""
    return read_table(spark, root, "actor_films")


def keyed_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits with an actor id and a year."""
    return credits(spark, root).where(F.col("actorid").isNotNull() & F.col("year").isNotNull())


def yearly_rollup(credits_df: DataFrame) -> DataFrame:
    """One row per actor id and year: ordered films, rounded mean rating, band, a name."""
    return period_rollup(credits_df, ["actorid"], "year", FILM_FIELDS, "filmid", "rating", label="actor")


def actor_snapshots(credits_df: DataFrame, through=None, films: bool = True) -> DataFrame:
    """All yearly snapshots through ``through`` (default: greatest year plus one).

    With ``films`` the credit lists are kept: they cannot be pre-aggregated,
    so credits are hash-partitioned by actor id once and the rollup and the
    per-actor window reuse that partitioning (one shuffle).  Without them
    (histories, streaks) the rollup is a partially aggregated grouping, which
    collapses repeated credits inside each input task before its shuffle.
    """
    rollup = yearly_rollup(by_actor(credits_df) if films else credits_df)
    return cumulate_backfill(rollup, "actorid", "year", through=through).select(*ACTOR_COLUMNS)


def by_actor(credits_df: DataFrame) -> DataFrame:
    """Credits hash-partitioned by actor id.  Every per-actor plan starts from this
    same exchange, so plans that combine two of them (a history and a snapshot)
    shuffle the credits once and join without a further shuffle."""
    return credits_df.repartition("actorid")


def snapshots_through(credits_df: DataFrame, year: int, films: bool = True) -> DataFrame:
    """Snapshots up to ``year`` (never past the greatest year plus one)."""
    top = credits_df.select(F.max("year") + 1).scalar()
    return actor_snapshots(credits_df, through=F.least(top, F.lit(year)), films=films)


def snapshot_of(credits_df: DataFrame, year: int, films: bool = True) -> DataFrame:
    """The snapshot of one year, or nothing past the greatest year plus one."""
    top = credits_df.select(F.max("year") + 1).scalar()
    snap = cumulate_as_of(yearly_rollup(by_actor(credits_df) if films else credits_df), "actorid", "year", year)
    return snap.where(F.lit(year) <= top).select(*ACTOR_COLUMNS)


def history_as_of(credits_df: DataFrame, year: int = HISTORY_YEAR) -> DataFrame:
    """Type-2 history of class and activity, rebuilt from the snapshots up to ``year``."""
    snaps = snapshots_through(credits_df, year, films=False)
    return scd2_backfill(snaps, ["actorid"], "current_year", TRACKED, year, label="actor").select(*SCD_COLUMNS)


# ---------------------------------------------------------------- queries


def actor_year_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per (actorid, actor, year): ordered credits, rounded mean rating, quality band."""
    return period_rollup(keyed_credits(spark, root), ["actorid", "actor"], "year", FILM_FIELDS, "filmid", "rating")


def actors_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Yearly actor dimension from each actor's first year through the year after the last."""
    return actor_snapshots(keyed_credits(spark, root))


def actors_cumulative_step(spark: SparkSession, root: str, year: int = STEP_YEAR) -> DataFrame:
    """The ``year`` snapshot from the snapshot of the year before and ``year``'s credits."""
    cr = keyed_credits(spark, root)
    prev = snapshot_of(cr, year - 1)
    today = yearly_rollup(cr.where(F.col("year") == F.lit(year)))
    return cumulate_step(prev, today, "actorid", "year", year).select(*ACTOR_COLUMNS)


def actor_change_streaks(spark: SparkSession, root: str, year: int = HISTORY_YEAR) -> DataFrame:
    """Per actor-year snapshot up to ``year``: previous values, a change flag and the run number."""
    snaps = snapshots_through(keyed_credits(spark, root), year, films=False)
    return change_streaks(snaps, ["actorid"], "current_year", TRACKED, keep=["actor"]).select(
        "actorid",
        "actor",
        "current_year",
        "quality_class",
        "is_active",
        "previous_quality_class",
        "previous_is_active",
        "change_indicator",
        "streak_identifier",
    )


def actors_history_scd_backfill(spark: SparkSession, root: str, year: int = HISTORY_YEAR) -> DataFrame:
    """Type-2 history of each actor's quality class and activity flag as of ``year``."""
    return history_as_of(keyed_credits(spark, root), year)


def actors_history_scd_increment(spark: SparkSession, root: str, year: int = HISTORY_YEAR + 1) -> DataFrame:
    """The history as of ``year`` from the history of the year before and the ``year`` snapshot."""
    cr = keyed_credits(spark, root)
    hist = history_as_of(cr, year - 1)
    snap = snapshot_of(cr, year, films=False)
    return scd2_increment(hist, snap, ["actorid"], TRACKED, year, label="actor").select(*SCD_COLUMNS)


def actors_scd_diff(spark: SparkSession, root: str, year: int = HISTORY_YEAR + 1) -> DataFrame:
    """Each actor labelled unchanged, changed, new or absent against the ``year`` snapshot."""
    cr = keyed_credits(spark, root)
    return scd2_diff(history_as_of(cr, year - 1), snapshot_of(cr, year, films=False), ["actorid"], TRACKED, year - 1)


def actor_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """(actorid, year) groups with a null id or two or more distinct names."""
    per_name = credits(spark, root).groupBy("actorid", "year", "actor").agg(F.count(F.lit(1)).alias("_n"))
    g = per_name.groupBy("actorid", "year").agg(
        F.count("actor").alias("name_count"), F.sum("_n").alias("row_count")
    )
    return g.where(F.col("actorid").isNull() | (F.col("name_count") >= 2))


def actor_namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Names credited under two or more actor ids."""
    pairs = (
        credits(spark, root)
        .where(F.col("actor").isNotNull() & F.col("actorid").isNotNull())
        .select("actor", "actorid")
        .distinct()
    )
    return (
        pairs.groupBy("actor")
        .agg(F.count(F.lit(1)).alias("actorid_count"), F.array_sort(F.collect_list("actorid")).alias("actorids"))
        .where(F.col("actorid_count") >= 2)
    )


def actor_films_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct credit row once."""
    return distinct_rows(credits(spark, root))


def actor_credits_with_class(spark: SparkSession, root: str, year: int = HISTORY_YEAR) -> DataFrame:
    """Every credit with the class its actor held that year, from the type-2 history.

    History rows are expanded to one row per covered year, which turns the
    interval lookup into an equi-join on (actorid, year).  The expanded side
    is derived, so its size is left to adaptive execution to measure at run
    time: it is broadcast when small, else both sides are shuffled.
    """
    cr = keyed_credits(spark, root)
    years = history_as_of(cr, year).select(
        "actorid", F.explode(F.sequence("start_date", "end_date")).alias("year"), "quality_class"
    )
    return cr.join(years, ["actorid", "year"], "left").select(
        "actor", "actorid", "film", "year", "votes", "rating", "filmid", "quality_class"
    )


def actor_lifecycle_states(spark: SparkSession, root: str) -> DataFrame:
    """Year-by-year lifecycle state of every actor from the credit log."""
    return lifecycle_backfill(
        keyed_credits(spark, root),
        ["actorid"],
        "year",
        first_name="first_active_year",
        last_name="last_active_year",
        state_name="state",
        out_period="current_year",
    )


# ------------------------------------------------------- stored-table checks


def store_actors(spark: SparkSession, root: str, path: str | None = None) -> str:
    """Write the actor dimension partitioned by current_year; returns its path."""
    path = path or run_folder(spark, "actors")
    write_periods(actors_cumulative(spark, root), path, "current_year")
    return path


def store_actor_history(spark: SparkSession, root: str, path: str | None = None, year: int = HISTORY_YEAR) -> str:
    """Write the type-2 history as its ``current_year = year`` version; returns its path."""
    path = path or run_folder(spark, "actors_history_scd")
    write_version(actors_history_scd_backfill(spark, root, year), path, "current_year")
    return path


def advance_actor_history(spark: SparkSession, root: str, path: str, year: int) -> DataFrame:
    """Read version ``year - 1`` of a stored history, write version ``year`` beside it."""
    hist = read_period(spark, path, "current_year", year - 1)
    snap = snapshot_of(keyed_credits(spark, root), year, films=False)
    nxt = scd2_increment(hist, snap, ["actorid"], TRACKED, year, label="actor").select(*SCD_COLUMNS)
    write_version(nxt, path, "current_year")
    return read_period(spark, path, "current_year", year)


def _stored_classes(spark: SparkSession, root: str, stored: str | None) -> DataFrame:
    """The keys and classes of the dimension stored at ``stored``, or of one stored for this check, without films."""
    columns = ["actorid", "current_year", "quality_class"]
    if stored is None:
        stored = run_folder(spark, "actor-classes")
        actor_snapshots(keyed_credits(spark, root), films=False).select(columns).write.parquet(stored)
    return spark.read.parquet(stored).select(columns)


def actors_key_violations(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Null or repeated (actorid, current_year) keys of the actor dimension, which may be ``stored`` already."""
    return check_key(_stored_classes(spark, root, stored), ["actorid", "current_year"])


def actors_quality_class_domain_violations(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Rows of the actor dimension, which may be ``stored`` already, with a class outside the four labels."""
    return check_domain(_stored_classes(spark, root, stored), "quality_class", QUALITY_LABELS, keep=["actorid", "current_year"])


def actors_history_scd_tiling_violations(spark: SparkSession, root: str) -> DataFrame:
    """Actors whose stored history intervals have a gap, an overlap, reversed bounds or no open row."""
    stored = spark.read.parquet(store_actor_history(spark, root))
    return check_tiling(stored, "actorid")


# ------------------------------------------------------------- table jobs


def write_actors(spark: SparkSession, root: str, path: str, chunk: int = 16, since=None) -> list:
    """Write the actor dimension partitioned by current_year, ``chunk`` years per job.

    Committed years are recorded, so a rerun after a stop resumes with the
    first year not yet written; each year's folder is replaced as a whole.
    Returns the years written by this call.
    """
    cr = keyed_credits(spark, root)
    lo, hi = cr.agg(F.min("year"), F.max("year")).first()
    if lo is None:
        return []
    rollup = yearly_rollup(cr)

    def build(first, last):
        return cumulate_backfill(rollup, "actorid", "year", through=hi + 1, first=first, last=last).select(
            *ACTOR_COLUMNS
        )

    return run_resumable_backfill(spark, build, list(range(lo, hi + 2)), path, "current_year", chunk, since=since)


def advance_actors(spark: SparkSession, root: str, path: str, year: int) -> DataFrame:
    """Read the ``year - 1`` folder of the stored dimension and that year's credits,
    replace the ``year`` folder with the next snapshot, and return it."""
    prev = read_period(spark, path, "current_year", year - 1)
    today = yearly_rollup(keyed_credits(spark, root).where(F.col("year") == F.lit(year)))
    write_periods(cumulate_step(prev, today, "actorid", "year", year).select(*ACTOR_COLUMNS), path, "current_year")
    return read_period(spark, path, "current_year", year)


def actor_quality_transitions(spark: SparkSession, root: str, year: int = HISTORY_YEAR) -> DataFrame:
    """Per year up to ``year``: how many actors moved from one quality class to another
    since the year before (both classes known and different)."""
    streaks = actor_change_streaks(spark, root, year)
    moved = streaks.where(
        F.col("previous_quality_class").isNotNull()
        & F.col("quality_class").isNotNull()
        & (F.col("previous_quality_class") != F.col("quality_class"))
    )
    return moved.groupBy("current_year", F.col("previous_quality_class").alias("from_class"),
                         F.col("quality_class").alias("to_class")).agg(F.count(F.lit(1)).alias("actors"))
