"""The streaming jobs run over whole input tables, to completion.

Each function streams the table ``<root>/<table>.parquet``, a file or a folder
of part files, through its job with an
``availableNow`` trigger into a fresh folder under the checkpoint
directory, then returns the sink as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimweave.sources.tables import read_table
from dimweave.sources.workspace import run_folder
from dimweave.streaming import jobs


def _source(root: str, table: str) -> str:
    """The table's path as a pattern, which a stream reads for a single file as well as for a folder."""
    return f"{root.rstrip('/')}/{table}.parque[t]"


def stream_web_events_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Requests with a missing or malformed event_time, routed by the streaming job."""
    run = jobs.quarantine_event_times(
        spark, _source(root, "web_events"), run_folder(spark, "stream-quarantine")
    )
    cols = ["url", "referrer", "user_id", "device_id", "host", "event_time", "reason"]
    return spark.read.parquet(run.sink("quarantine")).select(*cols)


def stream_user_browser_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct user-browser active days emitted once each by the streaming job."""
    run = jobs.user_browser_days(
        spark,
        _source(root, "web_events"),
        read_table(spark, root, "devices"),
        run_folder(spark, "stream-user-browser-days"),
    )
    return spark.read.parquet(run.sink("user_browser_days")).select("user_id", "browser_type", "day")


def stream_hosts_cumulated(spark: SparkSession, root: str) -> DataFrame:
    """Each host's current list of active days kept by the streaming job."""
    run = jobs.host_datelists(spark, _source(root, "web_events"), run_folder(spark, "stream-host-datelists"))
    return jobs.read_host_datelists(spark, run)


def stream_game_details_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One box-score row per key, emitted once by the streaming job."""
    run = jobs.dedupe_game_details(
        spark, _source(root, "game_details"), run_folder(spark, "stream-box-scores")
    )
    return spark.read.parquet(run.sink("game_details"))


def stream_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visits, kept by the streaming job."""
    return jobs.read_user_visits(spark, jobs.user_visits(spark, _source(root, "web_events"), run_folder(spark, "stream-user-visits")))
