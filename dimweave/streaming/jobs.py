"""Streaming jobs over request and box-score tables.

``source`` is a folder of one table's Parquet files, or a path pattern.  Files appearing in the folder later are
picked up by later triggers.  ``out`` is a folder that holds the sinks
and checkpoints of one job; rerunning a job with the same ``out`` resumes
where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from dimweave.functions.ids import decimal_text
from dimweave.functions.time import event_day, event_time_problem, event_time_valid
from dimweave.plans.request_log import half_hours, join_visits
from dimweave.sources.tables import SCHEMAS


@dataclass
class StreamRun:
    """Where a streaming job keeps its outputs and checkpoints, and its running queries."""

    out: str
    queries: list[StreamingQuery] = field(default_factory=list)

    def process_available(self) -> None:
        """Block until every query has processed all input available now."""
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()

    def sink(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/_checkpoints/{name}"


def _stream(
    spark: SparkSession, source: str, table: str, files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _run(run: StreamRun, query_builder, available_now: bool) -> None:
    """Start a query; with ``available_now`` process the input present now and finish."""
    q = query_builder.trigger(availableNow=True).start() if available_now else query_builder.start()
    if available_now:
        q.awaitTermination()
    run.queries.append(q)


def quarantine_event_times(
    spark: SparkSession,
    source: str,
    out: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamRun:
    """Route requests with a missing or malformed event_time to ``quarantine`` (with a
    reason) and the valid ones, with their day, to ``valid``.  Both sinks are file
    sinks, whose commit log makes each micro-batch land exactly once."""
    run = StreamRun(out)
    ev = _stream(spark, source, "web_events", files_per_trigger)
    ok = event_time_valid("event_time")
    bad = ev.where(~ok).withColumn("reason", event_time_problem("event_time"))
    good = ev.where(ok).withColumn("day", event_day("event_time"))
    for name, df in (("quarantine", bad), ("valid", good)):
        _run(
            run,
            df.writeStream.format("parquet")
            .option("path", run.sink(name))
            .option("checkpointLocation", run.checkpoint(name))
            .outputMode("append"),
            available_now,
        )
    return run


def user_browser_days(
    spark: SparkSession,
    source: str,
    devices: DataFrame,
    out: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamRun:
    """Emit each distinct (user_id, browser_type, day) once, however late its rows come.

    ``devices`` is a static lookup joined to every micro-batch, broadcast when
    its size check allows; the de-duplication state (one entry per emitted
    row) lives in the checkpoint.
    """
    run = StreamRun(out)
    lookup = devices.where(F.col("browser_type").isNotNull()).select("device_id", "browser_type").distinct()
    ev = _stream(spark, source, "web_events", files_per_trigger)
    counted = ev.where(
        event_time_valid("event_time") & F.col("user_id").isNotNull() & F.col("device_id").isNotNull()
    ).select("user_id", "device_id", event_day("event_time").alias("day"))
    rows = counted.join(lookup, "device_id").select(
        decimal_text("user_id").alias("user_id"), "browser_type", "day"
    )
    distinct = rows.dropDuplicates(["user_id", "browser_type", "day"])
    _run(
        run,
        distinct.writeStream.format("parquet")
        .option("path", run.sink("user_browser_days"))
        .option("checkpointLocation", run.checkpoint("user_browser_days"))
        .outputMode("append"),
        available_now,
    )
    return run


def host_datelists(
    spark: SparkSession,
    source: str,
    out: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamRun:
    """Keep every host's list of active days current.

    A streaming aggregation holds each host's set of days in its state and
    emits, per micro-batch, the hosts whose list changed.  Each batch's rows
    are written under their batch id, replacing any earlier attempt of the
    same batch, so a replayed batch after a failure lands once.
    :func:`read_host_datelists` reads the newest list of every host.  Rows
    with a missing or malformed event_time go to a ``quarantine`` file sink.
    """
    run = StreamRun(out)
    ev = _stream(spark, source, "web_events", files_per_trigger)
    bad = ev.where(~event_time_valid("event_time")).withColumn("reason", event_time_problem("event_time"))
    _run(
        run,
        bad.writeStream.format("parquet")
        .option("path", run.sink("quarantine"))
        .option("checkpointLocation", run.checkpoint("quarantine"))
        .outputMode("append"),
        available_now,
    )
    days = ev.where(event_time_valid("event_time") & F.col("host").isNotNull()).select(
        "host", event_day("event_time").alias("day")
    )
    agg = days.groupBy("host").agg(F.collect_set("day").alias("_days"))
    target = run.sink("host_datelists")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(
                "host",
                F.sort_array("_days", asc=False).alias("host_activity_datelist"),
                F.lit(batch_id).cast("long").alias("batch_id"),
            )
            .write.mode("overwrite")
            .parquet(f"{target}/batch_id={batch_id}")
        )

    _run(
        run,
        agg.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", run.checkpoint("host_datelists")),
        available_now,
    )
    return run


def _latest_lists(rows: DataFrame) -> DataFrame:
    return rows.groupBy("host").agg(
        F.max_by("host_activity_datelist", "batch_id").alias("host_activity_datelist"),
        F.max("batch_id").alias("batch_id"),
    )


def _compacted(spark: SparkSession, run: StreamRun) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot of the lists and the last batch id it covers."""
    from pyspark.sql.utils import AnalysisException

    try:
        snaps = spark.read.parquet(run.sink("host_datelists_compacted"))
    except AnalysisException:
        return None, -1
    upto = snaps.agg(F.max("upto")).first()[0]
    return snaps.where(F.col("upto") == F.lit(upto)).drop("upto"), upto


def read_host_datelists(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The newest list per host: the latest compacted snapshot, updated by the
    micro-batches written after it."""
    base, upto = _compacted(spark, run)
    rows = spark.read.parquet(run.sink("host_datelists")).where(F.col("batch_id") > F.lit(upto))
    if base is not None:
        rows = rows.unionByName(base.select("host", "host_activity_datelist", "batch_id"))
    latest = _latest_lists(rows)
    return latest.select("host", "host_activity_datelist", F.element_at("host_activity_datelist", 1).alias("last_active_day"))


def compact_host_datelists(spark: SparkSession, run: StreamRun) -> int:
    """Fold the micro-batch folders written so far into a new compacted snapshot.

    The snapshot is written under ``upto=<last batch id>`` and only then
    becomes visible to readers, so a compaction that stops half-way changes
    nothing.  Later reads start from it instead of every batch folder.
    Returns the last batch id covered.
    """
    base, upto = _compacted(spark, run)
    rows = spark.read.parquet(run.sink("host_datelists")).where(F.col("batch_id") > F.lit(upto))
    new_upto = rows.agg(F.max("batch_id")).first()[0]
    if new_upto is None:
        return upto
    if base is not None:
        rows = rows.unionByName(base.select("host", "host_activity_datelist", "batch_id"))
    _latest_lists(rows).write.mode("overwrite").parquet(f"{run.sink('host_datelists_compacted')}/upto={new_upto}")
    return new_upto


def dedupe_game_details(
    spark: SparkSession,
    source: str,
    out: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamRun:
    """Emit one box-score row per (game_id, team_id, player_id), null equal to null;
    the keys seen so far live in the checkpoint, so a key is never emitted twice."""
    run = StreamRun(out)
    details = _stream(spark, source, "game_details", files_per_trigger)
    _run(
        run,
        details.dropDuplicates(["game_id", "team_id", "player_id"])
        .writeStream.format("parquet")
        .option("path", run.sink("game_details"))
        .option("checkpointLocation", run.checkpoint("game_details"))
        .outputMode("append"),
        available_now,
    )
    return run


def user_visits(
    spark: SparkSession,
    source: str,
    out: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamRun:
    """Keep every user's requests by half-hour current, from which :func:`read_user_visits` joins the visits.

    The checkpoint holds each half-hour's totals.  A micro-batch writes those
    that it changed, in a folder named for it, so a batch repeated after a stop
    lands once.  A late row changes its half-hour, and with it the visits that
    it extends or joins.
    """
    run = StreamRun(out)
    requests = _stream(spark, source, "web_events", files_per_trigger).where(event_time_valid("event_time"))
    parts = half_hours(requests.withColumn("day", event_day("event_time")))
    target = run.sink("half_hours")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    _run(
        run,
        parts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", run.checkpoint("half_hours")),
        available_now,
    )
    return run


def read_user_visits(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The visits as of the last micro-batch; call it while the stream runs or after."""
    written = spark.read.parquet(run.sink("half_hours"))
    keys = ["user_id", "host", "day", "half_hour"]
    latest = F.max_by(F.struct("start", "end", "n"), "batch_id")
    return join_visits(written.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*"), written.count())
