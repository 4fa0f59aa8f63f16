"""Streaming jobs: the final result equals the batch result, late rows count, and a
restart after a stop neither loses nor repeats rows."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimweave.functions.time import event_day, event_time_problem
from dimweave.plans import basketball, streams, web
from dimweave.streaming import jobs
from tests.compare import norm, same_rows
from tests.conftest import data_dir

ROOT = "odd"


def split_table(table_file: str, folder: str, parts: int) -> list[str]:
    """Cut a Parquet table into ``parts`` files in table order; returns their paths."""
    table = pq.read_table(table_file)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged(scratch: str, table: str, parts: int = 4):
    """A source folder holding the first half of the parts, and the remaining parts."""
    cut = os.path.join(scratch, "cut")
    os.makedirs(cut)
    src = os.path.join(scratch, "source")
    os.makedirs(src)
    files = split_table(os.path.join(data_dir(ROOT), f"{table}.parquet"), cut, parts)
    for f in files[: parts // 2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    return src, files[parts // 2 :]


def arrive(src: str, files: list[str]) -> None:
    for f in files:
        os.link(f, os.path.join(src, os.path.basename(f)))


def assert_same(a, b):
    ok, msg = same_rows(a, b)
    assert ok, msg


def test_quarantine_stream_survives_a_restart(spark, scratch):
    src, rest = staged(scratch, "web_events")
    out = os.path.join(scratch, "out")
    jobs.quarantine_event_times(spark, src, out, files_per_trigger=1)
    arrive(src, rest)
    run = jobs.quarantine_event_times(spark, src, out, files_per_trigger=1)
    root = data_dir(ROOT)
    cols = ["url", "referrer", "user_id", "device_id", "host", "event_time", "reason"]
    assert_same(spark.read.parquet(run.sink("quarantine")).select(*cols), web.web_events_quarantine(spark, root))
    valid = spark.read.parquet(run.sink("valid"))
    assert valid.count() + spark.read.parquet(run.sink("quarantine")).count() == web.events(spark, root).count()


def test_user_browser_stream_emits_each_row_once(spark, scratch):
    src, rest = staged(scratch, "web_events")
    out = os.path.join(scratch, "out")
    devices = web.devices(spark, data_dir(ROOT))
    run = jobs.user_browser_days(spark, src, devices, out, files_per_trigger=1, available_now=False)
    run.process_available()
    run.stop()
    arrive(src, rest)
    run = jobs.user_browser_days(spark, src, devices, out, files_per_trigger=1, available_now=False)
    run.process_available()
    run.stop()
    got = spark.read.parquet(run.sink("user_browser_days"))
    assert_same(got, web.user_browser_daily_activity(spark, data_dir(ROOT)))


def test_host_stream_keeps_lists_current(spark, scratch):
    src, rest = staged(scratch, "web_events")
    out = os.path.join(scratch, "out")
    first = jobs.host_datelists(spark, src, out, files_per_trigger=1)
    # fold the first batches into a snapshot; later reads start from it
    assert jobs.compact_host_datelists(spark, first) >= 0
    arrive(src, rest)
    run = jobs.host_datelists(spark, src, out, files_per_trigger=1)
    got = jobs.read_host_datelists(spark, run)
    root = data_dir(ROOT)
    snaps = web.hosts_cumulated(spark, root)
    last = snaps.agg(F.max("today_date")).first()[0]
    expected = snaps.where(F.col("today_date") == F.lit(last)).select(
        "host", "host_activity_datelist", F.element_at("host_activity_datelist", 1).alias("last_active_day")
    )
    assert_same(got, expected)
    cols = ["url", "referrer", "user_id", "device_id", "host", "event_time", "reason"]
    assert_same(spark.read.parquet(run.sink("quarantine")).select(*cols), web.web_events_quarantine(spark, root))


def test_box_score_stream_never_emits_a_key_twice(spark, scratch):
    src, rest = staged(scratch, "game_details")
    out = os.path.join(scratch, "out")
    jobs.dedupe_game_details(spark, src, out, files_per_trigger=1)
    arrive(src, rest)
    run = jobs.dedupe_game_details(spark, src, out, files_per_trigger=1)
    got = spark.read.parquet(run.sink("game_details"))
    keys = Counter(norm((r.game_id, r.team_id, r.player_id)) for r in got.collect())
    assert max(keys.values()) == 1
    assert_same(got, basketball.game_details_dedupe(spark, data_dir(ROOT)))


@pytest.mark.parametrize("table", ["web_events", "game_details"])
def test_split_keeps_every_row(scratch, table):
    files = split_table(os.path.join(data_dir(ROOT), f"{table}.parquet"), scratch, 3)
    assert sum(pq.read_metadata(f).num_rows for f in files) == pq.read_metadata(
        os.path.join(data_dir(ROOT), f"{table}.parquet")).num_rows


def test_streams_read_tables_stored_as_folders(spark, scratch):
    root = data_dir("odd")
    for table in ("web_events", "devices", "game_details"):
        spark.read.parquet(f"{root}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    assert_same(streams.stream_hosts_cumulated(spark, scratch), streams.stream_hosts_cumulated(spark, root))
    assert streams.stream_game_details_dedupe(spark, scratch).count() == basketball.game_details_dedupe(spark, root).count()


def test_times_with_a_line_break_are_set_apart(spark):
    times = spark.createDataFrame([("2023-01-10 00:00:00",), ("2023-01-10 00:00:00\n",), ("2023-01-10 00:00:00\r\n",)], "t string")
    assert [r[0] for r in times.select(event_time_problem("t")).collect()] == [None, "malformed", "malformed"]
    assert [r[0] is None for r in times.select(event_day("t")).collect()] == [False, True, True]
