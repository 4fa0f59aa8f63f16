"""Stored tables that are brought up to date, against tables built anew."""

from __future__ import annotations

import shutil
from decimal import Decimal
from pathlib import Path

import pytest

from dimweave.plans import basketball, films, request_log, streams, web, web_load
from dimweave.streaming import jobs
from tests.compare import same_rows
from tests.conftest import data_dir
from tests.handmade import write_table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_refreshed_summary_equals_a_recount(spark, dataset):
    root = data_dir(dataset)
    ok, message = same_rows(basketball.player_points_team_wins_refresh(spark, root), basketball.player_points_team_wins_deduped(spark, root))
    assert ok, message


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_streamed_visits_equal_those_of_the_whole_log(spark, dataset):
    root = data_dir(dataset)
    ok, message = same_rows(streams.stream_user_sessions(spark, root), request_log.user_sessions(spark, root))
    assert ok, message


def test_late_rows_join_visits_after_a_restart(spark, scratch, tmp_path):
    at = lambda time: {"host": "a", "user_id": Decimal(1), "event_time": f"2023-01-01 {time}"}
    folder = tmp_path / "in"
    folder.mkdir()

    def arrive(name, rows):
        write_table(spark, scratch, "web_events", rows)
        part = next(Path(scratch, "web_events.parquet").glob("part-*"))
        shutil.copy(part, folder / f"{name}.parquet")
        run = jobs.user_visits(spark, str(folder), str(tmp_path / "out"))
        return sorted((str(r.session_start.time()), r.requests) for r in jobs.read_user_visits(spark, run).collect())

    assert arrive("1", [at("10:00:00"), at("10:50:00"), at("10:50:00")]) == [("10:00:00", 1), ("10:50:00", 2)]
    assert arrive("2", [at("10:25:00")]) == [("10:00:00", 4)]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_loaded_web_tables_have_the_rows_of_their_queries(spark, dataset, tmp_path):
    root, published = data_dir(dataset), str(tmp_path / "published")
    loads = [web_load.load_web_tables(spark, root, published) for _ in range(2)]
    assert web_load.published_load(spark, published) == loads[1]
    reports = [sorted(map(tuple, web_load.stored_rows(spark, x).collect()), key=str) for x in loads]
    expected = [("web_events_quarantine", None, web.web_events_quarantine(spark, root).count())]
    for name, day in web_load.DAYS.items():
        counts = getattr(web, name)(spark, root).groupBy(day).count().collect()
        expected += [(name, r[0], r[1]) for r in counts]
    assert reports[0] == reports[1] == sorted(expected, key=str)


def test_a_failed_check_publishes_nothing(spark, tmp_path, monkeypatch):
    published = str(tmp_path / "published")
    first = web_load.load_web_tables(spark, data_dir("sf0.001"), published)
    monkeypatch.setitem(web_load.KEYS, "hosts_cumulated", ["today_date"])
    with pytest.raises(ValueError, match="hosts_cumulated"):
        web_load.load_web_tables(spark, data_dir("sf0.001"), published)
    assert web_load.published_load(spark, published) == first


def test_checks_read_a_stored_dimension(spark, tmp_path):
    path = str(tmp_path / "actors")
    rows = [("nm1", 2000, "star", []), ("nm1", 2000, "great", []), (None, 2001, "bad", [])]
    spark.createDataFrame(rows, "actorid string, current_year int, quality_class string, films array<string>").write.parquet(path)
    root = data_dir("sf0.001")
    assert sorted(map(tuple, films.actors_key_violations(spark, root, path).collect()), key=str) == [("nm1", 2000, 2), (None, 2001, 1)]
    assert [tuple(r) for r in films.actors_quality_class_domain_violations(spark, root, path).collect()] == [("nm1", 2000, "great")]
