"""Jobs over the continued request log, against plain Python over made-up rows and the small tables."""

from __future__ import annotations

import datetime
from collections import defaultdict
from decimal import Decimal

import pytest

from dimweave.plans import request_log, web
from dimweave.sources import periods
from tests.conftest import data_dir
from tests.handmade import write_table

D = datetime.date


def request(time, host="a", user=1, url="/"):
    return {"url": url, "user_id": None if user is None else Decimal(user), "host": host, "event_time": time}


FIRST = [
    request("2023-01-30 23:50:00"),
    request("2023-01-30 23:50:00"),
    request("2023-01-31T00:19:59.999999", host="b"),
    request("2023-01-31 00:49:59.999999"),
    request("2023-01-31 01:00:00", user=None),
    request("2023-01-30 10:00:00", host=None, user=2),
    request("2023-02-30 10:00:00", user=2),
    request(None, user=2),
]
LATER = [
    {"request_id": 1, "host": "a", "event_time": "2023-02-02 08:00:00"},
    {"request_id": 2, "host": "b", "event_time": "2023-01-30 08:00:00"},
    {"request_id": 3, "host": None, "event_time": "2023-04-01 08:00:00"},
    {"request_id": 4, "host": "c", "event_time": "not-a-time"},
]


@pytest.fixture()
def log(spark, scratch):
    write_table(spark, scratch, "web_events", FIRST)
    write_table(spark, scratch, "later_requests", LATER)
    return scratch


def test_visits_end_after_thirty_minutes(spark, log):
    rows = {tuple(r) for r in request_log.user_sessions(spark, log).collect()}
    at = datetime.datetime
    assert rows == {
        ("1", at(2023, 1, 30, 23, 50), at(2023, 1, 31, 0, 19, 59, 999999), 3, 2),
        ("1", at(2023, 1, 31, 0, 49, 59, 999999), at(2023, 1, 31, 0, 49, 59, 999999), 1, 1),
        ("2", at(2023, 1, 30, 10), at(2023, 1, 30, 10), 1, 0),
    }


def test_visits_equal_a_plain_walk_through_each_user(spark):
    root = data_dir("sf0.001")
    rows = web.web_events_by_day(spark, root).where("user_id is not null").select("user_id", "event_timestamp", "host").collect()
    by_user = defaultdict(list)
    for user, at, host in rows:
        by_user[str(int(user))].append((at, host))
    expected = []
    for user, requests in by_user.items():
        requests.sort(key=lambda r: r[0])
        visit = []
        for at, host in [*requests, (datetime.datetime.max, None)]:
            if visit and at - visit[-1][0] >= datetime.timedelta(minutes=30):
                expected.append((user, visit[0][0], visit[-1][0], len(visit), len({h for _, h in visit if h is not None})))
                visit = []
            visit.append((at, host))
    assert sorted(map(tuple, request_log.user_sessions(spark, root).collect())) == sorted(expected)


def test_monthly_facts_list_every_day(spark, log):
    rows = {(r.host, r.month_start): (r.hits, r.unique_visitors) for r in request_log.host_activity_reduced(spark, log).collect()}
    assert rows == {
        ("a", D(2023, 1, 1)): ([0] * 29 + [2, 2], [0] * 29 + [1, 1]),
        ("b", D(2023, 1, 1)): ([0] * 30 + [1], [0] * 30 + [1]),
    }


def test_monthly_facts_loaded_day_by_day_equal_a_rebuild(spark, log, tmp_path):
    _, stored = web.store_event_times(spark, log, str(tmp_path / "events"))
    path = str(tmp_path / "months")
    first = web.valid_events(web.events(spark, log)).where("day = date'2023-01-30'").drop("day")
    first.write.parquet(str(tmp_path / "start" / "web_events.parquet"))
    request_log.write_host_activity(spark, str(tmp_path / "start"), path)
    for day in (D(2023, 1, 31), D(2023, 1, 31)):
        request_log.advance_host_activity(spark, stored, path, day)
    columns = ["host", "month_start", "hits", "unique_visitors"]
    got = spark.read.schema(request_log.HOST_MONTHS).parquet(path).select(columns)
    assert sorted(got.collect()) == sorted(request_log.host_activity_reduced(spark, log).select(columns).collect())


def test_monthly_cohorts_reach_the_last_month_of_any_host(spark, log):
    rows = sorted(map(tuple, request_log.host_monthly_retention(spark, log).collect()))
    january = D(2023, 1, 1)
    assert rows == [
        (january, D(2023, 1, 1), 0, 2, 2, 1.0),
        (january, D(2023, 2, 1), 1, 2, 1, 0.5),
        (january, D(2023, 3, 1), 2, 2, 0, 0.0),
        (january, D(2023, 4, 1), 3, 2, 0, 0.0),
    ]


def date_lists(days: set, through: datetime.date) -> dict:
    out = {}
    for host in {h for h, _ in days}:
        own = sorted((d for h, d in days if h == host), reverse=True)
        today = own[-1]
        while today <= through:
            out[host, today] = [d for d in own if d <= today]
            today += datetime.timedelta(days=1)
    return out


def test_date_lists_take_in_later_requests(spark, log):
    rows = request_log.hosts_cumulated_catch_up(spark, log).collect()
    got = {(r.host, r.today_date): r.host_activity_datelist for r in rows}
    days = {("a", D(2023, 1, 30)), ("a", D(2023, 1, 31)), ("b", D(2023, 1, 31)), ("a", D(2023, 2, 2)), ("b", D(2023, 1, 30))}
    assert len(rows) == len(got)
    assert got == date_lists(days, D(2023, 4, 2))


def test_catching_up_again_changes_nothing(spark, log, tmp_path):
    path = str(tmp_path / "hosts")
    web.write_hosts(spark, log, path)
    seen = []
    for _ in range(2):
        request_log.catch_up_hosts(spark, log, path)
        seen.append(sorted(spark.read.schema(request_log.HOST_LISTS).parquet(path).collect()))
    assert seen[0] == seen[1] and len(seen[0]) == 2 * 63  # two hosts from 30 January through 2 April


def files_by_day(path):
    return {day.name: sorted(f.name for f in day.glob("*.parquet")) for day in path.glob("today_date=*")}


def test_catching_up_writes_only_what_new_requests_change(spark, log, tmp_path):
    path = tmp_path / "hosts"
    web.write_hosts(spark, log, str(path))
    assert request_log.catch_up_hosts(spark, log, str(path))
    before = files_by_day(path)
    assert request_log.catch_up_hosts(spark, log, str(path)) == []
    assert files_by_day(path) == before
    write_table(spark, str(tmp_path), "later_requests", [{"request_id": 5, "host": "c", "event_time": "2023-03-30 09:00:00"}])
    written = request_log.catch_up_hosts(spark, str(tmp_path), str(path))  # without the first log
    assert written == [D(2023, 3, 30), D(2023, 3, 31), D(2023, 4, 1), D(2023, 4, 2)]
    after = files_by_day(path)
    assert {day for day in after if after[day] != before[day]} == {f"today_date={d}" for d in written}
    got = {(r.host, r.today_date): r.host_activity_datelist for r in spark.read.schema(request_log.HOST_LISTS).parquet(str(path)).collect()}
    days = {("a", D(2023, 1, 30)), ("a", D(2023, 1, 31)), ("b", D(2023, 1, 31)), ("a", D(2023, 2, 2)), ("b", D(2023, 1, 30)), ("c", D(2023, 3, 30))}
    assert got == date_lists(days, D(2023, 4, 2))


def test_a_stopped_catch_up_is_done_again(spark, log, tmp_path, monkeypatch):
    path = str(tmp_path / "hosts")
    web.write_hosts(spark, log, path)
    write, calls = periods.write_periods, []

    def stop_at_the_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("disk lost")
        write(*args)

    # a run that was stopped while it noted what it took in leaves rows that do not count
    left = spark.createDataFrame([("a", D(2023, 1, 30), "x")], "host string, day date, run string")
    left.write.partitionBy("run").parquet(f"{path}/_taken")
    with monkeypatch.context() as patch:
        patch.setattr(periods, "write_periods", stop_at_the_second)
        with pytest.raises(OSError, match="disk lost"):
            request_log.catch_up_hosts(spark, log, path)
    assert request_log.catch_up_hosts(spark, log, path)[0] == D(2023, 1, 30)
    assert sorted(spark.read.schema(request_log.HOST_LISTS).parquet(path).select("host", "today_date", "host_activity_datelist").collect()) == sorted(
        request_log.hosts_cumulated_catch_up(spark, log).select("host", "today_date", "host_activity_datelist").collect()
    )


def test_days_are_stored_apart_and_a_step_reads_its_own(spark, log, tmp_path):
    _, stored = web.store_event_times(spark, log, str(tmp_path / "events"))
    day = web.event_days(spark, stored, D(2023, 1, 31))
    assert day.count() == 3
    assert "PartitionFilters: [isnotnull(day" in day._jdf.queryExecution().toString()
    path = str(tmp_path / "hosts")
    web.write_hosts(spark, log, path)
    fresh = web.advance_hosts(spark, log, path, D(2023, 1, 31)).collect()
    assert sorted(web.advance_hosts(spark, log, path, D(2023, 1, 31), stored).collect()) == sorted(fresh)
