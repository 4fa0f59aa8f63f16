"""Visitors' jobs against plain Python, over made-up requests and the small tables."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from dimweave.plans import request_log, visitors, web
from dimweave.sources.tables import read_table
from tests.conftest import data_dir
from tests.handmade import write_table

D = datetime.date


def requests_of(spark, root, *columns):
    return web.web_events_by_day(spark, root).where("user_id is not null").select("user_id", "event_timestamp", *columns).collect()


def walk(visits):
    """Furthest page, finished paths and the end of the first, following a user's moments one by one."""
    pages, stage, furthest, paths, first = ("/search", "/cart", "/checkout"), 0, 0, 0, None
    moments = defaultdict(set)
    for at, url in visits:
        moments[at].add(url.split("?")[0].split("#")[0])
    for at in sorted(moments):
        if pages[stage] in moments[at]:
            furthest = max(furthest, stage)
            stage += 1
            if stage == 3:
                stage, paths, first = 0, paths + 1, first or at
    return pages[furthest], paths, first


def expected_paths(rows):
    users = defaultdict(list)
    for user, at, url in rows:
        users[str(int(user))].append((at, url))
    searched = {u: v for u, v in users.items() if any(url.split("?")[0].split("#")[0] == "/search" for _, url in v)}
    return sorted((u, *walk(v)) for u, v in searched.items())


def test_paths_of_made_up_users(spark, scratch):
    rng = random.Random(5)
    urls = ["/search?q=1", "/search", "/cart#top", "/checkout", "/checkout/done", "/", "/cart?x#y"]
    rows = [
        {"url": rng.choice(urls), "user_id": Decimal(rng.randrange(9)), "event_time": f"2023-01-{rng.randrange(1, 4):02} {rng.randrange(4):02}:{rng.randrange(0, 60, 20):02}:00"}
        for _ in range(400)
    ]
    rows += [{"url": "/search", "event_time": "2023-01-01 00:00:00"}, {"url": "/search", "user_id": Decimal(77), "event_time": "2023-13-01 00:00:00"}]
    write_table(spark, scratch, "web_events", rows + rows[:50])
    found = sorted(map(tuple, visitors.user_checkout_paths(spark, scratch).collect()))
    assert found == expected_paths(requests_of(spark, scratch, "url"))
    assert len(found) == 9


def test_paths_of_the_tables(spark):
    root = data_dir("sf0.01")
    found = sorted(map(tuple, visitors.user_checkout_paths(spark, root).collect()))
    assert found == expected_paths(requests_of(spark, root, "url"))


def test_estimated_overlap_is_close(spark):
    root = data_dir("sf0.01")
    users = defaultdict(set)
    for r in web.user_browser_daily_activity(spark, root).collect():
        users[r.browser_type].add(r.user_id)
    rows = visitors.browser_user_overlap_approx(spark, root).collect()
    assert sorted((r.browser_a, r.browser_b) for r in rows) == [(a, b) for a in sorted(users) for b in sorted(users) if a < b]
    for r in rows:
        a, b = users[r.browser_a], users[r.browser_b]
        assert abs(r.users_either - len(a | b)) <= 0.03 * len(a | b)
        assert abs(r.users_both - len(a & b)) <= 0.03 * len(a | b)


def test_stored_users_answer_any_range_and_take_late_events(spark, scratch, tmp_path):
    request = lambda day, user, host="a": {"host": host, "user_id": Decimal(user), "event_time": f"2023-01-{day:02} 10:00:00"}
    rows = [request(1, 1), request(1, 1), request(2, 1), request(2, 2), request(9, 3), request(5, 4, "b")]
    write_table(spark, scratch, "web_events", rows)
    path = str(tmp_path / "users")
    visitors.store_host_users(web.valid_events(web.events(spark, scratch)), path)
    stored = lambda: spark.read.schema(visitors.HOST_USERS).parquet(path)
    count = lambda a, b: {r.host: r.users for r in visitors.distinct_users(stored(), D(2023, 1, a), D(2023, 1, b)).collect()}
    assert (count(1, 2), count(2, 9), count(3, 8)) == ({"a": 2}, {"a": 3, "b": 1}, {"b": 1})
    files = lambda: {str(p): p.stat().st_mtime_ns for p in (tmp_path / "users").rglob("day=*/*.parquet")}
    before = files()
    write_table(spark, scratch, "web_events", [*rows, request(5, 5)])
    visitors.store_host_users(web.valid_events(web.events(spark, scratch)).where("day = date'2023-01-05'"), path)
    assert count(3, 8) == {"a": 1, "b": 1}
    assert {p for p in before if before[p] != files().get(p)} == {p for p in before if "day=2023-01-05" in p}


def test_compact_lists_equal_the_daily_ones(spark, scratch, tmp_path):
    at = lambda host, day: {"host": host, "event_time": f"{day} 08:00:00"}
    write_table(spark, scratch, "web_events", [at("a", "2023-01-03"), at("a", "2023-01-05"), at("b", "2023-01-04"), at(None, "2023-01-06")])
    later = [at("b", "2023-01-02"), at("a", "2023-01-05"), at("c", "2023-01-09"), at(None, "2023-01-10")]
    write_table(spark, scratch, "later_requests", [r | {"request_id": i} for i, r in enumerate(later)])
    path, merged = str(tmp_path / "days"), str(tmp_path / "merged")
    request_log.add_host_days(spark, web.valid_events(web.events(spark, scratch)), path, 0)
    more = web.valid_events(read_table(spark, scratch, "later_requests"))
    for _ in range(2):  # taking the same requests in again changes nothing
        request_log.add_host_days(spark, more, path, 1)
    added = spark.read.schema(request_log.HOST_DAYS).parquet(path).where("part = 1")
    assert sorted(r.host for r in added.collect()) == ["b", "c"]
    request_log.merge_host_days(spark, path, merged)
    daily = request_log.hosts_cumulated_catch_up(spark, scratch).collect()
    for day in range(1, 12):
        expected = sorted(tuple(r) for r in daily if r.today_date == D(2023, 1, day))
        for table in (path, merged):
            today = F.lit(D(2023, 1, day))
            assert sorted(map(tuple, request_log.read_host_lists(spark, table, today).collect())) == expected
