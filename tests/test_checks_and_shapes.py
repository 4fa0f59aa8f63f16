"""The checks find seeded faults; lookups broadcast only under their bound; raw events
are partially aggregated before their first shuffle even when one key is hot."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from dimweave.operators.checks import check_domain, check_key, check_tiling, reconcile, reconcile_sides
from dimweave.plans import films, web
from tests.conftest import data_dir
from tests.handmade import write_table


def test_key_check_finds_repeats_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 1), (None, 2), ("c", None), ("d", 3)], "k string, p int"
    )
    got = sorted((r.k or "", r.p or 0, r.row_count) for r in check_key(df, ["k", "p"]).collect())
    assert got == [("", 2, 1), ("a", 1, 2), ("c", 0, 1)]


def test_domain_check_is_exact_about_case_and_spaces(spark):
    df = spark.createDataFrame([(1, "star"), (2, "Star"), (3, "good "), (4, None), (5, "bad")], "id int, c string")
    assert sorted(r.id for r in check_domain(df, "c", ["star", "good", "average", "bad"], keep=["id"]).collect()) == [2, 3]
    strict = check_domain(df, "c", ["star", "good", "average", "bad"], keep=["id"], null_ok=False)
    assert sorted(r.id for r in strict.collect()) == [2, 3, 4]


def test_tiling_check_reports_the_first_problem(spark):
    rows = [
        ("ok", 2000, 2001, 2003), ("ok", 2002, 2003, 2003),
        ("rev", 2002, 2000, 2003), ("rev", 2001, 2003, 2003),
        ("ovl", 2000, 2002, 2003), ("ovl", 2002, 2003, 2003),
        ("gap", 2000, 2000, 2003), ("gap", 2002, 2003, 2003),
        ("open", 2000, 2002, 2003),
    ]
    df = spark.createDataFrame(rows, "k string, start_date int, end_date int, current_year int")
    got = {r.k: r.problem for r in check_tiling(df, "k").collect()}
    assert got == {"rev": "reversed", "ovl": "overlap", "gap": "gap", "open": "open"}


def test_reconcile_is_distinct_and_null_safe(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", 3)], "k string, v int")
    right = spark.createDataFrame([(None, 2), ("c", 4)], "k string, v int")
    assert sorted((r.k, r.v) for r in reconcile(left, right, ["k", "v"]).collect()) == [("a", 1), ("b", 3)]
    sides = reconcile_sides(left, right, ["k", "v"], "left", "right").collect()
    assert sorted((r.k, r.v, r.side) for r in sides) == [("a", 1, "left"), ("b", 3, "left"), ("c", 4, "right")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_user_is_reduced_before_the_shuffle(spark, scratch):
    # made-up request log in which one crawler user holds a third of the rows
    rows = []
    for i in range(300):
        user = Decimal(99) if i % 3 == 0 else Decimal(i)
        rows.append({"url": f"/p{i}", "user_id": user, "device_id": Decimal(i % 4), "host": f"h{i % 5}",
                     "event_time": f"2023-01-{1 + i % 9:02d} 10:00:00"})
    write_table(spark, scratch, "web_events", rows)
    write_table(spark, scratch, "devices", [{"device_id": Decimal(d), "browser_type": f"b{d % 2}"} for d in range(4)])
    out = web.user_browser_daily_activity(spark, scratch)
    plan = _plan(out)
    first_exchange = plan.rfind("Exchange hashpartitioning")
    assert "HashAggregate" in plan[first_exchange:], "no partial aggregate below the first shuffle"
    crawler = out.where(F.col("user_id") == "99").count()
    assert crawler == len({(f"b{(i % 4) % 2}", 1 + i % 9) for i in range(0, 300, 3)})


def test_history_increment_computes_the_history_once(spark):
    root = data_dir("sf0.001")
    windows = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Window [")
    assert windows(films.actors_history_scd_increment(spark, root)) == windows(films.actors_scd_diff(spark, root))
