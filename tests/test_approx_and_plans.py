"""Approximate distinct counts stay within their bounds, and plans keep their shape:
no Python functions, pushed filters, pruned columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimweave.functions.ids import decimal_text
from dimweave.plans import basketball, films, web
from tests.conftest import data_dir
from tests.registry import query_functions


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_host_day_estimates_within_ten_percent(spark, dataset):
    root = data_dir(dataset)
    approx = web.host_daily_distinct_users_approx(spark, root)
    valid = web.valid_events(web.events(spark, root))
    exact = valid.where(F.col("host").isNotNull() & F.col("user_id").isNotNull()).groupBy("host", "day").agg(
        F.count_distinct("user_id").alias("exact")
    )
    j = exact.join(approx, ["host", "day"], "full_outer")
    assert j.where(F.col("exact").isNull() | F.col("approx_users").isNull()).count() == 0
    assert j.where(F.abs(F.col("approx_users") - F.col("exact")) > 0.10 * F.col("exact")).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_browser_estimates_within_five_percent(spark, dataset):
    root = data_dir(dataset)
    approx = web.browser_distinct_users_approx(spark, root)
    exact = web.user_browser_daily_activity(spark, root).groupBy("browser_type").agg(
        F.count_distinct("user_id").alias("exact")
    )
    j = exact.join(approx, "browser_type", "full_outer")
    assert j.where(F.col("exact").isNull() | F.col("approx_users").isNull()).count() == 0
    assert j.where(F.abs(F.col("approx_users") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_ids_keep_all_twenty_digits(spark):
    df = spark.createDataFrame([("16665089995802500000",), ("1000000635",)], "s string").select(
        F.col("s").cast("decimal(20,0)").alias("id")
    )
    assert [r[0] for r in df.select(decimal_text("id")).collect()] == ["16665089995802500000", "1000000635"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = sorted(n for n in query_functions() if not n.startswith("stream_") and not n.endswith("_violations"))


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_the_plan(spark, name):
    plan = _plan(query_functions()[name](spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark):
    plan = _plan(web.date_spine_days(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<event_time:string>" in plan or "struct<event_time:string>" in plan
    plan = _plan(films.actor_lifecycle_states(spark, data_dir("sf0.001")))
    assert "struct<actorid:string,year:int>" in plan


def test_the_history_does_not_carry_film_lists(spark):
    plan = _plan(films.actors_history_scd_backfill(spark, data_dir("sf0.001")))
    assert "collect_list" not in plan
    assert "film:string" not in plan


def test_summary_expands_once(spark):
    plan = _plan(basketball.player_points_team_wins(spark, data_dir("sf0.001")))
    assert plan.count("Expand") <= 2


def _node_count(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("+-")


def test_backfill_plans_do_not_grow_with_the_periods(spark, scratch):
    from tests.handmade import write_table

    def credits(years):
        return [{"actor": "n", "actorid": f"a{i % 3}", "film": "f", "year": y, "votes": 1, "rating": 7.5,
                 "filmid": f"tt{i}"} for i, y in enumerate(years)]

    short, long_ = f"{scratch}/short", f"{scratch}/long"
    write_table(spark, short, "actor_films", credits([2000, 2001, 2002]))
    write_table(spark, long_, "actor_films", credits(list(range(1950, 2020))))
    for query in (films.actors_cumulative, films.actors_history_scd_backfill, films.actor_lifecycle_states):
        assert _node_count(query(spark, short)) == _node_count(query(spark, long_))
    assert films.actors_cumulative(spark, long_).count() == 3 * 71 - 3
