"""Every query with a DuckDB statement in ``dimweave/plans/sql`` returns the same rows.

The SQL files state each result independently of the Spark code (spines
joined on ``<=``, correlated subqueries, unions instead of grouping sets)
and run over the same Parquet tables.
"""

from __future__ import annotations

import pytest

from dimweave.plans.sql import load_sql
from tests.compare import compare
from tests.conftest import data_dir
from tests.registry import query_functions

SQL = load_sql()
FUNCS = query_functions()


def test_every_statement_has_a_query():
    assert set(SQL) <= set(FUNCS)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb_statement(spark, name, dataset):
    root = data_dir(dataset)
    ok, msg = compare(FUNCS[name](spark, root), root, SQL[name])
    assert ok, msg
