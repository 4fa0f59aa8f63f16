import numpy as np
from pyspark.sql import functions as F

from dimweave.llm.membership import may_hold, member_filter
from dimweave.llm.near_duplicates import distinct_groups, set_rows


def test_filter_holds_all_members_and_few_others(spark):
    members = member_filter(spark.range(-3000, 3000, 3), "id")
    ids = np.arange(-3000, 3000)
    held = may_hold(members, ids)
    assert held[::3].all()
    assert held.sum() < 2000 + 200


def test_sets_are_cut_without_a_shuffle_of_texts(spark, capsys):
    docs = spark.range(1000).select("id", F.concat(F.lit("some words of text "), "id").alias("text"))
    sets = set_rows(docs, spark.range(5), 2)
    assert set(range(5)) <= {r.id for r in sets.collect()}
    assert sets.count() < 100
    sets.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_groups_with_the_same_ids_are_kept_once(spark):
    rows = [(1, 5), (1, 6), (2, 6), (2, 5), (3, 5), (3, 7), (4, 9)]
    found = distinct_groups(spark.createDataFrame(rows, "key bigint, id bigint")).select("key", "id").collect()
    assert sorted(map(tuple, found)) == [(1, 5), (1, 6), (3, 5), (3, 7)]
