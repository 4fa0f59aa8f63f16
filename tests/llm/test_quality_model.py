"""The factorisation machine: pair sums, and accuracy on documents it did not learn from."""

import itertools

import numpy as np
import pytest

from dimweave.llm.quality_model import FactorisationMachine, Features, fit_quality, keep_good, quality_scores, score_quality
from tests.conftest import data_dir
from tests.llm.rows import documents


def test_linear_time_sum_equals_all_pairs():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(20, rank=3)
    model.weight = rng.normal(size=20)
    model.vectors = rng.normal(size=(20, 3))
    index = [rng.choice(20, n, replace=False) for n in (1, 4, 9)]
    value = [rng.normal(size=len(i)) for i in index]
    x = Features(np.array([0, 1, 5, 14]), np.concatenate(index), np.concatenate(value))
    for row, (i, v) in enumerate(zip(index, value, strict=True)):
        pairs = sum(model.vectors[i[a]] @ model.vectors[i[b]] * v[a] * v[b] for a, b in itertools.combinations(range(len(i)), 2))
        margin = model.weight[i] @ v + pairs
        assert model.score(x)[row] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    scored = quality_scores(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert ((scored.quality == 1) == (scored.predicted == 1)).mean() > 0.97
    assert scored.score.between(0, 1).all()


def test_odd_rows(spark):
    rows = [(i, "plain words in a row, and more of them." if i % 2 else "x### y*** z!!! $$$") for i in range(60)]
    odd = [(100, None), (101, ""), (102, "\x00"), (103, "w " * 200_000), (104, "same"), (104, "same")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(100, 1), (7, None)], "doc_id bigint, quality int")
    docs = documents(spark, rows + odd, "id score quality")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == 65
    assert all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(1, 60, 2)) > max(scores[i] for i in range(0, 60, 2))
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.7}


def test_the_sample_is_bounded(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(FactorisationMachine, "fit", lambda self, x, label: seen.append((len(label), x.bounds[-1])))
    docs = documents(spark, [(i, f"w{i} and three more words") for i in range(400)])
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    fit_quality(docs, labels)
    fit_quality(docs, labels, entries=2000)
    (all_rows, all_entries), (rows, entries) = seen
    assert all_rows > 250 and all_entries > 2000
    assert 100 < rows < all_rows and 1900 < entries <= 2000


def test_without_labels(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")
    assert fit_quality(docs, labels) is None
    assert [r.score for r in score_quality(docs, None).collect()] == [1, 1]
    assert score_quality(docs.limit(0), None).count() == 0
