"""The byte network's derivatives, and its accuracy on documents it did not learn from."""

import numpy as np

from dimweave.llm.language import ByteTagger, document_languages, fit_language, identify_language
from tests.conftest import data_dir
from tests.llm.rows import documents


def test_backpropagation_equals_finite_differences():
    model = ByteTagger(["a", "b", "c"], hidden=3)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    rng = np.random.default_rng(0)
    text, language = rng.integers(97, 101, (4, 5)).astype(np.uint8), np.array([0, 1, 2, 1])
    _, slopes = model.slopes(text, language)
    for name, weight in model.weights.items():
        for at in rng.integers(0, weight.size, 12) if "in" not in name else [97 * 9 + 1, 98 * 9 + 4, 100 * 9 + 8]:
            place, small = np.unravel_index(at, weight.shape), 1e-5
            before = weight[place]
            weight[place] = before + small
            more = model.slopes(text, language)[0]
            weight[place] = before - small
            less = model.slopes(text, language)[0]
            weight[place] = before
            assert abs((more - less) / (2 * small) - slopes[name][place]) < 1e-6


def test_held_out_accuracy(spark):
    root = data_dir("sf0.01")
    told = document_languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id").where("held_out").toPandas()
    assert (told.lang == told.lang_pred).mean() > 0.97


def test_odd_rows(spark):
    rows = [(i, "the thing with words" if i % 2 else "größe über straße") for i in range(80)]
    odd = [(100, None), (101, ""), (102, "12 !? 34"), (103, "thing" * 50_000), (104, "日本語"), (105, "über"), (105, "über")]
    docs = documents(spark, rows + odd, "id letters").selectExpr("*", "if(doc_id < 80, if(doc_id % 2 = 1, 'en', 'de'), null) as lang")
    model = fit_language(docs)
    assert model.languages == ["de", "en"]
    told = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, model).collect()}
    assert [told[i] for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert all(told[i][0] == ("en" if i % 2 else "de") for i in range(80))
    assert told[103][0] == "en" and told[105][0] == "de" and told[104][0] in ("de", "en")
    assert all(0 <= s <= 1 for _, s in told.values())


def test_no_language_is_left_out(spark):
    rows = documents(spark, [(i, f"word{i % 300} text") for i in range(1500)])
    model = fit_language(rows.selectExpr("*", "concat('l', doc_id % 300) as lang"), per_language=2)
    assert len(model.languages) == 300


def test_without_languages(spark):
    docs = documents(spark, [(1, "word")]).selectExpr("*", "cast(null as string) as lang")
    assert fit_language(docs) is None
    assert [tuple(r) for r in identify_language(docs, None).collect()] == [(1, "und", 0.0)]
