"""The stages one after another: what each may change, and what reaches the end."""

import corpus_pipeline
from dimweave.llm.tables import read_texts
from tests.conftest import data_dir


def test_stages(spark):
    root = data_dir("sf0.01")
    docs = read_texts(spark, root, "documents").cache()
    bad = {r.doc_id for r in read_texts(spark, root, "labels").where("quality = 0").collect()}
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] > 0.6 * counts[0]
    left = {r.doc_id for r in docs.collect()}
    assert not bad & left
    packed = corpus_pipeline.pack(spark, docs, root)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left


def test_run_over_odd_rows(spark):
    assert corpus_pipeline.run(spark, data_dir("odd")).count() > 0
