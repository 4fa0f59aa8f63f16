"""Text scores against a model of plain dictionaries."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import dimweave.llm.ngram_model as ngram
from dimweave.llm.ngram_model import Monotone, quantise, restore, score_texts, text_scores
from dimweave.sources.workspace import materialize
from tests.conftest import data_dir
from tests.llm.rows import documents


def test_monotone_and_quantised():
    rng = np.random.default_rng(0)
    for values in ([], [0], [5, 5, 9], rng.integers(0, 2**64, 1000, dtype=np.uint64), [2**64 - 1], range(300)):
        values = np.sort(np.array(values, dtype=np.uint64))
        assert (Monotone(values).decode() == values).all()
    chance = np.array([0, 1, 0.5, 1e-9])
    assert restore(quantise(chance)) == pytest.approx(chance, rel=3e-4)


def plain_scores(rows, learn):
    tokens = lambda t: [*re.findall("[^ \t\n\x0b\x0c\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    single, pairs, kinds = Counter(), Counter(), Counter()
    for i, text in rows:
        if learn(i):
            single.update(tokens(text))
            pairs.update(zip(["<s>", *tokens(text)], tokens(text), strict=False))
    after = Counter()
    for (a, _), n in pairs.items():
        kinds[a] += 1
        after[a] += n
    n, v, out = sum(single.values()), len(single), []
    for i, text in rows:
        own, base, score = tokens(text), 0, 0
        for a, b in zip(["<s>", *own], own, strict=False):
            alone = (single[b] + 0.1) / (n + 0.1 * (v + 1))
            whole = after[a] + kinds[a]
            base += math.log10(alone)
            score += math.log10(pairs[a, b] / whole + kinds[a] / whole * alone if whole else alone)
        out.append((i, len(own), sum(single[t] > 0 for t in own), n, base, score))
    return sorted(out)


@pytest.mark.parametrize("size", [1 << 22, 200])
def test_equals_dictionaries(spark, size, monkeypatch):
    monkeypatch.setattr(ngram, "_RUN_BYTES", size)
    monkeypatch.setattr(ngram, "_TRIE_BYTES", 4 * size)
    rng = random.Random(8)
    say = lambda: " ".join(rng.choice(["a", "B", "cé", "the", "of\n", "x***", str(rng.randrange(99))]) for _ in range(rng.randrange(50)))
    rows = [(i, say()) for i in range(90)] + [(100, None), (101, ""), (102, "new words only"), (103, "the of " * 20_000), (104, "a"), (104, "a")]
    learn = lambda i: i % 3 > 0
    got = score_texts(materialize(documents(spark, rows, "id run learn"), "texts"), F.col("doc_id") % 3 > 0).collect()
    got = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got)
    expected = plain_scores(rows, learn)
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in expected])
    # a stored probability is exact to 0.02 percent
    assert all(abs(r[5] - e[5]) <= 1e-4 * e[1] for r, e in zip(got, expected, strict=True))


def test_nothing_to_learn(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.score) for r in score_texts(docs, F.lit(False)).collect()) == [(1, 3, 0, 0), (2, 1, 0, 0)]
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_better_than_single_words_on_held_out_texts(spark):
    scored = text_scores(spark, data_dir("sf0.01")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > scored[1]
