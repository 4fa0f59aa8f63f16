"""Components of near-duplicates against a comparison of all pairs."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

import dimweave.llm.near_duplicates as near
from dimweave.llm.components import connected_components
from dimweave.llm.near_duplicates import drop_near_duplicates, near_duplicate_report, near_duplicates
from tests.conftest import data_dir
from tests.llm.rows import documents


def roots_of(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def shingle_set(text, size):
    words = re.findall("[^ \t\n\x0b\x0c\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def all_pairs(rows, size, percent=80):
    sets, links, holders = {i: shingle_set(t, size) for i, t in rows}, [], defaultdict(list)
    for i, own in sets.items():
        near = {j for s in own for j in holders[s]}
        links += [(i, j) for j in near if 100 * len(own & sets[j]) >= percent * len(own | sets[j])]
        for s in own:
            holders[s].append(i)
    return {i: (len(sets[i]), root) for i, root in roots_of(sets, links).items()}


def made_up():
    """Chains of texts that each differ a little from the one before, so that few are like the first."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(5))
    rows = []
    for chain in range(12):
        text = [word() for _ in range(60)]
        for step in range(25):
            rows.append((1000 * step + chain + 1, " ".join(text)))
            for _ in range(rng.randrange(1, 5)):
                text[rng.randrange(60)] = word()
    rng.shuffle(rows)
    odd = [(0, None), (-4, ""), (5000000, " \n"), (700000, "One"), (700001, "one"), (700002, "One two"), (700003, "two one"), (800000, "x y " * 40_000)]
    return rows + odd + [(900000 + i, rows[3][1].upper() + " ") for i in range(30)]


@pytest.mark.parametrize("percent", [50, 60, 80, 95, 100])
def test_pairs_at_the_threshold_meet(percent):
    rng, (bands, rows) = np.random.default_rng(percent), near.banding(percent)
    common, met = 2 * percent, 0  # of 200 in the union
    for _ in range(500):
        union = rng.integers(0, 2**63, 200).astype(np.uint64)
        left = np.append(union[:common], union[common : 100 + common // 2])
        right = np.append(union[:common], union[100 + common // 2 :])
        both = near.band_keys(np.concatenate([left, right]), np.array([0, len(left)]), bands, rows)
        met += bool((both[0] == both[1]).any())
    assert met >= 498


@pytest.mark.parametrize("percent", [50, 65])
def test_lower_thresholds_equal_all_pairs(spark, percent):
    rows = made_up()
    found = near_duplicates(documents(spark, rows), size=2, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component) for r in found} == all_pairs(rows, 2, percent)
    with pytest.raises(ValueError, match="percent"):
        near_duplicates(documents(spark, rows), percent=0)


@pytest.mark.parametrize(("size", "block"), [(2, 256), (2, 4), (5, 256)])
def test_equals_all_pairs(spark, size, block, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", block)
    rows = made_up()
    found = near_duplicates(documents(spark, rows, "id set component"), size=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component) for r in found} == all_pairs(rows, size)
    assert len(found) == len(rows)


def test_tables(spark):
    root = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    found = near_duplicate_report(spark, root).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(rows, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_of_each_group_stays(spark):
    text = "some words that are the same in every one of these rows"
    docs = documents(spark, [(3, text), (2, text), (9, text.upper()), (4, None), (5, None), (None, text), (2, text), (3, "a text of its own")], "copy")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(2, text), (3, "a text of its own"), (4, ""), (5, "")]
    unnamed = drop_near_duplicates(documents(spark, [(None, text), (None, text)]))
    assert [tuple(r) for r in unnamed.collect()] == [(None, text)]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    order = random.Random(1).sample(range(300), 300)
    links = list(zip(order, order[1:], strict=False)) + [(5, 5), (400, 401)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.id: r.root for r in found} == roots_of({*range(300), 400, 401}, links)
    assert len(found) == 302
