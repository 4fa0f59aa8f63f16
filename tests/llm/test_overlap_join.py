"""Components of overlapping documents against a comparison of all pairs."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import dimweave.llm.overlap_join as overlap
from dimweave.llm.overlap_join import (
    join_overlapping,
    link_sets,
    merged_meetings,
    overlapping_documents,
    possible_pairs,
    rarest,
    signatures,
    wide_signatures,
)
from tests.conftest import data_dir
from tests.llm.rows import documents
from tests.llm.test_near_duplicates import all_pairs, made_up, roots_of


@pytest.mark.parametrize(("size", "block"), [(5, 256), (2, 4), (1, 256)])
def test_equals_all_pairs(spark, size, block, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK", block)
    rows = made_up()
    found = join_overlapping(documents(spark, rows, "id set component"), size=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component) for r in found} == all_pairs(rows, size)
    assert len(found) == len(rows)


def test_tables(spark):
    root = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    found = overlapping_documents(spark, root).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(rows, 5)


def test_long_texts_equal_all_pairs(spark):
    """Made-up texts around the length from which documents meet by neighbours, each changed or cut a little more."""
    rng, rows = random.Random(3), []
    for chain in range(4):
        text = [str(rng.randrange(10**6)) for _ in range(1500)]
        for step in range(12):
            rows.append((100 * step + chain, " ".join(text)))
            for _ in range(rng.randrange(10, 40)):
                text[rng.randrange(len(text))] = str(rng.randrange(10**6))
            del text[: rng.randrange(120)]
    found = {r.doc_id: (r.n_shingles, r.component) for r in join_overlapping(documents(spark, rows)).collect()}
    assert found == all_pairs(rows, 5)
    assert 4 < len({component for _, component in found.values()}) < len(rows)


def sorted_sets(*sets):
    return np.concatenate([np.sort(s) for s in sets]), np.cumsum([0, *map(len, sets)])


@pytest.mark.parametrize("percent", [50, 60, 80, 95, 100])
def test_linked_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    crowded = rng.random(overlap.CELLS) < 0.1
    for size in [1, 2, 9, *rng.integers(900, 2500, 300)]:
        union = rng.integers(0, 2**64, size, dtype=np.uint64)
        common = -(-percent * size // 100)
        own = common + rng.integers(0, size - common + 1)
        left, right = union[:own], np.append(union[:common], union[own:])
        if rng.random() < 0.5:  # the first shingles are those that only one set has
            union.sort()
            left, right = union[size - common - (own - common) :], np.append(union[size - common :], union[: size - own])
        keys, bounds = rarest(*sorted_sets(left, right), percent, crowded)
        assert np.intersect1d(keys[: bounds[1]], keys[bounds[1] :]).size


def test_long_sets_with_some_shingles_in_common_do_not_meet():
    rng = np.random.default_rng(1)
    common, *own = (rng.integers(0, 2**64, n, dtype=np.uint64) for n in (100, 4000, 4000))
    keys, bounds = rarest(*sorted_sets(*(np.append(common, x) for x in own)), 80, np.zeros(overlap.CELLS, dtype=bool))
    assert np.intersect1d(keys[: bounds[1]], keys[bounds[1] :]).size <= 1


def test_near_copies_meet_once(spark):
    copies = [(k, i) for k in range(3, 20) for i in range(20) if i != k]  # each time without one of them
    others = [(100 + k, i) for k in range(9) for i in (50, 51, *range(100 + 9 * k, 109 + 9 * k))]  # the same two with others
    members = spark.createDataFrame([(k, i, 0 if k < 100 else 50) for k, i in copies + others], "key bigint, id bigint, first bigint")
    rows = [tuple(r) for r in merged_meetings(members).collect()]
    assert sorted(i for _, i in rows if i < 50) == list(range(20)) and len({k for k, i in rows if i < 50}) == 1
    assert sorted(r for r in rows if r[1] >= 50) == sorted(others)


def test_null_ids_and_empty_tables(spark):
    docs = documents(spark, [(None, "a b"), (None, "a b"), (2, "a b"), (2, "a b")])
    assert sorted((r.doc_id or 0, r.n_shingles, r.component or 0) for r in join_overlapping(docs).collect()) == [(0, 1, 0)] * 2 + [(2, 1, 2)] * 2
    assert join_overlapping(docs.limit(0)).count() == 0


def test_wide_signatures_take_one_python_step(spark, capsys, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK", 3)
    docs = spark.createDataFrame([(i, "a few words " * (i % 2) + f"and {i}") for i in range(10)] + [(None, "a b"), (10, " ")], "id bigint, text string")
    signed = wide_signatures(docs, spark.range(11), 1)
    signed.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    rows = {r.id: r for r in signed.collect()}
    assert {i: r.n_shingles for i, r in rows.items()} == {i: 2 + 3 * (i % 2) for i in range(10)} | {10: 0}
    assert all(int.from_bytes(r.signature).bit_count() == r.n_shingles and len(r.signature) == overlap.WIDE // 8 for r in rows.values())


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=30), st.sampled_from([50, 80, 100]))
def test_a_tree_rules_out_no_link(groups, percent):
    spread = lambda i: (i * 0x9E3779B97F4A7C15) % 2**64
    sets = [np.sort(np.array([spread(i) for i in g], dtype=np.uint64)) for g in groups]
    linked = {
        (i, j)
        for j, b in enumerate(groups)
        for i, a in enumerate(groups[:j])
        if 100 * len(a & b) >= percent * len(a | b)
    }
    size = np.array([len(s) for s in sets])
    bitmap = signatures(np.concatenate(sets), np.concatenate([[0], np.cumsum(size)]))
    # the same sets as one tree, and after it in two
    half = (len(sets) + 1) // 2
    twice = possible_pairs(np.tile(bitmap, (2, 1)), np.tile(size, 2), np.unique([0, len(sets), (len(sets) + half) % (2 * len(sets))]), percent)
    found = set(zip(*(x.tolist() for x in twice), strict=True))
    assert linked <= found
    second = {(i + len(sets), j + len(sets)) for i, j in linked if (i < half) == (j < half)}
    assert second <= found and all((i < len(sets)) == (j < len(sets)) for i, j in found)
    roots = link_sets(sets, np.arange(len(sets)), percent)
    assert dict(enumerate(roots.tolist())) == roots_of(range(len(sets)), linked)
