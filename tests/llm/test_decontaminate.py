"""Contamination spans against a word-by-word search."""

import random
import re

import pytest

from dimweave.llm.decontaminate import contamination_report, find_contamination, remove_contaminated
from tests.conftest import data_dir
from tests.llm.rows import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(lower)


def brute(docs, items, n=10):
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(n, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(item)
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if items_of := windows.get(tuple(own[k : k + size])):
                    hit.update(range(k, k + size))
                    found.update(str(i) for i in items_of if i is not None)
        out.append((doc, len(own), len(hit), tuple(sorted(found))))
    return sorted(out)


def made_up():
    """Random texts over few words, so that windows of all kinds recur."""
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["a", "B", "cé", "Ünd", "7", "x-y", "naïve", "b."]) for _ in range(n))
    passage = say(14)
    items = [(1, passage), (2, "Ünd, cé!"), (10, say(11)), (3, None), (4, " ?! "), (None, say(12)), (1, passage)]
    docs = [(i, say(rng.randrange(60))) for i in range(40)]
    docs += [(90, None), (91, ""), (92, f"{say(5)} {passage.upper()}\n{say(3)}"), (93, passage[:-2]), (93, passage[:-2])]
    docs += [(94, say(30_000)), (95, "\x00\x7f"), (96, "wörd " * 12)]
    return docs, items


@pytest.mark.parametrize("max_windows", [250_000, 9])
def test_equals_search(spark, max_windows):
    docs, items = made_up()
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_contamination(documents(spark, docs, "spans items id n_words"), bench, max_windows=max_windows)
    got = sorted(
        (r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), tuple(r["items"])) for r in found.collect()
    )
    expected = brute(docs, items)
    assert got == expected
    kept = remove_contaminated(documents(spark, docs, "spans"), bench, max_windows=max_windows)
    assert kept.columns == ["doc_id", "text", "spans"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _, hit, _ in expected if not hit)


@pytest.mark.parametrize("max_windows", [250_000, 2])
def test_short_items_need_more_than_a_mention(spark, max_windows):
    long = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(1, "the capital"), (2, "of France"), (3, long)], "item_id bigint, text string")
    docs = [(1, "We went to see the capital and then took a train home"), (2, "The capital of France?"), (3, f"So {long} and many more words " * 3)]
    docs += [(4, "The capital, in the middle of France"), (5, "In the middle is the capital of all of France")]
    kept = remove_contaminated(documents(spark, docs), bench, max_windows=max_windows, short_share=0.5)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5]  # in 4 two items cover half only together


def test_empty_tables(spark):
    docs = documents(spark, [(1, "some words")])
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in find_contamination(docs, none).collect()] == [(1, 2, [], [])]
    assert find_contamination(docs.limit(0), none).count() == 0


def test_report_over_tables(spark):
    root = data_dir("sf0.001")
    table = lambda name: spark.read.parquet(f"{root}/{name}.parquet").select(f"{name[:-1] if name != 'benchmark' else 'item'}_id".replace("document_", "doc_"), "text")
    expected = brute([tuple(r) for r in table("documents").collect()], [tuple(r) for r in table("benchmark").collect()])
    got = contamination_report(spark, root).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == expected
    assert any(r.contaminated for r in got)
