"""Text statistics against a plain count, and the rules learned from labelled texts."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from dimweave.llm.quality_rules import keep_good, labelled_statistics, learn_rules, quality_rule_report, text_statistics
from tests.conftest import data_dir
from tests.llm.rows import documents

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split("[ \t\n\x0b\x0c\r]+", text) if w]
    places, covered = defaultdict(list), set()
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    for at in places.values():
        if len(at) > 1:
            covered.update(j for i in at for j in range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search("[^ \t\x0b\x0c\r]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts(spark):
    rng = random.Random(1)
    pieces = ["a", "b", "é𝄞", "\n", "\n", "\t", "\r", "\x0b", "\x85", "\u00a0", "#|", "<", " \n", "word", "A!"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(90))) for _ in range(150)]
    texts += [None, "", " ", "one", "a b c d e " * 4000, "x " * 9, "same\nsame\n\n\n same"]
    rows = list(enumerate(texts))
    s = documents(spark, rows).select("doc_id", text_statistics(F.col("text")).alias("s"))
    got = {r[0]: tuple(r)[1:] for r in s.select("doc_id", *(f"s.{c}" for c in COUNTS)).collect()}
    assert got == {i: plain_counts(t) for i, t in rows}


def labelled(spark, n):
    """Made-up texts: the bad ones end every word in a symbol."""
    rng = random.Random(2)
    say = lambda end: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) + end for _ in range(rng.randrange(20, 90)))
    rows = [(i, say("***" if i % 4 == 0 else "")) for i in range(n)]
    return documents(spark, rows, "stats"), spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(n)], "doc_id bigint, quality int")


def test_learns_the_difference(spark):
    docs, labels = labelled(spark, 400)
    rules = learn_rules(labelled_statistics(docs, labels))
    assert rules
    kept = keep_good(docs, rules)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(400) if i % 4]


def test_sample_of_labels(spark):
    docs, labels = labelled(spark, 60)
    some = [labelled_statistics(docs, labels, sample=20).select("stats.n_words", "bad").collect() for _ in range(2)]
    assert len(some[0]) == 20
    assert sorted(some[0]) == sorted(some[1])


def test_without_labels(spark):
    docs, labels = labelled(spark, 12)
    for some in (labels.limit(0), labels.where("quality = 1"), labels.selectExpr("doc_id", "cast(null as int) as quality")):
        assert learn_rules(labelled_statistics(docs, some)) == []
    odd = documents(spark, [(1, None), (2, ""), (3, "too short"), (4, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10"), (4, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10")])
    assert [r.doc_id for r in keep_good(odd, []).collect()] == [4, 4]


def test_report(spark):
    root = data_dir("sf0.01")
    report = quality_rule_report(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    assert not report[report.base_failed].kept.any()
    judged = report[~report.base_failed]
    assert ((judged.quality == 1) == judged.kept).mean() > 0.95
