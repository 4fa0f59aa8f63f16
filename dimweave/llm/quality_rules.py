"""Learned quality rules: an ordered decision list over text statistics.

Sequential covering learns the list from labelled documents.  One rule after
another is grown as a conjunction of thresholds on documents that no earlier
rule covers, pruned on labelled documents set aside, and kept only if it is
precise there.  The list becomes one Spark conditional expression.

All work on documents is done by Spark expressions.  Learning counts labelled
documents by binned statistic; only those counts come to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.tables import read_texts
from dimweave.sources.workspace import materialize

_SPACES = "\t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"

#: Statistics that rules test, each from the counts of ``text_statistics``.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "words": lambda s: s["n_words"].cast("double"),
    "word_length": lambda s: s["word_chars"] / F.greatest(s["n_words"], F.lit(1)),
    "symbols_per_word": lambda s: s["n_symbols"] / F.greatest(s["n_words"], F.lit(1)),
    "marks_per_word": lambda s: s["n_marks"] / F.greatest(s["n_words"], F.lit(1)),
    "capital_share": lambda s: s["n_capitals"] / F.greatest(s["word_chars"], F.lit(1)),
    "duplicate_line_share": lambda s: s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)),
    "repeated_word_share": lambda s: s["n_repeat_words"] / F.greatest(s["n_words"], F.lit(1)),
}


class Condition(NamedTuple):
    """``feature`` above ``threshold``, or else at most ``threshold``."""

    feature: str
    above: bool
    threshold: float


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str, by: str = "") -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def repeated_words(words: Column, size: int = 5) -> Column:
    """How many of the words lie in a run of ``size`` words that occurs twice or more."""

    def runs(w: Column) -> Column:
        count = F.greatest(F.size(w) - size + 1, F.lit(0))
        return F.transform(F.slice(w, F.lit(1), count), lambda _, i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))

    def starts(ordered: Column) -> Column:
        same = lambda s, other: F.coalesce(s["run"] == other["run"], F.lit(False))
        found = F.filter(ordered, lambda s, k: same(s, F.get(ordered, k - 1)) | same(s, F.get(ordered, k + 1)))
        return F.array_sort(F.transform(found, lambda s: s["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda a, k: F.least(F.lit(size), F.coalesce(F.get(at, k + 1) - a, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda n, x: n + x)

    def count(run: Column) -> Column:
        placed = F.transform(run, lambda r, i: F.struct(r.alias("run"), i.alias("at")))
        repeats = bind(bind(F.array_sort(placed), starts), covered)
        return F.when(F.size(F.array_distinct(run)) == F.size(run), 0).otherwise(repeats)

    return bind(bind(words, runs), count)


def text_statistics(text: Column) -> Column:
    """Counts over a whole text, as a struct of longs; a null text counts as empty.

    Words are runs without ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` counts words in
    runs of five that occur twice or more.
    """

    def lines(text: Column) -> Column:
        return F.filter(F.split(text, "\n"), lambda x: F.length(_without(x, _SPACES + " ")) > 0)

    def counts(text: Column, spaced: Column) -> Column:
        words = F.array_remove(F.split(spaced, " "), "")
        by_words = bind(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeats")))
        by_lines = bind(lines(text), lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds")))
        size = F.length(text)
        columns = lambda w, x: {
            "n_words": w["n"],
            "word_chars": F.length(_without(spaced, " ")),
            "n_symbols": size - F.length(_without(text, _SYMBOLS)),
            "n_marks": size - F.length(_without(text, "!?")),
            "n_capitals": size - F.length(F.regexp_replace(text, "[A-Z]+", "")),
            "n_lines": x["n"],
            "n_dup_lines": x["n"] - x["kinds"],
            "n_repeat_words": w["repeats"],
        }
        struct = lambda w, x: F.struct(*(c.cast("bigint").alias(name) for name, c in columns(w, x).items()))
        return bind(by_words, lambda w: bind(by_lines, lambda x: struct(w, x)))

    whole = F.coalesce(text.cast("string"), F.lit(""))
    return bind(whole, lambda t: bind(_without(t, _SPACES, " "), lambda spaced: counts(t, spaced)))


def base_failed(stats: Column) -> Column:
    """Under 10 words, or over a fifth of the words in repeated runs."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


def rejected(stats: Column, rules: list[list[Condition]]) -> Column:
    """The decision list: the first rule that holds rejects, and no rule keeps."""
    if not rules:
        return F.lit(False)
    test = lambda c: FEATURES[c.feature](stats) > c.threshold if c.above else FEATURES[c.feature](stats) <= c.threshold
    verdict = F
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & test(condition)
        verdict = verdict.when(holds, True)
    return verdict.otherwise(False)


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information gained on the bad rows that a further condition still covers."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(
    labelled: DataFrame,
    max_rules: int = 12,
    max_conditions: int = 3,
    bins: int = 32,
    precision: float = 0.95,
    least_covered: int = 3,
) -> list[list[Condition]]:
    """Learn an ordered list of rejection rules from rows of ``stats`` and ``bad``.

    Thresholds lie halfway between quantiles of each statistic, taken among the
    good and the bad rows.  A third of the rows, chosen
    by a hash of their statistics, only prunes and judges rules.  A rule stays
    if at least ``precision`` of what it covers is bad, among those rows and
    among all, and if it covers ``least_covered`` bad rows.  Rows that the base
    rules reject and rows with a null ``bad`` are ignored; without good or bad
    rows no rule is learned.
    """
    names = list(FEATURES)
    rows = labelled.where(F.col("bad").isNotNull() & ~base_failed(F.col("stats"))).select(
        F.array(*(FEATURES[n](F.col("stats")) for n in names)).alias("x"), "bad"
    )
    rows = materialize(rows, "labelled-statistics")
    points = [k / bins for k in range(bins + 1)]
    quantiles = [F.percentile_approx(F.col("x")[i], points, 10_000) for i in range(len(names))]
    by_label = [list(r) for r in rows.groupBy("bad").agg(*quantiles).drop("bad").collect()]
    if len(by_label) < 2:
        return []
    values = [sorted({v for own in column for v in own}) for column in zip(*by_label, strict=True)]
    thresholds = [[(low + high) / 2 for low, high in pairwise(v)] or v for v in values]
    above = lambda i: F.size(F.filter(F.lit(thresholds[i]), lambda t: F.col("x")[i] > t))
    rest = materialize(
        rows.groupBy(
            F.array(*(above(i) for i in range(len(names)))).alias("bin"),
            "bad",
            (F.pmod(F.xxhash64("x"), F.lit(3)) == 0).alias("judge"),
        ).count(),
        "labelled-bins",
    )

    def holds(rule: list[tuple[int, bool, int]]) -> Column:
        out = F.lit(True)
        for i, over, b in rule:
            out = out & (F.col("bin")[i] > b if over else F.col("bin")[i] <= b)
        return out

    def best_condition(covered: DataFrame) -> tuple[tuple[int, bool, int] | None, int]:
        """The condition that gains most, if any, and how many good rows it leaves covered."""
        tally = covered.select(F.posexplode("bin"), "bad", "count").groupBy("pos", "col", "bad").agg(F.sum("count"))
        by_bin: dict[tuple[int, int], list[int]] = defaultdict(lambda: [0, 0])
        for i, b, bad, n in tally.collect():
            by_bin[i, b][0 if bad else 1] += n
        before = [sum(n[k] for (i, _), n in by_bin.items() if i == 0) for k in (0, 1)]
        best, best_gain, good_left = None, 1e-9, before[1]
        for i in range(len(names)) if all(before) else ():
            low = [0, 0]
            for b in range(len(thresholds[i])):
                low = [n + m for n, m in zip(low, by_bin[i, b], strict=True)]
                for over, own in ((False, low), (True, [n - m for n, m in zip(before, low, strict=True)])):
                    if (gain := _gain(*own, *before)) > best_gain:
                        best, best_gain, good_left = (i, over, b), gain, own[1]
        return best, good_left

    def judged(rule: list[tuple[int, bool, int]]) -> tuple[int, int, int, int, int]:
        """The best leading part of a rule: its length, its bad and good rows set aside, then those of all rows."""
        lengths = range(1, len(rule) + 1)
        count = lambda k, rows: F.coalesce(F.sum(F.when(holds(rule[:k]) & rows, F.col("count"))), F.lit(0))
        bad, judge = F.col("bad"), F.col("judge")
        row = rest.agg(*(c for k in lengths for c in (count(k, bad & judge), count(k, ~bad & judge), count(k, bad), count(k, ~bad)))).first()
        parts = [(k, *row[4 * k - 4 : 4 * k]) for k in lengths]
        value = lambda bad, good: (bad - good) / max(1, bad + good)
        return max(parts, key=lambda p: (value(*p[1:3]), value(*p[3:]), -p[0]))

    rules: list[list[tuple[int, bool, int]]] = []
    while len(rules) < max_rules:
        growing, rule, good_left = rest.where(~F.col("judge")), [], 1
        while len(rule) < max_conditions and good_left:
            condition, good_left = best_condition(growing.where(holds(rule)))
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            break
        length, bad, good, all_bad, all_good = judged(rule)
        precise = bad >= precision * (bad + good) and all_bad >= precision * (all_bad + all_good)
        if not (bad and precise and all_bad >= least_covered):
            break
        rules.append(rule[:length])
        rest = rest.where(~holds(rule[:length]))
    # bin b holds values above threshold b-1 and at most threshold b
    return [[Condition(names[i], over, float(thresholds[i][b])) for i, over, b in rule] for rule in rules]


def labelled_statistics(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """``stats`` and ``bad`` of documents with a quality label.

    At most ``sample`` labels are used, those with the lowest hash of their id,
    so the cost of learning does not grow with the documents.  The rows are
    written once: filters on ``stats`` would otherwise compute it again.
    """
    known = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("id"), (F.col("quality") == 0).alias("bad"))
    chosen = known.orderBy(F.xxhash64("id"), "id", "bad").limit(sample)
    own = docs.select(F.col("doc_id").alias("id"), "text")
    stats = own.join(F.broadcast(chosen), "id").select(text_statistics(F.col("text")).alias("stats"), "bad")
    return materialize(stats, "labelled-texts")


def keep_good(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """The documents that neither the base rules nor the learned rules reject, with all their columns.

    Null, empty and very short texts are rejected; repeated rows share one verdict.
    """
    return docs.where(~bind(text_statistics(F.col("text")), lambda s: base_failed(s) | rejected(s, rules)))


def quality_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Each document's statistics and whether the base rules and the learned rules keep it."""
    docs = read_texts(spark, root, "documents")
    stats = materialize(docs.select("doc_id", text_statistics(F.col("text")).alias("stats")), "text-statistics")
    labels = read_texts(spark, root, "labels").where(F.col("quality").isNotNull())
    rules = learn_rules(stats.join(labels, "doc_id").select("stats", (F.col("quality") == 0).alias("bad")))
    s = F.col("stats")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return stats.select(
        "doc_id",
        *(s[name].alias(name) for name in counts),
        base_failed(s).alias("base_failed"),
        (~(base_failed(s) | rejected(s, rules))).alias("kept"),
    )
