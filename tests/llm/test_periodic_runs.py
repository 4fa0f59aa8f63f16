"""Runs and collapsed texts against a plain search for every period."""

import hashlib
import random
import re

import pytest

from dimweave.llm.periodic_runs import periodic_runs, run_digests
from tests.llm.rows import documents


def plain_runs(words, shortest):
    """All stretches that keep a period, as far as they go; of equal stretches that with the smallest period."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(shortest, 2 * q):
                found.setdefault((start, end), q)
            start = end - q + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def plain(text, shortest):
    words = re.findall("[^ \t\n\x0b\x0c\r]+", text or "")
    runs = plain_runs(words, shortest)
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    best = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    return len(words), len(runs), *best, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up():
    """Texts of few words with stretches that repeat, within others too, and odd ones."""
    rng = random.Random(11)
    texts = [None, "", " \n", "one", "a " * 11, "a " * 12, " a" * 13 + "\n", "é\tb " * 3000, "A a " * 6, "x " * 30 + "y " + "x " * 30]
    for _ in range(250):
        words = []
        while len(words) < 60:
            part = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
            words += part * rng.choice([1, 1, 2, 3, 7])
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    line = "this very line stands in the text again and again"
    texts.append("\n".join(f"{line} {i}" for i in range(40)))
    texts.append("\n".join([line] * 40))
    return list(enumerate(texts + texts[20:40]))


@pytest.mark.parametrize("shortest", [12, 7, 2])
def test_equals_a_plain_search(spark, shortest):
    rows = made_up()
    found = periodic_runs(documents(spark, rows, "id start runs"), shortest=shortest).collect()
    got = {r.doc_id: (*r[1:7], [tuple(x) for x in r.runs], r.collapsed) for r in found}
    assert len(found) == len(rows)
    for i, text in rows:
        assert got[i] == plain(text, shortest), text


def test_digests(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.doc_id: tuple(r)[1:] for r in run_digests(documents(spark, [(1, "no run"), (2, "go on " * 8), (3, None)])).collect()}
    assert found[1] == (0, None, None, None, None, sha(""), sha("no run"))
    assert found[2] == (1, 0, 16, 2, 8000, sha("0,16,2\n"), sha("go on"))
    assert found[3] == (0, None, None, None, None, sha(""), sha(""))
    assert run_digests(documents(spark, [(1, "a")]).limit(0)).count() == 0
