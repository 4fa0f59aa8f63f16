"""Aligned tokens against whole texts tokenised and merged one by one."""

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import dimweave.llm.token_alignment as alignment
from dimweave.llm.token_alignment import align_tokens, byte_level_tokens, lockstep, piece_tokens
from tests.conftest import data_dir
from tests.llm.rows import documents

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(1, 20)), st.sets(st.integers(1, 20))), max_size=6))
def test_lockstep_finds_all_common_ends(texts):
    flat = lambda k: (np.array([e for t in texts for e in sorted(t[k])], dtype=np.int64), np.cumsum([0, *(len(t[k]) for t in texts)]))
    (a, a_bounds), (b, b_bounds) = flat(0), flat(1)
    left, right = lockstep(a, a_bounds, b, b_bounds)
    text = np.searchsorted(a_bounds, left, side="right") - 1
    assert list(zip(text.tolist(), a[left].tolist(), strict=True)) == [(i, e) for i, t in enumerate(texts) for e in sorted(t[0] & t[1])]
    assert (a[left] == b[right]).all()


def plain(texts):
    """Per text the number of tokens and its groups, with corpus-wide counts of linked ids."""
    first, second = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    tables, found, counts = (byte_level_tokens(first), piece_tokens(second)), [], Counter()
    for text in texts:
        ids = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if not text or any(b"".join(t[i] for i in x) != f" {text}".encode() for t, x in zip(tables, ids, strict=True)):
            found.append((0, 0, [], []))
            continue
        ends = [np.cumsum([len(t[i]) for i in x]).tolist() for t, x in zip(tables, ids, strict=True)]
        groups, links, low = [], [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            inside = [[i for i, e in zip(x, own, strict=True) if low < e <= end] for x, own in zip(ids, ends, strict=True)]
            groups.append("|".join(",".join(map(str, x)) for x in inside))
            links.append((inside[0][-1], inside[1][-1]))
            low = end
        counts.update(links)
        found.append((len(ids[0]), len(ids[1]), groups, links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (a, b, len(g), len(g), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), ";".join(g))
        for a, b, g, links in found
    ]


def made_up():
    """Texts with special tokens, odd spaces, bytes beyond the vocabularies and marks of the second one."""
    rng = random.Random(12)
    pieces = ["don't", "it's", "é", "é", " ", "\u0085", " ", "　", "à", "12", "3a", "--", "…", "\x1c", "<|endoftext|>", "</s>"]
    pieces += [" ", " ", " ", " ", "  ", "\n", "\t", "\r\n", "word", "Words", "naïveté", "<0x41>", "日本", "👍🏽", "\x00", "ﬁ", "½"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(400)]
    odd = [None, "", " ", "  ", "a ", "a  ", " a", "the mark ▁ itself", "▁", "a   b", "é é", "long words here " * 4000, "x" * 3000, "same", "same"]
    return texts + odd


def compare(spark, rows):
    found = align_tokens(documents(spark, rows, "id groups"), *PATHS).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in found} == dict(zip([i for i, _ in rows], plain([t for _, t in rows]), strict=True))


def test_equals_whole_texts(spark, monkeypatch):
    compare(spark, list(enumerate(made_up())))
    monkeypatch.setattr(alignment, "REMEMBERED", 5)
    compare(spark, list(enumerate(made_up()[300:])))


def test_tables(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    compare(spark, [tuple(r) for r in docs.collect()])


def test_empty_table(spark):
    assert align_tokens(documents(spark, [(1, "a")]).limit(0), *PATHS).count() == 0
