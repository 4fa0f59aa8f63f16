"""Packed documents come back whole, in full windows."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimweave.llm.packing import fullest, pack_documents
from tests.llm.rows import documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=8), st.integers(0, 40))
def test_fullest_equals_all_subsets(lengths, capacity):
    counts = {n: lengths.count(n) for n in lengths}
    chosen = fullest(counts, capacity)
    best = max(t for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k) if (t := sum(c)) <= capacity)
    assert sum(n * k for n, k in chosen) == best
    assert all(k <= counts[n] for n, k in chosen)


def made_up():
    """Texts with special tokens, marks, digits, contractions, combining characters and odd spaces."""
    rng = random.Random(4)
    pieces = ["don't", "it's*'s", "é", "é", "≠", "A", "Σ", "ÀB", "12", "3a", "--", "…!", " ", " ", "\x1c", "<|end", "oftext|>"]
    pieces += ["I'LL", "'", "''", "x̸", "日本", "👍🏽", "\x00", "word", "İ", " ", "\n", "\t", " ", " "]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(120))) for _ in range(300)]
    return texts + [None, "", " ", "a <|endoftext|> b", "x<|startoftext|>y", "long text! " * 3000, "same", "same"]


def test_documents_come_back(spark):
    texts = made_up()
    rows = list(enumerate(texts))
    packed = pack_documents(documents(spark, rows, "doc ids"), PATH, end_id=2, window=64, pool_tokens=500).collect()
    tokenizer = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert len(ids) == r.length > 0
        by_doc[r.doc_id].append((r.start, ids, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == set(range(len(texts)))
    for i, text in rows:
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [x for _, ids, _ in sorted(by_doc[i]) for x in ids] == whole
        assert all(size == len(whole) for *_, size in by_doc[i])
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0


def test_empty_table(spark):
    assert pack_documents(documents(spark, [(1, "a")]).limit(0), PATH, end_id=2).count() == 0
