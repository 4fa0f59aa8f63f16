"""Score texts with a bigram model kept in succinct tries, one for each share of the contexts.

The model has two levels: words with their counts, and below each word the
words that follow it with their quantised smoothed probabilities.  Hashes and
the pointers from the first level to the second are monotone, so both are
stored by Elias and Fano's scheme.  A query finds its context first and then
the successor inside that context's range.

Texts are written once in runs of some megabytes.  A run sends each distinct word and
bigram once, with its training count, to the trie that owns the context; the
trie is built from all runs' counts and answers each run.  So a frequent word
costs one entry a run, and no machine holds the whole model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.labels import fold
from dimweave.llm.tables import read_texts
from dimweave.llm.tokens import SPACED, mix, words
from dimweave.sources.workspace import materialize

_END, _START = (mix(np.array([i], dtype=np.uint64))[0] for i in (101, 102))
#: Text in a run, and in a trie's share of all text.
_RUN_BYTES, _TRIE_BYTES = 4 << 20, 8 << 20


class Monotone:
    """A sorted sequence of 64-bit numbers: low bits as they are, high bits as gaps in a bit string."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        span = int(values[-1]) if self.size else 0
        self.low_bits = np.uint64(max(0, span.bit_length() - max(1, self.size).bit_length()))
        mask = (np.uint64(1) << self.low_bits) - np.uint64(1)
        kind = np.min_scalar_type(int(mask))
        self.low = (values & mask).astype(kind)
        high = (values >> self.low_bits).astype(np.int64)
        bits = np.zeros(self.size + (int(high[-1]) if self.size else 0) + 1, dtype=bool)
        bits[high + np.arange(self.size)] = True
        self.high = np.packbits(bits)

    def decode(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high))[: self.size] - np.arange(self.size)
        return (high.astype(np.uint64) << self.low_bits) | self.low.astype(np.uint64)


def quantise(chance: np.ndarray) -> np.ndarray:
    """A probability's logarithm in 16 bits, exact to 0.02 percent; 0 stands for none."""
    return np.where(chance > 0, np.clip(65535 + np.round(np.log(np.maximum(chance, 1e-300)) * 2500), 1, 65535), 0).astype(np.uint16)


def restore(code: np.ndarray) -> np.ndarray:
    return np.where(code > 0, np.exp((code.astype(np.float64) - 65535) / 2500), 0)


class Trie:
    """Word counts, and for each word its followers with their share of the probability.

    A context seen n times with k distinct followers gives k / (n + k) of the
    probability to the single-word model, after Witten and Bell.
    """

    def __init__(self, context: np.ndarray, follower: np.ndarray, count: np.ndarray):
        """From distinct pairs in order; a follower of 0 marks the count of the context word itself."""
        starts = np.flatnonzero(np.append(True, context[1:] != context[:-1])) if len(context) else np.zeros(0, dtype=np.int64)
        self.words = Monotone(context[starts])
        self.pointers = Monotone(np.append(starts, len(context)).astype(np.uint64))
        self.count = np.where(follower[starts] == 0, count[starts], 0)
        pair = follower != 0
        total = np.add.reduceat(np.where(pair, count, 0), starts) if len(starts) else starts
        kinds = np.add.reduceat(pair & (count > 0), starts) if len(starts) else starts
        self.rest = quantise(np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1))
        size = np.diff(np.append(starts, len(context)))
        self.followers = follower  # ordered within each context only
        self.chance = quantise(np.where(pair, count / np.maximum(np.repeat(total + kinds, size), 1), 0))

    def find(self, context: np.ndarray, follower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query the context's word count, the single-word model's share and the pair's own probability."""
        known, pointers = self.words.decode(), self.pointers.decode().astype(np.int64)
        at = np.searchsorted(known, context)
        low, high = pointers[at], pointers[at + 1]
        end = high
        while (open_ := low < high).any():  # all successor searches at once, each in its context's range
            middle = (low + high) // 2
            less = open_ & (self.followers[np.minimum(middle, len(self.followers) - 1)] < follower)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        inside = np.minimum(low, end - 1)
        hit = self.followers[inside] == follower
        return self.count[at], self.rest[at], np.where(hit, self.chance[inside], 0).astype(np.uint16)


def _collect_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of whole runs: the documents' ids, texts and whether to learn from them."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.unique(np.append(np.searchsorted(size, np.arange(_RUN_BYTES, size[-1], _RUN_BYTES)) + 1, len(size)))
        bounds = pa.array(np.append(0, np.minimum(cuts, len(size))), pa.int32())
        runs = pa.array(number + np.arange(len(cuts)))
        number += len(cuts)
        lists = [pa.ListArray.from_arrays(bounds, batch[c]) for c in ("id", "text", "learn")]
        yield pa.RecordBatch.from_arrays([runs, *lists], ["run", "id", "text", "learn"])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of a run with an end after each text, the token before each, and its text."""
    block = next(words(texts, SPACED, block=1 << 62))
    n = np.diff(block.bounds)
    ends = block.bounds[1:] + np.arange(block.texts)
    token = np.full(len(block.start) + block.texts, _END)
    inside = np.ones(len(token), dtype=bool)
    inside[ends] = False
    token[inside] = block.hashes()
    before = np.append(_START, token[:-1])
    before[ends - n] = _START
    return token, before, np.repeat(np.arange(block.texts), n + 1)


def _entries(token: np.ndarray, context: np.ndarray, weight: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """The distinct (context, follower) pairs of a run in order, single words among them, with counts and places."""
    pair = mix(context * np.uint64(3) + mix(token))
    _, first, place = np.unique(pair, return_index=True, return_inverse=True)
    word, at = np.unique(token, return_inverse=True)
    # among one context's followers 40 bits tell words apart
    after = (token[first] >> np.uint64(24)) | np.uint64(1)
    both = np.concatenate([context[first], word, [_START]]), np.concatenate([after, np.zeros(len(word) + 1, dtype=np.uint64)])
    order = np.lexsort(both[::-1])
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    count = None
    if weight is not None:
        own = np.bincount(place, weight, minlength=len(first)), np.bincount(at, weight, minlength=len(word)), [0]
        count = np.concatenate(own)[order].astype(np.uint32)
    start = rank[-1]
    return both[0][order], both[1][order], count, rank[place], rank[len(first) + at], start


def _planes(values: np.ndarray, width: int = 0) -> bytes:
    """The numbers' lowest bytes, then their next ones and so on, which compresses well if they are sorted.

    With a ``width``, the bytes above it are 0 and left out.
    """
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T[: width or None]).tobytes()


def _numbers(data: bytes, kind: type, width: int = 0) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, dtype=np.uint8).reshape(width or size, -1)
    out = np.zeros((planes.shape[1], size), dtype=np.uint8)
    out[:, : len(planes)] = planes.T
    return out.view(kind).ravel()


def _send(tries: int):
    """Each run's entries, cut where the next trie's contexts begin."""
    firsts = np.array([(k << 64) // tries for k in range(1, tries)], dtype=np.uint64)

    def send_run(run: pa.Scalar, texts: pa.Scalar, learn: pa.Scalar) -> pa.RecordBatch:
        token, before, text = _tokens(texts.values)
        learn = learn.values.to_numpy(zero_copy_only=False).astype(np.float64)[text]
        context, follower, count, *_ = _entries(token, before, learn)
        cuts = [0, *np.searchsorted(context, firsts), len(context)]
        parts = [(k, slice(*cuts[k : k + 2])) for k in range(tries) if cuts[k] < cuts[k + 1]]
        # a context is sent once, with its word's own entry
        word = [(context[own][follower[own] == 0], follower[own], count[own]) for _, own in parts]
        blobs = [pa.array([_planes(w[k], width) for w in word], pa.binary()) for k, width in enumerate((8, 5, 4))]
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in parts], pa.int32()), pa.array([run.as_py()] * len(parts), pa.int64()), *blobs],
            ["trie", "run", "context", "follower", "count"],
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(send_run, batch["run"], batch["text"], batch["learn"])  # a run's arrays go before the next one's come

    return send


def _answer(table: pa.Table) -> pa.Table:
    """Build one trie from all runs' entries, and look each run's entries up in it."""
    read = lambda name, kind, width=0: [_numbers(x.as_buffer(), kind, width) for x in table[name]]
    followers = read("follower", np.uint64, 5)
    contexts = [c[np.cumsum(f == 0) - 1] for c, f in zip(read("context", np.uint64), followers, strict=True)]
    ends = np.cumsum([len(f) for f in followers])[:-1]
    context, follower = np.concatenate(contexts), np.concatenate(followers)
    contexts, followers = np.split(context, ends), np.split(follower, ends)  # views, so that all is held once
    order = np.lexsort((follower, context))
    context, follower = context[order], follower[order]
    first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (follower[1:] != follower[:-1])))
    total = np.add.reduceat(np.concatenate(read("count", np.uint32))[order].astype(np.int64), first)
    context, follower = context[first], follower[first]
    del order, first
    trie = Trie(context, follower, total)
    del context, follower, total
    rows = []
    for own, next_ in zip(contexts, followers, strict=True):
        count, rest, chance = trie.find(own, next_)
        word = next_ == 0
        rows.append((_planes(count[word]), _planes(rest[word]), _planes(chance[~word])))
    blobs = [pa.array(x, pa.binary()) for x in zip(*rows, strict=True)]
    learned, kinds = int(trie.count.sum()), int((trie.count > 0).sum())
    same = [pa.array([x] * len(rows), pa.int64()) for x in (learned, kinds)]
    return pa.table([table["trie"], table["run"], *same, *blobs], ["trie", "run", "tokens", "kinds", "count", "rest", "chance"])


def _score(tokens: int, kinds: int):
    """Add up each text's scores from the answers to its run."""

    def score_run(ids: pa.Scalar, texts: pa.Scalar, answers: pa.Scalar) -> pa.RecordBatch:
        token, before, text = _tokens(texts.values)
        _, follower, _, pair, word, context = _entries(token, before, None)
        share_of = np.where(before == _START, context, np.append(context, word[:-1]))
        del token, before
        parts = sorted(answers.values.to_pylist(), key=lambda a: a["trie"])
        read = lambda name, kind: np.concatenate([_numbers(a[name], kind) for a in parts])
        values = np.zeros(len(follower))  # the single words' shares of the probability, and then the pairs' own
        values[follower == 0] = restore(read("rest", np.uint16))
        share = values[share_of]
        del share_of
        values[follower != 0] = restore(read("chance", np.uint16))
        chance = values[pair]
        del pair
        values[follower == 0] = read("count", np.int64)
        count = values[word]
        del word, values, follower, parts
        add = lambda x: np.bincount(text, x, minlength=len(texts.values))
        alone = (count + 0.1) / (tokens + 0.1 * (kinds + 1))
        whole = [pa.array(add(x).astype(np.int64)) for x in (None, count > 0)]
        sums = [pa.array(add(np.log10(alone))), pa.array(add(np.log10(chance + share * alone)))]
        return pa.RecordBatch.from_arrays([ids.values, *whole, *sums], ["id", "n_tokens", "n_known", "base_score", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(score_run, batch["id"], batch["text"], batch["answers"])

    return score


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id") -> DataFrame:
    """Score all documents by a bigram model of those for which ``learn`` is true.

    Tokens are runs without white space, with A-Z in lower case, and one end.
    ``score`` is the text's log10 probability, ``base_score`` that of a model of
    single words with 0.1 added to each count; ``n_known`` counts the tokens
    learned, ``train_tokens`` all tokens learned from.

    A text is never cut, however long; it is a run of its own if need be.

    Null and empty texts have the end token alone.  Repeated documents each
    count and each have a row; other columns are ignored.  Without documents to
    learn from, every token is equally likely.
    """
    id_type = docs.select(id_column).dtypes[0][1]
    own = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tries = max(1, math.ceil(size / _TRIE_BYTES))
    runs = own.mapInArrow(_collect_runs, f"run bigint, id array<{id_type}>, text array<string>, learn array<boolean>")
    runs = materialize(runs, "text-runs")
    sent = runs.select("run", "text", "learn").mapInArrow(
        _send(tries), "trie int, run bigint, context binary, follower binary, count binary"
    )
    answers = sent.groupBy("trie").applyInArrow(
        _answer, "trie int, run bigint, tokens bigint, kinds bigint, count binary, rest binary, chance binary"
    )
    answers = materialize(answers, "trie-answers")
    totals = answers.select("trie", "tokens", "kinds").distinct().agg(F.sum("tokens"), F.sum("kinds")).first()
    tokens, kinds = totals[0] or 0, totals[1] or 0
    tasks = max(1, runs.count())  # a task holds its runs at once, so it gets one or a few
    by_run = answers.repartition(tasks, "run").groupBy("run").agg(F.collect_list(F.struct("trie", "count", "rest", "chance")).alias("answers"))
    scored = runs.repartition(tasks, "run").join(by_run, "run").select("id", "text", "answers")
    scored = scored.mapInArrow(_score(tokens, kinds), f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumnRenamed("id", id_column).withColumn("train_tokens", F.lit(tokens).cast("bigint"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model that a tenth of them, the held-out ones, did not train."""
    held_out = F.coalesce(fold(F.col("doc_id"), 10) == 0, F.lit(False))
    scored = score_texts(read_texts(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
