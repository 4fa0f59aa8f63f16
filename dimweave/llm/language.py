"""Identify a text's language with a bidirectional recurrent network over bytes.

Gated recurrent units read each word's bytes from both ends and give every
byte the chances of each language; a document's chances are the mean over all
its bytes.  The network's state starts anew at each word, so a word has the
same result wherever it stands and is read once however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimweave.llm.labels import held_out
from dimweave.llm.tables import read_texts
from dimweave.llm.tokens import ALPHANUMERIC, Words, WordSlots, words

#: Longer words are read in parts of so many bytes.
LONGEST = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """Two gated recurrent layers, one from each end, and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, size=0.3: rng.normal(0, size, shape).astype(np.float32)
        self.languages, self.hidden = languages, hidden
        self.weights = {"out": draw(2 * hidden, len(languages)), "out_bias": np.zeros(len(languages), dtype=np.float32)}
        for end in ("left", "right"):
            self.weights |= {f"{end}_in": draw(256, 3 * hidden), f"{end}_state": draw(hidden, 3 * hidden, size=0.25)}

    def _read(self, end: str, text: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """For each byte from one end: the state before, both gates, the proposal, its state part and the new state."""
        table, recur, h = self.weights[f"{end}_in"], self.weights[f"{end}_state"], self.hidden
        state, steps = np.zeros((len(text), h), dtype=table.dtype), []
        for t in range(text.shape[1]):
            own, past = table[text[:, t]], state @ recur
            gates = _sigmoid(own[:, : 2 * h] + past[:, : 2 * h])
            reset, keep = gates[:, :h], gates[:, h:]
            proposal = np.tanh(own[:, 2 * h :] + reset * past[:, 2 * h :])
            new = proposal + keep * (state - proposal)
            steps.append((state, reset, keep, proposal, past[:, 2 * h :], new))
            state = new
        return steps

    def _tag(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        left, right = self._read("left", text), self._read("right", text[:, ::-1])
        states = np.stack([np.concatenate([a[-1], b[-1]], axis=1) for a, b in zip(left, right[::-1], strict=True)], axis=1)
        logits = states @ self.weights["out"] + self.weights["out_bias"]
        chances = np.exp(logits - logits.max(axis=2, keepdims=True))
        return chances / chances.sum(axis=2, keepdims=True), states, left, right

    def tag(self, text: np.ndarray) -> np.ndarray:
        """The chances of each language at each byte of some words of one length, a row a word."""
        return self._tag(text)[0]

    def slopes(self, text: np.ndarray, language: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss over all bytes and its derivatives, by backpropagation through time."""
        chances, states, left, right = self._tag(text)
        rows, length = text.shape
        right_answer = (np.arange(rows)[:, None], np.arange(length)[None], language[:, None])
        loss = float(-np.log(chances[right_answer] + 1e-12).mean())
        error = chances.copy()
        error[right_answer] -= 1
        error /= rows * length
        flat = error.reshape(rows * length, -1)
        out = {"out": states.reshape(rows * length, -1).T @ flat, "out_bias": flat.sum(axis=0)}
        back, h = error @ self.weights["out"].T, self.hidden
        for end, steps, seen, pulls in (("left", left, text, back[:, :, :h]), ("right", right, text[:, ::-1], back[:, ::-1, h:])):
            recur = self.weights[f"{end}_state"]
            table, past_slope, pull = np.zeros_like(self.weights[f"{end}_in"]), np.zeros_like(recur), 0
            for t in reversed(range(length)):
                state, reset, keep, proposal, past, _ = steps[t]
                pull = pull + pulls[:, t]
                to_proposal = pull * (1 - keep) * (1 - proposal**2)
                to_keep = pull * (state - proposal) * keep * (1 - keep)
                to_reset = to_proposal * past * reset * (1 - reset)
                onehot = np.zeros((rows, 256), dtype=recur.dtype)
                onehot[np.arange(rows), seen[:, t]] = 1
                table += onehot.T @ np.concatenate([to_reset, to_keep, to_proposal], axis=1)
                through = np.concatenate([to_reset, to_keep, to_proposal * reset], axis=1)
                past_slope += state.T @ through
                pull = pull * keep + through @ recur.T
            out |= {f"{end}_in": table, f"{end}_state": past_slope}
        return loss, out

    def fit(self, by_length: dict[int, tuple[np.ndarray, np.ndarray]], epochs: int = 3, batch: int = 256, rate: float = 0.01) -> None:
        """Learn, by Adam, from (words, languages) of each length."""
        rng, step = np.random.default_rng(1), 0
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for epoch in range(epochs):
            batches = []
            for length, (text, _) in by_length.items():
                order = rng.permutation(len(text))
                batches += [(length, rows) for rows in np.split(order, range(batch, len(order), batch))]
            for b in rng.permutation(len(batches)):
                length, rows = batches[b]
                text, language = by_length[length]
                step += 1
                share = len(rows) / batch  # small batches count less
                for k, slope in self.slopes(text[rows], language[rows])[1].items():
                    mean[k] += 0.1 * (share * slope - mean[k])
                    square[k] += 0.01 * ((share * slope) ** 2 - square[k])
                    scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                    self.weights[k] -= rate * 0.5**epoch * mean[k] / (1 - 0.9**step) / scale


def _by_length(block: Words, which: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some words of a block as byte matrices: positions in ``which``, and a row of equal length for each.

    A word over ``LONGEST`` bytes gives several rows.
    """
    start, end, at = block.start[which], block.end[which], np.arange(len(which))
    while len(start):
        size = np.minimum(end - start, LONGEST)
        for n in np.unique(size):
            own = np.flatnonzero(size == n)
            yield at[own], block.data[start[own][:, None] + np.arange(n)]
        more = end - start > LONGEST
        start, end, at = start[more] + LONGEST, end[more], at[more]


class TextTagger:
    """Mean chances of each language over all bytes of whole texts."""

    def __init__(self, model: ByteTagger, limit: int = 1_000_000):
        self.model, self.limit = model, limit
        self._forget()

    def _forget(self) -> None:
        self.slots = WordSlots()
        self.totals = np.zeros((1 << 12, len(self.model.languages)), dtype=np.float32)

    def _learn(self, block: Words, which: np.ndarray, hashes: np.ndarray) -> None:
        first = len(self.slots)
        while first + len(which) > len(self.totals):
            self.totals = np.concatenate([self.totals, np.zeros_like(self.totals)])
        for at, text in _by_length(block, which):
            for part in range(0, len(at), 4096):
                self.totals[first + at[part : part + 4096]] += self.model.tag(text[part : part + 4096]).sum(axis=1)
        self.slots.add(hashes)

    def chances(self, texts: pa.Array) -> np.ndarray:
        """A row for each text; all zeros for a text without words."""
        out = np.zeros((len(texts), len(self.model.languages)))
        for block in words(texts, ALPHANUMERIC, block=4 << 20):
            distinct, first, word = np.unique(block.hashes(), return_index=True, return_inverse=True)
            if len(self.slots) + len(distinct) > self.limit:
                self._forget()
            new = self.slots.new(distinct)
            self._learn(block, first[new], distinct[new])
            slot, text = self.slots.of(distinct)[word], block.text_of()
            size = np.bincount(text, block.end - block.start, minlength=block.texts)
            for k in range(out.shape[1]):
                total = np.bincount(text, self.totals[slot, k], minlength=block.texts)
                out[block.first : block.first + block.texts, k] = total / np.maximum(size, 1)
        return out


def fit_language(docs: DataFrame, per_language: int = 1000, words_each: int = 40) -> ByteTagger | None:
    """Learn from the ``text`` and ``lang`` of documents outside the held-out fold.

    The sample has at most ``per_language`` documents of each language, those
    with the lowest hash of their id, and ``words_each`` words of each, evenly
    spread over its text.  With more than 200 languages each has fewer
    documents, and none is left out.  Without any document there is no model.
    """
    own = docs.select(F.col("doc_id").alias("id"), "text", "lang").where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = own.select("id", "lang")
    for part in (F.pmod(F.xxhash64("id"), F.lit(64)), F.lit(0)):  # a frequent language is thinned in 64 parts first
        rank = F.row_number().over(Window.partitionBy("lang", part).orderBy(F.xxhash64("id"), "id"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= per_language)
    chosen = chosen.orderBy("rank", "lang").limit(200 * per_language)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, langs = [], []
            for block in words(batch["text"], ALPHANUMERIC):
                for i, (low, high) in enumerate(zip(block.bounds[:-1], block.bounds[1:], strict=True)):
                    at = np.unique(np.linspace(low, high - 1, words_each).astype(np.int64)) if high > low else []
                    found += [block.word(k)[:LONGEST] for k in at]
                    langs += [batch["lang"][block.first + i].as_py()] * len(at)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(langs, pa.string())], ["word", "lang"])

    sample = own.drop("lang").join(F.broadcast(chosen.drop("rank")), "id").select("text", "lang")
    rows = sample.mapInArrow(pick, "word binary, lang string").toArrow().sort_by([("lang", "ascending"), ("word", "ascending")])
    if not len(rows):
        return None
    languages = sorted(pc.unique(rows["lang"]).to_pylist())
    label = pc.index_in(rows["lang"], pa.array(languages)).to_numpy().astype(np.int64)
    length = pc.binary_length(rows["word"]).to_numpy()
    groups = {}
    for first in np.sort(np.unique(length, return_index=True)[1]):
        own = length == length[first]
        letters = b"".join(rows["word"].filter(pa.array(own)).to_pylist())
        groups[int(length[first])] = np.frombuffer(letters, dtype=np.uint8).reshape(-1, length[first]), label[own]
    model = ByteTagger(languages)
    model.fit(groups)
    return model


def identify_language(docs: DataFrame, model: ByteTagger | None, id_column: str = "doc_id") -> DataFrame:
    """The id of each document, its likeliest language and that language's chance.

    Null texts, texts without a letter, and all texts without a model are
    ``und`` with a score of 0.  Repeated documents get the same result; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shared.value and TextTagger(shared.value)
        for batch in batches:
            lang, score = np.full(batch.num_rows, "und", dtype=object), np.zeros(batch.num_rows)
            if tagger:
                chances = tagger.chances(batch["text"])
                known = batch["letters"].to_numpy(zero_copy_only=False).astype(bool) & (chances.sum(axis=1) > 0)
                best = chances.argmax(axis=1)
                lang[known] = np.array(tagger.model.languages, dtype=object)[best[known]]
                score[known] = np.minimum(chances.max(axis=1), 1)[known]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lang, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    id_type = docs.select(id_column).dtypes[0][1]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.regexp_like(text, F.lit(r"\p{L}")).alias("letters"))
    return rows.mapInArrow(identify, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's predicted language, its chance, and whether the document was held out of training."""
    docs = read_texts(spark, root, "documents")
    found = identify_language(docs, fit_language(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
