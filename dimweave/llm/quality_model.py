"""A factorisation machine that scores how good a text is.

Its features are hashed words and statistics of the text's structure and
length.  Besides a weight, each feature has a short vector; the products of
these vectors stand for the interactions of all pairs.  Their sum takes linear
time: half of the squared sum of the vectors less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.labels import held_out
from dimweave.llm.tables import read_texts
from dimweave.llm.tokens import ALPHANUMERIC, Words, words
from dimweave.llm.worker_memory import tidy
from dimweave.sources.workspace import materialize

_BYTES = np.arange(256)
#: Kinds of bytes whose share of a text is a feature.
_SHARES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, list(b".,;:'\"-()")),
        np.isin(_BYTES, list(b"!?")),
        np.isin(_BYTES, list(b"#*$%&|<>=+~^@_{}[]/\\")),
        _BYTES == 10,
        np.isin(_BYTES, list(b" \t")),
        _BYTES >= 128,
    ]
)
#: Further: word length, share of distinct words, length of the text, and 1.
STRUCTURE = len(_SHARES) + 4


class Features(NamedTuple):
    """Sparse rows: ``value`` of feature ``index`` for each entry; row i has entries ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    index: np.ndarray
    value: np.ndarray


def text_features(block: Words, buckets: int) -> Features:
    """Features of each text: ``buckets`` of hashed words, then the structure statistics."""
    size, n = block.texts, np.diff(block.bounds)
    bucket = (block.hashes(lower=True) % np.uint64(buckets)).astype(np.int64)
    key, count = np.unique(block.text_of() * buckets + bucket, return_counts=True)
    text, bucket = np.divmod(key, buckets)
    weight = np.log1p(count)
    norm = np.sqrt(np.bincount(text, weight**2, minlength=size))
    distinct = np.bincount(text, minlength=size)
    length = np.diff(block.edges)
    columns = []
    for kind in _SHARES:
        total = np.concatenate([[0], np.cumsum(kind[block.data])])
        columns.append(np.sqrt(np.diff(total[block.edges]) / np.maximum(length, 1)))
    word_bytes = np.bincount(block.text_of(), block.end - block.start, minlength=size)
    columns += [word_bytes / np.maximum(n, 1) / 10, distinct / np.maximum(n, 1), np.log1p(length) / 10, np.ones(size)]
    dense = 2 * np.stack(columns, axis=1)  # against words, whose squares sum to 1
    row = np.concatenate([text, np.repeat(np.arange(size), STRUCTURE)])
    order = np.argsort(row, kind="stable")
    index = np.concatenate([bucket, np.tile(buckets + np.arange(STRUCTURE), size)])[order]
    value = np.concatenate([weight / norm[text], dense.ravel()])[order].astype(np.float32)
    return Features(np.concatenate([[0], np.cumsum(distinct + STRUCTURE)]), index, value)


class FactorisationMachine:
    """Weights and pair vectors, trained by Adagrad on the logistic loss."""

    def __init__(self, features: int, rank: int = 8, seed: int = 0):
        self.weight = np.zeros(features, dtype=np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (features, rank)).astype(np.float32)

    def _margin(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        own = self.vectors[x.index] * x.value[:, None]
        at = x.bounds[:-1]
        total = np.add.reduceat(own, at)
        pairs = 0.5 * (total**2 - np.add.reduceat(own**2, at)).sum(axis=1)
        return np.add.reduceat(self.weight[x.index] * x.value, at) + pairs, total

    def score(self, x: Features) -> np.ndarray:
        """For each row, the chance of label 1.  No row may be without an entry."""
        margin = self._margin(x)[0].astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))

    def fit(self, x: Features, label: np.ndarray, steps: int = 300, batch: int = 256, rate: float = 0.1, decay: float = 1e-5) -> None:
        """Take ``steps`` steps of ``batch`` rows each, over all rows again and again."""
        rng = np.random.default_rng(1)
        seen = np.full((1 + self.vectors.shape[1], len(self.weight)), 1e-2)
        for _ in range(-(-steps * batch // max(batch, len(label)))):
            order = rng.permutation(len(label))
            for rows in np.split(order, range(batch, len(order), batch)):
                part = take(x, rows)
                margin, total = self._margin(part)
                error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - label[rows]
                pull = np.repeat(error / len(rows), np.diff(part.bounds)) * part.value
                whole = np.repeat(total, np.diff(part.bounds), axis=0)
                slopes = [pull, *(pull[:, None] * (whole - self.vectors[part.index] * part.value[:, None])).T]
                for k, slope in enumerate(slopes):
                    of = self.weight if k == 0 else self.vectors[:, k - 1]
                    step = np.bincount(part.index, slope, minlength=len(self.weight)) + decay * of
                    seen[k] += step**2
                    of -= rate * step / np.sqrt(seen[k])


def take(x: Features, rows: np.ndarray) -> Features:
    """Some rows of ``x``, in the order given."""
    sizes = np.diff(x.bounds)[rows]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(x.bounds[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])
    return Features(bounds, x.index[at], x.value[at])


def fit_quality(
    docs: DataFrame, labels: DataFrame, buckets: int = 1 << 14, sample: int = 20_000, entries: int = 40_000_000
) -> FactorisationMachine | None:
    """Learn from documents with a ``quality`` of 0 or 1 outside the held-out fold.

    At most ``sample`` labelled documents are used, those with the lowest hash
    of their id, and no more than have ``entries`` features in all (of 8 bytes
    each), as they are learned from on one machine.  Each is read whole.
    Without documents of both labels there is no model.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = known.select(F.col("doc_id").alias("id"), "quality").orderBy(F.xxhash64("id"), "id", "quality").limit(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch["text"], ALPHANUMERIC, lower=False):
                x = text_features(block, buckets)
                ends = pa.array(x.bounds, pa.int32())
                known = [batch[c].slice(block.first, block.texts) for c in ("rank", "quality")]
                index = pa.ListArray.from_arrays(ends, pa.array(x.index, pa.int32()))
                yield pa.RecordBatch.from_arrays([*known, index, pa.ListArray.from_arrays(ends, pa.array(x.value))], ["rank", "quality", "index", "value"])

    texts = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id").select(F.xxhash64("id").alias("rank"), "quality", "text")
    described = materialize(texts.mapInArrow(tidy(describe), "rank bigint, quality int, index array<int>, value array<float>"), "labelled-features")
    sizes = described.select("rank", F.size("index").alias("n")).toArrow().sort_by("rank")
    fit = int(np.searchsorted(np.cumsum(sizes["n"].to_numpy()), entries, side="right"))
    if fit < len(sizes):
        described = described.where(F.col("rank") < sizes["rank"][fit].as_py())
    rows = described.drop("rank").toArrow()
    label = rows["quality"].to_numpy()
    if len(set(label.tolist())) < 2:
        return None
    index, value = rows["index"].combine_chunks(), rows["value"].combine_chunks()
    sizes = np.array(index.value_lengths())
    x = Features(np.concatenate([[0], np.cumsum(sizes)]), index.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy())
    model = FactorisationMachine(buckets + STRUCTURE)
    model.fit(x, label)
    return model


def _scores(model: FactorisationMachine | None, texts: pa.Array) -> np.ndarray:
    out = np.ones(len(texts))
    if model is not None:
        for block in words(texts, ALPHANUMERIC, lower=False):
            x = text_features(block, len(model.weight) - STRUCTURE)
            out[block.first : block.first + block.texts] = model.score(x)
    return out


def score_quality(docs: DataFrame, model: FactorisationMachine | None, id_column: str = "doc_id") -> DataFrame:
    """The id and ``score`` of each document: the chance that it is good.

    Null and empty texts are scored by their structure.  Without a model every
    score is 1, as nothing speaks against a text.  Repeated documents get the
    same score; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(_scores(shared.value, batch["text"]))], ["id", "score"])

    id_type = docs.select(id_column).dtypes[0][1]
    rows = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(tidy(score), f"id {id_type}, score double").withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, model: FactorisationMachine | None, threshold: float = 0.7) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, batch["text"]) >= threshold))

    return docs.mapInArrow(tidy(keep), docs.schema)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score, whether it was held out of training, and the verdict at 0.7."""
    docs = read_texts(spark, root, "documents")
    scored = score_quality(docs, fit_quality(docs, read_texts(spark, root, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
