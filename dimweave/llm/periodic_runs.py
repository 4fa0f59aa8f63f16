"""Find and collapse text that repeats itself without a break, by uniting suffix classes.

A run is a stretch of words that repeats with some period at least twice and
cannot be extended.  The suffixes of a text are put in order, and neighbours
are united in the order of their longest common prefix, from the longest down,
in a union-find whose classes keep their positions in order.  Two positions
that become neighbours in a class at a distance of at most their common prefix
start a run, if the words before them differ; each run is found exactly once.

A run of twelve words or more makes six words recur, so only the parts of a
text whose six-word shingles recur in it are put in order.  Words are compared
by 64-bit hashes.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.llm.tokens import SPACED, Words, mix, shingles, words

_REPORT = (
    "n_words bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
    "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
)


def recurring_parts(block: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The words in ``size``-word shingles that recur in their text, in order, and where a part of them begins."""
    text = block.text_of()
    whole = text[: len(text) - size + 1] == text[size - 1 :] if len(text) >= size else np.zeros(0, dtype=bool)
    at = np.flatnonzero(whole)
    keys = mix(shingles(hashes, size)[at] ^ mix(text[at].astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(at), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    change = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(change, at[again], 1)
    np.add.at(change, at[again] + size, -1)
    place = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    begins = np.ones(len(place), dtype=bool)
    begins[1:] = (np.diff(place) > 1) | (text[place[1:]] != text[place[:-1]])
    return place, begins


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``symbols`` in order, and the common prefix of each with the next.

    No suffix may be the prefix of another, as where each part ends in a symbol of its own.
    """
    _, rank = np.unique(symbols, return_inverse=True)
    ranks, width, n = [rank], 1, len(symbols)
    while True:
        order = np.argsort(rank, kind="stable")
        if n < 2 or (np.diff(rank[order]) > 0).all():
            break
        after = rank[np.minimum(np.arange(n) + width, n - 1)]
        _, rank = np.unique(rank * n + after, return_inverse=True)
        ranks.append(rank)
        width *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(0, n - 1), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)]
        for x in (a, b, common):
            x += same << level
    return order, common


def unite_suffixes(order: np.ndarray, common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Positions that become neighbours in a class at a distance within their common prefix, with the latter.

    Classes are united by falling common prefix, down to ``least``; the smaller
    class is put into the larger one.
    """
    links = np.flatnonzero(common >= least)
    links = links[np.argsort(-common[links], kind="stable")]
    class_of: dict[int, list[int]] = {}
    for a, b, shared in zip(order[links].tolist(), order[links + 1].tolist(), common[links].tolist(), strict=True):
        large, small = class_of.setdefault(a, [a]), class_of.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        places = [bisect(large, position) for position in small]
        last = len(small) - 1
        for k, (position, at) in enumerate(zip(small, places, strict=True)):
            # positions of one place are neighbours of each other already
            if at and (k == 0 or places[k - 1] < at) and position - large[at - 1] <= shared:
                yield large[at - 1], position, shared
            if at < len(large) and (k == last or places[k + 1] > at) and large[at] - position <= shared:
                yield position, large[at], shared
            class_of[position] = large
        if last < 8:
            for k, position in enumerate(small):
                large.insert(places[k] + k, position)
        else:
            large += small
            large.sort()


def find_runs(block: Words, shortest: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of each run of at least ``shortest`` words, by first word and period.

    First words are numbered within the block.  ``shortest`` is 2 at least.
    """
    hashes = block.hashes()
    place, begins = recurring_parts(block, hashes, shortest // 2)
    if not len(place):
        return (np.zeros(0, dtype=np.int64),) * 3
    # each part ends in a symbol of its own; words of different texts differ
    part = np.cumsum(begins) - 1
    at = np.arange(len(place)) + part
    symbols = np.arange(len(place) + part[-1] + 1, dtype=np.uint64)
    symbols = mix(symbols + np.uint64(1 << 63))
    symbols[at] = mix(hashes[place] ^ mix(np.repeat(np.arange(block.texts), np.diff(block.bounds))[place].astype(np.uint64)))
    order, common = suffix_order(symbols)
    found = np.array(list(unite_suffixes(order, common, shortest // 2)), dtype=np.int64).reshape(-1, 3)
    left, right, shared = found.T
    first = (left == 0) | (symbols[left - 1] != symbols[right - 1])
    length = right - left + shared
    keep = first & (length >= shortest)
    back = np.zeros(len(symbols), dtype=np.int64)
    back[at] = place
    start, length, period = back[left[keep]], length[keep], (right - left)[keep]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _kept_words(block: Words, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which words stay when only the first period of each run does."""
    change = np.zeros(len(block.start) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return np.cumsum(change[:-1]) == 0


def _joined(block: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, parted by one space."""
    start, end = block.start[kept], block.end[kept]
    parted = end < block.edges[1:][block.text_of()[kept]]  # by the white space after the word
    change = np.zeros(len(block.data) + 1, dtype=np.int8)
    change[start] += 1
    change[end] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    data = np.where(inside, block.data, 32)
    inside[end[parted]] = True
    raw = data[inside].astype(np.uint8).tobytes()
    to = np.concatenate([[0], np.cumsum(end - start + parted)])
    bounds = to[np.concatenate([[0], np.cumsum(kept)])[block.bounds]].tolist()
    texts = [raw[a:b].rstrip(b" ") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(texts, pa.binary()).cast(pa.string())


def _describe(shortest: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch["text"], SPACED, lower=False):
                start, length, period = find_runs(block, shortest)
                text = np.searchsorted(block.bounds, start, side="right") - 1
                collapsed = _joined(block, _kept_words(block, start, length, period))
                start = start - block.bounds[text]
                bounds = np.searchsorted(text, np.arange(block.texts + 1))
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
                # the longest run of each text, the first of equals
                best = np.lexsort((period, start, -length, text))
                chosen = best[np.flatnonzero(np.append(True, np.diff(text[best]) > 0))] if len(best) else best
                row = np.full(block.texts, -1)
                row[text[chosen]] = chosen
                none = row < 0
                pick = lambda x, row=row, none=none: pa.array(x[row] if len(x) else np.zeros(len(row), dtype=np.int64), mask=none)
                columns = [
                    batch["id"].slice(block.first, block.texts),
                    pa.array(np.diff(block.bounds)),
                    pa.array(np.diff(bounds)),
                    *(pick(x) for x in (start, length, period, 1000 * length // np.maximum(period, 1))),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                    collapsed,
                ]
                names = ["id", "n_words", "n_runs", "start", "length", "period", "exponent_milli", "runs", "collapsed"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return describe


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", shortest: int = 12) -> DataFrame:
    """Each document's ``runs``, its longest run and its words with every run cut to its first period (``collapsed``).

    Words are runs without white space, numbered from 0.  A run has at least
    ``shortest`` words and twice its period.  ``exponent_milli`` is a thousand
    times the longest run's length in periods.

    Null, empty and wordless texts have no run.  Repeated documents have a row
    each; other columns are ignored.  A text is read whole, however long, by
    one task; ordering takes time in proportion to the recurring words and the
    logarithm of the longest repeat.
    """
    id_type = docs.select(id_column).dtypes[0][1]
    rows = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_describe(shortest), f"id {id_type}, {_REPORT}").withColumnRenamed("id", id_column)


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of each document, with checksums of all its runs and of the collapsed text."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    listed = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.col("n_runs") > 0, "\n").otherwise(""))
    return periodic_runs(docs).select(
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli",
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
