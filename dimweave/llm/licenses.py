"""Find license notices in documents by their runs of words.

The runs of all notices stand in one sorted list, so a text is read once
however many notices there are.  Where enough of a notice's runs lie within
twice its length, the passage is a match.  Notices of related licenses differ
in a few words, so of matches that overlap only the fullest counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.license_notices import by_words
from dimweave.llm.tables import read_texts
from dimweave.llm.tokens import ALPHANUMERIC, Words, shingles, words

#: Notices by which works state their license, by SPDX identifier.
NOTICES = by_words(5)
#: Notices of so few words that all must be there.
SHORT_NOTICES = by_words(3, 4)

#: Bits of a hash that are looked up first.
_COARSE = 18


def _passages(at: list[int], kinds: list[int], length: int, share: float) -> Iterator[tuple[int, int, int]]:
    """(first run, last run, distinct runs) of each passage with ``share`` of a notice's ``length`` runs.

    ``at`` are the places of the notice's runs in a text, in order, and
    ``kinds`` tells which run each is.
    """
    found, inside, stop = [], {}, 0
    for place, kind in zip(at, kinds, strict=True):
        while stop < len(at) and at[stop] < place + 2 * length:
            inside[kinds[stop]] = inside.get(kinds[stop], 0) + 1
            stop += 1
        found.append(len(inside))
        inside[kind] -= 1
        if not inside[kind]:
            del inside[kind]
    i = 0
    while i < len(at):
        if found[i] / length < share:
            i += 1
            continue
        best = k = i
        while k < len(at) and at[k] < at[i] + 2 * length:
            best = k if found[k] >= found[best] else best
            k += 1
        seen, i = {kinds[best]}, best
        while len(seen) < found[best]:
            i += 1
            seen.add(kinds[i])
        yield at[best], at[i], found[best]
        i += 1


class Templates:
    """The shingles of all notices in one sorted list, each with the notices that have it."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]], size: int):
        self.size, self.names, own = size, [], []
        for name, texts in notices.items():
            for block in words(pa.array(texts, pa.string()), ALPHANUMERIC, block=1):
                own.append(np.unique(shingles(block.hashes(), size)))
                self.names.append(name)
                if not len(own[-1]):
                    raise ValueError(f"a notice of {name} has fewer than {size} words")
        self.lengths = np.array([len(x) for x in own], dtype=np.int64)
        every = np.concatenate([*own, np.empty(0, dtype=np.uint64)])
        order = np.argsort(every, kind="stable")
        self.hashes, first = np.unique(every[order], return_index=True)
        self.bounds = np.append(first, len(every))
        self.owners = np.repeat(np.arange(len(own)), self.lengths)[order]
        self.coarse = np.zeros(1 << _COARSE, dtype=bool)
        self.coarse[(self.hashes >> np.uint64(64 - _COARSE)).astype(np.int64)] = True

    def find(self, block: Words, hashes: np.ndarray, share: float) -> Iterator[tuple[int, str, int, int, float, int]]:
        """(text, license, first word, word after the last, share of shingles, words found) for each match."""
        text, runs = block.text_of(), shingles(hashes, self.size)
        at = np.flatnonzero(self.coarse[(runs >> np.uint64(64 - _COARSE)).astype(np.int64)])
        at = at[text[at] == text[at + self.size - 1]]
        kind = np.searchsorted(self.hashes, runs[at])
        known = kind < len(self.hashes)
        known[known] = self.hashes[kind[known]] == runs[at[known]]
        at, kind = at[known], kind[known]
        if not len(at):
            return
        # one row for each place and notice that has its run
        n = self.bounds[kind + 1] - self.bounds[kind]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        notice = self.owners[np.repeat(self.bounds[kind], n) + step]
        at, kind = np.repeat(at, n), np.repeat(kind, n)
        group = text[at] * len(self.names) + notice
        order = np.lexsort((kind, group))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(group[order]) != 0) | (np.diff(kind[order]) != 0)
        groups, distinct = np.unique(group[order][new], return_counts=True)
        enough = groups[distinct / self.lengths[groups % len(self.names)] >= share]
        rows = np.flatnonzero(np.isin(group, enough))
        rows = rows[np.argsort(group[rows], kind="stable")]
        edges = np.searchsorted(group[rows], np.append(enough, np.iinfo(np.int64).max))
        for g, low, high in zip(enough.tolist(), edges[:-1], edges[1:], strict=True):
            i, t = divmod(g, len(self.names))
            length, first = int(self.lengths[t]), int(block.bounds[i])
            here = rows[low:high]
            for start, end, found in _passages(at[here].tolist(), kind[here].tolist(), length, share):
                yield i, self.names[t], start - first, end - first + self.size, found / length, found + self.size - 1


def _fullest(matches: set[tuple]) -> list[tuple]:
    """The matches (license, start, end, share, words found) that no fuller one overlaps, without the last value."""
    if not matches:
        return []
    taken, kept = np.zeros((max(m[2] for m in matches), 2)), set()
    for name, start, end, share, found in sorted(matches, key=lambda m: (-m[4], -m[3], m)):
        if all(tuple(t) in ((0, 0), (found, share)) for t in np.unique(taken[start:end], axis=0).tolist()):
            free = taken[start:end, 0] == 0
            taken[start:end][free] = found, share
            kept.add((name, start, end, share))
    return sorted(kept)


def find_licenses(
    docs: DataFrame,
    notices: Mapping[str, tuple[str, ...]] = NOTICES,
    id_column: str = "doc_id",
    size: int = 5,
    share: float = 0.8,
    short_notices: Mapping[str, tuple[str, ...]] = SHORT_NOTICES,
) -> DataFrame:
    """One row per document: its id, the ``licenses`` it names and each notice's place in words.

    A notice counts if a passage has at least ``share`` of its ``size``-word
    shingles, with A-Z in lower case and punctuation aside, and if no fuller match
    overlaps it.  Each notice needs ``size`` words; ``short_notices`` need three,
    and are for those that have fewer than ``size``.  Every task holds both.

    Null, empty and short texts name none.  Repeated documents give repeated
    rows; other columns are ignored.
    """
    templates = [Templates(notices, size), Templates(short_notices, 3)]
    id_type = docs.select(id_column).dtypes[0][1]
    place = "struct<license:string,start:bigint,end:bigint,share:double>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))
        for batch in batches:
            found: list[set] = [set() for _ in range(batch.num_rows)]
            for block in words(batch["text"], ALPHANUMERIC):
                hashes = block.hashes()
                for own in templates:
                    for i, *match in own.find(block, hashes, share):
                        found[block.first + i].add(tuple(match))
            kept = [_fullest(own) for own in found]
            names = [sorted({m[0] for m in own}) for own in kept]
            places = [[dict(zip(("license", "start", "end", "share"), m, strict=True)) for m in own] for own in kept]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.list_(pa.string())), pa.array(places, kind)], ["id", "licenses", "matches"])

    rows = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, f"id {id_type}, licenses array<string>, matches array<{place}>").withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license notices in each document."""
    return find_licenses(read_texts(spark, root, "documents"))
