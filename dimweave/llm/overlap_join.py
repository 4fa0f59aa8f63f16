"""Join documents whose sets of word shingles overlap, exactly, with signature trees.

Documents meet by their rarest shingles.  Two sets with 80 percent of their
union in common share one of the first 20 percent of each, in any order that
all documents keep; shingles in crowded cells of a fixed hash table go last,
so that a passage which many documents share brings none of them together.
Long documents have some shingle in common with many others by chance, the more
of them the larger the table is, so they meet by two shingles that are
neighbours in that order in both.

The documents of a meeting form a signature tree.  A leaf has the bitmap of
its hashed shingles and its size; a node has the union of the bitmaps below it
and the range of the sizes.  A traversal of pairs of nodes drops those whose
possible overlap is too small.  Links are confirmed on the full sets.

No meeting is compared whole in one task, nor returned as all its pairs.  At
first it is cut into blocks that all hold its first document, and each document
is linked to the smallest one that the tree leaves it.  Then the documents
outside a meeting's largest component are compared with all its others, block
by block, and a task returns the components that it joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.components import connected_components
from dimweave.llm.membership import may_hold, member_filter
from dimweave.llm.near_duplicates import distinct_groups, member_sets, one_each, set_rows, shingle_sets
from dimweave.llm.tables import read_texts
from dimweave.llm.tokens import SPACED, mix, shingles, words
from dimweave.llm.worker_memory import tidy
from dimweave.sources.workspace import materialize

#: Documents in a block; a task compares one or two blocks.
BLOCK = 256
#: Bits of a signature, and of the one that long sets need, which few documents are sent with; children of a node.
BITS, WIDE, FANOUT = 1024, 16384, 4
#: Shingles of a set that meets others by neighbours; fewer would not pay for the second key that it needs for each.
LONG = 1024
#: Cells of the table that tells crowded shingles, and how many times the mean makes a cell crowded.
CELLS, CROWDED = 1 << 22, 8


def _cell(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)


def crowded_cells(docs: DataFrame, size: int) -> np.ndarray:
    """The cells with eight times as many shingles as the mean, or more; so they are an eighth of all at most.

    A task names only cells that are crowded among its own shingles, so a few
    may be missed.  That costs time, never links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(CELLS, dtype=np.uint32), 0
        for batch in batches:
            for block in words(batch["text"], SPACED):
                found, _ = shingle_sets(block, size)
                np.add.at(counts, _cell(found), 1)
                total += len(found)
        full = np.flatnonzero(counts >= max(CROWDED, CROWDED * total / CELLS))
        cells, own = np.append(full, -1), np.append(counts[full], total)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(own, pa.int64())], ["cell", "n"])

    counted = materialize(docs.select("text").mapInArrow(tidy(count), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")), "cells")
    total = counted.where("cell = -1").agg(F.sum("n")).first()[0] or 0
    full = counted.where((F.col("cell") >= 0) & (F.col("n") >= max(CROWDED, CROWDED * total / CELLS)))
    return full.select("cell").toArrow()["cell"].to_numpy()


def rarest(found: np.ndarray, bounds: np.ndarray, percent: int, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys by which each set meets others, enough of them for every link, and each set's bounds among them.

    They are its first shingles, or if it is long, hashes of its first pairs of
    neighbours.  A set that may link with both kinds has both.  ``crowded``
    tells for each cell whether its shingles go last.

    A shingle that only this set has parts two of its pairs, and one that only
    the other set has parts one.  So a link leaves one of the first pairs whole
    if they are more than twice the shingles that this set may have alone.
    """
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    late = crowded[_cell(found)]
    if late.any():
        found = found[np.argsort(2 * owner + late, kind="stable")]
    place = np.arange(len(found)) - bounds[owner]
    long = LONG if percent >= 60 else np.inf  # below that, a link may part all pairs
    ones = np.where((size > 0) & (percent * size < 100 * long), size + percent * size // -100 + 1, 0)
    pairs = np.where(size >= long, 2 * (100 - percent) * size // 100 + 1, 0)
    one, pair = place < ones[owner], (place < pairs[owner])[:-1]
    keys = np.concatenate([found[one], shingles(found, 2)[pair]])
    order = np.argsort(np.concatenate([owner[one], owner[:-1][pair]]), kind="stable")
    return keys[order], np.concatenate([[0], np.cumsum(ones + pairs)])


def _describe(size: int, percent: int, cells: np.ndarray):
    """For each document its set's size, print and signature, and the keys by which it meets others; an empty set has no print."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crowded = np.zeros(CELLS, dtype=bool)
        crowded[cells] = True
        for batch in batches:
            for block in words(batch["text"], SPACED):
                found, bounds = shingle_sets(block, size)
                count = np.diff(bounds)
                full = np.flatnonzero(count)
                prints, signs = np.full(block.texts, None, dtype=object), signatures(found, bounds)
                if len(full):
                    both = np.stack([np.add.reduceat(mix(found ^ np.uint64(s)), bounds[:-1][full]) for s in (1, 2)], axis=1)
                    prints[full] = [p.tobytes() for p in both]
                keys, ends = rarest(found, bounds, percent, crowded)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64)))
                ids = batch["id"].slice(block.first, block.texts)
                columns = [ids, pa.array(count), pa.array(prints, pa.binary()), pa.array([x.tobytes() for x in signs], pa.binary()), lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "print", "signature", "keys"])

    return describe


def _shared_keys(members: np.ndarray):
    """Each document with those of its keys that the filter holds, a row each."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten()
            own = may_hold(members, keys.to_numpy())
            ids = np.repeat(batch["id"].to_numpy(), pc.list_value_length(batch["keys"]).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(ids[own]), keys.filter(pa.array(own))], ["id", "key"])

    return place


def wide_signatures(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The sizes and wide signatures of the sets of the documents with these ids, and of a few others.

    Sets are cut and signed in one step: two would need two Python workers for each task.
    """
    cut = member_sets(ids, size)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, found, bounds in cut(batches):
            for at in range(0, len(own), BLOCK):
                ends = bounds[at : at + BLOCK + 1]
                signs = signatures(found[ends[0] : ends[-1]], ends - ends[0], WIDE)
                columns = [own.slice(at, BLOCK), pa.array(np.diff(ends)), pa.array([x.tobytes() for x in signs], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "signature"])

    return docs.where("id is not null").mapInArrow(tidy(sign), "id bigint, n_shingles bigint, signature binary")


class Level(NamedTuple):
    """The nodes of one level of some signature trees, tree by tree."""

    bitmap: np.ndarray
    least: np.ndarray  # the smallest and the largest size of the sets below
    most: np.ndarray
    extra: np.ndarray  # by how much a set below may exceed the bits that it sets
    child: np.ndarray  # the first child of each node, and the end of all
    tree: np.ndarray  # the first node of each tree

    def above(self) -> Level:
        size = np.diff(np.append(self.tree, len(self.least)))
        place = np.arange(len(self.least)) - np.repeat(self.tree, size)
        starts = np.flatnonzero(place % FANOUT == 0)
        joined = [f.reduceat(x, starts, axis=0) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), self, strict=False)]
        return Level(*joined, np.append(starts, len(self.least)), np.searchsorted(starts, self.tree))

    def may_link(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether sets below the nodes ``a`` and ``b`` can have ``percent`` of their union in common."""
        common, some = np.minimum(self.extra[a], self.extra[b]), max(1, (1 << 22) // self.bitmap.shape[1])
        for at in range(0, len(a), some):  # 32 MB of bitmaps at once
            own = slice(at, at + some)
            common[own] += np.bitwise_count(self.bitmap[a[own]] & self.bitmap[b[own]]).sum(axis=1, dtype=np.int64)
        alike = (100 * self.most[a] >= percent * self.least[b]) & (100 * self.most[b] >= percent * self.least[a])
        return alike & ((100 + percent) * common >= percent * (self.least[a] + self.least[b]))


def signatures(found: np.ndarray, bounds: np.ndarray, width: int = BITS) -> np.ndarray:
    """The bitmap of each set's hashed shingles, a row each."""
    bits = np.zeros((len(bounds) - 1, width), dtype=bool)
    bits[np.repeat(np.arange(len(bits)), np.diff(bounds)), (found % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def possible_pairs(bitmap: np.ndarray, size: np.ndarray, tree: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of sets that a traversal of each tree with itself can't rule out.

    ``tree`` has the first set of each tree.
    """
    leaves = np.arange(len(size) + 1)
    levels = [Level(bitmap, size, size, size - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64), leaves, tree)]
    while len(levels[-1].least) > len(tree):
        levels.append(levels[-1].above())
    a = b = np.arange(len(tree))
    step = np.arange(FANOUT)
    for level, below in zip(levels[:0:-1], levels[-2::-1], strict=True):
        first, second = (level.child[x][:, None] + step for x in (a, b))
        own = (first < level.child[a + 1][:, None])[:, :, None] & (second < level.child[b + 1][:, None])[:, None, :]
        first, second = (np.broadcast_to(x, own.shape)[own] for x in (first[:, :, None], second[:, None, :]))
        a, b = first[first <= second], second[first <= second]
        possible = below.may_link(a, b, percent)
        a, b = a[possible], b[possible]
    return a[a < b], b[a < b]


def link_sets(sets: list[np.ndarray], known: np.ndarray, percent: int) -> np.ndarray:
    """The root of each set once all links are made; ``known`` has the roots known before."""
    order = np.lexsort(([int(s[0]) for s in sets], [len(s) for s in sets]))
    sets, root = [sets[i] for i in order], known[order]
    size = np.array([len(s) for s in sets])
    width = min(WIDE, max(BITS, 4 << int(size.max()).bit_length()))  # long sets would fill a short bitmap
    bitmap = signatures(np.concatenate(sets), np.concatenate([[0], np.cumsum(size)]), width)
    a, b = possible_pairs(bitmap, size, np.zeros(1, dtype=np.int64), percent)
    while len(a):
        _, at = np.unique(b, return_index=True)  # one partner for each set, then the next for those still apart
        for i, j in zip(a[at].tolist(), b[at].tolist(), strict=True):
            if root[i] == root[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
        open_ = root[a] != root[b]
        open_[at] = False
        a, b = a[open_], b[open_]
    out = np.empty_like(root)
    out[order] = root
    return out


def _link_block(percent: int):
    """Links between the roots of the documents that a task compares."""

    def link(table: pa.Table) -> pa.Table:
        known = table["root"].to_numpy()
        root = link_sets([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["set"]], known, percent)
        joined = np.unique(np.stack([known, root], axis=1)[known != root], axis=0)
        return pa.table({"a": joined[:, 0], "b": joined[:, 1]})

    return link


def _whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole meetings with the first row of each, no more at once than have about a million pairs."""
    rest = None
    for batch in [*batches, None]:
        parts = [x for x in (rest, batch and pa.Table.from_batches([batch])) if x]
        if not parts:
            return
        table = pa.concat_tables(parts).combine_chunks()
        names = [table[c].to_numpy() for c in ("key", "i", "j")]
        starts = np.flatnonzero(np.append(True, np.any([x[1:] != x[:-1] for x in names], axis=0)))
        ends = np.append(starts[1:], len(table))
        pairs = np.cumsum((ends - starts) ** 2) >> 20
        whole = len(starts) - (batch is not None)
        for own in np.split(np.arange(whole), np.flatnonzero(np.diff(pairs[:whole])) + 1):
            if len(own):
                yield table.slice(starts[own[0]], ends[own[-1]] - starts[own[0]]), starts[own] - starts[own[0]]
        rest = table.slice(starts[whole]) if batch is not None else None


def _survivors(table: pa.Table, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of different components that the meetings' trees can't rule out."""
    bitmap = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint64).reshape(len(table), -1)
    a, b = possible_pairs(bitmap, table["n_shingles"].to_numpy(), starts, percent)
    root = table["root"].to_numpy()
    apart = root[a] != root[b]
    return a[apart], b[apart]


def _smallest_partners(percent: int):
    """Each document with the smallest one that its meeting's tree leaves it."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_meetings(batches):
            a, b = _survivors(table, starts, percent)
            ids = table["id"].to_numpy()
            least = ids.copy()
            np.minimum.at(least, a, ids[b])
            np.minimum.at(least, b, ids[a])
            both = np.unique(np.stack([least, ids], axis=1)[least < ids], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return choose


def _still_apart(percent: int):
    """The documents that their meeting's tree leaves a partner of another component.

    ``key`` is a hash of all such documents of a meeting: two that share many
    shingles meet often, and are compared once.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_meetings(batches):
            rows = np.unique(np.concatenate(_survivors(table, starts, percent)))
            if len(rows):
                ids, root = (table[c].to_numpy()[rows] for c in ("id", "root"))
                meeting = np.searchsorted(starts, rows, side="right")
                first = np.flatnonzero(np.append(True, meeting[1:] != meeting[:-1]))
                key = np.add.reduceat(mix(mix(ids.view(np.uint64))), first).view(np.int64)
                key = np.repeat(key, np.diff(np.append(first, len(rows))))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids), pa.array(root)], ["key", "id", "root"])

    return choose


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["set_a"], batch["set_b"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def merged_meetings(members: DataFrame) -> DataFrame:
    """The meetings (``key``, ``id``), as one where their two smallest documents are the same.

    Near copies of a long document meet by hundreds of keys, each time without
    a few of them.  Meetings that together have more than twice the documents
    of the largest are of different documents, and stay as they are.
    ``first`` has the smallest document of each row's meeting.
    """
    others = members.where("id > first").groupBy("key").agg(F.min("first").alias("first"), F.min("id").alias("second"), F.count("*").alias("n"))
    placed = members.select("key", "id").join(others.select("key", F.xxhash64("first", "second").alias("both"), (F.col("n") + 1).alias("n")), "key")
    sizes = placed.groupBy("both", "id").agg(F.max("n").alias("n")).groupBy("both").agg(F.count("*").alias("all"), F.max("n").alias("n"))
    alike = sizes.where("all <= 2 * n").select("both", F.col("both").alias("merged"))
    return placed.join(alike, "both", "left").select(F.coalesce("merged", "key").alias("key"), "id").distinct()


def _first_meetings(members: DataFrame) -> DataFrame:
    """All meetings, in blocks that each hold the meeting's first document."""
    sizes = members.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = members.join(sizes, "key")
    all_blocks = F.sequence(F.lit(0), blocks - 1)
    one_block = F.array(F.pmod(F.xxhash64("id"), blocks).cast("int"))
    dealt = own.select("key", "id", F.explode(F.when(F.col("id") == F.col("first"), all_blocks).otherwise(one_block)).alias("i"))
    return dealt.select("key", "i", F.lit(0).alias("j"), "id", F.col("id").alias("root"))


def _open_meetings(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Where the documents outside a meeting's largest component meet its others: pairs of blocks."""
    placed = members.join(roots, "id", "left").select("key", "id", F.coalesce("root", "id").alias("root"))
    parts = placed.groupBy("key", "root").agg(F.count("*").alias("n"))
    open_ = parts.groupBy("key").agg(
        F.max_by("root", "n").alias("largest"), F.sum("n").alias("all"), (F.sum("n") - F.max("n")).alias("others")
    )
    own = placed.join(open_.where("others > 0"), "key")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    block = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    each = lambda n: F.sequence(F.lit(0), blocks(n) - 1)
    pair = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    with_others = F.transform(each("others"), lambda j: pair(block("all"), j))
    with_all = F.when(F.col("root") != F.col("largest"), F.transform(each("all"), lambda i: pair(i, block("others"))))
    tasks = F.coalesce(F.array_union(with_others, with_all), with_others)
    return own.select("key", "id", "root", F.explode(tasks).alias("task")).select("key", "task.i", "task.j", "id", "root")


def join_overlapping(docs: DataFrame, id_column: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, its number of shingles and its ``component``, the smallest id reachable by links.

    Two documents are linked if their sets of ``size``-word shingles have at
    least ``percent`` of their union in common.  No link is missed.  Words are
    runs without white space, with A-Z in lower case; a text of fewer words has
    one shingle.

    Null, empty and wordless texts have no shingle and stand alone, as do rows
    with a null id.  Rows that share an id count as one document.  Texts are
    read whole, however long.  Ids are whole numbers; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    described = texts.mapInArrow(
        tidy(_describe(size, percent, crowded_cells(texts, size))),
        "id bigint, n_shingles bigint, print binary, signature binary, keys array<bigint>",
    )
    prints = materialize(described, "set-prints")
    equal = prints.where("id is not null and print is not null").groupBy("print")
    carried = [F.any_value(c).alias(c) for c in ("n_shingles", "signature", "keys")]
    classes = materialize(equal.agg(F.min("id").alias("id"), *carried), "equal-sets")

    placed = classes.select("id", F.explode("keys").alias("key"))
    shared = placed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    shared = member_filter(materialize(shared, "shared-shingles"), "key")
    placed = classes.select("id", "keys").mapInArrow(tidy(_shared_keys(shared)), "id bigint, key bigint")
    members = materialize(distinct_groups(placed), "meetings")
    members = materialize(merged_meetings(members), "merged-meetings")

    def compare(meetings: DataFrame, signed: DataFrame, task, schema: str, label: str) -> DataFrame:
        rows = meetings.join(signed.select("id", "n_shingles", "signature"), "id")
        dealt = rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "n_shingles", "id")
        return materialize(dealt.mapInArrow(tidy(task), schema).distinct(), label)

    one_block = [F.lit(0).alias("i"), F.lit(0).alias("j")]
    pairs = compare(_first_meetings(members), classes, _smallest_partners(percent), "a bigint, b bigint", "candidates")
    both = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    once = one_each(prints)
    ids = materialize(both(pairs), "candidate-ids")
    signed = materialize(once(wide_signatures(texts, ids, size)), "wide-signatures")
    couples = pairs.select(F.xxhash64("a", "b").alias("key"), *one_block, F.explode(F.array("a", "b")).alias("id"))
    couples = couples.withColumn("root", F.col("id"))
    pairs = compare(couples, signed, _smallest_partners(percent), "a bigint, b bigint", "close-candidates")
    sets = materialize(once(set_rows(texts, both(pairs), size)), "shingle-sets")
    named = lambda x: sets.select(F.col("id").alias(x), F.col("set").alias(f"set_{x}"))
    found = pairs.join(named("b"), "b").join(named("a"), "a").select("a", "b", "set_a", "set_b")
    links = materialize(found.mapInArrow(tidy(_confirm(percent)), "a bigint, b bigint"), "links")
    roots = materialize(connected_components(links), "roots")

    apart = "key bigint, id bigint, root bigint"
    rest = compare(_open_meetings(members, roots), classes, _still_apart(percent), apart, "still-apart")
    signed = materialize(once(wide_signatures(texts, rest.select("id").distinct(), size)), "wide-signatures")
    rest = compare(rest.select("key", *one_block, "id", "root"), signed, _still_apart(percent), apart, "close-apart")
    sets = materialize(once(set_rows(texts, rest.select("id").distinct(), size)), "shingle-sets")
    more = rest.join(sets, "id").groupBy("key").applyInArrow(_link_block(percent), "a bigint, b bigint")
    more = materialize(more.distinct(), "more-links")
    if not more.isEmpty():
        roots = connected_components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).union(more))
    of_class = classes.select("print", "id").join(roots, "id", "left").select("print", F.coalesce("root", "id").alias("component"))
    return (
        prints.select("id", "n_shingles", "print")
        .join(of_class, "print", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))
    )


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 80 percent of their five-word shingles."""
    return join_overlapping(read_texts(spark, root, "documents")).withColumnRenamed("component", "component_id")
