"""Group documents whose sets of word shingles are alike, by min-max hashing.

Each hash function of a document's shingles gives two signature values, the
smallest and the largest, so half the functions do for a signature.  Bands of
the signature are bucket keys; documents that share a bucket are candidates.

The size of a group is never squared in rows:

1. Documents with equal sets are one from the start, through a 128-bit print.
2. Each bucket's documents are compared with its first document only.
3. Buckets that still hold documents of several components are cut into
   blocks, and pairs of blocks are compared inside a task, which returns
   the components that it found joined, not pairs of documents.

Every link is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.components import connected_components
from dimweave.llm.membership import may_hold, member_filter
from dimweave.llm.tables import read_texts
from dimweave.llm.tokens import SPACED, Words, mix, shingles, words
from dimweave.llm.worker_memory import tidy
from dimweave.sources.workspace import materialize

#: Documents in a block; two blocks are compared in one task.
BLOCK = 256
#: The chance that two sets just at the threshold share no bucket.
MISSED = 1 / 16_000


def banding(percent: int) -> tuple[int, int]:
    """Bands, and signature values in each, that miss a pair at ``percent`` with a chance below ``MISSED``.

    A band has so many values that such a pair agrees on it about one time in
    four, at most six; dissimilar pairs then seldom meet.
    """
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    if percent == 100:
        return 1, 6
    alike = percent / 100
    rows = min(6, max(1, round(math.log(0.25) / math.log(alike))))
    return math.ceil(math.log(MISSED) / math.log1p(-(alike**rows))), rows


def shingle_sets(block: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, in order within each text, and each text's bounds among them.

    A text of fewer words has one shingle, its whole word sequence.
    """
    hashes, text = block.hashes(), block.text_of()
    runs = shingles(hashes, size)
    inside = text[: len(runs)] == text[size - 1 :] if len(runs) else np.zeros(0, dtype=bool)
    owner, found = text[: len(runs)][inside], runs[inside]
    for count in range(1, size):  # texts of so few words
        short = np.flatnonzero(np.diff(block.bounds) == count)
        if len(short):
            whole = shingles(hashes, count)[block.bounds[short]]
            owner, found = np.concatenate([owner, short]), np.concatenate([found, mix(whole ^ np.uint64(count))])
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    first = np.ones(len(found), dtype=bool)
    first[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
    return found[first], np.searchsorted(owner[first], np.arange(block.texts + 1))


def band_keys(found: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Bucket keys of each set that starts at ``starts``: one for each band of ``rows`` signature values."""
    functions = math.ceil(bands * rows / 2)
    constants = mix(np.arange(1, 2 * functions + 1, dtype=np.uint64))
    values = []
    for k in range(functions):
        turned = (found ^ constants[2 * k]) * (constants[2 * k + 1] | np.uint64(1))
        turned ^= turned >> np.uint64(32)
        turned *= np.uint64(0xD6E8FEB86659FD93)
        values += [np.minimum.reduceat(turned, starts), np.maximum.reduceat(turned, starts)]
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(starts), 1))
    for k in range(rows):
        # a band takes its values from far apart, never both ends of one function
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + np.stack(values[k * bands : (k + 1) * bands], axis=1))
    return keys


def _prints(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """For each document its set's size, print and bucket keys; the last two are null for an empty set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch["text"], SPACED):
                found, bounds = shingle_sets(block, size)
                count = np.diff(bounds)
                full = np.flatnonzero(count)
                prints, keys = np.full(block.texts, None, dtype=object), np.full(block.texts, None, dtype=object)
                if len(full):
                    starts = bounds[:-1][full]
                    both = np.stack([np.add.reduceat(mix(found ^ np.uint64(s)), starts) for s in (1, 2)], axis=1)
                    prints[full] = [p.tobytes() for p in both]
                    keys[full] = list(band_keys(found, starts, bands, rows).view(np.int64))
                ids = batch["id"].slice(block.first, block.texts)
                columns = [ids, pa.array(count), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "print", "keys"])

    return docs.mapInArrow(tidy(describe), "id bigint, n_shingles bigint, print binary, keys array<bigint>")


def member_sets(ids: DataFrame, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Cuts batches of documents into ids, shingle hashes and each set's bounds, for those with these ids and a few others."""
    members = member_filter(ids, "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            own = batch.filter(pa.array(may_hold(members, batch["id"].to_numpy())))
            for block in words(own["text"], SPACED):
                yield own["id"].slice(block.first, block.texts), *shingle_sets(block, size)

    return cut


def set_rows(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The shingle hashes, in order, of the documents with these ids, and of a few others; no text is shuffled."""
    cut = member_sets(ids, size)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, found, bounds in cut(batches):
            sets = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([own, pa.array(sets, pa.binary())], ["id", "set"])

    return docs.where("id is not null").mapInArrow(tidy(rows), "id bigint, set binary")


def one_each(prints: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Keeps one row for each id; where no id is repeated, rows are left as they are, without a shuffle."""
    repeated = prints.where("id is not null").groupBy("id").count().where("count > 1")
    return (lambda rows: rows) if repeated.isEmpty() else (lambda rows: rows.dropDuplicates(["id"]))


def distinct_groups(members: DataFrame) -> DataFrame:
    """The rows (``key``, ``id``) of one key of all those that have the same ids, two at least.

    Close copies share most of their keys, and are compared once.
    """
    mark = lambda k: F.sum(F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1 << 32)))
    marks = members.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first"), mark(1).alias("one"), mark(2).alias("two"))
    keys = marks.where("n > 1").groupBy("n", "first", "one", "two").agg(F.min("key").alias("key"))
    return members.join(keys.select("key", "first"), "key")


def _alike(percent: int):
    """Keep pairs whose sets have ``percent`` of their union in common."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["set_a"], batch["set_b"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
                small, large = sorted((len(a), len(b)))
                common = len(np.intersect1d(a, b, assume_unique=True)) if 100 * small >= percent * large else 0
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _link_blocks(percent: int):
    """Which components the documents of two blocks join, as links between their roots."""

    def link(table: pa.Table) -> pa.Table:
        known, sets = table["root"].to_numpy(), [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["set"]]
        size = np.array([len(s) for s in sets])
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), size)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for low in range(0, int(column[-1]) + 1, 8192):
            own = slice(*np.searchsorted(column, (low, low + 8192)))
            has = np.zeros((len(sets), 8192), dtype=np.float32)
            has[row[own], column[own] - low] = 1
            common += has @ has.T
        common = common.astype(np.int64)  # each count is exact, a hundred times it might not be
        linked = (100 * common >= percent * (size[:, None] + size[None] - common)) | (known[:, None] == known[None])
        root, before = known, None
        while before is None or (root != before).any():
            before, root = root, np.where(linked, root[None], np.iinfo(np.int64).max).min(axis=1)
        joined = np.unique(np.stack([known, root], axis=1)[known != root], axis=0)
        return pa.table({"a": joined[:, 0], "b": joined[:, 1]})

    return link


def _more_links(members: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links inside the buckets whose documents are not yet one component.

    In each such bucket the documents outside its largest component are
    compared with all.  Both sides are cut into blocks.
    """
    placed = members.join(roots, "id", "left").select("key", "id", F.coalesce("root", "id").alias("root"))
    parts = placed.groupBy("key", "root").agg(F.count("*").alias("n"))
    open_ = parts.groupBy("key").agg(
        F.max_by("root", "n").alias("largest"),
        F.sum("n").alias("all"),
        (F.sum("n") - F.max("n")).alias("others"),
    )
    own = placed.join(open_.where("others > 0 and all > 2"), "key")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    block = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    pair = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    counted = lambda n: F.sequence(F.lit(0), blocks(n) - 1)
    with_others = F.transform(counted("others"), lambda j: pair(block("all"), j))
    with_all = F.when(F.col("root") != F.col("largest"), F.transform(counted("all"), lambda i: pair(i, block("others"))))
    tasks = F.coalesce(F.array_union(with_others, with_all), with_others)
    dealt = own.select("key", "id", "root", F.explode(tasks).alias("task")).select("key", "id", "root", "task.*")
    return dealt.join(sets, "id").groupBy("key", "i", "j").applyInArrow(_link_blocks(percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, its number of shingles and its ``component``, the smallest id linked to it.

    Two documents are linked if their sets of ``size``-word shingles have at
    least ``percent`` of their union in common; links are followed.  Words are
    runs without white space, with A-Z in lower case.  A pair just at
    ``percent`` is missed with a chance below 1 in 16,000, whatever the
    threshold, and a closer one far more seldom.  Texts are read whole, however long.

    Null, empty and wordless texts have no shingle and stand alone, as do rows
    with a null id.  Rows that share an id count as one document.  Ids are
    whole numbers; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    prints = materialize(_prints(texts, size, *banding(percent)), "shingle-prints")
    equal = prints.where("id is not null and print is not null").groupBy("print")
    classes = materialize(equal.agg(F.min("id").alias("id"), F.any_value("keys").alias("keys")), "equal-sets")

    placed = classes.select("id", F.explode("keys").alias("key"))
    members = materialize(distinct_groups(placed), "bucket-members")
    sets = materialize(one_each(prints)(set_rows(texts, members.select("id").distinct(), size)), "shingle-sets")

    pairs = members.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    named = lambda x: sets.select(F.col("id").alias(x), F.col("set").alias(f"set_{x}"))
    found = pairs.join(named("b"), "b").join(named("a"), "a").select("a", "b", "set_a", "set_b")
    links = materialize(found.mapInArrow(tidy(_alike(percent)), "a bigint, b bigint"), "links")
    roots = materialize(connected_components(links), "roots")
    more = materialize(_more_links(members, sets, roots, percent), "more-links")
    if not more.isEmpty():
        roots = connected_components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).union(more))
    of_class = classes.select("print", "id").join(roots, "id", "left").select("print", F.coalesce("root", "id").alias("component"))
    return (
        prints.select("id", "n_shingles", "print")
        .join(of_class, "print", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of linked ones, that with the smallest ``doc_id``, with all its columns.

    Every row is a document of its own, also where ids are repeated or null.
    """
    key = "near_duplicates_row"
    rows = materialize(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
    found = materialize(near_duplicates(rows, key, size, percent).select(key, "component"), "components")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key))[key]
    kept = found.join(rows.select(key, "doc_id"), key).groupBy("component").agg(first.alias(key))
    dropped = materialize(found.join(kept, key, "left_anti").select(key), "dropped-documents")
    members = member_filter(dropped, key)

    @F.arrow_udf("boolean")
    def may_drop(keys: pa.Array) -> pa.Array:
        return pa.array(may_hold(members, keys.to_numpy()))

    marked = rows.withColumn("may_drop", may_drop(key))
    unsure = marked.where("may_drop").join(dropped, key, "left_anti")
    return marked.where("not may_drop").unionByName(unsure).drop(key, "may_drop")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 80 percent of their two-word shingles."""
    found = near_duplicates(read_texts(spark, root, "documents"), size=2)
    return found.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("component")).alias("kept")
    )
