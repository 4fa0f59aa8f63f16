"""Find and remove benchmark passages in training documents.

The benchmark's word windows (10 words; an item with fewer words is one
window) form a hash set that is sent to every executor.  Each document is
scanned where it lies: no document is shuffled.  A hit of the hash set counts
only if the window's words are equal, so a hash collision changes nothing.

The hash set sent at once holds at most ``max_windows`` windows.  A larger
benchmark is split into several sets, and the documents are scanned once for
each.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.tables import read_texts
from dimweave.llm.tokens import ALPHANUMERIC, Words, shingles, words
from dimweave.sources.workspace import materialize

_FOUND = "id {id}, n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"


def benchmark_windows(benchmark: DataFrame, ngram: int = 10) -> DataFrame:
    """Distinct (length, window, item) rows of a benchmark of ``item_id`` and ``text``.

    The words of a window are joined by spaces.  Null and wordless texts have
    no window.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch["text"], ALPHANUMERIC):
                rows = []
                for i in range(block.texts):
                    own = [block.word(k).decode() for k in range(*block.bounds[i : i + 2])]
                    size = min(ngram, len(own))
                    item = batch["item"][block.first + i].as_py()
                    cuts = range(len(own) - size + 1) if own else ()
                    rows += [(size, " ".join(own[k : k + size]), item) for k in cuts]
                columns = list(zip(*rows, strict=True)) or [[], [], []]
                types = (pa.int32(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["length", "window", "item"],
                )

    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    return rows.mapInArrow(cut, "length int, window string, item string").distinct()


class WindowSet:
    """A hash set of normalised windows, by window length."""

    def __init__(self, rows: list[tuple[int, str, str | None]]):
        self.items: dict[bytes, list[str | None]] = defaultdict(list)
        lengths: dict[int, set[str]] = defaultdict(set)
        for length, window, item in rows:
            self.items[window.encode()].append(item)
            lengths[length].add(window)
        self.hashes: dict[int, np.ndarray] = {}
        for length, windows in lengths.items():
            found = [shingles(b.hashes(), length)[b.bounds[:-1]] for b in words(pa.array(sorted(windows)), ALPHANUMERIC)]
            self.hashes[length] = np.unique(np.concatenate(found))
        #: By the top 20 bits of a hash: whether any window has them.
        self.coarse = {n: np.bincount((h >> np.uint64(44)).astype(np.int64), minlength=1 << 20) > 0 for n, h in self.hashes.items()}

    def hits(self, block: Words) -> Iterator[tuple[int, int, int, list[str | None]]]:
        """(text, first word, word after the last, items) for each window found."""
        hashes, text = block.hashes(), block.text_of()
        for length, known in self.hashes.items():
            if len(hashes) < length:
                continue
            own = shingles(hashes, length)
            at = np.flatnonzero(self.coarse[length][(own >> np.uint64(44)).astype(np.int64)])
            at = at[text[at] == text[at + length - 1]]
            near = np.minimum(np.searchsorted(known, own[at]), len(known) - 1)
            for k in at[known[near] == own[at]].tolist():
                window = b" ".join(block.word(j) for j in range(k, k + length))
                if window in self.items:
                    first = int(block.bounds[text[k]])
                    yield int(text[k]), k - first, k - first + length, self.items[window]


def _window_sets(benchmark: DataFrame, ngram: int, max_windows: int) -> Iterator:
    """The benchmark's windows as broadcasts of at most about ``max_windows`` rows each."""
    spark = benchmark.sparkSession
    windows = materialize(benchmark_windows(benchmark, ngram), "benchmark-windows")
    parts = max(1, math.ceil(windows.count() / max_windows))
    for part in range(parts):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        yield spark.sparkContext.broadcast(WindowSet([tuple(r) for r in own.collect()])), part == parts - 1


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _scan(windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the hits of one window set to rows of id, text, n_words, spans and items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(batch.num_rows, dtype=np.int64)
            spans, items = defaultdict(list), defaultdict(set)
            for block in words(batch["text"], ALPHANUMERIC):
                counts[block.first : block.first + block.texts] = np.diff(block.bounds)
                for text, start, end, of in windows.value.hits(block):
                    spans[block.first + text].append((start, end))
                    items[block.first + text].update(x for x in of if x is not None)
            out_spans, out_items = batch["spans"].to_pylist(), batch["items"].to_pylist()
            for i, own in spans.items():
                before = [(s["start"], s["end"]) for s in out_spans[i]]
                out_spans[i] = [{"start": s, "end": e} for s, e in _merge(before + own)]
                out_items[i] = sorted(items[i].union(out_items[i]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    batch["text"],
                    pa.array(counts),
                    pa.array(out_spans, batch.schema.field("spans").type),
                    pa.array(out_items, batch.schema.field("items").type),
                ],
                schema=batch.schema,
            )

    return scan


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    ngram: int = 10,
    max_windows: int = 250_000,
) -> DataFrame:
    """One row per document: its id, word count, contaminated word spans and items found.

    ``spans`` are [start, end) word positions, merged and in order; ``items``
    are the ids, as sorted strings, of the benchmark items whose windows occur.
    Words are compared after A-Z are lower-cased; punctuation separates them.

    Null, empty and wordless documents have no words and no hits.  Repeated
    documents give repeated rows, other columns are ignored, and an empty
    benchmark finds nothing.  An item without an id counts for the spans only.
    """
    id_type = docs.select(id_column).dtypes[0][1]
    none = "cast(array() as array<struct<start:bigint,end:bigint>>)"
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col("text").cast("string").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.expr(none).alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    schema = _FOUND.format(id=id_type).replace(", n_words", ", text string, n_words")
    for windows, last in _window_sets(benchmark, ngram, max_windows):
        rows = rows.mapInArrow(_scan(windows), schema)
        if not last:
            rows = materialize(rows, "contamination")
    return rows.select(F.col("id").alias(id_column), "n_words", "spans", "items")


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram: int = 10, max_windows: int = 250_000, short_share: float = 0
) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns.

    Items of fewer than ``ngram`` words, which clean texts may hold by chance,
    count only where they cover at least ``short_share`` of a document's words.
    Texts are read whole, however long.

    Nulls, repeats and an empty benchmark are treated as by ``find_contamination``.
    """

    covered = "covered_spans"
    while covered in {c.lower() for c in docs.columns}:
        covered += "_"

    def clean(windows):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep, n_words = np.ones(batch.num_rows, dtype=bool), np.zeros(batch.num_rows, dtype=np.int64)
                before = batch[covered].to_pylist()
                short = defaultdict(list, {i: [(s["start"], s["end"]) for s in own] for i, own in enumerate(before) if own})
                for block in words(batch["text"], ALPHANUMERIC):
                    n_words[block.first : block.first + block.texts] = np.diff(block.bounds)
                    for text, start, end, _ in windows.value.hits(block):
                        if end - start < ngram:
                            short[block.first + text].append((start, end))
                        else:
                            keep[block.first + text] = False
                for i, spans in short.items():
                    merged = _merge(spans)
                    if sum(end - start for start, end in merged) >= short_share * n_words[i]:
                        keep[i] = False
                    before[i] = [{"start": start, "end": end} for start, end in merged]
                at = batch.schema.get_field_index(covered)
                field = batch.schema.field(at)
                yield batch.set_column(at, field, pa.array(before, field.type)).filter(pa.array(keep))

        return scan

    rows = docs.withColumn(covered, F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"))
    for windows, last in _window_sets(benchmark, ngram, max_windows):
        rows = rows.mapInArrow(clean(windows), rows.schema)
        if not last:  # what short items cover is carried from scan to scan
            rows = materialize(rows, "decontaminated")
    return rows.drop(covered)


def _covered(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and a digest of the items found."""
    found = find_contamination(read_texts(spark, root, "documents"), read_texts(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        _covered(F.col("spans")).alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
        "items",
    )
