"""Align the tokens of two tokenizers over the same texts.

A text's tokens are merged in lockstep: one vector holds the place in the
first tokenizer's tokens, another that in the second's, for all stretches of a
batch at once.  Each step advances whichever token ends earlier, and both
where they end together; there is a cut between groups of tokens and a link
between the two.  Finished stretches leave the vectors.

No token goes on behind a printed character followed by a space, so a text is
cut there.  The same words recur again and again: a task tokenises and aligns
each distinct one once.

How often two ids are linked in the whole corpus is counted first.  Of two
linked tokens one ends with the other's bytes, so the vocabularies bound the
number of such pairs: a token has no more of them than bytes on either side.
That table therefore goes to every task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dimweave.llm.tables import read_texts
from dimweave.llm.tokens import WordSlots, hash_spans, text_buffers

#: Words that are tokenised as one text, and words that a task remembers.
TOGETHER, REMEMBERED = 64, 600_000
#: Text that is aligned at once.
_BLOCK = 1 << 20
_SOLID = re.compile(rb"[!-~] ")


def lockstep(a_end: np.ndarray, a_bounds: np.ndarray, b_end: np.ndarray, b_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of two sequences that end together, for many texts at once, in order.

    ``a_end`` has the end of each token in its text, and ``a_bounds`` the first
    token of each text and the end of all.
    """
    a, b = a_bounds[:-1], b_bounds[:-1]
    a_last, b_last = a_bounds[1:], b_bounds[1:]
    links = []
    while True:
        going = (a < a_last) & (b < b_last)
        if not going.all():
            a, b, a_last, b_last = a[going], b[going], a_last[going], b_last[going]
        if not len(a):
            break
        gap = a_end[a] - b_end[b]
        links.append((a[gap == 0], b[gap == 0]))
        a, b = a + (gap <= 0), b + (gap >= 0)
    if not links:
        return a, b
    left, right = (np.concatenate(x) for x in zip(*links, strict=True))
    order = np.argsort(left)
    return left[order], right[order]


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary.

    Such vocabularies write a printed character of Latin-1 as itself, and the
    other bytes, in order, as the characters from U+0100 on.
    """
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = tokenizer.get_vocab()
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(byte_of[c] for c in token) if byte_of.keys() >= set(token) else token.encode()
    return out


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a sentence-piece vocabulary with byte fallback."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def stretches(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of whole texts, cut at each space behind a printed character, which belongs to neither side.

    Gives the first text of a block, the stretches' starts and ends in its
    bytes, the first stretch of each text and the end of all, and the bytes.
    """
    bounds, data = text_buffers(texts)
    at = 0
    while at < len(texts):
        stop = min(len(texts), max(at + 1, int(np.searchsorted(bounds, bounds[at] + _BLOCK, side="right")) - 1))
        own, part = bounds[at : stop + 1] - bounds[at], data[bounds[at] : bounds[stop]]
        space = np.flatnonzero(part == 32)
        space = space[space > 2]  # earlier cuts are not needed
        one, two, three = part[space - 1], part[space - 2], part[space - 3]
        # characters that may be white space of Unicode: U+0085, U+00A0 and those of the ranges around U+1680, U+2000 and U+3000
        odd = ((two == 0xC2) & np.isin(one, (0x85, 0xA0))) | (np.isin(two, (0x80, 0x81, 0x9A)) & np.isin(three, (0xE1, 0xE2, 0xE3)))
        space = space[(one > 32) & (one != 127) & ~odd]
        # what follows a cut must hold more than white space, and belong to the same text
        solid = np.flatnonzero(part > 32)
        text = np.searchsorted(own, space, side="right") - 1
        last = np.append(-1, solid)[np.searchsorted(solid, own[1:])]
        space = space[(space > own[text]) & (space < last[text])]
        full = np.flatnonzero(np.diff(own))
        start, end = np.concatenate([own[full], space + 1]), np.concatenate([space, own[full + 1]])
        start.sort()
        end.sort()
        yield at, start, end, np.searchsorted(start, own), part
        at = stop


class Aligner:
    """Remembers how distinct stretches of text are tokenised and aligned.

    With ``listed`` it also keeps their groups as text, each with a semicolon behind.
    """

    def __init__(self, byte_level_path: str, piece_path: str, listed: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
        self.first = Tokenizer.from_file(byte_level_path)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_path)
        self.first_bytes, self.second_bytes = byte_level_tokens(self.first), piece_tokens(self.second)
        if any(_SOLID.search(t) for t in (*self.first_bytes, *self.second_bytes)):
            raise ValueError("a token of these vocabularies goes on behind a word's end")
        self.first_size, self.second_size = (np.array([len(t) for t in x]) for x in (self.first_bytes, self.second_bytes))
        largest = max(len(self.first_bytes), len(self.second_bytes))
        self.names = [f"{i}{mark}" for i in range(largest) for mark in ",|;"] if listed else []
        self.forget()

    def forget(self) -> None:
        self.slots, self.groups = WordSlots(), []
        self.tokens = np.empty((0, 3), dtype=np.int32)  # of the first, of the second, links; -1 where bytes differ
        self.pairs = np.empty(0, dtype=np.int64)  # of linked ids, stretch by stretch

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """The ids of both tokenizers, and whether both give back the text's bytes."""
        first = [e.ids for e in self.first.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)]
        second = self.second.encode(texts, num_threads=1)
        joined = lambda ids, table: b"".join([table[i] for i in ids])
        same = [
            joined(a, self.first_bytes) == f" {t}".encode() == joined(b, self.second_bytes)
            for t, a, b in zip(texts, first, second, strict=True)
        ]
        return first, second, np.array(same)

    def _learn(self, new: list[str], size: np.ndarray) -> np.ndarray:
        """Tokenise and align new stretches of so many bytes, words many at once; returns the order they are kept in."""
        printed = np.array([t.isalnum() or (t.isascii() and t.isprintable() and " " not in t) for t in new])
        order = np.argsort(~printed, kind="stable")
        new, plain = [new[i] for i in order.tolist()], int(printed.sum())
        cuts = np.append(np.arange(0, plain, TOGETHER), np.arange(plain, len(new) + 1))
        first, second, same = self._encode([" ".join(new[i:j]) for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)])
        ends = np.cumsum(size[order] + 1)  # of each stretch, in all of them together
        base = np.append(0, ends)[cuts]
        good = np.repeat(same, np.diff(cuts))

        def flat(found: list[list[int]], size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            found = [ids if ok else [] for ids, ok in zip(found, same.tolist(), strict=True)]
            ids, bounds = np.array([i for x in found for i in x], dtype=np.int64), np.cumsum([0, *map(len, found)])
            total = np.append(0, np.cumsum(size[ids]))
            return ids, bounds, total[1:] + np.repeat(base[:-1] - total[bounds[:-1]], np.diff(bounds))

        (a, a_bounds, a_end), (b, b_bounds, b_end) = flat(first, self.first_size), flat(second, self.second_size)
        left, right = lockstep(a_end, a_bounds, b_end, b_bounds)
        count = lambda end: np.bincount(np.searchsorted(ends, end), minlength=len(new))
        n_a, n_b, links = count(a_end), count(b_end), count(a_end[left])
        self.tokens = np.concatenate([self.tokens, np.stack([n_a, n_b, np.where(good, links, -1)], axis=1).astype(np.int32)])
        self.pairs = np.concatenate([self.pairs, a[left] << 32 | b[right]])
        if self.names:
            group = np.concatenate([2 * np.searchsorted(left, np.arange(len(a))), 2 * np.searchsorted(right, np.arange(len(b))) + 1])
            mark = np.zeros(len(group), dtype=np.int64)
            mark[left], mark[len(a) + right] = 1, 2
            written = (3 * np.concatenate([a, b]) + mark)[np.argsort(group, kind="stable")].tolist()
            parts, bounds = [self.names[i] for i in written], np.append(0, np.cumsum(n_a + n_b)).tolist()
            self.groups += ["".join(parts[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        return order

    def place(self, start: np.ndarray, end: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The number under which each stretch is remembered."""
        distinct, first, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        new = self.slots.new(distinct)
        if len(new):
            low, high = start[first[new]], end[first[new]]
            raw = data.tobytes()
            order = self._learn([raw[i:j].decode() for i, j in zip(low.tolist(), high.tolist(), strict=True)], high - low)
            self.slots.add(distinct[new][order])
        return self.slots.of(distinct)[which]


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _count(paths: tuple[str, str]):
    """How often each two ids are linked in a task's texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, seen = Aligner(*paths, listed=False), np.zeros(0, dtype=np.int64)

        def totals() -> pa.RecordBatch:
            links = np.maximum(aligner.tokens[:, 2], 0)
            pair, at = np.unique(aligner.pairs, return_inverse=True)
            n = np.bincount(at, np.repeat(seen, links), minlength=len(pair)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pair[n > 0]), pa.array(n[n > 0])], ["pair", "n"])

        for batch in batches:
            for _, start, end, bounds, data in stretches(batch["text"]):
                slot = aligner.place(start, end, data)
                good = _per_text(aligner.tokens[slot, 2] < 0, bounds) == 0
                seen = np.append(seen, np.zeros(len(aligner.slots) - len(seen), dtype=np.int64))
                seen += np.bincount(slot[np.repeat(good, np.diff(bounds))], minlength=len(seen))
                if len(seen) > REMEMBERED:
                    yield totals()
                    aligner.forget()
                    seen = seen[:0]
        yield totals()

    return count


def _align(paths: tuple[str, str], pair: np.ndarray, n: np.ndarray):
    second = pair & 0xFFFFFFFF
    most = np.zeros(int(second.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(most, second, n)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, rated = Aligner(*paths), np.empty((0, 2), dtype=np.int64)
        for batch in batches:
            for at, start, end, bounds, data in stretches(batch["text"]):
                known = len(aligner.pairs)
                slot = aligner.place(start, end, data)
                fresh = aligner.pairs[known:]
                own = np.minimum(np.searchsorted(pair, fresh), max(0, len(pair) - 1))
                count = np.where(pair[own] == fresh, n[own], 0) if len(pair) else np.zeros(len(fresh), dtype=np.int64)
                best = count == most[np.minimum(fresh & 0xFFFFFFFF, len(most) - 1)]
                ends = np.concatenate([[0], np.cumsum(np.maximum(aligner.tokens[len(rated) :, 2], 0))])
                rated = np.concatenate([rated, np.stack([_per_text(best, ends), _per_text(count, ends)], axis=1)])
                bad = _per_text(aligner.tokens[slot, 2] < 0, bounds) > 0
                sums = [np.where(bad, 0, _per_text(x[slot], bounds)) for x in (*aligner.tokens.T, *rated.T)]
                listed = [aligner.groups[i] for i in slot.tolist()]
                texts = ["" if b else "".join(listed[i:j])[:-1] for b, i, j in zip(bad, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                ids = batch["id"].slice(at, len(bad))
                columns = [ids, *(pa.array(x, pa.int64()) for x in (sums[0], sums[1], sums[2], *sums[2:])), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
                if len(rated) > REMEMBERED:
                    aligner.forget()
                    rated = rated[:0]

    return align


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_column: str = "doc_id") -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and a sentence-piece one (B) cover each text, a space before it.

    ``groups`` lists the ids between places where tokens of both end, as
    ``a1,a2|b1;a3|b2,b3``.  The last tokens of a group are linked.  ``n_best``
    counts the links that are the corpus's most frequent for their B id, ties
    included, and ``count_sum`` adds up the links' frequencies.

    Null and empty texts have no tokens, nor have texts that a vocabulary does
    not give back byte by byte.  Strings of special tokens are plain text.
    Repeated documents count and have a row each; other columns are ignored.
    Texts are read whole, however long.  The files must lie on every machine.
    """
    paths, id_type = (byte_level_path, piece_path), docs.select(id_column).dtypes[0][1]
    rows = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    counts = rows.select("text").mapInArrow(_count(paths), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pair, n = (counts[c].to_numpy() for c in ("pair", "n"))
    order = np.argsort(pair)
    numbers = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint"
    found = rows.mapInArrow(_align(paths, pair[order], n[order]), f"id {id_type}, {numbers}, groups string")
    return found.withColumnRenamed("id", id_column)


def alignment_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment of every document, its groups as a checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = align_tokens(read_texts(spark, root, "documents"), *paths)
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return found.withColumn("groups_sha256", digest).drop("groups")
