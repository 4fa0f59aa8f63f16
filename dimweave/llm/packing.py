"""Tokenise documents and pack them into training sequences with little padding.

Documents are cut into whole windows and a rest.  Rests are packed by minimum
bin slack: the longest one opens a window, and a subset-sum table, kept as the
bits of one integer, finds the lengths that fill the window closest to its
capacity.  A gap that is left is filled by cutting one more rest.  What remains
at a task's end makes sequences whose lengths are powers of two, which need no
padding.

Each task packs the documents of its own partition, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimweave.llm.tables import read_texts
from dimweave.llm.tokens import LETTERS_OR_MARKS, Words, WordSlots, words
from dimweave.llm.worker_memory import tidy

#: Tokens in laid out sequences that a task holds before it returns them.
_OUTPUT_TOKENS = 1 << 20
_PIECES = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class WordTokenizer:
    """Encodes each distinct word once, for tokenizers whose tokens never span two words.

    That holds where white space is dropped, and letters, digits and marks are
    parted before tokens are formed.  At most ``limit`` words are remembered.
    """

    def __init__(self, path: str, limit: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.slots = WordSlots()
        self.ids = np.empty(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1 << 16, dtype=np.int64)  # ends[i] to ends[i + 1] are the ids of word i

    def _encode_new(self, new: list[str], together: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and the number of ids of each.

        Many words are encoded as one text, which is faster, and parted by the
        tokens that end a word.  Where those are more than the words, the words
        are encoded one by one.
        """
        groups = [new[i : i + together] for i in range(0, len(new), together)]
        flat, sizes = [], []
        for group, e in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(e.ids, dtype=np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(group) and ends[-1] == len(ids):
                sizes.append(np.diff(ends, prepend=0))
            else:
                own = [x.ids for x in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
                ids = np.array([i for w in own for i in w], dtype=np.uint32)
                sizes.append(np.array([len(w) for w in own]))
            flat.append(ids)
        return np.concatenate(flat), np.concatenate(sizes)

    def _learn(self, hashes: np.ndarray, new: list[str]) -> None:
        count, used = len(self.slots), int(self.ends[len(self.slots)])
        # words that surely are one run of letters or marks go first, so that they share texts
        plain = np.array([w.isalpha() or not (w[0].isalnum() or "'" in w or not w.isascii()) for w in new])
        order = np.argsort(~plain, kind="stable")
        split = int(plain.sum())
        parts = [self._encode_new([new[i] for i in own]) for own in (order[:split], order[split:]) if len(own)]
        flat, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
        while used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while count + len(new) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[used : used + len(flat)] = flat
        self.ends[count + 1 : count + 1 + len(new)] = used + np.cumsum(sizes)
        self.slots.add(hashes[order])

    def _by_word(self, block: Words) -> list[np.ndarray]:
        distinct, first, word = np.unique(block.hashes(), return_index=True, return_inverse=True)
        if len(self.slots) + len(distinct) > self.limit:
            self._forget()
        new = self.slots.new(distinct)
        if len(new):
            self._learn(distinct[new], [block.word(i).decode() for i in first[new]])
        slot = self.slots.of(distinct)[word]
        sizes = self.ends[slot + 1] - self.ends[slot]
        to = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.ends[slot] - to[:-1], sizes) + np.arange(to[-1])]
        return np.split(ids, to[block.bounds[1:-1]])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text, in order."""
        for block in words(texts, LETTERS_OR_MARKS, lower=False):
            raw = block.data.tobytes()
            if any(mark in raw for mark in self.special):  # a special token is whole only in its text
                for i in range(block.first, block.first + block.texts):
                    text = texts[i].as_py() or ""
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
            else:
                yield from self._by_word(block)


def fullest(counts: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """(length, number) of the pieces whose total comes closest to ``capacity`` without exceeding it.

    ``counts`` has the number of pieces there are of each length.
    """
    reach, steps, room = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        before, left, batch = reach, min(counts[length], capacity // length), 1
        while left:
            batch = min(batch, left)
            reach |= (reach << (batch * length)) & room
            left, batch = left - batch, 2 * batch
        steps.append((length, before))
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        number = 0
        while not before >> total & 1:
            total, number = total - length, number + 1
        if number:
            chosen.append((length, number))
    return chosen


class Piece(NamedTuple):
    """Some consecutive tokens of a document, from ``start`` on; ``size`` are all the document's."""

    doc: object
    start: int
    size: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Pool:
    """The rests of documents that wait for a window."""

    def __init__(self, window: int):
        self.window, self.tokens = window, 0
        self.pieces: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        if len(piece.ids):
            piece = piece._replace(ids=piece.ids.copy())  # a view would keep the whole document
            self.pieces[len(piece.ids)].append(piece)
            self.tokens += len(piece.ids)

    def take(self, length: int) -> Piece:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
        self.tokens -= length
        return piece

    def fill(self) -> list[Piece]:
        """A full window, out of a pool that holds one at least."""
        chosen = [self.take(max(self.pieces))]
        room = self.window - len(chosen[0].ids)
        for length, number in fullest({n: len(p) for n, p in self.pieces.items()}, room):
            chosen += [self.take(length) for _ in range(number)]
            room -= length * number
        if room:
            head, tail = self.take(max(self.pieces)).cut(room)
            chosen.append(head)
            self.add(tail)
        return chosen

    def rest(self) -> Iterator[list[Piece]]:
        """All that is left, in sequences whose lengths are powers of two."""
        left = [self.take(n) for n in sorted(self.pieces, reverse=True) for _ in range(len(self.pieces[n]))]
        total = sum(len(p.ids) for p in left)
        while total:
            room = 1 << (total.bit_length() - 1)
            total -= room
            sequence = []
            while room:
                piece = left.pop(0)
                if len(piece.ids) > room:
                    piece, tail = piece.cut(room)
                    left.insert(0, tail)
                sequence.append(piece)
                room -= len(piece.ids)
            yield sequence


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    id_column: str = "doc_id",
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenise ``docs`` and lay them out in sequences of at most ``window`` tokens.

    A row is a piece of a document: its first token's place in the document
    (``start``), its ``length``, the document's length in tokens
    (``doc_tokens``), the sequence, the place there (``offset``) and the token
    ids as little-endian unsigned 32-bit numbers.  ``end_id`` follows each
    document.  A sequence has ``window`` tokens or else a power of two.

    The tokenizer must drop white space and part letters from marks; its file
    must lie on every machine.  A task holds at most about ``pool_tokens``
    tokens that wait for a window.  Null and empty texts are documents of the
    end token alone; repeated documents are packed each; other columns are
    ignored.
    """
    id_type = docs.select(id_column).dtypes[0][1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pool, types = WordTokenizer(tokenizer_path), Pool(window), None
        number, rows, waiting = TaskContext.get().partitionId() << 32, [], 0

        def lay(sequence: list[Piece]) -> None:
            nonlocal number, waiting
            at = 0
            for p in sequence:
                rows.append((p.doc, p.start, len(p.ids), p.size, number, at, p.ids.astype("<u4").tobytes()))
                at += len(p.ids)
            number, waiting = number + 1, waiting + at

        def flush() -> pa.RecordBatch:
            nonlocal waiting
            columns = list(zip(*rows, strict=True))
            rows.clear()
            waiting = 0
            kinds = [types, *[pa.int64()] * 5, pa.binary()]
            names = ["doc", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            types = batch["doc"].type
            for doc, ids in zip(batch["doc"].to_pylist(), tokenizer.encode(batch["text"]), strict=True):
                piece = Piece(doc, 0, len(ids) + 1, np.append(ids, np.uint32(end_id)))
                while len(piece.ids) >= window:
                    whole, piece = piece.cut(window)
                    lay([whole])
                pool.add(piece)
                if pool.tokens > pool_tokens:
                    while pool.tokens > pool_tokens // 2:
                        lay(pool.fill())
                if waiting > _OUTPUT_TOKENS:
                    yield flush()
        while pool.tokens >= window:
            lay(pool.fill())
        for sequence in pool.rest():
            lay(sequence)
        if rows:
            yield flush()

    rows = docs.select(F.col(id_column).alias("doc"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(tidy(pack), f"doc {id_type}, {_PIECES}").withColumnRenamed("doc", id_column)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_texts(spark, root, "documents")
    packed = pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"), end_id=2)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
