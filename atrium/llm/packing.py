"""Pack tokenised documents into fixed-length training sequences by minimum bin slack.

Every document becomes its token ids and an end id.  Stretches of a full sequence leave at once;
what remains of each document joins a window of remainders.  A sequence takes the longest
remainder of the window, then the subset of the others whose lengths add up closest to the room
left: a bitset holds all reachable sums, and walking back through the bitsets gives how many
remainders of each length to take.  Windows belong to one partition, so nothing is shuffled and
memory stays bounded.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.staging import pieces, read_documents
from atrium.session import ship_package

CAPACITY = 2048
WINDOW = 1024
CACHE_WORDS = 1 << 20
# What tokens with a meaning of their own start with; words that hold it are never changed or cut.
SPECIAL = b"<|"
# Byte-level vocabularies write a byte without a printable Latin-1 character as one from 256 on.
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(
    b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
# A word that ends in an ASCII letter and then signs other than apostrophes.
SIGNS_BEHIND = re.compile(rb"(.*[A-Za-z])([^A-Za-z0-9'\x80-\xff]+)", re.S)
PACKED = ("start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from text to its ids as little-endian unsigned 32-bit numbers.

    For tokenizers that ignore case and white space and never join letters with signs, so that a
    text's ids are those of its words one after the other, and a word's are those of its letters
    and of the signs behind them.  Words' ids are kept from text to text, up to ``CACHE_WORDS``.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer, known = Tokenizer.from_str(tokenizer_json), {}
    model = tokenizer.model

    def learn(words: set[bytes]) -> None:
        new = []
        for w in words:
            if w not in known:
                text = w.decode()
                # Lower-case Latin letters need no more than the subword model.
                if text.isalpha() and text.islower() and (w.isascii() or max(text) < "\u0250"):
                    tokens = model.tokenize(text if w.isascii() else w.decode("latin-1").translate(BYTE_CHARACTERS))
                    known[w] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
                else:
                    new.append(text)
        for w, e in zip(new, tokenizer.encode_batch(new, add_special_tokens=False)):
            known[w.encode()] = np.array(e.ids, "<u4").tobytes()

    def encode(text: str) -> bytes:
        data = text.encode()
        if SPECIAL not in data:
            data = data.lower()
        words = data.replace(b"\n", b" ").replace(b"\t", b" ").replace(b"\r", b" ").split(b" ")
        new = {w for w in words if w not in known}
        if new:
            if len(known) > CACHE_WORDS:
                known.clear()
                new = set(words)
            cut = {w: m.groups() for w in new if SPECIAL not in w and (m := SIGNS_BEHIND.fullmatch(w))}
            learn((new - cut.keys()).union(*cut.values()))
            for w, (letters, signs) in cut.items():
                known[w] = known[letters] + known[signs]
        return b"".join(map(known.__getitem__, words))

    return encode


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many items of each length to take so that they fill ``room`` as far as possible.

    ``counts`` holds the number of items per length.  Bit s of a bitset says that the lengths so
    far can add up to s; each length enters in groups of 1, 2, 4, ... items.
    """
    mask, sums, steps = (1 << room + 1) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], room // length), 1
        while left and not sums >> room:
            n = min(group, left)
            steps.append((length, n, sums))
            sums |= sums << length * n & mask
            left, group = left - n, group * 2
    best, taken = sums.bit_length() - 1, defaultdict(int)
    for length, n, before in reversed(steps):
        if not before >> best & 1:
            taken[length] += n
            best -= length * n
    return taken


class Packer:
    """Packs (row, ids) in the order given; ``out`` gets (row, start, ids, doc_tokens, sequence, offset)."""

    def __init__(self, capacity: int, window: int, first_sequence: int):
        self.capacity, self.window, self.sequence = capacity, window, first_sequence
        self.waiting: dict[int, deque] = defaultdict(deque)
        self.n_waiting, self.out = 0, []

    def add(self, row, ids: bytes) -> None:
        total = len(ids) // 4
        for start in range(0, total, self.capacity):
            piece = (row, start, ids[4 * start:4 * (start + self.capacity)], total)
            if total - start >= self.capacity:
                self._close([piece])
            else:
                self.waiting[total - start].append(piece)
                self.n_waiting += 1
        if self.n_waiting >= 2 * self.window:
            while self.n_waiting > self.window:
                self._fill()

    def finish(self) -> None:
        while self.n_waiting:
            self._fill(last=True)

    def _take(self, length: int) -> tuple:
        piece = self.waiting[length].popleft()
        if not self.waiting[length]:
            del self.waiting[length]
        self.n_waiting -= 1
        return piece

    def _fill(self, last: bool = False) -> None:
        longest = max(self.waiting)
        chosen = [self._take(longest)]
        room = self.capacity - longest
        for length, n in fullest({k: len(v) for k, v in self.waiting.items()}, room).items():
            chosen += [self._take(length) for _ in range(n)]
            room -= length * n
        if last and room and self.n_waiting:
            # Too few remainders are left to fill the sequence: cut one, and keep its rest.
            row, start, ids, total = self._take(max(self.waiting))
            chosen.append((row, start, ids[:4 * room], total))
            self.waiting[len(ids) // 4 - room].append((row, start + room, ids[4 * room:], total))
            self.n_waiting += 1
        self._close(chosen)

    def _close(self, chosen: list[tuple]) -> None:
        offset = 0
        for row, start, ids, total in chosen:
            self.out.append((row, start, len(ids) // 4, ids, total, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY, window: int = WINDOW,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: the id, ``start`` (ids of the document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` there.

    Null and empty texts consist of the end id alone.  Repeated rows are packed separately, each
    in full; null ids stay null.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {PACKED}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer.value)
        packer = Packer(capacity, window, TaskContext.get().partitionId() << 33)
        names = None

        def out() -> pa.RecordBatch:
            columns, packer.out = list(zip(*packer.out)), []
            kinds = [kind, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for whole in batches:
            kind, names = whole.schema.field(0).type, [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            for batch in pieces(whole, text_col):
                for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    packer.add(row, (encode(text) if text else b"") + end)
                if packer.out:
                    yield out()
        packer.finish()
        if packer.out:
            yield out()

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_documents(spark, sf_dir), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
