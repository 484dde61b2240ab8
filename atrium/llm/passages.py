"""Remove passages of words that occurred before, by fixed-block anchors.

Documents are cut into reference blocks of ten words, and the blocks' hashes make up an index.
Every rolling ten-word window of every document probes it.  Any twenty-word passage that occurs
twice holds, in each place, a probe that meets a block of the other place, so only windows around
hits can repeat.  Those windows alone are compared, all over the corpus; overlapping ones that
occurred before join into maximal exact repeats, whose words are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atrium.llm.staging import pieces, read_documents, with_row_key
from atrium.llm.words import hash_words, mixed
from atrium.session import ship_package

WINDOW = 20
# The index of block hashes that every task holds: two Bloom filters of 2**INDEX_BITS bits. Its size
# never changes results; with fewer than eight bits per block, more windows are compared in vain.
INDEX_BITS = 28
TEXT_SLICE = 2 << 20


def contains(filter_: np.ndarray, h: np.ndarray, bits: int) -> np.ndarray:
    """Whether a filter has each hash: the first bits of a hash choose a 64-bit number, its last
    three times six bits choose bits of that number."""
    word = filter_[h >> np.uint64(64 - bits + 6)]
    found = word >> (h & np.uint64(63))
    for shift in (6, 12):
        found &= word >> (h >> np.uint64(shift) & np.uint64(63))
    return (found & np.uint64(1)).astype(bool)


def hash_filters(hashes: DataFrame, bits: int, least: tuple[int, int] = (1, 2)) -> np.ndarray:
    """Two Bloom filters: the values of ``hashes`` (column h) that occur at least ``least`` times.

    They are put together by Spark; the driver receives 2**(bits - 6) short rows at most.
    """
    counted = hashes.groupBy("h").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min(least))
    chosen = F.expr("shiftleft(1L, cast(h & 63 as int)) | shiftleft(1L, cast(shiftright(h, 6) & 63 as int))"
                    " | shiftleft(1L, cast(shiftright(h, 12) & 63 as int))")
    words = counted.select("n", chosen.alias("chosen"), F.shiftrightunsigned("h", 64 - bits + 6).alias("word")).groupBy(
        "word").agg(*[F.bit_or(F.when(F.col("n") >= n, F.col("chosen")).otherwise(F.lit(0))).alias(f"least{i}")
                      for i, n in enumerate(least)])
    out = np.zeros((2, 1 << bits - 6), np.uint64)
    rows = words.toArrow()
    at = rows["word"].to_numpy()
    for i, filter_ in enumerate(out):
        filter_[at] = rows[f"least{i}"].to_numpy().view(np.uint64)
    return out


def repeated_starts(rows: DataFrame, key: str, text_col: str = "text", window: int = WINDOW,
                    index_bits: int = INDEX_BITS) -> DataFrame:
    """(k, starts): for each row, the places of its windows whose words occur earlier, that is from a
    smaller ``key`` on, or earlier in the same text.  Rows without such windows are missing."""
    spark = rows.sparkSession
    ship_package(spark)
    block = window // 2
    texts = rows.select(F.col(key).alias("k"), F.col(text_col).alias("t"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "t", TEXT_SLICE):
                words = hash_words(batch.column("t"))
                h, fits = words.windows(block), words.whole(block)
                place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
                yield pa.record_batch([pa.array(h[fits & (place[:len(h)] % block == 0)].view(np.int64))], names=["h"])

    index = spark.sparkContext.broadcast(hash_filters(texts.mapInArrow(blocks, "h bigint"), index_bits))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = index.value
        for whole in batches:
            for batch in pieces(whole, "t", TEXT_SLICE):
                words = hash_words(batch.column("t"))
                h, fits = words.windows(window), words.whole(window)
                short = words.windows(block)
                place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
                hit = contains(once, short, index_bits)
                own = np.flatnonzero(hit & (place[:len(short)] % block == 0))
                hit[own] = contains(twice, short[own], index_bits)  # an own block in the index is no repeat
                hits = np.concatenate([[0], np.cumsum(hit)])
                at = np.flatnonzero(fits & (hits[block + 1:][:len(h)] > hits[:len(h)]))
                found, keys = h[at], batch.column("k").to_numpy()[words.document()[at]]
                at = place[at].astype(np.int32)
                order = np.lexsort((at, keys, found))
                again = np.zeros(len(found), bool)
                again[order[1:]] = found[order[1:]] == found[order[:-1]]
                # Windows known to repeat keep no common hash, so a frequent passage isn't gathered in one task.
                found = np.where(again, mixed(keys.astype(np.uint64) << np.uint64(20) ^ at.astype(np.uint64)), found)
                # Their places are negative: -1 for the first word, -2 for the second.
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(keys), pa.array(np.where(again, ~at, at))],
                                      names=["h", "k", "at"])

    windows = texts.mapInArrow(probes, "h bigint, k bigint, at int")
    order = F.row_number().over(Window.partitionBy("h", F.col("at") < 0).orderBy("k", "at"))
    return windows.withColumn("n", order).filter("at < 0 or n > 1").groupBy("k").agg(
        F.collect_list(F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at"))).alias("starts"))


def covered(n: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``n`` places lie in a window from one of ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return np.cumsum(steps[:n]) > 0


def without_repeats(rows: DataFrame, key: str, text_col: str = "text", window: int = WINDOW,
                    index_bits: int = INDEX_BITS) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept_text`` of every row.

    ``key`` must be a unique number and not null; smaller ones count as earlier.  Each word is
    removed that a window of ``window`` words covers which occurs earlier too; windows are judged
    on the texts as given.  ``kept_text`` joins what is left by single spaces.  Null and empty texts
    have no words.
    """
    starts = repeated_starts(rows, key, text_col, window, index_bits)
    texts = rows.select(F.col(key).alias("k"), F.col(text_col).alias("t")).join(starts, "k", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "t"):
                out = []
                for text, found in zip(batch.column("t").to_pylist(), batch.column("starts")):
                    words = (text or "").encode().split()
                    n = len(words)
                    if found.is_valid:
                        keep = ~covered(n, found.values.to_numpy(), window)
                        words = list(compress(words, keep.tolist()))
                    out.append((n, n - len(words), b" ".join(words).decode()))
                n, removed, kept = zip(*out)
                yield pa.record_batch([batch.column("k"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(kept, pa.string())], names=[key, "n_words", "n_removed", "kept_text"])

    return texts.mapInArrow(run, f"`{key}` bigint, n_words bigint, n_removed bigint, kept_text string")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``; texts without any stay as they are.

    All rows and columns stay.  Rows with smaller ids count as earlier, rows without an id as last.
    """
    keyed, key = with_row_key(docs, "passages", by=id_col)
    cut = without_repeats(keyed, key, text_col, **options).filter("n_removed > 0").select(
        F.col(key).alias("_cut_key"), F.col("kept_text").alias("_cut_text"))
    joined = keyed.join(cut, F.col(f"`{key}`") == F.col("_cut_key"), "left")
    return joined.select(*[F.coalesce("_cut_text", F.col(f"`{c}`")).alias(c) if c == text_col else F.col(f"`{c}`")
                           for c in docs.columns])


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of twenty words or more that occurred before."""
    return without_repeats(read_documents(spark, sf_dir), "doc_id").select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
