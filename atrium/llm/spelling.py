"""Group spelling variants: words that one inserted, deleted or replaced character tells apart.

Each word is closed with a terminator and rotated to every place, so that an edit anywhere in the
word becomes an edit at the end of one rotation.  Rotations are sorted: those that share everything
but the last character differ by a replacement there, and the rotation that is just that shared
part lacks the character.  Each such group holds one word per letter at most, however large the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.llm.staging import pieces, stage
from atrium.session import ship_package

MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10
LETTERS = "a-zÀ-ÿ"
TERMINATOR = "$"
# Rotations beyond this length are named by a number, since a word has as many rotations as letters.
LONG_ROTATION = 64
PRIME = (1 << 127) - 1
BASE = 0x9E3779B97F4A7C15F39CC0605CEDC835 % PRIME
# Distinct words that a task holds before it sends its counts on.
COUNTER_SIZE = 250_000

# How a word stands in a group of rotations.  Two different words are near if their numbers add up to 2 or more.
WHOLE, REPEATED, CUT = 0, 1, 2


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts: runs of letters, A-Z lower-cased, of at least ``min_length``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(f"[{LETTERS}]{{{min_length},}}")
        counts = Counter()

        def sent() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                   names=["word", "n"])

        for whole in batches:
            for batch in pieces(whole, "t"):
                for text in batch.column("t").to_pylist():
                    # Lower-casing bytes changes A-Z alone.
                    counts.update(words.findall((text or "").encode().lower().decode()))
                if len(counts) > COUNTER_SIZE:
                    yield sent()
                    counts.clear()
        yield sent()

    return docs.select(F.col(text_col).alias("t")).mapInArrow(run, "word string, n bigint").groupBy("word").agg(
        F.sum("n").alias("n"))


def rotations(word: str) -> Iterator[tuple[str, int]]:
    """The groups that ``word`` belongs to: each rotation whole, and each without its last letter.

    A letter taken out of a run of equal ones leaves the same word wherever it stood, so only its
    first place is marked ``CUT``, the others ``REPEATED``.
    """
    n = len(word)
    if n > LONG_ROTATION - 1:
        powers, heads = [1], [0]
        for letter in word:
            heads.append((heads[-1] * BASE + ord(letter)) % PRIME)
            powers.append(powers[-1] * BASE % PRIME)

    def name(start: int, end: int) -> str:
        if n - start + 1 + end <= LONG_ROTATION:
            return word[start:] + TERMINATOR + word[:end]
        tail = heads[n] - heads[start] * powers[n - start]
        return f"{((tail * BASE + ord(TERMINATOR)) * powers[end] + heads[end]) % PRIME:x}"

    for i in range(n + 1):
        yield name(i, i), WHOLE
        if i < n:
            yield name(i + 1, i), REPEATED if i and word[i - 1] == word[i] else CUT


def near_words(words: DataFrame) -> DataFrame:
    """For each row of ``words`` (id, word) with near words: id, their number and the smallest of their ids."""
    ship_package(words.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, names, kinds = [], [], []
            for i, word in zip(batch.column("id").to_pylist(), batch.column("word").to_pylist()):
                for name, kind in rotations(word):
                    ids.append(i)
                    names.append(name)
                    kinds.append(kind)
                if len(ids) > COUNTER_SIZE:
                    yield pa.record_batch([pa.array(names, pa.string()), pa.array(ids), pa.array(kinds, pa.int8())],
                                          names=["rotation", "id", "kind"])
                    ids, names, kinds = [], [], []
            yield pa.record_batch([pa.array(names, pa.string()), pa.array(ids, pa.int64()), pa.array(kinds, pa.int8())],
                                  names=["rotation", "id", "kind"])

    groups = words.select("id", "word").mapInArrow(run, "rotation string, id bigint, kind tinyint").groupBy(
        "rotation").agg(F.collect_list(F.struct("id", "kind")).alias("members")).filter(F.size("members") > 1)
    one = groups.select("members", F.explode("members").alias("one"))
    others = F.transform(F.filter("members", lambda m: (m["id"] != F.col("one.id")) & (
        m["kind"] + F.col("one.kind") >= CUT)), lambda m: m["id"])
    return one.select("one.id", others.alias("others")).filter(F.size("others") > 0).groupBy("id").agg(
        F.sum(F.size("others")).alias("n_near"), F.min(F.array_min("others")).alias("nearest"))


def _roots(links: DataFrame) -> DataFrame:
    """Follow links (id to form) to the last form: id and root."""
    roots = stage(links.select("id", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        joined = roots.join(onward, "root", "left")
        if joined.filter("next is not null").isEmpty():
            return roots
        roots = stage(joined.select("id", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Each word of the texts with its usual form: word, form, root, n, n_near, form_n.

    Words are runs of letters of at least ``min_length`` characters that occur ``min_count`` times or
    more.  Of the words one edit away (``n_near`` of them), the commonest is the word's ``form`` if it
    is ``ratio`` times as common or more; of equally common ones, the first in code-point order.
    ``root`` follows forms to the last one, and is the word itself if it has none.  Null and empty
    texts hold no words; repeated documents count each time; without words there are no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead back to their own variants")
    counts = count_words(docs, text_col, min_length).filter(F.col("n") >= min_count)
    # Ids rise from the commonest word to the rarest, so the best of several near words has the smallest id.
    words = stage(counts.orderBy(F.col("n").desc(), "word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = stage(near_words(words), "near-words")
    nearest = words.select(F.col("id").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = stage(words.join(near, "id", "left").join(nearest, "nearest", "left"), "forms")
    has_form = F.col("form_n") >= ratio * F.col("n")
    roots = _roots(found.filter(has_form).select("id", F.col("nearest").alias("form"))).join(
        words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    return found.join(roots.select("id", "root_word"), "id", "left").select(
        "word", F.when(has_form, F.col("form")).alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("form_n")).alias("form_n"))
