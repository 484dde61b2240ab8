"""Score texts with a trigram model that is held in ranges and never gathered in one place.

Texts are cut into slices of a few megabytes.  Each slice sends its distinct pairs of words, with
the words that follow each pair, to the tasks that own the pairs' first words.  An owner adds up the
counts of its range, codes them as a compact trie (:mod:`atrium.llm.gram_trie`) and answers each
slice in the order of its own list.  All followers of a word have one owner, so that it knows the
smoothed probabilities; only the followers of very frequent words are dealt out over all owners.
Probabilities are smoothed by absolute discounting, interpolated with the next shorter context.
Every n-gram counts, also one that occurs only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.gram_trie import DISCOUNT, build, mapped, restored
from atrium.llm.staging import pieces, read_documents, stage
from atrium.llm.words import hash_words, mixed
from atrium.session import new_work_dir, ship_package

TEXT_SLICE = 2 << 20
# An owner's range holds the n-grams of about this much text.
RANGE_BYTES = 4 << 20
# Words that make up at least this part of all get short codes, so there are at most as many.
RANKED = 1 << 19
# The token after each text's last word; it also stands before the first.
END = np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# What a slice asks of an owner: words, how many pairs begin with each, the pairs' second words and counts, how many
# words follow each pair, these words and their counts.  Words are given as steps from the one before in the same list.
ASKED = {"words": "<u8", "n2": "<i8", "second": "<u4", "count2": "<i8", "n3": "<i8", "third": "<u4", "count3": "<i8"}
# What it is told: each word's count and followers, and the trie's codes.
TOLD = {"total": "<i8", "followers": "<i8", "p2": "<u2", "backoff": "<u2", "p3": "<u2"}
# Settings of the session that the exchange runs in: batches of few bytes, as some rows are megabytes long, and no shuffle file kept
# longer than needed.
SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "8", "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def packed(values: np.ndarray, kind: str) -> bytes:
    """Numbers one after the other: the trie's codes as they are, others seven bits to a byte, whose top bit tells that more follow."""
    values = np.ascontiguousarray(values, kind)
    if kind == "<u2":
        return values.tobytes()
    values = values.astype(np.uint64)
    top, size = int(values.max(initial=0)), np.ones(len(values), np.int64)
    for bits in range(7, top.bit_length(), 7):
        size += values >= np.uint64(1 << bits)
    start = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)
    out[start] = values.astype(np.uint8) & 127 | (size > 1) * np.uint8(128)
    at, i = np.flatnonzero(size > 1), 1
    while len(at):
        more = size[at] > i + 1
        out[start[at] + i] = (values[at] >> np.uint64(7 * i) & np.uint64(127)).astype(np.uint8) | more * np.uint8(128)
        at, i = at[more], i + 1
    return out.tobytes()


def unpacked(data: bytes | np.ndarray, kind: str) -> np.ndarray:
    if kind == "<u2":
        return np.frombuffer(data, kind)
    codes = np.frombuffer(data, np.uint8)
    stop = np.flatnonzero(codes < 128)
    start = np.append(0, stop[:-1] + 1)[:len(stop)]
    values = (codes[start] & 127).astype(np.uint64)
    at, i = np.flatnonzero(start < stop), 1
    while len(at):
        values[at] |= (codes[start[at] + i] & 127).astype(np.uint64) << np.uint64(7 * i)
        at, i = at[start[at] + i < stop[at]], i + 1
    return values.astype(kind)


def packed_rows(values: np.ndarray, kind: str, cuts: np.ndarray) -> pa.Array:
    """One row of packed numbers between each two ``cuts``, made without a step per row."""
    data = packed(values, kind)
    at = cuts * 2 if kind == "<u2" else np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) < 128) + 1)[cuts]
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])


def unpacked_rows(rows: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows of :func:`packed_rows`, and the cuts between the rows."""
    rows = pa.concat_arrays([rows.cast(pa.binary())])
    at = np.frombuffer(rows.buffers()[1], np.int32)[rows.offset:rows.offset + len(rows) + 1].astype(np.int64)
    data = np.frombuffer(rows.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    at -= at[0]
    return unpacked(data, kind), at // 2 if kind == "<u2" else np.append(0, np.cumsum(data < 128))[at]


def stored(texts: pa.Array) -> bytes:
    """Texts in compressed form, as they are written and shuffled."""
    batch, sink = pa.record_batch([texts], names=["t"]), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def restored_texts(data: pa.BinaryScalar) -> pa.Array:
    return pa.ipc.open_stream(data.as_buffer()).read_next_batch().column("t")


def steps(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each number less the one before; those at ``starts`` stay."""
    out = np.diff(values, prepend=values[:1])
    out[starts] = values[starts]
    return out


def summed(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Undoes :func:`steps` for lists of these sizes."""
    total = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    return total[1:] - np.repeat(total[np.cumsum(sizes) - sizes], sizes)


def _short(words: np.ndarray) -> np.ndarray:
    """A word after others is told apart by half its name, which keeps the order."""
    return (words >> np.uint64(32)).astype(np.uint32)


def names(hashes: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """A word's hash, or for the ``ranked`` words, (hash, rank) by rising hash, the rank as a short number in its upper half."""
    at = np.minimum(np.searchsorted(ranked[0], hashes), len(ranked[0]) - 1)
    others = np.where(_short(hashes) < RANKED, hashes | np.uint64(1 << 63), hashes)
    return np.where(ranked[0][at] == hashes, ranked[1][at] << np.uint64(32), others)


class Slice:
    """The tokens of some texts: ``word`` is each one's place in ``words``, the hashes or :func:`names` of all different ones."""

    def __init__(self, texts: pa.Array, ranked: np.ndarray | None = None):
        found = hash_words(texts, fold_case=True)
        tokens = np.insert(found.hashes, found.first[1:], END)
        self.document = np.repeat(np.arange(len(texts)), np.diff(found.first) + 1)
        self.start = np.append(True, self.document[1:] != self.document[:-1])
        self.words, self.word = np.unique(tokens, return_inverse=True)
        if ranked is not None:
            named = names(self.words, ranked)
            order = np.argsort(named)
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            self.words, self.word = named[order], place[self.word]
        self.end = self.word[-1]


class Grams:
    """The n-grams of a slice in the order of their owners.

    ``pair`` has the place of the pair that ends at each token, ``triple`` that of the triple, -1 for a
    text's first token.  Pairs that begin alike and have one owner are a run: ``run`` has the run of each pair.
    """

    def __init__(self, texts: Slice, n_ranges: int, frequent: np.ndarray):
        words, word, start, size = texts.words, texts.word, texts.start, len(texts.words)
        before = np.where(start, texts.end, np.roll(word, 1))
        pairs, pair = np.unique(before * size + word, return_inverse=True)
        first, second = np.divmod(pairs, size)
        deal, spread = mixed(words + _STEP)[first], np.isin(words, frequent)[first]
        deal[spread] = mixed(mixed(words[first[spread]] + _STEP) * _STEP + words[second[spread]])
        owner = ((deal >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(owner, kind="stable")
        self.owner, self.first, self.second = owner[order], first[order], second[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.pair = place[pair]
        triples, triple = np.unique((np.roll(self.pair, 1) * size + word)[~start], return_inverse=True)
        self.triple = np.full(len(word), -1)
        self.triple[~start] = triple
        self.above, self.third = np.divmod(triples, size)
        self.run_start = np.flatnonzero(np.append(True, (np.diff(self.owner) != 0) | (np.diff(self.first) != 0)))
        self.run = np.repeat(np.arange(len(self.run_start)), np.diff(np.append(self.run_start, len(pairs))))

    def blocks(self, slice_: int, texts: Slice, learnt: np.ndarray) -> pa.RecordBatch:
        """One row per owner; only tokens marked ``learnt`` count, the others' n-grams are asked about."""
        count2 = np.bincount(self.pair[learnt], minlength=len(self.first))
        count3 = np.bincount(self.triple[learnt & (self.triple >= 0)], minlength=len(self.third))
        n3 = np.bincount(self.above, minlength=len(self.first))
        n2 = np.diff(np.append(self.run_start, len(self.first)))
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(self.owner) != 0)), len(self.owner))
        run_cuts, third_cuts = np.searchsorted(self.run_start, cuts), np.searchsorted(self.above, cuts)
        words, short = texts.words[self.first[self.run_start]], _short(texts.words)
        third_start = np.flatnonzero(np.diff(self.above, prepend=-1))
        values = {"words": (steps(words, run_cuts[:-1]), run_cuts), "n2": (n2, run_cuts),
                  "second": (steps(short[self.second], self.run_start), cuts), "count2": (count2, cuts), "n3": (n3, cuts),
                  "third": (steps(short[self.third], third_start), third_cuts), "count3": (count3, third_cuts)}
        return pa.record_batch([pa.array(self.owner[cuts[:-1]]), pa.array(np.full(len(cuts) - 1, slice_))] + [
            packed_rows(v, ASKED[name], at) for name, (v, at) in values.items()], names=["range", "slice", *ASKED])


def _answers(blocks: pa.Table, shared: tuple[np.ndarray, np.ndarray], folder: str) -> Iterator[list[pa.Array]]:
    """For the blocks of one range, the columns (slice, null, null, answers ...); then (null, word, its followers here, null ...)
    of the words whose followers have several owners."""
    asked, cuts = {}, {}
    for name, kind in ASKED.items():
        asked[name], cuts[name] = unpacked_rows(blocks.column(name).combine_chunks(), kind)
    words = summed(asked["words"], np.diff(cuts["words"]))
    second, third = (summed(asked[name], asked[n]).astype(np.uint32) for name, n in (("second", "n2"), ("third", "n3")))
    # Pairs and triples that only held-out texts have are no part of the model.
    learnt, learnt3 = asked["count2"] > 0, asked["count3"] > 0
    pairs = np.repeat(words, asked["n2"])[learnt], second[learnt], asked["count2"][learnt]
    triples = np.repeat(np.cumsum(learnt) - 1, asked["n3"])[learnt3], third[learnt3], asked["count3"][learnt3]
    levels = build(np.unique(pairs[0]), pairs, triples, shared)
    del pairs, triples
    with mapped(levels, folder) as trie:
        told = trie.look_up(words, asked["n2"], second, asked["n3"], third)
        at = [cuts[name] for name in ("words", "words", "second", "second", "third")]
        none = pa.nulls(len(blocks), pa.int64())
        yield [blocks.column("slice").combine_chunks(), none, none, *map(packed_rows, told, TOLD.values(), at)]
        words, at, _ = np.intersect1d(levels["words"], shared[0], assume_unique=True, return_indices=True)
        yield [pa.nulls(len(words), pa.int64()), pa.array(words.view(np.int64)), pa.array(trie.followers(at)),
               *[pa.nulls(len(words), pa.binary())] * len(TOLD)]


def _scores(texts: Slice, grams: Grams, told: dict[str, np.ndarray], shared: tuple[np.ndarray, ...], n: int, size: int):
    """(count, base, model) of every token; the last two are log10 probabilities."""
    total, followers = told["total"].astype(np.int64), told["followers"].astype(np.int64)
    first = texts.words[grams.first[grams.run_start]]
    words, totals, all_followers = shared
    if len(words):
        at = np.minimum(np.searchsorted(words, first), len(words) - 1)
        is_shared = words[at] == first
        total[is_shared], followers[is_shared] = totals[at[is_shared]], all_followers[at[is_shared]]
    # Every word stands before another or the end, so each has a run that tells its count.
    count = np.zeros(len(texts.words), np.int64)
    count[grams.first[grams.run_start]] = total
    own = count[texts.word]
    p = (own + 0.5) / (n + 0.5 * (size + 1))
    base = np.log10(p)
    run = grams.run[grams.pair]
    p = np.where(total[run] > 0, restored(told["p2"])[grams.pair] + DISCOUNT * followers[run] / np.maximum(total[run], 1) * p, p)
    backoff = np.where(texts.start, 0, np.roll(restored(told["backoff"])[grams.pair], 1))
    known = np.flatnonzero(backoff > 0)
    p[known] = restored(told["p3"])[grams.triple[known]] + backoff[known] * p[known]
    return own, base, np.log10(p)


def text_scores(rows: DataFrame, key: str, learn: str, text_col: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    The model is learnt from the rows whose column ``learn`` is true.  Scores are log10
    probabilities of the whole text with its end; a null text is empty.  Repeated rows and rows
    without a key are scored, and learnt from, one by one.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    kind = rows.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "t", TEXT_SLICE):
                k, learnt = (pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), pa.concat_arrays([batch.column(c)]))
                             for c in ("k", "learn"))
                yield pa.record_batch([k, pa.array([stored(batch.column("t"))], pa.binary()), learnt, pa.array([batch.nbytes])],
                                      names=["k", "t", "learn", "size"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t, learnt in zip(batch.column("t"), batch.column("learn")):
                found, marks = Slice(restored_texts(t)), learnt.values.fill_null(False).to_numpy(zero_copy_only=False)
                uses = np.bincount(found.word, minlength=len(found.words))
                n = np.bincount(found.word[marks[found.document]], minlength=len(found.words))
                yield pa.record_batch([pa.array(v) for v in (found.words.view(np.int64), uses, n)], names=["word", "uses", "n"])

    own = spark.newSession()
    for name, value in SETTINGS.items():
        own.conf.set(name, value)
    texts = rows.select(F.col(key).alias("k"), F.col(text_col).alias("t"), F.col(learn).alias("learn"))
    slices = stage(texts.mapInArrow(cut, f"k array<{kind}>, t binary, learn array<boolean>, size bigint").withColumn(
        "slice", F.monotonically_increasing_id()), "slices", own)
    words = stage(slices.select("t", "learn").mapInArrow(count, "word bigint, uses bigint, n bigint").groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("n").alias("n")), "words")
    uses, train_tokens, vocabulary = words.agg(F.sum("uses"), F.sum("n"), F.count_if(F.col("n") > 0)).first()
    n_ranges = max(spark.sparkContext.defaultParallelism, (slices.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES)
    often = words.filter(F.col("uses") * max(n_ranges, RANKED) >= (uses or 0)).toPandas().sort_values(["uses", "word"], ascending=[False, True])
    ranked = often["word"].to_numpy(np.int64)[:RANKED].view(np.uint64)
    order = np.argsort(ranked)
    ranks = spark.sparkContext.broadcast(np.stack([ranked[order], order.astype(np.uint64)]))
    # At most as many words as there are ranges can be this frequent.
    frequent = often[often["uses"] * n_ranges >= (uses or 0)]
    shared = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    if len(ranked):
        shared = names(shared[0], ranks.value), shared[1]
    shared = tuple(v[np.argsort(shared[0])] for v in shared)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_, t, learnt in zip(*(batch.column(c) for c in ("slice", "t", "learn"))):
                found = Slice(restored_texts(t), ranks.value)
                marks = learnt.values.fill_null(False).to_numpy(zero_copy_only=False)
                yield Grams(found, n_ranges, shared[0]).blocks(slice_.as_py(), found, marks[found.document])

    folder = new_work_dir(spark, "tries")

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, range_ = [], None

        def out() -> Iterator[pa.RecordBatch]:
            for columns in _answers(pa.Table.from_batches(waiting), shared, folder) if waiting else ():
                yield pa.record_batch([*columns, pa.array(np.full(len(columns[0]), range_, np.int32))],
                                      names=["slice", "word", "n", *TOLD, "range"])

        for batch in batches:
            ranges = batch.column("range").to_numpy()
            starts = np.flatnonzero(np.diff(ranges, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(ranges)]):
                if ranges[start] != range_:
                    yield from out()
                    waiting, range_ = [], ranges[start]
                waiting.append(batch.slice(start, end - start))
        yield from out()

    texts = slices.select("slice", "k", "t", "learn")
    asked = texts.mapInArrow(ask, "range int, slice bigint, " + ", ".join(f"{name} binary" for name in ASKED))
    told = stage(asked.repartition("range").sortWithinPartitions("range").mapInArrow(
        tell, "slice bigint, word bigint, n bigint, " + ", ".join(f"{name} binary" for name in TOLD) + ", range int"), "answers")
    followers = {r.word: r.n for r in told.filter("slice is null").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    shared_all = *shared, np.array([followers.get(w, 0) for w in shared[0].view(np.int64).tolist()], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ks, t, answers in zip(*(batch.column(c) for c in ("k", "t", "answers"))):
                found, parts = Slice(restored_texts(t), ranks.value), answers.values
                parts = parts.take(pa.array(np.argsort(parts.field("range").to_numpy())))
                values = {name: unpacked_rows(parts.field(name), form)[0] for name, form in TOLD.items()}
                n, base, model = _scores(found, Grams(found, n_ranges, shared[0]), values, shared_all, train_tokens, vocabulary)
                document, size = found.document, len(ks.values)
                yield pa.record_batch([ks.values, pa.array(np.bincount(document, minlength=size)),
                                       pa.array(np.bincount(document, n > 0, size).astype(np.int64)), pa.array(np.full(size, train_tokens)),
                                       pa.array(np.bincount(document, base, size)), pa.array(np.bincount(document, model, size))],
                                      names=[key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    lists = told.filter("slice is not null").groupBy("slice").agg(F.collect_list(F.struct("range", *TOLD)).alias("answers"))
    return stage(texts.select("slice", "k", "t").join(lists, "slice").mapInArrow(
        score, f"`{key}` {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"), "scores", spark)


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The model's score of every document, learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = read_documents(spark, sf_dir).withColumn("learn", ~held_out)
    return text_scores(docs, "doc_id", "learn").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
