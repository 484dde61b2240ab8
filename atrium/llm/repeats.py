"""Find and remove repeated byte strings with suffix arrays and their common-prefix interval trees.

Every window of ``LENGTH`` bytes is named after the smallest hash among its short substrings.
Neighbouring windows mostly share that name, so a text falls into stretches, and equal windows of
any two documents lie in stretches of one name.  Equal windows also have the bytes on one side of
that substring in common, up to half a window.  Stretches for which neither side occurs again are
dropped where they are read, so a short phrase in common moves no text.  If all others of a name are equal and don't repeat themselves, they
are a repeat as they stand.  Only where they differ do their texts meet by name, while the places of
their copies stay apart, so that a common passage gathers nowhere.  Over the texts of a name a suffix
array with common-prefix lengths is built, and a stack walks its intervals: those whose occurrences
continue differently on the left are the maximal repeats.  They form a tree: a repeat occurs at its
own places and at those of the longer repeats below it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.passages import contains, hash_filters
from atrium.llm.staging import pieces, read_documents, stage, with_possible_keys, with_row_key
from atrium.llm.words import mixed
from atrium.session import ship_package

LENGTH = 200
GRAM = 24
# Names of more stretches than this are passed over for rarer ones in the same window.
FREQUENT = 256
INDEX_BITS = 27
# Work on this much text at a time stays in a core's cache.
TEXT_SLICE = 1 << 17
SORT_BYTES = 1 << 18
# Equal stretches are gathered until they hold this much text.
HELD_BYTES = 1 << 20
_LAST = np.uint64((1 << 64) - 1)


def _sliding_min(h: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` consecutive values."""
    width = 1
    while width * 2 <= n:
        h, width = np.minimum(h[:-width], h[width:]), width * 2
    return np.minimum(h[:len(h) - (n - width)], h[n - width:])


def _gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (a multiple of 8) from each place on."""
    word, width = codes.astype(np.uint64), 1
    while width < 8:
        word, width = word[:-width] | word[width:] << np.uint64(8 * width), width * 2
    n = len(codes) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(0, size, 8):
        total = (total ^ word[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return mixed(total)


def _chosen(h: np.ndarray, n: int) -> np.ndarray:
    """The places whose value is the smallest of any ``n`` consecutive ones."""
    edge = np.full(n - 1, _LAST)
    return np.flatnonzero(~_sliding_min(np.concatenate([edge, ~_sliding_min(h, n), edge]), n) == h)


def _sides(h: np.ndarray, at: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Two hashes for each place ``at``: of its gram with what comes before it, and with what follows.

    ``h`` has the hash of the gram at each place.  Any window of ``length`` bytes that holds the gram
    holds one of the two sides as well.
    """
    half, out = (length - gram) // 2, []
    for start, salt in ((-half, 1), (0, 2)):
        total = np.full(len(at), salt, np.uint64)
        for step in [*range(0, half, gram), half]:
            total = mixed(total + h[np.clip(at + start + step, 0, len(h) - 1)])
        out.append(total)
    return np.stack(out)


def side_hashes(parts: list[bytes], length: int, gram: int) -> np.ndarray:
    """The hashes of both sides of every gram that names a window; what repeats among ``parts`` comes twice."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    if len(data) < length:
        return np.zeros(0, np.uint64)
    h = _gram_hashes(data, gram)
    found, n = np.unique(_sides(h, _chosen(h, length - gram + 1), length, gram), return_counts=True)
    return np.concatenate([found, found[n > 1]])


def stretches(parts: list[bytes], length: int, gram: int, frequent=None, repeated=None) -> tuple[np.ndarray, ...]:
    """(document, start, end, name, periodic) of the stretches of several texts.

    ``frequent`` tells which hashes to pass over as names.  With ``repeated``, which tells the side
    hashes that occur again, only stretches that may hold a repeated window are given.
    Stretches near a name that comes again within one window are ``periodic``: they may repeat
    themselves.
    """
    data = b"".join(parts)
    ends = np.cumsum([len(p) for p in parts])
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (int, int, int, np.uint64, bool))
    h = _gram_hashes(np.frombuffer(data, np.uint8), gram)
    n_grams = length - gram + 1
    first = _sliding_min(h, n_grams)
    name = first
    if frequent is not None and (common := frequent(first)).any():
        rare = _sliding_min(np.where(frequent(h), _LAST, h), n_grams)
        name = np.where(common & (rare != _LAST), rare, first)
    document = np.repeat(np.arange(len(parts)), np.diff(ends, prepend=0))
    inside = document[:len(name)] == document[length - 1:]
    change = np.ones(len(name), bool)
    change[1:] = (name[1:] != name[:-1]) | (first[1:] != first[:-1]) | (inside[1:] != inside[:-1])
    change[1:] |= document[1:len(name)] != document[:len(name) - 1]
    # A longer stretch is cut, so that a text of one repeated sign falls into equal stretches.
    since = np.arange(len(name)) - np.maximum.accumulate(np.where(change, np.arange(len(name)), 0))
    change |= since % n_grams == 0
    periodic = np.zeros(len(name) + 1, np.int64)
    if repeated is not None:
        chosen = _chosen(h, n_grams)
        twin = np.flatnonzero((h[chosen[1:]] == h[chosen[:-1]]) & (np.diff(chosen) <= n_grams))
        marks = np.zeros(len(name) + 1, np.int64)
        np.add.at(marks, np.maximum(chosen[twin] - n_grams + 1, 0), 1)
        np.add.at(marks, np.minimum(chosen[twin + 1] + 1, len(name)), -1)
        periodic = np.append(0, np.cumsum(np.cumsum(marks[:-1]) > 0))
        again = np.zeros(len(h) + 1, np.int64)
        again[chosen + 1] = repeated(_sides(h, chosen, length, gram)).any(0)
        again = np.cumsum(again)
    starts = np.flatnonzero(change)
    stops = np.append(starts[1:], len(name))
    periodic = periodic[stops] > periodic[starts]
    keep = inside[starts]
    if repeated is not None:
        # All windows of a stretch hold the gram that names them, unless it is periodic.
        keep &= periodic | (again[starts + n_grams] > again[stops - 1])
    stops += length - 1
    starts, stops, periodic = starts[keep], stops[keep], periodic[keep]
    of = document[starts]
    before = (ends - [len(p) for p in parts])[of]
    return of, starts - before, stops - before, name[starts], periodic


def _sorted_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``keys`` (below 2**42) by rising key, and the keys in that order."""
    if len(keys) > 1 << 21:
        order = np.argsort(keys)
        return order, keys[order]
    # Key and place in one number: sorting values is much faster than sorting places.
    both = np.sort(keys << 21 | np.arange(len(keys)))
    return both & (1 << 21) - 1, both >> 21


def suffix_array(texts: list[bytes], least: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, order, common): the texts' bytes + 1 with a 0 after each, all suffixes in order, and the
    length that each has in common with the one before, or 0 if it is below ``least``.  Nothing is
    common beyond a text's end."""
    codes = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
    codes[np.cumsum([len(t) + 1 for t in texts]) - 1] = 0
    n, width = len(codes), 4
    padded, packed, ended = np.append(codes, np.zeros(width, np.int64)), np.zeros(n, np.int64), np.zeros(n, bool)
    for i in range(width):
        packed = packed << 9 | np.where(ended, 0, padded[i:i + n])
        ended |= padded[i:i + n] == 0
    order, keys = _sorted_places(packed)
    differs, levels = (keys[1:] != keys[:-1]) | ended[order[1:]], []
    while True:
        places, rank = np.append(0, np.cumsum(differs)), np.empty(n, np.int64)
        rank[order] = places
        levels.append((width, rank))
        if places[-1] == n - 1:
            break
        keys = rank * n
        keys[:max(0, n - width)] += rank[width:]
        order, keys = _sorted_places(keys)
        differs, width = keys[1:] != keys[:-1], width * 2
    # Suffixes of one rank have that many bytes before any end, so the places after them exist.
    a, b, pair, common, rest = order[1:].copy(), order[:-1].copy(), np.arange(1, n), np.zeros(n, np.int64), least
    for width, rank in reversed(levels):
        while rest >= width:
            same = np.flatnonzero(rank[a] == rank[b])
            a, b, pair, rest = a[same] + width, b[same] + width, pair[same], rest - width
    for _ in range(rest):
        same = np.flatnonzero((codes[a] == codes[b]) & (codes[a] > 0))
        a, b, pair = a[same] + 1, b[same] + 1, pair[same]
    more = np.full(len(pair), least)
    for width, rank in [*reversed(levels), *[(1, codes)] * 3]:
        same = np.flatnonzero((rank[a] == rank[b]) & (codes[a] > 0))
        a[same] += width
        b[same] += width
        more[same] += width
    common[pair] = more
    return codes, order, common


def repeat_tree(texts: list[bytes], length: int) -> tuple[np.ndarray, Iterator[tuple[int, int, int, list[int]]]]:
    """The suffix order, and (common length, first, last, own) of all maximal repeats of at least
    ``length`` bytes within and among ``texts``.

    A repeat occurs at the places ``order[first:last + 1]``, which count through all texts with one
    place between them; ``own`` are those of them that no longer repeat holds.  A repeat is maximal
    if its occurrences neither all continue with one byte nor all follow one; text ends differ.
    """
    codes, order, common = suffix_array(texts, length)

    def walk() -> Iterator[tuple[int, int, int, list[int]]]:
        left = np.append(0, codes[:-1])[order]
        left[left == 0] = -1 - np.flatnonzero(left == 0)
        deep = common >= length
        firsts = np.flatnonzero(deep & ~np.append(False, deep[:-1])) - 1
        lasts = np.flatnonzero(deep & ~np.append(deep[1:], False))
        # Where all occurrences follow the same byte, so do those of any longer repeat among them.
        differs = np.append(0, np.cumsum(left[1:] != left[:-1]))
        several = differs[lasts] > differs[firsts] if len(firsts) else []
        for low, high in zip(firsts[several].tolist(), lasts[several].tolist()):
            stack, free = [], []  # open intervals: [common length, first, left byte or None, free places before]
            places, lefts = order[low:high + 1].tolist(), left[low:high + 1].tolist()
            for at, depth in enumerate([*common[low + 1:high + 1].tolist(), 0]):
                start, byte, mark = at, lefts[at], len(free)
                free.append(places[at])
                while stack and stack[-1][0] > depth:
                    size, start, found, mark = stack.pop()
                    byte = found if found == byte else None
                    if byte is None:
                        yield size, low + start, low + at, free[mark:]
                        del free[mark:]
                if stack and stack[-1][0] == depth:
                    stack[-1][2] = byte if stack[-1][2] == byte else None
                elif depth:
                    stack.append([depth, start, byte, mark])

    return order, walk()


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _repeats_among(rows: list[tuple[bytes, bytes, int]], length: int) -> Iterator[tuple]:
    """(repeat, length, parent, stretch, start, covers) of repeats among different stretches, given as
    (stretch, text, number of copies); see :func:`repeat_groups`."""
    ids, texts, copies = zip(*rows)
    first = np.append(0, np.cumsum([len(t) + 1 for t in texts]))
    of = np.repeat(np.arange(len(texts)), np.diff(first)).tolist()
    first = first.tolist()
    order, repeats = repeat_tree(list(texts), length)
    parents: dict[bytes, bytes] = {}
    sizes: dict[bytes, int] = {}
    longest: dict[int, bytes] = {}  # the longest repeat at each place
    above: list[tuple[int, bytes]] = []  # repeats whose parent is still to come
    for size, low, _, own in repeats:
        a = int(order[low])
        text = texts[of[a]]
        repeat = _digest(text[a - first[of[a]]:a - first[of[a]] + size])
        sizes[repeat] = size
        while above and above[-1][0] >= low:
            parents[above.pop()[1]] = repeat
        above.append((low, repeat))
        longest.update(dict.fromkeys(own, repeat))
    for t, n in enumerate(copies):
        held = longest.get(first[t])
        if n > 1 and (held is None or sizes[held] < len(texts[t])):
            # The whole stretch is a repeat that no other stretch contains.
            repeat = longest[first[t]] = _digest(texts[t])
            sizes[repeat] = len(texts[t])
            if held is not None:
                parents[repeat] = held
    placed, last, end = set(), -1, 0
    for a, repeat in sorted(longest.items()):
        t, size = of[a], sizes[repeat]
        end = end if t == last else 0
        last, start = t, a - first[t]
        placed.add(repeat)
        yield repeat, size, parents.get(repeat), ids[t], start, start + size > end
        end = max(end, start + size)
    for repeat in sizes.keys() - placed:
        yield repeat, sizes[repeat], parents.get(repeat), None, None, False


def equal_and_differing(met: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repeats that stretches are as a whole, and the stretches whose texts have to be compared.

    ``met`` has (name, stretch, text, ks, starts, periodic).  If all stretches of a name are equal and none is
    periodic, they repeat nothing but each other, so their texts aren't needed.  The second table may
    hold some of these too.
    """
    names = stage(met.groupBy("name").agg(
        F.min("stretch").alias("stretch"), F.max("stretch").alias("other"), F.max(F.octet_length("text")).alias("length"),
        F.sum(F.size("ks")).alias("n"), F.bool_or("periodic").alias("periodic")).withColumn(
        "differ", F.col("periodic") | (F.col("stretch") != F.col("other"))), "names")
    whole = names.filter(~F.col("differ") & (F.col("n") > 1)).select(
        F.col("stretch").alias("repeat"), "length", F.lit(None).cast("binary").alias("parent"), "stretch",
        F.lit(0).alias("start"), F.lit(True).alias("covers"))
    return whole, with_possible_keys(met, "name", names.filter("differ").select("name")).select(
        "name", "stretch", "text", F.size("ks").alias("n"), "periodic")


def repeat_groups(rows: DataFrame, key: str, text_col: str = "text", length: int = LENGTH, gram: int = GRAM,
                  index_bits: int = INDEX_BITS, frequent: int = FREQUENT) -> tuple[DataFrame, DataFrame]:
    """All maximal repeats of at least ``length`` bytes, as two tables in proportion to the texts.

    The first, (repeat, length, parent, stretch, start, covers), has each place in a stretch with the
    longest repeat that starts there; a repeat without such places has one row without a stretch.
    The second, (stretch, ks, starts), tells where each stretch occurs: at ``starts[i]`` of the text
    ``ks[i]``; a stretch may have several rows.  A repeat occurs at all its places and at those of
    the repeats whose ``parent`` it is, and so on down, in every copy of their stretches.  Places
    with ``covers`` hold all repeated bytes.  A long repeat is given as overlapping ones, one per
    stretch.
    """
    spark = rows.sparkSession
    ship_package(spark)
    texts = rows.select(F.col(key).alias("k"), F.col(text_col).alias("t"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        for whole in batches:
            for batch in pieces(whole, "t", TEXT_SLICE):
                yield batch.column("k").to_numpy(), [t.encode() if t else b"" for t in batch.column("t").to_pylist()]

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in encoded(batches):
            found = np.concatenate([stretches(parts, length, gram)[3], side_hashes(parts, length, gram)])
            yield pa.record_batch([pa.array(found.view(np.int64))], names=["h"])

    index = spark.sparkContext.broadcast(hash_filters(texts.mapInArrow(named, "h bigint"), index_bits, (2, frequent)))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice, often = index.value
        found, held = defaultdict(lambda: ([], [], [])), 0  # equal stretches leave as one row

        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array([n for n, _ in found], pa.int64()),
                                    pa.array([_digest(t) for _, t in found], pa.binary()), pa.array([t for _, t in found], pa.binary()),
                                    pa.array([v[0] for v in found.values()], pa.list_(pa.int64())),
                                    pa.array([v[1] for v in found.values()], pa.list_(pa.int32())),
                                    pa.array([any(v[2]) for v in found.values()], pa.bool_())],
                                   names=["name", "stretch", "text", "ks", "starts", "periodic"])

        for keys, parts in encoded(batches):
            of, starts, stops, names, periodic = stretches(
                parts, length, gram, lambda h: contains(often, h, index_bits), lambda h: contains(twice, h, index_bits))
            for d, a, b, name, again in zip(*(v.tolist() for v in (of, starts, stops, names.view(np.int64), periodic))):
                ks, ss, repeating = found[name, parts[d][a:b]]
                ks.append(keys[d])
                ss.append(a)
                repeating.append(again)
                held += b - a
            if held > HELD_BYTES:
                yield out()
                found.clear()
                held = 0
        yield out()

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ``waiting`` has the different stretches of whole names, ``own`` those of the name being read.
        waiting, size, own, name, repeating = [], 0, [], None, False
        kinds = (pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.bool_())

        def out() -> Iterator[pa.RecordBatch]:
            if waiting and (found := list(_repeats_among(waiting, length))):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), kinds)],
                                      names=["repeat", "length", "parent", "stretch", "start", "covers"])

        for batch in batches:
            for of, stretch, text, n, periodic in zip(*(c.to_pylist() for c in batch.columns)):
                if of != name:
                    if len(own) > 1 or repeating:
                        waiting += own
                        size += sum(len(t) for _, t, _ in own)
                    if size > SORT_BYTES:
                        yield from out()
                        waiting, size = [], 0
                    own, name, repeating = [], of, False
                repeating |= periodic
                if own and own[-1][0] == stretch:
                    own[-1][2] += n
                else:
                    own.append([stretch, text, n])
        if len(own) > 1 or repeating:
            waiting += own
        yield from out()

    met = stage(texts.mapInArrow(
        shared, "name bigint, stretch binary, text binary, ks array<bigint>, starts array<int>, periodic boolean"), "stretches")
    whole, differing = equal_and_differing(met)
    by_name = differing.repartition("name").sortWithinPartitions("name", "stretch")
    repeats = whole.unionAll(by_name.mapInArrow(
        grouped, "repeat binary, length int, parent binary, stretch binary, start int, covers boolean"))
    return repeats, met.select("stretch", "ks", "starts")


def without_repeated_bytes(rows: DataFrame, key: str, text_col: str = "text", length: int = LENGTH, **options) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) of every row.

    ``key`` must be a unique number and not null.  Each byte of the UTF-8 text is removed that lies
    in a string of ``length`` bytes which also starts anywhere else, in the same text or another;
    strings are judged on the texts as given.  ``n_spans`` counts the maximal removed runs.  Null
    counts as empty.  What is left may break characters, so it is given as bytes.
    """
    repeats, copies = repeat_groups(rows, key, text_col, length, **options)
    places = repeats.filter("covers").select("stretch", F.col("start").alias("within"), "length")
    placed = copies.join(places, "stretch").select("within", "length", F.inline(F.arrays_zip("ks", "starts")).alias("k", "at"))
    spans = stage(placed.groupBy("k").agg(
        F.collect_set(F.struct((F.col("at") + F.col("within")).alias("start"), "length")).alias("spans")), "spans")
    texts = rows.select(F.col(key).alias("k"), F.col(text_col).alias("t"))
    # Texts without repeats stay where they lie.
    texts = with_possible_keys(texts, "k", spans.select("k")).join(spans, "k", "left").unionAll(
        with_possible_keys(texts, "k", spans.select("k"), "left_anti").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "t"):
                out = []
                for text, found in zip(batch.column("t").to_pylist(), batch.column("spans")):
                    data = (text or "").encode()
                    runs, kept, at = [], [], 0
                    if found.is_valid:
                        for start, size in sorted((s["start"], s["length"]) for s in found.as_py()):
                            if runs and start <= runs[-1][1]:
                                runs[-1][1] = max(runs[-1][1], start + size)
                            else:
                                runs.append([start, start + size])
                    for start, end in runs:
                        kept.append(data[at:start])
                        at = end
                    kept = b"".join([*kept, data[at:]])
                    out.append((len(data), len(data) - len(kept), len(runs), kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.record_batch([batch.column("k"), *columns], names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.mapInArrow(run, f"`{key}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def drop_repeated_bytes(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every repeated string cut from ``text_col``; characters cut in half are dropped.

    All rows and columns stay, and texts without repeats stay as they are, null ones too.
    """
    keyed, key = with_row_key(docs, "repeats")
    cut = without_repeated_bytes(keyed, key, text_col, **options).filter("n_removed > 0").select(
        F.col(key).alias("_cut_key"), F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "").alias("_cut_text"))
    joined = keyed.join(cut, F.col(f"`{key}`") == F.col("_cut_key"), "left")
    return joined.select(*[F.coalesce("_cut_text", F.col(f"`{c}`")).alias(c) if c == text_col else F.col(f"`{c}`")
                           for c in docs.columns])


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 200 or more that occur elsewhere too."""
    return without_repeated_bytes(read_documents(spark, sf_dir), "doc_id").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
