"""Link documents whose sets of word n-grams are alike, by adaptive multi-match prefixes.

A document's n-grams are put in one order for the whole corpus, rare ones first.  Two sets that
are alike enough share a gram among the first few of each, the prefix.  Where a longer prefix is
expected to save more comparisons than it costs, the document takes it, and as many more grams
must then match in both prefixes before two sets are compared.

Documents with the same set are compared once.  Documents meet in groups if they share two prefix
grams together, one right after the other in both.  A phrase that unlike documents have in common
rarely brings them together so, and meetings stay in proportion to the corpus.

A large group is split into blocks, and each block first meets the first one only.  That connects
near copies, however many, and documents that are connected need not meet again: only those still
apart go on to meet, pair by pair.  So links stay in proportion to documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.staging import pieces, read_documents, stage, with_possible_keys, with_row_key, without_keys
from atrium.llm.words import hash_words, mixed
from atrium.session import ship_package

# Work on this much text at a time stays in a core's cache.
TEXT_SLICE = 1 << 18
# Counts of grams are kept per range of hashes; finer ranges only order prefixes better.
COUNT_BITS = 18
BLOCK = 128
MOST_MATCHES = 12
# Sets that are less alike than this in % needn't share two neighbouring grams; they meet by single ones.
PAIRED = 70


def gram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct ``n``-word grams, with A-Z in lower case; a shorter
    text is one gram, a text without words none."""
    words = hash_words(texts, fold_case=True)
    grams, first = words.windows(n), words.first.tolist()
    out = []
    for start, end in zip(first, first[1:]):
        if 0 < end - start < n:
            steps = np.arange(3, 3 + 2 * (end - start), 2, dtype=np.uint64)
            out.append(mixed((words.hashes[start:end] * steps).sum(keepdims=True) + np.uint64(end - start)))
        else:
            out.append(np.unique(grams[start:max(start, end - n + 1)]))
    return out


def prefix(grams: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """(grams in corpus order, length of the basic prefix, matches asked for) of one set.

    With m matches the prefix is m - 1 grams longer than the basic one.  Its cost is estimated as
    the documents that its grams lead to, and those of them that could share m grams.
    """
    often = counts[(grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
    order = np.lexsort((grams, often))
    basic = len(grams) - -(-len(grams) * percent // 100) + 1
    reach = np.cumsum(often[order[:basic + MOST_MATCHES - 1]].astype(float))[basic - 1:]
    matches = np.arange(1, len(reach) + 1)
    return grams[order], basic, int(np.argmin(reach * (0.1 + 1 / matches))) + 1


def meeting_marks(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which any two similar, but different sets share one; ``grams`` is a set in corpus order.

    They stand for two neighbouring grams of a prefix.  Each gram that only this set has parts two such
    pairs from the other set, each gram that only the other has parts one.  So the prefix holds one pair
    more than all the grams by which similar sets can differ may part.
    """
    common = -(-len(grams) * percent // 100)
    if percent < PAIRED:
        return grams[:len(grams) - common + 1]
    parted = 2 * (len(grams) - common) + common * 100 // percent - len(grams)
    head = grams[:parted + 2]
    return mixed(mixed(head[:-1]) + head[1:])


def possible_pairs(sizes: np.ndarray, components: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets can be similar by their sizes and aren't connected yet."""
    near = 100 * np.minimum(sizes[:, None], sizes[None]) >= percent * np.maximum(sizes[:, None], sizes[None])
    return np.triu(near & (components[:, None] != components[None]), 1)


def candidate_pairs(heads: list[np.ndarray], asked: np.ndarray, sizes: np.ndarray, components: np.ndarray,
                    percent: int) -> np.ndarray:
    """Which pairs of sets can be similar by their sizes and the grams that their prefixes share, and aren't
    connected yet."""
    owner = np.repeat(np.arange(len(heads)), [len(h) for h in heads])
    _, gram, n = np.unique(np.concatenate(heads), return_inverse=True, return_counts=True)
    shared = n[gram] > 1
    _, gram = np.unique(gram[shared], return_inverse=True)
    owner, common = owner[shared], np.zeros((len(heads), len(heads)), np.float32)
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
        a, b = np.searchsorted(gram, (start, start + 4096))
        has = np.zeros((len(heads), min(4096, int(gram[-1]) + 1 - start)), np.float32)
        has[owner[a:b], gram[a:b] - start] = 1
        common += has @ has.T
    return possible_pairs(sizes, components, percent) & (common >= np.minimum(asked[:, None], asked[None]))


def parities(grams: np.ndarray) -> bytes:
    """For each value of the grams' last bits, whether an odd number of grams has it; about a bit per gram."""
    size = 1 << max(6, (len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def alike_enough(pairs: np.ndarray, marks: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which ``pairs`` of sets can be similar by their :func:`parities`.

    Sets differ in at least as many grams as their parities do in bits, so no similar pair is lost.
    """
    lengths, out = np.array([len(m) // 8 for m in marks]), np.zeros(len(pairs), bool)
    common = lengths[pairs].min(1)
    for width in np.unique(common).tolist():
        # Longer parities are folded to the shorter ones' length.
        at = np.flatnonzero(common == width)
        used, place = np.unique(pairs[at], return_inverse=True)
        folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(marks[i], np.uint64).reshape(-1, width), 0) for i in used])
        place = place.reshape(-1, 2)
        for start in range(0, len(at), step := max(1, (1 << 17) // width)):
            a, b = place[start:start + step].T
            differ = np.bitwise_count(folded[a] ^ folded[b]).sum(1, dtype=np.int64)
            both = sizes[used[a]] + sizes[used[b]]
            out[at[start:start + step]] = (100 + percent) * (both - differ) >= 2 * percent * both
    return out


def linked_pairs(sets: list[np.ndarray], components: np.ndarray, counts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that, with the components so far, join all sets which are connected by similar pairs."""
    found = [prefix(s, counts, percent) for s in sets]
    candidates = candidate_pairs([s[:basic + m - 1] for s, basic, m in found], np.array([f[2] for f in found]),
                                 np.array([len(s) for s in sets]), components, percent)
    _, first, name = np.unique(components, return_index=True, return_inverse=True)
    root, links = first[name].tolist(), []

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i, j in np.argwhere(candidates).tolist():
        a, b = sorted((top(i), top(j)))
        small, large = sorted((len(sets[i]), len(sets[j])))
        if a != b:
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (small + large - both):
                root[b] = a
                links.append((i, j))
    return links


def components(links: DataFrame) -> DataFrame:
    """(k, component): for every end of ``links`` (a, b), the smallest one that it is connected to."""
    both = stage(links.select(F.col("a").alias("k"), F.col("b").alias("other")).unionAll(
        links.select(F.col("b").alias("k"), F.col("a").alias("other"))).distinct(), "links")
    labels = stage(both.groupBy("k").agg(F.least("k", F.min("other")).alias("component")), "components")
    while True:
        near = both.join(labels.select(F.col("k").alias("other"), F.col("component").alias("c")), "other").groupBy("k").agg(
            F.min("c").alias("near"))
        nearer = labels.join(near, "k").select("k", F.least("component", "near").alias("c"), F.col("component").alias("before"))
        # A label's own label is at least as small, so paths halve with each round.
        jump = labels.select(F.col("k").alias("c"), F.col("component").alias("next"))
        after = stage(nearer.join(jump, "c").select("k", F.least("c", "next").alias("component"), "before"), "components")
        if after.filter("component <> before").isEmpty():
            return after.select("k", "component")
        labels = after.select("k", "component")


def near_duplicate_groups(rows: DataFrame, key: str, text_col: str = "text", n: int = 5, percent: int = 80,
                          block: int = BLOCK) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Two rows are linked if their sets of ``n``-word grams share ``percent`` % of their union or
    more; ``component_id`` is the smallest key that links lead to.  ``key`` must be a unique number
    and not null.  Rows without words have no grams and no links; a null text has no words.
    """
    spark = rows.sparkSession
    ship_package(spark)
    texts = rows.select(F.col(key).alias("k"), F.col(text_col).alias("t"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
        for whole in batches:
            for batch in pieces(whole, "t", TEXT_SLICE):
                yield batch.column("k"), gram_sets(batch.column("t"), n)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for _, found in sets(batches):
            place = np.concatenate([s >> np.uint64(64 - COUNT_BITS) for s in found]) if found else np.zeros(0, np.uint64)
            total += np.bincount(place.astype(np.int64), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["place", "n"])

    counted = texts.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << COUNT_BITS, np.int64)
    table[counted["place"].to_numpy()] = counted["n"].to_numpy()
    counts = spark.sparkContext.broadcast(table)

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, found in sets(batches):
            meets = [meeting_marks(prefix(s, counts.value, percent)[0], percent).view(np.int64) if len(s) else s.view(np.int64)
                     for s in found]
            same = [int(mixed(s ^ np.uint64(7)).sum().view(np.int64)) for s in found]
            offsets = np.append(0, np.cumsum([len(m) for m in meets])).astype(np.int32)
            yield pa.record_batch([keys, pa.array([len(s) for s in found], pa.int64()), pa.array(same, pa.int64()),
                                   pa.array([parities(s) for s in found], pa.binary()),
                                   pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(meets)))],
                                  names=["k", "size", "same", "parities", "marks"])

    known = stage(texts.mapInArrow(
        heads, "k bigint, size bigint, same bigint, parities binary, marks array<bigint>"), "gram-heads")
    # The first document of each set stands for all that have it.
    alike = stage(known.filter("size > 0").groupBy("size", "same").agg(F.min("k").alias("first")), "gram-sets")
    # Dealt by mark once, for the count and for the join with it.
    entries = known.join(alike.select(F.col("first").alias("k")), "k", "left_semi").select(
        "k", F.explode("marks").alias("mark")).repartition("mark")
    leaders = entries.groupBy("mark").agg(F.min("k").alias("leader"), F.count("k").alias("n")).filter("n > 1")
    shared = stage(entries.join(leaders.select("mark", "leader"), "mark"), "shared-marks")
    # A mark's group is named after the smallest leader near it, so that much the same groups become one.
    nearest = shared.groupBy("k").agg(F.min("leader").alias("near"))
    groups = shared.join(nearest, "k").groupBy("mark").agg(F.min("near").alias("group"))
    grouped = stage(shared.join(groups, "mark").select("mark", "k", "group"), "grouped-marks")
    members = stage(grouped.select("k", "group").distinct(), "groups")
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        "group", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    placed = stage(members.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("k"), "blocks").cast("int")), "blocks")
    # Sizes and parities meet first; only texts with a possible partner follow.
    outlines = stage(known.select("k", "size", "parities").join(placed.select("k").distinct(), "k", "left_semi"), "outlines")

    def by_meeting(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        """The columns (meeting, key, component, ...) of one meeting at a time."""
        for _, group in groupby(rows, lambda r: r[0]):
            columns = list(zip(*group))
            if len(columns[0]) > 1:
                yield columns

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["meeting", "k", "component", "size", "parities"]
        rows = (r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in names)))
        for meeting, keys, component, size, odd in by_meeting(rows):
            sizes = np.array(size)
            found = np.argwhere(possible_pairs(sizes, np.array(component), percent))
            at = np.unique(found[alike_enough(found, odd, sizes, percent)]).tolist()
            yield pa.record_batch([pa.array([x[i] for i in at], pa.int64()) for x in (meeting, keys, component)], names=names[:3])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for whole in batches for batch in pieces(whole, "t", TEXT_SLICE)
                for r in zip(*(batch.column(c).to_pylist() for c in ("meeting", "k", "component")), gram_sets(batch.column("t"), n)))
        for _, keys, component, found in by_meeting(rows):
            links = linked_pairs(list(found), np.array(component), counts.value, percent)
            yield pa.record_batch([pa.array([keys[i] for i, _ in links], pa.int64()),
                                   pa.array([keys[j] for _, j in links], pa.int64())], names=["a", "b"])

    def links_of(meetings: DataFrame, label: str) -> DataFrame:
        """Similar pairs (a, b) among the rows (k, component) of each meeting, enough to connect them."""
        met = outlines.join(meetings.distinct(), "k").repartition("meeting").sortWithinPartitions("meeting")
        partners = stage(met.mapInArrow(sift, "meeting bigint, k bigint, component bigint"), "partners")
        wanted = with_possible_keys(texts, "k", partners.select("k"))
        gathered = wanted.join(partners, "k").repartition("meeting").sortWithinPartitions("meeting")
        return stage(gathered.mapInArrow(compare, "a bigint, b bigint"), label)

    # The first block joins every other one.
    hosts = F.when((F.col("own") == 0) & (F.col("blocks") > 1), F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(F.array("own"))
    links = links_of(placed.select("k", F.col("k").alias("component"), "group", F.explode(hosts).alias("host")).select(
        "k", "component", F.xxhash64("group", "host").alias("meeting")), "similar")
    joined = components(links)
    # Rows of large groups that are still apart meet once more, mark by mark.  Marks of the same rows count once.
    wide = placed.filter("blocks > 2").select("group", "k").join(joined, "k", "left").withColumn(
        "component", F.coalesce("component", "k"))
    holders = stage(grouped.join(wide, ["group", "k"]).select("mark", "k", "component"), "holders")
    apart = holders.groupBy("mark").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("k")).alias("who"), F.min("component").alias("low"),
        F.max("component").alias("high")).filter("low < high").groupBy("n", "who").agg(F.min("mark").alias("mark"))
    labelled = stage(holders.join(apart.select("mark", F.ceil(F.col("n") / block).cast("int").alias("blocks")), "mark").withColumn(
        "own", F.pmod(F.xxhash64("k"), "blocks").cast("int")), "labelled")
    if not labelled.isEmpty():
        # Where many rows hold a mark, those outside its largest component meet all, the others only those.
        large = labelled.filter("blocks > 1")
        largest = large.groupBy("mark", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("mark").agg(
            F.max(F.struct("n", "component"))["component"].alias("largest"))
        left = large.join(largest, "mark").filter("component != largest")
        guests = left.groupBy("mark").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("tables"))
        met = [labelled.filter("blocks = 1").select("k", "component", "mark", F.lit(0).alias("table"), F.lit(0).alias("host")),
               left.join(guests, "mark").select("k", "component", "mark", F.pmod(F.xxhash64("k"), "tables").cast("int").alias("table"),
                                                F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("host")),
               large.join(guests, "mark").select("k", "component", "mark", F.explode(F.sequence(
                   F.lit(0), F.col("tables") - 1)).alias("table"), F.col("own").alias("host"))]
        more = links_of(met[0].unionAll(met[1]).unionAll(met[2]).select(
            "k", "component", F.xxhash64("mark", "table", "host").alias("meeting")), "similar-left")
        joined = components(links.unionAll(more)) if not more.isEmpty() else joined
    named = alike.join(joined.withColumnRenamed("k", "first"), "first", "left").select(
        "size", "same", F.coalesce("component", "first").alias("component"))
    return known.select("k", "size", "same").join(named, ["size", "same"], "left").select(
        F.col("k").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "k").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of every group of near-duplicates, all columns unchanged: the one with
    the smallest id, null ids last.  Rows without words all stay."""
    keyed, key = with_row_key(docs, "near-duplicates")
    linked = stage(near_duplicate_groups(keyed, key, text_col, **options).filter(F.col("component_id") != F.col(key)).select(
        F.col(key).alias("k"), F.col("component_id").alias("c")), "linked")
    members = linked.unionAll(linked.select(F.col("c").alias("k"), "c").distinct())
    placed = stage(keyed.select(F.col(key).alias("k"), F.col(id_col).alias("id")).join(members, "k"), "members")
    stays = placed.groupBy("c").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "k"))["k"].alias("stays"))
    dropped = stage(placed.join(stays, "c").filter("k != stays").select(F.col("k").alias(key)), "dropped")
    return without_keys(keyed, key, dropped).drop(key)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the first one that it is linked to by 85 % alike sets of four-word grams."""
    return near_duplicate_groups(read_documents(spark, sf_dir), "doc_id", n=4, percent=85)
