"""Mine hard negatives: rows of other labels that score nearly as high with an anchor as its positives.

Inner products become distances once every vector has one more component that brings it to the
length of the longest: the higher the score, the nearer the row.  Rows are then sorted into a tree
whose nodes hold several split points; a row goes to the nearest.  Every split point also knows the
least and greatest distance to the rows below each of its siblings.  The scores that an anchor asks
for are a ring around it, and by the triangle inequality a sibling whose distances don't meet that ring
is passed over with all its rows.  The leaves that remain are multiplied out exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.llm.staging import stage
from atrium.llm.vector_search import as_matrix, products, scaled
from atrium.session import ship_package

SCALE = 256
K = 5
# A negative scores at least this share of the positive, in percent, and at most as much as it.
LEAST_PERCENT = 80
FANOUT = 12
LEAF_ROWS = 1024
# Rows that the tree is planned on: those with the smallest hash of their id.  All rows are sorted into it.
SAMPLE_ROWS = 20_000
NEVER, ALWAYS = -(1 << 62), 1 << 62


@dataclass
class Tree:
    """Split points by node; a child is a node (0 or more) or a leaf (-1 - leaf)."""

    longest: float  # squared length of the longest vector
    width: int
    points: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)
    n_leaves: int = 0
    near: np.ndarray | None = None  # by node, split point and child: least and greatest distance
    far: np.ndarray | None = None
    chunks: np.ndarray | None = None  # parts that a leaf's rows are dealt into
    sample: tuple = ()  # ids, labels and vectors that the tree was planned on

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that makes them all equally long."""
        rest = np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(1), 0))
        return np.column_stack([vectors, rest])

    def grow(self, sample: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> int:
        """Split ``sample`` (lifted) until at most ``leaf_rows`` are left together; returns the node or leaf."""
        points = spread_points(sample, FANOUT, rng) if len(sample) > leaf_rows else sample[:1]
        if len(points) < 2:
            self.n_leaves += 1
            return -self.n_leaves
        node = len(self.points)
        self.points.append(points)
        self.children.append(np.zeros(len(points), np.int64))
        side = distances(sample, points).argmin(1)
        for i in range(len(points)):
            self.children[node][i] = self.grow(sample[side == i], leaf_rows, rng)
        return node

    def walk(self, lifted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Take rows down the tree: for each node its rows, their distances to its points, and their nearest point."""
        todo = [(0, np.arange(len(lifted)))] if self.points else []
        while todo:
            node, rows = todo.pop()
            far = distances(lifted[rows], self.points[node])
            side = far.argmin(1)
            yield node, rows, far, side
            for i, child in enumerate(self.children[node]):
                if child >= 0 and (side == i).any():
                    todo.append((child, rows[side == i]))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        out = np.zeros(len(vectors), np.int64)
        for node, rows, _, side in self.walk(self.lifted(vectors)):
            child = self.children[node][side]
            out[rows[child < 0]] = -1 - child[child < 0]
        return out

    def reached(self, anchor: np.ndarray, low: int, high: int) -> list[int]:
        """The leaves that may hold rows scoring from ``low`` to ``high`` with ``anchor``."""
        if not self.points:
            return [0]
        squared = float((anchor ** 2).sum())
        slack = 1e-6 * (1 + squared + self.longest)
        inner = np.sqrt(max(squared + self.longest - 2 * float(high) - slack, 0))
        outer = np.sqrt(max(squared + self.longest - 2 * float(low) + slack, 0))
        lifted = np.append(anchor, 0.0)[None]
        found, todo = [], [0]
        while todo:
            node = todo.pop()
            d = distances(lifted, self.points[node])[0][:, None]
            n = len(d)
            slack_d = 1e-6 * (1 + d)
            least, most = np.maximum(d - outer, inner - d) - slack_d, d + outer + slack_d
            meets = ((self.far[node, :n, :n] >= least) & (self.near[node, :n, :n] <= most)).all(0)
            for child in self.children[node][meets]:
                todo.append(child) if child >= 0 else found.append(-1 - child)
        return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0))


def spread_points(rows: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """Up to ``n`` different rows far from each other: each next one is the farthest from those chosen."""
    pool = rows[rng.permutation(len(rows))[:50 * n]]
    chosen, gap = [0], distances(pool, pool[:1])[:, 0]
    while len(chosen) < n and gap.max() > 1e-3 * (1 + np.abs(pool).max()):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(pool, pool[chosen[-1:]])[:, 0])
    return pool[chosen]


def _batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(list(columns.values()), names=list(columns))


def _vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return as_matrix(batch.column("v").to_numpy(zero_copy_only=False), width)


def plan_tree(rows: DataFrame, leaf_rows: int = LEAF_ROWS, sample_rows: int = SAMPLE_ROWS) -> Tree:
    """A tree with leaves of about ``leaf_rows`` of all rows, planned on ``sample_rows`` of them."""
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size = rows.agg(F.count("*"), F.max(square), F.max(F.size("v"))).first()
    tree = Tree(size[1] or 0.0, size[2] or 0)
    sample = rows.select("id", "label", "v", F.xxhash64("id").alias("h")).orderBy("h", "id").limit(sample_rows).toPandas()
    vectors = as_matrix(sample["v"].tolist(), tree.width)
    tree.sample = sample["id"].to_numpy(), sample["label"].to_numpy(), vectors
    if len(sample):
        tree.grow(tree.lifted(vectors), max(4, leaf_rows * len(sample) // size[0]), np.random.default_rng(0))
    return tree


def sort_into(tree: Tree, rows: DataFrame, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``rows`` with their ``leaf`` and ``chunk``; measures the distance ranges of ``tree`` on all of them."""
    spark = rows.sparkSession
    sent = spark.sparkContext.broadcast(tree)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(sent.value.leaves(_vectors(batch, sent.value.width)))
            yield _batch({**{c: batch.column(c) for c in ("id", "label", "v")}, "leaf": leaf})

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = sent.value
        shape = len(tree.points), FANOUT, FANOUT
        near, far = np.full(shape, np.inf), np.full(shape, -np.inf)
        for batch in batches:
            for node, _, d, side in tree.walk(tree.lifted(_vectors(batch, tree.width))):
                for i in np.unique(side):
                    n = d.shape[1]
                    near[node, :n, i] = np.minimum(near[node, :n, i], d[side == i].min(0))
                    far[node, :n, i] = np.maximum(far[node, :n, i], d[side == i].max(0))
        at = np.flatnonzero(far > -np.inf)
        yield _batch({"at": pa.array(at), "near": pa.array(near.flat[at]), "far": pa.array(far.flat[at])})

    kinds = f"id bigint, label {rows.schema['label'].dataType.simpleString()}, v array<bigint>, leaf bigint"
    sorted_rows = stage(rows.select("id", "label", "v").mapInArrow(placed, kinds), "leaves")
    # One range per split point and sibling, one count per leaf: bounded by the sample, not by the rows.
    ranges = rows.select("v").mapInArrow(measured, "at bigint, near double, far double").groupBy("at").agg(
        F.min("near").alias("near"), F.max("far").alias("far")).toPandas()
    shape = len(tree.points), FANOUT, FANOUT
    tree.near, tree.far = np.full(shape, np.inf), np.full(shape, -np.inf)
    tree.near.flat[ranges["at"].to_numpy(int)], tree.far.flat[ranges["at"].to_numpy(int)] = ranges["near"], ranges["far"]
    counts = sorted_rows.groupBy("leaf").count().toPandas()
    tree.chunks = np.zeros(max(tree.n_leaves, 1), np.int64)
    tree.chunks[counts["leaf"].to_numpy(int)] = -(-counts["count"] // (4 * leaf_rows))
    chunks = F.broadcast(spark.createDataFrame([(i, int(n)) for i, n in enumerate(tree.chunks)], "leaf bigint, chunks bigint"))
    return sorted_rows.join(chunks, "leaf").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks")).drop("chunks")


def search(tree: Tree, rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For each anchor (id, label, v) and each of its ``windows`` (low, high), the ``k`` highest scores within:
    anchor, window (its place from 0), id, score, rank.

    ``rows`` comes from :func:`sort_into`.  Either only rows of the anchor's label count, or only others.
    """
    sent = rows.sparkSession.sparkContext.broadcast(tree)
    label = rows.schema["label"].dataType.simpleString()
    visit = f"leaf bigint, chunk bigint, id bigint, label {label}, v array<bigint>, windows array<struct<low:bigint,high:bigint>>"

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = sent.value
        for batch in batches:
            anchors, ids, labels = _vectors(batch, tree.width), batch.column("id").to_numpy(), batch.column("label").to_numpy()
            for i, (anchor, windows) in enumerate(zip(anchors, batch.column("windows").to_pylist())):
                # The k-th best score within the sample is a floor for the k-th best of all rows.
                fit = ((tree.sample[1] == labels[i]) == same_label) & (tree.sample[0] != ids[i])
                scores = products(anchor[None], tree.sample[2][fit])[0]
                for w in windows:
                    hits = scores[(scores >= w["low"]) & (scores <= w["high"])]
                    if len(hits) >= k:
                        w["low"] = int(np.sort(hits)[-k])
                leaves = np.array(tree.reached(anchor, min(w["low"] for w in windows), max(w["high"] for w in windows)), int)
                leaf = np.repeat(leaves, tree.chunks[leaves])
                chunk = np.concatenate([np.arange(n) for n in tree.chunks[leaves]] + [np.zeros(0, int)]).astype(np.int64)
                again = pa.array(np.full(len(leaf), i))
                yield _batch({"leaf": pa.array(leaf), "chunk": pa.array(chunk),
                              **{c: batch.column(c).take(again) for c in ("id", "label", "v")},
                              "windows": pa.array([windows] * len(leaf), batch.schema.field("windows").type)})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A chunk's rows come first and are held, then the anchors that visit it pass by."""
        width, place, held = sent.value.width, None, None
        for batch in batches:
            found = []
            places = np.stack([batch.column(c).to_numpy() for c in ("leaf", "chunk", "asks")], 1)
            edges = np.flatnonzero((places[1:] != places[:-1]).any(1)) + 1
            for start, end in zip([0, *edges], [*edges, len(places)]):
                part = batch.slice(start, end - start)
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                vectors = _vectors(part, width)
                if not places[start, 2]:
                    if place == tuple(places[start, :2]):
                        ids, labels, vectors = (np.concatenate(x) for x in zip(held, (ids, labels, vectors)))
                    place, held = tuple(places[start, :2]), (ids, labels, vectors)
                elif place == tuple(places[start, :2]):
                    fits = (labels[:, None] == held[1]) == same_label
                    fits &= ids[:, None] != held[0]
                    for i, (scores, fit, windows) in enumerate(zip(products(vectors, held[2]), fits, part.column("windows").to_pylist())):
                        for w, window in enumerate(windows):
                            hits = np.flatnonzero(fit & (scores >= window["low"]) & (scores <= window["high"]))
                            best = hits[np.lexsort((held[0][hits], -scores[hits]))[:k]]
                            found += [(ids[i], w, held[0][b], int(scores[b])) for b in best]
            columns = list(zip(*found)) or [[]] * 4
            yield _batch({n: pa.array(c, pa.int64()) for n, c in zip(("anchor", "window", "id", "score"), columns)})

    asked = anchors.select("id", "label", "v", "windows").mapInArrow(visits, visit).withColumn("asks", F.lit(1))
    there = rows.withColumns({"windows": F.lit(None).cast(visit.split("windows ")[1]), "asks": F.lit(0)})
    met = there.unionByName(asked).repartition("leaf", "chunk").sortWithinPartitions("leaf", "chunk", "asks")
    hits = met.mapInArrow(scan, "anchor bigint, window bigint, id bigint, score bigint")
    best = hits.groupBy("anchor", "window").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "id"))), 1, k).alias("best"))
    return best.select("anchor", "window", F.posexplode("best").alias("rank", "b")).select(
        "anchor", "window", F.col("b.id").alias("id"), (-F.col("b.s")).alias("score"), (F.col("rank") + 1).alias("rank"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = K, n_negatives: int = K, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """For each anchor and each of its ``n_positives`` best rows of the same label, the ``n_negatives`` best
    rows of other labels that score from 80 to 100 % of the positive: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.

    ``anchors`` names rows of ``vectors`` by their ids.  Scores are inner products of components
    scaled to whole numbers; of equal ones the smaller id comes first.  Rows with a null id or label, and vectors that
    are null or hold null or non-finite components, take no part; a shorter vector counts as filled up with
    zeros.  Of rows with one id, the one with the smallest label and vector counts.  An anchor without positives,
    or a positive without negatives, gives no rows.
    """
    ship_package(vectors.sparkSession)
    plain = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), scaled(F.col(vector_col), SCALE).alias("v"))
    rows = stage(plain.dropna().groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.*"), "vectors")
    tree = plan_tree(rows, leaf_rows)
    sorted_rows = sort_into(tree, rows, leaf_rows)
    asked = stage(rows.join(anchors.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi"), "anchors")

    def window(low: F.Column, high: F.Column) -> F.Column:
        return F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))

    everything = asked.withColumn("windows", F.array(window(F.lit(NEVER), F.lit(ALWAYS))))
    positives = stage(search(tree, sorted_rows, everything, True, n_positives), "positives")
    # Below a score of zero no share of it is both less than it and at least 80 % of it.
    low = F.expr(f"({LEAST_PERCENT} * score + 99) div 100")
    windows = positives.filter("score >= 0").groupBy("anchor").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive"), "score", low.alias("low")))).alias("p"))
    ringed = asked.join(windows, asked["id"] == windows["anchor"]).select(
        "id", "label", "v", F.transform("p", lambda p: window(p["low"], p["score"])).alias("windows"))
    found = search(tree, sorted_rows, ringed, False, n_negatives)
    return found.join(windows, "anchor").withColumn("p", F.get("p", F.col("window").cast("int"))).select(
        F.col("anchor").alias("anchor_id"), F.col("p.positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), F.col("p.score").alias("positive_score"), F.col("score").alias("negative_score"))
