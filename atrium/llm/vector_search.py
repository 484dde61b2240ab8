"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are sorted by length into partitions, and within a partition into buckets of similar
length.  For a query, the k-th best score so far and a bucket's longest vector give the smallest
cosine that could still matter there.  Above 1, the bucket is passed over.  A low one leaves
only the bucket's vectors of enough length, a high one only those whose value in the query's
strongest coordinate lies near the query's own.  What is left is multiplied out exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atrium.llm.staging import read_documents, stage
from atrium.session import ship_package

K = 10
QUERY_BLOCK = 2048
# A bucket's shortest vector has at least this share of its longest one's length.
BUCKET_SPREAD = 0.9
# From this cosine on, a coordinate tells vectors apart better than their length does.
STEEP = 0.6
EXACT = float(1 << 53)


def scaled(vector: Column, scale: int = 1024) -> Column:
    """Each component x as floor(scale * x); null for vectors that are null, or hold null or a
    non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer products of whole-numbered rows, exact also where doubles aren't."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[-1] >= EXACT:
        return (a.astype(object) @ b.T.astype(object))
    return a @ b.T


def as_matrix(vectors: list, width: int) -> np.ndarray:
    """Rows cut or filled with zeros to ``width``, which leaves products with rows of that width as they are."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:min(len(v), width)] = v[:width]
    return out


class Best:
    """The k best (score, id) per query so far; of equal scores, those with the smaller ids."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray):
        self.ids, self.queries, self.k, self.floor = ids, queries, k, floor.copy()
        self.norms = np.sqrt((queries ** 2).sum(1))
        self.units = queries / np.maximum(self.norms, 1e-300)[:, None]
        self.strongest = np.abs(self.units).argmax(1)
        self.found = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)

    def add(self, q: int, scores: np.ndarray, ids: np.ndarray) -> None:
        hit = (scores >= self.floor[q]) & (ids != self.ids[q])
        if hit.any():
            s, i = np.concatenate([self.found[q][0], scores[hit]]), np.concatenate([self.found[q][1], ids[hit]])
            order = np.lexsort((i, -s))[:self.k]
            self.found[q] = s[order], i[order]
            if len(order) == self.k:
                self.floor[q] = max(self.floor[q], s[order[-1]])

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Look through vectors sorted by falling length."""
        norms = np.sqrt((vectors ** 2).sum(1))
        start = 0
        while start < len(ids):
            end = start + max(1, int(np.searchsorted(-norms[start:], -BUCKET_SPREAD * norms[start], "right")))
            self._bucket(ids[start:end], vectors[start:end], norms[start:end])
            start = end

    def _bucket(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> None:
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(self.floor / (self.norms * norms[0]), nan=-np.inf, neginf=-np.inf, posinf=np.inf)
        open_ = cosine <= 1 + 1e-9
        by_length, by_coordinate = np.flatnonzero(open_ & (cosine < STEEP)), np.flatnonzero(open_ & (cosine >= STEEP))
        if len(by_length):
            with np.errstate(divide="ignore", invalid="ignore"):
                least = np.where(self.floor[by_length] > 0, self.floor[by_length] / self.norms[by_length] * (1 - 1e-9), 0)
            enough = np.searchsorted(-norms, -least, "right")
            scores = products(self.queries[by_length], vectors[:enough.max()])
            for q, row, n in zip(by_length, scores, enough):
                self.add(q, row[:n], ids[:n])
        orders = {}
        for q in by_coordinate:
            f = self.strongest[q]
            if f not in orders:
                values = vectors[:, f] / norms
                order = np.argsort(values, kind="stable")
                orders[f] = order, values[order]
            order, values = orders[f]
            # A unit vector within the angle arccos(t) of the query has its coordinate's angle as near.
            angle, within = np.arccos(self.units[q, f]), np.arccos(min(cosine[q], 1.0))
            low, high = np.cos(min(np.pi, angle + within)), np.cos(max(0.0, angle - within))
            near = order[np.searchsorted(values, low - 1e-9):np.searchsorted(values, high + 1e-9, "right")]
            self.add(q, products(self.queries[q:q + 1], vectors[near])[0], ids[near])


def nearest(queries: DataFrame, vectors: DataFrame, k: int = K, id_col: str = "vec_id", vector_col: str = "embedding",
            block: int = QUERY_BLOCK) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the highest inner product of
    scaled components: query_id, rank (from 1), the vector's id, score.

    Ties go to the smaller id.  A query never finds a row of its own id.  Vectors that are null or
    hold null or non-finite components take no part, nor do rows without an id; a shorter vector
    counts as filled up with zeros.  Queries are taken in blocks of about ``block``, one pass over
    the vectors each, so memory doesn't grow with their number.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def prepared(rows: DataFrame) -> DataFrame:
        plain = rows.select(F.col(id_col).alias("id"), scaled(F.col(vector_col)).alias("v"))
        return plain.filter("id is not null and v is not null")

    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    by_norm = stage(prepared(vectors).withColumn("norm", square).repartitionByRange(F.col("norm").desc(), "id")
                    .sortWithinPartitions(F.col("norm").desc(), "id").drop("norm"), "by-norm")
    asked = stage(prepared(queries), "queries")
    n_blocks = -(-asked.count() // block)
    found = None
    for b in range(n_blocks):
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == b).orderBy("id").toPandas()
        width = max((len(v) for v in part["v"]), default=0)
        ids, matrix = part["id"].to_numpy(np.int64), as_matrix(part["v"].tolist(), width)
        sent = spark.sparkContext.broadcast((ids, matrix))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, matrix = sent.value
            best = Best(ids, matrix, k, np.full(len(ids), -np.inf))
            for batch in batches:
                rows = as_matrix(batch.column("v").to_numpy(zero_copy_only=False), matrix.shape[1])
                order = np.argsort(-(rows ** 2).sum(1), kind="stable")
                best.search(batch.column("id").to_numpy()[order], rows[order])
            for q, (scores, close) in zip(ids, best.found):
                if len(close):
                    yield pa.record_batch([pa.array(np.full(len(close), q)), pa.array(close),
                                           pa.array([int(s) for s in scores], pa.int64())], names=["query_id", "id", "score"])

        hits = by_norm.mapInArrow(run, "query_id bigint, id bigint, score bigint")
        found = hits if found is None else found.unionAll(hits)
    if found is None:
        found = spark.createDataFrame([], "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding."""
    rows = read_documents(spark, sf_dir, "embeddings")
    return nearest(rows.filter("vec_id % 100 = 0"), rows)
