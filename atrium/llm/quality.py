"""Score document quality with histogram gradient-boosted trees over text statistics.

One pass turns every text into some twenty statistics.  Trees are grown on the labelled rows from
histograms of quantile bins, then flattened into arrays, so that numpy moves a whole batch of
documents down all levels of a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.staging import pieces, read_documents, stage, with_possible_keys
from atrium.session import ship_package

# Labelled rows that training uses at most: those with the smallest hash of their id.
MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.7
BINS = 64

_CLASSES = np.full(256, 7)  # 7: beyond ASCII
_CLASSES[:128] = 6  # other symbols
for _i, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                             b" \t\r\x0b\x0c", b"\n", b".,;:'\"()?-")):
    _CLASSES[list(_chars)] = _i


def text_statistics(text: str | None) -> list[float]:
    """Shares of character classes, word and line statistics of a whole text; zeros for no text."""
    data = (text or "").encode()
    words, lines = data.split(), [x for x in data.split(b"\n") if x]
    n, n_words, n_lines = max(len(data), 1), max(len(words), 1), max(len(lines), 1)
    shares = np.bincount(_CLASSES, np.bincount(np.frombuffer(data, np.uint8), minlength=256), 8) / n
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    lower = data.lower().split()
    return [*shares, np.log1p(len(words)), np.log1p(len(lines)), sizes.sum() / n_words, sizes.std() if words else 0.0,
            (sizes == 1).sum() / n_words, (sizes <= 3).sum() / n_words, (sizes > 15).sum() / n_words,
            len(set(lower)) / n_words, len(set(lower)) / n_words ** 0.75, len(set(lines)) / n_lines,
            sum(a == b for a, b in zip(lower, lower[1:])) / n_words, n_words / n_lines,
            data.count(b".") / n_words, data.count(b",") / n_words]


@dataclass
class Trees:
    """Trees of one depth, each a row of complete-tree arrays: node i has the children 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15,
              ridge: float = 1.0, least: float = 1.0) -> Trees:
    """Boosted trees for the probability of label 1.  Without both labels the score is constant:
    the label there is, or 1 without any rows, so that nothing is rejected for want of labels."""
    inner = 2 ** depth - 1
    if len(y) == 0 or y.min() == y.max():
        sure = 20.0 if len(y) == 0 or y[0] else -20.0
        return Trees(sure, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1)  # bin <= k: value <= cuts[k]
    base = float(np.log(y.mean() / (1 - y.mean())))
    raw, trees = np.full(len(y), base), []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-raw))
        grad, hess = p - y, p * (1 - p)
        feature, cut, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, n = 2 ** level - 1, 2 ** level
            best = np.full(n, 1e-9)
            splits = np.full(n, -1)
            for f in range(x.shape[1]):
                slot = (node - first) * BINS + bins[:, f]
                g = np.bincount(slot, grad, n * BINS).reshape(n, BINS).cumsum(1)
                h = np.bincount(slot, hess, n * BINS).reshape(n, BINS).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g ** 2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all ** 2 / (h_all + ridge)
                gain[(h < least) | (h_all - h < least)] = 0
                gain[:, len(cuts[f]):] = 0
                k = gain.argmax(1)
                better = gain[np.arange(n), k] > best
                best[better], splits[better] = gain[better, k[better]], k[better]
                feature[first:first + n][better] = f
            for i in np.flatnonzero(splits >= 0):
                cut[first + i] = cuts[feature[first + i]][splits[i]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        leaf = node - inner
        value = -rate * np.bincount(leaf, grad, inner + 1) / (np.bincount(leaf, hess, inner + 1) + ridge)
        raw += value[leaf]
        trees.append((feature, cut, value))
    return Trees(base, *(np.array(a) for a in zip(*trees)))


def _statistics(rows: DataFrame, key: str, id_col: str, text_col: str) -> DataFrame:
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "t"):
                stats = [text_statistics(t) for t in batch.column("t").to_pylist()]
                yield pa.record_batch([batch.column("k"), batch.column("id"), pa.array(stats, pa.list_(pa.float64()))],
                                      names=["k", "id", "x"])

    kinds = [rows.schema[c].dataType.simpleString() for c in (key, id_col)]
    plain = rows.select(F.col(key).alias("k"), F.col(id_col).alias("id"), F.col(text_col).alias("t"))
    return stage(plain.mapInArrow(run, f"k {kinds[0]}, id {kinds[1]}, x array<double>"), "statistics")


def _marked(labels: DataFrame, id_col: str) -> DataFrame:
    return labels.select(F.col(id_col).alias("id"), F.col("quality").alias("y")).filter("y in (0, 1)")


def _learnt(stats: DataFrame, marked: DataFrame, max_rows: int) -> Trees:
    sample = stats.join(marked, "id").select("x", "y", F.xxhash64("id").alias("h"), "id", "k").orderBy(
        "h", "id", "k", "x").limit(max_rows).select("x", "y").toPandas()
    x = np.array(sample["x"].tolist(), float).reshape(len(sample), len(text_statistics(None)))
    return fit_trees(x, sample["y"].to_numpy(float))


def quality_scores(rows: DataFrame, labels: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
                   max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``key`` and ``score`` (0 to 1; higher: label 1 likelier) of every row.

    ``labels`` (id column and ``quality`` 0 or 1) names the rows to learn from; other labels, null
    ids and labels without a row are ignored.  Null and empty texts are scored like any other.
    ``max_rows`` bounds the rows that training collects.
    """
    stats = _statistics(rows, key, id_col, text_col)
    trees = rows.sparkSession.sparkContext.broadcast(_learnt(stats, _marked(labels, id_col), max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 1))
            yield pa.record_batch([batch.column("k"), pa.array(trees.value.score(x))], names=[key, "score"])

    return stats.select("k", "x").mapInArrow(run, f"`{key}` {stats.schema['k'].dataType.simpleString()}, score double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score below ``threshold``, all columns unchanged.

    Only labelled texts are read to learn from; then each row is scored where it lies, so no text is shuffled.
    """
    ship_package(docs.sparkSession)
    marked = stage(_marked(labels, id_col), "labels")
    labelled = with_possible_keys(docs, id_col, marked.select(F.col("id").cast(docs.schema[id_col].dataType)))
    trees = docs.sparkSession.sparkContext.broadcast(
        _learnt(_statistics(labelled, id_col, id_col, text_col), marked, MAX_TRAINING_ROWS))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([text_statistics(t.as_py()) for t in texts], float)
        return pa.array(trees.value.score(x.reshape(len(texts), len(text_statistics(None)))))

    return docs.filter(score(F.col(text_col)) >= threshold)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learnt from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_documents(spark, sf_dir, "labels").filter(~held_out)
    scores = quality_scores(read_documents(spark, sf_dir), labels, "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
