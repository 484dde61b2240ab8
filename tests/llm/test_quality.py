from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from atrium.llm import quality as Q
from compare import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = Q.document_quality(spark, folder)
    tested = rows.filter("held_out").join(labels, "doc_id").collect()
    good = [r.score for r in tested if r.quality == 1]
    bad = [r.score for r in tested if r.quality == 0]
    assert np.mean([r.predicted == r.quality for r in tested]) > 0.97
    assert np.mean([g > b for g in good for b in bad]) > 0.98


def test_trees_learn_an_interaction_and_constant_labels():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 5))
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    trees = Q.fit_trees(x[:3000], y[:3000])
    assert np.mean((trees.score(x[3000:]) > 0.5) == y[3000:]) > 0.97
    assert Q.fit_trees(x, np.ones(4000)).score(x[:2]).min() > 0.99
    assert Q.fit_trees(x, np.zeros(4000)).score(x[:2]).max() < 0.01
    assert Q.fit_trees(x[:0], y[:0]).score(x[:2]).min() > 0.99


def test_odd_rows_are_scored_and_columns_stay(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (8, 0), (10, 1), (3, None), (None, 1), (77, 0)], "doc_id bigint, quality int")
    docs = odd_documents.withColumn("score", F.lit("own")).withColumn("k", F.lit(0))
    kept = Q.drop_low_quality(docs, labels, threshold=0.0)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert Q.drop_low_quality(docs, labels.limit(0)).count() == docs.count()
    assert Q.drop_low_quality(no_documents, labels).count() == 0


def test_rows_are_dropped_where_they_lie(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (8, 0)], "doc_id bigint, quality int")
    plan = Q.drop_low_quality(odd_documents, labels)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
