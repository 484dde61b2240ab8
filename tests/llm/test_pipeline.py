from __future__ import annotations

from collections import Counter

import corpus_pipeline
from compare import data_dir


def test_each_stage_works_on_what_the_last_one_kept(spark):
    folder = data_dir("sf0.01")
    docs = given = spark.read.parquet(f"{folder}/documents.parquet").cache()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = [Counter(r.doc_id for r in docs.collect())]
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, folder).cache()
        assert docs.schema.names == given.schema.names
        kept.append(Counter(r.doc_id for r in docs.collect()))
    good = [i for i in kept[0] if labels.get(i) == 1]
    assert sum(i in kept[1] for i in good) >= 0.99 * len(good)
    assert sum(i in kept[1] for i in kept[0] if labels.get(i) == 0) <= 0.05 * sum(q == 0 for q in labels.values())
    assert len(kept[0]) > len(kept[1]) > len(kept[2]) > len(kept[3]) >= len(kept[4])
    assert set(kept[3].values()) == {1} and max(kept[4].values()) == 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert Counter(r.doc_id for r in packed if r.start == 0) == kept[4]


def test_run_and_empty_folder(spark, odd_documents, workdir):
    odd_documents.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{workdir}/labels.parquet")
    assert corpus_pipeline.run(spark, workdir).count() > 0
