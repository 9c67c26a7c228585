"""The corpus pipeline, stage by stage, over a small table folder."""

import corpus_pipeline
from clickshield.session import cut_lineage


def test_each_stage_works_on_what_the_last_one_kept(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, cut_lineage(stage(spark, docs, small), "stage")
        counts.append(docs.count())
        if name != "token files":
            assert docs.columns == columns
            assert docs.join(before, "doc_id", "left_anti").isEmpty()
    assert counts[0] >= counts[1] > counts[2] >= counts[3] > 100
    assert counts[5] == counts[4]
