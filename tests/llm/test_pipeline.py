import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_columns_and_narrow_the_corpus(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = before = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.write_shared(stage(spark, docs, root), "stage")
        assert docs.schema == before.schema
        assert docs.join(before, "doc_id", "left_anti").isEmpty() and docs.count() <= before.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert pieces.select("doc_id").distinct().count() == docs.count() > 0
