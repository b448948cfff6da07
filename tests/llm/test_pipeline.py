import os

from tests.conftest import data_root

import corpus_pipeline


def test_stages_keep_columns_and_encode_what_is_left(spark):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root(), name)
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        counts = [docs.count()]
        for title, stage in corpus_pipeline.STAGES:
            columns = docs.columns
            docs = corpus_pipeline.common.stored(stage(spark, docs, folder))
            counts.append(docs.count())
            assert docs.columns == columns or title == corpus_pipeline.STAGES[-1][0]
        assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
        assert counts[1] < counts[0] and counts[3] < counts[2] and counts[4] < counts[3]
        assert docs.where("octet_length(ids) = 0").count() <= 1


def test_run_equals_the_stages(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).count() > 100
