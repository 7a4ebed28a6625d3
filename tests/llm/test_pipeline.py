"""The whole pipeline on stored documents."""

import corpus_pipeline


def test_pipeline_keeps_its_promises(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, data_dir)
    assert out.columns == [*docs.columns, "shard", "shard_docs", "shard_bytes"]
    assert 0 < out.count() <= 2 * docs.count()
    assert out.select(*docs.columns).subtract(docs).count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), data_dir).count() == 0
