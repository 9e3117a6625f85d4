import corpus_pipeline


def test_stages_keep_what_they_should(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small_root)
        assert docs.columns == columns, name
        sizes.append(docs.count())
        assert 0.5 * sizes[-2] < sizes[-1] < sizes[-2], name
        assert docs.select("doc_id").distinct().count() == sizes[-1]


def test_result_is_a_sharded_mix(spark, small_root):
    placed = corpus_pipeline.run(spark, small_root).groupBy("shard").count().collect()
    assert len(placed) == corpus_pipeline.N_SHARDS
    assert max(r["count"] for r in placed) - min(r["count"] for r in placed) <= 1
