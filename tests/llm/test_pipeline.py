from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_every_document(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
    assert packed.select("doc_id").distinct().count() > 100


def test_every_stage_but_the_last_returns_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(60), odd_dir).columns == docs.columns


def test_columns_of_the_caller_come_out_unchanged(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(60)
    own = {name: F.col("doc_id") for name in ("size", "source_size", "target", "taken", "score", "lang_pred", "_kept_id")}
    docs = docs.withColumns(own)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf_small)
        assert found.columns == docs.columns
        assert found.where(" or ".join(f"not {name} <=> doc_id" for name in own)).isEmpty() and not found.isEmpty()


def test_copies_of_documents_go_and_change_nothing_else(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("length(text) > 400")
    copies = docs.withColumn("doc_id", F.col("doc_id") + 1_000_000).withColumn("text", F.concat("text", F.lit(" end")))
    kept = [{r["doc_id"] for r in corpus_pipeline.drop_copies(spark, x, sf_small).collect()} for x in (docs, docs.union(copies))]
    assert kept[0] == kept[1] and max(kept[1]) < 1_000_000
