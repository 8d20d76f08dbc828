from pyspark.sql import functions as F

import corpus_pipeline
from carelens.sources.tables import read_table


def test_stages_return_documents_and_packing_covers_the_rest(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.keep(stage(spark, kept, sf001), "stage")
        assert kept.columns == docs.columns
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf001)
    assert 0 < kept.count() < docs.count()
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_language_stage_drops_gibberish_and_keeps_unlabelled_texts(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text", "lang")
    # Made-up rows: random letters, digits only, and no text.
    odd = spark.createDataFrame([(-1, "xqzvk wjxq zzkq pfwq xkcd vvbq jjqx", None), (-2, "12 34 !", None), (-3, None, None)], "doc_id long, text string, lang string")
    left = lambda rows: {r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, rows, sf001).select("doc_id").collect()}
    lettered = {r.doc_id for r in docs.where(F.col("text").rlike(r"\p{L}")).collect()}
    assert left(docs.union(odd)) == lettered
    assert left(docs.withColumn("lang", F.lit(None).cast("string")).union(odd)) == lettered | {-1}


def test_stages_take_odd_and_empty_tables(spark, sf001, odd):
    docs = read_table(spark, sf001, "documents")
    # Made-up rows: repeated, without id, without text, and a clashing extra column.
    first = docs.where("text is not null").orderBy("doc_id").limit(1)
    rows = docs.limit(50).union(first).union(first).union(first.withColumn("doc_id", F.lit(None).cast("long"))).union(
        first.withColumn("text", F.lit(None).cast("string"))).withColumn("score", F.lit("clash"))
    for table in (rows, rows.limit(0), read_table(spark, odd, "documents")):
        kept = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = corpus_pipeline.keep(stage(spark, kept, sf001), "stage")
            assert kept.columns == table.columns
        assert corpus_pipeline.pack(spark, kept, sf001).select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()
