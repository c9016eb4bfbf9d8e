"""The whole pipeline on small tables: each stage only drops documents, and the last one mixes them."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_every_stage_decides_on_what_came_before(spark, tmp_path):
    """Made-up documents: two languages, copies, one benchmark passage, NULL and numerals."""
    passage = prose(900, 40)
    texts = [prose(i, 60, "abcdefg" if i % 2 else "hijklmn") for i in range(120)]
    texts += [texts[3], texts[3], f"{prose(901, 30)} {passage} {prose(902, 30)}", None, "12 34 56", "a b"]
    docs = documents(spark, texts, lang=lambda i: ("xx", "yy")[i % 2] if i < 120 else None)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, ids = docs, set(range(len(texts)))
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, kept, str(tmp_path)).checkpoint()
        if name != "source mixing":
            assert after.columns == docs.columns
        left = {r.doc_id for r in after.select("doc_id").collect()}
        assert left <= ids, name
        kept, ids = after, left
    assert not ids & {120, 121, 122, 123, 124, 125}
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.select("doc_id").collect()} == ids
    assert result.agg(F.count_distinct("doc_id")).first()[0] == result.count() > 50
