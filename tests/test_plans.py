"""Plan properties: native expressions only, pruned scans, and results independent of partitioning."""

import contextlib
import io
from tillroll.plans import retail, tags


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue()


def test_fact_reads_only_needed_columns(spark, tables):
    plan = plan_text(retail.sales_fact(*(retail._dims(spark, tables)[t] for t in (
        "pos_log", "stores", "products", "employees", "loyalty_members", "promotions"))))
    assert "ReadSchema: struct<log_file:string,line_no:int,line:string,received_at:timestamp_ntz>" in plan
    assert "ReadSchema: struct<store_id:bigint,store_num:string>" in plan
    assert "EvalPython" not in plan


def test_results_do_not_depend_on_partitioning(spark, tables):
    d = retail._dims(spark, tables)
    args = [d[t] for t in ("stores", "products", "employees", "loyalty_members", "promotions")]
    one = retail.sales_fact(d["pos_log"].coalesce(1), *args)
    many = retail.sales_fact(d["pos_log"].repartition(13), *args)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    words = tags.word_count(spark.read.parquet(f"{tables}/movie_tags.parquet").repartition(7), "tag", "word")
    same = tags.word_count(spark.read.parquet(f"{tables}/movie_tags.parquet"), "tag", "word")
    assert words.exceptAll(same).count() == 0 and same.exceptAll(words).count() == 0
