"""Column functions: age bands, acceptance, pass status, tokenizers and web-log fields."""

import pytest
from pyspark.sql import functions as F

from tillroll.functions import bands, scores, weblog


def test_age_bands(spark):
    ages = spark.createDataFrame([(a,) for a in (0, 14, 15, 24, 25, 64, 65, -3, None)], "age int")
    got = [r[0] for r in ages.select(bands.age_group("age")).collect()]
    assert got == ["Senior", "Child", "Youth", "Youth", "Adult", "Adult", "Senior", "Senior", None]
    archived = [r[0] for r in ages.select(bands.age_group("age", "archived")).collect()]
    assert archived[1] == "Children"
    lower = [r[0] for r in ages.select(bands.age_group("age", "lower")).collect()]
    assert lower == ["child", "child", "youth", "youth", "adult", "adult", "senior", "", None]


def test_age_band_sql_function(spark):
    name = bands.register_age_group(spark, "standard", name="band_test")
    assert spark.sql(f"SELECT {name}(9), {name}(30), {name}(NULL)").first() == ("Child", "Adult", None)


@pytest.mark.parametrize("scores_list,min_each,min_avg,expected", [
    ([9.0, 4.0, 8.0], 5.0, 6.0, False),
    ([9.0, 4.0, 8.0], 4.0, 7.0, True),
    ([9.0, 4.0, 8.0], 3.0, None, None),
    ([9.0, 4.0, 8.0], 3.0, 7.1, False),
    ([], 3.0, 7.0, True),
    ([9.0, None], 3.0, 6.0, None),
    ([9.0, None, 1.0], 3.0, 6.0, False),
])
def test_accepted(spark, scores_list, min_each, min_avg, expected):
    df = spark.createDataFrame([(scores_list, min_each, min_avg)], "s array<double>, e double, a double")
    assert df.select(scores.accepted(F.col("s"), F.col("e"), F.col("a"))).first()[0] is expected


def test_has_passed_order_free(spark):
    rows = [("g1", 30.0), ("g1", 40.0), ("g2", 30.0), ("g2", None), ("g3", 5.0), ("g3", None),
            ("g4", None), ("g5", 20.0), ("g5", 22.0)]
    df = spark.createDataFrame(rows, "g string, s double").withColumn("e", F.lit(10.0)).withColumn("a", F.lit(25.0))
    status = {r.g: r.status for r in scores.has_passed(df, ["g"], "s", "e", "a").collect()}
    assert status == {"g1": "YES", "g2": "NULL", "g3": "NO", "g4": None, "g5": "NO"}
    skip = {r.g: r.status for r in scores.has_passed_skip_nulls(df, ["g"], "s", "e", "a").collect()}
    assert skip == {"g1": "YES", "g2": "YES", "g3": "NO", "g4": None, "g5": "NO"}
    reordered = {r.g: r.status for r in scores.has_passed(df.repartition(3).orderBy(F.rand(7)), ["g"], "s", "e", "a").collect()}
    assert reordered == status


def test_access_line_fields(spark):
    lines = spark.createDataFrame([
        ('h - u [01/Jul/2025:10:00:00 -0400] "GET /a HTTP/1.0" 200 12',),
        ('h - - [01/Jul/2025:10:00:00 +0000] "GET" 404 -',),
        ("not a log line",),
    ], "line string")
    fields = weblog.access_fields(F.col("line"))
    rows = lines.select(*[v.alias(k) for k, v in fields.items()]).collect()
    assert rows[0].ok and rows[0].user == "u" and rows[0].ts.hour == 14 and rows[0].bytes == 12
    assert rows[1].ok and rows[1].method is None and rows[1].bytes is None
    assert not rows[2].ok
    days = [r[0] for r in spark.createDataFrame([("x [01/Jul/2025:1",), ("[no colon",), ("a:b [c:d",)], "line string")
            .select(weblog.day_text(F.col("line"))).collect()]
    assert days == ["01/Jul/2025", None, "c"]


def test_agent_outcomes(spark):
    from tillroll.plans import agents

    # Made-up negotiation sessions.
    sessions = spark.createDataFrame(
        [("a", 3, "Yes"), ("a", 1, "no"), ("a", None, " YES "), ("b", 2, None)],
        "agent string, total_offers int, agreement string")
    got = {r.agent: (r.sessions, round(r.agreement_rate, 6), r.mean_offers)
           for r in agents.agent_outcomes(sessions).collect()}
    assert got == {"a": (3, round(2 / 3, 6), 2.0), "b": (1, 0.0, 2.0)}
