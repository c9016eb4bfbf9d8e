"""Register-log parsing, keys and the sales fact on small logs written here.

The register lines, stores, products and people below are made up for the tests.
"""

from datetime import datetime

import pytest
from tillroll.plans import retail

LOG_SCHEMA = "log_file string, line_no int, line string, received_at timestamp_ntz"
T0 = datetime(2025, 3, 9, 2, 30)

# Lane 3 of one store on one day.  Sale 14 opens with its promotion, voids one of its items and is
# paid by card; sale 15 has a card that no member holds.  The last four lines cannot be routed.
SAMPLE = [
    "3,CC,1,S0731,57,3,2025-03-08 07:45,,,,",
    "14,PP,SPRING,S0731,57,3,2025-03-08 11:20,,,,",
    "14,TT,1,P2,3.2,0,1,S0731,57,3,2025-03-08 11:20",
    "14,TT,2,P5,11,0,1,S0731,57,3,2025-03-08 11:20",
    "14,TT,3,P5,11,0,-1,S0731,57,3,2025-03-08 11:21",
    "14,TT,4,P2,3.2,0,1,S0731,57,3,2025-03-08 11:21",
    "14,LL,C0044,S0731,57,3,2025-03-08 11:22,,,,",
    "14,BB,CARD,****,6.4,S0731,57,3,2025-03-08 11:22,,",
    "15,LL,C9999,S0731,61,3,2025-03-08 11:30,,,,",
    "15,TT,1,P4,25,2.5,1,S0731,61,3,2025-03-08 11:31",
    "15,TT,2,P1,0.99,0,1,S0731,61,3,2025-03-08 11:31",
    "15,BB,CASH,30,4.01,S0731,61,3,2025-03-08 11:33,,",
    "   ",
    "15,tt,3,P1,1,0,1,S0731,61,3,2025-03-08 11:34",
    "15,TT,4,P1",
    "15,TT,5,P3,free,0,1,S0731,61,3,2025-03-08 11:35",
]


def log_frame(spark, lines, repeat_line=3):
    rows = [("pos/S0731/20250308.csv", i + 1, line, T0) for i, line in enumerate(lines)]
    rows.append(rows[repeat_line - 1])
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.fixture(scope="module")
def dims(spark):
    return {
        "stores": spark.createDataFrame([(31, "S0731", "Harbour", "Quay 9", "2021-06-01", None)],
                                        "store_id bigint, store_num string, city string, address string, "
                                        "open_date string, close_date string"),
        "products": spark.createDataFrame([(i, f"P{i}", "2024-11-01", None) for i in range(1, 6)],
                                          "product_id bigint, product_code string, add_dt string, remove_dt string"),
        "employees": spark.createDataFrame([(12, 57, "S0731", "Noor", "2022-02-01", "Cashier"),
                                            (15, 61, "S0731", "Ilse", "2023-08-15", "Trainee")],
                                           "employee_id bigint, employee_num int, store_num string, "
                                           "employee_name string, joining_date string, designation string"),
        "loyalty": spark.createDataFrame([(8, 310, "C0044", "2024-12-24", None)],
                                         "loyalty_member_num bigint, cust_num int, card_no string, "
                                         "joining_date string, points int"),
        "promotions": spark.createDataFrame([(6, "SPRING", "Early spring", "2025-02-01", "2025-02-28")],
                                            "promo_code_id int, promo_code string, description string, "
                                            "promo_start_date string, promo_end_date string"),
    }


def fact_rows(spark, dims, **options):
    fact = retail.sales_fact(log_frame(spark, SAMPLE), dims["stores"], dims["products"], dims["employees"],
                             dims["loyalty"], dims["promotions"], **options)
    return sorted(tuple(r) for r in fact.collect())


DAY = "2025-03-08"
FACT = [(2025030800031030014, 31, 2, 8, 6, 12, 6.4, 2, DAY), (2025030800031030014, 31, 5, 8, 6, 12, 22.0, 2, DAY),
        (2025030800031030015, 31, 1, None, None, 15, 0.99, 1, DAY), (2025030800031030015, 31, 4, None, None, 15, 25.0, 1, DAY)]


def test_sales_fact(spark, dims):
    """Voided items count in full; an unknown card leaves the sale without a member."""
    assert fact_rows(spark, dims) == FACT


def test_expired_promotion_keeps_the_sale(spark, dims):
    rows = fact_rows(spark, dims, trim=True, check_promo_end=True, decimal_amount=True)
    assert [r[:4] for r in rows] == [r[:4] for r in FACT] and all(r[4] is None for r in rows)


def test_till_day_report(spark):
    row = retail.till_day_report(log_frame(spark, SAMPLE)).collect()
    assert [tuple(map(str, r)) for r in row] == [(DAY, "S0731", "3", "2", "5", "43.39", "11.00", "25.99", "6.40", "-11.00")]


def test_route_and_rejects_cover_distinct_lines(spark):
    log = log_frame(spark, SAMPLE)
    routed = retail.route_records(log)
    rejects = retail.log_rejects(log)
    reasons = {r["line_no"]: r["reason"] for r in rejects.collect()}
    assert reasons == {13: "empty", 14: "unknown_code", 15: "field_count", 16: "bad_value"}
    events = 1  # the drawer line is well formed but not routed
    assert routed.count() + rejects.count() + events == log.dropDuplicates(["log_file", "line_no"]).count()
    codes = sorted(r[0] for r in routed.groupBy("trans_code").count().select("trans_code").collect())
    assert codes == ["BB", "LL", "PP", "TT"]


def test_sales_lines_and_payments(spark, dims):
    log = log_frame(spark, SAMPLE)
    lines = retail.sales_lines(log, dims["stores"])
    assert lines.count() == 6
    assert lines.where("add_flg = -1").count() == 1
    pay = retail.store_payments(log, dims["stores"]).collect()
    assert sorted((p.tender, p.field_a, p.field_b, p.city) for p in pay) == [
        ("CARD", "****", "6.4", "Harbour"), ("CASH", "30", "4.01", "Harbour")]


def test_new_product_codes_get_consecutive_ids(spark, dims):
    lines = SAMPLE + [f"20,TT,{i},{code},4,0,1,S0731,61,3,2025-03-08 15:0{i}" for i, code in enumerate(["NEWB", "NEWA", "NEWA"])]
    tagged, new = retail.assign_product_ids(log_frame(spark, lines), dims["products"])
    assert sorted(r.product_id for r in new.collect()) == [6, 7]
    by_code = {r.product_cd: r.product_id for r in tagged.where("is_new").collect()}
    assert len({by_code["NEWA"], by_code["NEWB"]}) == 2
    assert tagged.count() == tagged.select("log_file", "line_no").distinct().count()


def test_filter_record_types(spark):
    from tillroll.functions import pos

    log = log_frame(spark, SAMPLE)
    assert pos.filter_record_types(log, ["LL", "PP"]).count() == 3
    assert pos.filter_record_types(log, ["TT"]).count() == 9
    assert pos.filter_record_types(log, ["tt"]).count() == 1
