"""Last-touch revenue against its expected-result SQL and its known totals at this scale."""

from pyspark.sql import functions as F

from factloom.plans import touch_attribution as ta
from tests.compare import assert_same


def test_last_touch_revenue(spark, sf_dir, duck):
    out = ta.last_touch_revenue(spark, sf_dir)
    assert_same(out, duck, ta.LAST_TOUCH_REVENUE_SQL)
    totals = out.agg(F.count(F.lit(1)), F.sum("n_touches"), F.sum("n_purchases"), F.sum("revenue")).first()
    assert (totals[0], totals[1], totals[2], float(totals[3])) == (2619, 3988, 1135, 54323.16)


def test_a_repeated_event_counts_once_with_its_latest_record(spark, tmp_path):
    at = "2025-03-01 {}:00".format
    rows = [("c1", at("10:00"), "u1", "click", 0.0), ("v1", at("10:00"), "u1", "view", 0.0),
            ("p1", at("11:00"), "u9", "purchase", 99.0), ("p1", at("12:00"), "u1", "purchase", 5.0),
            ("p2", None, "u1", "purchase", 7.0), ("c2", None, "u1", "click", 0.0)]
    (spark.createDataFrame(rows, "event_id string, ts string, user_id string, event_type string, value double")
     .selectExpr("hash(event_id) as event_id", "cast(ts as timestamp) as ts", "hash(user_id) as user_id", "event_type", "value")
     .write.parquet(f"{tmp_path}/events.parquet"))
    found = ta.last_touch_revenue(spark, str(tmp_path)).collect()
    assert [(r.n_touches, r.n_purchases, float(r.revenue)) for r in found] == [(2, 1, 5.0)]
