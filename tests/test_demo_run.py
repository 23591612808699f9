"""The ten-call demonstration run: every blend and the daily rollup on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from factloom.plans import contact_centre as cc
from factloom.plans.recipes import RunContext, fact_report
from factloom.session import fresh_folder
from factloom.sources.raw import RAW_SCHEMAS, RawTables
from factloom.sources.store import FactStore

T0 = 1600000000
CALLS = [  # call number, agent, start offset, duration, disposition offset, code
    (1, "alice", 0, 45, 40, "k"), (2, "alice", 100, 45, 150, "k"), (3, "alice", 200, 35, 210, "m"),
    (4, "bob", 0, 30, 20, "a"), (5, "bob", 50, 90, 40, "k"), (6, "bob", 250, 30, 270, "k"),
    (7, "charlie", 10, 60, 40, "k"), (8, "charlie", 90, 30, 120, "m"), (9, "charlie", 150, 60, 200, "a"),
    (10, "alice", 100000, 60, 100020, "k"),
]
OUTCOMES = [("c1", "2020-09-14", "100"), ("c1", "2020-09-15", "10"), ("c2", "2020-09-15", "200"),
            ("c6", "2020-09-15", "100"), ("c7", "2020-09-17", "100")]
CRM = [("c1", "2020-09-10", "premium", 500), ("c2", "2020-08-10", "gold", 310), ("c2", "2020-09-10", "gold", 300),
       ("c4", "2020-07-10", "silver", 400), ("c4", "2020-09-10", "silver", 500), ("c5", "2020-09-10", "gold", 500),
       ("c6", "2020-09-10", "premium", 500), ("c7", "2020-09-01", "silver", 100),
       ("c8", "2020-09-01", "silver", 100), ("c9", "2020-09-01", "silver", 100)]
LOADED = dt.datetime(2020, 9, 20)

# Enriched calls: minutes, previous and next start offsets, credited code, disposition offset, outcome sum.
EXPECTED = {
    1: (0, None, 100, "k", 40, 110), 2: (0, 0, 200, "k", 150, 200), 3: (0, 100, 100000, "m", 210, None),
    4: (0, None, 50, "a", 20, None), 5: (1, 0, 250, "k", 40, None), 6: (0, 50, None, "k", 270, 100),
    7: (1, None, 90, "k", 40, 100), 8: (0, 10, 150, "m", 120, None), 9: (1, 90, None, "a", 200, None),
    10: (1, 200, None, "k", 100020, None),
}
AGENT_CALLS = {("alice", dt.date(2020, 9, 13)): (2, 1, 0, 3), ("alice", dt.date(2020, 9, 14)): (1, 0, 0, 1),
               ("bob", dt.date(2020, 9, 13)): (2, 0, 1, 3), ("charlie", dt.date(2020, 9, 13)): (1, 1, 1, 3)}


def _tables(spark):
    calls = spark.createDataFrame([(f"{n:08d}", T0 + off, dur, f"c{n}", agent, LOADED)
                                   for n, agent, off, dur, _, _ in CALLS], RAW_SCHEMAS["calltable"])
    disp = spark.createDataFrame([(T0 + d, f"c{n}", agent, code, LOADED) for n, agent, _, _, d, code in CALLS],
                                 RAW_SCHEMAS["calldispositions"])
    outc = spark.createDataFrame([(dt.date.fromisoformat(d), c, v, LOADED) for c, d, v in OUTCOMES],
                                 RAW_SCHEMAS["outcomes"])
    crm = spark.createDataFrame([(dt.date.fromisoformat(d), c, t, v) for c, d, t, v in CRM],
                                "data_date date, customer_id string, customer_cat_attrib string, "
                                "customer_num_attrib int").withColumn(
        "customer_num_attrib", F.col("customer_num_attrib").cast("decimal(38,10)"))
    return RawTables(spark, "unused", {"calltable": calls, "calldispositions": disp, "outcomes": outc, "crm": crm})


def _offset(ts):
    return None if ts is None else int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) - T0


def test_demo_run(spark):
    ctx = RunContext(FactStore(spark, fresh_folder(spark, "demo")), _tables(spark), 1, "2020-01-01", "2021-01-01")
    enriched = cc.enriched_calls(ctx).df
    got = {}
    for r in enriched.collect():
        flags = {"k": r["flg_k_disp_made"], "m": r["flg_m_disp_made"], "a": r["flg_a_disp_made"]}
        code = [c for c, v in flags.items() if v == 1]
        assert sum(flags.values()) == 1 and r["time_first_disposition_made"] == r["time_last_disposition_made"]
        got[int(r["call_id"])] = (r["num_duration_minutes"], _offset(r["time_agent_prev_call"]),
                                  _offset(r["time_agent_next_call"]), code[0],
                                  _offset(r["time_first_disposition_made"]),
                                  None if r["sum_outcome_amount"] is None else int(r["sum_outcome_amount"]))
    assert got == EXPECTED
    rolled = cc.step(ctx, cc.ROLLUP_AGENT).df.collect()
    assert {(r["agent_id"], r["date_call"]): (r["flg_k_disp_made"], r["flg_m_disp_made"], r["flg_a_disp_made"],
                                              r["cnt_calls"]) for r in rolled} == AGENT_CALLS
    report = fact_report(ctx.store, ["calls", "dispositions", "outcomes", "crm", "agent_calls"]).collect()
    assert {r["fact_id"]: r["record_count"] for r in report} == {
        "calls": 10, "dispositions": 10, "outcomes": 5, "crm": 10, "agent_calls": 4}


def test_rerun_with_same_inputs_changes_nothing(spark):
    ctx = RunContext(FactStore(spark, fresh_folder(spark, "demo-twice")), _tables(spark), 1)
    first = cc.enriched_calls(ctx).df.collect()
    second = cc.enriched_calls(ctx).df.collect()
    assert sorted(first, key=lambda r: r["call_id"]) == sorted(second, key=lambda r: r["call_id"])
