"""Operator semantics on small rows built here, including odd rows (NULLs, ties, repeats)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factloom.fact import Fact, FactSpec, KeyViolation
from factloom.operators.blend_join import AmbiguousMatch, blend_join
from factloom.operators.blend_window import blend_window
from factloom.operators.coarsen import coarsen, one_hot_name
from factloom.operators.collect import collect_fact
from factloom.operators.dedupe import deduplicate
from factloom.operators.expressions import filter_date_window
from factloom.operators.rollup import chop_rollup
from factloom.operators.union import collect_union
from factloom.session import fresh_folder
from factloom.sources.store import FactStore

D = dt.date(2024, 1, 1)


def _store(spark):
    return FactStore(spark, fresh_folder(spark, "op-test"))


# -- join modes ----------------------------------------------------------------------
@pytest.fixture()
def join_sides(spark):
    t = spark.createDataFrame([("T1", "a", 10), ("T2", "a", 20), ("T3", "b", 10), ("T4", "c", 10),
                               ("T5", "a", 18)], "id string, k string, at int")
    s = spark.createDataFrame([("S1", "a", 15, 5), ("S2", "a", 25, 7), ("S3", "a", 30, 9),
                               ("S4", "b", 12, None), ("S5", "b", 5, 3)], "id string, k string, at int, v int")
    t = t.withColumn("run_id", F.lit(1).cast("bigint"))
    s = s.withColumn("run_id", F.lit(1).cast("bigint"))
    return Fact(t, FactSpec.of("t", "id", "at")), Fact(s, FactSpec.of("s", "id", "at"))


EXPECTED_MODES = {
    ("all", "collapse"): {"T1": 21, "T2": 16, "T3": None, "T5": 16},
    ("all", "collapse_any"): {"T1": 9, "T2": 9, "T3": None, "T5": 9},
    ("all", "best"): {"T1": 5, "T2": 7, "T3": None, "T5": 7},
    ("best", "collapse"): {"T1": 5, "T2": 16, "T3": None},
    ("best", "collapse_any"): {"T1": 5, "T2": 9, "T3": None},
    ("best", "best"): {"T1": 5, "T2": 7, "T3": None},
}


@pytest.mark.parametrize("mapping,at_target", list(EXPECTED_MODES))
def test_join_modes(join_sides, mapping, at_target):
    t, s = join_sides
    patch, cols = blend_join(t, s, ["s.k = t.k", "s.at >= t.at"], ["t.at - s.at"], ["s.v"], mapping, at_target,
                             [{"expression": "sum(v)", "alias": "v"}])
    got = {r["id"]: r["v"] for r in patch.collect()}
    assert got == EXPECTED_MODES[(mapping, at_target)]


@pytest.mark.parametrize("mapping", ["all", "best"])
def test_one_to_one_fails_on_two_sources(join_sides, mapping):
    t, s = join_sides
    with pytest.raises(AmbiguousMatch):
        blend_join(t, s, ["s.k = t.k", "s.at >= t.at"], ["t.at - s.at"], ["s.v"], mapping, None)


def test_unknown_mode_rejected(join_sides):
    t, s = join_sides
    with pytest.raises(ValueError):
        blend_join(t, s, ["s.k = t.k"], ["t.at - s.at"], ["s.v"], "nearest", "collapse_any")


def test_best_source_carries_maximum_scores(spark):
    """Both sources go to X; SA carries its best scores (1, 9) over all its candidates and wins X."""
    t = spark.createDataFrame([("X", 1), ("Y", 1)], "name string, at int").withColumn("run_id", F.lit(1))
    s = spark.createDataFrame([("SA", 1, 1, 0, 0, 9, 100), ("SB", 1, 1, 5, None, None, 200)],
                              "id string, at int, p1x int, p2x int, p1y int, p2y int, v int").withColumn(
        "run_id", F.lit(1))
    target, source = Fact(t, FactSpec.of("t", "name", "at")), Fact(s, FactSpec.of("s", "id", "at"))
    prefs = ["case when t.name = 'X' then s.p1x else s.p1y end", "case when t.name = 'X' then s.p2x else s.p2y end"]
    patch, _ = blend_join(target, source, ["not (s.id = 'SB' and t.name = 'Y')"], prefs, ["s.v"], "best", "best")
    assert {r["name"]: r["v"] for r in patch.collect()} == {"X": 100}


# -- dedupe, one-hot, window, date window ---------------------------------------------------
@pytest.mark.parametrize("preference,expected", [
    ("arbitrary", (9, "z", 2)), ("p", (9, "a", 1)), ("p desc", (None, "m", None))])
def test_dedupe_preferences(spark, preference, expected):
    df = spark.createDataFrame([("k", 7, 1, "z", 2), ("k", 7, 9, "a", 1), ("k", 7, None, "m", None)],
                               "call_id string, id int, a int, b string, p int")
    out = deduplicate(df, "call_id", preference).collect()
    assert len(out) == 1 and (out[0]["a"], out[0]["b"], out[0]["p"]) == expected
    assert out[0]["id"] == 7


def test_one_hot_flags(spark):
    df = spark.createDataFrame([("e1", "A-b"), ("e1", "A-b"), ("e2", "a-b"), ("e2", "x y")], "e string, c string")
    out = coarsen(df, "e", [{"apply": "unpivot", "cat_column": "c", "val_list": ["A-b", "x y", "zz"],
                             "alias_prefix": "f_"}])
    got = {r["e"]: (r["f_a_b"], r["f_x_y"], r["f_zz"]) for r in out.collect()}
    assert got == {"e1": (1, 0, 0), "e2": (0, 1, 0)}
    assert one_hot_name("p_", "Gold Tier/2") == "p_gold_tier_2"


def test_date_window_is_half_open(spark):
    rows = [(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 31, 23, 59, 59, 999999),),
            (dt.datetime(2024, 2, 1),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp")
    assert filter_date_window(df, "ts", "2024-01-01", "2024-02-01").count() == 2


def test_window_default_applies_to_null_results(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 2, None), ("a", 3, 3)], "k string, o int, v int").withColumn(
        "run_id", F.lit(1))
    fact = Fact(df, FactSpec.of("f", "k", "o"))
    out = blend_window(fact, [{"expression": "lag(v) over (partition by k order by o)", "alias": "prev_v",
                               "data_type": "int", "ifnull": "-1"}])
    assert [r["prev_v"] for r in out.df.orderBy("o").collect()] == [-1, 1, -1]


def test_structured_neighbours_match_plain_window(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("q", f"c{i:03d}", base + dt.timedelta(seconds=1000 * (i // 2))) for i in range(40)]
    rows += [("z", "c999", base), (None, "c998", base)]
    df = spark.createDataFrame(rows, "agent string, call_id string, ts timestamp").withColumn("run_id", F.lit(1))
    fact = Fact(df, FactSpec.of("f", "call_id", "ts"))
    out = blend_window(fact, [
        {"function": "lead", "expression": "ts", "partition_by": "agent", "order_by": "ts, call_id",
         "alias": "nxt", "bucket_seconds": 3600},
        {"expression": "unix_seconds(lead(ts) over (partition by agent order by ts, call_id)) - unix_seconds(LAG(ts) OVER (PARTITION BY agent ORDER BY ts,call_id))",
         "alias": "apart"}])
    plain = df.selectExpr("*", "lead(ts) over (partition by agent order by ts, call_id) as want", "lag(ts) over (partition by agent order by ts, call_id) as before")
    joined = out.df.join(plain.select("call_id", "want", "before"), "call_id")
    assert joined.where("not (nxt <=> want) or not (apart <=> unix_seconds(want) - unix_seconds(before))").count() == 0
    assert joined.count() == len(rows)


# -- store: upsert, key checks, patches, double credit ------------------------------------
def test_upsert_replaces_whole_rows(spark):
    store = _store(spark)
    spec = FactSpec.of("f", "key", "d")
    first = spark.createDataFrame([("k1", D, 1, 7), ("k2", D, 2, 8)], "key string, d date, v int, enriched int")
    store.upsert(Fact(first, spec, unique_on=("key",)), 1)
    second = spark.createDataFrame([("k1", D, 5), ("k3", D, 6)], "key string, d date, v int")
    out = store.upsert(Fact(second, spec, unique_on=("key",)), 2).df
    got = sorted((r["key"], r["v"], r["enriched"], r["run_id"]) for r in out.collect())
    assert got == [("k1", 5, None, 2), ("k2", 2, 8, 1), ("k3", 6, None, 2)]


def test_repeated_or_null_key_fails_before_writing(spark):
    store = _store(spark)
    spec = FactSpec.of("f", "key", "d")
    dup = spark.createDataFrame([("k1", D, 1), ("k1", D, 2)], "key string, d date, v int")
    with pytest.raises(KeyViolation):
        store.upsert(Fact(dup, spec), 1)
    assert not store.exists("f")
    nul = spark.createDataFrame([(None, D, 1)], "key string, d date, v int")
    with pytest.raises(KeyViolation):
        store.upsert(Fact(nul, spec, unique_on=("key",)), 1)


def test_double_credit_across_runs(spark):
    """Run 2 blends only targets matching its new source, and credits the old source again."""
    store = _store(spark)
    tspec, sspec = FactSpec.of("t", "id", "d"), FactSpec.of("s", "id", "d")
    t = spark.createDataFrame([("T1", "a", 10), ("T2", "a", 20)], "id string, k string, at int").withColumn(
        "d", F.lit(D))
    store.upsert(Fact(t, tspec, unique_on=("id",)), 1)
    ing = dict(conjunctions=["s.k = t.k", "s.at >= t.at"], match_preferences=["t.at - s.at"],
               matched_expressions=["s.v"], from_source_to_target_mapping="best",
               at_target_choose_sources="collapse", target_collapse_aggregations=[{"expression": "sum(v)",
                                                                                    "alias": "v"}])
    for run, rows in ((1, [("S2", "a", 25, 7)]), (2, [("S1", "a", 15, 5)])):
        src = spark.createDataFrame(rows, "id string, k string, at int, v int").withColumn("d", F.lit(D))
        store.upsert(Fact(src, sspec, unique_on=("id",)), run)
        patch, cols = blend_join(store.read("t"), store.read("s"), run_id=run, full=False, **ing)
        store.patch("t", patch, cols, run)
    got = {r["id"]: (r["v"], r["run_id"]) for r in store.read("t").df.collect()}
    assert got == {"T1": (12, 2), "T2": (7, 1)}


def test_incremental_rollup_keeps_groups_failing_having(spark):
    store = _store(spark)
    src_spec = FactSpec.of("src", "row", "d")
    roll_spec = FactSpec.of("roll", "e", "day")
    batches = {1: [("r1", "a", 5), ("r2", "b", 4)], 2: [("r3", "a", 2), ("r4", "b", -3), ("r5", None, 9)]}
    for run, rows in batches.items():
        df = spark.createDataFrame([(r, e, D, v) for r, e, v in rows], "row string, e string, d date, v int")
        src = store.upsert(Fact(df, src_spec, unique_on=("row",)), run)
        fact = chop_rollup(src, roll_spec, "e", "d", "day", [{"expression": "sum(v)", "alias": "v"}],
                           having_filter=[{"filter_expression": "sum(v) > 3"}], run_id=run)
        store.upsert(fact, run)
    got = {r["e"]: (r["v"], r["run_id"]) for r in store.read("roll").df.collect()}
    assert got == {"a": (7, 2), "b": (4, 1)}


def test_union_by_position_with_dedupe(spark):
    a = spark.createDataFrame([("k1", 1, 1), ("k2", 2, 2)], "key string, v int, run_id bigint").withColumn("d", F.lit(D))
    b = spark.createDataFrame([("k2", 7, 2), ("k3", 3, 2)], "key string, w int, run_id bigint").withColumn("d", F.lit(D))
    spec = FactSpec.of("u", "key", "d")
    fact = collect_union([(a, ["key", "d", "v"]), (b, ["key", "d", "w"])], spec,
                         deduplicate_spec={"grouping_key": "key, d", "preference": "arbitrary"}, run_id=2)
    assert sorted((r["key"], r["v"]) for r in fact.df.collect()) == [("k2", 7), ("k3", 3)]
    plain = collect_union([(a, ["key", "d", "v"]), (b, ["key", "d", "w"])], spec, run_id=2)
    with pytest.raises(KeyViolation):
        _store(spark).upsert(plain, 2)


def test_collect_fact_drops_unlisted_columns_and_normalises(spark):
    raw = spark.createDataFrame([(1, True, 1.5, " x "), (1, False, 2.25, "y")], "id int, b boolean, f double, s string")
    fact = collect_fact(raw, FactSpec.of("c", "id", "d"), ["id", "b", "f", ("trim(s)", "s"), ("date'2024-01-01'", "d")],
                        deduplication={"grouping_key": "id", "preference": "arbitrary"})
    row = fact.df.collect()[0]
    assert fact.df.columns == ["id", "b", "f", "s", "d"]
    assert row["b"] == 1 and float(row["f"]) == 2.25 and row["s"] == "y"


def test_upsert_keeps_stored_types_and_row_ids(spark):
    store, spec = _store(spark), FactSpec.of("f", "key", "d")
    rows = lambda values, kind, day: spark.createDataFrame([(k, dt.date(2024, 1, day), v) for k, v in values], f"key string, d date, v {kind}")
    store.upsert(Fact(rows([("a", 1), ("b", 2)], "int", 1), spec, unique_on=("key",)), 1, row_ids=True)
    store.upsert(Fact(rows([("b", 3)], "bigint", 1), spec, unique_on=("key",)), 2)
    stored = store.upsert(Fact(rows([("c", 4)], "bigint", 2), spec), 3).df
    assert dict(stored.dtypes)["v"] == "int"
    got = {r["key"]: r for r in stored.collect()}
    assert {k: r["v"] for k, r in got.items()} == {"a": 1, "b": 3, "c": 4}
    assert len({r["row_id"] for r in got.values()} - {None}) == 3
    with pytest.raises(Exception, match="(?i)overflow"):
        store.upsert(Fact(rows([("a", 1 << 40)], "bigint", 1), spec, unique_on=("key",)), 4)
    assert {r["key"]: r["v"] for r in store.read("f").df.collect()} == {"a": 1, "b": 3, "c": 4}


def test_collect_without_a_window_keeps_every_dated_row(spark):
    raw = spark.createDataFrame([(1, 5_680_281_600), (2, -3_000_000_000), (3, None), (4, 1_700_000_000)], "id int, at bigint")
    collect = lambda **window: {r["id"] for r in collect_fact(
        raw, FactSpec.of("c", "id", "t"), ["id", {"expression": "timestamp_seconds(at)", "alias": "t"}],
        incremental_update_on="t", **window).df.collect()}
    assert collect() == {1, 2, 4}
    assert collect(start="2023-01-01") == {1, 4} and collect(end="2023-01-01") == {2}
