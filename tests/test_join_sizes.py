"""What joins shuffle, repeat and send to every task."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from factloom.fact import Fact, FactSpec
from factloom.operators import sequences
from factloom.operators.blend_join import _same_day, _time_buckets, candidate_pairs
from factloom.operators.moments import bounded_range
from factloom.operators.sequences import neighbours
from factloom.sources.store import join_side

NEAR = ["s.who = t.who", "to_date(s.at) = to_date(t.start)", "s.at >= t.start - interval 120 seconds", "s.at <= t.end + interval 120 seconds"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sides(spark) -> tuple[Fact, Fact]:
    """Targets of a minute to two days, some across midnight, and sources every 25 minutes."""
    start = "timestamp '2025-01-01' + make_interval(0, 0, 0, 0, 0, cast(id * 37 as int))"
    t = spark.range(80).selectExpr("id", "cast(id % 2 as string) as who", f"{start} as start", f"{start} + make_interval(0, 0, 0, 0, 0, cast(pow(id % 8, 4) + 1 as int)) as end", "1L as run_id")
    s = spark.range(150).selectExpr("id", "cast(id % 2 as string) as who", "timestamp '2025-01-01' + make_interval(0, 0, 0, 0, 0, cast(id * 25 as int)) as at", "1L as run_id")
    return Fact(t, FactSpec.of("t", "id", "start")), Fact(s, FactSpec.of("s", "id", "at"))


def test_sources_of_a_range_match_are_not_sent_to_every_task(spark):
    target, source = _sides(spark)
    for full in (True, False):
        assert "BroadcastExchange" not in _plan(candidate_pairs(target, source, NEAR, run_id=1, full=full)[0])


def test_sources_of_the_same_day_are_not_repeated(spark):
    target, source = _sides(spark)
    bounds = bounded_range(NEAR)
    assert _time_buckets(target.df.alias("t"), source.df.alias("s"), bounds, _same_day(NEAR, bounds[0]))[1].count() == 150
    found = candidate_pairs(target, source, NEAR)[0].select("_t_id", "_s_id")
    expected = target.df.alias("t").join(source.df.alias("s"), F.expr(" and ".join(NEAR))).select("t.id", "s.id")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())) != []


def test_many_rows_are_not_sent_to_every_task(spark):
    few = spark.range(9)
    assert "BroadcastExchange" in _plan(spark.range(99).join(join_side(few, [{"rows": 9}]), "id", "left"))
    assert "BroadcastExchange" not in _plan(spark.range(99).join(join_side(few, [{"rows": 60_000}, {"rows": 60_000}]), "id", "left"))


def test_neighbours_shuffle_the_rows_once(spark):
    plan = _plan(neighbours(_sides(spark)[0].df, "who", "start, id", "start", lead_alias="following"))
    assert "BroadcastExchange" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_busy_keys_are_cut_into_time_buckets(spark, monkeypatch):
    """The other three exchanges deal out the summary of the buckets, which holds the busy key only."""
    monkeypatch.setattr(sequences, "BUSY_ROWS", 40)
    rows = spark.range(90).selectExpr("id", "if(id % 3 = 0, null, 'busy') as who", "timestamp_seconds(id * 977) as at", "cast(id % 5 as decimal(5,1)) as worth")
    assert len(sequences.busy_keys(rows, ["who"])) == 1
    near = neighbours(rows, "who", "at, id", "id", lead_alias="after", lag_alias="before")
    plan = _plan(near)
    assert "BroadcastExchange" not in plan
    assert plan.count("Exchange hashpartitioning") == 4
    totals = sequences.running_totals(rows, "who", "at, id", {"so_far": ("sum", F.col("worth")), "top": ("max", F.col("id"))})
    order = Window.partitionBy("who").orderBy("at", "id")
    assert sorted(near.collect(), key=str) == sorted(rows.select("*", F.lead("id").over(order).alias("after"), F.lag("id").over(order).alias("before")).collect(), key=str)
    along = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = rows.select("*", F.sum("worth").over(along).alias("so_far"), F.max("id").over(along).alias("top"))
    assert sorted(totals.collect(), key=str) == sorted(expected.collect(), key=str)
    monkeypatch.setattr(sequences, "BUSY_ROWS", 1000)
    assert sequences.running_totals(rows, "who", "at, id", {"so_far": ("sum", F.col("worth"))}).schema["so_far"] == totals.schema["so_far"]
