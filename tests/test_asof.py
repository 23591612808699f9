"""As-of matches, range matches and run windows are recognised from the recipe's own text."""

import random

import pytest

from factloom.fact import Fact, FactSpec
from factloom.operators.asof import as_of_rule
from factloom.operators.blend_join import BUCKET_SECONDS, blend_join
from factloom.operators.moments import bounded_range, comparisons, grouping_unit
from tests.compare import rows_of_duck, rows_of_spark


def test_comparisons_of_days_exclude_only_impossible_ones():
    day = 86400
    for text, source, target, possible in [
            ("s.a >= t.b", (5, 5), (6, 9), False), ("s.a >= t.b", (5, 6), (6, 9), True), ("t.b <= s.a", (5, 5), (6, 9), False),
            ("s.a <= t.b + interval 1 day", (7, 7), (6, 6), True), ("s.a <= t.b + interval 1 day", (8, 8), (6, 6), False),
            ("to_date(s.a) = to_date(t.b)", (7, 7), (6, 6), False), ("s.a >= t.b - interval 120 seconds", (5, 5), (6, 6), True)]:
        found, = comparisons([text])
        assert found.possible(source, target) is possible, text
    assert comparisons(["s.a + 1 = t.b", "abs(s.a) < t.b", "s.a between t.b and t.c"])[0].target.column == "b"
    assert comparisons(["s.a = t.b + interval 2 days"])[0].target.shift == 2 * day


def test_range_and_group_bounds():
    assert bounded_range(["s.k = t.k", "s.at between t.a and t.b"]) == ("s.at", "t.a", "t.b")
    assert bounded_range(["s.k = t.k", "s.at >= t.a"]) is None
    assert grouping_unit("to_date(time_call_start)") == ("time_call_start", "day")
    assert grouping_unit("trunc(to_date(x), 'quarter')") == ("x", "quarter")
    assert grouping_unit("case when x > y then x end") is None


def test_as_of_rule_needs_preferences_that_rank_targets_alike():
    conj = ["s.k = t.k", "s.at >= t.at"]
    assert as_of_rule(conj, ["t.at - s.at", "t.size"]) and as_of_rule(conj, ["t.size"])
    assert as_of_rule([*conj, "s.at <= t.at + interval 1 day"], ["t.at"])
    for c, p in [(conj, ["abs(s.at - t.at)"]), (conj, []), ([*conj, "s.x > 3"], ["t.at"]), (["s.at >= t.at"], ["t.at"]),
                 ([*conj, "s.at <= t.at + interval 1 day"], ["t.size"])]:
        assert as_of_rule(c, p) is None


@pytest.fixture(scope="module")
def sides(spark):
    rng = random.Random(4)
    t = [(i, rng.choice("ab") if i % 9 else None, 1_700_000_000 + rng.randrange(4_000_000), rng.choice([0, 300, 20_000, 3_000_000, 40 * 365 * 86400])) for i in range(300)]
    s = [(i, rng.choice("ab"), 1_700_000_000 + rng.randrange(4_000_000), i) for i in range(300)]
    tdf = spark.createDataFrame(t, "id int, k string, a long, n long").selectExpr("id", "k", "timestamp_seconds(a) as at", "timestamp_seconds(a + n) as until", "n", "1L as run_id")
    sdf = spark.createDataFrame(s, "id int, k string, a long, v int").selectExpr("id", "k", "timestamp_seconds(a) as at", "v", "1L as run_id")
    return tdf, sdf


def _duck(t, s):
    import duckdb
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    con.register("t", t.toPandas())
    con.register("s", s.toPandas())
    return con


def _blend(t, s, conj, prefs):
    patch, _ = blend_join(Fact(t, FactSpec.of("t", "id", "at")), Fact(s, FactSpec.of("s", "id", "at")), conj, prefs,
                          ["s.v"], "best", "collapse", [{"expression": "sum(v)", "alias": "v"}])
    return rows_of_spark(patch, ["id", "v"])


@pytest.mark.parametrize("conj,prefs,where,order", [
    (["s.k = t.k", "s.at >= t.at"], ["t.at - s.at"], "s.at >= t.at", "t.at desc"),
    (["s.k = t.k", "s.at > t.at"], ["t.n", "t.at"], "s.at > t.at", "t.n desc, t.at desc"),
    (["s.k = t.k", "s.at >= t.at", "s.at <= t.at + interval 3 hours"], ["t.at"], "s.at >= t.at and s.at <= t.at + interval 3 hours", "t.at desc"),
    # No as-of match, as the interval's end is another column: short, long and very long intervals meet all their sources.
    (["s.k = t.k", "s.at between t.at and t.until"], ["-t.n"], "s.at between t.at and t.until", "t.n"),
])
def test_blends_equal_those_of_all_pairs(sides, conj, prefs, where, order):
    assert BUCKET_SECONDS[-1] < 40 * 365 * 86400
    t, s = sides
    want = rows_of_duck(_duck(t, s), f"""select id, sum(v) as v from (
        select t.id, s.v from t join s on s.k = t.k and {where}
        qualify row_number() over (partition by s.id order by {order}, t.id desc, t.at desc) = 1) group by 1""", ["id", "v"])
    assert len(want) > 10 and _blend(t, s, conj, prefs) == want
