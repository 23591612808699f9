"""Analyses of calls, snapshots and holdings against their expected-result SQL."""

import bisect

import pytest
from pyspark.sql import functions as F

from factloom.operators.sequences import ranks_and_totals
from factloom.plans import contact_centre as cc


def test_ranks_over_ranges_with_many_ties(spark):
    """One key spread over many ranges, whose few values go on from range to range."""
    rows = spark.range(3000).selectExpr("id", "if(id % 10 = 0, 'b', 'a') as k", "cast(if(id % 3 = 0, null, floor(sqrt(id)) % 4) as int) as v")
    found = ranks_and_totals(rows.repartition(16), "k", [F.col("v")], [F.col("id")], "id", "r", "s", "w")
    plain = rows.selectExpr("*", "rank() over (partition by k order by v) as r", "sum(id) over (partition by k order by v, id rows unbounded preceding) as s",
                            "sum(id) over (partition by k) as w")
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))
