"""Ordered-sequence operators that stay parallel when one partition key is huge.

A plain ``Window.partitionBy(agent)`` puts all rows of an agent in one task; a
virtual queue holding a tenth of all calls would then be processed by a single
core. These operators split such busy partition keys further by a time bucket of
the leading order column, compute within (key, bucket), and stitch bucket borders
with a small per-(key, bucket) summary. All other keys are worked out in one piece,
and need no summary: with few rows in a bucket it would be about as large as the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factloom.fact import split_names

BUCKET = "_seq_bucket"
# A partition key with more rows than this is cut into time buckets.
BUSY_ROWS = 100_000
# So many keys at most are cut. Any further one holds less than that fraction of all rows.
MOST_BUSY = 1000


def bucket_of(df: DataFrame, column: str, seconds: int) -> Column:
    """Bucket number of the leading order column: fixed-width time or value ranges."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(seconds * 1_000_000))
    if isinstance(dtype, T.DateType):
        return F.floor(F.unix_date(c) / F.lit(max(1, seconds // 86400)))
    return F.floor(c / F.lit(seconds))


def busy_keys(df: DataFrame, parts: list[str]) -> list[int]:
    """Hashes of the partition keys with more than ``BUSY_ROWS`` rows.

    They are estimated in one pass without a shuffle. What is found decides how the work is dealt out, never its result.
    """
    top = df.select(F.xxhash64(*parts).alias("_key")).agg(F.expr(f"approx_top_k(_key, {MOST_BUSY})").alias("top")).first()["top"]
    return [t["item"] for t in top or () if t["count"] > BUSY_ROWS]


def _in_buckets(df: DataFrame, parts: list[str], column: str, seconds: int) -> tuple[DataFrame, Column]:
    """Add the partition key as one column, with its time bucket if it is busy; and tell which rows have one.

    As a struct it is equal to itself where parts are NULL, so rows that a window has dealt out
    by it meet their bucket's summary without being shuffled again.
    """
    busy = busy_keys(df, parts)
    # Without busy keys the planner sees that the summary is empty, and leaves it out.
    cut = F.xxhash64(*parts).isin(busy) if busy else F.lit(False)
    key = F.struct(*[F.col(c).alias(f"part{i}") for i, c in enumerate(parts)], F.when(cut, bucket_of(df, column, seconds)).alias("bucket"))
    return df.withColumn(BUCKET, key), cut


def _across_buckets(parts: list[str]):
    """The window over the buckets of each partition key, in ascending order."""
    return Window.partitionBy(*[F.col(BUCKET)[f"part{i}"] for i in range(len(parts))]).orderBy(F.col(BUCKET)["bucket"].asc_nulls_first())


def _order_cols(order_by) -> list[str]:
    return list(split_names(order_by))


def neighbours(df: DataFrame, partition_by, order_by, value: str, lead_alias: str | None = None,
               lag_alias: str | None = None, bucket_seconds: int = 3600) -> DataFrame:
    """Add the next (lead) and previous (lag) ``value`` in ascending ``order_by`` order per partition.

    Equivalent to ``lead/lag(value) over (partition by ... order by ...)`` when
    ``order_by`` is a total order within each partition; NULL order values sort first.
    """
    parts = list(split_names(partition_by))
    order = _order_cols(order_by)
    ordered = [F.col(c).asc_nulls_first() for c in order]
    d, cut = _in_buckets(df, parts, order[0], bucket_seconds)
    w_in = Window.partitionBy(BUCKET).orderBy(*ordered)
    d = d.withColumns({
        "_lead_in": F.lead(value).over(w_in), "_lag_in": F.lag(value).over(w_in),
        "_is_last": F.lead(F.lit(1)).over(w_in).isNull(),
        "_is_first": F.lag(F.lit(1)).over(w_in).isNull(),
    })
    rank = F.struct(*[F.col(c) for c in order])
    summary = d.where(cut).groupBy(BUCKET).agg(F.min_by(value, rank).alias("_first"), F.max_by(value, rank).alias("_last"))
    ws = _across_buckets(parts)
    summary = summary.select(BUCKET, F.lead("_first").over(ws).alias("_next_first"),
                             F.lag("_last").over(ws).alias("_prev_last"))
    j = d.join(summary.hint("merge"), BUCKET, "left")
    adds = {}
    if lead_alias:
        adds[lead_alias] = F.when(F.col("_is_last"), F.col("_next_first")).otherwise(F.col("_lead_in"))
    if lag_alias:
        adds[lag_alias] = F.when(F.col("_is_first"), F.col("_prev_last")).otherwise(F.col("_lag_in"))
    return j.select(*[F.col(c) for c in df.columns], *[v.alias(k) for k, v in adds.items()])


def running_totals(df: DataFrame, partition_by, order_by, values: dict[str, tuple[str, Column]],
                   bucket_seconds: int = 3600, frame: str = "rows",
                   range_key: str | None = None, include_current: bool = True) -> DataFrame:
    """Running aggregates from the start of each partition up to the current row.

    ``values`` maps an output name to ``("sum" | "max" | "min", column)``. With
    ``frame="rows"`` the current row closes the frame (``order_by`` must be a
    total order); with ``frame="range"`` rows equal in the numeric ``range_key``
    (which must be ascending with the buckets) are included, as a RANGE frame does.
    ``include_current=False`` (rows frame only) stops the frame at the previous row.
    """
    parts = list(split_names(partition_by))
    order = _order_cols(order_by)
    fns = {"sum": F.sum, "max": F.max, "min": F.min}
    d, cut = _in_buckets(df, parts, order[0], bucket_seconds)
    if frame == "range":
        w_in = (Window.partitionBy(BUCKET).orderBy(F.col(range_key))
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        w_in = (Window.partitionBy(BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order])
                .rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1))
    d = d.withColumns({f"_in_{k}": fns[fn](c).over(w_in) for k, (fn, c) in values.items()})
    summary = d.where(cut).groupBy(BUCKET).agg(
        *[fns[fn](c).alias(f"_b_{k}") for k, (fn, c) in values.items()])
    ws = _across_buckets(parts).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(BUCKET, *[fns[fn](f"_b_{k}").over(ws).alias(f"_pre_{k}") for k, (fn, _) in values.items()])
    j = d.join(summary.hint("merge"), BUCKET, "left")
    out = []
    for k, (fn, _) in values.items():
        pre, inb = F.col(f"_pre_{k}"), F.col(f"_in_{k}")
        if fn == "sum":
            out.append((F.coalesce(pre, F.lit(0)) + F.coalesce(inb, F.lit(0))).alias(k))
        else:
            # greatest/least skip NULLs, matching max/min over the combined frame
            out.append((F.greatest(pre, inb) if fn == "max" else F.least(pre, inb)).alias(k))
    return j.select(*[F.col(c) for c in df.columns], *out)


def ranks_and_totals(df: DataFrame, partition_by, order_by: list[Column], ties: list[Column], value: str,
                     rank: str, so_far: str, whole: str) -> DataFrame:
    """Rank the rows of each partition key and accumulate ``value`` along them, over many tasks for one key.

    Adds ``rank`` (with gaps, rows equal in ``order_by`` share one), ``so_far`` (the running sum of
    ``value``, rows in order of ``order_by`` and then ``ties``, which must leave no two rows equal) and
    ``whole`` (the sum over the key). All rows are sorted into ranges of about equal size, wherever
    keys begin and end; each range is ranked by itself, and the counts and sums of the ranges before
    it are added. NULLs come first.
    """
    parts = list(split_names(partition_by))
    columns = df.columns
    ordered = df.withColumns({"_order": F.struct(*order_by), "_tie": F.struct(*ties)})
    # Ranges are written down: which rows a range holds must not change between the two passes over them.
    ranges = (ordered.repartitionByRange(*parts, "_order", "_tie").withColumn("_range", F.spark_partition_id()).checkpoint())
    inside = Window.partitionBy("_range", *parts)
    along = inside.orderBy("_order", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranges.withColumns({"_rank": F.rank().over(inside.orderBy("_order")), "_sum": F.sum(value).over(along)})

    totals = ranges.groupBy(*parts, "_range").agg(F.count("*").alias("_n"), F.sum(value).alias("_total"), F.max("_order").alias("_last"))
    # Rows equal to the last ones of a range may have begun in it, and go on in the next ranges.
    lasting = ranges.join(totals.select(*parts, "_range", "_last"), [*parts, "_range"]).where("_order = _last").groupBy(*parts, "_range").agg(F.count("*").alias("_equal"))
    key = Window.partitionBy(*parts)
    before = key.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.join(lasting, [*parts, "_range"]).withColumns({
        "_before": F.coalesce(F.sum("_n").over(before), F.lit(0)), "_carried": F.coalesce(F.sum("_total").over(before), F.lit(0)), "_whole": F.sum("_total").over(key)})
    begun = F.min(F.col("_before") + F.col("_n") - F.col("_equal") + 1).over(Window.partitionBy(*parts, "_last"))
    totals = totals.withColumn("_begun", begun).withColumns({
        "_open": F.lag("_last").over(key.orderBy("_range")), "_open_rank": F.lag("_begun").over(key.orderBy("_range"))})
    joined = ranked.join(totals.drop("_n", "_total", "_last", "_equal"), [*parts, "_range"])
    return joined.select(*columns, F.when(F.col("_order") == F.col("_open"), F.col("_open_rank")).otherwise(F.col("_rank") + F.col("_before")).alias(rank),
                         (F.col("_sum") + F.col("_carried")).alias(so_far), F.col("_whole").alias(whole))
