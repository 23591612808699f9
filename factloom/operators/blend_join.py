"""blend_join: attribute source rows to target rows and compute columns for the targets.

Pipeline, with ``s`` the source fact and ``t`` the target:

1. affected targets: targets matching at least one source row of this run;
2. candidate pairs: affected targets with sources of every run, on the conjunctions;
3. scores (larger wins, NULL beats any value, ties go to the larger key);
4. source to target: ``best`` credits each source to its single best target,
   anything else (``all``) keeps every pair;
5. at target: ``collapse`` (user aggregates), ``collapse_any`` (maximum of each
   carried column), ``best`` (all values of the top source) or ``one_to_one``
   (no reduction; a target with two sources fails the blend).

The result is a patch keyed by the target key; :meth:`FactStore.patch` writes
it onto the stored target, so the target's row count never changes.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.fact import RUN_ID, Fact
from factloom.functions.scalar import as_expr
from factloom.operators.asof import AsOfRule, as_of_rule, latest_targets
from factloom.operators.expressions import named
from factloom.operators.moments import bounded_range, comparisons

MAPPINGS = ("best", "all")
AT_TARGET = ("collapse", "collapse_any", "best", "one_to_one")


class AmbiguousMatch(ValueError):
    """A one-to-one blend found a target with two or more sources."""


def _and(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def rank_struct(scores: list[str], keys: list[str]) -> Column:
    """Rank struct: each score with NULL beating any value, then the larger key."""
    parts = []
    for p in scores:
        parts += [F.col(p).isNull(), F.col(p)]
    return F.struct(*parts, *[F.col(k) for k in keys])


# Widths of the time buckets of a range match, in seconds, and the most buckets that an interval takes.
BUCKET_SECONDS = tuple(900 * 16**level for level in range(5))
MOST_BUCKETS = 16
# The only width where both times have to lie on the same day.
SAME_DAY_SECONDS = 5400


def _same_day(conjunctions, source_time: str) -> str | None:
    """The target's day that the source time has to lie on, if the predicates name one."""
    return next((c.target.text for c in comparisons(conjunctions) if c.op == "=" and c.source.whole_day and c.target.whole_day
                 and not c.source.shift and not c.target.shift and source_time.lower() == f"s.{c.source.column}".lower()), None)


def _time_buckets(t: DataFrame, s: DataFrame, bounds: tuple[str, str, str], day: str | None = None) -> tuple[DataFrame, DataFrame, Column]:
    """Add an equality on a time bucket to a bounded range match.

    Each target's interval is cut by buckets that suit its length: the narrowest of which it takes
    no more than ``MOST_BUCKETS``. A source is in one bucket of each width, so every matching pair
    meets exactly once, and what is compared in a bucket is near in time, whatever the lengths are.
    Where sources have to lie on the target's ``day``, intervals are cut to it and one width does for
    all, so that no source is repeated. The sources are never sent whole to every task: the planner
    judges them by their compressed files, which are many times smaller than these rows.
    """
    source_time, target_from, target_to = bounds
    low, high = (F.unix_seconds(as_expr(e).cast("timestamp")) for e in (target_from, target_to))
    if day:
        low = F.greatest(low, F.unix_seconds(as_expr(day).cast("timestamp")))
        high = F.least(high, F.unix_seconds(F.date_add(as_expr(day), 1).cast("timestamp")) - 1)
        widths, width = (SAME_DAY_SECONDS,), F.lit(SAME_DAY_SECONDS).cast("bigint")
    else:
        widths = (*BUCKET_SECONDS, 0)
        width = reduce(lambda wider, w: F.when(high - low <= MOST_BUCKETS * w, F.lit(w)).otherwise(wider),
                       reversed(BUCKET_SECONDS), F.lit(0)).cast("bigint")
    cut = F.when(F.col("_width") == 0, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.sequence(F.floor(F.col("_low") / F.col("_width")), F.floor(F.col("_high") / F.col("_width"))))
    t = (t.select("t.*", width.alias("_width"), low.alias("_low"), high.alias("_high")).where("_low <= _high")
         .withColumn("_bucket", F.explode(cut)).drop("_low", "_high").alias("t"))
    at = F.unix_seconds(as_expr(source_time).cast("timestamp"))
    places = [F.struct(F.lit(w).cast("bigint").alias("_width"), (F.floor(at / w) if w else F.lit(0).cast("bigint")).alias("_bucket")) for w in widths]
    s = s.select("s.*", F.explode(F.array(*places)).alias("_place")).select("*", "_place.*").drop("_place").hint("merge").alias("s")
    return t, s, (F.col("t._width") == F.col("s._width")) & (F.col("t._bucket") == F.col("s._bucket"))


def candidate_pairs(target: Fact, source: Fact, conjunctions, match_preferences=(),
                    matched_expressions=(), run_id: int | None = None, full: bool = True):
    """Scored candidate pairs: hidden target and source keys, scores, carried values.

    Where the predicates keep a source time between two times of the target, only rows near in time meet.
    Returns ``(pairs, target_key_cols, source_key_cols, score_cols, value_cols)``.
    """
    t, s = target.df, source.df
    t_keys = [f"_t_{k}" for k in target.key]
    s_keys = [f"_s_{k}" for k in source.key]
    tb, sb = t.alias("t"), s.alias("s")
    extra: list[Column] = []
    if bounds := bounded_range(conjunctions):
        tb, sb, bucket_eq = _time_buckets(tb, sb, bounds, _same_day(conjunctions, bounds[0]))
        extra.append(bucket_eq)
    cond = _and([as_expr(c) for c in conjunctions] + extra)
    if not full and run_id is not None:
        delta = sb.where(F.col(f"s.{RUN_ID}") == F.lit(int(run_id)))
        affected = (tb.join(delta, cond, "left_semi")
                    .select(*[F.col(k).alias(tk) for k, tk in zip(target.key, t_keys)]).distinct())
        keep = _and([F.col(f"t.{k}").eqNullSafe(F.col(f"a.{tk}")) for k, tk in zip(target.key, t_keys)])
        tb = tb.join(affected.hint("merge").alias("a"), keep, "left_semi").alias("t")
    pairs = tb.join(sb, cond, "inner")
    scores = [as_expr(p).alias(f"_p{i + 1}") for i, p in enumerate(match_preferences or ())]
    values = [n.column() for n in named(matched_expressions)]
    out = pairs.select(*[F.col(f"t.{k}").alias(tk) for k, tk in zip(target.key, t_keys)],
                       *[F.col(f"s.{k}").alias(sk) for k, sk in zip(source.key, s_keys)],
                       *scores, *values)
    value_cols = out.columns[len(t_keys) + len(s_keys) + len(scores):]
    return out, t_keys, s_keys, [f"_p{i + 1}" for i in range(len(scores))], value_cols


def best_target(pairs: DataFrame, t_keys, s_keys, scores, values) -> DataFrame:
    """Credit each source to its single best target.

    Carried values and scores become their maximum over all of the source's
    candidates. Partial aggregation runs before the shuffle.
    """
    win = F.max(rank_struct(scores, t_keys)).alias("_win")
    agg = pairs.groupBy(*s_keys).agg(*[F.max(v).alias(v) for v in values],
                                     *[F.max(p).alias(p) for p in scores], win)
    return agg.select(*[F.col(f"_win.{k}").alias(k) for k in t_keys], *s_keys, *scores, *values)


def at_target(mapped: DataFrame, mode: str | None, t_keys, s_keys, scores, values,
              collapse_aggregations=()) -> tuple[DataFrame, list[str]]:
    """Reduce credited pairs to one row per target; returns the patch and its value columns."""
    mode = (mode or "one_to_one").lower()
    if mode == "collapse":
        aggs = [n.column() for n in named(collapse_aggregations)]
        if not aggs:
            raise ValueError("collapse needs target_collapse_aggregations")
        out = mapped.groupBy(*t_keys).agg(*aggs)
    elif mode == "collapse_any":
        out = mapped.groupBy(*t_keys).agg(*[F.max(v).alias(v) for v in values])
    elif mode == "best":
        if not scores:
            raise ValueError("at_target_choose_sources 'best' needs match_preferences")
        top = F.max_by(F.struct(*[F.col(v) for v in values]), rank_struct(scores, s_keys)).alias("_top")
        out = mapped.groupBy(*t_keys).agg(top).select(*t_keys, *[F.col(f"_top.{v}").alias(v) for v in values])
    elif mode == "one_to_one":
        repeated = mapped.groupBy(*t_keys).count().where("count > 1").limit(3).collect()
        if repeated:
            raise AmbiguousMatch(f"targets with several sources: {[r.asDict() for r in repeated]}")
        out = mapped.select(*t_keys, *values)
    else:
        raise ValueError(f"unknown at_target_choose_sources {mode!r}")
    return out, [c for c in out.columns if c not in t_keys]


def _carried_forward(mapping: str, mode: str | None, conjunctions, preferences, matched, full: bool) -> AsOfRule | None:
    """The as-of match that this blend is, if it is one whose result doesn't need the pairs."""
    if mapping != "best" or (mode or "").lower() not in ("collapse", "collapse_any"):
        return None
    if any(not isinstance(n.expression, str) or re.search(r"\bt\.", n.expression) for n in named(matched)):
        return None
    rule = as_of_rule(conjunctions, preferences)
    return None if rule and rule.limit and not full else rule


def blend_join(target: Fact, source: Fact, conjunctions, match_preferences=(), matched_expressions=(),
               from_source_to_target_mapping: str | None = "all",
               at_target_choose_sources: str | None = None, target_collapse_aggregations=(),
               run_id: int | None = None, full: bool = True) -> tuple[DataFrame, list[str]]:
    """The blend's patch: target key columns plus the columns to write, one row per credited target.

    With ``full=False`` only targets matching a source row of ``run_id`` compete
    (they compete for sources of every run), as incremental runs do. A blend that gives each source
    to the latest target before it forms no pairs: see :mod:`factloom.operators.asof`.
    """
    mapping = (from_source_to_target_mapping or "all").lower()
    if mapping not in MAPPINGS:
        raise ValueError(f"unknown from_source_to_target_mapping {mapping!r}")
    rule = _carried_forward(mapping, at_target_choose_sources, conjunctions, match_preferences, matched_expressions, full)
    if rule:
        pairs, t_keys, s_keys, values = latest_targets(target, source, rule, matched_expressions, run_id, full)
        scores: list[str] = []
    else:
        pairs, t_keys, s_keys, scores, values = candidate_pairs(
            target, source, conjunctions, match_preferences, matched_expressions, run_id, full)
        if mapping == "best":
            if not scores:
                raise ValueError("from_source_to_target_mapping 'best' needs match_preferences")
            pairs = best_target(pairs, t_keys, s_keys, scores, values)
    patch, cols = at_target(pairs, at_target_choose_sources, t_keys, s_keys, scores, values,
                            target_collapse_aggregations)
    patch = patch.select(*[F.col(tk).alias(k) for k, tk in zip(target.key, t_keys)], *cols)
    return patch, cols
