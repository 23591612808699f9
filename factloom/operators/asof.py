"""What was known at a time: events carried forward to the rows that come after them.

Both sides of an as-of match are put in one sequence for each key, ordered by time, and the events'
totals or maxima run along it. No pair of rows is formed, and the sequence of a busy key is cut into
time buckets whose totals are carried forward, so it spreads over many tasks.

A blend takes this way on its own where its predicates and preferences describe an as-of match:
equalities, one inequality ``s.time >= t.time``, and preferences that rank the targets alike for
every source.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.fact import RUN_ID, Fact
from factloom.functions.scalar import as_expr
from factloom.operators.expressions import named
from factloom.operators.moments import Comparison, comparisons
from factloom.operators.sequences import running_totals

CARRY_SECONDS = 30 * 86400


def as_known(rows: DataFrame, at: Column, events: list[DataFrame], by: list[str], totals: Mapping[str, str],
             strict: bool = False, bucket_seconds: int = CARRY_SECONDS) -> DataFrame:
    """Add to each row the totals of the events of its key up to its time ``at``.

    Every table in ``events`` has the columns ``by``, the event's time ``at`` and some of the columns
    named in ``totals``, which maps each to ``sum``, ``max`` or ``min``. Events at the very time of a
    row count, unless ``strict``. Without an event a sum is 0, a maximum NULL. Rows with a NULL key
    or time know nothing.
    """
    kept = rows.select(F.struct("*").alias("_row"), *[F.col(c) for c in by], at.alias("_at"), F.lit(not strict).alias("_late"))
    happened = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                      [e.withColumnRenamed("at", "_at").withColumn("_late", F.lit(strict)) for e in events])
    happened = happened.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (*by, "_at")]))
    sequence = kept.unionByName(happened, allowMissingColumns=True)
    known = running_totals(sequence, by, ["_at", "_late"], {f"_known_{c}": (fn, F.col(c)) for c, fn in totals.items()}, bucket_seconds)
    return known.where("_row is not null").select("_row.*", *[F.col(f"_known_{c}").alias(c) for c in totals])


@dataclass(frozen=True)
class AsOfRule:
    """Each source goes to one target of its key at or before it: the one that ranks highest."""

    keys: tuple[Comparison, ...]
    opening: Comparison
    limit: Comparison | None
    ranks: tuple[str, ...]

    @property
    def strict(self) -> bool:
        return self.opening.op == ">"


def _plain(text: str) -> str:
    return re.sub(r"\s+", "", text).lower()


def as_of_rule(conjunctions, preferences) -> AsOfRule | None:
    """The as-of match that predicates and preferences describe, or None if they describe another one."""
    found = comparisons(conjunctions)
    keys = tuple(c for c in found if c.op == "=")
    opening = [c for c in found if c.op in (">", ">=")]
    limit = [c for c in found if c.op in ("<", "<=")]
    if len(found) != len(list(conjunctions)) or not keys or len(opening) != 1 or len(limit) > 1 or not preferences:
        return None
    start = opening[0]
    s, t = _plain(start.source.text), _plain(start.target.text)
    latest = {t, f"datediff({t},{s})", f"{t}-{s}", f"unix_micros({t})", f"unix_micros(cast({t}astimestamp))"}
    ranks = []
    for text in preferences:
        if not isinstance(text, str):
            return None
        if _plain(text) in latest:
            ranks.append(start.target.text)
        elif re.search(r"\bs\.", text):
            return None
        else:
            ranks.append(text)
    # A time limit can be tested on the chosen target only if that is the latest one.
    if limit and (ranks[0] != start.target.text or limit[0].source != start.source
                  or (limit[0].target.column, limit[0].target.whole_day) != (start.target.column, start.target.whole_day)):
        return None
    return AsOfRule(keys, start, limit[0] if limit else None, tuple(ranks))


def latest_targets(target: Fact, source: Fact, rule: AsOfRule, matched_expressions=(), run_id: int | None = None,
                   full: bool = True) -> tuple[DataFrame, list[str], list[str], list[str]]:
    """Each source with the target it goes to, that target's time ``_since``, and ``_targets``, how many were before it.

    Returns the rows, then the names of the target key columns, the source key columns and the
    carried values. With ``full=False`` only targets that match a source of ``run_id`` compete.
    """
    names = [f"_by{i}" for i in range(len(rule.keys))]
    t, s = target.df.alias("t"), source.df.alias("s")
    t_keys, s_keys = [f"_t_{k}" for k in target.key], [f"_s_{k}" for k in source.key]
    ranks = [x for i, r in enumerate(rule.ranks) for x in (as_expr(r).isNull().alias(f"none{i}"), as_expr(r).alias(f"rank{i}"))]
    since = as_expr(rule.opening.target.text)
    events = t.select(*[as_expr(k.target.text).alias(n) for n, k in zip(names, rule.keys)], since.alias("at"),
                      F.struct(*ranks, *[F.col(f"t.{k}").alias(tk) for k, tk in zip(target.key, t_keys)], since.alias("since"),
                               as_expr(rule.limit.target.text if rule.limit else "null").alias("until")).alias("_win"), F.lit(1).alias("_targets"))
    values = [n.column() for n in named(matched_expressions)]
    rows = s.select(*[as_expr(k.source.text).alias(n) for n, k in zip(names, rule.keys)], as_expr(rule.opening.source.text).alias("_time"),
                    F.col(f"s.{RUN_ID}").alias("_run"), *[F.col(f"s.{k}").alias(sk) for k, sk in zip(source.key, s_keys)], *values)
    value_cols = rows.columns[len(names) + 2 + len(s_keys):]
    if not full and run_id is not None:
        last = rows.where(F.col("_run") == int(run_id)).groupBy(*names).agg(F.max("_time").alias("_last"))
        reached = F.col("at") < F.col("_last") if rule.strict else F.col("at") <= F.col("_last")
        events = events.join(last.hint("merge"), names).where(reached).drop("_last")
    found = as_known(rows, F.col("_time"), [events], names, {"_win": "max", "_targets": "sum"}, rule.strict).where("_win is not null")
    if rule.limit:
        until = F.col("_win.until")
        found = found.where(F.col("_time") <= until if rule.limit.op == "<=" else F.col("_time") < until)
    return found.select(*[F.col(f"_win.{k}").alias(k) for k in t_keys], *s_keys, *value_cols,
                        F.col("_win.since").alias("_since"), "_targets"), t_keys, s_keys, value_cols
