"""blend_window: add or refresh window columns over a whole fact.

Entries are window expressions as text: ``lead(x) over (partition by p order by o)``, any ranking,
analytic or framed aggregate, or an expression around them. Where ``lead`` and ``lag`` of a column
follow plain columns in ascending order, they are found by
:func:`factloom.operators.sequences.neighbours`, so that a single huge partition key does not end
up in one task. The same can be asked for with an entry ``{function: lead|lag, expression,
partition_by, order_by}``. All entries see the fact as it was before the step.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from factloom.fact import Fact, split_names
from factloom.functions.scalar import as_expr
from factloom.operators.sequences import neighbours

TEXT_FIELDS = {"expression", "alias", "data_type", "ifnull"}
NEIGHBOUR_FIELDS = {"function", "expression", "partition_by", "order_by", "alias", "data_type",
                    "ifnull", "bucket_seconds"}
NEIGHBOUR = re.compile(r"\b(lead|lag)\s*\(\s*(\w+)\s*\)\s*over\s*\(\s*partition\s+by\s+(\w+(?:\s*,\s*\w+)*)\s+order\s+by\s+(\w+(?:\s*,\s*\w+)*)\s*\)", re.I)
BUCKET_SECONDS = 3600


def _target_type(df: DataFrame, alias: str, declared: str | None):
    if alias in df.columns:
        return df.schema[alias].dataType
    return declared


def blend_window(target: Fact, window_expression_list) -> Fact:
    """The fact with every listed window column computed; the row count is unchanged.

    A column that already exists keeps its stored type; a new one takes the
    declared ``data_type``. ``ifnull`` replaces a NULL result with an expression.
    """
    df = target.df
    base_cols = list(df.columns)
    out = df
    # Neighbours in the same order are found in one pass, next and previous ones together.
    passes: dict[tuple, dict[str, str]] = {}

    def neighbour(function: str, value: str, partition_by: str, order_by: str, seconds: int = BUCKET_SECONDS) -> str:
        """The column that will hold the next or the previous value."""
        ways = passes.setdefault((",".join(split_names(partition_by)), ",".join(split_names(order_by)), value, seconds), {})
        return ways.setdefault(f"{function.lower()}_alias", f"_near_{sum(map(len, passes.values()))}")

    def rewritten(m: re.Match) -> str:
        first = df.schema[split_names(m[4])[0]].dataType
        ordered = isinstance(first, (NumericType, DateType, TimestampType, TimestampNTZType))
        return neighbour(m[1], m[2], m[3], m[4]) if ordered else m[0]

    texts: dict[str, tuple] = {}
    for entry in window_expression_list:
        structured = "function" in entry
        unknown = set(entry) - (NEIGHBOUR_FIELDS if structured else TEXT_FIELDS)
        if unknown:
            raise ValueError(f"unknown window fields {sorted(unknown)}")
        expression = entry["expression"]
        if structured:
            if entry["function"].lower() not in ("lead", "lag"):
                raise ValueError(f"unknown neighbour function {entry['function']!r}")
            expression = neighbour(entry["function"], expression, entry["partition_by"], entry["order_by"], int(entry.get("bucket_seconds", BUCKET_SECONDS)))
        elif isinstance(expression, str):
            expression = NEIGHBOUR.sub(rewritten, expression)
        texts[entry["alias"].strip()] = (expression, entry)
    for (partition_by, order_by, value, seconds), ways in passes.items():
        out = neighbours(out, partition_by, order_by, value, bucket_seconds=seconds, **ways)
    out = out.withColumns({f"_win_{i}": as_expr(text) for i, (text, _) in enumerate(texts.values())})
    pending = {alias: _finish(F.col(f"_win_{i}"), entry, df, alias) for i, (alias, (_, entry)) in enumerate(texts.items())}
    kept = [F.col(c) for c in base_cols if c not in pending]
    new_names = [a for a in pending if a not in base_cols]
    result = out.select(*kept, *pending.values())
    ordered = [c for c in base_cols] + new_names
    return target.with_df(result.select(*ordered))


def _finish(col, entry, df: DataFrame, alias: str):
    if entry.get("ifnull") is not None:
        col = F.coalesce(col, as_expr(entry["ifnull"]))
    dtype = _target_type(df, alias, entry.get("data_type"))
    return (col.cast(dtype) if dtype else col).alias(alias)
