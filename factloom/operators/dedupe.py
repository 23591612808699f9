"""One row per key: column-wise maximum, preferred whole row, or distinct rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factloom.fact import split_names
from factloom.functions.scalar import order_terms


def _others(df: DataFrame, key) -> list[str]:
    return [c for c in df.columns if c not in key]


def dedup_max(df: DataFrame, key) -> DataFrame:
    """One row per key; every other column takes its own maximum (NULLs ignored).

    The result may mix values of several input rows. Partial aggregation runs
    before the shuffle, so a key repeated in a third of all rows stays cheap.
    """
    key = list(split_names(key))
    return df.groupBy(*key).agg(*[F.max(c).alias(c) for c in _others(df, key)])


_SORTABLE = (T.StringType, T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType,
             T.BooleanType, T.BinaryType)


def dedup_preferred(df: DataFrame, key, preference) -> DataFrame:
    """One row per key: the whole row first in ``preference`` order, NULLs sorting largest.

    Ties are broken by the remaining columns, largest first, so the result does
    not depend on input order. ``row_number() == 1`` plans as a window group
    limit that keeps one row per key before the shuffle as well as after it.
    """
    key = list(split_names(key))
    ties = [F.col(f.name).desc_nulls_first() for f in df.schema.fields
            if f.name not in key and isinstance(f.dataType, _SORTABLE)]
    w = Window.partitionBy(*key).orderBy(*order_terms(preference), *ties)
    return (df.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))


def dedup_distinct(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column."""
    return df.distinct()


def deduplicate(df: DataFrame, grouping_key, preference: str | list = "arbitrary") -> DataFrame:
    """Dispatch on the recipe's ``preference``: ``arbitrary`` is the column-wise maximum."""
    key = list(split_names(grouping_key))
    if isinstance(preference, str) and preference.strip().lower() == "arbitrary":
        if set(key) >= set(df.columns):
            return dedup_distinct(df)
        return dedup_max(df, key).select(*key, *_others(df, key))
    if not preference:
        raise ValueError("a preferred dedupe needs an order list")
    return dedup_preferred(df, key, preference).select(*key, *_others(df, key))
