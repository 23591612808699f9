"""Data checks and quick looks: unique and not-null checks, run audit, preview, ad-hoc select."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factloom.fact import RUN_ID, split_names


def check_unique(df: DataFrame, column: str, count_alias: str = "n_records") -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_alias)).where(F.col(count_alias) > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, every column as stored."""
    return df.where(F.col(column).isNull())


def key_repeats(df: DataFrame, key, count_alias: str = "row_count") -> DataFrame:
    """Key values held by two or more rows; NULL parts compare equal."""
    key = list(split_names(key))
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_alias)).where(F.col(count_alias) > 1)


def run_audit(fact_df: DataFrame, runs: int = 5) -> DataFrame:
    """Row counts of the ``runs`` highest run ids: (run_sequence, run_id, count_records).

    The per-run counts are a handful of rows after partial aggregation, so the
    final ranking window over them is tiny.
    """
    counts = fact_df.groupBy(RUN_ID).agg(F.count(F.lit(1)).alias("count_records"))
    top = counts.orderBy(F.col(RUN_ID).desc()).limit(runs)
    w = Window.orderBy(F.col(RUN_ID).desc())
    return top.select(F.row_number().over(w).cast("int").alias("run_sequence"),
                      RUN_ID, "count_records")


def preview_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` rows, in no particular order."""
    return df.limit(n)


def adhoc_extract(df: DataFrame, columns: list[tuple[str, str]] | list[dict]) -> DataFrame:
    """``select column as alias, ...`` over a table."""
    items = []
    for c in columns:
        name, alias = (c["name_column"], c["alias"]) if isinstance(c, dict) else c
        items.append(F.col(f"`{name}`").alias(alias))
    return df.select(*items)
