"""Removing boilerplate: lines that stand on many sites.

The sites of each line are counted with HyperLogLog sketches, which merge as they are aggregated.
Lines whose estimate is close to the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.graphs import saved, set_aside


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def spread_lines(lines: DataFrame, min_sites: int, sketch_bits: int = 10) -> DataFrame:
    """Lines that stand on at least ``min_sites`` sites: one column, line.

    ``lines`` has line and site (long). The sketches' standard error is about 1.04 / sqrt(2**bits);
    estimates within four of these of the threshold, and one site at least, are counted exactly.
    """
    margin = max(1.0, 4 * 1.04 / 2 ** (sketch_bits / 2) * min_sites)
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites")).where(F.col("sites") >= min_sites - margin)
    spread = saved(spread, "spread")
    near = spread.where(F.col("sites") <= min_sites + margin).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("sites"))
    return exact.where(F.col("sites") >= min_sites).select("line").union(spread.where(F.col("sites") > min_sites + margin).select("line"))


def remove_boilerplate(docs: DataFrame, *, min_sites: int = 5, min_chars: int = 10, max_share: float = 0.9,
                       count: str | None = "lines_removed") -> DataFrame:
    """The documents without lines that stand on ``min_sites`` or more sites; column ``count``, if named, counts them.

    ``docs`` has doc_id, text and source, the site; NULL is a site too. Lines are compared without
    the spaces around them. Few sites are enough: where one site holds much of the table, a passage in
    many documents still stands on few. Lines shorter than ``min_chars`` always stay. A text that consists of
    such lines for more than ``max_share`` of its characters is itself a copy of a page found on
    many sites rather than a page with boilerplate; it stays whole, for near-duplicate removal to
    judge. That acts from a Jaccard similarity of 0.8, which two texts reach when they share about 0.9
    of their length, so texts with a smaller share are cleaned here. NULL texts stay NULL, and every row stays.
    """
    row = F.xxhash64("doc_id", "text")
    lines = saved(docs.select(row.alias("row"), F.xxhash64("source").alias("site"),
                              F.explode(F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.length(F.trim(x)) >= min_chars), _key))).alias("line")), "lines")
    boilerplate = spread_lines(lines, min_sites)
    found = lines.join(boilerplate, "line").groupBy("row").agg(F.collect_set("line").alias("_found"))
    kept = F.filter(_lines(F.col("text")), lambda x: ~F.array_contains("_found", _key(x)))
    chars = lambda parts: F.length(F.array_join(parts, ""))
    cleaned = (docs.withColumn("_row", row).join(found.withColumnRenamed("row", "_row"), "_row", "left")
               .withColumn("_kept", F.when(F.col("_found").isNotNull(), kept))
               .withColumn("_kept", F.when(chars(F.col("_kept")) >= (1 - max_share) * chars(_lines(F.col("text"))), F.col("_kept"))))
    removed = F.coalesce(F.size(_lines(F.col("text"))) - F.size("_kept"), F.lit(0))
    return cleaned.select(*[F.coalesce(F.array_join("_kept", "\n"), "text").alias(c) if c == "text" else F.col(c) for c in docs.columns if c != count],
                          *([removed.alias(count)] if count else []))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its cross-site lines: doc_id, text, lines_removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return remove_boilerplate(docs).select("doc_id", "text", "lines_removed")


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, with all their columns, without lines that stand on many sites."""
    docs, named = set_aside(docs)
    return named(remove_boilerplate(docs, count=None))
