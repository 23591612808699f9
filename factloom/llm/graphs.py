"""Tables kept between steps, and connected components of a graph given as edges."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.session import fresh_folder


def bound_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Have Spark hand texts to Python in small batches from now on: a batch of 10,000 long texts fills a worker's memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so later steps don't compute it again."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(table: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Rename the columns that begin with ``_``, as those do that operators add meanwhile.

    Returns the table and a function that gives a result its columns' names back.
    """
    taken = {c.lower() for c in table.columns}
    free = (name for i in count() if (name := f"aside{i}") not in taken)
    names = {c: next(free) for c in table.columns if c.startswith("_")}
    return table.withColumnsRenamed(names), lambda result: result.withColumnsRenamed({new: old for old, new in names.items()})


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph: (node, component), named by the smallest node.

    ``edges`` has columns a and b (long). Each round links every node's larger neighbours to its
    smallest one, then its smaller neighbours too; distances to the smallest node halve, so a
    chain of a million nodes takes about twenty rounds. A round moves at most the edges.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        below = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(below, "a")
        following = saved(smaller.select("a", F.col("m").alias("b"))
                          .union(smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "edges")
        # A forest of depth one stays as it is: no node is both a child and a parent, none has two parents.
        ends = following.select("a").intersect(following.select("b")).limit(1).count()
        if not ends and not following.groupBy("a").count().where("count > 1").limit(1).count():
            return following.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                following.select("b", "b").distinct())
        links = following
