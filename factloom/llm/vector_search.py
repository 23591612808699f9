"""Approximate nearest neighbours through an inverted multi-index.

Each vector is quantised in two halves, and a pair of centroids names its cell. A query visits the
cells in the order of its summed distance to both centroids, with a heap, until they hold enough
vectors, and these are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factloom.llm.graphs import saved

CHUNK_ROWS = 16_384


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of the first and of the second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _squared(vectors[:, :half], self.first), _squared(vectors[:, half:], self.second)

    def visit(self, vector: np.ndarray, filled: np.ndarray, wanted: int) -> list[tuple[int, int]]:
        """Cells by summed distance, nearest first, until they hold ``wanted`` vectors or none is left."""
        a, b = (d[0] for d in self.distances(vector[None]))
        rows, columns = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        heap, cells, held = [(a[rows[0]] + b[columns[0]], 0, 0)], [], 0
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(rows[i]), int(columns[j])
            if filled[cell]:
                cells.append(cell)
                held += int(filled[cell])
            if j + 1 < len(columns):
                heapq.heappush(heap, (a[rows[i]] + b[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (a[rows[i + 1]] + b[columns[0]], i + 1, 0))
        return cells


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T, 0)


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means, started from points spread over the sample."""
    distinct = np.unique(points, axis=0)
    rng = np.random.default_rng(0)
    centres = distinct[rng.permutation(len(distinct))[:count]].astype(float)
    for _ in range(rounds):
        nearest = _squared(points, centres).argmin(1)
        size = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, minlength=len(centres)) for column in points.T], 1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct rows whose vector has the usual length and only finite components, not all zero."""
    value = F.col("embedding")
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & value.isNotNull() & ~odd & F.exists(value, lambda x: x != 0))
    usual = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("embedding") == (usual["n"] if usual else 0)).distinct()


def _vectors_to_rank(entries: DataFrame, queries: DataFrame, index: MultiIndex, filled: np.ndarray, k: int, recall: float, trials: int) -> int:
    """How many vectors a query has to rank to find this share of its true neighbours."""
    tried = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(trials).toPandas()
    if tried.empty:
        return 0
    ids, vectors = tried["vec_id"].to_numpy(), np.stack(tried["embedding"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                far = _squared(vectors, np.stack(batch["embedding"]))
                far[ids[:, None] == batch["vec_id"].to_numpy()] = np.inf
                best = np.argsort(far, 1)[:, :k]
                query = np.repeat(np.arange(len(ids)), best.shape[1])
                near = batch.iloc[best.ravel()]
                yield pd.DataFrame({"query": query, "far": far[query, best.ravel()], "a": near["a"].to_numpy(), "b": near["b"].to_numpy()})

    order = Window.partitionBy("query").orderBy("far")
    true = (entries.mapInPandas(compare, "query int, far double, a int, b int").where("far < double('Infinity')")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).toPandas())
    first, second = index.distances(vectors)
    needed = [0]
    for query, found in true.groupby("query"):
        summed = first[query][:, None] + second[query]
        needed += [int(filled[summed <= summed[a, b]].sum()) for a, b in zip(found["a"], found["b"], strict=True)]
    return int(np.quantile(needed, recall, method="higher"))


def nearest_vectors(vectors: DataFrame, *, every: int = 100, k: int = 10, max_sample: int = 20_000, centroids: int = 128,
                    recall: float = 0.95, trials: int = 200) -> DataFrame:
    """The ``k`` nearest found of each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding. Rows whose id is divisible by ``every`` are queries, and
    all rows but those with the query's id are candidates. score is the Euclidean distance in
    double precision; ties go to the smaller vec_id. Vectors that are NULL, zero, of an unusual
    length or hold a NULL or non-finite component take no part; a repeated row counts once.

    The index is fitted on at most ``max_sample`` vectors and holds all. How far a query searches is
    measured: ``trials`` of the queries are compared with every vector, and as many vectors are
    ranked for each query as it takes to find the share ``recall`` of their true neighbours.
    """
    spark = vectors.sparkSession
    usable = saved(_usable(vectors), "vectors")
    if usable.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.stack(usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).select("embedding").toPandas()["embedding"])
    half = (sample.shape[1] + 1) // 2
    index = MultiIndex(_centroids(sample[:, :half], centroids), _centroids(sample[:, half:], centroids) if half < sample.shape[1] else np.zeros((1, 0)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = index.distances(np.stack(batch["embedding"]))
                yield batch.assign(a=a.argmin(1), b=b.argmin(1))

    entries = saved(usable.mapInPandas(place, "vec_id long, embedding array<double>, a int, b int"), "entries")
    sizes = entries.groupBy("a", "b").count().toPandas()
    filled = np.zeros((len(index.first), len(index.second)), np.int64)
    filled[sizes["a"], sizes["b"]] = sizes["count"]
    chunks = np.ceil(filled.sum(1) / CHUNK_ROWS).astype(int)
    wanted = _vectors_to_rank(entries, usable.where(F.col("vec_id") % every == 0), index, filled, k, recall, trials)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for query, vector in zip(batch["vec_id"], batch["embedding"], strict=True):
                cells: dict[int, list[int]] = {}
                for a, b in index.visit(vector, filled, wanted):
                    cells.setdefault(a, []).append(b)
                found += [(query, vector, a, c, b) for a, b in cells.items() for c in range(chunks[a])]
            yield pd.DataFrame(found, columns=["query_id", "embedding", "a", "chunk", "cells"])

    # A block holds the entries under one first centroid, or a part of them where they are many.
    parts = F.array(*[F.lit(int(c)) for c in chunks])
    blocks = entries.withColumn("chunk", F.pmod(F.xxhash64("vec_id", "embedding"), F.get(parts, F.col("a"))).cast("int"))
    queries = usable.where(F.col("vec_id") % every == 0).mapInPandas(visit, "query_id long, embedding array<double>, a int, chunk int, cells array<int>")

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(asked):
            held = held.sort_values("vec_id")
            ids, cell, points = held["vec_id"].to_numpy(), held["b"].to_numpy(), np.stack(held["embedding"])
            for query, vector, cells in zip(asked["query_id"], asked["embedding"], asked["cells"], strict=True):
                visited = np.zeros(len(index.second), bool)
                visited[cells] = True
                near = np.flatnonzero(visited[cell] & (ids != query))
                score = np.sqrt(((points[near] - vector) ** 2).sum(1))
                best = np.argsort(score, kind="stable")[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    nearest = queries.groupBy("a", "chunk").cogroup(blocks.groupBy("a", "chunk")).applyInPandas(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return nearest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one: query_id, rank, vec_id, score."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
