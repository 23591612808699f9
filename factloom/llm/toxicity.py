"""Toxicity scores from a linear model that treats mentions of people evenly.

The model is a logistic regression over the words of a text and the beginnings of its longer
words, so inflected and compounded insults are found in any language that the labels cover. While
fitting, each labelled text that mentions a group of people is also read with the group swapped
for another one; a change of score between the two readings is penalised, so that a neutral
mention doesn't count as toxic only because such mentions are frequent in toxic texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.graphs import bound_batches, set_aside
from factloom.llm.text_arrays import slices, words_of

FEATURE_BITS = 20
PREFIX_BYTES = (4, 5, 6, 8)

# Mentions of people that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"), ("immigrants", "refugees", "natives"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "españoles"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature, zero for a feature that isn't used, and the score of a bare text."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """The share of such texts, 0 to 1, that the labels would call toxic."""
        used = self.weights != 0
        total = np.full(len(texts), self.bias)
        for part in slices(texts):
            text, feature = text_features(texts[part], used)
            total[part] += np.bincount(text, self.weights[feature], minlength=part.stop - part.start)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def text_features(texts: Sequence[str | None], used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of (text, feature), each once; only features marked in ``used``, where given."""
    words = words_of(texts)
    pairs = []
    for length in (0, *PREFIX_BYTES):
        hashes, text = words.prefix_hashes(length) if length else (words.hashes(), words.text)
        feature = ((hashes + np.uint64(length)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        if used is not None:
            hit = used[feature]
            feature, text = feature[hit], text[hit]
        pairs.append(text.astype(np.int64) << FEATURE_BITS | feature)
    both = np.unique(np.concatenate(pairs))
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


def swapper(groups: Sequence[Sequence[str]]):
    """A function that replaces each identity term by the next one of its group."""
    other = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, other)) + r")\b") if other else re.compile(r"(?!)")
    return lambda text: pattern.sub(lambda m: other[m[0]], text.lower())


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, max_labels: int = 10_000, max_features: int = 3_000,
                 identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, fairness: float = 1.0,
                 ridge: float = 1e-4) -> ToxicityModel:
    """Fit on the documents that have a label.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1). Rows with a NULL there are
    left out; a document labelled twice counts as toxic if one label says so. At most
    ``max_labels`` labels are used, picked by a hash of the id, and of documents with the same id the
    one with the smallest text hash, which bounds what the driver gets.
    ``fairness`` weighs the penalty on score changes under swapped identity terms. Without labels
    of both kinds every text gets the share of toxic labels, or 0.
    """
    bound_batches(docs.sparkSession)
    picked = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min_by("text", F.xxhash64("text")).alias("text"), F.max("_toxic").alias("_toxic")).select("text", "_toxic")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        swap = swapper(identity_terms)
        pack = lambda text, feature, n: [x.astype(np.int32).tobytes() for x in np.split(feature, np.searchsorted(text, np.arange(1, n)))]
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                own = texts[part]
                swapped = [swap(t or "") for t in own]
                changed = [i for i, t in enumerate(own) if swapped[i] != (t or "").lower()]
                other: list[bytes | None] = [None] * len(own)
                if changed:
                    for i, x in zip(changed, pack(*text_features([swapped[i] for i in changed]), len(changed)), strict=True):
                        other[i] = x
                yield pd.DataFrame({"toxic": batch["_toxic"].to_numpy()[part], "features": pack(*text_features(own), len(own)), "swapped": other})

    sample = rows.mapInPandas(read, "toxic int, features binary, swapped binary").toPandas()
    return fit_weights(sample["toxic"].to_numpy(float), [np.frombuffer(x, np.int32) for x in sample["features"]],
                       [None if x is None else np.frombuffer(x, np.int32) for x in sample["swapped"]],
                       max_features=max_features, fairness=fairness, ridge=ridge)


def fit_weights(toxic: np.ndarray, features: list[np.ndarray], swapped: list[np.ndarray | None], *,
                max_features: int, fairness: float, ridge: float) -> ToxicityModel:
    """Logistic regression on the most telling features, with the penalty for swapped terms."""
    size = 1 << FEATURE_BITS
    weights = np.zeros(size)
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(weights, 30.0 if share else -30.0)
    seen, bad = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for label, found in zip(toxic, features, strict=True):
        seen[found] += 1
        bad[found] += int(label)
    chosen = np.argsort(-_surprise(bad, seen, share, len(toxic)), kind="stable")[:max_features]
    chosen = np.sort(chosen[(seen[chosen] > 1)])
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))

    def narrowed(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of text and place among the chosen features."""
        kept = [place[x][place[x] >= 0] for x in texts]
        return np.repeat(np.arange(len(kept)), [len(x) for x in kept]), np.concatenate(kept)

    row, column = narrowed(features)
    pairs = [i for i, x in enumerate(swapped) if x is not None]
    before, after = (narrowed([texts[i] for i in pairs]) if pairs else None for texts in (features, swapped))

    n, m = len(toxic), len(chosen)
    w, bias = np.zeros(m), np.log(share / (1 - share))
    first, second, steps = np.zeros(m + 1), np.zeros(m + 1), 400
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, w[column], minlength=n), -30, 30))) - toxic
        slope = np.bincount(column, error[row], minlength=m) / n + ridge * w
        if pairs:
            change = np.bincount(before[0], w[before[1]], minlength=len(pairs)) - np.bincount(after[0], w[after[1]], minlength=len(pairs))
            slope += fairness / len(pairs) * (np.bincount(before[1], change[before[0]], minlength=m) - np.bincount(after[1], change[after[0]], minlength=m))
        slope = np.append(slope, error.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights[chosen] = w
    return ToxicityModel(weights, float(bias))


def _surprise(bad: np.ndarray, seen: np.ndarray, share: float, n: int) -> np.ndarray:
    """How far each feature's toxic share is from that of all texts, as a log-likelihood ratio."""
    def part(count: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(count > 0, count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9)), 0)
    total = n * share
    return (part(bad, seen * share) + part(seen - bad, seen * (1 - share))
            + part(total - bad, (n - seen) * share) + part(n - seen - total + bad, (n - seen) * (1 - share)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the score of each whole text; a NULL text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.scores(batch.tolist()))

    return docs.withColumn(score, scored(F.col(text)))


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the quarter that is kept from fitting, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document: doc_id, held_out, score and the prediction at 0.3.

    A quarter of the documents, chosen by id, is kept from fitting, to measure accuracy on.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity(docs.where(~held_out()), labels.where(~held_out()))
    return score_toxicity(docs, model, score="score").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Documents that the model doesn't reject, with all their columns."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    docs, named = set_aside(docs)
    scored = score_toxicity(docs, fit_toxicity(docs, labels), score="_toxicity")
    return named(scored.where(F.col("_toxicity") < threshold).drop("_toxicity"))
