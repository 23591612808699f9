"""Mixing the documents of several sources to target weights by dependent rounding.

Each source gets a target in words, so each of its documents should be taken a fractional number
of times. The fractions are rounded in pairs: words move at random from one document of a pair to
the other until one of them is taken a whole number of times, which keeps both the source's total
and every document's expected share. Pairs are reduced in groups of bounded size, what each group
leaves is reduced again, and the few documents left of a source are rounded from the longest to
the shortest, each making up for those before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.graphs import saved, set_aside

GROUP_ROWS = 4096
LEFT_ROWS = 8
WEIGHTS = (5.0, 2.0, 1.0)
_UNIT = "row long, source string, size long, rows long, whole int, part double"


def mixing_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, max_repeats: float) -> dict[str | None, float]:
    """Share ``total`` words among the sources by weight, none above ``max_repeats`` times its size.

    What a source can't take goes to the others by their weights, until no source is above its limit.
    """
    targets: dict[str | None, float] = {}
    open_ = set(sizes)
    while open_:
        rest, weight = total - sum(targets.values()), sum(weights[s] for s in open_)
        full = {s for s in open_ if weight <= 0 or rest * weights[s] / weight > max_repeats * sizes[s]}
        if not full:
            return targets | {s: rest * weights[s] / weight for s in open_}
        targets |= {s: max_repeats * sizes[s] if weight > 0 else 0.0 for s in full}
        open_ -= full
    return targets


def source_weights(sources: Sequence[str | None], cycle: Sequence[float] = WEIGHTS) -> dict[str | None, float]:
    """Weights given out in turn to the sources in code point order, NULL last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def _pair_off(rows: pd.DataFrame) -> pd.DataFrame:
    """Move words between documents, two at a time, until all but ``LEFT_ROWS`` are taken whole times."""
    rows = rows.sort_values("row", ignore_index=True)
    words, part = (rows["size"] * rows["rows"]).to_numpy(float), rows["part"].to_numpy(float).copy()
    chance = np.random.default_rng(zlib.crc32(rows["row"].to_numpy().tobytes())).random(len(rows))
    i = 0
    for j in range(1, len(rows) - LEFT_ROWS + 1):
        up = min((1 - part[i]) * words[i], part[j] * words[j])
        down = min(part[i] * words[i], (1 - part[j]) * words[j])
        moved = up if chance[j] * (up + down) < down else -down
        part[i] += moved / words[i]
        part[j] -= moved / words[j]
        first, second = abs(part[i] - round(part[i])), abs(part[j] - round(part[j]))
        done = i if first <= second else j
        part[done] = round(part[done])
        i = i + j - done
    return rows.assign(part=part)


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the last documents of a source, longest first, each making up for those before it.

    A choice that the shorter documents couldn't make up for is turned round.
    """
    rows = rows.assign(words=rows["size"] * rows["rows"]).sort_values(["words", "row"], ascending=[False, True], ignore_index=True)
    words, part = rows["words"].to_numpy(float), rows["part"].to_numpy(float).copy()
    chance = np.random.default_rng(zlib.crc32(rows["row"].to_numpy().tobytes())).random(len(rows))
    room, spare = (np.cumsum((x * words)[::-1])[::-1] - x * words for x in (1 - part, part))
    owed = 0.0
    for i, size in enumerate(words):
        due = part[i] * size + owed
        taken, other = (size, 0.0) if due > chance[i] * size else (0.0, size)
        beyond = lambda left, i=i: max(left - room[i], -left - spare[i], 0)
        if beyond(due - taken) > beyond(due - other) or i == len(words) - 1 and abs(due - taken) > abs(due - other):
            taken = other
        part[i], owed = float(taken > 0), due - taken
    return rows.drop(columns="words").assign(part=part)


def mix_documents(docs: DataFrame, *, weights: Mapping[str | None, float] | None = None, share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """How often the mix takes each document: row, doc_id, source, size, rows, source_size, target, copies.

    size is the number of words (runs of other than ASCII white space; 0 for NULL). The mix has
    ``share`` times the words of all documents, ``weights`` tells how sources share them (by
    default ``source_weights``), and no document is taken more than ``max_repeats`` times. Rows
    equal in doc_id, source and text are one row here, counted in rows, and are all taken equally
    often. row is a hash of these three columns. The totals of all sources are held on the driver,
    as their weights are. A rerun over the same documents takes the same ones.
    """
    spark = docs.sparkSession
    sized = saved(docs.select("doc_id", "source", F.xxhash64("doc_id", "source", "text").alias("row"),
                              F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
                  .groupBy("row", "doc_id", "source", "size").agg(F.count("*").alias("rows")), "sizes")
    sizes = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("words")).collect()}
    weights = source_weights(list(sizes)) if weights is None else weights
    targets = mixing_targets(sizes, weights, share * sum(sizes.values()), max_repeats)
    table = spark.createDataFrame([(s, n, float(targets[s]), min(targets[s] / n, max_repeats) if n else 0.0) for s, n in sizes.items()],
                                  "source string, source_size long, target double, often double")
    units = (sized.join(table.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .select("row", "source", "size", "rows", F.floor("often").cast("int").alias("whole"), (F.col("often") % 1).alias("part")))

    # Documents of similar length are paired, so that hardly any room is left over.
    kind = F.floor(F.log2(F.col("size") * F.col("rows"))).cast("int")
    settled, rest = [units.where("part = 0 or size = 0").withColumn("part", F.lit(0.0))], units.where("part > 0 and size > 0")
    while True:
        groups = rest.groupBy("source", kind.alias("kind")).agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("groups"))
        most = groups.agg(F.max("groups")).first()[0] or 0
        keyed = (rest.withColumn("kind", kind).join(groups.withColumnRenamed("source", "_source").withColumnRenamed("kind", "_kind"),
                                                    F.col("source").eqNullSafe(F.col("_source")) & (F.col("kind") == F.col("_kind")))
                 .withColumn("group", F.pmod(F.xxhash64("row", "groups"), F.col("groups"))))
        paired = saved(keyed.groupBy("source", "kind", "group").applyInPandas(lambda rows: _pair_off(rows)[["row", "source", "size", "rows", "whole", "part"]], _UNIT), "paired")
        settled.append(paired.where("part in (0, 1)"))
        rest = paired.where("part not in (0, 1)")
        if most <= 1:
            break
    settled.append(rest.groupBy("source").applyInPandas(_settle, _UNIT))
    taken = settled[0]
    for more in settled[1:]:
        taken = taken.union(more)
    copies = taken.select(F.col("row"), (F.col("whole") + F.col("part")).cast("int").alias("copies"))
    return (sized.join(copies, "row").join(table.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .select("row", "doc_id", "source", "size", "rows", "source_size", "target", "copies"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix of all sources takes of each document: doc_id, size, source_size, target, taken, source."""
    mixed = mix_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return (mixed.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"))


def take_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with all their columns, each as often as it is taken."""
    docs, named = set_aside(docs)
    copies = mix_documents(docs).where("copies > 0").select(F.col("row").alias("_row"), F.col("copies").alias("_copies"))
    return named(docs.withColumn("_row", F.xxhash64("doc_id", "source", "text")).join(copies, "_row")
                 .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))
