"""SimHash near duplicates: 64-bit fingerprints of texts, linked where at most 4 bits differ.

Candidates are found on a ring. The 64 bits are cut into 7 consecutive segments. If two fingerprints
differ in at most 4 bits, some segment starts a chain in which the first k segments together differ
in no more than 4k/7 bits, for every k from 1 to 7 (else the budgets of all segments would be
exceeded on average). Such a chain leaves 3 segments without any difference at places that follow
from its start, so two linked fingerprints agree on them in one of 35 ways. Those that do meet in a
bucket; each step of the chain thins the candidates out, and the last step is the full comparison.

A bucket of many fingerprints is dealt again by a ring over the bits on which its members may still
differ. Half of them are fixed each time, so buckets stay small however alike the texts are, and no
link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factloom.llm.graphs import bound_batches, connected_components, saved
from factloom.llm.text_arrays import slices

DISTANCE = 4
SEGMENTS = 7
# A bucket with more fingerprints than this is dealt again.
BUCKET_MEMBERS = 4096
# Buckets up to this size are compared all at once, larger ones one by one.
FEW = 8
_ALL = (1 << 64) - 1


def fingerprints(texts: list[str | None], words: int = 4) -> np.ndarray:
    """The fingerprint of each whole text: a bit is set if it is in over half of the hashes of its word runs.

    A-Z are lower-cased and words are what white space separates. Runs of ``words`` words count as
    often as they occur; a text of fewer words has one run, and one without words the fingerprint 0.
    """
    hashes, runs = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not found:
            continue
        line = b" ".join(found)
        ends = np.cumsum([len(w) + 1 for w in found]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        last = ends[words - 1:] if len(found) > words else ends[-1:]
        hashes += [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[:len(last)].tolist(), last.tolist(), strict=True)]
        runs[i] = len(last)
    prints = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(runs)
    if len(full):
        values = np.array(hashes, np.uint64)
        starts = (np.cumsum(runs) - runs)[full]
        for bit in range(64):
            ones = np.add.reduceat(((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64), starts)
            prints[full] |= (2 * ones > runs[full]).astype(np.uint64) << np.uint64(bit)
    return prints


def add_simhash(docs: DataFrame) -> DataFrame:
    """The doc_id and the fingerprint (long) of every document."""
    bound_batches(docs.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "print": fingerprints(texts[part]).view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(read, "doc_id long, print long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


@lru_cache(maxsize=4096)
def ring(fixed: int) -> dict[int, tuple[int, ...]]:
    """The ways in which two linked fingerprints that agree on the bits ``fixed`` agree on more of them.

    Maps the bits that a way fixes to its chain: the bits of its first segment, of its first two, and so on.
    """
    free = [1 << b for b in range(64) if not fixed >> b & 1]
    cuts = [len(free) * i // SEGMENTS for i in range(SEGMENTS + 1)]
    segments = [sum(free[a:b]) for a, b in zip(cuts, cuts[1:])]
    ways = {}
    for start in range(SEGMENTS):
        order = segments[start:] + segments[:start]
        chain = tuple(sum(order[:k]) for k in range(1, SEGMENTS + 1))
        for equal in combinations(range(SEGMENTS), SEGMENTS - DISTANCE):
            if all(k - sum(e < k for e in equal) <= DISTANCE * k // SEGMENTS for k in range(1, SEGMENTS + 1)):
                ways[fixed | sum(order[e] for e in equal)] = chain
    return ways


def _linked(a: np.ndarray, b: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """Which pairs stay within the budget of every step of their chain; the last step covers all their bits."""
    different, left = a ^ b, np.arange(len(b))
    for k in range(SEGMENTS):
        steps = chain[k] if chain.ndim == 1 else chain[left, k]
        left = left[np.bitwise_count(different[left] & steps) <= DISTANCE * (k + 1) // SEGMENTS]
    near = np.zeros(len(b), bool)
    near[left] = True
    return near


def _ties(prints: np.ndarray, chain: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what is linked in one bucket: each member that a chain of links reaches, to where it began."""
    unseen, found = np.arange(len(prints)), []
    while len(unseen):
        root, waiting, unseen = unseen[0], [unseen[0]], unseen[1:]
        while waiting and len(unseen):
            near = _linked(prints[waiting.pop()], prints[unseen], chain)
            waiting += unseen[near].tolist()
            found += [(root, i) for i in unseen[near]]
            unseen = unseen[~near]
    return found


def _bucket_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links among the fingerprints of each bucket, as pairs a > b."""
    for batch in batches:
        if not len(batch):
            continue
        members = batch["prints"].tolist()
        chains = np.array([ring(int(p) & _ALL)[int(f) & _ALL] for p, f in zip(batch["parent"], batch["fixed"], strict=True)], np.uint64)
        sizes = np.array([len(m) for m in members])
        few = np.flatnonzero(sizes <= FEW)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(few):
            prints = np.concatenate([members[i] for i in few]).astype(np.int64)
            bucket = np.repeat(few, sizes[few])
            for apart in range(1, min(FEW, len(prints))):
                same = np.flatnonzero(bucket[apart:] == bucket[:-apart])
                near = same[_linked(prints[same].view(np.uint64), prints[same + apart].view(np.uint64), chains[bucket[same]])]
                a.append(prints[near])
                b.append(prints[near + apart])
        for i in np.flatnonzero(sizes > FEW):
            prints = np.asarray(members[i], np.int64)
            pairs = np.array(_ties(prints.view(np.uint64), chains[i]), np.int64).reshape(-1, 2)
            a.append(prints[pairs[:, 0]])
            b.append(prints[pairs[:, 1]])
        a, b = np.concatenate(a), np.concatenate(b)
        yield pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def linked_prints(prints: DataFrame) -> DataFrame:
    """Pairs of fingerprints that tie together all that links do: a, b. ``prints`` has distinct ones (print)."""
    spark, fixed = prints.sparkSession, [0]
    dealt, links = prints.withColumn("parent", F.lit(0).cast("long")), None
    bucket = Window.partitionBy("parent", "fixed", "bits")
    while fixed:
        ways = {parent: list(ring(parent)) for parent in fixed}
        if len(fixed) == 1:
            again = dealt.withColumn("fixed", F.explode(F.array(*[F.lit(_signed(w)) for w in ways[fixed[0]]])))
        else:
            table = spark.createDataFrame([(_signed(p), [_signed(w) for w in found]) for p, found in ways.items()], "parent long, ways array<long>")
            again = dealt.join(table, "parent").withColumn("fixed", F.explode("ways")).drop("ways")
        placed = again.withColumn("bits", F.col("print").bitwiseAND(F.col("fixed")))
        shared = saved(placed.withColumn("members", F.count("*").over(bucket)).where("members > 1"), "buckets")
        small = shared.where(F.col("members") <= BUCKET_MEMBERS).groupBy("parent", "fixed", "bits").agg(F.collect_list("print").alias("prints"))
        found = small.select("parent", "fixed", "prints").mapInPandas(_bucket_links, "a long, b long")
        links = found if links is None else links.union(found)
        dealt = shared.where(F.col("members") > BUCKET_MEMBERS).select("print", F.col("fixed").alias("parent")).distinct()
        fixed = sorted(r["parent"] & _ALL for r in dealt.select("parent").distinct().collect())
    return links.distinct()


def simhash_components(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, print, component_id (the smallest doc_id that links reach).

    NULL texts count as empty. Documents without an id belong to their component, but don't name it;
    component_id is NULL if no member has an id.
    """
    printed = saved(add_simhash(docs), "simhash")
    links = linked_prints(printed.select("print").distinct())
    # A fingerprint may be tied to several others of its group; tied to the smallest one, they leave fewer links.
    least = F.min("b").over(Window.partitionBy("a"))
    closer = links.withColumn("m", least).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
    components = connected_components(closer.where("a <> b"))
    first = printed.groupBy("print").agg(F.min("doc_id").alias("first"))
    named = first.join(components, first["print"] == components["node"], "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return printed.join(named.join(ids, "component").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def document_simhash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document in hexadecimal, and the component of documents that it is linked to."""
    found = simhash_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
