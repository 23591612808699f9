"""Near-duplicate texts: pairs whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

MinHash bands find the candidates, and full sets decide. Copies of one text, which share their set,
stand for each other throughout, so a text repeated a million times costs no more than one. Pages
of one template share bands without being alike: bands that hold many texts are split by further
hashes, and only texts whose whole signatures agree are joined into groups. A group's full sets
are compared in blocks of bounded size, so no task holds a large group and no pair is written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.graphs import bound_batches, connected_components, saved, set_aside
from factloom.llm.groups import compared_blocks, cut_groups, first_tied, likely_members, linked_classes
from factloom.llm.text_arrays import mix, shingles_of, slices

# A band of more different texts than this is split, if that saves comparisons.
CROWD = 256


def bands_needed(threshold: float, recall: float, rows: int) -> int:
    """How many bands of so many hashes find a pair at the threshold with this chance."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(threshold, 1 - 1e-9) ** rows)))


def choose_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """The number of bands, and of hashes in each, that find a pair at the threshold with this chance.

    More hashes in a band let fewer dissimilar pairs through, so the most that ``max_hashes`` allows are taken.
    """
    best = (1, 1)
    for rows in range(1, max_hashes + 1):
        bands = bands_needed(threshold, recall, rows)
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def least_equal(threshold: float, recall: float, hashes: int) -> int:
    """In how many of its hashes a pair at the threshold agrees with this chance, at least."""
    missed = 0.0
    for equal in range(hashes + 1):
        missed += math.comb(hashes, equal) * threshold**equal * (1 - threshold) ** (hashes - equal)
        if missed > 1 - recall:
            return equal
    return hashes


def _signatures(bands: int, rows: int, size: int):
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                grams, text = shingles_of(texts[part], size)
                counts = np.bincount(text, minlength=part.stop - part.start)
                full = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[full]
                copy = np.zeros(len(counts), np.uint64)
                keys = np.zeros((len(full), bands), np.uint64)
                signs = np.zeros((len(full), bands * rows), np.uint8)
                if len(full):
                    copy[full] = mix(np.add.reduceat(mix(grams), starts))
                    for k, factor in enumerate(factors):
                        least = mix(np.minimum.reduceat(grams * factor, starts) + np.uint64(k))
                        keys[:, k // rows] = mix(keys[:, k // rows] + least)
                        signs[:, k] = least >> np.uint64(56)
                found: list[list[int]] = [[]] * len(counts)
                signature = [b""] * len(counts)
                for i, x, y in zip(full, keys.view(np.int64).tolist(), signs, strict=True):
                    found[i], signature[i] = x, y.tobytes()
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "row": batch["row"].iloc[part], "copy": copy.view(np.int64), "grams": counts,
                                    "bands": found, "signature": signature})
    return read


def _further_bands(hashes: int, bands: int, rows: int, level: int):
    """Split a band: narrower ones for each signature in it, by other choices of its hashes."""
    picks = np.random.default_rng(level).permuted(np.tile(np.arange(hashes), (bands, 1)), axis=1)[:, :rows]

    @F.pandas_udf("array<long>")
    def read(signatures: pd.Series, band: pd.Series) -> pd.Series:
        signs = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, hashes).astype(np.uint64)
        key = mix(band.to_numpy(np.int64).view(np.uint64))[:, None] + np.arange(bands, dtype=np.uint64)
        for column in picks.T:
            key = mix(key + signs[:, column])
        return pd.Series(list(key.view(np.int64)))
    return read


def split_crowded(banded: DataFrame, signatures: DataFrame, hashes: int, bands: int, rows: int) -> DataFrame:
    """Bands of two or more nodes, crowded ones split into narrower bands: node, band.

    A band is split while that at least halves the pairs to compare. Texts that are really alike stay
    together in most of the narrower bands, so a band full of them is left as it is.
    """
    done = None
    for level in count():
        sizes = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
        banded = saved(banded.join(sizes, "band"), "bands")
        ready = banded.where(F.col("size") <= CROWD).select("node", "band")
        done = ready if done is None else done.union(ready)
        crowded = banded.where(F.col("size") > CROWD)
        if not crowded.limit(1).count():
            return done
        split = saved(crowded.join(signatures, "node").select("node", "band", "size", _further_bands(hashes, bands, rows, level)("signature", "band").alias("narrower")), "bands")
        pairs = (split.groupBy("band", "size", F.col("narrower")[0]).agg(F.count("*").alias("n"))
                 .groupBy("band", "size").agg((bands * F.sum(F.col("n") * F.col("n"))).alias("pairs")))
        kept = pairs.where(F.col("pairs") * 2 >= F.col("size") * F.col("size")).select("band")
        done = done.union(split.join(kept, "band", "left_semi").select("node", "band"))
        banded = split.join(kept, "band", "left_anti").select("node", F.explode("narrower").alias("band"))


def _ties(least: int):
    """Tie the members of each band whose signatures agree in ``least`` hashes or more to the first of them."""
    def tie(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["band", "packed"])
        packed = np.frombuffer(b"".join(block["packed"]), np.uint8).reshape(len(block), -1)
        nodes, signs = packed[:, :8].copy().view(">i8").ravel().astype(np.int64), packed[:, 8:].T.copy()
        a, b = [], []
        for members in np.split(np.arange(len(block)), np.flatnonzero(np.diff(block["band"].to_numpy())) + 1):
            equal = np.zeros((len(members), len(members)), np.uint16)
            for sign in signs[:, members]:
                equal += sign[:, None] == sign
            root = first_tied(equal >= least)
            tied = root != np.arange(len(members))
            a.append(nodes[members[root[tied]]])
            b.append(nodes[members[tied]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})
    return tie


def _gram_sets(size: int):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text").tolist()
            for part in slices(texts):
                grams, text = shingles_of(texts[part], size)
                sets = np.split(grams, np.searchsorted(text, np.arange(1, part.stop - part.start)))
                yield batch.iloc[part].assign(packed=[x.tobytes() for x in sets])
    return read


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    kept = common[column]
    owner, column = owner[kept], (np.cumsum(common) - 1)[column[kept]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        table = np.zeros((len(sets), min(4096, int(common.sum()) - low)), np.float32)
        table[owner[a:b], column[a:b] - low] = 1
        shared += table @ table.T
    np.fill_diagonal(shared, [len(s) for s in sets])
    return shared


def _similar(threshold: float):
    """Which two of the sets, given as bytes, have a Jaccard similarity of ``threshold`` or more."""
    def compare(packed: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(x, np.uint64) for x in packed]
        sizes, shared = np.array([len(s) for s in sets], np.float32), _shared_counts(sets)
        return shared >= threshold * (sizes[:, None] + sizes - shared) * (1 - 1e-6)
    return compare


def ngram_classes(docs: DataFrame, *, size: int = 5, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """One row for each document: doc_id, row, component, class_id, links.

    Documents are in one class if a chain of similar pairs ties them; class_id is the smallest
    doc_id in it, component tells classes apart where ids are missing or repeated. links is the number of different texts that this one is similar to, exact copies
    not counted. row is a hash of doc_id and text. Texts are compared by their words, lower-cased
    and without punctuation; one with fewer than ``size`` words is similar to its copies only, and
    texts without any word, NULL ones included, are copies of each other. ``recall`` is the chance
    that a pair right at the threshold shares a band; of those that do, one in 2,000 is lost where
    signatures are compared, and one more each time that a crowded band is split. Any candidate is
    decided exactly.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    bands, rows = choose_bands(threshold, recall)
    signed = saved(texts.mapInPandas(_signatures(bands, rows, size), "doc_id long, row long, copy long, grams long, bands array<long>, signature binary"), "signatures")
    one = saved(signed.where("grams > 0").groupBy(F.col("copy").alias("node")).agg(F.min(F.struct("row", F.col("grams").alias("weight"), "bands", "signature")).alias("of")).select("node", "of.*"), "distinct")
    signatures = one.select("node", "signature")
    banded = split_crowded(one.select("node", F.explode("bands").alias("band")), signatures, bands * rows, bands_needed(threshold, 0.9995, rows), rows)
    packed = banded.join(signatures, "node").select(F.concat(F.unhex(F.lpad(F.hex("node"), 16, "0")), "signature").alias("packed"), "band")
    ties = compared_blocks(packed, _ties(least_equal(threshold, 0.9995, bands * rows)), "a long, b long")
    groups = connected_components(ties).withColumnRenamed("component", "group")
    members = saved(cut_groups(groups.join(one, "node").select("node", "row", "weight", "group")), "members")
    sets = likely_members(texts, members, "row").join(members, "row").select("text", "node", "group", "cuts").mapInPandas(_gram_sets(size), "node long, group long, cuts int, packed binary")
    named = linked_classes(sets, _similar(threshold)).withColumnRenamed("node", "copy")
    firsts = (signed.groupBy("copy").agg(F.min("doc_id").alias("first")).join(named, "copy", "left")
              .select("copy", "first", F.coalesce("component", "copy").alias("component"), F.coalesce("links", F.lit(0)).alias("links")))
    classes = firsts.join(firsts.groupBy("component").agg(F.min("first").alias("class_id")), "component")
    return signed.select("doc_id", "row", "copy").join(classes, "copy").select("doc_id", "row", "component", "class_id", "links")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links: doc_id, class_id, links."""
    return ngram_classes(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "class_id", "links")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, with all its columns.

    The one with the smallest doc_id stays; of repeated rows, one does.
    """
    docs, named = set_aside(docs)
    classes = ngram_classes(docs)
    kept = classes.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    return named(keyed.join(kept.select(F.col("first.row").alias("_row")), "_row", "left_semi").dropDuplicates(["_row"]).drop("_row"))
