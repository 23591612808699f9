"""A manifest of a dataset: hash trees over its rows, from which any row can be proven.

Every group of rows has a tree of its own, and a last tree joins the groups' roots. A tree is cut
into subtrees of 4096 leaves, which tasks build one by one; their roots are the leaves of the next
layer, until one subtree is left. A subtree is stored in van Emde Boas order: the upper half of its
levels first, then each tree below it, all laid out the same way. A node's address follows from its
level and place alone, and the few nodes on the way from a leaf to the root lie close together
however memory is divided into blocks.

Digests are SHA-256 in hexadecimal. Each two neighbours are hashed together; where one is left over,
it is hashed alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factloom.llm.graphs import bound_batches, saved

LEVELS = 12
DIGEST = 32
RECORD = ("doc_id", "source", "lang", "n_chars", "text")


def veb_address(levels: int, level: int, place: np.ndarray) -> np.ndarray:
    """Where the nodes of one level are stored in a complete tree of ``levels`` levels (the root's is 0)."""
    if levels == 1:
        return np.zeros_like(place)
    top = levels // 2
    if level < top:
        return veb_address(top, level, place)
    below = levels - top
    tree, inside = place >> (level - top), place & ((1 << (level - top)) - 1)
    return (1 << top) - 1 + tree * ((1 << below) - 1) + veb_address(below, level - top, inside)


def _height(size: int) -> int:
    """Levels above the leaves in a subtree of a tree with so many leaves: full, unless it stands alone."""
    return LEVELS if size > 1 << LEVELS else (size - 1).bit_length()


def build_subtree(leaves: Sequence[str], height: int) -> bytes:
    """The digests of a subtree in van Emde Boas order; places without a node are left empty."""
    stored = np.zeros(((2 << height) - 1, DIGEST), np.uint8)
    nodes = list(leaves)
    for level in range(height, -1, -1):
        stored[veb_address(height + 1, level, np.arange(len(nodes)))] = np.frombuffer(bytes.fromhex("".join(nodes)), np.uint8).reshape(-1, DIGEST)
        if level:
            nodes = [sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
    return stored.tobytes()


def read_siblings(stored: bytes, height: int, leaves: int, place: np.ndarray) -> list[list[str]]:
    """For each leaf, its sibling at every level from the bottom up: ``<`` or ``>``, the side it is on, and its digest; empty where there is none."""
    nodes, steps = np.frombuffer(stored, np.uint8).reshape(-1, DIGEST), []
    for level in range(height, 0, -1):
        other = place ^ 1
        present = other < leaves
        digests = nodes[veb_address(height + 1, level, np.where(present, other, place))].tobytes().hex()
        steps.append([(">" if o & 1 else "<") + digests[i:i + 2 * DIGEST] if there else ""
                      for i, o, there in zip(range(0, len(digests), 2 * DIGEST), other.tolist(), present.tolist(), strict=True)])
        place, leaves = place >> 1, (leaves + 1) >> 1
    return [list(s) for s in zip(*steps, strict=True)] if steps else [[] for _ in place]


def leaf_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row: each value's length in bytes and its text, ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def add_places(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree in order of ``key``, ties by digest: adds place, and size, the leaves of the tree.

    ``leaves`` has tree (string), key and leaf. Ranges of keys are sorted apart and counted; the sums
    of the counts before it give each range its first place.
    """
    ordered = leaves.repartitionByRange("tree", "key", "leaf").sortWithinPartitions("tree", "key", "leaf")
    ordered = saved(ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "leaves")
    parts = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "first", "shift")


def _subtrees(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    size = int(rows["size"].iloc[0])
    height = _height(size)
    stored = build_subtree(rows["leaf"].tolist(), height)
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "block": rows["block"].iloc[:1], "size": size, "leaves": len(rows), "height": height,
                         "nodes": [stored], "top": [stored[:DIGEST].hex()]})


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """The subtrees of all trees, layer by layer from the bottom. ``leaves`` has tree, place, size and leaf.

    Each layer has tree, block (the subtree's place in its layer), size, leaves, height, nodes (the
    digests in van Emde Boas order) and top, the digest of its root.
    """
    layers, nodes = [], leaves.select("tree", "place", "size", "leaf")
    while True:
        blocks = nodes.withColumn("block", F.shiftright("place", LEVELS)).groupBy("tree", "block").applyInPandas(
            _subtrees, "tree string, block long, size long, leaves long, height int, nodes binary, top string")
        layers.append(saved(blocks, "subtrees"))
        nodes = layers[-1].where(F.col("size") > 1 << LEVELS).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / (1 << LEVELS)).cast("long").alias("size"), F.col("top").alias("leaf"))
        if not nodes.limit(1).count():
            return layers


def roots(layers: list[DataFrame]) -> DataFrame:
    """The root of every tree: tree, root."""
    found = [layer.where(F.col("size") <= 1 << LEVELS).select("tree", F.col("top").alias("root")) for layer in layers]
    return found[0] if len(found) == 1 else found[0].union(roots(layers[1:]))


def _all_siblings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The proofs of all leaves of upper subtrees, which are the subtrees of the layer below."""
    for batch in batches:
        for b in batch.itertuples():
            own = read_siblings(b.nodes, b.height, b.leaves, np.arange(b.leaves))
            yield pd.DataFrame({"tree": b.tree, "block": (b.block << LEVELS) + np.arange(b.leaves), "above": [s + list(b.above) for s in own]})


def _own_siblings(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    if not len(rows) or not len(block):
        return rows.assign(proof=None).iloc[:0].drop(columns=["tree", "place"])
    b = block.iloc[0]
    own = read_siblings(b["nodes"], b["height"], b["leaves"], rows["place"].to_numpy() & ((1 << LEVELS) - 1))
    return rows.drop(columns=["tree", "place"]).assign(proof=[s + list(b["above"]) for s in own])


def add_proofs(leaves: DataFrame, layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Give each leaf its proof: the siblings on its way up, from the stored subtrees.

    ``leaves`` has tree, place and leaf; further columns stay. ``above`` has, for each tree, the siblings
    above its root (array of strings), which end each proof, and further columns that the result gets.
    """
    given = above.select("tree", "above")
    upper = None
    for layer in reversed(layers):
        alone = layer.where(F.col("size") <= 1 << LEVELS).join(given, "tree")
        whole = alone if upper is None else alone.unionByName(layer.where(F.col("size") > 1 << LEVELS).join(upper, ["tree", "block"]))
        if layer is not layers[0]:
            upper = whole.select("tree", "block", "height", "leaves", "nodes", "above").mapInPandas(_all_siblings, "tree string, block long, above array<string>")
    kept = [f for f in leaves.schema.fields if f.name not in ("tree", "place", "size")]
    rows = leaves.select("tree", "place", *[f.name for f in kept], F.shiftright("place", LEVELS).alias("block"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    proven = rows.groupBy("tree", "block").cogroup(whole.groupBy("tree", "block")).applyInPandas(
        lambda mine, block: _own_siblings(mine, block)[[*[f.name for f in kept], "block", "proof"]].assign(tree=block["tree"].iloc[0] if len(block) else None),
        f"{schema}, block long, proof array<string>, tree string")
    return proven.drop("block").join(above.drop("above"), "tree").drop("tree")


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf leads to with the siblings of its proof. A row is genuine if that is the manifest's root."""
    def step(digest: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 2 * DIGEST)
        return F.sha2(F.when(sibling.startswith("<"), F.concat(other, digest)).otherwise(F.concat(digest, other)), 256)
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, step)


def manifest(docs: DataFrame, *, group: str = "lang", key: str = "doc_id", leaf: Column | None = None, carried: Sequence[Column] = ()) -> DataFrame:
    """The proof of every row, with its leaf, its group's root (subroot) and the root of all.

    Rows are in one tree for each value of ``group``, in order of ``key``; NULL is a value of its own, and
    comes first in both. Equal rows have leaves of their own. ``carried`` names further columns to keep.
    """
    bound_batches(docs.sparkSession)
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    digest = leaf_digest([F.col(c) for c in RECORD]) if leaf is None else leaf
    # Hashing comes before sorting, so texts are read once and don't move.
    leaves = add_places(saved(docs.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("leaf"), *carried), "digests"))
    layers = build_trees(leaves)
    subroots = add_places(roots(layers).select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf")))
    top = build_trees(subroots)
    end = roots(top).select("tree", F.lit([]).cast("array<string>").alias("above"), "root")
    above = add_proofs(subroots, top, end).select(F.col("key").alias("tree"), F.col("leaf").alias("subroot"), F.col("proof").alias("above"), "root")
    return add_proofs(leaves, layers, above).withColumnRenamed("key", key)


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove every document against the manifest of the table, and show that changed ones fail.

    Of the documents whose id has a CRC-32 divisible by 7, a changed copy with one more in n_chars is
    tried, not the document itself. proof_sha256 is the digest of all siblings of the proof.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    record = {c: F.col(c) for c in RECORD} | {"n_chars": F.col("n_chars").cast("long") + 1}
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    tried = F.when(changed, leaf_digest(list(record.values()))).alias("tried")
    found = manifest(docs, carried=[tried]).withColumn("folded_root", folded(F.coalesce("tried", "leaf"), "proof"))
    siblings = F.concat_ws("", F.transform("proof", lambda s: F.substring(s, 2, 2 * DIGEST)))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
