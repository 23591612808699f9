"""From candidates that share a band to exactly verified links and classes.

What shares a band isn't paired there. Candidates are joined into groups first, and the members of
a group are compared in blocks of bounded size, so that no task holds a large group and no pair is
ever written.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.llm.graphs import connected_components, saved

BLOCK_MEMBERS = 600
BLOCK_WEIGHT = 1_000_000
MARKS = 1 << 25


def likely_members(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """The rows whose key some member has, and a few others, so that a join needn't shuffle all rows.

    The members' keys are marked in bitmaps of 4 MB in all, whatever their number, so these can
    always be broadcast. With more members more of the other rows stay; none that has a member's key goes.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARKS))
    marks = members.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks"))
    bit = F.bitmap_bit_position(place)
    octet = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = F.floor(octet / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_bucket").where(marked).drop("_bucket", "_marks")


def cut_groups(members: DataFrame) -> DataFrame:
    """Add into how many parts each group is cut (cuts), by its members and their weight (long)."""
    members = saved(members, "members")
    cuts = members.groupBy("group").agg(F.greatest(F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("weight") / BLOCK_WEIGHT)).cast("int").alias("cuts"))
    return members.join(cuts, "group")


def first_tied(near: np.ndarray) -> np.ndarray:
    """The first member that each one is tied to by a chain of links; every member is linked to itself."""
    label = np.arange(len(near))
    while True:
        least = np.where(near, label, len(near)).min(1)
        if (least == label).all():
            return label
        label = least


def compared_blocks(banded: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``compare`` finds among the members of each band. ``banded`` has band (long) and the columns that make up a member.

    It gets whole bands, several at a time. A band of many members is cut into parts, each two of
    which meet in a block of their own.
    """
    parts = int(banded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = banded.groupBy("band").count().where(F.col("count") > 4 * BLOCK_MEMBERS).select("band", F.ceil(F.col("count") / (2 * BLOCK_MEMBERS)).cast("int").alias("cuts"))
    cut = banded.join(F.broadcast(large), "band", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    chunk, other = F.pmod(F.xxhash64(*[c for c in banded.columns if c != "band"]), F.col("cuts")).cast("int"), F.col("other")
    block = F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("band"), F.lit(16 * parts))).otherwise(F.xxhash64("band", F.least(chunk, other), F.greatest(chunk, other)))
    blocks = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))).select(*banded.columns, block.alias("block"))
    return blocks.repartition(parts, "block").groupBy("block").applyInPandas(compare, schema)


def _compare(linked: Callable[[list[bytes]], np.ndarray]):
    """Compare the members of each group in a block: each one's links, and the first member it is tied to."""
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, rows in block.drop_duplicates(["group", "node"]).sort_values(["group", "node"]).groupby("group", sort=False):
            near = linked(rows["packed"].tolist())
            np.fill_diagonal(near, True)
            low, high, chunk = (rows[c].to_numpy() for c in ("low", "high", "chunk"))
            label = first_tied(near)
            # Two parts of a group meet in a block of their own; pairs within a part count where it meets itself.
            counted = near & ((chunk[:, None] != chunk) | (low == high)[:, None])
            np.fill_diagonal(counted, False)
            nodes = rows["node"].to_numpy()
            found.append(pd.DataFrame({"node": nodes, "links": counted.sum(1), "root": nodes[label]}))
        return pd.concat(found)
    return compare


def linked_classes(members: DataFrame, linked: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Classes of members tied by links: node, component (the smallest node), links (how many each has).

    ``members`` has node, group, cuts and packed (binary); ``linked`` tells which two of some packed
    members are linked. Each two parts of a group, and each part with itself, form a block.
    """
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk, other = F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int"), F.col("other")
    low, high = F.least("chunk", other), F.greatest("chunk", other)
    block = F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("group"), F.lit(16 * parts))).otherwise(F.xxhash64("group", low, high))
    blocks = (members.withColumn("chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
              .select("node", "group", "packed", "chunk", low.alias("low"), high.alias("high"), block.alias("block")))
    compared = saved(blocks.repartition(parts, "block").groupBy("block").applyInPandas(_compare(linked), "node long, links long, root long"), "links")
    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return compared.groupBy("node").agg(F.sum("links").alias("links")).join(classes, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "links")
