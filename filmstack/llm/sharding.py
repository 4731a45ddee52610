"""Placing documents on shards with a hierarchical weighted hash tree.

Shards hang below racks, and racks below regions.  At every level each child
draws an exponential variate from a hash of (key, child) with its weight as
the rate, and the smallest draw wins.  A child wins in proportion to its
weight, and its draw depends on nothing but the key, its path and its weight.
A weight change therefore moves keys only into or out of the subtrees whose
weights changed.  A shard added as a region of its own changes no other
weight, so keys move only into the new shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmstack.llm.common import read_table
from filmstack.session import materialize


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


#: Eight equal shards: two regions of two racks with two shards each.
EIGHT_SHARDS = tuple(Shard(f"region{i // 4}", f"rack{i // 2 % 2}", i) for i in range(8))


def add_shard(tree: tuple[Shard, ...], weight: float = 1.0) -> tuple[Shard, ...]:
    """``tree`` with one more shard in a new region, which takes keys from all
    other shards and moves none between them."""
    number = max((s.number for s in tree), default=-1) + 1
    return (*tree, Shard(f"region-of-{number}", "rack0", number, weight))


def _children(tree: tuple[Shard, ...]) -> dict[str, dict[str, float]]:
    """Weights of the children of every inner node, by path."""
    nodes: dict[str, dict[str, float]] = {}
    for s in tree:
        if s.weight <= 0:
            continue
        path = ""
        for name in (s.region, s.rack, str(s.number)):
            child = f"{path}/{name}"
            level = nodes.setdefault(path, {})
            level[child] = level.get(child, 0.0) + s.weight
            path = child
    return nodes


def shard_of(key: Column, tree: tuple[Shard, ...]) -> Column:
    """The shard number that ``key`` falls on.  A null key is a key like any
    other."""
    nodes = _children(tree)
    if not nodes:
        raise ValueError("the tree has no shard with a positive weight")
    weights = F.create_map(*[
        x
        for path, level in nodes.items()
        for x in (
            F.lit(path),
            F.array(*[F.struct(F.lit(c).alias("path"), F.lit(w).alias("weight")) for c, w in level.items()]),
        )
    ])
    text = F.coalesce(key.cast("string"), F.lit("\0null"))

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(text, child["path"]), 11)
        return F.struct(
            (-F.log((bits + F.lit(0.5)) / F.lit(2.0**53)) / child["weight"]).alias("draw"),
            child["path"].alias("path"),
        )

    node = F.lit("")
    for _level in ("region", "rack", "shard"):
        node = F.array_min(F.transform(weights[node], draw))["path"]
    return F.substring_index(node, "/", -1).cast("int")


def place_documents(
    docs: DataFrame, tree: tuple[Shard, ...], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document with its shard and its slot there.

    ``size`` is the number of UTF-8 bytes plus 1 and ``text_crc32`` the
    checksum of the text; a null text counts as empty.  ``slot`` numbers the
    rows of each shard from 0 without gaps.  ``grown_shard`` is the shard with
    one more shard in the tree.  Repeated rows and keys each get a slot of
    their own.  Other columns are dropped.

    Slots are counted per (shard, input partition), then shifted by the counts
    of the partitions before, so neither a large shard nor a frequent key ends
    up in one task.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = materialize(
        docs.select(
            F.col(key),
            (F.octet_length(body).cast("long") + 1).alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.lit("key").alias("law"),
            shard_of(F.col(key), tree).alias("shard"),
            shard_of(F.col(key), add_shard(tree)).alias("grown_shard"),
            F.spark_partition_id().alias("_part"),
        ),
        "shards",
    )
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        placed.groupBy("shard", "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    )
    within = Window.partitionBy("shard", "_part").orderBy(key, "size", "text_crc32")
    return (
        placed.withColumn("_row", F.row_number().over(within))
        .join(bases, ["shard", "_part"])
        .select(
            key, "size", "text_crc32", "law", "shard",
            (F.col("_base") + F.col("_row") - 1).alias("slot"), "grown_shard",
        )
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents on eight equal shards."""
    return place_documents(read_table(spark, root, "documents"), EIGHT_SHARDS)
