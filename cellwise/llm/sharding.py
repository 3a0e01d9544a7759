"""Placement of documents on shards by a weighted hash tree of regions, racks and shards.

A document descends from the root: at each level every child draws an arrival time
from the hash of the document's key and the child's name, divided by the child's
weight, and the earliest child takes the document. A child therefore gets
documents in proportion to its weight, and a change of weights moves documents only
into or out of the subtrees whose weight changed.

Placement needs nothing but the key and the tree, so it is an expression of the
scan. Numbering the rows within a shard (``with_slots``) shuffles narrow rows only.

Defined results for odd rows: a null key is a key of its own, so all its rows share
one shard; rows that repeat a key go to the same shard and get slots of their own; a
null text has size 1. An empty table gives an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.llm.storage import stored


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Rack numbers are unique across regions."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    shards: tuple[Shard, ...]

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> ShardTree:
        """Equal shards: ``shards`` in each of ``racks`` racks in each of ``regions`` regions."""
        return cls(
            tuple(
                Shard(number=n, region=n // (racks * shards), rack=n // shards) for n in range(regions * racks * shards)
            )
        )

    def with_new_region(self, weight: float = 1.0) -> ShardTree:
        """One more shard in a region of its own.

        The new region only takes documents, and has a single shard to put them on, so
        no document moves between existing shards. A shard added to an existing rack would
        raise its region's weight, and documents drawn into the region could land on its
        older shards.
        """
        new = Shard(*(1 + max(getattr(s, part) for s in self.shards) for part in ("number", "region", "rack")), weight)
        return ShardTree((*self.shards, new))

    def children(self, parent: str | None, child: str) -> dict[int, dict[int, float]]:
        """Summed weight of each child, by parent (0 for the root)."""
        found: dict[int, dict[int, float]] = {}
        for shard in self.shards:
            if shard.weight > 0:
                under = found.setdefault(getattr(shard, parent) if parent else 0, {})
                number = getattr(shard, child)
                under[number] = under.get(number, 0.0) + shard.weight
        return found


def _earliest(key: Column, level: str, children: dict[int, float]) -> Column:
    """The child that draws the earliest weighted arrival time for the key."""

    def draw(number: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(level), F.lit(number), key), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / weight).alias("at"), F.lit(number).alias("number"))

    return F.array_min(F.array(*[draw(*child) for child in sorted(children.items())]))["number"]


def place(docs: DataFrame, tree: ShardTree, key: str = "doc_id", into: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row in a column named ``into``."""
    level, parent = docs.withColumn("_node", F.lit(0)), None
    for child in ("region", "rack", "number"):
        below = tree.children(parent, child)
        chosen = F.coalesce(
            *[F.when(F.col("_node") == node, _earliest(F.col(key), child, under)) for node, under in below.items()]
        )
        level, parent = level.withColumn("_node", chosen), child
    return level.withColumn(into, F.col("_node")).drop("_node")


def with_slots(placed: DataFrame) -> DataFrame:
    """Rows numbered within their shard from 0 without gaps, in a column named ``slot``, which replaces one of that name.

    Rows are numbered within each task that read them; a table of row counts for each
    shard and task, which is small, says where each task's numbers start. So no task
    ever gets a whole shard.
    """
    rows = stored(placed.withColumn("_at", F.monotonically_increasing_id()), "placed").withColumn(
        "_task", F.shiftright("_at", 33)
    )
    counts = rows.groupBy("shard", "_task").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_task").orderBy("_at"))
    return (
        rows.withColumn("_within", within)
        .join(starts, ["shard", "_task"])
        .withColumn("slot", F.col("_start") + F.col("_within") - 1)
        .select(*[c for c in placed.columns if c != "slot"], "slot")
    )


#: The production layout: 2 regions of 2 racks of 4 equal shards.
TREE = ShardTree.even(regions=2, racks=2, shards=4)


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and slot, and the shard it would have after adding one more.

    The law is ``key``: the document's id and the tree alone decide.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = place(place(docs, TREE), TREE.with_new_region(), into="grown_shard")
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
