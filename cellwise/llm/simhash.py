"""Near duplicates by SimHash fingerprints, searched with vantage-point trees.

A fingerprint has a bit set when over half of the hashes of the text's word shingles
have it set, so texts with mostly equal shingles differ in few bits. Fingerprints that
differ in at most ``MAX_BITS`` bits are linked.

Distinct fingerprints are dealt to shards by a vantage-point tree: each node splits
them by their Hamming distance to one fingerprint. By the triangle inequality two linked
fingerprints have nearly the same distance, so only those just inside a boundary must
also look across it; all other branches are pruned. A shard splits its own rows in the
same way until exact comparison is cheap, and reports its links as one star for each
group, however many pairs the group has. Stars of all shards are joined to components.

Defined results for odd rows: a null, empty or blank text has fingerprint 0 and is linked
like any other; rows without an id take part and are never named as a component's
id; a component of such rows only has a null id; repeated rows get equal results;
an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.operators.components import component_roots
from cellwise.llm.storage import bounded_sample, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

#: Fingerprints that a shard is meant to hold. The tree of shards is built from a sample of 8 bytes a row,
#: which has as many rows for each shard as stated here, but not fewer than the second number.
SHARD_ROWS = 20_000
SAMPLE_ROWS = (64, 50_000)
#: Fingerprints that are compared with each other directly.
BLOCK = 1024


def fingerprint(text: str | None) -> int:
    """The 64-bit fingerprint of a whole text."""
    words = (text or "").encode().lower().split()  # of bytes, both know ASCII only, as intended
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


@F.pandas_udf(T.LongType())
def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprints of a text column, as signed numbers of the same 64 bits."""
    for texts in batches:
        yield pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))


def distance(prints: np.ndarray, other: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ other).astype(np.int16)


@dataclass(frozen=True)
class Vantage:
    """A split of fingerprints by their distance to ``point``: near ones are at most ``radius`` away."""

    point: np.uint64
    radius: int
    near: Vantage | int
    far: Vantage | int


def split(prints: np.ndarray) -> tuple[np.uint64, int]:
    """The point, of a few spread over the rows, whose distances differ most, and the median distance."""
    points = prints[:: max(1, len(prints) // 8)][:8]
    point = max(points, key=lambda p: distance(prints, p).std())
    return point, int(np.median(distance(prints, point)))


def sides(prints: np.ndarray, point: np.uint64, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which fingerprints go near and far. Near ones that may be linked across the boundary go to both."""
    away = distance(prints, point)
    return away <= radius, away > radius - MAX_BITS


def build_tree(prints: np.ndarray, shards: int) -> Vantage | int:
    """A tree whose leaves are shards, numbered from 0 in order."""
    numbers = iter(range(1 << 30))

    def grow(rows: np.ndarray, leaves: int) -> Vantage | int:
        if leaves < 2 or len(rows) < 16:
            return next(numbers)
        point, radius = split(rows)
        near = distance(rows, point) <= radius
        if near.all():
            return next(numbers)
        return Vantage(point, radius, grow(rows[near], leaves // 2), grow(rows[~near], leaves - leaves // 2))

    return grow(prints, shards)


def route(tree: Vantage | int, prints: np.ndarray) -> list[list[int]]:
    """The shards that each fingerprint must visit."""
    visits: list[list[int]] = [[] for _ in prints]

    def descend(node: Vantage | int, rows: np.ndarray) -> None:
        if isinstance(node, int):
            for row in rows:
                visits[row].append(node)
        elif len(rows):
            near, far = sides(prints[rows], node.point, node.radius)
            descend(node.near, rows[near])
            descend(node.far, rows[far])

    descend(tree, np.arange(len(prints)))
    return visits


def _unite(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Gives all rows that the pairs (left, right) connect the same root, the lowest row."""
    while True:
        a, b = roots[left], roots[right]
        open_pairs = a != b
        if not open_pairs.any():
            return
        left, right, a, b = (x[open_pairs] for x in (left, right, a, b))
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(above := roots[roots], roots):
            roots[:] = above


def local_roots(prints: np.ndarray) -> np.ndarray:
    """For distinct fingerprints of one shard, the row of the lowest one each is connected to."""
    roots = np.arange(len(prints))

    def compare(rows: np.ndarray) -> None:
        for i in range(0, len(rows), BLOCK):
            for j in range(i, len(rows), BLOCK):
                a, b = rows[i : i + BLOCK], rows[j : j + BLOCK]
                left, right = np.nonzero(distance(prints[a][:, None], prints[b][None, :]) <= MAX_BITS)
                _unite(roots, a[left], b[right])

    def descend(rows: np.ndarray) -> None:
        if len(rows) > BLOCK:
            near, far = sides(prints[rows], *split(prints[rows]))
            if max(near.sum(), far.sum()) < 0.8 * len(rows):
                descend(rows[near])
                descend(rows[far])
                return
        compare(rows)

    descend(rows=roots.copy())
    return roots


def _shard_links(shard: pd.DataFrame) -> pd.DataFrame:
    prints = np.sort(shard["fp"].to_numpy().view(np.uint64))
    roots = local_roots(prints)
    linked = roots != np.arange(len(prints))
    return pd.DataFrame({"node": prints[linked].view(np.int64), "other": prints[roots[linked]].view(np.int64)})


def links_between(distinct: DataFrame) -> DataFrame:
    """(node, other) links that connect all distinct fingerprints (column ``fp``) within reach of each other."""
    shards = -(-distinct.count() // SHARD_ROWS)
    drawn = max(SAMPLE_ROWS[0] * shards, SAMPLE_ROWS[1])
    sample = bounded_sample(distinct.select("fp"), "fp", drawn).toPandas()["fp"].to_numpy(np.int64)
    tree = build_tree(np.sort(sample.view(np.uint64)), shards)

    @F.pandas_udf("array<int>")
    def visits(prints: pd.Series) -> pd.Series:
        return pd.Series(route(tree, prints.to_numpy(np.int64).view(np.uint64)), dtype=object)

    dealt = distinct.select("fp", F.explode(visits("fp")).alias("shard"))
    return dealt.groupBy("shard").applyInPandas(_shard_links, "node long, other long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, fp, component_id) for every document; the id is the smallest of the component."""
    return _components(docs).select("doc_id", "fp", "component_id")


def _components(docs: DataFrame) -> DataFrame:
    """Also with ``root``, which is unique to a component, and a hash of the text in ``text_hash``."""
    prints = stored(docs.select("doc_id", fingerprints("text").alias("fp"), F.xxhash64("text").alias("text_hash")), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(links_between(distinct))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(ids, "root"), "fp").select("doc_id", "fp", "component_id", "root", "text_hash")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest id, with its own columns.

    Rows that repeat an id with a different text are different documents. Rows without an id
    cannot be named and all stay.
    """
    named = _components(docs).where("doc_id = component_id")
    kept = named.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("_kept")).select("_kept")
    own = docs.withColumn("_own", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    chosen = own.join(kept, F.col("_own") == F.col("_kept"), "left_semi").dropDuplicates(["_own"]).drop("_own")
    return chosen.union(docs.where("doc_id IS NULL"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint, as 16 hexadecimal digits, and component."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
