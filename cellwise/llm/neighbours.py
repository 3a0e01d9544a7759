"""Approximate nearest neighbours by learned partitions.

A bounded sample of vectors is linked to its nearest neighbours, and that graph is cut
into parts of equal size with few links between them. A linear classifier learns to
tell the parts from the vectors. It puts every vector into its most probable part, and
sends every query to several of the most probable ones, as many as the sample needs to
find ``RECALL`` of its neighbours. Parts that are still large are split again in the same way, each
by a sample and a classifier of its own, so parts keep their size however many vectors there
are. In the last parts queries are compared exactly.

Equal vectors are one entry that carries its smallest ids, as no others can be among
the nearest, so a vector that a third of all rows share costs no more than another.

Defined results for odd rows: vectors that are null, empty, zero or hold null or
non-finite components take no part; shorter vectors count as filled up with zeros; rows
that repeat an id are separate candidates, but none of them answers its own id; an
empty table, or one without queries, gives an empty table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.llm.storage import stored

NEAREST = 5
#: Distinct vectors that a part is meant to hold; one of over twice as many is split again.
PART_ROWS = 500
#: Parts that one split makes at most, the vectors it is learnt from and their neighbours in the graph.
SPLIT_PARTS = 32
SAMPLE_ROWS = 5_000
GRAPH_NEIGHBOURS = 10
#: Vectors, and queries, that one task sorts into parts or compares at once.
CHUNK_ROWS = 20_000
#: Share of the sample's neighbours that must lie in the parts a query visits.
RECALL = 0.97


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(unit: np.ndarray, most: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """The rows nearest to each row, without itself."""
    most, found = min(most, len(unit) - 1), []
    for start in range(0, len(unit), 256):
        near = unit[start : start + 256] @ unit.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        found.append(np.argpartition(-near, most - 1, axis=1)[:, :most])
    return np.concatenate(found)


def balanced_parts(unit: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """A part for each row: equal halves along the widest direction, then rows follow their neighbours while there is room."""
    part = np.zeros(len(unit), int)

    def halve(rows: np.ndarray, first: int, count: int) -> None:
        if count == 1:
            part[rows] = first
            return
        centred = unit[rows] - unit[rows].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order, low = np.argsort(along, kind="stable"), count // 2
        cut = len(rows) * low // count
        halve(rows[order[:cut]], first, low)
        halve(rows[order[cut:]], first + low, count - low)

    halve(np.arange(len(unit)), 0, parts)
    room = int(1.1 * len(unit) / parts) + 1
    for _ in range(rounds):
        votes = np.zeros((len(unit), parts))
        np.add.at(votes, (np.arange(len(unit))[:, None], part[graph]), 1)
        sizes, wish = np.bincount(part, minlength=parts), votes.argmax(axis=1)
        gain = votes[np.arange(len(unit)), wish] - votes[np.arange(len(unit)), part]
        for row in np.argsort(-gain, kind="stable")[: (gain > 0).sum()]:
            if sizes[wish[row]] < room:
                sizes[part[row]] -= 1
                sizes[wish[row]] += 1
                part[row] = wish[row]
    return part


@dataclass(frozen=True)
class Router:
    """The classifier's weights, and how many parts a query visits."""

    weights: np.ndarray
    visits: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts by falling probability for each vector."""
        return np.argsort(-(_unit(vectors) @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def learn(sample: np.ndarray, parts: int, steps: int = 300) -> Router:
    """Parts the neighbour graph of a sample and fits the classifier by gradient steps."""
    width = sample.shape[1]
    if parts < 2 or len(sample) < 4 * parts:
        return Router(np.zeros((width + 1, 1)), 1)
    unit = _unit(sample)
    graph = neighbour_graph(unit)
    goal = np.eye(parts)[balanced_parts(unit, graph, parts)]
    x = np.column_stack([unit, np.ones(len(unit))])
    weights, speed = np.zeros((width + 1, parts)), np.zeros((width + 1, parts))
    for _ in range(steps):
        scores = x @ weights
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - 5.0 * (x.T @ (chances - goal) / len(x) + 1e-5 * weights)
        weights = weights + speed
    order = Router(weights, parts).order(unit)
    place = np.argsort(order, axis=1)  # of each part in a row's order
    needed = place[np.arange(len(unit))[:, None], order[:, 0][graph[:, :NEAREST]]]
    return Router(weights, min(parts, 1 + int(np.quantile(needed, RECALL))))


def _is_usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _compare(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """The nearest ids of one chunk for each query: (head, vec_id, score), one more than asked for."""
    heads, found, values = [], [], []
    if len(entries) and len(queries):
        vectors = np.stack(entries["vector"].to_numpy()).astype(float)
        lengths, ids = np.linalg.norm(vectors, axis=1), entries["ids"].to_numpy()
        most = min(NEAREST + 1, len(vectors))
        for start in range(0, len(queries), 256):
            block = queries.iloc[start : start + 256]
            asked = np.stack(block["vector"].to_numpy()).astype(float)
            rough = _unit(asked) @ (vectors / lengths[:, None]).T
            least = np.partition(rough, -most, axis=1)[:, -most] - 1e-9
            for head, query, near, bound in zip(block["head"], asked, rough, least):
                rows = np.nonzero(near >= bound)[0]
                # the sum of a row does not depend on the rows around it, so ties stay ties
                scores = (vectors[rows] * query).sum(axis=1) / (lengths[rows] * np.sqrt((query * query).sum()))
                scores, names = np.repeat(scores, [len(i) for i in ids[rows]]), np.concatenate(ids[rows])
                best = np.lexsort((names, -scores))[: NEAREST + 1]
                heads.append(np.full(len(best), head))
                found.append(names[best])
                values.append(scores[best])
    columns = {"head": heads, "vec_id": found, "score": values}
    return pd.DataFrame({name: np.concatenate(parts) if parts else [] for name, parts in columns.items()})


def _learn_split(sample: pd.DataFrame) -> pd.DataFrame:
    """The classifier that splits one part, from vectors of it."""
    first = sample.sort_values("head").iloc[0]
    router = learn(np.stack(sample.sort_values("head")["vector"].to_numpy()).astype(float), int(first["parts"]))
    return pd.DataFrame({"part": [first["part"]], "weights": [router.weights.ravel()], "visits": [router.visits]})


def _move(rows: pd.DataFrame, router: pd.DataFrame) -> pd.DataFrame:
    """Rows of a part in the parts it is split into: vectors in the most probable one, queries in several."""
    if not len(rows):
        return rows.drop(columns="chunk")
    vectors = np.stack(rows["vector"].to_numpy()).astype(float)
    split = router.iloc[0]
    order = Router(split["weights"].reshape(vectors.shape[1] + 1, -1), split["visits"]).order(vectors)
    places = np.arange(order.shape[1]) < np.where(rows["ids"].isna(), split["visits"], 1)[:, None]
    row, place = np.nonzero(places)
    return rows.iloc[row].drop(columns="chunk").assign(part=split["first_part"] + order[row, place])


def _chunk(of: str) -> Column:
    """A row's chunk, of as many as the number of rows in ``of`` makes necessary."""
    return F.pmod(F.xxhash64("head"), _chunks(of))


def _chunks(of: str) -> Column:
    return F.greatest(F.ceil(F.col(of) / CHUNK_ROWS), F.lit(1))


def _each_chunk(of: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), _chunks(of) - 1))


def _part_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("part").agg(F.count("ids").alias("vectors"), F.count_if(F.isnull("ids")).alias("queries"))


def into_parts(rows: DataFrame, vectors: int) -> DataFrame:
    """Spreads vectors, and queries (rows whose ``ids`` are null), over parts of about ``PART_ROWS`` vectors.

    ``rows`` has head, vector and ids. A query comes back once for each part it visits. Vectors that no
    classifier can tell apart may stay together in a larger part.
    """
    rows = rows.withColumn("part", F.lit(0).cast("long"))
    for _ in range(2 + math.ceil(math.log(max(1, vectors / PART_ROWS), SPLIT_PARTS))):
        large = stored(_part_sizes(rows).where(F.col("vectors") > 2 * PART_ROWS), "large-parts")
        if large.isEmpty():
            break
        drawn = F.pmod(F.xxhash64(F.lit("sample"), "head"), F.lit(1 << 30)) / float(1 << 30)
        parts = F.least(F.ceil(F.col("vectors") / PART_ROWS), F.lit(SPLIT_PARTS)).alias("parts")
        sample = rows.where("ids IS NOT NULL").join(large, "part").where(drawn < SAMPLE_ROWS / F.col("vectors"))
        learnt = sample.select("part", "head", "vector", parts).groupBy("part")
        routers = stored(learnt.applyInPandas(_learn_split, "part long, weights array<double>, visits int"), "part-routers")

        total = large.select("part", (F.col("vectors") + F.col("queries")).alias("total"))
        first = (F.col("part") * SPLIT_PARTS + 1).alias("first_part")
        routers = routers.join(total, "part").select("*", first, _each_chunk("total").alias("chunk")).drop("total")
        moving = rows.join(total, "part").withColumn("chunk", _chunk("total")).select(*rows.columns, "chunk")
        moved = moving.groupBy("part", "chunk").cogroup(routers.groupBy("part", "chunk")).applyInPandas(_move, rows.schema)
        rows = stored(rows.join(large, "part", "left_anti").select(*rows.columns).union(moved), "vectors-in-parts")
    return rows


def nearest(vectors: DataFrame, is_query: Column) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other rows of each row that ``is_query`` selects."""
    usable = vectors.where(_is_usable(F.col("embedding"))).where("vec_id IS NOT NULL")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    filled = F.concat("embedding", F.array_repeat(F.lit(0).cast("float"), F.lit(width) - F.size("embedding")))
    rows = stored(usable.select("vec_id", filled.alias("vector"), is_query.alias("asks")), "vectors")

    same = Window.partitionBy("vector").orderBy("vec_id")
    first = rows.withColumn("_place", F.row_number().over(same)).where(F.col("_place") <= NEAREST + 1)
    entries = first.groupBy("vector").agg(F.min("vec_id").alias("head"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    entries = stored(entries.select("head", "vector", "ids"), "distinct-vectors")
    asking = stored(
        rows.where("asks").select("vec_id", "vector").join(entries, "vector").select("vec_id", "head", "vector"), "queries"
    )
    queries = asking.select("head", "vector").dropDuplicates(["head"]).withColumn("ids", F.lit(None).cast("array<long>"))

    parted = into_parts(stored(entries.union(queries), "vectors-and-queries"), entries.count())
    sized = parted.join(_part_sizes(parted), "part")
    # new columns, as both sides come from one table
    chunked = [F.col(c).alias(c) for c in ("part", "chunk", "query_chunk", "vector")]
    by_chunk = ("part", "chunk", "query_chunk")
    held = sized.where("ids IS NOT NULL").withColumn("chunk", _chunk("vectors")).withColumn("query_chunk", _each_chunk("queries"))
    asked = sized.where("ids IS NULL").withColumn("query_chunk", _chunk("queries")).withColumn("chunk", _each_chunk("vectors"))
    compared = (
        held.select(*chunked, "ids")
        .groupBy(*by_chunk)
        .cogroup(asked.select(*chunked, "head").groupBy(*by_chunk))
        .applyInPandas(_compare, "head long, vec_id long, score double")
    )
    best = Window.partitionBy("head").orderBy(F.desc("score"), "vec_id")
    short = compared.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= NEAREST + 1).drop("_place")
    answers = asking.select(F.col("vec_id").alias("query_id"), "head").join(short, "head").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every row whose id is divisible by 50, among all other rows."""
    return nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
