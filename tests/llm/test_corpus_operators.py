"""Operators over whole corpora against brute-force versions. All rows are made up for the tests."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cellwise.llm import mixing, neighbours, sharding, simhash
from cellwise.operators.components import component_roots


def lowest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 3), (200, 201)]
    random.Random(1).shuffle(links)
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "node long, other long")).collect()}
    wanted = lowest_reachable({n for link in links for n in link}, links)
    assert got == {n: r for n, r in wanted.items() if n != r}


def test_fingerprint_takes_the_majority_of_each_bit():
    text = "The Cat sat on\tthe mat É"
    words = text.replace("\t", " ").split(" ")
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == wanted
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("block", [8, 1024])
def test_tree_of_shards_loses_no_link(block, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", block)
    generator = random.Random(5)
    prints = {generator.getrandbits(64) for _ in range(300)}
    for p in list(prints)[:150]:  # near copies, some in chains
        for _ in range(3):
            p ^= 1 << generator.randrange(64)
            prints.add(p)
    rows = np.array(sorted(prints), np.uint64)
    tree = simhash.build_tree(rows, 8)
    visits, found = simhash.route(tree, rows), []
    for shard in {s for v in visits for s in v}:
        members = np.array([i for i, v in enumerate(visits) if shard in v])
        found += zip(members, members[simhash.local_roots(rows[members])])
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if (int(rows[i]) ^ int(rows[j])).bit_count() <= 2]
    assert lowest_reachable(range(len(rows)), found) == lowest_reachable(range(len(rows)), pairs)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(3, text), (1, text), (2, None), (4, ""), (5, "something else entirely here"), (5, "something else entirely here"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(3, 1), (1, 1), (2, 2), (4, 2), (5, 5), (None, 1)}
    assert sorted(str(r.doc_id) for r in simhash.drop_near_duplicates(docs).collect()) == ["1", "2", "5", "None"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_all_stay(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (5, b), (5, c), (6, c)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == [(3, a), (5, b), (5, c)]


def test_a_small_source_comes_as_near_its_target_as_its_documents_allow(spark):
    rows = [(i, "large", 50) for i in range(400)] + [(1000 + i, "small", n) for i, n in enumerate([900, 700, 30, 20, 10, 5, 5] * 3)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = [r for r in mixing.with_copies(sized, mixing.mixing_plan(sized, (8, 1))).collect() if r.source == "small"]
    assert abs(sum(r.copies * r["size"] for r in got) - got[0].target) <= 350


def test_the_mix_leaves_all_columns_as_they_were(spark):
    rows = [(i, "a", "some words here", "big", "t", 7, i) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string, target string, copies long, _rank long")
    mixed = mixing.mix(docs)
    assert mixed.schema == docs.schema and {tuple(r) for r in mixed.collect()} <= set(rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_a_new_region_takes_documents_and_moves_no_others(spark):
    tree = sharding.TREE
    docs = spark.range(4000).select(F.when(F.col("id") > 2, F.col("id")).alias("doc_id"), F.lit("x").alias("slot_note"))
    placed = sharding.place(sharding.place(docs, tree), tree.with_new_region(2.0), into="grown")
    rows = sharding.with_slots(placed).collect()
    assert len(rows) == 4000 and all(r.grown in (r.shard, 16) for r in rows)
    assert abs(sum(r.grown == 16 for r in rows) - 4000 * 2 / 18) < 100
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_changed_weight_moves_documents_only_into_its_own_subtree(spark):
    heavier = sharding.ShardTree(tuple(
        sharding.Shard(s.number, s.region, s.rack, 3.0 if s.number == 0 else s.weight) for s in sharding.TREE.shards
    ))
    docs = spark.range(3000).withColumnRenamed("id", "doc_id")
    moved = sharding.place(sharding.place(docs, sharding.TREE), heavier, into="new").where("shard <> new").collect()
    region = {s.number: s.region for s in heavier.shards}
    assert moved and all(region[r.new] == 0 for r in moved)


def test_targets_fill_up_and_each_source_comes_near_its_own(spark):
    generator = random.Random(2)
    rows = [(i, generator.choice(["a", "b", "b", "b", "c", None]), generator.randrange(1, 60)) for i in range(4000)]
    rows += [(9000, "tiny", 4), (9001, "zero", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.with_copies(sized, mixing.mixing_plan(sized)).collect()
    names = ["a", "b", "c", "tiny", "zero", None]
    size = {n: sum(r[2] for r in rows if r[1] == n) for n in names}
    weight, target = dict(zip(names, (5, 2, 1) * 2)), {}
    while True:
        rest = [n for n in names if n not in target]
        level = (sum(size.values()) - sum(target.values())) / sum(weight[n] for n in rest)
        full = [n for n in rest if weight[n] * level > 3 * size[n]]
        if not full:
            target |= {n: weight[n] * level for n in rest}
            break
        target |= {n: 3 * size[n] for n in full}
    for name in names:
        taken = sum(r.copies * r["size"] for r in got if r.source == name)
        assert all(abs(r.target - target[name]) < 1e-6 for r in got if r.source == name)
        assert abs(taken - target[name]) <= 60
    assert len(got) == len(rows) and max(r.copies for r in got) <= 3


@pytest.mark.parametrize("part_rows, split_parts, chunk_rows", [(150, 32, 20_000), (60, 3, 50)])
def test_nearest_vectors_against_brute_force(spark, monkeypatch, part_rows, split_parts, chunk_rows):
    monkeypatch.setattr(neighbours, "PART_ROWS", part_rows)
    monkeypatch.setattr(neighbours, "SPLIT_PARTS", split_parts)
    monkeypatch.setattr(neighbours, "CHUNK_ROWS", chunk_rows)
    numbers = np.random.default_rng(3)
    centres = numbers.normal(size=(12, 16))
    vectors = (centres[numbers.integers(12, size=900)] + 0.4 * numbers.normal(size=(900, 16))).astype("float32")
    vectors[100:400] = vectors[100]  # a third of all rows are one vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(950, None), (1000, [0.0] * 16), (1050, [float("nan")] * 16), (1100, [None] * 16), (1150, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 900, 50):
        near = unit @ unit[query]
        near[query] = -9
        wanted = np.lexsort((np.arange(900), -near.round(12)))[:5]
        found = [r for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query]
        assert [r["rank"] for r in found] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - near[r.vec_id]) < 1e-9 for r in found)
        hits += len({r.vec_id for r in found} & set(wanted.tolist()))
    assert len(got) == 18 * 5 and hits >= 0.9 * 18 * 5
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_queries_visit_few_parts_of_clustered_vectors(spark):
    numbers = np.random.default_rng(5)
    centres = numbers.normal(size=(60, 16))
    vectors = centres[numbers.integers(60, size=12_000)] + 0.2 * numbers.normal(size=(12_000, 16))
    rows = [(i, v, [i]) for i, v in enumerate(vectors.tolist())] + [(i, vectors[i].tolist(), None) for i in range(0, 12_000, 50)]
    table = spark.createDataFrame(rows, "head long, vector array<double>, ids array<long>")
    parted = neighbours.into_parts(table, 12_000)
    sizes = parted.groupBy("part").agg(F.count("ids").alias("vectors"), F.count_if(F.isnull("ids")).alias("queries")).collect()
    assert sum(r.vectors for r in sizes) == 12_000 and max(r.vectors for r in sizes) <= 2 * neighbours.PART_ROWS
    assert len(sizes) >= 20 and sum(r.vectors * r.queries for r in sizes) < 0.25 * 12_000 * 240


def test_vectors_of_one_direction_are_all_found_by_id(spark):
    """Vectors of equal cosine but different length are ties, which go to the smaller ids."""
    table = spark.createDataFrame([(i, [float(i + 1), 0.0]) for i in range(300)], "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") == 2).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 3, 4, 5]


def test_slots_replace_a_column_of_that_name(spark):
    docs = spark.createDataFrame([(i, "old") for i in range(20)], "doc_id long, slot string")
    numbered = sharding.with_slots(sharding.place(docs, sharding.ShardTree.even(1, 1, 2)))
    assert numbered.columns == ["doc_id", "shard", "slot"]
    for shard in (0, 1):
        slots = sorted(r.slot for r in numbered.where(F.col("shard") == shard).collect())
        assert slots == list(range(len(slots)))
