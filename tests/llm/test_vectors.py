"""Vector searches against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm import bit_codes, cover_tree
from ledgerlens.llm.vectors import bounds, centres, in_reach, index_blocks, loaded, nearest

SCHEMA = "vec_id long, vector array<double>, rank string"


def rows(count: int, whole: bool) -> list[tuple]:
    rng = np.random.default_rng(4)
    points = rng.normal(size=(20, 24))[rng.integers(0, 20, count)] + 0.3 * rng.normal(size=(count, 24))
    points[5::9] = points[5]  # ties
    points = np.floor(points * 50) if whole else points
    odd = [(count, None, ""), (count + 1, [float("nan")] * 24, ""), (count + 2, [1.0, None] * 12, ""), (count + 3, [], ""), (None, [1.0] * 24, "")]
    good = [(k, p.tolist(), "") for k, p in enumerate(points)]
    return [*good, good[3], *odd]  # one row is repeated


def brute(table: list[tuple], step: int, k: int) -> dict[int, list[tuple]]:
    good = {i: np.array(v) for i, v, _ in table if i is not None and v and None not in v and np.isfinite(v).all()}
    return {q: sorted(((float(good[q] @ v), i) for i, v in good.items() if i != q), key=lambda x: (-x[0], x[1]))[:k] for q in good if q % step == 0}


def search(spark, operator, table, step, k):
    from pyspark.sql import functions as F

    from ledgerlens.llm.vectors import usable

    vectors = spark.createDataFrame(table, SCHEMA).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    out: dict[int, list] = {}
    for r in operator(vectors, vectors.where(F.col("vec_id") % step == 0), k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
    return out


def test_cover_trees_are_exact(spark):
    table = rows(700, True)
    assert search(spark, cover_tree.top_inner_products, table, 50, 10) == brute(table, 50, 10)


def test_bit_codes_find_nine_of_ten(spark):
    table = rows(700, False)
    found, truth = search(spark, bit_codes.near_vectors, table, 20, 20), brute(table, 20, 20)
    assert found.keys() == truth.keys()
    assert np.mean([len({i for _, i in found[q]} & {i for _, i in truth[q]}) / 20 for q in truth]) > 0.9


def test_few_vectors_give_short_lists(spark):
    table = [(0, [1.0, 2.0], ""), (1, [3.0, 4.0], ""), (100, [1.0, 0.0, 0.0], "")]
    assert search(spark, cover_tree.top_inner_products, table, 100, 10) == {0: [(11.0, 1)]}
    assert search(spark, bit_codes.near_vectors, table[:2], 1, 20) == {0: [(11.0, 1)], 1: [(11.0, 0)]}
    assert search(spark, bit_codes.near_vectors, [], 1, 20) == {}


def test_far_blocks_are_skipped_and_nothing_is_lost(spark):
    rng = np.random.default_rng(6)
    middles = 100 * rng.normal(size=(12, 16))
    table = [(k, np.floor(middles[k % 12] + rng.normal(size=16)).tolist(), "") for k in range(1500)]
    table += [(k, table[0][1], "") for k in range(1500, 2200)]  # a third of all rows are one vector
    vectors = spark.createDataFrame(table, SCHEMA)
    queries = vectors.where("vec_id % 50 = 0")
    found: dict[int, list] = {}
    for r in nearest(vectors, queries, 10, cover_tree.build, cover_tree.search, "long", rows=50).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    truth = brute(table, 50, 10)
    assert found == truth
    known = centres(vectors, 50)
    data, asked = (index_blocks(t, known, cover_tree.build, 50, "blocks") for t in (vectors, queries))
    pairs = bounds(asked, data)
    worst = [(q, float(best[-1][0])) for q, best in truth.items()]
    blocks = [(r.dim, r.region, r.part, i) for r in asked.collect() for i in loaded(r.arrays)["ids"].tolist()]
    floors = spark.createDataFrame(blocks, "dim int, query_region int, query_part int, id long").join(
        spark.createDataFrame(worst, "id long, score double"), "id").groupBy("dim", "query_region", "query_part").agg({"score": "min"}).withColumnRenamed("min(score)", "floor")
    assert in_reach(pairs, floors).count() < 0.4 * pairs.count()
