"""Exact search for the largest inner products with two cover trees.

Both the vectors and the queries of a block are indexed by a cover tree: every node has a centre
and a covering radius, the radii shrink from level to level, and the centres below one node lie
further apart than their level's radius. The trees are walked together. For a query node and a
vector node, no pair below them can score more than

    centre . centre + radius * |other centre| + other radius * |centre| + radius * other radius

so the pair is dropped once that is below the worst kth score among the node's queries. What is
left is scored in full; the result is exact, ties included.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import Arrays, keep_best, nearest, usable

SHRINK = 1.4
LEAF = 48


def build(ids: np.ndarray, points: np.ndarray) -> Arrays:
    """A cover tree over ``points``. Nodes are numbered by level; each holds the points first to last."""
    order = np.arange(len(ids))
    squares = (points**2).sum(axis=1)
    centre, radius, first, last, child = [0], [np.sqrt(((points - points[0]) ** 2).sum(axis=1).max())], [0], [len(ids)], []
    node = 0
    while node < len(centre):
        a, b = first[node], last[node]
        child.append(len(centre))
        if b - a > LEAF and radius[node] > 0:
            left, cover = order[a:b], radius[node] / SHRINK
            groups = []
            own = points[left]
            while len(left):  # the next point not yet covered becomes a centre
                gap = np.sqrt(np.maximum(squares[left] + squares[left[0]] - 2 * (own @ own[0]), 0))
                gap[0] = 0
                inside = gap <= cover
                groups.append((left[0], gap[inside].max(), left[inside]))
                left, own = left[~inside], own[~inside]
            loose = [g for g in groups if len(g[2]) == 1]
            if len(loose) > 1:  # points that cover only themselves share a leaf of single centres
                groups = [g for g in groups if len(g[2]) > 1]
                at = np.array([g[0] for g in loose])
                for some in np.array_split(at, -(-len(at) // LEAF)):
                    groups.append((some[0], np.sqrt(((points[some] - points[some[0]]) ** 2).sum(axis=1).max()), some))
            for middle, reach, members in groups:
                centre.append(middle)
                radius.append(reach)
                first.append(a)
                last.append(a + len(members))
                order[a : a + len(members)] = members
                a += len(members)
        node += 1
    return {"ids": ids[order], "points": points[order], "centres": points[centre], "radius": np.array(radius) * (1 + 1e-9) + 1e-6,
            "first": np.array(first), "last": np.array(last), "child": np.array([*child, len(centre)])}


def search(queries: Arrays, data: Arrays, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walk the two trees together; see the module's description."""
    asked, ids, points = queries["points"], data["ids"], data["points"]
    best = np.full((len(asked), k), -np.inf)
    found = np.full((len(asked), k), np.iinfo(np.int64).max)
    reach, size = data["radius"], np.sqrt((data["centres"] ** 2).sum(axis=1))
    leaf = data["child"][:-1] == data["child"][1:]

    def score(a: int, b: int, leaves: np.ndarray) -> None:
        at = np.concatenate([np.arange(data["first"][n], data["last"][n]) for n in leaves])
        scores = asked[a:b] @ points[at].T
        scores[queries["ids"][a:b, None] == ids[at]] = -np.inf
        best[a:b], found[a:b] = keep_best(np.hstack([best[a:b], scores]), np.hstack([found[a:b], np.broadcast_to(ids[at], scores.shape)]), k)

    pairs = [(0, np.array([0]))]
    while pairs:
        node, others = pairs.pop()
        a, b = queries["first"][node], queries["last"][node]
        centre, radius = queries["centres"][node], queries["radius"][node]
        below = np.arange(queries["child"][node], queries["child"][node + 1])
        while True:
            most = data["centres"][others] @ centre + radius * size[others] + reach[others] * np.sqrt(centre @ centre) + radius * reach[others]
            order = np.argsort(-most)
            others, most = others[order], most[order]
            others = others[most * (1 + 1e-12) + 1e-6 >= best[a:b, -1].min()]
            if len(below) or not len(others):
                break
            ready = others[leaf[others]][:8]
            if len(ready) and (len(ready) == 8 or leaf[others].all()):
                score(a, b, ready)
                others = others[~np.isin(others, ready)]
            else:
                others = _opened(others, data["child"], leaf)
        if len(others):
            opened = _opened(others, data["child"], leaf)
            pairs += [(n, opened) for n in below]
    real = best > -np.inf
    return np.broadcast_to(queries["ids"][:, None], found.shape)[real], found[real], best[real]


def _opened(nodes: np.ndarray, child: np.ndarray, leaf: np.ndarray) -> np.ndarray:
    """Leaves as they are, other nodes replaced by the nodes below them."""
    return np.concatenate([nodes[leaf[nodes]], *[np.arange(child[n], child[n + 1]) for n in nodes[~leaf[nodes]]]])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the largest inner product for each query, itself left out.

    Both tables have vec_id and vector (array of doubles). Scores are whole numbers, exact as long as
    the sums stay below 2^53.
    """
    return nearest(vectors, queries, k, build, search, "long")


def top_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest integer inner products for every embedding whose id is divisible by 100."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    whole = table.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double")).alias("vector"))
    return top_inner_products(whole, whole.where("vec_id % 100 = 0"))
