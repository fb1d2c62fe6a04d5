"""Searching a table of vectors block by block, skipping blocks that are too far away.

Vectors are dealt to regions: each goes to the nearest of a bounded number of centres. A region that
holds more than a block's rows is split by a hash of the id. Each block becomes one row that holds
its index, written to the shared folder. The queries are blocked in the same way.

A block of queries first meets one block of the most promising region. That gives a floor: the worst
kth score of its queries. From then on it meets only regions whose best possible score,

    centre . centre + radius * |other centre| + other radius * |centre| + radius * other radius

reaches the floor. Only the best k of each meeting are shuffled. The centres are a sample of the
vectors; they decide how many blocks can be skipped, never what is found.

Vectors that are null, empty, or hold a null, NaN or infinite component take no part; neither do
rows without an id. Rows that repeat an id count once. Vectors meet only vectors of their length.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored

ROWS_PER_BLOCK = 4096
#: At most so many centres, whatever the number of vectors.
MOST_REGIONS = 2048
ROWS_AT_ONCE = 1024
Arrays = dict[str, np.ndarray]
#: Centres by length of vector.
Centres = dict[int, np.ndarray]
BLOCK = "dim int, region int, part int, n int, radius double, centre array<double>, arrays binary"
ASKED = ["dim", "query_region", "query_part"]


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~odd


def saved(arrays: Arrays) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def loaded(data: bytes) -> Arrays:
    return dict(np.load(io.BytesIO(data)))


def by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of each length: the length, their rows and their components."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for dim in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == dim)
        yield dim, rows, vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim).astype(np.float64)


def centres(vectors: DataFrame, rows: int) -> Centres:
    """Centres for blocks of about ``rows`` vectors, at most ``MOST_REGIONS``, picked by a hash of the id."""
    count = min(MOST_REGIONS, max(1, math.ceil(vectors.count() / rows)))
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).select("vector").toArrow().column("vector").combine_chunks()
    return {dim: np.unique(points, axis=0) for dim, _, points in by_length(picked)}


def index_blocks(vectors: DataFrame, known: Centres, build: Callable[[np.ndarray, np.ndarray], Arrays], rows: int, name: str) -> DataFrame:
    """One row for each block of ``vectors`` (vec_id, vector): where it lies, how far it reaches, and its index."""
    sent = vectors.sparkSession.sparkContext.broadcast(known)

    def middle(dim: int) -> np.ndarray:
        return sent.value.get(dim, np.zeros((1, dim)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(first, ROWS_AT_ONCE)
                dims, regions = np.zeros(len(some), np.int32), np.zeros(len(some), np.int32)
                for dim, at, points in by_length(some.column(1)):
                    dims[at], regions[at] = dim, (points @ middle(dim).T - (middle(dim) ** 2).sum(axis=1) / 2).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(dims), pa.array(regions), *some.columns], names=["dim", "region", "vec_id", "vector"])

    def run(key: tuple, block: pa.Table) -> pa.Table:
        dim, region, part = (k.as_py() for k in key)
        ids = block.column("vec_id").to_numpy()
        points = block.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        order = np.lexsort((*points.T[:4], ids))
        order = order[np.append(True, ids[order][1:] != ids[order][:-1])]
        centre = middle(dim)[region]
        radius = float(np.sqrt(((points - centre) ** 2).sum(axis=1).max()))
        return pa.Table.from_pylist([{"dim": dim, "region": region, "part": part, "n": len(order), "radius": radius, "centre": centre.tolist(),
                                      "arrays": saved(build(ids[order], points[order]))}],
                                    pa.schema([("dim", pa.int32()), ("region", pa.int32()), ("part", pa.int32()), ("n", pa.int32()), ("radius", pa.float64()),
                                               ("centre", pa.list_(pa.float64())), ("arrays", pa.binary())]))

    dealt = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector")).mapInArrow(
        deal, "dim int, region int, vec_id long, vector array<double>")
    parts = dealt.groupBy("dim", "region").agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias("parts"))
    split = dealt.join(parts, ["dim", "region"]).select("dim", "region", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), "vec_id", "vector")
    return stored(split.groupBy("dim", "region", "part").applyInArrow(run, BLOCK), name)


def _product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def bounds(asked: DataFrame, data: DataFrame) -> DataFrame:
    """For each block of queries and each region: how near their centres are, and the most that any pair can score."""
    regions = data.groupBy("dim", "region").agg(F.max_by("part", "n").alias("part"), F.max("n").alias("n"), F.max("radius").alias("reach"),
                                                F.first("centre").alias("other")).withColumn("size", F.sqrt(_product("other", "other")))
    queries = asked.select("dim", F.col("region").alias("query_region"), F.col("part").alias("query_part"), "centre", "radius",
                           F.sqrt(_product("centre", "centre")).alias("own_size"))
    return queries.join(regions, "dim").withColumn("near", _product("centre", "other")).select(
        *ASKED, "region", "part", "n", "near", F.expr("near + radius * size + reach * own_size + radius * reach").alias("most"))


def in_reach(pairs: DataFrame, floors: DataFrame) -> DataFrame:
    """The pairs of ``bounds`` that can still change a result; without a floor, all of a block's pairs."""
    return pairs.join(floors, ASKED, "left").where("floor IS NULL OR most + 1e-9 * abs(most) + 1e-6 >= floor").select(*ASKED, "region")


def nearest(vectors: DataFrame, queries: DataFrame, k: int, build: Callable[[np.ndarray, np.ndarray], Arrays],
            search: Callable[[Arrays, Arrays, int], tuple[np.ndarray, np.ndarray, np.ndarray]], score: str, rows: int = ROWS_PER_BLOCK) -> DataFrame:
    """The k best vectors of each query: query_id, rank, vec_id and score, ties to the smaller vec_id.

    ``search`` gets the indexes of a block of queries and a block of vectors and returns the
    query ids, vector ids and scores of the best k pairs of each query.
    """
    known = centres(vectors, rows)
    data, asked = index_blocks(vectors, known, build, rows, "vector-blocks"), index_blocks(queries, known, build, rows, "query-blocks")
    indexes = asked.select("dim", F.col("region").alias("query_region"), F.col("part").alias("query_part"), F.col("arrays").alias("queries"))

    def run(meeting: pa.Table) -> pa.Table:
        query_ids, ids, scores = search(loaded(meeting.column("queries")[0].as_py()), loaded(meeting.column("arrays")[0].as_py()), k)
        place = {name: pa.array(np.full(len(ids), meeting.column(name)[0].as_py(), np.int32)) for name in ASKED}
        return pa.table(place | {"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())})

    def met(meetings: DataFrame) -> DataFrame:
        both = data.select("dim", "region", "part", "arrays").join(meetings, ["dim", "region", "part"]).join(indexes, ASKED)
        return both.groupBy(*ASKED, "region", "part").applyInArrow(
            run, "dim int, query_region int, query_part int, query_id long, vec_id long, score double")

    pairs = stored(bounds(asked, data), "vector-bounds")
    homes = pairs.where(F.col("n") > k).groupBy(*ASKED).agg(F.max_by(F.struct("region", "part"), F.struct("near", "region")).alias("home")).select(*ASKED, "home.*")
    first = stored(met(homes), "first-meetings")
    floors = first.groupBy(*ASKED).agg(F.min("score").alias("floor"))
    others = in_reach(pairs, floors).join(data.select("dim", "region", "part"), ["dim", "region"]).join(homes, [*ASKED, "region", "part"], "left_anti")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionByName(met(others)).withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", F.col("score").cast(score).alias("score"))


def keep_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row with their ids, ties to the smaller id."""
    if scores.shape[1] > 4 * k:  # first drop what is below the kth score
        worst = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        width = int((scores >= worst).sum(axis=1).max())
        if width < scores.shape[1] // 2:
            some = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            scores, ids = np.take_along_axis(scores, some, 1), np.take_along_axis(ids, some, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
