"""Approximate nearest neighbours with randomly rotated one-bit codes.

Each vector of a block is shifted by the block's mean, rotated at random and stored as one bit for
each component, with two correction numbers: its length, and how well the bits point its way. From these
the inner product with any query is estimated without bias, and the error has a known bound that
shrinks with the number of components. Only vectors whose estimate plus bound reaches the kth best
exact score so far are looked up and scored in double precision.

``CONFIDENCE`` widens the bound (in standard errors): a higher value finds more and scores more.
Zero vectors take no part.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import Arrays, keep_best, nearest, usable

CONFIDENCE = 1.9
SEED = 5
FIRST = 4
QUERIES_AT_ONCE = 256


def rotation(dim: int) -> np.ndarray:
    """The same random rotation for every block."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def build(ids: np.ndarray, points: np.ndarray) -> Arrays:
    mean = points.mean(axis=0)
    turned = (points - mean) @ rotation(points.shape[1])
    length = np.sqrt((turned**2).sum(axis=1))
    # The cosine between a vector and its bits, read as +1 and -1.
    cosine = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(points.shape[1])
    return {"ids": ids, "points": points, "mean": mean, "codes": np.packbits(turned > 0, axis=1), "length": length, "cosine": np.where(length > 0, cosine, 1)}


def estimate(codes: Arrays, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of queries with the coded vectors, and the bound of their error."""
    dim = asked.shape[1]
    signs = np.unpackbits(codes["codes"], axis=1, count=dim).astype(np.float32) * 2 - 1
    scale = codes["length"] / codes["cosine"]
    turned = asked @ rotation(dim)
    about = (turned.astype(np.float32) @ signs.T) * (scale / np.sqrt(dim)).astype(np.float32) + (asked @ codes["mean"])[:, None]
    spread = scale * np.sqrt(np.maximum(1 - codes["cosine"] ** 2, 0)) / np.sqrt(max(dim - 1, 1))
    return about, CONFIDENCE * np.sqrt((asked**2).sum(axis=1))[:, None] * spread


def search(queries: Arrays, data: Arrays, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    out, ids, points = [], data["ids"], data["points"]
    for a in range(0, len(queries["ids"]), QUERIES_AT_ONCE):
        own, asked = queries["ids"][a : a + QUERIES_AT_ONCE], queries["points"][a : a + QUERIES_AT_ONCE]
        about, bound = estimate(data, asked)
        most = about + bound
        most[own[:, None] == ids] = -np.inf
        first = np.argpartition(-most, min(FIRST * k, len(ids)) - 1, axis=1)[:, : FIRST * k]
        exact = np.full(most.shape, -np.inf)
        rows = np.repeat(np.arange(len(own)), first.shape[1])
        _score(exact, asked, points, rows, first.ravel())
        exact[own[:, None] == ids] = -np.inf
        worst = -np.partition(-exact, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        _score(exact, asked, points, *np.nonzero((most >= worst[:, None]) & (most > -np.inf) & (exact == -np.inf)))
        best, found = keep_best(exact, np.broadcast_to(ids, exact.shape), k)
        real = best > -np.inf
        out.append((np.broadcast_to(own[:, None], best.shape)[real], found[real], best[real]))
    return tuple(np.concatenate(part) for part in zip(*out))


def _score(exact: np.ndarray, asked: np.ndarray, points: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> None:
    """Fill in the inner products of the pairs (rows, columns) in double precision."""
    for a in range(0, len(rows), 1 << 16):
        r, c = rows[a : a + (1 << 16)], columns[a : a + (1 << 16)]
        exact[r, c] = np.einsum("ij,ij->i", asked[r], points[c])


def near_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """About the k vectors nearest to each query by inner product; scores are exact."""
    return nearest(vectors, queries, k, build, search, "double")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest found for every embedding whose id is divisible by 20."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    vectors = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return near_vectors(vectors, vectors.where("vec_id % 20 = 0"))
