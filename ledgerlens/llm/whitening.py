"""Whitening of vectors: principal components of equal variance, from variances alone.

The covariance of two dimensions follows from three variances: that of their sum is the sum of both
variances and twice the covariance. So one pass adds up squared centred values of every dimension and
of every sum of two dimensions, in whole numbers; a difference of variances gives each covariance
exactly, and only the finished matrix is rounded for the eigenvectors. Components are scaled to whole
steps first, which makes the result the same in any order of rows, on any cluster.

Defined results: vectors that are null, empty, or hold a null, NaN, infinite or over-large component
(2**31 steps or more) are left out; repeated vectors count once in the fit, and every row gets its
result. Vectors of each length are whitened among themselves. A component without variance (fewer
different vectors than components) has a null value; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored
from ledgerlens.llm.vectors import usable

#: Steps per unit that a component is rounded down to.
STEPS = 256
_WHOLE = pa.decimal128(38, 0)
_MODEL = "dim int, n long, components array<struct<component:int,explained:double,weights:array<double>>>"


def whole_steps(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """Usable vectors as whole numbers of steps: vec_id, x."""
    small = ~F.exists("vector", lambda c: F.abs(c.cast("double") * steps) >= 2.0**31)
    return vectors.where(usable(F.col("vector")) & small).select(
        "vec_id", F.transform("vector", lambda c: F.floor(c.cast("double") * steps)).alias("x"))


def _pair_squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of squares of each dimension (i = j) and each sum of two dimensions over a task's rows."""
    totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for dim in pc.unique(batch.column("dim")).to_pylist():
            values = batch.filter(pc.equal(batch.column("dim"), dim)).column("centred").flatten().to_numpy().reshape(-1, dim)
            if dim not in totals:
                totals[dim] = np.zeros((dim, dim), object), np.zeros(dim, object)
            squares, sums = totals[dim]
            for first in range(0, len(values), 1024):
                part = np.ascontiguousarray(values[first : first + 1024].T)
                if 1024 * (2 * int(np.abs(part).max())) ** 2 >= 2**62:  # beyond 64-bit sums
                    part = part.astype(object)
                sums += part.sum(1)
                for i in range(dim):
                    pairs = part[i:] + part[i]
                    pairs[0] = part[i]
                    squares[i, i:] += (pairs * pairs).sum(1)
    for dim, (squares, sums) in totals.items():
        i, j = np.triu_indices(dim)
        yield pa.record_batch({
            "dim": pa.array(np.full(len(i), dim), pa.int32()), "i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()),
            "squares": pa.array([Decimal(int(v)) for v in squares[i, j]], _WHOLE),
            "total": pa.array([Decimal(int(v)) for v in np.where(i == j, sums[i], 0)], _WHOLE)})


def _components(wanted: int):
    def fit(group: pa.Table) -> pa.Table:
        dim, n = group.column("dim")[0].as_py(), group.column("n")[0].as_py()
        i, j = group.column("i").to_numpy(), group.column("j").to_numpy()
        squares, total = np.zeros((dim, dim), object), np.zeros(dim, object)
        squares[i, j] = [int(v) for v in group.column("squares").to_pylist()]
        total[i[i == j]] = [int(v) for v, own in zip(group.column("total").to_pylist(), i == j) if own]
        own = n * squares.diagonal() - total * total  # n * n times the variance of each dimension
        covariance = np.zeros((dim, dim))
        for a in range(dim):
            of_sums = n * squares[a, a + 1 :] - (total[a] + total[a + 1 :]) ** 2
            covariance[a, a + 1 :] = [int(v) / (2 * n * n) for v in of_sums - own[a] - own[a + 1 :]]
            covariance[a, a] = int(own[a]) / (n * n)
        values, vectors = np.linalg.eigh(np.triu(covariance) + np.triu(covariance, 1).T)
        least, trace = max(float(values[-1]), 0.0) * dim * np.finfo(float).eps, float(np.trace(covariance))
        found = []
        for number, at in enumerate(range(dim - 1, max(dim - 1 - wanted, -1), -1), 1):
            axis = vectors[:, at] * np.sign(vectors[np.abs(vectors[:, at]).argmax(), at])
            found.append({"component": number, "explained": float(values[at]) / trace if trace else None,
                          "weights": (axis / np.sqrt(values[at])).tolist() if values[at] > least else None})
        kind = pa.list_(pa.struct({"component": pa.int32(), "explained": pa.float64(), "weights": pa.list_(pa.float64())}))
        return pa.table({"dim": pa.array([dim], pa.int32()), "n": pa.array([n], pa.int64()), "components": pa.array([found], kind)})

    return fit


def _whitened(weights: Column) -> Column:
    """A row's value of one component: its centred vector, projected and scaled."""
    centred = F.zip_with("x", "sums", lambda x, s: x - s / F.col("n"))
    return F.when(weights.isNotNull(), F.aggregate(F.zip_with(centred, weights, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b))


def _identity_errors(fit: DataFrame, models: DataFrame, wanted: int) -> DataFrame:
    """Largest entry of the whitened vectors' measured covariance minus the identity, per vector length."""
    scores = fit.join(models, F.size("x") == F.col("dim")).select("dim", F.transform("components", lambda c: _whitened(c["weights"])).alias("w"))
    pairs = [(a, b) for a in range(wanted) for b in range(a, wanted)]
    off = [F.abs(F.covar_pop(F.get("w", a), F.get("w", b)) - float(a == b)) for a, b in pairs]
    return scores.groupBy("dim").agg(F.array_max(F.array(*off)).alias("identity_error"))


def whiten(vectors: DataFrame, components: int = 4, steps: int = STEPS) -> DataFrame:
    """The leading whitened components of every row of ``vectors`` (vec_id, vector).

    Columns: vec_id, component, n (different vectors), deviation (squared distance from the mean, in
    steps times n, exact), whitened, explained (share of all variance) and identity_error.
    """
    rows = whole_steps(vectors, steps)
    fit = stored(rows.select("x").distinct(), "whitening-fit")
    sums = stored(
        fit.select(F.size("x").alias("dim"), F.posexplode("x").alias("i", "value")).groupBy("dim", "i")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("sum")).groupBy("dim")
        .agg(F.max("n").alias("n"), F.transform(F.array_sort(F.collect_list(F.struct("i", "sum"))), lambda s: s["sum"]).alias("sums")), "whitening-sums")
    centred = fit.join(sums, F.size("x") == F.col("dim")).select(
        "dim", F.zip_with("x", "sums", lambda x, s: x - F.round(s / F.col("n")).cast("long")).alias("centred"))
    squares = (centred.mapInArrow(_pair_squares, "dim int, i int, j int, squares decimal(38,0), total decimal(38,0)")
               .groupBy("dim", "i", "j").agg(F.sum("squares").cast("decimal(38,0)").alias("squares"), F.sum("total").cast("decimal(38,0)").alias("total")))
    models = stored(squares.join(sums.select("dim", "n"), "dim").groupBy("dim").applyInArrow(_components(components), _MODEL)
                    .join(sums.select("dim", "sums"), "dim"), "whitening-components")
    models = models.join(stored(_identity_errors(fit, models, components), "whitening-errors"), "dim")
    off = F.zip_with("x", "sums", lambda x, s: (x * F.col("n") - s).cast("decimal(19,0)"))
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda done, d: (done + d * d).cast("decimal(38,0)"))
    return (rows.join(models, F.size("x") == F.col("dim"))
            .select("vec_id", "x", "n", "sums", deviation.alias("deviation"), "identity_error", F.explode("components").alias("c"))
            .select("vec_id", "c.component", "n", "deviation", _whitened(F.col("c.weights")).alias("whitened"), "c.explained", "identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's first four whitened components; ``deviation`` is null where 64 bits are too few."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
