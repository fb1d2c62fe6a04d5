"""Exact quantiles of any number of rows, without sorting or holding a whole column.

An approximate quantile sketch of fixed size gives two values that a wanted quantile must lie between. One scan
counts the rows below them, and only the rows between them, a few in ten thousand, are looked at one by
one to find the exact ranks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The sketch is off by at most one in this many ranks.
ACCURACY = 10_000


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float], accuracy: int = ACCURACY) -> dict[str, list[float | None]]:
    """Quantiles of the non-null values of each column, interpolated between neighbours at position (n - 1) * share.

    A column without values has null quantiles.
    """
    df = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    around = [min(max(s + side / accuracy, 0.0), 1.0) for s in shares for side in (-3, 3)]
    first = df.agg(*[a for c in columns for a in (F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                                                  F.percentile_approx(c, around, accuracy).alias(f"{c}__around"))]).first()
    between = {(c, k): tuple(first[f"{c}__around"][2 * k : 2 * k + 2]) for c in columns for k in range(len(shares)) if first[f"{c}__n"]}
    rank = {(c, k): math.floor((first[f"{c}__n"] - 1) * shares[k]) for c, k in between}
    last = {(c, k): min(rank[c, k] + 1, first[f"{c}__n"] - 1) for c, k in between}

    below: dict = {}
    while open_ := [b for b in between if b not in below]:
        counts = df.agg(*[a for i, (c, k) in enumerate(open_) for a in (
            F.count_if(F.col(c) < between[c, k][0]).alias(f"below_{i}"), F.count_if(F.col(c) <= between[c, k][1]).alias(f"upto_{i}"))]).first()
        for i, b in enumerate(open_):
            if counts[f"below_{i}"] <= rank[b] and last[b] < counts[f"upto_{i}"]:
                below[b] = counts[f"below_{i}"]
            else:  # so few rows that a sketch rank is off by a whole row
                between[b] = first[f"{b[0]}__min"], first[f"{b[0]}__max"]
    if not between:
        return {c: [None] * len(shares) for c in columns}

    order = list(between)
    near = F.array(*[F.struct(F.lit(i).alias("id"), F.when(F.col(c).between(*between[c, k]), F.col(c)).alias("value")) for i, (c, k) in enumerate(order)])
    values = df.select(F.explode(F.filter(near, lambda v: v["value"].isNotNull())).alias("v")).groupBy("v.id", "v.value").count()
    wanted = df.sparkSession.createDataFrame([(i, rank[b] - below[b], last[b] - below[b]) for i, b in enumerate(order)], "id int, low long, high long")
    upto = F.sum("count").over(Window.partitionBy("id").orderBy("value"))
    found = values.withColumn("upto", upto).join(F.broadcast(wanted), "id").groupBy("id").agg(
        *[F.min(F.when(F.col("upto") > F.col(side), F.col("value"))).alias(side) for side in ("low", "high")])
    pairs = {order[r["id"]]: (r["low"], r["high"]) for r in found.collect()}  # one for each column and share

    def quantile(c: str, k: int) -> float | None:
        if (c, k) not in pairs:
            return None
        (low, high), part = pairs[c, k], (first[f"{c}__n"] - 1) * shares[k] - rank[c, k]
        return low + (high - low) * part

    return {c: [quantile(c, k) for k in range(len(shares))] for c in columns}
