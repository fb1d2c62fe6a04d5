"""Approximate summaries for very large tables.

- Distinct counts use HyperLogLog++ (``approx_count_distinct``); the sketch is merged across
  partitions, so memory per group is fixed whatever the number of distinct values.
- Quantiles use the Greenwald-Khanna summary behind ``percentile_approx``; the returned value is
  always one of the inputs and its rank error is at most 1/accuracy of the row count.
- Heavy hitters count rows per key with map-side partial aggregation: each task emits one
  partial count per key it saw, so a key holding a third of all rows costs no more than any
  other, and the threshold is applied against the grand total computed in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, by: str, col: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct ``col`` values per ``by`` member (null member kept)."""
    return df.groupBy(by).agg(F.approx_count_distinct(col, rsd).cast("long").alias(alias))


def approx_quartiles_by(df: DataFrame, by: str, col: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of ``col`` per member with a non-null value."""
    qs = F.percentile_approx(F.col(col).cast("double"), [0.25, 0.5, 0.75], accuracy)
    out = df.where(F.col(col).isNotNull()).groupBy(by).agg(qs.alias("_q"))
    return out.select(by, *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def heavy_hitters(df: DataFrame, key: str, min_share: float, alias: str = "rows") -> DataFrame:
    """Keys (non-null) holding at least ``min_share`` of all rows, with their row counts."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    total = F.sum(alias).over(Window.partitionBy())
    out = counted.withColumn("_total", total)
    return out.where(F.col(key).isNotNull() & (F.col(alias) >= F.col("_total") * F.lit(min_share))).select(key, alias)
