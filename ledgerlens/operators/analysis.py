"""Analyses on top of governed aggregates: rankings, period comparisons, shares, margin bridge.

All windows here run over *aggregated* rows (one per member or period), whose number is
bounded by the dimension's vocabulary, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The k rows with the largest ``value`` (null last, ties by ``key``), with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a distributed top-k: every partition keeps only its best k.
    """
    order = [F.desc_nulls_last(value), F.asc_nulls_last(key)]
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, value: str, key: str, k: int) -> DataFrame:
    """Within each ``group``, rows with non-null ``value`` ranked by value desc, ties by key; ranks 1..k."""
    w = Window.partitionBy(group).orderBy(F.desc(value), F.asc(key))
    ranked = df.where(F.col(value).isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def share_of_total(df: DataFrame, value: str = "value", partition: list[str] | None = None) -> DataFrame:
    """Add ``share`` = |value| / sum of |value| over non-null values (per ``partition``).

    Null when the value is null or the denominator is 0, as donut and pie charts divide.
    """
    w = Window.partitionBy(*(partition or []))
    denom = F.sum(F.abs(F.col(value))).over(w)
    return df.withColumn("share", F.try_divide(F.abs(F.col(value)), denom))


def with_prior_period(df: DataFrame, value: str, index: Column, partition: list[str] | None = None,
                      step: int = 1) -> DataFrame:
    """Add ``prior_<value>``: the value of the period ``step`` before, null after a gap."""
    w = Window.partitionBy(*(partition or [])).orderBy(index)
    prev_index = F.lag(index).over(w)
    prev_value = F.lag(F.col(value)).over(w)
    return df.withColumn(f"prior_{value}", F.when(prev_index == index - F.lit(step), prev_value))


def pct_change(current: Column, prior: Column) -> Column:
    """100 * (current - prior) / prior, unrounded; null if prior is null or 0."""
    return F.try_divide((current - prior) * F.lit(100.0), prior)


def margin_bridge(rows: DataFrame, period: Column, member: Column, p0: str, p1: str) -> DataFrame:
    """Split the change in margin between periods ``p0`` and ``p1`` into rate and mix effects.

    ``rows`` carries ``revenue`` and ``profit``. Per member, with revenue weight ``w`` and margin
    ``m``: rate = w0 * (m1 - m0), mix = (w1 - w0) * m1; a member missing from one period takes
    the other period's margin (0 if neither has one). The residual makes the effects add up to
    the total change 100 * (P1/R1 - P0/R0).
    """
    tagged = rows.select(period.alias("_p"), member.alias("member"), "revenue", "profit").where(
        F.col("_p").isin(p0, p1))

    def part(c: str, p: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_p") == p, F.col(c))), F.lit(0)).cast("double")

    per = tagged.groupBy("member").agg(
        part("revenue", p0).alias("revenue_0"), part("revenue", p1).alias("revenue_1"),
        part("profit", p0).alias("_p0"), part("profit", p1).alias("_p1"))
    everyone = Window.partitionBy()
    big_r0 = F.sum("revenue_0").over(everyone)
    big_r1 = F.sum("revenue_1").over(everyone)
    out = (per
           .withColumn("margin_0", F.try_divide(F.col("_p0") * 100.0, F.col("revenue_0")))
           .withColumn("margin_1", F.try_divide(F.col("_p1") * 100.0, F.col("revenue_1")))
           .withColumn("_m0", F.coalesce("margin_0", "margin_1", F.lit(0.0)))
           .withColumn("_m1", F.coalesce("margin_1", "margin_0", F.lit(0.0)))
           .withColumn("_w0", F.try_divide(F.col("revenue_0"), big_r0))
           .withColumn("_w1", F.try_divide(F.col("revenue_1"), big_r1))
           .withColumn("rate_effect", F.col("_w0") * (F.col("_m1") - F.col("_m0")))
           .withColumn("mix_effect", (F.col("_w1") - F.col("_w0")) * F.col("_m1"))
           .withColumn("residual",
                       F.lit(100.0) * (F.try_divide(F.col("_p1"), big_r1) - F.try_divide(F.col("_p0"), big_r0))
                       - F.col("rate_effect") - F.col("mix_effect")))
    return out.select("member", "revenue_0", "revenue_1", "margin_0", "margin_1", "rate_effect", "mix_effect",
                      "residual")
