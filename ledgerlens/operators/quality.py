"""Data-quality reports on the landing log: dirty dimension values, stored-profit drift,
re-deliveries, late arrivals, lookup gaps, loss lines and score distributions.

Every report aggregates first and only then applies row-wise Python (the Unicode normaliser)
or windows, so their cost is bounded by the number of distinct values, not by fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import sale_date
from ledgerlens.functions.text import normalized_value
from ledgerlens.model import STORED_DIMENSIONS


def dimension_value_audit(df: DataFrame, dims: Sequence[str] = STORED_DIMENSIONS) -> DataFrame:
    """Every stored value of each dimension with its row count, normalised form and variant count."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    counted = df.select(F.inline(pairs)).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"))
    normed = counted.withColumn("normalized", normalized_value("value"))
    w = Window.partitionBy("dimension", "normalized")
    return normed.withColumn(
        "variants", F.when(F.col("value").isNull(), F.lit(1)).otherwise(F.count("value").over(w)).cast("long"))


def profit_mismatch_lines(df: DataFrame) -> DataFrame:
    """Lines whose stored profit differs from revenue minus cost (all three present)."""
    expected = (F.col("revenue") - F.col("cost")).cast("decimal(20,4)")
    rows = df.where(F.col("revenue").isNotNull() & F.col("cost").isNotNull() & F.col("profit").isNotNull()
                    & (F.col("profit") != expected))
    one = rows.select("line_id", "revenue", "cost", "profit").dropDuplicates(["line_id"])
    return one.select("line_id", "revenue", "cost", "profit", expected.alias("expected_profit"),
                      (F.col("profit") - expected).cast("decimal(21,4)").alias("difference"))


def redelivery_report(df: DataFrame) -> DataFrame:
    """Lines delivered more than once: how often, from how many files, over what time, exact copies.

    Deliveries are first counted per (line, loaded_at, source_file), so exact copies collapse
    before the per-line aggregate. Rows are dealt out by line once, before any of it: these rows are short, and
    tasks cut by the size of what they read would have millions of lines to keep in memory.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.select("line_id", "loaded_at", "source_file").repartition(tasks, "line_id")
    per_copy = dealt.groupBy("line_id", "loaded_at", "source_file").agg(F.count(F.lit(1)).alias("n"))
    out = per_copy.groupBy("line_id").agg(
        F.sum("n").alias("deliveries"),
        F.count_distinct("source_file").alias("files"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("_pairs"),
    )
    return out.where(F.col("deliveries") > 1).select(
        "line_id", "deliveries", "files", "first_loaded_at", "last_loaded_at",
        (F.col("deliveries") - F.col("_pairs")).alias("exact_copies"))


LAG_BUCKETS = ((1, "0-1"), (7, "2-7"), (30, "8-30"), (180, "31-180"))


def lag_days(date_col: str = "date", loaded_col: str = "loaded_at"):
    """Whole days, rounded down, from the sale date at 00:00 UTC to the load time."""
    d = sale_date(date_col)
    micros = F.unix_micros(F.col(loaded_col)) - F.unix_date(d).cast("long") * F.lit(86_400_000_000)
    return F.floor(micros / F.lit(86_400_000_000))


def late_arrival_profile(df: DataFrame) -> DataFrame:
    """Rows and revenue per lag bucket between sale date and landing."""
    lag = lag_days()
    bucket = F.lit("181+")
    for limit, label in reversed(LAG_BUCKETS):
        bucket = F.when(lag <= limit, F.lit(label)).otherwise(bucket)
    bucket = F.when(lag.isNull(), F.lit("no_date")).otherwise(bucket)
    return df.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("double").alias("revenue"))


def continent_lookup_gaps(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Country values that the country lookup does not know exactly, with rows and revenue."""
    per = df.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("double").alias("revenue"))
    return per.join(lookup.select("country"), "country", "left_anti")


def loss_lines_by(df: DataFrame, by: str = "product_category") -> DataFrame:
    """Loss-making lines per member: count with profit, count below zero, share and amount."""
    loss = F.col("profit") < 0
    out = df.groupBy(by).agg(
        F.count("profit").alias("lines"),
        F.count_if(loss).alias("loss_lines"),
        F.sum(F.when(loss, F.col("profit"))).cast("double").alias("loss_amount"),
    )
    return out.select(by, "lines", "loss_lines",
                      F.try_divide(F.col("loss_lines").cast("double"), F.col("lines").cast("double")).alias(
                          "loss_share"), "loss_amount")


def score_distribution(df: DataFrame, by: str = "channel", score: str = "csat_score") -> DataFrame:
    """Rows per (member, score) and their share of the member's rows; nulls and odd scores kept."""
    counted = df.groupBy(by, score).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(by))
    return counted.withColumn("share", F.col("rows") / total)
