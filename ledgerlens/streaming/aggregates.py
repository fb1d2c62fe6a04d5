"""Running aggregates kept current as landing rows stream in.

Both jobs build on the streaming ingest: each micro-batch's *new* lines (first deliveries only)
are aggregated and merged into a durable totals table by summing parts again. The table's rows
carry the epoch that produced them, and a batch whose epoch is already merged is skipped, so a
replay after a crash never counts a line twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import sale_date, utc_midnight
from ledgerlens.sources.durable import SnapshotTable
from ledgerlens.streaming.landing import ingest_stream

LATE_AFTER_DAYS = 30


class MergedTotals:
    """A durable table of additive totals per key, merged once per streaming epoch."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], sums: Sequence[str],
                 counts: Sequence[str]):
        self.table = SnapshotTable(spark, root)
        self.keys, self.sums, self.counts = list(keys), list(sums), list(counts)

    def last_epoch(self) -> int:
        cur = self.table.read()
        if cur is None:
            return -1
        v = cur.agg(F.max("epoch")).first()[0]
        return -1 if v is None else int(v)

    def merge(self, parts: DataFrame, epoch: int) -> bool:
        """Add ``parts`` (already aggregated per key) unless this epoch was merged before."""
        if epoch <= self.last_epoch():
            return False
        cur = self.table.read()
        cols = [*self.keys, *self.sums, *self.counts]
        both = parts.select(*cols) if cur is None else cur.select(*cols).unionByName(parts.select(*cols))
        merged = both.groupBy(*self.keys).agg(
            *[F.sum(c).cast("decimal(38,4)").alias(c) for c in self.sums],
            *[F.sum(c).cast("long").alias(c) for c in self.counts])
        self.table.commit(merged.withColumn("epoch", F.lit(epoch).cast("long")))
        return True

    def read(self) -> DataFrame | None:
        return self.table.read()


def counted_condition(loaded_at: Column, sale: Column, days: int = LATE_AFTER_DAYS) -> Column:
    """A line counts if it has a sale date and landed at most ``days`` after it (00:00 UTC)."""
    return sale.isNotNull() & (loaded_at <= utc_midnight(sale) + F.expr(f"INTERVAL {days} DAYS"))


def daily_revenue_stream(spark: SparkSession, landing: str, root: str, files_per_trigger: int | None = None):
    """Daily revenue by sale date from the landing stream; late or undated lines set aside."""
    totals = MergedTotals(spark, f"{root}/daily", ["sale_date"], ["revenue", "cost"], ["lines"])

    def on_new(lines: DataFrame, epoch: int) -> None:
        d = sale_date("date")
        ok = counted_condition(F.col("loaded_at"), d)
        tagged = lines.withColumn("sale_date", d).withColumn("_ok", ok)
        tagged.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(
            f"{root}/late_or_invalid/epoch={epoch}")
        parts = tagged.where(F.col("_ok")).groupBy("sale_date").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))
        totals.merge(parts, epoch)

    return ingest_stream(spark, landing, f"{root}/lines", f"{root}/checkpoint", files_per_trigger, on_new), totals


def region_totals_stream(spark: SparkSession, landing: str, root: str, files_per_trigger: int | None = None):
    """Running line count and revenue, cost and profit per region, updated every micro-batch."""
    totals = MergedTotals(spark, f"{root}/totals", ["region"], ["revenue", "cost", "profit"], ["lines"])

    def on_new(lines: DataFrame, epoch: int) -> None:
        parts = lines.groupBy("region").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
            F.sum("profit").alias("profit"))
        totals.merge(parts, epoch)

    return ingest_stream(spark, landing, f"{root}/lines", f"{root}/checkpoint", files_per_trigger, on_new), totals
