"""Incremental rollup of additive metric parts per region and sale quarter.

Landing rows arrive ordered by ``loaded_at``. Each increment aggregates only the rows newer than
the stored high-water mark and merges them into the stored rollup by summing parts again;
because every part is a sum or a count, the merged rollup equals one aggregate over all rows.
A processed increment is recognised by the mark, so re-running it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import quarter_of, sale_date, year_of
from ledgerlens.sources.durable import SnapshotTable

ROLLUP_KEYS = ("region", "year", "quarter")
DECIMAL_PARTS = ("revenue", "cost", "profit", "kpi_actual", "kpi_target")
COUNT_PARTS = ("lines", "churn_count", "churn_sum", "csat_count", "csat_sum")


def rollup_parts(rows: DataFrame) -> DataFrame:
    """Additive parts per (region, year, quarter) of fact rows."""
    d = sale_date("date")
    keyed = rows.select("region", year_of(d).alias("year"), quarter_of(d).alias("quarter"), *DECIMAL_PARTS,
                        "churn_flag", "csat_score")
    return keyed.groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(c).cast("decimal(38,4)").alias(c) for c in DECIMAL_PARTS],
        F.count("churn_flag").alias("churn_count"), F.sum(F.col("churn_flag").cast("long")).alias("churn_sum"),
        F.count("csat_score").alias("csat_count"), F.sum(F.col("csat_score").cast("long")).alias("csat_sum"),
    )


def merge_parts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two part tables: sums of sums and counts, null keys grouped together."""
    merged = a.unionByName(b).groupBy(*ROLLUP_KEYS).agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNT_PARTS],
        *[F.sum(c).cast("decimal(38,4)").alias(c) for c in DECIMAL_PARTS])
    return merged


class IncrementalRollup:
    """A durable rollup whose rows carry the high-water mark of processed ``loaded_at``.

    Parts and mark are one snapshot, written by one commit, so a crash leaves either the old
    state or the new one. An increment with no rows leaves no mark, which is harmless: it
    contributed nothing, and the next increment starts from the previous mark.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = SnapshotTable(spark, f"{root}/parts")

    def mark(self) -> int | None:
        """The latest processed ``loaded_at`` in microseconds since 1970 UTC."""
        cur = self.table.read()
        return None if cur is None else cur.agg(F.unix_micros(F.max("processed_to"))).first()[0]

    def process(self, landing: DataFrame, upto: int) -> bool:
        """Merge the rows with mark < loaded_at <= ``upto`` (microseconds since 1970 UTC); return whether anything changed."""
        mark = self.mark()
        if mark is not None and upto <= mark:
            return False
        new = landing.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(upto)))
        if mark is not None:
            new = new.where(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))
        inc = rollup_parts(new)
        current = self.table.read()
        merged = inc if current is None else merge_parts(current.drop("processed_to"), inc)
        self.table.commit(merged.select(*ROLLUP_KEYS, *COUNT_PARTS, *DECIMAL_PARTS,
                                        F.timestamp_micros(F.lit(upto)).alias("processed_to")))
        return True

    def result(self) -> DataFrame:
        cur = self.table.read()
        return cur.select(
            "region", "year", "quarter", "lines",
            *[F.col(c).cast("double").alias(c) for c in DECIMAL_PARTS],
            "churn_count", "churn_sum", "csat_count", "csat_sum")
