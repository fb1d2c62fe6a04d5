"""The current revenue lines, kept between runs.

The store has one row per ``line_id``: its first delivery and its deciding correction, either of which may
still be missing. A correction that comes before its line waits there until the line lands.
Both are a smallest or greatest value, so deliveries and corrections may be merged in any order, in any
portions and more than once, and the store ends up the same. A run that was cut short is simply repeated.

Rows are split into parts by a hash of ``line_id``. A merge reads the parts that its rows belong to, deals old and
new rows out once, and keeps what it wrote of the parts where a line changed, together with their additive metric
parts by country and sale quarter; published metrics are sums over those small tables, not over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import quarter_of, sale_date, year_of
from ledgerlens.model import METRIC_NAMES, PARTS, finished, part_aggregates, part_reaggregates
from ledgerlens.operators.lines import CORRECTED_COLUMNS, CURRENT_COLUMNS
from ledgerlens.sources.parted import PartedTable
from ledgerlens.sources.tables import FACT_COLUMNS, LINE_CORRECTIONS, REVENUE_LINES

_REST = [c for c in FACT_COLUMNS if c not in ("line_id", "loaded_at", "source_file")]
_SUM_KEYS = ("country", "year", "quarter")


def _first_delivery() -> Column:
    return F.min("delivery").alias("delivery")


def _deciding_correction() -> Column:
    return F.max("correction").alias("correction")


def line_events(lines: DataFrame | None, corrections: DataFrame | None) -> DataFrame:
    """Deliveries and corrections as rows of one kind: line_id, delivery, correction."""
    kinds = {f.name: f.dataType.simpleString() for f in [*REVENUE_LINES.fields, *LINE_CORRECTIONS.fields]}
    delivery = "struct<" + ",".join(f"{c}:{kinds[c]}" for c in ("loaded_at", "source_file", *_REST)) + ">"
    correction = "struct<corrected_at:timestamp,correction_id:bigint,action:string," + ",".join(f"{c}:{kinds[c]}" for c in CORRECTED_COLUMNS) + ">"
    line_id = F.col("line_id").cast("long").alias("line_id")  # the part depends on its type
    events = []
    if lines is not None:
        events.append(lines.select(line_id, F.struct("loaded_at", "source_file", *_REST).cast(delivery).alias("delivery"),
                                   F.lit(None).cast(correction).alias("correction")))
    if corrections is not None:
        events.append(corrections.select(line_id, F.lit(None).cast(delivery).alias("delivery"), F.struct(
            "corrected_at", "correction_id", F.lower("action").alias("action"), *CORRECTED_COLUMNS).cast(correction).alias("correction")))
    return events[0] if len(events) == 1 else events[0].unionByName(events[1])


def current_lines(store: DataFrame) -> DataFrame:
    """Delivered lines that no correction has voided, with corrected values; other columns of ``store`` stay."""
    update = F.col("correction.action") == "update"
    live = store.where("delivery IS NOT NULL AND NOT (correction.action <=> 'void')")
    values = [F.when(update, F.col(f"correction.{c}")).otherwise(F.col(f"delivery.{c}")).alias(c) if c in CORRECTED_COLUMNS
              else F.col("correction.correction_id").alias(c) if c == "last_correction_id"
              else F.col(c) if c == "line_id" else F.col(f"delivery.{c}").alias(c) for c in CURRENT_COLUMNS]
    return live.select(*[c for c in store.columns if c not in ("line_id", "delivery", "correction")], *values)


class LineStore:
    """Durable current lines under ``root``; see the module's description."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 256):
        self.table = PartedTable(spark, root, "line_id", parts)

    def merge(self, lines: DataFrame | None = None, corrections: DataFrame | None = None) -> list[int]:
        """Take in deliveries and corrections; returns the parts that changed, none if nothing was new."""
        table = self.table
        events = line_events(lines, corrections).withColumn("stored", F.lit(False))
        version = table.next_version("lines")
        if table.versions():
            known = table.read("lines", self._parts_of(events.select(table.part().alias("part"))))
            if known is not None:
                events = events.unionByName(known.select("line_id", "delivery", "correction", F.lit(True).alias("stored")))
        before = [F.min(F.when(F.col("stored"), F.col(c))).alias(f"old_{c}") for c in ("delivery", "correction")]
        merged = table.dealt(events).groupBy("part", "line_id").agg(_first_delivery(), _deciding_correction(), *before)
        same = F.col("delivery").eqNullSafe(F.col("old_delivery")) & F.col("correction").eqNullSafe(F.col("old_correction"))
        written = table.write("lines", version, merged.select("part", "line_id", "delivery", "correction", (~same).alias("changed")))
        touched = self._parts_of(written.where("changed"))
        table.discard("lines", version, sorted(set(self._parts_of(written)) - set(touched)))
        if not touched:
            return []
        stored = table.spark.read.schema(written.schema).parquet(table.folder("lines", version)).drop("changed")
        day = sale_date("date")
        sums = current_lines(stored).groupBy("part", "country", year_of(day).alias("year"), quarter_of(day).alias("quarter"))
        table.write("sums", version, sums.agg(F.count(F.lit(1)).alias("lines"), *part_aggregates(PARTS)).repartition("part"))
        table.commit(version, touched)
        return touched

    @staticmethod
    def _parts_of(rows: DataFrame) -> list[int]:
        return sorted(r["part"] for r in rows.select("part").distinct().collect())

    def current(self) -> DataFrame:
        """The visible lines, in the published column order."""
        return current_lines(self.table.read("lines")).select(*CURRENT_COLUMNS)

    def waiting(self) -> DataFrame:
        """Corrections whose line hasn't landed: line_id and the deciding correction's columns."""
        return self.table.read("lines").where("delivery IS NULL").select("line_id", "correction.*")

    def metrics_by_continent(self, countries: DataFrame) -> DataFrame:
        """All governed metrics of the current lines by continent, year and quarter, with the number of lines."""
        sums = self.table.read("sums").groupBy(*_SUM_KEYS).agg(F.sum("lines").alias("lines"), *part_reaggregates(PARTS))
        placed = sums.join(countries.select("country", "continent"), "country", "left")
        whole = placed.groupBy("continent", "year", "quarter").agg(F.sum("lines").alias("lines"), *part_reaggregates(PARTS))
        return whole.select("continent", "year", "quarter", "lines", *finished(METRIC_NAMES))
