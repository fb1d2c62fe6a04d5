"""Streaming jobs over a landing folder of several files: stop part-way, restart, compare the
final tables with the same logic applied to all rows at once."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from ledgerlens.operators.lines import current_from_history, first_deliveries
from ledgerlens.sources.tables import read_table, revenue_lines
from ledgerlens.streaming import aggregates as ag
from ledgerlens.streaming import feeds as fd


@pytest.fixture(scope="module")
def landing(spark, data_root):
    """The landing rows split by load month into one file per month, as an export would land."""
    folder = tempfile.mkdtemp(prefix="landing-")
    lines = revenue_lines(spark, f"{data_root}/odd")
    (lines.withColumn("m", F.date_format("loaded_at", "yyyy-MM")).repartition(1, "m")
     .write.partitionBy("m").parquet(f"{folder}/by_month"))
    flat = f"{folder}/files"
    for i, m in enumerate(sorted(r["m"] for r in lines.select(F.date_format("loaded_at", "yyyy-MM").alias("m"))
                                 .distinct().collect())):
        spark.read.parquet(f"{folder}/by_month/m={m}").coalesce(1).write.parquet(f"{flat}/part={i:03d}")
    return flat, lines


def test_region_totals_and_daily_revenue(spark, landing):
    path, lines = landing
    files = f"{path}/*"
    root = tempfile.mkdtemp(prefix="totals-")
    for _ in range(2):
        q, totals = ag.region_totals_stream(spark, files, root, files_per_trigger=7)
        q.awaitTermination()
    first = first_deliveries(lines, with_count=False)
    expected = first.groupBy("region").agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("double"))
    got = totals.read().select("region", "lines", F.col("revenue").cast("double"))
    assert rows_of(got) == rows_of(expected)

    root = tempfile.mkdtemp(prefix="daily-")
    q, daily = ag.daily_revenue_stream(spark, files, root, files_per_trigger=9)
    q.awaitTermination()
    from ledgerlens.functions.dates import sale_date

    d = sale_date("date")
    ok = first.where(ag.counted_condition(F.col("loaded_at"), d))
    exp = ok.groupBy(d.alias("sale_date")).agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("double"))
    assert rows_of(daily.read().select("sale_date", "lines", F.col("revenue").cast("double"))) == rows_of(exp)
    late = spark.read.parquet(f"{root}/late_or_invalid")
    assert late.count() + ok.count() == first.count()


def test_corrections_stream_out_of_order(spark, data_root):
    folder = f"{data_root}/odd"
    lines = revenue_lines(spark, folder)
    corr = read_table(spark, folder, "line_corrections")
    feed = tempfile.mkdtemp(prefix="corr-")
    # newest corrections land first, so older ones arrive later and must not win
    ordered = corr.withColumn("b", F.ntile(4).over(Window.orderBy(F.desc("corrected_at"), "correction_id")))
    for b in range(1, 5):
        ordered.where(F.col("b") == b).drop("b").coalesce(1).write.parquet(f"{feed}/part={b}")
    root = tempfile.mkdtemp(prefix="cur-")
    for _ in range(2):
        q, table = fd.corrections_stream(spark, lines, f"{feed}/*", root, files_per_trigger=1)
        q.awaitTermination()
    assert rows_of(table.current()) == rows_of(current_from_history(lines, corr))
