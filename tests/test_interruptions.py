"""Durable jobs after interrupted writes, replays, late rows and in other time zones.

The damaged folders and the few rows here are made up for the tests.
"""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from ledgerlens.model import DEFAULT_MODEL, with_continent
from ledgerlens.operators.governed import metric_query
from ledgerlens.operators.lines import first_deliveries
from ledgerlens.operators.questions import tagged
from ledgerlens.operators.rollup import IncrementalRollup
from ledgerlens.sources.durable import SnapshotTable
from ledgerlens.sources.ingest import csv_scan, ingest_once, write_csv
from ledgerlens.sources.tables import read_table, revenue_lines
from ledgerlens.streaming import feeds as fd


@pytest.fixture()
def lines(spark, data_root):
    return revenue_lines(spark, f"{data_root}/odd")


def test_half_written_version_is_passed_over(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    table.commit(spark.range(3))
    (tmp_path / "t" / "v=000002" / "_temporary").mkdir(parents=True)
    table.commit(spark.range(5))
    assert table.read().count() == 5


def test_half_written_first_ingest_is_done_again(spark, tmp_path):
    (tmp_path / "t" / "_temporary").mkdir(parents=True)
    assert ingest_once(spark.range(3), str(tmp_path / "t")) is True
    assert ingest_once(spark.range(9), str(tmp_path / "t")) is False
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        ingest_once(spark.range(3), str(tmp_path / "other"))
    assert (tmp_path / "other" / "notes.txt").read_text() == "not ours"


def test_questions_are_counted_in_any_order(spark, data_root, tmp_path):
    log = read_table(spark, f"{data_root}/odd", "question_log")
    parts = log.withColumn("part", F.ntile(5).over(Window.orderBy(F.desc("asked_at"), "question_id")))
    for k in range(1, 6):
        parts.where(F.col("part") == k).drop("part").coalesce(1).write.parquet(str(tmp_path / f"feed/part={k}"))
        time.sleep(0.1)
    queries, table = fd.question_tags_hourly(spark, str(tmp_path / "feed/*"), str(tmp_path / "out"), files_per_trigger=1)
    for q in queries:
        q.awaitTermination()
    whole = tagged(log).groupBy(F.date_trunc("hour", "asked_at").alias("window_start"), "metric").agg(F.count(F.lit(1)).alias("questions"))
    assert rows_of(table.read().select("window_start", "metric", "questions")) == rows_of(whole)


def test_rollup_is_right_in_a_repeated_hour(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        second = 1_730_615_400  # 2024-11-03 06:30 UTC, the second half past one that night in New York
        rows = [("Europe", "2024-11-01", 1, 5, second - 3600), ("Europe", "2024-11-01", 0, 4, second)]
        landing = spark.createDataFrame(rows, "region string, date string, churn_flag int, csat_score int, at long").select(
            "region", "date", "churn_flag", "csat_score", F.timestamp_seconds("at").alias("loaded_at"),
            *[F.lit(1).cast("decimal(18,4)").alias(c) for c in ("revenue", "cost", "profit", "kpi_actual", "kpi_target")])
        rollup = IncrementalRollup(spark, str(tmp_path))
        assert rollup.process(landing, (second - 3600) * 1_000_000) and rollup.process(landing, second * 1_000_000)
        assert [r.lines for r in rollup.result().collect()] == [2]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_continent_is_a_dimension_of_any_metric(spark, data_root, lines):
    lookup = read_table(spark, f"{data_root}/odd", "country_continents")
    model = DEFAULT_MODEL.extended()
    got = metric_query(with_continent(lines, lookup), "margin_pct", ["continent"], model=model).collect()
    names = {r.country: r.continent for r in lookup.collect()}
    sums: dict = {}
    for r in lines.select("country", "profit", "revenue").collect():
        own = sums.setdefault(names.get(r.country), [0, 0])
        own[0] += r.profit or 0
        own[1] += r.revenue or 0
    assert {r.continent: r.margin_pct for r in got} == pytest.approx({k: float(100 * p / v) for k, (p, v) in sums.items()}, abs=0.0051)


def test_standard_csv_is_read_exactly(spark, tmp_path):
    import pandas as pd

    values = ['x "y", z', "two\nlines", " spaces ", "back\\slash", "é,"]
    pd.DataFrame({"a": values, "n": range(5)}).to_csv(tmp_path / "p.csv", index=False)
    got = csv_scan(spark, str(tmp_path / "p.csv"), null_value="")
    assert [r.a for r in got.orderBy("n").collect()] == values
    write_csv(got, str(tmp_path / "again"))
    assert [r.a for r in csv_scan(spark, str(tmp_path / "again")).orderBy("n").collect()] == values
