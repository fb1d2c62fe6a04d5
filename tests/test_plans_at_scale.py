"""Steps whose plans must not depend on a table fitting into one machine's memory or on copies of every line."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.operators.lines import first_deliveries
from ledgerlens.operators.quality import redelivery_report
from ledgerlens.operators.restatement import restatements
from ledgerlens.plans.lines import correction_impact
from ledgerlens.sources import ingest, parted
from ledgerlens.sources.parted import PartedTable
from ledgerlens.sources.tables import read_table, revenue_lines
from ledgerlens.streaming.feeds import corrections_stream


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def dealt_before_aggregating(df) -> bool:
    """True if rows are exchanged once and no input split is aggregated before that."""
    above, *below = plan_of(df).split("Exchange ")
    return len(below) == 1 and "Aggregate" in above and "Aggregate" not in below[0]


def test_first_deliveries_do_not_sort_input_splits(spark, data_root):
    assert dealt_before_aggregating(first_deliveries(revenue_lines(spark, f"{data_root}/sf0.001")))


def test_tasks_get_no_more_lines_as_history_grows(spark, data_root, monkeypatch):
    lines = revenue_lines(spark, f"{data_root}/sf0.001")
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    sizes = [r["count"] for r in first_deliveries(lines).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == lines.select("line_id").distinct().count() > 2000 and max(sizes) < 200


def test_correction_impact_deals_lines_by_their_number(spark, data_root, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    plan = plan_of(correction_impact(spark, f"{data_root}/sf0.001"))
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_redeliveries_are_counted_after_one_exchange(spark, data_root):
    assert dealt_before_aggregating(redelivery_report(revenue_lines(spark, f"{data_root}/sf0.001")))


def test_restatements_exchange_whole_lines_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = plan_of(restatements(revenue_lines(spark, folder), read_table(spark, folder, "line_corrections")))
    assert "sales_rep" not in plan


def test_line_store_deals_lines_out_once(spark, data_root, tmp_path):
    dealt = PartedTable(spark, str(tmp_path), "line_id").dealt(revenue_lines(spark, f"{data_root}/sf0.001"))
    assert dealt_before_aggregating(dealt.groupBy("part", "line_id").agg(F.min("sales_rep")))


def test_parts_with_many_rows_share_no_task(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(parted, "FEW_ROWS", 10)
    dealt = parted.PartedTable(spark, str(tmp_path), "line_id", 40).dealt(revenue_lines(spark, f"{data_root}/sf0.001"))
    merged = dealt.groupBy("part", "line_id").agg(F.min("sales_rep"))
    assert dealt_before_aggregating(merged)
    assert merged.groupBy(F.spark_partition_id()).agg(F.count_distinct("part").alias("parts")).where("parts > 1").isEmpty()


def test_lines_are_written_with_the_first_corrections(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    query, store = corrections_stream(spark, revenue_lines(spark, folder), f"{folder}/line_corrections.parquet", str(tmp_path))
    query.awaitTermination()
    assert set(store.table.versions().values()) == {1}


def test_csv_files_are_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "CSV_FILE_ROWS", 10)
    ingest.write_csv(spark.range(0, 95, 1, 1), str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 10
    assert ingest.csv_scan(spark, str(tmp_path / "csv")).count() == 95


def test_years_beyond_the_open_files_are_ingested(spark, data_root, tmp_path, monkeypatch):
    lines = revenue_lines(spark, f"{data_root}/odd")
    monkeypatch.setattr(ingest, "OPEN_YEARS", 1)
    report = ingest.ingest_validated(lines, str(tmp_path / "t"), str(tmp_path / "q"))
    assert report.accepted == ingest.accepted_rows(lines).count() and report.accepted + report.rejected == lines.count()
