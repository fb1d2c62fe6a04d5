"""Current lines kept between runs: any delivery boundaries, waiting corrections, interrupted and repeated runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of, sql_rows
from ledgerlens.operators.line_store import LineStore
from ledgerlens.plans.lines import CURRENT_REVENUE_LINES_SQL
from ledgerlens.plans.refresh import refresh_metrics
from ledgerlens.sources.ingest import read_exports, write_csv
from ledgerlens.sources.tables import REVENUE_LINES, read_table, revenue_lines


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/odd"
    return revenue_lines(spark, folder), read_table(spark, folder, "line_corrections"), sql_rows(duck(folder), CURRENT_REVENUE_LINES_SQL)


def files_of(root: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}


def test_corrections_may_come_before_their_lines(spark, tmp_path, tables):
    lines, corrections, expected = tables
    store = LineStore(spark, str(tmp_path), parts=4)
    store.merge(corrections=corrections.where("correction_id % 3 != 0"))
    assert store.current().count() == 0 and store.waiting().count() > 0
    store.merge(lines.where("line_id % 2 = 0"), corrections.where("correction_id % 3 = 0"))
    LineStore(spark, str(tmp_path)).merge(lines.where("line_id % 5 != 0"))
    store.merge(lines.where("line_id % 5 = 0"))
    assert rows_of(store.current()) == expected
    arrived = lines.select("line_id").distinct()
    assert rows_of(store.waiting().select("line_id")) == rows_of(corrections.select("line_id").distinct().join(arrived, "line_id", "left_anti"))


def test_interrupted_merge_is_repeated(spark, tmp_path, tables, monkeypatch):
    lines, corrections, expected = tables
    store = LineStore(spark, str(tmp_path), parts=4)
    store.merge(lines)
    before = rows_of(store.current())

    def fail(*_):
        raise RuntimeError("made up: the job dies before its commit")

    with monkeypatch.context() as broken:
        broken.setattr(store.table, "commit", fail)
        with pytest.raises(RuntimeError):
            store.merge(corrections=corrections)
    assert rows_of(store.current()) == before
    store.merge(corrections=corrections)
    assert rows_of(store.current()) == expected


def test_merge_keeps_the_files_of_other_parts(spark, tmp_path, tables):
    lines, corrections, _ = tables
    store = LineStore(spark, str(tmp_path), parts=8)
    assert store.merge(lines, corrections) == list(range(8))
    paths = set(store.table.read("lines").inputFiles())
    one = lines.limit(1).select("line_id").first()[0]
    new = corrections.orderBy("correction_id").limit(1).withColumn("line_id", F.lit(one)).withColumn("corrected_at", F.lit("2031-01-01").cast("timestamp"))
    changed = store.merge(corrections=new)
    assert len(changed) == 1
    assert len(paths & set(store.table.read("lines").inputFiles())) == 7
    versions = store.table.versions()
    assert store.merge(lines, new) == [] and store.table.versions() == versions


def test_nights_of_any_length_publish_the_same(spark, tmp_path, data_root, tables):
    lines, corrections, _ = tables
    countries = read_table(spark, f"{data_root}/odd", "country_continents")
    results = []
    for name, shares in {"one": [1.0], "three": [0.2, 0.7, 1.0]}.items():
        bounds = lines.select(F.unix_micros("loaded_at").alias("t")).approxQuantile("t", shares, 0.0)
        for k, until in enumerate(bounds):
            after = bounds[k - 1] if k else -1
            export = str(tmp_path / f"{name}-{k}")
            write_csv(lines.where(F.unix_micros("loaded_at").cast("double").between(after + 1, until)), export, null_value="")
            result = refresh_metrics(spark, str(tmp_path / name), export, corrections, countries)
        results.append(rows_of(result))
        files = files_of(str(tmp_path / name / "metrics_by_continent"))
        assert rows_of(refresh_metrics(spark, str(tmp_path / name), export, corrections, countries)) == results[-1]
        assert files_of(str(tmp_path / name / "metrics_by_continent")) == files
    assert results[0] == results[1]


def test_exports_tell_empty_text_from_null(spark, tmp_path):
    row = {c: None for c in REVENUE_LINES.names} | {"line_id": 1, "region": "", "country": 'a "b",\nc', "department": " x ", "source_file": "é"}
    table = spark.createDataFrame([tuple(row.values())], REVENUE_LINES)
    write_csv(table, str(tmp_path / "csv"), null_value="")
    assert read_exports(spark, str(tmp_path / "csv"), REVENUE_LINES).collect() == table.collect()
