"""Durable and approximate jobs: idempotent ingest, quarantine, export, rollup, bridge, sketches."""

from __future__ import annotations

import json
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from ledgerlens.operators import analysis as an
from ledgerlens.operators.approx import approx_distinct_by, approx_quartiles_by, heavy_hitters
from ledgerlens.operators.profiling import profiled, summary
from ledgerlens.operators.rollup import IncrementalRollup, rollup_parts
from ledgerlens.plans import analysis, lines
from ledgerlens.sources.export import write_json_lines
from ledgerlens.sources.ingest import csv_scan, ingest_once, ingest_validated, write_csv
from ledgerlens.sources.tables import REVENUE_LINES, revenue_lines


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return revenue_lines(spark, f"{data_root}/odd")


def test_ingest_once_never_rewrites(spark, fact):
    target = tempfile.mkdtemp(prefix="once-") + "/t"
    assert ingest_once(fact, target) is True
    assert ingest_once(fact.limit(5), target) is False
    assert rows_of(spark.read.parquet(target)) == rows_of(fact)


def test_validated_ingest_counts_and_prunes(spark, fact):
    root = tempfile.mkdtemp(prefix="ingest-")
    report = ingest_validated(fact, f"{root}/t", f"{root}/q")
    assert report.accepted + report.rejected == fact.count()
    reasons = {r["reason"] for r in spark.read.parquet(f"{root}/q").select("reason").distinct().collect()}
    assert reasons <= {"bad_date", "csat_out_of_range", "bad_churn_flag"} and "bad_date" in reasons
    again = ingest_validated(fact, f"{root}/t", f"{root}/q")
    assert (again.accepted, again.rejected) == (report.accepted, report.rejected)
    plan = spark.read.parquet(f"{root}/t").where("year = 2023")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_csv_round_trip(spark, fact):
    folder = tempfile.mkdtemp(prefix="csv-") + "/c"
    write_csv(fact, folder)
    back = csv_scan(spark, folder, schema=REVENUE_LINES)
    assert rows_of(back) == rows_of(fact)


def test_json_records_keep_null_keys(spark):
    df = spark.createDataFrame([(None, 1.5), ("Europe", None)], "region string, margin_pct double")
    folder = write_json_lines(df, tempfile.mkdtemp(prefix="json-") + "/r")
    recs = [json.loads(r[0]) for r in spark.read.text(folder).collect()]
    assert sorted(recs, key=repr) == sorted([{"region": None, "margin_pct": 1.5},
                                             {"region": "Europe", "margin_pct": None}], key=repr)
    assert all(list(r) == ["region", "margin_pct"] for r in recs)


def test_rollup_equals_whole_aggregate_and_reruns_change_nothing(spark, fact):
    import datetime as dt

    def micros(*day):
        return int(dt.datetime(*day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000

    roll = IncrementalRollup(spark, tempfile.mkdtemp(prefix="roll-"))
    for y in (2022, 2023, 2024, 2027):
        assert roll.process(fact, micros(y, 1, 1)) is True
    assert roll.process(fact, micros(2024, 6, 1)) is False
    whole = rollup_parts(fact).select("region", "year", "quarter", "lines",
                                      F.col("revenue").cast("double"), "csat_sum")
    assert rows_of(roll.result().select("region", "year", "quarter", "lines", "revenue", "csat_sum")) == rows_of(whole)


def test_margin_bridge_reconciles(spark, data_root):
    out = analysis.margin_bridge(spark, f"{data_root}/sf0.01").collect()
    fact = revenue_lines(spark, f"{data_root}/sf0.01").where(
        (F.col("region") == "Europe") & F.col("revenue").isNotNull() & F.col("profit").isNotNull())
    from ledgerlens.functions.dates import sale_date, year_quarter

    t = fact.withColumn("p", year_quarter(sale_date("date"))).groupBy("p").agg(
        F.sum("revenue").cast("double").alias("r"), F.sum("profit").cast("double").alias("pr")).collect()
    m = {x["p"]: 100 * x["pr"] / x["r"] for x in t}
    total = sum(r["rate_effect"] + r["mix_effect"] + r["residual"] for r in out)
    assert abs(total - (m["2024Q4"] - m["2024Q3"])) < 1e-9


def test_approximations_within_bounds(spark, fact):
    exact = {r[0]: r[1] for r in fact.groupBy("product_category").agg(F.count_distinct("order_id")).collect()}
    for r in approx_distinct_by(fact, "product_category", "order_id", "e").collect():
        assert abs(r["e"] - exact[r["product_category"]]) <= 0.05 * exact[r["product_category"]]
    vals = {}
    for r in fact.where(F.col("revenue").isNotNull()).select("region", F.col("revenue").cast("double")).collect():
        vals.setdefault(r[0], []).append(r[1])
    for r in approx_quartiles_by(fact, "region", "revenue").collect():
        v = np.array(vals[r["region"]])
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert q in v
            assert (v < q).sum() <= (p + 0.01) * len(v) and (v <= q).sum() >= (p - 0.01) * len(v)
    n = fact.count()
    hh = {r["sales_rep"]: r["rows"] for r in heavy_hitters(fact, "sales_rep", 0.01).collect()}
    counts = {r[0]: r[1] for r in fact.groupBy("sales_rep").count().collect() if r[0] is not None}
    assert {k for k, c in counts.items() if c >= 0.01 * n} == set(hh)


def test_quartiles_interpolate_like_numpy(spark, fact):
    got = {r["column_name"]: r for r in summary(profiled(fact)).collect()}
    for c in ("revenue", "csat_score"):
        v = np.array([r[0] for r in fact.select(F.col(c).cast("double")).collect() if r[0] is not None])
        assert got[c]["q25"] == pytest.approx(np.percentile(v, 25))
        assert got[c]["q75"] == pytest.approx(np.percentile(v, 75))
        assert got[c]["std"] == pytest.approx(np.std(v, ddof=1))


def test_current_lines_rerun_is_stable(spark, data_root):
    a = rows_of(lines.current_revenue_lines(spark, f"{data_root}/sf0.001"))
    b = rows_of(lines.current_revenue_lines(spark, f"{data_root}/sf0.001"))
    assert a == b


def test_share_of_total_sums_to_one(spark, fact):
    per = fact.groupBy("region").agg(F.sum("revenue").cast("double").alias("value"))
    total = an.share_of_total(per, "value").agg(F.sum("share")).first()[0]
    assert total == pytest.approx(1.0)


def test_profile_report_agrees_with_single_reports(spark, fact):
    from ledgerlens.operators import profiling as pr

    report = {(r["report"], r["item"], r["statistic"]): r["value"] for r in pr.profile_report(fact).collect()}
    assert report[("shape", "table", "rows")] == fact.count()
    assert report[("shape", "table", "columns")] == 21
    for r in pr.null_counts(pr.profiled(fact)).collect():
        assert report[("nulls", r["column_name"], "nulls")] == r["nulls"]
    for r in pr.summary(pr.profiled(fact)).collect():
        for s in ("count", "mean", "std", "min", "q25", "q50", "q75", "max"):
            assert report[("summary", r["column_name"], s)] == pytest.approx(r[s], nan_ok=True)
    for r in pr.revenue_ranking(fact).collect():
        assert report[("revenue_by_region", r["region"], "revenue")] == pytest.approx(r["revenue"])
    for r in pr.mean_row_margin_by_period(fact).collect():
        assert report[("europe_mean_row_margin", r["year_quarter"], "mean_row_margin")] == pytest.approx(
            r["mean_row_margin"])
    for r in pr.churn_by_segment(fact).collect():
        assert report[("churn_by_segment", r["customer_segment"], "churn_fraction")] == pytest.approx(
            r["churn_fraction"])
    for r in pr.attainment_by_department(fact).collect():
        assert report[("attainment_by_department", r["department"], "attainment")] == pytest.approx(
            r["attainment_ratio"])
