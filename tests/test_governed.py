"""Hand-checked semantics of the governed metrics on a handful of rows built here."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_round_ratio
from ledgerlens.model import METRIC_NAMES
from ledgerlens.operators import governed as gv
from ledgerlens.sources.tables import REVENUE_LINES

# Made-up fact rows: nulls, a zero target, a loss line, a pooled quarter across two years,
# a dirty region spelling and an invalid date.
ROWS = [
    (1, 1, "2023-03-31", "Europe", 100, 60, 40, 0, 4, 90, 100),
    (2, 1, "2024-01-01", "Europe", 300, 270, 30, 1, 5, 60, 100),
    (3, 2, "2024-04-01", "Europe", 200, 250, -50, 0, None, 50, 50),
    (4, 3, "2024-12-31", "APAC", 0, 10, -10, 1, 3, 5, 0),
    (5, 4, "2024-06-30", None, 400, 100, 300, None, 2, 45, 50),
    (6, 5, None, "MEA", None, 20, None, 0, 1, None, 100),
    (7, 6, "2023-02-30", "europe", 50, 50, 0, 0, 3, 1, 1),
]


@pytest.fixture(scope="module")
def fact(spark):
    full = []
    for (lid, oid, date, region, rev, cost, profit, churn, csat, ka, kt) in ROWS:
        dec = (lambda v: None if v is None else D(v))
        full.append((lid, oid, date, region, "Germany", "Sales", "Hardware", "SMB", "Direct", "SR-00001",
                     dec(rev), dec(cost), dec(profit), churn, csat, dec(ka), dec(kt), None, "f.csv"))
    return spark.createDataFrame(full, REVENUE_LINES)


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_metrics_by_region(fact):
    out = as_dict(gv.metric_query(fact, METRIC_NAMES, ["region"]), "region")
    assert out["APAC"]["revenue"] == 0.0 and out["APAC"]["margin_pct"] is None
    assert out["APAC"]["churn_rate"] == 100.0 and out["APAC"]["kpi_attainment"] is None
    eu = out["Europe"]
    assert (eu["revenue"], eu["cost"], eu["profit"]) == (600.0, 580.0, 20.0)
    assert eu["margin_pct"] == 3.33 and eu["churn_rate"] == 33.33 and eu["avg_csat"] == 4.5
    assert eu["kpi_attainment"] == 80.0
    assert out["MEA"]["revenue"] is None and out["MEA"]["margin_pct"] is None
    assert out[None]["churn_rate"] is None and out[None]["margin_pct"] == 75.0
    assert out["europe"]["revenue"] == 50.0


def test_grouped_sort_puts_null_last(fact):
    keys = [r["region"] for r in gv.metric_query(fact, "revenue", ["region"]).collect()]
    assert keys == ["APAC", "Europe", "MEA", "europe", None]


def test_quarter_pools_years_and_invalid_dates_have_none(fact):
    out = as_dict(gv.metric_query(fact, "margin_pct", ["quarter"], {"region": "Europe"}), "quarter")
    assert out[1]["margin_pct"] == 17.5
    assert out[2]["margin_pct"] == -25.0
    assert set(out) == {1, 2}


def test_total_is_one_row_even_without_matches(fact):
    rows = gv.metric_total(fact, "revenue", {"region": "LATAM"}).collect()
    assert len(rows) == 1 and rows[0]["value"] is None


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("1.125"), D("100")), (D("-1.125"), D("100")), (D("1.0049999"), D("1")),
                                (D("2"), D("3")), (D("1"), D("0"))],
                               "n decimal(18,7), d decimal(18,4)")
    got = [r[0] for r in df.select(exact_round_ratio(F.col("n"), F.col("d"), 100)).collect()]
    assert got == [1.13, -1.13, 100.5, 66.67, None]


def test_unknown_names_are_rejected(fact):
    with pytest.raises(ValueError):
        gv.metric_query(fact, "aov")
    with pytest.raises(ValueError):
        gv.metric_query(fact, "revenue", filters={"colour": "red"})
    with pytest.raises(ValueError):
        gv.metric_query(fact, "revenue", ["csat_score"])
    with pytest.raises(ValueError):
        gv.metric_query(fact, "revenue", filters={"year": "last"})


def test_sql_text_in_a_value_is_only_a_literal(fact):
    rows = gv.metric_total(fact, "revenue", {"region": "x' OR '1'='1"}).collect()
    assert rows[0]["value"] is None


def test_integer_filters_accept_padded_text(fact):
    rows = gv.metric_total(fact, "revenue", [("year", " 2024 "), ("quarter", "+1")]).collect()
    assert rows[0]["value"] == 300.0


def test_equality_is_case_sensitive(fact):
    assert gv.metric_total(fact, "profit", {"region": "europe"}).collect()[0]["value"] == 0.0


def test_additive_metrics_sum_to_total(fact):
    by = gv.metric_query(fact, "cost", ["region"]).agg(F.sum("cost")).first()[0]
    assert by == gv.metric_total(fact, "cost").first()["value"]


def test_no_python_udf_in_governed_plan(spark, data_root):
    from ledgerlens.sources.tables import revenue_lines

    df = gv.metric_query(revenue_lines(spark, f"{data_root}/sf0.001"), METRIC_NAMES, ["region", "quarter"],
                         {"region": "Europe"})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,Europe)]" in plan
