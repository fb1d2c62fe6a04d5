"""Reusable DuckDB SQL fragments for the reference SQL that tests compare jobs against.

The fragments state the same rules as the Spark expressions: a sale date is the trimmed text
if it is a valid ``yyyy-MM-dd`` date, and ratios reported to two places are rounded half away
from zero on the exact quotient, computed with integers.
"""

from __future__ import annotations

_TRIM = r"regexp_replace(date, '^\s+|\s+$', '', 'g')"

SALE_DATE = (f"CASE WHEN regexp_matches({_TRIM}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
             f"THEN CAST(try_strptime({_TRIM}, '%Y-%m-%d') AS DATE) END")
YEAR = f"CAST(extract(year FROM {SALE_DATE}) AS BIGINT)"
QUARTER = f"CAST(extract(quarter FROM {SALE_DATE}) AS BIGINT)"
YEAR_QUARTER = f"strftime({SALE_DATE}, '%Y') || 'Q' || CAST(extract(quarter FROM {SALE_DATE}) AS VARCHAR)"


def _scaled(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38,4)) * 10000 AS HUGEINT)"


def round_ratio(num: str, den: str, mult: int = 1, places: int = 2) -> str:
    """``mult * num / den`` rounded half away from zero, null on a zero or null denominator."""
    k = mult * 10 ** places
    a = f"(abs({_scaled(num)}) * {k})"
    b = f"abs({_scaled(den)})"
    return (f"(CASE WHEN {b} <> 0 THEN sign(CAST({num} AS DOUBLE)) * sign(CAST({den} AS DOUBLE)) * "
            f"CAST(({a} // {b}) + (CASE WHEN 2 * ({a} % {b}) >= {b} THEN 1 ELSE 0 END) AS DOUBLE) "
            f"/ {10 ** places} END)")


REVENUE = "CAST(sum(revenue) AS DOUBLE)"
COST = "CAST(sum(cost) AS DOUBLE)"
PROFIT = "CAST(sum(profit) AS DOUBLE)"
MARGIN_PCT = round_ratio("sum(profit)", "sum(revenue)", 100)
CHURN_RATE = round_ratio("sum(churn_flag)", "count(churn_flag)", 100)
AVG_CSAT = round_ratio("sum(csat_score)", "count(csat_score)", 1)
KPI_ATTAINMENT = round_ratio("sum(kpi_actual)", "sum(kpi_target)", 100)

METRIC_SQL = {
    "revenue": REVENUE,
    "cost": COST,
    "profit": PROFIT,
    "margin_pct": MARGIN_PCT,
    "churn_rate": CHURN_RATE,
    "avg_csat": AVG_CSAT,
    "kpi_attainment": KPI_ATTAINMENT,
}

ALL_METRICS = ", ".join(f"{v} AS {k}" for k, v in METRIC_SQL.items())
