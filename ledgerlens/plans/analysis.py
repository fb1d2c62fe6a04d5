"""Analyses: period comparisons, the margin bridge, rankings, shares and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import quarter_of, sale_date, year_of, year_quarter
from ledgerlens.operators import analysis as an
from ledgerlens.operators import approx as ap
from ledgerlens.operators import governed as gv
from ledgerlens.plans import sqltext as q
from ledgerlens.sources.tables import revenue_lines


def quarter_over_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar quarter with the prior quarter's value, the change and % change."""
    d = sale_date("date")
    fact = revenue_lines(spark, data_dir).where(d.isNotNull())
    per = fact.groupBy(year_of(d).alias("year"), quarter_of(d).alias("quarter")).agg(
        F.sum("revenue").cast("double").alias("revenue"))
    idx = F.col("year") * 4 + F.col("quarter")
    out = an.with_prior_period(per, "revenue", idx)
    return (out.withColumn("change", F.col("revenue") - F.col("prior_revenue"))
            .withColumn("pct_change", F.try_divide(F.col("change") * 100.0, F.col("prior_revenue")))
            .orderBy("year", "quarter"))


QUARTER_OVER_QUARTER_REVENUE_SQL = f"""
WITH per AS (SELECT {q.YEAR} AS year, {q.QUARTER} AS quarter, CAST(sum(revenue) AS DOUBLE) AS revenue
             FROM revenue_lines WHERE {q.SALE_DATE} IS NOT NULL GROUP BY 1, 2)
SELECT a.year, a.quarter, a.revenue, b.revenue AS prior_revenue, a.revenue - b.revenue AS change,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) * 100.0 / b.revenue END AS pct_change
FROM per a LEFT JOIN per b ON b.year * 4 + b.quarter = a.year * 4 + a.quarter - 1
ORDER BY 1, 2
"""


def year_over_year_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per region and sale year with the prior year's revenue and growth."""
    d = sale_date("date")
    fact = revenue_lines(spark, data_dir).where(d.isNotNull())
    per = fact.groupBy("region", year_of(d).alias("year")).agg(F.sum("revenue").cast("double").alias("revenue"))
    out = an.with_prior_period(per, "revenue", F.col("year"), partition=["region"])
    return out.withColumn("growth_pct", an.pct_change(F.col("revenue"), F.col("prior_revenue")))


YEAR_OVER_YEAR_BY_REGION_SQL = f"""
WITH per AS (SELECT region, {q.YEAR} AS year, CAST(sum(revenue) AS DOUBLE) AS revenue
             FROM revenue_lines WHERE {q.SALE_DATE} IS NOT NULL GROUP BY 1, 2)
SELECT a.region, a.year, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) * 100.0 / b.revenue END AS growth_pct
FROM per a LEFT JOIN per b ON b.region IS NOT DISTINCT FROM a.region AND b.year = a.year - 1
"""


def margin_bridge(spark: SparkSession, data_dir: str, p0: str = "2024Q3", p1: str = "2024Q4") -> DataFrame:
    """Split the change in Europe's margin from 2024Q3 to 2024Q4 into rate and mix effects per category."""
    fact = revenue_lines(spark, data_dir)
    rows = fact.where((F.col("region") == "Europe") & F.col("revenue").isNotNull() & F.col("profit").isNotNull())
    return an.margin_bridge(rows, year_quarter(sale_date("date")), F.col("product_category"), p0, p1)


MARGIN_BRIDGE_SQL = f"""
WITH rows AS (SELECT {q.YEAR_QUARTER} AS p, product_category AS member, revenue, profit FROM revenue_lines
              WHERE region = 'Europe' AND revenue IS NOT NULL AND profit IS NOT NULL),
per AS (SELECT member,
          CAST(coalesce(sum(revenue) FILTER (WHERE p = '2024Q3'), 0) AS DOUBLE) AS revenue_0,
          CAST(coalesce(sum(revenue) FILTER (WHERE p = '2024Q4'), 0) AS DOUBLE) AS revenue_1,
          CAST(coalesce(sum(profit) FILTER (WHERE p = '2024Q3'), 0) AS DOUBLE) AS p0,
          CAST(coalesce(sum(profit) FILTER (WHERE p = '2024Q4'), 0) AS DOUBLE) AS p1
        FROM rows WHERE p IN ('2024Q3', '2024Q4') GROUP BY 1),
t AS (SELECT *, sum(revenue_0) OVER () AS r0, sum(revenue_1) OVER () AS r1,
             CASE WHEN revenue_0 <> 0 THEN p0 * 100.0 / revenue_0 END AS margin_0,
             CASE WHEN revenue_1 <> 0 THEN p1 * 100.0 / revenue_1 END AS margin_1 FROM per),
m AS (SELECT *, coalesce(margin_0, margin_1, 0.0) AS m0, coalesce(margin_1, margin_0, 0.0) AS m1,
             CASE WHEN r0 <> 0 THEN revenue_0 / r0 END AS w0, CASE WHEN r1 <> 0 THEN revenue_1 / r1 END AS w1 FROM t)
SELECT member, revenue_0, revenue_1, margin_0, margin_1, w0 * (m1 - m0) AS rate_effect, (w1 - w0) * m1 AS mix_effect,
       100.0 * ((CASE WHEN r1 <> 0 THEN p1 / r1 END) - (CASE WHEN r0 <> 0 THEN p0 / r0 END))
         - w0 * (m1 - m0) - (w1 - w0) * m1 AS residual
FROM m
"""


def rep_leaderboard(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top five sales reps by revenue within each region, with their margin."""
    fact = revenue_lines(spark, data_dir).where(F.col("region").isNotNull() & F.col("sales_rep").isNotNull())
    per = gv.metric_query(fact, ["revenue", "margin_pct"], ["region", "sales_rep"], sort=False)
    ranked = an.top_k_per_group(per, "region", "revenue", "sales_rep", k)
    return ranked.select("region", "rank", "sales_rep", "revenue", "margin_pct")


REP_LEADERBOARD_SQL = f"""
SELECT region, CAST(rank AS INTEGER) AS rank, sales_rep, revenue, margin_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY revenue DESC, sales_rep) AS rank FROM (
    SELECT region, sales_rep, {q.REVENUE} AS revenue, {q.MARGIN_PCT} AS margin_pct FROM revenue_lines
    WHERE region IS NOT NULL AND sales_rep IS NOT NULL GROUP BY 1, 2) WHERE revenue IS NOT NULL)
WHERE rank <= 5
"""


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's share of total revenue, on absolute values, as donut and pie charts show it."""
    per = gv.metric_by_dimension(revenue_lines(spark, data_dir), "revenue", "region")
    return an.share_of_total(per, "value")


SHARE_OF_TOTAL_SQL = """
SELECT region AS member, CAST(sum(revenue) AS DOUBLE) AS value,
       CASE WHEN sum(abs(CAST(sum(revenue) AS DOUBLE))) OVER () <> 0
            THEN abs(CAST(sum(revenue) AS DOUBLE)) / sum(abs(CAST(sum(revenue) AS DOUBLE))) OVER () END AS share
FROM revenue_lines GROUP BY 1
"""


def approx_order_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct orders per product category (HyperLogLog++, about 1% error)."""
    return ap.approx_distinct_by(revenue_lines(spark, data_dir), "product_category", "order_id", "orders_estimate")


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of line revenue per region (rank error well under 1%)."""
    return ap.approx_quartiles_by(revenue_lines(spark, data_dir), "region", "revenue")


def approx_heavy_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales reps carrying at least 1% of all rows, in one pass over the table."""
    return ap.heavy_hitters(revenue_lines(spark, data_dir), "sales_rep", 0.01, "lines_estimate")
