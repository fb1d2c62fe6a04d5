"""Dashboard datasets over the fact table and the log of dashboard refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import dashboard as db
from ledgerlens.plans import sqltext as q
from ledgerlens.sources.tables import read_table, revenue_lines


def dashboard_series(spark: SparkSession, data_dir: str, dimension: str = "channel") -> DataFrame:
    """All seven metrics over one dimension (channel) in long form, as charts consume them."""
    return db.series(revenue_lines(spark, data_dir), dimension)


DASHBOARD_SERIES_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS metric, channel AS member, {expr} AS value FROM revenue_lines GROUP BY channel"
    for m, expr in q.METRIC_SQL.items())


def metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and margin side by side by product category."""
    return db.comparison(revenue_lines(spark, data_dir), "product_category", "revenue", "margin_pct")


METRIC_COMPARISON_SQL = f"""
SELECT product_category AS member, {q.REVENUE} AS value_1, {q.MARGIN_PCT} AS value_2
FROM revenue_lines GROUP BY 1
"""


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI tiles over regions: the dashboard's summed per-member values beside the true overall."""
    return db.kpi_tiles(revenue_lines(spark, data_dir), "region")


KPI_TILES_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS metric,
        (SELECT coalesce(sum(coalesce(v, 0.0)), 0.0) FROM (SELECT {q.METRIC_SQL[m]} AS v FROM revenue_lines GROUP BY region))
          AS tile_sum,
        (SELECT {q.METRIC_SQL[m]} FROM revenue_lines) AS overall"""
    for m in db.TILE_METRICS)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged refresh: both chosen metrics by its dimension, with donut shares."""
    return db.refresh_panels(revenue_lines(spark, data_dir), read_table(spark, data_dir, "dashboard_refreshes"))


def dashboard_refresh_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI tiles for every logged refresh over the refresh's dimension."""
    return db.refresh_tiles(revenue_lines(spark, data_dir), read_table(spark, data_dir, "dashboard_refreshes"))


def dashboard_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each metric and dimension combination is viewed, and by how many viewers."""
    return db.usage(read_table(spark, data_dir, "dashboard_refreshes"))


DASHBOARD_USAGE_SQL = """
SELECT coalesce(metric_1, 'revenue') AS metric_1, coalesce(metric_2, 'cost') AS metric_2,
       coalesce(dimension, 'region') AS dimension, count(*) AS refreshes, count(DISTINCT viewer_ref) AS viewers,
       max(refreshed_at) AS last_refreshed_at
FROM dashboard_refreshes GROUP BY 1, 2, 3
"""
