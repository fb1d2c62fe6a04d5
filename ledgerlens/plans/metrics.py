"""Governed metric reports over the fact table.

Each job takes the session and the folder holding the tables and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views named after the tables;
tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.model import DEFAULT_MODEL, METRIC_NAMES
from ledgerlens.operators import governed as gv
from ledgerlens.plans import sqltext as q
from ledgerlens.sources.tables import read_table, revenue_lines


def europe_margin_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin percentage of the Europe region by calendar quarter, pooling all years."""
    return gv.metric_query(revenue_lines(spark, data_dir), "margin_pct", ["quarter"], {"region": "Europe"})


EUROPE_MARGIN_BY_QUARTER_SQL = f"""
SELECT {q.QUARTER} AS quarter, {q.MARGIN_PCT} AS margin_pct
FROM revenue_lines WHERE region = 'Europe' GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def metric_totals_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline values of all seven governed metrics over the whole fact table."""
    return gv.metric_query(revenue_lines(spark, data_dir), METRIC_NAMES)


METRIC_TOTALS_OVERALL_SQL = f"SELECT {q.ALL_METRICS} FROM revenue_lines"


def metric_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profit of the MEA region in sale year 2022: always exactly one row."""
    return gv.metric_total(revenue_lines(spark, data_dir), "profit", [("region", "MEA"), ("year", 2022)])


METRIC_TOTAL_SQL = f"SELECT {q.PROFIT} AS value FROM revenue_lines WHERE region = 'MEA' AND {q.YEAR} = 2022"


def metric_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by customer segment within Europe, the direct metric-access shape."""
    return gv.metric_by_dimension(revenue_lines(spark, data_dir), "churn_rate", "customer_segment", region="Europe")


METRIC_BY_DIMENSION_SQL = f"""
SELECT customer_segment AS member, {q.CHURN_RATE} AS value
FROM revenue_lines WHERE region = 'Europe' GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def metric_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost in 2023 through the Online channel, by region then quarter."""
    return gv.metric_query(revenue_lines(spark, data_dir), "cost", ["region", "quarter"],
                           [("year", 2023), ("channel", "Online")])


METRIC_BY_DIMENSIONS_SQL = f"""
SELECT region, {q.QUARTER} AS quarter, {q.COST} AS cost
FROM revenue_lines WHERE {q.YEAR} = 2023 AND channel = 'Online'
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def multi_metric_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven governed metrics by region and sale year in one grouped query."""
    return gv.metric_query(revenue_lines(spark, data_dir), METRIC_NAMES, ["region", "year"])


MULTI_METRIC_QUERY_SQL = f"""
SELECT region, {q.YEAR} AS year, {q.ALL_METRICS}
FROM revenue_lines GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def build_semantic_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all governed metrics at the eight-dimension grain as the view ``semantic_metrics``."""
    return gv.semantic_view(revenue_lines(spark, data_dir), "semantic_metrics")


BUILD_SEMANTIC_VIEW_SQL = f"""
SELECT region, country, department, product_category, customer_segment, channel,
       {q.YEAR} AS year, {q.QUARTER} AS quarter, {q.ALL_METRICS}
FROM revenue_lines GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""


def region_quarter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven metrics for every subtotal of region and quarter, with subtotal flags."""
    return gv.metric_cube(revenue_lines(spark, data_dir), ["region", "quarter"])


REGION_QUARTER_CUBE_SQL = f"""
SELECT region, quarter, grouping(region) = 1 AS region_total, grouping(quarter) = 1 AS quarter_total,
       {q.ALL_METRICS}
FROM (SELECT *, {q.QUARTER} AS quarter FROM revenue_lines) GROUP BY CUBE (region, quarter)
"""


def quarterly_trend_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven metrics per calendar quarter with its year (``2024Q1``), in time order."""
    from ledgerlens.functions.dates import sale_date, year_quarter

    fact = revenue_lines(spark, data_dir)
    return gv.metrics_by(fact, {"year_quarter": year_quarter(sale_date("date"))}, METRIC_NAMES)


QUARTERLY_TREND_ALL_METRICS_SQL = f"""
SELECT {q.YEAR_QUARTER} AS year_quarter, {q.ALL_METRICS}
FROM revenue_lines GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def _single(metric: str, dim: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return gv.metric_query(revenue_lines(spark, data_dir), metric, [dim])

    return job


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per country as stored (spelling variants are separate countries)."""
    return _single("revenue", "country")(spark, data_dir)


def cost_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost per department."""
    return _single("cost", "department")(spark, data_dir)


def profit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stored profit per sale year."""
    return _single("profit", "year")(spark, data_dir)


def churn_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per channel as a percentage of rows (not customers)."""
    return _single("churn_rate", "channel")(spark, data_dir)


def avg_csat_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean customer satisfaction per region, out-of-scale scores included."""
    return _single("avg_csat", "region")(spark, data_dir)


def kpi_attainment_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI attainment per customer segment: actual as a percentage of target."""
    return _single("kpi_attainment", "customer_segment")(spark, data_dir)


def _single_sql(metric: str, dim_sql: str, dim_name: str) -> str:
    return (f"SELECT {dim_sql} AS {dim_name}, {q.METRIC_SQL[metric]} AS {metric} FROM revenue_lines "
            f"GROUP BY 1 ORDER BY 1 NULLS LAST")


REVENUE_BY_COUNTRY_SQL = _single_sql("revenue", "country", "country")
COST_BY_DEPARTMENT_SQL = _single_sql("cost", "department", "department")
PROFIT_BY_YEAR_SQL = _single_sql("profit", q.YEAR, "year")
CHURN_RATE_BY_CHANNEL_SQL = _single_sql("churn_rate", "channel", "channel")
AVG_CSAT_BY_REGION_SQL = _single_sql("avg_csat", "region", "region")
KPI_ATTAINMENT_BY_SEGMENT_SQL = _single_sql("kpi_attainment", "customer_segment", "customer_segment")


def gross_margin_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin (total revenue minus total cost) per region; differs from stored profit."""
    return gv.metric_query(revenue_lines(spark, data_dir), "gross_margin", ["region"], model=DEFAULT_MODEL.extended())


GROSS_MARGIN_BY_REGION_SQL = """
SELECT region, CAST(sum(revenue) - sum(cost) AS DOUBLE) AS gross_margin
FROM revenue_lines GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def order_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per product category; an order spanning categories counts in each."""
    fact = revenue_lines(spark, data_dir)
    return (fact.groupBy("product_category").agg(F.count_distinct("order_id").alias("orders"))
            .orderBy(F.asc_nulls_last("product_category")))


ORDER_COUNT_BY_CATEGORY_SQL = """
SELECT product_category, count(DISTINCT order_id) AS orders
FROM revenue_lines GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def revenue_with_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per continent via the country lookup (exact country match; null if unknown).

    Revenue is summed per country first, so the join sees one row per distinct country.
    """
    fact = revenue_lines(spark, data_dir)
    lookup = read_table(spark, data_dir, "country_continents").select("country", "continent")
    by_country = fact.groupBy("country").agg(F.sum("revenue").alias("revenue_sum"))
    joined = by_country.join(lookup, "country", "left")
    return joined.groupBy("continent").agg(F.sum("revenue_sum").cast("double").alias("revenue"))


def revenue_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per continent; unmatched or null countries form the null continent."""
    return revenue_with_continent(spark, data_dir).orderBy(F.asc_nulls_last("continent"))


REVENUE_BY_CONTINENT_SQL = """
SELECT c.continent, CAST(sum(r.revenue) AS DOUBLE) AS revenue
FROM revenue_lines r LEFT JOIN country_continents c ON r.country = c.country
GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def top_continents_by_revenue(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k continents with the highest revenue (null revenue last, ties by name)."""
    from ledgerlens.operators.analysis import top_k

    per = revenue_with_continent(spark, data_dir).where(F.col("continent").isNotNull())
    return top_k(per, "revenue", "continent", k).select("rank", "continent", "revenue")


TOP_CONTINENTS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, continent) AS INTEGER) AS rank,
       continent, revenue
FROM (SELECT c.continent, CAST(sum(r.revenue) AS DOUBLE) AS revenue
      FROM revenue_lines r JOIN country_continents c ON r.country = c.country GROUP BY 1)
QUALIFY rank <= 3
"""


def regional_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: all governed metrics, gross margin, distinct orders and revenue share."""
    model = DEFAULT_MODEL.extended()
    names = list(METRIC_NAMES) + ["gross_margin"]
    fact = revenue_lines(spark, data_dir)
    from ledgerlens.model import finished, part_aggregates

    parts = model.parts_for(names)
    agg = fact.groupBy("region").agg(*part_aggregates(parts), F.count_distinct("order_id").alias("orders"))
    total = F.sum("revenue_sum").over(Window.partitionBy())
    out = agg.select("region", *finished(names, model), "orders",
                     F.try_divide(F.col("revenue_sum").cast("double"), total.cast("double")).alias("revenue_share"))
    return out


REGIONAL_SCORECARD_SQL = f"""
SELECT region, revenue, cost, profit, margin_pct, churn_rate, avg_csat, kpi_attainment, gross_margin, orders,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END AS revenue_share
FROM (SELECT region, {q.ALL_METRICS}, CAST(sum(revenue) - sum(cost) AS DOUBLE) AS gross_margin,
             count(DISTINCT order_id) AS orders
      FROM revenue_lines GROUP BY 1)
"""
