"""Profiling, row-level derivations, fact filters and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import quarter_of, sale_date, year_of, year_quarter
from ledgerlens.operators import governed as gv
from ledgerlens.operators import profiling as pr
from ledgerlens.operators import quality as qa
from ledgerlens.plans import sqltext as q
from ledgerlens.sources.tables import FACT_COLUMNS, read_table, revenue_lines

_FACT = ", ".join(FACT_COLUMNS)
_ROW_MARGIN = "CASE WHEN revenue <> 0 THEN CAST(profit AS DOUBLE) * 100.0 / CAST(revenue AS DOUBLE) END"


# --- row-level derivations -------------------------------------------------------------------

def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's exported sale-date text, flagging text that is not a valid date."""
    d = sale_date("date")
    return revenue_lines(spark, data_dir).select(
        "line_id", F.col("date").alias("date_text"), d.alias("sale_date"), d.isNotNull().alias("date_valid"))


PARSE_SALE_DATES_SQL = f"""
SELECT line_id, date AS date_text, {q.SALE_DATE} AS sale_date, {q.SALE_DATE} IS NOT NULL AS date_valid
FROM revenue_lines
"""


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The governed year and quarter of each row, from its sale date."""
    d = sale_date("date")
    return revenue_lines(spark, data_dir).select("line_id", d.alias("sale_date"), year_of(d).alias("year"),
                                                 quarter_of(d).alias("quarter"))


DATE_PARTS_SQL = f"SELECT line_id, {q.SALE_DATE} AS sale_date, {q.YEAR} AS year, {q.QUARTER} AS quarter FROM revenue_lines"


def year_quarter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's calendar quarter with its year, such as ``2024Q1``."""
    return revenue_lines(spark, data_dir).select("line_id", year_quarter(sale_date("date")).alias("year_quarter"))


YEAR_QUARTER_LABELS_SQL = f"SELECT line_id, {q.YEAR_QUARTER} AS year_quarter FROM revenue_lines"


def row_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's own margin: 100 * profit / revenue, unrounded."""
    return revenue_lines(spark, data_dir).select("line_id", pr.row_margin().alias("row_margin"))


ROW_MARGIN_SQL = f"SELECT line_id, {_ROW_MARGIN} AS row_margin FROM revenue_lines"


# --- filters -----------------------------------------------------------------------------------

def rows_in_region(fact: DataFrame, region: str | None) -> DataFrame:
    """Rows of one region by exact equality; an empty region means every row."""
    return gv.apply_filters(fact, {"region": region} if region else None)


def filter_by_region(spark: SparkSession, data_dir: str, region: str = "Europe") -> DataFrame:
    """The fact rows of the Europe region, exactly as stored."""
    return rows_in_region(revenue_lines(spark, data_dir), region)


FILTER_BY_REGION_SQL = f"SELECT {_FACT} FROM revenue_lines WHERE region = 'Europe'"


def filter_by_period(spark: SparkSession, data_dir: str, year: int = 2023, quarter: int = 4) -> DataFrame:
    """The fact rows of one sale year and quarter (2023 Q4)."""
    return gv.apply_filters(revenue_lines(spark, data_dir), [("year", year), ("quarter", quarter)])


FILTER_BY_PERIOD_SQL = f"SELECT {_FACT} FROM revenue_lines WHERE {q.YEAR} = 2023 AND {q.QUARTER} = 4"


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of Europe, sold Online, in 2024: all filters ANDed."""
    return gv.apply_filters(revenue_lines(spark, data_dir), [("region", "Europe"), ("channel", "Online"),
                                                             ("year", 2024)])


FILTER_CONJUNCTION_SQL = (f"SELECT {_FACT} FROM revenue_lines WHERE region = 'Europe' AND channel = 'Online' "
                          f"AND {q.YEAR} = 2024")


# --- profiling -----------------------------------------------------------------------------------

def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the profiled table (stored columns plus year_quarter and row_margin)."""
    return pr.shape(pr.profiled(revenue_lines(spark, data_dir)))


PROFILE_SHAPE_SQL = "SELECT count(*) AS rows, CAST(21 AS INTEGER) AS columns FROM revenue_lines"


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the profiled table."""
    return pr.null_counts(pr.profiled(revenue_lines(spark, data_dir)))


PROFILE_NULLS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM revenue_lines"
     for c in FACT_COLUMNS]
    + [f"SELECT 'year_quarter', count(*) FILTER (WHERE {q.SALE_DATE} IS NULL) FROM revenue_lines",
       f"SELECT 'row_margin', count(*) FILTER (WHERE ({_ROW_MARGIN}) IS NULL) FROM revenue_lines"])


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column."""
    return pr.summary(pr.profiled(revenue_lines(spark, data_dir)))


PROFILE_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
        quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
        FROM (SELECT CAST({_ROW_MARGIN if c == 'row_margin' else c} AS DOUBLE) AS x FROM revenue_lines)"""
    for c in pr.NUMERIC_COLUMNS)


def revenue_ranking_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per region, largest first, as the profiling report prints it."""
    return pr.revenue_ranking(revenue_lines(spark, data_dir), "region")


REVENUE_RANKING_BY_REGION_SQL = """
SELECT region, coalesce(CAST(sum(revenue) AS DOUBLE), 0.0) AS revenue FROM revenue_lines
WHERE region IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""


def europe_mean_row_margin_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Europe's plain mean of per-row margins in each year-quarter (not a ratio of sums)."""
    return pr.mean_row_margin_by_period(revenue_lines(spark, data_dir), "Europe")


EUROPE_MEAN_ROW_MARGIN_BY_QUARTER_SQL = f"""
SELECT {q.YEAR_QUARTER} AS year_quarter, avg({_ROW_MARGIN}) AS mean_row_margin
FROM revenue_lines WHERE region = 'Europe' AND {q.SALE_DATE} IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def churn_fraction_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per customer segment as an unrounded fraction of rows."""
    return pr.churn_by_segment(revenue_lines(spark, data_dir))


CHURN_FRACTION_BY_SEGMENT_SQL = """
SELECT customer_segment, avg(CAST(churn_flag AS DOUBLE)) AS churn_fraction FROM revenue_lines
WHERE customer_segment IS NOT NULL GROUP BY 1
"""


def attainment_ratio_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI attainment per department as an unrounded ratio of total actual to total target."""
    return pr.attainment_by_department(revenue_lines(spark, data_dir))


ATTAINMENT_RATIO_BY_DEPARTMENT_SQL = """
SELECT department, CASE WHEN sum(kpi_target) <> 0 THEN CAST(sum(kpi_actual) AS DOUBLE) / CAST(sum(kpi_target) AS DOUBLE) END
       AS attainment_ratio
FROM revenue_lines WHERE department IS NOT NULL GROUP BY 1
"""


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profiling script as one long table of (report, item, statistic, value)."""
    return pr.profile_report(revenue_lines(spark, data_dir))


# --- data quality ----------------------------------------------------------------------------------

def dimension_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values of each stored dimension with row counts, normalised form and variant counts."""
    return qa.dimension_value_audit(revenue_lines(spark, data_dir))


def profit_mismatch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose stored profit differs from revenue minus cost."""
    return qa.profit_mismatch_lines(revenue_lines(spark, data_dir))


PROFIT_MISMATCH_LINES_SQL = """
SELECT DISTINCT line_id, revenue, cost, profit, CAST(revenue - cost AS DECIMAL(20,4)) AS expected_profit,
       CAST(profit - (revenue - cost) AS DECIMAL(21,4)) AS difference
FROM revenue_lines
WHERE revenue IS NOT NULL AND cost IS NOT NULL AND profit IS NOT NULL AND profit <> revenue - cost
"""


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once, with how often, over what time and from how many files."""
    return qa.redelivery_report(revenue_lines(spark, data_dir))


REDELIVERY_REPORT_SQL = """
SELECT line_id, count(*) AS deliveries, count(DISTINCT source_file) AS files, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, count(*) - count(DISTINCT (loaded_at, source_file)) AS exact_copies
FROM revenue_lines GROUP BY 1 HAVING count(*) > 1
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows land after their sale date, in lag buckets, with the revenue at stake."""
    return qa.late_arrival_profile(revenue_lines(spark, data_dir))


_LAG = f"floor((epoch_us(loaded_at) - epoch_us(CAST({q.SALE_DATE} AS TIMESTAMP))) / 86400000000.0)"
LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT CASE WHEN {_LAG} IS NULL THEN 'no_date' WHEN {_LAG} <= 1 THEN '0-1' WHEN {_LAG} <= 7 THEN '2-7'
            WHEN {_LAG} <= 30 THEN '8-30' WHEN {_LAG} <= 180 THEN '31-180' ELSE '181+' END AS bucket,
       count(*) AS lines, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM revenue_lines GROUP BY 1
"""


def continent_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country values the continent lookup does not know, with their weight."""
    return qa.continent_lookup_gaps(revenue_lines(spark, data_dir), read_table(spark, data_dir, "country_continents"))


CONTINENT_LOOKUP_GAPS_SQL = """
SELECT country, count(*) AS lines, CAST(sum(revenue) AS DOUBLE) AS revenue FROM revenue_lines
WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM country_continents) GROUP BY 1
"""


def loss_lines_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and amount of loss-making lines per product category."""
    return qa.loss_lines_by(revenue_lines(spark, data_dir), "product_category")


LOSS_LINES_BY_CATEGORY_SQL = """
SELECT product_category, count(profit) AS lines, count(*) FILTER (WHERE profit < 0) AS loss_lines,
       CASE WHEN count(profit) > 0 THEN (count(*) FILTER (WHERE profit < 0)) / count(profit) END AS loss_share,
       CAST(sum(profit) FILTER (WHERE profit < 0) AS DOUBLE) AS loss_amount
FROM revenue_lines GROUP BY 1
"""


def csat_distribution_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of satisfaction scores within each sales channel."""
    return qa.score_distribution(revenue_lines(spark, data_dir), "channel", "csat_score")


CSAT_DISTRIBUTION_BY_CHANNEL_SQL = """
SELECT channel, csat_score, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM revenue_lines GROUP BY 1, 2
"""


DIMENSION_VALUE_AUDIT_SQL = """
WITH v AS ({pairs}),
c AS (SELECT dimension, value, count(*) AS rows,
             trim(regexp_replace(lower(nfc_normalize(value)), '\\s+', ' ', 'g')) AS normalized
      FROM v GROUP BY 1, 2)
SELECT dimension, value, rows, normalized,
       CASE WHEN value IS NULL THEN 1 ELSE count(value) OVER (PARTITION BY dimension, normalized) END AS variants
FROM c
""".format(pairs=" UNION ALL ".join(f"SELECT '{d}' AS dimension, {d} AS value FROM revenue_lines"
                                     for d in ("region", "country", "department", "product_category",
                                               "customer_segment", "channel", "sales_rep")))


def metric_freshness(spark: SparkSession, data_dir: str, late_after_days: int = 30) -> DataFrame:
    """How settled each region's sale month is: lines, revenue, the latest load and the late share.

    Rows without a sale date are left out. ``late_revenue_share`` is the revenue of lines that
    landed more than ``late_after_days`` whole days after their sale date, over the month's revenue
    (null when that is 0 or null), so dashboards can flag months still filling in.
    Columns: region, sale_month, lines, revenue, late_revenue_share, last_loaded_at.
    """
    fact = revenue_lines(spark, data_dir)
    d = sale_date("date")
    late = qa.lag_days() > late_after_days
    per = fact.where(d.isNotNull()).groupBy("region", F.date_format(d, "yyyy-MM").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").alias("_rev"),
        F.sum(F.when(late, F.col("revenue"))).alias("_late"),
        F.max("loaded_at").alias("last_loaded_at"))
    return per.select("region", "sale_month", "lines", F.col("_rev").cast("double").alias("revenue"),
                      F.try_divide(F.coalesce(F.col("_late"), F.lit(0)).cast("double"),
                                   F.col("_rev").cast("double")).alias("late_revenue_share"),
                      "last_loaded_at")


METRIC_FRESHNESS_SQL = f"""
SELECT region, strftime({q.SALE_DATE}, '%Y-%m') AS sale_month, count(*) AS lines,
       CAST(sum(revenue) AS DOUBLE) AS revenue,
       CASE WHEN sum(revenue) <> 0 THEN CAST(coalesce(sum(revenue) FILTER (WHERE {_LAG} > 30), 0) AS DOUBLE)
            / CAST(sum(revenue) AS DOUBLE) END AS late_revenue_share,
       max(loaded_at) AS last_loaded_at
FROM revenue_lines WHERE {q.SALE_DATE} IS NOT NULL GROUP BY 1, 2
"""
