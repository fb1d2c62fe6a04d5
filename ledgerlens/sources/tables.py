"""Readers for the service's tables, with declared schemas.

Tables are Parquet, one dataset per name under a folder. The schemas are declared so a job
never depends on inference, and a missing or retyped column fails at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D18 = T.DecimalType(18, 4)
_D19 = T.DecimalType(19, 4)

REVENUE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sales_rep", T.StringType()),
    T.StructField("revenue", _D18),
    T.StructField("cost", _D18),
    T.StructField("profit", _D19),
    T.StructField("churn_flag", T.IntegerType()),
    T.StructField("csat_score", T.IntegerType()),
    T.StructField("kpi_actual", _D18),
    T.StructField("kpi_target", _D18),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

LINE_CORRECTIONS = T.StructType([
    T.StructField("correction_id", T.LongType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("corrected_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("revenue", _D18),
    T.StructField("cost", _D18),
    T.StructField("profit", _D19),
    T.StructField("churn_flag", T.IntegerType()),
    T.StructField("csat_score", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

QUESTION_LOG = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("user_ref", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("reviewed_metric", T.StringType()),
])

FILTER = T.StructType([T.StructField("dimension", T.StringType()), T.StructField("value", T.StringType())])

METRIC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("question_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("origin", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("filters", T.ArrayType(FILTER)),
    T.StructField("group_by", T.ArrayType(T.StringType())),
])

DASHBOARD_REFRESHES = T.StructType([
    T.StructField("refresh_id", T.LongType()),
    T.StructField("refreshed_at", T.TimestampType()),
    T.StructField("viewer_ref", T.StringType()),
    T.StructField("metric_1", T.StringType()),
    T.StructField("metric_2", T.StringType()),
    T.StructField("dimension", T.StringType()),
])

COUNTRY_CONTINENTS = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("continent", T.StringType()),
])

SEMANTIC_CATALOG = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("expression", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("description", T.StringType()),
])

SCHEMAS = {
    "revenue_lines": REVENUE_LINES,
    "line_corrections": LINE_CORRECTIONS,
    "question_log": QUESTION_LOG,
    "metric_requests": METRIC_REQUESTS,
    "dashboard_refreshes": DASHBOARD_REFRESHES,
    "country_continents": COUNTRY_CONTINENTS,
    "semantic_catalog": SEMANTIC_CATALOG,
}

FACT_COLUMNS = tuple(f.name for f in REVENUE_LINES.fields)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the service from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revenue_lines")
