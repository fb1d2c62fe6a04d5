"""Streaming jobs run to completion over the tables in a folder.

Each job reads what is new in its feed as a stream (``availableNow``), stops, and returns the durable table.
Tables and checkpoints lie in ``state``; a later call with the same folder goes on where the last one
ended. Without one, each call starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import job_folder
from ledgerlens.sources.tables import FACT_COLUMNS, read_table, table_path
from ledgerlens.streaming import aggregates as ag
from ledgerlens.streaming import feeds as fd
from ledgerlens.streaming.landing import FirstDeliveryLog, ingest_stream


def _finish(started):
    """Wait for the queries of a started job; returns the job."""
    queries = started[0] if isinstance(started, tuple) else started
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
    return started


def stream_ingest_revenue_lines(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Stream landing rows into the fact table, each line once, across a stop and restart."""
    root = state or job_folder(spark, "stream_ingest_revenue_lines")
    landing = table_path(data_dir, "revenue_lines")
    _finish(ingest_stream(spark, landing, f"{root}/lines", f"{root}/checkpoint"))
    return FirstDeliveryLog(spark, f"{root}/lines").read().select(*FACT_COLUMNS)


def stream_daily_revenue(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Daily revenue by sale date from the landing stream, lines later than 30 days set aside."""
    root = state or job_folder(spark, "stream_daily_revenue")
    landing = table_path(data_dir, "revenue_lines")
    _, totals = _finish(ag.daily_revenue_stream(spark, landing, root))
    return totals.read().select("sale_date", "lines", F.col("revenue").cast("double").alias("revenue"),
                                F.col("cost").cast("double").alias("cost"))


def stream_region_running_totals(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Running totals per region, kept current as landing rows stream in."""
    root = state or job_folder(spark, "stream_region_running_totals")
    landing = table_path(data_dir, "revenue_lines")
    _, totals = _finish(ag.region_totals_stream(spark, landing, root))
    return totals.read().select("region", "lines", *[F.col(c).cast("double").alias(c)
                                                     for c in ("revenue", "cost", "profit")])


def stream_question_tags_hourly(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Questions per UTC hour and tagged metric, counted as the question log streams in."""
    root = state or job_folder(spark, "stream_question_tags_hourly")
    _, table = _finish(fd.question_tags_hourly(spark, table_path(data_dir, "question_log"), root))
    return table.read().select("window_start", "metric", "questions")


def stream_request_validation(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Requests validated as they stream in: the answer queue and the quarantine together."""
    root = state or job_folder(spark, "stream_request_validation")
    _finish(fd.request_validation_stream(spark, table_path(data_dir, "metric_requests"), root))
    cols = ["request_id", "status", "offending"]
    return spark.read.parquet(f"{root}/answer_queue").select(*cols).unionByName(
        spark.read.parquet(f"{root}/quarantine").select(*cols))


def stream_apply_corrections(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The current fact table after streaming the whole correction feed into it."""
    root = state or job_folder(spark, "stream_apply_corrections")
    lines = read_table(spark, data_dir, "revenue_lines")
    _, store = _finish(fd.corrections_stream(spark, lines, table_path(data_dir, "line_corrections"), root))
    return store.current()


# First delivery: earliest loaded_at, then source_file; remaining columns settle exact ties.
_TIE = ", ".join(["loaded_at", "source_file"] + [
    f"{c} NULLS FIRST" for c in FACT_COLUMNS if c not in ("line_id", "loaded_at", "source_file")])
_FIRST = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY {_TIE}) AS rn FROM revenue_lines)
WHERE rn = 1
"""

STREAM_INGEST_REVENUE_LINES_SQL = _FIRST

STREAM_REGION_RUNNING_TOTALS_SQL = f"""
SELECT region, count(*) AS lines, CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(sum(cost) AS DOUBLE) AS cost,
       CAST(sum(profit) AS DOUBLE) AS profit
FROM ({_FIRST}) GROUP BY 1
"""


def _daily_sql() -> str:
    from ledgerlens.plans import sqltext as q

    return f"""
SELECT sale_date, count(*) AS lines, CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(sum(cost) AS DOUBLE) AS cost
FROM (SELECT *, {q.SALE_DATE} AS sale_date FROM ({_FIRST}))
WHERE sale_date IS NOT NULL AND loaded_at <= CAST(sale_date AS TIMESTAMP) + INTERVAL 30 DAYS
GROUP BY 1
"""


STREAM_DAILY_REVENUE_SQL = _daily_sql()
