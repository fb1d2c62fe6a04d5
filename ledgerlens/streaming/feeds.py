"""Streaming jobs over the question log, the request feed and the correction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.line_store import LineStore
from ledgerlens.operators.questions import tagged
from ledgerlens.operators.requests import validation
from ledgerlens.sources.durable import has_files, stream_source_path
from ledgerlens.sources.tables import LINE_CORRECTIONS, METRIC_REQUESTS, QUESTION_LOG
from ledgerlens.streaming.aggregates import MergedTotals


def _stream(spark: SparkSession, schema, path: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def question_tags_hourly(spark: SparkSession, questions: str, root: str, files_per_trigger: int | None = None):
    """Tag questions as they arrive and count them per UTC hour and metric.

    Two queries share the source: one appends each question's tags to a Parquet sink (exactly
    once through the sink's commit log), the other counts each batch and adds the counts to a
    durable table, once per epoch. Questions may arrive in any order and as late as they like.
    """
    src = _stream(spark, QUESTION_LOG, questions, files_per_trigger)
    tags = tagged(src).select("question_id", "asked_at", "metric", "region", "by_quarter")
    q1 = (tags.writeStream.format("parquet").option("path", f"{root}/tags")
          .option("checkpointLocation", f"{root}/checkpoint/tags").trigger(availableNow=True).start())

    totals = MergedTotals(spark, f"{root}/hourly", ["window_start", "metric"], [], ["questions"])

    def count(batch: DataFrame, epoch: int) -> None:
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("asked_at") / 3600) * 3600)
        totals.merge(tagged(batch).groupBy(hour.alias("window_start"), "metric").agg(F.count(F.lit(1)).alias("questions")), epoch)

    q2 = (src.writeStream.foreachBatch(count)
          .option("checkpointLocation", f"{root}/checkpoint/hourly").trigger(availableNow=True).start())
    return [q1, q2], totals


def request_validation_stream(spark: SparkSession, requests: str, root: str, files_per_trigger: int | None = None):
    """Validate requests as they arrive: valid ones to the answer queue, others to quarantine.

    Each output is its own query with a Parquet sink, so each is exactly once on restart.
    """
    checked = validation(_stream(spark, METRIC_REQUESTS, requests, files_per_trigger))
    ok = checked.where(F.col("status") == "ok")
    bad = checked.where(F.col("status") != "ok")
    q1 = (ok.writeStream.format("parquet").option("path", f"{root}/answer_queue")
          .option("checkpointLocation", f"{root}/checkpoint/queue").trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").option("path", f"{root}/quarantine")
          .option("checkpointLocation", f"{root}/checkpoint/quarantine").trigger(availableNow=True).start())
    return [q1, q2]


def corrections_stream(spark: SparkSession, lines: DataFrame, corrections: str, root: str,
                       files_per_trigger: int | None = None):
    """Apply the correction feed as a stream, merging each micro-batch into the current lines.

    The store starts from the deliveries in ``lines``, which are written together with the first batch, if there is
    one. A batch rewrites only the parts of it that the batch changes. Batches may arrive out of order, and a
    replayed batch changes nothing.
    """
    store = LineStore(spark, f"{root}/lines")
    if not store.table.versions() and not has_files(spark, stream_source_path(spark, corrections)):
        store.merge(lines)

    def apply(batch: DataFrame, epoch: int) -> None:
        store.merge(None if store.table.versions() else lines, batch)

    q = (_stream(spark, LINE_CORRECTIONS, corrections, files_per_trigger).writeStream.foreachBatch(apply)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return q, store
