"""Questions answered as of the moment they were asked.

Every answer is a metric over the rows that some clock had reached by then: the time a row landed, or the
day it was sold. Metrics are sums of additive parts, so one pass of running sums in time order serves all
questions at once; no question is ever joined with the lines.

Running over all of time in one task would be slow. Rows are therefore summed by hour, and hours run among
themselves: one small row for each hour and group, however many rows and questions there are. Only
inside its hour does a question run with single moments, and all hours do so side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import quarter_of, sale_date
from ledgerlens.functions.text import REGION_KEYWORDS
from ledgerlens.model import DEFAULT_MODEL, METRIC_NAMES, part_aggregates, part_reaggregates
from ledgerlens.operators.questions import tagged
from ledgerlens.sources.durable import written

_PARTS = DEFAULT_MODEL.parts_for(METRIC_NAMES)
_SUMS = ["rows", *_PARTS]
_HOUR = 3_600_000_000
_DAY = 24 * _HOUR
_UNDATED = 0  # the quarter of rows without a sale date
_DATED = -1  # all four quarters together
_ALL = ""  # all regions together


def running_sums(sums: DataFrame, asked: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The rows of ``asked``, each with the sums over the rows of its group with ``at`` no later than its own.

    Both tables have the columns ``groups`` and ``at``.
    """
    events = sums.select(*groups, "at", *_SUMS).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    order = Window.partitionBy(*groups).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return events.select(*asked.columns, "asked", *[F.sum(c).over(order).alias(c) for c in _SUMS]).where("asked").drop("asked")


def _sums_by(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("rows").alias("rows"), *part_reaggregates(_PARTS))


def _scoped(sums: DataFrame) -> DataFrame:
    """Each row once for every scope that counts it: its region or all, its quarter or all dated rows."""
    areas = F.when(F.col("area") == _ALL, F.array("area")).otherwise(F.array("area", F.lit(_ALL)))
    quarters = F.when(F.col("quarter") == _UNDATED, F.array("quarter")).otherwise(F.array("quarter", F.lit(_DATED).cast("long")))
    return sums.withColumn("area", F.explode(areas)).withColumn("quarter", F.explode(quarters))


def _value(metric: Column) -> Column:
    value = F.lit(None).cast("double")
    for name in METRIC_NAMES:
        value = F.when(metric == name, DEFAULT_MODEL.metric(name).finish()).otherwise(value)
    return value


def replay(fact: DataFrame, questions: DataFrame) -> DataFrame:
    """Each question's answer on the rows landed by then, beside the same sales as known now.

    ``value_then`` covers the rows that had landed when the question was asked. ``value_now`` covers those sold by that
    day (UTC), whenever they landed; a row without a sale date counts by its landing. Columns: question_id,
    asked_at, user_ref, metric, region, quarter, value_then, value_now. A question by quarter has a row for each quarter
    with rows on either side; every other question has one row. A side without rows is null.
    """
    named = [region for _, region in REGION_KEYWORDS]
    day = sale_date("date")
    moments = written(fact.groupBy(
        F.when(F.col("region").isin(named), F.col("region")).otherwise(_ALL).alias("area"), F.coalesce(quarter_of(day), F.lit(_UNDATED)).cast("long").alias("quarter"),
        F.unix_date(day).cast("long").alias("day"), F.unix_micros("loaded_at").alias("landed")).agg(F.count(F.lit(1)).alias("rows"), *part_aggregates(_PARTS)), "replay-moments")
    landed = moments.withColumn("hour", F.floor(F.col("landed") / _HOUR))

    t = tagged(questions).select("question_id", "asked_at", "user_ref", "metric", "region", "by_quarter")
    quarters = F.when(F.col("by_quarter"), F.array(*[F.lit(q).cast("long") for q in (1, 2, 3, 4, _UNDATED)])).otherwise(F.array(*[F.lit(q).cast("long") for q in (_DATED, _UNDATED)]))
    moment = F.unix_micros("asked_at")
    asked = t.select("question_id", "metric", F.coalesce("region", F.lit(_ALL)).alias("area"), F.explode(quarters).alias("quarter"), moment.alias("at"),
                     F.floor(moment / _HOUR).alias("hour"), F.floor(moment / _DAY).alias("day"))

    def until(sums: DataFrame, clock: str) -> DataFrame:
        """Running sums at every hour or day in which a question was asked: a table that the span of time bounds."""
        times = asked.select("area", "quarter", F.col(clock).alias("at")).distinct()
        return running_sums(sums.withColumnRenamed(clock, "at"), times, ["area", "quarter"]).withColumnRenamed("at", clock)

    # A question's own hour, then all hours before it, then all days of sale. Questions are many and their file is small, so
    # the planner would take them for a table to broadcast; sorting both sides needs no memory for a whole one.
    own = landed.join(asked.select("hour").distinct(), "hour", "left_semi")
    answers = running_sums(_scoped(_sums_by(own, "area", "quarter", "hour", "landed")).withColumnRenamed("landed", "at"), asked, ["area", "quarter", "hour"])
    earlier = _scoped(_sums_by(landed, "area", "quarter", "hour")).withColumn("hour", F.col("hour") + 1)
    by_day = _scoped(_sums_by(moments.where("day IS NOT NULL"), "area", "quarter", "day"))
    for sums, clock, side in ((earlier, "hour", "earlier"), (by_day, "day", "sold")):
        known = until(_sums_by(sums, "area", "quarter", clock), clock).withColumnsRenamed({c: f"{side}_{c}" for c in _SUMS})
        answers = answers.join(known.hint("merge"), ["area", "quarter", clock], "left")

    def sides(c: str) -> list[Column]:
        then = F.when(F.col(c).isNotNull() | F.col(f"earlier_{c}").isNotNull(), F.coalesce(c, F.lit(0)) + F.coalesce(f"earlier_{c}", F.lit(0)))
        now = F.when(F.col("quarter") == _UNDATED, then).otherwise(F.col(f"sold_{c}"))  # what has no sale date counts by its landing on both sides
        return [then.alias(f"then_{c}"), now.alias(f"now_{c}")]

    shown = answers.select("question_id", "metric", F.when(F.col("quarter") > 0, F.col("quarter")).alias("shown"), *[x for c in _SUMS for x in sides(c)])
    values = shown.groupBy("question_id", "metric", F.col("shown").alias("quarter")).agg(*[F.sum(f"{side}_{c}").alias(f"{side}_{c}") for side in ("then", "now") for c in _SUMS])
    for side in ("then", "now"):
        values = values.withColumns({c: F.col(f"{side}_{c}") for c in _SUMS}).withColumn(f"value_{side}", F.when(F.col("rows") > 0, _value(F.col("metric"))))
    found = values.where("then_rows > 0 OR now_rows > 0").select("question_id", "quarter", "value_then", "value_now")
    return t.join(found.hint("merge"), "question_id", "left").select("question_id", "asked_at", "user_ref", "metric", "region", "quarter", "value_then", "value_now")
