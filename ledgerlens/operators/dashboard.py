"""Datasets behind dashboard panels: long-form series, comparisons, shares and KPI tiles.

Every panel reads the fact table once: all metrics a panel needs are computed in one
aggregate, and tiles use a rollup so the per-member values and the true overall value come
from the same pass. Logged refreshes are answered in batch: the distinct dimensions they use
(at most nine) are aggregated together, and refreshes join the resulting series, whose size is
bounded by the dimensions' vocabularies, never by the number of refreshes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.model import DEFAULT_MODEL, METRIC_NAMES, SemanticModel, finished, part_aggregates, with_dimensions
from ledgerlens.operators.governed import metric_query

TILE_METRICS = ("revenue", "cost", "profit", "margin_pct", "churn_rate")
DEFAULT_METRIC_1 = "revenue"
DEFAULT_METRIC_2 = "cost"
DEFAULT_DIMENSION = "region"


def series(df: DataFrame, dimension: str, metrics: Sequence[str] = METRIC_NAMES,
           model: SemanticModel = DEFAULT_MODEL) -> DataFrame:
    """Member/value pairs of each metric over one dimension: ``metric, member, value``."""
    agg = metric_query(df, list(metrics), [dimension], model=model, sort=False)
    wide = agg.select(F.col(dimension).cast("string").alias("member"), *metrics)
    return wide.unpivot(["member"], list(metrics), "metric", "value").select("metric", "member", "value")


def comparison(df: DataFrame, dimension: str, metric_1: str, metric_2: str,
               model: SemanticModel = DEFAULT_MODEL) -> DataFrame:
    """Two metrics side by side over one dimension (they may be the same metric)."""
    names = list(dict.fromkeys([metric_1, metric_2]))
    agg = metric_query(df, names, [dimension], model=model, sort=False)
    return agg.select(F.col(dimension).cast("string").alias("member"),
                      F.col(metric_1).alias("value_1"), F.col(metric_2).alias("value_2"))


def kpi_tiles(df: DataFrame, dimension: str, metrics: Sequence[str] = TILE_METRICS,
              model: SemanticModel = DEFAULT_MODEL) -> DataFrame:
    """Per metric: the dashboard's sum of per-member values (null as 0) and the true overall value.

    For ratio metrics the tile sum grows with the number of members; that is what the
    dashboard shows, so it is kept, and ``overall`` sits beside it.
    """
    parts = model.parts_for(metrics)
    base = with_dimensions(df, [dimension], model)
    rolled = base.rollup(dimension).agg(*part_aggregates(parts), F.grouping(dimension).alias("_total"))
    vals = rolled.select("_total", *finished(metrics, model))
    long = vals.unpivot(["_total"], list(metrics), "metric", "value")
    return long.groupBy("metric").agg(
        F.coalesce(F.sum(F.when(F.col("_total") == 0, F.coalesce("value", F.lit(0.0)))), F.lit(0.0)).alias("tile_sum"),
        F.max(F.when(F.col("_total") == 1, F.col("value"))).alias("overall"))


def resolved_refreshes(refreshes: DataFrame) -> DataFrame:
    """Refreshes with the dashboard defaults filled in for unselected metrics and dimension."""
    return refreshes.select(
        "refresh_id", "refreshed_at", "viewer_ref",
        F.coalesce("metric_1", F.lit(DEFAULT_METRIC_1)).alias("metric_1"),
        F.coalesce("metric_2", F.lit(DEFAULT_METRIC_2)).alias("metric_2"),
        F.coalesce("dimension", F.lit(DEFAULT_DIMENSION)).alias("dimension"))


def all_series(df: DataFrame, dimensions: Sequence[str], metrics: Sequence[str] = METRIC_NAMES,
               model: SemanticModel = DEFAULT_MODEL) -> DataFrame:
    """``dimension, member, metric, value`` for several dimensions in one pass over the table."""
    parts = model.parts_for(metrics)
    base = with_dimensions(df, dimensions, model)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("member"))
                      for d in dimensions])
    cols = [c for c in ("revenue", "cost", "profit", "kpi_actual", "kpi_target", "churn_flag", "csat_score")
            if c in base.columns]
    exploded = base.select(F.inline(pairs), *cols)
    agg = exploded.groupBy("dimension", "member").agg(*part_aggregates(parts))
    wide = agg.select("dimension", "member", *finished(metrics, model))
    return wide.unpivot(["dimension", "member"], list(metrics), "metric", "value")


def refresh_panels(df: DataFrame, refreshes: DataFrame, model: SemanticModel = DEFAULT_MODEL) -> DataFrame:
    """Both chosen metrics by the chosen dimension for every valid refresh, with donut shares.

    A refresh naming an unknown metric or dimension gets no rows.
    """
    r = resolved_refreshes(refreshes)
    valid = r.where(F.col("metric_1").isin(*model.metric_names) & F.col("metric_2").isin(*model.metric_names)
                    & F.col("dimension").isin(*model.dimension_names))
    dims = [row["dimension"] for row in valid.select("dimension").distinct().collect()]
    slots = valid.select("refresh_id", "dimension", F.inline(F.array(
        F.struct(F.lit(1).alias("slot"), F.col("metric_1").alias("metric")),
        F.struct(F.lit(2).alias("slot"), F.col("metric_2").alias("metric")))))
    if not dims:
        return slots.select("refresh_id", "slot", "metric", F.lit(None).cast("string").alias("member"),
                            F.lit(None).cast("double").alias("value"),
                            F.lit(None).cast("double").alias("share")).limit(0)
    s = all_series(df, sorted(dims), model=model)
    denom = F.sum(F.abs("value")).over(Window.partitionBy("dimension", "metric"))
    s = s.withColumn("share", F.try_divide(F.abs(F.col("value")), denom))
    out = slots.join(s, ["dimension", "metric"], "inner")
    return out.select("refresh_id", F.col("slot").cast("int").alias("slot"), "metric", "member", "value", "share")


def refresh_tiles(df: DataFrame, refreshes: DataFrame, metrics: Sequence[str] = TILE_METRICS,
                  model: SemanticModel = DEFAULT_MODEL) -> DataFrame:
    """Summed per-member values of the tile metrics over each valid refresh's dimension."""
    r = resolved_refreshes(refreshes).where(F.col("dimension").isin(*model.dimension_names))
    dims = [row["dimension"] for row in r.select("dimension").distinct().collect()]
    if not dims:
        return r.select("refresh_id", F.lit(None).cast("string").alias("metric"),
                        F.lit(None).cast("double").alias("tile_sum")).limit(0)
    s = all_series(df, sorted(dims), metrics, model)
    tiles = s.groupBy("dimension", "metric").agg(F.sum(F.coalesce("value", F.lit(0.0))).alias("tile_sum"))
    return r.select("refresh_id", "dimension").join(tiles, "dimension").select("refresh_id", "metric", "tile_sum")


def usage(refreshes: DataFrame) -> DataFrame:
    """Views per resolved (metric_1, metric_2, dimension), distinct viewers and the last view."""
    return resolved_refreshes(refreshes).groupBy("metric_1", "metric_2", "dimension").agg(
        F.count(F.lit(1)).alias("refreshes"), F.count_distinct("viewer_ref").alias("viewers"),
        F.max("refreshed_at").alias("last_refreshed_at"))
