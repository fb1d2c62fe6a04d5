"""Governed metric queries: one or more metrics, ANDed equality filters, optional grouping.

Every name is checked against the semantic model before a plan is built; filter values only
ever enter the plan as typed literals, so a value such as ``x' OR '1'='1`` is just a string
that matches nothing. The plan is an ordinary ``where -> groupBy -> agg -> orderBy``; Catalyst
pushes stored-column equalities into the Parquet scan and aggregates partially before the
shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.model import (
    DEFAULT_MODEL,
    SemanticModel,
    finished,
    part_aggregates,
    with_dimensions,
)

_INTEGER_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")

Filters = Mapping[str, object] | Sequence[tuple[str, object]]


def _filter_items(filters: Filters | None) -> list[tuple[str, object]]:
    if not filters:
        return []
    items = list(filters.items()) if isinstance(filters, Mapping) else list(filters)
    last: dict[str, object] = {}
    for dim, value in items:  # a repeated dimension keeps its last value
        last.pop(dim, None)
        last[dim] = value
    return list(last.items())


def filter_condition(filters: Filters | None, model: SemanticModel = DEFAULT_MODEL) -> Column | None:
    """The AND of all equality filters, or None for no filter. Raises on unknown names."""
    cond = None
    for dim_name, value in _filter_items(filters):
        dim = model.dimension(dim_name)
        if value is None:
            raise ValueError(f"filter {dim_name!r} has no value")
        if dim.integer:
            if isinstance(value, bool) or not (isinstance(value, int) or _INTEGER_TEXT.match(str(value))):
                raise ValueError(f"filter {dim_name!r} needs an integer, got {value!r}")
            c = dim.column() == F.lit(int(str(value).strip()))
        else:
            c = dim.column() == F.lit(str(value))
        cond = c if cond is None else cond & c
    return cond


def apply_filters(df: DataFrame, filters: Filters | None, model: SemanticModel = DEFAULT_MODEL) -> DataFrame:
    cond = filter_condition(filters, model)
    return df if cond is None else df.where(cond)


def _group_names(group_by: Iterable[str] | None, model: SemanticModel) -> list[str]:
    out: list[str] = []
    for g in group_by or ():
        model.dimension(g)
        if g not in out:
            out.append(g)
    return out


def metric_query(
    df: DataFrame,
    metrics: str | Sequence[str],
    group_by: Iterable[str] | None = None,
    filters: Filters | None = None,
    model: SemanticModel = DEFAULT_MODEL,
    sort: bool = True,
) -> DataFrame:
    """Governed metrics under equality filters, grouped by dimensions in the requested order.

    Ungrouped, the result is always exactly one row (null metrics if no row passes). Grouped,
    there is one row per key combination occurring, null keys kept and sorted last.
    """
    names = [metrics] if isinstance(metrics, str) else list(metrics)
    for n in names:
        model.metric(n)
    groups = _group_names(group_by, model)
    parts = model.parts_for(names)
    filtered = apply_filters(df, filters, model)
    if not groups:
        return filtered.agg(*part_aggregates(parts)).select(*finished(names, model))
    grouped = with_dimensions(filtered, groups, model).groupBy(*groups).agg(*part_aggregates(parts))
    out = grouped.select(*groups, *finished(names, model))
    if sort:
        out = out.orderBy(*[F.asc_nulls_last(g) for g in groups])
    return out


def metric_total(df: DataFrame, metric: str, filters: Filters | None = None,
                 model: SemanticModel = DEFAULT_MODEL) -> DataFrame:
    """One metric over the rows passing the filters, as a single ``value`` row."""
    return metric_query(df, metric, None, filters, model).withColumnRenamed(metric, "value")


def metric_by_dimension(df: DataFrame, metric: str, dimension: str, region: str | None = None,
                        model: SemanticModel = DEFAULT_MODEL) -> DataFrame:
    """One metric by one dimension, optionally within one region (empty means none).

    Members are returned as text (year and quarter as digits), sorted ascending with null last.
    """
    filters = {"region": region} if region else None
    out = metric_query(df, metric, [dimension], filters, model, sort=False)
    member = F.col(dimension).cast("string")
    return (out.select(member.alias("member"), F.col(metric).alias("value"), F.col(dimension).alias("_k"))
            .orderBy(F.asc_nulls_last("_k")).drop("_k"))


SEMANTIC_VIEW_GRAIN = ("region", "country", "department", "product_category", "customer_segment", "channel",
                       "year", "quarter")


def semantic_view(df: DataFrame, view_name: str = "semantic_metrics",
                  model: SemanticModel = DEFAULT_MODEL) -> DataFrame:
    """All governed metrics at the eight-dimension grain, registered as a temporary view.

    The view replaces any earlier one of the same name. Its rounded ratios cannot be summed
    again, so other queries never read from it.
    """
    out = metric_query(df, model.metric_names, SEMANTIC_VIEW_GRAIN, None, model, sort=False)
    out.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def metric_cube(df: DataFrame, dims: Sequence[str], metrics: Sequence[str] | None = None,
                model: SemanticModel = DEFAULT_MODEL) -> DataFrame:
    """All metrics for every subtotal of ``dims``, with a ``<dim>_total`` flag per dimension.

    A flag is true where the dimension is aggregated away, so a real null key (flag false) is
    distinguishable from a subtotal row.
    """
    names = list(metrics or model.metric_names)
    parts = model.parts_for(names)
    base = with_dimensions(df, dims, model)
    cubed = base.cube(*dims).agg(*part_aggregates(parts), *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    return cubed.select(
        *dims,
        *[(F.col(f"_g_{d}") == 1).alias(f"{d}_total") for d in dims],
        *finished(names, model),
    )


def metrics_by(df: DataFrame, keys: Mapping[str, Column] | Sequence[str], metrics: Sequence[str],
               model: SemanticModel = DEFAULT_MODEL, sort: bool = True) -> DataFrame:
    """Governed metrics grouped by arbitrary key columns (for reports keyed by derived labels)."""
    keymap = {k: F.col(k) for k in keys} if not isinstance(keys, Mapping) else dict(keys)
    parts = model.parts_for(metrics)
    grouped = df.groupBy(*[c.alias(k) for k, c in keymap.items()]).agg(*part_aggregates(parts))
    out = grouped.select(*keymap, *finished(metrics, model))
    if sort:
        out = out.orderBy(*[F.asc_nulls_last(k) for k in keymap])
    return out
