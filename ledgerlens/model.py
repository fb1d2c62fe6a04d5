"""The governed semantic model: metric and dimension definitions.

Every governed metric is a function of a few *additive parts* (decimal sums and non-null
counts). Parts can be summed again after any partial aggregation, so one fine-grained
aggregate can answer many coarser questions (grouping sets, rollups, incremental merges)
without re-reading the fact table, and ratios are only formed at the very end.

Column builders are callables, so importing this module needs no Spark session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import quarter_of, sale_date, year_of
from ledgerlens.functions.numeric import exact_round_ratio

# Additive parts: name -> aggregate over fact rows. Re-aggregating a part is always F.sum.
PARTS: dict[str, Callable[[], Column]] = {
    "revenue_sum": lambda: F.sum("revenue"),
    "cost_sum": lambda: F.sum("cost"),
    "profit_sum": lambda: F.sum("profit"),
    "kpi_actual_sum": lambda: F.sum("kpi_actual"),
    "kpi_target_sum": lambda: F.sum("kpi_target"),
    "churn_sum": lambda: F.sum(F.col("churn_flag").cast("long")),
    "churn_n": lambda: F.count("churn_flag"),
    "csat_sum": lambda: F.sum(F.col("csat_score").cast("long")),
    "csat_n": lambda: F.count("csat_score"),
}


def _p(name: str) -> Column:
    return F.col(name)


@dataclass(frozen=True)
class Metric:
    """A governed metric: the parts it needs, how to finish it, and its formula as text."""

    name: str
    parts: tuple[str, ...]
    finish: Callable[[], Column]
    formula: str
    description: str = ""


@dataclass(frozen=True)
class Dimension:
    """A governed dimension: a stored column or one derived from the sale date."""

    name: str
    column: Callable[[], Column]
    derived: bool = False
    integer: bool = False


def _metrics() -> dict[str, Metric]:
    m = [
        Metric("revenue", ("revenue_sum",), lambda: _p("revenue_sum").cast("double"), "SUM(revenue)",
               "Total booked revenue"),
        Metric("cost", ("cost_sum",), lambda: _p("cost_sum").cast("double"), "SUM(cost)", "Total cost of delivery"),
        Metric("profit", ("profit_sum",), lambda: _p("profit_sum").cast("double"), "SUM(profit)",
               "Total stored profit"),
        Metric("margin_pct", ("profit_sum", "revenue_sum"),
               lambda: exact_round_ratio(_p("profit_sum"), _p("revenue_sum"), 100),
               "ROUND(SUM(profit) / SUM(revenue) * 100, 2)", "Profit as a percentage of revenue"),
        Metric("churn_rate", ("churn_sum", "churn_n"),
               lambda: exact_round_ratio(_p("churn_sum"), _p("churn_n"), 100),
               "ROUND(AVG(churn_flag) * 100, 2)", "Share of lines flagged as churned, in percent"),
        Metric("avg_csat", ("csat_sum", "csat_n"),
               lambda: exact_round_ratio(_p("csat_sum"), _p("csat_n"), 1),
               "ROUND(AVG(csat_score), 2)", "Mean satisfaction score"),
        Metric("kpi_attainment", ("kpi_actual_sum", "kpi_target_sum"),
               lambda: exact_round_ratio(_p("kpi_actual_sum"), _p("kpi_target_sum"), 100),
               "ROUND(SUM(kpi_actual) / SUM(kpi_target) * 100, 2)", "Actual as a percentage of target"),
    ]
    return {x.name: x for x in m}


def _extended_metrics() -> dict[str, Metric]:
    return {
        "gross_margin": Metric("gross_margin", ("revenue_sum", "cost_sum"),
                               lambda: (_p("revenue_sum") - _p("cost_sum")).cast("double"),
                               "SUM(revenue) - SUM(cost)", "Revenue minus cost"),
    }


def _sale_date_col() -> Column:
    return sale_date("date")


STORED_DIMENSIONS = ("region", "country", "department", "product_category", "customer_segment", "channel",
                     "sales_rep")


def _dimensions() -> dict[str, Dimension]:
    d = {name: Dimension(name, (lambda n=name: F.col(n))) for name in STORED_DIMENSIONS}
    d["year"] = Dimension("year", lambda: year_of(_sale_date_col()), derived=True, integer=True)
    d["quarter"] = Dimension("quarter", lambda: quarter_of(_sale_date_col()), derived=True, integer=True)
    return d


@dataclass(frozen=True)
class SemanticModel:
    """Named metrics and dimensions; every query is validated against these names."""

    metrics: Mapping[str, Metric] = field(default_factory=_metrics)
    dimensions: Mapping[str, Dimension] = field(default_factory=_dimensions)

    @property
    def metric_names(self) -> list[str]:
        return list(self.metrics)

    @property
    def dimension_names(self) -> list[str]:
        return list(self.dimensions)

    def extended(self) -> SemanticModel:
        """The model plus the proposed names: gross margin, and continent for rows ``with_continent``."""
        continent = {"continent": Dimension("continent", lambda: F.col("continent"))}
        return SemanticModel({**self.metrics, **_extended_metrics()}, {**self.dimensions, **continent})

    def metric(self, name: str) -> Metric:
        if name not in self.metrics:
            raise ValueError(f"unknown metric {name!r}; governed metrics: {self.metric_names}")
        return self.metrics[name]

    def dimension(self, name: str) -> Dimension:
        if name not in self.dimensions:
            raise ValueError(f"unknown dimension {name!r}; governed dimensions: {self.dimension_names}")
        return self.dimensions[name]

    def parts_for(self, names: Iterable[str]) -> list[str]:
        out: list[str] = []
        for n in names:
            for p in self.metric(n).parts:
                if p not in out:
                    out.append(p)
        return out


DEFAULT_MODEL = SemanticModel()
METRIC_NAMES = tuple(DEFAULT_MODEL.metric_names)
DIMENSION_NAMES = tuple(DEFAULT_MODEL.dimension_names)


def with_dimensions(df: DataFrame, names: Iterable[str], model: SemanticModel = DEFAULT_MODEL) -> DataFrame:
    """Add the derived dimensions among ``names`` as columns (stored ones are already there)."""
    for n in dict.fromkeys(names):
        dim = model.dimension(n)
        if dim.derived:
            df = df.withColumn(n, dim.column())
    return df


def with_continent(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fact rows with the continent of their country (exact name; null if the lookup lacks it)."""
    return fact.join(lookup.select("country", "continent"), "country", "left")


def part_aggregates(parts: Iterable[str]) -> list[Column]:
    """Aggregates computing the given parts over fact rows."""
    return [PARTS[p]().alias(p) for p in parts]


def line_parts(parts: Iterable[str]) -> list[Column]:
    """The given parts of each single fact row, to be combined by :func:`part_reaggregates`."""
    counted = {"churn_n": "churn_flag", "csat_n": "csat_score"}
    summed = {"churn_sum": F.col("churn_flag").cast("long"), "csat_sum": F.col("csat_score").cast("long")}
    return [(F.col(counted[p]).isNotNull().cast("long") if p in counted else summed.get(p, F.col(p.removesuffix("_sum")))).alias(p) for p in parts]


def part_reaggregates(parts: Iterable[str]) -> list[Column]:
    """Aggregates combining already aggregated parts (sums of sums, sums of counts)."""
    return [F.sum(p).alias(p) for p in parts]


def finished(names: Iterable[str], model: SemanticModel = DEFAULT_MODEL) -> list[Column]:
    """Metric columns computed from part columns."""
    return [model.metric(n).finish().alias(n) for n in names]
