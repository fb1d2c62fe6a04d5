"""Profiling of the fact table: shape, missing values, descriptive statistics and grouped reports.

Each report is one aggregation over the table; the combined report needs two scans (one global
aggregate for shape, nulls and statistics, one grouping-sets aggregate for the grouped reports), and
exact quartiles three more of the numeric columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import sale_date, year_quarter
from ledgerlens.operators.quantiles import ACCURACY, exact_quantiles

NUMERIC_COLUMNS = ("revenue", "cost", "profit", "churn_flag", "csat_score", "kpi_actual", "kpi_target", "row_margin")
QUARTILES = (0.25, 0.5, 0.75)


def row_margin(profit: str | Column = "profit", revenue: str | Column = "revenue") -> Column:
    """Per-row margin: 100 * profit / revenue, unrounded; null if either is null or revenue is 0."""
    p = F.col(profit) if isinstance(profit, str) else profit
    r = F.col(revenue) if isinstance(revenue, str) else revenue
    return F.try_divide(p.cast("double") * F.lit(100.0), r.cast("double"))


def profiled(df: DataFrame) -> DataFrame:
    """The fact table with the two profiling columns: ``year_quarter`` and ``row_margin``."""
    return df.withColumn("year_quarter", year_quarter(sale_date("date"))).withColumn("row_margin", row_margin())


def shape(df: DataFrame) -> DataFrame:
    """Row and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def _long_form(row: DataFrame, names: Sequence[str], value_cols: Sequence[str], key: str) -> DataFrame:
    """Turn one wide row with ``<name>__<stat>`` columns into one row per name."""
    structs = [F.struct(F.lit(n).alias(key), *[F.col(f"{n}__{v}").alias(v) for v in value_cols]) for n in names]
    return row.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (empty strings are not missing), as ``column_name, nulls``."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in df.columns]
    return _long_form(df.agg(*aggs), df.columns, ["nulls"], "column_name")


def _quartiles(df: DataFrame, columns: Sequence[str], exact: bool, accuracy: int = ACCURACY) -> dict[str, Column]:
    """An aggregate giving each column's quartiles; exact ones are selected beforehand."""
    if not exact:
        return {c: F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).cast("array<double>") for c in columns}
    found = exact_quantiles(df, columns, QUARTILES)
    return {c: F.array(*[F.lit(v).cast("double") for v in found[c]]) for c in columns}


def summary(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, exact: bool = True,
            accuracy: int = ACCURACY) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column.

    Quartiles interpolate linearly between neighbouring sorted values (position (n-1)p).
    ``exact=False`` saves two scans with approximate quartiles of the given accuracy.
    """
    quartiles = _quartiles(df, columns, exact, accuracy)
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        quart = quartiles[c]
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            quart.alias(f"{c}__quart"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    for c in columns:
        for i, name in enumerate(("q25", "q50", "q75")):
            wide = wide.withColumn(f"{c}__{name}", F.get(F.col(f"{c}__quart"), i))
    out = _long_form(wide, columns, ["count", "mean", "std", "min", "q25", "q50", "q75", "max"], "column_name")
    return out.withColumn("std", F.when(F.col("count") >= 2, F.col("std")))


def revenue_ranking(df: DataFrame, by: str = "region") -> DataFrame:
    """Revenue per member, largest first (ties by member); null members dropped, all-null sums 0."""
    return (df.where(F.col(by).isNotNull()).groupBy(by)
            .agg(F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc(by)))


def mean_row_margin_by_period(df: DataFrame, region: str = "Europe") -> DataFrame:
    """Unweighted mean of per-row margins per year-quarter within one region."""
    p = profiled(df).where((F.col("region") == F.lit(region)) & F.col("year_quarter").isNotNull())
    return p.groupBy("year_quarter").agg(F.avg("row_margin").alias("mean_row_margin")).orderBy("year_quarter")


def churn_by_segment(df: DataFrame) -> DataFrame:
    """Churn per customer segment as an unrounded fraction of rows; null segments dropped."""
    return (df.where(F.col("customer_segment").isNotNull()).groupBy("customer_segment")
            .agg(F.avg(F.col("churn_flag").cast("double")).alias("churn_fraction")))


def attainment_by_department(df: DataFrame) -> DataFrame:
    """Total KPI actual / total target per department, unrounded; null departments dropped."""
    return (df.where(F.col("department").isNotNull()).groupBy("department")
            .agg(F.try_divide(F.sum("kpi_actual").cast("double"), F.sum("kpi_target").cast("double"))
                 .alias("attainment_ratio")))


def profile_report(df: DataFrame, exact: bool = True) -> DataFrame:
    """The whole profiling script as one long table ``report, item, statistic, value``.

    Shape, missing values and statistics come from one global aggregate; the four grouped
    reports (revenue by region, Europe's mean row margin by year-quarter, churn by segment,
    attainment by department) come from one grouping-sets aggregate over the table.
    """
    p = profiled(df)
    global_aggs = [F.count(F.lit(1)).cast("double").alias("rows")]
    global_aggs += [F.count_if(F.col(c).isNull()).cast("double").alias(f"null__{c}") for c in p.columns]
    quartiles = _quartiles(p, NUMERIC_COLUMNS, exact)
    for c in NUMERIC_COLUMNS:
        x = F.col(c).cast("double")
        quart = quartiles[c]
        global_aggs += [F.count(x).cast("double").alias(f"stat__{c}__count"), F.avg(x).alias(f"stat__{c}__mean"),
                        F.stddev_samp(x).alias(f"stat__{c}__std"), F.min(x).alias(f"stat__{c}__min"),
                        quart.alias(f"stat__{c}__quart"), F.max(x).alias(f"stat__{c}__max")]
    g = p.agg(*global_aggs)

    def item(report: str, name: str, stat: str, value: Column) -> Column:
        return F.struct(F.lit(report).alias("report"), F.lit(name).alias("item"), F.lit(stat).alias("statistic"),
                        value.cast("double").alias("value"))

    items = [item("shape", "table", "rows", F.col("rows")),
             item("shape", "table", "columns", F.lit(float(len(p.columns))))]
    items += [item("nulls", c, "nulls", F.col(f"null__{c}")) for c in p.columns]
    for c in NUMERIC_COLUMNS:
        for s in ("count", "mean", "std", "min", "max"):
            items.append(item("summary", c, s, F.col(f"stat__{c}__{s}")))
        for i, s in enumerate(("q25", "q50", "q75")):
            items.append(item("summary", c, s, F.get(F.col(f"stat__{c}__quart"), i)))
    first = g.select(F.inline(F.array(*items)))

    europe = F.col("region") == F.lit("Europe")
    keyed = p.select("region", "customer_segment", "department",
                     F.when(europe, F.col("year_quarter")).alias("europe_quarter"),
                     "revenue", "row_margin", "churn_flag", "kpi_actual", "kpi_target")
    sets = keyed.groupingSets([["region"], ["europe_quarter"], ["customer_segment"], ["department"]],
                              "region", "europe_quarter", "customer_segment", "department")
    grouped = sets.agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.avg("row_margin").alias("mean_row_margin"),
        F.avg(F.col("churn_flag").cast("double")).alias("churn_fraction"),
        F.try_divide(F.sum("kpi_actual").cast("double"), F.sum("kpi_target").cast("double")).alias("attainment"),
    )
    pick = [
        ("revenue_by_region", "region", "revenue"),
        ("europe_mean_row_margin", "europe_quarter", "mean_row_margin"),
        ("churn_by_segment", "customer_segment", "churn_fraction"),
        ("attainment_by_department", "department", "attainment"),
    ]
    parts = []
    dims = ["region", "europe_quarter", "customer_segment", "department"]
    for report, key, stat in pick:
        bit = 1 << (len(dims) - 1 - dims.index(key))
        only_this = (1 << len(dims)) - 1 - bit
        parts.append(grouped.where((F.col("_gid") == only_this) & F.col(key).isNotNull()).select(
            F.lit(report).alias("report"), F.col(key).cast("string").alias("item"), F.lit(stat).alias("statistic"),
            F.col(stat).cast("double").alias("value")))
    second = parts[0]
    for x in parts[1:]:
        second = second.unionByName(x)
    return first.unionByName(second)
