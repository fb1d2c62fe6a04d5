"""How reported figures changed as late lines and corrections came in.

A figure as it stood at some month's end is the sum of all changes known by then. So every landing
adds its line's values, every month in which a correction took effect adds the difference it made, and
the figures of all months are running sums over these few changes. No past state is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import quarter_of, sale_date, utc_month, year_of
from ledgerlens.functions.numeric import exact_round_ratio
from ledgerlens.operators.lines import first_deliveries
from ledgerlens.sources.durable import written

_AMOUNTS = ("revenue", "profit")
_CHANGES = ("lines", *[f"{a}_{kind}" for a in _AMOUNTS for kind in ("sum", "n")])


def _worth(action: Column, fixed: dict[str, Column]) -> dict[str, Column]:
    """What a line adds to each figure under its deciding correction (null: none)."""
    void, update = F.coalesce(action == "void", F.lit(False)), F.coalesce(action == "update", F.lit(False))
    worth = {"lines": F.when(void, 0).otherwise(1)}
    for a in _AMOUNTS:
        value = F.when(~void, F.when(update, fixed[a]).otherwise(F.col(a)))
        worth[f"{a}_sum"] = F.coalesce(value, F.lit(0)).cast("decimal(38,4)")
        worth[f"{a}_n"] = value.isNotNull().cast("int")
    return worth


def restatements(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Lines, revenue, profit and margin of every sale quarter at the end of each month that changed it.

    A line counts from the month (UTC) of its first delivery, a correction from its own month or its line's, if that is
    later. Of the corrections known by a month's end the latest one decides. Lines without a sale date are left out.
    Columns: year, quarter, as_of (yyyy-MM), lines, revenue, profit, margin_pct.
    """
    day = sale_date("date")
    first = first_deliveries(lines.select("line_id", "loaded_at", "source_file", *[c for c in lines.columns if c not in ("line_id", "loaded_at", "source_file")]),
                             with_count=False)
    landed = written(first.where(day.isNotNull()).select("line_id", year_of(day).alias("year"), quarter_of(day).alias("quarter"),
                                                         utc_month(F.col("loaded_at")).alias("landing"), *_AMOUNTS), "first-deliveries")
    keys = ["year", "quarter", "as_of"]
    as_delivered = _worth(F.lit(None).cast("string"), {a: F.col(a) for a in _AMOUNTS})
    landings = landed.select("year", "quarter", F.col("landing").alias("as_of"), *[v.alias(c) for c, v in as_delivered.items()])

    latest = F.max(F.struct("corrected_at", "correction_id", F.lower("action").alias("action"), *[F.col(a).alias(f"new_{a}") for a in _AMOUNTS]))
    fixes = corrections.select("line_id", "corrected_at", "correction_id", "action", *_AMOUNTS).groupBy("line_id", utc_month(F.col("corrected_at")).alias("made")).agg(latest.alias("fix"))
    months = landed.join(fixes, "line_id").withColumn("as_of", F.greatest("made", "landing"))
    months = months.groupBy("line_id", *keys, *_AMOUNTS).agg(F.max("fix").alias("fix"))
    before = F.lag("fix").over(Window.partitionBy("line_id").orderBy("as_of"))
    months = months.withColumn("before", before)
    new, old = (_worth(F.col(f"{s}.action"), {a: F.col(f"{s}.new_{a}") for a in _AMOUNTS}) for s in ("fix", "before"))
    changes = months.select(*keys, *[(new[c] - old[c]).alias(c) for c in _CHANGES])

    monthly = landings.unionByName(changes).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _CHANGES])
    so_far = Window.partitionBy("year", "quarter").orderBy("as_of")
    known = monthly.select(*keys, *[F.sum(c).over(so_far).alias(c) for c in _CHANGES])
    total = {a: F.when(F.col(f"{a}_n") > 0, F.col(f"{a}_sum")) for a in _AMOUNTS}
    return known.select(*keys, F.col("lines").cast("long").alias("lines"), *[v.cast("double").alias(a) for a, v in total.items()],
                        exact_round_ratio(total["profit"], total["revenue"], 100).alias("margin_pct"))
