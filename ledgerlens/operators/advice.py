"""Which precomputed rollups would serve the requests.

A rollup on some dimensions can answer every request that uses no others. How many rows it would have
is the number of different combinations of its dimensions' values. Counting those exactly would take
a distinct count for each set of dimensions; here the lines are read once, and every line goes into one mergeable
sketch of a fixed size for each set. No line is copied, shuffled or sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.model import DEFAULT_MODEL, SemanticModel
from ledgerlens.operators.requests import dimension_mask, validation

#: Sketches with 2**14 registers are off by 0.65 per cent on average, and very rarely by 3.
SKETCH_SIZE = 14


def rollup_advice(fact: DataFrame, requests: DataFrame, model: SemanticModel = DEFAULT_MODEL) -> DataFrame:
    """Each set of dimensions that valid requests use, with how many it would serve and how large it is.

    Columns: dimensions (ascending names), requests (with exactly this set), covered_requests (whose set is
    contained in it), rollup_rows (approximate, 1 for no dimensions). A null is a value of its own.
    """
    spark, dims = fact.sparkSession, list(model.dimension_names)
    used = F.array_union(F.coalesce(F.transform("filters", lambda f: f["dimension"]), F.array().cast("array<string>")),
                         F.coalesce("group_by", F.array().cast("array<string>")))
    asked = validation(requests, model).where("status = 'ok'").groupBy(dimension_mask(used, dims).alias("mask")).count()
    sets = {r["mask"]: r["count"] for r in asked.collect()}  # at most one for each set of dimensions
    rows = [(sorted(d for i, d in enumerate(dims) if mask >> i & 1), n, sum(m for other, m in sets.items() if other & mask == other), mask) for mask, n in sets.items()]
    advice = spark.createDataFrame(rows, "dimensions array<string>, requests long, covered_requests long, mask long")
    wide = [mask for mask in sets if mask]
    if not wide:
        return advice.select("dimensions", "requests", "covered_requests", F.lit(1).cast("long").alias("rollup_rows"))

    needed = [(i, d) for i, d in enumerate(dims) if any(mask >> i & 1 for mask in wide)]
    marks = fact.select(*[F.xxhash64(F.lit(d), model.dimension(d).column()).alias(f"h{i}") for i, d in needed])

    def combined(mask: int) -> Column:
        return reduce(Column.bitwiseXOR, [F.col(f"h{i}") for i, _ in needed if mask >> i & 1])

    sketches = marks.agg(*[F.hll_sketch_agg(combined(mask), F.lit(SKETCH_SIZE)).alias(f"s{mask}") for mask in wide])
    sizes = sketches.select(F.explode(F.array(*[F.struct(F.lit(mask).cast("long").alias("mask"), F.hll_sketch_estimate(f"s{mask}").alias("size")) for mask in wide])).alias("s")).select("s.*")
    return advice.join(sizes, "mask", "left").select(
        "dimensions", "requests", "covered_requests", F.when(F.col("mask") == 0, 1).otherwise(F.coalesce("size", F.lit(0))).cast("long").alias("rollup_rows"))
