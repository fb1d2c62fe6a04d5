"""Mixing sources to target weights by Poisson replication.

Every document of a source is repeated a random number of times. The number follows a Poisson
distribution whose mean brings the source to its target share of the output, and is found by
inverting that distribution at uniform numbers hashed from the document and a seed: the same
seed gives the same mixture on any cluster, and a retried task repeats its rows. The copies are
then shuffled globally by another hash.

Defined results: a null source is a source of its own; a source without a target weight, or with
weight 0, leaves the mixture; equal rows draw the same number; an empty table stays empty. All
columns are kept, and ``copy`` (from 1) is added in place of any column of that name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored

SEED = 17
#: A higher mean is split into equal parts, which are drawn one by one: a sum of Poisson numbers is one, too.
MOST_RATE = 16.0
#: Copies of one document are numbered in runs, so that no list grows with their number.
RUN = 1000


def tempered_weights(counts: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights between a source's own share (power 1) and equal shares (power 0)."""
    return counts.select("source", F.pow("n", F.lit(power)).alias("weight"))


def _distribution(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable with mean ``rate`` of at most ``MOST_RATE``, up to a tail below 1e-15."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    first = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("all"))

    def step(done: Column, k: Column) -> Column:
        p = done["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(done["all"], F.array(F.element_at(done["all"], -1) + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), last), first, step)["all"]


def _uniform(*of: Column) -> Column:
    """A number from 0 up to 1, hashed from ``of``."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11).cast("double") * F.lit(2.0**-53)


def mix(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0, seed: int = SEED) -> DataFrame:
    """Repeat and shuffle ``docs`` so that sources take shares in proportion to their weights.

    ``weights`` has a row (source, weight) for each source; without it, weights are tempered
    counts. ``size`` is the expected number of rows as a multiple of the input's.
    """
    docs = docs.drop("copy")
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    weights = (tempered_weights(counts) if weights is None else weights).where("weight > 0")
    shares = counts.join(weights.select(F.col("source").alias("name"), "weight"), F.col("source").eqNullSafe(F.col("name")))
    whole = shares.agg(F.sum("weight").alias("all_weights")).crossJoin(counts.agg(F.sum("n").alias("all_rows")))  # one row
    rate = F.lit(size) * F.col("weight") / F.col("all_weights") * F.col("all_rows") / F.col("n")
    rates = stored(shares.crossJoin(F.broadcast(whole)).select("name", rate.alias("rate")).withColumn("draws", F.ceil(F.col("rate") / MOST_RATE))
                   .select("name", "draws", _distribution(F.col("rate") / F.col("draws")).alias("distribution")), "mixing-rates")
    own = F.xxhash64(F.lit(seed), *[F.col(c) for c in ("doc_id", "source", "text")])
    rows = docs.select(F.struct(*docs.columns).alias("row"), own.alias("own")).join(rates, F.col("row.source").eqNullSafe(F.col("name")))

    def drawn(total: Column, k: Column) -> Column:
        return total + F.size(F.filter("distribution", lambda below: below <= _uniform(F.col("own"), k)))

    copies = F.aggregate(F.sequence(F.lit(1).cast("long"), "draws"), F.lit(0).cast("long"), drawn)
    done = F.when(F.col("copies") > 0, F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(RUN).cast("long")))
    runs = rows.select("row", "own", copies.alias("copies")).select("row", "own", "copies", F.explode(done).alias("done"))
    order = F.xxhash64("own", F.lit("order"), "copy")
    return (runs.select("row", "own", F.explode(F.sequence(F.col("done") + 1, F.least(F.col("done") + RUN, "copies"))).alias("copy"))
            .repartition(order).sortWithinPartitions(order).select("row.*", "copy"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated and shuffled so that large sources weigh less than their size."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
