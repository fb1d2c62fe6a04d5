"""The number of copies against a plain inversion of the Poisson distribution. All rows are made up for the tests."""

from __future__ import annotations

import collections
import math
import struct

import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import mixing


def hashed(*values: int | str | None) -> int:
    """Spark's xxhash64: each value is hashed with the hash before it as seed; nulls are passed over."""
    h = 42
    for value in values:
        if value is not None:
            h = xxhash.xxh64_intdigest(value.encode() if isinstance(value, str) else struct.pack("<q", value), h)
    return h


def inverted(rate: float, at: float) -> int:
    n, p = 0, math.exp(-rate)
    below = p
    while below <= at:
        n += 1
        p *= rate / n
        below += p
    return n


def test_counts_are_the_inverted_distribution(spark):
    sizes = {"a": 300, "b": 40, None: 5}
    rows = [(k, f"text {k}", s) for s, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({c: F.lit(7) for c in ("name", "own", "row", "distribution", "copies")})
    weights = {"a": 1.0, "b": 3.0, None: 2.0}
    got = mixing.mix(docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), size=2.0).collect()
    assert got[0].asDict().keys() == {*docs.columns, "copy"} and {r.own for r in got} == {7}
    counts = collections.Counter((r.doc_id, r.source) for r in got)
    assert all(sorted(r.copy for r in got if (r.doc_id, r.source) == key) == list(range(1, n + 1)) for key, n in counts.items())
    start = xxhash.xxh64_intdigest(struct.pack("<i", mixing.SEED), 42)
    for k, text, source in rows:
        own = start
        for value in (struct.pack("<q", k), text.encode(), ) if source is None else (struct.pack("<q", k), source.encode(), text.encode()):
            own = xxhash.xxh64_intdigest(value, own)
        own -= (own >> 63) << 64
        rate = 2.0 * weights[source] / 6 * 345 / sizes[source]
        draws = math.ceil(rate / mixing.MOST_RATE)
        want = sum(inverted(rate / draws, (hashed(own, n) >> 11) * 2.0**-53) for n in range(1, draws + 1))
        assert counts[k, source] == want, (k, source)


def test_one_document_can_hold_half_of_the_mixture(spark):
    docs = spark.range(1_000_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") == 0, "rare").otherwise("common").alias("source"))
    weights = spark.createDataFrame([("rare", 1.0), ("common", 1.0)], "source string, weight double")
    rows = mixing.mix(docs, weights).groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("doc_id", "copy").alias("different")).collect()
    assert {r.source for r in rows} == {"rare", "common"} and all(r.n == r.different and abs(r.n - 500_000) < 5000 for r in rows)
