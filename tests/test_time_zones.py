"""UTC-defined results do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions.dates import sale_date, utc_midnight, utc_month
from ledgerlens.operators.quality import lag_days


def test_utc_helpers_ignore_session_zone(spark):
    df = spark.createDataFrame([("2024-03-01", 1709251200)], "date string, epoch long").withColumn(
        "loaded_at", F.timestamp_seconds(F.col("epoch") + F.lit(30 * 3600)))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(F.unix_seconds(utc_midnight(sale_date("date"))).alias("m"),
                          utc_month(F.col("loaded_at")).alias("month"), lag_days().alias("lag")).first()
            seen.append((r["m"], r["month"], r["lag"]))
        assert seen == [(1709251200, "2024-03", 1)] * 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert dt.datetime.fromtimestamp(1709251200, dt.timezone.utc).date() == dt.date(2024, 3, 1)
