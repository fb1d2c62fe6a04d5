"""Rollup advice against exact counts, and the laws of conformed geography. The few places are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of
from ledgerlens.operators.geography import conformed, spellings
from ledgerlens.plans.lines import conform_geography
from ledgerlens.sources.tables import revenue_lines


def test_places_take_the_lookup_spelling(spark):
    countries = spark.createDataFrame([("Türkiye", "MEA", "Asia"), ("Peru", "LATAM", "South America")], "country string, region string, continent string")
    rows = [(1, "Türkiye", " mea "), (2, " PERU", None), (3, "Turkey", "latam"), (4, None, "Mars"), (5, "peru", "MEA"), (5, "peru", "MEA")]
    lines = spark.createDataFrame(rows, "line_id long, country string, region string")
    once = conformed(lines, spellings(lines, countries)).select("line_id", "country", "region", "continent")
    assert rows_of(once) == sorted([(1, "Türkiye", "MEA", "Asia"), (2, "Peru", "LATAM", "South America"), (3, None, "LATAM", None), (4, None, None, None),
                                    (5, "Peru", "MEA", "South America"), (5, "Peru", "MEA", "South America")], key=repr)
    assert rows_of(conformed(once, spellings(once, countries)).select(once.columns)) == rows_of(once)


def test_unknown_places_are_set_aside(spark, data_root, tmp_path):
    result = conform_geography(spark, f"{data_root}/odd", str(tmp_path))
    lines = revenue_lines(spark, f"{data_root}/odd")
    aside = spark.read.parquet(str(tmp_path / "unmatched"))
    lost = result.where("country IS NULL").count() - lines.where("country IS NULL").count()
    assert aside.where("column = 'country'").agg(F.sum("rows")).first()[0] == lost > 0
