"""One spelling for every country and region.

Texts match if they are equal in composed Unicode form and lower case, with white space collapsed.
Only the different spellings are normalised and matched, not the lines, which then pick up
their result by a plain equality join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalized_value


def spellings(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Every different country and region of ``lines`` with its lines and what it matches.

    Columns: column, value, rows, and country, region and continent of the matching entry of ``countries``
    (for regions only ``region``); null where nothing matches.
    """
    given = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in ("country", "region")])
    values = lines.select(F.explode(given).alias("v")).select("v.*").where("value IS NOT NULL").groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    entries = countries.select(F.lit("country").alias("column"), F.col("country").alias("text"), "country", "region", "continent").unionByName(
        countries.select(F.lit("region").alias("column"), F.col("region").alias("text"), F.lit(None).cast("string").alias("country"), "region",
                         F.lit(None).cast("string").alias("continent")))
    known = entries.groupBy("column", normalized_value("text").alias("plain")).agg(F.min(F.struct("country", "region", "continent")).alias("entry"))
    return values.withColumn("plain", normalized_value("value")).join(known, ["column", "plain"], "left").select("column", "value", "rows", "entry.*")


def conformed(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """``lines`` with country and region in the lookup's spelling and a continent, given their ``spellings``.

    A region that matches nothing is taken from the matched country.
    """
    country = matches.where("column = 'country'").select(F.col("value").alias("country"), F.col("country").alias("own_country"), F.col("region").alias("country_region"), "continent")
    region = matches.where("column = 'region'").select(F.col("value").alias("region"), F.col("region").alias("own_region"))
    placed = lines.drop("continent").join(country, "country", "left").join(region, "region", "left")
    new = {"country": F.col("own_country"), "region": F.coalesce("own_region", "country_region")}
    kept = [c for c in lines.columns if c != "continent"]
    return placed.select(*[new[c].alias(c) if c in new else F.col(c) for c in kept], "continent")
