"""Sale-date expressions.

The exported sale date is text. A row has a sale date only when the text, with surrounding
white space removed, is a real calendar date written ``yyyy-MM-dd``. Every other shape
(``MM/dd/yyyy``, ``2023-02-30``, ``0000-00-00``, ``N/A``, empty, null) has none; nothing raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
EDGE_SPACE = r"^\s+|\s+$"


def trimmed(col: str | Column) -> Column:
    """Text with leading and trailing white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, EDGE_SPACE, "")


def sale_date(col: str | Column = "date") -> Column:
    """The parsed sale date, or null when the text is not a valid ``yyyy-MM-dd`` date."""
    t = trimmed(col)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def year_of(d: Column) -> Column:
    """Calendar year as a bigint."""
    return F.year(d).cast("long")


def quarter_of(d: Column) -> Column:
    """Calendar quarter 1-4 (January-March is 1) as a bigint."""
    return F.quarter(d).cast("long")


def year_quarter(d: Column) -> Column:
    """Calendar quarter with its year, such as ``2024Q1``; sorts in time order as text."""
    return F.concat(F.date_format(d, "yyyy"), F.lit("Q"), F.quarter(d).cast("string"))


_DAY_MICROS = 86_400_000_000


def utc_midnight(d: Column) -> Column:
    """The instant 00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86_400))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")
