"""Result export: one JSON record per row, null keys kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_records(df: DataFrame) -> DataFrame:
    """One ``record`` column: each row as a JSON object, fields in column order, nulls written."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))


def write_json_lines(df: DataFrame, folder: str) -> str:
    """Write the rows as JSON lines to ``folder`` (overwritten) and return the folder."""
    json_records(df).write.mode("overwrite").text(folder)
    return folder
