"""Loading landed fact rows into durable tables.

- ``csv_scan``: read a landing CSV with a header, by declared schema or by inference.
- ``ingest_once``: create a table from the landing rows only if it does not exist yet.
- ``ingest_validated``: validate each row, quarantine rejects with a reason code, and write the
  accepted rows partitioned by sale year, so filters on ``year`` prune whole folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import sale_date, year_of
from ledgerlens.sources.durable import committed, has_data


# Timestamps in landing CSVs carry microseconds and an offset; null is written as \N so that an
# empty string stays an empty string.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_NULL = "\\N"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",",
             timestamp_format: str = CSV_TIMESTAMP_FORMAT, null_value: str = CSV_NULL, line_breaks: bool = True) -> DataFrame:
    """Read a CSV with a header row, keeping every value's white space exactly.

    Values may be quoted and then hold separators, line breaks and doubled quotes. Where values can hold
    ``line_breaks``, a file can't be split and one task reads it whole; turn them off for large files without any.

    With no schema, column types are inferred (one extra pass over the files).
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("timestampFormat", timestamp_format)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", null_value).option("quote", '"').option("escape", '"').option("multiLine", line_breaks))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


_QUOTED_EMPTY = "\u0001"


def read_exports(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read ordinary CSV exports with a header: empty text is quoted there, and a null is nothing at all.

    Each file is read by one task, since values may hold line breaks; exports come as many files.
    """
    reader = (spark.read.schema(schema).option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("nullValue", "")
              .option("emptyValue", _QUOTED_EMPTY).option("quote", '"').option("escape", '"').option("multiLine", True))
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return reader.csv(path).select(*[F.when(F.col(c) == _QUOTED_EMPTY, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c) for c in schema.names])


#: A CSV file whose values may hold line breaks is read by one task, so no file gets more rows than this.
CSV_FILE_ROWS = 250_000


def write_csv(df: DataFrame, path: str, sep: str = ",", timestamp_format: str = CSV_TIMESTAMP_FORMAT,
              null_value: str = CSV_NULL, compression: str = "none") -> None:
    """Write rows as CSV files of bounded size with a header, which ``csv_scan`` reads back exactly."""
    (df.write.option("header", True).option("maxRecordsPerFile", CSV_FILE_ROWS).option("compression", compression).option("sep", sep).option("timestampFormat", timestamp_format)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", null_value).option("quote", '"').option("escape", '"').csv(path))


def ingest_once(df: DataFrame, target: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` to ``target`` only when no complete table is there; return whether it wrote.

    A rerun writes nothing, even if the landing rows changed in the meantime. A first write that was
    cut short before any file became visible is done again; other data without a success marker is
    never touched, but raises ``FileExistsError``.
    """
    if committed(df.sparkSession, target):
        return False
    if has_data(df.sparkSession, target):
        raise FileExistsError(f"{target} holds data that no finished write has left")
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return True


# Reasons a landing row is rejected, checked in this order.
REJECT_REASONS = ("bad_date", "csat_out_of_range", "bad_churn_flag")


def reject_reason(date_col: str = "date"):
    """The first failing check of a landing row, or null when the row is accepted."""
    d = sale_date(date_col)
    csat = F.col("csat_score")
    churn = F.col("churn_flag")
    return (F.when(d.isNull(), F.lit("bad_date"))
            .when(csat.isNotNull() & ~csat.between(1, 5), F.lit("csat_out_of_range"))
            .when(churn.isNotNull() & ~churn.isin(0, 1), F.lit("bad_churn_flag")))


_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
#: A task keeps files of so many years open. It needs to sort only what is left when it meets more.
OPEN_YEARS = 20


@dataclass(frozen=True)
class IngestReport:
    accepted: int
    rejected: int
    table: str
    quarantine: str


def accepted_rows(df: DataFrame) -> DataFrame:
    """Accepted landing rows with ``date`` replaced by ``sale_date`` and its ``year``."""
    cols = []
    for c in df.columns:
        if c == "date":
            cols += [sale_date("date").alias("sale_date"), year_of(sale_date("date")).alias("year")]
        else:
            cols.append(F.col(c))
    return df.where(reject_reason().isNull()).select(*cols)


def ingest_validated(df: DataFrame, table: str, quarantine: str, counts: str | None = None) -> IngestReport:
    """Validate landing rows; write accepted rows partitioned by ``year`` and rejects aside.

    Both outputs are overwritten as a whole, so re-running on the same input yields the same
    tables. Rejected rows keep all their original columns plus ``reason``. The numbers of accepted and
    rejected rows are written to ``counts``, if given.
    """
    checked = df.withColumn("_reason", reject_reason())
    good = accepted_rows(df)
    spark = df.sparkSession
    before = spark.conf.get(_WRITERS)
    spark.conf.set(_WRITERS, OPEN_YEARS)
    try:
        good.write.mode("overwrite").partitionBy("year").parquet(table)
    finally:
        spark.conf.set(_WRITERS, before)
    bad = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    bad.write.mode("overwrite").parquet(quarantine)
    accepted = spark.read.parquet(table).count()
    rejected = spark.read.parquet(quarantine).count()
    if counts is not None:
        spark.range(1).select(F.lit(accepted).cast("long").alias("accepted"), F.lit(rejected).cast("long").alias("rejected")).write.mode(
            "overwrite").parquet(counts)
    return IngestReport(accepted, rejected, table, quarantine)


def read_ingested(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """Read an ingested table back in the published column order (``year`` as bigint)."""
    df = spark.read.parquet(table).withColumn("year", F.col("year").cast("long"))
    return df.select(*columns)
