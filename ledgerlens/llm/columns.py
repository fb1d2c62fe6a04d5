"""Text columns of Arrow batches as flat numpy arrays, and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.session import job_folder


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders written by this process.
_STORED: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read again.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and the planner
    knows the true size of what it joins. Once the table is written its shuffle files are of no more
    use, so Spark is asked to delete them at once: they would fill the disks otherwise.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _STORED.update(file.rsplit("/", 1)[0] for file in table.inputFiles())
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` has written in this run and nothing reads any more."""
    context = table.sparkSession.sparkContext
    for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
        if folder in _STORED:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            _STORED.discard(folder)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and the offsets of its rows (null: empty)."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts add up to about ``size`` bytes; a longer text stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
