"""Durable Parquet tables in a shared folder.

``SnapshotTable`` keeps each committed state of a table as a numbered version folder
(``v=000001``, ``v=000002``, ...). A commit writes the next version through Spark's file
commit protocol, so readers only ever see complete versions, and a job may read the current
version while writing the next one. A version that was cut short is never read, and the next
commit takes a higher number. Old versions are kept; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import job_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written Spark dataset."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when readers would find something at ``path``, completely written or not."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def has_files(spark: SparkSession, source: str) -> bool:
    """True when a file stream over ``source``, a folder or a glob, has a file to read."""
    fs, p = _fs(spark, source)
    found = [st for st in fs.globStatus(p) or [] if not st.getPath().getName().startswith(("_", "."))]
    return any(not st.isDirectory() or has_files(spark, f"{st.getPath()}/*") for st in found)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared checkpoint root and read back.

    Steps that read it more than once don't repeat the work, a lost executor costs a re-read only, and
    the planner knows its true size.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SnapshotTable:
    """A table whose states are immutable, numbered version folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by

    def versions(self) -> list[int]:
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v=") and committed(self.spark, str(st.getPath())):
                out.append(int(name[2:]))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def _next_version(self) -> int:
        """One more than every version folder, half-written ones included: those are passed over."""
        fs, p = _fs(self.spark, self.root)
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        return max([int(n[2:]) for n in names if n.startswith("v=")], default=0) + 1

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self.version_path(v))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        v = self._next_version()
        w = df.write.mode("errorifexists")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(self.version_path(v))
        return v


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as it is, a single file as a glob matching it.

    A file stream source needs a folder or a glob (it lists new files under it); landing data
    normally arrives as a folder of files, but a one-file dataset is accepted too.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return path[:-1] + "[" + path[-1] + "]"
    return path
