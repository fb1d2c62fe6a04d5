"""A durable table split by a hash of its key, of which a commit rewrites only the parts it names.

Each commit writes the changed parts of one or more datasets into new version folders
(``<dataset>/v=000003/part=7``) and then, as its last step, a small log of which version every part is in.
Readers follow the log, so they see all of a commit or nothing of it; files of a commit that was
cut short are never read. Parts that a commit leaves alone keep their files. Only files that a commit
has just written and doesn't need are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.durable import SnapshotTable, _fs


#: Parts that get no more rows than this on average may share tasks.
FEW_ROWS = 10_000


class PartedTable:
    """Datasets under ``root`` that share a key and a number of parts.

    One task writes a part, so choose ``parts`` such that a part fits one task well (about a million
    rows). A table keeps the number of parts it was created with.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, parts: int = 32):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self._log = SnapshotTable(spark, f"{self.root}/log")
        log = self._entries()
        self.parts = log[0]["parts"] if log else parts

    def _entries(self) -> list:
        log = self._log.read()
        return [] if log is None else log.collect()  # a row for each part

    def part(self) -> Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``part``, each part in one task: in one of its own, unless the parts get few rows."""
        placed = rows.withColumn("part", self.part())
        if rows.count() > FEW_ROWS * self.parts:
            return placed.repartitionById(self.parts, "part")
        return placed.repartition("part")

    def versions(self) -> dict[int, int]:
        """The version that each written part is in."""
        return {r["part"]: r["version"] for r in self._entries()}

    def folder(self, dataset: str, version: int) -> str:
        return f"{self.root}/{dataset}/v={version:06d}"

    def next_version(self, dataset: str) -> int:
        """One more than every version folder of ``dataset``, those of unfinished commits included."""
        fs, path = _fs(self.spark, f"{self.root}/{dataset}")
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return max((int(n[2:]) for n in names if n.startswith("v=")), default=0) + 1

    def write(self, dataset: str, version: int, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which have their ``part``, for a commit that follows; returns them as stored."""
        rows.write.partitionBy("part").parquet(self.folder(dataset, version))
        return self.spark.read.schema(rows.schema).parquet(self.folder(dataset, version))

    def discard(self, dataset: str, version: int, parts: list[int]) -> None:
        """Delete ``parts`` that ``write`` has just written and that no commit will name."""
        for part in parts:
            fs, path = _fs(self.spark, f"{self.folder(dataset, version)}/part={part}")
            fs.delete(path, True)

    def commit(self, version: int, changed: list[int]) -> None:
        """Make ``version`` the current one of the ``changed`` parts."""
        now = self.versions() | dict.fromkeys(changed, version)
        self._log.commit(self.spark.createDataFrame([(p, v, self.parts) for p, v in sorted(now.items())], "part int, version int, parts int").coalesce(1))

    def read(self, dataset: str, only: list[int] | None = None) -> DataFrame | None:
        """The current rows of all parts, or of ``only`` some; None if there are none."""
        wanted: dict[int, list[int]] = {}
        for part, version in self.versions().items():
            if only is None or part in only:
                wanted.setdefault(version, []).append(part)
        paths = []
        for version, parts in wanted.items():
            fs, folder = _fs(self.spark, self.folder(dataset, version))
            there = {s.getPath().getName() for s in fs.listStatus(folder)}
            paths += [f"{self.folder(dataset, version)}/part={p}" for p in parts if f"part={p}" in there]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.root}/{dataset}").parquet(*paths).drop("v")
