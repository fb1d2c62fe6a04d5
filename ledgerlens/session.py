"""Session helpers: a sensible local session and the shared work folder for durable outputs."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: A task that sorts whole revenue lines gets about so many, which take some 150 MB of memory.
TASK_ROWS = 250_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerlens") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and durable job outputs.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local
    session without one gets a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # the context appends a per-application folder; its parent is the shared root
            root = root.rstrip("/").rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for durable outputs")
        root = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


def dealt_by(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with equal ``key`` in one task, in as many tasks as the session names or more if these would get too many rows.

    The rows are counted first, so give a table or a few steps on one.
    """
    needed = math.ceil(rows.count() / TASK_ROWS)
    if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(needed, key)
    return rows.repartition(key)
