"""Line history: re-deliveries, the correction feed and the current state of every line.

The landing log may deliver a line several times; copies agree on every column except
``loaded_at`` and ``source_file``. The first delivery is the one with the smallest
``loaded_at``, then the smallest ``source_file``. Corrections are decided per line by the
greatest ``corrected_at``, ties by the greatest ``correction_id``: ``void`` removes the line and
``update`` replaces its revenue, cost, profit, churn flag and satisfaction score.

All of this is a single shuffle on ``line_id``: ``min``/``max`` over a struct whose first
fields are the ordering keys picks one whole row per line inside the aggregate, so no group is
ever collected. Rows are dealt out before they are aggregated: few lines are delivered twice, so
aggregating each input split first would sort all of it and save nothing. The number of tasks follows the
number of rows, so a task sorts what it gets in memory however long the history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import dealt_by
from ledgerlens.sources.tables import FACT_COLUMNS

CORRECTED_COLUMNS = ("revenue", "cost", "profit", "churn_flag", "csat_score")
CURRENT_COLUMNS = tuple(c for c in FACT_COLUMNS if c not in ("loaded_at", "source_file")) + ("last_correction_id",)
STATE_COLUMNS = CURRENT_COLUMNS + ("last_corrected_at", "voided")


def first_deliveries(lines: DataFrame, with_count: bool = True) -> DataFrame:
    """One row per ``line_id`` with the values of its earliest delivery (plus ``deliveries``)."""
    rest = [c for c in lines.columns if c not in ("line_id", "loaded_at", "source_file")]
    first = F.min(F.struct("loaded_at", "source_file", *rest)).alias("_first")
    aggs = [first] + ([F.count(F.lit(1)).alias("deliveries")] if with_count else [])
    out = dealt_by(lines, "line_id").groupBy("line_id").agg(*aggs)
    cols = [F.col("line_id") if c == "line_id" else F.col(f"_first.{c}").alias(c) for c in lines.columns]
    return out.select(*cols, *(["deliveries"] if with_count else []))


def deciding_corrections(corrections: DataFrame) -> DataFrame:
    """The deciding correction of each line: greatest ``corrected_at``, then ``correction_id``."""
    latest = F.max(F.struct(
        "corrected_at", "correction_id", F.lower(F.col("action")).alias("action"),
        *CORRECTED_COLUMNS)).alias("_c")
    return corrections.groupBy("line_id").agg(latest).select(
        "line_id",
        F.col("_c.corrected_at").alias("corrected_at"),
        F.col("_c.correction_id").alias("correction_id"),
        F.col("_c.action").alias("action"),
        *[F.col(f"_c.{c}").alias(c) for c in CORRECTED_COLUMNS],
    )


def initial_state(first: DataFrame) -> DataFrame:
    """Line state before any correction: first deliveries, no correction applied, not voided."""
    return first.select(
        *[c for c in CURRENT_COLUMNS if c != "last_correction_id"],
        F.lit(None).cast("long").alias("last_correction_id"),
        F.lit(None).cast("timestamp").alias("last_corrected_at"),
        F.lit(False).alias("voided"),
    )


def merge_corrections(state: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of corrections into a line state; returns (new state, orphan corrections).

    A correction only wins over the state's last applied one when it is newer by
    (``corrected_at``, ``correction_id``), so batches may arrive in any order and applying the
    same corrections again changes nothing. Voided lines stay in the state as tombstones with
    their values, so a newer update can still be decided correctly; readers drop them.
    """
    decide = deciding_corrections(corrections)
    s = state.alias("s")
    c = decide.alias("c")
    joined = s.join(c, F.col("s.line_id") == F.col("c.line_id"), "left")
    newer = F.col("c.correction_id").isNotNull() & (
        F.col("s.last_corrected_at").isNull()
        | (F.col("c.corrected_at") > F.col("s.last_corrected_at"))
        | ((F.col("c.corrected_at") == F.col("s.last_corrected_at"))
           & (F.col("c.correction_id") > F.col("s.last_correction_id")))
    )
    is_update = newer & (F.col("c.action") == "update")
    cols = []
    for name in STATE_COLUMNS:
        if name in CORRECTED_COLUMNS:
            cols.append(F.when(is_update, F.col(f"c.{name}")).otherwise(F.col(f"s.{name}")).alias(name))
        elif name == "last_correction_id":
            cols.append(F.when(newer, F.col("c.correction_id")).otherwise(F.col("s.last_correction_id")).alias(name))
        elif name == "last_corrected_at":
            cols.append(F.when(newer, F.col("c.corrected_at")).otherwise(F.col("s.last_corrected_at")).alias(name))
        elif name == "voided":
            cols.append(F.when(newer, F.col("c.action") == "void").otherwise(F.col("s.voided")).alias(name))
        else:
            cols.append(F.col(f"s.{name}").alias(name))
    new_state = joined.select(*cols)
    orphans = corrections.join(state.select("line_id"), "line_id", "left_anti")
    return new_state, orphans


def current_lines(state: DataFrame) -> DataFrame:
    """The visible current table: live lines only, in the published column order."""
    return state.where(~F.col("voided")).select(*CURRENT_COLUMNS)


def current_from_history(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Current state of every line straight from the landing log and the correction feed."""
    state, _ = merge_corrections(initial_state(first_deliveries(lines, with_count=False)), corrections)
    return current_lines(state)
