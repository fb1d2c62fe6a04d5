"""The nightly load: new exports and corrections into kept tables, then fresh metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.line_store import LineStore
from ledgerlens.sources.durable import SnapshotTable
from ledgerlens.sources.ingest import read_exports
from ledgerlens.sources.tables import REVENUE_LINES


def refresh_metrics(spark: SparkSession, state: str, exports: str | list[str], corrections: DataFrame, countries: DataFrame) -> DataFrame:
    """Load CSV ``exports`` and ``corrections`` into the ``state`` folder and republish metrics by continent and quarter.

    Corrections of lines that haven't landed wait in the store. A finished run that is repeated changes
    nothing; one that was cut short is completed by repeating it. Returns the published table as stored.
    """
    store = LineStore(spark, f"{state}/lines")
    published = SnapshotTable(spark, f"{state}/metrics_by_continent")
    changed = store.merge(read_exports(spark, exports, REVENUE_LINES), corrections)
    fresh = store.metrics_by_continent(countries).coalesce(1)  # one row per continent and quarter
    if changed or published.current_version() is None or not fresh.exceptAll(published.read()).isEmpty():
        published.commit(fresh)
    return published.read()
