"""Jobs over the landing log and the correction feed: load, deduplicate, correct, roll up, export.

Jobs that must leave a durable table write it under the shared checkpoint folder the session
names (``spark.checkpoint.dir``), in a fresh folder per run, and return what they wrote, read
back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.model import METRIC_NAMES
from ledgerlens.operators import geography
from ledgerlens.operators import governed as gv
from ledgerlens.operators import lines as ln
from ledgerlens.operators.line_store import LineStore
from ledgerlens.operators.restatement import restatements
from ledgerlens.operators.rollup import IncrementalRollup
from ledgerlens.plans import sqltext as q
from ledgerlens.session import job_folder
from ledgerlens.sources.export import write_json_lines
from ledgerlens.sources.ingest import ingest_once as write_once
from ledgerlens.sources.ingest import ingest_validated, read_ingested
from ledgerlens.sources.tables import FACT_COLUMNS, read_table, revenue_lines

_FACT = ", ".join(FACT_COLUMNS)


def revenue_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded fact rows, repeats and rows with nulls included."""
    return revenue_lines(spark, data_dir).agg(F.count(F.lit(1)).alias("row_count"))


REVENUE_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM revenue_lines"


def dedup_revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line from its first delivery, with the number of deliveries."""
    return ln.first_deliveries(revenue_lines(spark, data_dir))


# First delivery: earliest loaded_at, then source_file; remaining columns settle exact ties.
_TIE = ", ".join(["loaded_at", "source_file"] + [f"{c} NULLS FIRST" for c in (
    "order_id", "date", "region", "country", "department", "product_category", "customer_segment", "channel",
    "sales_rep", "revenue", "cost", "profit", "churn_flag", "csat_score", "kpi_actual", "kpi_target")])
_FIRST = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY line_id) AS deliveries,
         row_number() OVER (PARTITION BY line_id ORDER BY {_TIE}) AS rn
  FROM revenue_lines) WHERE rn = 1
"""
DEDUP_REVENUE_LINES_SQL = f"SELECT {_FACT}, deliveries FROM ({_FIRST})"

_CURRENT = f"""
WITH first AS ({_FIRST}),
dec AS (SELECT * FROM (
  SELECT *, lower(action) AS act,
         row_number() OVER (PARTITION BY line_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
  FROM line_corrections) WHERE rn = 1)
SELECT f.line_id, f.order_id, f.date, f.region, f.country, f.department, f.product_category, f.customer_segment,
       f.channel, f.sales_rep,
       CASE WHEN d.act = 'update' THEN d.revenue ELSE f.revenue END AS revenue,
       CASE WHEN d.act = 'update' THEN d.cost ELSE f.cost END AS cost,
       CASE WHEN d.act = 'update' THEN d.profit ELSE f.profit END AS profit,
       CASE WHEN d.act = 'update' THEN d.churn_flag ELSE f.churn_flag END AS churn_flag,
       CASE WHEN d.act = 'update' THEN d.csat_score ELSE f.csat_score END AS csat_score,
       f.kpi_actual, f.kpi_target, d.correction_id AS last_correction_id
FROM first f LEFT JOIN dec d ON f.line_id = d.line_id
WHERE d.act IS DISTINCT FROM 'void'
"""


def current_revenue_lines(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Merge the landing log and the correction feed into the durable current lines, and return those.

    With the ``state`` folder of an earlier call only parts with something new are rewritten. Corrections of
    lines that never arrived wait in the store, unapplied.
    """
    store = LineStore(spark, state or job_folder(spark, "current_revenue_lines"))
    store.merge(revenue_lines(spark, data_dir), read_table(spark, data_dir, "line_corrections"))
    return store.current()


CURRENT_REVENUE_LINES_SQL = _CURRENT


def corrected_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals of all seven metrics over the current, corrected lines."""
    cur = ln.current_from_history(revenue_lines(spark, data_dir), read_table(spark, data_dir, "line_corrections"))
    return gv.metric_query(cur, METRIC_NAMES)


CORRECTED_METRIC_TOTALS_SQL = f"SELECT {q.ALL_METRICS} FROM ({_CURRENT})"


def ingest_once(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Create the durable fact table from the landing rows only if the ``state`` folder has none; read it back."""
    target = f"{state or job_folder(spark, 'ingest_once')}/revenue_lines"
    write_once(revenue_lines(spark, data_dir), target)
    return spark.read.parquet(target).select(*FACT_COLUMNS)


INGEST_ONCE_SQL = f"SELECT {_FACT} FROM revenue_lines"

INGESTED_COLUMNS = ["line_id", "order_id", "sale_date", "year"] + [
    c for c in FACT_COLUMNS if c not in ("line_id", "order_id", "date")]


def ingest_revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landing rows by a declared schema, quarantine rejects, write accepted rows by year."""
    root = job_folder(spark, "ingest_revenue_lines")
    report = ingest_validated(revenue_lines(spark, data_dir), f"{root}/revenue_lines", f"{root}/quarantine", f"{root}/counts")
    return read_ingested(spark, report.table, INGESTED_COLUMNS)


INGEST_REVENUE_LINES_SQL = f"""
SELECT line_id, order_id, {q.SALE_DATE} AS sale_date, {q.YEAR} AS year, region, country, department,
       product_category, customer_segment, channel, sales_rep, revenue, cost, profit, churn_flag, csat_score,
       kpi_actual, kpi_target, loaded_at, source_file
FROM revenue_lines
WHERE {q.SALE_DATE} IS NOT NULL AND (csat_score IS NULL OR csat_score BETWEEN 1 AND 5)
  AND (churn_flag IS NULL OR churn_flag IN (0, 1))
"""


def export_metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin by region written as JSON lines (null keys kept) and read back as ``record``."""
    margins = gv.metric_query(revenue_lines(spark, data_dir), "margin_pct", ["region"])
    folder = write_json_lines(margins, f"{job_folder(spark, 'export_metric_records')}/records")
    return spark.read.text(folder).withColumnRenamed("value", "record")


def incremental_metric_rollup(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Roll up additive parts per region and sale quarter, one load-year increment at a time.

    Increments end at each new year (UTC) of ``loaded_at``. With the ``state`` folder of an earlier
    call, only rows loaded since then are read into the rollup.
    """
    landing = revenue_lines(spark, data_dir)
    span = landing.agg(F.unix_micros(F.min("loaded_at")).alias("lo"), F.unix_micros(F.max("loaded_at")).alias("hi")).first()
    rollup = IncrementalRollup(spark, state or job_folder(spark, "incremental_metric_rollup"))
    if span["lo"] is None:
        return rollup.result() if rollup.table.read() is not None else spark.createDataFrame(
            [], "region string, year bigint, quarter bigint, lines bigint, revenue double, cost double, "
                "profit double, kpi_actual double, kpi_target double, churn_count bigint, churn_sum bigint, "
                "csat_count bigint, csat_sum bigint")
    years = [dt.datetime.fromtimestamp(span[k] // 1_000_000, dt.timezone.utc).year for k in ("lo", "hi")]
    bounds = [int(dt.datetime(y + 1, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 for y in range(*years)]
    for b in [*bounds, span["hi"]]:
        rollup.process(landing, b)
    return rollup.result()


INCREMENTAL_METRIC_ROLLUP_SQL = f"""
SELECT region, {q.YEAR} AS year, {q.QUARTER} AS quarter, count(*) AS lines,
       CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(sum(cost) AS DOUBLE) AS cost, CAST(sum(profit) AS DOUBLE) AS profit,
       CAST(sum(kpi_actual) AS DOUBLE) AS kpi_actual, CAST(sum(kpi_target) AS DOUBLE) AS kpi_target,
       count(churn_flag) AS churn_count, CAST(sum(churn_flag) AS BIGINT) AS churn_sum,
       count(csat_score) AS csat_count, CAST(sum(csat_score) AS BIGINT) AS csat_sum
FROM revenue_lines GROUP BY 1, 2, 3
"""


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the correction feed changes: each metric per region and sale quarter before and after.

    "Before" is the de-duplicated landing state, "after" the current corrected state. Keys are
    joined null-safely, so a group whose every line was voided keeps its "before" values beside
    null "after" values. Also counts the group's voided and updated lines.
    Columns: region, year, quarter, metric, before, after, voided_lines, updated_lines.
    """
    from ledgerlens.functions.dates import quarter_of, sale_date, year_of
    from ledgerlens.model import finished, part_aggregates

    model = gv.DEFAULT_MODEL
    parts = model.parts_for(METRIC_NAMES)
    lines_df = revenue_lines(spark, data_dir)
    first = ln.first_deliveries(lines_df, with_count=False)
    state, _ = ln.merge_corrections(ln.initial_state(first), read_table(spark, data_dir, "line_corrections"))
    d = sale_date("date")
    keys = [F.col("region"), year_of(d).alias("year"), quarter_of(d).alias("quarter")]
    before = first.groupBy(*keys).agg(*part_aggregates(parts)).select(
        "region", "year", "quarter", *finished(METRIC_NAMES, model))
    live = state.where(~F.col("voided"))
    after = live.groupBy(*keys).agg(*part_aggregates(parts)).select(
        "region", "year", "quarter", *finished(METRIC_NAMES, model))
    counts = state.groupBy(*keys).agg(
        F.count_if(F.col("voided")).alias("voided_lines"),
        F.count_if(~F.col("voided") & F.col("last_correction_id").isNotNull()).alias("updated_lines"))
    b = before.unpivot(["region", "year", "quarter"], list(METRIC_NAMES), "metric", "before")
    a = after.unpivot(["region", "year", "quarter"], list(METRIC_NAMES), "metric", "after")
    on = ["region", "year", "quarter"]
    cond = [b[k].eqNullSafe(a[k]) for k in on] + [b["metric"] == a["metric"]]
    ba = b.join(a, cond, "left").select(*[b[k] for k in on], b["metric"], "before", "after")
    out = ba.join(counts, [ba[k].eqNullSafe(counts[k]) for k in on], "left")
    return out.select(*[ba[k] for k in on], "metric", "before", "after", "voided_lines", "updated_lines")


def _correction_impact_sql() -> str:
    dims = "region, {y} AS year, {qq} AS quarter".format(y=q.YEAR, qq=q.QUARTER)
    first = _FIRST.replace("count(*) OVER (PARTITION BY line_id) AS deliveries,", "")
    unpivot = " UNION ALL ".join(
        f"SELECT region, year, quarter, '{m}' AS metric, {m} AS v FROM {{t}}" for m in q.METRIC_SQL)
    return f"""
WITH first AS ({first}),
cur AS ({_CURRENT}),
dec AS (SELECT line_id, lower(action) AS act FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
  FROM line_corrections) WHERE rn = 1),
b AS (SELECT {dims}, {q.ALL_METRICS} FROM first GROUP BY 1, 2, 3),
a AS (SELECT {dims}, {q.ALL_METRICS} FROM cur GROUP BY 1, 2, 3),
bl AS ({unpivot.format(t='b')}),
al AS ({unpivot.format(t='a')}),
c AS (SELECT {dims}, count(*) FILTER (WHERE d.act = 'void') AS voided_lines,
             count(*) FILTER (WHERE d.act = 'update') AS updated_lines
      FROM first f LEFT JOIN dec d USING (line_id) GROUP BY 1, 2, 3)
SELECT bl.region, bl.year, bl.quarter, bl.metric, bl.v AS before, al.v AS after, c.voided_lines, c.updated_lines
FROM bl LEFT JOIN al ON bl.region IS NOT DISTINCT FROM al.region AND bl.year IS NOT DISTINCT FROM al.year
     AND bl.quarter IS NOT DISTINCT FROM al.quarter AND bl.metric = al.metric
LEFT JOIN c ON bl.region IS NOT DISTINCT FROM c.region AND bl.year IS NOT DISTINCT FROM c.year
     AND bl.quarter IS NOT DISTINCT FROM c.quarter
"""


CORRECTION_IMPACT_SQL = _correction_impact_sql()


def metric_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale quarter's figures as they stood at the end of every month that changed them."""
    return restatements(revenue_lines(spark, data_dir), read_table(spark, data_dir, "line_corrections"))


METRIC_RESTATEMENT_HISTORY_SQL = f"""
WITH first AS (SELECT *, {q.YEAR} AS year, {q.QUARTER} AS quarter, strftime(loaded_at, '%Y-%m') AS landing FROM ({_FIRST}) WHERE {q.SALE_DATE} IS NOT NULL),
fix AS (SELECT f.line_id, f.year, f.quarter, corrected_at, correction_id, lower(action) AS act, c.revenue, c.profit,
               greatest(strftime(corrected_at, '%Y-%m'), landing) AS since FROM line_corrections c JOIN first f USING (line_id)),
months AS (SELECT year, quarter, landing AS as_of FROM first UNION SELECT year, quarter, since FROM fix),
known AS (SELECT m.as_of, f.*, (SELECT max(struct_pack(a := corrected_at, b := correction_id)) FROM fix x WHERE x.line_id = f.line_id AND since <= m.as_of) AS last
          FROM months m JOIN first f ON f.year = m.year AND f.quarter = m.quarter AND landing <= m.as_of),
state AS (SELECT k.year, k.quarter, k.as_of, coalesce(act <> 'void', true) AS live,
                 CASE WHEN act = 'update' THEN x.revenue ELSE k.revenue END AS revenue, CASE WHEN act = 'update' THEN x.profit ELSE k.profit END AS profit
          FROM known k LEFT JOIN fix x ON x.line_id = k.line_id AND x.correction_id = k.last.b)
SELECT year, quarter, as_of, count(*) FILTER (live) AS lines, CAST(sum(revenue) FILTER (live) AS DOUBLE) AS revenue, CAST(sum(profit) FILTER (live) AS DOUBLE) AS profit,
       {q.round_ratio("sum(profit) FILTER (live)", "sum(revenue) FILTER (live)", 100)} AS margin_pct
FROM state GROUP BY 1, 2, 3
"""


def conform_geography(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Every line's country and region in the lookup's spelling, with its continent.

    Values that match nothing are set aside with their number of lines, as the table ``unmatched`` in the job's folder.
    """
    root = state or job_folder(spark, "conform_geography")
    landing = revenue_lines(spark, data_dir)
    geography.spellings(landing, read_table(spark, data_dir, "country_continents")).coalesce(1).write.mode("overwrite").parquet(f"{root}/spellings")
    matches = spark.read.parquet(f"{root}/spellings")
    matches.where("region IS NULL").select("column", "value", "rows").write.mode("overwrite").parquet(f"{root}/unmatched")
    return geography.conformed(landing.select("line_id", "region", "country"), matches)


def _plain(text: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({text})), '\\s+', ' ', 'g'))"


CONFORM_GEOGRAPHY_SQL = f"""
SELECT line_id, coalesce(r.region, c.region) AS region, c.country, continent FROM revenue_lines l
LEFT JOIN country_continents c ON {_plain("l.country")} = {_plain("c.country")}
LEFT JOIN (SELECT DISTINCT region FROM country_continents) r ON {_plain("l.region")} = {_plain("r.region")}
"""
