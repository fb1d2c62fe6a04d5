"""ledgerlens: governed business metrics as Spark DataFrame plans.

Metrics (revenue, margin, churn, satisfaction, KPI attainment, ...) are defined once in a
semantic model together with the dimensions they may be filtered and grouped by. Every query
is checked against those definitions and compiled into an ordinary DataFrame plan, so
Catalyst does pushdown, pruning and partial aggregation.

Layout:

- ``functions``: column expressions (sale-date parsing, exact rounding, keyword tags).
- ``model``: the governed metric and dimension catalogue.
- ``operators``: DataFrame -> DataFrame building blocks (metric queries, profiling,
  dashboards, request answering, line history, approximations).
- ``sources``: table readers, CSV scan, validated ingest, durable tables, JSON export.
- ``plans``: named batch jobs over a folder of tables, one function per job.
- ``streaming``: Structured Streaming jobs over the landing feeds.
"""

__version__ = "0.1.0"
