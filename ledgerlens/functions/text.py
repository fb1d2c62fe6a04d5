"""Text expressions: keyword tagging of questions and normalisation of dimension values."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword rules that tag a question with a governed metric: the first keyword found in the
# lower-cased question wins; no hit means revenue.
METRIC_KEYWORDS = (
    ("kpi", "kpi_attainment"),
    ("churn", "churn_rate"),
    ("margin", "margin_pct"),
    ("revenue", "revenue"),
    ("cost", "cost"),
    ("profit", "profit"),
    ("avg csat", "avg_csat"),
)
DEFAULT_METRIC = "revenue"

# Keyword rules that tag a question with a region filter: the first keyword found wins;
# no hit means no region filter.
REGION_KEYWORDS = (
    ("mea", "MEA"),
    ("latam", "LATAM"),
    ("north america", "North America"),
    ("apac", "APAC"),
    ("europe", "Europe"),
)

# Keywords that make a question grouped by quarter.
QUARTER_KEYWORDS = ("quarter", "trend")


def lowered_question(col: str | Column = "question") -> Column:
    """Unicode lower case of the question, null counting as empty."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.coalesce(c, F.lit("")))


def first_keyword(q: Column, rules, default=None) -> Column:
    """The value of the first rule whose keyword is a substring of ``q``."""
    out = F.lit(default)
    for keyword, value in reversed(rules):
        out = F.when(q.contains(keyword), F.lit(value)).otherwise(out)
    return out


def tag_metric(q: Column, rules=METRIC_KEYWORDS, default=DEFAULT_METRIC) -> Column:
    return first_keyword(q, rules, default)


def tag_region(q: Column, rules=REGION_KEYWORDS) -> Column:
    return first_keyword(q, rules, None).cast("string")


def tag_by_quarter(q: Column, keywords=QUARTER_KEYWORDS) -> Column:
    cond = F.lit(False)
    for k in keywords:
        cond = cond | q.contains(k)
    return cond


def _normalizer_udf():
    """Build the normaliser as a closure, so workers receive its code without importing this package."""

    def normalize(s: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        def one(v):
            if v is None:
                return None
            return _re.sub(r"\s+", " ", _ud.normalize("NFC", v).lower()).strip()

        return s.map(one)

    return F.pandas_udf(normalize, "string")


def normalized_value(col: str | Column) -> Column:
    """NFC form, lower case, white-space runs collapsed to one space, ends trimmed; null stays null.

    Spark SQL has no Unicode normaliser, so this is a vectorised pandas UDF. Callers apply it to
    distinct values after aggregating, never to every fact row.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _normalizer_udf()(c)
