"""Column expressions shared by the operators."""

from ledgerlens.functions.dates import quarter_of, sale_date, trimmed, year_of, year_quarter
from ledgerlens.functions.numeric import exact_round_ratio, ratio

__all__ = [
    "exact_round_ratio",
    "quarter_of",
    "ratio",
    "sale_date",
    "trimmed",
    "year_of",
    "year_quarter",
]
