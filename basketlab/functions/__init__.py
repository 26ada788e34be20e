"""Column expressions used across basketlab; all are built-in Spark functions."""

from basketlab.functions.itemsets import (
    canonical_itemset,
    ceil_div,
    contains_all,
    render_itemset,
    support_for,
)
from basketlab.functions.time import utc_date, utc_day_start, utc_year

__all__ = [
    "canonical_itemset",
    "ceil_div",
    "contains_all",
    "render_itemset",
    "support_for",
    "utc_date",
    "utc_day_start",
    "utc_year",
]
