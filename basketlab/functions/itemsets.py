"""Itemset column functions.

An itemset is a non-empty ``array<string>`` of distinct items in ascending
code-point order. Spark compares strings byte-wise in UTF-8, which is the same
as code-point order, so ``array_sort`` and ``orderBy`` on arrays give the
required element-wise order ('11' before '2').
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_itemset(col: Column | str) -> Column:
    """Distinct non-null elements in ascending code-point order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_sort(F.array_distinct(F.filter(c, lambda x: x.isNotNull())))


def contains_all(items: Column | str, itemset: Column | str) -> Column:
    """True when the array ``items`` holds every element of ``itemset``."""
    items_c = F.col(items) if isinstance(items, str) else items
    set_c = F.col(itemset) if isinstance(itemset, str) else itemset
    return F.forall(set_c, lambda x: F.array_contains(items_c, x))


def render_itemset(col: Column | str) -> Column:
    """The report's text form: ``('a', 'b')``; a singleton is ``('a')``.

    Items are quoted with single quotes and never escaped.
    """
    c = F.col(col) if isinstance(col, str) else col
    quoted = F.transform(c, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("("), F.array_join(quoted, ", "), F.lit(")"))


def ceil_div(numerator: Column, denominator: Column) -> Column:
    """Exact integer ceil(a / b) for non-negative a and positive b.

    Decimals of up to 38 digits keep sums and products of 64-bit integers exact.
    """
    a, b = numerator.cast("decimal(38,0)"), denominator.cast("decimal(38,0)")
    return F.call_function("div", a + b - F.lit(1), b)


def support_for(n_baskets: int, divisor: int, minimum: int = 5) -> int:
    """Absolute support from a basket count: max(minimum, ceil(N / divisor))."""
    return max(minimum, -(-int(n_baskets) // int(divisor)))


def fraction_support(n_baskets: int, fraction: float, minimum: int = 5) -> int:
    """max(minimum, ceil(fraction * N)), robust to binary rounding of fraction."""
    raw = fraction * n_baskets
    nearest = round(raw)
    value = nearest if math.isclose(raw, nearest, rel_tol=0, abs_tol=1e-9) else math.ceil(raw)
    return max(minimum, int(value))
