"""Money and ratio expressions.

Prices and costs are doubles. Sums of doubles depend on row order, which would
make results vary with partitioning and could flip a customer segment at a
threshold, so totals are summed as decimals and returned as the nearest double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions._col import as_col

# Decimal used for order-independent sums: 26 integer and 12 fractional digits.
EXACT_DECIMAL = "decimal(38,12)"


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column, as a double (NULL if no values)."""
    return F.sum(as_col(c).cast(EXACT_DECIMAL)).cast("double")


def exact_sum_or_zero(c: Column | str) -> Column:
    """Like :func:`exact_sum` but 0 when nothing adds."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def exact_mean(c: Column | str) -> Column:
    """Order-independent mean of the non-NULL values, as a double."""
    x = as_col(c)
    return (F.sum(x.cast(EXACT_DECIMAL)) / F.count(x)).cast("double")


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(as_col(c), places)


def shipping_cost(km: Column | str, base: float = 2.0, per_km: float = 0.05) -> Column:
    """Estimated shipping cost ``base + km * per_km``, rounded to cents."""
    return round_half_up(F.lit(base) + as_col(km) * F.lit(per_km), 2)


def net_margin(price: Column | str, cost: Column | str, shipping: Column | str) -> Column:
    """Price less unit cost less the (already rounded) shipping cost, in cents."""
    return round_half_up(as_col(price) - as_col(cost) - as_col(shipping), 2)


def net_revenue(gross: Column | str, returned: Column | str) -> Column:
    """Gross revenue minus returned value.

    Gross revenue already excludes returned items, so returns are subtracted a
    second time here; this matches the published daily revenue mart and can be
    negative.
    """
    return as_col(gross) - as_col(returned)


def return_rate_pct(gross: Column | str, returned: Column | str) -> Column:
    """``returned / gross * 100`` when gross is positive, else 0; may exceed 100."""
    g, r = as_col(gross), as_col(returned)
    return F.when(g > 0, r / g * F.lit(100.0)).otherwise(F.lit(0.0))
