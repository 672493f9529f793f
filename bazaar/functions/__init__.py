"""Column expressions shared by the models. All are built-in Spark SQL
expressions, so they run inside whole-stage code generation."""

from bazaar.functions.geo import distance_km
from bazaar.functions.money import exact_sum, net_margin, net_revenue, return_rate_pct, round_half_up, shipping_cost
from bazaar.functions.text import concat_strict, full_name, safe_session_key
from bazaar.functions.timestamps import (
    day_bucket,
    epoch_seconds_floor,
    hours_before,
    month_bucket,
    parse_timestamp,
    seconds_between,
)

__all__ = [
    "concat_strict",
    "day_bucket",
    "distance_km",
    "epoch_seconds_floor",
    "exact_sum",
    "full_name",
    "hours_before",
    "month_bucket",
    "net_margin",
    "net_revenue",
    "parse_timestamp",
    "return_rate_pct",
    "round_half_up",
    "safe_session_key",
    "seconds_between",
    "shipping_cost",
]
