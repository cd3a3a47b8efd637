"""Column expressions shared by the operators. All are built-in Spark expressions."""

from touchcredit.functions.numeric import exact_ratio, round_half_even, round_half_up
from touchcredit.functions.times import (
    day_name,
    is_weekend,
    iso_week,
    local_date,
    month_name,
    parse_wall_time,
    utc_date,
)

__all__ = [
    "day_name",
    "exact_ratio",
    "is_weekend",
    "iso_week",
    "local_date",
    "month_name",
    "parse_wall_time",
    "round_half_even",
    "round_half_up",
    "utc_date",
]
