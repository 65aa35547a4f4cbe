"""Column expressions shared by the operators: all are Spark built-ins."""

from servicelens.functions.numeric import (
    clamp,
    fsum,
    minutes_to_hours,
    prefer,
    ratio,
    ratio_or,
    round_half_up,
    to_currency,
    to_number,
    to_percent,
)
from servicelens.functions.text import (
    band,
    contains_any,
    display_name,
    has_text,
    norm_name,
    parse_amount,
)
from servicelens.functions.dates import month_key, month_no, month_year, parse_period

__all__ = [
    "band",
    "clamp",
    "contains_any",
    "display_name",
    "fsum",
    "has_text",
    "minutes_to_hours",
    "month_key",
    "month_no",
    "month_year",
    "norm_name",
    "parse_amount",
    "parse_period",
    "prefer",
    "ratio",
    "ratio_or",
    "round_half_up",
    "to_currency",
    "to_number",
    "to_percent",
]
