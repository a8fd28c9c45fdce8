"""Column expressions shared by every job: text parsers, keys and date helpers."""

from snapmart.functions.columns import (
    date_attributes,
    days_in_month,
    lenient_decimal,
    lenient_integer,
    month_start,
    ntz_literal,
    parse_date,
    parse_flag,
    parse_money,
    parse_percent,
    relative_change_4dp,
    snapshot_date_from_path,
    strict_integer,
    surrogate_key,
    to_cents,
)

__all__ = [
    "date_attributes",
    "days_in_month",
    "lenient_decimal",
    "lenient_integer",
    "month_start",
    "ntz_literal",
    "parse_date",
    "parse_flag",
    "parse_money",
    "parse_percent",
    "relative_change_4dp",
    "snapshot_date_from_path",
    "strict_integer",
    "surrogate_key",
    "to_cents",
]
