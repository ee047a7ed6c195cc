"""Reusable column expressions."""

from creditdrift.functions.columns import (
    company_columns,
    days_between,
    iso,
    key,
    lenient_date,
    lookup,
    ratio_path,
    round_half_away,
    strict_date,
    tag_value,
)

__all__ = [
    "company_columns",
    "days_between",
    "iso",
    "key",
    "lenient_date",
    "lookup",
    "ratio_path",
    "round_half_away",
    "strict_date",
    "tag_value",
]
