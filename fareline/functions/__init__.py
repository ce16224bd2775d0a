"""Column expressions: conversions, ratios, text checks and glob matching."""

from fareline.functions.conversions import (
    glob_match,
    glob_to_regex,
    is_true_text,
    month_key,
    safe_ratio,
    starts_with_ci,
    text_to_count,
    text_to_date,
    text_to_double,
    valid_bigint_text,
    valid_date_text,
)

__all__ = [
    "glob_match",
    "glob_to_regex",
    "is_true_text",
    "month_key",
    "safe_ratio",
    "starts_with_ci",
    "text_to_count",
    "text_to_date",
    "text_to_double",
    "valid_bigint_text",
    "valid_date_text",
]
