"""Scalar column expressions."""

from quarry.functions.expressions import (
    HASHTAG_PATTERN,
    age_years,
    bucketize,
    elapsed_days,
    epoch_to_local,
    equal_width_bin,
    extract_hashtags,
    month_label,
    month_start,
    months_spanned,
    nested_count,
    overlap_at_n,
    parse_birthday,
    percent_ratio,
)

__all__ = [
    "HASHTAG_PATTERN",
    "age_years",
    "bucketize",
    "elapsed_days",
    "epoch_to_local",
    "equal_width_bin",
    "extract_hashtags",
    "month_label",
    "month_start",
    "months_spanned",
    "nested_count",
    "overlap_at_n",
    "parse_birthday",
    "percent_ratio",
]
