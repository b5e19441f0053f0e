"""Column-level helpers: null-safe arithmetic, rounding and report formatting."""

from tidemark.functions.columns import (
    full_window,
    null_if_nan,
    round_half_even,
    safe_div,
    sign_color,
    utc_day_of_seconds,
)

__all__ = [
    "full_window",
    "null_if_nan",
    "round_half_even",
    "safe_div",
    "sign_color",
    "utc_day_of_seconds",
]
