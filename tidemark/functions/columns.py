"""Null-safe column expressions shared by every operator.

Conventions:

* Missing values are SQL NULL.  NaN is turned into NULL when data is landed,
  and every division goes through :func:`safe_div`, so a zero divisor gives
  NULL instead of an error (ANSI mode) or an infinity.
* Rolling statistics follow the *full window* rule: a value is produced only
  when every row of the frame holds a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(col(numerator), col(denominator))


def null_if_nan(c: Column | str) -> Column:
    """Map a floating NaN to NULL, keep everything else."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def full_window(value_over: Column, count_over: Column, n: int) -> Column:
    """Keep a windowed aggregate only when the frame holds ``n`` non-null values."""
    return F.when(count_over == F.lit(n), value_over)


def round_half_even(x: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties to even, without negative zero."""
    scale = float(10**places)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def utc_day_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar day of a Unix-seconds value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col(seconds) / F.lit(SECONDS_PER_DAY)).cast("int"))


def first_midnight_at_or_after(seconds: Column | str) -> Column:
    """First UTC day whose midnight is at or after the instant."""
    return F.date_from_unix_date(F.ceil(col(seconds) / F.lit(SECONDS_PER_DAY)).cast("int"))


def sign_color(x: Column | str) -> Column:
    """Display colour of a change: green above zero, red below, black for zero or NULL."""
    c = col(x)
    return F.when(c > 0, F.lit("green")).when(c < 0, F.lit("red")).otherwise(F.lit("black"))


def stack_rows(df, keep: list[str], label: str, items: list[tuple], names: list[str]):
    """Turn per-label column expressions into one row per label.

    ``items`` is a list of ``(label_value, [expr per name])``.  The
    expressions (often window functions) are evaluated in one projection
    first; a second projection explodes them into rows, since a generator
    cannot take window functions directly.
    """
    from pyspark.sql import functions as F

    wide_cols = []
    for i, (_, exprs) in enumerate(items):
        for name, e in zip(names, exprs):
            wide_cols.append(e.alias(f"_s{i}_{name}"))
    wide = df.select(*keep, *wide_cols)
    rows = F.array(
        *[
            F.struct(F.lit(value).alias(label), *[F.col(f"_s{i}_{name}").alias(name) for name in names])
            for i, (value, _) in enumerate(items)
        ]
    )
    return wide.select(*keep, F.explode(rows).alias("_row")).select(
        *keep, F.col(f"_row.{label}").alias(label), *[F.col(f"_row.{n}").alias(n) for n in names]
    )
