"""Helpers that compare result tables row by row, independent of row order."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v == v.normalize():
            return v.date()
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def to_records(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    out = []
    for row in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in row))
    return out


def values_equal(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                     rel: float = 1e-9, abs_: float = 1e-9, limit: int = 5) -> None:
    """Both tables hold the same rows: equal keys, and values within tolerance."""
    columns = list(expected.columns)
    assert sorted(actual.columns) == sorted(columns), (sorted(actual.columns), sorted(columns))
    a = {tuple(r[columns.index(k)] for k in keys): r for r in to_records(actual, columns)}
    e = {tuple(r[columns.index(k)] for k in keys): r for r in to_records(expected, columns)}
    assert len(a) == len(actual), "duplicate keys in actual rows"
    assert len(e) == len(expected), "duplicate keys in expected rows"
    missing = [k for k in e if k not in a][:limit]
    extra = [k for k in a if k not in e][:limit]
    assert not missing and not extra, f"missing keys {missing}, extra keys {extra}"
    bad = []
    for k, er in e.items():
        ar = a[k]
        for name, x, y in zip(columns, ar, er):
            if not values_equal(x, y, rel, abs_):
                bad.append((k, name, x, y))
                break
        if len(bad) >= limit:
            break
    assert not bad, f"{len(bad)}+ differing rows, e.g. {bad}"
