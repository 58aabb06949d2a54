"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if type(v).__name__ == "Timestamp":
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if type(v).__name__ in ("NaTType",):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized_rows(rows, columns, digits: int = 6):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def pandas_rows(pdf):
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return pdf.to_dict("records")


def assert_same_rows(actual, expected, columns, digits: int = 6):
    a = normalized_rows(actual, columns, digits)
    e = normalized_rows(expected, columns, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
