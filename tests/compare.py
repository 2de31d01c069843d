"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (AttributeError, ValueError):
            return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, float):
            out.append((1, 0) if math.isnan(v) else (2, round(v, 6)))
        elif isinstance(v, tuple):
            out.append((3, tuple(_sort_key([x])[0] for x in v)))
        else:
            out.append((4, repr(v)))
    return tuple(out)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, rel=1e-6, abs_tol=1e-9, sort_cols=None):
    """Multisets equal up to float tolerance.

    Rows are sorted on ``sort_cols`` (default: all columns), so key columns that
    are exact keep rounding noise in other columns from reordering rows.
    """
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def key(r):
        return _sort_key([r[i] for i in sort_cols] if sort_cols is not None else r)

    g, w = sorted(got, key=key), sorted(want, key=key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel, abs_tol), f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{b}"
