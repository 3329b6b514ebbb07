"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm_value(v.item())
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches_sql(df, con, sql: str) -> None:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    got, want = norm_rows(df.collect()), norm_rows(res.fetchall())
    assert len(got) == len(want)
    assert got == want
