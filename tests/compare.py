"""Order-insensitive comparison of two result tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or hasattr(v, "dtype") and "float" in str(v.dtype):
        f = float(v)
        if math.isnan(f):
            return None
        r = round(f, 6)
        if r == int(r) and abs(r) < 2**53:
            return int(r)
        return r
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def canon(df: pd.DataFrame, columns: list[str]) -> Counter:
    df = df[columns].astype(object).where(pd.notna(df[columns]), None)
    return Counter(tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = canon(got, cols), canon(want, cols)
    missing = w - g
    extra = g - w
    assert not missing and not extra, f"{len(extra)} unexpected rows e.g. {list(extra)[:3]}; " \
        f"{len(missing)} missing rows e.g. {list(missing)[:3]}"
