"""Shared test helpers: multiset comparison of results."""

from __future__ import annotations

import math


def _norm(v):
    if v is None:
        return ("<null>",)
    if isinstance(v, float):
        return ("<nan>",) if math.isnan(v) else round(v, 9) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def multiset(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, expected_rows, columns=None):
    if columns is not None:
        assert df.columns == list(columns)
    got = multiset(df.collect())
    want = multiset(expected_rows)
    assert got == want, f"{len(got)} rows vs {len(want)} expected\nonly got: {[r for r in got if r not in want][:5]}\nonly expected: {[r for r in want if r not in got][:5]}"
