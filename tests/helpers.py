"""Small helpers for building test input."""

from __future__ import annotations


def series_rows(values, first_period, area="A", name="S", code="S.1"):
    """Clean-panel rows of one series; ``None`` values are left out."""
    return [
        (area, code, first_period + i, name, float(v))
        for i, v in enumerate(values)
        if v is not None
    ]


CLEAN_SCHEMA = "area_name string, series_code string, period int, series_name string, value double"


def by_key(rows, *cols):
    return {tuple(getattr(r, c) for c in cols): r for r in rows}
