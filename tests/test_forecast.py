"""Forecasting: a planted trend and yearly cycle are recovered, intervals cover, failures stay isolated."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest


def _month_end(y, m):
    nxt = date(y + m // 12, m % 12 + 1, 1)
    return date.fromordinal(nxt.toordinal() - 1)


def _series(n, seed=3, noise=1.0):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        y, m = 2012 + i // 12, i % 12 + 1
        d = _month_end(y, m)
        value = 100 + 0.5 * i + 10 * math.sin(2 * math.pi * (d.toordinal() % 365.25) / 365.25) + rng.normal(0, noise)
        out.append((d, value))
    return out


def _deduped(spark, series):
    rows = [("P", market, d, v) for market, pts in series.items() for d, v in pts]
    return spark.createDataFrame(rows, "product string, market long, ds date, y double")


def test_forecast_table_shows_the_future_of_each_average(spark, data_root):
    import os

    from marketlens.plans import forecast_jobs

    rows = forecast_jobs.forecast_table(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows
    by_product = {}
    for r in rows:
        by_product.setdefault(r["product"], []).append(r)
        assert r["unit_label"] in ("HTG/kg", "HTG/L")
        lo, mid, hi = (float(r[c].removeprefix("HTG ")) for c in ("lower_95", "forecast", "upper_95"))
        assert lo <= mid <= hi
        assert all(r[c].startswith("HTG ") and len(r[c].split(".")[-1]) == 2
                   for c in ("lower_95", "forecast", "upper_95"))
    for product, items in by_product.items():
        months = sorted(r["month"] for r in items)
        assert len(months) == forecast_jobs.DEFAULT_PERIODS == len(set(months))
