"""Approximate quartiles against exact ranks, on groups from one row to a hot group of many."""

from __future__ import annotations

import math
from datetime import date

import numpy as np

from marketlens.operators import prices as P


def _groups():
    rng = np.random.default_rng(11)
    return {
        "single": [42.0],
        "pair": [3.0, 1.0],
        "ties": [5.0] * 7 + [9.0] * 3,
        "small": list(rng.gamma(2.0, 50.0, 37)),
        # One product-month holding most rows, as a hot group would.
        "hot": list(rng.lognormal(4.0, 0.8, 40_000)),
    }


def test_quartiles_are_group_values_near_their_exact_rank(spark):
    groups = _groups()
    rows = [(name, date(2024, 1, 31), float(v)) for name, values in groups.items() for v in values]
    finite = spark.createDataFrame(rows, "product string, period_date date, common_unit_price double")
    out = {r["product"]: r for r in P.approx_quantiles(finite).collect()}
    assert set(out) == set(groups)
    for name, values in groups.items():
        ordered = np.sort(np.array(values))
        n = len(ordered)
        r = out[name]
        assert r["rows"] == n
        tolerance = max(1, math.ceil(0.01 * n))
        for p, col in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            got = r[col]
            assert got in set(values)
            exact_rank = max(1, math.ceil(p * n))
            lo = int(np.searchsorted(ordered, got, side="left")) + 1
            hi = int(np.searchsorted(ordered, got, side="right"))
            # The returned value occupies ranks lo..hi; one of them is close to the exact rank.
            distance = 0 if lo <= exact_rank <= hi else min(abs(lo - exact_rank), abs(hi - exact_rank))
            assert distance <= tolerance, (name, col, got, exact_rank, lo, hi)
