"""Monthly series operators: changes, summaries, gap filling and segments."""

from __future__ import annotations

from datetime import date

import pytest

from marketlens.operators import timeseries as S


def _mean(spark, points):
    rows = [("P", d, v, v, v, v, v, v, 1) for d, v in points]
    return spark.createDataFrame(
        rows, "product string, period_date date, mean_price_htg double, mean_price_usd double, "
              "min_price_htg double, max_price_htg double, min_price_usd double, max_price_usd double, "
              "num_markets long")


def _month_ends(n, start=(2020, 1)):
    out = []
    y, m = start
    for _ in range(n):
        nm = (y + (m // 12), m % 12 + 1)
        out.append(date(nm[0], nm[1], 1).fromordinal(date(nm[0], nm[1], 1).toordinal() - 1))
        y, m = nm
    return out


def test_fill_gaps_keeps_first_month_and_blends_by_position(spark):
    pts = [(date(2024, 1, 31), 10.0), (date(2024, 4, 30), 40.0), (date(2024, 5, 31), 50.0)]
    rows = S.fill_monthly_gaps(_mean(spark, pts)).orderBy("period_date").collect()
    assert [str(r["period_date"]) for r in rows] == ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30",
                                                     "2024-05-31"]
    assert [r["is_interpolated"] for r in rows] == [False, True, True, False, False]
    assert rows[1]["mean_price_htg"] == pytest.approx(20.0) and rows[2]["mean_price_htg"] == pytest.approx(30.0)
    assert rows[1]["num_markets"] is None and rows[0]["num_markets"] == 1


def test_one_row_series_keeps_its_month(spark):
    rows = S.fill_monthly_gaps(_mean(spark, [(date(2024, 2, 29), 5.0)])).collect()
    assert len(rows) == 1 and not rows[0]["is_interpolated"]


def test_gap_segments(spark):
    pts = [(date(2024, 1, 31), 1.0), (date(2024, 4, 30), 4.0), (date(2024, 6, 30), 6.0)]
    segs = S.gap_segments(S.fill_monthly_gaps(_mean(spark, pts))).orderBy("segment_id").collect()
    assert [(r["segment_id"], str(r["start_date"]), str(r["end_date"]), r["months"]) for r in segs] == [
        (1, "2024-01-31", "2024-04-30", 2), (2, "2024-04-30", "2024-06-30", 1)]


@pytest.mark.parametrize("n,mom,yoy,ma", [(1, False, False, False), (11, True, False, False),
                                           (12, True, False, True), (13, True, True, True)])
def test_price_summary_needs_enough_rows(spark, n, mom, yoy, ma):
    pts = [(d, float(i + 1)) for i, d in enumerate(_month_ends(n))]
    r = S.price_summary(_mean(spark, pts)).first()
    assert r["current_price"] == float(n)
    assert (r["mom_change"] is not None) == mom
    assert (r["yoy_change"] is not None) == yoy
    assert (r["moving_avg_12m"] is not None) == ma


def test_price_summary_zero_base(spark):
    pts = [(date(2024, 1, 31), 0.0), (date(2024, 2, 29), 5.0)]
    assert S.price_summary(_mean(spark, pts)).first()["mom_change"] is None


def test_price_timeseries_lags_count_rows_and_nan_spreads(spark):
    rows = [(1, "P", "Local", "kg", "Retail", d, v) for d, v in
            [(date(2024, 1, 31), 10.0), (date(2024, 3, 31), 0.0), (date(2024, 4, 30), float("nan")),
             (date(2024, 5, 31), 20.0)]]
    panel = spark.createDataFrame(rows, "market_id long, product string, product_source string, unit string, "
                                        "price_type string, period_date date, value double")
    out = S.price_timeseries(panel).orderBy("period_date").collect()
    assert out[1]["price_1m_ago"] == 10.0 and out[1]["pct_change_1m"] == pytest.approx(-100.0)
    assert out[2]["pct_change_1m"] is None
    assert out[3]["moving_avg_12m"] != out[3]["moving_avg_12m"]


def test_deseasonalize_needs_twelve_rows(spark):
    def panel(n):
        rows = [(1, "P", "Local", "kg", "Retail", d, float(i), float(i)) for i, d in enumerate(_month_ends(n))]
        return spark.createDataFrame(rows, "market_id long, product string, product_source string, unit string, "
                                           "price_type string, period_date date, common_unit_price double, "
                                           "common_currency_price double")
    assert all(r["resid"] is None for r in S.deseasonalize(panel(11)).collect())
    rows = S.deseasonalize(panel(24)).orderBy("period_date").collect()
    assert rows[0]["resid"] == pytest.approx(-6.0) and rows[12]["resid"] == pytest.approx(6.0)
