"""Backtests, and runs that fit one product or only the averages."""

from __future__ import annotations

import math
import uuid

import pandas as pd
import pytest
from marketlens.plans import forecast_jobs


def _series(spark, value, months=60, market=1):
    # Made-up monthly prices of one series.
    days = pd.date_range("2019-01-31", periods=months, freq="ME").date
    return [("Rice", market, day, value(k)) for k, day in enumerate(days)], "product string, market long, ds date, y double"


def test_runs_fit_only_what_they_return(spark, sf001, caplog):
    run = forecast_jobs.ForecastRun(spark, sf001, markets=False)
    assert {(row.product, row.market) for row in run.models().collect()} == {(row.product, None) for row in run.series.select("product").distinct().collect()}
    with caplog.at_level("WARNING"):
        rows = forecast_jobs.product_forecast(spark, sf001, "Charcoal", min_months=60).collect()
    run = forecast_jobs.ForecastRun(spark, sf001, product="Charcoal", min_months=60)
    fitted = {(row.product, row.market) for row in run.models().collect()}
    enough = {row.market: row.sufficient for row in forecast_jobs.series_availability(spark, sf001, 60).where("product = 'Charcoal'").collect()}
    assert fitted == {("Charcoal", market) for market, ok in enough.items() if ok} | {("Charcoal", None)} and not all(enough.values())
    assert {row.market for row in rows} == {market for _, market in fitted}
    assert all(any(f"market {market}: no forecast: Only" in text for text in caplog.messages) for market, ok in enough.items() if not ok)
    known = {(row.market, row.ds): row.y for row in run.history().collect()}
    assert {(row.market, row.ds): row.actual for row in rows if not row.is_future} == known
    assert all(sum(row.is_future for row in rows if row.market == market) == 8 for _, market in fitted)
    assert {row.market_name for row in rows if row.is_average} == {"Market Average"}


def test_average_forecasts_equal_those_of_a_run_over_all_series(spark, sf001):
    everything = {(row.product, row.ds): row for row in forecast_jobs.forecast_series(spark, sf001).where("is_average").collect()}
    average = forecast_jobs.forecast_market_average(spark, sf001).collect()
    assert len(average) == len(everything)
    assert all(row.yhat == pytest.approx(everything[row.product, row.ds].yhat, rel=1e-6) for row in average)
    future = {(row.product, row.market, row.ds): row.yhat for row in forecast_jobs.forecast_comparison(spark, sf001).where("is_average").collect()}
    assert all(value == pytest.approx(everything[product, day].yhat, rel=1e-6) for (product, _, day), value in future.items()) and future


def test_status_lists_markets_with_enough_history(spark, sf001):
    status = forecast_jobs.forecast_model_status(spark, sf001, 120).collect()
    enough = {(row.product, row.market): row.n_observations for row in forecast_jobs.series_availability(spark, sf001, 120).where("sufficient").collect()}
    assert {(row.product, row.market): row.n_observations for row in status if not row.is_average} == enough
    assert all(row.success for row in status if not row.is_average)
