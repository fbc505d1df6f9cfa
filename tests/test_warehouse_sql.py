"""SQL over a warehouse that holds all feeds."""

from __future__ import annotations

from datetime import date

import pytest

from marketlens.plans import compare_jobs, event_jobs, price_jobs, warehouse_jobs


def test_one_statement_joins_prices_events_and_modelled_prices(spark, sf001):
    since = date(2020, 1, 1)
    rows = warehouse_jobs.warehouse_sql(spark, sf001, args={"since": since}).collect()
    names = {row.market_id: row.name for row in price_jobs.dim_markets(spark, sf001).collect()}
    prices, modelled = {}, {}
    for row in price_jobs.price_feed_load(spark, sf001).collect():
        usd = row.common_currency_price
        if row.period_date >= since and usd is not None and usd == usd:
            prices.setdefault((row.market_id, row.period_date), []).append(usd)
    events = {(row.market_id, row.period_date): row.event_total for row in event_jobs.market_event_features(spark, sf001).collect()}
    for row in compare_jobs.release_load(spark, sf001).selectExpr("lower(mkt_name) AS name", "last_day(price_date) AS month").collect():
        modelled[row.name, row.month] = modelled.get((row.name, row.month), 0) + 1
    expected = {(names[market], month): (len(values), pytest.approx(sum(values) / len(values)), events.get((market, month), 0), modelled.get((names[market].lower(), month), 0))
                for (market, month), values in prices.items()}
    assert {(row.market, row.period_date): tuple(row)[2:] for row in rows} == expected
    assert any(row.events_nearby for row in rows) and any(row.modelled_prices for row in rows)
    assert spark.sql("SELECT count(*) FROM v_latest_prices").first()[0] > 0
    assert spark.sql("SELECT count(*) FROM v_price_timeseries WHERE moving_avg_12m IS NOT NULL").first()[0] > 0
