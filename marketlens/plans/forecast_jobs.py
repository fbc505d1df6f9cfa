"""Forecast jobs of ``(spark, data_dir)``: availability, fitting, prediction and reporting."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import month_label
from marketlens.functions.labels import format_money
from marketlens.operators import forecast as X
from marketlens.operators import prices as P
from marketlens.operators import timeseries as S
from marketlens.plans import price_jobs, series_jobs
from marketlens.plans import warehouse_store as store
from marketlens.plans.price_jobs import PriceWarehouse
from marketlens.session import new_work_dir

log = logging.getLogger(__name__)

DEFAULT_PERIODS = 8


class ForecastRun:
    """Inputs, stored models and calendars of one forecast run over a data folder.

    ``product`` limits the run to one product. Market series are fitted unless
    ``markets`` is false, and with ``min_months`` only those with enough
    history; the average over all markets always is.
    """

    def __init__(self, spark: SparkSession, data_dir: str, currency: str = "HTG", root: str | None = None, product: str | None = None,
                 markets: bool = True, min_months: int | None = None):
        self.spark = spark
        wh = PriceWarehouse.from_dir(spark, data_dir)
        self.warehouse = wh
        self.currency = currency
        self.markets, self.min_months = markets, min_months
        self.root = root or new_work_dir(spark, "forecast")
        self._use(P.forecast_input(wh.panel, wh.markets, currency, product))
        self._models: DataFrame | None = None

    def _use(self, series: DataFrame) -> None:
        self.series = series
        self.average = X.market_average_series(series)
        self.deduped = S.dedupe_series(series) if self.markets else S.dedupe_series(series).limit(0)
        if self.min_months is not None:
            enough = X.series_availability(series, self.min_months).filter("sufficient").select("product", "market")
            self.deduped = self.deduped.join(enough, ["product", "market"], "left_semi")

    def models(self) -> DataFrame:
        """Fitted models, written once to the model table and read back from it.

        The series are stored first, so the feed is merged once for fits, calendars and names.
        """
        if self._models is None:
            self._use(store.write_snapshot(self.series, store.table_dir(self.root, "series")))
            fitted = X.fit_series_models(X.model_input(self.deduped, self.average))
            self._models = store.write_snapshot(fitted, store.table_dir(self.root, "models"))
        return self._models

    def history(self) -> DataFrame:
        """Dates and prices of every series that is modelled."""
        return X.model_input(self.deduped, self.average)

    def calendar(self, periods: int = DEFAULT_PERIODS) -> DataFrame:
        return X.forecast_calendar(self.history(), periods, X.SERIES_KEY)

    def forecast(self, periods: int = DEFAULT_PERIODS) -> DataFrame:
        return X.predict(self.models(), self.calendar(periods))

    def market_names(self) -> DataFrame:
        return self.series.groupBy("market").agg(F.min("market_name").alias("market_name"))


def _labelled(df: DataFrame, names: DataFrame) -> DataFrame:
    joined = df.join(names, "market", "left")
    return joined.withColumn(
        "market_name", F.when(F.col("is_average"), F.lit(X.AVERAGE_LABEL)).otherwise(F.col("market_name")))


def series_availability(spark, data_dir, min_months: int = 24):
    return X.series_availability(ForecastRun(spark, data_dir).series, min_months)


def market_average_series(spark, data_dir):
    return X.market_average_series(ForecastRun(spark, data_dir).series)


def fit_series_models(spark, data_dir):
    return ForecastRun(spark, data_dir).models()


def forecast_calendar(spark, data_dir, periods: int = DEFAULT_PERIODS):
    return X.forecast_calendar(ForecastRun(spark, data_dir).deduped, periods)


def forecast_series(spark, data_dir, periods: int = DEFAULT_PERIODS):
    return ForecastRun(spark, data_dir).forecast(periods).select(
        *X.SERIES_KEY, "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_components(spark, data_dir):
    return ForecastRun(spark, data_dir).forecast().select(*X.SERIES_KEY, "ds", "trend", "yearly")


def forecast_inner_band(spark, data_dir):
    return X.inner_band(ForecastRun(spark, data_dir).forecast())


def forecast_market_average(spark, data_dir):
    f = ForecastRun(spark, data_dir, markets=False).forecast()
    return f.select("product", F.lit(X.AVERAGE_LABEL).alias("market_name"), "is_average", "ds", "yhat",
                    "yhat_lower", "yhat_upper")


# Currency symbols of the forecast table.
CURRENCY_SYMBOLS = {"HTG": "HTG ", "USD": "$"}


def forecast_table(spark, data_dir, periods: int = DEFAULT_PERIODS, currency: str = "HTG"):
    """Per product, the market-average forecast after its last observed month, as
    display text: month as ``yyyy-MM``, prices with the currency symbol at two
    decimals, labelled with the currency per the product's common unit."""
    run = ForecastRun(spark, data_dir, currency, markets=False)
    wh = run.warehouse
    units = P.common_unit(wh.finite(), wh.units, wh.products)
    ends = run.models().filter("success").select("product", "train_end")
    future = run.forecast(periods).join(ends, "product").filter(F.col("ds") > F.col("train_end"))
    symbol = CURRENCY_SYMBOLS.get(currency, currency + " ")
    return future.join(units, "product", "left").select(
        "product", month_label("ds").alias("month"),
        F.concat(F.lit(currency + "/"), F.coalesce("common_unit", F.lit("kg"))).alias("unit_label"),
        format_money("yhat", symbol).alias("forecast"),
        format_money("yhat_lower", symbol).alias("lower_95"),
        format_money("yhat_upper", symbol).alias("upper_95"))


def forecast_table_usd(spark, data_dir, periods: int = DEFAULT_PERIODS):
    """The forecast table in US dollars."""
    return forecast_table(spark, data_dir, periods, "USD")


def product_forecast(spark, data_dir, product: str = "Rice (Milled)", currency: str = "HTG", periods: int = DEFAULT_PERIODS, min_months: int = 24):
    """History and forecast of one product's markets and of their average; no other product is fitted.

    Markets without a model are logged with the reason.
    """
    run = ForecastRun(spark, data_dir, currency, product=product, min_months=min_months)
    models, forecast = run.models(), run.forecast(periods)
    short = X.series_availability(run.series, min_months).filter("not sufficient").select("market", "reason")
    failed = models.filter("not success").select("market", F.col("error").alias("reason"))
    for row in short.unionAll(failed).toLocalIterator():
        log.warning("%s, market %s: no forecast: %s", product, X.AVERAGE_LABEL if row.market is None else row.market, row.reason)
    known = run.history().select(F.coalesce("market", F.lit(-1)).alias("of"), "is_average", "ds", F.col("y").alias("actual"))
    rows = forecast.withColumn("of", F.coalesce("market", F.lit(-1))).join(known, ["of", "is_average", "ds"], "left")
    return _labelled(rows, run.market_names()).select(
        "market", "is_average", "market_name", "ds", F.col("actual").isNull().alias("is_future"), "actual", "yhat", "yhat_lower", "yhat_upper")


def forecast_backtest(spark, data_dir, horizon: int = DEFAULT_PERIODS, min_months: int = 24):
    """Forecasts of each series' last known months, made without them, with errors and interval coverage."""
    root = new_work_dir(spark, "forecast-backtest")
    return X.backtest(ForecastRun(spark, data_dir).deduped, lambda df: store.write_snapshot(df, f"{root}/{uuid.uuid4().hex}"), horizon, min_months)


def forecast_comparison(spark, data_dir, periods: int = DEFAULT_PERIODS):
    run = ForecastRun(spark, data_dir)
    ends = run.models().filter("success").select(*[F.col(k).alias("_" + k) for k in X.SERIES_KEY], "train_end")
    f = run.forecast(periods)
    key = [F.col(k).eqNullSafe(F.col("_" + k)) for k in X.SERIES_KEY]
    future = f.join(ends, key).filter(F.col("ds") > F.col("train_end")).select(
        *X.SERIES_KEY, "ds", "yhat", "yhat_lower", "yhat_upper")
    return _labelled(future, run.market_names()).select(
        *X.SERIES_KEY, "market_name", "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_model_status(spark, data_dir, min_months: int = 24):
    """Fitted series per product: markets passing the availability gate, and always the average."""
    run = ForecastRun(spark, data_dir, min_months=min_months)
    models = run.models()
    avail = X.series_availability(run.series, min_months)
    passing = avail.filter("sufficient").select("product", "market", "n_observations", "sufficient", "reason")
    markets = models.filter(~F.col("is_average")).join(passing, ["product", "market"]).select(
        "product", "market", "is_average", "success", "n_observations", "sufficient", "reason")
    avg = models.filter("is_average").select(
        "product", "market", "is_average", "success", F.col("n_points").alias("n_observations"),
        F.lit(None).cast("boolean").alias("sufficient"), F.lit(None).cast("string").alias("reason"))
    both = markets.unionByName(avg)
    return _labelled(both, run.market_names()).select(
        "product", "market", "is_average", "market_name", "success", "n_observations", "sufficient", "reason")


# ---------------------------------------------------------------- reference SQL
# Each deduplicated series' dates, then the next eight month-ends after its last date.
FORECAST_CALENDAR_SQL = (
    price_jobs.PRICE_PANEL_SQL + price_jobs.DIMENSIONS_CTES + series_jobs.FORECAST_INPUT_CTE + """
, series AS (SELECT DISTINCT product, market, date AS ds FROM forecast_input),
ends AS (SELECT product, market, max(ds) AS last FROM series GROUP BY 1, 2)
SELECT product, market, ds, false AS is_future FROM series
UNION ALL
SELECT product, market,
       last_day(CAST(date_trunc('month', last) + to_months(CAST(k AS INTEGER)) AS DATE)), true
FROM ends, range(1, 9) AS r(k)
""")
