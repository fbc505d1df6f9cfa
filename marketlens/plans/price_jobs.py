"""Price jobs: each takes ``(spark, data_dir)``, reads the raw tables under
``data_dir`` and returns one result DataFrame.

The warehouse panel is derived from the raw feed inside each job (one keyed
merge); :func:`price_feed_load` additionally writes the warehouse tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import linkage as L
from marketlens.operators import prices as P
from marketlens.operators import timeseries as S
from marketlens.operators import warehouse as W
from marketlens.plans import warehouse_store as store
from marketlens.session import new_work_dir
from marketlens.sources import tables


class PriceWarehouse:
    """The panel and dimensions of one feed, derived lazily with DataFrames."""

    def __init__(self, feed: DataFrame):
        self.feed = feed
        self.panel_full = W.price_panel(feed)
        self.panel = W.panel_view(self.panel_full)
        self.markets = W.dim_markets(feed)
        self.products = W.dim_products(feed)
        self.units = W.dim_units(feed)
        self.sources = W.dim_sources(feed)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "PriceWarehouse":
        return cls(tables.price_feed(spark, data_dir))

    def finite(self) -> DataFrame:
        return P.finite_prices(self.panel)

    def mean_prices(self) -> DataFrame:
        return P.mean_prices(self.finite())


def mean_prices(spark, data_dir):
    return PriceWarehouse.from_dir(spark, data_dir).mean_prices()


def finite_prices(spark, data_dir):
    return PriceWarehouse.from_dir(spark, data_dir).finite()


def common_unit(spark, data_dir):
    wh = PriceWarehouse.from_dir(spark, data_dir)
    return P.common_unit(wh.finite(), wh.units, wh.products)


def market_prices(spark, data_dir, product=None):
    wh = PriceWarehouse.from_dir(spark, data_dir)
    return P.market_prices(wh.panel, wh.markets, product)


def forecast_input(spark, data_dir, currency="HTG", product=None):
    wh = PriceWarehouse.from_dir(spark, data_dir)
    return P.forecast_input(wh.panel, wh.markets, currency, product)


def price_slice(spark, data_dir, start_date=None, end_date=None, markets=None):
    wh = PriceWarehouse.from_dir(spark, data_dir)
    rows = P.market_prices(wh.panel, wh.markets)
    return P.price_slice(rows, start_date, end_date, markets).drop("market")


def price_star(spark, data_dir):
    wh = PriceWarehouse.from_dir(spark, data_dir)
    return P.price_star(wh.panel, wh.markets, wh.products, wh.units)


def observed_markets(spark, data_dir):
    wh = PriceWarehouse.from_dir(spark, data_dir)
    return P.observed_markets(wh.panel, wh.markets)


def latest_prices(spark, data_dir):
    wh = PriceWarehouse.from_dir(spark, data_dir)
    return P.latest_prices(wh.panel, wh.markets)


def price_stats(spark, data_dir):
    wh = PriceWarehouse.from_dir(spark, data_dir)
    return P.price_stats(wh.panel, wh.markets, wh.products)


def feed_profile(spark, data_dir):
    return P.feed_profile(tables.price_feed(spark, data_dir))


def commodity_list(spark, data_dir):
    wh = PriceWarehouse.from_dir(spark, data_dir)
    return P.commodity_list(wh.panel, wh.products)


def catalog_listing(spark, data_dir):
    return P.catalog_listing(tables.price_feed(spark, data_dir))


def convert_units(spark, data_dir):
    return P.convert_units(PriceWarehouse.from_dir(spark, data_dir).panel)


def latest_market_ranking(spark, data_dir, product="Rice (Milled)", markets=None):
    wh = PriceWarehouse.from_dir(spark, data_dir)
    return P.latest_market_ranking(P.market_prices(wh.panel, wh.markets, product), markets)


def approx_median_market_price(spark, data_dir):
    return P.approx_quantiles(PriceWarehouse.from_dir(spark, data_dir).finite())


def pivot_markets(spark, data_dir, product="Rice (Milled)"):
    wh = PriceWarehouse.from_dir(spark, data_dir)
    return P.pivot_markets(P.market_prices(wh.panel, wh.markets, product), product)


def market_integration(spark, data_dir):
    """Which markets' prices move together, per series and pair of markets in a country."""
    return L.market_integration(PriceWarehouse.from_dir(spark, data_dir).panel, tables.market_catalog(spark, data_dir))


def scan_price_feed(spark, data_dir, country_code="XA", start_date=None, end_date=None,
                    product=None, market=None):
    return P.scan_price_feed(tables.price_feed(spark, data_dir), country_code, start_date, end_date,
                             product, market)


def scan_market_catalog(spark, data_dir, country_code="XA"):
    return P.scan_market_catalog(tables.market_catalog(spark, data_dir), country_code)


def dim_markets(spark, data_dir):
    return PriceWarehouse.from_dir(spark, data_dir).markets


def dim_products(spark, data_dir):
    return PriceWarehouse.from_dir(spark, data_dir).products


def dim_units(spark, data_dir):
    return PriceWarehouse.from_dir(spark, data_dir).units


def dim_sources(spark, data_dir):
    return PriceWarehouse.from_dir(spark, data_dir).sources


# ---------------------------------------------------------------- full load

def dimension_snapshots(spark: SparkSession, feed: DataFrame, root: str) -> dict[str, DataFrame]:
    """By folder, each dimension as it is once ``feed`` is loaded: the stored rows and those with new keys."""
    dimensions = {"markets": (W.dim_markets(feed), ["market_id"]), "products": (W.dim_products(feed), ["name", "product_source"]),
                  "units": (W.dim_units(feed), ["name"]), "data_sources": (W.dim_sources(feed), ["org_id"])}
    return {store.table_dir(root, name): W.merge_dimension(store.read_table(spark, root, name), seen, key)
            for name, (seen, key) in dimensions.items()}


def load_price_feed(spark: SparkSession, feed: DataFrame, root: str) -> dict[str, DataFrame]:
    """Load every pull of ``feed`` into the warehouse at ``root``.

    Writes the quarantine, the four dimensions, a new observation snapshot
    and one audit row per pull; returns the written tables read back. What the
    warehouse holds already is kept and merged, so pulls can be loaded together,
    one by one or again with the same result.
    """
    stored = store.read_table(spark, root, "price_observations")
    rejected = store.latest_snapshot(spark, store.table_dir(root, "quarantine"))
    writes = {
        store.table_dir(root, "price_observations"): W.merge_facts(stored, W.staged_facts(feed)),
        store.table_dir(root, "quarantine"): W.quarantine(feed) if rejected is None else rejected.unionByName(W.quarantine(feed)).distinct(),
        **dimension_snapshots(spark, feed, root),
    }
    # The six tables are independent, so their jobs are submitted together:
    # the small dimension jobs run beside the large merge instead of after it.
    out = {path.rpartition("/")[2]: df for path, df in store.write_snapshots(writes).items()}
    log = W.import_log(feed, out["price_observations"], stored).withColumn(
        "error_message", F.lit(None).cast("string"))
    log = log.select(*[f.name for f in store.WAREHOUSE_SCHEMAS["import_log"].fields])
    store.append_rows(log, store.table_dir(root, "import_log"))
    out["import_log"] = store.read_table(spark, root, "import_log")
    return out


def price_feed_load(spark, data_dir):
    root = new_work_dir(spark, "price-warehouse")
    out = load_price_feed(spark, tables.price_feed(spark, data_dir), root)
    return W.panel_view(out["price_observations"])


def reject_invalid_rows(spark, data_dir):
    root = new_work_dir(spark, "price-quarantine")
    q = W.quarantine(tables.price_feed(spark, data_dir))
    stored = store.overwrite_table(q, store.table_dir(root, "quarantine"))
    return stored.select("batch_id", "row_in_batch", "market_id", "product", "period_date", "reason")


def price_revision_history(spark, data_dir):
    """Every version of each survey price as later pulls revised it."""
    versions = W.price_versions(tables.price_feed(spark, data_dir))
    return versions.select("market_id", "product", "product_source", "unit", "period_date", "price_type", "version", "from_batch",
                           "until_batch", *W.VERSIONED_COLUMNS)


def import_log(spark, data_dir):
    root = new_work_dir(spark, "price-warehouse")
    out = load_price_feed(spark, tables.price_feed(spark, data_dir), root)
    return out["import_log"].select(
        "batch_id", "records_fetched", "records_inserted", "records_updated", "records_skipped",
        "errors", "date_range_start", "date_range_end", "status")


def recent_imports(spark, data_dir, n: int = 5):
    from pyspark.sql import Window

    root = new_work_dir(spark, "price-warehouse")
    log = load_price_feed(spark, tables.price_feed(spark, data_dir), root)["import_log"]
    w = Window.orderBy(F.desc("import_date"), F.desc("batch_id"))
    return (
        log.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("rank", "batch_id", "import_date", "records_fetched", "records_inserted",
                "records_updated", "status")
    )


# ---------------------------------------------------------------- incremental

INCREMENTAL_START = "2005-01-01"


def incremental_price_sync(spark: SparkSession, feed: DataFrame, root: str, as_of="2025-07-31",
                           start: str = INCREMENTAL_START) -> DataFrame:
    """Load pulls one by one, each only for periods after the stored high-water mark.

    Pull ids come from the feed in ascending order. The high-water mark is the
    greatest period stored before the pull: read once from the stored table
    when the run starts, then advanced by each pull. A pull loads its valid rows
    dated after the mark (from ``start`` on an empty store) through ``as_of``.

    Because every loaded period lies after all stored periods, a pull can only
    add keys, never revise stored ones; so each pull writes just its own merged
    rows as a new part directory instead of rewriting the table, and its cost
    follows the pull, not the store. The pull's audit row, appended after its
    part, commits it; empty pulls get an audit row and an empty part too. A pull already logged
    as a success is skipped, so a restarted run resumes where it stopped and a
    re-run changes nothing.
    """
    as_of_d = store.as_date(as_of)
    start_d = store.as_date(start)
    obs_dir = store.table_dir(root, "price_observations")
    log_dir = store.table_dir(root, "import_log")
    log_schema = store.WAREHOUSE_SCHEMAS["import_log"]
    pull_ids = [r[0] for r in feed.select("batch_id").distinct().orderBy("batch_id").collect()]
    done = store.successful_pulls(spark, root)
    hwm = store.read_table(spark, root, "price_observations").select(F.max("period_date")).first()[0]
    one_day = datetime(2000, 1, 2) - datetime(2000, 1, 1)
    for b in pull_ids:
        if b in done:
            continue
        lo = start_d if hwm is None else hwm + one_day
        pull = feed.filter(F.col("batch_id") == b)
        in_window = (F.col("period_date") >= F.lit(lo)) & (F.col("period_date") <= F.lit(as_of_d))
        rejected = W.rejection_reason().isNotNull()
        # The audit counts are observed while the part is written: one pass over the pull.
        pull_stats, part_stats = Observation(f"pull-{b}"), Observation(f"part-{b}")
        watched = pull.observe(
            pull_stats,
            F.count_if(in_window).alias("fetched"),
            F.count_if(in_window & rejected).alias("errors"),
            F.max(F.when(in_window & ~rejected, F.col("period_date"))).alias("top"),
            F.max("fetched_at").alias("fetched_at"),
        )
        merged = W.merge_facts(None, W.staged_facts(watched.filter(in_window)))
        store.write_part(merged.observe(part_stats, F.count(F.lit(1)).alias("rows")), obs_dir, store.pull_label(b))
        stats = pull_stats.get
        fetched, errors = int(stats["fetched"]), int(stats["errors"])
        inserted = int(part_stats.get["rows"])
        if stats["top"] is not None:
            hwm = stats["top"] if hwm is None else max(hwm, stats["top"])
        row = (b, stats["fetched_at"], fetched, inserted, fetched - errors - inserted, 0, errors,
               lo, as_of_d, "success", None)
        store.append_rows(spark.createDataFrame([row], log_schema), log_dir)
        done.add(b)
    return store.read_table(spark, root, "price_observations")


def price_incremental_sync(spark, data_dir, as_of="2025-07-31"):
    root = new_work_dir(spark, "price-incremental")
    panel = incremental_price_sync(spark, tables.price_feed(spark, data_dir), root, as_of)
    return panel.select("market_id", "product", "product_source", "unit", "period_date", "price_type",
                        "value", "common_unit_price", "common_currency_price", "api_modified_at")


def freshness_status(spark, data_dir, as_of="2025-07-31 12:00:00", next_release_days: int = 111,
                     fresh_days: int = 80, retry_hours: int = 24):
    """Per product, whether refreshing the feed is worthwhile.

    refresh when there is no data; futile when the newest period is under
    ``fresh_days`` old, or the last successful pull is under ``retry_hours``
    old; refresh otherwise. The next release is expected ``next_release_days``
    after the newest period.
    """
    wh = PriceWarehouse.from_dir(spark, data_dir)
    as_of_ts = F.lit(as_of).cast("timestamp")
    latest = wh.panel.groupBy("product").agg(F.max("period_date").alias("latest"))
    last_success = wh.feed.select(F.max("fetched_at")).scalar()
    names = wh.products.select(F.col("name").alias("product")).distinct()
    age_s = F.unix_seconds(as_of_ts) - F.unix_seconds(F.col("latest").cast("timestamp"))
    since_s = F.unix_seconds(as_of_ts) - F.unix_seconds(last_success)
    status = (
        F.when(F.col("latest").isNull(), "refresh")
        .when(age_s < fresh_days * 86400, "futile")
        .when(since_s < retry_hours * 3600, "futile")
        .otherwise("refresh")
    )
    return names.join(latest, "product", "left").select(
        "product", "latest", F.date_add("latest", next_release_days).alias("next_expected"),
        status.alias("status"))


# ---------------------------------------------------------------- init and SQL

def register_warehouse(spark: SparkSession, root: str) -> list[str]:
    """Register every warehouse table (newest snapshot, or empty and typed) and both views."""
    names = []
    for name in store.WAREHOUSE_SCHEMAS:
        store.read_table(spark, root, name).createOrReplaceTempView(name)
        names.append(name)
    panel, markets = spark.table("price_observations"), spark.table("markets")
    P.latest_prices(panel, markets).createOrReplaceTempView("v_latest_prices")
    S.price_timeseries(panel).createOrReplaceTempView("v_price_timeseries")
    return names + ["v_latest_prices", "v_price_timeseries"]


def init_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create each table as an empty typed snapshot when absent, then register tables and views."""
    for name, schema in store.WAREHOUSE_SCHEMAS.items():
        d = store.table_dir(root, name)
        if name == "import_log":
            if not store.path_exists(spark, d):
                store.append_rows(store.empty_table(spark, name), d)
        elif not store.snapshot_versions(spark, d):
            store.write_snapshot(store.empty_table(spark, name), d)
    names = register_warehouse(spark, root)
    rows = [(n, "view" if n.startswith("v_") else "table",
             store.table_dir(root, n) if not n.startswith("v_") else None) for n in names]
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("kind", T.StringType()),
                           T.StructField("path", T.StringType())])
    return spark.createDataFrame(rows, schema)


def warehouse_init(spark, data_dir):
    return init_warehouse(spark, new_work_dir(spark, "price-warehouse"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables (registered as views under their own names)
# stating what the price queries return; the tests compare each job with it.

PRICE_PANEL_SQL = """
WITH valid AS (
    SELECT * FROM price_feed WHERE product_source IS NOT NULL AND price_type IS NOT NULL
),
last_arrival AS (
    SELECT *, row_number() OVER (
        PARTITION BY market_id, product, product_source, unit, period_date, price_type
        ORDER BY batch_id DESC, row_in_batch DESC, value DESC NULLS LAST, exchange_rate DESC NULLS LAST,
                 common_unit_price DESC NULLS LAST, common_currency_price DESC NULLS LAST,
                 collection_status DESC NULLS LAST) AS rn
    FROM valid
),
panel AS (
    SELECT market_id, product, product_source, unit, period_date, price_type, value, exchange_rate,
           common_unit_price, common_currency_price
    FROM last_arrival WHERE rn = 1
),
first_market AS (
    SELECT market_id, market AS name, admin_1, row_number() OVER (
        PARTITION BY market_id ORDER BY batch_id, row_in_batch, fnid DESC NULLS LAST, market DESC NULLS LAST,
                 admin_1 DESC NULLS LAST, admin_2 DESC NULLS LAST, country_code DESC NULLS LAST,
                 latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
    FROM valid
),
markets AS (SELECT market_id, name, admin_1 FROM first_market WHERE rn = 1),
finite AS (
    SELECT * FROM panel WHERE isfinite(common_unit_price) AND isfinite(common_currency_price)
)
"""

MEAN_PRICES_CTE = """
, mean AS (
    SELECT product, period_date,
           avg(common_unit_price) AS mean_price_htg, avg(common_currency_price) AS mean_price_usd,
           min(common_unit_price) AS min_price_htg, max(common_unit_price) AS max_price_htg,
           min(common_currency_price) AS min_price_usd, max(common_currency_price) AS max_price_usd,
           count(DISTINCT market_id) AS num_markets
    FROM finite GROUP BY product, period_date
)
"""

MEAN_PRICES_SQL = PRICE_PANEL_SQL + MEAN_PRICES_CTE + "SELECT * FROM mean"

FINITE_PRICES_SQL = PRICE_PANEL_SQL + """
SELECT market_id, product, product_source, unit, period_date, price_type, common_unit_price,
       common_currency_price
FROM finite
"""

OBSERVED_MARKETS_SQL = PRICE_PANEL_SQL + """
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS rank, name AS market
FROM (SELECT DISTINCT m.name FROM markets m WHERE m.market_id IN (SELECT market_id FROM panel))
"""

PRICE_STATS_SQL = PRICE_PANEL_SQL + """
SELECT (SELECT count(*) FROM panel) AS total_observations,
       (SELECT count(*) FROM markets) AS total_markets,
       (SELECT count(*) FROM (SELECT DISTINCT product, product_source FROM valid)) AS total_products,
       (SELECT min(period_date) FROM panel) AS date_min,
       (SELECT max(period_date) FROM panel) AS date_max
"""

LATEST_PRICES_SQL = PRICE_PANEL_SQL + """
SELECT p.market_id, m.name AS market, m.admin_1 AS department, p.product, p.product_source, p.unit,
       p.price_type, p.period_date, p.value AS price_htg, p.common_currency_price AS price_usd, p.exchange_rate
FROM panel p JOIN markets m USING (market_id)
WHERE p.period_date = (SELECT max(period_date) FROM panel)
"""

FEED_PROFILE_SQL = """
SELECT CASE WHEN grouping(product) = 0 THEN 'product' WHEN grouping(market) = 0 THEN 'market' ELSE 'all' END
           AS level,
       CASE WHEN grouping(product) = 0 THEN product WHEN grouping(market) = 0 THEN market END AS name,
       count(*) AS rows, count(DISTINCT product) AS distinct_products, count(DISTINCT market) AS distinct_markets,
       min(period_date) AS date_min, max(period_date) AS date_max
FROM price_feed GROUP BY GROUPING SETS ((product), (market), ())
"""

COMMODITY_LIST_SQL = PRICE_PANEL_SQL + """
SELECT CAST(row_number() OVER (
           ORDER BY product IN ('Charcoal', 'Diesel', 'Gasoline', 'Kerosene'), product) AS INTEGER) AS rank,
       product
FROM (SELECT DISTINCT product FROM panel)
"""

# First-seen dimension rows over valid feed rows: earliest arrival, and among
# rows sharing one arrival position the greatest attributes.
DIMENSIONS_CTES = """
, dim_market_rows AS (
    SELECT market_id, fnid, market AS name, admin_1, admin_2, country_code, latitude, longitude,
           row_number() OVER (
               PARTITION BY market_id ORDER BY batch_id, row_in_batch, fnid DESC NULLS LAST, market DESC NULLS LAST,
               admin_1 DESC NULLS LAST, admin_2 DESC NULLS LAST, country_code DESC NULLS LAST,
               latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
    FROM valid
),
dim_product_rows AS (
    SELECT product AS name, product_source, cpcv2, cpcv2_description, is_staple_food,
           row_number() OVER (
               PARTITION BY product, product_source ORDER BY batch_id, row_in_batch, cpcv2 DESC NULLS LAST,
               cpcv2_description DESC NULLS LAST, is_staple_food DESC NULLS LAST) AS rn
    FROM valid
),
dim_unit_rows AS (
    SELECT unit AS name, unit_type, common_unit,
           row_number() OVER (
               PARTITION BY unit ORDER BY batch_id, row_in_batch, unit_type DESC NULLS LAST,
               common_unit DESC NULLS LAST) AS rn
    FROM valid
),
dim_source_rows AS (
    SELECT datasourceorganization AS org_id, source_organization AS name, source_document AS document_name,
           row_number() OVER (
               PARTITION BY datasourceorganization ORDER BY batch_id, row_in_batch,
               source_organization DESC NULLS LAST, source_document DESC NULLS LAST) AS rn
    FROM valid WHERE datasourceorganization IS NOT NULL
),
dim_markets AS (SELECT * EXCLUDE (rn) FROM dim_market_rows WHERE rn = 1),
dim_products AS (SELECT * EXCLUDE (rn) FROM dim_product_rows WHERE rn = 1),
dim_units AS (SELECT * EXCLUDE (rn), NULL::DOUBLE AS conversion_factor FROM dim_unit_rows WHERE rn = 1),
dim_sources AS (SELECT * EXCLUDE (rn) FROM dim_source_rows WHERE rn = 1)
"""

DIM_MARKETS_SQL = PRICE_PANEL_SQL + DIMENSIONS_CTES + "SELECT * FROM dim_markets"
DIM_PRODUCTS_SQL = PRICE_PANEL_SQL + DIMENSIONS_CTES + "SELECT * FROM dim_products"
DIM_UNITS_SQL = PRICE_PANEL_SQL + DIMENSIONS_CTES + "SELECT * FROM dim_units"
DIM_SOURCES_SQL = PRICE_PANEL_SQL + DIMENSIONS_CTES + "SELECT * FROM dim_sources"

PRICE_STAR_SQL = PRICE_PANEL_SQL + DIMENSIONS_CTES + """
SELECT p.market_id, m.name AS market, m.admin_1, p.product, p.product_source, p.unit, u.common_unit,
       p.price_type, p.period_date, p.value, p.common_unit_price, p.common_currency_price
FROM panel p
JOIN dim_markets m ON p.market_id = m.market_id
JOIN dim_products d ON p.product = d.name AND p.product_source = d.product_source
JOIN dim_units u ON p.unit = u.name
"""

MARKET_PRICES_SQL = PRICE_PANEL_SQL + DIMENSIONS_CTES + """
SELECT p.product, p.market_id, m.name AS market, p.product_source, p.unit, p.price_type, p.period_date,
       p.common_unit_price AS price_htg, p.common_currency_price AS price_usd
FROM panel p JOIN dim_markets m ON p.market_id = m.market_id
WHERE isfinite(p.common_unit_price)
"""

# Ties between units go to the unit that sorts first.
COMMON_UNIT_SQL = PRICE_PANEL_SQL + DIMENSIONS_CTES + """
, unit_counts AS (
    SELECT f.product, u.common_unit, count(*) AS n
    FROM finite f JOIN dim_units u ON f.unit = u.name
    WHERE u.common_unit IS NOT NULL
    GROUP BY 1, 2
),
best AS (
    SELECT product, common_unit,
           row_number() OVER (PARTITION BY product ORDER BY n DESC, common_unit) AS rn
    FROM unit_counts
)
SELECT n.product, COALESCE(b.common_unit, 'kg') AS common_unit
FROM (SELECT DISTINCT name AS product FROM dim_products) n
LEFT JOIN best b ON b.product = n.product AND b.rn = 1
"""

# The loaded panel with every column: revised measures from the latest
# arrival, other columns from the first; ties at one arrival position go to
# the greatest values. Times with an offset are converted to UTC.
LOADED_PANEL_CTES = """
, load_valid AS (
    SELECT *,
           CASE WHEN NOT regexp_matches(modified, '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}') THEN NULL
                WHEN regexp_matches(modified, '([+-]\\d{2}:?\\d{2}|Z)$')
                THEN timezone('UTC', TRY_CAST(modified AS TIMESTAMPTZ))
                ELSE TRY_CAST(modified AS TIMESTAMP) END AS api_modified_at
    FROM valid
),
load_latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY market_id, product, product_source, unit, period_date, price_type
        ORDER BY batch_id DESC, row_in_batch DESC, value DESC NULLS LAST, exchange_rate DESC NULLS LAST,
                 common_unit_price DESC NULLS LAST, common_currency_price DESC NULLS LAST,
                 collection_status DESC NULLS LAST, api_modified_at DESC NULLS LAST) AS rn
    FROM load_valid
),
load_earliest AS (
    SELECT *, row_number() OVER (
        PARTITION BY market_id, product, product_source, unit, period_date, price_type
        ORDER BY batch_id, row_in_batch, start_date DESC NULLS LAST, currency DESC NULLS LAST,
                 dataseries DESC NULLS LAST, datasourceorganization DESC NULLS LAST) AS rn
    FROM load_valid
),
loaded AS (
    SELECT l.market_id, l.product, l.product_source, l.unit, l.period_date, l.price_type, e.start_date,
           e.currency, l.value, l.exchange_rate, l.common_unit_price, l.common_currency_price,
           l.collection_status, l.api_modified_at, e.dataseries
    FROM load_latest l JOIN load_earliest e
      ON l.market_id = e.market_id AND l.product = e.product AND l.product_source = e.product_source
     AND l.unit = e.unit AND l.period_date = e.period_date AND l.price_type = e.price_type
    WHERE l.rn = 1 AND e.rn = 1
)
"""

PRICE_FEED_LOAD_SQL = PRICE_PANEL_SQL + LOADED_PANEL_CTES + "SELECT * FROM loaded"

SCAN_MARKET_CATALOG_SQL = """
SELECT market_id, fnid, name, admin_1, admin_2, latitude, longitude FROM market_catalog WHERE country_code = 'XA'
"""

# Rejected rows once per arrival position; exact repeats collapse.
REJECT_INVALID_ROWS_SQL = """
SELECT batch_id, row_in_batch, market_id, product, period_date,
       CASE WHEN product_source IS NULL THEN 'null_product_source' ELSE 'null_price_type' END AS reason
FROM (SELECT DISTINCT * FROM price_feed) WHERE product_source IS NULL OR price_type IS NULL
"""

CATALOG_LISTING_SQL = """
WITH items AS (
    SELECT DISTINCT 'product' AS kind, product AS name, NULL::VARCHAR AS department FROM price_feed
    UNION ALL
    SELECT DISTINCT 'market', market, admin_1 FROM price_feed
)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY name, department NULLS FIRST) AS INTEGER) AS rank,
       name, department
FROM items
"""

# Audit rows of a full load: a key is inserted by the pull of its first valid arrival.
AUDIT_CTES = """
, first_pull AS (
    SELECT min(batch_id) AS batch_id
    FROM valid GROUP BY market_id, product, product_source, unit, period_date, price_type
),
inserted AS (SELECT batch_id, count(*) AS n FROM first_pull GROUP BY 1),
pulls AS (
    SELECT batch_id, timezone('UTC', max(fetched_at)) AS import_date, count(*) AS fetched,
           count(*) FILTER (WHERE product_source IS NULL OR price_type IS NULL) AS errors,
           min(period_date) AS date_range_start, max(period_date) AS date_range_end
    FROM price_feed GROUP BY 1
),
audit AS (
    SELECT p.batch_id, p.import_date, CAST(p.fetched AS BIGINT) AS records_fetched,
           CAST(COALESCE(i.n, 0) AS BIGINT) AS records_inserted,
           CAST(p.fetched - p.errors - COALESCE(i.n, 0) AS BIGINT) AS records_updated,
           CAST(0 AS BIGINT) AS records_skipped, CAST(p.errors AS BIGINT) AS errors,
           p.date_range_start, p.date_range_end, 'success' AS status
    FROM pulls p LEFT JOIN inserted i ON p.batch_id = i.batch_id
)
"""

IMPORT_LOG_SQL = PRICE_PANEL_SQL + AUDIT_CTES + """
SELECT batch_id, records_fetched, records_inserted, records_updated, records_skipped, errors,
       date_range_start, date_range_end, status
FROM audit
"""

RECENT_IMPORTS_SQL = PRICE_PANEL_SQL + AUDIT_CTES + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY import_date DESC, batch_id DESC) AS INTEGER) AS rank, batch_id,
           import_date, records_fetched, records_inserted, records_updated, status
    FROM audit)
WHERE rank <= 5
"""

SCAN_PRICE_FEED_SQL = """
SELECT market_id, market, product, product_source, unit, period_date, price_type, value, common_unit_price,
       batch_id, row_in_batch
FROM price_feed WHERE country_code = 'XA'
"""

# Native unit sizes in kg or L, as in UNIT_FACTORS.
CONVERT_UNITS_SQL = PRICE_PANEL_SQL + """
, factors AS (
    SELECT unit, CAST(factor AS DOUBLE) AS factor
    FROM (VALUES ('6_lb', 2.72155), ('lb', 0.45359237), ('kg', 1.0), ('100_kg', 100.0),
                 ('gal', 3.785412), ('L', 1.0), ('350_ml', 0.35)) AS t(unit, factor)
)
SELECT p.market_id, p.product, p.product_source, p.unit, p.price_type, p.period_date,
       p.value / f.factor AS price_per_common, p.value / f.factor * p.exchange_rate AS usd_per_common
FROM panel p LEFT JOIN factors f ON p.unit = f.unit
"""

# Pull by pull from an empty store through 2025-07-31. The mark before a pull
# only grows, so it equals the greatest loadable period of all earlier pulls.
PRICE_INCREMENTAL_SYNC_SQL = """
WITH valid AS (SELECT * FROM price_feed WHERE product_source IS NOT NULL AND price_type IS NOT NULL),
pulls AS (
    SELECT batch_id,
           max(CASE WHEN product_source IS NOT NULL AND price_type IS NOT NULL
                     AND period_date BETWEEN DATE '2005-01-01' AND DATE '2025-07-31' THEN period_date END) AS top
    FROM price_feed GROUP BY batch_id
),
marks AS (
    SELECT batch_id, max(top) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hwm
    FROM pulls
),
loaded_rows AS (
    SELECT v.*,
           CASE WHEN NOT regexp_matches(modified, '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}') THEN NULL
                WHEN regexp_matches(modified, '([+-]\\d{2}:?\\d{2}|Z)$')
                THEN timezone('UTC', TRY_CAST(modified AS TIMESTAMPTZ))
                ELSE TRY_CAST(modified AS TIMESTAMP) END AS api_modified_at
    FROM valid v JOIN marks m ON v.batch_id = m.batch_id
    WHERE v.period_date >= COALESCE(CAST(m.hwm + INTERVAL 1 DAY AS DATE), DATE '2005-01-01')
      AND v.period_date <= DATE '2025-07-31'
),
latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY market_id, product, product_source, unit, period_date, price_type
        ORDER BY batch_id DESC, row_in_batch DESC, value DESC NULLS LAST, exchange_rate DESC NULLS LAST,
                 common_unit_price DESC NULLS LAST, common_currency_price DESC NULLS LAST,
                 collection_status DESC NULLS LAST, api_modified_at DESC NULLS LAST) AS rn
    FROM loaded_rows
)
SELECT market_id, product, product_source, unit, period_date, price_type, value, common_unit_price,
       common_currency_price, api_modified_at
FROM latest WHERE rn = 1
"""

FRESHNESS_STATUS_SQL = PRICE_PANEL_SQL + DIMENSIONS_CTES + """
, latest AS (SELECT product, max(period_date) AS latest FROM panel GROUP BY product),
names AS (SELECT DISTINCT name AS product FROM dim_products),
pulled AS (SELECT timezone('UTC', max(fetched_at)) AS last_success FROM price_feed)
SELECT n.product, l.latest, CAST(l.latest + INTERVAL 111 DAY AS DATE) AS next_expected,
       CASE WHEN l.latest IS NULL THEN 'refresh'
            WHEN TIMESTAMP '2025-07-31 12:00:00' - CAST(l.latest AS TIMESTAMP) < INTERVAL 80 DAY THEN 'futile'
            WHEN TIMESTAMP '2025-07-31 12:00:00' - (SELECT last_success FROM pulled) < INTERVAL 24 HOUR
                THEN 'futile'
            ELSE 'refresh' END AS status
FROM names n LEFT JOIN latest l ON n.product = l.product
"""

LATEST_MARKET_RANKING_SQL = PRICE_PANEL_SQL + DIMENSIONS_CTES + """
, rice AS (
    SELECT p.market_id, m.name AS market, p.product_source, p.unit, p.price_type, p.period_date,
           p.common_unit_price AS price_htg, p.common_currency_price AS price_usd
    FROM panel p JOIN dim_markets m ON p.market_id = m.market_id
    WHERE p.product = 'Rice (Milled)' AND isfinite(p.common_unit_price)
)
SELECT CAST(row_number() OVER (ORDER BY price_htg DESC, market_id, unit, product_source, price_type) AS INTEGER)
           AS rank, *
FROM rice WHERE period_date = (SELECT max(period_date) FROM rice)
"""

PRICE_SLICE_SQL = PRICE_PANEL_SQL + """
SELECT product, market_id, product_source, unit, price_type, period_date,
       common_unit_price AS price_htg, common_currency_price AS price_usd
FROM panel WHERE isfinite(common_unit_price) AND market_id IN (SELECT market_id FROM valid)
"""

FORECAST_INPUT_SQL = PRICE_PANEL_SQL + DIMENSIONS_CTES + """
SELECT p.product, p.period_date AS date, p.market_id AS market, m.name AS market_name, p.product_source,
       p.unit, p.price_type, p.common_unit_price AS price
FROM panel p JOIN dim_markets m ON p.market_id = m.market_id
WHERE isfinite(p.common_unit_price)
"""
