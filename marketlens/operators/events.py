"""Conflict events: page flattening, cleaning, upsert, classification and exposure.

Events arrive as pages of a paged feed; each pull re-sends a window of recent
events, some corrected. The event table keeps one row per ``event_id_cnty``
holding the attributes of its latest arrival, ordered by
(pull_id, page, position in the page).

Exposure of a market is counted over events within a great-circle radius.
Instead of a cross join, every event gets one grid cell and every market is
expanded to the cells its circle touches; an equi-join on the cell followed
by the exact distance filter finds every pair exactly once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    EARTH_RADIUS_KM,
    fatalities_count,
    haversine_km,
    is_protest_or_blockade,
    is_violent,
    month_end,
    parse_iso_date,
    parse_number,
)
from marketlens.sources.tables import RAW_EVENT_FIELDS

EVENT_COLUMNS = [
    "event_id_cnty", "event_date", "event_type", "sub_event_type", "admin1", "admin2",
    "latitude", "longitude", "fatalities",
]

MEASURES = ["violent_events", "fatalities", "protest_blockade", "event_total"]

DEFAULT_RADIUS_KM = 25.0
DEFAULT_CELL_DEG = 0.25


def failed_pulls(pages: DataFrame) -> DataFrame:
    """Pulls holding a page whose ``success`` is false, with that page's error text."""
    return pages.filter(~F.col("success")).groupBy("pull_id").agg(
        F.min("page").alias("page"), F.min_by("error", F.col("page")).alias("error"))


def loadable_pages(pages: DataFrame) -> DataFrame:
    """Pages of pulls in which every page succeeded.

    What is broadcast is one number for each failed pull, however many events
    the pages hold; otherwise all pages would be shuffled to find them.
    """
    return pages.join(F.broadcast(failed_pulls(pages).select("pull_id")), "pull_id", "left_anti")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per element of ``data``: pull_id, page, 1-based position and the raw text fields."""
    exploded = pages.select("pull_id", "page", F.posexplode("data").alias("pos", "e"))
    return exploded.select(
        "pull_id", "page", (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col("e")[f].alias(f) for f in RAW_EVENT_FIELDS],
    )


def scan_event_pages(pages: DataFrame, start_date="2018-01-01", end_date="2025-06-30") -> DataFrame:
    """Raw event records of loadable pulls whose ``yyyy-MM-dd`` date lies within the inclusive bounds."""
    raw = flatten_pages(loadable_pages(pages))
    d = parse_iso_date("event_date")
    return raw.filter(d.between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")))


def loadable_events(raw: DataFrame) -> DataFrame:
    """Typed event records as the event table takes them: those with an id and a valid date."""
    typed = raw.select(
        "pull_id", "page", "position",
        "event_id_cnty",
        parse_iso_date("event_date").alias("event_date"),
        "event_type", "sub_event_type", "admin1", "admin2",
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
        fatalities_count("fatalities").alias("fatalities"),
    )
    return typed.filter(F.col("event_id_cnty").isNotNull() & F.col("event_date").isNotNull())


def normalize_events(raw: DataFrame) -> DataFrame:
    """Typed, cleaned event records; rows with a null or empty id or without a valid date are dropped."""
    return loadable_events(raw).filter(F.col("event_id_cnty") != "")


def audit_pulls(pages: DataFrame) -> DataFrame:
    """One row per pull: its status, counts, dates and error, as if pulls were loaded in order.

    A pull with a failed page loads nothing and has the error of its first such
    page. Inserted are the events that no earlier loaded pull brought, errors
    the records that the event table doesn't take.
    """
    failed = ~F.col("success")
    pulls = pages.groupBy("pull_id").agg(
        F.bool_or(failed).alias("failed"), F.min_by("error", F.when(failed, F.struct("page", "page_id"))).alias("error_message"))
    raw = flatten_pages(loadable_pages(pages))
    fetched = raw.groupBy("pull_id").agg(F.count("*").alias("fetched"))
    loaded = loadable_events(raw)
    dates = loaded.groupBy("pull_id").agg(F.count("*").alias("loaded"), F.min("event_date").alias("start"), F.max("event_date").alias("end"))
    new = loaded.groupBy("event_id_cnty").agg(F.min("pull_id").alias("pull_id")).groupBy("pull_id").agg(F.count("*").alias("inserted"))
    rows = pulls.join(fetched, "pull_id", "left").join(dates, "pull_id", "left").join(new, "pull_id", "left").fillna(0, ["fetched", "loaded", "inserted"])
    return rows.select(
        F.lit("event").alias("feed"), "pull_id", F.when(F.col("failed"), "failed").otherwise("success").alias("status"),
        F.col("fetched").alias("records_fetched"), F.col("inserted").alias("records_inserted"), (F.col("loaded") - F.col("inserted")).alias("records_updated"),
        (F.col("fetched") - F.col("loaded")).alias("errors"), F.col("start").alias("date_range_start"), F.col("end").alias("date_range_end"),
        F.when(F.col("failed"), F.col("error_message")).alias("error_message"))


def merge_events(stored: DataFrame | None, staged: DataFrame) -> DataFrame:
    """Upsert cleaned events by ``event_id_cnty``: the latest arrival replaces every attribute.

    Arrival is the explicit order (pull_id, page, position), which the stored
    table keeps for each event, so the result does not depend on the order in
    which batches are merged. One aggregation with a map-side partial step.
    """
    attrs = F.struct(*[F.col(c) for c in EVENT_COLUMNS[1:]])
    order = F.struct(F.col("pull_id"), F.col("page"), F.col("position"))
    rows = staged.select("event_id_cnty", attrs.alias("a"), order.alias("o"))
    if stored is not None:
        rows = stored.select("event_id_cnty", attrs.alias("a"), order.alias("o")).unionByName(rows)
    # Rows sharing one arrival position resolve to the greatest attributes.
    merged = rows.groupBy("event_id_cnty").agg(F.max(F.struct("o", "a")).alias("w"))
    return merged.select(
        "event_id_cnty", *[F.col("w")["a"][c].alias(c) for c in EVENT_COLUMNS[1:]],
        *[F.col("w")["o"][c].alias(c) for c in ("pull_id", "page", "position")])


def load_events(pages: DataFrame) -> DataFrame:
    """The event table after loading every loadable pull at once."""
    return merge_events(None, loadable_events(flatten_pages(loadable_pages(pages))))


def classify_events(events: DataFrame) -> DataFrame:
    return events.select(
        "event_id_cnty", "event_date",
        is_violent("event_type").alias("violent"),
        is_protest_or_blockade("event_type", "sub_event_type").alias("protest_blockade"),
    )


def _measures(violent, protest, fatalities) -> list:
    return [
        F.count_if(violent).cast("long").alias("violent_events"),
        F.coalesce(F.sum(fatalities), F.lit(0)).cast("long").alias("fatalities"),
        F.count_if(protest).cast("long").alias("protest_blockade"),
        F.count(F.lit(1)).cast("long").alias("event_total"),
    ]


def national_features(events: DataFrame) -> DataFrame:
    """Monthly national counts over all events, with or without coordinates."""
    return events.groupBy(month_end("event_date").alias("period_date")).agg(
        *_measures(is_violent("event_type"), is_protest_or_blockade("event_type", "sub_event_type"),
                   F.col("fatalities")))


# ------------------------------------------------------------ radius join

def _n_lon_cells(cell_deg: float) -> int:
    return int(math.ceil(360.0 / cell_deg))


def event_cells(events: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Events with coordinates, each tagged with the one grid cell holding it."""
    n_lon = _n_lon_cells(cell_deg)
    return events.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "*",
        F.floor(F.col("latitude") / cell_deg).cast("int").alias("lat_cell"),
        F.pmod(F.floor((F.col("longitude") + 180.0) / cell_deg).cast("int"), F.lit(n_lon)).alias("lon_cell"),
    )


def market_cells(markets: DataFrame, radius_km: float, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Markets with coordinates expanded to every cell their circle of ``radius_km`` touches.

    Latitude extent is the angular radius; longitude half-width at latitude
    phi is asin(sin d / cos phi). Circles reaching a pole take the whole ring
    of longitudes, and cells wrap at the 180 degree meridian.
    """
    n_lon = _n_lon_cells(cell_deg)
    d = radius_km / EARTH_RADIUS_KM
    d_deg = math.degrees(d)
    eps = 1e-6
    lat = F.col("latitude")
    lon0 = F.col("longitude") + 180.0
    ratio = F.lit(math.sin(d)) / F.cos(F.radians(lat))
    polar = (F.abs(lat) + d_deg >= 90.0) | (ratio >= 1.0)
    w_deg = F.degrees(F.asin(F.least(F.abs(ratio), F.lit(1.0))))
    lat_lo = F.floor((lat - d_deg - eps) / cell_deg).cast("int")
    lat_hi = F.floor((lat + d_deg + eps) / cell_deg).cast("int")
    lon_lo = F.floor((lon0 - w_deg - eps) / cell_deg).cast("int")
    lon_hi = F.floor((lon0 + w_deg + eps) / cell_deg).cast("int")
    ring = polar | (lon_hi - lon_lo + 1 >= n_lon)
    lon_cells = F.when(ring, F.sequence(F.lit(0), F.lit(n_lon - 1))).otherwise(
        F.array_distinct(F.transform(F.sequence(lon_lo, lon_hi), lambda x: F.pmod(x, F.lit(n_lon)))))
    located = markets.filter(lat.isNotNull() & F.col("longitude").isNotNull()).select(
        "market_id", F.col("latitude").alias("m_lat"), F.col("longitude").alias("m_lon"),
        F.sequence(lat_lo, lat_hi).alias("lat_cells"), lon_cells.alias("lon_cells"))
    return located.select(
        "market_id", "m_lat", "m_lon",
        F.explode("lat_cells").alias("lat_cell"), "lon_cells",
    ).select("market_id", "m_lat", "m_lon", "lat_cell", F.explode("lon_cells").alias("lon_cell"))


def events_near_markets(events: DataFrame, markets: DataFrame, radius_km: float = DEFAULT_RADIUS_KM,
                        cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Every (market, event) pair within ``radius_km``, with the distance.

    An equi-join on the grid cell. Spark broadcasts the market cells when their
    measured size allows it; otherwise both sides are shuffled, and adaptive
    execution splits the cell of an area that holds a large share of events.
    """
    cells = market_cells(markets, radius_km, cell_deg)
    joined = event_cells(events, cell_deg).join(cells, ["lat_cell", "lon_cell"])
    dist = haversine_km("m_lat", "m_lon", "latitude", "longitude")
    return joined.withColumn("distance_km", dist).filter(F.col("distance_km") <= F.lit(radius_km))


def market_features(pairs: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Monthly counts per market over its nearby events; months without events have no row."""
    return pairs.groupBy("market_id", month_end("event_date").alias("period_date")).agg(
        *_measures(is_violent("event_type"), is_protest_or_blockade("event_type", "sub_event_type"),
                   F.col("fatalities"))
    ).select("market_id", "period_date", F.lit(float(radius_km)).alias("radius_km"), *MEASURES)


def country_features(pairs: DataFrame, markets: DataFrame) -> DataFrame:
    """Monthly counts per country over the events near its markets, each event once however many markets are near."""
    countries = markets.select("market_id", "country_code")
    near = pairs.join(countries, "market_id").dropDuplicates(["country_code", "event_id_cnty"])
    return near.groupBy("country_code", month_end("event_date").alias("period_date")).agg(
        *_measures(is_violent("event_type"), is_protest_or_blockade("event_type", "sub_event_type"), F.col("fatalities")))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Events and fatalities per type (null is its own group), plus a total row with rank 0."""
    from pyspark.sql import Window

    by_type = events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("fatalities"), F.lit(0)).cast("long").alias("fatalities"))
    ranked = by_type.select(
        "event_type", F.lit(False).alias("is_total"), "events", "fatalities",
        F.row_number().over(Window.orderBy(F.desc("events"), F.asc_nulls_first("event_type"))).cast("int")
        .alias("rank"))
    total = events.agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("fatalities"), F.lit(0)).cast("long").alias("fatalities")
    ).select(F.lit(None).cast("string").alias("event_type"), F.lit(True).alias("is_total"), "events",
             "fatalities", F.lit(0).alias("rank"))
    return ranked.unionByName(total)
