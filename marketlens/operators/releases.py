"""Modelled-price releases: melt the wide files, conform them, and upsert by key.

Each release republishes the whole history, revising the latest months. The
table keeps one row per (iso3, mkt_name, cm_name, price_date); a later release
replaces every attribute and restamps the row, and keys a release omits stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import is_finite, parse_iso_date, parse_number
from marketlens.sources.tables import RELEASE_COMMODITIES

RELEASE_KEY = ["iso3", "mkt_name", "cm_name", "price_date"]
RELEASE_ATTRS = ["country", "adm1_name", "adm2_name", "lat", "lon", "currency",
                 "price", "o_price", "h_price", "l_price"]
ID_COLUMNS = ["release_date", "ISO3", "country", "adm1_name", "adm2_name", "mkt_name", "lat", "lon",
              "price_date", "currency"]


def resolve_column(columns: list[str], name: str) -> str | None:
    """The column called ``name``: the exact name when present, else a case-insensitive match."""
    if name in columns:
        return name
    lowered = [c for c in columns if c.lower() == name.lower()]
    return lowered[0] if lowered else None


def _col_or_null(columns: list[str], name: str, dtype: str) -> F.Column:
    found = resolve_column(columns, name)
    return F.col(found).cast(dtype) if found is not None else F.lit(None).cast(dtype)


def _number(columns: list[str], name: str) -> F.Column:
    """A numeric column as double (text is parsed); unparsable, NaN or infinite values are null."""
    found = resolve_column(columns, name)
    if found is None:
        return F.lit(None).cast("double")
    return parse_number(F.col(found))


def melt_release(wide: DataFrame, commodities: list[str] = RELEASE_COMMODITIES) -> DataFrame:
    """One row per (wide row, commodity) whose bare price is not null.

    The bare column gives ``price``; ``o_``/``h_``/``l_`` siblings give the
    open, high and low (null when absent). Rows without a market or a price
    date are dropped. A single ``inline`` over an array of structs does the
    unpivot inside the scan's stage.
    """
    cols = wide.columns
    ids = [_col_or_null(cols, c, "string" if c not in ("release_date", "lat", "lon") else
                        ("date" if c == "release_date" else "double")).alias(c) for c in ID_COLUMNS]
    items = []
    for cm in commodities:
        items.append(F.struct(
            F.lit(cm).alias("cm_name"),
            _col_or_null(cols, cm, "double").alias("price"),
            _col_or_null(cols, "o_" + cm, "double").alias("o_price"),
            _col_or_null(cols, "h_" + cm, "double").alias("h_price"),
            _col_or_null(cols, "l_" + cm, "double").alias("l_price"),
        ))
    long = wide.select(*ids, F.inline(F.array(*items)))
    return long.filter(
        F.col("price").isNotNull() & F.col("mkt_name").isNotNull()
        & F.col("price_date").isNotNull() & (F.trim(F.col("price_date")) != ""))


def conform_release(melted: DataFrame) -> DataFrame:
    """Typed rows: upper-case trimmed iso3 (missing is rejected), ISO price dates, doubles, release stamp."""
    cols = melted.columns
    iso3 = F.upper(F.trim(_col_or_null(cols, "iso3", "string")))
    out = melted.select(
        iso3.alias("iso3"),
        _col_or_null(cols, "country", "string").alias("country"),
        _col_or_null(cols, "adm1_name", "string").alias("adm1_name"),
        _col_or_null(cols, "adm2_name", "string").alias("adm2_name"),
        _col_or_null(cols, "mkt_name", "string").alias("mkt_name"),
        _col_or_null(cols, "cm_name", "string").alias("cm_name"),
        parse_iso_date(_col_or_null(cols, "price_date", "string")).alias("price_date"),
        _col_or_null(cols, "currency", "string").alias("currency"),
        *[_number(cols, c).alias(c) for c in ("price", "o_price", "h_price", "l_price", "lat", "lon")],
        _col_or_null(cols, "release_date", "date").alias("release_date"),
    )
    return out.filter(
        F.col("iso3").isNotNull() & (F.col("iso3") != "") & F.col("price_date").isNotNull()
        & F.col("price").isNotNull() & F.col("mkt_name").isNotNull())


def merge_releases(stored: DataFrame | None, conformed: DataFrame) -> DataFrame:
    """Upsert conformed rows by key: the latest release replaces all attributes.

    Stored rows precede staged ones of the same release date; ties inside one
    release (identical keys) resolve to the greatest attribute tuple, so the
    result never depends on row order.
    """
    cols = RELEASE_ATTRS + ["release_date"]
    staged = conformed.select(*RELEASE_KEY, *cols, F.lit(1).alias("_src"))
    if stored is not None:
        staged = stored.select(*RELEASE_KEY, *cols, F.lit(0).alias("_src")).unionByName(staged)
    latest = F.struct(F.col("release_date").alias("release"), "_src", F.struct(*cols).alias("attrs"))
    merged = staged.groupBy(*RELEASE_KEY).agg(F.max(latest)["attrs"].alias("a"))
    return merged.select(*RELEASE_KEY, *[F.col("a")[c].alias(c) for c in cols])


def release_counts(conformed: DataFrame) -> DataFrame:
    """Rows each release contributed; an identical second copy of a release counts once."""
    return conformed.distinct().groupBy("release_date").agg(F.count(F.lit(1)).alias("rows_ingested"))


def modelled_prices(table: DataFrame) -> DataFrame:
    return table.filter(F.col("currency").isNotNull()).select(
        "iso3", F.col("mkt_name").alias("modelled_market"), "cm_name", "price_date", "currency", "price")


def release_stats(table: DataFrame, log: DataFrame) -> DataFrame:
    return table.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("price_date").alias("date_min"),
        F.max("price_date").alias("date_max"),
        F.count_distinct("mkt_name").alias("markets"),
        F.count_distinct("cm_name").alias("commodities"),
    ).select("total_rows", "date_min", "date_max", "markets", "commodities",
             log.select(F.max("release_date")).scalar().alias("last_release"))


def release_revisions(conformed: DataFrame) -> DataFrame:
    """How far each release revises the one before, by commodity and age of the month in months.

    Only keys that both releases hold are compared. A key that a release
    repeats counts with its greatest price. Prices of 0 have no relative
    change and are left out of its mean.
    """
    prices = conformed.filter(is_finite("price")).groupBy("release_date", *RELEASE_KEY).agg(F.max("price").alias("price"))
    # One row per release, of which there are a few a year.
    releases = conformed.filter(is_finite("price")).select("release_date").distinct().select(
        "release_date", F.lag("release_date").over(Window.orderBy("release_date")).alias("previous_release"))
    versions = Window.partitionBy(*RELEASE_KEY).orderBy("release_date")
    old = F.lag(F.struct("release_date", "price")).over(versions)
    pairs = prices.withColumn("old", old).join(F.broadcast(releases), "release_date").filter(F.col("old.release_date") == F.col("previous_release"))
    before, now = F.col("old.price"), F.col("price")
    age = 12 * (F.year("release_date") - F.year("price_date")) + F.month("release_date") - F.month("price_date")
    return pairs.groupBy("release_date", "cm_name", age.alias("age_months")).agg(
        F.first("previous_release").alias("previous_release"), F.count("*").alias("compared"), F.count_if(now != before).alias("revised"),
        F.avg(F.when(before != 0, F.abs(now - before) / F.abs(before) * 100)).alias("mean_abs_pct"))
