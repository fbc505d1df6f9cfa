"""Price warehouse: validation, dimensions and the revision-aware fact merge.

The feed delivers price facts in pulls; each pull brings new months, late rows
for older months and revised values for keys already sent. The warehouse keeps
one row per natural key

    (market_id, product, product_source, unit, period_date, price_type)

with the attributes of the first arrival, except for the revisable measures,
which take the last arrival. "Arrival" is the explicit order
(batch_id, row_in_batch); nothing depends on file or partition order.

The merge is a single ``groupBy`` on the key with ``min_by``/``max_by``, which
Spark executes as a partial (map-side) aggregation followed by one shuffle on
the key. Because the result of merging is the same whether pulls are merged
one at a time or all at once, the same operator serves a full load, an
incremental pull and a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICE_KEY = ["market_id", "product", "product_source", "unit", "period_date", "price_type"]

# Measures a later arrival of a key overwrites; all other columns keep the first arrival.
REVISED_COLUMNS = [
    "value", "exchange_rate", "common_unit_price", "common_currency_price",
    "collection_status", "api_modified_at",
]
KEPT_COLUMNS = ["start_date", "currency", "dataseries", "datasourceorganization"]

PANEL_COLUMNS = [
    "market_id", "product", "product_source", "unit", "period_date", "price_type",
    "start_date", "currency", "value", "exchange_rate", "common_unit_price",
    "common_currency_price", "collection_status", "api_modified_at", "dataseries",
]


def parse_modified(c) -> F.Column:
    """The feed's edit time: an ISO timestamp, offset honoured (stored in UTC); null when unparsable."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), c.try_cast("timestamp"))


def rejection_reason() -> F.Column:
    """Why a feed row cannot load, or null when it can."""
    return (
        F.when(F.col("product_source").isNull(), F.lit("null_product_source"))
        .when(F.col("price_type").isNull(), F.lit("null_price_type"))
    )


def with_rejection(feed: DataFrame) -> DataFrame:
    return feed.withColumn("reason", rejection_reason())


def valid_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that load: every key column present. NaN prices are valid."""
    return feed.filter(rejection_reason().isNull())


def quarantine(feed: DataFrame) -> DataFrame:
    """Rows that cannot load, with all their columns and the reason; an exact repeat of a row appears once.

    Rows that differ in any column are all kept, also where they share an
    arrival position or agree in what a report of them shows.
    """
    return with_rejection(feed).filter(F.col("reason").isNotNull()).distinct()


def staged_facts(feed: DataFrame) -> DataFrame:
    """Valid feed rows shaped as facts with their arrival order."""
    return valid_rows(feed).select(
        *PRICE_KEY,
        *KEPT_COLUMNS,
        "value", "exchange_rate", "common_unit_price", "common_currency_price",
        "collection_status",
        parse_modified("modified").alias("api_modified_at"),
        "batch_id", "row_in_batch", "fetched_at",
    )


def merge_facts(stored: DataFrame | None, staged: DataFrame) -> DataFrame:
    """Upsert staged facts into a stored panel.

    For each key, kept columns come from the earliest arrival and revised
    columns from the latest, in the order of pulls and not of loads: replaying
    an old pull changes nothing. The result
    carries ``first_batch`` (the pull that inserted the key) and
    ``last_batch`` / ``last_row`` (the latest arrival) so later merges and
    audits can use them.
    """
    incoming = staged.select(
        *PRICE_KEY, *KEPT_COLUMNS, *REVISED_COLUMNS,
        F.struct(F.col("batch_id").cast("long").alias("b"), F.col("row_in_batch").alias("r")).alias("_first"),
        F.struct(F.col("batch_id").cast("long").alias("b"), F.col("row_in_batch").alias("r")).alias("_ord"),
        F.col("batch_id").alias("first_batch"),
    )
    if stored is not None:
        old = stored.select(
            *PRICE_KEY, *KEPT_COLUMNS, *REVISED_COLUMNS,
            # Stored kept columns are their pull's first, so they stand before all its rows.
            F.struct(F.col("first_batch").cast("long").alias("b"), F.lit(-1).cast("long").alias("r")).alias("_first"),
            F.struct(F.col("last_batch").cast("long").alias("b"), F.col("last_row").alias("r")).alias("_ord"),
            F.col("first_batch"),
        )
        incoming = old.unionByName(incoming)
    # Earliest arrival for kept columns, latest for revised ones. Rows sharing
    # one arrival position resolve to the greatest value tuple (a null never
    # beats a value), so the result never depends on row order. The greatest
    # struct holds the values itself: each is shuffled once.
    earliest = F.struct(
        (F.lit(0) - F.col("_first")["b"]).alias("b"), (F.lit(0) - F.col("_first")["r"]).alias("r"), *KEPT_COLUMNS, "first_batch")
    latest = F.struct("_ord", *REVISED_COLUMNS)
    merged = incoming.groupBy(*PRICE_KEY).agg(F.max(earliest).alias("_k"), F.max(latest).alias("_r"))
    return merged.select(
        *PRICE_KEY,
        *[F.col("_k")[c].alias(c) for c in KEPT_COLUMNS],
        *[F.col("_r")[c].alias(c) for c in REVISED_COLUMNS],
        F.col("_k")["first_batch"].alias("first_batch"),
        F.col("_r")["_ord"]["b"].cast("int").alias("last_batch"),
        F.col("_r")["_ord"]["r"].alias("last_row"),
    )


#: A change in any of these makes a new version of a price.
VERSIONED_COLUMNS = ["value", "exchange_rate", "common_unit_price", "common_currency_price", "collection_status"]


def price_versions(feed: DataFrame) -> DataFrame:
    """Every version of each price, with the pulls between which it held.

    A pull's last row of a key is the key's state in that pull; of rows sharing
    that position the greatest counts, as in :func:`merge_facts`. A pull that
    repeats the current state starts no version, and one that returns to an
    earlier state does. ``until_batch`` is null for the current version.
    """
    measures = F.struct(*VERSIONED_COLUMNS)
    states = valid_rows(feed).groupBy(*PRICE_KEY, "batch_id").agg(F.max_by(measures, F.struct("row_in_batch", measures)).alias("state"))
    pulls = Window.partitionBy(*PRICE_KEY).orderBy("batch_id")
    first = F.row_number().over(pulls) == 1
    starts = states.select("*", (first | ~F.col("state").eqNullSafe(F.lag("state").over(pulls))).alias("starts")).where("starts")
    return starts.select(
        *PRICE_KEY, F.row_number().over(pulls).alias("version"), F.col("batch_id").alias("from_batch"),
        F.lead("batch_id").over(pulls).alias("until_batch"), "state.*")


def prices_as_of(versions: DataFrame, batch_id: int) -> DataFrame:
    """The versions that held once pull ``batch_id`` was loaded, one per price known by then."""
    return versions.where((F.col("from_batch") <= batch_id) & (F.col("until_batch").isNull() | (F.col("until_batch") > batch_id)))


def price_panel(feed: DataFrame) -> DataFrame:
    """The loaded panel: all pulls of the feed merged in arrival order."""
    return merge_facts(None, staged_facts(feed))


def panel_view(panel: DataFrame) -> DataFrame:
    """The public columns of the panel."""
    return panel.select(*PANEL_COLUMNS)


def _first_seen(rows: DataFrame, key: list[str], attrs: dict[str, str]) -> DataFrame:
    """One row per key with the attributes of its first arrival."""
    s = F.struct(*[F.col(src).alias(dst) for dst, src in attrs.items()])
    # Earliest arrival; rows sharing one arrival position resolve to the greatest attributes.
    earliest = F.struct(F.lit(0) - F.col("batch_id"), F.lit(0) - F.col("row_in_batch"), s)
    out = rows.groupBy(*key).agg(F.max_by(s, earliest).alias("_a"))
    return out.select(*key, *[F.col("_a")[dst].alias(dst) for dst in attrs])


def dim_markets(feed: DataFrame) -> DataFrame:
    return _first_seen(
        valid_rows(feed), ["market_id"],
        {"fnid": "fnid", "name": "market", "admin_1": "admin_1", "admin_2": "admin_2",
         "country_code": "country_code", "latitude": "latitude", "longitude": "longitude"},
    )


def dim_products(feed: DataFrame) -> DataFrame:
    rows = valid_rows(feed).withColumnRenamed("product", "name")
    return _first_seen(
        rows, ["name", "product_source"],
        {"cpcv2": "cpcv2", "cpcv2_description": "cpcv2_description", "is_staple_food": "is_staple_food"},
    )


def dim_units(feed: DataFrame) -> DataFrame:
    rows = valid_rows(feed).withColumnRenamed("unit", "name")
    out = _first_seen(rows, ["name"], {"unit_type": "unit_type", "common_unit": "common_unit"})
    return out.withColumn("conversion_factor", F.lit(None).cast("double"))


def dim_sources(feed: DataFrame) -> DataFrame:
    rows = valid_rows(feed).filter(F.col("datasourceorganization").isNotNull())
    rows = rows.withColumnRenamed("datasourceorganization", "org_id")
    return _first_seen(rows, ["org_id"], {"name": "source_organization", "document_name": "source_document"})


def merge_dimension(stored: DataFrame, seen: DataFrame, key: list[str]) -> DataFrame:
    """The stored rows, and those of ``seen`` with a new key: a dimension row is never updated."""
    known = stored.select(*[F.col(c).alias(f"_{c}") for c in key])
    same = [seen[c].eqNullSafe(known[f"_{c}"]) for c in key]
    return stored.unionByName(seen.join(known, same, "left_anti").select(*stored.columns))


def import_log(feed: DataFrame, panel: DataFrame, stored: DataFrame) -> DataFrame:
    """One audit row per pull of a full load (all pulls merged at once).

    inserted = keys that first arrive in the pull and weren't in the ``stored`` panel; updated = the pull's
    other valid rows (repeats and unchanged values included); errors =
    rejected rows; skipped is always 0.
    """
    per_pull = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records_fetched"),
        F.count_if(rejection_reason().isNotNull()).alias("errors"),
        F.min("period_date").alias("date_range_start"),
        F.max("period_date").alias("date_range_end"),
        F.max("fetched_at").alias("import_date"),
    )
    first = panel.select("first_batch", F.lit(1).alias("n")).unionAll(stored.select("first_batch", F.lit(-1).alias("n")))
    inserted = first.groupBy(F.col("first_batch").alias("batch_id")).agg(F.greatest(F.sum("n"), F.lit(0)).alias("records_inserted"))
    return (
        per_pull.join(inserted, "batch_id", "left")
        .select(
            "batch_id", "import_date", "records_fetched",
            F.coalesce("records_inserted", F.lit(0)).cast("long").alias("records_inserted"),
            (F.col("records_fetched") - F.col("errors") - F.coalesce("records_inserted", F.lit(0)))
            .cast("long").alias("records_updated"),
            F.lit(0).cast("long").alias("records_skipped"),
            F.col("errors").cast("long").alias("errors"),
            "date_range_start", "date_range_end",
            F.lit("success").alias("status"),
        )
    )
