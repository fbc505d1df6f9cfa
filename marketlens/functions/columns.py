"""Scalar Column expressions shared by the operators.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Event types that count as violent.
VIOLENT_EVENT_TYPES = ["Battles", "Violence against civilians", "Explosions/Remote violence"]
# Event types that count as protest; sub-types matching BLOCKADE_PATTERN count too.
PROTEST_EVENT_TYPES = ["Protests", "Riots"]
BLOCKADE_PATTERN = "(?i)(blockade|roadblock)"

# Products listed after all others in commodity menus.
FUEL_PRODUCTS = ["Charcoal", "Diesel", "Gasoline", "Kerosene"]

# Lags, in rows of the aligned monthly frame, scanned by the lead/lag study.
SCAN_LAGS = [-6, -3, 0, 1, 3, 6, 9, 12, 15, 18]

# Pounds per hundredweight expressed in kg (1 CWT = 100 lb).
KG_PER_CWT = 45.359237


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when the value is not null, not NaN and not infinite.

    ``abs(x) < inf`` is false for NaN and for both infinities, and null for
    null, which ``coalesce`` turns into false.
    """
    c = col_(c)
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))


def finite_or_null(c) -> Column:
    c = col_(c)
    return F.when(is_finite(c), c)


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance on a 6371 km sphere; the inner value is capped at 1
    so rounding never pushes ``asin`` outside its domain. Null if a coordinate is."""
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dlat = p2 - p1
    dlon = F.radians(col_(lon2)) - F.radians(col_(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def month_end(c) -> Column:
    return F.last_day(col_(c))


def month_start(c) -> Column:
    return F.trunc(col_(c), "month")


def month_label(c) -> Column:
    return F.date_format(col_(c), "yyyy-MM")


def month_index(c) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    c = col_(c)
    return F.year(c) * 12 + F.month(c) - 1


def inclusive_months(start, end) -> Column:
    """Calendar months from ``start`` through ``end`` counting both ends, ignoring days."""
    return month_index(end) - month_index(start) + 1


def parse_iso_date(c) -> Column:
    """A ``yyyy-MM-dd`` text as a date; anything else is null."""
    c = col_(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_number(c) -> Column:
    """Text to double; unparsable text is null and so are NaN and infinities."""
    return finite_or_null(col_(c).try_cast("double"))


def to_bigint_toward_zero(c) -> Column:
    """Double to BIGINT truncating toward zero (null stays null)."""
    c = col_(c)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("bigint")


def fatalities_count(c) -> Column:
    """Fatalities as sent (text): number truncated toward zero, 0 when null, empty or not a number."""
    return F.coalesce(to_bigint_toward_zero(parse_number(c)), F.lit(0).cast("bigint"))


def is_violent(event_type) -> Column:
    return F.coalesce(col_(event_type).isin(VIOLENT_EVENT_TYPES), F.lit(False))


def is_protest_or_blockade(event_type, sub_event_type) -> Column:
    by_type = F.coalesce(col_(event_type).isin(PROTEST_EVENT_TYPES), F.lit(False))
    by_sub = F.coalesce(col_(sub_event_type).rlike(BLOCKADE_PATTERN), F.lit(False))
    return by_type | by_sub


def pearson_r(x, y) -> Column:
    """Pearson correlation as an aggregate over complete pairs.

    ``corr`` raises under ANSI mode on zero variance; this form returns null
    instead, and null whenever fewer than two pairs exist.
    """
    x, y = col_(x), col_(y)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    den = F.sqrt(sxx * syy)
    return F.when(den > 0, sxy / den)


def t_test_p_value(r, n) -> Column:
    """Two-sided Student-t p-value of a Pearson r over n pairs (n - 2 degrees of freedom).

    Uses the finite series for integer degrees of freedom (Abramowitz and
    Stegun 26.7.3-4) with sin(theta) = |r| and cos^2(theta) = 1 - r^2, so no
    t-distribution library is needed. Null when n < 4 or r is null.
    """
    r, n = col_(r), col_(n)
    v = n - 2
    a = F.abs(r)
    c = F.lit(1.0) - r * r
    o = (v % 2).cast("double")
    m = F.floor(v / 2).cast("int")
    ks = F.filter(F.sequence(F.lit(0), m), lambda k: k < m)
    init = F.struct(F.lit(1.0).alias("t"), F.lit(0.0).alias("z"))
    z = F.aggregate(
        ks,
        init,
        lambda acc, k: F.struct(
            (acc["t"] * c * (k * 2 + 1 + o) / (k * 2 + 2 + o)).alias("t"),
            (acc["z"] + acc["t"]).alias("z"),
        ),
        lambda acc: acc["z"],
    )
    cdf_even = a * z
    cdf_odd = F.lit(2.0 / math.pi) * (F.asin(F.least(a, F.lit(1.0))) + a * F.sqrt(F.greatest(c, F.lit(0.0))) * z)
    p = F.lit(1.0) - F.when(o == 0, cdf_even).otherwise(cdf_odd)
    p = F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    return F.when((n >= 4) & r.isNotNull(), p)


def significance_stars(p) -> Column:
    """Stars for p below 0.001, 0.01 and 0.05, else empty text, also where p is null."""
    p = col_(p)
    return (
        F.when(p < 0.001, "***")
        .when(p < 0.01, "**")
        .when(p < 0.05, "*")
        .otherwise("")
    )


def clean_summary(c, max_len: int = 400) -> Column:
    """Strip ``<...>`` tags, collapse Unicode white space, trim, and shorten.

    Text over ``max_len`` characters is cut to ``max_len``, backed up to its
    last space when it has one, and given an ellipsis.
    """
    text = F.regexp_replace(F.coalesce(col_(c), F.lit("")), "<[^>]+>", "")
    text = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    cut = F.substring(text, 1, max_len)
    last_space = F.length(cut) - F.locate(" ", F.reverse(cut)) + 1
    backed = F.when(F.locate(" ", cut) > 0, F.substring(cut, 1, last_space - 1)).otherwise(cut)
    return F.when(F.length(text) > max_len, F.concat(backed, F.lit("…"))).otherwise(text)


def format_feed_date(c) -> Column:
    """An RFC 2822 date shown as ``Month DD, YYYY`` in its own offset; raw text otherwise.

    The weekday name is ignored; the calendar date is taken as written, which
    is the date in the stamp's own offset. Two-digit years mean 1950 to 2049.
    """
    raw = F.trim(F.coalesce(col_(c), F.lit("")))
    clock = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::(?:[0-5]\d|60))?"
    pattern = rf"^(?:[A-Za-z]{{3}},\s*)?(\d{{1,2}})\s+([A-Za-z]{{3}})\s+(\d{{4}}|\d{{2}})\s+{clock}(?:\s+(?:[+-]\d{{4}}|[A-Za-z]{{1,5}}))?$"
    day = F.regexp_extract(raw, pattern, 1)
    mon = F.regexp_extract(raw, pattern, 2)
    year = F.regexp_extract(raw, pattern, 3)
    year = F.when(F.length(year) == 2, F.concat(F.when(year < "50", "20").otherwise("19"), year)).otherwise(year)
    parsed = F.try_to_timestamp(F.concat_ws(" ", day, F.initcap(mon), year), F.lit("d MMM yyyy"))
    return F.when(parsed.isNotNull(), F.date_format(parsed, "MMMM dd, yyyy")).otherwise(raw)
