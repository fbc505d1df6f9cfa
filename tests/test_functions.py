"""Column functions against hand-computed and published values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlens.functions import columns as C


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize("r,n,p", [
    (0.256570475015047, 65, 0.0391055676708052),
    (0.0158463489898414, 70, 0.896407394040818),
    (0.678757000700354, 58, 4.75138265805991e-09),
    (0.186248191534975, 69, 0.12545550029138),
    (-0.214021182033625, 63, 0.0921235145512705),
])
def test_t_test_p_value_matches_published_values(spark, r, n, p):
    got = one(spark, C.t_test_p_value(F.lit(r), F.lit(n)))
    assert got == pytest.approx(p, rel=1e-9, abs=1e-15)


def test_t_test_p_value_edges(spark):
    assert one(spark, C.t_test_p_value(F.lit(0.5), F.lit(3))) is None
    assert one(spark, C.t_test_p_value(F.lit(1.0), F.lit(10))) == pytest.approx(0.0, abs=1e-15)
    assert one(spark, C.t_test_p_value(F.lit(0.0), F.lit(5))) == pytest.approx(1.0)


@pytest.mark.parametrize("p,stars", [(0.0005, "***"), (0.005, "**"), (0.03, "*"), (0.2, "")])
def test_stars(spark, p, stars):
    assert one(spark, C.significance_stars(F.lit(p))) == stars


def test_inclusive_months_ignores_days(spark):
    got = one(spark, C.inclusive_months(F.lit(date(2005, 1, 31)), F.lit(date(2026, 2, 1))))
    assert got == 254


def test_haversine_known_distance(spark):
    # One degree of latitude on a 6371 km sphere.
    got = one(spark, C.haversine_km(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)))
    assert got == pytest.approx(6371 * 3.141592653589793 / 180, rel=1e-12)
    across = one(spark, C.haversine_km(F.lit(10.0), F.lit(179.9), F.lit(10.0), F.lit(-179.9)))
    assert across == pytest.approx(21.9, abs=0.1)


def test_is_finite(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert [r[0] for r in df.select(C.is_finite("x")).collect()] == [True, False, False, False]


@pytest.mark.parametrize("raw,count", [("3.7", 3), ("-2.5", -2), ("", 0), (None, 0), ("unknown", 0),
                                       ("2.0", 2), ("NaN", 0)])
def test_fatalities_count(spark, raw, count):
    df = spark.createDataFrame([(raw,)], "f string")
    assert df.select(C.fatalities_count("f")).first()[0] == count


def test_parse_iso_date_rejects_bad_dates(spark):
    df = spark.createDataFrame([("2024-05-02",), ("2024-13-02",), ("31/12/2023",), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(C.parse_iso_date("d")).collect()]
    assert got == [date(2024, 5, 2), None, None, None, None]


def test_clean_summary_strips_and_cuts(spark):
    text = "<p>Prices  rose</p>  <b>sharply</b>   " + "word " * 120
    got = one(spark, C.clean_summary(F.lit(text)))
    assert got.startswith("Prices rose sharply word")
    assert got.endswith("…") and len(got) <= 401
    assert "  " not in got and not got[:-1].endswith(" ")
    assert one(spark, C.clean_summary(F.lit("  short <i>text</i> "))) == "short text"
    assert one(spark, C.clean_summary(F.lit("x" * 450))) == "x" * 400 + "…"


@pytest.mark.parametrize("raw,shown", [
    ("Tue, 09 May 2025 05:20:00 -0500", "May 09, 2025"),
    ("3 Feb 2024 23:59:00 +0100", "February 03, 2024"),
    ("3 Feb 24 23:59 GMT", "February 03, 2024"),
    ("3 Feb 1999 25:61:00 GMT", "3 Feb 1999 25:61:00 GMT"),
    ("sometime last week", "sometime last week"),
    ("", ""),
])
def test_format_feed_date(spark, raw, shown):
    assert one(spark, C.format_feed_date(F.lit(raw))) == shown


def test_classification(spark):
    df = spark.createDataFrame(
        [("Battles", "Armed ROADBLOCK set up"), ("Riots", None), ("Strategic developments", "Road Blockade"),
         ("Strategic developments", None), (None, None)], "t string, s string")
    got = [(r[0], r[1]) for r in df.select(C.is_violent("t"), C.is_protest_or_blockade("t", "s")).collect()]
    assert got == [(True, True), (False, True), (False, True), (False, False), (False, False)]


def test_pearson_r_zero_variance_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert df.agg(C.pearson_r("x", "y")).first()[0] is None
    df2 = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5)], "x double, y double")
    assert df2.agg(C.pearson_r("x", "y")).first()[0] == pytest.approx(0.9986, abs=1e-3)
