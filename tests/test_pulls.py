"""Price versions and the audit of both feeds' pulls."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

import pytest

from marketlens.operators import events as E
from marketlens.operators import warehouse as W
from marketlens.plans import price_jobs, price_store as PS
from marketlens.sources import tables

import helpers
from helpers import normalize


def feed_rows(spark, rows):
    return helpers.feed_rows(spark, [{"market_id": 1, **row} for row in rows])


def test_a_version_starts_only_with_a_change(spark):
    nan = float("nan")
    values = {1: 10.0, 2: 10.0, 3: 11.0, 5: 10.0, 6: nan, 7: nan}
    rows = [{"batch_id": batch, "value": value} for batch, value in values.items()]
    rows += [{"batch_id": 3, "value": 99.0, "row_in_batch": 0}, {"batch_id": 4, "price_type": None}]
    versions = W.price_versions(feed_rows(spark, rows).unionAll(feed_rows(spark, rows)))
    found = [(row.version, row.from_batch, row.until_batch, normalize(row.value)) for row in versions.orderBy("version").collect()]
    assert found == [(1, 1, 3, 10.0), (2, 3, 5, 11.0), (3, 5, 6, 10.0), (4, 6, None, "nan")]
    for batch, value in {**values, 4: 11.0}.items():
        assert [normalize(row.value) for row in W.prices_as_of(versions, batch).collect()] == [normalize(value)]
    assert W.prices_as_of(versions, 0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_equal_those_of_pulls_read_in_order(spark, data_root, folder):
    feed = tables.price_feed(spark, f"{data_root}/{folder}")
    measures = lambda row: tuple(normalize(row[name]) for name in W.VERSIONED_COLUMNS)
    states = defaultdict(dict)
    order = lambda row: (row.row_in_batch, *[(row[name] is not None, row[name] != row[name], row[name] if row[name] == row[name] else 0) for name in W.VERSIONED_COLUMNS])
    for row in sorted(W.valid_rows(feed).collect(), key=order):
        states[tuple(row[name] for name in W.PRICE_KEY)][row.batch_id] = measures(row)
    expected = set()
    for key, pulls in states.items():
        versions = []
        for batch in sorted(pulls):
            if not versions or versions[-1][1] != pulls[batch]:
                versions.append((batch, pulls[batch]))
        ends = [batch for batch, _ in versions[1:]] + [None]
        expected |= {(*key, k, batch, end, *state) for k, ((batch, state), end) in enumerate(zip(versions, ends), 1)}
    found = W.price_versions(feed)
    rows = found.collect()
    assert {(*[row[name] for name in W.PRICE_KEY], row.version, row.from_batch, row.until_batch, *measures(row)) for row in rows} == expected
    assert len(rows) == len(expected) > len(states)
    # The current versions are what a load of all pulls stores.
    current = {(*[row[name] for name in W.PRICE_KEY], *measures(row)) for row in rows if row.until_batch is None}
    assert current == {(*[row[name] for name in W.PRICE_KEY], *measures(row)) for row in price_jobs.price_feed_load(spark, f"{data_root}/{folder}").collect()}


def test_a_pull_that_cannot_be_read_is_recorded_and_passed_over(spark, scratch):
    days = [date(2025, 1, 31), date(2025, 2, 28)]
    first = feed_rows(spark, [{"period_date": days[0]}, {"period_date": days[0]}, {"period_date": days[1], "price_type": None}])
    third = feed_rows(spark, [{"batch_id": 3, "period_date": day, "value": 2.0} for day in days])
    with open(f"{scratch}/broken.parquet", "wb") as file:
        file.write(b"not a table")
    pulls = {3: lambda: third, 1: lambda: first, 2: lambda: spark.read.schema(first.schema).parquet(f"{scratch}/broken.parquet"), 4: lambda: first.limit(0)}
    root = f"{scratch}/store"
    for _ in range(2):  # adding pulls again changes nothing
        PS.add_price_pulls(spark, pulls, root)
        rows = {row.pull_id: tuple(row) for row in PS.read_audit(spark, root).collect()}
        assert rows[1] == ("price", 1, "success", 3, 1, 1, 1, *days, None)
        assert rows[2][:9] == ("price", 2, "failed", 0, 0, 0, 0, None, None) and rows[2][9]
        assert rows[3] == ("price", 3, "success", 2, 1, 1, 0, *days, None)
        assert rows[4] == ("price", 4, "success", 0, 0, 0, 0, None, None, None) and len(rows) == 4
    assert sorted(row.value for row in PS.stored_observations(spark, root).collect()) == [2.0, 2.0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_of_both_feeds(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = {(row.feed, row.pull_id): tuple(row)[2:] for row in PS.pull_audit(spark, path).collect()}
    expected, seen = {}, set()
    pulls = defaultdict(list)
    for row in tables.price_feed(spark, path).collect():
        pulls[row.batch_id].append(row)
    for pull_id, rows in sorted(pulls.items()):
        keys = [tuple(row[name] for name in W.PRICE_KEY) for row in rows if row.product_source is not None and row.price_type is not None]
        days, new = [row.period_date for row in rows], set(keys) - seen
        seen |= new
        expected["price", pull_id] = ("success", len(rows), len(new), len(keys) - len(new), len(rows) - len(keys), min(days), max(days), None)
    pulls, seen = defaultdict(list), set()
    for page in tables.event_pages(spark, path).collect():
        pulls[page.pull_id].append(page)
    for pull_id, pages in sorted(pulls.items()):
        failed = sorted((page.page, page.page_id, page.error) for page in pages if not page.success)
        if failed:
            expected["event", pull_id] = ("failed", 0, 0, 0, 0, None, None, failed[0][2])
            continue
        events = [event for page in pages for event in page.data or []]
        loaded = []
        for event in events:
            try:
                loaded.append((event.event_id_cnty, datetime.strptime(event.event_date or "", "%Y-%m-%d").date()))
            except ValueError:
                continue
        loaded = [row for row in loaded if row[0] is not None]
        new = {name for name, _ in loaded} - seen
        seen |= new
        days = [day for _, day in loaded] or [None]
        expected["event", pull_id] = ("success", len(events), len(new), len(loaded) - len(new), len(events) - len(loaded), min(days), max(days), None)
    assert found == expected and any(row[0] == "failed" for row in found.values())


def test_event_ids_may_be_empty_in_the_table_only(spark):
    raw = spark.createDataFrame([(1, 1, k, name, "2025-01-02", *[None] * 7) for k, name in enumerate(["A1", "", None])],
                                "pull_id int, page int, position int, event_id_cnty string, event_date string, event_type string, sub_event_type string,"
                                "admin1 string, admin2 string, latitude string, longitude string, fatalities string")
    assert {row.event_id_cnty for row in E.loadable_events(raw).collect()} == {"A1", ""}
    assert {row.event_id_cnty for row in E.normalize_events(raw).collect()} == {"A1"}
