"""File sources and sinks: RSS items, catalog links, zipped releases, series CSVs and CSV exports."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from marketlens.plans import event_jobs

# Made-up RSS documents for the test, including a truncated one and one without items.
RSS_OK = ("<?xml version='1.0'?><rss><channel><title>t</title>"
          "<item><title> First </title><link>https://example.org/1</link>"
          "<pubDate>Tue, 09 May 2025 05:20:00 -0500</pubDate>"
          "<description>&lt;p&gt;Prices&#160; rose&lt;/p&gt;</description></item>"
          "<item><title>Second</title><pubDate>not a date</pubDate></item>"
          "</channel></rss>")
RSS_TRUNCATED = "<?xml version='1.0'?><rss><channel><item><title>cut"
RSS_EMPTY = "<?xml version='1.0'?><rss><channel><title>none</title></channel></rss>"


def test_export_national_reads_back_in_order(spark, sf001):
    rows = event_jobs.export_national(spark, sf001).collect()
    months = [r["month"] for r in rows]
    assert months == sorted(months) and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
