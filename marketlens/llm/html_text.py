"""Extracting the main text of web pages.

Markup decides where it can: what stands in an article is kept whole, also when
other pages repeat it, and what is marked as navigation, notice, advert or the
like is dropped. Text that markup leaves open is judged by its host's suffix
array. The words outside articles form one stream per page; all suffixes of the
host's streams are sorted by their first words, and neighbours from different
pages that agree for long enough are boilerplate. Only unique runs are kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.url_filter import split_url
from marketlens.session import cut_lineage, new_work_dir

#: Words that suffixes must share to count as repeated.
RUN = 6
ARTICLE, OPEN, FURNITURE = 0, 1, 2
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_RAW = frozenset("script style noscript template textarea title svg iframe".split())
_SIDE = frozenset("head nav footer aside form menu dialog button select".split())
_MARKED = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored subscribe""".split())
_BLOCKS = frozenset("""address article aside blockquote body dd details div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr
    li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def page_blocks(page: str | None) -> list[tuple[str, int]]:
    """The page's text blocks in order, each with the part of the page it stands in."""
    page = page or ""
    blocks, text, at = [], [], 0
    article, side, depth = 0, "", 0

    def close() -> None:
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            blocks.append((words, FURNITURE if side else ARTICLE if article else OPEN))

    while match := _TAG.search(page, at):
        text.append(html.unescape(page[at : match.start()]))
        at = match.end()
        name = (match[2] or match[5] or "").lower()
        ends = bool(match[1] or match[4])
        if not name:
            continue
        if name in _RAW and not ends:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in _BLOCKS:
            close()
        elif name == "br":
            text.append(" ")
        main = name in ("article", "main")
        if side and not (main and not ends and not article):
            depth += (name == side) * (-1 if ends else 1)
            if not depth:
                close()
                side = ""
            continue
        if main:
            article, side = max(0, article + (-1 if ends else 1)), ""
        elif not ends and name not in _VOID:
            marks = {w for x in _NAMES.findall(match[3] or match[6] or "") for w in re.split(r"[^a-z]+", x.lower())} if "=" in (match[3] or match[6] or "") else set()
            if name in _SIDE or name == "header" and not article or marks & _MARKED and name not in ("html", "body"):
                close()
                side, depth = name, 1
    text.append(html.unescape(page[at:]))
    close()
    return blocks


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        blocks = [page_blocks(page) for page in batch["html"]]
        yield pd.DataFrame({
            "page_id": batch["page_id"], "url": batch["url"], "host": [split_url(url)[0] for url in batch["url"]],
            "texts": [[t for t, _ in x] for x in blocks], "parts": [[p for _, p in x] for x in blocks],
            "undecided": [any(p == OPEN for _, p in x) for x in blocks]})


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first words of every suffix of the text outside a page's articles."""
    for batch in batches:
        rows = []
        for page, host, texts, parts, undecided in batch.itertuples(index=False):
            words = [w for text, part in zip(texts, parts) if part != ARTICLE for w in text.split()]
            rows += [(host, " ".join(words[k : k + RUN]), page, k, undecided) for k in range(len(words) - RUN + 1)]
        yield pd.DataFrame(rows, columns=["host", "suffix", "page_id", "place", "undecided"])


def _unique(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages with their undecided blocks cut down to the words that no repeated suffix covers."""
    for batch in batches:
        out = []
        for texts, parts, places in zip(batch["texts"], batch["parts"], batch["places"]):
            covered = {k + j for k in (places if places is not None else ()) for j in range(RUN)}
            at, kept = 0, []
            for text, part in zip(texts, parts):
                if part == ARTICLE:
                    kept.append(text)
                    continue
                words = text.split()
                if part == OPEN and (left := [w for k, w in enumerate(words, at) if k not in covered]):
                    kept.append(" ".join(left))
                at += len(words)
            out.append("\n\n".join(kept))
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": out})


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are joined in page order by an empty line; white space within a
    block is one space, and character references are decoded. Null, empty and
    textless pages have an empty text. Pages without a host share one. Rows that repeat a page id are
    kept, and count as one page where repetition is judged.
    """
    work = new_work_dir(pages.sparkSession, "main-text")
    source = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    parsed = cut_lineage(source.mapInPandas(_parsed, "page_id long, url string, host string, texts array<string>, parts array<int>, undecided boolean"), f"{work}/blocks")
    suffixes = parsed.select("page_id", "host", "texts", "parts", "undecided").mapInPandas(
        _suffixes, "host string, suffix string, page_id long, place int, undecided boolean").select(
        F.xxhash64("host", "suffix").alias("suffix"), "page_id", "place", "undecided")
    repeated = suffixes.groupBy("suffix").agg(F.min("page_id").alias("low"), F.max("page_id").alias("high"), F.max("undecided").alias("undecided")).where(
        "undecided and low < high").select("suffix")
    covered = suffixes.where("undecided").join(repeated, "suffix").groupBy("page_id").agg(F.collect_set("place").alias("places"))
    columns = ["page_id", "url", "texts", "parts"]
    plain = parsed.where("not undecided").select("page_id", "url", F.array_join(F.transform(
        F.filter(F.arrays_zip("texts", "parts"), lambda x: x["parts"] == ARTICLE), lambda x: x["texts"]), "\n\n").alias("text"))
    judged = parsed.where("undecided").select(*columns).join(covered, "page_id", "left").mapInPandas(_unique, "page_id long, url string, text string")
    return plain.unionByName(judged).withColumn("n_chars", F.length("text").cast("long"))
