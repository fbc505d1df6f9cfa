"""The corpus operators against brute force, exact round trips and other libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zipfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm.decontaminate import benchmark_overlaps
from marketlens.llm.html_text import main_text
from marketlens.llm.licenses import license_notices
from marketlens.llm.line_dedup import _pairs_off, without_boilerplate
from marketlens.llm.ngram_join import similar_components
from marketlens.llm.packing import pack_documents
from marketlens.llm.quality import passes, quality_ledger, rule_ablation
from marketlens.llm.token_archive import read_token_files, write_token_files
from marketlens.llm.tokens import PieceTokenizer
from marketlens.llm.url_filter import judge_urls
from marketlens.llm.web_archive import read_packages, stored_members, write_packages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(docs, texts, words, percent):
    sets = {}
    for k, text in texts.items():
        w = WORD.findall(lower(text))
        sets[k] = {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    found = similar_components(docs, words, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(k, len(s), root[k]) for k, s in sets.items()}
    assert len(found) == len(texts)


def test_token_files_give_back_the_tokenizers_ids(docs, texts, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for k in sorted(texts):
        ids = [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 1]
        expected.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    index, table = write_token_files(docs, path, scratch)
    assert sorted(map(tuple, read_token_files(index, table).collect())) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_special_tokens_in_texts_are_recognized(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    # Made-up texts with end marks inside.
    texts = ["one <|endoftext|> two", "one two", "", "a<|endoftext|>", "<|startoftext|>b.c <|endoftext", "|> d", "<|endoftext|><|endoftext|>"]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)])
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in PieceTokenizer(path).encode(data, offsets)] == expected


def test_packing_places_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[k], key=lambda r: r.piece)
        assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1]) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 2048 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in own)
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == list(ends[:-1]) and ends[-1] <= 2048
    assert len(sequences) <= 1.1 * sum(n for p in sequences.values() for _, n in p) / 2048 + 1


def test_quality_measurements(docs, texts):
    ledger = quality_ledger(docs.unionByName(docs.limit(0)))
    for r in ledger.collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
    only = {r.rule: (r.failing, r.only_this_rule) for r in rule_ablation(ledger, "web-1").collect()}
    assert only["few_words"][0] == sum(len(WORD.findall(t or "")) < 50 for t in texts.values())
    assert ledger.select(passes("base-1").alias("ok")).where("ok").count() > 0


def test_benchmark_words_equal_those_of_a_plain_search(spark, docs, texts):
    long = texts[50].split()
    items = [("1", " ".join(long[:12]).upper() if all(ord(c) < 128 for c in " ".join(long[:12])) else " ".join(long[:12])), ("2", "two, WORDS"), ("3", None), ("4", ""), ("1", " ".join(long[:12])), ("5", "zz " * 20)]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        w = pattern.findall(lower(text))
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    for r in benchmark_overlaps(docs, spark.createDataFrame(items, "item_id string, text string")).collect():
        w, hit, found = pattern.findall(lower(texts[r.doc_id])), set(), set()
        for i in range(len(w)):
            for n in {len(k) for k in windows}:
                if tuple(w[i : i + n]) in windows and i + n <= len(w):
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        assert (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, r["items"]) == (len(w), hit, sorted(found))


def test_shared_lines_go_and_copies_stay_whole(docs, texts):
    cleaned = without_boilerplate(docs, min_sites=5)
    assert cleaned.columns == docs.columns
    for r in cleaned.collect():
        text = texts[r.doc_id]
        assert r.text == (text if text is None or "reserved" not in text else text.replace("\nAll rights reserved here.", ""))


def test_long_shared_lines_go_from_unrelated_texts_and_copies_keep_theirs(spark):
    pick = random.Random(7)
    line = lambda n: " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))
    # Made-up texts: shared lines of more words than the rest, articles copied to many sites with a line of each site's own.
    shared, often = [line(62) for _ in range(12)], line(8)
    rows = [(f"{s}\n{own}", own, f"site{k}") for s in shared for k in range(12) for own in [line(32)]]
    rows += [(f"{often}\n{own}", own, f"site{k}") for k in range(12) for own in [line(40)]]
    for article in ["\n".join(line(20) for _ in range(5)) for _ in range(3)]:
        rows += [(f"{article}\n{often}\n{own}", f"{article}\n{own}", f"site{k}") for k in range(30) for own in [line(3)]]
    found = without_boilerplate(spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, text string, expected string, source string"))
    assert [r.doc_id for r in found.collect() if r.text != r.expected] == []


def test_only_shared_lines_go(spark):
    # Made-up texts; the table has columns with the names of the operator's own.
    own = "word{0}a word{0}b word{0}c word{0}d word{0}e word{0}f"
    forms = [("{s}\n\n{o}\n\n", "\n{o}\n\n"), ("{o}\n\n{s}", "{o}\n"), ("{o}\n{s}\n", "{o}\n"), ("\n{o}\n{s}\n\n\n", "\n{o}\n\n\n")]
    rows = [(k, *(form.format(s="Shared line here", o=own.format(k)) for form in forms[k % 4]), f"site{k}", k) for k in range(20)]
    found = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, expected string, source string, doc long"))
    assert [(r.text, r.doc) for r in found.orderBy("doc_id").collect()] == [(r[2], r[4]) for r in rows]


def test_sites_and_families_are_paired_off():
    # One family on ten sites and nine others on one of them are two unrelated texts of different sites, not ten.
    assert not _pairs_off([*range(10), *[0] * 9], [*[1] * 10, *range(2, 11)], 3)
    assert _pairs_off([*range(10), *[0] * 9], [*[1] * 10, *range(2, 11)], 2)
    assert _pairs_off([1, 1, 2], [1, 2, 1], 2)


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/es/")]
    urls = ["http://SHOP.com/en/1?x", "https://a.www.shop.com/en/", "http://shop.com/fr", "http://x.net/es/a#b", "http://x.net/e", "http://notshop.com/en/", "nothing", None, "http://bnet/es/"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [("shop.com/en/", "block"), ("www.shop.com/en/", "allow"), ("com/", "allow"), ("net/es/", "block"), (None, "allow"), ("com/", "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert (found[0].host, found[0].path, found[7].host) == ("shop.com", "/en/1", "")


def test_contradictory_url_rules_are_refused(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    with pytest.raises(ValueError, match="a.com/"):
        judge_urls(pages, [("allow", "a.com/"), ("block", "a.com/")])
    assert judge_urls(pages, [("block", "a.com/"), ("block", "a.com/")]).first().verdict == "block"


def test_main_text(spark):
    notice = "<div>please mind that this site keeps some records of yours</div>"
    pages = [
        (1, "http://a.com/1", "<nav>Menu</nav><article><h1>A &amp; B</h1><p>one\n two<br>three<aside>see also</aside><p>four</article><div class='comments'>me too</div><footer>(c)</footer>"),
        (2, "http://a.com/2", f"<body>{notice}<p>only here</p><script>x='<p>'</script>"),
        (3, "http://a.com/3", f"<body>{notice}<p>and there</p><form>name</form>"),
        (4, "http://b.com/", notice), (5, None, None), (6, "http://a.com/6", "<p"),
    ]
    found = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == ["A & B\n\none two three\n\nfour", "only here", "and there", "please mind that this site keeps some records of yours", "", ""]
    assert all(r.n_chars == len(r.text) for r in found)


def test_archives_give_back_every_page(spark, scratch):
    pages = [(k, f"http://a.com/{k}", None if k == 3 else "é" * (k % 4)) for k in range(1, 12)]
    packages = write_packages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), scratch)
    first = {}
    for page, _, html in pages:
        first.setdefault(html or "", page)
    expected = []
    for page, _, html in pages:
        data, origin = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page, len(data), digest, "response" if page == origin else "revisit", None if page == origin else origin))
    assert sorted(map(tuple, read_packages(packages).collect())) == expected
    for r in packages.collect():
        with zipfile.ZipFile(r.package.removeprefix("file:")) as package:
            assert package.testzip() is None and set(package.namelist()) == set(stored_members(r.package, r.bytes))


def test_archives_with_null_and_repeated_ids(spark, scratch):
    pages = [(2, "x"), (2, "x"), (1, "x"), (None, "x"), (2, "y"), (None, "z"), (None, "z"), (3, "y")]
    packages = write_packages(spark.createDataFrame([(k, None, html) for k, html in pages], "page_id long, url string, html string"), scratch)
    found = [(r.page_id, r.record_type, r.refers_to) for r in read_packages(packages).collect()]
    expected = [(2, "revisit", 1)] * 2 + [(1, "response", None), (None, "revisit", 1), (2, "response", None), (None, "response", None), (None, "response", None), (3, "revisit", 2)]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_empty_tables(spark, docs, scratch):
    none, path = docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    results = [similar_components(none), quality_ledger(none), license_notices(none), without_boilerplate(none), benchmark_overlaps(none, benchmark), pack_documents(none, path),
               read_token_files(*write_token_files(none, path, scratch)), judge_urls(pages, [("block", "a/")]), main_text(pages), read_packages(write_packages(pages, scratch))]
    assert [r.count() for r in results] == [0] * len(results)
