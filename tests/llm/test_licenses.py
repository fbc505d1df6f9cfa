"""Licence notices against a search that compares every stretch of words with every template."""

from __future__ import annotations

import random
import re

from marketlens.llm.licenses import TEMPLATES, license_notices


def words(text):
    return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]


def brute(text, templates, threshold=0.8):
    own, found = words(text), []
    for name, wording in templates:
        t = words(wording)
        known, span = set(zip(t, t[1:])), min(len(t), len(own))
        for start in range(len(own) - span + 1 if span > 1 else 0):
            part = own[start : start + span]
            pairs = set(zip(part, part[1:]))
            dice = 2 * len(pairs & known) / (len(pairs) + len(known))
            if dice >= threshold:
                found.append((len(pairs & known), dice, -start, name, start + span))
    hidden = lambda x, y: y > x and 2 * (min(x[4], y[4]) - max(-x[2], -y[2])) >= min(x[4] + x[2], y[4] + y[2])
    return {(-x[2], x[4], x[3], x[1]) for x in found if not any(hidden(x, y) for y in found)}


def scan(spark, texts, **options):
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), **options).collect()
    return [{(r.start, r.end, r.license, r.dice) for r in found if r.doc_id == k} for k in range(len(texts))], found


def test_stretches_equal_those_of_a_full_comparison(spark):
    pick = random.Random(3)
    full = {name: wording for name, wording in reversed(TEMPLATES)}
    texts = [None, "", "license", "MIT license", "Under the MIT License", "a license to print money"]
    for name, wording in TEMPLATES:
        changed = [w if pick.random() > 0.04 else "changed" for w in wording.split()]
        texts.append("Before it. " + " ".join(changed) + "\n\nAfter it, see the license.")
    texts += [(full["MIT"] + "\n") * 2 + full["Apache-2.0"], "Released under the MIT License. " * 12]
    small = (("X", "a b c a b"), ("Y", "b c d e f g a b"), ("Z", "a b"))
    letters = [" ".join(pick.choice("abcdefg") for _ in range(pick.randrange(40))) for _ in range(60)]
    assert scan(spark, texts)[0] == [brute(t, TEMPLATES) for t in texts]
    assert scan(spark, letters, templates=small)[0] == [brute(t, small) for t in letters]


def test_licences_in_every_layout(spark):
    full = dict(reversed(TEMPLATES))
    mit = next(wording for name, wording in TEMPLATES if name == "MIT" and len(wording) > 500)
    texts = ["Some text.\nThis work is licensed under the GNU\nGeneral Public License, version 3.\nMore text.", "Copyright Acme\n" + mit[:700],
             "Released under the MIT License. " * 12, "Released under the MIT License. " + "- " * 2000, "The code, which is licensed under CC BY-NC 4.0, can be copied.",
             "\n".join("# " + x for x in full["Apache-2.0"].split("\n"))]
    found = scan(spark, texts)[1]
    assert [sorted({r.license for r in found if r.doc_id == k}) for k in range(6)] == [["GPL-3.0"], ["MIT"], ["MIT"], ["MIT"], ["CC-BY-NC-4.0"], ["Apache-2.0"]]
    assert sum(r.doc_id == 2 for r in found) == 12
    assert [r.notice for r in found if r.doc_id == 3] == ["released under the mit license"]


def test_likeness_exactly_at_the_threshold_and_repeated_rows(spark):
    rows = [(1, "a b c d e f g", "x"), (1, "a b c d e f g", "x")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string, words string"), (("X", "a b c d e f g h i j"),)).collect()
    assert [(r.start, r.end, r.license, r.dice) for r in found] == [(0, 7, "X", 0.8)] * 2
