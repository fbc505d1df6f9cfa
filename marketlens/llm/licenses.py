"""Finding licence texts, headers and notices in documents by their likeness to templates.

A document is read as its sequence of words, so line breaks, punctuation and
comment marks inside a licence don't matter. Every stretch of as many words as
a template has is compared with it by the Dice coefficient of their sets of word
pairs. Sizes prune first: a template whose pairs the document has too few of is
passed over, and so is every stretch in which too few of them stand together.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window, functions as F

_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER
OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General Public License as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This program is distributed in the
hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the GNU {name} General Public License for more details."""

#: Licence identifier and wording: whole licences without their copyright line, standard headers, and notices of one sentence.
TEMPLATES = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
        "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
        CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
        "Software"), to deal in the Software without restriction"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
        above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
        WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
        SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
        OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("BSD-2-Clause", f"{_BSD} {_AS_IS}"),
    ("BSD-3-Clause", f"""{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission. {_AS_IS}"""),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You
        may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
        License for the specific language governing permissions and limitations under the License."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", _GNU.format(name="", version=2)),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", _GNU.format(name="", version=3)),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", _GNU.format(name="Lesser", version=3)),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", _GNU.format(name="Affero", version=3)),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this
        file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or
        distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _pairs_of(wording: str) -> tuple[int, list[str]]:
    """A template's number of words, and its distinct word pairs."""
    words = re.findall(r"[^\W_]+", wording.lower())
    return len(words), list(dict.fromkeys(" ".join(x) for x in zip(words, words[1:])))


def _list(pairs: list[str]) -> Column:
    return F.split(F.lit("|".join(pairs)), "\\|")


def _template(license: str, wording: str, threshold: float) -> Column:
    """The template with the least number of its pairs that any like stretch has."""
    words, pairs = _pairs_of(wording)
    # Shared pairs are at most all of the stretch's own. A little less than the exact bound, which rounding could raise.
    least = max(1, math.ceil(threshold / (2 - threshold) * len(pairs) - 1e-9))
    return F.struct(F.lit(license).alias("license"), F.lit(words).alias("words"), _list(pairs).alias("pairs"), F.lit(least).alias("least"))


def _alike(pairs: Column, template: Column, threshold: float) -> Column:
    """All stretches of ``pairs`` that are like the template: first word, end, licence, shared pairs and Dice coefficient."""
    span = F.least(template["words"] - 1, F.size(pairs))  # a shorter text is one stretch
    # A stretch needs `least` of the template's pairs, so it spans that many neighbouring ones.
    known = F.filter(F.transform(pairs, lambda p, i: F.when(F.array_contains(template["pairs"], p), i)), lambda i: i.isNotNull())

    def starts(known: Column) -> Column:
        last = F.slice(known, template["least"], F.size(known))
        runs = F.filter(F.zip_with(known, last, lambda a, b: F.struct(a.alias("a"), b.alias("b"))), lambda r: r["b"] - r["a"] < span)
        return F.array_distinct(F.flatten(F.transform(runs, lambda r: F.sequence(
            F.greatest(F.lit(0), r["b"] - span + 1), F.least(r["a"], F.size(pairs) - span)))))

    def compared(at: Column) -> Column:
        own = F.array_distinct(F.slice(pairs, at + 1, span))
        shared = F.size(F.array_intersect(own, template["pairs"]))
        return F.struct(at.alias("start"), (at + span + 1).alias("end"), template["license"].alias("license"), shared.alias("shared"),
                        (2 * shared / (F.size(own) + F.size(template["pairs"]))).alias("dice"))

    # The one-element lists name a value, so that it is computed once.
    found = F.flatten(F.transform(F.array(known), lambda k: F.transform(starts(k), compared)))
    return F.filter(found, lambda x: x["dice"] >= threshold)


def license_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence text or notice: ``doc_id``, ``start`` and ``end`` in words, ``license``, ``dice`` and the ``notice``'s words.

    Words are runs of letters and digits in lower case. A stretch of as many
    words as a template has, or a whole shorter text, is like it from a Dice
    coefficient of ``threshold``. Of stretches that lie half or more within each
    other, the one that shares the most pairs with its template stands for all;
    of equal ones the most similar, then the first. Texts that are null, empty or
    without notices give no rows. Repeated rows of ``docs`` give theirs each.
    """
    templates = [t for t in templates if _pairs_of(t[1])[1]]
    known = F.array(*(_template(*t, threshold) for t in templates))
    every = _list(list(dict.fromkeys(p for _, wording in templates for p in _pairs_of(wording)[1])))
    count = F.greatest(F.size("words") - 1, F.lit(0))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(_words(F.col(text_col).cast("string")), F.array().cast("array<string>")).alias("words"))
    rows = rows.select("*", F.zip_with(F.slice("words", 1, count), F.slice("words", 2, count), lambda a, b: F.concat_ws(" ", a, b)).alias("pairs"))
    # The row number stands beside the costly columns: filters can't move below it and compute those again.
    rows = rows.select("*", F.array_intersect("pairs", every).alias("shared"), F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("near", F.filter(known, lambda t: (F.size("shared") >= t["least"]) & (F.size(F.array_intersect("shared", t["pairs"])) >= t["least"])))
    found = F.flatten(F.transform("near", lambda t: _alike(F.col("pairs"), t, threshold)))
    found = F.transform(found, lambda x: x.withField("notice", F.array_join(F.slice("words", x["start"] + 1, x["end"] - x["start"]), " ")))
    found = rows.where(F.size("near") > 0).select("row", "doc_id", F.explode(found).alias("x")).select("row", "doc_id", "x.*")
    # Whatever reaches into a stretch begins within the longest template's length of it.
    longest = max(_pairs_of(wording)[0] for _, wording in templates)
    rank = F.struct(F.col("shared"), F.col("dice"), (-F.col("start")).alias("early"), F.col("license"), F.col("end"))
    around = Window.partitionBy("row").orderBy("start").rangeBetween(-longest, longest)
    found = found.withColumn("rank", rank).withColumn("others", F.collect_set("rank").over(around))

    def hides(other: Column) -> Column:
        begin = -other["early"]
        common = F.least(F.col("end"), other["end"]) - F.greatest(F.col("start"), begin)
        return (other > F.col("rank")) & (2 * common >= F.least(F.col("end") - F.col("start"), other["end"] - begin))

    return found.where(~F.exists("others", hides)).select("doc_id", "start", "end", "license", "dice", "notice")
