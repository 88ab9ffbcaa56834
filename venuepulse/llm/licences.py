"""Licence texts and notices in documents, by the Dice coefficient over word pairs.

A template is the wording of a licence or of its usual notice. It is compared with every
passage of its own length that begins with one of its pairs of neighbouring words. Their
Dice coefficient is twice the number of distinct pairs in both, divided by the sum of the
distinct pairs of each. Passages that reach ``least`` are found; of passages that overlap,
the one that shares most pairs with its template stays. Long licences that quote their
notice, such as the GNU licences, are found by it.

Defined results: a null text counts as empty and has no findings. Rows that repeat an id
each get the findings of their own text. Case, punctuation and line breaks do not matter.
Positions count words, that is runs of letters and digits; the end is exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = 0.9
WORD = r"[\p{L}\p{N}]+"
FOUND = "array<struct<licence:string,start:int,end:int,dice:double>>"

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
_GNU_NAMES = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}
_GNU_VERSIONS = [("GPL", "2", "2.0"), ("GPL", "3", "3.0"), ("LGPL", "2.1", "2.1"), ("LGPL", "3", "3.0"), ("AGPL", "3", "3.0")]
_CC_NAMES = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: SPDX identifier and wording; a licence may have several wordings.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
{_AS_IS}"""),
    ("MIT", "under the MIT License"),
    ("BSD-2-Clause", f"{_BSD} {_BSD_AS_IS}"),
    ("BSD-3-Clause", f"{_BSD} {_BSD_NAMES} {_BSD_AS_IS}"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS."""),
    ("Apache-2.0", """you may not use this file except in compliance with the License. You may obtain a copy of the
License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
KIND, either express or implied. See the License for the specific language governing permissions and limitations under
the License."""),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "under the Mozilla Public License, version 2.0"),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""),
    *((f"{kind}-{spdx}", _GNU.format(name=_GNU_NAMES[kind], version=version)) for kind, version, spdx in _GNU_VERSIONS),
    *((f"{kind}-{spdx}", f"under the GNU {_GNU_NAMES[kind]}, version {version}") for kind, version, spdx in _GNU_VERSIONS),
    *((f"CC-{kind}-4.0", f"under CC {kind} 4.0") for kind in _CC_NAMES),
    *((f"CC-{kind}-4.0", f"under a Creative Commons {name} 4.0 International License") for kind, name in _CC_NAMES.items()),
)


def _template_pairs(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _strings(values: list[str]) -> Column:
    """A constant array."""
    return F.split(F.lit("\n".join(values)), "\n")


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _text_pairs(text: Column) -> Column:
    def pairs(words: Column) -> Column:
        rest = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.concat_ws(" ", a, b))

    return _with(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), pairs)


def _passages(pairs: Column, template: Column, least: float) -> Column:
    """The passages like one template; the first fields put the best match first."""

    def compare(start: Column) -> Column:
        def score(passage: Column) -> Column:
            shared = F.size(F.array_intersect(passage, template["pairs"]))
            dice = 2 * shared / (F.size(F.array_distinct(passage)) + F.size(template["pairs"]))
            return F.struct(
                (-shared).alias("shared"), (-dice).alias("unlike"), start.alias("start"),
                (start + F.size(passage) + 1).alias("end"), template["licence"].alias("licence"))

        return _with(F.slice(pairs, start + 1, template["length"]), score)

    starts = F.array_compact(F.transform(pairs, lambda pair, at: F.when(F.array_contains(template["pairs"], pair), at)))
    return F.filter(F.transform(starts, compare), lambda p: p["unlike"] <= -least)


def _without_overlaps(passages: Column) -> Column:
    """From the best match on, every passage that meets none kept before it."""

    def step(kept: Column, new: Column) -> Column:
        meets = F.exists(kept, lambda k: (k["start"] < new["end"]) & (new["start"] < k["end"]))
        span = F.struct(new["licence"].alias("licence"), new["start"].alias("start"), new["end"].alias("end"), (-new["unlike"]).alias("dice"))
        return F.when(meets, kept).otherwise(F.concat(kept, F.array(span).cast(FOUND)))

    return F.aggregate(F.array_sort(passages), F.array().cast(FOUND), step)


def scan_licences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST,
) -> DataFrame:
    """Per row of ``docs``: ``id_col`` and found (licence, start, end, dice), by start."""
    wordings = [(licence, _template_pairs(text)) for licence, text in templates]
    known = F.array(*[
        F.struct(
            F.lit(licence).alias("licence"), _strings(list(dict.fromkeys(pairs))).alias("pairs"),
            F.lit(len(pairs)).alias("length"),
            # A passage has at least as many distinct pairs as it shares, so fewer shared ones never reach ``least``.
            F.lit(math.ceil(len(set(pairs)) * least / (2 - least) - 1e-9)).alias("needed"))
        for licence, pairs in wordings])
    vocabulary = sorted({pair for _, pairs in wordings for pair in pairs})

    def scan(pairs: Column) -> Column:
        def likely(seen: Column) -> Column:
            return F.filter(known, lambda t: (F.size(seen) >= t["needed"]) & (
                F.size(F.array_intersect(t["pairs"], seen)) >= t["needed"]))

        at_hand = _with(F.array_distinct(F.filter(pairs, lambda pair: pair.isin(vocabulary))), likely)
        return _without_overlaps(F.flatten(F.transform(at_hand, lambda t: _passages(pairs, t, least))))

    found = _with(_text_pairs(F.coalesce(F.col(text_col), F.lit(""))), scan)
    by_start = F.array_sort(found, lambda a, b: a["start"] - b["start"])
    return docs.select(F.col(id_col), by_start.cast(FOUND).alias("found"))
