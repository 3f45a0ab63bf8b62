"""Recognise licence texts and licence notices by canonical digests.

A text is brought to a canonical form: lower case, no copyright lines, no
punctuation and one spelling for words that have several. Its digest is then joined to
the digests of known texts. Only entire texts match: the whole document, or a
whole line of it.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.storage import broadcast_if_small, cut_lineage

# Spellings that count as equal; the second one is used.
SPELLINGS = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-commercial", "noncommercial"),
    ("acknowledgement", "acknowledgment"),
    ("authorisation", "authorization"),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("whilst", "while"),
    ("https://", "http://"),
]

# Words that follow "copyright" or "(c)" in running text. A line break can put them at the start of a line,
# which is no copyright line then.
RUNNING_TEXT = (
    "also|and|are|disclaimer|doctrines|holders?|if|including|interest|laws?|license|like|lines?|more|notices?|on|or"
    "|owners?|ownership|patent|permission|resulting|statement|the software|then|those|treaty|under|you"
)

# Full texts of short public licences, without their copyright lines. Longer ones are in the folder license_texts.
LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
}
LICENSE_TEXTS["BSD-3-Clause"] = LICENSE_TEXTS["BSD-2-Clause"].replace(
    "\nTHIS SOFTWARE IS",
    """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
THIS SOFTWARE IS""",
)

# Title lines that usually precede the short texts; the longer texts have their own.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'],
}
ALL_RIGHTS_RESERVED = "All rights reserved."
# Instructions for authors follow this line; many copies of a licence leave them out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Names under which licences are cited in notices.
LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
}
NOTICES = [
    "{verb} under {the}{name}",
    "This work is {verb} under {the}{name}",
    "This software is {verb} under {the}{name}",
    "This project is {verb} under {the}{name}",
    "SPDX-License-Identifier: {id}",
]


def _full_texts() -> set[tuple[str, str]]:
    """Every full text in its usual forms: with and without title, reservation of rights, clause numbers and appendix."""
    rows = set()
    for spdx, text in LICENSE_TEXTS.items():
        for body in (text, re.sub(r"(?m)^\d\. ", "", text)):
            for title in ("", *TITLES[spdx]):
                rows |= {(spdx, f"{title}\n{reserved}\n{body}") for reserved in ("", ALL_RIGHTS_RESERVED)}
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        text = file.read_text("utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        rows |= {(file.name.removesuffix(".txt"), t) for t in (text, terms, terms + end)}
    return rows


def known_licenses() -> list[tuple[str, str]]:
    """``(license, text)``: the full texts, every notice that cites a licence by one of its names, and "All rights reserved"."""
    rows = _full_texts() | {("All-Rights-Reserved", ALL_RIGHTS_RESERVED)}
    for spdx, names in LICENSE_NAMES.items():
        for notice in NOTICES:
            for verb in ("licensed", "released", "distributed"):
                for the in ("", "the "):
                    rows |= {(spdx, notice.format(verb=verb, the=the, name=n, id=spdx)) for n in names}
    return sorted(rows)


def canonical(text: Column) -> Column:
    """The canonical form, with line ends kept."""
    owner = rf"(?![^\p{{L}}\p{{N}}\n]*({RUNNING_TEXT})\b)"
    text = F.regexp_replace(F.lower(text), rf"(?m)^[^\p{{L}}\n]*(copyright\b|\(c\)|©){owner}[^\n]*$", "")
    for found, used in SPELLINGS:
        text = F.replace(text, F.lit(found), F.lit(used))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _digest(text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(text, r"\s+", " ")), 256)


def license_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, license, notices)`` for every row of ``docs(doc_id, text)``.

    ``license`` is set if the whole text is a known licence text or notice, else NULL.
    ``notices`` lists the licences whose text or notice is an entire line, sorted. ``known(license, text)``
    is joined by digest; if it names a text twice, the first licence counts. NULL and empty texts match
    nothing. Rows that share a ``doc_id`` share their notices. Other columns are ignored.
    """
    digests = broadcast_if_small(
        cut_lineage(
            known.where(F.trim(canonical(F.col("text"))) != "")
            .groupBy(_digest(canonical(F.col("text"))).alias("digest"))
            .agg(F.min("license").alias("license"))
        )
    )
    texts = docs.select("doc_id", canonical(F.col("text")).alias("text"))
    whole = texts.select("doc_id", _digest(F.col("text")).alias("digest")).join(digests, "digest", "left")
    lines = (
        texts.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
        .select("doc_id", _digest(F.col("line")).alias("digest"))
        .join(digests, "digest")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("license")).alias("notices"))
        .withColumnRenamed("doc_id", "id")
    )
    none = F.array().cast("array<string>")
    return whole.join(lines, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "license", F.coalesce("notices", none).alias("notices")
    )
