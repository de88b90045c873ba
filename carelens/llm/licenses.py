"""Licence scan: whole texts and single lines looked up among known licence texts by digest."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import read_table

#: Licence texts. Those in ``license_texts`` are unmodified files, the others lack their copyright lines.
LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "All rights reserved": "All rights reserved.",
} | {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files("carelens.llm") / "license_texts").iterdir()}

#: What follows this line in a licence tells how to apply it, and is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: What one-line notices call each licence.
LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "Unlicense": ["Unlicense"],
} | {
    f"CC-{kind}-{version}": [f"CC {kind} {version}", f"Creative Commons {kind} {version}", f"Creative Commons {kind} {version} International License"]
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
} | {"CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"]}

#: Lines of the usual file headers that name a licence by themselves.
HEADER_LINES = {"MPL-2.0": ["License, v. 2.0. If a copy of the MPL was not distributed with this"]}

#: In canonical lines: copyright lines, and titles that stand above a licence or not. Lines of a licence
#: may begin with "copyright holders" or "(c)" too, so a year or another sign of a notice is needed.
COPYRIGHT_LINE = r"^(portions )?(copyright (c|copyright|by|the)\b|(copyright|c) (\S+ ){0,12}(\d{4}|year|yyyy)\b)"
TITLE_LINE = (
    r"^((the )?(mit|isc|expat|apache|(simplified |new |modified |revised )?bsd|(the )?bsd [23] clause|bsd [23] clause (simplified|new or revised)|mozilla public"
    r"|gnu (lesser |affero )?general public) license( mit| isc| expat)?( version \d( 0)?)?|(the )?unlicense|version \d( 0)?( \d+)? [a-z]+( \d+)? \d{4}"
    r"|https? www apache org licenses|creative commons legal code|cc0 1 0 universal|all rights reserved)$"
)

#: Spellings that mean the same, each with the one that stands for it; applied in this order to canonical text.
EQUIVALENT = [
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("merchantibility", "merchantability"),
    (" version ", " "), (" v ", " "), (" the ", " "), (" a ", " "), (" and or ", " or "),
    (" this work is ", " "), (" this software is ", " "), (" this file is ", " "), (" this text is ", " "),
    (" released under ", " licensed under "), (" distributed under ", " licensed under "), (" available under ", " licensed under "),
    (" regents ", " copyright holder "), (" copyright holders ", " copyright holder "), (" copyright owner ", " copyright holder "),
    (" 1 redistributions ", " redistributions "), (" 2 redistributions ", " redistributions "), (" 3 neither ", " neither "),
    (" terms of ", " "), (" 2 0 ", " 2 "), (" 3 0 ", " 3 "), (" 4 0 ", " 4 "),
]


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case, without punctuation, blank lines and copyright lines."""
    plain = F.regexp_replace(F.replace(F.lower(text), F.lit("©"), F.lit(" copyright c ")), r"[^\p{L}\p{N}\n]+", " ")
    lines = F.transform(F.split(plain, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))


def whole_text(lines: Column) -> Column:
    """Canonical lines as one text without titles, unless there is nothing else. Whose name may not be used to endorse products doesn't matter."""
    body = F.filter(lines, lambda line: ~line.rlike(TITLE_LINE))
    text = F.array_join(F.when(F.size(body) > 0, body).otherwise(lines), " ")
    return F.regexp_replace(text, r"neither the names? of .{1,200}? may be used to endorse", "neither name may be used to endorse")


def canonical_digest(text: Column) -> Column:
    """Digest of canonical text (words apart by single spaces) after its equivalent spellings are made one."""
    same = F.concat(F.lit(" "), text, F.lit(" "))
    for spelling, standard in EQUIVALENT:
        same = F.replace(same, F.lit(spelling), F.lit(standard))
    return F.sha2(F.trim(same), 256)


def notice_lines(license: str, names: list[str]) -> list[str]:
    """Lines that put a text under a licence: notices, titles, file headers and SPDX identifiers."""
    notices = [line for name in names for line in (f"Licensed under the {name}.", f'Licensed under the {name} (the "License");')]
    titles = [title for name in names if "license" in name.lower() for title in (name, f"{name} ({license})")]
    spdx = [f"SPDX-License-Identifier: {license}{kind}" for kind in ("", "-only", "-or-later", "+")]
    return [*notices, *titles, *spdx, *HEADER_LINES.get(license, [])]


def known_digests(spark: SparkSession, texts: dict[str, str], names: dict[str, list[str]]) -> DataFrame:
    """``digest`` and ``license`` of the given licence texts and of the lines that name a licence."""
    terms = [(k, text[: text.index(END_OF_TERMS) + len(END_OF_TERMS)]) for k, text in texts.items() if END_OF_TERMS in text]
    unmarked = [(k, text.removesuffix(END_OF_TERMS)) for k, text in terms]
    notices = [(k, line) for k, all_names in names.items() for line in notice_lines(k, all_names)]
    known = spark.createDataFrame([*texts.items(), *terms, *unmarked, *notices], "license string, text string")
    lines = canonical_lines(F.col("text"))
    both = F.explode(F.array(canonical_digest(whole_text(lines)), canonical_digest(F.array_join(lines, " "))))
    return known.select(both.alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, texts: dict[str, str] | None = None, names: dict[str, list[str]] | None = None) -> DataFrame:
    """``doc_id``, ``license`` and ``notices`` of every document.

    ``license`` is the licence whose text the whole document is, ``notices`` the licences that single
    lines name, sorted. Case, punctuation, line breaks, titles, copyright lines and equivalent spellings don't
    matter; any other difference does.

    A null or empty text has neither; repeated rows are scanned alike; other columns are ignored; an
    empty table gives no rows. The known digests are broadcast: a row for each text or name given.
    """
    known = known_digests(docs.sparkSession, LICENSE_TEXTS if texts is None else texts, LICENSE_NAMES if names is None else names)
    by_digest = F.create_map(*(F.lit(v) for r in known.collect() for v in (r.digest, r.license)))
    lines = docs.select("doc_id", canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    digests = lines.select("doc_id", canonical_digest(whole_text(F.col("lines"))).alias("digest"), F.transform("lines", canonical_digest).alias("line_digests"))
    notices = F.filter(F.transform("line_digests", lambda digest: F.try_element_at(by_digest, digest)), lambda name: name.isNotNull())
    return (
        digests.join(F.broadcast(known), "digest", "left")
        .select("doc_id", "license", F.array_sort(F.array_distinct(notices)).alias("notices"))
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
