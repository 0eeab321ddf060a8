"""Licence scan by canonical digests.

Texts are brought to one canonical form, in which case, punctuation, copyright
statements, holders' names and equivalent spellings no longer differ, and their digests are joined to
those of known licences. Only whole texts and whole lines match, never parts.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Entire licences, each in a file named by its id.
TEXTS = Path(__file__).with_name("licence_texts")
#: What follows the terms, such as advice on applying them; copies often leave it out.
_APPENDIX = re.compile(r"^\s*(END OF TERMS AND CONDITIONS|EXHIBIT A|Exhibit A|ADDENDUM|APPENDIX)\b", re.M)
_TITLES = {"BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
           "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "BSD License", "The BSD License"],
           "Zlib": ["zlib License", "The zlib License"]}


def stored_texts() -> list[tuple[str, str]]:
    """``licence, text`` of the stored licences in the forms they are copied in: with and without appendix, title and list marks."""
    forms = []
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text("utf-8")
        marks = list(_APPENDIX.finditer(text))
        cuts = [text, *(text[:at] for mark in marks for at in (mark.start(), mark.end()))]
        if path.stem in _TITLES:
            cuts += [re.sub(r"(?m)^\s*\d\. ", "", text)]
            cuts += [f"{title}\n{cut}" for title in _TITLES[path.stem] for cut in cuts]
        forms += [(path.stem, cut) for cut in cuts]
    return forms


#: Licence ids with the texts and notices that state them.
KNOWN = [
    ("MIT", _MIT), ("MIT", f"MIT License\n{_MIT}"), ("MIT", f"The MIT License\n{_MIT}"),
    ("MIT", f"The MIT License (MIT)\n{_MIT}"),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC), ("ISC", f"ISC License\n{_ISC}"), ("ISC", f"The ISC License\n{_ISC}"),
    ("ISC", _ISC.replace("and/or", "and")), ("ISC", f"ISC License\n{_ISC.replace('and/or', 'and')}"), ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."), ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *stored_texts(),
]
#: Spellings that licence texts use for the same word; the second one is canonical.
SPELLINGS = [("licence", "license"), ("sub-license", "sublicense"), ("non-infringement", "noninfringement"),
             ("organisation", "organization"), ("merchantibility", "merchantability"), ("&", " and "), ("https://", "http://")]
#: Lines that state a copyright: with a sign, a year, a blank to fill in or a name. Terms wrapped before "copyright
#: holders" and list items marked (c) are none, so (c) alone counts only with a year in its line.
_STATEMENT = (r"(?m)^[^\p{L}\p{N}\n]*(?:©|\([cC]\)(?=[^\n]*\b(?:19|20)\d\d\b)|(?i:all rights reserved)\b"
              r"|(?i:copyright)[ \t:,]*(?:©|\([cC]\)|\d{4}|[<\[{])"
              r"|C(?:opyright|OPYRIGHT)[ \t:]+(?!(?i:holders?|owners?|notices?|licen[cs]es?|laws?|act|and|or|in|is|treaty|interest|statements?|disclaimer)\b)\p{Lu})"
              r"[^\n]*$")
#: Phrases of canonical texts around the name of a holder, and the addresses that the GNU licences have had.
_HOLDER = r"\b(neither the names? of|software is provided by|in no event shall) .{1,200}? (nor the names? of|as is|be liable)\b"
_ADDRESS = r"\b(?:51 franklin st|59 temple pl|675 mass ave).{0,60}? usa\b ?"


def canonical_lines(text: F.Column) -> F.Column:
    """The non-empty lines of a text in canonical form; null has none."""
    text = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), _STATEMENT, ""))
    for spelling, canonical in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(canonical))
    lines = F.split(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), "\n")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")


def _digest(text: F.Column) -> F.Column:
    return F.sha2(F.regexp_replace(F.regexp_replace(text, _HOLDER, "$1 $2"), _ADDRESS, ""), 256)


def known_licences(spark: SparkSession, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """``digest, licence`` of stated licence texts, one row per digest."""
    rows = spark.createDataFrame(known, "licence string, text string")
    return (rows.select(_digest(F.array_join(canonical_lines(F.col("text")), " ")).alias("digest"), "licence")
            .groupBy("digest").agg(F.min("licence").alias("licence")))


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document and licence found: ``doc_id, licence, whole_text, lines``.

    ``whole_text`` says whether the document is nothing but that licence, and
    ``lines`` counts its lines that are. ``known`` has ``digest, licence`` and is a
    list of licences, not a corpus. Documents without a known licence, null and
    empty texts have no row. Rows that repeat a doc_id count together; other
    columns are ignored.
    """
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), canonical_lines(F.col("text").cast("string")).alias("lines"))
    texts = lines.select("doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.array_join("lines", " ").alias("text"))),
        F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text"))))).alias("part"))
    return (texts.select("doc_id", "part.whole", _digest(F.col("part.text")).alias("digest")).join(known, "digest")
            .groupBy("doc_id", "licence").agg(F.bool_or("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("lines")))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_licences(read_table(spark, tables_dir, "documents"), known_licences(spark))
