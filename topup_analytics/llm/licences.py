"""Licence notices in documents, by Dice coefficient over word bigrams.

Each line, each paragraph of several lines and each other sentence is compared with
known notices and their sentences:
twice the number of shared word pairs over the sum of both numbers of pairs. Two
texts of very different length can't be similar enough, so the number of pairs
prunes notices and lines before any pair is compared. Texts without any of the
words that a match can't lack are passed over first.
"""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup_analytics.llm.tables import bound, filled

#: Least Dice coefficient of a match.
SIMILARITY = 0.8

#: Where a sentence ends: at a mark before white space, or at an empty line.
SENTENCE_END = r"(?<=[.!?:;])\s+|\n[ \t\r]*\n"
#: Words from which a sentence of a notice is compared on its own.
SENTENCE_WORDS = 8

#: Customary notices and texts of common licences, paragraph by paragraph, by SPDX identifier; wording that
#: several versions share stands under the family's name.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS "
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    (
        "MIT",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    (
        "MIT",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN "
        "NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
        "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
        "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    (
        "BSD",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    (
        "BSD",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    (
        "BSD",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR "
        "ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
        "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
        "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
        "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF "
        "ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.",
    ),
    (
        "GPL-2.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 2 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "GPL",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
        "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public "
        "License for more details.",
    ),
    (
        "LGPL-2.1-or-later",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the "
        "License, or (at your option) any later version.",
    ),
    (
        "LGPL-3.0-or-later",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ),
    (
        "LGPL",
        "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
        "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General "
        "Public License for more details.",
    ),
    (
        "AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ),
    (
        "AGPL",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
        "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General "
        "Public License for more details.",
    ),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    (
        "MPL-2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


#: Full texts of longer licences, one file for each SPDX identifier.
TEXTS = Path(__file__).with_name("licence_texts")
#: What follows the terms: advice on how to apply the licence, worded like notices.
AFTER_TERMS = re.compile(r"^\s*(?:END OF TERMS AND CONDITIONS|Exhibit A\b)", re.MULTILINE)


def full_texts() -> list[tuple[str, str]]:
    """The paragraphs of the licences in ``TEXTS``; those that several GNU licences share stand under ``GPL``."""
    owner: dict[str, str] = {}
    for path in sorted(TEXTS.glob("*.txt")):
        for paragraph in re.split(r"\n\s*\n", AFTER_TERMS.split(path.read_text("utf-8"))[0]):
            text = " ".join(paragraph.split())
            if len(text.split()) >= SENTENCE_WORDS:
                owner[text] = path.stem if owner.get(text, path.stem) == path.stem else "GPL"
    return [(licence, text) for text, licence in owner.items()]


def with_sentences(notices: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The notices and their longer sentences, each once."""
    parts = [(licence, part) for licence, text in notices for part in re.split(SENTENCE_END, text)]
    return list(dict.fromkeys([*notices, *(p for p in parts if len(p[1].split()) >= SENTENCE_WORDS)]))


def plain_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def needed_words(notices: list[tuple[str, str]], ratio: float) -> str:
    """A pattern for lower-cased text that is found in every text similar to a notice.

    A match holds at least one in ``ratio`` of a notice's pairs. So it holds one
    of some words, if more pairs than may be missing contain them; long words
    that few notices use are taken first, as they are rare elsewhere.
    """
    uses = Counter(word for _, text in notices for word in set(plain_words(text)))
    chosen: set[str] = set()
    for _, text in notices:
        words = plain_words(text)
        pairs = set(zip(words, words[1:], strict=False))
        for word in sorted(set(words), key=lambda w: (-len(w), uses[w], w)):
            if sum(not chosen.isdisjoint(pair) for pair in pairs) > len(pairs) * (1 - 1 / ratio) + 1e-9:
                break
            chosen.add(word)
    by_letter = {w[0]: "|".join(v[1:] for v in sorted(chosen) if v[0] == w[0]) for w in sorted(chosen)}
    return r"(?<![\p{L}\p{N}])(?:" + "|".join(f"{a}(?:{rest})" for a, rest in by_letter.items()) + r")(?![\p{L}\p{N}])"


def normalised(text: Column) -> Column:
    """Lower-cased letters and digits, other characters as single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def word_pairs(text: Column) -> Column:
    """Distinct hashes of neighbouring words of a normalised text."""

    def pairs(words: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.size(words) - 2)
        made = F.transform(numbers, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))
        return F.when(F.size(words) > 1, F.array_distinct(made))

    return bound(F.split(text, " "), pairs)


def licence_notices(
    docs: DataFrame, notices: list[tuple[str, str]] | None = None, similarity: float = SIMILARITY
) -> DataFrame:
    """One row for each line, paragraph or sentence that matches a notice: the licence and how similar it is.

    Without ``notices``, the customary ones and the full texts are looked for.
    Columns: ``doc_id``, ``passage`` (its number in the document: lines first,
    from 0, then paragraphs, then sentences that are neither), ``licence`` and ``similarity``. Of several
    notices the most similar counts, then the first by licence. A null or empty
    text has no match; repeated rows match each. Other columns are left out.
    """
    spark = docs.sparkSession
    notices = with_sentences(NOTICES) + full_texts() if notices is None else with_sentences(notices)
    known = (
        spark.createDataFrame(notices, "licence string, notice string")
        .select("licence", "notice", word_pairs(normalised(F.col("notice"))).alias("pairs"))
        .select("licence", "notice", F.size("pairs").alias("notice_pairs"), F.explode("pairs").alias("pair"))
    )
    ratio = (2 - similarity) / similarity
    needed = needed_words(notices, ratio)
    longest = int(max(len(plain_words(text)) for _, text in notices) * ratio) * 2  # repeated pairs count once, so leave room for them

    lines = F.split(filled(), "\n")
    paragraphs = F.filter(F.split(filled(), r"\n[ \t\r]*\n"), lambda p: F.contains(F.trim(p), F.lit("\n")))
    sentences = F.split(filled(), SENTENCE_END)
    parts = bound(
        F.concat(lines, paragraphs),
        lambda known: F.concat(known, F.filter(sentences, lambda s: ~F.array_contains(known, s))),
    )
    passages = docs.where(F.lower("text").rlike(needed)).select("doc_id", F.monotonically_increasing_id().alias("row"), F.posexplode(parts))
    sized = (
        passages.select("doc_id", "row", F.col("pos").alias("passage"), normalised(F.col("col")).alias("words"))
        .where(F.col("words").rlike(needed))
        .where(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) <= longest)
        .select("doc_id", "row", "passage", word_pairs(F.col("words")).alias("pairs"))
        .select("doc_id", "row", "passage", F.size("pairs").alias("n_pairs"), F.explode("pairs").alias("pair"))
    )
    in_reach = (F.col("n_pairs") <= F.col("notice_pairs") * ratio) & (F.col("notice_pairs") <= F.col("n_pairs") * ratio)
    shared = sized.join(F.broadcast(known), "pair").where(in_reach)
    matches = (
        shared.groupBy("doc_id", "row", "passage", "licence", "notice", "n_pairs", "notice_pairs")
        .agg(F.count(F.lit(1)).alias("common"))
        .withColumn("similarity", 2 * F.col("common") / (F.col("n_pairs") + F.col("notice_pairs")))
        .where(F.col("similarity") >= similarity)
    )
    best = F.min(F.struct((-F.col("similarity")).alias("order"), "licence")).alias("best")
    return matches.groupBy("doc_id", "row", "passage").agg(best).select(
        "doc_id", "passage", F.col("best.licence").alias("licence"), (-F.col("best.order")).alias("similarity")
    )
