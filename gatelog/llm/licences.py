"""Known licences in text, by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
in who holds the copyright.  The canonical form drops all of that, so that copies
have equal digests, and a hash join against the digests of known licences finds
them.  A document is looked up as a whole, and so is each of its lines, where
licence notices stand.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm.decontaminate import small_side

#: Licence notices and short licence texts by SPDX identifier.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This project is licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("MIT", """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
]
#: Usual headings of texts that are also found without one.
HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'),
    "Unlicense": ("The Unlicense", "Unlicense"),
}
#: Spellings that mean the same in a licence, the first replaced by the second.
SPELLINGS = [
    ("licence", "license"), ("sub license", "sublicense"), ("copyright owner", "copyright holder"), ("organisation", "organization"),
    ("authorisation", "authorization"), ("acknowledgement", "acknowledgment"), ("whilst", "while"), ("favour", "favor"),
    ("per cent", "percent"), ("non commercial", "noncommercial"), ("fulfilment", "fulfillment"), ("judgement", "judgment"),
]


#: Words that follow "copyright" inside licences; any other word there names a holder.
TERMS = ("holders?|notices?|and|owners?|ownership|lines?|laws?|disclaimer|the|interests?|permission|on|in|or|license|treaty|those|"
         "statements?|patent|like|if|doctrines|are|also|to|is|by")
#: A line that says who holds the copyright, or that rights are reserved, once punctuation is gone.
COPYRIGHT_LINE = rf"^(?:©|copyright (?:c |©|(?!(?:{TERMS})(?: |$)))|c (?=.*\b(?:19|20)[0-9]{{2}}\b)|all rights reserved(?: by .*)?$)"
#: "(c)" before a name in capitals, which tells a holder from an item of a list.
HOLDER = r"(?m)^[^\p{L}\p{N}\n(]*\([cC]\)(?=(?:[ \t]++(?:\p{Lu}[^\s]*+|and|of|the|contributors))++[ \t\r]*$)"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form: lower case, one spelling, single spaces for all but letters and digits.

    Lines that only name a copyright holder, with or without a year, or reserve all rights become empty.
    """
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_replace(text, HOLDER, "©")), "\r\n?", "\n"), r"[^\p{L}\p{N}\n©]+", " ")
    for other, usual in SPELLINGS:
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    return F.transform(F.split(plain, "\n", -1), lambda line: F.when(F.trim(line).rlike(COPYRIGHT_LINE), "").otherwise(F.trim(line)))


def canonical_text(lines: Column) -> Column:
    """The whole text's canonical form: its canonical lines as one."""
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def known_texts() -> list[tuple[str, str]]:
    """``KNOWN`` and the full texts in ``licence_texts``, with each usual heading and without, and without what follows their terms."""
    texts = [(name, text.partition("\n")[2] or text) for name, text in KNOWN]
    for file in files("gatelog.llm").joinpath("licence_texts").iterdir():
        text, end = file.read_text("utf-8"), "END OF TERMS AND CONDITIONS"
        terms = text.partition(end)[0]
        texts += [(file.name.removesuffix(".txt"), form) for form in {text, terms, terms + end if end in text else terms}]
    return texts + [(name, f"{heading}\n{text}") for name, text in texts if len(text) > 200 for heading in HEADINGS.get(name, ())]


def known_digests(known: DataFrame) -> DataFrame:
    """One ``licence`` for each ``digest`` of the canonical texts (columns ``licence`` and ``text``)."""
    forms = known.withColumn("lines", canonical_lines(F.col("text"))).select("licence", canonical_text(F.col("lines")).alias("form"))
    return forms.where("form != ''").groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``line``, ``licence``) for every document (line 0) and every line (from 1) that is a known licence.

    NULL and empty texts match nothing.  Repeated documents give repeated rows,
    and so do repeated lines under their own numbers.  No other column is read.
    As long as the known licences are few, they go to the documents and not the other way round.
    """
    forms = docs.select(F.col(doc_id).alias("doc_id"), canonical_lines(F.col(text)).alias("lines"))
    parts = forms.select("doc_id", F.posexplode(F.concat(F.array(canonical_text(F.col("lines"))), "lines")).alias("line", "form"))
    return parts.select("doc_id", "line", F.sha2("form", 256).alias("digest")).join(small_side(known_digests(known)), "digest") \
        .select("doc_id", "line", "licence")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences and licence notices in the documents: document, line (0: all of it) and SPDX identifier."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_licences(docs, spark.createDataFrame(known_texts(), "licence string, text string"))
