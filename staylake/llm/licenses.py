"""License scans: whole texts looked up by the digest of their canonical form.

Canonical form: copyright lines go, letters are lower-cased, spelling variants
are made equal, and everything but letters and digits becomes one space.  Two
copies of a licence that differ in these only have the same digest, which is
joined to the digests of known licences.

Long licences lie in ``license_texts``, one file each, named after the licence.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby, islice, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.llm.tables import corpus_table

#: Spellings that count as equal in licences: variant and standard form.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "catalogue": "catalog", "centre": "center", "emphasised": "emphasized", "favour": "favor",
    "favourite": "favorite", "fulfil": "fulfill", "fulfilment": "fulfillment", "https": "http",
    "initialise": "initialize", "judgement": "judgment", "labelling": "labeling", "labour": "labor",
    "licence": "license", "licenced": "licensed", "maximise": "maximize", "modelled": "modeled",
    "noncommercial": "non commercial", "offence": "offense", "optimise": "optimize", "organisation": "organization",
    "organise": "organize", "practise": "practice", "programme": "program", "realise": "realize",
    "recognise": "recognize", "signalling": "signaling", "sublicence": "sublicense", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful",
}

#: The same for pairs of words.
PHRASES = {"copyright holder": "copyright owner", "non infringement": "noninfringement", "per cent": "percent",
           "sub license": "sublicense"}

WORD = re.compile(r"[^\W_]+")
COPYRIGHT_LINE = re.compile(r"^\W*(?:copyright|\(c\)|©)(?:\s|:|\(c\)|©|\d)[^\n]*$", re.IGNORECASE | re.MULTILINE)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:"""
BSD_CONDITIONS = [
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the {owner} nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission."""]
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE {owners} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE {liable} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_OWNERS = [("copyright holder", "COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("University", "REGENTS", "REGENTS")]

APACHE_HEADER = [
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at""",
    "http://www.apache.org/licenses/LICENSE-2.0",
    """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""]

#: First passage of the GNU licences' standard header.
GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public
License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later
version."""
GNU_VERSIONS = [("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
                ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
                ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]

#: The address in the GNU licences, and what other copies have there.
GNU_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA")
GNU_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                 "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
                 "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]

#: Known texts: a name, the kind of text, and the text.  Notices state a licence in one sentence.
KNOWN = [
    ("MIT", "license", MIT),
    ("MIT", "license", "MIT License\n" + MIT),
    ("MIT", "license", "The MIT License (MIT)\n" + MIT),
    ("ISC", "license", ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER),
    ("ISC", "license", "ISC License\n" + ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER),
    ("0BSD", "license", ISC_GRANT + ISC_DISCLAIMER),
    ("MIT", "notice", "Released under the MIT License."),
    ("MIT", "notice", "Licensed under the MIT License."),
    ("Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "notice", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "notice", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "notice", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "notice", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "notice", "Licensed under CC0 1.0."),
    ("all-rights-reserved", "notice", "All rights reserved."),
    *(("Apache-2.0", "notice", "\n".join(APACHE_HEADER[:n])) for n in (1, 2, 3)),
    *((license, "notice", GNU_HEADER.format(work=work, name=name, version=version))
      for license, name, version in GNU_VERSIONS for work in ("program", "library", "file", "software")),
    ("MPL-2.0", "notice", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-1.1", "notice", """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/"""),
    ("CC0-1.0", "notice", """To the extent possible under law, the author(s) have dedicated all copyright and related and
neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty."""),
]


def bsd_licenses() -> Iterator[tuple[str, str, str]]:
    """The BSD licences with two and three conditions, numbered or not, with and without a title."""
    for n, numbered, reserved, title, (owner, owners, liable) in product(
            (2, 3), (True, False), ("", "All rights reserved.\n"), ("", "BSD {}-Clause License\n", "The BSD {}-Clause License\n"),
            BSD_OWNERS):
        conditions = [f"{i}. {c}" if numbered else c for i, c in enumerate(BSD_CONDITIONS[:n], 1)]
        text = "\n".join([title.format(n) + reserved + BSD_GRANT, *conditions, BSD_DISCLAIMER])
        yield f"BSD-{n}-Clause", "license", text.format(owner=owner, owners=owners, liable=liable)


def long_licenses() -> Iterator[tuple[str, str, str]]:
    """The licences in ``license_texts``, with and without the advice that follows their terms."""
    for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        for form in {text, terms, terms + end}:
            for address in GNU_ADDRESSES if GNU_ADDRESS.search(form) else [""]:
                yield path.stem, "license", GNU_ADDRESS.sub(address, form)


def canonical(text: str) -> str:
    """Canonical form of a whole text; one of copyright lines alone becomes empty."""
    words = WORD.findall(COPYRIGHT_LINE.sub("", text).lower())
    form = " ".join([SPELLINGS.get(w, w) for w in words])
    for variant, standard in PHRASES.items():
        form = form.replace(variant, standard)
    return form


def digest(text: str) -> str | None:
    """SHA-256 of a text's canonical form; None if nothing is left of the text."""
    form = canonical(text)
    return hashlib.sha256(form.encode()).hexdigest() if form else None


def passage_digests(text: str) -> Iterator[tuple[int, str | None]]:
    """Digests of the whole text (as line -1), of each line, and of each run of lines with words, at its first line."""
    whole = digest(text)
    yield -1, whole
    lines = text.split("\n")
    for worded, run in groupby(range(len(lines)), lambda i: WORD.search(lines[i]) is not None):
        if worded:
            run = list(run)
            yield from ((i, digest(lines[i])) for i in run)
            if len(run) > 1:
                yield run[0], whole if len(run) == len(lines) else digest("\n".join(lines[run[0]:run[-1] + 1]))


def add_digest(texts: DataFrame, text: str = "text", name: str = "digest") -> DataFrame:
    """Add the SHA-256 of each text's canonical form; NULL if nothing is left of the text."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([digest(t.as_py() or "") for t in batch.column(batch.schema.get_field_index(text))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    texts = texts.drop(name)
    return texts.mapInArrow(digests, T.StructType([*texts.schema, T.StructField(name, T.StringType())]))


def known_licenses(spark: SparkSession, known: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Distinct (digest, license, kind) of known texts; by default of all that this module has."""
    texts = spark.createDataFrame(known or [*KNOWN, *bsd_licenses(), *long_licenses()], "license string, kind string, text string")
    return add_digest(texts).select("digest", "license", "kind").distinct()


def scan_licenses(texts: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``texts`` whose whole text is a known one, with ``license`` and ``kind``.

    NULL texts, empty ones and those of copyright lines alone match nothing.
    Repeated rows each match; a text known under two names gives a row for
    each; other columns pass through, and columns named ``license`` or ``kind``
    are replaced.
    """
    marked = add_digest(texts.drop("license", "kind"), text, "_digest")
    return marked.join(known.withColumnRenamed("digest", "_digest"), "_digest").drop("_digest")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence of every document in a corpus folder."""
    return stated_licenses(corpus_table(spark, data_dir, "documents"))


def stated_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence of every document: whether it is a licence text, and what its lines state.

    One row per document: ``license_text`` (the licence that the whole text is,
    if any), ``notices`` (licences stated by lines of their own, or by several
    lines between blank ones, sorted) and ``line_numbers`` (where they begin, from 0).
    Each row is judged by itself, so repeated and NULL ids are fine.  NULL and
    empty texts state nothing, texts of any length are read whole, other columns
    are ignored, and an empty table gives an empty result.
    """
    spark, docs = docs.sparkSession, docs.select(F.col(doc_id).alias("id"), text)
    schema = T.StructType([T.StructField("row", T.LongType()), docs.schema["id"], T.StructField("line", T.IntegerType()),
                           T.StructField("digest", T.StringType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each row one line -2 without a digest, then the digests of its passages."""
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = ((i, *found) for i, t in enumerate(batch.column(1))
                    for found in chain([(-2, None)], passage_digests(t.as_py() or "")) if found[1] or found[0] == -2)
            while part := list(islice(rows, 10_000)):
                at, line, found = zip(*part)
                at = np.array(at)
                yield pa.RecordBatch.from_arrays([pa.array(first + at), batch.column(0).take(pa.array(at)), pa.array(line, pa.int32()),
                                                  pa.array(found, pa.string())], schema.names)
            first += batch.num_rows

    known = F.broadcast(known_licenses(spark))  # a few hundred rows
    found = docs.mapInArrow(digests, schema).join(known, "digest", "left").where("license is not null or line = -2")
    inside = F.col("line") >= 0
    return found.groupBy("row", "id").agg(
        F.min(F.when(F.col("line") == -1, F.col("license"))).alias("license_text"),
        F.array_sort(F.collect_set(F.when(inside, F.col("license")))).alias("notices"),
        F.array_sort(F.collect_set(F.when(inside, F.col("line")))).alias("line_numbers")).drop("row").withColumnRenamed("id", doc_id)
