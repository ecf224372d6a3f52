"""Licences of files: notices compared with templates, and inheritance from directories.

Whole texts, headers, paragraphs and lines that mention a licence are compared with
templates by the cosine of TF-IDF vectors, whose document frequencies come from
all files. The largest part close to a template decides, because licences such as the
BSD ones begin alike. Licences of many pages are known by their title and their header.
A file without a notice of its own inherits the licence of the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import slices
from quarry.session import ship_library, write_version

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_END = """The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN
NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed
to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations under the License."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the
Free Software Foundation, either version {1} of the License, or (at your option) any later version."""
_GNU_END = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the GNU {0}
along with this program. If not, see <https://www.gnu.org/licenses/>."""
_GNU_LICENCES = [
    ("GPL-1.0", "General Public License", 1, "February 1989"),
    ("GPL-2.0", "General Public License", 2, "June 1991"),
    ("GPL-3.0", "General Public License", 3, "29 June 2007"),
    ("LGPL-2.0", "Library General Public License", 2, "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", 2.1, "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", 3, "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", 3, "19 November 2007"),
]

#: SPDX identifiers and the notices, headers, titles and texts that stand for them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", _MIT),
    ("MIT", f"MIT License {_MIT} {_MIT_END}"),
    ("BSD-2-Clause", f"{_BSD} {_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD} {_BSD_THIRD} {_BSD_END}"),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *[(f"{name}-only", f"GNU {title} Version {n}, {date}") for name, title, n, date in _GNU_LICENCES],
    *[(f"{name}-or-later", _GNU.format(title, n)) for name, title, n, _ in _GNU_LICENCES],
    *[(f"{name}-or-later", f"{_GNU} {_GNU_END}".format(title, n)) for name, title, n, _ in _GNU_LICENCES],
]
#: What a part must mention to be compared; every template does.
CUE = re.compile(r"licen[cs]e|permission|redistribution", re.IGNORECASE)
#: Least cosine of a notice to its template.
MIN_COSINE = 0.8
#: Names of files that license their directory; a path that ends in a slash is the directory's own page.
DIRECTORY_FILES = ("license", "licence", "copying", "notice", "")

_TERM = re.compile(r"\w+(?:[-.]\w+)*")
#: Tags inside a sentence, and all others, which end a paragraph.
_INLINE = re.compile(r"</?(?:a|abbr|b|cite|code|em|font|i|small|span|strong|sub|sup|u)(?:\s[^>]*)?>", re.IGNORECASE)
_TAG = re.compile(r"<[^>]*>")
#: Between headers stand blank lines; between the paragraphs of a comment, lines without a word.
_HEADERS = re.compile(r"\n\s*\n")
_PARAGRAPHS = re.compile(r"\n(?:[^\w\n]*\n)+")


def terms(line: str) -> Counter:
    return Counter(_TERM.findall(line.lower()))


def notices(text: str) -> Iterator[list[Counter]]:
    """Terms of the parts that mention a licence: the whole text, then headers, paragraphs and lines."""
    if CUE.search(text):
        text = _TAG.sub("\n\n", _INLINE.sub("", text)).strip()
        parts, seen = [text], set()
        for cut in (None, _HEADERS, _PARAGRAPHS, re.compile("\n")):
            parts = [p for part in parts for p in (cut.split(part) if cut else [part]) if CUE.search(p)]
            new = dict.fromkeys(p for p in parts if p not in seen)
            seen.update(new)
            yield [terms(p) for p in new]


class Templates:
    """TF-IDF vectors of the templates; a term outside them weighs as much as their rarest."""

    def __init__(self, templates: list[tuple[str, str]], frequencies: dict[str, int], files: int):
        counts = [(name, terms(text)) for name, text in templates]
        self.idf = {t: math.log((1 + files) / (1 + frequencies.get(t, 0))) + 1 for _, c in counts for t in c}
        self.other = max(self.idf.values())
        self.names = [name for name, _ in counts]
        self.sizes = [c.total() for _, c in counts]
        self.weights = defaultdict(list)
        for k, (_, c) in enumerate(counts):
            for t, n in c.items():
                self.weights[t].append((k, n * self.idf[t] ** 2 / self.norm(c)))
        self.weights = dict(self.weights)

    def norm(self, counts: Counter) -> float:
        return math.sqrt(sum((n * self.idf.get(t, self.other)) ** 2 for t, n in counts.items()))

    def best(self, notice: Counter) -> tuple[float, str]:
        """Highest cosine and the licence it belongs to; of equal ones the first by name.

        Long texts are alike in their common words, so a text over twice as long as a template isn't close to it.
        """
        sums = [0.0] * len(self.names)
        for t, n in notice.items():
            for k, weight in self.weights.get(t, ()):
                sums[k] += n * weight
        length, size = self.norm(notice), notice.total()
        cosines = ((round(x / length, 12) if size <= 2 * own else 0.0, name) for x, own, name in zip(sums, self.sizes, self.names, strict=True))
        return min(cosines, key=lambda x: (-x[0], x[1]))

    def licence(self, text: str) -> tuple[float, str] | tuple[None, None]:
        """Cosine and licence of the largest part that is close to a template."""
        for parts in notices(text):
            found = min(map(self.best, parts), key=lambda x: (-x[0], x[1]), default=(0.0, ""))
            if found[0] >= MIN_COSINE:
                return found
        return None, None


def own_licences(files: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """``path``, ``licence`` and ``cosine`` of all rows; both null without a notice close to a template."""
    spark = files.sparkSession
    vocabulary = sorted({t for _, text in templates for t in terms(text)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = Counter(), 0
        for part in slices(batches):
            for text in part["text"].to_pylist():
                n += 1
                found.update(set(_TERM.findall((text or "").lower())).intersection(vocabulary))
        yield pa.RecordBatch.from_pydict({"term": ["", *vocabulary], "files": [n, *(found[t] for t in vocabulary)]})

    counts = dict(map(tuple, files.select("text").mapInArrow(count, "term string, files long").groupBy("term").agg(F.sum("files")).collect()))
    known = spark.sparkContext.broadcast(Templates(templates, counts, counts.get("", 0)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            best = [known.value.licence(text or "") for text in part["text"].to_pylist()]
            columns = {"path": part["path"], "licence": pa.array([name for _, name in best], pa.string()), "cosine": pa.array([c for c, _ in best], pa.float64())}
            yield pa.RecordBatch.from_pydict(columns)

    return files.select("path", "text").mapInArrow(compare, "path string, licence string, cosine double")


def licence_of_files(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licence of every row of ``path`` and ``text``.

    ``origin`` is ``notice`` for a file's own licence, the directory's path for an
    inherited one, and null where none is known. Null paths and texts have no
    licence to inherit or to show. If a directory has several licence files,
    the closest to a template counts, then the first by name.
    """
    ship_library(files.sparkSession)
    own = write_version(own_licences(files, templates), "own_licences").withColumn("directory", F.regexp_extract("path", r"^(.*/)[^/]*$", 1))
    name = F.lower(F.regexp_extract("path", r"([^/.]*)(\.[^/]*)?$", 1))
    holders = own.filter(F.col("licence").isNotNull() & name.isin(*DIRECTORY_FILES) & (F.col("directory") != ""))
    holders = holders.groupBy(F.col("directory").alias("above")).agg(F.min(F.struct(-F.col("cosine"), "licence"))["licence"].alias("inherited"))
    directories = own.filter(F.col("licence").isNull() & (F.col("directory") != "")).select("directory").distinct()
    steps = F.split(F.expr("substr(directory, 1, length(directory) - 1)"), "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/")))
    nearest = (
        directories.withColumn("above", F.explode(above))
        .join(holders, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("inherited", "above"), F.length("above")).alias("nearest"))
    )
    joined = own.join(nearest, "directory", "left")
    return joined.select(
        "path",
        F.coalesce("licence", "nearest.inherited").alias("licence"),
        F.when(F.col("licence").isNotNull(), "notice").otherwise(F.col("nearest.above")).alias("origin"),
        "cosine",
    )


def licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all web pages, with host and path of the address as file path."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = F.regexp_replace("url", r"^[a-z]+://|[?#].*$", "")
    return licence_of_files(pages.select(path.alias("path"), F.col("html").alias("text")))
