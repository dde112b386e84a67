"""Licence notices and licence texts inside documents, by likeness to templates.

Texts are reduced to lower-case words.  A passage is compared with a template by the Dice
coefficient of their sets of word pairs.  A passage alike enough must share so many pairs that at
least one of the template's few rarest is among them, so most documents are passed over quickly.

In the others, a passage of up to a template's size is fitted wherever the shared pairs are dense
enough, across line breaks.  Of passages that overlap, the one that explains most words counts.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.9

#: Names that notices give to licences.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}

NOTICES = ["Licensed under {}", "Released under {}", "Distributed under {}", "This work is licensed under {}"]

_WARRANTY = """
    IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
    USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
    STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
    ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and
    the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. {}
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED.
""" + _WARRANTY

#: Licence texts that are often copied whole, without their copyright lines.
TEXTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
    """,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS
        IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
        DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
        NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
    """,
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format("""
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.
    """),
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
    """,
}

#: The notice of the GNU licences, their names and versions in it, and its usual endings.
_GNU = """
    This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the
    Free Software Foundation, either version {version} of the License, or (at your option) any later version. This {what} is
    distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy of
    the GNU {name} along with this {what}{ending}
"""
GNU_NAMES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
GNU_ENDINGS = [
    ". If not, see https://www.gnu.org/licenses/.",
    "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
]
GNU_NOTICES = [
    (licence, _GNU.format(what=what, name=name, version=version, ending=ending))
    for licence, (name, version) in GNU_NAMES.items() for what in ("program", "library") for ending in GNU_ENDINGS
]

_WORD = re.compile(r"\w+")


def word_pairs(text: str) -> list[tuple[str, str]]:
    """Successive pairs of the lower-case words of a text."""
    words = _WORD.findall(text.lower())
    return list(zip(words, words[1:]))


def dice(a: set, b: set) -> float:
    return 2 * len(a & b) / (len(a) + len(b))


class Template:
    """A named text as its set of word pairs."""

    def __init__(self, name: str, text: str, threshold: float):
        self.name, self.threshold = name, threshold
        ordered = word_pairs(text)
        self.first, self.last, self.length, self.pairs = ordered[0], ordered[-1], len(ordered), set(ordered)
        #: Fewest pairs that a passage alike enough shares, and most that it has.
        self.least = math.ceil(threshold / (2 - threshold) * len(self.pairs) - 1e-9)
        self.longest = math.floor((2 - threshold) / threshold * len(ordered) + 1e-9)

    def _fit(self, pairs: list[tuple[str, str]], start: int) -> tuple[float, int, int]:
        """Similarity, negative start and end of the most similar passage from ``start`` on."""
        seen, shared, best = set(), 0, (0.0, -start, start)
        for at in range(start, min(start + self.longest, len(pairs))):
            if pairs[at] not in seen:
                seen.add(pairs[at])
                if pairs[at] in self.pairs:
                    shared += 1
                    similarity = 2 * shared / (len(self.pairs) + len(seen))
                    if similarity > best[0]:
                        best = (similarity, -start, at + 1)
            elif pairs[at] == self.last and at - start < self.length and best[0] == 2 * shared / (len(self.pairs) + len(seen)):
                best = (best[0], -start, at + 1)  # the text ends with words that it had before
        return best

    def passages(self, pairs: list[tuple[str, str]], places: dict[tuple[str, str], list[int]]) -> Iterator[tuple[float, int, int]]:
        """``similarity, start, end`` of passages alike enough that don't overlap, for the places of each pair."""
        hits = sorted(at for pair in self.pairs & places.keys() for at in places[pair])
        dense = [
            at for i, at in enumerate(hits[:max(0, len(hits) - self.least + 1)])
            if hits[i + self.least - 1] - at < self.longest and (i == 0 or hits[i - 1] < at - 1 or pairs[at] == self.first)
        ]
        slack, i = self.longest - self.least, 0
        while i < len(dense):
            best, tried, last = (0.0, -dense[i], 0), i, bisect_right(dense, dense[i] + slack)
            while tried < last:  # a better start may be followed by one that is better still
                best = max(best, *(self._fit(pairs, at) for at in dense[tried:last]))
                tried, last = last, max(last, bisect_right(dense, slack - best[1]))
            similarity, start, end = best
            if similarity >= self.threshold:
                yield similarity, -start, end
                last = bisect_left(dense, end)
            i = last


class Templates:
    """Named templates, found by the rarest of their word pairs."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float = THRESHOLD):
        self.threshold = threshold
        self.all = [Template(name, text, threshold) for name, text in templates]
        uses = Counter(pair for template in self.all for pair in template.pairs)
        self.by_rare_pair: dict[tuple[str, str], list[Template]] = defaultdict(list)
        for template in self.all:
            # long words are rarer in other texts
            rarest = sorted(template.pairs, key=lambda pair: (-min(map(len, pair)), uses[pair], pair))
            for pair in rarest[:len(rarest) - template.least + 1]:
                self.by_rare_pair[pair].append(template)

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """``licence, similarity, first_line, n_lines`` of each licence in a text, lines numbered from 0."""
        words = _WORD.findall((text or "").lower())
        if self.by_rare_pair.keys().isdisjoint(zip(words, words[1:])):
            return []
        words, lines = self._words(text)
        pairs, places = list(zip(words, words[1:])), defaultdict(list)
        for at, pair in enumerate(pairs):
            places[pair].append(at)
        near = {id(x): x for pair in self.by_rare_pair.keys() & places.keys() for x in self.by_rare_pair[pair]}
        passages = []
        for template in near.values():
            for similarity, start, end in template.passages(pairs, places):
                # pairs in both, less those in only one of the two
                size = len(template.pairs) + len(set(pairs[start:end]))
                passages.append((round((1.5 * similarity - 1) * size, 6), similarity, template.name, start, end))
        found, taken = [], bytearray(len(pairs))
        for _, similarity, name, start, end in sorted(passages, reverse=True):
            if not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                found.append((start, name, similarity, lines[start], lines[end] - lines[start] + 1))
        return [x[1:] for x in sorted(found)]

    def _words(self, text: str) -> tuple[list[str], list[int]]:
        """The words of a text and their line numbers, without copyright lines that name no licence."""
        words, lines = [], []
        for number, line in enumerate(text.split("\n")):
            some = _WORD.findall(line.lower())
            if some[:1] != ["copyright"] or not self.by_rare_pair.keys().isdisjoint(zip(some, some[1:])):
                words += some
                lines += [number] * len(some)
        return words, lines


def full_texts() -> list[tuple[str, str]]:
    """Name and text of the long licences, from the folder ``licence_texts``."""
    files = sorted((resources.files(__package__) / "licence_texts").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files if file.name.endswith(".txt")]


@cache
def standard_templates() -> Templates:
    """Notices in their usual wordings, and the licence texts."""
    notices = [
        (licence, form.format(article + name))
        for licence, names in NAMES.items() for name in names for form in NOTICES for article in ("", "the ")
    ]
    return Templates([*notices, *TEXTS.items(), *GNU_NOTICES, *full_texts()])


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["doc_id", "licence", "similarity", "first_line", "n_lines"]
    for batch in batches:
        found = [(doc_id, *x) for doc_id, text in zip(batch["doc_id"], batch["text"]) for x in standard_templates().scan(text)]
        yield pd.DataFrame(found, columns=columns).astype({"doc_id": "Int64"})


def find_licences(docs: DataFrame) -> DataFrame:
    """One row for each licence notice or text found in a document.

    Columns: ``doc_id, licence, similarity, first_line, n_lines``, lines numbered from 0.  Null
    and empty texts have none, repeated rows give theirs each, and a null ``doc_id`` is returned
    as null.  Of equally similar templates the last licence by name counts.  Other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInPandas(_scan, "doc_id long, licence string, similarity double, first_line int, n_lines int")
