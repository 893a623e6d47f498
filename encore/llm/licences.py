"""Licence scans: passages compared with licence templates.

Texts and templates are normalised to their letters and digits and compared
by the Dice coefficient of their sets of word bigrams.  A passage may begin and
end at any word, across lines and paragraphs, and is at most half as long again
as the template.  It can only reach the threshold where enough of a template's
bigrams lie close together, so passages are compared there alone.

Licences with a version are only found where their version stands.  Headings such
as "MIT License" and lines such as "License: MIT" are too short to tell from prose,
so they count where they are all there is in a line.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache, partial
from importlib.resources import files
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import (
    constants, hash_spans, mix, text_bytes, text_slices, word_bounds)

MIN_DICE = 0.8
# Everything in ASCII but letters and digits.
_SEPARATORS = tuple(b for b in range(128) if not chr(b).isalnum())

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
    "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
    "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
    "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")

# A notice that grants nothing; it also stands beside licences, which go first.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence notices and short texts by SPDX identifier; the folder licence_texts
# has the longer texts.  The titles of the Creative Commons licences tell apart
# their legal codes, which differ in little else.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software. " + _WARRANTY],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation, either version 3 "
        "of the License, or (at your option) any later version."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation; either version 2 "
        "of the License, or (at your option) any later version."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
        "of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies."],
    "CC-BY-4.0": [
        "Creative Commons Attribution 4.0 International Public License",
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International Public License",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License."],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
        "License."],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International Public License",
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
        "License."],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License",
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
        "International License."],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
        "International License."],
    "CC0-1.0": ["Licensed under CC0 1.0."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of "
        "the GNU Lesser General Public License as published by the Free Software Foundation; either "
        "version 2.1 of the License, or (at your option) any later version."],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of "
        "the GNU Lesser General Public License as published by the Free Software Foundation; either "
        "version 3 of the License, or (at your option) any later version."],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU Affero General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version."],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}

# Headings that name a licence.
TITLES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "Zlib": "zlib License",
    "Apache-2.0": "Apache License 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "MPL-2.0": "Mozilla Public License 2.0",
    "GPL-2.0": "GNU General Public License v2.0",
    "GPL-3.0": "GNU General Public License v3.0",
    "LGPL-2.1": "GNU Lesser General Public License v2.1",
    "LGPL-3.0": "GNU Lesser General Public License v3.0",
    "AGPL-3.0": "GNU Affero General Public License v3.0",
}


@dataclass(frozen=True)
class _Template:
    """``numbers`` are the places of its distinct bigrams among those of all
    templates; ``length`` counts repeated bigrams too.  ``version`` is the place of
    the bigram that states the version, or -1.  A passage like a template with
    ``fills_line`` has its lines to itself."""

    licence: str
    numbers: np.ndarray
    length: int
    version: int
    fills_line: bool


def _bigrams(words: np.ndarray) -> np.ndarray:
    """Hash of each pair of neighbouring words."""
    first, second = constants(2, 31)
    return mix(words[:-1] * first + mix(words[1:]) * second)


def _words(texts: pa.Array):
    data, offsets = text_bytes(texts)
    starts, ends = word_bounds(data, offsets, _SEPARATORS)
    return data, offsets, starts, ends, hash_spans(data, starts, ends)


def _version_bigram(licence: str, own: np.ndarray) -> np.uint64 | None:
    """The bigram among ``own`` that states the version in the licence's name."""
    number = re.search(r"(\d+)\.(\d+)$", licence)
    forms = [f"{number[1]} {number[2]}", f"version {number[1]}"] if number else []
    stated = (_bigrams(_words(pa.array([form]))[-1])[0] for form in forms)
    return next((bigram for bigram in stated if bigram in own), None)


@dataclass(frozen=True)
class Templates:
    """Templates to compare with, and the sorted bigrams of all of them."""

    listed: list[_Template]
    bigrams: np.ndarray


def prepare_templates(texts: list[tuple[str, str]],
                      lines: list[tuple[str, str]] = ()) -> Templates:
    """Templates from pairs of licence and text; texts of one word match nothing.
    Those in ``lines`` are only found where they fill a line."""
    listed = [(licence, _bigrams(_words(pa.array([text]))[-1]), fills_line)
              for pairs, fills_line in ((texts, False), (lines, True)) for licence, text in pairs]
    every = np.unique(np.concatenate([np.zeros(0, np.uint64), *[own for _, own, _ in listed]]))
    templates = []
    for licence, own, fills_line in listed:
        if len(own):
            version = _version_bigram(licence, own)
            templates.append(_Template(
                licence, np.searchsorted(every, np.unique(own)).astype(np.int32), len(own),
                -1 if version is None else int(np.searchsorted(every, version)), fills_line))
    return Templates(templates, every)


@lru_cache(maxsize=1)
def default_templates() -> Templates:
    """The notices in ``TEMPLATES``, the texts in the folder licence_texts, and for
    each of these licences its SPDX tag, its title and the line "License: ..."."""
    texts = [(licence, text) for licence, own in TEMPLATES.items() for text in own]
    for file in (files("encore.llm") / "licence_texts").iterdir():
        texts.append((file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")))
    names = sorted({licence for licence, _ in texts} - {ALL_RIGHTS_RESERVED})
    texts += [(name, f"SPDX-License-Identifier: {name}") for name in names]
    return prepare_templates(texts, [*TITLES.items(), *[(name, f"License: {name}") for name in names]])


def best_window(bigrams: np.ndarray, shared: np.ndarray, size: int,
                lengths: np.ndarray) -> tuple[int, int, float]:
    """The run of bigrams most like a template, as start, end and Dice.

    ``shared`` marks the bigrams that the template has, ``size`` is its number
    of distinct ones.  All runs of the given lengths are compared, then the
    ends of the best one are moved to where they fit best.
    """
    n = len(bigrams)
    order = np.argsort(bigrams, kind="stable")
    again = bigrams[order[1:]] == bigrams[order[:-1]]
    before, after = np.full(n, -1), np.full(n, n)
    before[order[1:][again]] = order[:-1][again]
    after[order[:-1][again]] = order[1:][again]
    at = np.arange(n)

    def distinct(own, length):
        """Distinct bigrams among ``own`` in the run from each position: one counts
        for the runs that reach it and begin after its last occurrence."""
        first = np.maximum(np.maximum(before[own] + 1, own - length + 1), 0)
        return np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(own + 1, minlength=n + 1))

    start, end, best = 0, n, 0.0
    for length in lengths:
        dice = 2.0 * distinct(at[shared], length) / (distinct(at, length) + size)
        top = int(dice.argmax())
        if dice[top] > best:
            start, end, best = top, min(top + int(length), n), float(dice[top])
    # Of ends that fit equally well the outer one, as licences repeat phrases.
    for _ in range(2):
        new = before[start:] < start
        dice = 2.0 * np.cumsum(new & shared[start:]) / (np.cumsum(new) + size)
        end = n - int(dice[::-1].argmax())
        new = (after[:end] >= end)[::-1]
        dice = 2.0 * np.cumsum(new & shared[:end][::-1]) / (np.cumsum(new) + size)
        start = int(dice[::-1].argmax())
    return start, end, float(dice.max())


def scan_texts(texts: pa.Array, templates: Templates | None = None,
               min_dice: float = MIN_DICE) -> list[list[dict]]:
    """Licences found in each text, best first, with the passage's bytes."""
    templates = templates or default_templates()
    every = templates.bigrams
    data, offsets, starts, ends, words = _words(texts)
    found: list[dict[str, dict]] = [{} for _ in range(len(texts))]
    if len(words) < 2 or not len(every):
        return [[] for _ in found]
    bigrams = _bigrams(words)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    number = np.minimum(np.searchsorted(every, bigrams), len(every) - 1)
    listed = np.flatnonzero((every[number] == bigrams) & (rows[1:] == rows[:-1]))
    number = number[listed]
    # Dice = 2 |A & T| / (|A| + |T|) is at most 2 min / (min + max).
    ratio = (2 - min_dice) / min_dice

    def fills_line(first, last):
        """Whether the words from ``first`` to ``last`` are alone in their lines."""
        row = rows[first]
        before = ends[first - 1] if first and rows[first - 1] == row else offsets[row]
        after = (starts[last + 1] if last + 1 < len(words) and rows[last + 1] == row
                 else offsets[row + 1])
        return ((before == offsets[row] or 10 in data[before:starts[first]])
                and (after == offsets[row + 1] or 10 in data[ends[last]:after]))

    # Texts lie too far apart for a passage to reach from one into the next.
    apart = listed + rows[listed] * (int(ratio * max(t.length for t in templates.listed)) + 1)
    passages = []
    for template in templates.listed:
        size = len(template.numbers)
        has = np.zeros(len(every), dtype=bool)
        has[template.numbers] = True
        own = np.flatnonzero(has[number])
        least = ceil(size / ratio)
        if len(own) < least:
            continue
        reach = apart[own]
        dense = np.flatnonzero(reach[least - 1:] - reach[:len(own) - least + 1]
                               < ratio * template.length)
        if not len(dense):
            continue
        lengths = np.unique(np.linspace(least, ratio * template.length, 12).astype(int))
        # Runs that overlap are one region; a passage lies in one region.
        for group in np.split(dense, np.flatnonzero(np.diff(dense) >= least) + 1):
            places = own[group[0]:group[-1] + least]
            hits = listed[places]
            first = hits[0]
            shared = np.zeros(hits[-1] - first + 1, dtype=bool)
            shared[hits - first] = True
            start, end, dice = best_window(bigrams[first:hits[-1] + 1], shared, size, lengths)
            start, end = int(first + start), int(first + end)
            inside = number[places[(hits >= start) & (hits < end)]]
            if (dice >= min_dice and (template.version < 0 or template.version in inside)
                    and (not template.fills_line or fills_line(start, end))):
                passages.append((template.fills_line, -dice, start - end, template.licence, start, end))
    # A passage belongs to the template it is most like, the longer one of equals;
    # titles go last, as they often stand above the text.
    taken = np.zeros(len(words), dtype=bool)
    for _, less_dice, _, licence, first, last in sorted(passages):
        if 2 * taken[first:last + 1].sum() < last + 1 - first:
            taken[first:last + 1] = True
            row = rows[first]
            found[row].setdefault(licence, {
                "licence": licence, "dice": -less_dice, "start": int(starts[first] - offsets[row]),
                "end": int(ends[last] - offsets[row])})
    return [sorted(x.values(), key=lambda m: (
        m["licence"] == ALL_RIGHTS_RESERVED, -m["dice"], m["licence"])) for x in found]


_MATCHES = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()),
                               ("start", pa.int32()), ("end", pa.int32())]))


def _scan(templates, batches):
    for batch in batches:
        for part in text_slices(batch, "text", 4 << 20):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(scan_texts(part.column(1), templates), _MATCHES)],
                names=["id", "matches"])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: DataFrame | None = None) -> DataFrame:
    """The licences named or quoted in each document.

    ``templates`` is a table of ``licence`` and ``text`` to look for, read on
    the driver; by default common licences are (see ``default_templates``).  Where a
    licence's name ends in a version that its text states, a passage must state it too.

    Returns one row per document: the id, ``licence`` and ``dice`` of the best
    match (NULL where none reaches 0.8) and ``matches``, the best passage for
    each licence found with its ``start`` and ``end`` (bytes of the text).
    NULL, empty and one-word texts match nothing; ids may repeat or be NULL;
    other columns are ignored; an empty table gives an empty result.
    """
    wanted = default_templates() if templates is None else prepare_templates(
        [tuple(row) for row in templates.select("licence", "text").dropna().collect()])
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_scan, wanted),
        f"id {id_type}, matches array<struct<licence:string,dice:double,start:int,end:int>>")
    best = F.get("matches", F.lit(0))
    return found.select(F.col("id").alias(id_col), best["licence"].alias("licence"),
                        best["dice"].alias("dice"), "matches")
