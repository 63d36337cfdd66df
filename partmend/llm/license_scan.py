"""Licence notices in texts: a paragraph classifier confirmed by comparison with templates.

A paragraph is a run of lines without an empty one between them; comment marks at
the ends of lines do not count, so a notice may be wrapped and stand in a comment.
Features are the word pairs and triples that occur in any licence template, so
ordinary prose has next to none.  A passage of a paragraph is looked at if it is
about as long as a sentence of a template and shares at least ``SHARED`` of its
pairs and triples.  A sparse multinomial logistic regression over the features
of the passage then names the licence family; class "unknown" stands for texts
that only resemble a licence.  It is fitted on passages cut from the templates,
with words dropped and exchanged, and on notices with the telling words removed.
Probabilities are calibrated by a temperature on passages that were kept out of
the fit.  A notice holds when its family is that of the template, with a
probability of at least ``CERTAIN``, when the passage has the words that tell the
family from its neighbours, and when it isn't negated ("not licensed under").  SPDX tags name their families themselves.

Null and empty texts have no notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmend.llm.tables import with_texts
from partmend.llm.textarrays import Texts, Words, mix, slices, words

CERTAIN = 0.7
SHARED = 0.6
PASSAGES = 60
UNKNOWN = "unknown"

# Notices by licence family, one sentence per entry, as their licensors publish them.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License",
        "Licensed under the GNU Library General Public License, version 2.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Licensed under the GNU Lesser General Public License, version 3.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC-BY-ND": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ],
    "CC-BY-NC-SA": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "CC-BY-NC-ND": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Licensed under the ISC License.",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
        "Licensed under the Eclipse Public License 2.0.",
    ],
    "Public domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    UNKNOWN: [
        "Licensed under the terms of the agreement that came with this product.",
        "This work is licensed under a commercial license, all rights reserved.",
        "This program is licensed under the terms of our own license, version 1.0.",
        "You may not use this file without permission of the copyright holder.",
        "Released under the terms that you can find in the LICENSE file.",
    ],
}

_TAG = re.compile(rb"SPDX-License-Identifier:[ \t]*([^\r\n]+)", re.IGNORECASE)
# Beginnings of SPDX licence names; the first that fits counts.
_TAG_FAMILIES = {
    "apache-2.0": "Apache-2.0",
    "mit": "MIT",
    "bsd-": "BSD",
    "0bsd": "BSD",
    "gpl-": "GPL",
    "agpl-": "AGPL",
    "lgpl-": "LGPL",
    "mpl-2.0": "MPL-2.0",
    "cc-by-sa-": "CC-BY-SA",
    "cc-by-nc-sa-": "CC-BY-NC-SA",
    "cc-by-nc-nd-": "CC-BY-NC-ND",
    "cc-by-nc-": "CC-BY-NC",
    "cc-by-nd-": "CC-BY-ND",
    "isc": "ISC",
    "epl-": "EPL",
    "cc-by-": "CC-BY",
    "cc0-": "Public domain",
    "unlicense": "Public domain",
}

# What a notice of a family must say, to be told from those that share most of its words.
_TELLING = {
    "GPL": rb"gnu general public",
    "AGPL": rb"gnu affero",
    "LGPL": rb"gnu (lesser|library)",
    "CC-BY": rb"(attribution|cc by) (?!non|share|no|nc|sa|nd)",
    "CC-BY-SA": rb"(attribution sharealike|cc by sa) ",
    "CC-BY-NC": rb"(attribution noncommercial|cc by nc) (?!share|no|sa|nd)",
    "CC-BY-ND": rb"(attribution noderiv|cc by nd)",
    "CC-BY-NC-SA": rb"(noncommercial sharealike|by nc sa)",
    "CC-BY-NC-ND": rb"(noncommercial noderiv|by nc nd)",
    "MIT": rb"\bmit\b|permission is hereby granted",
    "ISC": rb"\bisc\b|with or without fee",
    "EPL": rb"eclipse",
}
_NEGATED = re.compile(rb"\b(not|never|no longer|isn t|aren t|wasn t|nor) (\w+ ){0,2}(licen[cs]ed|released|distributed|available|covered|governed|subject|under)\b")
# Bytes around a passage in which its name or its negation may stand.
_AROUND = 60

_LINE_END = np.zeros(256, bool)
_LINE_END[[10, 13]] = True
_BREAKS = np.zeros(256, bool)
_BREAKS[[*range(9, 14), 32, *b'"(),:;']] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _bare(texts: Texts) -> Texts:
    """`texts` with full stops at word ends and all marks at both ends of lines turned into spaces."""
    data = texts.data.copy()
    lines = words(texts, separators=_LINE_END)
    letters = np.flatnonzero(_LETTER[data])
    first = np.append(letters, len(data))[np.searchsorted(letters, lines.start)]
    last = np.append(letters, -1)[np.searchsorted(letters, lines.end) - 1] + 1
    edge = np.zeros(len(data) + 1, np.int64)
    for start, end in ((lines.start, np.minimum(first, lines.end)), (np.maximum(last, lines.start), lines.end)):
        np.add.at(edge, start, 1)
        np.add.at(edge, end, -1)
    data[(np.cumsum(edge)[:-1] > 0) & ~_LINE_END[data]] = 32
    stop = np.flatnonzero(data == 46)
    after = data[np.minimum(stop + 1, len(data) - 1)]
    data[stop[_BREAKS[after] | (stop == len(data) - 1) | np.isin(stop + 1, texts.bounds)]] = 32
    return Texts(texts.first, data, texts.bounds)


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words, np.ndarray]:
    """Word pairs and triples: hash, first word and the word after the last; all words; and the paragraph of each word."""
    found = words(_bare(texts), separators=_BREAKS)
    data = texts.data
    ends = (data == 10) | ((data == 13) & (np.append(data[1:], 0) != 10))
    line = np.cumsum(ends)[found.start]
    paragraph = np.cumsum(np.append(False, (np.diff(line) > 1) | (np.diff(found.text) > 0))[: len(line)])
    first, last, value = [], [], []
    for width in (2, 3):
        n = max(0, len(line) - width + 1)
        total = sum(found.hash[k : k + n] * np.uint64(2 * k + 3) for k in range(width))
        same = np.flatnonzero(paragraph[:n] == paragraph[width - 1 :][:n])
        first.append(same)
        last.append(same + width)
        value.append(mix(np.asarray(total, np.uint64)[same] + np.uint64(width)) if n else np.zeros(0, np.uint64))
    return np.concatenate(value), np.concatenate(first), np.concatenate(last), found, paragraph


def _gram_sets(sentences: list[str]) -> list[np.ndarray]:
    sets = []
    for sentence in sentences:
        texts = next(slices(pa.array([sentence.replace("\n", " ")])))
        sets.append(np.unique(_grams(texts)[0]))
    return sets


@dataclass
class LicenceModel:
    families: list[str]
    known: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    templates: list[tuple[int, int, np.ndarray]]

    def probabilities(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        """Family probabilities of n paragraphs from their (row, feature) pairs, each pair once."""
        logits = np.tile(self.bias, (n, 1))
        np.add.at(logits, rows, self.weights[features])
        logits = logits / self.temperature
        logits = np.exp(logits - logits.max(1, keepdims=True))
        return logits / logits.sum(1, keepdims=True)


def fit_licences(templates: dict[str, list[str]] = TEMPLATES, seed: int = 3) -> LicenceModel:
    """Fit and calibrate the classifier on passages made from `templates`."""
    rng = np.random.default_rng(seed)
    families = list(templates)
    everything = " ".join(s for group in templates.values() for s in group).split()
    passages, labels = [], []
    for label, sentences in enumerate(templates.values()):
        for sentence in sentences:
            passages.append(sentence)
            labels.append(label)
            for _ in range(PASSAGES):
                parts = sentence.split()
                if len(parts) > 9:
                    start = rng.integers(0, len(parts) // 3)
                    parts = parts[start : start + rng.integers(len(parts) // 2, len(parts)) + 1]
                parts = [str(rng.choice(everything)) if rng.random() < 0.05 else p for p in parts if rng.random() > 0.03]
                passages.append(" ".join(parts))
                labels.append(label)
    sets = _gram_sets(passages)
    known = np.unique(np.concatenate([s for s in _gram_sets([s for group in templates.values() for s in group])]))
    whole = [
        (families.index(f), len(sentence.split()), np.isin(known, grams))
        for f, group in templates.items()
        if f != UNKNOWN
        for sentence, grams in zip(group, _gram_sets(group))
    ]
    x = np.stack([np.isin(known, s) for s in sets]).astype(np.float64)
    y = np.eye(len(families))[labels]
    fit = rng.random(len(x)) < 0.8
    weights, bias = np.zeros((len(known), len(families))), np.zeros(len(families))

    def chances(rows: np.ndarray, temperature: float) -> np.ndarray:
        logits = (rows @ weights + bias) / temperature
        logits = np.exp(logits - logits.max(1, keepdims=True))
        return logits / logits.sum(1, keepdims=True)

    for _ in range(400):
        error = (chances(x[fit], 1.0) - y[fit]) / fit.sum()
        weights -= 2.0 * (x[fit].T @ error)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 2e-4, 0)
        bias -= 0.5 * error.sum(0)
    losses = {t: -np.log((chances(x[~fit], t) * y[~fit]).sum(1) + 1e-12).mean() for t in np.geomspace(0.25, 4, 17)}
    return LicenceModel(families, known, weights, bias, float(min(losses, key=losses.get)), whole)


def _announced(texts: Texts, text: int, family: str, start: int, end: int) -> bool:
    """Whether the passage from `start` to `end` names the family and isn't negated."""
    first, last = max(start - _AROUND, int(texts.bounds[text])), min(end + _AROUND, int(texts.bounds[text + 1]))
    # The negation of an earlier sentence does not count; "v. 2.0" ends none.
    sentence = re.split(rb"(?<!\bv)[.;!?]\s", texts.data[first:end].tobytes().rstrip(b".;!? \r\n"))[-1]
    sentence, passage = (re.sub(rb"[^a-z0-9\x80-\xff]+", b" ", part.lower()) for part in (sentence, texts.data[start:last].tobytes() + b" "))
    return bool(re.search(_TELLING.get(family, b""), passage)) and not _NEGATED.search(sentence)


def _passages(texts: Texts, model: LicenceModel) -> Iterator[tuple[int, str, float, int, int]]:
    """(text, family, probability, start byte, end byte) of the passages that a template confirms; bytes count from the first text."""
    gram, first, last, found, paragraph = _grams(texts)
    place = np.minimum(np.searchsorted(model.known, gram), len(model.known) - 1)
    hit = np.flatnonzero(model.known[place] == gram)
    hit = hit[np.argsort(first[hit], kind="stable")]
    place, first, last = place[hit], first[hit], last[hit]
    if not len(hit):
        return
    lines = words(texts, separators=_LINE_END)
    limit = np.searchsorted(paragraph, paragraph[first], "right")
    for family, length, grams in model.templates:
        own = np.flatnonzero(grams[place])
        # A quarter more words than the template, for words put in.
        stop = np.searchsorted(first[own], np.minimum(first[own] + length * 5 // 4 + 2, limit[own]))
        least = SHARED * grams.sum()
        best: list[tuple[int, int, int]] = []
        for k in np.flatnonzero(stop - np.arange(len(own)) >= least):
            inside = own[k : stop[k]]
            shared = len(np.unique(place[inside]))
            if shared >= least:
                passage = (shared, int(first[own[k]]), int(last[inside].max()))
                if not best or best[-1][2] <= passage[1]:
                    best.append(passage)
                elif best[-1][0] < shared:
                    best[-1] = passage
        for _, start, end in best:
            inside = slice(*np.searchsorted(first, [start, end]))
            features = np.unique(place[inside][last[inside] <= end])
            chance = model.probabilities(np.zeros(len(features), np.int64), features, 1)[0]
            sure = chance.argmax() == family and chance[family] >= CERTAIN
            if sure and _announced(texts, int(found.text[start]), model.families[family], int(found.start[start]), int(found.end[end - 1])):
                top, bottom = np.searchsorted(lines.start, found.start[[start, end - 1]], "right") - 1
                yield int(found.text[start]), model.families[family], float(chance[family]), int(lines.start[top]), int(lines.end[bottom])


def _tags(texts: Texts) -> Iterator[tuple[int, str, float, int, int]]:
    """The families that SPDX tags name, in the form of `_passages`."""
    for m in _TAG.finditer(texts.data.tobytes()):
        text = int(np.searchsorted(texts.bounds, m.start(), "right")) - 1
        end = min(m.end(), int(texts.bounds[text + 1]))
        for name in re.findall(r"[a-z0-9.+-]+", texts.data[m.start(1) : end].tobytes().decode("latin-1").lower()):
            family = next((f for start, f in _TAG_FAMILIES.items() if name == start or start[-1] == "-" and name.startswith(start)), None)
            if family:
                yield text, family, 1.0, m.start(), end


def licences_in(texts: Texts, model: LicenceModel) -> list[tuple[int, str, float, int, int]]:
    """(text, family, probability, start byte, end byte) of every notice; those of a family that share a line are one."""
    found: list[tuple[int, str, float, int, int]] = []
    for text, family, chance, start, end in sorted([*_passages(texts, model), *_tags(texts)], key=lambda n: (n[0], n[1], n[3])):
        start, end = start - int(texts.bounds[text]), end - int(texts.bounds[text])
        if found and found[-1][:2] == (text, family) and start < found[-1][4]:
            _, _, before, start, last = found.pop()
            chance, end = max(chance, before), max(end, last)
        found.append((text, family, chance, start, end))
    return sorted(found, key=lambda n: (n[0], n[3]))


def document_licences(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """doc_id, families (sorted, each once) and notices for every row of `docs`.

    A notice has its family, the probability, and the code point range of its
    lines, or of its SPDX tag.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or fit_licences())
    notice = pa.struct([("family", pa.string()), ("probability", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches):
        for batch in batches:
            notices = [[] for _ in range(batch.num_rows)]
            for texts in slices(batch.column(1)):
                for row, family, chance, start, end in licences_in(texts, shared.value):
                    raw = texts.data[texts.bounds[row] :][:end]
                    before = int(((raw[:start] & 0xC0) != 0x80).sum())
                    length = int(((raw[start:] & 0xC0) != 0x80).sum())
                    notices[texts.first + row].append(
                        {"family": family, "probability": chance, "start": before, "end": before + length}
                    )
            families = [sorted({n["family"] for n in found}) for found in notices]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(families, pa.list_(pa.string())), pa.array(notices, pa.list_(notice))],
                names=["doc_id", "families", "notices"],
            )

    schema = "doc_id long, families array<string>, notices array<struct<family:string,probability:double,start:int,end:int>>"
    return with_texts(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
