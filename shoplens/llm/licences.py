"""Licence notices in texts, by a trained paragraph classifier.

Every paragraph (line) is scored by a logistic regression over hashed words and word pairs,
with a class for each licence family, one for licences outside them and one for other text.
So that a notice counts as much inside a long line as in one of its own, stretches of several
lengths are scored too. The least probability of any licence is set on other text that the
model has not seen. A find is confirmed by comparing the stretch with the notices of its family.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import in_pieces, mix, run_hashes, text_bytes, word_starts, word_hashes

#: Usual short notices of each family, one sentence or paragraph each.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license. See the LICENSE file for details.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met.",
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "Released under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
        "SPDX-License-Identifier: Unlicense",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "Copyright by the author. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
}
#: Notices that name a licence of no family above. Names stand for any name; the model learns them with made-up ones.
UNKNOWN = "unknown"
UNKNOWN_NOTICES = ["Licensed under the {name} License.", "Released under the terms of the {name} Public License, version 2.",
                   "Distributed under the {name} licence.", "SPDX-License-Identifier: {name}"]
#: What such a notice has to look like.
UNKNOWN_TEMPLATE = re.compile(r"\b(?:licen[sc]ed|released|distributed|published|available|provided)\s+under\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?"
                              r"(?:[\w.+-]+\s+){1,5}licen[sc]e\b|\bSPDX-License-Identifier:\s*[\w.+-]+", re.IGNORECASE)
FAMILIES = [*NOTICES, UNKNOWN]
PLACES = 1 << 16
#: Documents whose paragraphs show what other text looks like; half of them set the threshold.
OTHER_DOCUMENTS = 1000
#: Altered copies of each notice to learn from.
COPIES = 30
STEPS, RATE, PENALTY = 150, 4.0, 1e-4
#: Share of other paragraphs that may pass the threshold, and the least one.
FALSE_FINDS, LEAST_PROBABILITY = 0.001, 0.5
#: Least share of word pairs that a paragraph and a notice have in common, of the shorter one.
CONFIRMED = 0.6
#: Likeliest families whose notices a find is compared with.
CANDIDATES = 3
#: Words of the stretches, each half over the one before. The longest hold every notice.
STRETCHES = (4, 8, 16, 32, 64)

FOUND = "doc_id long, paragraph long, family string, probability double, similarity double, text string"


def paragraphs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte at which each line begins, and the first line of each text (and the end)."""
    chars, at = text_bytes(texts)
    lines = np.unique(np.concatenate([at[:-1], np.flatnonzero(chars == 10) + 1]))
    lines = lines[lines < len(chars)]
    return lines, np.searchsorted(lines, at)


def _features(texts: pa.Array, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all runs of one and two words, and the line that each is in."""
    chars, at = text_bytes(texts)
    words, _ = word_hashes(texts, lower=True)
    line = np.searchsorted(lines, word_starts(chars, at)[0], "right") - 1
    pairs = run_hashes(words, 2)
    within = line[1:] == line[:-1]
    place = np.concatenate([words, pairs[within[:len(pairs)]]]) & np.uint64(PLACES - 1)
    return place.astype(np.int64), np.concatenate([line, line[1:][within]])


def stretches(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the end of each stretch, from the line of each word.

    Lines of up to the longest stretch are also stretches as a whole.
    """
    first = np.flatnonzero(np.diff(line, prepend=-1))
    sizes = np.diff(first, append=len(line))
    whole = sizes <= STRETCHES[-1]
    begins, ends = [first[whole]], [(first + sizes)[whole]]
    for length in STRETCHES:
        longer = sizes > length
        count = -(-(sizes[longer] - length) // (length // 2)) + 1
        k = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        last = np.repeat((first + sizes)[longer] - length, count)
        begins.append(np.minimum(np.repeat(first[longer], count) + k * (length // 2), last))
        ends.append(begins[-1] + length)
    return np.concatenate(begins), np.concatenate(ends)


def _summed(weights: np.ndarray, place: np.ndarray, line: np.ndarray, n: int) -> np.ndarray:
    scale = 1 / np.sqrt(np.maximum(np.bincount(line, minlength=n), 1))
    return np.stack([np.bincount(line, w[place], n) * scale for w in weights], 1)


def _shares(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def _licensed(shares: np.ndarray) -> np.ndarray:
    """The probability of the likeliest family or an unknown licence, from those of all classes."""
    return shares[:, :-2].max(1) + shares[:, -2]


def _pairs(text: str) -> set[int]:
    words, _ = word_hashes(pa.array([_plain(text)]), lower=True)
    return set((run_hashes(words, 2) if len(words) > 1 else words).tolist())


def _plain(text: str) -> str:
    """Signs other than those inside a word become white space."""
    return " ".join(w.strip(".,;:()\"'*#/!<>") for w in text.split())


NOTICE_PAIRS = {family: [_pairs(n) for n in notices] for family, notices in NOTICES.items()}


def _closest(text: str, family: str, whole: bool = True) -> tuple[float, set[int]]:
    """The similarity to the closest notice of the family, and the word pairs in common.

    The share is of the shorter one; a part of a line has to hold its share of the notice.
    """
    own = _pairs(text)
    if family == UNKNOWN:
        # Just enough to count, so that a notice of a family comes first where both are found.
        named = UNKNOWN_TEMPLATE.search(text)
        return (CONFIRMED, _pairs(named[0])) if named else (0.0, set())
    return max(((len(own & n) / max(1, min(len(own), len(n)) if whole else len(n)), own & n) for n in NOTICE_PAIRS[family]),
               key=lambda found: found[0])


def similarity(text: str, family: str) -> float:
    """The largest share of word pairs in common with a notice of the family, of the shorter one."""
    return _closest(text, family)[0]


@dataclass
class LicenceModel:
    """One row of weights per family and one for other text, shifts, and the least probability."""

    weights: np.ndarray
    shifts: np.ndarray
    threshold: float

    def probabilities(self, texts: pa.Array, lines: np.ndarray) -> np.ndarray:
        return _shares(_summed(self.weights, *_features(texts, lines), len(lines)) + self.shifts)

    def of_stretches(self, words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The same for stretches of the hashed words of all texts."""
        single, pairs = ((h & np.uint64(PLACES - 1)).astype(np.int64) for h in (words, run_hashes(words, 2)))
        scores = np.empty((len(begins), len(self.weights)), np.float32)
        scale = 1 / np.sqrt(2 * (ends - begins) - 1)
        for k, w in enumerate(self.weights):
            by_word, by_pair = (np.r_[0, np.cumsum(w[h], dtype=float)] for h in (single, pairs))
            scores[:, k] = (by_word[ends] - by_word[begins] + by_pair[ends - 1] - by_pair[begins]) * scale + self.shifts[k]
        return _shares(scores)


def _altered(notice: str, random: np.random.Generator) -> str:
    """A notice as it may be quoted: with words left out or changed, and a name or year added."""
    words = [w for w in notice.split() if random.random() > 0.1]
    extra = [f"{random.integers(1970, 2030)}", f"name{random.integers(1000)}"][:random.integers(3)]
    return " ".join([*extra, *words] if random.random() < 0.5 else [*words, *extra])


def fit(other: list[str]) -> LicenceModel:
    """Learn from altered notices and from paragraphs of other text, of which half set the threshold."""
    random = np.random.default_rng(11)
    names = [f"name{random.integers(1000)}" for _ in range(5)]
    known = NOTICES | {UNKNOWN: [n.format(name=name) for n in UNKNOWN_NOTICES for name in names]}
    notices = [(k, t) for k, f in enumerate(FAMILIES) for n in known[f] for t in [n, *(_altered(n, random) for _ in range(COPIES))]]
    other = [o for o in other if max(similarity(o, f) for f in FAMILIES) < CONFIRMED / 2]
    seen, unseen = other[::2], other[1::2]
    texts = [t for _, t in notices] + seen
    label = np.array([k for k, _ in notices] + [len(FAMILIES)] * len(seen))
    target = np.eye(len(FAMILIES) + 1)[label]
    weight = (1 / np.maximum(np.bincount(label, minlength=len(FAMILIES) + 1), 1))[label][:, None] / len(FAMILIES)

    def one_line_each(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        flat = pa.array([t.replace("\n", " ") + " " for t in texts], pa.string())
        return flat, text_bytes(flat)[1][:-1]

    place, line = _features(*one_line_each(texts))
    scale = 1 / np.sqrt(np.maximum(np.bincount(line, minlength=len(texts)), 1))
    used, place = np.unique(place, return_inverse=True)
    weights, shifts = np.zeros((len(FAMILIES) + 1, len(used))), np.zeros(len(FAMILIES) + 1)
    for _ in range(STEPS):
        error = weight * (target - _shares(_summed(weights, place, line, len(texts)) + shifts))
        shifts += RATE * error.sum(0)
        for k in range(len(weights)):
            weights[k] += RATE * (np.bincount(place, (error[:, k] * scale)[line], len(used)) - PENALTY * weights[k])
    whole = np.zeros((len(weights), PLACES), np.float32)
    whole[:, used] = weights
    model = LicenceModel(whole, shifts, LEAST_PROBABILITY)
    if unseen:
        best = _licensed(model.probabilities(*one_line_each(unseen)))
        model.threshold = float(min(0.99, max(LEAST_PROBABILITY, np.quantile(best, 1 - FALSE_FINDS))))
    return model


def learn_licences(docs: DataFrame, most: int = OTHER_DOCUMENTS) -> LicenceModel:
    """Fit a model; other text comes from at most ``most`` documents, chosen by hashed text.

    Of each, the first paragraph of 3 to 200 words is used.
    """
    line = F.try_element_at(F.filter(F.split("text", "\n"), lambda p: F.size(F.split(p, " ")).between(3, 200)), F.lit(1))
    ids = docs.where("doc_id is not null and text is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = (docs.join(F.broadcast(ids.distinct()), "doc_id", "left_semi").select(line.alias("line"))
            .where("line is not null").distinct().orderBy("line").limit(most).collect())
    return fit([r["line"] for r in rows])


def _distinct(found: list[tuple]) -> dict[str, tuple]:
    """The best find of each family in one line, from (similarity, probability, family, begin, end, common pairs).

    Families share wording, so of finds in one place that rest on mostly the same pairs only the best counts.
    """
    best: dict[str, tuple] = {}
    near: dict[int, list[tuple]] = {}
    for find in sorted(found, key=lambda f: (-f[0], f[4] - f[3], -f[1], f[3])):
        _, _, family, begin, end, common = find
        blocks = range(begin // STRETCHES[-1], (end - 1) // STRETCHES[-1] + 1)
        others = [f for b in blocks for f in near.get(b, ()) if f[3] < end and begin < f[4]]
        if any(2 * len(common & f[5]) > min(len(common), len(f[5])) for f in others):
            continue
        best.setdefault(family, find)
        for b in blocks:
            near.setdefault(b, []).append(find)
    return best


def find_licences(docs: DataFrame, model: LicenceModel, confirmed: float = CONFIRMED) -> DataFrame:
    """Find the licence notices of every whole text.

    Returns one row per paragraph and family found in it: doc_id, paragraph (its number in the
    text, from 0), family, probability, similarity (to the closest notice of the family) and
    the paragraph's text.

    Null and empty texts have no notices, a null doc_id is kept, repeated rows give repeated
    results, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "body", 1 << 20):
            texts = batch.column("body")
            lines, first = paragraphs(texts)
            words, _ = word_hashes(texts, lower=True)
            if not len(words):
                continue
            chars, at = text_bytes(texts)
            starts = word_starts(chars, at)[0]
            line = np.searchsorted(lines, starts, "right") - 1
            line_ends = np.append(lines[1:], len(chars))
            begins, ends = stretches(line)
            shares = model.of_stretches(words, begins, ends)
            found: dict[int, list[tuple]] = {}
            for k in np.flatnonzero(_licensed(shares) >= model.threshold):
                a, b, own = int(begins[k]), int(ends[k]), int(line[begins[k]])
                after = b == len(starts) or line[b] != own
                whole = after and (a == 0 or line[a - 1] != own)
                text = chars[starts[a]:line_ends[own] if after else starts[b]].tobytes().decode()
                # Families share wording, so the likeliest one that its notices confirm counts.
                for f in np.argsort(-shares[k, :-1])[:CANDIDATES]:
                    alike, common = _closest(text, FAMILIES[f], whole)
                    if alike >= confirmed:
                        found.setdefault(own, []).append((alike, float(shares[k][f]), FAMILIES[f], a, b, common))
                        break
            ids, rows = batch.column("id").to_pylist(), []
            for k in sorted(found):
                text, doc = chars[lines[k]:line_ends[k]].tobytes().decode().rstrip("\n"), int(np.searchsorted(first, k, "right")) - 1
                rows += [(ids[doc], int(k - first[doc]), family, probability, alike, text)
                         for alike, probability, family, *_ in _distinct(found[k]).values()]
            if rows:
                types = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 [f.split()[0] for f in FOUND.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("body")).mapInArrow(run, FOUND)


def licence_report(docs: DataFrame) -> DataFrame:
    """All licence notices in the documents, found by a model that knows these documents' other text."""
    return find_licences(docs, learn_licences(docs))
