"""Licence notices in documents.

The text is cut into overlapping windows of 5-word shingles, about as long as a
notice. A window and a notice that share a MinHash value in any band become a
candidate, and are compared by the share of the notice's shingles that the
document holds there. The number of bands follows from the smallest similarity
that a matching window can have, so that a match is missed with a probability of
``MISSED`` at most. The scan needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.words import ALPHANUMERIC, mix, window_hashes, word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
MISSED = 1e-4
_SLICE = 256  # rows scanned at once

_GNU = {
    "GPL-1.0": ("General", "1"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "AGPL-3.0": ("Affero General", "3"),
    "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_EDITIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _notices() -> dict[str, str]:
    """Common notices by SPDX identifier; "/" tells several notices of a licence apart."""
    notices = {
        "MIT": "Released under the MIT License.",
        "MIT/licensed": "Licensed under the MIT License.",
        "MIT/distributed": "Distributed under the MIT License.",
        "MIT/permission": (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "Apache-2.0/name": "under the Apache License 2.0",
        "Apache-2.0/header": (
            "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
            "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
        "Apache-1.1": "Licensed under the Apache License, Version 1.1.",
        # The opening is common to all BSD licences; what follows the second condition tells them apart.
        "LicenseRef-BSD": (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
        "BSD-2-Clause": "provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS",
        "BSD-3-Clause": "other materials provided with the distribution. Neither the name of",
        "BSD-3-Clause/numbered": "other materials provided with the distribution. 3. Neither the name of",
        "BSD-4-Clause": (
            "All advertising materials mentioning features or use of this software must display the following acknowledgement"),
        "ISC": "Licensed under the ISC License.",
        "ISC/released": "Released under the ISC License.",
        "ISC/permission": (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
        "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "MPL-1.1/name": "under the Mozilla Public License 1.1",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "MPL-2.0/name": "under the Mozilla Public License 2.0",
        "MPL-2.0/version": "under the Mozilla Public License, version 2.0",
        "EPL-1.0": "made available under the terms of the Eclipse Public License v1.0",
        "EPL-1.0/name": "under the Eclipse Public License 1.0",
        "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
        "EPL-2.0/v": "made available under the terms of the Eclipse Public License v2.0",
        "EPL-2.0/name": "under the Eclipse Public License 2.0",
        "EUPL-1.1": "Licensed under the EUPL, Version 1.1",
        "EUPL-1.2": "Licensed under the EUPL, Version 1.2",
        "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
        "Zlib": (
            "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
            "alter it and redistribute it freely"),
        "OFL-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
        "Artistic-2.0": "under the Artistic License 2.0",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "Unlicense/name": "Released under the Unlicense.",
        "CC0-1.0": "Licensed under CC0 1.0.",
        "CC0-1.0/name": "CC0 1.0 Universal",
        "CC0-1.0/waiver": "waived all copyright and related or neighboring rights to this work",
        "CC0-1.0/link": "https://creativecommons.org/publicdomain/zero/1.0/",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    }
    for name, (kind, version) in _GNU.items():
        notices[name] = f"This work is licensed under the GNU {kind} Public License, version {version}."
        notices[f"{name}/name"] = f"under the GNU {kind} Public License v{version}"
        notices[f"{name}/short"] = f"Licensed under the {name.partition('-')[0]}v{version}."
        notices[f"{name}/only"] = (
            f"under the terms of the GNU {kind} Public License version {version} as published by the Free Software Foundation")
        notices[f"{name}/header"] = (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
            f"License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version.")
    for version in ("1.1", "1.2", "1.3"):
        notices[f"GFDL-{version}"] = (
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            f"Documentation License, Version {version} or any later version published by the Free Software Foundation")
    for kind, title in _CREATIVE_COMMONS.items():
        for version, edition in _EDITIONS.items():
            name = f"CC-{kind}-{version}"
            notices[name] = f"Licensed under CC {kind} {version}."
            notices[f"{name}/name"] = f"licensed under a Creative Commons {title} {version} {edition} License"
            notices[f"{name}/link"] = f"https://creativecommons.org/licenses/{kind.lower()}/{version}/"
    for name in {n.partition("/")[0] for n in notices if not n.startswith("LicenseRef-")}:
        notices[f"{name}/tag"] = f"SPDX-License-Identifier: {name}"
    return notices


NOTICES = _notices()


def _bands() -> int:
    """Bands of one value each. A window has up to 4 times the notice's shingles, of which a quarter may be changed."""
    least = CONTAINMENT / (4 + 1 - CONTAINMENT)
    return int(np.ceil(np.log(MISSED) / np.log(1 - least)))


def _places(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``values`` holds any of ``wanted``: a table of the lowest bits rules most out."""
    table = np.zeros(1 << 12, dtype=bool)
    table[wanted & np.uint64(0xFFF)] = True
    likely = np.flatnonzero(table[values & np.uint64(0xFFF)])
    return likely[np.isin(values[likely], wanted)]


def _rivals(names: list[str], shingles: list[np.ndarray]) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """For each notice, those of other licences that hold half of its shingles: what only it has, and what only they have."""
    found = []
    for name, own in zip(names, shingles):
        others = [s for n, s in zip(names, shingles) if n.partition("/")[0] != name.partition("/")[0]]
        found.append([(np.setdiff1d(own, s), np.setdiff1d(s, own)) for s in others
                      if len(own) and 2 * np.isin(own, s).sum() >= len(own)])
    return found


def _is_own(place: np.ndarray, rivals: list[tuple[np.ndarray, np.ndarray]]) -> bool:
    """Whether the shingles of a place tell for a notice and not for a similar one, such as another version."""
    for own, other in rivals:
        held = np.isin(own, place).mean() if len(own) else CONTAINMENT
        if held == 0 or len(other) and np.isin(other, place).mean() > held:
            return False
    return True


def scan_licenses(documents: DataFrame, notices: dict[str, str]) -> DataFrame:
    """``doc_id, license, containment, first_word, last_word``: each notice found in each document.

    One row for a notice and document, for the fullest of its places; words are
    numbered from 0. Case and punctuation do not count. Of notices that differ in
    little, such as the version, the one whose own words are there is found.
    Notices of fewer than ``SHINGLE_WORDS`` words are found unchanged only.
    Documents without a notice, and null texts, give no row; repeated rows are
    repeated alike.
    """
    names = sorted(notices)
    hashes, firsts = word_hashes(pa.array([notices[n] for n in names], pa.string()), ALPHANUMERIC)
    if empty := [n for n, size in zip(names, np.diff(firsts)) if not size]:
        raise ValueError(f"notices without words: {empty}")
    values, at = window_hashes(hashes, firsts, SHINGLE_WORDS)
    owner = np.searchsorted(firsts, at, side="right") - 1
    shingles = [np.unique(values[owner == k]) for k in range(len(names))]
    rivals = _rivals(names, shingles)
    short: dict[int, dict[int, list[int]]] = {}  # by number of words and hash
    for size in range(1, SHINGLE_WORDS):
        values, at = window_hashes(hashes, firsts, size)
        for k in np.flatnonzero(np.diff(firsts) == size).tolist():
            short.setdefault(size, {}).setdefault(int(values[at == firsts[k]][0]), []).append(k)
    seeds = mix(np.arange(1, 2 * _bands() + 1, dtype=np.uint64)).reshape(2, -1)

    def permuted(x: np.ndarray, band: int) -> np.ndarray:
        return (x ^ seeds[0, band]) * (seeds[1, band] | np.uint64(1))

    # A notice with so few shingles that none may be missing is found by any one of them.
    whole_only: dict[int, list[int]] = {}
    least: dict[int, list[dict[int, list[int]]]] = {}  # by width and band: the notices with each MinHash value
    for k, s in enumerate(shingles):
        if len(s) and len(s) - 1 < CONTAINMENT * len(s):
            whole_only.setdefault(int(s[0]), []).append(k)
        elif len(s):
            bands = least.setdefault(1 << (len(s) - 1).bit_length(), [{} for _ in range(seeds.shape[1])])
            for band, members in enumerate(bands):
                members.setdefault(int(permuted(s, band).min()), []).append(k)

    def candidates(values: np.ndarray) -> set[tuple[int, int, int]]:
        """Notice, and range of shingles, of each window that shares a value with it."""
        found = set()
        for w in _places(values, np.array(list(whole_only), np.uint64)).tolist():
            found.update((k, max(0, w - SHINGLE_WORDS), w + SHINGLE_WORDS) for k in whole_only[int(values[w])])
        for band in range(seeds.shape[1]):
            blocks, size = permuted(values, band), 1
            for width in sorted(least):
                blocks, size = np.minimum.reduceat(blocks, np.arange(0, len(blocks), width // size)), width
                windows = np.minimum(blocks, np.append(blocks[1:], np.uint64(2**64 - 1)))
                members = least[width][band]
                for w in _places(windows, np.array(list(members), np.uint64)).tolist():
                    found.update((k, max(0, (w - 1) * width), (w + 3) * width) for k in members[int(windows[w])])
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(start, _SLICE)
                hashes, firsts = word_hashes(batch.column("text"), ALPHANUMERIC)
                values, at = window_hashes(hashes, firsts, SHINGLE_WORDS)
                best: dict[tuple[int, int], tuple] = {}

                def stretches(own: np.ndarray, size: int, row: int) -> Iterator[np.ndarray]:
                    """The shingles of each stretch as long as a notice that holds enough of it, or else the most."""
                    ends = np.searchsorted(own, own + size)
                    full = ends - np.arange(len(own))
                    for first in np.flatnonzero(full >= min(full.max(), CONTAINMENT * size)).tolist():
                        place = np.arange(max(0, own[first] - SHINGLE_WORDS), min(len(at), own[ends[first] - 1] + SHINGLE_WORDS + 1))
                        yield values[place[(at[place] >= firsts[row]) & (at[place] < firsts[row + 1])]]

                for k, a, b in sorted(candidates(values)) if len(values) else ():
                    hits = a + np.flatnonzero(np.isin(values[a:b], shingles[k]))
                    rows = np.searchsorted(firsts, at[hits], side="right") - 1
                    for row in np.unique(rows).tolist():
                        own = hits[rows == row]
                        share = len(np.unique(values[own])) / len(shingles[k])
                        if share >= CONTAINMENT and share > best.get((row, k), (0,))[0]:
                            if any(_is_own(place, rivals[k]) for place in stretches(own, len(shingles[k]), row)):
                                words = at[own[[0, -1]]] - firsts[row]
                                best[row, k] = (share, int(words[0]), int(words[1]) + SHINGLE_WORDS - 1)
                for size, members in short.items():
                    runs, begin = window_hashes(hashes, firsts, size)
                    for w in _places(runs, np.array(list(members), np.uint64)).tolist():
                        row = int(np.searchsorted(firsts, begin[w], side="right")) - 1
                        word = int(begin[w] - firsts[row])
                        for k in members[int(runs[w])]:
                            best.setdefault((row, k), (1.0, word, word + size - 1))
                found = sorted(best.items())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array([r for (r, _), _ in found], pa.int64())),
                    pa.array([names[k] for (_, k), _ in found], pa.string()),
                    pa.array([v[0] for _, v in found], pa.float64()), pa.array([v[1] for _, v in found], pa.int64()),
                    pa.array([v[2] for _, v in found], pa.int64())],
                    names=["doc_id", "license", "containment", "first_word", "last_word"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {doc_id}, license string, containment double, first_word long, last_word long")
