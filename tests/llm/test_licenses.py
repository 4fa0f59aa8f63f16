"""License notices against a search for every template at every place."""

import random
import re
from functools import cache

import pytest

from dimweave.llm.licenses import NOTICES, SHORT_NOTICES, document_licenses, find_licenses
from tests.conftest import data_dir
from tests.llm.rows import documents


def runs(text, size):
    own = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return [tuple(own[i : i + size]) for i in range(len(own) - size + 1)]


@cache
def shingled(notice, size):
    return frozenset(runs(notice, size))


def plain(text):
    """Every stretch up to twice as long as a notice, anywhere in the text, unless a fuller one overlaps it."""
    found = []
    for size, known in ((5, NOTICES), (3, SHORT_NOTICES)):
        own = runs(text, size)
        every = set(own)
        for name, notices in known.items():
            for notice in notices:
                wanted = shingled(notice, size)
                if len(wanted & every) < 0.8 * len(wanted):
                    continue
                for i in (i for i, run in enumerate(own) if run in wanted):
                    near = own[i : i + 2 * len(wanted)]
                    here = wanted.intersection(near)
                    if len(here) >= 0.8 * len(wanted):
                        end = i + max(near.index(run) for run in here) + size
                        found.append((len(here) + size - 1, len(here) / len(wanted), name, i, end))
    kept = []
    for match in sorted(found, reverse=True):
        if not any(k[:2] > match[:2] and k[3] < match[4] and match[3] < k[4] for k in kept):
            kept.append(match)
    return sorted({match[2] for match in kept})


def test_equals_search(spark):
    rng = random.Random(2)
    say = lambda n: " ".join(rng.choice(["a", "under", "the", "license", "word"]) for _ in range(n))
    every = [n for notices in NOTICES.values() for n in notices]
    bsd = NOTICES["BSD"][0]
    assert "binary" in bsd
    rows = [(i, f"{say(rng.randrange(40))} {rng.choice(every).upper() if i % 3 else ''}. {say(rng.randrange(40))}") for i in range(200)]
    rows += [(900, None), (901, ""), (902, "Licensed under"), (903, "x " * 50_000 + every[0]), (904, bsd), (904, bsd)]
    rows += [(905, bsd.replace("binary", "other"))]
    found = find_licenses(documents(spark, rows, "id licenses matches")).collect()
    assert sorted((r.doc_id, r.licenses) for r in found) == sorted((i, plain(t)) for i, t in rows)
    assert find_licenses(documents(spark, rows).limit(0)).count() == 0


def test_usual_notices(spark):
    gnu = "it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or"
    wanted = {
        "The code is licensed under the MIT License.": ["MIT"],
        "# SPDX-License-Identifier: MIT": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0-only */": ["GPL-2.0"],
        f"You can redistribute it and/or modify {gnu.format('General', 3)}": ["GPL-3.0"],
        f"You can redistribute it and/or modify {gnu.format('General', 2)}": ["GPL-2.0"],
        f"You can redistribute it and/or modify {gnu.format('Lesser General', 2.1)}": ["LGPL-2.1"],
        f"You can redistribute it and/or modify {gnu.format('Affero General', 3)}": ["AGPL-3.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
        "Dual-licensed under the MIT license, or distributed under the Apache License 2.0": ["Apache-2.0", "MIT"],
        "He was licensed under the new rules and released under bail": [],
    }
    found = find_licenses(documents(spark, list(enumerate(wanted)))).collect()
    assert {r.doc_id: r.licenses for r in found} == dict(enumerate(wanted.values()))


def test_tables(spark):
    root = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert all(r.licenses == plain(texts[r.doc_id]) for r in document_licenses(spark, root).collect())


def test_notices_need_a_shingle(spark):
    with pytest.raises(ValueError, match="fewer than 5"):
        find_licenses(documents(spark, [(1, "a")]), {"X": ("too short",)})
