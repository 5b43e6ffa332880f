"""License notices and full license texts in documents, found by MinHash bands and confirmed by containment.

Texts and notices become hashes of five successive words.  Both are cut into
windows of successive hashes: texts into adjoining ones, notices at every
place.  A notice uses the largest window of which an unbroken copy must hold a
whole one wherever the cuts of the text fall, so that all bands of that window
agree.  Shared bands retrieve notices; a notice counts as present if the
document holds at least 80% of its hashes, those of a short one in one place
with the last, which names the version.  Notices of up to six hashes have
windows of one, for which the hashes themselves are looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Public license notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: What licenses are called after "licensed under the" and the like.
TITLES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL v2", "GNU GPLv2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL v3", "GNU GPLv3", "GPL v3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "GNU LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
}
OPENINGS = ("licensed under the", "released under the", "distributed under the", "available under the",
            "published under the", "provided under the", "terms of the")
#: The notice that the GNU licenses ask for in each file.
GNU_NOTICE = "of the GNU {} as published by the Free Software Foundation; either version {}"
GNU = {"GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
       "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3")}
#: Licenses whose text is also part of another one's.
PART_OF = {"BSD-2-Clause": "BSD-3-Clause"}
SHINGLE_WORDS = 5
WINDOWS = (1, 4, 16)
BANDS = 4
LEAST_SHARE = 0.8


def all_notices() -> list[tuple[str, str]]:
    """Names and texts of all known notices: single lines, usual wordings and the full licenses of ``licenses/``."""
    usual = [(name, f"{opening} {title}") for name, titles in TITLES.items() for title in titles for opening in OPENINGS]
    gnu = [(name, GNU_NOTICE.format(*parts)) for name, parts in GNU.items()]
    full = [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
            for file in files("martforge.llm").joinpath("licenses").iterdir() if file.name.endswith(".txt")]
    return [*NOTICES.items(), *usual, *gnu, *full]


def _among(values: Iterable[int]) -> str:
    """SQL that tells whether ``x`` is one of the hashes; Spark looks it up in a hash set, however many there are."""
    return f"x -> x IN ({', '.join(f'{v}L' for v in sorted(set(values)))})"


def shingles(text: Column) -> Callable[[DataFrame], DataFrame]:
    """Adds ``shingles``: a hash for each five successive words, case and punctuation aside."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    chain = lambda word, k: F.xxhash64(word, *[F.get("w", k + i) for i in range(1, SHINGLE_WORDS)])
    whole = F.slice("w", F.lit(1), F.greatest(F.size("w") - SHINGLE_WORDS + 1, F.lit(0)))
    return lambda rows: rows.withColumn("w", found).withColumn("shingles", F.transform(whole, chain)).drop("w")


def bands(window: int, step: int) -> Column:
    """The band values of all windows of ``window`` hashes that start ``step`` apart."""
    if window == 1:
        return F.col("shingles")
    last = F.size("shingles") - window
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step))).otherwise(
        F.array().cast("array<int>"))
    smallest = lambda k, band: F.array_min(F.transform(
        F.slice("shingles", k + 1, F.lit(window)), lambda x: F.xxhash64(x, F.lit(band))))
    # A second argument of the inner function would be taken for the element's index.
    band = lambda b: F.transform(starts, lambda k: F.xxhash64(smallest(k, b), F.lit(b)))
    return F.flatten(F.array(*map(band, range(BANDS))))


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """``doc_id`` and ``licenses``, the sorted names of the notices each text holds.

    Known are short notices and the full texts of common licenses; ``notices``
    gives others instead.

    * A NULL or short text holds none; repeated rows give repeated results.
    * Notices of fewer than five words are refused.
    * An empty table gives an empty result; other columns are not read.
    """
    texts = sorted(set(all_notices() if notices is None else notices.items()))
    known = shingles(F.col("text"))(docs.sparkSession.createDataFrame(texts, "name string, text string"))
    known = sorted(known.select("name", "shingles", *[bands(w, 1).alias(f"bands_{w}") for w in WINDOWS]).collect())
    if short := [n["name"] for n in known if not n["shingles"]]:
        raise ValueError(f"notices need {SHINGLE_WORDS} words at least: {short}")
    window = lambda n: max(w for w in WINDOWS if 2 * w - 1 <= len(n["shingles"]))
    hits, found = {}, []
    for w in sorted(set(map(window, known))):
        wanted = _among(v for n in known if window(n) == w for v in n[f"bands_{w}"])
        hits[f"hits_{w}"] = F.expr(f"filter(bands_{w}, {wanted})")
    for n in known:
        w, own = window(n), n["shingles"]
        retrieved = F.expr(f"exists(hits_{w}, {_among(n[f'bands_{w}'])})")
        held = F.size(F.array_distinct(F.expr(f"filter(shingles, {_among(own)})"))) >= LEAST_SHARE * len(set(own))
        if w < max(WINDOWS):
            # Parts of a short notice count only where they stand together, before its last hash.
            near = f"slice(shingles, greatest(1, i - {len(own) + 1}), least(i, {len(own) + 2}))"
            share = f"size(array_intersect({near}, array({', '.join(f'{v}L' for v in own)}))) >= {LEAST_SHARE * len(set(own))}"
            held = F.expr(f"exists(sequence(1, size(shingles)), i -> shingles[i - 1] = {own[-1]}L AND {share})")
        found.append(F.when(retrieved, F.when(held, F.lit(n["name"]))))
    rows = shingles(F.col("text"))(docs.select("doc_id", "text")).select("doc_id", "shingles")
    rows = rows.withColumns({f"bands_{h[5:]}": bands(int(h[5:]), int(h[5:])) for h in hits}).withColumns(hits)
    # Most documents have no hit at all.
    some = F.greatest(F.lit(0), *map(F.size, hits)) > 0 if hits else F.lit(False)
    names = F.when(some, F.array_distinct(F.array_compact(F.array(*found)))).otherwise(F.array().cast("array<string>"))
    rows = rows.select("doc_id", names.alias("licenses"))
    for part, whole in PART_OF.items():
        rows = rows.withColumn("licenses", F.when(
            F.array_contains("licenses", whole), F.array_remove("licenses", part)).otherwise(F.col("licenses")))
    return rows
