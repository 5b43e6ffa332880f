"""Distances between sources against a plain version, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from martforge.llm import source_divergence as module
from martforge.llm.source_divergence import pair_sums, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_version(rows, ranks=200):
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in [[x or "" for x in r] for r in rows]:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        groups[lang, source].update(terms)
        holders[lang].update(set(terms))
    out = []
    for (lang, source), own in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]
        whole = Counter()
        for (other, _), counts in groups.items():
            if other == lang:
                whole.update(counts)

        def share(counts, term):
            return 1 + 10**9 * (counts[term] + 1) // (sum(counts[t] for t in kept) + len(kept))

        def added(p, q):
            return (p - q) * (p - q) // q

        pairs = [(-sum(added(share(own, t), share(counts, t)) for t in kept), other)
                 for (l, other), counts in groups.items() if l == lang and other != source]
        terms = [(-added(share(own, t), share(whole, t)), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
        for part, found in (("pair", pairs), ("term", terms)):
            for rank, (value, item) in enumerate(sorted(found, key=lambda x: (x[0], x[1].encode())), 1):
                if part == "pair" or rank <= ranks:
                    out.append((lang, source, part, item, -value, rank))
    return sorted(out)


def test_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE", 16)
    monkeypatch.setattr(module, "_PENDING", 40)
    monkeypatch.setattr(module, "_FRONTIER", 64)
    rng = random.Random(13)
    words = ["The", "the", "É", "é", "naïve", "a1b", "数据", "don't", "x_y", "🙂"] + [f"{a}{b}" for a in "pqrst" for b in "uvwxyz"]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["web", "books", "forum", None, "Ünion"]),
             rng.choice(" \n,.") .join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randint(0, 40))))
            for _ in range(150)]
    rows += [("en", "empty", None), ("en", "digits", "12 34"), ("xx", "alone", "one one one"), ("xx", "alone", "one"),
             ("yy", "a", "rare"), ("yy", "b", None), ("zz", "b", "solo"), ("zz", "b", "solo"), ("zz", "b", "solo")] + rows[:5]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    assert sorted(map(tuple, source_divergence(table).collect())) == plain_version(rows)
    assert sorted(map(tuple, source_divergence(table, ranks=2).collect())) == plain_version(rows, 2)
    assert source_divergence(table.limit(0)).count() == 0


def test_pairs_of_a_matrix():
    rng = np.random.default_rng(13)
    for rows, columns in ((1, 1), (2, 5), (5, 1), (7, 33)):
        found = rng.random((rows, columns)) < 0.2
        shares, zero = rng.integers(1, 10**9, (rows, columns)), rng.integers(1, 10**6, rows)
        full = np.where(found, shares, zero[:, None])
        expected = ((full[:, None] - full[None]) ** 2 // full[None]).sum(axis=2)
        assert (pair_sums(shares, found, zero) == expected).all()
