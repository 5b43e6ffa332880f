"""Near-duplicates against a brute-force version on small texts made up for the test."""

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from martforge.llm.near_duplicates import may_reach, near_duplicates, registers


def word_sets(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force(rows):
    sets = {i: word_sets(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefé") for _ in range(rng.randint(2, 6)))
    texts = [None, "", " \n\t", "One two", "one TWO", "one two three four five", "É é b c d", "é é b c d", "x y z a b c d"]
    for size in (12, 60, 150):
        base = [word() for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 60))):
                copy[rng.randrange(size)] = word()
            texts.append(rng.choice([" ", "\n"]).join(copy[:rng.choice([size, size, size - 2])]))
    return texts + texts[3:30]


@pytest.mark.parametrize("per_block", [4, 500])
def test_equals_brute_force(spark, per_block):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, per_block=per_block).collect()}
    assert found == brute_force(rows)


def test_sketches_estimate_the_overlap():
    values = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    one = registers(values[:2000])
    assert (np.maximum(one, registers(values[1500:])) == registers(values)).all()
    size = np.array([2000])
    far, near = registers(values[1000:]), registers(values[80:2080])
    assert not may_reach(one[None], far[None], size, size, 0.85)[0]
    assert may_reach(one[None], near[None], size, size, 0.85)[0]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", 1), (5, "a b c d e f", 2), (5, "a b c d e f", 2), (5, "z", None),
                                  (None, "alone here", 3)], "doc_id long, text string, component int")
    rows = sorted(near_duplicates(docs).drop("text_key").collect(), key=str)
    assert [tuple(r) for r in rows] == sorted(
        [(None, 2, 5, False), (5, 2, 5, True), (5, 2, 5, True), (5, 1, 5, True), (None, 1, None, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_pipeline_drops_documents_with_80_percent_in_common(spark):
    line = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    # 100 common shingles of 122 (82%), and of 128 (78%).
    texts = [line("a", 104) + " " + line("b", 11), line("a", 104) + " " + line("c", 11),
             line("d", 104) + " " + line("e", 14), line("d", 104) + " " + line("f", 14)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
