"""Repeated lines against a plain version, on small texts made up for the test."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martforge.llm.line_dedup import remove_repeated_lines

ENDS = re.compile(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$")


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), ENDS.sub("", line))


def plain_version(texts, documents, characters):
    holders = defaultdict(set)
    for row, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(row)
    bad = {k for k, rows in holders.items() if len(k) >= characters and len(rows) >= documents}
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in bad]
        out.append((text if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def made_up_texts():
    rng = random.Random(11)
    common = ["Home | About", "é", "x", "", "  ", "Ёлка No 1"] + [f"footer {k}" for k in range(12)]
    texts = [None, "", "\n", "\n\n", " \t", "only here", "HOME | ABOUT", "home | about\r", "a\n" * 300]
    for row in range(60):
        lines = [rng.choice(common) if rng.random() < 0.5 else f"own line {row} {k}" for k in range(rng.randint(1, 9))]
        lines = [rng.choice(["", " ", "\t", " "]) + (s.upper() if rng.random() < 0.3 else s) + rng.choice(["", "\r", " "])
                 for s in lines]
        texts.append("\n".join(lines))
    return texts + texts[-3:]


def table(spark, texts):
    rows = [(None if k == 4 else k, t, k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_lines long").withColumn("key", F.lit("own"))


@pytest.mark.parametrize("documents, characters, filter_bytes", [(10, 1, 1 << 26), (2, 5, 1 << 16), (3, 1, 2048)])
def test_equals_a_plain_version(spark, documents, characters, filter_bytes):
    texts = made_up_texts()
    got = remove_repeated_lines(table(spark, texts), documents, characters, filter_bytes=filter_bytes)
    # The row's own column n_lines holds its position here.
    found = {r.document.n_lines: (r.document.text, r.n_lines, r.n_dropped) for r in got.collect()}
    assert [found[k] for k in range(len(texts))] == plain_version(texts, documents, characters)


def test_first_occurrence_stays(spark):
    texts = ["b", "a\nmenu\nb\nmenu", "menu", "c\nMENU"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    kept = remove_repeated_lines(rows, 2, keep_first=True).select("document.*").orderBy("doc_id").collect()
    assert [r.text for r in kept] == ["b", "a\nmenu", "", "c"]


def test_repeated_and_missing_rows(spark):
    rows = spark.createDataFrame([(1, "same\nx")] * 3 + [(1, "other")], "doc_id long, text string")
    assert sorted(r.document.text for r in remove_repeated_lines(rows, 3).collect()) == ["", "", "", "other"]
    assert remove_repeated_lines(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_lines(rows, 1)
