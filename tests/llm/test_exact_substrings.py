"""Repeated passages against a brute-force version on small texts made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martforge.llm.exact_substrings import remove_repeated_passages, remove_repeated_words

LENGTH = 60


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    places = {}
    for d, raw in enumerate(data):
        for s in range(len(raw) - LENGTH + 1):
            places.setdefault(raw[s:s + LENGTH], []).append((d, s))
    gone = [bytearray(len(raw)) for raw in data]
    for found in places.values():
        if len(found) > 1:
            for d, s in found:
                gone[d][s:s + LENGTH] = b"\1" * LENGTH
    out = []
    for text, raw, mask in zip(texts, data, gone):
        kept = bytes(b for b, m in zip(raw, mask) if not m)
        spans = sum(m and not (i and mask[i - 1]) for i, m in enumerate(mask))
        out.append((len(raw), sum(mask), spans, hashlib.sha256(kept).hexdigest(),
                    text if text is None else kept.decode("utf-8", "ignore")))
    return out


def made_up_texts():
    rng = random.Random(5)
    line = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage, other = line(150), line(90)
    texts = [None, "", "short", passage, line(400), line(80) + passage + line(40), passage[30:] + line(70),
             line(30) + other + line(10) + other, other[:59] + line(50), other[:60] + line(50),
             "x" * 300, "x" * 59, "ab" * 100, line(50) + passage[:100] + line(9) + passage[60:]]
    base = line(3000)
    for _ in range(6):
        at = rng.randrange(2900)
        texts.append(base[:at] + line(5) + base[at + rng.randrange(9):])
    return texts + texts[3:8]


@pytest.mark.parametrize("per_bucket", [40, 100_000])
def test_equals_brute_force(spark, per_bucket):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = remove_repeated_passages(docs, LENGTH, 20, per_bucket).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == brute_force(texts)


def test_odd_rows(spark):
    long = "".join(random.Random(1).choice("abcdefgh ") for _ in range(900))
    docs = spark.createDataFrame(
        [(None, long, 1), (None, "other", 2), (7, long, 3), (7, "other", 4), (7, None, None)],
        "doc_id long, text string, spans int")
    rows = remove_repeated_passages(docs, with_text=True)
    assert rows.columns == docs.columns
    assert sorted(map(str, rows.collect())) == sorted(map(str, docs.withColumn(
        "text", F.when(F.length("text") > 800, "").otherwise(F.col("text"))).collect()))
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def without_repeated_words(texts, length):
    rows = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    places = {}
    for d, row in enumerate(rows):
        for s in range(len(row) - length + 1):
            places.setdefault(tuple(row[s:s + length]), []).append((d, s))
    gone = {(d, s + k) for found in places.values() if len(found) > 1 for d, s in found for k in range(length)}
    return [[w for k, w in enumerate(row) if (d, k) not in gone] for d, row in enumerate(rows)]


@pytest.mark.parametrize("per_bucket", [20, 100_000])
def test_words_equal_brute_force(spark, per_bucket):
    rng = random.Random(11)
    line = lambda n: "".join(rng.choice(["a", "bé", "c", "dd", "e"]) + rng.choice([" ", " ", "\n", "  "]) for _ in range(n))
    passage, base = line(90), line(500)
    texts = [None, "", " \n", "one", passage, line(40) + passage + line(9), " ".join(passage.split()[20:]) + " " + line(30),
             " ".join(passage.split()[:30]) + " z " + line(20), " ".join(passage.split()[:29]) + " z " + line(20), "x " * 70, "y " * 29]
    texts += [base[:at] + line(3) + base[at + 5:] for at in (100, 400, 401, 900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = remove_repeated_words(docs, 30, per_bucket).orderBy("doc_id").collect()
    assert [(r.text or "").split() for r in rows] == without_repeated_words(texts, 30)
    assert rows[0].text is None


def test_pipeline_cuts_passages_of_more_than_50_words(spark):
    word = iter(range(100, 999))
    line = lambda n: " ".join(f"w{next(word)}" for _ in range(n))
    long, short, chinese = line(51), line(50), "".join(chr(0x4E00 + 7 * k) for k in range(140))
    assert len(long) < 400
    texts = [f"{line(9)} {long}\n{line(9)}", f"{long} {line(5)}", f"{short} {line(60)}", f"{line(60)} {short}", f"好{chinese}", f"{chinese} end"]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    found = {r.doc_id: r for r in corpus_pipeline.passages_once(spark, docs, "").collect()}
    assert [found[k].text for k in range(4)] == [texts[0].replace(long + "\n", ""), texts[1].replace(long + " ", ""), *texts[2:4]]
    assert len(found[4].text) < 5 and len(found[5].text) < 8
    assert all(r.n_chars == len(r.text) for r in found.values())
