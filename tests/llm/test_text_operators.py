"""Corpus operators on small rows made up for the tests, against plain-Python versions."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from martforge.llm.language_id import identify_language, learn_languages
from martforge.llm.license_notices import all_notices, scan_licenses
from martforge.llm.mixing import mix_sources, mixed_documents
from martforge.llm.quality_rules import chance_of_at_most, choose_cutoffs, judge_quality, measure
from martforge.llm.sharding import contiguous_cuts, shard_documents
from martforge.llm.tokens import Tokenizer, encode_and_decode
from martforge.llm.toxicity import learn_toxicity, score_toxicity
from martforge.llm.vector_links import link_vectors

WORDS = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = [None, "", " \n\t", "a", "12 !", "a b a b a b a b", "line one\nline one\n\nline two", "é ß İ", "x" * 3000]


def odd_documents(spark):
    """Rows with NULLs, repeats, and columns that operators might use themselves."""
    rows = [(k, t, "s1" if k % 2 else None, "en", k) for k, t in enumerate(ODD_TEXTS)] + [(3, "a", "s1", None, 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size long").withColumn(
        "words", F.lit("own"))


def babble(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(2)
    kinds = {"aa": ["the", "ing", "er", "on"], "bb": ["ció", "que", "os", "ar"], "cc": ["sch", "ung", "ein", "zt"]}
    rows = [(lang, babble(rng, kinds[lang], 80)) for lang in kinds for _ in range(40)]
    known = learn_languages(spark.createDataFrame(rows, "lang string, text string"), texts=30)
    assert set(known) == set(kinds)
    fresh = spark.createDataFrame([(lang, babble(rng, kinds[lang], 60)) for lang in kinds for _ in range(10)], "lang string, text string")
    assert identify_language(fresh, known).where("lang != language.lang_pred OR language.rejected").count() == 0
    odd = identify_language(odd_documents(spark), known).select("text", "language.*").collect()
    for row in odd:
        assert (row.lang_pred == "und") == (not re.search(r"[^\W\d_]", row.text or "")) and 0 <= row.score <= 1
    assert identify_language(fresh, {}).where("language.lang_pred = 'und'").count() == 30
    assert learn_languages(fresh.limit(0)) == {}


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        description = file.read()
    library, own = Library.from_file(path), Tokenizer(description)
    rng = random.Random(4)
    texts = ["ΑΣ ΣΑΣ it's", "<|endoftext|>x<|startoftext|>", "ab" * 900, "the" * 500, "é̀\x00\x1c 日本語 😀!!", "x" * 5000]
    texts += ["".join(rng.choice("aeinorst' .É9\n") for _ in range(rng.randint(1, 300))) for _ in range(300)]
    for text in texts:
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids
    for word in ("internationalization", "thethethe", "aaaaaaaaaaaaaaaa"):
        assert list(own.merges.encode(word)) == library.encode(word, add_special_tokens=False).tokens
    docs = odd_documents(spark)
    for row in encode_and_decode(docs, description, with_tokens=True).collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded == decoded and row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert encode_and_decode(docs.limit(0), description).count() == 0


def test_long_words_are_read_in_constant_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        merges = Tokenizer(file.read()).merges
    rng = random.Random(9)
    peaks = []
    for size in (20_000, 200_000):
        word = "".join(rng.choice("etaoins") for _ in range(size))
        # A first reading fills the tables of known pairs, which have a bound of their own.
        assert "".join(merges.encode(word)) == word + merges.word_end
        tracemalloc.start()
        length = sum(len(token) for token in merges.encode(word))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert length == size + len(merges.word_end)
    assert peaks[1] < 1.5 * peaks[0] < 300_000


def test_only_letters_have_a_language(spark):
    known = {"aa": b"the thing " * 50, "bb": b"que los aros " * 50}
    texts = spark.createDataFrame([(t,) for t in ["½ ² ①", "12", "_", "é", "数据"]], "text string")
    found = {r.text: r.language.lang_pred for r in identify_language(texts, known).collect()}
    assert [t for t, lang in found.items() if lang == "und"] == ["½ ² ①", "12", "_"]


def test_few_long_texts_fill_a_dictionary(spark):
    rows = [("aa", " ".join(f"w{k}x{j}" for j in range(3000))) for k in range(5)] + [("bb", "short text")]
    known = learn_languages(spark.createDataFrame(rows, "lang string, text string"), texts=100, size=20_000)
    assert 18_000 <= len(known["aa"]) <= 20_000 and known["bb"] == b"short text"
    assert b"x0 " in known["aa"] and b"x2999" in known["aa"]


def test_bytes_decode_to_the_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        own = Tokenizer(file.read().replace('"pre_tokenizer":', '"unused":', 1).replace(
            '"decoder":', '"pre_tokenizer": {"type": "Split", "pattern": {"Regex": "\\\\s*\\\\S+|\\\\s+"}}, "decoder":', 1))
    text = "Ünï 日本 😀 plain  text\n"
    assert "".join(own.decode(own.encode(text))) == text


def smallest_capacity(sizes, shards):
    best = sum(sizes)
    for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1):
        ends = [0, *cuts, len(sizes)]
        best = min(best, max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:])))
    return best


def test_cuts_are_minimax():
    rng = random.Random(6)
    for _ in range(150):
        sizes = [rng.choice([0, 1, 5, 40, rng.randint(0, 99)]) for _ in range(rng.randint(0, 8))]
        shards = rng.randint(1, 4)
        ends = [0, *contiguous_cuts(sizes, shards)]
        assert ends[-1] == len(sizes) and ends == sorted(ends) and len(ends) == shards + 1
        assert max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:])) == smallest_capacity(sizes, shards)


def test_shards(spark):
    rng = random.Random(8)
    rows = [(k, babble(rng, "abc", rng.randint(1, 60)) if k % 3 else "the same text") for k in range(900)]
    docs = spark.createDataFrame(rows + [(901, None), (902, ""), (None, "x"), (None, "x")], "doc_id long, text string")
    found = shard_documents(docs, 4).collect()
    assert len(found) == 904
    for shard in range(4):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) * 4 / sum(r["size"] for r in found) - 1) < 0.3
    texts = dict(rows)
    for row in found:
        text = texts.get(row.doc_id, "x" if row.doc_id is None else "").encode()
        assert (row["size"], row.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert max(len({r.shard for r in found if r.text_crc32 == c}) for c in {r.text_crc32 for r in found}) == 1
    assert shard_documents(docs.limit(0)).count() == 0


def fill(sizes, weights, total):
    """Targets by handing out what is above a limit again and again."""
    targets, rest = dict.fromkeys(sizes, 0.0), total
    while rest > 1e-9:
        open_sources = [s for s in sizes if targets[s] < 2 * sizes[s] - 1e-9]
        share = rest / sum(weights[s] for s in open_sources)
        for s in open_sources:
            targets[s] += share * weights[s]
        rest = sum(max(0, targets[s] - 2 * sizes[s]) for s in sizes)
        targets = {s: min(t, 2 * sizes[s]) for s, t in targets.items()}
    return targets


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    rows = [(k, rng.choice(["b", "b", "b", "b", "a", "ä", "c", None]), babble(rng, "xyz", rng.randint(0, 50))) for k in range(600)]
    rows += [(600, "0", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("own"))
    found = mix_sources(docs).select("document.source", "document.doc_id", "size", "source_size", "target", "taken").collect()
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(re.findall(WORDS, text or ""))
    order = sorted((s for s in sizes if s is not None)) + [None]
    targets = fill(sizes, {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    for source in sizes:
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(targets[source])
        assert abs(sum(r.taken for r in own) - targets[source]) <= 1
    assert all(0 <= r.taken <= 2 * r["size"] for r in found) and len(found) == 601
    assert sorted(found, key=str) == sorted(mix_sources(docs.repartition(5)).select(
        "document.source", "document.doc_id", "size", "source_size", "target", "taken").collect(), key=str)
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


def plain_counts(text):
    found = re.findall(WORDS, text or "")
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    many = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORDS, line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_cutoffs(spark):
    rng = random.Random(10)
    texts = ODD_TEXTS + [rng.choice(" \n").join(rng.choice("abcdefg#$é") for _ in range(rng.randint(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in measure(docs).collect()} == {k: plain_counts(t) for k, t in enumerate(texts)}
    assert chance_of_at_most(1, 3, 0.5) == pytest.approx(0.5)
    good = [(babble(rng, ["ab", "cd", "ef", "gh"], 100), 1) for _ in range(60)]
    rows = spark.createDataFrame([(k, t, q) for k, (t, q) in enumerate(good)], "doc_id long, text string, quality int")
    assert choose_cutoffs(measure(rows)) == {}
    many = measure(rows).crossJoin(spark.range(100))
    assert choose_cutoffs(many)[0, "symbols"] == 0.02
    judged = judge_quality(docs, rows.select("doc_id", "quality")).collect()
    assert len(judged) == len(texts) and all(r.base_failed and not r.kept for r in judged if r.n_words < 50)
    assert judge_quality(docs.limit(0), rows).count() == 0


def test_quality_rules_are_proven_together(spark):
    count = lambda n, each, rest: F.when(F.col("id") % 125 == rest, n).otherwise(0).alias(each)
    good = lambda n, symbols: spark.range(n).select(
        F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"), count(symbols, "n_symbols", 0),
        F.lit(0).alias("n_dup_lines"), count(3, "n_repeat_words", 1))
    assert choose_cutoffs(good(407, 0)) == {}
    assert choose_cutoffs(good(408, 0))[0, "symbols"] == 0.02
    # Either rule would reject 0.8% at its strictest cutoff, both together 1.6%.
    both = choose_cutoffs(good(20000, 10))
    assert (both[0, "symbols"], both[0, "repeats"]) == (0.02, 0.05)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(12)
    text = lambda bad: " ".join(rng.sample(babble(rng, ["the", "ing", "er", "on"], 60).split() + ["scoundrel"] * bad, 60))
    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = learn_toxicity(docs.drop("toxic"), docs.where("doc_id < 300").drop("text"))
    held_out = score_toxicity(docs, weights).join(docs, "doc_id").where("doc_id >= 300")
    wrong = held_out.where("(score >= 0.5) != (toxic = 1 AND text LIKE '%scoundrel%')").count()
    assert wrong <= 2
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd_documents(spark), weights).collect())
    empty = learn_toxicity(docs.limit(0).drop("toxic"), docs.limit(0).drop("text"))
    assert score_toxicity(docs, empty).where("score < 0.5").count() == 400


def test_license_notices(spark):
    notice = "Permission is granted to copy this file " + " ".join(f"word{k}" for k in range(60))
    notices = {"long": notice, "MIT": "Released under the MIT License"}
    filler = " ".join(f"filler{k}" for k in range(37))
    edited = notice.replace("word30", "other")
    texts = {1: f"{filler} {notice} {filler}", 2: f"{filler}\nreleased under the mit license.", 3: filler, 4: None, 5: "MIT License",
             6: f"x {edited}", 7: " ".join(notice.split()[:30]), 8: notice.upper() + " Released under the MIT License!"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in scan_licenses(docs, notices).collect()}
    assert found == {1: ["long"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["long"], 7: [], 8: ["MIT", "long"]}
    with pytest.raises(ValueError):
        scan_licenses(docs, {"short": "too short"})


def test_full_licenses_and_usual_wordings(spark):
    full = {name: text for name, text in all_notices() if len(text) > 400}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0"} <= set(full)
    texts = [(f"Copyright Some One\n{text}\nthe program follows", [name]) for name, text in sorted(full.items())]
    gnu = "under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License"
    texts += [("It is licensed under the MIT License.", ["MIT"]), (gnu.format("", 2), ["GPL-2.0"]), (gnu.format("", 3), ["GPL-3.0"]),
              (gnu.format("Lesser ", 3), ["LGPL-3.0"]), ("Licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
              ("Permission is hereby granted to enter, free of charge", [])]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in scan_licenses(docs).collect()} == {k: names for k, (_, names) in enumerate(texts)}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 8))
    rows = [(k, (base[k % 12] + rng.normal(size=8) * 0.12).astype(np.float32).tolist(), k % 2) for k in range(400)]
    rows += [(k + 500, rows[k % 5][1], 0) for k in range(40)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None, 1.0], 1), (904, rows[0][1], None), (905, [], 1)]
    ids = np.array([r[0] for r in rows])
    units = np.array([r[1] for r in rows], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    links = (units @ units.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    group = ids.copy()
    for _ in range(len(ids)):
        group = np.minimum(group, np.where(links, group, 10 ** 6).min(axis=1))
    expected = {int(i): (int(n), int(g), bool(g == i)) for i, n, g in zip(ids, links.sum(axis=1), group)}
    expected |= {r[0]: (0, r[0], True) for r in odd}
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    assert {r[0]: tuple(r)[1:] for r in link_vectors(vectors).collect()} == expected
    assert link_vectors(vectors.limit(0)).count() == 0
