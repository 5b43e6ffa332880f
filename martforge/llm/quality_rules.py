"""Quality rules whose thresholds keep false rejections within a stated risk.

Rules are ratios of counts that are high in junk.  For each length class their
cutoffs are tightened one at a time in a fixed order, as long as labelled good
documents prove, by an exact binomial bound, that all rules together reject few
of them.  As the first step without a proof ends this, no step costs another
one certainty: the error chance is divided among the length classes only.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.common import WORD_GAP, words
from martforge.session import checkpoint

#: Rules as SQL, with the cutoffs that may be chosen.  Good texts can have refrains and tables, so repeats come last.
RULES = {
    "symbols": ("n_symbols / n_words", (0.02, 0.05, 0.1, 0.2, 0.4, 0.8, 1.6)),
    "long_words": ("word_chars / n_words", (8, 10, 12, 15, 20, 30)),
    "lines": ("n_dup_lines / n_words", (0.002, 0.005, 0.01, 0.02, 0.05, 0.1)),
    "repeats": ("n_repeat_words / n_words", (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4)),
}
#: Upper ends of the length classes, in words; the last has none.
CLASSES = (150, 600)
FALSE_REJECTIONS, ERROR_CHANCE = 0.01, 0.05


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules use, over each whole text.

    ``n_repeat_words`` counts the words that stand in a window of three words
    found twice or more.  The windows are sorted with their positions; the
    positions of those that have an equal neighbour, sorted again, cover three
    words each, or fewer where the next begins earlier.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text"), words(text).alias("w"))
    window = lambda word, k: F.struct(F.xxhash64(word, F.get("w", k + 1), F.get("w", k + 2)).alias("h"), k.alias("k"))
    windows = F.sort_array(F.transform(F.slice("w", F.lit(1), F.greatest(F.size("w") - 2, F.lit(0))), window))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = found.select(
        "doc_id", F.size("w").cast("long").alias("n_words"),
        F.char_length(F.regexp_replace("text", WORD_GAP, "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"), windows.alias("windows"))
    same = lambda x, k: x["h"].eqNullSafe(F.get("windows", k)["h"])
    twice = F.filter("windows", lambda x, k: same(x, k + 1) | same(x, k - 1))
    placed = counted.withColumn("places", F.sort_array(F.transform(twice, lambda x: x["k"])))
    cover = F.aggregate(F.transform("places", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("places", k + 1) - p, F.lit(3)))),
                        F.lit(0), lambda total, n: total + n)
    return placed.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        cover.cast("long").alias("n_repeat_words"))


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """The chance of ``k`` or fewer hits in ``n`` tries with chance ``p`` each."""
    each = (lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p) for i in range(k + 1))
    return min(1.0, sum(map(exp, each)))


def _length_class() -> Column:
    return sum((F.col("n_words") >= end).cast("int") for end in CLASSES)


def tightening() -> list[dict[str, float]]:
    """Cutoffs by rule, step by step: the loosest of every rule, then the stricter ones rule by rule."""
    loosest = [(name, cutoffs[-1]) for name, (_, cutoffs) in RULES.items()]
    stricter = [(name, cutoff) for name, (_, cutoffs) in RULES.items() for cutoff in cutoffs[-2::-1]]
    steps = [{}]
    for name, cutoff in loosest + stricter:
        steps.append(steps[-1] | {name: cutoff})
    return steps[1:]


def _rejected(cutoffs: dict[str, float]) -> Column:
    return F.expr(" OR ".join(f"{RULES[name][0]} > {cutoff}" for name, cutoff in cutoffs.items()))


def choose_cutoffs(good: DataFrame, risk: float = FALSE_REJECTIONS, error: float = ERROR_CHANCE) -> dict[tuple[int, str], float]:
    """The strictest proven cutoffs by length class and rule, from measured good documents.

    A class without enough labelled documents for a proof (408, if none of them
    is rejected) has no cutoffs, so nothing is rejected there.
    """
    steps = tightening()
    rejected = [F.count_if(_rejected(cutoffs)).alias(f"step_{k}") for k, cutoffs in enumerate(steps)]
    chosen = {}
    for row in good.where("n_words > 0").groupBy(_length_class().alias("class")).agg(F.count("*").alias("n"), *rejected).collect():
        proven = {}
        for k, cutoffs in enumerate(steps):
            # More than n * risk rejections can't prove anything; sparing the sum keeps this fast.
            few = row[f"step_{k}"] <= row["n"] * risk
            if not few or chance_of_at_most(row[f"step_{k}"], row["n"], risk) > error / (len(CLASSES) + 1):
                break
            proven = cutoffs
        chosen |= {(row["class"], name): cutoff for name, cutoff in proven.items()}
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every document.

    ``base_failed`` marks texts of fewer than 50 words or with more than half
    of their words in repeated windows.  The others are kept unless a rule's
    proven cutoff rejects them.  ``labels`` gives ``quality`` 1 to good
    documents.

    * A NULL text has no words and fails; repeated rows are judged alike.
    * Labels that are NULL, or whose document is missing, prove nothing.
    * An empty table gives an empty result; other columns are not read.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = checkpoint(measure(docs).withColumn("base_failed", base), "measured")
    good = measured.where("NOT base_failed").join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
    failed = F.lit(False)
    for (length_class, name), cutoff in choose_cutoffs(good).items():
        failed |= (_length_class() == length_class) & (F.expr(RULES[name][0]) > cutoff)
    # Texts without words fail before any ratio is taken.
    return measured.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~failed))
