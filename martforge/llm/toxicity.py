"""Toxicity scores from a linear classifier on character n-grams.

Features are the distinct runs of 4 to 6 characters of the lower-cased text,
hashed into a fixed table.  Each is scaled by its naive Bayes log-count ratio (how
much more often toxic texts have it), and logistic regression weighs the
scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.common import row_blocks, text_bytes
from martforge.llm.fingerprints import Fingerprints, mixed

SIZES = (4, 5, 6)
TABLE_BITS = 20
#: Texts of each class that the classifier learns from at most.
SAMPLE_TEXTS = 3000


class Features:
    """Finds the distinct features of texts; the scratch table is reused."""

    def __init__(self) -> None:
        self.seen = np.zeros(1 << TABLE_BITS, np.int32)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All features of a block of texts, and where each text's begin and end."""
        lowered = [(t or "").lower() for t in texts.to_pylist()]
        codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
        bounds = np.append(0, np.cumsum([len(t) for t in lowered]))
        prints = Fingerprints(mixed(codes.astype(np.uint64) + np.uint64(1)))
        runs = [(prints.runs(n) >> np.uint64(64 - TABLE_BITS)).astype(np.int32) if len(codes) >= n else
                np.zeros(0, np.int32) for n in SIZES]
        found, ends = [], [0]
        for low, high in zip(bounds[:-1], bounds[1:]):
            own = np.concatenate([r[low:max(low, high - n + 1)] for r, n in zip(runs, SIZES)])
            place = np.arange(len(own), dtype=np.int32)
            self.seen[own] = place
            own = own[self.seen[own] == place]
            found.append(own)
            ends.append(ends[-1] + len(own))
        return np.concatenate(found), np.array(ends)


def fit(each: list[np.ndarray], toxic: np.ndarray, prior: float, strength: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Weights of all features, and the intercept as the last value, from the features of each text.

    ``prior`` is the share of toxic texts that scores shall be calibrated to,
    whatever their share in the sample.
    """
    size = 1 << TABLE_BITS
    if not len(toxic) or toxic.all() or not toxic.any():
        odds = np.clip(prior, 0.001, 0.999)
        return np.append(np.zeros(size), np.log(odds / (1 - odds))).astype(np.float32)
    counts = np.zeros((2, size))
    for own, label in zip(each, toxic):
        counts[label][own] += 1
    rate = (counts + 1) / (np.bincount(toxic)[:, None] + 2)
    ratio = np.log(rate[1] / rate[0])
    ratio[(np.abs(ratio) < 0.7) | (counts.sum(axis=0) < 3)] = 0
    each = [own[ratio[own] != 0] for own in each]
    used, columns = np.unique(np.concatenate(each), return_inverse=True)
    rows = np.repeat(np.arange(len(each)), [len(own) for own in each])
    values = ratio[used][columns]
    weight = np.where(toxic == 1, prior / toxic.mean(), (1 - prior) / (1 - toxic.mean())) / len(toxic)
    at = np.zeros(len(used) + 1)
    first, second = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        logit = np.bincount(rows, values * at[columns], len(each)) + at[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic)
        slope = np.append(np.bincount(columns, values * error[rows], len(used)) + strength * at[:-1] / len(used) ** 0.5,
                          error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        at -= 0.02 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(size + 1, np.float32)
    weights[used] = ratio[used] * at[:-1]
    weights[-1] = at[-1]
    return weights


def _blocks(find: Features, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for first, last in row_blocks(text_bytes(texts)[1]):
        yield find.of(texts.slice(first, last - first))


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS) -> np.ndarray:
    """Fits the classifier on up to ``texts`` documents of each class, chosen by a hash of their id.

    Labels other than 0 and 1, and labels without a text, teach nothing.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    shares = dict(known.groupBy("toxic").count().collect())
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(texts).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(texts))
    # The chosen ids are at most two times ``texts`` rows.
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(
        "doc_id", "text").select("text", "toxic").toArrow()
    prior = shares.get(1, 0) / max(1, sum(shares.values()))
    find = Features()
    return fit([find.of(pa.array([t]))[0] for t in rows["text"].to_pylist()], rows["toxic"].to_numpy().astype(np.int64), prior)


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row.

    A NULL or empty text has no features and scores as the intercept says.
    Other columns are not read; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, table = Features(), shared.value
        for batch in batches:
            scores = []
            for found, ends in _blocks(find, batch["text"]):
                sums = np.append(0, np.cumsum(table[found], dtype=np.float64))
                scores.append(1 / (1 + np.exp(-np.clip(sums[ends[1:]] - sums[ends[:-1]] + table[-1], -30, 30))))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "score": pa.array(np.concatenate(scores) if scores else np.zeros(0))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
