"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else, in the same or another document, is removed.  The method is a suffix
array built in two passes, first sparse, then dense where it has to be:

1. A window of ``length`` bytes names one *anchor*: the start of its smallest
   hashed 16-byte run among its first ``reach`` starts.  Equal windows name
   equal anchors, so it is enough to sort the suffixes that start at anchors,
   about two in ``reach`` bytes.
2. Spark samples splitters and range-partitions the suffixes by their leading
   bytes.  Each bucket orders its suffixes by a multikey quicksort over three
   digits (the first 8 bytes, the fingerprint of the part that all windows of
   the anchor share, the fingerprint of all their bytes) and compares
   neighbours; a small job compares the neighbours across bucket boundaries.
3. An anchor whose whole surroundings occur twice settles all its windows.
   One whose shared part is unique has no repeated window.  Only for the rest,
   at the edges of repeated passages, every window start becomes a suffix of
   its own and goes through the same sort.

Ties are broken by position, so that copies by the million of one passage
spread over many buckets.

Passages can be measured in words instead.  A text is then the row of its
words' codes, and all of the above holds with words in the place of bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.common import row_blocks, text_bytes
from martforge.llm.fingerprints import Fingerprints, mixed
from martforge.session import checkpoint

#: Length of the hashed runs that choose anchors.
SEED_BYTES, SEED_WORDS = 16, 4
#: Words for each suffix start to choose from, and a word's usual bytes with its gap.
WORD_REACH, WORD_BYTES = 24, 6
_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: First two bytes of the characters of scripts without spaces: Thai and Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF))
_SUFFIX = "doc_id long, text_key long, low int, high int, lead long, shared long, whole long"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from each first to its last, and the range that each is from."""
    sizes = np.maximum(last - first + 1, 0)
    owner = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner], owner


def word_places(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of some texts starts and ends.

    Words stand between spaces, tabs and line ends.  In scripts without
    spaces, one starts at each character with an even code, which is about
    every second one and the same in all copies of a passage.
    """
    gap = _GAP[raw]
    cut = gap.copy()
    cut[1:] |= gap[:-1]
    cut[bounds[:-1][bounds[:-1] < len(raw)]] = True
    if len(raw) > 2 and raw.max() >= 0xE0:
        pair = (raw[:-2].astype(np.uint16) << 8) | raw[1:-1]
        unspaced = np.any([(pair >= low) & (pair <= high) for low, high in _UNSPACED], axis=0)
        cut[:-2] |= unspaced & (raw[2:] % 2 == 0)
    cuts = np.append(np.flatnonzero(cut), len(raw))
    words = np.flatnonzero(~gap[cuts[:-1]])
    return cuts[words], cuts[words + 1]


def _units(raw: np.ndarray, bounds: np.ndarray, by_words: bool) -> tuple[np.ndarray, np.ndarray]:
    """Some texts as bytes or as codes of their words, with each text's bounds."""
    if not by_words:
        return raw, bounds
    start, end = word_places(raw, bounds)
    return Fingerprints(raw).of(start, end - start), np.searchsorted(start, bounds)


def _anchored(raw: np.ndarray, bounds: np.ndarray, length: int, reach: int) -> tuple[np.ndarray, ...] | None:
    """Row, first and last window start, and the three digits of each anchor's suffix."""
    starts, owner = _ranges(bounds[:-1], bounds[1:] - length)
    if not len(starts):
        return None
    prints = Fingerprints(raw)
    grams = prints.runs(SEED_BYTES if raw.dtype == np.uint8 else SEED_WORDS)
    grams &= np.uint64(0xFFFFFFFF00000000)
    grams |= np.arange(len(grams), dtype=np.uint64)
    named = (_smallest(grams, reach)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(named, prepend=-1))
    anchor, low, high = named[cuts], starts[cuts], starts[np.append(cuts[1:], len(starts)) - 1]
    whole = prints.of(low, high - low + length) + mixed(((anchor - low) * 65536 + high - low).astype(np.uint64))
    row = owner[cuts]
    return (row, low - bounds[row], high - bounds[row], prints.lead(anchor),
            prints.of(anchor, length - reach + 1).view(np.int64), whole.view(np.int64))


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    whole = {"low": np.int32, "high": np.int32}
    return pa.RecordBatch.from_pydict(
        {k: pa.array(v.astype(whole.get(k, v.dtype))) if isinstance(v, np.ndarray) else v for k, v in columns.items()})


def _anchor_suffixes(length: int, reach: int, by_words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch["text"])
            for first, last in row_blocks(bounds):
                at = bounds[first:last + 1]
                if found := _anchored(*_units(raw[at[0]:at[-1]], at - at[0], by_words), length, reach):
                    row, low, high, lead, shared, whole = found
                    rows = pa.array(row + first)
                    yield _batch({"doc_id": batch["doc_id"].take(rows), "text_key": batch["text_key"].take(rows),
                                  "low": low, "high": high, "lead": lead, "shared": shared, "whole": whole})
    return run


def _edge_suffixes(length: int, by_words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch["text"])
            for row in range(batch.num_rows):
                spans = np.array([(s["low"], s["high"]) for s in batch["spans"][row].as_py()], np.int64)
                own = raw[bounds[row]:bounds[row + 1]]
                prints = Fingerprints(_units(own, np.array([0, len(own)]), by_words)[0])
                starts, _ = _ranges(spans[:, 0], spans[:, 1])
                whole = prints.of(starts, length).view(np.int64)
                rows = pa.array(np.full(len(starts), row))
                yield _batch({"doc_id": batch["doc_id"].take(rows), "text_key": batch["text_key"].take(rows),
                              "low": starts, "high": starts, "lead": prints.lead(starts), "shared": whole,
                              "whole": whole})
    return run


def multikey_order(digits: list[np.ndarray]) -> np.ndarray:
    """The order of rows by several digits: only ties on one digit look at the next."""
    order = np.argsort(digits[0])
    tied, group = np.arange(len(order)), np.zeros(len(order), np.int64)
    for digit, following in zip(digits, digits[1:]):
        changes = np.ones(len(tied), bool)
        changes[1:] = (np.diff(digit[order[tied]]) != 0) | (np.diff(group) != 0)
        group = np.cumsum(changes)
        several = np.bincount(group)[group] > 1
        tied, group = tied[several], group[several]
        rows = order[tied]
        order[tied] = rows[np.lexsort((following[rows], group))]
    return order


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts one bucket; keeps suffixes that share digits with a neighbour, and the bucket's two ends."""
    table = pa.Table.from_batches(list(batches))
    if not table.num_rows:
        return
    digits = [table[c].to_numpy() for c in ("lead", "shared", "whole")]
    order = multikey_order(digits)
    lead, shared, whole = (d[order] for d in digits)
    same = (lead[1:] == lead[:-1]) & (shared[1:] == shared[:-1])
    equal = same & (whole[1:] == whole[:-1])
    near, full = (np.append(x, False) | np.insert(x, 0, False) for x in (same, equal))
    # Suffixes with an unsettled one among those that share their digits, or maybe one in the next bucket, stay
    # open: one for each different surrounding is enough, as the others have the same windows.
    group = np.cumsum(np.insert(~same, 0, False))
    unsettled = np.bincount(group, ~full) > 0
    unsettled[[0, -1]] = True
    opened = near & (~full | (unsettled[group] & np.insert(~equal, 0, True)))
    # Rows of side 1 and 2 stand for the bucket's first and last suffix; the others need no digits any more.
    inner, ends = np.flatnonzero(near[1:-1]) + 1, np.array([0, len(order) - 1])
    kept = np.concatenate([inner, ends])
    side = np.concatenate([np.zeros(len(inner), np.int32), np.array([1, 2], np.int32)])
    out = table.take(pa.array(order[kept]))
    for name in ("lead", "shared", "whole"):
        digit = pa.array(out[name].to_numpy(), mask=side == 0)
        out = out.set_column(out.schema.get_field_index(name), name, digit)
    for name, values in (("near", near[kept]), ("full", full[kept]), ("open", opened[kept]), ("side", side)):
        out = out.append_column(name, pa.array(values))
    yield from out.to_batches(max_chunksize=50_000)


def repeated_suffixes(suffixes: DataFrame, buckets: int) -> DataFrame:
    """Suffixes whose shared part occurs twice.

    ``full`` marks those whose whole surroundings do, ``open`` those whose
    windows have to be compared one by one.
    """
    ordered = suffixes.repartitionByRange(buckets, "lead", "shared", "whole", "doc_id", "low")
    found = checkpoint(ordered.withColumn("bucket", F.spark_partition_id()).mapInArrow(
        _compared, f"{_SUFFIX}, bucket int, near boolean, full boolean, open boolean, side int"), "suffixes")
    # The ends are two rows a bucket: the last of one is compared with the first of the next.
    across = Window.orderBy("bucket", "side")
    other = F.when(F.col("side") == 1, F.lag("digits").over(across)).otherwise(F.lead("digits").over(across))
    ends = found.where("side > 0").withColumn("digits", F.struct("lead", "shared", "whole")).withColumn("other", other)
    touches = F.coalesce((F.col("other.lead") == F.col("lead")) & (F.col("other.shared") == F.col("shared")), F.lit(False))
    ends = ends.withColumn("near", F.col("near") | touches).withColumn(
        "full", F.col("full") | (touches & (F.col("other.whole") == F.col("whole")))).withColumn("open", F.col("near"))
    columns = ["doc_id", "text_key", "low", "high", "near", "full", "open"]
    found = found.where("side = 0").select(*columns).unionByName(ends.select(*columns))
    return found.where("near").drop("near")


def _cut(length: int, by_words: bool, columns: list[str] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch["text"])
            out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
            kept_texts = []
            for row, spans in enumerate(batch["spans"].to_pylist()):
                own = raw[bounds[row]:bounds[row + 1]]
                n_spans = 0
                kept = own
                if spans:
                    # A word goes with the gap behind it.
                    starts = word_places(own, np.array([0, len(own)]))[0] if by_words else np.arange(len(own))
                    starts = np.append(starts, len(own))
                    steps = np.zeros(len(own) + 1, np.int64)
                    np.add.at(steps, starts[[s["low"] for s in spans]], 1)
                    np.add.at(steps, starts[[s["high"] + length for s in spans]], -1)
                    gone = np.cumsum(steps[:-1]) > 0
                    n_spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                    kept = own[~gone]
                data = kept.tobytes()
                out["n_bytes"].append(len(own))
                out["n_removed"].append(len(own) - len(kept))
                out["n_spans"].append(n_spans)
                out["kept_sha256"].append(hashlib.sha256(data).hexdigest())
                kept_texts.append(data.decode("utf-8", "ignore") if batch["text"][row].is_valid else None)
            if columns is None:
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | out | {"text": pa.array(kept_texts, pa.string())})
            else:
                rest = dict(zip(columns, batch["others"].flatten()))
                yield pa.RecordBatch.from_pydict(
                    {c: pa.array(kept_texts, pa.string()) if c == "text" else rest[c] for c in columns})
    return run


def remove_repeated_words(docs: DataFrame, length: int = 51, per_bucket: int = 400_000) -> DataFrame:
    """Cuts repeated passages of ``length`` words or more out of each document, whatever gaps stand between the words.

    Returns the input columns with the shortened text.  Rows are treated as
    :func:`remove_repeated_passages` does; ``length`` is 27 at least.
    """
    if length < WORD_REACH + SEED_WORDS - 1:
        raise ValueError(f"passages need {WORD_REACH + SEED_WORDS - 1} words at least: {length}")
    return remove_repeated_passages(docs, length, WORD_REACH, per_bucket, with_text=True, by_words=True)


def remove_repeated_passages(docs: DataFrame, length: int = 400, reach: int = 128, per_bucket: int = 400_000,
                             with_text: bool = False, by_words: bool = False) -> DataFrame:
    """Cuts repeated passages of ``length`` bytes or more out of each document.

    With ``by_words``, ``length`` and ``reach`` count words.

    Returns per input row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept_sha256`` of the remaining bytes, and them as ``text``;
    or, with ``with_text``, all input columns with the shortened text.  In a text,
    bytes of a character cut in two are dropped.

    * A NULL text counts as empty and stays NULL.
    * Texts shorter than ``length`` are never touched.
    * Repeated rows are copies of each other: both lose their common bytes.
    * Rows may share a ``doc_id`` or lack one; each is judged by its own text.
    * An empty table gives an empty result; further columns are only carried.
    """
    text_key = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key")
    narrow = docs.select("doc_id", text_key, "text")
    size = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (WORD_BYTES if by_words else 1)
    near = repeated_suffixes(narrow.mapInArrow(_anchor_suffixes(length, reach, by_words), _SUFFIX),
                             1 + 2 * size // (reach * per_bucket))
    keys = ["doc_id", "text_key"]
    spans = F.collect_list(F.struct("low", "high")).alias("spans")
    edges = near.where("open")
    starts = edges.agg(F.sum(F.col("high") - F.col("low") + 1)).first()[0] or 0
    dense = _with_spans(narrow, edges.groupBy(*keys).agg(spans), "inner").mapInArrow(_edge_suffixes(length, by_words), _SUFFIX)
    cuts = near.where("full").unionByName(repeated_suffixes(dense, 1 + starts // per_bucket))
    cuts = cuts.groupBy(*keys).agg(spans)
    if not with_text:
        return _with_spans(narrow, cuts, "left").mapInArrow(
            _cut(length, by_words, None), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    others = F.struct(*[F.lit(None).alias(c) if c == "text" else docs[c] for c in docs.columns]).alias("others")
    return _with_spans(docs.select("doc_id", text_key, "text", others), cuts, "left").mapInArrow(
        _cut(length, by_words, docs.columns), docs.schema)


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Adds each document's spans; the texts aren't sorted for it, as the spans are the small side."""
    same = docs["doc_id"].eqNullSafe(spans["doc_id"]) & (docs["text_key"] == spans["text_key"])
    return docs.join(spans.hint("shuffle_hash"), same, how).select(docs["*"], spans["spans"])
