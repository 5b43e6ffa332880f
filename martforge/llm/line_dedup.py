"""Lines that many documents share, such as menus, notices and footers.

Two Bloom filters find them: one holds the lines that some document has, the
other those that a second document has too.  Each slice of the filters is
filled by one task.  Only lines that the second filter knows are shuffled, to be
counted exactly.  Most lines occur once and never leave their task.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.common import row_blocks, text_bytes
from martforge.llm.fingerprints import Fingerprints
from martforge.operators.lookups import lookup_key
from martforge.session import checkpoint

#: Size of one filter.  A fuller filter suspects more lines that don't repeat and misses none.
FILTER_BYTES = 1 << 26
_SLICES = 256
_PENDING = 1 << 20
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Lines(NamedTuple):
    """The lines of a block of texts that are long enough to count, each with its key."""

    raw: np.ndarray  # all texts' bytes in lower case
    row: np.ndarray
    number: np.ndarray  # of the line in its text, from 0
    low: np.ndarray  # where the key begins and ends in ``raw``
    high: np.ndarray
    prints: np.ndarray


def find_lines(raw: np.ndarray, bounds: np.ndarray, characters: int) -> Lines:
    """Splits texts at line feeds; a key is a line without surrounding white space, in lower case."""
    feeds = np.flatnonzero(raw == 10)
    row = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, feeds, "right") - 1])
    start = np.concatenate([bounds[:-1], feeds + 1])
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    number = np.arange(len(row)) - np.searchsorted(row, row)
    end = bounds[row + 1]
    inner = np.flatnonzero(row[1:] == row[:-1])
    end[inner] = start[inner + 1] - 1
    solid = np.append(np.flatnonzero(~_SPACE[raw]), len(raw))
    first, last = np.searchsorted(solid, start), np.searchsorted(solid, end)
    filled = first < last
    low, high = np.where(filled, solid[first], start), np.where(filled, solid[last - 1] + 1, start)
    points = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
    kept = points[high] - points[low] >= characters
    row, number, low, high = row[kept], number[kept], low[kept], high[kept]
    lower = _LOWER[raw]
    return Lines(lower, row, number, low, high, Fingerprints(lower).of(low, high - low))


def _blocks(texts: pa.Array, characters: int) -> Iterator[tuple[int, Lines]]:
    raw, bounds = text_bytes(texts)
    for first, last in row_blocks(bounds):
        at = bounds[first:last + 1]
        yield first, find_lines(raw[at[0]:at[-1]], at - at[0], characters)


def _places(prints: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A line's word in its slice of a filter, and the two bits that it sets there."""
    one = np.uint64(1)
    bits = (one << (prints & np.uint64(63))) | (one << (prints >> np.uint64(6) & np.uint64(63)))
    return ((prints >> np.uint64(12)) % np.uint64(words)).astype(np.int64), bits


def _sliced(characters: int):
    """Sends each document's different lines, as fingerprints, to the slices that they belong to."""
    def packed(pending: list[np.ndarray]) -> pa.RecordBatch:
        prints = np.sort(np.concatenate(pending))
        slices = (prints >> np.uint64(56)).astype(np.int64)
        cuts = np.searchsorted(slices, np.arange(_SLICES + 1))
        some = np.flatnonzero(np.diff(cuts))
        return pa.RecordBatch.from_pydict({"slice": pa.array(some, pa.int32()), "prints": pa.array(
            [prints[cuts[k]:cuts[k + 1]].tobytes() for k in some], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for batch in batches:
            for _, lines in _blocks(batch["text"], characters):
                order = np.lexsort((lines.prints, lines.row))
                row, prints = lines.row[order], lines.prints[order]
                fresh = np.ones(len(row), bool)
                fresh[1:] = (row[1:] != row[:-1]) | (prints[1:] != prints[:-1])
                pending.append(prints[fresh])
                size += len(pending[-1])
                if size > _PENDING:
                    yield packed(pending)
                    pending, size = [], 0
        if size:
            yield packed(pending)
    return run


def _seen_twice(words: int):
    """Fills both filters for the slices of one task and returns the second."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for number, data in zip(batch["slice"].to_pylist(), batch["prints"]):
                once, twice = filters.setdefault(number, (np.zeros(words, np.uint64), np.zeros(words, np.uint64)))
                prints, times = np.unique(np.frombuffer(data.as_buffer(), np.uint64), return_counts=True)
                word, bits = _places(prints, words)
                again = (times > 1) | (once[word] & bits == bits)
                np.bitwise_or.at(twice, word[again], bits[again])
                np.bitwise_or.at(once, word, bits)
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(filters, pa.int32()),
            "filter": pa.array([zlib.compress(twice.tobytes(), 1) for _, twice in filters.values()], pa.binary())})
    return run


def _suspects(shared, words: int, characters: int):
    """The lines that the second filter knows: one row for each document and key, with the places of the line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.frombuffer(shared.value, np.uint64)
        for batch in batches:
            found: dict[tuple[int, bytes], list[int]] = {}
            for first, lines in _blocks(batch["text"], characters):
                word, bits = _places(lines.prints, words)
                word += (lines.prints >> np.uint64(56)).astype(np.int64) * words
                for k in np.flatnonzero(twice[word] & bits == bits):
                    key = hashlib.blake2b(lines.raw[lines.low[k]:lines.high[k]], digest_size=16).digest()
                    found.setdefault((first + int(lines.row[k]), key), []).append(int(lines.number[k]))
            rows = pa.array([row for row, _ in found], pa.int64())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(rows), "text_key": batch["text_key"].take(rows),
                "key": pa.array([key for _, key in found], pa.binary()),
                "lines": pa.array(found.values(), pa.list_(pa.int32()))})
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        document = batch["document"]
        names = [field.name for field in document.type]
        parts = dict(zip(names, document.flatten()))
        raw, bounds = text_bytes(parts["text"])
        feeds = np.append(0, np.cumsum(raw == 10))
        gone = batch["gone"]
        touched = np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False))
        dropped = np.zeros(len(batch), np.int64)
        texts = []
        for k in touched:
            lines, text = set(gone[k].as_py()), parts["text"][k].as_py()
            dropped[k] = len(lines)
            texts.append(text and "\n".join([x for i, x in enumerate(text.split("\n")) if i not in lines]))
        if len(touched):
            mask = np.zeros(len(batch), bool)
            mask[touched] = True
            parts["text"] = pc.replace_with_mask(parts["text"], pa.array(mask), pa.array(texts, parts["text"].type))
        yield pa.RecordBatch.from_pydict({
            "document": pa.StructArray.from_arrays(list(parts.values()), fields=list(document.type)),
            "n_lines": pa.array(feeds[bounds[1:]] - feeds[bounds[:-1]] + 1), "n_dropped": pa.array(dropped)})


def remove_repeated_lines(docs: DataFrame, documents: int = 10, characters: int = 1, keep_first: bool = False,
                          filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Drops the lines that ``documents`` documents or more have in common.

    Lines are the parts of ``text`` between line feeds.  They are compared
    without white space at both ends and with A-Z in lower case; those with
    fewer than ``characters`` characters then are always kept.  With
    ``keep_first``, the line stays where it occurs first in the document with
    the smallest ``doc_id``.

    Returns per row all input columns in the struct ``document``, its text
    shortened, and ``n_lines`` (before) and ``n_dropped``.

    * A NULL text is one empty line and stays NULL.
    * Repeated rows count as documents of their own and lose the same lines.
    * Rows may share a ``doc_id`` or lack one; each is judged by its own text.
    * An empty table gives an empty result.

    ``filter_bytes`` bounds what each task is sent.  About four bits for each
    different line keep most unrepeated ones from being shuffled.
    """
    if documents < 2:
        raise ValueError(f"a repeated line needs 2 documents at least: {documents}")
    context = docs.sparkSession.sparkContext
    words = max(1, filter_bytes // (8 * _SLICES))
    narrow = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    slices = narrow.select("text").mapInArrow(_sliced(characters), "slice int, prints binary").repartition("slice").mapInArrow(
        _seen_twice(words), "slice int, filter binary")
    twice = bytearray(8 * words * _SLICES)
    for part in slices.toLocalIterator():
        at = 8 * words * part["slice"]
        twice[at:at + 8 * words] = zlib.decompress(part["filter"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    held = checkpoint(narrow.mapInArrow(
        _suspects(context.broadcast(bytes(twice)), words, characters),
        f"doc_id {id_type}, text_key long, key binary, lines array<int>"), "suspected-lines")
    own = F.struct("doc_id", "text_key")
    repeated = checkpoint(held.groupBy("key").agg(F.count("*").alias("rows"), F.min(own).alias("first")).where(
        F.col("rows") >= documents), "repeated-lines")
    found = lookup_key(held, repeated, ["key"], "first", "rows").where("first IS NOT NULL")
    if keep_first:
        found = found.withColumn("lines", F.when(F.col("first") == own, F.slice("lines", 2, F.size("lines"))).otherwise(
            F.col("lines")))
    # Equal rows bring equal lists, of which one is kept.
    gone = found.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_set("lines")).alias("gone")).where("size(gone) > 0")
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs["doc_id"].alias("own_id"),
                        F.xxhash64(docs["text"]).alias("own_key"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("text_key"))
    schema = T.StructType([T.StructField("document", docs.schema), T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    return whole.join(gone.hint("shuffle_hash"), same, "left").select("document", "gone").mapInArrow(_cut, schema)
