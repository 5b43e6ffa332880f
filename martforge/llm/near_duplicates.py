"""Near-duplicate documents by SetSketch registers.

A document is its set of shingles of five words.  Its sketch holds, for each
of many hash functions, the smallest hash value on an exponentially spaced
scale.  Registers of two sets are equal about as often as the sets overlap,
and the sketch of a union is the elementwise maximum.

* Documents with the same set form one class, however many there are; all
  further work is on classes.
* Runs of registers (bands) are the buckets that bring candidates together.
* Within a bucket every class is compared with the bucket's hub only: the
  overlap is estimated from both sketches jointly, by likelihood, and what may
  reach the threshold is confirmed on the full sets.
* Classes that this leaves in different groups are then compared with each
  other on their full sets, block by block, so that no link between groups is
  lost and no list of all pairs arises.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.common import row_blocks, text_bytes
from martforge.llm.components import connected_components
from martforge.llm.fingerprints import Fingerprints, mixed
from martforge.operators.lookups import lookup_key
from martforge.session import checkpoint

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 6
#: Ratio of neighbouring steps on the scale of register values.
STEP = 1.02
_REGISTERS = BANDS * BAND_ROWS
_MASKS, _FACTORS = np.random.default_rng(7).integers(0, 1 << 32, (2, _REGISTERS), np.uint32)
_FACTORS |= np.uint32(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingle_sets(raw: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted fingerprints.

    A text of fewer than five words has its whole word sequence as its one
    shingle; one without words has none.
    """
    raw = _LOWER[raw]
    word = ~_GAP[raw]
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(raw))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    words = mixed(Fingerprints(raw).of(start, end - start) + (end - start).astype(np.uint64))
    rows = np.searchsorted(start, bounds)
    chain = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        chain = mixed(chain + words[k:k + len(chain)])
    out = []
    for low, high in zip(rows[:-1], rows[1:]):
        if high - low >= SHINGLE_WORDS:
            out.append(np.unique(chain[low:high - SHINGLE_WORDS + 1]))
        else:
            whole = np.full(int(high > low), high - low, np.uint64)
            for k in range(low, high):
                whole = mixed(whole + words[k])
            out.append(whole)
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a set: larger values for smaller minima."""
    low = np.full(_REGISTERS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 256):
        low = np.minimum(low, ((short[at:at + 256, None] ^ _MASKS) * _FACTORS).min(axis=0))
    value = -np.log1p(-(low + 0.5) / 2.0 ** 32)
    return np.clip(np.floor(1 - np.log(value) / np.log(STEP)), -1000, 2000).astype(np.int16)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, bounds = text_bytes(batch["text"])
        for first, last in row_blocks(bounds):
            at = bounds[first:last + 1]
            sizes, nodes, sketches, bands = [], [], [], []
            for s in shingle_sets(raw[at[0]:at[-1]], at - at[0]):
                sizes.append(len(s))
                if not len(s):
                    nodes.append(None), sketches.append(None), bands.append(None)
                    continue
                digest = np.array([np.sum(mixed(s), dtype=np.uint64), np.sum(mixed(~s), dtype=np.uint64)])
                row = registers(s)
                runs = row.astype(np.uint64).reshape(BANDS, BAND_ROWS)
                chain = np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    chain = mixed(chain * np.uint64(31) + runs[:, k] + np.uint64(1))
                nodes.append(digest.tobytes()), sketches.append(row.tobytes()), bands.append(chain.view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"][first:last], "text_key": batch["text_key"][first:last],
                "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.binary()),
                "sketch": pa.array(sketches, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """Whether pairs of sketches leave an overlap of ``least`` or more possible.

    The counts of registers that are larger on one side, or equal, follow a
    multinomial distribution given the overlap and both set sizes.  A pair is
    ruled out if its best overlap in reach of the threshold is e^25 times less
    likely than its best one of all.
    """
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    share = size_a / (size_a + size_b)
    most = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
    scale = lambda x: -np.log1p(-np.clip(x, 0, 1) * (STEP - 1) / STEP) / np.log(STEP)
    best = np.full((2, len(a)), -np.inf)
    for overlap in np.append(np.linspace(0, 0.995, 200), [least, 1]):
        j = np.minimum(overlap, most)
        up, down = scale(share - (1 - share) * j), scale(1 - share - share * j)
        chance = (more * np.log(np.maximum(up, 1e-9)) + less * np.log(np.maximum(down, 1e-9))
                  + (a.shape[1] - more - less) * np.log(np.maximum(1 - up - down, 1e-9)))
        best[0] = np.maximum(best[0], chance)
        if overlap >= least:
            best[1] = np.maximum(best[1], chance)
    return (most >= least) & (best[1] >= best[0] - 25)


def _likely(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.int16).reshape(-1, _REGISTERS)
                        for c in ("sketch_a", "sketch_b"))
                sizes = (batch[c].to_numpy(zero_copy_only=False) for c in ("size_a", "size_b"))
                yield batch.filter(pa.array(may_reach(a, b, *sizes, least))).select(["a", "b"])
    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_set = None, None
        for batch in batches:
            others = []
            raw, bounds = text_bytes(batch["text_b"])
            for first, last in row_blocks(bounds):
                at = bounds[first:last + 1]
                others += shingle_sets(raw[at[0]:at[-1]], at - at[0])
            linked = []
            for row, other in enumerate(others):
                if (hub := batch["a"][row].as_py()) != known:
                    known, known_set = hub, shingle_sets(*text_bytes(batch["text_a"].slice(row, 1)))[0]
                both = len(np.intersect1d(known_set, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(known_set) + len(other) - both))
            yield batch.filter(pa.array(linked, pa.bool_())).select(["a", "b"])
    return run


def _pairs_confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    side = lambda t, k, value: t.select(F.col("node").alias(k), *[F.col(c).alias(f"{v}_{k}") for c, v in value.items()])
    sketch = {"sketch": "sketch", "n_shingles": "size"}
    likely = pairs.join(side(classes, "a", sketch), "a").join(side(classes, "b", sketch), "b").select(
        "a", "b", "sketch_a", "sketch_b", "size_a", "size_b").mapInArrow(_likely(percent / 100), "a binary, b binary")
    likely = checkpoint(likely, "likely")
    return likely.join(side(texts, "b", {"text": "text"}), "b").join(side(texts, "a", {"text": "text"}), "a").select(
        "a", "b", "text_a", "text_b").mapInArrow(_confirmed(percent), "a binary, b binary")


def _crc(text: str | Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def near_duplicates(docs: DataFrame, percent: int = 85, per_block: int = 500) -> DataFrame:
    """Groups of documents linked by ``percent`` or more common shingles.

    Returns per input row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that links reach), ``kept`` and ``text_key``, which tells
    apart the texts of rows that share a ``doc_id``.

    * A text that is NULL, empty or without words is linked with nothing.
    * Rows that share a ``doc_id`` are compared by their own texts; those that
      carry their group's smallest ``doc_id`` are all kept.
    * A row without ``doc_id`` takes its group's id and is dropped; in a group
      without any id it has none and is kept.
    * An empty table gives an empty result; other columns are not read.
    """
    sketched = checkpoint(docs.select("doc_id", _crc("text").alias("text_key"), "text").mapInArrow(
        _sketched, "doc_id long, text_key long, n_shingles long, node binary, sketch binary, bands array<long>"),
        "sketches")
    one = F.min(F.struct("doc_id", "text_key", "n_shingles", "sketch", "bands")).alias("one")
    classes = checkpoint(sketched.where("node IS NOT NULL").groupBy("node").agg(one).select("node", "one.*"), "classes")
    placed = classes.select("node", F.explode("bands").alias("bucket"))
    hubs = placed.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1")
    hubs = checkpoint(hubs.withColumn("about", F.struct("hub", "size")), "hubs")
    # Large buckets are looked up apart, so that no task gets all classes of one.
    placed = checkpoint(lookup_key(placed, hubs, ["bucket"], "about", "size").where("about IS NOT NULL").select(
        "bucket", "node", "about.*"), "buckets")
    wanted = classes.join(placed.select("node").distinct(), "node").select("node", "doc_id", "text_key")
    texts = docs.select("doc_id", _crc("text").alias("text_key"), "text")
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_key"] == wanted["text_key"])
    texts = checkpoint(texts.join(wanted.hint("shuffle_hash"), same).select("node", "text"), "texts")
    starred = placed.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = checkpoint(_pairs_confirmed(starred, classes, texts, percent), "confirmed")
    links = links.unionByName(_bridges(placed, connected_components(links), texts, percent, per_block))
    groups = connected_components(links)
    labelled = sketched.select("doc_id", "text_key", "n_shingles", "node").join(groups, "node", "left")
    labelled = checkpoint(labelled.withColumn("component", F.coalesce("component", "node")).drop("node"), "labelled")
    least = labelled.groupBy("component").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
    own = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return lookup_key(labelled, least, ["component"], "least", "rows", total_rows=labelled.count()).select(
        "doc_id", "n_shingles", own.alias("component_id"),
        F.coalesce(F.col("doc_id") == own, own.isNull()).alias("kept"), "text_key")


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The documents that :func:`near_duplicates` keeps, with all their columns; repeated rows stay once."""
    found = checkpoint(near_duplicates(docs, percent), "near-duplicates")
    gone = found.where("NOT kept").select("doc_id", "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(gone["doc_id"]) & (_crc(docs["text"]) == gone["text_key"])
    rows = docs.join(gone, same, "left_anti")
    repeated = found.where("kept").groupBy("doc_id", "text_key").count().where("count > 1")
    return rows if repeated.isEmpty() else rows.dropDuplicates(["doc_id", "text"])


def _joining(percent: int):
    """Compares the outsiders of one block of a bucket with its other classes; returns links that join groups."""
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        nodes, groups = block["node"].to_pylist(), block["component"].to_pylist()
        sets = shingle_sets(*text_bytes(block["text"].chunk(0)))
        probes = np.flatnonzero(block["probe"].to_numpy())
        targets = np.flatnonzero(~block["probe"].to_numpy())
        if not len(targets):
            return pa.table({"a": pa.array([], pa.binary()), "b": pa.array([], pa.binary())})
        sizes = np.array([len(sets[t]) for t in targets])
        known, places = np.unique(np.concatenate([sets[t] for t in targets]), return_inverse=True)
        leader: dict[bytes, bytes] = {}

        def led_by(group: bytes) -> bytes:
            while group in leader:
                group = leader[group]
            return group

        links = []
        for p in probes:
            at = np.minimum(np.searchsorted(known, sets[p]), len(known) - 1)
            mine = np.zeros(len(known), np.int64)
            mine[at[known[at] == sets[p]]] = 1
            both = np.add.reduceat(mine[places], np.cumsum(sizes) - sizes)
            for t in targets[100 * both >= percent * (len(sets[p]) + sizes - both)]:
                one, other = led_by(groups[p]), led_by(groups[t])
                if one != other:
                    leader[one] = other
                    links.append((nodes[p], nodes[t]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})
    return run


def _bridges(placed: DataFrame, groups: DataFrame, texts: DataFrame, percent: int, per_block: int) -> DataFrame:
    """Links between classes that share a bucket but were left in different groups.

    Each class outside the bucket's largest group (a probe) meets all classes
    of the bucket, in blocks of bounded size, so that a large bucket spreads
    over many tasks.
    """
    grouped = placed.where("size > 2 AND node != hub").join(groups, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component"))
    sizes = grouped.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"),
        F.ceil(F.sum("n") / per_block).alias("blocks"),
        F.ceil((F.sum("n") - F.max("n")) / per_block).alias("probe_blocks"), F.sum("n").alias("rows")).where("groups > 1")
    largest = checkpoint(largest.withColumn("about", F.struct("largest", "blocks", "probe_blocks")), "mixed-buckets")
    apart = lookup_key(grouped, largest, ["bucket"], "about", "rows").where("about IS NOT NULL").select(
        "bucket", "node", "component", "about.*")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    own_probe = F.pmod(F.xxhash64("node"), F.col("probe_blocks"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["bucket", "block", "probe_block", "probe", "node", "component"]
    rows = apart.withColumns({"block": own, "probe": F.lit(False)}).withColumn("probe_block", every("probe_blocks"))
    probes = apart.where("component != largest").withColumns({"probe_block": own_probe, "probe": F.lit(True)})
    rows = rows.select(*columns).unionByName(probes.withColumn("block", every("blocks")).select(*columns))
    full = checkpoint(rows.join(texts, "node"), "blocks")
    return full.groupBy("bucket", "block", "probe_block").applyInArrow(_joining(percent), "a binary, b binary")
