"""Links between near-equal vectors by an epsilon grid order join.

Unit vectors with a cosine of ``least`` or more lie within a distance epsilon.
They are turned to their principal directions and sorted by the cells, epsilon
wide, of the leading ones.  The sorted sequence is cut into blocks.  Only pairs
of blocks whose bounds come within epsilon are joined, each by halving both
sequences until a pair of parts is provably distant or small enough to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.operators.lookups import lookup_key
from martforge.session import checkpoint

#: Leading directions that form the grid, vectors in a block, and vectors that the directions are fitted on.
GRID, BLOCK, SAMPLE = 6, 1024, 4096
_PART = 64


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _directions(classes: DataFrame) -> np.ndarray:
    """Leading principal directions; they only decide how much is skipped."""
    rows = classes.orderBy("node").limit(SAMPLE).select("embedding").toArrow()["embedding"].to_pylist()
    width = max(map(len, rows), default=1)
    units = _units(np.array([r for r in rows if len(r) == width])) if rows else np.zeros((0, width))
    _, axes = np.linalg.eigh(units.T @ units)
    return axes[:, ::-1][:, :GRID]


def _placed(directions: np.ndarray, epsilon: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for row in batch["embedding"]:
                own = np.array(row.as_py(), np.float64)
                own = own / np.linalg.norm(own)
                # A vector of another width than the sample's can't be turned; it meets its like in one cell.
                turned = own @ directions if len(own) == len(directions) else np.zeros(directions.shape[1])
                cells.append(np.floor(turned / epsilon).astype(int).tolist())
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))
    return run


def _blocked(directions: np.ndarray):
    """Cuts a sorted bucket into blocks of one label and width, with their bounds."""
    def block(bucket: int, number: int, rows: list[dict]) -> pa.RecordBatch:
        vectors = np.array([r["embedding"] for r in rows], np.float32)
        turned = _units(vectors) @ directions if vectors.shape[1] == len(directions) else np.zeros((1, 1))
        return pa.RecordBatch.from_pylist([{
            "block": (bucket << 32) + number, "label": rows[0]["label"], "width": vectors.shape[1],
            "low": turned.min(axis=0).tolist(), "high": turned.max(axis=0).tolist(), "vectors": vectors.tobytes(),
            "nodes": [r["node"] for r in rows], "copies": [r["copies"] for r in rows]}], _BLOCKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, open_rows, bucket = 0, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                bucket = row["bucket"]
                same = open_rows and (row["label"], row["width"]) == (open_rows[0]["label"], open_rows[0]["width"])
                if open_rows and (not same or len(open_rows) == BLOCK):
                    yield block(bucket, number, open_rows)
                    number, open_rows = number + 1, []
                open_rows.append(row)
        if open_rows:
            yield block(bucket, number, open_rows)
    return run


_BLOCKS = pa.schema([("block", pa.int64()), ("label", pa.int32()), ("width", pa.int32()), ("low", pa.list_(pa.float64())),
                     ("high", pa.list_(pa.float64())), ("vectors", pa.binary()), ("nodes", pa.list_(pa.string())),
                     ("copies", pa.list_(pa.int64()))])


def linked(a: np.ndarray, b: np.ndarray, directions: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of two sorted sequences of unit vectors have a cosine of ``least`` or more."""
    out = np.zeros((len(a), len(b)), bool)
    turned = a.shape[1] == len(directions)
    ta, tb = (a @ directions, b @ directions) if turned else (np.zeros((len(a), 1)), np.zeros((len(b), 1)))
    most = 2 - 2 * least + 1e-9
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        gap = np.maximum(0, np.maximum(ta[a0:a1].min(0) - tb[b0:b1].max(0), tb[b0:b1].min(0) - ta[a0:a1].max(0)))
        if gap @ gap > most:
            continue
        if max(a1 - a0, b1 - b0) <= _PART:
            out[a0:a1, b0:b1] = a[a0:a1] @ b[b0:b1].T >= least
        elif a1 - a0 >= b1 - b0:
            middle = (a0 + a1) // 2
            todo += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
        else:
            middle = (b0 + b1) // 2
            todo += [(a0, a1, b0, middle), (a0, a1, middle, b1)]
    return out


def _joined(directions: np.ndarray, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (_units(np.frombuffer(row[f"vectors_{s}"], np.float32).reshape(-1, row["width"])) for s in "ab")
                same = row["a"] == row["b"]
                found = linked(a, b, directions, least)
                if same:
                    np.fill_diagonal(found, False)
                # Links from both sides, and the first node that links reach within this pair of blocks.
                counts = [found @ np.array(row["copies_b"])] + ([] if same else [found.T @ np.array(row["copies_a"])])
                nodes = row["nodes_a"] + ([] if same else row["nodes_b"])
                first = np.arange(len(nodes))
                far = len(a) if not same else 0
                while True:
                    before = first.copy()
                    top, side = first[:len(a)], first[far:]
                    np.minimum(top, np.where(found, side, len(nodes)).min(axis=1), out=top)
                    np.minimum(side, np.where(found.T, top, len(nodes)).min(axis=1), out=side)
                    if (before == first).all():
                        break
                counts = np.concatenate(counts)
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({
                    "a": pa.array([nodes[k] for k in some], pa.string()), "n": pa.array(counts[some], pa.int64()),
                    "b": pa.array([nodes[first[k]] for k in some], pa.string())})
    return run


def link_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links vectors of one label whose cosine is ``least`` or more.

    Returns per row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` that links reach) and ``kept``.

    * Rows without label or vector, and vectors that are zero, empty or hold a
      NULL, NaN or infinite component, are linked with nothing.
    * Equal vectors of a label form one class, are linked with each other, and
      count one by one; this holds for repeated rows too.
    * Vectors of different width are never linked.
    * A row without ``vec_id`` takes the id of its group; in a group without any
      it has none and is kept.
    * An empty table gives an empty result; other columns are not read.
    """
    epsilon = (2 - 2 * least) ** 0.5
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    # Two independent hashes name a class; adding 0 makes -0.0 equal to 0.0.
    content = F.transform("embedding", lambda x: x + F.lit(0.0).cast("float"))
    name = F.concat(*[F.hex(F.xxhash64(F.lit(seed), "label", content)) for seed in (1, 2)])
    rows = vectors.select("vec_id", "label", "embedding").withColumn("node", F.when(F.coalesce(sound, F.lit(False)), name))
    classes = checkpoint(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("label").cast("int").alias("label"), F.first("embedding").cast("array<float>").alias("embedding"),
        F.count("*").alias("copies")).withColumn("width", F.size("embedding")), "classes")
    directions = _directions(classes)
    schema = "node string, label int, embedding array<float>, copies long, width int"
    placed = checkpoint(classes.mapInArrow(_placed(directions, epsilon), schema + ", cells array<int>"), "cells")
    order = ["label", "width", "cells", "node"]
    buckets = 1 + placed.count() // (8 * BLOCK)
    blocks = placed.repartitionByRange(buckets, *order).sortWithinPartitions(*order).withColumn(
        "bucket", F.spark_partition_id())
    blocks = checkpoint(blocks.mapInArrow(_blocked(directions), (
        "block long, label int, width int, low array<double>, high array<double>, vectors binary, nodes array<string>, "
        "copies array<long>")), "blocks")
    # Blocks meet in a cell of the first direction that both reach, when every direction allows it.
    cell = lambda side, by: F.floor(F.get(side, F.lit(0)) / epsilon + by)
    bounds = blocks.select("block", "label", "width", "low", "high")
    left = bounds.select(F.col("block").alias("a"), "label", "width", F.col("low").alias("low_a"), F.col("high").alias("high_a"),
                         F.explode(F.sequence(cell("low", -1), cell("high", 1))).alias("cell"))
    right = bounds.select(F.col("block").alias("b"), "label", "width", "low", "high",
                          F.explode(F.sequence(cell("low", 0), cell("high", 0))).alias("cell"))
    gaps = F.zip_with(F.zip_with("low", "high_a", lambda x, y: x - y), F.zip_with("low_a", "high", lambda x, y: x - y),
                      lambda x, y: F.pow(F.greatest(x, y, F.lit(0.0)), F.lit(2)))
    near = F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x) <= epsilon ** 2 + 1e-9
    pairs = left.join(right, ["label", "width", "cell"]).where(near & (F.col("a") <= F.col("b"))).select("a", "b").distinct()
    side = lambda s: blocks.select(F.col("block").alias(s), *(["width"] if s == "a" else []), *[
        F.col(c).alias(f"{c}_{s}") for c in ("vectors", "nodes", "copies")])
    found = checkpoint(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(
        _joined(directions, least), "a string, n long, b string"), "links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = connected_components(found)
    totals = checkpoint(classes.select("node", "copies").join(counts, "node", "left").join(groups, "node", "left").select(
        "node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component")), "totals")
    members = checkpoint(rows.select("vec_id", "node").join(totals, "node", "left"), "members")
    least_ids = members.where("node IS NOT NULL").groupBy("component").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("rows"))
    own = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("least"))
    return lookup_key(members, least_ids, ["component"], "least", "rows", total_rows=members.count()).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()))
