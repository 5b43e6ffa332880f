"""How the sources of a language differ in the terms they use.

Per language, the counts of terms by source form a matrix that is mostly zero.
It is cut into tiles of columns, each indexed by a quadtree (K-squared tree): a
quadrant is a node only if it holds a count.  All pairs of sources walk the tree
together.  Where both have a quadrant of zeros, every term adds the same amount, so
the number of terms is enough.  Only cells where either has a count are priced
one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.lookups import lookup_key
from martforge.session import checkpoint

#: Shares are whole numbers of billionths.
SCALE = 1_000_000_000
#: Terms in a tile of the matrix, about.
TILE = 1 << 12
_PENDING = 1 << 19
_FRONTIER = 1 << 18
#: ASCII letters in lower case and all other characters stay; the rest of ASCII separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, summed over many documents of a group."""
    def packed(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, holders) in groups.items():
            # A group shows up even if its texts have no term.
            terms = list(uses) or [None]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(terms, pa.binary()).cast(pa.string()),
                "n": pa.array([uses[t] for t in terms], pa.int64()), "documents": pa.array([holders[t] for t in terms], pa.int64())})

    groups, size = {}, 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary())):
            terms = (text.as_py() or b"").translate(_TERM_BYTES).split()
            uses, holders = groups.setdefault((lang, source), (Counter(), Counter()))
            size -= len(uses)
            uses.update(terms)
            holders.update(set(terms))
            size += len(uses)
            if size > _PENDING:
                yield from packed(groups)
                groups, size = {}, 0
    yield from packed(groups)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term adds for a source that uses it with share ``p`` against a share ``q``."""
    return (p - q) ** 2 // q


def _occupied(cells: np.ndarray) -> list[np.ndarray]:
    """The quadtree's levels, from cells to the root: which quadrants hold a count."""
    levels = [cells]
    while levels[-1].size > 1:
        top = levels[-1]
        # A side of 1 no longer halves.
        high, wide = min(2, top.shape[0]), min(2, top.shape[1])
        levels.append(top.reshape(top.shape[0] // high, high, top.shape[1] // wide, wide).any(axis=(1, 3)))
    return levels


def pair_sums(shares: np.ndarray, found: np.ndarray, zero: np.ndarray) -> np.ndarray:
    """Sums over all columns of what they add for each pair of rows.

    ``shares`` holds the shares where ``found`` is set; elsewhere the row's
    ``zero`` share counts.
    """
    rows, columns = found.shape
    full = [1 << max(0, n - 1).bit_length() for n in found.shape]
    cells = np.zeros(full, bool)
    cells[:rows, :columns] = found
    levels = _occupied(cells)
    sums = np.zeros((rows, rows), np.int64)
    # Columns in which both rows of a pair are zero; padding is taken off again.
    zeros = np.zeros((full[0], full[0]), np.int64)
    todo = [(len(levels) - 1, *np.zeros((3, 1), np.int64))]
    while todo:
        level, a, b, column = todo.pop()
        if len(a) > _FRONTIER:
            todo += [(level, *part) for part in zip(*(np.array_split(x, 2) for x in (a, b, column)))]
            continue
        held = levels[level][a, column] | levels[level][b, column]
        high, wide = full[0] // levels[level].shape[0], full[1] // levels[level].shape[1]
        blank = np.zeros((levels[level].shape[0],) * 2, np.int64)
        np.add.at(blank, (a[~held], b[~held]), wide)
        zeros += np.repeat(np.repeat(blank, high, 0), high, 1)
        a, b, column = a[held], b[held], column[held]
        if level:
            below = levels[level - 1].shape
            high, wide = below[0] // levels[level].shape[0], below[1] // levels[level].shape[1]
            turn = np.indices((high, high, wide)).reshape(3, -1, 1)
            a, b, column = ((x * n + t).ravel() for x, n, t in zip((a, b, column), (high, high, wide), turn))
            inside = (a * (full[0] // below[0]) < rows) & (b * (full[0] // below[0]) < rows)
            todo.append((level - 1, a[inside], b[inside], column[inside]))
        else:
            p, q = (np.where(found[x, column], shares[x, column], zero[x]) for x in (a, b))
            np.add.at(sums, (a, b), divergence(p, q))
    blank = zeros[:rows, :rows] - (full[1] - columns)
    return sums + blank * divergence(zero[:, None], zero[None, :])


def _compared(keys: tuple, tile: pa.Table) -> pa.Table:
    """Partial sums of one tile for every pair of its language's sources."""
    sources = tile.filter(pc.is_null(tile["term"])).sort_by("source")
    names, zero = sources["source"], sources["share"].to_numpy()
    held = tile.filter(pc.is_valid(tile["term"]))
    row = pc.index_in(held["source"], names).to_numpy()
    terms = held["term"].combine_chunks().dictionary_encode()
    column = np.asarray(terms.indices) if len(held) else np.zeros(0, np.int64)
    width = len(terms.dictionary) if len(held) else 0
    # Common terms first, so that the quadrants of rare ones are empty.
    place = np.argsort(np.argsort(-np.bincount(column, minlength=width), kind="stable"))
    found, shares = np.zeros((len(names), width), bool), np.zeros((len(names), width), np.int64)
    found[row, place[column]] = True
    shares[row, place[column]] = held["share"].to_numpy()
    sums = pair_sums(shares, found, zero) if width else np.zeros((len(names),) * 2, np.int64)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.array([keys[0].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)).cast(pa.string()),
                     "item": names.take(pa.array(b)).cast(pa.string()), "value": pa.array(sums[a, b])})


def _share(count: Column | str, total: str) -> Column:
    """The smoothed share of a term, in whole billionths; decimals hold any count exactly."""
    count = F.col(count) if isinstance(count, str) else count
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                           F.col(total).cast("decimal(20,0)")) + 1


def source_divergence(docs: DataFrame, documents: int = 3, ranks: int = 200) -> DataFrame:
    """Ranks, for each source of a language, the other sources by their distance and the terms that set it apart.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; those
    in fewer than ``documents`` documents of the language are left out.  The
    distance of two shares is floor((p - q)**2 / q), in exact whole numbers.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    part ``pair`` has a row for each other source of the language, part ``term``
    the ``ranks`` terms that the source uses most beyond the language's share.

    * NULL as text, language or source reads as ''.
    * Repeated rows are documents of their own.
    * A source without terms is compared too; one that is alone in its language
      has no pairs.
    * An empty table gives an empty result; other columns are not read.

    The pairs of sources are the result itself, so the work grows with their
    number as the result does.
    """
    read = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = checkpoint(read.mapInArrow(_counted, "lang string, source string, term string, n long, documents long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    terms = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("lang_n")).where(F.col("documents") >= documents).drop("documents")
    kept = checkpoint(counts.drop("documents").join(terms, ["lang", "term"]), "kept-terms")
    # One row for each language and one for each source in it.
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("n"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count("*").alias("rows"))
    groups = counts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(
        langs.select("lang", "terms", (F.col("n") + F.col("terms")).alias("lang_total")), "lang", "left").select(
        "lang", "source", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("terms", F.lit(0)).alias("terms"), "lang_total",
        # Without kept terms no share is used, but none may divide by zero.
        F.greatest(F.coalesce("n", F.lit(0)) + F.coalesce("terms", F.lit(0)), F.lit(1)).alias("total"))
    groups = checkpoint(groups.withColumn("about", F.struct("terms", "total", "lang_total")), "sources")
    priced = checkpoint(lookup_key(kept, groups, ["lang", "source"], "about", "rows").select(
        "lang", "source", "term", "about.terms", _share("n", "about.total").alias("share"),
        _share("lang_n", "about.lang_total").alias("usual")), "term-shares")
    tiles = F.greatest(F.ceil(F.col("terms") / TILE), F.lit(1)).cast("int")
    marks = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), _share(F.lit(0), "total").alias("share"),
                          F.explode(F.sequence(F.lit(0), tiles - 1)).alias("tile"))
    cells = priced.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), tiles).cast("int").alias("tile"))
    pairs = cells.unionByName(marks).groupBy("lang", "tile").applyInArrow(
        _compared, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    gap = F.col("share") - F.col("usual")
    apart = priced.where(gap > 0).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         F.call_function("div", gap * gap, F.col("usual")).alias("value"))
    rank = F.expr("row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)")
    return pairs.withColumn("rank", rank).unionByName(apart.withColumn("rank", rank).where(F.col("rank") <= ranks))
