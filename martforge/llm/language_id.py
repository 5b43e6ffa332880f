"""Language identification by compression.

For each language a bounded sample of labelled text becomes a raw-content
dictionary for zstandard.  A text is compressed with every dictionary, in
blocks short enough for the dictionary to matter throughout; the language with
the smallest total wins.  Narrow wins are flagged as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: A language's dictionary: at most so many texts, and so many bytes in all.
SAMPLE_TEXTS, DICTIONARY_BYTES = 400, 110_000
BLOCK_BYTES = 2048
_LETTER = regex.compile(r"\p{L}")
_PIECES = 4


def learn_languages(labelled: DataFrame, texts: int = SAMPLE_TEXTS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary for each value of ``lang`` in the rows ``text``, ``lang``.

    Takes ``texts`` rows of each language, or all where it has fewer, chosen by a
    hash.  They share the dictionary equally; each gives pieces from all over its
    text.  Rows without text, letters or language teach nothing.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    known = rows.groupBy("lang").agg(F.greatest(F.lit(1), F.least(F.lit(texts), F.approx_count_distinct("text"))).alias("known"))
    share = F.greatest(F.floor(F.lit(size) / F.col("known")), F.lit(_PIECES)).cast("int")
    width = F.floor(share / _PIECES).cast("int")
    gap = (F.char_length("text") - width) / (_PIECES - 1)
    pieces = F.concat_ws(" ", *[F.substring(F.col("text"), (F.floor(gap * k) + 1).cast("int"), width) for k in range(_PIECES)])
    piece = F.lower(F.when(F.char_length("text") <= share, F.col("text")).otherwise(pieces))
    rows = rows.join(known, "lang").select("lang", piece.alias("piece")).where(F.col("piece").rlike(r"\p{L}")).withColumn(
        "turn", F.xxhash64("piece"))
    # First in 64 parts, so that no task gets all texts of a common language.
    for part in ("lang, pmod(turn, 64)", "lang"):
        place = F.expr(f"row_number() OVER (PARTITION BY {part} ORDER BY turn, piece)")
        rows = (rows.distinct() if "turn" in part else rows).withColumn("place", place).where(F.col("place") <= texts)
    found: dict[str, list[str]] = {}
    for row in rows.orderBy("lang", "place").select("lang", "piece").collect():
        found.setdefault(row.lang, []).append(row.piece)
    return {lang: " ".join(pieces).encode()[-size:] for lang, pieces in found.items()}


def _predicted(dictionaries: dict[str, bytes], least_margin: float):
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = {}
        for lang, content in dictionaries.items():
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=5)
            coders[lang] = zstandard.ZstdCompressor(
                level=5, dict_data=raw, write_content_size=False, write_checksum=False, write_dict_id=False)
        for texts in batches:
            out = []
            for text in texts:
                if text is None or not coders or not _LETTER.search(text):
                    out.append((UNKNOWN, 0.0, True))
                    continue
                data = text.lower().encode()
                blocks = [data[k:k + BLOCK_BYTES] for k in range(0, len(data), BLOCK_BYTES)]
                sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in coders.items())
                margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                out.append((sizes[0][1], margin, margin < least_margin))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "rejected"])
    return run


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.001) -> DataFrame:
    """Adds ``language``: a struct of ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the share by which the winner is smaller than the runner-up.
    ``rejected`` marks scores below ``least_margin`` and texts without a letter
    or NULL, whose ``lang_pred`` is ``und``.  Equal sizes go to the language
    that comes first by name.  Only ``text`` is read.
    """
    predict = F.pandas_udf(_predicted(dictionaries, least_margin), "lang_pred string, score double, rejected boolean")
    return docs.withColumn("language", predict("text"))
