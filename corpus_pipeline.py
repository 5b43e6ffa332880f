"""From raw documents to training tokens, in five stages.

Each stage takes the documents that its predecessor kept and returns them with
the same columns; the last returns their tokens.  :func:`run` writes each
stage's result to the shared folder and reads it back, so that a lost executor
costs no more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import in_training, read_table
from martforge.llm.exact_substrings import remove_repeated_words
from martforge.llm.language_id import identify_language, learn_languages
from martforge.llm.mixing import mixed_documents
from martforge.llm.near_duplicates import without_near_duplicates
from martforge.llm.queries import tokenizer_description
from martforge.llm.tokens import encode_and_decode
from martforge.session import checkpoint


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language is told with a clear margin."""
    known = learn_languages(docs.where(in_training("doc_id")).select("text", "lang"))
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs["text"].alias("text"))
    return identify_language(row, known).where("NOT language.rejected").select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its shingles."""
    return without_near_duplicates(docs, percent=80)


def passages_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages of more than 50 words that occur elsewhere, and counts the characters that are left."""
    cut = remove_repeated_words(docs, 51)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents by their sources' target weights, some of them more than once."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the documents, with digests that prove what decoding gives back."""
    return encode_and_decode(docs, tokenizer_description(), with_tokens=True).drop("decoded")


STAGES = [
    ("language ID", known_language),
    ("MinHash near-dedup", one_of_each_group),
    ("suffix-array dedup", passages_once),
    ("mixing sources", mixed),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
