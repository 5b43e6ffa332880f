"""Every corpus operator over a folder of input tables, as a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.centroids import cluster_vectors
from martforge.llm.common import in_training, read_table
from martforge.llm.exact_substrings import remove_repeated_passages
from martforge.llm.language_id import identify_language, learn_languages
from martforge.llm.license_notices import scan_licenses
from martforge.llm.line_dedup import remove_repeated_lines
from martforge.llm.mixing import mix_sources
from martforge.llm.near_duplicates import near_duplicates
from martforge.llm.quality_rules import judge_quality
from martforge.llm.sharding import shard_documents
from martforge.llm.source_divergence import source_divergence
from martforge.llm.tokens import encode_and_decode
from martforge.llm.toxicity import learn_toxicity, score_toxicity
from martforge.llm.vector_links import link_vectors


def tokenizer_description(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file's content; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of 400 bytes or more that occur elsewhere are cut out."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that have 85% of their shingles in common, and the one of each group to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    known = learn_languages(docs.where(in_training("doc_id")).select("text", "lang"))
    return identify_language(docs.select("doc_id", "text"), known).select(
        "doc_id", (~in_training("doc_id")).alias("held_out"), "language.lang_pred", "language.score", "language.rejected")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return link_vectors(read_table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that each document holds."""
    return scan_licenses(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes from each document."""
    return mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text")).select(
        "document.doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's tokens and of the text decoded from them."""
    return encode_and_decode(read_table(spark, folder, "documents"), tokenizer_description())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, whose cutoffs labelled documents prove."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal size that keep equal texts together."""
    return shard_documents(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents")
    weights = learn_toxicity(docs, read_table(spark, folder, "labels").where(in_training("doc_id")))
    return score_toxicity(docs, weights).select(
        "doc_id", (~in_training("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when lines that 10 documents or more share are dropped."""
    kept = remove_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("document.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("document.text", F.lit("")), 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the embeddings, exact and the same in each run."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of a language differ most, and by which terms."""
    return source_divergence(read_table(spark, folder, "documents"))
