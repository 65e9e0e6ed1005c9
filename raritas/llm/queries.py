"""The operators applied to whole tables: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raritas.llm.containment import find_leaks
from raritas.llm.language_id import learn_languages, predict_language
from raritas.llm.language_model import score_texts
from raritas.llm.lexical_search import rank_documents
from raritas.llm.mixing import mix_sources
from raritas.llm.near_duplicates import near_duplicates
from raritas.llm.neighbours import nearest_neighbours
from raritas.llm.repeated_spans import digest, remove_repeats
from raritas.llm.tables import read, remainder
from raritas.llm.token_counts import count_tokens
from raritas.llm.token_files import read_token_files, write_token_files
from raritas.llm.toxicity import labelled_texts, learn_lexicon, score_toxicity
from raritas.llm.url_rules import Entry, judge_urls

#: Parts of the web that crawls skip, and exceptions to them.
URL_ENTRIES = (
    Entry("net", "/", "block"),
    Entry("example.net", "/en/", "allow"),
    Entry("example.com", "/de/", "block"),
    Entry("org", "/fr/", "allow"),
)
#: Written after each document in token files.
END_ID = 2


def tokenizer_spec(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 words that repeat anywhere are removed."""
    return remove_repeats(read(spark, tables_dir, "documents")).select("doc_id", "n_words", "n_removed", digest("kept").alias("kept_sha256"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicates(read(spark, tables_dir, "documents"), percent=85)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 512."""
    return count_tokens(read(spark, tables_dir, "documents"), tokenizer_spec())


def document_token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, and list where each begins, with a checksum."""
    return read_token_files(write_token_files(read(spark, tables_dir, "documents"), tokenizer_spec(), END_ID))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of all sources takes from each document."""
    return mix_sources(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.col("copies"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of each that was found."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read(spark, tables_dir, "documents").withColumn("held_out", remainder("doc_id", 3) == 1)
    trees = learn_languages(docs.where("not held_out"))
    return predict_language(docs, trees).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    docs = read(spark, tables_dir, "documents")
    labelled = labelled_texts(docs, read(spark, tables_dir, "labels").where(remainder("doc_id", 5) != 0))
    return score_toxicity(docs, learn_lexicon(labelled)).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model finds every document, learned from six sevenths of them."""
    docs = read(spark, tables_dir, "documents")
    return score_texts(docs, remainder("doc_id", 7) != 2).select(
        "doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages the url entries allow."""
    return judge_urls(read(spark, tables_dir, "pages"), URL_ENTRIES)
