"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes what the one before it kept and returns documents with the same
columns; the last returns the index of the token files it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raritas.llm.containment import find_leaks, words
from raritas.llm.mixing import mix_sources
from raritas.llm.near_duplicates import drop_near_duplicates
from raritas.llm.queries import END_ID, tokenizer_spec
from raritas.llm.tables import read, small, store
from raritas.llm.token_files import read_token_files, write_token_files
from raritas.llm.toxicity import drop_toxic, labelled_texts, learn_lexicon


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labels does not call toxic."""
    return drop_toxic(docs, learn_lexicon(labelled_texts(docs, read(spark, tables_dir, "labels"))))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 0.8 or more."""
    return drop_near_duplicates(docs)


def reject_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item.

    An item of fewer than five words, such as a lone "yes", also occurs in texts that
    have nothing to do with it, so it rejects only a document whose whole text it is.
    """
    items = read(spark, tables_dir, "benchmark").select("item_id", "text", words("text").alias("whole"))
    short = items.where(F.size("whole").between(1, 4)).select("whole").distinct()
    alike = docs.select("doc_id", words("text").alias("whole")).where(F.size("whole").between(1, 4)).join(small(short), "whole")
    found = find_leaks(docs, items.where(F.size("whole") >= 5))
    leaks = store(found.select("doc_id").union(alike.select("doc_id")).distinct(), "leaks")
    return docs.join(small(leaks), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a 5:2:1 mix of the sources takes them; those without an id once."""
    copies = mix_sources(docs).where("doc_id is not null").groupBy("doc_id").agg(F.max("copies").alias("n"))
    # The documents travel as one column, so none of theirs can clash.
    taken = docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(copies, "doc_id", "left")
    times = F.coalesce("n", F.lit(1))
    return taken.where(times > 0).select("doc", F.explode(F.sequence(F.lit(1), times))).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of all documents left, and where each document begins in them."""
    return read_token_files(write_token_files(docs, tokenizer_spec(), END_ID))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", reject_leaks),
    ("mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next reads it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
