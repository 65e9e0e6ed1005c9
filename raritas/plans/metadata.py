"""Jobs over the landed card metadata: features, vocabulary, splits, summaries.

Each public function takes a SparkSession and the folder holding the tables
and returns a DataFrame; jobs that persist results write below a fresh run
folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raritas.functions.columns import RARITY_CODES, code_name, seeded_hash
from raritas.operators import cleaning
from raritas.operators.features import (TOKEN_FAMILIES, TokenVocabulary, encode,
                                        fit_vocabulary_frame, prepare_rows,
                                        token_long_form)
from raritas.operators.split import stratified_folds, stratified_split
from raritas.session import finish_run, new_run, run_folder
from raritas.sources.csv_io import read_csv, write_csv
from raritas.sources.tables import METADATA_SCHEMA, read_table, write_tables

log = logging.getLogger(__name__)

SPLIT_SEED = 42
TEST_SHARE = 0.3


def metadata(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_metadata")


def features(spark: SparkSession, root: str, landing: str = "card_metadata") -> tuple[DataFrame, TokenVocabulary]:
    """Prepared and encoded feature table of a metadata landing, with its fitted vocabulary."""
    rows = prepare_rows(read_table(spark, root, landing))
    vocab = TokenVocabulary.fit(rows)
    return encode(rows, vocab), vocab


def prepare_card_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature table: filtered rows, counts, ordinal label, 0/1 token columns.

    Writes the table and its vocabulary below the run folder, so scoring can
    rebuild exactly the same columns.
    """
    table, vocab = features(spark, root)
    out = run_folder(spark, "prepare_card_features")
    vocab.save(f"{out}/vocabulary", spark)
    table.write.mode("overwrite").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def fit_token_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The fitted vocabulary as a table: family, token, column_name, position."""
    rows = prepare_rows(metadata(spark, root))
    frame = fit_vocabulary_frame(rows)
    w = Window.orderBy("family_rank", "token")
    # The vocabulary is a few thousand rows at most (see MAX_TOKENS), so the
    # global ordering window runs on a tiny table.
    return frame.select("family", "token", "column_name",
                        F.row_number().over(w).cast("int").alias("position"))


def indicator_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows carrying each token per family, most frequent first, ranked."""
    rows = prepare_rows(metadata(spark, root))
    long = token_long_form(rows).withColumn("folded", F.lower("token"))
    per_row = long.groupBy("meta_id", "family", "folded").agg(F.min("token").alias("token"))
    totals = per_row.groupBy("family", "folded").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("token").alias("token"))
    w = Window.partitionBy("family").orderBy(F.desc("rows"), "token")
    return totals.select("family", "token", "rows",
                         F.row_number().over(w).cast("int").alias("rank"))


def rarity_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows per rarity class code, with the class name looked up by code."""
    rows = prepare_rows(metadata(spark, root))
    return rows.groupBy("rarity_numeric").agg(F.count(F.lit(1)).cast("bigint").alias("rows")) \
        .select("rarity_numeric", code_name("rarity_numeric").alias("rarity_name"), "rows")


def truncate_card_cost(spark: SparkSession, root: str) -> DataFrame:
    """cmc truncated toward zero; NaN, infinities and overflow give null."""
    return metadata(spark, root).select(
        "meta_id", F.col("cmc").try_cast("int").alias("cmc_int"))


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Smallest meta_id of each group of copies, with the group size."""
    return cleaning.duplicate_groups(metadata(spark, root), "meta_id")


def sample_metadata_rows(spark: SparkSession, root: str, n: int = 10,
                         seed: int = SPLIT_SEED) -> DataFrame:
    """``n`` random metadata rows, reproducible for ``seed``."""
    return cleaning.sample_rows(metadata(spark, root), n, "meta_id", seed)


def export_metadata_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the metadata as CSV with a header and read it back unchanged.

    Without rows there is nothing to export: the result is empty and the
    export of the last run stays the current one.
    """
    out = new_run(spark, "export_metadata_csv", root)
    if not write_csv(metadata(spark, root), f"{out}/card_metadata_csv"):
        return spark.createDataFrame([], METADATA_SCHEMA)
    finish_run(spark, out)
    return read_csv(spark, f"{out}/card_metadata_csv", METADATA_SCHEMA)


def labelled_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Kept feature rows with a known label, and all kept rows."""
    rows = prepare_rows(metadata(spark, root))
    return rows.where(F.col("rarity_numeric").isNotNull()), rows


def split_rows(rows: DataFrame) -> DataFrame:
    """Stratified 70/30 split of labelled rows by rarity, seed 42."""
    return stratified_split(rows, "rarity_numeric", "meta_id",
                            test_share=TEST_SHARE, seed=SPLIT_SEED)


def stratified_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """meta_id, rarity_numeric and split ('train'/'test') of every labelled row."""
    labelled, _ = labelled_rows(spark, root)
    return split_rows(labelled.select("meta_id", "rarity_numeric")) \
        .select("meta_id", "rarity_numeric", "split")


def rarity_split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per (rarity, split): rows, mean cmc and rows carrying colour B."""
    labelled, _ = labelled_rows(spark, root)
    split = split_rows(labelled.select(
        "meta_id", "rarity_numeric", "cmc",
        F.array_contains("_list_color", "B").alias("has_b")))
    return split.groupBy("rarity_numeric", "split").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("cmc").alias("mean_cmc"),
        F.count_if("has_b").cast("bigint").alias("color_b"))


def cross_validation_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Train rows assigned to ``k`` folds stratified by rarity."""
    train = stratified_holdout_split(spark, root).where(F.col("split") == "train")
    return stratified_folds(train.select("meta_id", "rarity_numeric"),
                            "rarity_numeric", "meta_id", k=k, seed=SPLIT_SEED)


def pick_sample_image(spark: SparkSession, root: str, position: int = 1) -> DataFrame:
    """Image path of the train row at ``position`` in meta_id order."""
    labelled, _ = labelled_rows(spark, root)
    train = split_rows(labelled.select("meta_id", "rarity_numeric", "image_path")) \
        .where(F.col("split") == "train")
    return train.orderBy("meta_id").offset(position).limit(1).select("meta_id", "image_path")


def rarity_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    """Kept feature rows per release year and rarity class, with the class share of the year.

    Shows how the label mix drifts over release years, which a holdout split
    by rarity alone does not control.  Unknown labels form one group with a
    null code; the per-year total is a window over the small (year, class) table.
    """
    rows = prepare_rows(metadata(spark, root))
    counts = rows.groupBy("year", "rarity_numeric").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("year")))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of cards that share every model feature but not their rarity.

    Also writes the accuracy ceiling: the share of labelled cards that have the most
    frequent rarity of their group, which no model on these features can exceed.
    """
    labelled, _ = labelled_rows(spark, root)
    # Equal 0/1 token columns mean equal sets of tokens, so no vocabulary is needed.
    tokens = [F.array_sort(F.array_distinct(F.transform(f"_list_{fam}", lambda t: F.lower(t)))).alias(f"tokens_{fam}") for fam, _ in TOKEN_FAMILIES]
    counts = [F.count_if(F.col("rarity_numeric") == code).cast("bigint") for code in sorted(RARITY_CODES.values())]
    groups = labelled.groupBy("cmc", "num_colors", "year", "num_types", "text_length", "num_supertypes", *tokens).agg(
        F.min("meta_id").alias("first_meta_id"), F.count(F.lit(1)).cast("bigint").alias("rows"), F.array(*counts).alias("class_rows"))
    out = run_folder(spark, "label_conflicts")
    groups.select("first_meta_id", "rows", "class_rows", (F.array_position("class_rows", F.array_max("class_rows")) - 1).cast("int").alias("best_code")) \
        .write.parquet(f"{out}/groups")
    groups = spark.read.parquet(f"{out}/groups")
    ceiling = groups.agg(F.sum("rows").alias("labelled_rows"), (F.sum(F.array_max("class_rows")) / F.sum("rows")).alias("accuracy_ceiling"))
    ceiling.write.parquet(f"{out}/ceiling")
    log.info("accuracy ceiling and labelled rows are in %s/ceiling", out)
    return groups.where(F.array_max("class_rows") < F.col("rows"))


def process_card_data(spark: SparkSession, root: str) -> DataFrame:
    """The whole data-processing job over the landed metadata.

    Prepares and encodes features, saves the vocabulary, writes the chart
    tables, splits labelled rows 70/30 by rarity and writes train and test.
    Returns meta_id, rarity_numeric and split (null for an unknown label).
    """
    from raritas.plans.explore import chart_tables

    out = run_folder(spark, "process_card_data")
    rows = prepare_rows(metadata(spark, root))
    vocab = TokenVocabulary.fit(rows)
    vocab.save(f"{out}/vocabulary", spark)
    table = encode(rows, vocab)
    table.write.mode("overwrite").parquet(f"{out}/features")
    table = spark.read.parquet(f"{out}/features")
    write_tables(chart_tables(table, vocab), f"{out}/charts")
    known = table.where(F.col("rarity_numeric").isNotNull())
    split = split_rows(known)
    split.write.mode("overwrite").partitionBy("split").parquet(f"{out}/split")
    result = spark.read.parquet(f"{out}/split").select("meta_id", "rarity_numeric", "split")
    unknown = table.where(F.col("rarity_numeric").isNull()).select(
        "meta_id", "rarity_numeric", F.lit(None).cast("string").alias("split"))
    return result.unionByName(unknown)


def rarity_names() -> dict[int, str]:
    return {v: k for k, v in RARITY_CODES.items()}


__all__ = [
    "prepare_card_features", "fit_token_vocabulary", "indicator_totals",
    "rarity_class_counts", "truncate_card_cost", "drop_duplicate_rows",
    "sample_metadata_rows", "export_metadata_csv", "stratified_holdout_split",
    "rarity_split_summary", "cross_validation_folds", "pick_sample_image",
    "process_card_data", "seeded_hash", "TOKEN_FAMILIES",
]
