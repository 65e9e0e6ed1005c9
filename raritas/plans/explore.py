"""Exploration jobs: the tables behind the feature charts and the data profile.

All statistics run over the prepared feature table (the rows feature
preparation keeps), except the null and distinct counts, which describe the
landed metadata as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raritas.operators import profile
from raritas.operators.features import NUMERIC_FEATURES, TokenVocabulary
from raritas.operators.scale import min_max, standardize
from raritas.plans.metadata import features, metadata
from raritas.session import run_folder
from raritas.sources.tables import write_tables

#: Columns scaled by the standardise and min-max jobs.
SCALED_COLUMNS = ("cmc", "num_colors", "text_length", "year", "num_types")

#: Columns with box-plot charts.
BOX_COLUMNS = ("cmc", "num_colors", "text_length")

#: Small count features and the label, each with a bar chart.
COUNT_COLUMNS = ("num_colors", "num_types", "num_supertypes", "rarity_numeric")

#: Percent of ones below which a token column is flagged as imbalanced.
IMBALANCE_PCT = 5.0

#: |r| from which a feature pair counts as strongly correlated.
STRONG_CORRELATION = 0.7


def metadata_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_counts(metadata(spark, root))


def distinct_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_counts(metadata(spark, root))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimates (1% relative standard deviation)."""
    return profile.distinct_counts(metadata(spark, root), approximate=True, rsd=0.01)


def describe_numeric_features(spark: SparkSession, root: str) -> DataFrame:
    table, _ = features(spark, root)
    return profile.describe(table, NUMERIC_FEATURES)


def approx_feature_quartiles(spark: SparkSession, root: str) -> DataFrame:
    table, _ = features(spark, root)
    return profile.approx_quartiles(table, SCALED_COLUMNS)


def zero_value_counts(spark: SparkSession, root: str) -> DataFrame:
    table, vocab = features(spark, root)
    return profile.zero_counts(table, [*NUMERIC_FEATURES, *vocab.column_names])


def imbalanced_indicator_flags(spark: SparkSession, root: str) -> DataFrame:
    table, vocab = features(spark, root)
    return profile.imbalanced_flags(table, vocab.column_names, IMBALANCE_PCT)


def feature_value_counts(spark: SparkSession, root: str) -> DataFrame:
    table, _ = features(spark, root)
    return profile.value_counts(table, COUNT_COLUMNS)


def cost_histogram(spark: SparkSession, root: str) -> DataFrame:
    table, _ = features(spark, root)
    return profile.histogram(table, "cmc", 1.0)


def box_plot_stats(spark: SparkSession, root: str) -> DataFrame:
    table, _ = features(spark, root)
    return profile.box_stats(table, BOX_COLUMNS)


def correlation_columns(vocab: TokenVocabulary) -> list[str]:
    return [*NUMERIC_FEATURES, *vocab.column_names]


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    table, vocab = features(spark, root)
    return profile.correlation(table, correlation_columns(vocab))


def strong_correlation_pairs(spark: SparkSession, root: str) -> DataFrame:
    table, vocab = features(spark, root)
    return profile.strong_pairs(profile.correlation(table, correlation_columns(vocab)),
                                STRONG_CORRELATION)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    table, vocab = features(spark, root)
    return profile.column_profile(table, vocab.column_names, IMBALANCE_PCT)


def standardize_columns(spark: SparkSession, root: str) -> DataFrame:
    table, _ = features(spark, root)
    return standardize(table.select("meta_id", *SCALED_COLUMNS), SCALED_COLUMNS)


def min_max_columns(spark: SparkSession, root: str) -> DataFrame:
    table, _ = features(spark, root)
    return min_max(table.select("meta_id", *SCALED_COLUMNS), SCALED_COLUMNS)


def chart_tables(table: DataFrame, vocab: TokenVocabulary) -> dict[str, DataFrame]:
    """Every table behind the feature charts and the profile, by name."""
    corr = profile.correlation(table, correlation_columns(vocab))
    return {
        "describe": profile.describe(table, NUMERIC_FEATURES),
        "value_counts": profile.value_counts(table, COUNT_COLUMNS),
        "cost_histogram": profile.histogram(table, "cmc", 1.0),
        "box_stats": profile.box_stats(table, BOX_COLUMNS),
        "zero_counts": profile.zero_counts(table, [*NUMERIC_FEATURES, *vocab.column_names]),
        "imbalanced": profile.imbalanced_flags(table, vocab.column_names, IMBALANCE_PCT),
        "correlations": corr,
        "strong_pairs": profile.strong_pairs(corr, STRONG_CORRELATION),
        "column_profile": profile.column_profile(table, vocab.column_names, IMBALANCE_PCT),
        "indicator_totals": indicator_totals_from(table, vocab),
    }


def indicator_totals_from(table: DataFrame, vocab: TokenVocabulary) -> DataFrame:
    """Rows carrying each token, from the encoded 0/1 columns (one aggregate)."""
    wide = table.agg(*[F.sum(F.col(f"`{c}`")).alias(f"t{i}")
                       for i, c in enumerate(vocab.column_names)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(tok).alias("token"),
                 F.coalesce(F.col(f"t{i}"), F.lit(0)).cast("bigint").alias("rows"))
        for i, (fam, tok) in enumerate(vocab.entries)])))


def explore_card_features(spark: SparkSession, root: str) -> DataFrame:
    """Write every chart and profile table once; return an index of them.

    The feature table is materialised first so the many statistics read it
    from Parquet instead of recomputing the preparation.
    """
    out = run_folder(spark, "explore_card_features")
    table, vocab = features(spark, root)
    table.write.mode("overwrite").parquet(f"{out}/features")
    table = spark.read.parquet(f"{out}/features")
    tables = chart_tables(table, vocab)
    tables["null_counts"] = profile.null_counts(metadata(spark, root))
    tables["distinct_counts"] = profile.distinct_counts(metadata(spark, root))
    paths = write_tables(tables, f"{out}/charts")
    index = list(paths.items())
    written = spark.createDataFrame(index, "chart string, path string")
    counts = [spark.read.parquet(p).select(F.lit(n).alias("chart"),
                                           F.count(F.lit(1)).cast("bigint").alias("rows"))
              .groupBy("chart").agg(F.sum("rows").cast("bigint").alias("rows"))
              for n, p in index]
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    return written.join(summary, "chart", "left")
