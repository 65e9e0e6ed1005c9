"""Jobs over the scoring log and the monitoring log.

The scoring log holds one row per scored holdout card and model version;
rows with an unusable (null) true label are left out, repeated rows count
each time they were logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raritas.operators import metrics
from raritas.operators.features import name_tokens, prepare_rows, trait_values, whole_cost
from raritas.session import run_folder
from raritas.sources.tables import read_table


def scored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scored_cards").where(F.col("rarity_true").isNotNull())


def holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """rows, correct and accuracy per model version."""
    return metrics.accuracy(scored(spark, root), "rarity_true", "rarity_pred", ["model_version"])


def holdout_mean_absolute_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean distance between true and predicted class codes per model version."""
    return metrics.mean_absolute_error(scored(spark, root), "rarity_true", "rarity_pred",
                                       ["model_version"])


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (model_version, true class, predicted class) that occurs."""
    return metrics.confusion(scored(spark, root), "rarity_true", "rarity_pred", ["model_version"])


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 per model version; written as a table."""
    report = metrics.classification_report(scored(spark, root), "rarity_true", "rarity_pred",
                                           ["model_version"])
    out = run_folder(spark, "classification_report")
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Alert verdict and reason for every monitoring run."""
    return metrics.quality_gate(read_table(spark, root, "monitor_runs"))


def accuracy_trend(spark: SparkSession, root: str) -> DataFrame:
    """Every monitoring run with its change in accuracy, and the run where a version's gate first fired.

    Runs of a version are ordered by time.  The change is taken against the nearest
    earlier run of the version that has an accuracy.
    """
    runs = read_table(spark, root, "monitor_runs")
    accuracy = F.when(~F.isnan("accuracy"), F.col("accuracy"))
    order = Window.partitionBy("model_version").orderBy("run_at", "run_id")
    before, so_far = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    judged = runs.select("run_id", "model_version", "run_at", accuracy.alias("accuracy"), metrics.gate_columns()["alert"])
    return judged.select(
        "run_id", "model_version", "run_at", F.row_number().over(order).cast("int").alias("run_number"), "accuracy",
        (F.col("accuracy") - F.last("accuracy", ignorenulls=True).over(before)).alias("accuracy_change"), "alert",
        (F.col("alert") & (F.count_if("alert").over(so_far) == 1)).alias("first_alert"))


def compare_model_versions(spark: SparkSession, root: str) -> DataFrame:
    """How often two model versions are right on the cards that both have scored."""
    return metrics.compare_versions(read_table(spark, root, "scored_cards"), "meta_id", "model_version", "rarity_true", "rarity_pred", "scored_at")


def model_error_segments(spark: SparkSession, root: str) -> DataFrame:
    """Errors and bias of each model version per year, cost, colour, type and supertype of the scored cards.

    The trait 'all' holds every card.  A positive bias means that cards are rated too rare.
    """
    rows = prepare_rows(read_table(spark, root, "card_metadata"))
    traits = F.concat(F.array(F.struct(F.lit("all").alias("trait"), F.lit("all").alias("value"))), trait_values(
        {"year": F.col("year"), "num_colors": F.col("num_colors"), "cost": whole_cost()}, ["color", "type", "supertype"]))
    scores = metrics.latest_scores(read_table(spark, root, "scored_cards"), "meta_id", "model_version", "rarity_true", "rarity_pred", "scored_at")
    wrong = F.col("rarity_pred") != F.col("rarity_true")
    counts = scores.join(rows.select("meta_id", traits.alias("traits")), "meta_id") \
        .select("model_version", "rarity_true", "rarity_pred", F.inline("traits")).groupBy("model_version", "trait", "value").agg(
            F.count(F.lit(1)).alias("cards"), F.count_if(wrong).alias("errors"), F.avg(wrong.cast("int")).alias("error_rate"),
            F.avg(F.col("rarity_pred") - F.col("rarity_true")).alias("bias"))
    return name_tokens(counts, rows)
