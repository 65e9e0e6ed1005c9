"""From raw printings to a predicted rarity for every card, in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raritas.ml import model as rm
from raritas.ml import monitor
from raritas.operators import metrics
from raritas.operators.features import TOKEN_FAMILIES, TokenVocabulary, encode, name_tokens, prepare_rows, trait_values, whole_cost
from raritas.plans.assets import write_card_metadata
from raritas.plans.metadata import split_rows
from raritas.plans.models import write_report
from raritas.session import run_folder


def split_known_classes(table: DataFrame) -> DataFrame:
    """Feature rows with a 70/30 ``split`` by rarity.

    Rows without a label, and those of a class that has one row only, belong to
    neither part and have a null ``split``.
    """
    sizes = table.where(F.col(rm.LABEL).isNotNull()).groupBy(rm.LABEL).count().where("count > 1")
    classes = [r[rm.LABEL] for r in sizes.collect()]  # one row per rarity code
    known = F.coalesce(F.col(rm.LABEL).isin(classes), F.lit(False))
    return split_rows(table.where(known)).unionByName(table.where(~known).withColumn("split", F.lit(None).cast("string")))


def usable_cards(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Feature rows of the printings with a stored image; writes their metadata and the quarantine below ``out``."""
    return prepare_rows(write_card_metadata(spark, root, out).withColumnRenamed("print_id", rm.KEY))


def predict_rarity_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """print_id, rarity_numeric, split and the predicted class of every usable printing.

    Below its run folder the job keeps each step: current printings, metadata and
    quarantine, the feature table with its split, the model with its vocabulary, the
    report on the test rows, and an alert if their accuracy is too low.
    """
    out = run_folder(spark, "predict_rarity_from_raw")
    rows = usable_cards(spark, root, out)
    vocabulary = TokenVocabulary.fit(rows)
    encode(rows, vocabulary).write.parquet(f"{out}/features")
    table = spark.read.parquet(f"{out}/features")
    split_known_classes(table).write.parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")

    train = split.where("split = 'train'")
    metrics.validate_dataset(train, rm.LABEL)
    model = rm.fit(train, rm.forest_pipeline(rm.feature_columns(table)))
    rm.save_model(model, vocabulary, f"{out}/model", spark)
    rm.predict(model, split).select(F.col(rm.KEY).alias("print_id"), rm.LABEL, "split", "prediction").write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")

    test = predictions.where("split = 'test'")
    write_report(test, f"{out}/report")
    accuracy = metrics.accuracy(test, rm.LABEL, "prediction").first()["accuracy"]
    if accuracy is None or accuracy < metrics.ALERT_THRESHOLD:
        monitor.send_alert(spark, f"{out}/alerts", accuracy, None, "", "low_accuracy")
    return predictions


def analyse_stored_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards per chart and value, over the cards whose images are stored, with whole-number costs.

    Every whole cost from the least to the greatest has a row in chart 'cmc'.  The feature
    table and its train and test tables are written below the run folder.
    """
    out = run_folder(spark, "analyse_stored_cards")
    rows = usable_cards(spark, root, out).withColumn("cmc", whole_cost())
    encode(rows, TokenVocabulary.fit(rows)).write.parquet(f"{out}/features")
    split = split_known_classes(spark.read.parquet(f"{out}/features"))
    split.where("split is not null").write.partitionBy("split").parquet(f"{out}/split")

    numbers = {c: F.col(c) for c in ("cmc", "num_colors", "num_types", "num_supertypes", "rarity_numeric")}
    counts = rows.select(F.inline(trait_values(numbers, [family for family, _ in TOKEN_FAMILIES]))).groupBy("trait", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    name_tokens(counts, rows).withColumnRenamed("trait", "chart").write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    least, greatest = counts.where("chart = 'cmc'").agg(F.min(F.col("value").cast("bigint")), F.max(F.col("value").cast("bigint"))).first()
    if least is None:
        return counts
    costs = spark.range(least, greatest + 1).select(F.lit("cmc").alias("chart"), F.col("id").cast("string").alias("value"))
    empty = costs.join(counts, ["chart", "value"], "left_anti").withColumn("rows", F.lit(0).cast("bigint"))
    return counts.unionByName(empty)
