"""Classification metrics, dataset checks and the quality gate.

Every metric derives from one confusion table -- ``groupBy(group, true,
predicted).count()`` -- which is tiny (groups x classes^2) however many rows
were scored, so precision, recall and F1 are computed on it without another
pass over the scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raritas.functions.columns import passes_status

#: Accuracy strictly below this raises the quality alert.
ALERT_THRESHOLD = 0.65


def confusion(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (group..., label, prediction) pair that occurs."""
    return df.groupBy(*by, label, pred).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def accuracy(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, correct and accuracy per group (null-safe equality)."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col(label).eqNullSafe(F.col(pred))).cast("bigint").alias("correct")) \
        .withColumn("accuracy", F.col("correct") / F.col("rows"))


def mean_absolute_error(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.abs(F.col(label) - F.col(pred))).alias("mae"))


def classification_report(df: DataFrame, label: str, pred: str,
                          by: Sequence[str] = ()) -> DataFrame:
    """Per class precision, recall, F1, support; then accuracy, macro, weighted.

    Classes are the codes occurring as label or prediction.  A 0/0 ratio is 0.
    """
    by = list(by)
    conf = confusion(df, label, pred, by)
    per_true = conf.groupBy(*by, F.col(label).alias("c")).agg(F.sum("rows").alias("support"))
    per_pred = conf.groupBy(*by, F.col(pred).alias("c")).agg(F.sum("rows").alias("predicted"))
    tp = conf.where(F.col(label) == F.col(pred)).select(*by, F.col(label).alias("c"),
                                                       F.col("rows").alias("tp"))
    classes = per_true.select(*by, "c").unionByName(per_pred.select(*by, "c")).distinct()
    stats = classes.join(per_true, [*by, "c"], "left").join(per_pred, [*by, "c"], "left") \
        .join(tp, [*by, "c"], "left").select(
            *by, "c",
            F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
            F.coalesce("tp", F.lit(0)).alias("tp"))
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    per_class = stats.select(*by, "c", p.alias("precision"), r.alias("recall"), "support", "tp")
    per_class = per_class.withColumn(
        "f1", F.when(F.col("precision") + F.col("recall") > 0,
                     2 * F.col("precision") * F.col("recall")
                     / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0)))
    totals = per_class.groupBy(*by).agg(
        F.sum("support").cast("bigint").alias("total"), F.sum("tp").alias("tp_total"),
        F.avg("precision").alias("macro_p"), F.avg("recall").alias("macro_r"),
        F.avg("f1").alias("macro_f1"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.when(F.col("total") > 0, F.col("tp_total") / F.col("total"))
    w = lambda c: F.when(F.col("total") > 0, F.col(c) / F.col("total"))
    summary = totals.select(*by, F.inline(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("total").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("macro_p").alias("precision"),
                 F.col("macro_r").alias("recall"), F.col("macro_f1").alias("f1"),
                 F.col("total").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), w("wp").alias("precision"),
                 w("wr").alias("recall"), w("wf").alias("f1"),
                 F.col("total").alias("support")))))
    rows = per_class.select(*by, F.col("c").cast("string").alias("label"), "precision",
                            "recall", "f1", "support")
    return rows.unionByName(summary)


def latest_scores(scores: DataFrame, key: str, version: str, label: str, pred: str, when: str) -> DataFrame:
    """Each version's newest score of each row, without those that have no true label."""
    latest = scores.groupBy(key, version).agg(F.max_by(F.struct(label, pred), when).alias("s"))
    return latest.select(key, version, f"s.{label}", f"s.{pred}").where(F.col(label).isNotNull())


def compare_versions(scores: DataFrame, key: str, version: str, label: str, pred: str, when: str) -> DataFrame:
    """Per pair of versions: rows scored by both, and which of the two were right.

    A version's latest score of a row counts, unless its label is null.  Pairs are
    formed among the few scores of one row, so the log is never joined to itself.
    """
    per_row = latest_scores(scores, key, version, label, pred, when).groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
        F.col(version).alias("version"), (F.col(label) == F.col(pred)).alias("right")))).alias("scores"))
    pairs = F.flatten(F.transform("scores", lambda a, i: F.transform(
        F.slice("scores", i + 2, F.size("scores")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    a, b = F.col("p.a.right"), F.col("p.b.right")
    count = lambda condition: F.count_if(condition).cast("bigint")
    return per_row.select(F.explode(pairs).alias("p")).groupBy(
        F.col("p.a.version").alias("version_a"), F.col("p.b.version").alias("version_b")).agg(
        F.count(F.lit(1)).cast("bigint").alias("cards"), count(a & b).alias("both_right"), count(a & ~b).alias("only_a_right"),
        count(~a & b).alias("only_b_right"), count(~a & ~b).alias("both_wrong"),
        F.avg(a.cast("int")).alias("accuracy_a"), F.avg(b.cast("int")).alias("accuracy_b"))


def validation_report(df: DataFrame, required: str) -> DataFrame:
    """One row: rows, has_label, passed, message ('empty dataset' first)."""
    has = required in df.columns
    counted = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    msg = (F.when(F.col("rows") == 0, F.lit("empty dataset"))
           .when(F.lit(not has), F.lit(f"missing label {required}")))
    return counted.select("rows", F.lit(has).alias("has_label"),
                          ((F.col("rows") > 0) & F.lit(has)).alias("passed"), msg.alias("message"))


def validate_dataset(df: DataFrame, required: str) -> None:
    """Raise ``ValueError`` if ``df`` is empty, then if it lacks ``required``."""
    if df.isEmpty():
        raise ValueError("empty dataset")
    if required not in df.columns:
        raise ValueError(f"missing label {required}")


def gate_columns(accuracy_col: str = "accuracy", status_col: str = "test_status",
                 threshold: float = ALERT_THRESHOLD) -> dict:
    """Columns alert and reason for a monitoring verdict.

    Accuracy is missing when null or NaN; a missing accuracy is low.  The
    status passes only if, trimmed, it equals 'PASSED' ignoring case.
    """
    acc = F.col(accuracy_col)
    low = acc.isNull() | F.isnan(acc) | (acc < threshold)
    failed = ~passes_status(status_col)
    reason = (F.when(low & failed, F.lit("both")).when(low, F.lit("low_accuracy"))
              .when(failed, F.lit("tests_failed")))
    return {"alert": (low | failed).alias("alert"), "reason": reason.alias("reason")}


def quality_gate(runs: DataFrame, key: str = "run_id", threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """run key, alert and reason for every monitoring run."""
    g = gate_columns(threshold=threshold)
    return runs.select(key, g["alert"], g["reason"])
