"""Self-test and alerting for the rarity model job.

``self_test`` runs the library's own health checks (the metric, validation
and scoring rules) on tiny frames it builds, and reports a status string
and log, which the quality gate combines with the holdout accuracy.
``send_alert`` appends an alert record to a notification table; delivering
it (mail, chat) is left to whatever watches that table.
"""

from __future__ import annotations

import datetime as dt
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raritas.operators import metrics


def self_test(spark: SparkSession) -> tuple[str, str]:
    """Run the health checks; returns ('PASSED' | 'FAILED', log text)."""
    log, failed = [], 0

    def check(name, fn):
        nonlocal failed
        try:
            fn()
            log.append(f"{name} PASSED")
        except Exception:
            failed += 1
            log.append(f"{name} FAILED\n{traceback.format_exc(limit=2)}")

    def accuracy_of_known_pairs():
        pairs = spark.createDataFrame([(0, 0), (1, 1), (1, 0), (1, 1), (0, 0)], "y int, p int")
        acc = metrics.accuracy(pairs, "y", "p").first()["accuracy"]
        assert abs(acc - 0.8) < 1e-9, acc

    def empty_table_fails():
        empty = spark.createDataFrame([], "rarity_numeric int")
        try:
            metrics.validate_dataset(empty, "rarity_numeric")
        except ValueError:
            return
        raise AssertionError("an empty table passed validation")

    def missing_label_fails():
        one = spark.createDataFrame([(2.0, "453")], "cmc double, collector_number string")
        try:
            metrics.validate_dataset(one, "rarity_numeric")
        except ValueError:
            return
        raise AssertionError("a table without label passed validation")

    check("accuracy_of_known_pairs", accuracy_of_known_pairs)
    check("empty_table_fails", empty_table_fails)
    check("missing_label_fails", missing_label_fails)
    status = "PASSED" if failed == 0 else "FAILED"
    return status, "\n".join(log)


def send_alert(spark: SparkSession, folder: str, accuracy: float | None, status: str | None,
               test_log: str, reason: str | None) -> DataFrame:
    """Append one alert record to the notification table at ``folder``."""
    record = spark.createDataFrame(
        [(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), accuracy, status, reason,
          test_log)],
        "raised_at timestamp, accuracy double, test_status string, reason string, "
        "test_log string")
    record.write.mode("append").parquet(folder)
    return record


def verdict(accuracy: float | None, status: str | None,
            threshold: float = metrics.ALERT_THRESHOLD) -> tuple[bool, str | None]:
    """(alert, reason) for one run, by the same rules as the quality gate."""
    import math
    low = accuracy is None or (isinstance(accuracy, float) and math.isnan(accuracy)) \
        or accuracy < threshold
    failed = status is None or status.strip().upper() != "PASSED"
    reason = "both" if low and failed else "low_accuracy" if low else \
        "tests_failed" if failed else None
    return low or failed, reason


__all__ = ["self_test", "send_alert", "verdict", "F"]
