"""What changed between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """key, change ('added', 'removed' or 'changed') and changed_columns of every row that differs.

    Rows belong together by ``key``, which is unique on both sides.  Columns compare
    null-safe, with NaN equal to itself and 0.0 to -0.0.  ``changed_columns`` keeps the
    order of ``after`` and is empty for added and removed rows.
    """
    cols = [c for c in after.columns if c != key]
    old = before.select(F.col(key).alias("old_key"), F.struct(*cols).alias("old"))
    new = after.select(F.col(key).alias("new_key"), F.struct(*cols).alias("new"))
    both = old.join(new, F.col("old_key") == F.col("new_key"), "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in cols]))
    found = both.select(F.coalesce("new_key", "old_key").alias(key), change.alias("change"), differing.alias("changed_columns"))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0)).withColumn(
        "changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")).otherwise(F.array().cast("array<string>")))


def term_changes(fetches: DataFrame) -> DataFrame:
    """catalog, fetched_at, term, change and previous_fetched_at of every term a catalog gained or lost.

    ``fetches(catalog, fetched_at, data)`` holds the terms of a catalog at one time.
    Each fetch is compared with the catalog's one before it.  Null and empty terms,
    repeated terms and repeated fetches count for nothing.
    """
    terms = F.array_distinct(F.filter(F.coalesce("data", F.array().cast("array<string>")), lambda t: t.isNotNull() & (t != "")))
    once = fetches.dropDuplicates(["catalog", "fetched_at"]).select("catalog", "fetched_at", terms.alias("terms"))
    order = Window.partitionBy("catalog").orderBy("fetched_at")
    steps = once.select("*", F.lag("terms").over(order).alias("was"), F.lag("fetched_at").over(order).alias("previous_fetched_at")).where("was is not null")

    def marked(own: str, other: str, change: str):
        return F.transform(F.array_except(own, other), lambda t: F.struct(t.alias("term"), F.lit(change).alias("change")))

    changes = F.concat(marked("terms", "was", "added"), marked("was", "terms", "removed"))
    return steps.select("catalog", "fetched_at", F.inline(changes), "previous_fetched_at")
