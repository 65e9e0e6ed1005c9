"""Latest-version merges over append-only landings.

A record may land several times: exact repeats, newer versions, or old
versions that arrive late.  ``latest_by`` keeps, per key, the row with the
greatest ordering columns.  It is one aggregate with ``max_by``, so rows
are combined map-side before the shuffle: a key holding a third of all rows
costs one partial row per task, not a third of the data in one task.
The merge is commutative, associative and idempotent, so landings can arrive
in any order and merging the same landing twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Ties on the whole ordering tuple must be exact copies (the caller's
    promise); the row is then unique.  Column order is preserved.
    """
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), ordering)
    merged = df.groupBy(*keys).agg(best.alias("_row"))
    return merged.select(*[F.col(k) for k in keys],
                         *[F.col(f"_row.{c}").alias(c) for c in payload]) \
        .select(*df.columns)


def latest_printings(printings: DataFrame) -> DataFrame:
    """Current version of every printing: greatest updated_at, then landed_at."""
    return latest_by(printings, ["print_id"], ["updated_at", "landed_at"])


def version_history(printings: DataFrame) -> DataFrame:
    """Per printing: deliveries, versions, first landing and last update.

    ``redelivered`` is true when one version (updated_at) landed more than
    once.  Two small aggregates, both combined map-side.
    """
    per_version = printings.groupBy("print_id", "updated_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("landed_at").alias("first_landed"))
    return per_version.groupBy("print_id").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("first_landed").alias("first_landed_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.max(F.col("n") > 1).alias("redelivered"))
