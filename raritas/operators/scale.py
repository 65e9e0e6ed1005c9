"""Column scaling with statistics from one aggregate.

Statistics are one row, computed in a single pass and attached to every row
by a broadcast cross join of that one row, so scaling is a projection.
MLlib's scalers differ (sample standard deviation; 0.5 for a constant
column), so these are written as column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _apply(df: DataFrame, stats: DataFrame, cols: Sequence[str], fn) -> DataFrame:
    # ``stats`` is a global aggregate: exactly one row, so the broadcast is bounded.
    joined = df.crossJoin(F.broadcast(stats))
    return joined.select(*[fn(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - mean) / population sd; a constant column gives 0; null stays null."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in cols],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{c}") for c in cols])

    def fn(c):
        x, mean, sd = F.col(c).cast("double"), F.col(f"_mean_{c}"), F.col(f"_sd_{c}")
        return F.when(x.isNull(), F.lit(None).cast("double")).when(
            sd > 0, (x - mean) / sd).otherwise(F.lit(0.0))
    return _apply(df, stats, cols, fn)


def min_max(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min); a constant column gives 0; no clipping."""
    stats = df.agg(*[F.min(F.col(c).cast("double")).alias(f"_min_{c}") for c in cols],
                   *[F.max(F.col(c).cast("double")).alias(f"_max_{c}") for c in cols])

    def fn(c):
        x, lo, hi = F.col(c).cast("double"), F.col(f"_min_{c}"), F.col(f"_max_{c}")
        return F.when(x.isNull(), F.lit(None).cast("double")).when(
            hi > lo, (x - lo) / (hi - lo)).otherwise(F.lit(0.0))
    return _apply(df, stats, cols, fn)
