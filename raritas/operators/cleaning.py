"""Row-level cleaning: duplicates, sampling, incomplete rows, type inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raritas.functions.columns import seeded_hash

#: A finite decimal number: optional sign, digits with an optional fraction,
#: optional exponent; no spaces, no 'inf' or 'nan'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def duplicate_groups(df: DataFrame, key: str) -> DataFrame:
    """One row per group of copies (equal in every column but ``key``).

    Returns the smallest key of each group and the group size.  Nulls and
    NaNs compare equal to themselves.  A hash aggregate: a group holding a
    third of the table is combined map-side before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(*others).agg(
        F.min(key).alias(key), F.count(F.lit(1)).cast("bigint").alias("copies")) \
        .select(key, "copies")


def drop_duplicates_keep_first(df: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` without copies, keeping the row with the smallest key."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(*others).agg(F.min(key).alias(key)).select(*df.columns)


def sample_rows(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """``n`` rows drawn without replacement, reproducible for ``seed``.

    The choice depends only on the seed and the key values (a seeded hash
    order), never on partitioning.  ``orderBy().limit()`` plans as a
    distributed top-k: each task keeps ``n`` rows.
    """
    return df.orderBy(seeded_hash(seed, key), F.col(key)).limit(n)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``cols`` (default: all)."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For text columns: non-null count, all-numeric and all-integral flags.

    One aggregate over the table; the result has one row per column.
    """
    aggs = []
    for c in cols:
        v = F.col(c)
        parsed = v.try_cast("double")
        is_num = v.rlike(DECIMAL_PATTERN) & (F.abs(parsed) < F.lit(float("inf")))
        as_double = F.when(is_num, parsed)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.coalesce(F.bool_and(F.when(v.isNotNull(), is_num)), F.lit(False)).alias(f"{c}__num"),
            F.coalesce(F.bool_and(F.when(v.isNotNull(),
                                         as_double % 1 == 0)), F.lit(False)).alias(f"{c}__int"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.col(f"{c}__n").cast("bigint").alias("non_null"),
        ((F.col(f"{c}__n") > 0) & F.col(f"{c}__num")).alias("numeric"),
        ((F.col(f"{c}__n") > 0) & F.col(f"{c}__num") & F.col(f"{c}__int")).alias("integral"))
        for c in cols])
    return wide.select(F.inline(rows))


def cast_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast text columns to double after checking they are all numeric.

    Raises ``ValueError`` naming the columns that hold a non-numeric value.
    """
    profile = numeric_profile(df, cols).collect()
    bad = [r["column_name"] for r in profile if not r["numeric"]]
    if bad:
        raise ValueError(f"columns {bad} are not numeric")
    return df.select(*[F.col(c).try_cast(T.DoubleType()).alias(c) if c in cols else F.col(c)
                       for c in df.columns])
