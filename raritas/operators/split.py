"""Exact, reproducible train/test splits and stratified folds.

Sizes follow the usual exact rule: ``n_test = ceil(share * n)``; each class
gets ``floor(n_c * n_train / n)`` train rows and the spare train rows go to
the largest fractional parts (ties to the smaller label).  Which rows of a
class are train depends only on the seed and the row key: rows are ordered
by ``(md5('<seed>:<key>'), key)`` and the first ``quota`` rows are train.

Scale: a window partitioned by label would put a whole class -- possibly a
third of the table -- into one task.  Instead every row gets a hash bucket
(4096 per class).  One map-side-combined aggregate counts rows per
(label, bucket); a window over that small table gives each bucket's offset in
its class.  Buckets entirely inside the quota are train, buckets entirely
past it are test, and only the one boundary bucket per class is ranked by a
window partitioned by (label, bucket).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raritas.functions.columns import col_, hash_bucket, seeded_hash

#: Number of hex digits of the row hash used as bucket (16**3 buckets).
BUCKET_DIGITS = 3

#: Upper bound on distinct labels; class counts are collected to the driver.
MAX_CLASSES = 10000


def class_quotas(counts: Mapping, test_share: float) -> dict:
    """Train rows per class by the exact largest-remainder rule."""
    n = sum(counts.values())
    if n == 0:
        return {}
    n_test = math.ceil(Fraction(str(test_share)) * n)
    n_train = n - n_test
    base = {c: (k * n_train) // n for c, k in counts.items()}
    spare = n_train - sum(base.values())
    order = sorted(counts, key=lambda c: (-((counts[c] * n_train) % n), c))
    for c in order[:spare]:
        base[c] += 1
    return base


def _named(columns: Sequence[str]) -> list[Column]:
    """Columns by their whole name, which may hold a dot."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in columns]


def class_counts(df: DataFrame, label: str) -> dict:
    rows = df.groupBy(label).count().orderBy(label).limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes in {label!r}")
    return {r[label]: r["count"] for r in rows}


def _ranked_frame(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    h = seeded_hash(seed, key)
    return df.withColumn("_h", h).withColumn("_bucket", hash_bucket(F.col("_h"), BUCKET_DIGITS))


def _bucket_counts(ranked: DataFrame, label: str) -> DataFrame:
    """Rows per (label, bucket): at most classes x 4096 rows, kept in memory.

    Class sizes and bucket offsets both derive from this small table, so the
    input is scanned once for it and once for the split itself.
    """
    return ranked.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_cnt")).cache()


def _bucket_offsets(ranked: DataFrame, label: str, quotas: Mapping | None,
                    per_bucket: DataFrame | None = None) -> DataFrame:
    """Per (label, bucket): rows before this bucket in its class, and its size."""
    if per_bucket is None:
        per_bucket = ranked.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(label).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    out = per_bucket.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    if quotas is not None:
        quota_map = F.create_map(*[x for c, q in quotas.items()
                                   for x in (F.lit(c), F.lit(q))])
        out = out.withColumn("_quota", quota_map[F.col(label)])
    return out


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.3,
                     seed: int = 42, split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train'/'test') to every row of ``df``.

    ``df`` must hold no null label and a unique ``key``.  Raises ``ValueError``
    when a class has exactly one row (it cannot be stratified).
    """
    ranked = _ranked_frame(df, label, key, seed)
    per_bucket = _bucket_counts(ranked, label)
    rows = per_bucket.groupBy(label).agg(F.sum("_cnt").alias("n")).orderBy(label) \
        .limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes in {label!r}")
    counts = {r[label]: r["n"] for r in rows}
    if None in counts:
        raise ValueError(f"{label!r} has missing values; drop them before splitting")
    single = sorted(c for c, k in counts.items() if k == 1)
    if single:
        raise ValueError(f"classes {single} of {label!r} have a single row")
    quotas = class_quotas(counts, test_share)
    # The offsets table holds at most classes x 4096 rows, so broadcasting
    # it is bounded regardless of the input size.
    offsets = F.broadcast(_bucket_offsets(ranked, label, quotas, per_bucket))
    joined = ranked.join(offsets, [label, "_bucket"])
    inside = F.col("_before") + F.col("_cnt") <= F.col("_quota")
    past = F.col("_before") >= F.col("_quota")
    decided = joined.where(inside | past).withColumn(
        split_col, F.when(inside, F.lit("train")).otherwise(F.lit("test")))
    w = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    boundary = joined.where(~(inside | past)).withColumn(
        split_col, F.when(F.col("_before") + F.row_number().over(w) <= F.col("_quota"),
                          F.lit("train")).otherwise(F.lit("test")))
    cols = _named([*df.columns, split_col])
    return decided.select(cols).unionByName(boundary.select(cols))


def random_split(df: DataFrame, key: str | None = None, test_share: float = 0.3,
                 seed: int = 42, split_col: str = "split") -> DataFrame:
    """Exact random split without strata: ``ceil(share * n)`` test rows.

    ``key`` orders rows; without one, the row content is hashed, so equal rows
    tie and are interchangeable.
    """
    content = key if key is not None else F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    tagged = df.withColumn("_stratum", F.lit(0)).withColumn("_key", col_(content))
    n = tagged.count()
    quotas = class_quotas({0: n}, test_share)
    ranked = _ranked_frame(tagged, "_stratum", "_key", seed)
    offsets = F.broadcast(_bucket_offsets(ranked, "_stratum", quotas))
    joined = ranked.join(offsets, ["_stratum", "_bucket"])
    inside = F.col("_before") + F.col("_cnt") <= F.col("_quota")
    past = F.col("_before") >= F.col("_quota")
    decided = joined.where(inside | past).withColumn(
        split_col, F.when(inside, F.lit("train")).otherwise(F.lit("test")))
    w = Window.partitionBy("_stratum", "_bucket").orderBy("_h", "_key")
    boundary = joined.where(~(inside | past)).withColumn(
        split_col, F.when(F.col("_before") + F.row_number().over(w) <= F.col("_quota"),
                          F.lit("train")).otherwise(F.lit("test")))
    cols = _named([*df.columns, split_col])
    return decided.select(cols).unionByName(boundary.select(cols))


def class_ranks(df: DataFrame, label: str, key: str, seed: int = 42, rank_col: str = "rank") -> DataFrame:
    """Number the rows of each class from 1 in the seeded hash order.

    One balanced shuffle by (label, bucket) does it, however large a class is.
    """
    ranked = _ranked_frame(df, label, key, seed)
    offsets = F.broadcast(_bucket_offsets(ranked, label, None))
    w = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    return ranked.join(offsets, [label, "_bucket"]).withColumn(
        rank_col, F.col("_before") + F.row_number().over(w)).select(_named([*df.columns, rank_col]))


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42,
                     fold_col: str = "fold") -> DataFrame:
    """Assign rows to ``k`` folds; within a class, fold sizes differ by <= 1."""
    ranked = class_ranks(df, label, key, seed, "_rank")
    return ranked.withColumn(fold_col, ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def grouped_split(df: DataFrame, group: str, test_share: float = 0.3, seed: int = 42,
                  split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train'/'test') so that all rows of a group lie on one side.

    Groups are taken in the seeded hash order; those up to one boundary are test.
    The boundary is the one nearest to ``test_share`` of all rows that leaves a group
    on both sides, so test misses that share by at most the largest group.  Rows
    without a group form one.  Fewer than two groups raise ``ValueError``.

    Only the group sizes are shuffled; rows are then compared with the boundary, so
    a group of any size stays spread over tasks.
    """
    order = seeded_hash(seed, group)
    sizes = df.groupBy(order.alias("_h")).agg(F.count(F.lit(1)).alias("_cnt")).select(
        F.lit(0).alias("_stratum"), "_h", "_cnt", hash_bucket(F.col("_h"), BUCKET_DIGITS).alias("_bucket")).cache()
    groups, n = sizes.agg(F.count(F.lit(1)), F.sum("_cnt")).first()
    if groups < 2:
        raise ValueError(f"{groups} groups in {group!r} cannot be split in two")
    per_bucket = sizes.groupBy("_stratum", "_bucket").agg(F.sum("_cnt").alias("_cnt"))
    offsets = F.broadcast(_bucket_offsets(sizes, "_stratum", None, per_bucket).select("_bucket", "_before"))
    w = Window.partitionBy("_bucket").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.join(offsets, "_bucket").select("_h", "_cnt", (F.col("_before") + F.coalesce(F.sum("_cnt").over(w), F.lit(0))).alias("_start"))
    # Past the wanted share by less than half its size, a group brings test nearer to it.
    near = 2 * F.col("_start") + F.col("_cnt") <= math.floor(2 * Fraction(str(test_share)) * n)
    last = placed.where(((F.col("_start") == 0) | near) & (F.col("_start") + F.col("_cnt") < n)).agg(F.max("_h")).first()[0]
    sizes.unpersist()
    return df.withColumn(split_col, F.when(order <= last, "test").otherwise("train"))
