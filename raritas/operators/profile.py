"""Profiling statistics for wide tables.

Every statistic here is computed by a single ``agg`` over the table (one
scan, partial aggregation in each task, one tiny shuffle) and then turned
into long form -- one row per column -- with ``inline``.  Nothing iterates
over rows on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raritas.operators.quantiles import exact_quantiles


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.NumericType)


def _missing(df: DataFrame, c: str) -> Column:
    v = F.col(f"`{c}`")
    return (v.isNull() | F.isnan(v)) if _is_float(df, c) else v.isNull()


def _present(df: DataFrame, c: str) -> Column:
    """The value, or null when it is missing (null or NaN)."""
    v = F.col(f"`{c}`")
    return F.when(~F.isnan(v), v) if _is_float(df, c) else v


def _long(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """column_name, missing (null, or NaN in float columns), pct of rows."""
    cols = list(cols or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    pct = lambda i: F.when(F.col("_n") > 0, F.col(f"m{i}") * 100.0 / F.col("_n"))
    return _long(wide, [F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"m{i}").cast("bigint").alias("missing"),
                                 pct(i).alias("pct")) for i, c in enumerate(cols)])


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None,
                    approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """column_name, distinct non-missing values (exact or HyperLogLog++)."""
    cols = list(cols or df.columns)
    if approximate:
        aggs = [F.approx_count_distinct(_present(df, c), rsd).alias(f"d{i}")
                for i, c in enumerate(cols)]
        value = lambda i: F.col(f"d{i}").cast("double").alias("estimate")
    else:
        aggs = [F.count_distinct(_present(df, c)).alias(f"d{i}") for i, c in enumerate(cols)]
        value = lambda i: F.col(f"d{i}").cast("bigint").alias("distinct_values")
    wide = df.agg(*aggs)
    return _long(wide, [F.struct(F.lit(c).alias("column_name"), value(i))
                        for i, c in enumerate(cols)])


def zero_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name, zeros, pct of all rows (null and NaN are not zeros)."""
    wide = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(F.col(f"`{c}`") == 0).alias(f"z{i}") for i, c in enumerate(cols)])
    pct = lambda i: F.when(F.col("_n") > 0, F.col(f"z{i}") * 100.0 / F.col("_n"))
    return _long(wide, [F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"z{i}").cast("bigint").alias("zeros"),
                                 pct(i).alias("pct")) for i, c in enumerate(cols)])


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max per column.

    Quartiles use linear interpolation at position (n - 1) p and are exact for
    columns of any size; they take a few passes, :func:`approx_quartiles` takes one.
    """
    quartiles = exact_quantiles(df, cols)
    aggs = []
    for i, c in enumerate(cols):
        v = _present(df, c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"),
                 F.max(v).alias(f"max{i}")]
    wide = df.agg(*aggs)
    return _long(wide, [F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
        F.col(f"mean{i}").alias("mean"),
        F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
        F.col(f"min{i}").alias("min"),
        *[F.lit(q).cast("double").alias(name) for q, name in zip(quartiles[c], ("q25", "q50", "q75"))],
        F.col(f"max{i}").alias("max"))
        for i, c in enumerate(cols)])


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Quartiles within a rank error of about n / ``accuracy`` (no interpolation)."""
    aggs = [F.percentile_approx(_present(df, c).cast("double"),
                                [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")
            for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    return _long(wide, [F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"q{i}")[0].alias("q25"),
                                 F.col(f"q{i}")[1].alias("q50"),
                                 F.col(f"q{i}")[2].alias("q75"))
                        for i, c in enumerate(cols)])


def box_stats(df: DataFrame, cols: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts per column.

    The quartiles are exact for columns of any size; one more pass finds
    whiskers and outliers.
    """
    number = lambda x: F.lit(x).cast("double")
    fences, aggs = [], []
    for i, (c, (q1, median, q3)) in enumerate(exact_quantiles(df, cols).items()):
        reach = None if q1 is None else whis * (q3 - q1)
        lo, hi = (None, None) if q1 is None else (q1 - reach, q3 + reach)
        fences.append((c, q1, median, q3, lo, hi))
        v = _present(df, c).cast("double")
        aggs += [F.min(F.when(v >= number(lo), v)).alias(f"wl{i}"),
                 F.max(F.when(v <= number(hi), v)).alias(f"wh{i}"),
                 F.count_if((v < number(lo)) | (v > number(hi))).alias(f"o{i}")]
    # A whisker reaches at least to its quartile.
    return _long(df.agg(*aggs), [F.struct(
        F.lit(c).alias("column_name"), number(q1).alias("q1"), number(median).alias("median"),
        number(q3).alias("q3"), number(lo).alias("lo_fence"), number(hi).alias("hi_fence"),
        F.least(F.col(f"wl{i}"), number(q1)).alias("whisker_lo"),
        F.greatest(F.col(f"wh{i}"), number(q3)).alias("whisker_hi"),
        F.col(f"o{i}").cast("bigint").alias("outliers"))
        for i, (c, q1, median, q3, lo, hi) in enumerate(fences)])


def histogram(df: DataFrame, col: str, width: float = 1.0) -> DataFrame:
    """Unit-wide bins from the column minimum, empty bins included.

    Bin k is [lo + k w, lo + (k + 1) w); the last bin also holds its right
    edge, and edges run up to the last one below hi + 2w.  The bin ids come
    from ``sequence`` over the (one-row) range, so the bin table is bounded
    by the value range, not by the row count.
    """
    v = _present(df, col).cast("double")
    rng = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    # Number of bins: edges lo, lo + w, ... strictly below hi + 2w.
    nbins = (F.ceil((F.col("hi") + 2 * width - F.col("lo")) / width) - 1).cast("int")
    bins = rng.where(F.col("lo").isNotNull()).select(
        "lo", F.explode(F.sequence(F.lit(0), nbins - 1)).alias("bin"))
    last = rng.select("lo", nbins.alias("nb"))
    raw = df.select(v.alias("v")).where(F.col("v").isNotNull()) \
        .crossJoin(F.broadcast(last)) \
        .select(F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int"),
                        F.col("nb") - 1).alias("bin"))
    counts = raw.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    return bins.join(counts, "bin", "left").select(
        "bin", (F.col("lo") + F.col("bin") * width).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_end"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name, value, rows for every non-null value of each column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("bigint").alias("value")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull()) \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def _pair_moments(shift: list[float], k: int):
    """Per-partition pairwise-complete moments of ``k`` shifted columns.

    For every pair i <= j over rows where both values are present: n, sums,
    sums of squares and the cross product, as one long-form row per pair.
    The work is three k x k matrix products per Arrow batch.
    """
    import numpy as np
    import pandas as pd

    def run(batches):
        n = np.zeros((k, k))
        s = np.zeros((k, k))
        q = np.zeros((k, k))
        p = np.zeros((k, k))
        for batch in batches:
            x = batch.to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            d = np.where(m, x - np.asarray(shift), 0.0)
            mf = m.astype("float64")
            n += mf.T @ mf
            s += d.T @ mf
            q += (d * d).T @ mf
            p += d.T @ d
        iu, ju = np.triu_indices(k)
        yield pd.DataFrame({"i": iu.astype("int32"), "j": ju.astype("int32"),
                            "n": n[iu, ju], "sa": s[iu, ju], "sb": s[ju, iu],
                            "saa": q[iu, ju], "sbb": q[ju, iu], "sab": p[iu, ju]})
    return run


def correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson matrix in long form (col_a, col_b, r) over pairwise-complete rows.

    One cheap aggregate finds each column's minimum; every task then sums the
    moments of its rows shifted by those minimums (three k x k matrix
    products with NumPy), and a groupBy over the k^2 pairs adds the task
    partials.  Shifting by a value of the column keeps the sums small and
    makes a constant column's variance exactly zero, so its ``r`` is null.
    Rows never leave their task; only k^2 partial sums per task shuffle.
    """
    cols = list(cols)
    k = len(cols)
    vals = df.select(*[_present(df, c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    mins = vals.agg(*[F.min(f"c{i}").alias(f"c{i}") for i in range(k)]).first()
    shift = [float(mins[i]) if mins[i] is not None else 0.0 for i in range(k)]
    schema = "i int, j int, n double, sa double, sb double, saa double, sbb double, sab double"
    partial = vals.mapInPandas(_pair_moments(shift, k), schema)
    tot = partial.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in
                                          ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n")
    var_a = F.col("saa") - F.col("sa") * F.col("sa") / n
    var_b = F.col("sbb") - F.col("sb") * F.col("sb") / n
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    # A variance that is only rounding noise of the sums counts as zero.
    tiny = lambda v, sq: v <= F.lit(1e-12) * sq
    defined = (n >= 2) & ~tiny(var_a, F.col("saa")) & ~tiny(var_b, F.col("sbb"))
    r = F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_a * var_b))))
    r = F.when(F.col("i") == F.col("j"), F.when(defined, F.lit(1.0))).otherwise(r)
    names = F.array(*[F.lit(c) for c in cols])
    upper = tot.select(names[F.col("i")].alias("col_a"), names[F.col("j")].alias("col_b"),
                       r.alias("r"))
    lower = upper.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    return upper.unionByName(lower)


def strong_pairs(corr: DataFrame, min_abs: float = 0.7) -> DataFrame:
    """Each pair once (col_a < col_b) with |r| >= ``min_abs``, ranked."""
    kept = corr.where((F.col("col_a") < F.col("col_b")) & F.col("r").isNotNull()
                      & (F.abs("r") >= min_abs))
    # At most k^2 / 2 pairs of columns, so one ordering window is cheap.
    w = Window.orderBy(F.abs("r").desc(), "col_a", "col_b")
    return kept.withColumn("rank", F.row_number().over(w).cast("int"))


def column_profile(df: DataFrame, token_cols: Sequence[str], imbalance_pct: float = 5.0,
                   zeros_alert_pct: float = 10.0) -> DataFrame:
    """Missing, distinct and zero counts with shares and alerts, one pass.

    Alerts: 'constant', 'unique', 'missing', 'zeros', 'imbalance', sorted.
    """
    cols = df.columns
    tokens = set(token_cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    distinct_aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(_missing(df, c)).alias(f"m{i}"))
        if c in tokens:
            # 0/1 columns: the distinct count follows from the zero and one
            # counts, which avoids one distinct aggregation per token column.
            aggs.append(F.count_if(~F.col(f"`{c}`").isin(0, 1)).alias(f"x{i}"))
        else:
            distinct_aggs.append(F.count_distinct(_present(df, c)).alias(f"d{i}"))
        if _is_numeric(df, c):
            aggs.append(F.count_if(F.col(f"`{c}`") == 0).alias(f"z{i}"))
        if c in tokens:
            aggs.append(F.count_if(F.col(f"`{c}`") == 1).alias(f"o{i}"))
    # Distinct counts expand every row once per counted column; keeping them
    # in their own aggregate keeps the wide counts out of that expansion.
    # Both results are single rows, so the cross join is of two rows.
    wide = df.agg(*aggs)
    if distinct_aggs:
        wide = wide.crossJoin(df.agg(*distinct_aggs))
    # One small struct per column; shares and alerts are then computed once
    # over the long form instead of once per column.
    none = F.lit(None).cast("bigint")
    structs = []
    for i, c in enumerate(cols):
        if c in tokens:
            d = F.when(F.col(f"x{i}") == 0, (F.col(f"z{i}") > 0).cast("long")
                       + (F.col(f"o{i}") > 0).cast("long"))
        else:
            d = F.col(f"d{i}")
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.col(f"m{i}").cast("bigint").alias("missing"),
            d.cast("bigint").alias("distinct"),
            (F.col(f"z{i}") if _is_numeric(df, c) else none).cast("bigint").alias("zeros"),
            (F.col(f"o{i}") if c in tokens else none).cast("bigint").alias("ones")))
    long = wide.select(F.col("_n").cast("bigint").alias("rows"), F.inline(F.array(*structs)))
    n, m, d, z = F.col("rows"), F.col("missing"), F.col("distinct"), F.col("zeros")
    zpct = F.when(n > 0, z * 100.0 / n)
    alerts = F.array(
        F.when(d == 1, F.lit("constant")), F.when(m > 0, F.lit("missing")),
        F.when((d == n - m) & (d > 1), F.lit("unique")),
        F.when(zpct > zeros_alert_pct, F.lit("zeros")),
        F.when((n > 0) & (F.col("ones") * 100.0 / n < imbalance_pct), F.lit("imbalance")))
    return long.select(
        "column_name", "rows", "missing", F.when(n > 0, m * 100.0 / n).alias("missing_pct"),
        "distinct", "zeros", zpct.alias("zeros_pct"),
        F.array_sort(F.filter(alerts, lambda x: x.isNotNull())).alias("alerts"))


def imbalanced_flags(df: DataFrame, cols: Sequence[str], max_pct: float = 5.0) -> DataFrame:
    """0/1 columns whose share of ones is under ``max_pct`` percent, rarest first."""
    wide = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(F.col(f"`{c}`") == 1).alias(f"o{i}") for i, c in enumerate(cols)])
    long = _long(wide, [F.struct(F.lit(c).alias("column_name"),
                                 F.when(F.col("_n") > 0, F.col(f"o{i}") * 100.0 / F.col("_n"))
                                 .alias("pct_ones")) for i, c in enumerate(cols)])
    # One row per token column: the ordering window runs on a tiny table.
    w = Window.orderBy("pct_ones", "column_name")
    return long.where(F.col("pct_ones") < max_pct) \
        .withColumn("rank", F.row_number().over(w).cast("int"))
