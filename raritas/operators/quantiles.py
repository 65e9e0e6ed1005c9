"""Exact quantiles of columns of any size.

Each pass cuts the range that holds a wanted position into equal cells and counts
the values in each, so a task only ever holds counts.  The cell with the position
becomes the next range, from its least to its greatest value, until both are equal.
Small whole numbers need one pass, and fractions a few.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
#: Cells of one range in one pass.
CELLS = 2048


def exact_quantiles(df: DataFrame, cols: Sequence[str], shares: Sequence[float] = QUARTILES) -> dict[str, list[float | None]]:
    """The value at position ``(n - 1) * share`` of each column's sorted values, between two values by their distance.

    Null and NaN are left out; a column without values gives nulls.  Infinite
    values count like others.
    """
    cols = list(cols)
    if not cols:
        return {}
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("col"), F.col(f"`{c}`").cast("double").alias("v")) for i, c in enumerate(cols)]))).where("v is not null and not isnan(v)")
    totals = {r.col: r for r in values.groupBy("col").agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    places = {i: [(totals[i].n - 1) * share for share in shares] if i in totals else [] for i in range(len(cols))}
    # Column and place of each wanted value: the range that holds it and its place there.
    ahead = {(i, k): (totals[i].lo, totals[i].hi, k) for i, own in places.items() for p in own for k in (math.floor(p), math.ceil(p))}
    found: dict[tuple[int, int], float] = {}
    while True:
        found |= {at: lo for at, (lo, hi, _) in ahead.items() if lo == hi}
        ahead = {at: span for at, span in ahead.items() if at not in found}
        if not ahead:
            break
        cells = _count_cells(values, sorted({(i, lo, hi) for (i, _), (lo, hi, _) in ahead.items()}))
        for (i, k), (lo, hi, place) in list(ahead.items()):
            for least, greatest, n in cells[i, lo, hi]:
                if place < n:
                    ahead[i, k] = (least, greatest, place)
                    break
                place -= n

    def between(i: int, place: float) -> float:
        low, high = math.floor(place), math.ceil(place)
        a, b = found[i, low], found[i, high]
        return a if a == b else a * (high - place) + b * (place - low)

    return {c: [between(i, p) for p in places[i]] or [None] * len(shares) for i, c in enumerate(cols)}


def _count_cells(values: DataFrame, spans: list[tuple[int, float, float]]) -> dict[tuple, list[tuple[float, float, int]]]:
    """Least value, greatest value and count of each occupied cell of each range, ascending."""
    limit = 1.7976931348623157e308
    finite = lambda c: F.greatest(F.least(F.col(c), F.lit(limit)), F.lit(-limit)) / 2  # halves, so that a difference stays finite
    listed = F.array(*[F.struct(F.lit(n).alias("span"), F.lit(i).alias("of"), F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"))
                       for n, (i, lo, hi) in enumerate(spans)])
    held = values.select("col", "v", F.explode(F.filter(listed, lambda s: (s["of"] == F.col("col")) & F.col("v").between(s["lo"], s["hi"]))).alias("s"))
    held = held.select("v", "s.span", "s.lo", "s.hi")
    share = F.coalesce(F.try_divide(finite("v") - finite("lo"), finite("hi") - finite("lo")), F.lit(0.0))
    # Both ends have cells of their own, so every pass shrinks the range.
    cell = F.when(F.col("v") == F.col("lo"), -1).when(F.col("v") == F.col("hi"), CELLS).otherwise(F.least(F.floor(share * CELLS), F.lit(CELLS - 1)))
    counted = held.groupBy("span", cell.alias("cell")).agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("*").alias("n"))
    out: dict[tuple, list] = {span: [] for span in spans}
    for r in sorted(counted.collect(), key=lambda r: (r.span, r.cell)):
        out[spans[r.span]].append((r.lo, r.hi, r.n))
    return out
