"""Mix sources to target weights by fitting whole documents to word budgets.

Each source gets a share of all words by its weight, but at most ``most`` times
its own size.  What a source lacks after whole passes over its documents is a
budget that a subset of them has to fill.  Only the number of documents of each
length matters for that: lengths are taken in proportion, and a bounded
knapsack over the few words left ends on the budget or next to it.  Which
documents of a length are taken follows a seeded hash.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raritas.llm.tables import small, store
from raritas.llm.words import WORD

#: Words left to the knapsack, and lengths it tries; both only bound its effort.
SPAN = 50_000
TRIES = 400


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each size to take so that their words come near ``budget``."""
    total = int((sizes * counts).sum())
    if total <= budget or budget <= 0:
        return counts.copy() if budget > 0 else np.zeros_like(counts)
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    order = np.random.default_rng(seed).permutation(len(sizes))
    for i in order:
        if left <= SPAN:
            break
        if 0 < sizes[i] <= left:
            more = min(counts[i] - taken[i], max(1, (left - SPAN) // sizes[i]) if len(sizes) < 50 else 1)
            taken[i] += more
            left -= int(more * sizes[i])
    # Bounded knapsack: bit b of ``reach`` is set if b words can be made up.
    # Counts are split into 1, 2, 4, ... copies, so each piece is used once.
    reach, limit, pieces, before = 1, (1 << (left + 1)) - 1, [], []
    for i in order[np.argsort(sizes[order] > left, kind="stable")][:TRIES]:
        spare, copies = int(counts[i] - taken[i]), 1
        while sizes[i] > 0 and spare > 0 and sizes[i] <= left and not reach >> left & 1:
            copies = min(copies, spare)
            if copies * sizes[i] > left:
                break
            pieces.append((i, copies))
            before.append(reach)
            reach |= reach << int(copies * sizes[i]) & limit
            spare, copies = spare - copies, copies * 2
    best = reach.bit_length() - 1
    for (i, copies), earlier in zip(reversed(pieces), reversed(before)):
        if not earlier >> best & 1:
            taken[i] += copies
            best -= int(copies * sizes[i])
    return taken


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """``source, source_size, target`` for each source, given its ``source_size``.

    Sources in code-point order, null last, take the weights in turn.  A source
    whose share passes ``most`` times its size stops there and the rest share
    the excess by weight.  That ends at one common words-per-weight level, found
    by filling sources in the order in which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    filled = ranked.withColumn("level", F.col("limit") / F.col("weight"))
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    spare = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    common = filled.withColumn("rate", spare / open_weight).withColumn(
        "rate", F.max(F.when(F.col("rate") < F.col("level"), F.col("rate"))).over(everything))
    # Past the first source that stays below its limit the rate only falls, so the largest is the common one.
    return common.select("source", "source_size", F.when(F.col("rate").isNull() | (F.col("level") <= F.col("rate")), F.col("limit"))
                         .otherwise(F.col("rate") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 7,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How often the mix repeats each document, with the words that makes.

    Returns ``id, size, source_size, target, copies, taken`` for every row, where
    ``taken = size * copies`` and ``copies <= most``.  Null texts and texts without
    words have size 0.  A null source is a source of its own.  Reruns agree; rows
    that repeat an id may be told apart only by their number.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_column))
    rows = store(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("order"), F.pmod(order, F.lit(1024)).cast("int").alias("slot")), "mix_sizes")
    sources = small(store(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "mix_sources"))

    def same(a: str, b: str) -> Column:
        return F.col(a).eqNullSafe(F.col(b))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        rounds = min(most, int(target // size)) if size else 1
        group = group.sort_values("size")
        taken = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(),
                           math.floor(target - rounds * size) if rounds < most else 0, seed)
        return pd.DataFrame({"source": group["source"], "size": group["size"], "rounds": rounds, "picked": taken})

    # A source has at most sqrt(2 * its words) different lengths, so its length counts fit one task.
    counts = rows.groupBy("source", "size").agg(F.count("*").alias("n"))
    picks = store(counts.alias("c").join(sources.alias("s"), same("c.source", "s.source"))
                  .select("c.source", "size", "n", "source_size", "target")
                  .groupBy("source").applyInPandas(fit, "source string, size long, rounds int, picked long"), "mix_picks")
    # Ranks among documents of one length: slots of the seeded hash first, then inside the slot.
    slots = rows.groupBy("source", "size", "slot").agg(F.count("*").alias("n"))
    before = slots.select("source", "size", "slot", (F.sum("n").over(
        Window.partitionBy("source", "size").orderBy("slot")) - F.col("n")).alias("before"))
    plan = before.alias("b").join(picks.alias("p"), same("b.source", "p.source") & (F.col("b.size") == F.col("p.size"))).select(
        "b.source", "b.size", "slot", "before", "rounds", "picked")
    place = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("order", "doc_id"))
    ranked = rows.withColumn("place", place)
    chosen = ranked.alias("r").join(plan.alias("q"), same("r.source", "q.source") & (F.col("r.size") == F.col("q.size"))
                                    & (F.col("r.slot") == F.col("q.slot"))).select(
        "doc_id", "r.source", "r.size", (F.col("rounds") + (F.col("before") + F.col("place") <= F.col("picked")).cast("int")).alias("copies"))
    return chosen.alias("c").join(sources.alias("s"), same("c.source", "s.source")).select(
        F.col("doc_id").alias(id_column), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
