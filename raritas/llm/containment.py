"""Find short benchmark items inside long documents.

An item counts as leaked when a document contains at least ``containment`` of
its distinct word shingles.  The search keeps a MinHash sketch of each item:
the shingles with the smallest hashes, as many as the item's size class needs.
If a document lacks at most a share ``1 - containment`` of ``n`` shingles, it
holds at least one of any ``floor((1 - containment) * n) + 1`` of them, so the
sketch misses nothing, however long the document.  Candidates are then verified
on the item's full shingle set.  Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raritas.llm.tables import small, store


def words(text: str) -> Column:
    """Lower-cased words of a text without the punctuation around them."""
    return F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_shingles(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """One row for each run of each of ``lengths`` words, with a 64-bit hash of it."""
    def runs(n: int) -> Column:
        return F.when(F.size("words") >= n, F.transform(
            F.sequence(F.lit(1), F.size("words") - (n - 1)), lambda i: F.xxhash64(F.slice("words", i, n))))
    found = runs(lengths[0]) if len(lengths) == 1 else F.flatten(F.filter(F.array(*map(runs, lengths)), lambda r: r.isNotNull()))
    return rows.withColumn("shingle", F.explode(found)).drop("words")


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8, length: int = 5, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc id, item id, n_shingles, n_found, containment`` for each leaked item of each document.

    An item with fewer than ``length`` words is one shingle of all its words.
    Null ids, null texts and texts without words match nothing.  Items that
    repeat an id are taken together.  Other columns are ignored.
    """
    listed = items.select(F.col(item_column).alias("item"), words(item_text).alias("words")).where(
        F.col("item").isNotNull() & (F.size("words") > 0))
    runs = F.greatest(F.size("words") - (length - 1), F.lit(1))
    item_sets = store(listed.select("item", F.least(F.size("words"), F.lit(length)).alias("n"), F.explode(F.transform(
        F.sequence(F.lit(1), runs), lambda i: F.xxhash64(F.slice("words", i, length)))).alias("shingle")).distinct(), "leak_items")
    lengths = [r.n for r in item_sets.select("n").distinct().collect()]
    texts = docs.select(F.col(id_column).alias("doc"), words(text_column).alias("words")).where(F.col("doc").isNotNull())
    sizes = Window.partitionBy("item")
    sketch = item_sets.withColumn("size", F.count("*").over(sizes)).withColumn(
        "place", F.row_number().over(sizes.orderBy(F.xxhash64("shingle", F.lit(1)), "shingle"))).where(
        F.col("place") <= F.floor(F.col("size") * F.lit(round(1 - containment, 9))) + 1).select("item", "shingle")
    candidates = store(with_shingles(texts, lengths or [length]).join(small(store(sketch, "leak_sketch")), "shingle")
                       .select("doc", "item").distinct(), "leak_candidates")
    needed = small(candidates.select("doc").distinct())
    full = item_sets.withColumn("n_shingles", F.count("*").over(sizes)).select("item", "shingle", "n_shingles")
    held = with_shingles(texts.join(needed, "doc", "left_semi"), lengths or [length])
    return (held.join(small(store(full, "leak_sets")), "shingle").groupBy("doc", "item", "n_shingles")
            .agg(F.countDistinct("shingle").alias("n_found"))
            .where(F.col("n_found") >= F.col("n_shingles") * F.lit(containment))
            .select(F.col("doc").alias(id_column), F.col("item").alias(item_column), "n_shingles", "n_found",
                    (F.col("n_found") / F.col("n_shingles")).alias("containment")))
