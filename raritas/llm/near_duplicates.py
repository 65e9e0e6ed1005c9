"""Link documents whose word shingles nearly agree, and name each group.

Every distinct shingle set gets a MinHash signature.  Sets are posted under
their (coordinate, value) pairs; two sets above the similarity threshold agree
on at least ``matches`` coordinates but for a chance of ``MISS``.  Pairs that
nobody shares are skipped, and a set that shares fewer than ``matches`` pairs
with the rest is skipped whole.  Of the others only the rarest pairs are posted,
so many that any two sets with enough agreements meet in one of them; a passage
common to many documents is therefore rarely posted.  Sets that meet are
compared in blocks: agreements are counted, and pairs with enough of them are
confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raritas.llm.components import components
from raritas.llm.tables import small, sorted_groups, store, text_of
from raritas.llm.words import mix, shingles

COORDINATES = 64
#: Chance to miss one link at the threshold itself.
MISS = 1e-6
#: Sets, and bytes of text, of one block of sets to compare.
BLOCK_SETS = 1200
BLOCK_BYTES = 12 << 20

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def matches_needed(similarity: float) -> int:
    """Most coordinates that sets of this similarity share with a chance of at least ``1 - MISS``."""
    below = 0.0
    for k in range(COORDINATES + 1):
        below += math.comb(COORDINATES, k) * similarity**k * (1 - similarity)**(COORDINATES - k)
        if below > MISS:
            return max(1, k)
    return COORDINATES


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest hash of a shingle set under each coordinate's own order."""
    lowest = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for begin in range(0, len(found), 8192):
        lowest = np.minimum(lowest, (found[begin:begin + 8192, None] * _SEEDS).min(axis=0))
    # Whole 64-bit values: shorter ones agree by chance once there are billions of texts.
    return lowest.view(np.int64)


def digest(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in batch.column(1).to_pylist():
            found = shingles(text_of(text))
            sizes.append(len(found))
            digests.append(digest(found) if len(found) else None)
            signatures.append(signature(found).tolist() if len(found) else None)
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                               pa.array(signatures, pa.list_(pa.int64()))], ["doc", "n_shingles", "digest", "signature"])


def _incidence(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Blocks of the 0/1 matrix of sets by shingles, over shingles in two sets or more."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(first) - 1
    shared = np.bincount(column) > 1
    keep = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[keep]], owner[keep]
    edges = np.searchsorted(column, np.arange(0, int(shared.sum()) + 4096, 4096))
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if b > a:
            block = np.zeros((len(sets), 4096), np.float32)
            block[owner[a:b], column[a:b] - i * 4096] = 1
            yield block


def link_sets(sets: list[np.ndarray], signatures: np.ndarray, percent: int, matches: int) -> list[tuple[int, int]]:
    """Links that connect, inside the block, every two sets connected by similar pairs."""
    n = len(sets)
    agreed = np.zeros((n, n), np.uint8)
    for values in signatures.T:
        agreed += values[:, None] == values
    np.fill_diagonal(agreed, 0)
    rows = np.flatnonzero((agreed >= matches).any(axis=1))
    if not len(rows):
        return []
    common = np.zeros((len(rows), len(rows)), np.float32)
    for block in _incidence([sets[i] for i in rows]):
        common += block @ block.T
    both = common.astype(np.int64)
    size = np.array([len(sets[i]) for i in rows])
    similar = (100 * both >= percent * (size[:, None] + size - both)) & (agreed[np.ix_(rows, rows)] >= matches)
    root = np.full(len(rows), -1)
    links = []
    for start in range(len(rows)):
        if root[start] >= 0:
            continue
        root[start], ahead = start, [start]
        while ahead:
            at = ahead.pop()
            for other in np.flatnonzero(similar[at] & (root < 0)):
                root[other] = start
                ahead.append(other)
                links.append((int(rows[at]), int(rows[other])))
    return links


def near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_shingles, component_id, kept`` for each row of ``docs``.

    Two documents are linked when ``100 * common shingles >= percent * all
    shingles`` of both; ``component_id`` is the smallest id reachable by links and
    ``kept`` marks the document of that id.  Documents without words are linked
    with nothing and kept.  Rows that share an id are one document and stay
    together.  A null id has a null component and is kept.
    """
    matches = matches_needed(percent / 100)
    kind = docs.schema[id_column].dataType.simpleString()
    described = store(docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).mapInArrow(
        _describe, f"doc {kind}, n_shingles long, digest binary, signature array<long>"), "signatures")
    known = described.where("digest is not null and doc is not null")
    # Everything up to the last step works on distinct shingle sets, so copies of a text cost nothing more.
    sets = store(known.groupBy("digest").agg(
        F.min("doc").alias("least"), F.count("*").alias("copies"), F.first("signature").alias("signature")), "shingle_sets")

    pairs = sets.select("digest", F.posexplode("signature").alias("at", "value")).select("digest", F.xxhash64("at", "value").alias("pair"))
    shared = pairs.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    ranked = pairs.join(shared, "pair").groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("pairs"))
    posts = store(ranked.where(F.size("pairs") >= matches).select(
        "digest", F.explode(F.slice("pairs", F.lit(1), F.size("pairs") - (matches - 1))).alias("p")).select("digest", "p.pair"), "posts")

    # Sets that meet under a pair form families; chains through the smallest set of a pair keep this linear.
    hubs = posts.groupBy("pair").agg(F.min("digest").alias("b"), F.count("*").alias("n")).where("n > 1").select("pair", "b")
    families = components(posts.join(hubs, "pair").select(F.col("digest").alias("a"), "b")).withColumnRenamed("node", "digest")
    texts = docs.select(F.col(id_column).alias("least"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("code"))
    members = store(families.join(sets, "digest").join(texts, "least").dropDuplicates(["least", "digest", "code"]).select(
        "digest", "component", "signature", "text"), "families")
    totals = members.groupBy("component").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size"))
    blocks = totals.select("component", F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("size") / BLOCK_BYTES)).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
    # Each two blocks of a family meet in one group, so no task holds a family whole.
    meeting = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "digest", "signature", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def work(group: pa.Table) -> Iterator[pa.RecordBatch]:
            if group.num_rows < 2:
                return
            rows = [(d, s, shingles(text_of(t))) for d, s, t in zip(*(group[c].to_pylist() for c in ("digest", "signature", "text")))]
            # Rows that share an id can have other texts, which are not those of the set.
            rows = [row for row in rows if digest(row[2]) == row[0]]
            found = link_sets([s for _, _, s in rows], np.array([s for _, s, _ in rows]), percent, matches) if len(rows) > 1 else []
            if found:
                yield pa.record_batch([pa.array([rows[i][0] for i in side], pa.binary()) for side in zip(*found)], ["a", "b"])
        yield from sorted_groups(batches, ["component", "i", "j"], work)

    links = meeting.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(compare, "a binary, b binary")
    # Rows that share an id are one document, whatever their texts.
    same_id = known.groupBy("doc").agg(F.min("digest").alias("a"), F.max("digest").alias("z")).where("a != z").select("doc", "a")
    same_id = known.join(same_id, "doc").select("a", F.col("digest").alias("b"))
    named = components(links.union(same_id)).withColumnRenamed("node", "digest")
    groups = sets.drop("signature").join(named, "digest", "left").select("digest", "copies", "least", F.coalesce("component", "digest").alias("component"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("copies").alias("n")).where("n > 1")
    members = store(groups.join(least, "component").select("digest", "component_id"), "groups")
    component = F.coalesce("component_id", "doc")
    return described.join(small(members), "digest", "left").select(
        F.col("doc").alias(id_column), "n_shingles", F.when(F.col("doc").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of near duplicates, all columns unchanged.

    Of rows that share an id one stays as well; rows with a null id all stay.
    """
    found = store(near_duplicates(docs, percent, id_column, text_column), "near_duplicates")
    left = docs.join(small(found.where("not kept").select(id_column).distinct()), id_column, "left_anti")
    again = store(found.where(F.col("kept") & F.col(id_column).isNotNull()).groupBy(id_column).count().where("count > 1").select(id_column), "repeated_ids")
    if again.isEmpty():
        return left.select(docs.columns)
    again = small(again)
    return left.join(again, id_column, "left_anti").select(docs.columns).unionByName(
        left.join(again, id_column, "left_semi").dropDuplicates([id_column]).select(docs.columns))
