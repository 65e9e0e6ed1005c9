"""Approximate nearest neighbours by inner product in a tree of clusters.

A hierarchical k-means tree is fitted on a bounded sample; every vector is then
filed under its leaf.  A query walks the tree best bin first: a priority queue
holds the open branches, and the one whose centre lies nearest is opened next.
How many leaves a query visits is calibrated: visits widen until a set of trial
queries finds the wanted share of its true neighbours, known by brute force.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raritas.llm.tables import small, store

#: Vectors the tree is fitted on, at most, and trial queries for calibration.
SAMPLE = 20_000
TRIALS = 128
BRANCHES = 8
#: Sampled vectors in a leaf, at most, and rows and queries of a leaf compared at once, about.
LEAF = 150
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 20_000


@dataclass
class Tree:
    """Centres of all nodes; inner nodes list their children, leaves have a number."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: at every node, the child with the nearest centre."""
        at = np.zeros(len(vectors), np.int64)
        ahead = {0: np.arange(len(vectors))}
        while ahead:
            node, rows = ahead.popitem()
            if not len(rows) or self.leaf[node] >= 0:
                at[rows] = node
                continue
            centres = self.centres[self.children[node]]
            nearest = ((centres**2).sum(axis=1) / 2 - vectors[rows] @ centres.T).argmin(axis=1)
            for i, child in enumerate(self.children[node]):
                ahead[int(child)] = rows[nearest == i]
        return self.leaf[at]

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves, best bin first by inner product with the centres."""
        out, queue = [], [(0.0, 0)]
        while queue and len(out) < leaves:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                out.append(int(self.leaf[node]))
            else:
                for child, near in zip(self.children[node], self.centres[self.children[node]] @ query):
                    heapq.heappush(queue, (-float(near), int(child)))
        return out


def grow_tree(sample: np.ndarray, seed: int = 11) -> Tree:
    """Split the sample by k-means until parts are small or all alike."""
    draw = np.random.default_rng(seed)
    centres, children, leaf, ahead = [sample.mean(axis=0)], [np.empty(0, np.int64)], [-1], [(0, sample)]
    leaves = 0
    while ahead:
        node, own = ahead.pop()
        kinds = np.unique(own, axis=0) if len(own) > LEAF else own
        if len(own) <= LEAF or len(kinds) < BRANCHES:
            leaf[node], leaves = leaves, leaves + 1
            continue
        middle = kinds[draw.choice(len(kinds), BRANCHES, replace=False)]
        for _ in range(12):
            nearest = ((middle**2).sum(axis=1) / 2 - own @ middle.T).argmin(axis=1)
            middle = np.array([own[nearest == i].mean(axis=0) if (nearest == i).any() else middle[i] for i in range(BRANCHES)])
        nearest = ((middle**2).sum(axis=1) / 2 - own @ middle.T).argmin(axis=1)
        if (nearest == nearest[0]).all():
            leaf[node], leaves = leaves, leaves + 1
            continue
        children[node] = np.arange(len(centres), len(centres) + BRANCHES)
        for i in range(BRANCHES):
            ahead.append((len(centres), own[nearest == i]))
            centres.append(middle[i])
            children.append(np.empty(0, np.int64))
            leaf.append(-1)
    return Tree(np.array(centres), children, np.array(leaf))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, width)


def in_blocks(asked: DataFrame, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queries and rows as ``id, vector, leaf, query_block, row_block``.

    ``asked`` has a row for each leaf a query visits.  Both sides of a leaf are cut
    into blocks, so one crowded place does not fill a task, and each two blocks of a
    leaf meet under one pair of numbers.  Rows of leaves without queries are left out.
    """
    def count(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    blocks = small(store(count(asked, BLOCK_QUERIES, "queries").join(count(index, BLOCK_ROWS, "rows"), "leaf"), "leaf_blocks"))

    def place(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.select("id", "vector", "leaf").join(blocks, "leaf").select(
            "id", "vector", "leaf", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias("own"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("other"))

    return (place(asked, "queries", "rows").withColumnsRenamed({"own": "query_block", "other": "row_block"}),
            place(index, "rows", "queries").withColumnsRenamed({"own": "row_block", "other": "query_block"}))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.97, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows with the largest inner product found for each query.

    Queries are the rows where ``is_query`` holds; candidates are all other rows.
    Scores are double-precision inner products of the original vectors; ties go to
    the smaller id.  Null ids, and vectors that are null, empty, zero, of another
    width than most, or hold null or non-finite numbers, take no part.  With no
    more than ``k`` candidates all are returned.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_column].dataType.simpleString()
    sound = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("query")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    widths = sound.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 1
    sound = sound.where(F.size("vector") == width)
    drawn = sound.orderBy(F.xxhash64("id", F.lit(3)), "id").limit(SAMPLE).select("vector", "query").toPandas()
    if drawn.empty:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {id_column} {kind}, score double")
    sample = np.array(drawn["vector"].tolist())
    tree = spark.sparkContext.broadcast(grow_tree(sample))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.value.file(_matrix(batch.column(1), width))
            yield pa.record_batch([*batch.columns, pa.array(leaves.astype(np.int32))], ["id", "vector", "query", "leaf"])

    index = store(sound.mapInArrow(file, f"id {kind}, vector array<double>, query boolean, leaf int"), "vector_index")
    visits = _calibrate(index, tree, k, recall, width)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [tree.value.visit(q, visits) for q in _matrix(batch.column(1), width)]
            yield pa.record_batch([*batch.columns, pa.array(ways, pa.list_(pa.int32()))], ["id", "vector", "ways"])

    routed = store(index.where("query").select("id", "vector").mapInArrow(route, f"id {kind}, vector array<double>, ways array<int>"), "routes")
    asked, filed = in_blocks(routed.select("id", "vector", F.explode("ways").alias("leaf")), index)

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return pa.table({"query_id": pa.array([], queries.schema.field("id").type), "id": pa.array([], queries.schema.field("id").type),
                             "score": pa.array([], pa.float64())})
        ids, asking = rows["id"].to_numpy(), queries["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        own, ids, wanted, out = _matrix(rows["vector"], width)[order], ids[order], _matrix(queries["vector"], width), []
        for begin in range(0, len(asking), 256):
            scores = wanted[begin:begin + 256] @ own.T
            for query, near in zip(asking[begin:begin + 256], scores):
                near = np.where(ids == query, -np.inf, near)
                # All that reach the k-th best score, so that ties are decided by id afterwards.
                best = np.flatnonzero(near >= np.partition(near, -k)[-k]) if len(near) > k else np.arange(len(near))
                best = best[np.argsort(-near[best], kind="stable")][:k]
                best = best[near[best] > -np.inf]
                out.append((np.full(len(best), query), ids[best], near[best]))
        return pa.table({"query_id": np.concatenate([o[0] for o in out]), "id": np.concatenate([o[1] for o in out]),
                         "score": np.concatenate([o[2] for o in out])})

    group = ["leaf", "query_block", "row_block"]
    found = asked.groupBy(*group).cogroup(filed.groupBy(*group)).applyInArrow(
        compare, f"query_id {kind}, id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")


def _calibrate(index: DataFrame, tree, k: int, recall: float, width: int) -> int:
    """Leaves to visit so that trial queries find the share ``recall`` of their true neighbours."""
    trials = index.where("query").orderBy(F.xxhash64("id", F.lit(5)), "id").limit(TRIALS).select("id", "vector").toPandas()
    n_leaves = int(tree.value.leaf.max()) + 1
    if trials.empty:
        return n_leaves
    asking, wanted = trials["id"].to_numpy(), np.array(trials["vector"].tolist())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pd.DataFrame] = []
        for batch in batches:
            near = wanted @ _matrix(batch.column(1), width).T
            ids, leaves = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            near[asking[:, None] == ids] = -np.inf
            best = np.argsort(-near, axis=1, kind="stable")[:, :k]
            parts.append(pd.DataFrame({"trial": np.repeat(np.arange(len(asking)), best.shape[1]), "leaf": leaves[best].ravel(),
                                       "id": ids[best].ravel(), "score": np.take_along_axis(near, best, 1).ravel()}))
            parts = [pd.concat(parts).sort_values(["trial", "score", "id"], ascending=[True, False, True]).groupby("trial").head(k)]
        for held in parts:
            yield pa.RecordBatch.from_pandas(held.astype({"trial": "int32", "leaf": "int32"})[["trial", "leaf", "id", "score"]], preserve_index=False)

    id_kind = index.schema["id"].dataType.simpleString()
    true = index.select("id", "vector", "leaf").mapInArrow(score, f"trial int, leaf int, id {id_kind}, score double").toPandas()
    true = true[true["score"] > -np.inf].sort_values(["trial", "score", "id"], ascending=[True, False, True]).groupby("trial").head(k)
    if true.empty:
        return n_leaves
    turn = [{leaf: i for i, leaf in enumerate(tree.value.visit(q, n_leaves))} for q in wanted]
    needed = np.sort([turn[t][leaf] + 1 for t, leaf in zip(true["trial"], true["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])
