"""Rank documents for queries by their weighted terms.

Documents are packed in chunks that keep, beside the texts, a hashed sketch of
each document: terms share a fixed number of coordinates, and each coordinate
holds the largest frequency among its terms.  A term's impact grows with its
frequency, so the sketch gives the largest impact on each coordinate, and one
matrix product per chunk bounds the score of every document for every query from
above.  Documents are then scored exactly in descending order of their bounds,
until no bound reaches the last place of the ranking so far.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raritas.llm.tables import store, text_of

COORDINATES = 1024
#: Text, and documents, of one chunk.
CHUNK_BYTES = 4 << 20
CHUNK_DOCS = 2048
#: Queries, and bytes of their texts, that tasks look up at once.
QUERIES = 2000
QUERY_BYTES = 16 << 20

#: ASCII letters, lower-cased, digits and all bytes of other characters; the rest separates terms.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_MOST = 255  # stands for this frequency and all above


def terms_of(raw: bytes) -> list[bytes]:
    return raw.translate(_TERMS).split()


def _sketch(terms: Counter[bytes]) -> np.ndarray:
    out = np.zeros(COORDINATES, np.uint8)
    at = np.fromiter(map(crc32, terms), np.int64, len(terms)) % COORDINATES
    np.maximum.at(out, at, np.minimum(np.fromiter(terms.values(), np.int64, len(terms)), _MOST).astype(np.uint8))
    return out


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write all documents that have an id and a term as chunks of texts and sketches."""
    kind = docs.schema[id_column].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def row(id_type: pa.DataType) -> pa.RecordBatch:
            ids, texts, lengths, sketches = zip(*held)
            press = zstandard.ZstdCompressor(level=1).compress
            return pa.record_batch([pa.array([ids], pa.list_(id_type)), pa.array([lengths], pa.list_(pa.int64())),
                                    pa.array([press(np.stack(sketches).tobytes())]), pa.array([np.cumsum([len(t) for t in texts])], pa.list_(pa.int64())),
                                    pa.array([press(b"".join(texts))])], ["ids", "lengths", "sketches", "ends", "body"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                raw = text_of(text)
                terms = terms_of(raw)
                if not terms:
                    continue
                if held and (size + len(raw) > CHUNK_BYTES or len(held) == CHUNK_DOCS):
                    yield row(batch.schema.types[0])
                    held, size = [], 0
                held.append((doc_id, raw, len(terms), _sketch(Counter(terms))))
                size += len(raw)
        if held:
            yield row(batch.schema.types[0])

    return store(docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        work, f"ids array<{kind}>, lengths array<long>, sketches binary, ends array<long>, body binary"), "search_index")


def _texts(body: bytes, ends: list[int]) -> list[bytes]:
    raw = zstandard.ZstdDecompressor().decompress(body)
    return [raw[a:b] for a, b in zip([0, *ends], ends)]


@dataclass
class Queries:
    """Terms of each query with their weights, and the corpus figures that impacts depend on."""

    ids: pa.Array
    weights: list[dict[bytes, int]]
    n_docs: int
    n_terms: int

    def damping(self, length: int) -> int:
        """Grows with a document's length against the average."""
        return 10 + 90 * length * self.n_docs // self.n_terms

    @staticmethod
    def impact(frequency: int, damping: int) -> int:
        return 1_000_000_000 * frequency // (1000 * frequency + 8 * damping)

    def by_coordinate(self) -> np.ndarray:
        """Weight of each coordinate for each query."""
        out = np.zeros((COORDINATES, len(self.weights)), np.float32)
        for query, weights in enumerate(self.weights):
            for term, weight in weights.items():
                out[crc32(term) % COORDINATES, query] += weight
        return out

    def bounds(self, sketches: np.ndarray, lengths: list[int], coordinates: np.ndarray) -> np.ndarray:
        """At least the score of each document (rows) for each query (columns)."""
        damping = np.array([self.damping(n) for n in lengths], np.float32)[:, None]
        often = sketches.astype(np.float32)
        impacts = np.where(sketches == _MOST, 1e6, 1e9 * often / (1000 * often + 8 * damping)).astype(np.float32)
        return (impacts @ coordinates) * 1.0001  # more than single precision can lose


def _ask(index: DataFrame, asked: dict, id_type: pa.DataType, n_docs: int, n_terms: int) -> Queries:
    """Queries with the weights of their terms, from how many documents hold each."""
    shared = index.sparkSession.sparkContext.broadcast(frozenset().union(*asked.values()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for ends, body in zip(batch["ends"].to_pylist(), batch["body"].to_pylist()):
                for raw in _texts(body, ends):
                    found.update(shared.value.intersection(terms_of(raw)))
        yield pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["term", "n"])

    held = {bytes(r.term): r.n for r in index.select("ends", "body").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in held.items()}
    return Queries(pa.array(list(asked), id_type), [{t: weight[t] for t in terms if weight.get(t)} for terms in asked.values()], n_docs, n_terms)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item id, rank, doc id, score``: the ``k`` documents with the highest scores for each item.

    A score adds up, over the distinct terms of the item that the document holds, the
    term's weight (higher for rare terms) times its impact (growing with its frequency
    and falling with the document's length).  Equal scores go by the smaller id, and
    scores of 0 are left out.  Null ids, null texts and texts without terms take no
    part.  Items that repeat an id are taken together; documents that do stay apart.
    """
    index = build_index(docs, id_column, text_column)
    totals = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    kinds = {name: frame.schema[name].dataType.simpleString() for name, frame in ((item_column, items), (id_column, docs))}
    listed = items.where(F.col(item_column).isNotNull() & F.col(item_text).isNotNull()).select(F.col(item_column).alias("id"), F.col(item_text).alias("text"))
    n, size = listed.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-n // QUERIES), -(-size // QUERY_BYTES))
    found = []
    for block in range(blocks if totals[0] else 0):
        asked: dict = {}
        rows = listed.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        for item, text in zip(rows["id"].to_pylist(), rows["text"].to_pylist()):
            asked.setdefault(item, set()).update(terms_of(text_of(text)))
        if asked:
            queries = _ask(index, asked, rows.schema.types[0], *totals)
            found.append(_search(index, queries, k, f"item {kinds[item_column]}, doc {kinds[id_column]}, score long"))
    if not found:
        return docs.sparkSession.createDataFrame([], f"{item_column} {kinds[item_column]}, rank int, {id_column} {kinds[id_column]}, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_column), "rank", F.col("doc").alias(id_column), "score")


def _search(index: DataFrame, queries: Queries, k: int, schema: str) -> DataFrame:
    """The best ``k`` documents of each task for each query."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, coordinates = shared.value, shared.value.by_coordinate()
        wanted = frozenset().union(*queries.weights)
        best: list[list[tuple]] = [[] for _ in queries.weights]  # (-score, id), ascending

        def least(query: int) -> int:
            return -best[query][-1][0] if len(best[query]) == k else 1

        for batch in batches:
            for row in batch.to_pylist():
                sketches = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["sketches"]), np.uint8).reshape(-1, COORDINATES)
                bounds = queries.bounds(sketches, row["lengths"], coordinates)
                texts, impacts = _texts(row["body"], row["ends"]), {}
                for query, weights in enumerate(queries.weights):
                    own = bounds[:, query]
                    near = np.flatnonzero(own >= least(query))
                    for doc in near[np.argsort(-own[near], kind="stable")].tolist():
                        if own[doc] < least(query):
                            break
                        if doc not in impacts:
                            damping = queries.damping(row["lengths"][doc])
                            impacts[doc] = {t: queries.impact(n, damping) for t, n in Counter(filter(wanted.__contains__, terms_of(texts[doc]))).items()}
                        held = impacts[doc]
                        score = sum(weights[t] * held[t] for t in weights.keys() & held.keys())
                        if score > 0:
                            insort(best[query], (-score, row["ids"][doc]))
                            del best[query][k:]
        if any(best):
            at = [query for query, own in enumerate(best) for _ in own]
            yield pa.record_batch([queries.ids.take(pa.array(at)), pa.array([doc for own in best for _, doc in own], batch["ids"].type.value_type),
                                   pa.array([-score for own in best for score, _ in own])], ["item", "doc", "score"])

    return index.mapInArrow(rank, schema)
