"""Documents packed in chunks, and corpus-wide counts of what each chunk holds.

Some questions need, for every place in every text, how often a key occurs in
the whole corpus: a word, or a run of words.  One row per place would shuffle
many times the text.  Instead documents are packed into chunks of a few
megabytes; each chunk sends its sorted distinct keys, delta-coded and cut into
ranges, to the task that counts a range, and gets the totals back in the same
order.  Chunk and range sizes are fixed, so tasks stay small on any corpus, and
a key that fills the corpus is one key per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raritas.llm.tables import sorted_groups, store, text_of

CHUNK_BYTES = 4 << 20
#: Text whose keys make up one range.
RANGE_BYTES = 12 << 20


@dataclass
class Chunk:
    """Texts joined by line ends; text ``i`` ends at byte ``ends[i]``."""

    doc_ids: pa.Array
    marks: np.ndarray
    ends: np.ndarray
    raw: bytes


def _press(planes: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def press_numbers(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers by byte planes; small or ascending ones take little."""
    return _press(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T))


def free_numbers(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data, max_output_size=max(1, 8 * n)), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def pack(docs: DataFrame, mark: Column | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write all rows as chunks.  ``mark`` is a small number kept with each document; null texts are empty."""
    kind = docs.schema[id_column].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, chunk, doc_ids, marks, texts, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def row():
            raw = b"\n".join(texts)
            ends = np.cumsum([len(t) + 1 for t in texts]) - 1
            return pa.record_batch([pa.array([(place << 32) + chunk]), pa.array([len(raw)]), pa.array([doc_ids], pa.list_(id_type)),
                                    pa.array([marks], pa.list_(pa.int32())), pa.array([ends], pa.list_(pa.int64())),
                                    pa.array([zstandard.ZstdCompressor(level=3).compress(raw)], pa.binary())],
                                   ["chunk", "n_bytes", "doc_ids", "marks", "ends", "body"])

        for batch in batches:
            id_type = batch.schema.types[0]
            for doc_id, text, mark in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text_of(text)
                if texts and size + len(raw) > CHUNK_BYTES:
                    yield row()
                    chunk, doc_ids, marks, texts, size = chunk + 1, [], [], [], 0
                doc_ids.append(doc_id)
                marks.append(mark)
                texts.append(raw)
                size += len(raw)
        if texts:
            yield row()

    return store(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), (F.lit(0) if mark is None else mark).cast("int").alias("mark"))
                 .mapInArrow(work, f"chunk long, n_bytes long, doc_ids array<{kind}>, marks array<int>, ends array<long>, body binary"), "chunks")


def opened(batch: pa.RecordBatch) -> Iterator[tuple[int, Chunk]]:
    """Row numbers and chunks of a batch of packed rows."""
    for i in range(batch.num_rows):
        raw = zstandard.ZstdDecompressor().decompress(batch["body"][i].as_py(), max_output_size=max(1, batch["n_bytes"][i].as_py()))
        yield i, Chunk(batch["doc_ids"][i].values, np.asarray(batch["marks"][i].values), np.asarray(batch["ends"][i].values), raw)


def count_everywhere(chunks: DataFrame, keys_of: Callable[[Chunk], tuple[np.ndarray, np.ndarray]],
                     reply_of: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None = None,
                     facts_of: Callable[[np.ndarray, np.ndarray], dict[int, tuple[int, int]]] | None = None) -> DataFrame:
    """Totals over all chunks for the keys of each chunk.

    ``keys_of`` gives a chunk's distinct 64-bit keys, ascending, and their counts
    there.  The stored result has a row ``chunk, part, n, totals`` for each key
    range of a chunk; ``totals_of`` joins them.  ``reply_of(first, totals, askers)``
    may send another number back: ``askers`` lists the chunks that hold each key,
    ascending, and key ``i`` begins at ``first[i]`` there.  ``facts_of(keys, totals)``
    may name sums to keep for each range, in the column ``facts``.
    """
    size = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    bits = max(0, (size // RANGE_BYTES).bit_length())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, chunk in opened(batch):
                keys, counts = keys_of(chunk)
                cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
                parts = [(p, k, c) for p, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))) if len(k)]
                if parts:
                    yield pa.record_batch(
                        [pa.array([p for p, _, _ in parts], pa.int32()), pa.array([batch["chunk"][i].as_py()] * len(parts)),
                         pa.array([len(k) for _, k, _ in parts]), pa.array([press_numbers(np.diff(k, prepend=np.uint64(0))) for _, k, _ in parts]),
                         pa.array([press_numbers(c) for _, _, c in parts])], ["part", "chunk", "n", "keys", "counts"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def work(group: pa.Table) -> Iterator[pa.RecordBatch]:
            sizes = group["n"].to_pylist()
            keys = np.concatenate([np.cumsum(free_numbers(k, n), dtype=np.uint64) for k, n in zip(group["keys"].to_pylist(), sizes)])
            counts = np.concatenate([free_numbers(c, n) for c, n in zip(group["counts"].to_pylist(), sizes)]).astype(np.int64)
            order = np.argsort(keys, kind="stable")
            ranked = keys[order]
            first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
            totals = np.add.reduceat(counts[order], first)
            facts = facts_of(ranked[first], totals) if facts_of else {}
            spread = np.empty(len(keys), np.int64)
            spread[order] = (reply_of(first, totals, np.repeat(group["chunk"].to_numpy(), sizes)[order]) if reply_of
                             else np.repeat(totals, np.diff(first, append=len(keys))))
            ends = np.cumsum(sizes)
            for i, (end, n) in enumerate(zip(ends, sizes)):
                named = [{"key": k, "n": a, "types": b} for k, (a, b) in facts.items()] if i == 0 else []
                yield pa.record_batch([group["chunk"].combine_chunks().slice(i, 1), group["part"].combine_chunks().slice(i, 1), pa.array([n]),
                                       pa.array([press_numbers(spread[end - n:end])]), pa.array([named], _FACTS)],
                                      ["chunk", "part", "n", "totals", "facts"])
        yield from sorted_groups(batches, ["part"], work)

    asked = chunks.mapInArrow(ask, "part int, chunk long, n long, keys binary, counts binary")
    return store(asked.repartition("part").sortWithinPartitions("part", "chunk").mapInArrow(
        answer, "chunk long, part int, n long, totals binary, facts array<struct<key: long, n: long, types: long>>"), "totals")


_FACTS = pa.list_(pa.struct([("key", pa.int64()), ("n", pa.int64()), ("types", pa.int64())]))


def with_totals(chunks: DataFrame, totals: DataFrame) -> DataFrame:
    """Chunks with the totals of their keys, as ``totals_of`` reads them."""
    parts = totals.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "n", "totals"))).alias("parts"))
    return chunks.join(parts, "chunk", "left")


def totals_of(batch: pa.RecordBatch, i: int) -> np.ndarray:
    """Totals of row ``i``, in the order of the keys it asked for."""
    parts = batch["parts"][i].as_py() or []
    return np.concatenate([free_numbers(p["totals"], p["n"]) for p in parts]).astype(np.int64) if parts else np.empty(0, np.int64)
