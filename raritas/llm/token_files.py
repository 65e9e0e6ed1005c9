"""Token ids in compact, indexed chunks, and reading them back.

Ids of consecutive documents are cut into blocks of ``BLOCK`` ids.  Each block
is transposed into byte planes (all lowest bytes, then all second bytes, ...),
because bytes of equal weight resemble each other, and each plane is compressed
with zstandard.  A row of the written table is a chunk of whole documents: its
place (``shard``, ``chunk``), its index (document ids, lengths, plane sizes) and
the planes.  A reader fetches single chunks by the index columns alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raritas.llm.pieces import Encoder
from raritas.llm.tables import small, store

#: Ids in a block; a chunk is closed after ``CHUNK`` ids.
BLOCK = 1 << 16
CHUNK = 1 << 20
PLANES = 4

FILE_SCHEMA = ("shard int, chunk int, n_ids long, doc_ids array<{kind}>, lengths array<long>, "
               "plane_sizes array<int>, planes binary")


def pack_ids(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed byte planes of each block of 32-bit ids, and their sizes."""
    press = zstandard.ZstdCompressor(level=3)
    parts = [press.compress(plane.tobytes()) for begin in range(0, len(ids), BLOCK)
             for plane in np.ascontiguousarray(ids[begin:begin + BLOCK].astype("<u4")).view(np.uint8).reshape(-1, PLANES).T]
    return [len(p) for p in parts], b"".join(parts)


def unpack_ids(n_ids: int, sizes: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``pack_ids`` was given."""
    press = zstandard.ZstdDecompressor()
    out = np.empty((n_ids, PLANES), np.uint8)
    at = 0
    for i, size in enumerate(sizes):
        block, plane = divmod(i, PLANES)
        rows = out[block * BLOCK:(block + 1) * BLOCK]
        rows[:, plane] = np.frombuffer(press.decompress(planes[at:at + size], max_output_size=max(1, len(rows))), np.uint8)
        at += size
    return out.view("<u4").ravel()


def write_token_files(docs: DataFrame, tokenizer_spec: str, end_id: int, bytes_per_shard: int = 32 << 20,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id`` and write chunks in ascending id order.

    Returns the written table.  Null texts count as empty and hold the end id
    alone; null ids come first; rows that repeat an id stay, side by side.
    Shards are ranges of ids of about ``bytes_per_shard`` of text, so their
    number follows the corpus.  Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_spec)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kind = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        shard = TaskContext.get().partitionId()
        doc_ids, lengths, held, n_ids, chunk = [], [], [], 0, 0

        def row():
            sizes, planes = pack_ids(np.concatenate(held))
            return pa.record_batch([pa.array([shard], pa.int32()), pa.array([chunk], pa.int32()), pa.array([n_ids]),
                                    pa.array([doc_ids], pa.list_(id_type)), pa.array([lengths], pa.list_(pa.int64())),
                                    pa.array([sizes], pa.list_(pa.int32())), pa.array([planes], pa.binary())],
                                   ["shard", "chunk", "n_ids", "doc_ids", "lengths", "plane_sizes", "planes"])

        for batch in batches:
            id_type = batch.schema.types[0]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*encoder.ids(text), end_id], "<u4")
                doc_ids.append(doc_id)
                lengths.append(len(ids))
                held.append(ids)
                n_ids += lengths[-1]
                if n_ids >= CHUNK:
                    yield row()
                    doc_ids, lengths, held, n_ids, chunk = [], [], [], 0, chunk + 1
        if doc_ids:
            yield row()

    ordered = texts.repartitionByRange(max(1, -(-total // bytes_per_shard)), "doc_id").sortWithinPartitions("doc_id", "text")
    return store(ordered.mapInArrow(encode, FILE_SCHEMA.format(kind=kind)), "token_files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from written chunks.

    ``start`` counts the ids of all documents before it; the checksum covers the
    document's ids as little-endian 32-bit numbers.
    """
    shards = store(files.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids")), "token_shards")
    before = shards.select("shard", (F.sum("shard_ids").over(Window.orderBy("shard")) - F.col("shard_ids")).alias("shard_start"))
    index = files.select("shard", "chunk", "n_ids").join(small(before), "shard").select(
        "shard", "chunk", (F.col("shard_start") - F.col("n_ids") + F.sum("n_ids").over(
            Window.partitionBy("shard").orderBy("chunk"))).alias("start"))
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = unpack_ids(row["n_ids"].as_py(), row["plane_sizes"].as_py(), row["planes"].as_py())
                lengths = np.asarray(row["lengths"].values)
                ends = np.cumsum(lengths)
                data = memoryview(ids.tobytes())
                yield pa.record_batch(
                    [row["doc_ids"].values, pa.array(row["start"].as_py() + ends - lengths), pa.array(lengths),
                     pa.array([zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends, lengths)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(index, ["shard", "chunk"]).select(
        "start", "n_ids", "doc_ids", "lengths", "plane_sizes", "planes").mapInArrow(
        decode, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
