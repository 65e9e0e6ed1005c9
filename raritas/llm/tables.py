"""Reading tables, cutting lineage through the shared folder, size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raritas.session import run_folder

#: Rows a table may have to be sent to every task.
BROADCAST_ROWS = 200_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder all executors share, and read it back.

    What follows then starts from files that outlive any executor, and work
    above is not repeated for each use.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has few rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def remainder(column: str, divisor: int):
    """crc32 of a column's text modulo ``divisor``; null counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def text_of(value: str | None) -> bytes:
    return value.encode("utf-8", "replace") if value else b""


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                  work: Callable[[pa.Table], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """Call ``work`` on each run of rows with equal ``keys`` in a sorted partition.

    Holds one group at a time; callers bound the size of a group beforehand.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        begin = 0
        for i, key in enumerate(rows):
            if key != last:
                if i > begin:
                    held.append(batch.slice(begin, i - begin))
                if held:
                    yield from work(pa.Table.from_batches(held))
                held, last, begin = [], key, i
        held.append(batch.slice(begin))
    if held:
        yield from work(pa.Table.from_batches(held))
