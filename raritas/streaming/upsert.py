"""Latest-version upserts for streams, without a table format.

Each micro-batch is reduced to its latest row per key and written as one
delta folder named by the batch id.  A batch that is retried after a failure
rewrites the same folder, and the source checkpoint replays exactly the
files not yet committed, so no landing is lost or doubled.  The current table
is the latest row per key over the newest snapshot and later deltas: ``max_by`` is idempotent and
order-independent, so late rows, repeats and replays change nothing they
should not.  Each batch costs a write of its own size, never a rewrite of
the whole table; :func:`compact` folds the deltas into a snapshot that later
reads start from.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raritas.operators.versions import latest_by


def file_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder`` (explicit schema)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The pattern is part of the path, so a table may be single files or folders of part files.
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def delta_writer(table_dir: str, keys: Sequence[str], order: Sequence[str],
                 prepare: Callable[[DataFrame, int], DataFrame] | None = None):
    """A foreachBatch function writing the batch's latest rows per key as a delta."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch, batch_id) if prepare else batch
        latest_by(rows, keys, order).write.mode("overwrite") \
            .parquet(f"{table_dir}/deltas/batch={batch_id:012d}")
    return write


def run_to_end(stream: DataFrame, sink, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def _latest_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    """Highest batch id folded into a complete snapshot, if any."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/snapshot")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("upto=") and fs.exists(marker):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def current(spark: SparkSession, table_dir: str, keys: Sequence[str],
            order: Sequence[str], schema: T.StructType, before: int | None = None) -> DataFrame:
    """The current table: latest row per key over the newest snapshot and later deltas.

    With ``before``, deltas of that batch and later ones do not count: a batch that is
    retried then sees the same state as the first time.

    Deltas already folded into the snapshot are skipped by partition pruning
    on the batch id, so reading stays proportional to the table plus the
    batches since the last compaction.
    """
    cols = schema.fieldNames()
    upto = _latest_snapshot(spark, table_dir)
    parts = []
    if upto is not None:
        parts.append(spark.read.schema(schema).parquet(
            f"{table_dir}/snapshot/upto={upto:012d}").select(*cols))
    if _exists(spark, f"{table_dir}/deltas"):
        deltas = spark.read.parquet(f"{table_dir}/deltas")
        if upto is not None:
            deltas = deltas.where(F.col("batch") > upto)
        if before is not None:
            deltas = deltas.where(F.col("batch") < before)
        parts.append(deltas.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return latest_by(rows, keys, order)


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str], order: Sequence[str],
            schema: T.StructType) -> int | None:
    """Fold all deltas into a snapshot named by the last batch id it covers.

    Readers keep using the previous snapshot until the new one is complete
    (its ``_SUCCESS`` marker exists).  Returns that batch id.
    """
    if not _exists(spark, f"{table_dir}/deltas"):
        return _latest_snapshot(spark, table_dir)
    last = spark.read.parquet(f"{table_dir}/deltas").agg(F.max("batch")).first()[0]
    if last is None or last == _latest_snapshot(spark, table_dir):
        return last
    current(spark, table_dir, keys, order, schema).write.mode("overwrite") \
        .parquet(f"{table_dir}/snapshot/upto={int(last):012d}")
    return int(last)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


__all__ = ["file_stream", "delta_writer", "run_to_end", "current", "compact", "F"]
