"""Streaming jobs: current printings, fetch summary, quality alerts, metadata.

Each job reads its table folder as a file stream with an explicit schema,
processes everything available (``availableNow``) and returns the resulting
table.  Restarting a job with the same checkpoint folder resumes where it
stopped; running it on a fresh folder rebuilds from all landed files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raritas.operators import assets, metrics
from raritas.operators.catalog import filter_eligible
from raritas.operators.versions import latest_by
from raritas.plans.assets import card_metadata_from
from raritas.session import job_folder
from raritas.sources.tables import (FETCH_LOG_SCHEMA, IMAGE_FILE_SCHEMA, MONITOR_RUN_SCHEMA, PRINTING_SCHEMA,
                                    json_elements, read_table)
from raritas.streaming.upsert import current, delta_writer, file_stream, run_to_end

PRINT_KEY, PRINT_ORDER = ["print_id"], ["updated_at", "landed_at"]


def latest_printings_stream(spark: SparkSession, source: str, out: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Upsert landing printings into the current table at ``out``; return it."""
    stream = file_stream(spark, source, "card_printings", PRINTING_SCHEMA, files_per_batch)
    run_to_end(stream, delta_writer(f"{out}/table", PRINT_KEY, PRINT_ORDER), f"{out}/checkpoint")
    return current(spark, f"{out}/table", PRINT_KEY, PRINT_ORDER, PRINTING_SCHEMA)


def stream_latest_printings(spark: SparkSession, root: str) -> DataFrame:
    """One row per printing, its latest version, kept current from a stream."""
    return latest_printings_stream(spark, root, job_folder(spark, "stream_latest_printings", root))


def land_exports(spark: SparkSession, exports: str, out: str) -> DataFrame:
    """Upsert bulk exports into the current printings table; report what each export brought.

    An export is a JSON array of printings in ``<exports>/<name that ends in its date>/``.
    Each run takes the exports that arrived since the last one.  The checkpoint and
    landings named by batch let a stopped run start again without losing or doubling
    any.  The report compares every export with all of earlier date, whenever they
    arrived: printings are added, updated (their newest version is later than any
    before) or unchanged.
    """
    day = F.regexp_extract("_metadata.file_path", r"(\d{4}-\d{2}-\d{2})/[^/]*$", 1).cast("date")
    lines = spark.readStream.schema("value string").text(f"{exports.rstrip('/')}/*")
    elements = lines.select(day.alias("export_date"), F.explode(json_elements(F.col("value"))).alias("printing"))
    upsert = delta_writer(f"{out}/table", PRINT_KEY, PRINT_ORDER)

    def land(batch: DataFrame, batch_id: int) -> None:
        landing = f"{out}/landings/batch={batch_id:012d}"
        batch.select("export_date", "printing.*").write.mode("overwrite").parquet(landing)
        upsert(spark.read.parquet(landing).drop("export_date"), batch_id)

    run_to_end(elements, land, f"{out}/checkpoint")
    brought = spark.read.schema("export_date date, print_id string, updated_at timestamp").parquet(f"{out}/landings/*").groupBy(
        "export_date", "print_id").agg(F.count(F.lit(1)).alias("records"), F.max("updated_at").alias("newest"))
    earlier = F.max("newest").over(Window.partitionBy("print_id").orderBy("export_date").rowsBetween(Window.unboundedPreceding, -1))
    return brought.withColumn("earlier", earlier).groupBy("export_date").agg(
        F.sum("records").alias("records"), F.count_if(F.col("earlier").isNull()).alias("added"),
        F.count_if(F.col("newest") > F.col("earlier")).alias("updated"), F.count_if(F.col("newest") <= F.col("earlier")).alias("unchanged"))


def exported_printings(spark: SparkSession, out: str) -> DataFrame:
    """The current printings table that :func:`land_exports` keeps at ``out``."""
    return current(spark, f"{out}/table", PRINT_KEY, PRINT_ORDER, PRINTING_SCHEMA)


#: A fetch target's state: its latest attempt.
TARGET = ["print_id", "face_name", "path"]
ATTEMPT_ORDER = ["attempted_at", "attempt_id"]


def fetch_summary_stream(spark: SparkSession, source: str, out: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep per-target latest attempts from a stream; summarise them."""
    stream = file_stream(spark, source, "fetch_log", FETCH_LOG_SCHEMA, files_per_batch)
    run_to_end(stream, delta_writer(f"{out}/targets", TARGET, ATTEMPT_ORDER),
               f"{out}/checkpoint")
    states = current(spark, f"{out}/targets", TARGET, ATTEMPT_ORDER, FETCH_LOG_SCHEMA)
    summary = assets.fetch_summary_from_states(
        states.select(F.struct(*[F.col(c) for c in FETCH_LOG_SCHEMA.fieldNames()]).alias("last")))
    # Each refresh writes its own folder, so readers of an earlier summary
    # keep a consistent table.
    path = f"{out}/summaries/{uuid.uuid4().hex}"
    summary.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_image_fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    """The fetch summary, kept current while attempts arrive late and out of order."""
    return fetch_summary_stream(spark, root, job_folder(spark, "stream_image_fetch_summary", root))


def quality_alerts_stream(spark: SparkSession, source: str, out: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Judge each monitoring run once; verdicts go to an exactly-once file sink."""
    runs = file_stream(spark, source, "monitor_runs", MONITOR_RUN_SCHEMA, files_per_batch)
    verdicts = metrics.quality_gate(runs.dropDuplicates(["run_id"]))
    query = verdicts.writeStream.format("parquet").option("path", f"{out}/alerts") \
        .option("checkpointLocation", f"{out}/checkpoint").outputMode("append") \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(f"{out}/alerts")


def stream_quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert verdict and reason per monitoring run, each run judged once."""
    return quality_alerts_stream(spark, root, job_folder(spark, "stream_quality_alerts", root))


#: Metadata rows carry the batch that produced them; a later batch wins.
METADATA_STATE = T.StructType([
    T.StructField("print_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("rejected", T.BooleanType()),
    T.StructField("image_paths", T.StringType()),
    T.StructField("cmc", T.DoubleType()),
    T.StructField("collector_number", T.StringType()),
    T.StructField("num_colors", T.IntegerType()),
    T.StructField("colors", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("num_types", T.IntegerType()),
    T.StructField("text_length", T.IntegerType()),
    T.StructField("color_identity", T.StringType()),
    T.StructField("rarity", T.StringType()),
    T.StructField("supertypes", T.StringType()),
    T.StructField("types", T.StringType()),
    T.StructField("subtypes", T.StringType()),
])


#: Images that a printing needs and the listing did not hold when its metadata was last built.
WAITING_STATE = T.StructType([
    T.StructField("print_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
])
FILE_KEY, FILE_ORDER = ["path"], ["modified_at"]


def card_metadata_stream(spark: SparkSession, source: str, out: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Rebuild metadata rows of the printings that each batch touches.

    Printings and image listings arrive as two streams, in any order.  A batch
    touches the printings it brings and those that wait for an image it lists, so a
    printing rejected for want of an image gets its row once the image is there.
    Touched printings are flattened again from their current version, the catalogs
    and the listing so far.  Printings that became ineligible or rejected leave a
    tombstone, so their earlier metadata row disappears.
    """
    kinds = {"printing": ("card_printings", PRINTING_SCHEMA), "file": ("image_files", IMAGE_FILE_SCHEMA)}
    arriving = [file_stream(spark, source, table, schema, files_per_batch).select(*[
        F.struct(*schema.fieldNames()).alias(k) if k == kind else F.lit(None).cast(kinds[k][1]).alias(k) for k in kinds])
        for kind, (table, schema) in kinds.items()]
    printings_dir, files_dir, waiting_dir, meta_dir = (f"{out}/{name}" for name in ("printings", "files", "waiting", "metadata"))

    def process(batch: DataFrame, batch_id: int) -> None:
        printings, files = (batch.where(F.col(kind).isNotNull()).select(f"{kind}.*") for kind in kinds)
        delta_writer(printings_dir, PRINT_KEY, PRINT_ORDER)(printings, batch_id)
        delta_writer(files_dir, FILE_KEY, FILE_ORDER)(files, batch_id)
        waiting = current(spark, waiting_dir, PRINT_KEY, ["batch_id"], WAITING_STATE, before=batch_id)
        woken = waiting.select("print_id", F.explode("paths").alias("path")).join(files.select("path"), "path", "left_semi")
        touched = printings.select("print_id").union(woken.select("print_id")).distinct()
        touched.write.mode("overwrite").parquet(f"{out}/touched/batch={batch_id:012d}")
        touched = spark.read.parquet(f"{out}/touched/batch={batch_id:012d}")

        now = current(spark, printings_dir, PRINT_KEY, PRINT_ORDER, PRINTING_SCHEMA) \
            .join(touched, "print_id", "left_semi")
        listing = current(spark, files_dir, FILE_KEY, FILE_ORDER, IMAGE_FILE_SCHEMA)
        meta, _ = card_metadata_from(now, read_table(spark, source, "type_catalogs"), listing)
        fresh = meta.withColumn("rejected", F.lit(False))
        gone = touched.join(meta.select("print_id"), "print_id", "left_anti") \
            .withColumn("rejected", F.lit(True))
        absent = assets.asset_manifest(filter_eligible(now)).where("path is not null").join(
            assets.stored_paths(listing), "path", "left_anti").groupBy("print_id").agg(F.collect_set("path").alias("paths"))
        # A printing that waits for nothing any more has an empty list, which replaces its earlier one.
        waits = touched.join(absent, "print_id", "left").withColumn("paths", F.coalesce("paths", F.array().cast("array<string>")))
        for rows, schema, folder in ((fresh.unionByName(gone, allowMissingColumns=True), METADATA_STATE, meta_dir),
                                     (waits, WAITING_STATE, waiting_dir)):
            rows.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*schema.fieldNames()).write.mode("overwrite") \
                .parquet(f"{folder}/deltas/batch={batch_id:012d}")

    run_to_end(arriving[0].union(arriving[1]), process, f"{out}/checkpoint")
    state = current(spark, meta_dir, ["print_id"], ["batch_id"], METADATA_STATE)
    return state.where(~F.col("rejected")).drop("batch_id", "rejected")


def stream_card_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Card metadata (keyed by print_id) maintained from streams of printings and image listings."""
    return card_metadata_stream(spark, root, job_folder(spark, "card_metadata_stream", root))


__all__ = ["stream_latest_printings", "stream_image_fetch_summary", "stream_quality_alerts",
           "stream_card_metadata", "latest_by"]
