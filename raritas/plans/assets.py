"""Image-store jobs: manifest, reconciliation, fetch log summaries, metadata.

The manifest lists, for each current eligible printing, the images it needs.
It is compared with the store listing by joins on the exact path, so a
restarted sync only sees what is still missing.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raritas.operators import assets, taxonomy
from raritas.operators.catalog import with_defaults
from raritas.operators.versions import latest_printings
from raritas.plans.printings import eligible_printings, manifest_columns, term_sets
from raritas.functions.columns import head_token_count, release_year, word_count
from raritas.session import job_folder, run_folder
from raritas.sources.tables import read_table, write_tables


def manifest(spark: SparkSession, root: str) -> DataFrame:
    named = eligible_printings(spark, root, manifest_columns()).where(F.col("name").isNotNull())
    return assets.asset_manifest(named)


def image_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_files")


def fetch_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_log")


def image_asset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every image a current eligible printing needs, or why it cannot be fetched."""
    return manifest(spark, root)


def resolve_image_paths(spark: SparkSession, root: str) -> DataFrame:
    """Existing image paths per printing, with expected and found counts."""
    return assets.resolve_paths(manifest(spark, root), image_files(spark, root))


def pending_image_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Manifest targets with a URL whose file the store does not hold yet."""
    return assets.pending_fetches(manifest(spark, root), image_files(spark, root))


def orphan_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored files no manifest target uses."""
    return assets.orphan_files(image_files(spark, root), manifest(spark, root))


def validate_card_records(spark: SparkSession, root: str) -> DataFrame:
    """First reject reason of each current eligible printing, or null.

    Also writes the whole kept printings and a quarantine of the rejected ones with
    their reason below the run folder.
    """
    eligible = eligible_printings(spark, root, [*manifest_columns(), "released_at"])
    reasons = assets.reject_reasons(eligible, assets.asset_manifest(
        eligible.where(F.col("name").isNotNull())), image_files(spark, root))
    out = run_folder(spark, "validate_card_records")
    reasons.write.mode("overwrite").parquet(f"{out}/reasons")
    reasons = spark.read.parquet(f"{out}/reasons")
    checked = eligible_printings(spark, root).join(reasons, "print_id")
    write_tables({"kept": checked.where(F.col("reject_reason").isNull()).drop("reject_reason"),
                  "quarantine": checked.where(F.col("reject_reason").isNotNull())}, out)
    return reasons


def image_fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cards, stored and failed targets, fetched images per size; written as a report."""
    summary = assets.fetch_summary(fetch_log(spark, root))
    out = run_folder(spark, "image_fetch_summary")
    summary.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def fetch_retry_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Targets whose latest fetch attempt failed, with their history."""
    return assets.retry_backlog(fetch_log(spark, root))


METADATA_COLUMNS = ("image_paths", "cmc", "collector_number", "num_colors", "colors", "year",
                    "num_types", "text_length", "color_identity", "rarity", "supertypes",
                    "types", "subtypes")


def card_metadata_from(raw: DataFrame, catalogs: DataFrame, files: DataFrame,
                       terms: taxonomy.TermSets | None = None,
                       work: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw printings, catalogs and listing -> (13-column metadata, quarantine).

    Metadata rows carry ``print_id`` as key.  The quarantine holds each
    rejected printing with its reason.  With a ``work`` folder, the current
    eligible printings are written there once and read back, so the version
    merge is not recomputed by each branch (manifest, checks, flattening).
    """
    if terms is None:
        terms = taxonomy.TermSets.from_taxonomy(taxonomy.build_taxonomy(catalogs))
    from raritas.operators.catalog import filter_eligible
    current = filter_eligible(latest_printings(raw))
    if work is not None:
        current.write.mode("overwrite").parquet(f"{work}/current_printings")
        current = raw.sparkSession.read.parquet(f"{work}/current_printings")
    mani = assets.asset_manifest(current.where(F.col("name").isNotNull()))
    reasons = assets.reject_reasons(current, mani, files)
    paths = assets.resolve_paths(mani, files).select("print_id", "image_paths")
    checked = current.join(reasons, "print_id")
    kept = with_defaults(checked.where(F.col("reject_reason").isNull()).drop("reject_reason"))
    tagged = taxonomy.tag_type_line(kept, "type_line", terms)
    meta = tagged.join(paths, "print_id").select(
        "print_id", "image_paths", "cmc",
        F.when(F.col("collector_number") == "unknown_number", F.lit("0"))
        .otherwise(F.col("collector_number")).alias("collector_number"),
        F.size("colors").cast("int").alias("num_colors"),
        _joined("colors"),
        release_year("released_at").alias("year"),
        head_token_count("type_line").alias("num_types"),
        word_count("oracle_text").alias("text_length"),
        _joined("color_identity"),
        "rarity",
        _joined("supertypes"),
        _joined("types"),
        _joined("subtypes"))
    quarantine = checked.where(F.col("reject_reason").isNotNull())
    return meta, quarantine


def _joined(c: str):
    """A list as ','-joined text; an empty list is null, as in the export."""
    return F.when(F.size(c) > 0, F.array_join(c, ",")).alias(c)


def write_card_metadata(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the card metadata (keyed by print_id) and the quarantine below ``out``; returns the metadata."""
    raw = read_table(spark, root, "card_printings")
    # Of each face only its name and URIs are used; the rest is not scanned.
    raw = raw.select(*[c for c in raw.columns if c != "card_faces"], manifest_columns()[-1])
    meta, quarantine = card_metadata_from(
        raw, read_table(spark, root, "type_catalogs"), image_files(spark, root),
        term_sets(spark, root), work=out)
    paths = write_tables({"quarantine": quarantine, "metadata": meta}, out)
    return spark.read.parquet(paths["metadata"])


def build_card_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The 13-column card metadata (keyed by print_id), plus a written quarantine."""
    return write_card_metadata(spark, root, run_folder(spark, "build_card_metadata"))


def _image_store(spark: SparkSession, root: str) -> str:
    """The lasting folder of fetched images (``files``) and of the attempts to fetch them."""
    folder = job_folder(spark, "card_images", root)
    if "://" in folder.removeprefix("file://"):
        raise ValueError(f"images are written as plain files; {folder} is not on a mounted file system")
    return folder.removeprefix("file://").removeprefix("file:")


def _own_attempts(spark: SparkSession, root: str) -> DataFrame:
    """What ``fetch_card_images`` has tried so far, as rows of the fetch log."""
    schema, attempts = fetch_log(spark, root).schema, f"{_image_store(spark, root)}/attempts"
    if not Path(attempts, "_SUCCESS").exists():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"file://{attempts}")


def _all_files(spark: SparkSession, root: str) -> DataFrame:
    """Paths that the store listing holds or that were fetched since."""
    fetched = _own_attempts(spark, root).where(F.col("outcome") == "fetched")
    return image_files(spark, root).select("path").union(fetched.select("path")).distinct()


def fetch_card_images(spark: SparkSession, root: str, timeout: float = 10.0,
                      tasks: int = 8) -> DataFrame:
    """Fetch every image that neither the listing nor an earlier run holds; one attempt row each.

    Images and attempts are kept for the next run.  At most ``tasks`` requests
    run at a time.
    """
    from raritas.operators.images import fetch_images
    store, out = _image_store(spark, root), run_folder(spark, "fetch_card_images")
    log = fetch_log(spark, root).unionByName(_own_attempts(spark, root))
    pending = assets.pending_fetches(manifest(spark, root), _all_files(spark, root))
    fetch_images(pending, f"{store}/files", timeout=timeout, tasks=tasks).write.parquet(f"{out}/attempts")
    attempts = spark.read.parquet(f"{out}/attempts")
    last = log.agg(F.coalesce(F.max("attempt_id"), F.lit(0))).first()[0]
    attempts.withColumn("attempt_id", F.lit(last) + 1 + F.monotonically_increasing_id()).select(
        log.columns).write.mode("append").parquet(f"file://{store}/attempts")
    return attempts


def make_thumbnails(spark: SparkSession, root: str) -> DataFrame:
    """A thumbnail for each image that waits in ``fetched_images``, written for the image store.

    Normal and large images are resampled to 146 x 204; small ones keep their
    pixels.  What is empty or no image keeps a row without data.
    """
    from raritas.operators.images import thumbnails_of_bytes
    out = run_folder(spark, "make_thumbnails")
    thumbnails_of_bytes(read_table(spark, root, "fetched_images")).write.parquet(out)
    return spark.read.parquet(out)


def make_stored_thumbnails(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """A thumbnail for each listed or fetched image file of the manifest.

    Normal and large images are resampled to 146 x 204; small ones pass
    through.  ``store`` is the folder of the image files, by default the one
    ``fetch_card_images`` fills.  Images whose file is not there, or is no
    image, keep a row without data.
    """
    from raritas.operators.images import make_thumbnails as resize
    from raritas.operators.images import path_in_store, read_store_images
    store = store or f"{_image_store(spark, root)}/files"
    sizes = manifest(spark, root).groupBy("path").agg(F.min("image_size").alias("image_size"))
    wanted = sizes.join(_all_files(spark, root), "path")
    made = resize(read_store_images(spark, store, wanted)).withColumn("path", path_in_store("origin", store))
    return wanted.join(made.drop("image_size"), "path", "left")


def sync_card_images(spark: SparkSession, root: str, timeout: float = 10.0,
                     tasks: int = 8) -> DataFrame:
    """Bring the image store up to date and summarise the whole fetch log.

    Fetches what is missing, writes the thumbnails of what was fetched and
    returns the summary over the log including this run.
    """
    from raritas.operators.images import make_thumbnails as resize
    from raritas.operators.images import read_store_images
    out = run_folder(spark, "sync_card_images")
    fetched = fetch_card_images(spark, root, timeout, tasks).where(F.col("outcome") == "fetched")
    resize(read_store_images(spark, f"{_image_store(spark, root)}/files", fetched)).write.parquet(f"{out}/thumbnails")
    return assets.fetch_summary(fetch_log(spark, root).unionByName(_own_attempts(spark, root)))


def damaged_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Paths that count as stored although their file is empty or gone: path, fault, last_stored_at."""
    return assets.damaged_files(image_files(spark, root), fetch_log(spark, root))


def outdated_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored images whose source has changed since they were fetched; a sync skips them as present."""
    return assets.outdated_files(manifest(spark, root), image_files(spark, root), fetch_log(spark, root))
