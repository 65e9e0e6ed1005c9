"""Image assets: manifest, reconciliation with the store, fetch log state.

The image store listing is as large as the catalog, so every comparison
with it is a join on the path (exact, case-sensitive), never a per-row file
lookup.  Paths shared by many printings (a basic terrain reprinted
everywhere) are skewed join keys; the listing side is reduced to one row per
path first and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raritas.functions.columns import safe_name, url_extension
from raritas.sources.tables import IMAGE_URIS

#: Image sizes in order of preference.
SIZE_PREFERENCE = ("small", "normal", "large")

#: Extension assumed when the 'normal' URL is absent.
DEFAULT_EXTENSION = ".jpg"

#: Fetch outcomes that leave the image stored, and the failed ones that can
#: be retried.
STORED_OUTCOMES = ("fetched", "skipped_existing")
RETRY_OUTCOMES = ("http_error", "exception")


def _face(index: Column, name: Column, uris: Column, failure: Column) -> Column:
    return F.struct(index.cast("int").alias("face_index"), name.cast("string").alias("face_name"),
                    uris.alias("u"), failure.cast("string").alias("failure"))


def asset_manifest(printings: DataFrame) -> DataFrame:
    """One row per image a printing needs, or one failure row.

    Top-level ``image_uris`` win (face_index 0); otherwise one row per card
    face (index from 1, unnamed faces are 'face<n>'); otherwise a
    'no_source' row.  A face without URIs fails with 'no_face_uris'; URIs
    with none of small/normal/large fail with 'no_size'.
    """
    no_uris = F.lit(None).cast(IMAGE_URIS)
    none = F.lit(None).cast("string")
    faces = (F.when(F.col("image_uris").isNotNull(),
                    F.array(_face(F.lit(0), none, F.col("image_uris"), none)))
             .when(F.col("card_faces").isNotNull(),
                   F.transform("card_faces", lambda f, i: _face(
                       i + 1, F.coalesce(f["name"], F.concat(F.lit("face"), (i + 1).cast("string"))),
                       f["image_uris"], none)))
             .otherwise(F.array(_face(F.lit(0), none, no_uris, F.lit("no_source")))))
    rows = printings.select("print_id", "name", "set", "collector_number",
                            F.explode(faces).alias("f"))
    u = F.col("f.u")
    size = None
    for s in SIZE_PREFERENCE:
        size = (F.when(u[s].isNotNull(), F.lit(s)) if size is None
                else size.when(u[s].isNotNull(), F.lit(s)))
    url = F.coalesce(*[u[s] for s in SIZE_PREFERENCE])
    ext = F.when(u["normal"].isNull(), F.lit(DEFAULT_EXTENSION)).otherwise(url_extension(u["normal"]))
    face_part = F.when(F.col("f.face_name").isNotNull(),
                       F.concat(F.lit("_"), safe_name(F.col("f.face_name")))).otherwise(F.lit(""))
    path = F.when(u.isNotNull(), F.concat(
        safe_name("name"), F.lit("/"), F.coalesce("set", F.lit("unknown_set")), F.lit("_"),
        F.coalesce("collector_number", F.lit("unknown_number")), face_part, ext))
    failure = F.coalesce(F.col("f.failure"),
                         F.when(u.isNull(), F.lit("no_face_uris")),
                         F.when(url.isNull(), F.lit("no_size")))
    return rows.select("print_id", F.col("f.face_index").alias("face_index"),
                       F.col("f.face_name").alias("face_name"),
                       F.when(u.isNotNull(), size).alias("image_size"),
                       F.when(u.isNotNull(), url).alias("url"),
                       path.alias("path"), failure.alias("failure"))


def stored_paths(files: DataFrame) -> DataFrame:
    """Distinct listed paths (a file of length 0 still counts as stored)."""
    return files.select("path").distinct()


def mark_stored(targets: DataFrame, files: DataFrame) -> DataFrame:
    """Targets with a boolean ``stored``: their path is listed in the store."""
    listed = stored_paths(files).withColumn("stored", F.lit(True))
    return targets.join(listed, "path", "left").withColumn(
        "stored", F.coalesce("stored", F.lit(False)))


def resolve_paths(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """print_id, ';'-joined existing paths, expected and found path counts.

    Printings with no existing target are absent.  Paths are ordered by the
    smallest face index holding them, then by path.
    """
    targets = manifest.where(F.col("path").isNotNull()).select("print_id", "face_index", "path")
    marked = mark_stored(targets, files)
    per_print = marked.groupBy("print_id").agg(
        F.collect_list(F.struct("face_index", "path", "stored")).alias("t"))
    found = F.array_distinct(F.transform(
        F.array_sort(F.filter("t", lambda x: x["stored"])), lambda x: x["path"]))
    return per_print.select(
        "print_id", F.array_join(found, ";").alias("image_paths"),
        F.size(F.array_distinct(F.transform("t", lambda x: x["path"]))).cast("int")
        .alias("paths_expected"),
        F.size(found).cast("int").alias("paths_found")).where(F.col("paths_found") > 0)


def pending_fetches(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Targets with a URL whose path the store does not hold yet."""
    wanted = manifest.where(F.col("url").isNotNull() & F.col("path").isNotNull())
    return wanted.join(stored_paths(files), "path", "left_anti").select(
        "print_id", "face_index", "image_size", "url", "path")


def orphan_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed paths no manifest target uses, with listing count and size."""
    used = manifest.where(F.col("path").isNotNull()).select("path").distinct()
    per_path = files.groupBy("path").agg(F.count(F.lit(1)).cast("bigint").alias("listings"),
                                         F.max("length").cast("bigint").alias("bytes"))
    return per_path.join(used, "path", "left_anti")


def reject_reasons(printings: DataFrame, manifest: DataFrame, files: DataFrame) -> DataFrame:
    """print_id and the first reason the printing must be rejected (or null)."""
    targets = manifest.where(F.col("path").isNotNull()).select("print_id", "path")
    found = mark_stored(targets, files).groupBy("print_id").agg(
        F.bool_or("stored").alias("has_stored"))
    head = F.substring("released_at", 1, 4)
    reason = (F.when(F.col("name").isNull(), F.lit("no_name"))
              .when(F.col("image_uris").isNull() & F.col("card_faces").isNull(),
                    F.lit("no_image_source"))
              .when(F.col("released_at").isNotNull() & ~head.rlike("^[0-9]{4}$"),
                    F.lit("bad_release_date"))
              .when(~F.coalesce(F.col("has_stored"), F.lit(False)), F.lit("no_stored_image")))
    return printings.join(found, "print_id", "left").select(
        "print_id", reason.alias("reject_reason"))


def latest_attempts(log: DataFrame, target: list[str]) -> DataFrame:
    """Latest attempt per target: greatest attempted_at, then attempt_id."""
    order = F.struct("attempted_at", "attempt_id")
    payload = F.struct(*[F.col(c) for c in log.columns])
    return log.groupBy(*[F.col(c) for c in target]).agg(
        F.max_by(payload, order).alias("last"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome").isin(*RETRY_OUTCOMES)).alias("failures"))


def fetch_summary_from_states(states: DataFrame) -> DataFrame:
    """Summary row from per-target latest states (``last`` struct column)."""
    outcome, size = F.col("last.outcome"), F.col("last.image_size")
    fetched = outcome == "fetched"
    return states.agg(
        F.count_distinct("last.print_id").cast("bigint").alias("cards"),
        F.count_if(F.coalesce(outcome.isin(*STORED_OUTCOMES), F.lit(False))).cast("bigint")
        .alias("stored"),
        F.count_if(~F.coalesce(outcome.isin(*STORED_OUTCOMES), F.lit(False))).cast("bigint")
        .alias("failed"),
        *[F.count_if(F.coalesce(fetched & (size == s), F.lit(False))).cast("bigint")
          .alias(f"fetched_{s}") for s in SIZE_PREFERENCE])


def fetch_summary(log: DataFrame) -> DataFrame:
    """cards, stored, failed and fetched per size over target states.

    A target is a distinct (print_id, face_name, path), nulls equal; its
    state is its latest attempt.  Grouping keys treat nulls as equal.
    """
    states = latest_attempts(log, ["print_id", "face_name", "path"])
    return fetch_summary_from_states(states)


def retry_backlog(log: DataFrame) -> DataFrame:
    """Targets (print_id, path) whose latest attempt failed and can be retried."""
    targets = log.where(F.col("path").isNotNull() & F.col("url").isNotNull())
    states = latest_attempts(targets, ["print_id", "path"])
    return states.where(F.col("last.outcome").isin(*RETRY_OUTCOMES)).select(
        "print_id", "path", F.col("last.url").alias("url"),
        F.col("attempts").cast("bigint").alias("attempts"),
        F.col("failures").cast("bigint").alias("failures"),
        F.col("last.http_status").alias("last_status"),
        F.col("last.error").alias("last_error"),
        F.col("last.attempted_at").alias("last_attempt_at"))


def rank_within(df: DataFrame, part: list[str], order: list[Column]) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))


def damaged_files(listing: DataFrame, log: DataFrame) -> DataFrame:
    """path, fault and last_stored_at of every file that is empty or missing.

    'empty' paths are listed, but never with a length above 0.  'missing' ones are
    not listed although an attempt fetched them or found them in place.  Both sides
    shrink to one row per path before they meet; later failed attempts change
    nothing, and null paths are ignored.
    """
    listed = listing.where("path is not null").groupBy("path").agg(F.max("length").alias("length"), F.lit(True).alias("listed"))
    stored = log.where(F.col("path").isNotNull() & F.col("outcome").isin("fetched", "skipped_existing")).groupBy("path").agg(
        F.max("attempted_at").alias("last_stored_at"))
    fault = F.when(F.col("listed").isNull(), "missing").when(F.coalesce("length", F.lit(0)) <= 0, "empty")
    return listed.join(stored, "path", "full").select("path", fault.alias("fault"), "last_stored_at").where("fault is not null")


def outdated_files(manifest: DataFrame, listing: DataFrame, log: DataFrame) -> DataFrame:
    """Stored targets whose url is no longer the one their file was last fetched from.

    Only attempts that stored something count.  Urls compare exactly, as the part
    after '?' tells one version of an image from the next.
    """
    fetched = log.where((F.col("outcome") == "fetched") & F.col("url").isNotNull()).groupBy("print_id", "path").agg(
        F.max_by(F.struct("url", "attempted_at"), F.struct("attempted_at", "attempt_id")).alias("last"))
    changed = manifest.join(fetched, ["print_id", "path"]).where(F.col("url") != F.col("last.url"))
    return changed.join(listing.select("path"), "path", "left_semi").select(
        "print_id", "face_index", "path", F.col("last.url").alias("fetched_url"), F.col("url").alias("current_url"),
        F.col("last.attempted_at").alias("fetched_at"))
