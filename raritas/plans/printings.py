"""Jobs over raw printing records and the type catalogs.

Raw landings hold repeats, newer versions and late old versions; every job
works on the current version of each printing (greatest updated_at, then
greatest landed_at), computed by the map-side-combined merge in
:mod:`raritas.operators.versions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raritas.functions.columns import ordinal

from raritas.operators import catalog, taxonomy
from raritas.operators.versions import latest_printings, version_history
from raritas.session import run_folder
from raritas.sources.tables import read_table


def printings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_printings")


#: Columns every version merge needs: the key and the version order.
VERSION_COLUMNS = ("print_id", "updated_at", "landed_at")


def current_printings(spark: SparkSession, root: str, cols=None) -> DataFrame:
    """Latest version of each printing, carrying only ``cols`` (default: all).

    The merge packs the carried columns into one aggregate value, which the
    Parquet scan cannot see through; projecting first keeps long rules texts
    and nested faces out of the scan when a job does not need them.
    """
    raw = printings(spark, root)
    if cols is not None:
        extra = [c for c in cols if isinstance(c, str) and c not in VERSION_COLUMNS]
        exprs = [c for c in cols if not isinstance(c, str)]
        raw = raw.select(*VERSION_COLUMNS, *extra, *exprs)
    return latest_printings(raw)


def eligible_printings(spark: SparkSession, root: str, cols=None) -> DataFrame:
    """Current printings in English that are not art series (lang/layout kept)."""
    if cols is not None:
        cols = ["lang", "layout", *cols]
    return catalog.filter_eligible(current_printings(spark, root, cols))


def manifest_columns() -> list:
    """Columns the image manifest reads; of each face only name and URIs are scanned."""
    faces = F.arrays_zip(F.col("card_faces.name").alias("name"),
                         F.col("card_faces.image_uris").alias("image_uris")).alias("card_faces")
    return ["name", "set", "collector_number", "image_uris", faces]


def term_sets(spark: SparkSession, root: str) -> taxonomy.TermSets:
    catalogs = read_table(spark, root, "type_catalogs")
    return taxonomy.TermSets.from_taxonomy(taxonomy.build_taxonomy(catalogs))


def latest_card_printings(spark: SparkSession, root: str) -> DataFrame:
    """Current table: one row per printing, its latest version, all columns."""
    return current_printings(spark, root)


def printing_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, versions, first landing and last update per printing."""
    return version_history(printings(spark, root))


def filter_eligible_printings(spark: SparkSession, root: str) -> DataFrame:
    """English printings that are not art-series layouts (latest versions)."""
    return eligible_printings(spark, root, ["name", "set", "collector_number"]).select(
        "print_id", "name", "set", "collector_number", "layout")


def apply_card_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with absent fields filled by the catalog defaults."""
    raw = printings(spark, root).select(
        "print_id", "updated_at", "landed_at", "name", "lang", "layout", "set",
        "collector_number", "cmc", "colors", "color_identity", "released_at",
        "type_line", "oracle_text", "rarity")
    return catalog.with_defaults(raw)


def card_text_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Release year, rules-text words, head pieces and colour count."""
    return catalog.text_metrics(current_printings(
        spark, root, ["released_at", "oracle_text", "type_line", "colors"]))


def count_eligible_printings(spark: SparkSession, root: str) -> DataFrame:
    """records, printings, eligible and with_faces, as one row."""
    return catalog.eligibility_counts(printings(spark, root))


def build_type_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Lookup table (kind, category, term); also written as table and documents."""
    tax = taxonomy.build_taxonomy(read_table(spark, root, "type_catalogs"))
    out = run_folder(spark, "build_type_taxonomy")
    tax.write.mode("overwrite").parquet(f"{out}/taxonomy")
    taxonomy.taxonomy_documents(spark.read.parquet(f"{out}/taxonomy")) \
        .coalesce(1).write.mode("overwrite").json(f"{out}/documents")
    return spark.read.parquet(f"{out}/taxonomy")


def tag_type_lines(spark: SparkSession, root: str) -> DataFrame:
    """Supertypes, types and subtypes of every current printing's type line."""
    terms = term_sets(spark, root)
    tagged = taxonomy.tag_type_line(
        current_printings(spark, root, ["type_line"]).select("print_id", "type_line"),
        "type_line", terms)
    return tagged.select("print_id", "supertypes", "types", "subtypes")


def unknown_type_terms(spark: SparkSession, root: str) -> DataFrame:
    """Type-line words the catalogs do not know, by part, with printing counts."""
    terms = term_sets(spark, root)
    return taxonomy.unknown_words(
        current_printings(spark, root, ["type_line"]).select("print_id", "type_line"),
        "type_line", terms, "print_id")


def retag_after_catalog_update(spark: SparkSession, root: str) -> DataFrame:
    """Old and new tags of the printings that the newest catalog fetch reads differently."""
    catalogs = read_table(spark, root, "type_catalogs")
    old = taxonomy.TermSets.from_taxonomy(taxonomy.build_taxonomy(taxonomy.earlier_fetch(catalogs)))
    return taxonomy.changed_tags(current_printings(spark, root, ["type_line"]), "type_line", "print_id", old, term_sets(spark, root))


def set_rarity_mix(spark: SparkSession, root: str) -> DataFrame:
    """Current eligible printings per set and rarity class, with the class share of the set.

    Shows which sets carry the rare classes a model sees least.  Rarity values
    outside the six classes form one group with a null code.  The per-set
    total is a window over the small (set, class) table, not over printings.
    """
    current = eligible_printings(spark, root, ["set", "rarity"])
    counts = current.groupBy("set", ordinal("rarity").alias("rarity_numeric")).agg(
        F.count(F.lit(1)).cast("bigint").alias("printings"))
    total = F.sum("printings").over(Window.partitionBy("set"))
    return counts.withColumn("share", F.col("printings") / total)


__all__ = [
    "latest_card_printings", "printing_version_history", "filter_eligible_printings",
    "apply_card_defaults", "card_text_metrics", "count_eligible_printings",
    "build_type_taxonomy", "tag_type_lines", "unknown_type_terms", "retag_after_catalog_update", "set_rarity_mix", "F",
]
