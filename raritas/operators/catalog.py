"""Operators over raw printing records: eligibility, defaults, text metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raritas.functions.columns import head_token_count, release_year, word_count

#: Defaults for absent (null) fields of a raw printing, in table order.
PRINTING_DEFAULTS = {
    "lang": "",
    "layout": "",
    "set": "unknown_set",
    "collector_number": "unknown_number",
    "cmc": 0.0,
    "colors": [],
    "color_identity": [],
    "released_at": "2000-01-01",
    "type_line": "",
    "oracle_text": "",
    "rarity": "",
}

ELIGIBLE_LANG = "en"
SKIPPED_LAYOUTS = ("art_series",)


def eligible(lang: str = ELIGIBLE_LANG, skip_layouts=SKIPPED_LAYOUTS) -> Column:
    """lang equals ``lang`` exactly; layout not skipped (a null layout passes)."""
    return F.coalesce(F.col("lang") == lang, F.lit(False)) & \
        ~F.coalesce(F.col("layout").isin(*skip_layouts), F.lit(False))


def filter_eligible(df: DataFrame, lang: str = ELIGIBLE_LANG,
                    skip_layouts=SKIPPED_LAYOUTS) -> DataFrame:
    return df.where(eligible(lang, skip_layouts))


def with_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace null fields by their defaults; non-null values pass unchanged."""
    defaults = PRINTING_DEFAULTS if defaults is None else defaults
    out = []
    for c in df.columns:
        if c not in defaults:
            out.append(F.col(c))
            continue
        d = defaults[c]
        if isinstance(d, list):
            fill = F.array(*[F.lit(x) for x in d]).cast(df.schema[c].dataType)
        else:
            fill = F.lit(d).cast(df.schema[c].dataType)
        out.append(F.coalesce(F.col(c), fill).alias(c))
    return df.select(out)


def text_metrics(df: DataFrame) -> DataFrame:
    """print_id, year, text_length (words), num_types (head pieces), num_colors."""
    return df.select(
        "print_id",
        release_year("released_at").alias("year"),
        word_count("oracle_text").alias("text_length"),
        head_token_count("type_line").alias("num_types"),
        F.when(F.col("colors").isNull(), 0).otherwise(F.size("colors")).cast("int").alias("num_colors"))


def eligibility_counts(raw: DataFrame) -> DataFrame:
    """records, printings, eligible and with_faces in one row.

    One shuffle: per printing, the latest version's flags are picked with
    ``max_by`` (combined map-side), then a global aggregate counts them.
    """
    order = F.struct("updated_at", "landed_at")
    flags = F.struct(eligible().alias("ok"),
                     (F.col("image_uris").isNull() & F.col("card_faces").isNotNull()).alias("faces"))
    per_print = raw.groupBy("print_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max_by(flags, order).alias("f"))
    return per_print.agg(
        F.coalesce(F.sum("deliveries"), F.lit(0)).cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("printings"),
        F.count_if("f.ok").cast("bigint").alias("eligible"),
        F.count_if(F.col("f.ok") & F.col("f.faces")).cast("bigint").alias("with_faces"))
