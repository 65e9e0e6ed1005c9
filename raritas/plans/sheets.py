"""Publishing jobs: the nine-column raw export and the published grid.

The raw export is split 70/30 and published as two named text tables; the
clean job reads a published table back, types it, drops incomplete and
repeated rows and scales its numeric columns to the unit range.  Tables are
published as headed CSV in bounded files (at most 1000 rows each).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raritas.operators.cleaning import cast_numeric, drop_incomplete, numeric_profile
from raritas.operators.scale import min_max
from raritas.operators.split import random_split
from raritas.session import current_run, finish_run, new_run
from raritas.sources.csv_io import publish, read_published, sheet_table
from raritas.sources.tables import read_table

#: Columns of the raw export, in order.
EXPORT_COLUMNS = ("name", "type_line", "oracle_text", "cmc", "colors", "set",
                  "collector_number", "rarity", "image_uris")

#: Columns the clean job types as numbers.
NUMERIC_EXPORT_COLUMNS = ("cmc", "collector_number")

#: Rows per published file.
PUBLISH_BATCH = 1000


def grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_rows")


def read_published_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of every sheet as text: header row mapped, blanks null."""
    return sheet_table(grid(spark, root), columns=EXPORT_COLUMNS)


def train_sheet(spark: SparkSession, root: str) -> DataFrame:
    return sheet_table(grid(spark, root), sheet="train", columns=EXPORT_COLUMNS)


def infer_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the 'train' sheet: non-null count, numeric, integral."""
    return numeric_profile(train_sheet(spark, root), EXPORT_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """sheet and row_num of the data rows holding all nine values."""
    rows = read_published_sheet(spark, root)
    return drop_incomplete(rows, EXPORT_COLUMNS).select("sheet", "row_num")


def clean_and_scale(table: DataFrame, numeric: Sequence[str] = NUMERIC_EXPORT_COLUMNS) -> DataFrame:
    """Complete, typed, distinct rows with the ``numeric`` columns in [0, 1]."""
    complete = drop_incomplete(table.select(*EXPORT_COLUMNS), EXPORT_COLUMNS)
    typed = cast_numeric(complete, numeric).distinct()
    return min_max(typed, numeric)


def publish_processed(spark: SparkSession, root: str, result: DataFrame) -> DataFrame:
    """Publish ``result`` as table 'processed', in place of the earlier one; returns it as written."""
    out = new_run(spark, "clean_and_scale_published", root)
    result.write.mode("overwrite").parquet(f"{out}/processed_parquet")
    result = spark.read.parquet(f"{out}/processed_parquet")
    publish({"processed": result}, f"{out}/published", PUBLISH_BATCH)
    finish_run(spark, out)
    return result


def clean_and_scale_published(spark: SparkSession, root: str) -> DataFrame:
    """Clean and scale the 'train' sheet; publish the result as 'processed'."""
    return publish_processed(spark, root, clean_and_scale(train_sheet(spark, root)))


def plain_decimal(number):
    """Shortest decimal text of a finite double, never with an exponent."""
    text = number.cast("string")
    part = lambda group: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", group)
    digits = F.concat(part(2), F.when(part(3) == "0", "").otherwise(part(3)))
    places = part(4).try_cast("int")  # to move the point, to the right if positive
    whole = F.rpad(digits, F.greatest(places + 1, F.length(digits)), "0")
    large = F.concat(F.left(whole, places + 1), F.lit("."), F.rpad(F.substr(whole, places + 2), F.greatest(F.length(whole) - places - 1, F.lit(1)), "0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits)
    return F.when(~text.contains("E"), text).otherwise(F.concat(part(1), F.when(places < 0, small).otherwise(large)))


def export_columns() -> list:
    """The nine export columns as text expressions; null becomes ''.

    cmc is '' when null, NaN or infinite, else its decimal text ('3.0');
    colours are ','-joined; image URIs are a JSON object of the non-null
    entries in field order.
    """
    cmc = F.col("cmc")
    cmc_text = F.when(cmc.isNull() | F.isnan(cmc) | (F.abs(cmc) == float("inf")), F.lit("")) \
        .otherwise(plain_decimal(cmc))
    text = {
        "cmc": cmc_text,
        "colors": F.coalesce(F.array_join("colors", ","), F.lit("")),
        "image_uris": F.coalesce(F.to_json("image_uris"), F.lit("")),
    }
    return [text.get(c, F.coalesce(F.col(c), F.lit(""))).alias(c) for c in EXPORT_COLUMNS]


def split_export(raw: DataFrame, seed: int = 42, test_share: float = 0.3) -> DataFrame:
    """Every raw row as split plus nine text columns, exactly ceil(share n) test.

    Rows are ordered by a seeded hash of their whole content, so exact
    repeats are interchangeable and the result depends only on the data.
    """
    # Timestamps as numbers: their text depends on the session's time zone.
    content = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in raw.dtypes]
    keyed = raw.withColumn("_content", F.to_json(F.struct(*content)))
    split = random_split(keyed, "_content", test_share=test_share, seed=seed)
    return split.select("split", *export_columns())


def split_and_publish_printings(spark: SparkSession, root: str) -> DataFrame:
    """Every raw printing row as nine text columns with its split; published."""
    out = new_run(spark, "split_and_publish_printings", root)
    split = split_export(read_table(spark, root, "card_printings"))
    split.write.mode("overwrite").parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    publish({name: split.where(F.col("split") == name).drop("split")
             for name in ("train", "test")}, f"{out}/published", PUBLISH_BATCH)
    finish_run(spark, out)
    return split


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest published 'train', 'test' or 'processed' table, as text."""
    job = "clean_and_scale_published" if name == "processed" else "split_and_publish_printings"
    out = current_run(spark, job, root)
    if out is None:
        raise FileNotFoundError(f"{name!r} was never published for {root}")
    return read_published(spark, f"{out}/published", name)


def publish_and_clean_printings(spark: SparkSession, root: str) -> DataFrame:
    """Publish the raw printings, then clean, scale and publish what the 'train' table gives back.

    Only the cost is a number here: collector numbers of raw printings carry letters.
    """
    split_and_publish_printings(spark, root)
    return publish_processed(spark, root, clean_and_scale(published_table(spark, root, "train"), ["cmc"]))
