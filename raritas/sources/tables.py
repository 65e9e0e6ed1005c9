"""Typed access to the catalog's tables.

Every table lives as Parquet under one folder, one file (or folder) per
table.  Raw printing records are nested; their schema is written out here so
JSON landings and streaming reads never rely on inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGE_URIS = T.StructType([
    T.StructField("small", T.StringType()),
    T.StructField("normal", T.StringType()),
    T.StructField("large", T.StringType()),
    T.StructField("png", T.StringType()),
    T.StructField("art_crop", T.StringType()),
    T.StructField("border_crop", T.StringType()),
])

CARD_FACE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type_line", T.StringType()),
    T.StructField("oracle_text", T.StringType()),
    T.StructField("colors", T.ArrayType(T.StringType())),
    T.StructField("image_uris", IMAGE_URIS),
])

#: One raw printing record as the daily bulk export lands it.
PRINTING_SCHEMA = T.StructType([
    T.StructField("print_id", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("set", T.StringType()),
    T.StructField("collector_number", T.StringType()),
    T.StructField("cmc", T.DoubleType()),
    T.StructField("colors", T.ArrayType(T.StringType())),
    T.StructField("color_identity", T.ArrayType(T.StringType())),
    T.StructField("released_at", T.StringType()),
    T.StructField("type_line", T.StringType()),
    T.StructField("oracle_text", T.StringType()),
    T.StructField("rarity", T.StringType()),
    T.StructField("image_uris", IMAGE_URIS),
    T.StructField("card_faces", T.ArrayType(CARD_FACE)),
])

#: The 13-column card metadata export, plus its row id.
METADATA_SCHEMA = T.StructType([
    T.StructField("meta_id", T.LongType()),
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

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("print_id", T.StringType()),
    T.StructField("face_name", T.StringType()),
    T.StructField("image_size", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("attempted_at", T.TimestampType()),
])

MONITOR_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("test_status", T.StringType()),
    T.StructField("tests_failed", T.IntegerType()),
    T.StructField("test_log", T.StringType()),
])

IMAGE_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

SCHEMAS = {
    "card_printings": PRINTING_SCHEMA,
    "card_metadata": METADATA_SCHEMA,
    "fetch_log": FETCH_LOG_SCHEMA,
    "monitor_runs": MONITOR_RUN_SCHEMA,
    "image_files": IMAGE_FILE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalog table from ``root`` (Parquet, schema from the file)."""
    return spark.read.parquet(table_path(root, name))


def json_elements(text: Column, schema: T.StructType = PRINTING_SCHEMA) -> Column:
    """Elements that one line of a JSON array of objects holds, as an array.

    The line may carry the brackets of the whole array and commas at its ends.  A
    line that does not hold whole elements is an error.
    """
    inner = F.regexp_replace(text, r"^[\s\[,\ufeff]+|[\s\],]+$", "")
    return F.from_json(F.concat(F.lit("["), inner, F.lit("]")), T.ArrayType(schema), {"mode": "FAILFAST"})


def read_json_array(spark: SparkSession, path: str, schema: T.StructType = PRINTING_SCHEMA,
                    whole_lines: bool = True) -> DataFrame:
    """One row per element of the files that hold a top-level JSON array of objects.

    Bulk exports write whole elements on each line, so even a single file is read by
    many tasks.  Set ``whole_lines`` to False for arrays whose elements run over
    several lines: each file is then one task.
    """
    if whole_lines:
        return spark.read.text(path).select(F.inline(json_elements(F.col("value"), schema)))
    return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)


def write_tables(tables: dict[str, DataFrame], folder: str, threads: int = 8) -> dict[str, str]:
    """Write several independent tables as Parquet below ``folder``, concurrently.

    Each write is its own Spark job; submitting them from a few threads lets
    the scheduler overlap many small jobs.  Returns the path of each table.
    """
    from concurrent.futures import ThreadPoolExecutor

    paths = {name: f"{folder.rstrip('/')}/{name}" for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        list(pool.map(write, tables))
    return paths
