"""The image store as a table, and taxonomy documents.

``list_assets`` lists the files below a store folder with Spark's
``binaryFile`` source, selecting only path, length and modification time, so
file contents are never read.  That source skips files and folders whose
names start with '_' or '.', as Hadoop treats them as hidden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_assets(spark: SparkSession, root: str) -> DataFrame:
    """path (relative to ``root``), length and modified_at of every stored file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    prefix = root.rstrip("/") + "/"
    relative = F.regexp_replace(F.regexp_replace("path", r"^file:(//)?", ""),
                                "^" + _quote_regex(prefix.removeprefix("file:")), "")
    return files.select(relative.alias("path"), F.col("length").cast("bigint").alias("length"),
                        F.col("modificationTime").alias("modified_at"))


def read_taxonomy_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents (kind, category, terms[]) back to the (kind, category, term) table."""
    docs = spark.read.schema("kind string, category string, terms array<string>").json(path)
    return docs.select("kind", "category", F.explode("terms").alias("term"))


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.[]{}()*+?^$|" else ch for ch in text)
