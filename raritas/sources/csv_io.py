"""CSV round trips, published text tables and spreadsheet grids.

CSV options are chosen so a write/read round trip is exact: quotes are
doubled (``escape='"'``), records may span lines, white space is never
trimmed, null is an empty field and '' is a quoted empty string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

#: Unquoted empty fields are null and quoted empty fields are ''.  Spark maps
#: any field equal to the reader's null marker to null, so the marker is a
#: control character that never appears in the data instead of ''.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0001",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, max_rows_per_file: int | None = None,
              keep_if_empty: bool = True) -> bool:
    """Overwrite ``path`` with ``df`` as headed CSV.

    An empty ``df`` keeps the earlier output, as exports require, unless
    ``keep_if_empty`` is off.  Returns whether anything was written.
    """
    if keep_if_empty and df.isEmpty():
        return False
    writer = df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.csv(path)
    return True


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             blank_as_null: bool = False) -> DataFrame:
    """Read headed CSV written by :func:`write_csv` (all text without schema).

    By default the round trip is exact (null stays null, '' stays '');
    ``blank_as_null`` reads every blank cell as null instead.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if blank_as_null:
        reader = reader.option("nullValue", "")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def publish(tables: dict[str, DataFrame], root: str, max_rows: int = 1000) -> dict[str, bool]:
    """Create or replace named text tables below ``root`` in bounded files.

    Each table is headed CSV in ``<root>/<name>``, split into files of at most
    ``max_rows`` rows; a table replaces the earlier one,
    even if it is empty.
    """
    return {name: write_csv(df, f"{root.rstrip('/')}/{name}", max_rows, keep_if_empty=False)
            for name, df in tables.items()}


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a published table as text; a missing table is an error.

    Blank cells read as null.
    """
    path = f"{root.rstrip('/')}/{name}"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(f"published table {name!r} does not exist under {root}")
    return read_csv(spark, path, blank_as_null=True)


def sheet_table(grid: DataFrame, sheet: str | None = None,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Turn a spreadsheet grid (sheet, row_num, cells) into a text table.

    The row with the smallest row_num of each sheet is its header; every
    other row is data: its i-th cell goes to the i-th header column, missing
    trailing cells and '' give null, extra cells are dropped.  ``columns``
    names the output columns (default: the header of the first sheet, read
    once).  Asking for a sheet the grid lacks raises ``ValueError``.
    """
    if sheet is not None:
        grid = grid.where(F.col("sheet") == sheet)
        if grid.isEmpty():
            raise ValueError(f"sheet {sheet!r} does not exist")
    headers = grid.groupBy("sheet").agg(
        F.min_by("cells", "row_num").alias("header"), F.min("row_num").alias("header_row"))
    if columns is None:
        first = headers.orderBy("sheet").select("header").first()
        columns = list(first["header"]) if first else []
    # One header row per sheet of a workbook; shuffling the grid on so few names would leave most tasks idle.
    data = grid.join(F.broadcast(headers), "sheet").where(F.col("row_num") != F.col("header_row"))
    cells = []
    for name in columns:
        pos = F.array_position("header", F.lit(name))
        value = F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))
        cells.append(F.when(value != "", value).alias(name))
    return data.select("sheet", "row_num", *cells)
