"""Jobs that compare one landing of a table with the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raritas.operators import profile
from raritas.operators.changes import row_changes, term_changes
from raritas.operators.quantiles import exact_quantiles
from raritas.sources.tables import read_table

#: Metadata columns whose quartiles are compared.
NUMERIC_COLUMNS = ("cmc", "num_colors", "year", "num_types", "text_length")


def metadata_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cards added, removed or changed since the earlier landing of the metadata."""
    return row_changes(read_table(spark, root, "earlier_metadata"), read_table(spark, root, "card_metadata"), "meta_id")


def taxonomy_changes(spark: SparkSession, root: str) -> DataFrame:
    """Terms that each type catalog gained or lost from one fetch to the next."""
    return term_changes(read_table(spark, root, "type_catalogs"))


def metadata_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per column, how missing share, distinct values and quartiles moved since the earlier landing."""
    def landing(name: str, mark: str) -> DataFrame:
        table = read_table(spark, root, name).drop("meta_id")
        quartiles = exact_quantiles(table, NUMERIC_COLUMNS)
        rows = [(c, *quartiles.get(c, (None, None, None))) for c in table.columns]
        # One row per column on every side.
        return profile.null_counts(table).join(profile.distinct_counts(table), "column_name").join(
            F.broadcast(spark.createDataFrame(rows, "column_name string, q25 double, q50 double, q75 double")), "column_name").select(
            "column_name", (F.col("pct") / 100).alias(f"missing_{mark}"), F.col("distinct_values").alias(f"distinct_{mark}"),
            *[F.col(q).alias(f"{q}_{mark}") for q in ("q25", "q50", "q75")])

    both = landing("earlier_metadata", "before").join(landing("card_metadata", "after"), "column_name")
    return both.select("column_name", *[(F.col(f"{c}_after") - F.col(f"{c}_before")).alias(f"{c}_change")
                                        for c in ("missing", "distinct", "q25", "q50", "q75")])
