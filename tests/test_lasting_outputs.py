"""Outputs that later runs and readers find again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from raritas.plans import sheets
from raritas.sources.csv_io import publish, read_published
from raritas.sources.tables import read_table
from raritas.streaming.jobs import stream_latest_printings


def test_publishing_an_empty_table_replaces_it(spark, scratch):
    rows = spark.createDataFrame([("a", "1"), ("b", "2")], "name string, value string")
    publish({"t": rows}, scratch)
    assert read_published(spark, scratch, "t").count() == 2
    publish({"t": rows.where("false")}, scratch)
    left = read_published(spark, scratch, "t")
    assert left.columns == rows.columns and left.count() == 0


def test_published_split_is_found_again(spark, scratch, sf001):
    read_table(spark, sf001, "card_printings").limit(40).write.parquet(f"{scratch}/card_printings.parquet")
    with pytest.raises(FileNotFoundError):
        sheets.published_table(spark, scratch, "train")
    split = sheets.split_and_publish_printings(spark, scratch)
    for name in ("train", "test"):
        assert sheets.published_table(spark, scratch, name).count() == split.where(split.split == name).count()


def test_stream_goes_on_where_it_stopped(spark, scratch, sf001):
    raw, folder = read_table(spark, sf001, "card_printings"), f"{scratch}/card_printings.parquet"
    early = F.crc32(F.col("print_id").cast("binary")) % 3 == 0
    for part in (early, ~early):
        raw.where(part).coalesce(1).write.mode("append").parquet(folder)
        got = stream_latest_printings(spark, scratch)
        assert got.count() == read_table(spark, scratch, "card_printings").select("print_id").distinct().count()
