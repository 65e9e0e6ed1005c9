"""Details that results depend on: number texts, time zones, core counts, saved runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from raritas.operators import cleaning
from raritas.operators.catalog import text_metrics
from raritas.plans import sheets
from raritas.session import current_run, finish_run, new_run
from raritas.streaming.upsert import file_stream


def test_number_texts(spark):
    texts = {10000000.0: "10000000.0", 3.0: "3.0", 0.5: "0.5", 0.0001: "0.0001", -2.5: "-2.5", 0.0: "0.0", 123456789.5: "123456789.5",
             -12345678.25: "-12345678.25", 1e-31: "0." + "0" * 30 + "1", -1.25e-7: "-0.000000125", 1e300: "1" + "0" * 300 + ".0",
             1.5e16: "15000000000000000.0", 1000000.0: "1000000.0"}
    rows = spark.createDataFrame([(v,) for v in texts], "v double").select(sheets.plain_decimal(F.col("v"))).collect()
    assert [r[0] for r in rows] == list(texts.values())


def test_numeric_profile_rejects_line_ends_and_knows_large_whole_numbers(spark):
    df = spark.createDataFrame([("3\n", "1e300"), ("4", "2")], "a string, b string")
    found = {r.column_name: (r.numeric, r.integral) for r in cleaning.numeric_profile(df, ["a", "b"]).collect()}
    assert found == {"a": (False, False), "b": (True, True)}


def test_null_colours_count_as_none_without_ansi(spark):
    df = spark.createDataFrame([("p", None, None, None, None)],
                               "print_id string, released_at string, oracle_text string, type_line string, colors array<string>")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert text_metrics(df).first()["num_colors"] == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_export_split_ignores_the_time_zone(spark):
    # Made-up printings; only their landing times tell them apart.
    start = dt.datetime(2024, 5, 1, 12)
    raw = spark.createDataFrame(
        [(f"n{i}", "t", "o", 1.0, ["W"], "s", str(i), "common", None, start + dt.timedelta(hours=i)) for i in range(40)],
        "name string, type_line string, oracle_text string, cmc double, colors array<string>, set string, collector_number string, "
        "rarity string, image_uris struct<small: string>, landed_at timestamp")
    picked = []
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            picked.append({r["name"] for r in sheets.split_export(raw).where("split = 'test'").collect()})
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert picked[0] == picked[1] and len(picked[0]) == 12


def test_current_run_is_the_newest_finished_one(spark):
    tables = f"/made/up/{os.urandom(4).hex()}"
    assert current_run(spark, "job", tables) is None
    first, second, _unfinished = (new_run(spark, "job", tables) for _ in range(3))
    finish_run(spark, first)
    finish_run(spark, second)
    assert current_run(spark, "job", tables).endswith(second.rsplit("/", 1)[1])


def test_streams_read_tables_that_are_folders_of_parts(spark, scratch):
    spark.range(10).repartition(3).write.parquet(f"{scratch}/numbers.parquet")
    name = f"numbers_{os.urandom(3).hex()}"
    stream = file_stream(spark, scratch, "numbers", spark.range(1).schema)
    query = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(name).count() == 10
