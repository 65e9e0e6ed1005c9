"""Streams converge to the batch results, in any batching, across restarts."""

from __future__ import annotations

from oracle import as_counter
from pyspark.sql import functions as F

from raritas.operators.assets import fetch_summary
from raritas.operators.metrics import quality_gate
from raritas.operators.versions import latest_printings
from raritas.plans.assets import build_card_metadata
from raritas.sources.tables import read_table
from raritas.streaming.jobs import (card_metadata_stream, fetch_summary_stream, latest_printings_stream,
                                    quality_alerts_stream)


def land(df, folder, table, parts, seed):
    """Write ``df`` as ``parts`` files in a scrambled order, one landing each."""
    shuffled = df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    chunks = shuffled.randomSplit([1.0] * parts, seed)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_landing{i}")
        src = [p for p in _files(chunk.sparkSession, f"{folder}/_landing{i}") if p.endswith(".parquet")]
        _copy(chunk.sparkSession, src[0], f"{folder}/{table}-{i:03d}.parquet")


def _files(spark, folder):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().toString() for s in fs.listStatus(path)]


def _copy(spark, src, dst):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    jvm.org.apache.hadoop.fs.FileUtil.copy(s.getFileSystem(conf), s, d.getFileSystem(conf), d,
                                           False, conf)


def test_latest_printings_stream_restarts(spark, sf001, scratch):
    raw = read_table(spark, sf001, "card_printings")
    first, second = raw.randomSplit([0.6, 0.4], 7)
    land(first, f"{scratch}/src", "card_printings", 3, 1)
    out = f"{scratch}/job"
    latest_printings_stream(spark, f"{scratch}/src", out, files_per_batch=1)
    # A second landing (with repeats of earlier rows) after a restart.
    land(second.unionByName(first.limit(50)), f"{scratch}/src2", "card_printings", 2, 2)
    for p in _files(spark, f"{scratch}/src2"):
        if p.endswith(".parquet"):
            _copy(spark, p, f"{scratch}/src/{p.rsplit('/', 1)[1].replace('card_printings-', 'card_printings-late-')}")
    got = latest_printings_stream(spark, f"{scratch}/src", out, files_per_batch=1)
    assert as_counter(got.collect()) == as_counter(latest_printings(raw).collect())


def test_fetch_summary_stream_matches_batch(spark, sf001, scratch):
    log = read_table(spark, sf001, "fetch_log")
    land(log, f"{scratch}/src", "fetch_log", 4, 3)
    got = fetch_summary_stream(spark, f"{scratch}/src", f"{scratch}/job", files_per_batch=1)
    assert got.collect() == fetch_summary(log).collect()
    again = fetch_summary_stream(spark, f"{scratch}/src", f"{scratch}/job", files_per_batch=1)
    assert again.collect() == got.collect()


def test_quality_alerts_stream_judges_each_run_once(spark, sf001, scratch):
    runs = read_table(spark, sf001, "monitor_runs")
    land(runs, f"{scratch}/src", "monitor_runs", 3, 4)
    out = f"{scratch}/job"
    quality_alerts_stream(spark, f"{scratch}/src", out, files_per_batch=1)
    got = quality_alerts_stream(spark, f"{scratch}/src", out, files_per_batch=1)
    assert got.count() == runs.count()
    assert as_counter(got.collect()) == as_counter(quality_gate(runs).collect())


def test_compaction_keeps_the_current_table(spark, sf001, scratch):
    from raritas.sources.tables import PRINTING_SCHEMA
    from raritas.streaming.upsert import compact, current
    raw = read_table(spark, sf001, "card_printings")
    first, second = raw.randomSplit([0.5, 0.5], 11)
    land(first, f"{scratch}/src", "card_printings", 2, 5)
    out = f"{scratch}/job"
    latest_printings_stream(spark, f"{scratch}/src", out, files_per_batch=1)
    upto = compact(spark, f"{out}/table", ["print_id"], ["updated_at", "landed_at"], PRINTING_SCHEMA)
    assert upto is not None
    land(second, f"{scratch}/src2", "card_printings", 2, 6)
    for p in _files(spark, f"{scratch}/src2"):
        if p.endswith(".parquet"):
            _copy(spark, p, f"{scratch}/src/{p.rsplit('/', 1)[1].replace('card_printings-', 'card_printings-z')}")
    got = latest_printings_stream(spark, f"{scratch}/src", out, files_per_batch=1)
    assert as_counter(got.collect()) == as_counter(latest_printings(raw).collect())
    again = current(spark, f"{out}/table", ["print_id"], ["updated_at", "landed_at"], PRINTING_SCHEMA)
    assert again.count() == got.count()


def test_printings_wait_for_their_images(spark, sf001, scratch):
    source, out = f"{scratch}/src", f"{scratch}/job"
    read_table(spark, sf001, "type_catalogs").write.parquet(f"{source}/type_catalogs.parquet")
    first, second = read_table(spark, sf001, "card_printings").randomSplit([0.8, 0.2], 3)
    early, late = read_table(spark, sf001, "image_files").randomSplit([0.3, 0.7], 5)
    land(first, source, "card_printings", 2, 1)
    assert card_metadata_stream(spark, source, out).isEmpty()
    land(early, source, "image_files", 2, 2)
    some = card_metadata_stream(spark, source, out, files_per_batch=1).count()
    second.write.parquet(f"{source}/card_printings-late.parquet")
    late.write.parquet(f"{source}/image_files-late.parquet")
    got = card_metadata_stream(spark, source, out)
    expected = build_card_metadata(spark, sf001)
    assert 0 < some < expected.count()
    assert as_counter(got.select(expected.columns).collect()) == as_counter(expected.collect())
