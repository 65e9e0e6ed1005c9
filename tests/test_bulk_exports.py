"""JSON arrays are read by several tasks and land in the current printings table."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from raritas.sources.tables import read_json_array
from raritas.streaming.jobs import exported_printings, land_exports

SCHEMA = "name string, colors array<string>, cmc double"
#: Made-up elements with brackets, commas and line breaks inside their text.
ODD = [{"name": "],[\n{ \"★\" }, "}, {"name": "", "colors": []}, {"name": " x ]", "colors": ["W", None], "cmc": 0.5}, {}]


def rows(table):
    return sorted((repr((r.name, r.colors, r.cmc)) for r in table.select("name", "colors", "cmc").collect()))


@pytest.mark.parametrize("layout", ["leading", "trailing", "one line", "indented"])
def test_arrays_are_read_whole(spark, scratch, layout):
    lines = [json.dumps(e) for e in ODD]
    text = {"leading": "[" + "\n,".join(lines) + "]\n", "trailing": "[\n" + ",\n".join(lines) + "\n]", "one line": json.dumps(ODD),
            "indented": json.dumps(ODD, indent=1)}[layout]
    Path(scratch, "a.json").write_text(text)
    schema = spark.createDataFrame([], SCHEMA).schema
    found = read_json_array(spark, f"{scratch}/a.json", schema, whole_lines=layout != "indented")
    assert rows(found) == sorted(repr((e.get("name"), e.get("colors"), e.get("cmc"))) for e in ODD)


def test_elements_over_several_lines_are_no_silent_loss(spark, scratch):
    Path(scratch, "a.json").write_text(json.dumps(ODD, indent=1))
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        read_json_array(spark, f"{scratch}/a.json", spark.createDataFrame([], SCHEMA).schema).collect()


def test_one_array_is_read_by_several_tasks(spark, scratch):
    Path(scratch, "a.json").write_text("[" + ",\n".join(json.dumps({"name": str(i), "cmc": i}) for i in range(20000)) + "]")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        found = read_json_array(spark, f"{scratch}/a.json", spark.createDataFrame([], SCHEMA).schema)
        assert found.rdd.getNumPartitions() > 3
        assert found.distinct().count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_late_exports_are_compared_by_date(spark, scratch):
    """Made-up printings: the export of January arrives after that of February."""
    def export(day, *versions):
        folder = Path(scratch, "exports", f"export={day}")
        folder.mkdir(parents=True)
        (folder / "all.json").write_text(json.dumps([{"print_id": p, "updated_at": f"{at}T00:00:00Z", "landed_at": f"{day}T00:00:00Z"} for p, at in versions]))

    land = lambda: sorted(tuple(r)[1:] for r in land_exports(spark, f"{scratch}/exports", f"{scratch}/out").orderBy("export_date").collect())
    export("2024-02-01", ("a", "2024-01-20"), ("a", "2024-01-20"), ("b", "2024-01-02"))
    assert land() == [(3, 2, 0, 0)]
    export("2024-01-01", ("a", "2023-12-01"), ("b", "2024-01-02"), ("c", "2023-12-01"))
    assert land() == land() == sorted([(3, 3, 0, 0), (3, 0, 1, 1)])
    table = {r.print_id: r.updated_at for r in exported_printings(spark, f"{scratch}/out").collect()}
    assert table == {"a": dt.datetime(2024, 1, 20), "b": dt.datetime(2024, 1, 2), "c": dt.datetime(2023, 12, 1)}
