"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "raritas" / "plans" / "sql"


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def as_counter(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def compare(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """Same column names and the same multiset of (rounded) rows."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = spark_df.collect()
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a, b = as_counter(got), as_counter(expected)
    if a == b:
        return True, f"{len(got)} rows match"
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return False, (f"{len(got)} vs {len(expected)} rows; only in spark {only_spark}; "
                   f"only in sql {only_sql}")
