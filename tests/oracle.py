"""Comparison of a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "fanpulse" / "plans" / "sql"
TABLES = (
    "accounts", "tag_rules", "team_aliases", "tracked_terms", "archive_pages", "timeline_posts",
    "stream_envelopes", "statuses", "metrics_extract",
)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def normalise(rows, cols: list[str]) -> Counter:
    out = Counter()
    for r in rows:
        values = [r[c] for c in cols] if hasattr(r, "asDict") else list(r)
        out[tuple(_norm(x) for x in values)] += 1
    return out


def compare(spark_df, name: str, tables_dir: str) -> tuple[bool, str]:
    """Same columns in the same order, and equal as multisets of rows (floats to 9 significant
    digits)."""
    cols, ref = duck_rows(reference_sql(name), tables_dir)
    if list(spark_df.columns) != cols:
        return False, f"columns {spark_df.columns} instead of {cols}"
    got = normalise(spark_df.select(*cols).collect(), cols)
    want = normalise(ref, cols)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, (f"{sum(got.values())} vs {sum(want.values())} rows; only in Spark: {extra}; "
                   f"only in SQL: {missing}")
