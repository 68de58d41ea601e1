"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ["source_dirs", "text_files", "line_feed", "word_totals", "count_deltas", "key_updates", "vocab_seeds",
          "documents", "benchmark"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(df, data_dir: str, sql: str) -> tuple[bool, str]:
    cols, want_rows = duck_rows(data_dir, sql)
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        return False, f"columns {df.columns} != {cols}"
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in want_rows)
    if got == want:
        return True, ""
    return False, f"extra {list((got - want).elements())[:3]} missing {list((want - got).elements())[:3]}"
