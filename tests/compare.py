"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from tapeworks.sources.tables import TABLES


def duck(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def same(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) \
            and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def sortable(row, idx):
    return tuple((x is None, str(x)) for x in (row[i] for i in idx))


def assert_matches(df, sql: str, root: str, keys: list[str], rel: float = 1e-9, abs_: float = 1e-9,
                   max_report: int = 5) -> int:
    """Rows of ``df`` equal the SQL's rows, column by column, matched by ``keys``."""
    dcols, drows = duck(sql, root)
    scols = df.columns
    assert set(dcols) == set(scols), f"columns differ: spark-only {set(scols) - set(dcols)}, sql-only {set(dcols) - set(scols)}"
    srows = [tuple(norm(r[c]) for c in dcols) for r in df.collect()]
    drows = [tuple(norm(x) for x in r) for r in drows]
    idx = [dcols.index(k) for k in keys] if keys else list(range(len(dcols)))
    srows.sort(key=lambda r: sortable(r, idx) + sortable(r, range(len(dcols))))
    drows.sort(key=lambda r: sortable(r, idx) + sortable(r, range(len(dcols))))
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)}, sql {len(drows)}"
    bad = []
    for s, d in zip(srows, drows):
        for i, c in enumerate(dcols):
            if not same(s[i], d[i], rel, abs_):
                bad.append((c, [s[j] for j in idx], s[i], d[i]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:max_report]}"
    return len(srows)
