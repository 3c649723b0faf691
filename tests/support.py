"""Helpers shared by the tests: input folders, DuckDB views and row comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "category_terms",
    "poi_graph",
    "review_graph",
    "osm_graph",
    "visit_graph",
    "candidate_sites",
    "extract_ids",
    "cluster_runs",
]


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of the input tables at ``scale``, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with one view per input table."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ")
    return v


def normalized(rows) -> list[tuple]:
    """Rows as tuples of normalized values, sorted."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: repr(t))


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return normalized(df.select(*cols).collect())


def duck_rows(con, sql: str, columns=None):
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return normalized(rows)


def assert_same(df, con, sql: str):
    """The Spark result and the SQL result hold the same bag of rows."""
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        for g, w in zip(got, want):
            if g != w:
                raise AssertionError(f"first difference:\n got  {g}\n want {w}")
