"""Small helpers shared by the tests."""

from __future__ import annotations

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``root`` registered as a view by name."""
    import glob
    import os
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def layout_rows(root: str) -> list[dict]:
    con = duck(root)
    cols = ["segment", "start", "width"]
    return [dict(zip(cols, r)) for r in con.execute("select segment, start, width from source_layout").fetchall()]
