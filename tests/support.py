"""Helpers shared by the tests: a local session and result comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "article_lines",
    "ratings",
    "link_lists",
    "rank_priors",
    "matrix_cells",
    "factor_cells",
    "vector_entries",
    "typed_queries",
]


def data_dir(scale: str) -> str:
    """The folder of one scale (``sf0.001``, ``sf0.01``, ``odd``, ...) under the
    folder named by ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def _key(row):
    return tuple("" if x is None else repr(x) if not isinstance(x, float) else f"{x:.6g}" for x in row)


def assert_same_rows(got: list[tuple], want: list[tuple], rel=1e-9, abs_=1e-12, key_cols=None):
    """Equal as multisets of rows; floats compare with tolerance.

    ``key_cols`` (column positions) pair rows by key before comparing, which is
    robust when floats differ in their last digits.
    """
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if key_cols is not None:
        k = lambda r: tuple(repr(r[i]) for i in key_cols)
        gm = {k(r): r for r in got}
        wm = {k(r): r for r in want}
        assert len(gm) == len(got), "duplicate keys in result"
        missing = [x for x in wm if x not in gm]
        assert not missing, f"missing keys, e.g. {missing[:3]}"
        bad = [(gm[x], wm[x]) for x in wm if not _close(gm[x], wm[x], rel, abs_)]
        assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
        return
    gs, ws = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(gs, ws) if not _close(g, w, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
