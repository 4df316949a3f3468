"""Compare a Spark result with DuckDB running the job's reference SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["quote_ticks", "daily_bars", "quote_payloads", "quote_messages", "instruments",
          "file_ledger", "training_runs", "model_registry", "forecasts", "forest_trees"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _close(a, b, rel=1e-7, abs_=1e-8) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(_close(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False)]


def compare(spark_df, sql: str, tables_dir: str, float_cols_loose: tuple = ()) -> str | None:
    """None when equal as multisets (floats to 1e-7 relative), else a message."""
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    want_pdf = duck(tables_dir).sql(sql).to_arrow_table().to_pandas()
    missing = [c for c in columns if c not in want_pdf.columns]
    if missing:
        return f"reference lacks columns {missing}"
    want = rows_of(want_pdf, columns)
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    got.sort(key=lambda r: tuple(_key(v) for v in r))
    want.sort(key=lambda r: tuple(_key(v) for v in r))
    bad = [(g, w) for g, w in zip(got, want)
           if not all(_close(a, b) for a, b in zip(g, w))]
    if bad:
        g, w = bad[0]
        diff = [(c, a, b) for c, a, b in zip(columns, g, w) if not _close(a, b)]
        return f"{len(bad)} rows differ; first: {diff[:4]}"
    return None
