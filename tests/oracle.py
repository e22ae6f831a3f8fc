"""Compare a Spark job with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_plain).astype(object)
    return out


def _plain(v):
    import datetime as _dt

    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return pd.Timestamp(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as _dt

        return pd.Timestamp(v.astimezone(_dt.timezone.utc).replace(tzinfo=None))
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    return v


def _sort_key(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    if df.empty:
        return df.reset_index(drop=True)
    rounded = df.copy()
    for c in cols:
        if pd.api.types.is_float_dtype(rounded[c]):
            rounded[c] = rounded[c].round(6)
    order = rounded[cols].astype(str).apply(lambda r: "|".join(r), axis=1).sort_values().index
    return df.loc[order].reset_index(drop=True)


def assert_same(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-8, keys=None):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: got {len(got)}, want {len(want)}"
    g, w = _normalise(got), _normalise(want)
    cols = list(keys) if keys else list(g.columns)
    g, w = _sort_key(g, cols), _sort_key(w, cols)
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a):
            av, bv = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            ok = np.isclose(av, bv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: first mismatch at {np.argmin(ok)}: {av[~ok][:5]} vs {bv[~ok][:5]}"
        else:
            an = [_plain(x) for x in a.astype(object).tolist()]
            bn = [_plain(x) for x in b.astype(object).tolist()]
            bad = [i for i, (x, y) in enumerate(zip(an, bn)) if x != y]
            assert not bad, f"column {c}: {len(bad)} mismatches, e.g. {an[bad[0]]!r} vs {bn[bad[0]]!r}"


def check(spark_df, sql: str, data_dir: str, keys=None, rtol: float = 1e-9, atol: float = 1e-8):
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).fetchdf()
    assert_same(got, want, rtol=rtol, atol=atol, keys=keys)
    return got
