"""Helpers comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from tramair.sources.tables import TABLES


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        plain = v.tolist()
        return tuple(_norm(x) for x in plain) if isinstance(plain, list) else _norm(plain)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None) if v.tzinfo is None else v.tz_convert("UTC").to_pydatetime().replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> None:
    """Spark rows equal DuckDB rows as multisets, floats within ``rel``."""
    columns = spark_df.columns
    whole = {c: "Int64" for c, t in spark_df.dtypes if t in ("int", "bigint")}  # else nulls turn them into floats
    got = sorted(rows_of(spark_df.toPandas().astype(whole), columns), key=_sort_key)
    want_pdf = duckdb_frame(sql, data_dir)
    assert list(want_pdf.columns) == columns, (list(want_pdf.columns), columns)
    want = sorted(rows_of(want_pdf, columns), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, columns):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-12), (c, g, w)
            else:
                assert a == b, (c, g, w)
