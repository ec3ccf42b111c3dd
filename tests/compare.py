"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["market_catalogue", "market_book", "prediction_log", "bet_log", "event_types",
          "tracks", "run_sessions"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, int, float)):
        return float(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).to_datetime64()
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else v.astype("datetime64[us]")
    if isinstance(v, (np.integer, np.floating)):
        return None if isinstance(v, np.floating) and np.isnan(v) else float(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_datetime64()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, columns: list) -> list:
    pdf = pdf[columns]
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, float) else (False, "float", round(v, 6)) for v in row)


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def compare(spark_df, con, sql: str, max_report: int = 5) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame and a DuckDB statement, as
    multisets of rows over the Spark column order; numbers within 1e-6."""
    sp = spark_df.toPandas()
    dk = con.sql(sql).df()
    cols = list(sp.columns)
    missing = [c for c in cols if c not in dk.columns]
    if missing:
        return False, f"columns missing in oracle: {missing}"
    a = sorted(_rows(sp, cols), key=_key)
    b = sorted(_rows(dk, cols), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    bad = []
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            bad.append((ra, rb))
    if bad:
        msg = "\n".join(f"spark {x}\nduck  {y}" for x, y in bad[:max_report])
        return False, f"{len(bad)} rows differ, columns {cols}\n{msg}"
    return True, f"{len(a)} rows equal"
