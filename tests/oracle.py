"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "vehicle_pings", "vehicle_polls", "demand_training", "gtfs_routes", "gtfs_stops",
    "weather_payloads", "weather_readings", "weather_codes", "forecast_history",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    """One comparable form: numbers as float, dates as midnight datetimes,
    timestamps as naive UTC, arrays as tuples, missing values as None."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bool,)):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return float(v)
    if isinstance(v, str):
        return v
    if hasattr(v, "item") and getattr(v, "ndim", 1) == 0:
        return _norm(v.item())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in list(v))
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def assert_same(spark_rows: list[tuple], sql_rows: list[tuple], tol: float = 1e-9) -> None:
    assert len(spark_rows) == len(sql_rows), f"row count {len(spark_rows)} != {len(sql_rows)}"
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                else:
                    assert abs(float(u) - float(v)) <= tol * max(1.0, abs(float(v))), (x, y)
            else:
                if isinstance(u, (bool, float)) and isinstance(v, (bool, float)):
                    u, v = float(u), float(v)
                assert u == v, (x, y)


def compare(spark_df, sql: str, folder: str, cols: list[str] | None = None, tol: float = 1e-9) -> int:
    """Assert that the Spark DataFrame equals the SQL result on ``cols``
    (default: the Spark columns). Returns the row count."""
    cols = cols or spark_df.columns
    left = spark_df.select(*cols).toPandas()
    right = duckdb_frame(sql, folder)
    assert_same(rows(left, cols), rows(right, cols), tol)
    return len(left)
