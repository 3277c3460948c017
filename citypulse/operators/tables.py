"""Table maintenance as pure DataFrame functions: given the stored state and
the incoming rows, each returns the rows to write. The plans do the I/O.

Parquet has no MERGE or DELETE, so an upsert computes the new state of the
touched partitions and a plan writes it back with dynamic partition
overwrite (see ``citypulse.plans.store``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def insert_if_absent(existing: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is not stored yet (``ON CONFLICT DO NOTHING``); stored rows win.

    Incoming duplicates of one key are not merged here; callers deduplicate.
    """
    if existing is None:
        return rows
    return rows.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def upsert(
    existing: DataFrame | None,
    rows: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
) -> DataFrame:
    """New state after adding new keys and updating stored ones.

    Only ``update_cols`` are replaced on stored keys, and a NULL update does
    overwrite (no coalesce). ``update_cols=None`` replaces every non-key column.
    Keys must be unique and non-NULL on both sides.
    """
    if existing is None:
        return rows
    keys = list(keys)
    cols = existing.columns
    update = set(update_cols) if update_cols is not None else set(cols) - set(keys)
    incoming = [c for c in rows.columns if c not in keys]
    old = existing.withColumn("__old", F.lit(True))
    new = rows.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in incoming]).withColumn("__new", F.lit(True))
    joined = old.join(new, keys, "full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in incoming and c in update:
            out.append(F.when(F.col("__new"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        elif c in incoming:
            out.append(F.when(F.col("__old"), F.col(c)).otherwise(F.col(f"__new_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def replace_where(existing: DataFrame | None, rows: DataFrame, predicate: Column) -> DataFrame:
    """Delete stored rows matching ``predicate``, then insert ``rows``.
    A NULL predicate keeps the row."""
    if existing is None:
        return rows
    return existing.where(~F.coalesce(predicate, F.lit(False))).unionByName(rows)


def apply_retention(df: DataFrame, time_col: str, days: int, as_of) -> DataFrame:
    """Rows kept by a ``days`` retention at ``as_of``: a row expires when its
    time is strictly earlier than ``as_of - days``; future rows are kept."""
    bound = F.lit(as_of).cast("timestamp") - F.make_interval(days=F.lit(days))
    return df.where(F.col(time_col) >= bound)


def assign_keys(
    existing: DataFrame | None,
    rows: DataFrame,
    natural_key: str,
    key_col: str,
) -> DataFrame:
    """Give rows whose natural key is new a surrogate key above every stored
    one; stored keys never change. Returns only the new rows, keyed.

    New keys are dense in natural-key order. The window has no partition key,
    so this is for dimensions of bounded size (timetable routes and stops,
    weather codes), never for facts: facts keep their natural keys.
    """
    if existing is None:
        new = rows
        start = F.lit(0).cast("bigint")
    else:
        new = rows.join(existing.select(natural_key), natural_key, "left_anti")
        start = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("bigint")).scalar()
    w = Window.orderBy(F.col(natural_key))
    return new.withColumn(key_col, (start + F.row_number().over(w)).cast("bigint"))


def recent_rows(df: DataFrame, time_col: str, days: int, as_of) -> DataFrame:
    """Rows with ``time_col`` strictly after ``as_of - days``; no upper bound."""
    bound = F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(days))
    return df.where(F.col(time_col) > bound)
