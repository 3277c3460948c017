"""Warehouse tables as Parquet folders under one root.

Parquet has no MERGE or DELETE. Every change is computed as the new state of
the touched partitions, materialised with a reliable ``checkpoint`` (which
cuts the lineage back to the files about to be replaced), then written with
dynamic partition overwrite. Unpartitioned tables are small dimensions and
are rewritten whole. Each step is safe to repeat: rerunning a merge with the
same rows writes the same state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.tables import insert_if_absent, replace_where, upsert
from citypulse.session import checkpoint_dir


class Store:
    """Named tables under ``root``; ``partitions`` maps a table to its
    partition column (usually ``date``)."""

    def __init__(self, spark: SparkSession, root: str, partitions: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partitions = dict(partitions or {})
        self.schemas = {}  # of the tables written, as an empty partitioned table has no file to tell it
        checkpoint_dir(spark)  # lineage cuts need the shared checkpoint folder

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        """The stored table, or None if it was never written."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.spark.createDataFrame([], self.schemas[name]) if name in self.schemas else None

    def _write(self, name: str, df: DataFrame, mode: str, options: dict[str, str] | None = None) -> None:
        part = self.partitions.get(name)
        self.schemas[name] = df.schema
        w = df.write.mode(mode).options(**(options or {}))
        if part:
            w = w.partitionBy(part).option("partitionOverwriteMode", "dynamic")
        w.parquet(self.path(name))

    def append(self, name: str, rows: DataFrame, options: dict[str, str] | None = None) -> None:
        """Add rows; ``options`` go to the Parquet writer."""
        self._write(name, rows, "append", options)

    def put(self, name: str, rows: DataFrame) -> None:
        """Replace the partitions present in ``rows``, which must not come from
        the table itself."""
        self._write(name, rows, "overwrite")

    def overwrite(self, name: str, state: DataFrame) -> DataFrame:
        """Replace the partitions present in ``state`` (all of an
        unpartitioned table). ``state`` may read the table itself. Returns
        the written rows, cut from the replaced files."""
        state = state.checkpoint(eager=True)
        self._write(name, state, "overwrite")
        return state

    def touched(self, name: str, rows: DataFrame) -> DataFrame | None:
        """Stored rows in the partitions that ``rows`` touch."""
        stored = self.read(name)
        part = self.partitions.get(name)
        if stored is None or not part:
            return stored
        # the distinct partition values of one batch: a short list of dates
        values = [r[0] for r in rows.select(part).distinct().collect()]
        return stored.where(F.col(part).isin(values))

    def insert_new(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is absent (stored rows win). The job reads
        the stored keys and appends new files in one pass; the files it
        reads are fixed when the write is planned."""
        self.append(name, insert_if_absent(self.touched(name, rows), rows, keys))

    def merge(self, name: str, rows: DataFrame, keys: Sequence[str], update_cols: Sequence[str] | None = None) -> DataFrame:
        """Upsert on ``keys``: new keys are added, stored ones get the listed
        columns replaced (NULL overwrites). Returns the rewritten partitions."""
        rows = rows.checkpoint(eager=True)
        stored = self.touched(name, rows)
        if stored is None:
            self._write(name, rows, "overwrite")
            return rows
        return self.overwrite(name, upsert(stored, rows, keys, update_cols))

    def replace(self, name: str, rows: DataFrame, predicate: Column) -> DataFrame:
        """Delete stored rows matching ``predicate`` and insert ``rows``.

        Only partitions that lose or gain rows are rewritten. When one of them
        is left empty the whole table is, since only that removes it."""
        stored, part = self.read(name), self.partitions.get(name)
        if stored is None or not part:
            return self.overwrite(name, replace_where(stored, rows, predicate))
        dates = stored.where(predicate).select(part).unionByName(rows.select(part)).distinct()
        changed = {r[0] for r in dates.collect()}
        state = replace_where(stored.where(F.col(part).isin(changed)), rows, predicate).checkpoint(eager=True)
        if changed - {r[0] for r in state.select(part).distinct().collect()}:
            return self.overwrite_all(name, replace_where(stored, rows, predicate))
        self._write(name, state, "overwrite")
        return state

    def overwrite_all(self, name: str, state: DataFrame) -> DataFrame:
        """Rewrite the whole table (static overwrite, so empty partitions go)."""
        state = state.checkpoint(eager=True)
        w = state.write.mode("overwrite").option("partitionOverwriteMode", "static")
        part = self.partitions.get(name)
        if part:
            w = w.partitionBy(part)
        w.parquet(self.path(name))
        return state
