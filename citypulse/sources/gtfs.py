"""Timetable (GTFS) feeds: CSV members of zipped archives into staging rows.

Archives are read with the ``binaryFile`` source, one row per archive, and
unpacked inside ``mapInPandas``: each task opens only its own archives, so
no archive passes through the driver and the scan grows with the number of
feeds. Every field stays text; a quoted empty field is '' and an unquoted
empty field is NULL, as the timetable staging rules require.

An archive records the time it was loaded in its zip comment (ISO-8601).
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUTE_FIELDS = ["route_id", "agency_id", "route_short_name", "route_long_name", "route_type", "route_color"]
STOP_FIELDS = ["stop_id", "stop_name", "stop_lat", "stop_lon", "zone_id", "location_type", "parent_station"]


def parse_csv_text(text: str, fields: Sequence[str]) -> list[list[str | None]]:
    """Rows of a CSV text with header, projected onto ``fields`` (a field
    missing from the header gives NULL). Quoted empty -> '', unquoted empty
    -> NULL."""
    reader = csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL)
    header = next(reader, None)
    if header is None:
        return []
    header = [h.lstrip("﻿") for h in header]
    pos = {name: i for i, name in enumerate(header)}
    out = []
    for rec in reader:
        if not rec:
            continue
        out.append([rec[pos[f]] if f in pos and pos[f] < len(rec) else None for f in fields])
    return out


def _archive_rows(member: str, fields: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["loaded_at", *fields]
        for batch in batches:
            rows = []
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                    if member not in zf.namelist():
                        continue
                    loaded_at = zf.comment.decode("utf-8").strip() or None
                    text = zf.read(member).decode("utf-8")
                for rec in parse_csv_text(text, fields):
                    rows.append([loaded_at, *rec])
            yield pd.DataFrame(rows, columns=cols, dtype=object)
    return run


def gtfs_archive_scan(spark: SparkSession, path_glob: str, member: str = "routes.txt",
                      fields: Sequence[str] = ROUTE_FIELDS) -> DataFrame:
    """One row per data line of ``member`` in every archive matching
    ``path_glob``: ``loaded_at`` (timestamp) and the fields as text. An
    archive without the member gives no rows."""
    archives = spark.read.format("binaryFile").load(path_glob).select("content")
    schema = "loaded_at string, " + ", ".join(f"{f} string" for f in fields)
    rows = archives.mapInPandas(_archive_rows(member, list(fields)), schema)
    return rows.withColumn("loaded_at", F.to_timestamp("loaded_at"))


def _file_rows(fields: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                *_, folder, name = path.split("/")
                rows = parse_csv_text(bytes(content).decode("utf-8"), fields)
                yield pd.DataFrame([[name, folder, *rec] for rec in rows], columns=["file_name", "loaded_at", *fields], dtype=object)
    return run


def gtfs_file_scan(spark: SparkSession, root: str, fields: Sequence[str] = (*ROUTE_FIELDS, *STOP_FIELDS)) -> DataFrame:
    """One row per data line of every plain ``routes.txt`` and ``stops.txt``
    below ``root``, with ``file_name``, ``loaded_at`` and the fields as text.

    Each load has a folder named for its UTC time, such as
    ``20260227T020000.000000``. Folders may lack either file, and headers may
    differ between files."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "{routes,stops}.txt")
        .option("recursiveFileLookup", True)
        .load(root)
    )
    schema = ", ".join(f"{c} string" for c in ("file_name", "loaded_at", *fields))
    rows = files.select("path", "content").mapInPandas(_file_rows(list(fields)), schema)
    return rows.withColumn("loaded_at", F.to_timestamp("loaded_at", "yyyyMMdd'T'HHmmss.SSSSSS"))
