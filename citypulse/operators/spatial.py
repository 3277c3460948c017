"""Nearest boarding stop of each located ping, exact and without a cross join.

Distances are squared differences in degrees, computed on integer
micro-degrees so they are exact; ties go to the smallest stop_id.

Grid search: the plane is cut into square cells of ``cell`` micro-degrees.
Every stop is copied into the 3 x 3 block of cells around its own, and the
copies are packed as one array per cell. A ping joins its own cell (one
output row per ping, no pair rows) and takes ``array_min`` over (d2, stop_id)
of the array. Any stop outside the block is more than ``cell`` away in one
axis, so a best match with d2 <= cell^2 is the true nearest. Pings that are
not settled that way (empty surroundings, (0, 0), far outside the city) are
settled in the same pass by an exact branch and bound over coarse cells
(``coarsen`` times larger): cells are visited nearest-bound first and skipped
once their bound exceeds the best distance found. Only those pings match the
coarse cell list.

The usable stops are written once and read back, so Spark knows their size and
chooses the join: it broadcasts the cells of one city's timetable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions import to_micro_degrees
from citypulse.session import new_run_dir

DEFAULT_CELL = 5_000  # micro-degrees, about 550 m of latitude


def stop_candidates(dim_stop: DataFrame) -> DataFrame:
    """Stops usable as a nearest stop: both coordinates present."""
    return dim_stop.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "stop_id",
        to_micro_degrees(F.col("latitude")).alias("s_lat"),
        to_micro_degrees(F.col("longitude")).alias("s_lon"),
    )


def _cell(c: Column, size: int) -> Column:
    # floor division that is exact for negative coordinates too
    return ((c - F.pmod(c, F.lit(size))) / F.lit(size)).cast("bigint")


def cell_arrays(candidates: DataFrame, size: int) -> DataFrame:
    """One row per cell touched by a 3 x 3 block: the stops of that block."""
    offsets = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"))
                        for di in (-1, 0, 1) for dj in (-1, 0, 1)])
    return (
        candidates.select(
            "stop_id", "s_lat", "s_lon",
            _cell(F.col("s_lat"), size).alias("ci"),
            _cell(F.col("s_lon"), size).alias("cj"),
            F.explode(offsets).alias("o"),
        )
        .select(
            (F.col("ci") + F.col("o.di")).alias("cell_i"),
            (F.col("cj") + F.col("o.dj")).alias("cell_j"),
            F.struct("s_lat", "s_lon", "stop_id").alias("s"),
        )
        .groupBy("cell_i", "cell_j")
        .agg(F.collect_list("s").alias("stops"))
    )


def _best(stops: Column, lat: Column, lon: Column) -> Column:
    """Smallest (d2, stop_id) over an array of stops; NULL for an empty or
    NULL array."""
    return F.array_min(
        F.transform(
            stops,
            lambda s: F.struct(
                ((lat - s["s_lat"]) * (lat - s["s_lat"]) + (lon - s["s_lon"]) * (lon - s["s_lon"])).alias("d2"),
                s["stop_id"].alias("stop_id"),
            ),
        )
    )


def nearest_stop(
    pings: DataFrame,
    dim_stop: DataFrame,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
    cell: int = DEFAULT_CELL,
    coarsen: int = 8,
) -> DataFrame:
    """``pings`` with ``stop_id`` and ``distance_deg2`` of the nearest stop.

    Pings must have both coordinates; with no candidate stops both columns
    are NULL.
    """
    spark = pings.sparkSession
    folder = new_run_dir(spark, "stop-candidates")
    stop_candidates(dim_stop).withColumn("far", F.lit(True)).write.parquet(folder)
    stops = spark.read.parquet(folder)
    lat, lon = F.col("__lat"), F.col("__lon")
    settled = F.coalesce(F.col("__near.d2") <= F.lit(cell * cell), F.lit(False))
    return (
        pings.withColumn("__lat", to_micro_degrees(F.col(lat_col)))
        .withColumn("__lon", to_micro_degrees(F.col(lon_col)))
        .withColumn("cell_i", _cell(lat, cell))
        .withColumn("cell_j", _cell(lon, cell))
        .join(cell_arrays(stops, cell), ["cell_i", "cell_j"], "left")
        .withColumn("__near", _best(F.col("stops"), lat, lon))
        .drop("stops", "cell_i", "cell_j")
        # NULL for settled pings, which therefore match no coarse cells
        .withColumn("far", F.when(~settled, F.lit(True)))
        .join(coarse_cells(stops, cell * coarsen), "far", "left")
        .withColumn("__best", F.when(settled, F.col("__near")).otherwise(_pruned_best(F.col("cells"), lat, lon)))
        .select(
            *pings.columns,
            F.col("__best.stop_id").alias("stop_id"),
            (F.col("__best.d2").cast("double") / F.lit(1e12)).alias("distance_deg2"),
        )
    )


def coarse_cells(cands: DataFrame, size: int) -> DataFrame:
    """One row: every occupied cell of ``size`` as its integer bounds and its
    stops, keyed ``far``. Bounded by the stop table."""
    ci, cj = _cell(F.col("s_lat"), size), _cell(F.col("s_lon"), size)
    per_cell = cands.groupBy("far", ci.alias("ci"), cj.alias("cj")).agg(
        F.collect_list(F.struct("s_lat", "s_lon", "stop_id")).alias("stops")
    )
    cell = F.struct(
        (F.col("ci") * size).alias("lat0"), (F.col("ci") * size + (size - 1)).alias("lat1"),
        (F.col("cj") * size).alias("lon0"), (F.col("cj") * size + (size - 1)).alias("lon1"),
        F.col("stops"),
    )
    return per_cell.groupBy("far").agg(F.collect_list(cell).alias("cells"))


def _pruned_best(cells: Column, lat: Column, lon: Column) -> Column:
    """Exact nearest stop by branch and bound over coarse cells: cells are
    visited by increasing lower-bound distance, and a cell whose bound
    exceeds the best distance found so far is skipped without looking at
    its stops (a bound equal to it is still scanned, for the tie-break)."""
    def bound(c):
        dlat = F.greatest(c["lat0"] - lat, F.lit(0), lat - c["lat1"])
        dlon = F.greatest(c["lon0"] - lon, F.lit(0), lon - c["lon1"])
        return dlat * dlat + dlon * dlon

    ordered = F.array_sort(F.transform(cells, lambda c: F.struct(bound(c).alias("lb"), c["stops"].alias("stops"))))
    start = F.lit(None).cast("struct<d2:bigint,stop_id:string>")
    return F.aggregate(
        ordered,
        start,
        lambda acc, c: F.when(acc.isNotNull() & (c["lb"] > acc["d2"]), acc).otherwise(
            F.least(acc, _best(c["stops"], lat, lon))
        ),
    )
