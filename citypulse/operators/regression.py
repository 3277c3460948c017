"""Multiple regression of hourly usage on the weather, per route and overall.

Every route is fit over the same hours, so the weather side of the normal
equations is one small aggregate that all routes share. An hour without usage
of a route counts as 0 trips and adds nothing to the route's sums, so usage is
joined and grouped once and no route-hour grid is built. Only the 4 x 4 systems
are solved in Python, on one aggregated row per route.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.operators.weather import MEASURES, city_hours

# The measures count as linearly dependent when the smallest eigenvalue of their
# correlation matrix is below this; rounding alone leaves about 1e-15.
DEPENDENT_BELOW = 1e-10
TERMS = ["intercept", *MEASURES]
_SCHEMA = "route_id string, term string, coefficient double, hours bigint, r_squared double"


def _fit(row) -> tuple[list[float | None], float | None]:
    """Coefficients of TERMS and R-squared, or NULLs where no single fit exists."""
    none = [None] * len(TERMS), None
    if row.constant or row.hours <= len(MEASURES):
        return none
    means = np.array([getattr(row, f"mean_{m}") for m in MEASURES])
    spread = np.array([getattr(row, f"sd_{m}") for m in MEASURES])
    if not (spread > 0).all():
        return none
    corr = np.array([[getattr(row, f"corr_{a}_{b}") for b in MEASURES] for a in MEASURES])
    if np.linalg.eigvalsh(corr)[0] < DEPENDENT_BELOW:
        return none
    # covariances with trips over all hours, in units of each measure's deviation
    shared = np.array([getattr(row, f"xy_{m}") for m in MEASURES]) / row.hours / spread
    slopes = np.linalg.solve(corr, shared)
    mean = row.trips / row.hours
    variance = row.trips_squared / row.hours - mean * mean
    coefficients = slopes / spread
    return [mean - coefficients @ means, *coefficients], slopes @ shared / variance


def _fits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            coefficients, r_squared = _fit(row)
            out += [(row.route_id, t, c, row.hours, r_squared) for t, c in zip(TERMS, coefficients, strict=True)]
        yield pd.DataFrame(out, columns=["route_id", "term", "coefficient", "hours", "r_squared"])


def weather_usage_regression(performance: DataFrame, facts: DataFrame) -> DataFrame:
    """Least-squares fit of hourly trips on the four weather measures together.

    Hours count when any route had usage and the city station has all four
    measures. Five rows per route, and five with ``route_id`` NULL for all
    routes together. ``coefficient`` and ``r_squared`` are NULL when the trips
    are constant or the measures are linearly dependent.
    """
    complete = city_hours(facts).dropna(subset=MEASURES).select("hour_ts", *[F.col(m).cast("double") for m in MEASURES])
    studied = complete.join(performance.select("hour_ts").distinct(), "hour_ts", "left_semi")
    weather = studied.agg(F.struct(
        F.count(F.lit(1)).alias("hours"),
        *[F.avg(m).alias(f"mean_{m}") for m in MEASURES],
        *[F.stddev_pop(m).alias(f"sd_{m}") for m in MEASURES],
        *[F.corr(a, b).alias(f"corr_{a}_{b}") for a in MEASURES for b in MEASURES],
    )).scalar()
    centred = studied.select("hour_ts", F.lit(True).alias("counts"), *[(F.col(m) - weather[f"mean_{m}"]).alias(m) for m in MEASURES])

    usage = performance.select("hour_ts", "route_id", F.col("total_trips").alias("trips"))
    every = usage.groupBy("hour_ts").agg(F.sum("trips").alias("trips")).withColumn("route_id", F.lit(None).cast("string"))
    # left join: a route seen only in hours that do not count still gets its rows
    used = usage.unionByName(every).join(centred, "hour_ts", "left").withColumn("trips", F.when(F.col("counts"), F.col("trips")))
    groups = used.groupBy("route_id").agg(
        F.count("trips").alias("present"),
        (F.min("trips") == F.max("trips")).alias("level"),
        F.sum("trips").cast("double").alias("trips"),
        F.sum(F.col("trips").cast("double") ** 2).alias("trips_squared"),
        *[F.sum(F.col("trips") * F.col(m)).alias(f"xy_{m}") for m in MEASURES],
    ).withColumn("weather", weather)
    # trips are at least 1 where there is usage, so a missing hour makes them vary
    constant = (F.col("present") == 0) | (F.col("level") & (F.col("present") == F.col("weather.hours")))
    return groups.select("*", constant.alias("constant"), "weather.*").drop("weather").mapInPandas(_fits, _SCHEMA)
