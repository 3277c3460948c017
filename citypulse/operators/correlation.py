"""Pearson correlation between weather measures and route usage, with the
two-sided t-test p-value.

The sums are one grouped aggregation per (granularity, route, pair): the
data is fanned out to its eight measure pairs and aggregated with
``covar_samp`` / ``stddev_samp`` (numerically stable, partial-aggregated).
Only the p-value needs a function Spark lacks, the regularised incomplete
beta; it runs as a vectorised pandas UDF on the aggregated rows (one per
route and pair), never on the input rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.operators.weather import MEASURES

USAGE_METRICS = ["total_trips", "unique_vehicles"]


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_test_p_value(r: float, n: int) -> float | None:
    """Two-sided p-value of t = r*sqrt((n-2)/(1-r^2)), Student's t with n-2
    degrees of freedom; 0 when |r| = 1, None when undefined."""
    if r is None or n is None or n < 3 or (isinstance(r, float) and math.isnan(r)):
        return None
    if abs(r) >= 1.0:
        return 0.0
    df = n - 2.0
    t2 = r * r * df / (1.0 - r * r)
    return regularized_beta(df / 2.0, 0.5, df / (df + t2))


@F.pandas_udf(T.DoubleType())
def p_value_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    out = [t_test_p_value(None if pd.isna(rv) else float(rv), int(nv)) for rv, nv in zip(r, n)]
    return pd.Series(np.array([np.nan if v is None else v for v in out], dtype="float64"))


def pearson(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys`` over rows with non-NULL ``x`` and ``y``: n, the
    sample Pearson r (NULL when n < 3 or a series is constant) and the
    p-value."""
    both = pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = both.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    r = F.when(
        (F.col("n") >= 3) & (F.col("sx") > 0) & (F.col("sy") > 0),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cov") / (F.col("sx") * F.col("sy")))),
    )
    with_r = agg.withColumn("pearson_r", r)
    return with_r.select(
        *keys, "n", "pearson_r",
        F.when(F.col("pearson_r").isNotNull(), p_value_udf(F.col("pearson_r"), F.col("n"))).alias("p_value"),
    )


def _fan_out(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per measure pair: (keys..., metric_x, metric_y, x, y)."""
    pairs = F.array(*[
        F.struct(F.lit(mx).alias("metric_x"), F.lit(my).alias("metric_y"),
                 F.col(mx).cast("double").alias("x"), F.col(my).cast("double").alias("y"))
        for mx in MEASURES for my in USAGE_METRICS
    ])
    return df.select(*keys, F.explode(pairs).alias("p")).select(*keys, "p.*")


def weather_usage_correlation(hourly_perf: DataFrame, daily_perf: DataFrame, hourly_weather: DataFrame,
                              daily_weather: DataFrame) -> DataFrame:
    """Correlations per granularity ('hourly', 'daily'), per route and over
    all routes (route_id NULL, usage summed per period).

    ``*_weather`` hold one row per period (``period_start``) with the four
    measures; the performance tables are keyed by hour_ts / kpi_date.
    """
    parts = []
    for gran, perf, period in (
        ("hourly", hourly_perf, F.col("hour_ts")),
        ("daily", daily_perf, F.to_timestamp(F.col("kpi_date"))),
    ):
        weather = hourly_weather if gran == "hourly" else daily_weather
        p = perf.select(period.alias("period_start"), "route_id", *USAGE_METRICS)
        overall = p.groupBy("period_start").agg(
            *[F.sum(m).alias(m) for m in USAGE_METRICS]
        ).withColumn("route_id", F.lit(None).cast("string"))
        both = p.unionByName(overall).join(weather, "period_start")
        fanned = _fan_out(both, ["route_id"]).withColumn("window_granularity", F.lit(gran))
        parts.append(pearson(fanned, ["window_granularity", "route_id", "metric_x", "metric_y"]))
    return parts[0].unionByName(parts[1])
