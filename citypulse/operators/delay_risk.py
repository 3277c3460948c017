"""Risk of a high delay per route and hour, learned from earlier weeks.

A logistic regression (Spark ML) over route, hour of day, weekday, the city's
weather and the route's usual speed. Routes are one-hot columns, so each has a
level of its own; regularisation draws routes with few rows to the common one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions import day_of_week_sun0, hour_of, utc_date
from citypulse.operators.dimensions import UNKNOWN_ROUTE
from citypulse.operators.weather import MEASURES, OUTLOOK_DEFAULTS, city_hours

HIGH_DELAY_SECONDS = 300
REGULARISATION = 0.001
_CATEGORIES = ["route_id", "hour", "day_of_week"]


def delay_risk_rows(performance: DataFrame, facts: DataFrame, speeds: DataFrame) -> DataFrame:
    """Feature rows of the known route-hours with a measured delay. Missing
    weather takes the outlook defaults; a missing speed is 0 and flagged."""
    measured = performance.where(F.col("avg_delay_seconds").isNotNull() & (F.col("route_id") != UNKNOWN_ROUTE)).select(
        "hour_ts",
        "route_id",
        hour_of("hour_ts").alias("hour"),
        day_of_week_sun0(utc_date("hour_ts")).alias("day_of_week"),
        (F.col("avg_delay_seconds") > HIGH_DELAY_SECONDS).alias("high_delay"),
    )
    usual = speeds.select("route_id", "hour", "speed")
    return measured.join(city_hours(facts), "hour_ts", "left").join(usual, ["route_id", "hour"], "left").select(
        *measured.columns,
        *[F.coalesce(F.col(m).cast("double"), F.lit(OUTLOOK_DEFAULTS[m])).alias(m) for m in MEASURES],
        F.coalesce("speed", F.lit(0.0)).alias("speed"),
        F.col("speed").isNotNull().cast("double").alias("speed_known"),
        F.col("high_delay").cast("double").alias("label"),
    )


def fit_delay_risk(rows: DataFrame) -> PipelineModel:
    """Fit on past rows; a route or hour first seen later has no level of its own."""
    indexed, encoded = [f"{c}_index" for c in _CATEGORIES], [f"{c}_vector" for c in _CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=_CATEGORIES, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*encoded, *MEASURES, "speed", "speed_known"], outputCol="features"),
        LogisticRegression(regParam=REGULARISATION, maxIter=100),
    ]).fit(rows)


def score_delay_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``risk`` in [0, 1]: the probability of a high delay."""
    risk = vector_to_array("probability")[1]
    return model.transform(rows).select("hour_ts", "route_id", risk.alias("risk"), "high_delay")
