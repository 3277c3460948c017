"""The exported training set for the demand model, as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the export, in file order; total_trips stays text because
# values of 1,000 or more may carry thousands separators.
TRAINING_SCHEMA = (
    "row_no bigint, service_date date, route_id string, hour int, day_of_week int, is_weekend int, "
    "is_holiday int, month int, unique_vehicles double, avg_delay_seconds double, temperature_c double, "
    "humidity_pct double, wind_speed_ms double, precipitation_mm double, total_trips string"
)


def training_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV export (with header) under an explicit schema; no
    inference pass over the data. A quoted empty label stays '' (an
    unreadable label) while an unquoted empty field is NULL (a missing one):
    the null marker is set to a character that never occurs."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .schema(TRAINING_SCHEMA)
        .csv(path)
    )
