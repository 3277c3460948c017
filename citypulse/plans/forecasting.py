"""Forecast jobs over a folder of landed tables; each takes ``(spark, data_dir)``.

Every training saves its model and route mapping as a new version beside the
earlier ones and points to it. Scoring loads the current version, so a model
trained once serves every nightly run.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import dashboards, delay_risk, forecast, weather
from citypulse.plans.defaults import DEFAULT_TARGET_DATE
from citypulse.plans.store import Store
from citypulse.plans.usage_load import route_dim
from citypulse.plans.kept import history_dates, hourly_performance, kept_folder
from citypulse.plans.weather_jobs import facts as weather_facts
from citypulse.session import new_run_dir, use_utc
from citypulse.sources.tables import read_table

# Dates of the training export, and the first one that retraining only tests on.
EXPORT_START = "2026-03-16"
RETRAIN_TEST_START = "2026-03-23"
# Delay risk is learned before the first of these dates and given up to the second.
RISK_WEEK = ("2026-03-23", "2026-03-30")


def forecast_features(spark: SparkSession, data_dir: str, target_date: str = DEFAULT_TARGET_DATE) -> DataFrame:
    history = dashboards.route_history_profile(hourly_performance(spark, data_dir, history_dates(target_date)), target_date)
    outlook = weather.weather_hour_profile(weather_facts(spark, data_dir), target_date)
    return forecast.forecast_features(history, outlook, route_dim(spark, data_dir), target_date)


def route_code_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route mapping, saved as a table beside the model."""
    store = Store(spark, new_run_dir(spark, "route-codes"))
    store.overwrite("route_mapping", forecast.route_code_mapping(read_table(spark, data_dir, "demand_training")))
    return store.read("route_mapping")


def training_set_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    training = read_table(spark, data_dir, "demand_training")
    return forecast.training_set(training, forecast.route_code_mapping(training))


def save_version(store: Store, model: PipelineModel, mapping: DataFrame, report: DataFrame) -> None:
    """Save a model with its route mapping and quality as the next version, then
    point to it. Earlier versions stay; a run stopped before the last step leaves
    the current one as it was."""
    folder = f"models/{uuid.uuid4().hex}"
    model.write().save(store.path(f"{folder}/forest"))
    store.put(f"{folder}/route_mapping", mapping)
    store.append("current_model", report.select("*", F.lit(folder).alias("folder"), F.current_timestamp().alias("saved_at")))


def current_model(store: Store) -> tuple[PipelineModel, DataFrame] | None:
    """The model saved last and its route mapping, or None without any."""
    versions = store.read("current_model")
    if versions is None:
        return None
    folder = versions.agg(F.max_by("folder", "saved_at")).first()[0]
    return PipelineModel.load(store.path(f"{folder}/forest")), store.read(f"{folder}/route_mapping")


def train_and_save(store: Store, training: DataFrame, seed: int = 42) -> DataFrame:
    """Fit the demand model on the non-holdout rows, save it as the current version,
    and return its report (see :func:`forecast.holdout_report`)."""
    mapping = forecast.route_code_mapping(training).checkpoint(eager=True)
    rows = forecast.training_set(training, mapping).withColumn("held_out", forecast.holdout_flag(seed=seed)).checkpoint(eager=True)
    model = forecast.fit_forest(rows.where(~F.col("held_out")), seed=seed)
    report = forecast.holdout_report(model.transform(rows), "held_out").checkpoint(eager=True)
    save_version(store, model, mapping, report)
    return report


def model_store(spark: SparkSession, data_dir: str) -> Store:
    """Models trained on the landed tables in ``data_dir``, and what they forecast."""
    return Store(spark, f"{kept_folder(spark, data_dir)}/demand", {"fact_route_predictions": "forecast_date"})


def demand_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the exported rows and report the holdout R-squared. The model becomes
    the one that :func:`next_day_forecast` uses."""
    return train_and_save(model_store(spark, data_dir), read_table(spark, data_dir, "demand_training"))


def publish(store: Store, scored: DataFrame) -> None:
    """Upsert predictions on (date, route, hour): trips and version replaced."""
    store.merge("fact_route_predictions", scored, ["forecast_date", "route_id", "hour"],
                ["predicted_trips", "model_version"])


def next_day_forecast(spark: SparkSession, data_dir: str, target_date: str = DEFAULT_TARGET_DATE) -> DataFrame:
    """Score the target date's features with the current model and publish the
    predictions. A model is trained only if none was ever saved."""
    use_utc(spark)
    store = model_store(spark, data_dir)
    if current_model(store) is None:
        train_and_save(store, read_table(spark, data_dir, "demand_training"))
    model, mapping = current_model(store)
    scored = forecast.predict_demand(forecast_features(spark, data_dir, target_date), model, mapping)
    publish(store, scored)
    published = store.read("fact_route_predictions").where(F.col("forecast_date") == F.lit(target_date).cast("date"))
    return published.select(*scored.columns)


def demand_training_export(
    spark: SparkSession, data_dir: str, first_date: str = EXPORT_START, end_date: str = DEFAULT_TARGET_DATE
) -> DataFrame:
    """Training rows of past dates, written as CSV files with a header for the
    trainer and read back from them."""
    use_utc(spark)
    performance = hourly_performance(spark, data_dir)  # gives history and labels
    rows = forecast.labelled_past_features(
        performance, weather_facts(spark, data_dir), route_dim(spark, data_dir), first_date, end_date
    )
    folder = new_run_dir(spark, "demand-export")
    as_it_is = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows.write.options(**as_it_is).csv(folder)
    return spark.read.schema(rows.schema).options(**as_it_is).csv(folder)


def demand_model_retrain(spark: SparkSession, data_dir: str, test_from: str = RETRAIN_TEST_START) -> DataFrame:
    """Train on the exported dates before ``test_from`` and forecast the later
    ones. The model, its route mapping and its R-squared on the later dates are
    saved, and the forecasts come from the saved model."""
    exported = demand_training_export(spark, data_dir)
    store = Store(spark, new_run_dir(spark, "demand-retrain"))
    before = F.col("service_date") < F.lit(test_from).cast("date")
    store.overwrite("route_mapping", forecast.route_code_mapping(exported.where(before)))
    rows = forecast.encode_routes(exported, store.read("route_mapping"))
    model = forecast.fit_forest(rows.where(before), "total_trips", "predicted_trips", ["service_date", "route_id", "hour"])
    model.write().save(store.path("trips_model"))
    scored = PipelineModel.load(store.path("trips_model")).transform(rows.where(~before)).select(
        "service_date", "route_id", "hour", "unique_vehicles", "predicted_trips", F.col("total_trips").alias("actual_trips")
    )
    store.overwrite("test_forecasts", scored)
    scored = store.read("test_forecasts")
    store.append("model_quality", forecast.r2(scored, "actual_trips", "predicted_trips"))
    return scored


def delay_risk_forecast(spark: SparkSession, data_dir: str, week: tuple[str, str] = RISK_WEEK) -> DataFrame:
    """Risk of a high delay for every route-hour of ``week``, from a classifier
    fit on the hours before it and saved."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "delay-risk"))
    start, end = (F.lit(d).cast("timestamp") for d in week)
    earlier_pings = read_table(spark, data_dir, "vehicle_pings").where(F.col("recorded_at") < start)
    rows = store.overwrite("risk_rows", delay_risk.delay_risk_rows(
        hourly_performance(spark, data_dir), weather_facts(spark, data_dir), dashboards.speed_by_route_hour(earlier_pings)
    ))
    delay_risk.fit_delay_risk(rows.where(F.col("hour_ts") < start)).write().save(store.path("risk_model"))
    later = rows.where((F.col("hour_ts") >= start) & (F.col("hour_ts") < end))
    return delay_risk.score_delay_risk(PipelineModel.load(store.path("risk_model")), later)


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return forecast.predicted_vs_actual(read_table(spark, data_dir, "forecast_history"), hourly_performance(spark, data_dir))


def accuracy_by_route_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.accuracy_by_route_type(predicted_vs_actual(spark, data_dir), route_dim(spark, data_dir))


def accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.accuracy_trend(predicted_vs_actual(spark, data_dir))


def route_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.route_forecasts(read_table(spark, data_dir, "forecast_history"))
