"""Landing readers and small helpers: raw weather files, the CSV training
export, plain timetable CSV, unit conversion, calendar joins and the
route-hour grid. Rows written here are made up for the tests, except where
a landed table is round-tripped."""

import datetime as dt
import os
import zipfile

from pyspark.sql import functions as F

import helpers as h
import oracle
from citypulse.functions import convert_speed
from citypulse.operators import dimensions
from citypulse.operators.tables import recent_rows
from citypulse.plans.weather_jobs import weather_file_load
from citypulse.session import one_file_per_task
from citypulse.sources.gtfs import gtfs_archive_scan, gtfs_file_scan
from citypulse.sources.tables import read_table
from citypulse.sources.training import training_csv_scan


def test_listed_weather_files_are_staged_once_and_unchanged(spark, store, tmp_path):
    texts = {"a": ' {"x":\r\n1}\n', "b": '{"cut', "c": ""}  # made-up responses
    folder = tmp_path / "files"
    folder.mkdir()
    for name, text in texts.items():
        (folder / f"{name}.json").write_bytes(text.encode())
    sizes = {**{k: len(v) for k, v in texts.items()}, "late": 9}
    inventory = spark.createDataFrame(
        [(f"{k}.json", k, h.LOAD1, n) for k, n in sizes.items()], "file_name string, id string, received_at timestamp, bytes long")
    for _ in range(2):
        staged = weather_file_load(store, str(folder), inventory)
        assert {r["id"]: r["payload"] for r in staged.collect()} == texts and staged.count() == 3
    (folder / "late.json").write_text('{"x": 22}')
    assert weather_file_load(store, str(folder), inventory).count() == 4


def test_every_archive_has_its_own_task(spark, tmp_path):
    for i in range(12):
        with zipfile.ZipFile(tmp_path / f"{i}.zip", "w") as zf:
            zf.writestr("routes.txt", f"route_id\n{i}\n")
    with one_file_per_task(spark):
        rows = gtfs_archive_scan(spark, str(tmp_path / "*.zip")).select("route_id", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == 12 and len({r["task"] for r in rows}) == 12


def test_training_export_round_trips_through_csv(spark, tmp_path):
    table = read_table(spark, oracle.data_dir("sf0.001"), "demand_training")
    table.write.option("header", True).option("escape", '"').csv(str(tmp_path / "export"))
    back = training_csv_scan(spark, str(tmp_path / "export"))
    assert back.columns == table.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)


def test_timetable_csv_keeps_empty_and_missing_fields_apart(spark, tmp_path):
    folder = tmp_path / "20260227T020000.000000"
    folder.mkdir()
    (folder / "notes.txt").write_text("not a timetable")
    (folder / "routes.txt").write_text('route_id,agency_id,route_short_name,route_long_name,route_type\n'
                    '"1","A1","1","",3\n'
                    '"2",,"2","Say ""hi""\nLine",0\n', encoding="utf-8")
    rows = {r["route_id"]: r for r in gtfs_file_scan(spark, str(tmp_path)).collect()}
    assert rows["1"]["route_long_name"] == "" and rows["2"]["agency_id"] is None
    assert rows["2"]["route_long_name"] == 'Say "hi"\nLine' and rows["1"]["route_color"] is None
    assert len(rows) == 2 and {(r["file_name"], r["loaded_at"], r["stop_id"]) for r in rows.values()} == {("routes.txt", h.LOAD1, None)}


def test_speed_conversion(spark):
    df = spark.createDataFrame([("8.50",), ("0.01",), (None,)], "v string").select(F.col("v").cast("decimal(5,2)").alias("v"))
    kmh = [r[0] for r in df.select(convert_speed(F.col("v"), "m/s", "km/h")).collect()]
    assert [None if x is None else str(x) for x in kmh] == ["30.60", "0.04", None]
    back = df.select(convert_speed(convert_speed(F.col("v"), "m/s", "km/h"), "km/h", "m/s")).collect()
    assert str(back[0][0]) == "8.50"


def test_calendar_joins_and_route_hour_grid(spark):
    cal = dimensions.dim_time(None, "2026-03-02 12:00:00", days_back=0, days_forward=1, spark=spark)
    pings = h.pings(spark, [h.ping(1, "V1", "NVT_1", "2026-03-02 13:20:00"), h.ping(2, "V1", "NVT_1", "2026-04-02 13:20:00")])
    keyed = dimensions.attach_time_key(pings, cal).collect()
    assert [r["id"] for r in keyed] == [1]
    days = dimensions.attach_day_key(spark.createDataFrame([(keyed[0]["time_key"],)], "time_key bigint"), cal).collect()
    assert days == []   # the spine starts at noon, so the date has no hour-0 row
    full = dimensions.dim_time(None, "2026-03-02 00:00:00", days_back=0, days_forward=1, spark=spark)
    day = dimensions.attach_day_key(spark.createDataFrame([(keyed[0]["time_key"],)], "time_key bigint"), full).first()
    assert day["day_key"] == keyed[0]["time_key"] - 13
    grid = dimensions.route_hour_grid(dimensions.dim_route(h.routes(spark)), "2026-03-30")
    assert grid.count() == 48 and grid.where(F.col("route_id") == "UNKNOWN").count() == 0
    assert {r["day_of_week"] for r in grid.collect()} == {1}


def test_recent_rows_bound_is_strict(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 28),), (dt.datetime(2026, 3, 28, 0, 0, 1),), (dt.datetime(2026, 4, 5),)], "t timestamp")
    assert [r[0] for r in recent_rows(df, "t", 2, "2026-03-30 00:00:00").orderBy("t").collect()] == [
        dt.datetime(2026, 3, 28, 0, 0, 1), dt.datetime(2026, 4, 5)]
    assert os.environ["TEST_DATA_DIR"]
