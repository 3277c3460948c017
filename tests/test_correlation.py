"""Pearson r and its two-sided p-value."""

import math

import numpy as np
import pytest

from citypulse.operators.correlation import pearson, t_test_p_value


def _t_cdf_tail(t: float, df: int) -> float:
    """Two-sided tail of Student's t by numeric integration of the density."""
    xs = np.linspace(abs(t), abs(t) + 400.0, 400_001)
    c = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2))
    dens = c * (1 + xs ** 2 / df) ** (-(df + 1) / 2)
    return 2 * float(np.trapezoid(dens, xs))


@pytest.mark.parametrize("r,n", [(0.3, 10), (-0.75, 25), (0.05, 200), (0.9, 5)])
def test_p_value_matches_integrated_density(r, n):
    df = n - 2
    t = r * math.sqrt(df / (1 - r * r))
    assert t_test_p_value(r, n) == pytest.approx(_t_cdf_tail(t, df), rel=1e-4, abs=1e-9)


def test_edge_cases():
    assert t_test_p_value(1.0, 10) == 0.0
    assert t_test_p_value(0.5, 2) is None


def test_pearson_groups(spark):
    rows = [("a", float(i), 2.0 * i + (i % 3)) for i in range(12)]
    rows += [("const", 1.0, float(i)) for i in range(5)]
    rows += [("two", 1.0, 2.0), ("two", 2.0, 3.0)]
    rows += [("nulls", None, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r["g"]: r for r in pearson(df, ["g"]).collect()}
    xs = np.array([r[1] for r in rows[:12]])
    ys = np.array([r[2] for r in rows[:12]])
    assert got["a"]["pearson_r"] == pytest.approx(np.corrcoef(xs, ys)[0, 1], rel=1e-12)
    assert got["a"]["n"] == 12
    assert got["const"]["pearson_r"] is None and got["const"]["p_value"] is None
    assert got["two"]["n"] == 2 and got["two"]["pearson_r"] is None
    assert "nulls" not in got


def test_weather_usage_correlation_equals_brute_force(spark):
    import pandas as pd

    import oracle
    from citypulse.plans import transit_sql, weather_sql
    from citypulse.plans.weather_jobs import weather_usage_correlation

    folder = oracle.data_dir("sf0.001")
    got = weather_usage_correlation(spark, folder).toPandas()
    hourly = oracle.duckdb_frame("WITH " + transit_sql._PERF + "SELECT hour_ts AS period_start, route_id, total_trips, "
                                 "unique_vehicles FROM perf", folder)
    daily = oracle.duckdb_frame("SELECT CAST(kpi_date AS TIMESTAMP) AS period_start, route_id, total_trips, unique_vehicles "
                                "FROM (" + transit_sql.ROUTE_PERFORMANCE_DAILY_SQL + ")", folder)
    weather = oracle.duckdb_frame("SELECT grain, period_start, temperature_c, humidity_pct, wind_speed_ms, precipitation_mm "
                                  "FROM (" + weather_sql.USAGE_WEATHER_ALIGNED_SQL + ")", folder)
    expected = []
    for gran, perf, grain in (("hourly", hourly, "hour"), ("daily", daily, "day")):
        w = weather[weather.grain == grain].drop(columns="grain")
        overall = perf.groupby("period_start", as_index=False)[["total_trips", "unique_vehicles"]].sum()
        overall["route_id"] = None
        both = pd.concat([perf, overall]).merge(w, on="period_start")
        for route, g in both.groupby(both.route_id.fillna("__all_routes__")):
            for mx in ("temperature_c", "humidity_pct", "wind_speed_ms", "precipitation_mm"):
                for my in ("total_trips", "unique_vehicles"):
                    pair = g[[mx, my]].astype(float).dropna()
                    if len(pair) == 0:
                        continue
                    x, y = pair[mx].to_numpy(), pair[my].to_numpy()
                    r = None
                    if len(pair) >= 3 and x.std() > 0 and y.std() > 0:
                        r = float(np.corrcoef(x, y)[0, 1])
                    expected.append((gran, None if route == "__all_routes__" else route, mx, my, len(pair), r))
    assert len(got) == len(expected)
    by_key = {(r.window_granularity, r.route_id if isinstance(r.route_id, str) else None, r.metric_x, r.metric_y): r
              for r in got.itertuples()}
    checked = 0
    for gran, route, mx, my, n, r in expected:
        row = by_key[(gran, route, mx, my)]
        assert row.n == n
        if r is None:
            assert pd.isna(row.pearson_r) and pd.isna(row.p_value)
            continue
        assert row.pearson_r == pytest.approx(r, abs=1e-9)
        if checked < 10 and abs(r) < 0.999:
            df = n - 2
            t = r * math.sqrt(df / (1 - r * r))
            assert row.p_value == pytest.approx(_t_cdf_tail(t, df), rel=1e-3, abs=1e-9)
            checked += 1
