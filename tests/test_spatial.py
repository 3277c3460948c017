"""Nearest-stop search: hand-made edge cases, and equality with an
exhaustive search on random points, with and without broadcast cells."""

from decimal import Decimal

import numpy as np
import pytest

from citypulse.operators.spatial import nearest_stop

STOPS = "stop_key bigint, stop_id string, stop_name string, latitude decimal(9,6), longitude decimal(9,6), zone string"
PINGS = "id bigint, latitude decimal(9,6), longitude decimal(9,6)"


def _stops(spark, rows):
    return spark.createDataFrame(
        [(i + 1, sid, sid, None if la is None else Decimal(la), None if lo is None else Decimal(lo), "Z")
         for i, (sid, la, lo) in enumerate(rows)], STOPS)


def _pings(spark, rows):
    return spark.createDataFrame([(i, Decimal(la), Decimal(lo)) for i, la, lo in rows], PINGS)


def _result(df):
    return {r["id"]: (r["stop_id"], r["distance_deg2"]) for r in df.collect()}


def test_equidistant_stops_go_to_smallest_id(spark):
    stops = _stops(spark, [("S2", "47.500000", "19.000000"), ("S1", "47.500000", "19.000200"),
                           ("S3", "47.600000", "19.100000")])
    pings = _pings(spark, [(1, "47.500000", "19.000100")])
    assert _result(nearest_stop(pings, stops))[1][0] == "S1"


def test_distant_ping_and_origin_still_get_the_nearest(spark):
    stops = _stops(spark, [("A", "47.400000", "18.950000"), ("B", "47.650000", "19.300000"),
                           ("C", None, "19.000000")])
    pings = _pings(spark, [(1, "0.000000", "0.000000"), (2, "60.000000", "30.000000"),
                           (3, "-45.000000", "-170.000000")])
    got = _result(nearest_stop(pings, stops))
    assert got[1][0] == "A" and got[2][0] == "B" and got[3][0] == "A"
    assert got[1][1] == pytest.approx(47.4 ** 2 + 18.95 ** 2, rel=1e-12)


def test_no_candidate_stops_gives_null(spark):
    stops = _stops(spark, [("C", None, "19.000000")])
    pings = _pings(spark, [(1, "47.500000", "19.000000")])
    assert _result(nearest_stop(pings, stops))[1] == (None, None)


def as_dec(v: int) -> str:
    return f"{v / 1e6:.6f}"


def _brute(pings, stops):
    out = {}
    for pid, la, lo in pings:
        best = None
        for sid, sla, slo in stops:
            d2 = (la - sla) ** 2 + (lo - slo) ** 2
            if best is None or (d2, sid) < best:
                best = (d2, sid)
        out[pid] = best
    return out


@pytest.mark.parametrize(("cell", "coarsen", "broadcast"), [(5_000, 8, True), (5_000, 8, False), (700, 2, True), (90_000, 3, True)])
def test_grid_search_equals_exhaustive_search(spark, cell, coarsen, broadcast):
    rng = np.random.default_rng(7)
    stop_rows = [(f"S{i:04d}", int(rng.integers(47_350_000, 47_650_000)), int(rng.integers(18_900_000, 19_300_000)))
                 for i in range(300)]
    stop_rows += [("S9999", stop_rows[0][1], stop_rows[0][2])]  # a duplicate location: tie on distance
    ping_rows = [(i, int(rng.integers(47_300_000, 47_700_000)), int(rng.integers(18_850_000, 19_350_000)))
                 for i in range(400)]
    ping_rows += [(1000, 0, 0), (1001, 48_500_000, 19_000_000), (1002, stop_rows[0][1], stop_rows[0][2])]
    stops = _stops(spark, [(s, as_dec(a), as_dec(b)) for s, a, b in stop_rows])
    pings = _pings(spark, [(i, as_dec(a), as_dec(b)) for i, a, b in ping_rows])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit if broadcast else "-1")
    try:
        found = nearest_stop(pings, stops, cell=cell, coarsen=coarsen)
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = _result(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert ("BroadcastHashJoin" in plan) == broadcast
    want = _brute(ping_rows, stop_rows)
    for pid, (d2, sid) in want.items():
        assert got[pid][0] == sid, pid
        assert got[pid][1] == pytest.approx(d2 / 1e12, rel=1e-12)


def test_result_does_not_depend_on_partitioning(spark):
    stops = _stops(spark, [("A", "47.400000", "18.950000"), ("B", "47.650000", "19.300000")])
    pings = _pings(spark, [(i, f"47.{400000 + i * 997:06d}", f"19.{i * 1301 % 300000:06d}") for i in range(200)])
    one = _result(nearest_stop(pings.coalesce(1), stops))
    many = _result(nearest_stop(pings.repartition(7), stops))
    assert one == many
