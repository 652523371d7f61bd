"""Rain, flood burden, anomalies, spellings and nearest stations, on small rows made up for the tests."""

import math
import random
from datetime import date, datetime

import pytest
from hydrotherm.operators.nearest import SCALES, nearest
from hydrotherm.operators.rainfall import readings_on
from hydrotherm.plans import flood_jobs, temperature_jobs
from hydrotherm.sources.schemas import OBSERVATIONS
from tests.conftest import flood, plan_text, reading


def station(name, lat, lon):
    return f"{name:0<11} {lat:>8} {lon:>9}"


def rain(name, day, value, loaded=1, **flags):
    return reading(f"{name:0<11}", day, value, element="PRCP", loaded=datetime(2001, 1, loaded), **flags)


@pytest.fixture
def wet_folder(inputs):
    observations = [
        rain("AX1", "20000301", 10), rain("AX1", "20000301", 10), rain("AX1", "20000301", 40, loaded=2),
        rain("AX1", "20000302", 0), rain("AX2", "20000302", 30), rain("AX2", "20000303", -9999),
        rain("AX2", "20000304", 99, qflag="X"), rain("AX3", "20000301", 7), rain("AX1", "2000-3-1", 5),
        rain("AX1", "19840229", 8),
    ]
    floods = [
        flood(1, "A", "2000-03-02", 10.2, 20.4), flood(1, "A", "2000-03-02", 10.2, 20.4),
        flood(2, "A", "2000/03/09", 9.5, 20.0), flood(3, "A", "2000-03-10", 10.0, 20.0),
        flood(4, "A", "2000-02-30", 10.0, 20.0), flood(5, "A", "2000-03-02", None, 20.0),
        flood(6, "A", "1984-03-01", 10.0, 20.0),
    ]
    lines = [station("AX1", "10.0", "20.0"), station("AX2", "10.4", "19.6"), station("AX3", "", "")]
    return inputs(observations=observations, floods=floods, station_lines=lines)


def test_yearly_rain_counts_each_day_once(spark, wet_folder):
    rows = {(r.cell_lat, r.cell_lon, r.year): r for r in temperature_jobs.cell_year_precipitation(spark, wet_folder).collect()}
    assert set(rows) == {(10.0, 20.0, 2000), (None, None, 2000)}
    cell = rows[10.0, 20.0, 2000]
    # AX1: 40 + 0 + 5 (its odd date still names the year); AX2: 30.
    assert (cell.total_tenths, cell.daily_tenths, cell.n_stations) == (37.5, (45 / 3 + 30) / 2, 2)


def test_rain_before_floods(spark, wet_folder):
    rows = {r.flood_id: tuple(r)[1:] for r in flood_jobs.flood_antecedent_rainfall(spark, wet_folder).collect()}
    assert rows == {
        1: (date(2000, 3, 2), 2, 55.0, 40.0),  # 40 on the first, (0 + 30) / 2 on the second
        2: (date(2000, 3, 9), 1, 15.0, 15.0),
        3: (date(2000, 3, 10), 0, None, None),
        6: (date(1984, 3, 1), 1, 8.0, 8.0),
    }


def test_burden_counts_overlapping_floods_once(spark, inputs):
    def lasting(flood_id, country, began, ended, dead=None, displaced=None):
        row = list(flood(flood_id, country, began))
        row[8:12] = [ended, None, dead, displaced]
        return tuple(row)

    folder = inputs(floods=[
        lasting(1, " A", "2000-12-30", "2001-01-02", 5, 10), lasting(1, " A", "2000-12-30", "2001-01-02", 5, 10),
        lasting(2, "A", "2000/12/31", "2000-12-31", None, 1), lasting(3, "A", "2002-05-01", "2002-04-01", 2),
        lasting(4, None, "2000-02-29", "unknown"), lasting(5, "A", "unknown", "2000-01-01", 100),
    ])
    rows = {tuple(r) for r in flood_jobs.flood_burden_by_country_year(spark, folder).collect()}
    assert rows == {("A", 2000, 2, 2, 5, 11), ("A", 2001, 0, 2, 0, 0), ("A", 2002, 1, 1, 2, 0), (None, 2000, 1, 1, 0, 0)}


def test_anomalies_ignore_the_level_of_a_station(spark, inputs):
    def folder(shift):
        observations = [
            reading("AX1", "19950115", 10 + shift), reading("AX1", "20050115", 30 + shift), reading("AX1", "20050715", 200 + shift),
            reading("AX2", "20050115", 500), reading("AX3", "19850115", 7), reading("AX1", "20050230", 900), reading("AX1", "20050116", -9999),
        ]
        return inputs(observations=observations, country_lines=["AX Aland"])

    for shift in (0, 123):
        rows = {tuple(r) for r in temperature_jobs.country_temperature_anomalies(spark, folder(shift)).collect()}
        # January's normal is 20 (+ shift): 1995 is 10 below; in 2005 January is 10 above and July as usual.
        assert rows == {("AX", "Aland", 1995, -1.0, 1), ("AX", "Aland", 2005, 0.25, 2)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_place_equals_brute_force(spark):
    draw = random.Random(3)
    spot = lambda: (math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180))
    dense = [(51 + draw.random() / 50, 7 + draw.random() / 50) for _ in range(200)]
    places = [(f"P{i:03}", 2000, *p, float(i)) for i, p in enumerate([spot() for _ in range(60)] + dense)]
    places += [("Q2", 2001, 10.0, 179.9, 1.0), ("Q1", 2001, 10.0, 179.9, 2.0), ("Q0", 2001, 10.0, 170.0, 3.0)]
    points = [(i, 2000, *spot()) for i in range(150)] + [(900, 2000, 90.0, 0.0), (901, 2000, -90.0, 180.0)]
    points += [(902, 2001, 10.0, -179.9), (903, 2001, -10.0, 0.0), (904, 1984, 0.0, 0.0)]

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 3)

    want = {}
    for i, year, lat, lon in points:
        near = [(km(lat, lon, p[2], p[3]), p[0]) for p in places if p[1] == year]
        if near:
            want[i] = min(near)
    rows = nearest(
        spark.createDataFrame(points, "id int, year int, lat double, lon double"),
        spark.createDataFrame(places, "name string, year int, lat double, lon double, value double"),
        key="id", by="year", name="name", value="value",
    ).collect()
    assert {r.id: r.name for r in rows} == {i: name for i, (_, name) in want.items()}
    assert all(abs(r.distance_km - want[r.id][0]) < 0.0011 for r in rows)
    assert want[902][1] == "Q1"


def test_search_for_the_nearest_place_only_joins_cubes_within_reach(spark):
    points = spark.createDataFrame([(1, 2000, 5.0, 6.0)], "id int, year int, lat double, lon double")
    places = spark.createDataFrame([("P", 2000, 5.0, 7.0, 1.0)], "name string, year int, lat double, lon double, value double")
    joins = [line for line in plan_text(nearest(points, places, key="id", by="year", name="name", value="value")).splitlines() if "Join" in line]
    assert sum("reach" in line for line in joins) == len(SCALES)


def test_readings_look_up_cells_and_days_not_stations(spark):
    observations = spark.createDataFrame([reading("AX1", "20000101", 10, "PRCP"), reading("AX1", "20000102", 20, "PRCP"), reading("BX1", "20000101", 30, "PRCP")], OBSERVATIONS)
    stations = spark.createDataFrame([("AX1", 1.2, 2.0), ("AX2", 1.0, 2.0), ("BX1", 9.0, 9.0)], "station string, lat double, lon double")
    days = spark.createDataFrame([(1.0, 2.0, date(2000, 1, 1))], "cell_lat double, cell_lon double, day date")
    found = readings_on(observations, days, stations)
    assert [(r.station, r.value) for r in found.collect()] == [("AX1", 10)]
    semi = [line for line in plan_text(found).splitlines() if "LeftSemi" in line]
    assert semi and all("cell_lat" in line and "station" not in line for line in semi)
