"""Spells, breaks, trends, rare rain, revisions and flood events against plain counting; all readings and floods are made up for the tests."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from statistics import mean, median

import pytest

from hydrotherm.operators import trends
from hydrotherm.plans import common, flood_jobs, weather_jobs
from tests.conftest import flood, plan_text, reading


def day_text(day):
    return day.strftime("%Y%m%d")


def plain_spells(values, is_in, min_days=3):
    """(first, last, days, greatest value) of runs of consecutive days, by walking over every day."""
    found, day = [], min(values)
    while day <= max(values):
        last = day
        while last in values and is_in(values[last]):
            last += timedelta(1)
        if (last - day).days >= min_days:
            run = [values[day + timedelta(i)] for i in range((last - day).days)]
            found.append((day, last - timedelta(1), len(run), max(run)))
        day = last + timedelta(1) if last == day else last
    return found


def test_spells_equal_a_walk_over_all_days(spark, inputs):
    rng, rows, want = random.Random(4), [], []
    for station in ("AA000000001", "AB000000002", "AC000000003"):
        for element, kind in (("TMAX", "heat"), ("PRCP", "dry")):
            start = date(1999, 11, 20)
            high = lambda i: 300 + (i // 6 % 7 == 0) * 50 + rng.randrange(3)
            days = {start + timedelta(i): high(i) if kind == "heat" else rng.choice([0, 0, 5, 9, 10, 80]) for i in range(400) if rng.random() > 0.03}
            rows += [reading(station, day_text(d), v, element) for d, v in days.items()]
            lower = lambda v: sum(x < v for x in days.values())
            inside = (lambda v: 10 * lower(v) >= 9 * len(days)) if kind == "heat" else (lambda v: 0 <= v < 10)
            want += [(station, kind, *s) for s in plain_spells(days, inside)]
    folder = inputs(observations=rows + rows[:50])
    assert any(w[1] == "heat" for w in want)
    assert sorted(map(tuple, weather_jobs.weather_spells(spark, folder).collect())) == sorted(want)


def test_spells_end_at_gaps_and_withdrawn_readings_but_not_at_year_ends(spark, inputs):
    dry = [reading("AA000000001", d, 0, "PRCP") for d in ("19991230", "19991231", "20000101", "20000103", "20000104", "20000105", "20000106")]
    later = [reading("AA000000001", "20000105", 0, "PRCP", qflag="X", loaded=datetime(2001, 1, 1)), reading("AA000000001", "2000010", 0, "PRCP")]
    same = [reading("AA000000001", f"200005{d:02d}", 250, "TMAX") for d in range(1, 20)]
    found = weather_jobs.weather_spells(spark, inputs(observations=dry + later + same)).collect()
    assert [tuple(r) for r in found] == [("AA000000001", "dry", date(1999, 12, 30), date(2000, 1, 1), 3, 0)]
    assert weather_jobs.weather_spells(spark, inputs()).collect() == []


def test_daily_weather_puts_elements_side_by_side(spark, inputs):
    rows = [
        reading("AA000000001", "20000101", 100, "TMAX"), reading("AA000000001", "20000101", 0, "TMIN"), reading("AA000000001", "20000101", 12, "SNWD"),
        reading("AA000000001", "20000102", 55, "TAVG"), reading("AA000000001", "20000102", 100, "TMAX"), reading("AA000000001", "20000103", 7, "PRCP"),
        reading("AA000000001", "20000104", -9999, "PRCP"), reading("AA000000001", "20000105", 7, "WIND"), reading("AA000000001", "19841231", 7, "PRCP"),
    ]
    found = sorted(map(tuple, weather_jobs.station_daily_weather(spark, inputs(observations=rows + rows)).collect()))
    assert found == [
        ("AA000000001", date(2000, 1, 1), None, 10.0, 0.0, None, None, 12, 5.0),
        ("AA000000001", date(2000, 1, 2), 5.5, 10.0, None, None, None, None, 5.5),
        ("AA000000001", date(2000, 1, 3), None, None, None, 0.7, None, None, None),
    ]


def test_daily_weather_takes_the_current_version_of_each_element(spark, inputs):
    rng, rows = random.Random(5), []
    for _ in range(1500):
        day, element, value = f"200001{rng.randrange(1, 13):02d}", rng.choice(["TAVG", "TMAX", "TMIN", "PRCP", "SNOW", "SNWD"]), rng.choice([None, -9999, 0, 7, 31])
        rows.append(reading(f"AA00000000{rng.randrange(9)}", day, value, element, rng.choice([None, None, "", "X"]), datetime(2001, 1, rng.randrange(1, 5)), rng.choice([None, "B"])))
    newest = {}
    for station, day, element, value, _, qflag, _, _, loaded in rows:
        # Of equally late versions the greatest value counts, then one without a flag.
        rank = (loaded, value is not None, value or 0, qflag is None)
        newest[station, day, element] = max(newest.get((station, day, element), rank), rank)
    want = defaultdict(dict)
    for (station, day, element), (_, has_value, value, unflagged) in newest.items():
        if has_value and value != -9999 and unflagged:
            want[station, datetime.strptime(day, "%Y%m%d").date()][element.lower()] = value if element.startswith("SN") else value / 10
    found = weather_jobs.station_daily_weather(spark, inputs(observations=rows + rows[:99])).drop("mean_temp").collect()
    assert len(found) == len(want) < 108
    assert {(r.station, r.date): {k: v for k, v in r.asDict().items() if v is not None and k not in ("station", "date")} for r in found} == want


def test_daily_weather_shuffles_each_day_once(spark, inputs):
    plan = plan_text(weather_jobs.station_daily_weather(spark, inputs()))
    assert plan.count("Exchange") == 1 and "partial_min" in plan
    assert not any(unused in plan for unused in ("mflag", "sflag", "obs_time"))


def test_breaks_equal_trying_every_split(spark):
    rng = random.Random(6)
    series = {f"S{n}": [(1990 + 2 * i, rng.gauss(0, 3) + (20 if i >= n and n > 12 else 0)) for i in range(n + 6)] for n in (3, 4, 9, 13, 15)}
    rows = [(s, y, v) for s, values in series.items() for y, v in values]
    found = {r[0]: tuple(r[1:]) for r in trends.likeliest_break(spark.createDataFrame(rows, "station string, year int, value double")).collect()}
    want = {}
    for station, values in series.items():
        x = [v for _, v in values]
        left = lambda part: sum((v - mean(part)) ** 2 for v in part)
        splits = [(left(x[:k]) + left(x[k:]), k) for k in range(5, len(x) - 4)]
        if splits:
            k = min(splits)[1]
            want[station] = (len(x), values[k][0], pytest.approx((mean(x[k:]) - mean(x[:k])) / 10, abs=2e-6))
    assert found == want and "S3" not in found


def test_a_change_shared_by_all_stations_is_no_break(spark, inputs):
    rows = []
    for number in range(4):
        for year in range(1991, 2011):
            moved = 30 if number == 2 and year >= 2003 else 0
            rows += [reading(f"AA00000000{number}", f"{year}0{month}01", number * 10 + month + moved + (50 if year >= 1998 else 0)) for month in (1, 7)]
    found = {r["station"][-1]: (r["n_years"], r["break_year"], r["shift"]) for r in weather_jobs.station_temperature_breaks(spark, inputs(observations=rows)).collect()}
    assert found["2"] == (20, 2003, 3.0) and found["0"] == (20, 2003, -1.0)


def test_warming_trend_equals_all_pairs(spark):
    rng, rows, want = random.Random(3), [], {}
    for cell in range(6):
        years = sorted(rng.sample(range(1985, 2020), 9 + cell))
        values = [(y, float(rng.choice([100, 101, 101, 102, 103]) + (cell % 3) * (y - 1985) // 4)) for y in years]
        rows += [(float(cell), 1.0, y, t) for y, t in values]
        pairs = list(combinations(values, 2))
        score = sum((b > a) - (b < a) for (_, a), (_, b) in pairs)
        weight = lambda t: t * (t - 1) * (2 * t + 5)
        temps = [t for _, t in values]
        spread = math.sqrt((weight(len(values)) - sum(weight(temps.count(t)) for t in set(temps))) / 18)
        if len(values) >= 10:
            want[float(cell)] = (len(values), pytest.approx(median((b - a) / (y - x) for (x, a), (y, b) in pairs), abs=1e-6), score, pytest.approx((score - (score > 0) + (score < 0)) / spread))
    rows += [(None, 1.0, y, 1.0) for y in range(1985, 2000)] + [(9.0, 1.0, y, None) for y in range(1985, 2000)] + [(8.0, 1.0, y, 5.0) for y in range(1985, 1997)]
    want[8.0] = (12, 0.0, 0, 0.0)
    found = trends.warming_trend(spark.createDataFrame(rows, "cell_lat double, cell_lon double, year int, avg_tenths double")).collect()
    assert {r[0]: tuple(r[2:]) for r in found} == want


def test_return_levels_recover_a_known_distribution(spark):
    rng = random.Random(1)
    draw = lambda: 40 - 8 * math.log(-math.log(rng.random()))
    rows = [(1.0, 1.0, date(1000 + y, 5, 1), 10 * draw()) for y in range(3000)] + [(2.0, 1.0, date(2000 + y, 5, 1), 70.1) for y in range(10)] + [(3.0, 1.0, date(2000, 5, 1), 1.0)]
    found = {r[0]: r for r in trends.rain_return_levels(spark.createDataFrame(rows, "cell_lat double, cell_lon double, day date, rain double")).collect()}
    for period, level in ((10, found[1.0]["rain_10y_mm"]), (50, found[1.0]["rain_50y_mm"])):
        assert level == pytest.approx(40 - 8 * math.log(-math.log(1 - 1 / period)), rel=0.03)
    assert tuple(found[2.0][2:]) == (10, 7.01, 7.01) and 3.0 not in found


def test_revisions_equal_the_latest_rows_known_at_each_year_end(spark, inputs):
    rng, rows = random.Random(2), []
    for _ in range(300):
        year = rng.randint(1999, 2002)
        loaded = datetime(year + rng.choice([0, 0, 0, 1, 3]), rng.randint(1, 12), rng.randint(1, 28))
        value = rng.choice([None, -9999, *range(50)])
        rows.append(reading(f"AA00000000{rng.randrange(4)}", f"{year}010{rng.randint(1, 6)}", value, qflag=rng.choice([None, None, None, "X"]), loaded=loaded))
    want = {}
    for as_of in range(1999, 2006):
        best = {}
        for r in rows:
            if r[8].year <= as_of:
                rank = (r[8], r[3] is not None, r[3] or 0, r[5] is None)
                if r[:2] not in best or rank > best[r[:2]][0]:
                    best[r[:2]] = (rank, r)
        groups = defaultdict(list)
        for _, r in best.values():
            if r[5] is None and r[3] not in (None, -9999):
                groups[int(r[1][:4])].append(r[3])
        want |= {(year, as_of): (len(v), pytest.approx(mean(v) / 10)) for year, v in groups.items()}
    last = max(r[8].year for r in rows)
    found = weather_jobs.yearly_temperature_revisions(spark, inputs(observations=rows)).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == {k: v for k, v in want.items() if k[1] <= last}


def kilometres(a, b):
    lat, lon = (math.radians(a[i] - b[i]) for i in (0, 1))
    h = math.sin(lat / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(lon / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_flood_events_equal_comparing_all_pairs(spark, inputs):
    rng, places = random.Random(8), [(0.0, 0.0), (45.3, 179.9), (89.9, 10.0), (-89.95, -100.0), (30.0, -60.0)]
    rows = []
    for i in range(220):
        lat, lon = rng.choice(places)
        lat, lon = max(-90.0, min(90.0, lat + rng.uniform(-0.8, 0.8))), (lon + rng.uniform(-0.8, 0.8) + 180) % 360 - 180
        rows.append(flood(i, began=str(date(2000, 2, 25) + timedelta(rng.randrange(25))), lat=lat, lon=lon))
    rows += [rows[5], flood(500, began="2000/03/01", lat=rows[7][5], lon=rows[7][4]), flood(501, began="unknown", lat=0.0, lon=0.0), flood(502, began="2000-03-01"), flood(503, began="2000-03-01", lat=95.0, lon=0.0)]
    records = {r[0]: ((r[5], r[4]), r[7]) for r in rows}
    root = {k: k for k in records}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    placed = {k: (at, date.fromisoformat(began.replace("/", "-"))) for k, (at, began) in records.items() if k not in (501, 502, 503)}
    for a, b in combinations(placed, 2):
        if abs((placed[a][1] - placed[b][1]).days) <= 3 and round(kilometres(placed[a][0], placed[b][0]), 3) <= 50:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    events = [find(k) for k in records]
    found = flood_jobs.flood_events(spark, inputs(floods=rows)).collect()
    assert sorted(map(tuple, found)) == sorted((k, find(k), events.count(find(k))) for k in records)
    assert 10 < len(set(events)) < 200


def test_results_of_two_folders_do_not_mix(spark, inputs):
    one, two = (inputs(observations=[reading("AA000000001", "20000101", v)]) for v in (10, 20))
    from hydrotherm.plans import temperature_jobs

    first, second = temperature_jobs.staged_observations(spark, one), temperature_jobs.staged_observations(spark, two)
    assert [df.first()["value"] for df in (first, second)] == [10, 20]
    assert common.valid(spark, one).count() == 1
