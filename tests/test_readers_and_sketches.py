"""Readers of the published file formats, and the accuracy of the approximate aggregates."""

import json
import math

from pyspark.sql import functions as F

from hydrotherm.plans import temperature_jobs
from hydrotherm.sources import readers
from tests.conftest import reading


def test_headerless_csv_readings_round_trip(spark, tmp_path):
    rows = [reading("AX000000001", "19850101", 100, mflag="H", sflag="S"),
            reading("AX000000001", "19850103", 999, qflag="X"),
            reading("AX000000002", "19850101", 12, element="PRCP", obs_time="0700")]
    df = spark.createDataFrame(rows, readers.INPUT_SCHEMAS["observations"])
    path = str(tmp_path / "1985.csv")
    df.write.csv(path, header=False)
    back = readers.read_observation_files(spark, path, fmt="csv")
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    kept = readers.observations_since(back, 1985, 1985).count()
    assert kept == 3 and readers.observations_since(back, 1986).count() == 0


def test_fixed_width_lines(spark, tmp_path):
    path = tmp_path / "stations.txt"
    path.write_text("AX000000001  49.2500 -123.1000   70.0    NORTH FIELD\n"
                    "AX000000001  49.2500 -123.1000   70.0    NORTH FIELD\n"
                    "BX000000003                                  HARBOUR\n"
                    "CX000000004  12.5\n")
    stations = readers.parse_stations(readers.read_text_lines(spark, str(path)))
    got = sorted((r.station, r.lat, r.lon) for r in stations.collect())
    assert got == [("AX000000001", 49.25, -123.1), ("BX000000003", None, None), ("CX000000004", 12.5, None)]
    countries = spark.createDataFrame([("AX Upper Examplia  ",), ("BX",)], "line string")
    assert [tuple(r) for r in readers.parse_countries(countries).collect()] == [("AX", "Upper Examplia"), ("BX", "")]


def test_alias_json_object(spark, tmp_path):
    mapping = {"U.S.A.": "United States", "Thiland": "Thiland", "Cote d'Ivoire": "Côte d'Ivoire"}
    path = tmp_path / "aliases.json"
    path.write_text(json.dumps(mapping, ensure_ascii=False), encoding="utf-8")
    got = {r.alias: r.canonical for r in readers.read_aliases_json(spark, str(path)).collect()}
    assert got == mapping


def test_station_estimates_within_five_percent(spark, odd_dir):
    exact = {(r.country_code, r.year): r.n_stations
             for r in temperature_jobs.country_year_station_counts(spark, odd_dir).collect()}
    approx = {(r.country_code, r.year): r.est_stations
              for r in temperature_jobs.approx_country_year_station_counts(spark, odd_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] and approx[k] >= 1 for k in exact)


def test_quantile_ranks_within_one_percent(spark, odd_dir):
    from hydrotherm.plans import common

    valid = common.valid(spark, odd_dir).where(F.col("value").isNotNull())
    values = {}
    for r in valid.select(F.substring("station", 1, 2).alias("c"), "year", "value").collect():
        values.setdefault((r.c, r.year), []).append(r.value)
    got = temperature_jobs.country_year_temperature_quantiles(spark, odd_dir).collect()
    assert len(got) == len(values)
    for r in got:
        ordered = sorted(values[(r.country_code, r.year)])
        n = len(ordered)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = ordered.index(v) + 1
            hi = n - ordered[::-1].index(v)
            assert lo - slack <= target <= hi + slack
