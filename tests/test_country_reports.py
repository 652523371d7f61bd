"""Reports that bring readings, floods and country lists together, on small rows made up for the tests."""

import pytest

from hydrotherm.plans import flood_jobs, quality_jobs, temperature_jobs
from tests.conftest import flood, reading

COUNTRY_LINES = ["AX Aland", "BX Borduria", "CX Cloud Isle"]
COUNTRY_DIM = [
    ("Aland", "AA", "AAA", "EU", True),
    ("Borduria", "BB", "BBB", "NA", True),
    ("Cloud Isle", "CC", "CCC", "AS", False),
]


@pytest.fixture
def folder(inputs):
    observations = [
        reading("AX000000001", "19850601", 100), reading("AX000000001", "20190601", 130),
        reading("BX000000001", "19850601", 50), reading("BX000000001", "20190601", 120),
        reading("CX000000001", "19850601", 90), reading("ZZ000000001", "19850601", 10),
        reading("ZZ000000001", "19850602", 10), reading("ZZ000000002", "19850601", 0),
        reading("YY000000001", "19850601", 0, qflag="X"),
    ]
    floods = [
        flood(1, "Aland ", "1985-02-01", 1.5, 2.5, "Heavy rain and snowmelt", 2.0),
        flood(2, "Aland", "1985-07-01", cause="heavy rain"),
        flood(3, "Aland", "2019-01-01", cause="dam break"),
        flood(4, "Nowhere", "2001-01-01", cause="heavy rain"),
        flood(5, None, "2001-01-01", cause=None),
    ]
    stations = [f"{'AX000000001':<11} {'10.5':>8} {'20.5':>9}", f"{'BX000000001':<11} {'':>8} {'':>9}"]
    return inputs(
        observations=observations, floods=floods, station_lines=stations,
        country_lines=COUNTRY_LINES, country_dim=COUNTRY_DIM,
    )


def found(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


def test_floods_by_cause_decade_and_place(spark, folder):
    causes = found(flood_jobs.cause_counts_by_country(spark, folder), "country", "cause", "n")
    assert {c for c in causes if c[0] == "Aland"} == {
        ("Aland", "heavy rain", 2), ("Aland", "snowmelt", 1), ("Aland", "dam break", 1),
    }
    decades = flood_jobs.floods_by_country_decade(spark, folder).collect()
    assert sorted(r.n for r in decades if r.country == "Aland") == [1, 2]
    assert sum(r.n for r in decades) == 5
    points = found(flood_jobs.flood_map(spark, folder), "lat", "lon", "severity", "country")
    assert (1.5, 2.5, 2.0, "Aland") in points


def test_temperature_beside_floods(spark, folder):
    # 1985: (100 + 50 + 90 + 10 + 10 + 0) / 6 tenths; 2019: (130 + 120) / 2; no reading in 2001.
    years = found(flood_jobs.temperature_vs_floods(spark, folder), "year", "avg_temp", "flood_count")
    assert years == {(1985, 4.3, 2), (2019, 12.5, 1)}
    change = found(flood_jobs.warming_vs_floods_by_country(spark, folder), "country", "diff", "n_floods")
    assert change == {("Aland", 3.0, 3), ("Borduria", 7.0, 0)}
    top = temperature_jobs.top_warming_countries(spark, folder, k=1).collect()
    assert [(r["rank"], r["country"]) for r in top] == [(1, "Borduria")]


def test_stations_and_names_without_a_match(spark, folder):
    prefixes = found(quality_jobs.unknown_station_prefixes(spark, folder), "country_code", "n_stations", "n_readings")
    assert prefixes == {("ZZ", 2, 3)}
    lost = found(quality_jobs.stations_without_location(spark, folder), "station", "reason", "n_readings")
    assert lost == {
        ("BX000000001", "no_coordinates", 2), ("CX000000001", "unlisted", 1),
        ("ZZ000000001", "unlisted", 2), ("ZZ000000002", "unlisted", 1),
    }
    names = found(temperature_jobs.unresolved_country_names(spark, folder), "source", "country", "reason", "n")
    assert names == {("temperature", "Cloud Isle", "not_un_member", 1), ("floods", "Nowhere", "unknown", 1)}
