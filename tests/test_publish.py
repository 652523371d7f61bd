"""The dashboard tables: built from shared totals, they equal what the single jobs return."""

import pytest

from hydrotherm.plans import flood_jobs, publish, temperature_jobs
from hydrotherm.plans.common import station_years, valid
from hydrotherm.operators import readings as rd
from hydrotherm.operators import temperature as tp
from tests.conftest import reading

JOBS = {
    "flood_map": flood_jobs.flood_map,
    "causes_by_decade": flood_jobs.causes_by_decade,
    "floods_by_country": flood_jobs.floods_by_country,
    "temperature_change": temperature_jobs.temperature_change,
    "world_temperature_trend": temperature_jobs.world_temperature_trend,
    "warming_ranking": temperature_jobs.warming_ranking,
    "temperature_with_continent": temperature_jobs.temperature_with_continent,
    "temperature_vs_floods": flood_jobs.temperature_vs_floods,
}


def rows(df):
    return sorted(map(str, df.collect()))


def test_dashboard_tables_equal_the_single_jobs_and_a_second_run_replaces_them(spark, data_dir):
    first = {name: rows(table) for name, table in publish.dashboard_tables(spark, data_dir, max_iter=2)}
    assert [*first] == [*JOBS, "flood_model_report"]
    for name, job in JOBS.items():
        assert first[name] == rows(job(spark, data_dir)), name
    again = publish.publish_dashboard_tables(spark, data_dir, max_iter=2)
    assert {r["table"]: r["rows"] for r in again.collect()} == {name: len(r) for name, r in first.items()}


def test_means_from_totals_equal_means_from_readings(spark, inputs):
    folder = inputs(observations=[
        reading("AX000000001", "19900101", 10), reading("AX000000001", "19900102", 15),
        reading("AX000000002", "19900101", None), reading("AX000000003", "19910101", None),
        reading("AX000000003", "19910102", -7),
    ])
    readings = valid(spark, folder)
    totals = rd.station_year_totals(readings)
    means = {(r.station, r.year): r.avg_tenths for r in rd.station_year_means_of(totals).collect()}
    assert means == {("AX000000001", 1990): 12.5, ("AX000000002", 1990): None, ("AX000000003", 1991): -7.0}
    assert rows(rd.station_year_means_of(totals)) == rows(station_years(spark, folder))
    assert {r.year: r.avg_temp for r in tp.flat_year_means_of(totals).collect()} == {1990: pytest.approx(1.3), 1991: pytest.approx(-0.7)}
