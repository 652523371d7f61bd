"""Temperature levels, geography and rounding on small rows made up for each test."""

from datetime import datetime

import pytest

from hydrotherm.plans import quality_jobs, temperature_jobs
from tests.conftest import reading

# Country lines, names and codes below are made up for these tests.
COUNTRY_LINES = ["AX Aland", "BX Borduria  ", "CX Borduria"]
COUNTRY_DIM = [
    ("aland", "AA", "AAA", "EU", True),
    ("Borduria", "BB", "BBB", "NA", True),
    ("Cordia", "CC", "CCC", "AS", False),
]


def test_mean_of_means_keeps_every_rounding_level(spark, inputs):
    folder = inputs(
        observations=[
            reading("AX000000001", "19900101", 100),
            reading("AX000000001", "19900102", 200),
            reading("AX000000002", "19900101", 300),
            reading("BX000000001", "19900101", 0),
        ],
        country_lines=COUNTRY_LINES,
    )
    cy = {r.country_code: r.avg_temp for r in temperature_jobs.country_year_temperature(spark, folder).collect()}
    assert cy == {"AX": 22.5, "BX": 0.0}
    (world,) = temperature_jobs.world_temperature_trend(spark, folder).collect()
    assert world.avg_temp == 11.25
    (flat,) = temperature_jobs.observation_year_temperature(spark, folder).collect()
    assert flat.avg_temp == 15.0


def test_validity_filter(spark, inputs):
    folder = inputs(observations=[
        reading("AX000000001", "19850101", 100),
        reading("AX000000001", "19850103", 999, qflag="X"),
        reading("AX000000002", "19850101", 12, element="PRCP"),
        reading("AX000000002", "19850101", 12, element="tavg"),
        reading("AX000000002", "19840101", 12),
        reading("AX000000002", "19XX0101", 12),
    ])
    rows = temperature_jobs.staged_observations(spark, folder).collect()
    assert [(r.station, r.value, r.year) for r in rows] == [("AX000000001", 100, 1985)]


def test_change_is_taken_before_rounding(spark):
    from hydrotherm.operators import temperature as tp

    names = spark.createDataFrame([("Aland", 1985, 10.004), ("Aland", 2019, 10.016), ("Solo", 1985, 3.0)],
                                  "country string, year int, avg_temp double")
    (row,) = tp.temperature_change(names).collect()
    assert (row.base_temp, row.target_temp, row.diff) == (10.0, 10.02, 0.01)


def test_ranking_codes_and_membership(spark, inputs):
    obs = []
    for station, base, target in [("AX000000001", 100, 150), ("BX000000001", 50, 120), ("CX000000001", 70, 140)]:
        obs += [reading(station, "19850601", base), reading(station, "20190601", target)]
    folder = inputs(observations=obs, country_lines=COUNTRY_LINES, country_dim=COUNTRY_DIM)
    ranking = temperature_jobs.warming_ranking(spark, folder).collect()
    assert [(r.rank, r.country, r.diff, r.iso3, r.continent) for r in ranking] == [
        (1, "Borduria", 7.0, "BBB", "NA"),
        (2, "Aland", 5.0, "AAA", "EU"),
    ]
    tagged = temperature_jobs.temperature_with_continent(spark, folder).collect()
    assert {(r.country_code, r.iso2) for r in tagged} == {("AX", "AA"), ("BX", "BB"), ("CX", "BB")}
    codes = {r.country: r.iso3 for r in temperature_jobs.resolve_country_codes(spark, folder).collect()}
    assert codes == {"Aland": "AAA", "Borduria": "BBB"}
    (n,) = temperature_jobs.distinct_country_count(spark, folder).collect()
    assert n.n == 2
    continents = {r.continent: r.continent_name for r in temperature_jobs.continent_list(spark, folder).collect()}
    assert continents == {"EU": "Europe", "NA": "North America"}
    picked = temperature_jobs.temperature_for_continents(spark, folder, ["Europe"]).collect()
    assert {r.country for r in picked} == {"Aland"}
    assert temperature_jobs.temperature_for_continents(spark, folder, []).count() == 0


def test_missing_year_drops_the_country(spark, inputs):
    folder = inputs(observations=[reading("AX000000001", "19850601", 100)],
                    country_lines=COUNTRY_LINES, country_dim=COUNTRY_DIM)
    assert temperature_jobs.temperature_change(spark, folder).count() == 0


def test_single_csv_round_trip_keeps_awkward_names(spark, inputs):
    lines = ['AX Name, with "quotes"', "BX Trailing\u00a0", "CX Ümlaut"]
    folder = inputs(observations=[reading(f"{c}X000000001", "19900101", 10) for c in "ABC"],
                    country_lines=lines)
    panel = temperature_jobs.country_years_round_trip(spark, folder)
    assert sorted(r.country for r in panel.collect()) == sorted(line[3:] for line in lines)
    assert len(panel.inputFiles()) == 1


def test_latest_reading_tie_breaks(spark, inputs):
    t1, t2 = datetime(2001, 1, 5), datetime(2001, 1, 9)
    folder = inputs(observations=[
        reading("AX000000001", "20010101", 5, loaded=t1),
        reading("AX000000001", "20010101", 7, loaded=t2, qflag="X"),
        reading("AX000000001", "20010101", 7, loaded=t2, qflag=None, mflag="B"),
        reading("AX000000001", "20010101", None, loaded=t2),
        reading("AX000000001", "20010101", 7, loaded=t2, qflag=None, mflag="A"),
        reading("AX000000001", "20010101", 7, loaded=t2, qflag=None, mflag="A"),
    ])
    (row,) = quality_jobs.latest_observations(spark, folder).collect()
    assert (row.value, row.qflag, row.mflag, row.loaded_at) == (7, None, "A", t2)


def test_quality_reports(spark, inputs):
    folder = inputs(observations=[
        reading("AX000000001", "20010230", 5),
        reading("AX000000001", "2001023", None),
        reading("AX000000001", "20010101", -9999, qflag="Q"),
        reading("AX000000001", "20010101", -9999, qflag="Q"),
        reading("ZZ000000001", "20010102", 4, loaded=datetime(2001, 3, 1)),
    ])
    q = {(r.year, r.element): r for r in quality_jobs.observation_quality_report(spark, folder).collect()}
    r = q[(2001, "TAVG")]
    assert (r.n_rows, r.flagged, r.null_value, r.missing_marker, r.bad_date) == (5, 2, 1, 2, 2)
    reasons = sorted(x.reason for x in quality_jobs.quarantine_invalid_observations(spark, folder).collect())
    assert reasons == ["bad_date", "bad_date", "missing_marker", "missing_marker"]
    dup = quality_jobs.duplicate_observation_report(spark, folder).collect()
    assert [(d.n_rows, d.n_values, d.exact_repeats) for d in dup] == [(2, 1, 1)]
    late = {x.year: x for x in quality_jobs.late_observations_report(spark, folder).collect()}
    assert late[2001].n_late == 1 and late[2001].max_delay_days == 58


@pytest.mark.parametrize("value,digits,expected", [(1.005, 2, 1.01), (-0.4, 0, 0.0), (2.5, 0, 3.0), (-2.5, 0, -3.0)])
def test_round_half_away_from_zero(spark, value, digits, expected):
    from hydrotherm.functions import round_half_up

    (row,) = spark.createDataFrame([(value,)], "v double").select(round_half_up("v", digits).alias("r")).collect()
    assert row.r == expected
