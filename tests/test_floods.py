"""Flood cleaning, cause lists and counts on small rows made up for each test."""

import pytest

from hydrotherm.functions import normalize_causes
from hydrotherm.plans import flood_jobs
from tests.conftest import flood

NBSP = "\u00a0"

# Flood causes, countries and aliases in this file are made up for the tests.
CAUSE_CASES = [
    (None, None),
    ("", [""]),
    (" Heavy  Rains ", ["heavy rain"]),
    ("Rain and Snowmelt", ["rain", "snowmelt"]),
    ("Rain, snowmelt", ["rain, snowmelt"]),
    ("Tropical Storm Ana and rain", ["tropical storms"]),
    ("Tropical Cyclone Bo", ["tropical cyclons"]),
    ("tropical cyclone and tropical storm", ["tropical storms"]),
    ("Landslide", ["l", "slide"]),
    ("rain and rain", ["rain", "rain"]),
    ("rain and", ["rain", ""]),
    ("rain" + NBSP, ["rain"]),
    ("a   b", ["a  b"]),
]


def test_normalize_causes_golden_cases(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CAUSE_CASES)], "i int, c string")
    got = {r.i: r.causes for r in df.select("i", normalize_causes("c").alias("causes")).collect()}
    for i, (_, expected) in enumerate(CAUSE_CASES):
        assert got[i] == expected, CAUSE_CASES[i]


def test_whole_word_separator_is_a_parameter(spark):
    df = spark.createDataFrame([("Landslide and rain",)], "c string")
    (row,) = df.select(normalize_causes("c", r"\band\b").alias("x")).collect()
    assert row.x == ["landslide", "rain"]


def test_country_cleaning_and_aliases(spark, inputs):
    folder = inputs(
        floods=[
            flood(1, " USA ", "1990-01-01"),
            flood(2, "USA" + NBSP, "1990-01-01"),
            flood(3, "usa", "1990-01-01"),
            flood(4, "USA " + NBSP, "1990-01-01"),
            flood(5, None, None),
            flood(6, "UK", "2001-01-01"),
        ],
        country_aliases=[("USA", "United States"), ("UK", "USA")],
    )
    rows = {r.flood_id: r for r in flood_jobs.clean_floods(spark, folder).collect()}
    assert [rows[i].country for i in (1, 2, 3, 4)] == ["United States", "United States", "usa", "USA "]
    assert rows[5].country is None and rows[5].decade is None
    assert rows[6].country == "USA"  # a canonical value that is itself an alias is not replaced again
    assert rows[1].decade == "1990s"


def test_decade_filter_and_country_counts(spark, inputs):
    folder = inputs(
        floods=[flood(i, "A", f"{y}-05-01", cause="rain") for i, y in enumerate([1989, 1990, 2019, 2020])]
    )
    by_decade = flood_jobs.causes_by_decade(spark, folder).collect()
    assert {(r.decade, r.cause, r.n) for r in by_decade} == {("1990s", "rain", 1), ("2010s", "rain", 1)}
    (row,) = flood_jobs.floods_by_country(spark, folder).collect()
    assert (row.country, row.n) == ("A", 4)


def test_frequent_threshold_is_strict(spark, inputs):
    rows = [flood(i, "A", "1995-01-01", cause="rain") for i in range(50)]
    rows += [flood(100 + i, "A", "1996-01-01", cause="snow") for i in range(51)]
    folder = inputs(floods=rows)
    got = flood_jobs.frequent_causes_by_decade(spark, folder).collect()
    assert [(r.cause, r.n) for r in got] == [("snow", 51)]


def test_top_countries_rank_ties_and_null_last(spark, inputs):
    rows = [flood(i, c, "2000-01-01") for i, c in enumerate(["B", "A", None, "C", "C"])]
    folder = inputs(floods=rows)
    got = flood_jobs.top_flood_countries(spark, folder, k=3).collect()
    assert [(r.rank, r.country, r.n) for r in got] == [(1, "C", 2), (2, "A", 1), (3, "B", 1)]


def test_floods_per_year_reads_four_characters(spark, inputs):
    folder = inputs(floods=[flood(1, began="2003/05/01"), flood(2, began="unknown"), flood(3, began=None)])
    got = {r.year: r.n for r in flood_jobs.floods_per_year(spark, folder).collect()}
    assert got == {2003: 1, None: 2}


def test_severity_density_rounds_half_away_from_zero(spark, inputs):
    folder = inputs(floods=[flood(1, lat=2.5, lon=-2.5, severity=2.0), flood(2, lat=-0.4, lon=0.4, severity=None),
                            flood(3, lat=None, lon=1.0)])
    got = {(r.cell_lat, r.cell_lon): (r.severity_total, r.n) for r in flood_jobs.flood_severity_density(spark, folder).collect()}
    assert got == {(3.0, -3.0): (2.0, 1), (0.0, 0.0): (None, 1)}


def test_alias_usage_counts_zero_and_self_mapping(spark, inputs):
    folder = inputs(floods=[flood(1, " Thiland"), flood(2, "Thiland")],
                    country_aliases=[("Thiland", "Thiland"), ("Inda", "India")])
    got = {r.alias: r.n for r in flood_jobs.alias_usage_report(spark, folder).collect()}
    assert got == {"Thiland": 2, "Inda": 0}


def test_flood_validation_lists_sorted_issues(spark, inputs):
    folder = inputs(floods=[flood(1, "A", "2000-01-01", 1.0, 1.0), flood(1, "A", "2000-01-01", 1.0, 1.0),
                            flood(2, " " + NBSP, "n.d.", 95.0, None, severity=None),
                            flood(3, "B", "2001-01-01", 10.0, 10.0)])
    got = {r.flood_id: (r.issues, r.n_rows) for r in flood_jobs.flood_record_validation(spark, folder).collect()}
    assert got == {
        1: (["repeated"], 2),
        2: (["bad_began", "bad_coordinates", "no_coordinates", "null_country", "null_severity"], 1),
    }


def test_archive_upsert_replaces_and_is_idempotent(spark, inputs, tmp_path):
    aliases = spark.createDataFrame([("UK", "United Kingdom")], "alias string, canonical string")
    path = str(tmp_path / "archive")
    first = inputs(floods=[flood(1, "UK", "1999-01-01"), flood(2, "B", "2000-01-01")])
    second = inputs(floods=[flood(2, "C", "2001-01-01"), flood(3, "D", "2002-01-01")])
    def read(folder):
        return spark.read.parquet(f"{folder}/floods.parquet")

    flood_jobs.merge_flood_batch(spark, read(first), aliases, path)
    flood_jobs.merge_flood_batch(spark, read(second), aliases, path)
    out = flood_jobs.merge_flood_batch(spark, read(second), aliases, path)
    got = {r.flood_id: (r.country, r.decade) for r in out.collect()}
    assert got == {1: ("United Kingdom", "1990s"), 2: ("C", "2000s"), 3: ("D", "2000s")}


@pytest.mark.parametrize("x,y,r,slope,intercept,r2", [([10, 11, 12], [1, 3, 2], 0.5, 0.5, -3.5, 0.25)])
def test_correlation_and_trend(spark, x, y, r, slope, intercept, r2):
    from hydrotherm.operators import stats

    df = spark.createDataFrame([(2000 + i, float(a), b) for i, (a, b) in enumerate(zip(x, y))],
                               "year int, avg_temp double, flood_count bigint")
    (c,) = stats.correlation(df).collect()
    assert c.n_years == 3 and c.r == pytest.approx(r)
    fit = stats.ols_trend(df).collect()
    assert all(f.slope == pytest.approx(slope) and f.intercept == pytest.approx(intercept)
               and f.r2 == pytest.approx(r2) for f in fit)
    assert fit[0].fitted == pytest.approx(intercept + slope * fit[0].avg_temp)


def test_constant_columns_give_null_not_errors(spark):
    from hydrotherm.operators import stats

    const_x = spark.createDataFrame([(1, 5.0, 1), (2, 5.0, 3)], "year int, avg_temp double, flood_count bigint")
    assert stats.correlation(const_x).collect()[0].r is None
    assert all(r.slope is None and r.r2 is None and r.fitted is None for r in stats.ols_trend(const_x).collect())
    const_y = spark.createDataFrame([(1, 4.0, 2), (2, 5.0, 2)], "year int, avg_temp double, flood_count bigint")
    assert all(r.r2 == 1.0 and r.slope == 0.0 for r in stats.ols_trend(const_y).collect())
    one = spark.createDataFrame([(1, 4.0, 2)], "year int, avg_temp double, flood_count bigint")
    assert stats.correlation(one).collect()[0].r is None
