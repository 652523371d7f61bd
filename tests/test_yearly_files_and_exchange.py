"""Yearly reading files, CSV written in parallel, and database tables read in ranges; all rows are made up for the tests."""

import fnmatch
from datetime import datetime

import pytest
from hydrotherm.sources import readers, sinks
from tests.conftest import reading


@pytest.mark.parametrize("first, last", [(1985, 9999), (1985, 2020), (1999, 2000), (2000, 2000), (1, 12), (1990, 1989)])
def test_year_patterns_match_exactly_their_years(first, last):
    patterns = readers.year_pattern(first, last)[1:-1].split(",")
    matched = {y for y in range(1, 10_000) if any(fnmatch.fnmatch(f"{y:04d}", p) for p in patterns)}
    assert matched == set(range(first, last + 1))


def test_only_the_wanted_years_are_opened(spark, tmp_path):
    line = lambda year: f"AA000000001,{year}0101,TAVG,5,,,S,\n"
    for year in (1984, 1985, 2001, 2002):
        (tmp_path / f"{year}.csv").write_text(line(year))
    # Not a compressed file: reading it fails.
    (tmp_path / "1983.csv.gz").write_bytes(b"\x1f\x8b broken")
    years = lambda **kw: sorted(r["year"] for r in readers.read_yearly_files(spark, str(tmp_path), **kw).collect())
    assert years() == [1985, 2001, 2002]
    assert years(min_year=1984, max_year=2001) == [1984, 1985, 2001]
    with pytest.raises(Exception, match="(?i)gz|header|magic"):
        years(min_year=1983)


def test_database_tables_are_read_in_ranges(spark):
    url = "jdbc:derby:memory:ranges;create=true"
    rows = [(i if i % 10 else None, f"name {i}") for i in range(200)]
    sinks.replace_jdbc_table(spark.createDataFrame(rows, "id int, name string"), url, "numbers")
    back = sinks.read_jdbc_table(spark, url, "numbers", split_by="id", parts=5)
    assert back.rdd.getNumPartitions() == 5
    assert sorted(map(str, back.collect())) == sorted(map(str, spark.createDataFrame(rows, "id int, name string").collect()))
    sizes = back.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert min(sizes) > 20
    sinks.replace_jdbc_table(spark.createDataFrame([], "id int, name string"), url, "numbers")
    assert sinks.read_jdbc_table(spark, url, "numbers", split_by="id").collect() == []
