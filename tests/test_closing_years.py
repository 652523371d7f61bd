"""Streams over made-up readings and floods: stored means and counts, years that close, and empty results."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from hydrotherm.plans import quality_jobs
from hydrotherm.sources.keyed_store import stored_table
from hydrotherm.sources.schemas import FLOODS, OBSERVATIONS
from hydrotherm.streaming import jobs
from tests.conftest import flood, reading

STATION = "AX000000001"


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_lateness_does_not_depend_on_batches(spark, tmp_path, files_per_batch):
    landing = str(tmp_path / "landing")
    arrivals = [
        [reading(STATION, "20000301", 10, loaded=datetime(2000, 3, 2)), reading(STATION, "20010101", 50, loaded=datetime(2001, 1, 5))],
        [reading(STATION, "20001231", 30, loaded=datetime(2001, 1, 30)), reading(STATION, "20000302", 999, loaded=datetime(2001, 3, 1))],
        [reading(STATION, "20000401", 20, loaded=datetime(2000, 4, 2)), reading(STATION, "20000501", None, loaded=datetime(2000, 5, 2))],
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, OBSERVATIONS).coalesce(1).write.mode("append").parquet(landing)
    store = str(tmp_path / "years")
    jobs.closing_year_stream(spark, landing, store, str(tmp_path / "checkpoint"), files_per_batch=files_per_batch).awaitTermination()
    # 2001 is still open: nothing has arrived after January 2002.
    assert [tuple(r) for r in jobs.closed_station_years(spark, store).collect()] == [(STATION, 2000, 20.0, 4, 1)]
    assert spark.read.parquet(f"{store}/late").select("value").collect()[0][0] == 999


def test_clean_input_leaves_an_empty_quarantine(spark, inputs, tmp_path):
    folder = inputs(observations=[reading(STATION, "20000101", 10)])
    assert quality_jobs.quarantine_invalid_observations(spark, folder).count() == 0
    landing = f"{folder}/observations.parquet"
    jobs.ingest_stream(spark, landing, str(tmp_path / "intake"), str(tmp_path / "checkpoint")).awaitTermination()
    assert jobs.ingested(spark, str(tmp_path / "intake"), "quarantined").count() == 0
    assert jobs.ingested(spark, str(tmp_path / "intake"), "clean").count() == 1


def test_intake_keeps_times_as_one_number_and_judges_dates(spark, inputs, tmp_path):
    # Made up for the test.
    dates = ["20000229", "20010229", "20000101\n", "2000-1-1", " 0000101", "20001301", "00000101"]
    folder = inputs(observations=[reading(STATION, d, 10, loaded=datetime(2002, 1, 1)) for d in dates])
    jobs.ingest_stream(spark, f"{folder}/observations.parquet", str(tmp_path / "intake"), str(tmp_path / "checkpoint")).awaitTermination()
    bad = jobs.ingested(spark, str(tmp_path / "intake"), "quarantined")
    assert {r.obs_date for r in bad.where("reason = 'bad_date'").collect()} == set(dates[1:-1])
    files = list((tmp_path / "intake").rglob("*.parquet"))
    assert files and all(pq.ParquetFile(f).schema.column(8).physical_type == "INT64" for f in files)


def land(spark, folder, batches, schema):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_country_years_follow_the_stream(spark, tmp_path):
    countries = spark.createDataFrame([("AX", "Aland"), ("BX", "Borduria")], "country_code string, country string")
    landing, stations, store, checkpoint = (str(tmp_path / n) for n in ("landing", "stations", "countries", "checkpoint"))
    run = lambda: jobs.country_year_stream(spark, landing, countries, stations, store, checkpoint, files_per_batch=1).awaitTermination()
    rows = lambda: {tuple(r) for r in stored_table(spark, store, jobs.COUNTRY_YEARS).select("country_code", "year", "avg_temp").collect()}
    land(spark, landing, [[reading("AX1", "20000101", 10), reading("AX1", "20000102", 30)], [reading("BX1", "20000101", 5), reading("ZX1", "20000101", 5)]], OBSERVATIONS)
    run()
    assert rows() == {("AX", 2000, 2.0), ("BX", 2000, 0.5)}
    # A second station, and a late reading of the first: (40 + 60) / 2 tenths.
    land(spark, landing, [[reading("AX2", "20000101", 60)], [reading("AX1", "20000103", 80)]], OBSERVATIONS)
    run()
    assert rows() == {("AX", 2000, 5.0), ("BX", 2000, 0.5)}


def test_flood_counts_follow_the_stream(spark, tmp_path):
    landing, store, checkpoint = (str(tmp_path / n) for n in ("landing", "store", "checkpoint"))
    run = lambda: jobs.flood_year_stream(spark, landing, store, checkpoint, files_per_batch=1).awaitTermination()
    land(spark, landing, [[flood(1, "A", "2000-05-01"), flood(2, "A", "2001/01/01")], [flood(3, "A", "2000-01-01"), flood(4, "A", "unknown")]], FLOODS)
    run()
    assert {tuple(r) for r in stored_table(spark, store, jobs.FLOOD_YEARS).collect()} == {(2000, 2), (2001, 1), (None, 1)}
    land(spark, landing, [[flood(5, "A", None), flood(1, "A", "2000-05-01")]], FLOODS)
    run()
    assert {tuple(r) for r in stored_table(spark, store, jobs.FLOOD_YEARS).collect()} == {(2000, 3), (2001, 1), (None, 2)}


def test_many_small_files_make_one_micro_batch(spark, tmp_path):
    countries = spark.createDataFrame([("AX", "Aland")], "country_code string, country string")
    landing, path = str(tmp_path / "landing"), lambda name: str(tmp_path / name)
    land(spark, landing, [[reading("AX1", f"2000010{day}", 10 * day)] for day in range(1, 6)], OBSERVATIONS)
    streams = [
        jobs.ingest_stream(spark, landing, path("intake"), path("c1")),
        jobs.station_year_stream(spark, landing, path("s2"), path("c2")),
        jobs.country_year_stream(spark, landing, countries, path("s3"), path("t3"), path("c3")),
    ]
    for stream in streams:
        stream.awaitTermination()
        assert [p["numInputRows"] for p in stream.recentProgress if p["numInputRows"]] == [5]
    assert [tuple(r) for r in stored_table(spark, path("s2"), jobs.STATION_YEARS).collect()] == [("AX1", 2000, 30.0)]
    assert [r["avg_temp"] for r in stored_table(spark, path("t3"), jobs.COUNTRY_YEARS).collect()] == [3.0]


def test_station_years_hold_no_state_and_count_a_replayed_batch_once(spark, tmp_path):
    landing, store, checkpoint = (str(tmp_path / n) for n in ("landing", "store", "checkpoint"))

    def run(progress):
        stream = jobs.station_year_stream(spark, landing, store, progress, files_per_batch=1)
        stream.awaitTermination()
        assert all(not p["stateOperators"] for p in stream.recentProgress)
        return {tuple(r) for r in stored_table(spark, store, jobs.STATION_YEARS).collect()}

    land(spark, landing, [[reading("AX1", "20000101", 10), reading("AX2", "20010101", None)], [reading("AX1", "20000102", 40)]], OBSERVATIONS)
    want = {("AX1", 2000, 25.0), ("AX2", 2001, None)}
    assert run(checkpoint) == want
    # As after a stop between the merge and the note that the second batch is done.
    for name in ("1", ".1.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    assert run(checkpoint) == want
    # A stream that starts over replaces what the first one added up.
    assert run(str(tmp_path / "anew")) == want
