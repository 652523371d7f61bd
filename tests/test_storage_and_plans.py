"""Stored tables (partition replacement, keyed merges, JDBC) and the shape of the physical plans."""

import pytest

from hydrotherm.plans import flood_jobs, model_jobs, quality_jobs, temperature_jobs
from hydrotherm.sources import readers
from hydrotherm.sources.keyed_store import merge_into
from tests.conftest import plan_text, reading


def test_merge_into_replaces_keys_with_nulls_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "keyed")
    base = spark.createDataFrame([(None, 1, "a"), (1.0, 1, "b"), (2.0, 2, "c")], "k double, y int, v string")
    merge_into(base, path, ["k"])
    upd = spark.createDataFrame([(None, 5, "z")], "k double, y int, v string")
    merge_into(upd, path, ["k"])
    got = sorted(merge_into(upd, path, ["k"]).collect(), key=lambda r: (r.k is not None, r.k))
    assert [(r.k, r.y, r.v) for r in got] == [(None, 5, "z"), (1.0, 1, "b"), (2.0, 2, "c")]


def test_quarantine_sides_add_up(spark, odd_dir):
    quarantined = quality_jobs.quarantine_invalid_observations(spark, odd_dir).count()
    clean = quality_jobs.clean_table(spark, quality_jobs.intake_path(spark, odd_dir)).count()
    assert quarantined + clean == readers.read_input(spark, odd_dir, "observations").count()


def test_quarantined_readings_of_two_folders_do_not_mix(spark, inputs):
    # Both dates are made up and malformed.
    first, second = (inputs(observations=[reading("AX000000001", day, 1)]) for day in ("1990", "199x0101"))
    both = [quality_jobs.quarantine_invalid_observations(spark, folder) for folder in (first, second)]
    assert [[r.obs_date for r in rows.collect()] for rows in both] == [["1990"], ["199x0101"]]


@pytest.mark.parametrize(
    "job",
    [
        temperature_jobs.country_year_table,
        temperature_jobs.cell_year_temperature,
        flood_jobs.causes_by_decade_table,
        flood_jobs.temperature_vs_floods_table,
        model_jobs.flood_training_set,
    ],
)
def test_plans_stay_in_the_jvm(spark, data_dir, job):
    plan = plan_text(job(spark, data_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_reading_filters_reach_the_scan(spark, data_dir):
    plan = plan_text(temperature_jobs.station_year_temperature(spark, data_dir))
    assert "EqualTo(element,TAVG)" in plan and "IsNull(qflag)" in plan
    # The plan prints the first part of a long filter list only.
    assert "IsNull(qflag), GreaterThanOrEqua" in plan
    assert "ReadSchema: struct<station:string,obs_date:string,element:string,value:int,qflag:string>" in plan


def test_dimension_joins_broadcast_after_the_aggregate(spark, data_dir):
    plan = plan_text(temperature_jobs.country_year_table(spark, data_dir))
    assert "BroadcastHashJoin" in plan
    assert plan.index("BroadcastHashJoin") < plan.index("partial_avg")


def test_latest_reading_combines_map_side(spark, data_dir):
    from hydrotherm.operators.readings import latest_readings

    plan = plan_text(latest_readings(readers.read_input(spark, data_dir, "observations")))
    assert "partial_min" in plan and plan.count("Exchange hashpartitioning") == 1
