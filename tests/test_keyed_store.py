"""Keyed stores: merges that stop midway, partitions that stay untouched, and no pile of old files."""

import os

import pytest

from hydrotherm.sources import keyed_store
from hydrotherm.sources.keyed_store import merge_into, stored_table

SCHEMA = "k int, y int, v string"


def rows(spark, path):
    return sorted(map(tuple, stored_table(spark, path, SCHEMA).collect()))


@pytest.mark.parametrize("stop_at", ["replace_table", "replace_partitions"])
def test_stopped_merge_can_be_repeated_or_followed_by_another(spark, tmp_path, monkeypatch, stop_at):
    path = str(tmp_path / "store")
    base = [(i, 2000, "old") for i in range(50)]
    merge_into(spark.createDataFrame(base, SCHEMA), path, ["k"], buckets=2)
    update = spark.createDataFrame([(7, 2000, "new")], SCHEMA)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(keyed_store, stop_at, stop)
        with pytest.raises(KeyboardInterrupt):
            merge_into(update, path, ["k"], buckets=2)
    assert rows(spark, path) == base
    merge_into(spark.createDataFrame([(8, 2000, "next")], SCHEMA), path, ["k"], buckets=2)
    # Rows that were complete when the merge stopped still arrive.
    finished = {7: "new", 8: "next"} if stop_at == "replace_partitions" else {8: "next"}
    assert rows(spark, path) == [(k, y, finished.get(k, v)) for k, y, v in base]
    merge_into(update, path, ["k"], buckets=2)
    assert rows(spark, path) == [(k, y, {7: "new", 8: "next"}.get(k, v)) for k, y, v in base]


def test_merge_of_one_year_keeps_the_files_of_others(spark, tmp_path):
    path = str(tmp_path / "store")
    base = spark.createDataFrame([(k, y, "old") for k in range(5) for y in (2000, 2001, None)], SCHEMA)
    merge_into(base, path, ["k", "y"], by="y")
    files = lambda year: set(stored_table(spark, path, SCHEMA).where(f"y <=> {year}").select("_metadata.file_path").distinct().toPandas()["file_path"])
    before, changed = files(2000), files(2001)
    merge_into(spark.createDataFrame([(1, 2001, "new"), (2, None, "new")], SCHEMA), path, ["k", "y"], by="y")
    assert files(2000) == before and files(2001).isdisjoint(changed)
    stored = [tuple(r) for r in stored_table(spark, path, SCHEMA).where("v = 'new'").collect()]
    assert set(stored) == {(1, 2001, "new"), (2, None, "new")} and stored_table(spark, path, SCHEMA).count() == 15


def test_repeated_merges_leave_no_growing_set_of_files(spark, tmp_path):
    path = str(tmp_path / "store")
    for i in range(5):
        merge_into(spark.createDataFrame([(1, 2000, str(i))], SCHEMA), path, ["k"], buckets=1)
    assert rows(spark, path) == [(1, 2000, "4")]
    files = [f for _, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet")]
    assert len(files) <= 3


def test_empty_store_gives_no_rows(spark, tmp_path):
    merge_into(spark.createDataFrame([], SCHEMA), str(tmp_path / "a"), ["k"])
    assert rows(spark, str(tmp_path / "a")) == rows(spark, str(tmp_path / "b")) == []
