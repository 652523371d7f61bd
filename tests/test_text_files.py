"""CSV files: header columns by name, numbers that cannot be read, and null beside empty text; one-class training sets."""

import pytest

from hydrotherm.operators.model import class_counts
from hydrotherm.sources.readers import read_flood_archive
from hydrotherm.sources.sinks import read_typed_csv, write_single_csv
from pyspark.errors import PySparkException

ARCHIVE = '''severity,Extra,ID,GlideNumber,Country,OtherCountry,LONG,lat,Area,Began,Ended,Validation,Dead,Displaced,MainCause
1.5,x,7,," Chad, ""north"" ","",12.5,abc,3,2001-01-01,unknown,News,4,,"two
lines"
'''


def test_flood_archive_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "floods.csv").write_text(ARCHIVE)
    row = read_flood_archive(spark, str(tmp_path / "floods.csv")).collect()
    assert [tuple(r) for r in row] == [
        (7, None, ' Chad, "north" ', "", 12.5, None, 3.0, "2001-01-01", "unknown", "News", 4, None, "two\nlines", 1.5)
    ]


def test_flood_archive_names_missing_columns(spark, tmp_path):
    (tmp_path / "floods.csv").write_text("ID,Country\n1,Chad\n")
    with pytest.raises(ValueError, match="GlideNumber"):
        read_flood_archive(spark, str(tmp_path / "floods.csv"))


def test_empty_and_null_names_survive_a_csv(spark, tmp_path):
    df = spark.createDataFrame([("", 1), (None, 2), (" a ", 3)], "name string, n int")
    write_single_csv(df, str(tmp_path / "names"))
    back = read_typed_csv(spark, str(tmp_path / "names"), df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == [("", 1), (None, 2), (" a ", 3)]


def test_one_class_has_no_ratio_however_it_is_read(spark):
    for action in (lambda df: df.count(), lambda df: df.select("positives").collect()):
        with pytest.raises(PySparkException, match="both labels"):
            action(class_counts(spark.createDataFrame([(1,)], "label int")))
