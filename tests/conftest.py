import contextlib
import io
import os
import tempfile
from datetime import datetime

import pytest

from hydrotherm.session import SHARED_DIR_KEY, build_session
from hydrotherm.sources.schemas import INPUT_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "hydrotherm-tests", master="local[8]", conf={"spark.sql.shuffle.partitions": "8"}
    )
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.conf.set(SHARED_DIR_KEY, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The smallest folder of the shared test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def reading(station, day, value, element="TAVG", qflag=None, loaded=None, mflag=None, sflag=None, obs_time=None):
    loaded = loaded or datetime(int(day[:4]) if day[:4].isdigit() else 2000, 1, 1)
    return (station, day, element, value, mflag, qflag, sflag, obs_time, loaded)


def flood(flood_id, country=None, began=None, lat=None, lon=None, cause=None, severity=1.0):
    return (flood_id, None, country, None, lon, lat, None, began, None, None, None, None, cause, severity)


@pytest.fixture
def inputs(spark):
    """Write a folder of small input tables made up for one test; unspecified tables are empty."""

    def write(**tables):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for name, schema in INPUT_SCHEMAS.items():
            rows = tables.get(name, [])
            if name in ("station_lines", "country_lines"):
                rows = [(r,) for r in rows]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def plan_text(df) -> str:
    """The physical plan as `explain()` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
