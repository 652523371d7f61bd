"""Session settings and the shared folders jobs write to.

Results, staged tables, model saves and streaming checkpoints live under the
shared folder the cluster names in `spark.checkpoint.dir`, so every executor
sees them and a lost executor never takes stored state with it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session key naming a shared folder when `spark.checkpoint.dir` is unset (local runs, tests).
SHARED_DIR_KEY = "spark.hydrotherm.sharedDir"
# Session key naming where result tables go; defaults to `<shared>/results`.
RESULTS_DIR_KEY = "spark.hydrotherm.resultsDir"
# Session key with a JDBC URL for dashboard result tables.
JDBC_URL_KEY = "spark.hydrotherm.jdbcUrl"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "hydrotherm",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC timestamps."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _get(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if value:
        return value
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder.

    `spark.checkpoint.dir` when the cluster names one, else this library's
    session setting, else a folder inside the session's table warehouse
    (`spark.sql.warehouse.dir`), which every executor can reach.
    """
    value = _get(spark, "spark.checkpoint.dir") or _get(spark, SHARED_DIR_KEY)
    if not value:
        value = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/hydrotherm"
    return value.rstrip("/")


def results_dir(spark: SparkSession) -> str:
    """Folder of published result tables."""
    return (_get(spark, RESULTS_DIR_KEY) or f"{shared_dir(spark)}/results").rstrip("/")


def result_path(spark: SparkSession, name: str) -> str:
    return f"{results_dir(spark)}/{name}"


def folder_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a result of one data folder is kept; a rerun replaces it, another data folder has its own."""
    return f"{result_path(spark, name)}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def run_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's result, so that a later run never replaces what an earlier, still lazy result reads."""
    return f"{result_path(spark, name)}/{unique_name('run')}"


def jdbc_url(spark: SparkSession) -> str | None:
    return _get(spark, JDBC_URL_KEY)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared folder when the session has none yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within a `with` block only."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
