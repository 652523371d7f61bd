"""Tables kept between the steps of a job, under the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir, unique_name

_made: set[str] = set()


def save(df: DataFrame, name: str) -> str:
    """Write an intermediate table under the shared folder and return its path.

    A stored table cuts the lineage: executors lost later only repeat what
    comes after it, and every reader sees the same rows.
    """
    path = f"{shared_dir(df.sparkSession)}/steps/{unique_name(name)}"
    df.write.parquet(path)
    _made.add(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` as read back from an intermediate table."""
    return df.sparkSession.read.schema(df.schema).parquet(save(df, name))


def discard(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that `save` wrote in this process."""
    if path in _made:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        _made.discard(path)
