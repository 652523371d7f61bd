"""Tables that merges keep current, in partitions that Spark overwrites.

A merge reads only the partitions it touches, writes their new rows to a waiting table
beside the stored one, and then lets Spark overwrite those partitions from it. If it stops
before the waiting table is complete, nothing has changed; if it stops later, the next merge
first finishes it. Repeating a merge therefore always gives the same table. One merge at a
time may change a table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from .sinks import replace_partitions, replace_table

BUCKET = "_bucket"


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def stored_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The stored rows; a table that no merge has written yet is empty."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if _exists(spark, path) else empty


def of_years(rows: DataFrame, touched: DataFrame, part: str = "year") -> DataFrame:
    """Rows of the years, or values of another column `part`, that occur in `touched`, so that only their partitions are read."""
    # At most as many values as the table has partitions.
    found = [r[0] for r in touched.select(part).distinct().collect()]
    touches = F.col(part).isin([v for v in found if v is not None])
    return rows.where(touches | F.col(part).isNull() if None in found else touches)


def _finish(spark: SparkSession, path: str, schema: StructType, part: str) -> None:
    """Overwrite partitions with the rows that wait for them, then leave an empty waiting table."""
    waiting = f"{path}-merge"
    if not _exists(spark, f"{waiting}/_SUCCESS"):
        return
    rows = spark.read.schema(schema).parquet(waiting)
    if rows.select(part).head(1):
        replace_partitions(rows.repartition(part), path, [part])
        replace_table(spark.createDataFrame([], schema), waiting)


def _replaced(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The new rows, and the old ones whose keys are not among them."""
    same = reduce(lambda a, b: a & b, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys])
    return old.alias("old").join(new.select(*keys).distinct().alias("new"), same, "left_anti").unionByName(new)


def merge_into(
    updates: DataFrame, path: str, keys: list[str], by: str | None = None, buckets: int = 16,
    combine: Callable[[DataFrame, DataFrame, list[str]], DataFrame] = _replaced,
) -> DataFrame:
    """Merge `updates` into the table at `path`, creating it if needed, and return the stored table.

    Every stored row whose `keys` (NULL equal to NULL) occur in `updates` is
    replaced by the update rows; other rows stay. The table is partitioned by
    the key column `by`, or by a hash of all keys into `buckets`; every merge
    into a table must name the same keys and partitions. To do other than
    replace rows, `combine` makes all rows of the touched partitions from their
    stored rows, the updates and `keys`.
    """
    spark, part = updates.sparkSession, by or BUCKET
    new = updates if by else updates.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast(IntegerType()))
    _finish(spark, path, new.schema, part)
    new = new.persist()
    try:
        old = of_years(stored_table(spark, path, new.schema), new, part)
        replace_table(combine(old, new, keys), f"{path}-merge")
    finally:
        new.unpersist()
    _finish(spark, path, new.schema, part)
    return stored_table(spark, path, updates.schema)
