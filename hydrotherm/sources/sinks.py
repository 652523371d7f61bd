"""Sinks: result tables, single-file CSV, JDBC tables and partition replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as a Parquet table, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the result table at `path` and return it as read back from storage."""
    replace_table(df, path)
    return df.sparkSession.read.parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Writers leave a null unquoted and quote an empty text. Readers keep the two apart only
# when the null marker is not the empty text itself.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\\N"}


def write_single_csv(df: DataFrame, path: str) -> None:
    """Replace `path` with exactly one header CSV data file.

    `repartition(1)` rather than `coalesce(1)`: the upstream aggregate stays
    parallel and only its small result is gathered into one writer task.
    """
    df.repartition(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Keeps line breaks, quotes and backslashes inside a text, and times to the microsecond.
EXACT_CSV_OPTIONS = {"quote": '"', "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_csv(df: DataFrame, path: str, least_files: int = 2) -> None:
    """Replace `path` with CSV files that each start with a header, written in parallel, one per partition.

    Rows are dealt anew only if `df` has fewer than `least_files` partitions.
    """
    if df.rdd.getNumPartitions() < least_files:
        df = df.repartition(least_files)
    df.write.mode("overwrite").options(**CSV_OPTIONS, **EXACT_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what `write_csv` wrote, with fixed types; a line that does not fit them is an error."""
    options = {**CSV_READ_OPTIONS, **EXACT_CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}
    return spark.read.schema(schema).options(**options).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header CSV with a typed schema, dropping malformed lines."""
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("mode", "DROPMALFORMED")
        .csv(path)
    )


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table with a result, never appending; no index column is added."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, properties: dict | None = None, split_by: str | None = None, parts: int = 8
) -> DataFrame:
    """Read a whole database table back, in `parts` ranges of the number or date column `split_by` if one is given.

    Each range is read by a task of its own. The column's least and greatest
    value are asked for first; rows beyond them, or without a value, still belong
    to the first or last range. An empty table is read in one task.
    """
    properties = properties or {}
    if split_by:
        ends = spark.read.jdbc(url, table, properties=properties).agg(F.min(split_by), F.max(split_by)).first()
        if ends[0] is not None:
            return spark.read.jdbc(url, table, column=split_by, lowerBound=ends[0], upperBound=ends[1], numPartitions=parts, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


# For writes of many rows to few partitions: each task keeps a file open for every partition
# instead of sorting its rows, and times are stored as one 64-bit number.
DIRECT_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "64", "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in `df`, leaving the others untouched.

    Each partition is written to a staging folder and swapped in at commit, so
    a run stopped midway is repaired by running it again.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
