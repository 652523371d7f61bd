"""Structured Streaming jobs over arriving readings and flood records.

Each job reads a landing folder of Parquet files as an unbounded stream,
keeps its progress in a checkpoint folder, and writes through a sink that is
safe to replay: keyed merges that replace whole keys, or batch-numbered
partitions that a replayed batch overwrites. A job stopped midway and
restarted from its checkpoint therefore neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.columns import year_of
from ..operators import readings as rd
from ..plans.storage_jobs import add_totals, refresh_country_years
from ..session import settings
from ..sources.intermediate import discard, save
from ..sources.schemas import FLOODS, OBSERVATIONS
from ..sources.keyed_store import merge_into
from ..sources.sinks import DIRECT_WRITES, replace_partitions

STATION_YEARS = "station string, year int, avg_tenths double"
COUNTRY_YEARS = "country_code string, year int, avg_temp double, country string"
FLOOD_YEARS = "year int, n long"
# Every micro-batch rewrites the stored years that it touches, so it should hold many readings.
BATCH_SIZE = 1 << 30


def read_stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A landing folder of Parquet files as a stream, oldest files first.

    A micro-batch takes `files_per_batch` files or, without that number, up to
    BATCH_SIZE bytes of them, so many small files don't make many micro-batches.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_SIZE)
    return spark.readStream.schema(schema).option(*limit).parquet(landing_dir)


def _start(df_writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _start_sums(
    readings: DataFrame, store_path: str, checkpoint_dir: str, available_now: bool, then: Callable[[DataFrame], object] = lambda touched: None
) -> StreamingQuery:
    """Add each micro-batch to the stored sums per station and year, then call `then` with the station-years it touched.

    The sums are in the result table itself, so no state is held in memory
    between micro-batches, however many stations there are.
    """
    spark, run = readings.sparkSession, Future()

    def add(batch: DataFrame, batch_id: int) -> None:
        # A stored table outside the stream's own session, where merges fit their tasks to the rows.
        totals = rd.station_year_totals(rd.valid_readings(batch))
        path = save(totals, "arrived")
        arrived, name = spark.read.schema(totals.schema).parquet(path), run.result()
        add_totals(arrived, f"{name}/{batch_id}", store_path, f"{name}/")
        then(arrived)
        discard(spark, path)

    query = _start(readings.writeStream.foreachBatch(add), checkpoint_dir, available_now)
    # The same for every restart from this checkpoint.
    run.set_result(query.id)
    return query


def station_year_stream(
    spark: SparkSession,
    landing_dir: str,
    store_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep station-year means current; late readings update their year like any other.

    The stored table holds the sum and count of each station-year beside its
    mean. A micro-batch adds its own to them; when it is replayed, it replaces
    what it added.
    """
    readings = read_stream(spark, landing_dir, OBSERVATIONS, files_per_batch)
    return _start_sums(readings, store_path, checkpoint_dir, available_now)


def country_year_stream(
    spark: SparkSession,
    landing_dir: str,
    countries: DataFrame,
    station_store: str,
    country_store: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep country-year temperatures current, equal to the batch job after every row.

    Station-year means are merged first; then each (code, year) that a
    micro-batch touched is recomputed from the stored station-year sums of
    that code and year only, and merged into the country-year table.
    """
    readings = read_stream(spark, landing_dir, OBSERVATIONS, files_per_batch)
    refresh = lambda touched: refresh_country_years(touched, countries, station_store, country_store)
    return _start_sums(readings, station_store, checkpoint_dir, available_now, refresh)


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    intake_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Validate arriving readings and append them to `status=clean` / `status=quarantined` tables.

    Each micro-batch is written once, partitioned by status and batch number;
    a replayed batch overwrites its own partitions instead of appending again.
    """
    tagged = rd.with_quarantine_reason(read_stream(spark, landing_dir, OBSERVATIONS, files_per_batch)).withColumn(
        "status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        with settings(batch.sparkSession, DIRECT_WRITES):
            replace_partitions(batch.withColumn("batch_id", F.lit(batch_id)), intake_path, ["status", "batch_id"])

    return _start(tagged.writeStream.foreachBatch(append), checkpoint_dir, available_now)


def ingested(spark: SparkSession, intake_path: str, status: str) -> DataFrame:
    """All rows a stream has written to one side of the intake ('clean' or 'quarantined')."""
    schema = StructType([*OBSERVATIONS, StructField("reason", StringType()), StructField("status", StringType()), StructField("batch_id", LongType())])
    rows = spark.read.schema(schema).parquet(intake_path).where(F.col("status") == status).drop("status", "batch_id")
    return rows.drop("reason") if status == "clean" else rows


def flood_year_stream(
    spark: SparkSession,
    landing_dir: str,
    store_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep floods per start year current as flood records arrive (NULL year is a key)."""
    counts = (
        read_stream(spark, landing_dir, FLOODS, files_per_batch)
        .select(year_of("began").alias("year"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, store_path, ["year"], buckets=1)

    return _start(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint_dir, available_now)


def closing_year_stream(
    spark: SparkSession,
    landing_dir: str,
    store_path: str,
    checkpoint_dir: str,
    allowed_lateness_days: int = 30,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Add up readings per station and year for years that close a fixed time after they end.

    Whether a reading is late depends on the reading alone: it is when it
    arrived (`loaded_at`) more than `allowed_lateness_days` after its year
    ended. Late readings are counted and kept in a table of their own. The
    result is therefore the same however files fall into micro-batches.
    """
    year_end = F.make_timestamp(F.col("year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    closes = year_end + F.expr(f"interval {int(allowed_lateness_days)} days")
    valid = rd.valid_readings(read_stream(spark, landing_dir, OBSERVATIONS, files_per_batch))
    judged = valid.withColumns({"closes_at": closes, "late": F.col("loaded_at") > closes})

    def add(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        sums = numbered.groupBy("station", "year", "closes_at", "batch_id").agg(
            F.sum(F.when(~F.col("late"), F.col("value"))).alias("total"),
            F.count(F.when(~F.col("late"), F.col("value"))).alias("n_values"),
            F.count_if(~F.col("late")).alias("n_readings"),
            F.count_if("late").alias("n_late"),
            F.max("loaded_at").alias("latest"),
        )
        replace_partitions(sums, f"{store_path}/sums", ["batch_id"])
        replace_partitions(numbered.where("late").drop("late", "closes_at"), f"{store_path}/late", ["batch_id"])
        numbered.unpersist()

    return _start(judged.writeStream.foreachBatch(add), checkpoint_dir, available_now)


YEAR_SUMS = "station string, year int, closes_at timestamp, total long, n_values long, n_readings long, n_late long, latest timestamp, batch_id int"


def closed_station_years(spark: SparkSession, store_path: str) -> DataFrame:
    """Station-year means of the years that have closed: a reading has arrived after their closing time."""
    sums = spark.read.schema(YEAR_SUMS).parquet(f"{store_path}/sums")
    reached = sums.agg(F.max("latest")).first()[0]
    closed = sums.where(F.col("closes_at") < F.lit(reached)).groupBy("station", "year")
    total = closed.agg(*[F.sum(c).alias(c) for c in ("total", "n_values", "n_readings", "n_late")])
    return total.select(
        "station", "year", F.try_divide("total", "n_values").alias("avg_tenths"), "n_readings", F.col("n_late").alias("n_late_dropped")
    )
