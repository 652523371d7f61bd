"""Operators over the daily readings: validity, station-year means, deduplication and data-quality reports.

The readings are the one large table. Every operator here filters first so
the predicates reach the Parquet scan, and aggregates with partial
(map-side) aggregation, so a station that holds a tenth of all rows is
combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import country_prefix, is_calendar_date, strict_year_of, year_of

READING_COLUMNS = [
    "station",
    "obs_date",
    "element",
    "value",
    "mflag",
    "qflag",
    "sflag",
    "obs_time",
    "loaded_at",
]

MISSING_MARKER = -9999


def not_before(min_year: int):
    """Text test on obs_date that skips row groups of earlier years at the scan.

    Four characters that read as a year of four digits compare as text like
    the number, so the test drops no row that the year test keeps.
    """
    return F.col("obs_date") >= str(min_year) if min_year >= 1000 else F.lit(True)


def valid_readings(
    observations: DataFrame,
    element: str = "TAVG",
    min_year: int = 1985,
    max_year: int | None = None,
) -> DataFrame:
    """Readings of one element (exact, case-sensitive) with no quality flag, from `min_year` on.

    Adds `year` (first four characters of obs_date as an integer); rows whose
    year cannot be read drop. NULL and -9999 values are kept.
    """
    year = year_of("obs_date")
    cond = (F.col("element") == element) & F.col("qflag").isNull() & (year >= min_year) & not_before(min_year)
    if max_year is not None:
        cond = cond & (year <= max_year)
    return observations.where(cond).withColumn("year", year)


def station_year_means(valid: DataFrame) -> DataFrame:
    """Mean reading per station and year, in tenths, unrounded; no minimum number of days."""
    return valid.groupBy("station", "year").agg(F.avg("value").alias("avg_tenths"))


def station_year_totals(valid: DataFrame) -> DataFrame:
    """Sum and number of readings per station and year, from which every yearly mean follows."""
    return valid.groupBy("station", "year").agg(
        F.sum("value").alias("total"), F.count("value").alias("n_values")
    )


def station_year_means_of(totals: DataFrame) -> DataFrame:
    """The rows of `station_year_means`, from stored totals."""
    mean = F.try_divide("total", "n_values")
    return totals.select("station", "year", mean.alias("avg_tenths"))


def latest_readings(observations: DataFrame, by: Sequence[Column] = (), elements: Sequence[str] = ()) -> DataFrame:
    """One current reading per (station, obs_date, element), and per value of the columns `by`, if any.

    The most recently loaded version wins; ties go to the greatest value (NULL
    lowest), then the smallest qflag, mflag, sflag and obs_time (NULL first).
    Written as one `min` over a struct whose fields, in that order, hold the
    whole reading beside its key, so each column is shuffled once. Of the last
    four, those that `observations` lacks are left out.

    With `elements`, there is one row per (station, obs_date) instead, with the
    current reading of each of them in a struct of its name, all fields NULL if
    it has none. All elements of a day then meet in a single shuffle.
    """
    ties = [c for c in ("qflag", "mflag", "sflag", "obs_time") if c in observations.columns]
    order = F.struct(
        (-F.unix_micros("loaded_at")).alias("loaded"),
        F.col("value").isNull().alias("no_value"),
        (-F.col("value").cast("bigint")).alias("value"),
        *ties,
    )

    def reading(best: str) -> list[Column]:
        value, loaded_at = (-F.col(f"{best}.value")).cast("int"), F.timestamp_micros(-F.col(f"{best}.loaded"))
        return [value.alias("value"), *[F.col(f"{best}.{c}") for c in READING_COLUMNS if c in ties], loaded_at.alias("loaded_at")]

    if elements:
        best = [F.min(F.when(F.col("element") == e, order)).alias(e) for e in elements]
        days = observations.groupBy("station", "obs_date", *by).agg(*best)
        return days.select(*days.columns[: -len(best)], *[F.struct(*reading(e)).alias(e) for e in elements])
    best = observations.groupBy("station", "obs_date", "element", *by).agg(F.min(order).alias("b"))
    return best.select(*best.columns[:-1], *reading("b"))


def quality_counts(observations: DataFrame) -> DataFrame:
    """Per (year, element): rows, flagged, NULL-value, missing-marker and malformed-date counts.

    The year is read only from four leading digits (else NULL, its own group);
    all years are kept.
    """
    return (
        observations.groupBy(strict_year_of("obs_date").alias("year"), "element")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("qflag").isNotNull()).alias("flagged"),
            F.count_if(F.col("value").isNull()).alias("null_value"),
            F.count_if(F.col("value") == MISSING_MARKER).alias("missing_marker"),
            F.count_if(~is_calendar_date("obs_date")).alias("bad_date"),
        )
    )


def quarantine_reason():
    """First reason that applies: 'bad_date', 'null_value', 'missing_marker'; NULL for a clean row."""
    return (
        F.when(~is_calendar_date("obs_date"), F.lit("bad_date"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("value") == MISSING_MARKER, F.lit("missing_marker"))
    )


def with_quarantine_reason(observations: DataFrame) -> DataFrame:
    return observations.withColumn("reason", quarantine_reason())


def duplicate_keys(observations: DataFrame) -> DataFrame:
    """(station, obs_date, element) keys with two or more rows.

    n_rows = rows; n_values = distinct non-NULL values; exact_repeats = rows
    minus distinct rows (all columns, NULLs equal). Keys are counted first, so
    whole rows are only compared for those that repeat. Every step combines rows
    before they are exchanged, however often a key repeats.
    """
    key = ["station", "obs_date", "element"]
    repeated = observations.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    same = [F.col(f"o.{k}").eqNullSafe(F.col(f"r.{k}")) for k in key]
    rows = observations.alias("o").join(repeated.alias("r"), same, "left_semi")
    distinct_rows = rows.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    n_rows = F.sum("copies")
    return distinct_rows.groupBy(*key).agg(
        n_rows.alias("n_rows"), F.count_distinct("value").alias("n_values"), (n_rows - F.count(F.lit(1))).alias("exact_repeats")
    )


def late_arrivals(observations: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Per reading year: rows, rows loaded more than `max_delay_days` after their day, greatest delay.

    Only rows with a real yyyyMMdd date count; the delay runs from 00:00 UTC of
    the reading day. The greatest delay is in whole days, rounded down.
    """
    micros_per_day = 86_400_000_000
    day_start = F.unix_date(F.try_to_date(F.col("obs_date"), "yyyyMMdd")).cast("bigint") * micros_per_day
    delay = F.unix_micros("loaded_at") - day_start
    return (
        observations.where(is_calendar_date("obs_date"))
        .select(F.substring("obs_date", 1, 4).cast("int").alias("year"), delay.alias("delay"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay") > F.lit(max_delay_days * micros_per_day)).alias("n_late"),
            F.floor(F.max("delay") / F.lit(micros_per_day)).cast("bigint").alias("max_delay_days"),
        )
    )


def station_coverage(valid: DataFrame) -> DataFrame:
    """Reporting stations and valid readings per (station-prefix code, year)."""
    return valid.groupBy(country_prefix("station").alias("country_code"), "year").agg(
        F.count_distinct("station").alias("n_stations"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def approx_station_coverage(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of reporting stations per (station-prefix code, year).

    Mergeable sketches replace the exact distinct shuffle; the estimate is
    never below 1 because every group has a reading.
    """
    return valid.groupBy(country_prefix("station").alias("country_code"), "year").agg(
        F.greatest(F.approx_count_distinct("station", rsd), F.lit(1))
        .cast("double")
        .alias("est_stations")
    )


def reading_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of readings per (station-prefix code, year).

    Greenwald-Khanna sketches (`percentile_approx`) merge map-side; with the
    default accuracy the rank error is at most n / 10000.
    """
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return (
        valid.where(F.col("value").isNotNull())
        .groupBy(country_prefix("station").alias("country_code"), "year")
        .agg(F.count("value").alias("n"), q.alias("q"))
        .select(
            "country_code",
            "year",
            "n",
            F.col("q")[0].cast("double").alias("p10"),
            F.col("q")[1].cast("double").alias("p50"),
            F.col("q")[2].cast("double").alias("p90"),
        )
    )
