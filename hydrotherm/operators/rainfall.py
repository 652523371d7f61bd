"""Rain per station, grid cell, day and year, and the rain that fell before a flood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import archive_date, grid_cell, is_calendar_date, year_of
from .features import CELL, CELL_YEAR, station_cells
from .readings import not_before


def daily_rain(observations: DataFrame, min_year: int | None = None) -> DataFrame:
    """One precipitation reading per station and obs_date, in tenths of mm.

    Readings with a quality flag or a negative value (the missing marker is one)
    drop. Of several the one loaded last counts, ties going to the greatest
    value, so repeats and re-issues never add up.
    """
    valid = (F.col("element") == "PRCP") & F.col("qflag").isNull() & (F.col("value") >= 0)
    if min_year is not None:
        valid = valid & (year_of("obs_date") >= min_year) & not_before(min_year)
    last = F.max(F.struct("loaded_at", "value"))
    return observations.where(valid).groupBy("station", "obs_date").agg(last.alias("r")).select(
        "station", "obs_date", F.col("r.value").alias("value")
    )


def cell_year_rain(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Unweighted means over a cell's stations of their yearly total and daily mean.

    Missing days are not filled in, so the daily mean is what compares across years.
    """
    station_years = daily.groupBy("station", year_of("obs_date").alias("year")).agg(
        F.sum("value").alias("total"), F.avg("value").alias("daily")
    )
    return station_years.join(station_cells(stations), "station").groupBy(*CELL_YEAR).agg(
        F.avg("total").alias("total_tenths"),
        F.avg("daily").alias("daily_tenths"),
        F.count(F.lit(1)).alias("n_stations"),
    )


def cell_day_rain(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean rain per cell and calendar day over the cell's stations with a reading that day."""
    dated = daily.where(is_calendar_date("obs_date"))
    day = F.try_to_date(F.col("obs_date"), "yyyyMMdd").alias("day")
    return dated.join(station_cells(stations), "station").groupBy(*CELL, day).agg(F.avg("value").alias("rain"))


def flood_days(floods: DataFrame, days: int = 7) -> DataFrame:
    """Cell and day of each flood, from `days` days before it began up to that day; floods without a position or whole start date drop."""
    placed = floods.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "flood_id", grid_cell("lat").alias("cell_lat"), grid_cell("lon").alias("cell_lon"),
        archive_date("began").alias("began_date"),
    )
    once = placed.where(F.col("began_date").isNotNull()).dropDuplicates(["flood_id"])
    return once.withColumn("day", F.explode(F.sequence(F.date_sub("began_date", days), F.col("began_date"))))


def readings_on(observations: DataFrame, cell_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings of the stations in the given cells on the given days; all others are left out before anything is aggregated.

    Each reading looks up its own cell and day. Listing the days of every station
    of a cell instead would multiply days by stations, which both grow. A station
    listed in several of the cells gives its readings once for each.
    """
    # Days come from a few columns of small files, so Spark would take them for a small table.
    wanted = cell_days.select(*CELL, F.date_format("day", "yyyyMMdd").alias("obs_date")).distinct().hint("merge")
    placed = observations.join(station_cells(stations).distinct(), "station")
    return placed.join(wanted, [*CELL, "obs_date"], "left_semi").select(*observations.columns)


def rain_before_floods(flood_days: DataFrame, cell_days: DataFrame) -> DataFrame:
    """Rain in each flood's cell on its `flood_days`, one row per flood.

    Days without a reading are not filled in; without any, the sum and maximum are NULL.
    """
    return (
        flood_days.join(cell_days, [*CELL, "day"], "left")
        .groupBy("flood_id", "began_date")
        .agg(
            F.count("rain").alias("days_reported"),
            F.sum("rain").alias("rain_tenths"),
            F.max("rain").alias("max_day_tenths"),
        )
    )
