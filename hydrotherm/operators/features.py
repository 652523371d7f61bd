"""Grid-cell features for the flood model: cell-year means, ten lags and flood labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import grid_cell

N_LAGS = 10
LAG_COLUMNS = [f"lag{i}" for i in range(1, N_LAGS + 1)]
CELL = ["cell_lat", "cell_lon"]
CELL_YEAR = [*CELL, "year"]


def station_cells(stations: DataFrame) -> DataFrame:
    """Each listed station with its one-degree cell; a missing coordinate stays NULL."""
    return stations.select(
        "station", grid_cell("lat").alias("cell_lat"), grid_cell("lon").alias("cell_lon")
    )


def cell_year_means(station_years: DataFrame, stations: DataFrame) -> DataFrame:
    """Unweighted mean of station-year means per one-degree cell and year, in tenths, unrounded.

    Stations absent from the station list drop; stations without coordinates
    land in the cell whose NULL coordinate is a value of its own.
    Both sides grow with the station count, so Spark picks the join: a
    broadcast while the station list fits under its size threshold, a
    shuffle join beyond it.
    """
    return (
        station_years.join(station_cells(stations), "station")
        .groupBy(*CELL_YEAR)
        .agg(F.avg("avg_tenths").alias("avg_tenths"))
    )


def lag_features(cell_years: DataFrame, n: int = N_LAGS, also: dict[str, str] | None = None) -> DataFrame:
    """Per cell-year, the cell's K-th earlier observed yearly mean for K = 1..n (rows, not calendar years).

    All lags share one window, so the plan has one exchange and one sort by
    (cell, year). Only rows whose n-th lag exists are kept. `also` maps further
    columns to the prefix of their lags, taken from the same earlier rows.
    """
    w = Window.partitionBy(*CELL).orderBy("year")
    lagged = {"avg_tenths": "lag", **(also or {})}
    lags = [F.lag(c, i).over(w).alias(f"{prefix}{i}") for c, prefix in lagged.items() for i in range(1, n + 1)]
    return cell_years.select(*CELL_YEAR, "avg_tenths", *lags).where(F.col(f"lag{n}").isNotNull())


def with_rain(cell_years: DataFrame, rain: DataFrame) -> DataFrame:
    """Cell-years with the cell's daily mean rain of that year, NULL where none was measured."""
    r = rain.select(*[F.col(c).alias(f"r_{c}") for c in CELL_YEAR], "daily_tenths")
    same = [F.col(c).eqNullSafe(F.col(f"r_{c}")) for c in CELL]
    return cell_years.join(r, [F.col("year") == F.col("r_year"), *same], "left").select(*cell_years.columns, "daily_tenths")


def positive_counts(flood_cells: DataFrame) -> DataFrame:
    """Floods per (cell_lat, cell_lon, year), folded map-side before any join."""
    return flood_cells.groupBy(*CELL_YEAR).agg(F.count(F.lit(1)).alias("n"))


def label_cell_years(features: DataFrame, positives: DataFrame, fan_out: bool = True) -> DataFrame:
    """Label feature rows 1 where floods began in that cell and year, else 0.

    With `fan_out`, a row matching k floods appears k times (each copy numbered
    in `copy`, 1..k); otherwise once. Positives are counted per cell-year
    before the join, so a cell with many floods never multiplies join work;
    the copies are generated locally afterwards.
    """
    joined = features.join(positives, CELL_YEAR, "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    label = F.when(n > 0, 1).otherwise(0).cast("int")
    base = [*features.columns]
    if fan_out:
        copies = F.explode(F.sequence(F.lit(1), F.greatest(n, F.lit(1)).cast("int")))
        return joined.select(*base, label.alias("label"), copies.alias("copy"))
    return joined.select(*base, label.alias("label"), F.lit(1).alias("copy"))


def unmatched_positives(positives: DataFrame, features: DataFrame) -> DataFrame:
    """Flood cell-years with no feature row, with their flood counts."""
    return positives.join(features.select(*CELL_YEAR), CELL_YEAR, "left_anti")
