"""Station weather and long-term change: daily weather, spells, breaks, trends, rare rain and revised means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import rainfall as rain
from ..operators import trends
from ..operators import weather
from ..operators.features import cell_year_means
from ..operators.temperature import station_year_departures
from . import common
from .common import MIN_YEAR


def station_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and day with all elements side by side and a mean temperature."""
    current = weather.current_readings(common.table(spark, data_dir, "observations"), weather.ELEMENTS, MIN_YEAR, side_by_side=True)
    return weather.daily_weather(current)


def weather_spells(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Heat waves and dry spells of each station, as runs of consecutive days."""
    current = weather.current_readings(common.table(spark, data_dir, "observations"), ["TMAX", "PRCP"], MIN_YEAR)
    return weather.heat_and_dry_spells(current, min_days)


def station_temperature_breaks(spark: SparkSession, data_dir: str, min_years: int = 5) -> DataFrame:
    """The most likely break in each station's temperature record, against its neighbours."""
    departures = station_year_departures(common.valid(spark, data_dir))
    return trends.likeliest_break(trends.relative_series(departures), min_years)


def cell_warming_trend(spark: SparkSession, data_dir: str, min_years: int = 10) -> DataFrame:
    """Median warming trend of each grid cell and its significance."""
    return trends.warming_trend(cell_year_means(common.station_years(spark, data_dir), common.stations(spark, data_dir)), min_years)


def heavy_rain_return_levels(spark: SparkSession, data_dir: str, min_years: int = 10) -> DataFrame:
    """Daily rain that each grid cell exceeds once in 10 and once in 50 years."""
    daily = rain.daily_rain(common.table(spark, data_dir, "observations"), MIN_YEAR)
    return trends.rain_return_levels(rain.cell_day_rain(daily, common.stations(spark, data_dir)), min_years)


def yearly_temperature_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's mean temperature as it was known at every later year's end."""
    return trends.yearly_revisions(common.table(spark, data_dir, "observations"), min_year=MIN_YEAR)
