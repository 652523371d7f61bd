"""Temperature jobs: staging, station/country/cell/world means, change, ranking and geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geography as geo
from ..operators import rainfall as rain
from ..operators import readings as rd
from ..operators import temperature as tp
from ..operators.features import cell_year_means
from ..sources import readers
from ..sources.schemas import COUNTRY_YEARS
from ..sources.sinks import publish, read_typed_csv, write_single_csv
from ..session import folder_path
from . import common
from .common import MIN_YEAR, publish_result

BASE_YEAR = 1985
TARGET_YEAR = 2019
TOP_WARMING = 32


def read_observations(
    spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Daily readings with their fixed schema, from `min_year` (to `max_year`) on, plus year."""
    return readers.observations_since(common.table(spark, data_dir, "observations"), min_year, max_year)


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width country list -> station-prefix code and name."""
    return common.countries(spark, data_dir)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width station list -> station id, latitude, longitude (distinct lines)."""
    return common.stations(spark, data_dir)


def staged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid TAVG readings from 1985 on with their year, stored for the yearly and grid jobs."""
    return publish_result(spark, common.valid(spark, data_dir), "staged_observations")


def station_year_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid reading per station and year, in tenths, unrounded."""
    return common.station_years(spark, data_dir)


def country_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-year temperatures (lazy, not stored)."""
    return common.country_years(spark, data_dir)


def country_year_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of station means per station-prefix code and year, named from the country list.

    Published as one header CSV file (the panel holds at most codes x years
    rows) and returned as read back with its typed schema.
    """
    path = folder_path(spark, "country_year_temperature_csv", data_dir)
    write_single_csv(country_year_table(spark, data_dir), path)
    return read_typed_csv(spark, path, COUNTRY_YEARS)


def country_years_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country-year panel as one header CSV file and read it back typed."""
    path = folder_path(spark, "country_years_csv", data_dir)
    write_single_csv(country_year_table(spark, data_dir), path)
    return read_typed_csv(spark, path, COUNTRY_YEARS)


def world_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted world mean of country-year temperatures per year, chronological."""
    world = tp.world_year_means(country_year_table(spark, data_dir))
    return publish_result(spark, world, "world_temperature_trend").orderBy("year")


def country_name_year_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-year temperatures re-averaged per name (codes sharing a name merge)."""
    return tp.country_name_year_means(country_year_table(spark, data_dir))


def observation_year_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat mean of all valid readings per year, in degrees to one decimal."""
    return tp.flat_year_means(common.valid(spark, data_dir))


def change_by_country(
    country_years: DataFrame, country_dim: DataFrame, base_year: int = BASE_YEAR, target_year: int = TARGET_YEAR
) -> DataFrame:
    names = tp.country_name_year_means(country_years)
    coded = geo.attach_codes(tp.temperature_change(names, base_year, target_year), country_dim)
    return coded.select(
        "country", "base_year", "target_year", "base_temp", "target_temp", "diff",
        "iso3", "iso2", "continent",
    )


def temperature_change_table(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR, target_year: int = TARGET_YEAR
) -> DataFrame:
    country_dim = common.table(spark, data_dir, "country_dim")
    return change_by_country(country_year_table(spark, data_dir), country_dim, base_year, target_year)


def temperature_change(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Change per UN-member country between two years, with ISO codes and continent."""
    table = temperature_change_table(spark, data_dir, base_year, target_year)
    return publish_result(spark, table, "temperature_change")


def warming_ranking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.rank_by_change(temperature_change_table(spark, data_dir))


def warming_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """UN-member countries ranked by warming 1985 -> 2019; the order lives in `rank` only."""
    return publish_result(spark, warming_ranking_table(spark, data_dir), "warming_ranking").orderBy(
        "rank"
    )


def top_warming_countries(spark: SparkSession, data_dir: str, k: int = TOP_WARMING) -> DataFrame:
    """The k countries that warmed most (the bar chart's 32 by default)."""
    return warming_ranking_table(spark, data_dir).where(F.col("rank") <= k).orderBy("rank")


def with_continent(country_years: DataFrame, country_dim: DataFrame) -> DataFrame:
    tagged = geo.attach_codes(country_years, country_dim)
    return tagged.select("country_code", "year", "avg_temp", "country", "iso2", "continent")


def temperature_with_continent_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_continent(country_year_table(spark, data_dir), common.table(spark, data_dir, "country_dim"))


def temperature_with_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-year rows of UN members tagged with ISO alpha-2 and continent, not aggregated."""
    return publish_result(
        spark, temperature_with_continent_table(spark, data_dir), "temperature_with_continent"
    )


def continent_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continents present in the continent-tagged panel, with display names."""
    return geo.distinct_continents(temperature_with_continent_table(spark, data_dir))


def temperature_for_continents(
    spark: SparkSession, data_dir: str, continents: list[str] | None = None
) -> DataFrame:
    """Tagged country-years of the chosen continents (all present by default)."""
    return geo.on_continents(temperature_with_continent_table(spark, data_dir), continents)


def resolve_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO alpha-3, alpha-2 and continent of each name in the country list; NULL unless a UN member."""
    names = common.countries(spark, data_dir).select("country").distinct()
    coded = geo.attach_codes(names, common.table(spark, data_dir, "country_dim"), how="left")
    return coded.select("country", "iso3", "iso2", "continent")


def distinct_country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL country names in the country-year panel."""
    return country_year_table(spark, data_dir).agg(F.count_distinct("country").alias("n"))


def unresolved_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in the temperature panel and cleaned flood archive that do not resolve to a UN member."""
    temps = country_year_table(spark, data_dir).select(F.lit("temperature").alias("source"), "country")
    floods = (
        common.clean(spark, data_dir)
        .where(F.col("country").isNotNull())
        .select(F.lit("floods").alias("source"), "country")
    )
    per_name = temps.unionByName(floods).groupBy("source", "country").agg(F.count(F.lit(1)).alias("n"))
    checked = geo.name_resolution(per_name, common.table(spark, data_dir, "country_dim"))
    return checked.where(F.col("reason").isNotNull()).select("source", "country", "reason", "n")


def cell_year_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of station-year means per one-degree cell and year, listed stations only."""
    return cell_year_means(common.station_years(spark, data_dir), common.stations(spark, data_dir))


def country_year_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting stations and valid readings per station-prefix code and year."""
    return rd.station_coverage(common.valid(spark, data_dir))


def approx_country_year_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated reporting stations per station-prefix code and year (HyperLogLog++)."""
    return rd.approx_station_coverage(common.valid(spark, data_dir))


def country_year_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th/50th/90th percentiles of valid readings per code and year, in tenths."""
    return rd.reading_quantiles(common.valid(spark, data_dir))


def country_temperature_anomalies(
    spark: SparkSession, data_dir: str, base_first: int = 1991, base_last: int = 2020
) -> DataFrame:
    """Yearly departure of each country from the monthly normals of its own stations."""
    valid, countries = common.valid(spark, data_dir), common.countries(spark, data_dir)
    return tp.country_year_anomalies(valid, countries, base_first, base_last)


def cell_year_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rain per grid cell: means over its stations of the total and of the daily mean."""
    daily = rain.daily_rain(common.table(spark, data_dir, "observations"), MIN_YEAR)
    return rain.cell_year_rain(daily, common.stations(spark, data_dir))
