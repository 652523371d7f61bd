"""Temperature levels: country-year, country-name, world and flat yearly means, change and ranking.

Each level averages the level below it, unweighted, and the rounding points
sit exactly where the published tables round. The levels are never folded
into one `avg`: a world mean of country means of station means is a
different number from a mean of all readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import country_prefix, is_calendar_date, round_half_up

# In tenths of a degree Celsius; lower readings, the missing marker among them, cannot be real.
ABSOLUTE_ZERO = -2731


def country_year_means(station_years: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean of station-year means per station-prefix code and year, named from the country list.

    One row per country-year and matching country line; codes without a line
    drop. avg_temp = tenths / 10, rounded half away from zero to 4 places.
    The join is against a code list whose size Spark checks before choosing
    a broadcast; the aggregate runs first, so the join sees few rows.
    """
    per_code = station_years.groupBy(country_prefix("station").alias("country_code"), "year").agg(
        F.avg("avg_tenths").alias("avg_tenths")
    )
    return per_code.join(countries, "country_code").select(
        "country_code",
        "year",
        round_half_up(F.col("avg_tenths") / 10, 4).alias("avg_temp"),
        "country",
    )


def station_year_departures(valid: DataFrame, base_first: int = 1991, base_last: int = 2020) -> DataFrame:
    """Departure of each station-year from the station's own monthly normals, in tenths.

    A normal is the mean of a station's readings of one calendar month over the
    base years; readings without one drop. Readings are folded to station-months
    first: everything follows from their sums and counts.
    """
    real = valid.where(is_calendar_date("obs_date") & (F.col("value") >= ABSOLUTE_ZERO))
    months = real.groupBy("station", "year", F.substring("obs_date", 5, 2).alias("month")).agg(
        F.sum("value").alias("total"), F.count("value").alias("n")
    )
    in_base = F.col("year").between(base_first, base_last)
    same_month = Window.partitionBy("station", "month")
    base = lambda c: F.sum(F.when(in_base, F.col(c))).over(same_month)
    departures = months.withColumn("normal", base("total") / base("n")).where(F.col("normal").isNotNull())
    return departures.groupBy("station", "year").agg(
        (F.sum(F.col("total") - F.col("n") * F.col("normal")) / F.sum("n")).alias("departure")
    )


def country_year_anomalies(
    valid: DataFrame, countries: DataFrame, base_first: int = 1991, base_last: int = 2020
) -> DataFrame:
    """Departure of each country-year from its stations' own monthly normals, in degrees to 6 places.

    Stations that open, close or miss months therefore do not pass for a change of climate.
    """
    station_years = station_year_departures(valid, base_first, base_last)
    per_code = station_years.groupBy(country_prefix("station").alias("country_code"), "year").agg(
        F.avg("departure").alias("departure"), F.count(F.lit(1)).alias("n_stations")
    )
    return per_code.join(countries, "country_code").select(
        "country_code", "country", "year", round_half_up(F.col("departure") / 10, 6).alias("anomaly"), "n_stations"
    )


def world_year_means(country_years: DataFrame) -> DataFrame:
    """Unweighted mean of country-year temperatures per year, rounded to 2 places, in year order."""
    return (
        country_years.groupBy("year")
        .agg(round_half_up(F.avg("avg_temp"), 2).alias("avg_temp"))
        .orderBy("year")
    )


def country_name_year_means(country_years: DataFrame) -> DataFrame:
    """Re-average by country name, merging codes that share a name; unrounded."""
    return country_years.groupBy("country", "year").agg(F.avg("avg_temp").alias("avg_temp"))


def flat_year_means(valid: DataFrame) -> DataFrame:
    """Mean of all valid readings per year, every reading weighing the same, in degrees to 1 place."""
    return valid.groupBy("year").agg(
        round_half_up(F.avg("value") / 10, 1).alias("avg_temp")
    )


def flat_year_means_of(totals: DataFrame) -> DataFrame:
    """The rows of `flat_year_means`, from stored station-year totals."""
    mean = F.try_divide(F.sum("total"), F.sum("n_values"))
    return totals.groupBy("year").agg(round_half_up(mean / 10, 1).alias("avg_temp"))


def temperature_change(
    name_years: DataFrame, base_year: int = 1985, target_year: int = 2019
) -> DataFrame:
    """Change per country name between two years; names lacking either year drop.

    One conditional aggregate per name replaces the self-join: a single
    shuffle by name instead of two. diff is taken before rounding; then the
    three values are rounded to 2 places.
    """
    is_base = F.col("year") == base_year
    is_target = F.col("year") == target_year
    paired = (
        name_years.where(F.col("year").isin(base_year, target_year))
        .groupBy("country")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.count_if(is_target).alias("n_target"),
            F.max(F.when(is_base, F.col("avg_temp"))).alias("base_temp"),
            F.max(F.when(is_target, F.col("avg_temp"))).alias("target_temp"),
        )
        .where((F.col("n_base") > 0) & (F.col("n_target") > 0))
    )
    return paired.select(
        "country",
        F.lit(base_year).cast("int").alias("base_year"),
        F.lit(target_year).cast("int").alias("target_year"),
        round_half_up("base_temp", 2).alias("base_temp"),
        round_half_up("target_temp", 2).alias("target_temp"),
        round_half_up(F.col("target_temp") - F.col("base_temp"), 2).alias("diff"),
    )


def rank_by_change(changes: DataFrame) -> DataFrame:
    """Number rows 1..n by rounded diff, largest first, ties by country (binary order).

    The input has one row per country name, a dimension-sized table, so the
    global ordering window runs over at most a few hundred rows.
    """
    order = Window.orderBy(F.desc_nulls_last("diff"), F.asc("country"))
    return changes.select(F.row_number().over(order).cast("int").alias("rank"), *changes.columns)
