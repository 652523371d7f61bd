"""Flood jobs: cleaned archive, causes, counts, top-k, density, validation and flood-temperature statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import year_of
from ..operators import flood_events as events
from ..operators import floods as fl
from ..operators import geography as geo
from ..operators import rainfall as rain
from ..operators import stats
from ..operators import temperature as tp
from ..operators.nearest import nearest, on_globe
from ..sources.keyed_store import merge_into
from ..session import ensure_checkpoint_dir, run_path
from . import common
from .common import publish_result
from .temperature_jobs import temperature_change_table

TOP_FLOOD_COUNTRIES = 30
FREQUENT_MORE_THAN = 50


def clean_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flood archive with tidied, alias-corrected country names and the decade; stored."""
    return publish_result(spark, common.clean(spark, data_dir), "clean_floods")


def flood_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, severity and cleaned country of every flood, for the map layer."""
    return publish_result(spark, fl.flood_points(common.clean(spark, data_dir)), "flood_map")


def normalize_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flood's free-text main cause as a list of normalised causes."""
    floods = common.table(spark, data_dir, "floods")
    return fl.with_causes(floods).select("flood_id", "main_cause", "causes")


def causes_by_decade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.causes_by_decade(common.clean(spark, data_dir))


def causes_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause mentions per decade for the 1990s, 2000s and 2010s."""
    return publish_result(spark, causes_by_decade_table(spark, data_dir), "causes_by_decade")


def frequent_causes_by_decade(
    spark: SparkSession, data_dir: str, more_than: int = FREQUENT_MORE_THAN
) -> DataFrame:
    """Decade-cause pairs named more than `more_than` times."""
    return fl.frequent(causes_by_decade_table(spark, data_dir), more_than)


def floods_by_country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.count_by(common.clean(spark, data_dir), "country")


def floods_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floods per cleaned country name over all years; NULL is a group."""
    return publish_result(spark, floods_by_country_table(spark, data_dir), "floods_by_country")


def top_flood_countries(spark: SparkSession, data_dir: str, k: int = TOP_FLOOD_COUNTRIES) -> DataFrame:
    """The k countries with most floods, ranked 1..k."""
    return fl.top_flood_countries(floods_by_country_table(spark, data_dir), k).orderBy("rank")


def floods_per_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.floods_per_year(common.table(spark, data_dir, "floods"))


def floods_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floods per start year from the raw archive; NULL for an unreadable start."""
    return floods_per_year_table(spark, data_dir)


def flood_severity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity total and flood count per one-degree cell."""
    return fl.severity_density(common.table(spark, data_dir, "floods"))


def floods_by_country_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floods per cleaned country and decade, all decades kept."""
    return fl.count_by(common.clean(spark, data_dir), "country", "decade")


def cause_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause mentions per cleaned country over all years."""
    return fl.cause_counts(common.clean(spark, data_dir), ["country"])


def alias_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood records each alias rewrites, to curate the alias list."""
    return fl.alias_usage(common.table(spark, data_dir, "floods"), common.table(spark, data_dir, "country_aliases"))


def flood_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood ids with issues, stored in a quarantine table and returned from it."""
    issues = fl.flood_issues(common.table(spark, data_dir, "floods"))
    return publish_result(spark, issues, "flood_quarantine")


def flood_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a cleaned archive, merge the flood export into it by flood_id and return the archive."""
    floods = common.table(spark, data_dir, "floods")
    aliases = common.table(spark, data_dir, "country_aliases")
    return merge_flood_batch(spark, floods, aliases, run_path(spark, "flood_archive"))


def merge_flood_batch(spark: SparkSession, batch: DataFrame, aliases: DataFrame, archive_path: str) -> DataFrame:
    """Clean one export batch and merge it into the archive at `archive_path` by flood_id.

    New ids are inserted and stored ids replaced by the arriving version;
    copies inside a batch collapse first. Re-merging a batch changes nothing.
    """
    cleaned = fl.distinct_by_id(fl.clean_floods(batch, aliases))
    return merge_into(cleaned, archive_path, ["flood_id"])


def temperature_vs_floods_table(spark: SparkSession, data_dir: str) -> DataFrame:
    temps = tp.flat_year_means(common.valid(spark, data_dir))
    return stats.align_years(temps, floods_per_year_table(spark, data_dir))


def temperature_vs_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly flat mean temperature beside the yearly flood count (years on both sides)."""
    return publish_result(spark, temperature_vs_floods_table(spark, data_dir), "temperature_vs_floods")


def temperature_flood_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of yearly mean temperature and yearly flood count."""
    return stats.correlation(temperature_vs_floods_table(spark, data_dir))


def flood_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of yearly flood count on yearly mean temperature, with fitted values."""
    return stats.ols_trend(temperature_vs_floods_table(spark, data_dir))


def warming_vs_floods_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature change of each UN-member country beside its recorded flood count."""
    change = temperature_change_table(spark, data_dir).select("country", "diff", "iso3")
    counts = fl.count_by(common.clean(spark, data_dir).where(F.col("country").isNotNull()), "country")
    return change.join(counts, "country", "left").select(
        "country", "diff", "iso3", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_floods")
    )


def flood_burden_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """What floods cost each country per year: floods begun, days under flood, deaths, displaced people."""
    return fl.burden_by_country_year(common.clean(spark, data_dir))


def flood_antecedent_rainfall(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Rain measured in each flood's grid cell in the days before it began."""
    stations, wanted = common.stations(spark, data_dir), rain.flood_days(common.table(spark, data_dir, "floods"), days)
    daily = rain.daily_rain(rain.readings_on(common.table(spark, data_dir, "observations"), wanted, stations))
    return rain.rain_before_floods(wanted, rain.cell_day_rain(daily, stations))


def country_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest known spelling for each flood country name that none matches, to extend the alias list."""
    names = fl.count_by(common.clean(spark, data_dir), "country")
    return geo.closest_spellings(names, common.table(spark, data_dir, "country_dim"))


def nearest_station_for_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest station that reported temperature in each flood's year, with its mean of that year.

    Floods of years without any station keep their row with NULLs.
    """
    ensure_checkpoint_dir(spark)
    placed = common.stations(spark, data_dir).where(on_globe("lat", "lon"))
    means = common.station_years(spark, data_dir).where(F.col("avg_tenths").isNotNull())
    # The search reads the station-years once per step, so the readings are folded once and kept.
    reporting = means.join(placed, "station").checkpoint(eager=True)
    floods = common.table(spark, data_dir, "floods").select("flood_id", year_of("began").alias("year"), "lat", "lon")
    floods = floods.where(F.col("year").isNotNull() & on_globe("lat", "lon")).dropDuplicates(["flood_id"])
    found = nearest(floods, reporting, key="flood_id", by="year", name="station", value="avg_tenths")
    return floods.select("flood_id", "year").join(found, "flood_id", "left")


def flood_events(spark: SparkSession, data_dir: str, max_days: int = 3, max_km: float = 50.0) -> DataFrame:
    """Flood records grouped by the flood that they describe, so that each is counted once."""
    return events.flood_events(common.table(spark, data_dir, "floods"), max_days, max_km)
