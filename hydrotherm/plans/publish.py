"""Entry point that builds every dashboard table from the raw inputs and replaces the stored ones."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators import features as ft
from ..operators import floods as fl
from ..operators import readings as rd
from ..operators import stats
from ..operators import temperature as tp
from ..session import jdbc_url
from ..sources.sinks import replace_jdbc_table
from . import common, flood_jobs, model_jobs, temperature_jobs
from .common import publish_result

SUMMARY = StructType([StructField("table", StringType()), StructField("rows", LongType())])


def dashboard_tables(spark: SparkSession, data_dir: str, **model_params) -> Iterator[tuple[str, DataFrame]]:
    """Each dashboard table's name and stored rows, in the order they are produced.

    The readings are scanned once, into station-year totals; the temperature
    tables and the model's features all follow from those.
    """
    store = lambda df, name: publish_result(spark, df, name)
    country_dim = common.table(spark, data_dir, "country_dim")

    floods = flood_jobs.clean_floods(spark, data_dir)
    yield "flood_map", store(fl.flood_points(floods), "flood_map")
    yield "causes_by_decade", store(fl.causes_by_decade(floods), "causes_by_decade")
    yield "floods_by_country", store(fl.count_by(floods, "country"), "floods_by_country")

    totals = store(rd.station_year_totals(common.valid(spark, data_dir)), "station_year_totals")
    station_years = rd.station_year_means_of(totals)
    panel = store(tp.country_year_means(station_years, common.countries(spark, data_dir)), "country_years")
    change = store(temperature_jobs.change_by_country(panel, country_dim), "temperature_change")
    yield "temperature_change", change
    yield "world_temperature_trend", store(tp.world_year_means(panel), "world_temperature_trend")
    yield "warming_ranking", store(tp.rank_by_change(change), "warming_ranking")
    tagged = temperature_jobs.with_continent(panel, country_dim)
    yield "temperature_with_continent", store(tagged, "temperature_with_continent")
    per_year = stats.align_years(tp.flat_year_means_of(totals), flood_jobs.floods_per_year_table(spark, data_dir))
    yield "temperature_vs_floods", store(per_year, "temperature_vs_floods")

    lags = ft.lag_features(ft.cell_year_means(station_years, common.stations(spark, data_dir)))
    yield "flood_model_report", model_jobs.flood_model_report(spark, data_dir, lags, **model_params)


def publish_dashboard_tables(
    spark: SparkSession, data_dir: str, url: str | None = None, **model_params
) -> DataFrame:
    """Build all dashboard tables from the raw inputs and replace the stored ones.

    Results are stored as Parquet result tables; when a JDBC URL is given (or
    set in the session as `spark.hydrotherm.jdbcUrl`) each is also replaced in
    that database. Returns one row per table with its row count.
    """
    url = url or jdbc_url(spark)
    counts = []
    for name, table in dashboard_tables(spark, data_dir, **model_params):
        if url:
            replace_jdbc_table(table, url, name)
        counts.append((name, table.count()))
    return spark.createDataFrame(counts, SUMMARY)
