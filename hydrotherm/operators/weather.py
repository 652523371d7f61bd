"""Days of single stations: all elements side by side, and spells of hot or dry days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_calendar_date
from .readings import MISSING_MARKER, latest_readings, not_before

ELEMENTS = ["TAVG", "TMAX", "TMIN", "PRCP", "SNOW", "SNWD"]


def current_readings(observations: DataFrame, elements: list[str], min_year: int = 1985, side_by_side: bool = False) -> DataFrame:
    """The current reading of each station, date and element: station, date, element, value.

    Of re-issued readings the latest counts; if that one is flagged or has no
    value, the day has no reading. The key columns are filtered before the
    versions are compared, everything else after. With `side_by_side`, a row is
    a station and date that has readings, with each element's value in a column
    of its name.
    """
    dated = observations.where(F.col("element").isin(elements) & not_before(min_year) & is_calendar_date("obs_date"))
    dated = dated.select("station", "obs_date", "element", "value", "qflag", "loaded_at")
    date = F.try_to_date(F.col("obs_date"), "yyyyMMdd").alias("date")
    counts = lambda qflag, value: F.col(qflag).isNull() & (F.col(value) != MISSING_MARKER)
    if side_by_side:
        values = [F.when(counts(f"{e}.qflag", f"{e}.value"), F.col(f"{e}.value")).alias(e) for e in elements]
        return latest_readings(dated, elements=elements).select("station", date, *values).where(F.coalesce(*elements).isNotNull())
    return latest_readings(dated).where(counts("qflag", "value")).select("station", date, "element", "value")


def daily_weather(days: DataFrame) -> DataFrame:
    """Elements in degrees and millimetres and a mean temperature, from rows of station, date and a column per element.

    Without a mean reading, the midpoint of the day's extremes stands in for it.
    """
    tenths = [(F.col(e) / 10).alias(e.lower()) for e in ("TAVG", "TMAX", "TMIN", "PRCP")]
    return days.select("station", "date", *tenths, F.col("SNOW").alias("snow"), F.col("SNWD").alias("snwd")).withColumn(
        "mean_temp", F.coalesce("tavg", (F.col("tmax") + F.col("tmin")) / 2)
    )


def hot_from(highs: DataFrame, percent: int = 90) -> DataFrame:
    """The least maximum of each station that at least `percent` of its days stay below; stations without one drop.

    Days are counted per value first, so the running count is over a station's distinct values only.
    """
    counts = highs.groupBy("station", "value").agg(F.count(F.lit(1)).alias("n"))
    station = Window.partitionBy("station")
    below = F.sum("n").over(station.orderBy("value")) - F.col("n")
    ranked = counts.select("station", "value", below.alias("below"), F.sum("n").over(station).alias("days"))
    return ranked.where(100 * F.col("below") >= percent * F.col("days")).groupBy("station").agg(F.min("value").alias("hot"))


def spells(days: DataFrame, min_days: int = 3) -> DataFrame:
    """Longest runs of consecutive dates per station and kind, from rows of station, kind, date and value.

    Within a run, the date less the number of earlier rows stays the same.
    """
    order = Window.partitionBy("station", "kind").orderBy("date")
    run = F.date_sub("date", F.row_number().over(order))
    return (
        days.withColumn("run", run).groupBy("station", "kind", "run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_days"), F.max("value").alias("max_value"))
        .where(F.col("n_days") >= min_days).drop("run")
    )


def heat_and_dry_spells(current: DataFrame, min_days: int = 3, dry_below: int = 10) -> DataFrame:
    """Heat waves and dry spells of each station; `current` holds TMAX and PRCP readings, in tenths."""
    highs = current.where(F.col("element") == "TMAX")
    hot = highs.join(hot_from(highs), "station").where(F.col("value") >= F.col("hot"))
    dry = current.where((F.col("element") == "PRCP") & (F.col("value") >= 0) & (F.col("value") < dry_below))
    kind = lambda df, name: df.select("station", F.lit(name).alias("kind"), "date", "value")
    return spells(kind(hot, "heat").union(kind(dry, "dry")), min_days)
