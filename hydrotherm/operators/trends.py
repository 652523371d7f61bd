"""Long-term change: breaks in station records, warming trends per cell, rare rain, and revised yearly means."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import country_prefix, is_calendar_date, round_half_up
from .features import CELL
from .readings import MISSING_MARKER, latest_readings, not_before

EULER = 0.5772156649
# Temperatures closer than this, in tenths, are equal.
SAME = 1e-6


def relative_series(departures: DataFrame) -> DataFrame:
    """Station-year departures less the mean of the other stations of the same prefix and year, so that a shared change cancels out."""
    near = Window.partitionBy(country_prefix("station"), "year")
    total, n = F.sum("departure").over(near), F.count("departure").over(near)
    return departures.where(F.col("departure").isNotNull()).select(
        "station", "year", "departure", total.alias("total"), n.alias("n")
    ).where("n > 1").select("station", "year", (F.col("departure") - (F.col("total") - F.col("departure")) / (F.col("n") - 1)).alias("value"))


def likeliest_break(series: DataFrame, min_years: int = 5) -> DataFrame:
    """The split of each station's yearly series into two parts that lie closest to their own means.

    Parts have at least `min_years` years. Sums run once over the years in
    order: what is left of the squares after a split follows from the two
    parts' sums. Ties, to 6 places, take the earliest split.
    """
    station = Window.partitionBy("station")
    before = station.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    centred = series.withColumn("value", F.col("value") - F.avg("value").over(station))
    sums = centred.select(
        "station", "year", F.count("value").over(before).alias("k"), F.sum("value").over(before).alias("early"),
        F.count("value").over(station).alias("n"), F.sum("value").over(station).alias("total"), F.sum(F.col("value") ** 2).over(station).alias("squares"),
    )
    late, m = F.col("total") - F.col("early"), F.col("n") - F.col("k")
    left = F.col("squares") - F.col("early") ** 2 / F.col("k") - late**2 / m
    splits = sums.where((F.col("k") >= min_years) & (m >= min_years)).select(
        "station", F.struct(F.round(left, 6).alias("left"), "year", (late / m - F.col("early") / F.col("k")).alias("shift"), "n").alias("s")
    )
    return splits.groupBy("station").agg(F.min("s").alias("s")).select(
        "station", F.col("s.n").alias("n_years"), F.col("s.year").alias("break_year"), round_half_up(F.col("s.shift") / 10, 6).alias("shift")
    )


def _median(ordered: Column) -> Column:
    half = F.size(ordered) / 2
    return (F.get(ordered, F.ceil(half).cast("int") - 1) + F.get(ordered, F.floor(half).cast("int"))) / 2


def warming_trend(cell_years: DataFrame, min_years: int = 10) -> DataFrame:
    """Median slope between all pairs of a cell's years, in degrees per decade, and its Mann-Kendall score.

    A cell has one row per calendar year, so its years fit one row and pairs
    stay inside it. Tenths per year are degrees per decade.
    """
    known = cell_years.where(F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull() & F.col("avg_tenths").isNotNull())
    years = known.groupBy(*CELL).agg(F.sort_array(F.collect_list(F.struct("year", F.col("avg_tenths").alias("t")))).alias("years"))
    years = years.where(F.size("years") >= min_years)
    rise = lambda x, y: F.struct(((y["t"] - x["t"]) / (y["year"] - x["year"])).alias("slope"), F.when(F.abs(y["t"] - x["t"]) < SAME, 0).otherwise(F.signum(y["t"] - x["t"])).cast("long").alias("sign"))
    later = lambda x, i: F.transform(F.slice("years", i + 2, F.size("years")), lambda y: rise(x, y))
    paired = years.select(*CELL, "years", F.flatten(F.transform("years", later)).alias("pairs"))
    # Groups of equal temperatures: each further member of a group adds what is missing to t (t - 1) (2 t + 5).
    weight = lambda t: t * (t - 1) * (2 * t + 5)
    start = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0).cast("long").alias("run"), F.lit(0).cast("long").alias("ties"))

    def step(acc: Column, t: Column) -> Column:
        run = F.when(t - acc["last"] < SAME, acc["run"] + 1).otherwise(1).cast("long")
        more = F.when(run > 1, weight(run) - weight(run - 1)).otherwise(0).cast("long")
        return F.struct(t.alias("last"), run.alias("run"), (acc["ties"] + more).alias("ties"))

    ties = F.aggregate(F.sort_array(F.col("years.t")), start, step, lambda acc: acc["ties"])
    scored = paired.select(
        *CELL, F.size("years").cast("long").alias("n_years"), round_half_up(_median(F.sort_array(F.col("pairs.slope"))), 6).alias("trend"),
        F.aggregate("pairs.sign", F.lit(0).cast("long"), lambda acc, s: acc + s).alias("score"), ties.alias("ties"),
    )
    spread = F.sqrt((weight(F.col("n_years")) - F.col("ties")) / 18)
    z = F.when(F.col("score") == 0, 0.0).otherwise((F.col("score") - F.signum("score")) / spread)
    return scored.select(*CELL, "n_years", "trend", "score", z.alias("z"))


def rain_return_levels(cell_days: DataFrame, min_years: int = 10, periods: tuple[int, ...] = (10, 50)) -> DataFrame:
    """Daily rain in mm that a cell exceeds once in each period of years, from its yearly maxima.

    The maxima are fitted by a Gumbel distribution through their L-moments.
    `cell_days` holds a mean rain in tenths per cell and day.
    """
    placed = cell_days.where(F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull())
    maxima = placed.groupBy(*CELL, F.year("day").alias("year")).agg(F.max("rain").alias("rain"))
    cells = maxima.groupBy(*CELL).agg(F.sort_array(F.collect_list(F.col("rain") / 10)).alias("x"))
    cells = cells.where(F.size("x") >= min_years).withColumn("n_years", F.size("x").cast("long"))
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    mean = add(F.col("x")) / F.col("n_years")
    ranked = add(F.transform("x", lambda v, i: v * i)) / (F.col("n_years") - 1)
    # Equal maxima have no spread, whatever the last digits of their sums.
    same = F.get("x", F.lit(0)) == F.get("x", F.size("x") - 1)
    scale = F.when(same, 0.0).otherwise(F.greatest(2 * ranked / F.col("n_years") - mean, F.lit(0.0)) / log(2))
    fitted = cells.select(*CELL, "n_years", F.when(same, F.get("x", F.lit(0))).otherwise(mean).alias("mean"), scale.alias("scale"))
    level = lambda t: F.col("mean") - F.col("scale") * (EULER + log(-log(1 - 1 / t)))
    return fitted.select(*CELL, "n_years", *[level(t).alias(f"rain_{t}y_mm") for t in periods])


def yearly_revisions(observations: DataFrame, element: str = "TAVG", min_year: int = 1985) -> DataFrame:
    """Each year's mean reading as it was known at the end of every later year.

    The best version among the arrivals of one year replaces that of the years
    before, so it counts from its own year until the next one with an arrival.
    Each version therefore adds its value in one year and takes it back in
    another; running sums over those changes give every mean, without comparing
    readings with all asked years. Readings without an arrival time are never known.
    """
    arrived = F.year(F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int")))
    known = observations.where((F.col("element") == element) & not_before(min_year) & is_calendar_date("obs_date") & F.col("loaded_at").isNotNull())
    versions = latest_readings(known, by=[arrived.alias("as_of_year")])
    following = F.lead("as_of_year").over(Window.partitionBy("station", "obs_date").orderBy("as_of_year"))
    versions = versions.withColumn("until", following)
    counts = F.col("qflag").isNull() & F.col("value").isNotNull() & (F.col("value") != MISSING_MARKER)
    year, value = F.substring("obs_date", 1, 4).cast("int").alias("year"), F.col("value").cast("long")
    change = F.explode(F.array(F.struct("as_of_year", F.lit(1).alias("n"), value.alias("total")), F.struct(F.col("until").alias("as_of_year"), F.lit(-1).alias("n"), (-value).alias("total")))).alias("c")
    changes = versions.where(counts).select(year, change).where("c.as_of_year is not null")
    changes = changes.groupBy("year", "c.as_of_year").agg(F.sum("c.n").alias("n"), F.sum("c.total").alias("total"))
    # From here on there is at most one row per pair of calendar years.
    last = versions.agg(F.max("as_of_year").alias("last"))
    spans = changes.groupBy("year").agg(F.min("as_of_year").alias("first")).crossJoin(last)
    every = spans.select("year", F.explode(F.sequence("first", "last")).alias("as_of_year"))
    so_far = Window.partitionBy("year").orderBy("as_of_year")
    running = every.join(changes, ["year", "as_of_year"], "left").select(
        "year", "as_of_year", F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("n_readings"), F.sum(F.coalesce("total", F.lit(0))).over(so_far).alias("total")
    )
    return running.where("n_readings > 0").select("year", "as_of_year", "n_readings", (F.col("total") / F.col("n_readings") / 10).alias("avg_temp"))
