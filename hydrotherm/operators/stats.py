"""Yearly temperature against flood counts: alignment, Pearson r and a least-squares line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def align_years(year_temps: DataFrame, year_floods: DataFrame) -> DataFrame:
    """Years present on both sides (inner join); a year without floods is dropped, not zero-filled."""
    floods = year_floods.where(F.col("year").isNotNull()).withColumnRenamed("n", "flood_count")
    return year_temps.join(floods, "year").select("year", "avg_temp", "flood_count")


def _pearson(x: str, y: str):
    """Pearson r as try_divide(covariance, product of deviations): NULL, never an error,
    for fewer than two rows or a constant column."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation(df: DataFrame, x: str = "avg_temp", y: str = "flood_count") -> DataFrame:
    """One row: number of rows and Pearson r of x and y."""
    return df.agg(
        F.count(F.lit(1)).alias("n_years"),
        _pearson(x, F.col(y).cast("double")).alias("r"),
    )


def ols_trend(df: DataFrame, x: str = "avg_temp", y: str = "flood_count") -> DataFrame:
    """Least-squares line of y on x beside every row: slope, intercept, r2 and fitted value.

    The fit is a handful of aggregates evaluated as window functions over the
    whole input, which has one row per year. r2 is 1 when y is constant and x
    is not; every fit column is NULL when x is constant or there are fewer
    than two rows.
    """
    w = Window.partitionBy()
    yd = F.col(y).cast("double")
    var_x = F.var_samp(x).over(w)
    var_y = F.var_samp(yd).over(w)
    cov = F.covar_samp(x, yd).over(w)
    slope = F.when(var_x > 0, F.try_divide(cov, var_x))
    intercept = F.avg(yd).over(w) - slope * F.avg(x).over(w)
    r2 = F.when(var_x > 0, F.when(var_y == 0, F.lit(1.0)).otherwise(F.try_divide(cov * cov, var_x * var_y)))
    fitted = df.select(
        "year", x, y, slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2")
    )
    return fitted.withColumn("fitted", F.col("intercept") + F.col("slope") * F.col(x))
