"""Operators over the flood archive: name cleaning, cause lists, counts, density and validation.

The archive is small next to the readings, but nothing here assumes so:
joins against the alias list are left to Spark's size-checked broadcast, and
every count is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.causes import normalize_causes
from ..functions.columns import NBSP, archive_date, clean_country, decade_of, grid_cell, year_of

FLOOD_DECADES = ("1990s", "2000s", "2010s")


def unique_aliases(aliases: DataFrame) -> DataFrame:
    """One canonical name per alias (the smallest, should the list repeat an alias)."""
    return aliases.groupBy("alias").agg(F.min("canonical").alias("canonical"))


def apply_aliases(df: DataFrame, aliases: DataFrame, column: str = "country") -> DataFrame:
    """Replace whole, exact (case-sensitive) matches of an alias by its canonical name, once.

    A canonical name that is itself an alias is not replaced again. The column
    keeps its position; other columns are untouched.
    """
    lookup = unique_aliases(aliases).withColumnRenamed("alias", "_alias").withColumnRenamed(
        "canonical", "_canonical"
    )
    joined = df.join(lookup, F.col(column) == F.col("_alias"), "left")
    return joined.select(
        *[
            F.coalesce(F.col("_canonical"), F.col(c)).alias(c) if c == column else F.col(c)
            for c in df.columns
        ]
    )


def clean_floods(floods: DataFrame, aliases: DataFrame) -> DataFrame:
    """Tidy country names (trim spaces, drop U+00A0), correct them through the alias list, add decade."""
    tidied = floods.withColumn("country", clean_country("country"))
    return apply_aliases(tidied, aliases).withColumn("decade", decade_of("began"))


def flood_points(clean: DataFrame) -> DataFrame:
    """Position, severity and cleaned country of each flood, for a map layer."""
    return clean.select("lat", "lon", "severity", "country")


def with_causes(floods: DataFrame, separator: str = "and") -> DataFrame:
    return floods.withColumn("causes", normalize_causes("main_cause", separator))


def cause_counts(clean: DataFrame, by: list[str], separator: str = "and") -> DataFrame:
    """Mentions of each normalised cause per group; a flood naming a cause twice counts twice."""
    return (
        clean.select(*by, F.explode(normalize_causes("main_cause", separator)).alias("cause"))
        .groupBy(*by, "cause")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def causes_by_decade(clean: DataFrame, decades=FLOOD_DECADES) -> DataFrame:
    """Cause mentions per decade, for the given (complete) decades only."""
    return cause_counts(clean.where(F.col("decade").isin(*decades)), ["decade"])


def frequent(counts: DataFrame, more_than: int = 50) -> DataFrame:
    """Rows whose count n is strictly greater than `more_than`."""
    return counts.where(F.col("n") > more_than)


def count_by(df: DataFrame, *cols) -> DataFrame:
    """Rows per group; NULL is a group of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """First k rows in `order`, numbered 1..k.

    `orderBy().limit()` plans as a top-k (TakeOrderedAndProject): each task
    keeps its k best rows, so only k rows per task reach the final ordering.
    """
    head = counts.orderBy(*order).limit(k)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *counts.columns
    )


def top_flood_countries(by_country: DataFrame, k: int = 30) -> DataFrame:
    """Countries with most floods; ties by name, the NULL country last."""
    return top_k(by_country, k, [F.desc("n"), F.asc_nulls_last("country")])


def floods_per_year(floods: DataFrame) -> DataFrame:
    """Floods per start year (first four characters of began; NULL when unreadable)."""
    return count_by(floods.select(year_of("began").alias("year")), "year")


def severity_density(floods: DataFrame) -> DataFrame:
    """Severity total and flood count per one-degree cell, for floods with a position."""
    return (
        floods.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(grid_cell("lat").alias("cell_lat"), grid_cell("lon").alias("cell_lon"))
        .agg(F.sum("severity").alias("severity_total"), F.count(F.lit(1)).alias("n"))
    )


def alias_usage(floods: DataFrame, aliases: DataFrame) -> DataFrame:
    """Flood rows each alias rewrites (0 when none); floods are counted per tidied name first."""
    per_name = count_by(floods.select(clean_country("country").alias("alias")), "alias")
    return aliases.join(per_name, "alias", "left").select(
        "alias", "canonical", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def flood_issues(floods: DataFrame) -> DataFrame:
    """Flood ids with at least one issue, the sorted distinct list of issues, and rows per id.

    Issues: repeated id, no country, unreadable began, missing or out-of-range
    coordinates, missing severity. An issue on any row of an id counts.
    """
    name = F.regexp_replace(F.col("country"), f"[ {NBSP}]", "")
    head = F.substring("began", 1, 4)
    checks = [
        ("null_country", F.col("country").isNull() | (name == "")),
        ("bad_began", F.col("began").isNull() | ~head.rlike("^[0-9]{4}$")),
        ("no_coordinates", F.col("lat").isNull() | F.col("lon").isNull()),
        (
            "bad_coordinates",
            (F.col("lat") < -90) | (F.col("lat") > 90) | (F.col("lon") < -180) | (F.col("lon") > 180),
        ),
        ("null_severity", F.col("severity").isNull()),
    ]
    row_issues = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]),
        lambda x: x.isNotNull(),
    )
    per_id = floods.groupBy("flood_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_distinct(F.flatten(F.collect_set(row_issues))).alias("found"),
    )
    issues = F.array_sort(
        F.array_distinct(
            F.concat(
                "found",
                F.when(F.col("n_rows") > 1, F.array(F.lit("repeated"))).otherwise(
                    F.array().cast("array<string>")
                ),
            )
        )
    )
    return (
        per_id.select("flood_id", issues.alias("issues"), "n_rows")
        .where(F.size("issues") > 0)
    )


def distinct_by_id(floods: DataFrame) -> DataFrame:
    """One row per flood_id: the smallest row, so copies of a record collapse deterministically."""
    cols = [c for c in floods.columns if c != "flood_id"]
    return (
        floods.groupBy("flood_id")
        .agg(F.min(F.struct(*cols)).alias("r"))
        .select("flood_id", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def burden_by_country_year(clean: DataFrame) -> DataFrame:
    """Floods begun, days under flood, deaths and displaced people per country and year.

    A flood lasts from `began` to `ended`, or one day where the end is missing or
    too early; undated floods drop. Floods are spread over their days first and
    folded per country and day, so overlapping ones count a day once and a country
    with very many floods leaves at most 366 rows a year.
    """
    begun, ended = archive_date("began"), archive_date("ended")
    dated = distinct_by_id(clean).select(
        "country", begun.alias("first"), F.when(ended >= begun, ended).otherwise(begun).alias("last"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("dead", "displaced")],
    )
    days = dated.where(F.col("first").isNotNull()).withColumn("day", F.explode(F.sequence("first", "last")))
    starts = F.col("day") == F.col("first")
    per_day = days.groupBy("country", "day").agg(
        F.count_if(starts).alias("n_floods"),
        *[F.sum(F.when(starts, F.col(c)).otherwise(0)).alias(c) for c in ("dead", "displaced")],
    )
    return per_day.groupBy("country", F.year("day").alias("year")).agg(
        F.sum("n_floods").alias("n_floods"), F.count(F.lit(1)).alias("flood_days"),
        F.sum("dead").alias("dead"), F.sum("displaced").alias("displaced"),
    )


def flood_cell_years(clean: DataFrame) -> DataFrame:
    """Floods located in a one-degree cell and a readable start year: (cell_lat, cell_lon, year)."""
    year = year_of("began")
    return clean.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & year.isNotNull()
    ).select(grid_cell("lat").alias("cell_lat"), grid_cell("lon").alias("cell_lon"), year.alias("year"))
