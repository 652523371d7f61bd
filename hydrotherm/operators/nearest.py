"""The nearest of many places on the globe, found exactly and without comparing all pairs.

Places are points on the unit sphere, sorted into nested cubes. A place in one of
the cubes around a query point, mostly a small one, first tells how far the search
must reach. It then goes from large cubes to small ones and keeps, at every size,
only cubes that can hold the nearest place: those no farther away than some place
already known. The last few cubes are then compared place by place. This works
across the 180th meridian and the poles, and at any distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import round_half_up

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
# Cubes per unit of length, from coarse to fine. Powers of two keep cube borders exact.
SCALES = (2, 8, 32, 128)
# Distances that round to the same metre tie, so cubes this much farther away stay in the search.
SLACK = 1e-6


def on_globe(lat: str | Column, lon: str | Column) -> Column:
    """Whether both coordinates are there and in range."""
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (lat, lon))
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance, rounded to a metre."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = lambda d: F.pow(F.sin(d / 2), 2)
    h = half(b - a) + F.cos(a) * F.cos(b) * half(F.radians(lon2) - F.radians(lon1))
    return round_half_up(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0)))), 3)


def _position(lat: str, lon: str) -> list[Column]:
    a, b = F.radians(lat), F.radians(lon)
    return [(F.cos(a) * F.cos(b)).alias("x"), (F.cos(a) * F.sin(b)).alias("y"), F.sin(a).alias("z")]


def _cell(axis: str, scale: int) -> Column:
    return F.floor(F.col(axis) * scale).cast("int")


def _number(cells: list[Column], scale: int) -> Column:
    """One number for a cube: short, since every row of a search carries one."""
    x, y, z = (c + scale for c in cells)
    return ((x * (2 * scale + 1) + y) * (2 * scale + 1) + z).cast("int")


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def nearest(points: DataFrame, places: DataFrame, key: str, by: str, name: str, value: str) -> DataFrame:
    """For each point the nearest place of the same `by`: (key, name, distance_km, value).

    Both sides have `by`, lat and lon; `key` is unique among points. Equal
    distances go to the smallest name. Points without any place drop. `places`
    is read twice per cube size: store it first when it is costly.
    """
    places = places.select(by, name, value, F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), *_position("lat", "lon"))
    # One place of every cube, by cube size.
    cubes = {
        scale: places.groupBy(by, *[_cell(a, scale).alias(f"c{a}") for a in AXES]).agg(F.min(F.struct(*AXES)).alias("known"))
        for scale in SCALES
    }
    corner = [F.col(f"c{a}") for a in AXES]
    known = _length([F.col(f"known.{a}") - F.col(a) for a in AXES])

    point = [key, by, "lat", "lon", *AXES]
    around = F.array(*[F.struct(F.lit(s).alias("scale"), _number([_cell(a, s) for a in AXES], s).alias("cube")) for s in SCALES])
    numbered = [c.select(by, F.lit(s).alias("scale"), _number(corner, s).alias("cube"), "known") for s, c in cubes.items()]
    own = points.select(key, by, "lat", "lon", *_position("lat", "lon")).select(*point, F.inline(around))
    # No two places are farther apart than 2.
    search = own.join(reduce(DataFrame.union, numbered), [by, "scale", "cube"], "left").groupBy(*point).agg(F.coalesce(F.min(known), F.lit(2.0)).alias("reach"))

    on = [by]
    for before, scale in zip((None, *SCALES), SCALES):
        parent = [_number([F.floor(c * before / scale) for c in corner], before).alias("cube")] if before else []
        low = _length([F.greatest(c / scale - F.col(a), F.col(a) - (c + 1) / scale, F.lit(0.0)) for a, c in zip(AXES, corner)])
        near = F.col("low") <= F.col("reach") + SLACK
        search = (
            search.join(cubes[scale].select(by, *parent, *corner, "known"), on)
            .select(*point, _number(corner, scale).alias("cube"), low.alias("low"), F.least("reach", known).alias("reach"))
            .where(near)
            .withColumn("reach", F.min("reach").over(Window.partitionBy(key)))
            .where(near)
            .drop("low")
        )
        on = [by, "cube"]
    last = places.select(by, name, value, "to_lat", "to_lon", _number([_cell(a, SCALES[-1]) for a in AXES], SCALES[-1]).alias("cube"))
    best = F.min(F.struct(distance_km("lat", "lon", "to_lat", "to_lon").alias("distance_km"), name, value))
    return search.join(last, on).groupBy(key).agg(best.alias("b")).select(key, f"b.{name}", "b.distance_km", f"b.{value}")
