"""Flood records that describe one flood under several ids."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import archive_date
from ..sources.intermediate import stored
from .components import components

EARTH_KM = 6371.0


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two places (structs of lat and lon) on a sphere."""
    half = lambda x: F.sin(F.radians(x) / 2) ** 2
    h = half(a["lat"] - b["lat"]) + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * half(a["lon"] - b["lon"])
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def flood_events(floods: DataFrame, max_days: int = 3, max_km: float = 50.0) -> DataFrame:
    """Event of each flood_id: records that began close in time and place, directly or through others, are one event.

    Places lie in cubes on the globe and dates in slots, both as wide as a match
    can reach, so a record is only compared with those in neighbouring ones, also
    across the 180th meridian and the poles. Records of one place and day are
    compared once. Records without a place or a whole date stay alone.
    """
    ids = floods.where(F.col("flood_id").isNotNull()).select("flood_id", "lat", "lon", archive_date("began").alias("day"))
    placed = F.col("day").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    # Copies of a record may differ; the one with a place and the earliest date counts.
    at = F.when(placed, F.struct("day", "lat", "lon"))
    records = stored(ids.groupBy("flood_id").agg(F.min(at).alias("at")), "flood-records")
    spots = records.where("at is not null").groupBy("at").agg(F.min("flood_id").alias("id"))
    lat, lon = F.radians("at.lat"), F.radians("at.lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    edge = (max_km + 0.01) / EARTH_KM
    cells = {k: F.floor(v / edge).cast("int") for k, v in axes.items()} | {"slot": F.floor(F.unix_date("at.day") / (max_days + 1)).cast("int")}
    spots = stored(spots.select("id", "at", *[v.alias(k) for k, v in cells.items()]), "flood-spots")
    # One neighbour of each opposite pair is enough: the other record looks the other way.
    near = [step for step in product((-1, 0, 1), repeat=4) if step >= (0, 0, 0, 0)]
    steps = F.explode(F.array(*[F.struct(*[F.lit(s).alias(k) for s, k in zip(step, cells)]) for step in near])).alias("step")
    looking = spots.select(F.col("id").alias("a"), F.col("at").alias("here"), *cells, steps).select("a", "here", *[(F.col(k) + F.col(f"step.{k}")).alias(k) for k in cells])
    pairs = looking.join(spots.withColumnRenamed("id", "b"), list(cells)).where(
        (F.col("a") != F.col("b")) & (F.abs(F.datediff("here.day", "at.day")) <= max_days) & (F.round(distance_km(F.col("here"), F.col("at")), 3) <= max_km)
    )
    roots = components(pairs.select("a", "b"))
    events = spots.join(roots, spots.id == roots.node, "left").select("at", F.coalesce("root", "id").alias("event_id"))
    found = records.join(events, "at", "left").select("flood_id", F.coalesce("event_id", "flood_id").alias("event_id"))
    sizes = found.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_records"))
    return found.join(sizes, "event_id").select("flood_id", "event_id", "n_records")
