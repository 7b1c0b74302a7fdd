"""The nearest place on a sphere, through a tree of cells.

Places are points of a unit sphere in space, so neither the date line nor the
poles are special. Space is cut into cubes, each into smaller ones, and so on.
A search follows all its cubes down together: in each step the place chosen to
stand for a cube shows how near the nearest place is at most, and cubes that
lie farther away than that are left. What is compared for a search is thus a
few cubes at each step, never all places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windvane.session import materialize

RADIUS_KM = 6371.0
#: How often space is halved at each step; the last cubes are about 50 m wide.
HALVINGS = [2, 5, 8, 11, 14, 17]
#: Squared distances may be wrong by this much; cubes are left only if they are farther than that.
ROUNDING = 1e-14


def _on_sphere(lat: Column, lon: Column) -> list[Column]:
    return [(F.cos(F.radians(lat)) * F.cos(F.radians(lon))).alias("x"), (F.cos(F.radians(lat)) * F.sin(F.radians(lon))).alias("y"),
            F.sin(F.radians(lat)).alias("z")]


def _cube(axis: str, halvings: int) -> Column:
    """Number of the cube along an axis; the last one holds the border at 1."""
    return F.least(F.floor((F.col(axis) + 1) * F.lit(2.0 ** (halvings - 1))), F.lit((1 << halvings) - 1)).cast("int")


def _squared(one: str, other: str) -> Column:
    return sum(((F.col(f"{one}.{c}") - F.col(f"{other}.{c}")) ** 2 for c in "xyz"), F.lit(0.0))


def _to_cube(point: str, cube: str, halvings: int) -> Column:
    """Squared distance of a point to the nearest corner, edge or face of a cube; 0 inside it."""
    width, out = 2.0 ** (1 - halvings), F.lit(0.0)
    for axis in "xyz":
        low = F.col(f"{cube}.c{axis}") * width - 1
        out += F.greatest(low - F.col(f"{point}.{axis}"), F.col(f"{point}.{axis}") - low - width, F.lit(0.0)) ** 2
    return out


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2) ** 2
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_places(searches: DataFrame, places: DataFrame) -> DataFrame:
    """``lat, lon, id, distance_km``: for each position of ``searches`` the nearest of ``places`` (``id, lat, lon``).

    Equal positions are searched once. Of places at one position the smallest
    id stands for all; among others that are equally near any may be taken.
    Without places, or for a null position, there is no row.
    """
    known = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    places = materialize(places.filter(known).groupBy("lat", "lon").agg(F.min("id").alias("id"))
                         .select("id", "lat", "lon", *_on_sphere(F.col("lat"), F.col("lon"))))
    points = searches.filter(known).select("lat", "lon").distinct()
    left = points.select(F.struct("lat", "lon", *_on_sphere(F.col("lat"), F.col("lon"))).alias("q"))
    above: int | None = None
    for halvings in HALVINGS:
        cube = F.struct(*[_cube(axis, halvings).alias(f"c{axis}") for axis in "xyz"])
        parent = [_cube(axis, above).alias(f"p{axis}") for axis in "xyz"] if above else []
        below = places.groupBy(cube.alias("cube"), *parent).agg(F.min(F.struct("x", "y", "z")).alias("stands"))
        if above:
            met = left.join(below, ["px", "py", "pz"])
        else:  # the first step has 64 cubes at most, which every search is compared with
            first = [F.struct(*[F.struct(*[F.lit(v).alias(k) for k, v in part.asDict().items()]).alias(name)
                                for name, part in row.asDict().items()]) for row in below.collect()]
            if not first:
                return places.select("lat", "lon", "id", F.lit(0.0).alias("distance_km")).limit(0)
            met = left.select("q", F.inline(F.array(*first)))
        bounded = met.select("q", "cube", _to_cube("q", "cube", halvings).alias("least"), _squared("q", "stands").alias("most"))
        nearest = F.min("most").over(Window.partitionBy("q.lat", "q.lon"))
        left = bounded.withColumn("most", nearest).filter(F.col("least") <= F.col("most") + ROUNDING).select(
            "q", *[F.col(f"cube.c{axis}").alias(f"p{axis}") for axis in "xyz"])
        above = halvings
    last = places.select(*[_cube(axis, HALVINGS[-1]).alias(f"p{axis}") for axis in "xyz"], F.struct("id", "lat", "lon", "x", "y", "z").alias("place"))
    found = left.join(last, ["px", "py", "pz"]).groupBy("q.lat", "q.lon").agg(
        F.min_by("place", F.struct(_squared("q", "place"), F.col("place.id"))).alias("place"))
    return found.select("lat", "lon", "place.id", distance_km(F.col("lat"), F.col("lon"), F.col("place.lat"), F.col("place.lon")).alias("distance_km"))
