"""Exact nearest neighbours on the globe, without comparing all pairs.

Places are laid on a grid. A place is compared with those in its own cell and
the eight around it; if its k-th neighbour is nearer than the border of these
nine cells, nothing outside can be nearer. The places for which that does not
hold yet go on to a grid with larger cells, and in the end to one cell for all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.session import new_work_folder

EARTH_RADIUS_M = 6_371_000.0
#: Columns of each grid around the globe, from small cells (some 300 m at the
#: equator) to large ones. The bound on what lies outside needs eight or more.
GRIDS = (1 << 17, 1 << 15, 1 << 13, 1 << 11, 1 << 8, 1 << 5)
#: Groups of at most this many times k rows are compared at once, without a grid.
SMALL_GROUP = 4


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres between two places given in degrees (haversine)."""
    def half(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), 2)

    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(value: str, offset: float, columns: int) -> Column:
    return F.floor((F.col(value) + offset) * columns / 360).cast("int")


def _reach_m(columns: int) -> Column:
    """Metres from a place to the nearest border of the nine cells around it."""
    size = 360.0 / columns
    south = F.col("lat") - ((F.col("row") - 1) * size - 90)
    west = F.col("lon") - ((F.col("col") - 1) * size - 180)

    def across(degrees: Column) -> Column:
        return F.asin(F.cos(F.radians("lat")) * F.sin(F.radians(degrees)))

    return EARTH_RADIUS_M * F.least(F.radians(south), F.radians(3 * size - south), across(west), across(3 * size - west))


def _nearest(places: DataFrame, known: DataFrame, keys: list[str], k: int, columns: int | None) -> DataFrame:
    """The k nearest rows of `known` in the nine cells around each place (in all
    cells without `columns`), and whether none outside can be nearer."""
    if columns:
        steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        places = (
            places.withColumns({"row": _cell("lat", 90.0, columns), "col": _cell("lon", 180.0, columns)})
            .withColumn("reach", _reach_m(columns))
            .withColumn("near_row", F.explode(F.transform(steps, lambda i: F.col("row") + i)))
            .withColumn("near_col", F.explode(F.transform(steps, lambda i: F.pmod(F.col("col") + i, F.lit(columns)))))
        )
        known = known.withColumns({
            "near_row": _cell("lat", 90.0, columns), "near_col": F.pmod(_cell("lon", 180.0, columns), F.lit(columns)),
        })
        on = [*keys, "near_row", "near_col"]
    else:
        places, on = places.withColumn("reach", F.lit(float("inf"))), keys
    pairs = places.join(known.select(*on, "id", F.col("lat").alias("lat2"), F.col("lon").alias("lon2")), on)
    distance = F.round(great_circle_m(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))).cast("bigint")
    place = [*keys, "lat", "lon"]
    nth = F.row_number().over(Window.partitionBy(*place).orderBy("distance_m", "id"))
    best = (
        pairs.withColumn("distance_m", distance).withColumn("nth", nth).where(F.col("nth") <= k)
        .groupBy(*place, "in_all", "reach").agg(F.array_sort(F.collect_list(F.struct("distance_m", "id"))).alias("best"))
    )
    # A metre more, since distances are rounded.
    inside = (F.size("best") == k) & (F.element_at("best", -1)["distance_m"] + 1 <= F.col("reach"))
    return best.select(*place, "best", ((F.size("best") == F.col("in_all")) | inside).alias("certain"))


def nearest_neighbours(asked: DataFrame, known: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """For each place of `asked` its `k` nearest rows of `known` with equal `keys`:
    the keys, lat, lon, `distance_m` (whole metres) and `id`.

    `asked` has the keys, lat and lon (degrees), each place once; `known` has an
    `id` besides. Equal distances are ordered by the smaller id. A place gets fewer
    rows if fewer fit its keys. NULL keys meet nothing. Of the rows at one place
    only the `k` with the smallest ids can be among the nearest of any, so a place with
    very many rows costs no more than others.
    """
    spark, keys = asked.sparkSession, list(keys)
    place = [*keys, "lat", "lon"]

    def kept(df: DataFrame) -> DataFrame:
        path = new_work_folder(spark, "nearest-places")
        df.write.parquet(path)
        return spark.read.parquet(path)

    nth = F.row_number().over(Window.partitionBy(*place).orderBy("id"))
    near = kept(known.withColumn("nth", nth).where(F.col("nth") <= k).drop("nth"))
    left = asked.select(*place).join(near.groupBy(*keys).agg(F.count("*").alias("in_all")), keys)
    small = F.col("in_all") <= SMALL_GROUP * k
    found = _nearest(left.where(small), near, keys, k, None).select(*place, F.inline("best"))
    left = left.where(~small)
    for columns in (*GRIDS, None):
        if left.isEmpty():
            break
        best = kept(_nearest(left, near, keys, k, columns))
        sure = best.where("certain") if columns else best
        found = found.unionByName(sure.select(*place, F.inline("best")))
        left = left.join(sure.select(*place), place, "left_anti")
    return found
