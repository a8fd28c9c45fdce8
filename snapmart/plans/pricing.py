"""Reports that help to price a listing: its nearest comparable listings, what
amenities are worth, and a forecast from earlier snapshots."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions import lenient_integer, parse_money, relative_change_4dp, strict_integer, to_cents
from snapmart.operators.dedup import first_per_key
from snapmart.operators.nearest import nearest_neighbours
from snapmart.plans.marts import latest_snapshot, median_from_doubled_cents
from snapmart.plans.staging import LINEAGE, row_order, snapshot_of

COMPARABLES = 10

#: What the forecast learns from; none of these states a price or a revenue.
KINDS = ("room_type", "neighbourhood", "property_type")
SIZES = ("accommodates", "bedrooms", "beds", "minimum_nights")


def _degrees(name: str, limit: float) -> Column:
    value = F.col(name).try_cast("double")
    return F.when(F.abs(value) <= limit, value).alias(name)


def current_listings(raw_listings: DataFrame) -> DataFrame:
    """Listings of the newest snapshot of the whole table, one row each: the one
    with the lowest record number, then file."""
    typed = raw_listings.select(
        strict_integer("id").alias("listing_id"), "room_type", lenient_integer("accommodates").alias("accommodates"),
        parse_money("price").alias("price"), _degrees("latitude", 90.0), _degrees("longitude", 180.0), "amenities",
        snapshot_of(raw_listings).alias("snapshot_date"), *LINEAGE,
    )
    return first_per_key(latest_snapshot(typed), ("listing_id",), row_order())


def nearest_comparable_listings(raw_listings: DataFrame, count: int = COMPARABLES) -> DataFrame:
    """For each current listing the `count` nearest others with a price that have
    the same room type and sleep as many guests.

    Listings without a room type, size or valid coordinates take no part.
    Equal distances (in whole metres) are ordered by listing id.
    """
    keys, place = ["room_type", "accommodates"], ["room_type", "accommodates", "lat", "lon"]
    here = current_listings(raw_listings).withColumnsRenamed({"latitude": "lat", "longitude": "lon"}).dropna(subset=place)
    known = here.where("price IS NOT NULL").select(*place, F.struct("listing_id", "price").alias("id"))
    # One more, since a listing is the nearest to itself.
    near = nearest_neighbours(here.select(*place).distinct(), known, keys, count + 1)
    pairs = here.select("listing_id", *place).join(near, place).where("id.listing_id <> listing_id")
    position = F.row_number().over(Window.partitionBy("listing_id").orderBy("distance_m", "id.listing_id"))
    return pairs.withColumn("position", position).where(F.col("position") <= count).select(
        "listing_id", "position", F.col("id.listing_id").alias("comparable_id"), "distance_m",
        F.col("id.price").alias("comparable_price"),
    )


def amenity_names(text: str) -> Column:
    """Distinct names of a JSON list, trimmed and lower-cased; none if it is unreadable."""
    names = F.transform(F.from_json(text, "array<string>"), lambda n: F.lower(F.trim(n)))
    return F.array_distinct(F.filter(names, lambda n: n != ""))


def amenity_price_premium(raw_listings: DataFrame) -> DataFrame:
    """Per room type and amenity: median price of the current listings with and
    without it, and the relative difference.

    Listings become price histograms first. The listings without an amenity are
    the room type's histogram less that of the listings with it, so no amenity is
    joined to the listings that lack it.
    """
    priced = current_listings(raw_listings).where("price IS NOT NULL").select(
        "room_type", to_cents("price").alias("cents"), F.explode_outer(amenity_names("amenities")).alias("amenity"), "listing_id"
    )
    room = F.struct("room_type").alias("room")  # NULL is a group like any other
    having = priced.where("amenity IS NOT NULL").groupBy(room, "amenity", "cents").agg(F.count("*").alias("n_with"))
    every = priced.select(room, "cents", "listing_id").distinct().groupBy("room", "cents").agg(F.count("*").alias("n"))
    histogram = (
        having.select("room", "amenity").distinct().join(every, "room")
        .join(having, ["room", "amenity", "cents"], "left")
        .withColumn("n_with", F.coalesce("n_with", F.lit(0)))
        .withColumn("n_without", F.col("n") - F.col("n_with"))
    )
    group = Window.partitionBy("room", "amenity")
    upto = group.orderBy("cents")
    for side in ("with", "without"):
        histogram = histogram.withColumn(f"upto_{side}", F.sum(f"n_{side}").over(upto)).withColumn(
            f"all_{side}", F.sum(f"n_{side}").over(group)
        )

    def doubled_median(side: str) -> Column:
        """The two middle prices added up; both are the same for an odd count."""
        total, seen = F.col(f"all_{side}"), F.col(f"upto_{side}")
        lower, upper = F.floor((total + 1) / 2), F.floor(total / 2) + 1
        return F.min(F.when((total > 0) & (seen >= lower), F.col("cents"))) + F.min(F.when(seen >= upper, F.col("cents")))

    medians = histogram.groupBy("room", "amenity").agg(
        F.max("all_with").alias("listings_with"), F.max("all_without").alias("listings_without"),
        doubled_median("with").alias("median2_with"), doubled_median("without").alias("median2_without"),
    )
    return medians.select(
        "room.room_type", "amenity", "listings_with", "listings_without",
        median_from_doubled_cents("median2_with").alias("median_with"),
        median_from_doubled_cents("median2_without").alias("median_without"),
        relative_change_4dp("median2_with", "median2_without").alias("premium"),
    )


def price_forecast(listing_per_snapshot: DataFrame) -> DataFrame:
    """A forecast of the price of every listing in the newest snapshot.

    Input has one typed row per listing and snapshot. A listing that had a price
    above 0 before keeps its last one. For the others, a linear model of the
    logarithm of the price is fitted on all earlier priced rows; kinds and sizes that
    are missing or were never seen count as a kind of their own. Nothing is
    learned from the newest snapshot, and without any earlier price there is no row.
    """
    newest = F.lit(listing_per_snapshot.agg(F.max("snapshot_date")).first()[0]).cast("date")
    now = listing_per_snapshot.where(F.col("snapshot_date") == newest)
    earlier = listing_per_snapshot.where((F.col("snapshot_date") < newest) & (F.col("price") > 0))
    schema = "listing_id bigint, actual_price decimal(10,2), predicted_price double"
    if earlier.isEmpty():
        return listing_per_snapshot.sparkSession.createDataFrame([], schema)

    def described(rows: DataFrame) -> DataFrame:
        return rows.select(
            "listing_id", "price", F.log(F.col("price").cast("double")).alias("label"),
            *[F.coalesce(c, F.lit("")).alias(c) for c in KINDS],
            *[F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double")).alias(c) for c in SIZES],
            *[F.col(c).isNull().cast("double").alias(f"no_{c}") for c in SIZES],
        )

    indexed = [f"{c}_index" for c in KINDS]
    marked = [f"{c}_mark" for c in KINDS]
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(KINDS), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=marked, handleInvalid="keep"),
        VectorAssembler(inputCols=[*marked, *SIZES, *[f"no_{c}" for c in SIZES]], outputCol="features"),
        LinearRegression(regParam=0.001, solver="l-bfgs", maxIter=50),
    ]).fit(described(earlier).drop("price"))
    last = earlier.groupBy("listing_id").agg(F.max_by("price", "snapshot_date").cast("double").alias("last_price"))
    guessed = model.transform(described(now).drop("label")).join(last, "listing_id", "left")
    # Far outside of what was learned, the model's exponent could overflow.
    fitted = F.exp(F.greatest(F.least("prediction", F.lit(18.0)), F.lit(-4.0)))
    return guessed.select("listing_id", F.col("price").alias("actual_price"), F.coalesce("last_price", fitted).alias("predicted_price"))
