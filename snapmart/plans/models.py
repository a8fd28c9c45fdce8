"""The model graph over one set of raw tables, built lazily by name.

Each property returns a DataFrame plan; nothing runs until an action. A job
asks for the models it needs and Spark plans them as one query, pruning every
raw column no model reads.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from snapmart.plans import marts, staging
from snapmart.sources.raw import RawTables
from snapmart.sources.storage import COMPRESSION


class SnapshotModels:
    """Staging views and marts derived from the three raw snapshot tables."""

    def __init__(self, raw_listings: DataFrame, raw_calendar: DataFrame, raw_reviews: DataFrame):
        self.raw_listings = raw_listings
        self.raw_calendar = raw_calendar
        self.raw_reviews = raw_reviews
        self._stored: set[str] = set()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> SnapshotModels:
        raw = RawTables(spark, folder)
        return cls(raw.listings, raw.calendar, raw.reviews)

    @property
    def spark(self) -> SparkSession:
        return self.raw_listings.sparkSession

    # staging
    @cached_property
    def calendar_lineage(self) -> DataFrame:
        return staging.calendar_with_lineage(self.raw_calendar)

    @cached_property
    def stg_calendar(self) -> DataFrame:
        return self.calendar_lineage.select(*staging.STG_CALENDAR_COLUMNS)

    @cached_property
    def calendar_days(self) -> DataFrame:
        return staging.calendar_days(self.calendar_lineage)

    @cached_property
    def listings_lineage(self) -> DataFrame:
        return staging.listings_with_lineage(self.raw_listings)

    @cached_property
    def stg_listings(self) -> DataFrame:
        return self.listings_lineage.select(*staging.STG_LISTINGS_COLUMNS)

    @cached_property
    def listing_per_snapshot(self) -> DataFrame:
        return staging.listing_per_snapshot(self.listings_lineage)

    @cached_property
    def stg_hosts(self) -> DataFrame:
        return staging.stg_hosts(self.raw_listings)

    @cached_property
    def hosts_lineage(self) -> DataFrame:
        return staging.hosts_with_lineage(self.raw_listings)

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw_reviews)

    @cached_property
    def review_sightings(self) -> DataFrame:
        return staging.reviews_with_lineage(self.raw_reviews)

    # marts
    @cached_property
    def dim_host(self) -> DataFrame:
        return marts.dim_host(self.stg_hosts)

    @cached_property
    def dim_listing(self) -> DataFrame:
        return marts.dim_listing(self.listing_per_snapshot)

    @cached_property
    def fct_reviews(self) -> DataFrame:
        return marts.fct_reviews(self.stg_reviews)

    @cached_property
    def fct_calendar_day(self) -> DataFrame:
        return marts.fct_calendar_day(
            self.calendar_days, self.listing_per_snapshot, self.dim_listing, self.dim_host, self.calendar_lineage
        )

    @property
    def calendar_fact_days(self) -> DataFrame:
        """The calendar fact's rows without its dimension keys.

        The fact holds exactly one row per deduplicated calendar day, so
        reports that need no version keys read these rows and skip the key
        joins (which the optimizer cannot drop on its own). A stored fact is
        read instead when there is one.
        """
        source = self.fct_calendar_day if "fct_calendar_day" in self._stored else self.calendar_days
        return source.select(
            "listing_id", "calendar_date", "is_available", "price", "minimum_nights", "snapshot_date"
        )

    @cached_property
    def est_occupancy(self) -> DataFrame:
        return marts.est_occupancy(self.fct_reviews, self.calendar_fact_days)

    @cached_property
    def pricing_gap(self) -> DataFrame:
        return marts.pricing_gap(self.stg_listings, self.dim_listing)

    def dim_date(self, as_of: dt.date) -> DataFrame:
        return marts.dim_date(self.spark, as_of)

    def publish(self, name: str, df: DataFrame) -> None:
        """Use `df` (a stored copy) as model `name` from now on."""
        self.__dict__[name] = df
        self._stored.add(name)

    def __getitem__(self, name: str) -> DataFrame:
        """A model by its name, e.g. `models["dim_host"]`."""
        return getattr(self, name)

    def stored(self, names: tuple[str, ...], folder: str) -> dict[str, DataFrame]:
        """Write the named models under `folder`, in the order given, and
        return them read back.

        Later models in `names` are built from the stored copies of earlier
        ones, so each model is computed once and its lineage is cut; list
        models in dependency order.
        """
        out = {}
        for name in names:
            path = f"{folder}/{name}"
            self[name].write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
            out[name] = self.spark.read.parquet(path)
            self.publish(name, out[name])
        return out
