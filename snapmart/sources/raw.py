"""Raw snapshot tables: names, layouts and how to open them.

A raw table holds every payload column of a snapshot file as text, plus three
lineage columns: `_source_file` (path relative to the landing root),
`_file_row` (record number in that file, from 1) and `_loaded_at` (load time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listing_scrapes"
CALENDAR = "calendar_scrapes"
REVIEWS = "review_scrapes"
RAW_TABLES = (LISTINGS, CALENDAR, REVIEWS)

LANDING_FILES = "landing_files"
COPY_HISTORY = "copy_history"

# Load-log name of each raw table, and the landing folder of its entity.
LOG_TABLE_NAME = {LISTINGS: "LISTINGS", CALENDAR: "CALENDAR", REVIEWS: "REVIEWS"}
ENTITY_OF_TABLE = {LISTINGS: "listings", CALENDAR: "calendar", REVIEWS: "reviews"}
TABLE_OF_ENTITY = {v: k for k, v in ENTITY_OF_TABLE.items()}

LINEAGE_COLUMNS = ("_source_file", "_file_row", "_loaded_at")

# Listing columns of the wide (90-column) file layout, in file order.
LISTING_COLUMNS = (
    "id", "listing_url", "scrape_id", "last_scraped", "source", "name", "description",
    "neighborhood_overview", "picture_url", "host_id", "host_url", "host_profile_id",
    "host_profile_url", "host_name", "host_since", "hosts_time_as_user_years",
    "hosts_time_as_user_months", "hosts_time_as_host_years", "hosts_time_as_host_months",
    "host_location", "host_about", "host_response_time", "host_response_rate",
    "host_acceptance_rate", "host_is_superhost", "host_thumbnail_url", "host_picture_url",
    "host_neighbourhood", "host_listings_count", "host_total_listings_count",
    "host_verifications", "host_has_profile_pic", "host_identity_verified", "neighbourhood",
    "neighbourhood_cleansed", "neighbourhood_group_cleansed", "latitude", "longitude",
    "property_type", "room_type", "accommodates", "bathrooms", "bathrooms_text", "bedrooms",
    "beds", "amenities", "price", "price_quote_checkin_date", "price_quote_checkout_date",
    "price_quote_total_price", "price_quote_price_per_night", "price_quote_raw",
    "minimum_nights", "maximum_nights", "minimum_minimum_nights", "maximum_minimum_nights",
    "minimum_maximum_nights", "maximum_maximum_nights", "minimum_nights_avg_ntm",
    "maximum_nights_avg_ntm", "calendar_updated", "has_availability", "availability_30",
    "availability_60", "availability_90", "availability_365", "calendar_last_scraped",
    "number_of_reviews", "number_of_reviews_ltm", "number_of_reviews_l30d", "availability_eoy",
    "number_of_reviews_ly", "estimated_occupancy_l365d", "estimated_revenue_l365d",
    "first_review", "last_review", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_location", "review_scores_value", "license", "instant_bookable",
    "calculated_host_listings_count", "calculated_host_listings_count_entire_homes",
    "calculated_host_listings_count_private_rooms", "calculated_host_listings_count_shared_rooms",
    "reviews_per_month",
)

# Columns the wide layout added; the narrow (79-column) layout lacks them.
LISTING_WIDE_ONLY = (
    "host_profile_id", "host_profile_url", "hosts_time_as_user_years",
    "hosts_time_as_user_months", "hosts_time_as_host_years", "hosts_time_as_host_months",
    "price_quote_checkin_date", "price_quote_checkout_date", "price_quote_total_price",
    "price_quote_price_per_night", "price_quote_raw",
)
LISTING_NARROW_COLUMNS = tuple(c for c in LISTING_COLUMNS if c not in LISTING_WIDE_ONLY)

CALENDAR_COLUMNS = (
    "listing_id", "date", "available", "price", "adjusted_price", "minimum_nights", "maximum_nights",
)
CALENDAR_SHORT_COLUMNS = ("listing_id", "date", "available", "minimum_nights", "maximum_nights")

REVIEW_COLUMNS = ("listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments")

# Payload columns of each raw table, in table order.
TABLE_COLUMNS = {LISTINGS: LISTING_COLUMNS, CALENDAR: CALENDAR_COLUMNS, REVIEWS: REVIEW_COLUMNS}

# File layouts each entity has used; a file's header must equal one of them.
KNOWN_LAYOUTS = {
    LISTINGS: (LISTING_COLUMNS, LISTING_NARROW_COLUMNS),
    CALENDAR: (CALENDAR_COLUMNS, CALENDAR_SHORT_COLUMNS),
    REVIEWS: (REVIEW_COLUMNS,),
}


def table_path(folder: str, name: str) -> str:
    """Location of table `name` inside `folder` (a directory or object-store prefix)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open one stored table of `folder` by name."""
    return spark.read.parquet(table_path(folder, name))


class RawTables:
    """The raw snapshot tables and load metadata of one data folder, opened lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def listings(self) -> DataFrame:
        return self.table(LISTINGS)

    @property
    def calendar(self) -> DataFrame:
        return self.table(CALENDAR)

    @property
    def reviews(self) -> DataFrame:
        return self.table(REVIEWS)

    @property
    def landing_files(self) -> DataFrame:
        return self.table(LANDING_FILES)

    @property
    def copy_history(self) -> DataFrame:
        return self.table(COPY_HISTORY)
