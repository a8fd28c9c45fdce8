"""Reviews seen by who wrote them: listings that share guests, and reviews published without names."""

from __future__ import annotations

import hashlib
import hmac
import secrets
import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions import strict_integer
from snapmart.plans.staging import first_sightings
from snapmart.session import checkpoint_root

#: Guests of more listings than this do not meet listing by listing.
FREQUENT_GUEST = 1000
COMPETITORS = 10


def _similarity(shared: str, guests: str, other_guests: str) -> Column:
    return F.round(F.col(shared) / F.sqrt(F.col(guests).cast("double") * F.col(other_guests)), 6)


def _best(rows: DataFrame, of: str, candidate: str, k: int) -> DataFrame:
    """The first `k` candidates of each `of`, with their place in `position`."""
    order = (F.desc("similarity"), F.desc("shared_guests"), F.col(candidate))
    return rows.withColumn("position", F.row_number().over(Window.partitionBy(of).orderBy(*order))).where(F.col("position") <= k)


def _through_frequent_guests(listings: DataFrame, k: int) -> DataFrame:
    """Each listing's best candidates, judged by their common frequent guests alone.

    Listings with equally many guests and the same frequent ones are alike to
    every other listing, so kinds are compared, not listings, and only the
    lowest ids of a kind can be among the best. One more than asked for is
    kept, since a listing may find itself.
    """
    known = listings.where(F.size("frequent") > 0)
    kind = ["frequent", "guests"]
    lowest = known.withColumn("place", F.row_number().over(Window.partitionBy(*kind).orderBy("listing_id"))).where(F.col("place") <= k + 1)
    kinds = lowest.groupBy(*kind).agg(F.min("listing_id").alias("kind"), F.collect_list("listing_id").alias("ids"))
    own = kinds.select("kind", "guests", F.explode("frequent").alias("guest"))
    other = own.select(F.col("kind").alias("other_kind"), F.col("guests").alias("other_guests"), "guest")
    alike = own.join(other, "guest").groupBy("kind", "guests", "other_kind", "other_guests").agg(F.count(F.lit(1)).alias("shared_guests"))
    near = _best(alike.withColumn("similarity", _similarity("shared_guests", "guests", "other_guests")), "kind", "other_kind", k + 1)
    ids = kinds.select(F.col("kind").alias("other_kind"), F.explode("ids").alias("competitor_id"))
    found = _best(near.drop("position").join(ids, "other_kind"), "kind", "competitor_id", k + 1)
    members = known.join(kinds.select(*kind, "kind"), kind).select("listing_id", "kind")
    return members.join(found, "kind").where("listing_id <> competitor_id").select("listing_id", "competitor_id", "shared_guests", "similarity")


def competing_listings(fct_reviews: DataFrame, frequent_guest: int = FREQUENT_GUEST, k: int = COMPETITORS) -> DataFrame:
    """The `k` listings that share most guests with each listing.

    Listings meet through their common guests. A guest of more than
    `frequent_guest` listings would bring too many pairs: such guests are kept
    as a list beside each listing instead and added to the pairs that other
    guests form. Pairs that only they form are found by kinds of listings. The
    result is the same for any `frequent_guest`.
    """
    checkpoint_root(fct_reviews.sparkSession)
    stays = fct_reviews.where("listing_id IS NOT NULL AND reviewer_id IS NOT NULL").select(
        "listing_id", F.col("reviewer_id").alias("guest")
    ).distinct().checkpoint()
    frequent = stays.groupBy("guest").count().where(F.col("count") > frequent_guest).select("guest", F.col("guest").alias("frequent"))
    marked = stays.join(frequent, "guest", "left")
    listings = marked.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("guests"), F.sort_array(F.collect_list("frequent")).alias("frequent")
    ).checkpoint()
    usual = marked.where(F.col("frequent").isNull()).select("guest", "listing_id")
    pairs = usual.join(usual.withColumnRenamed("listing_id", "competitor_id"), "guest").where("listing_id < competitor_id")
    counted = pairs.groupBy("listing_id", "competitor_id").agg(F.count(F.lit(1)).alias("usual"))
    other = listings.select(
        F.col("listing_id").alias("competitor_id"), F.col("guests").alias("other_guests"), F.col("frequent").alias("other_frequent")
    )
    known = counted.join(listings, "listing_id").join(other, "competitor_id").withColumn(
        "shared_guests", F.col("usual") + F.size(F.array_intersect("frequent", "other_frequent"))
    ).select("listing_id", "competitor_id", "shared_guests", _similarity("shared_guests", "guests", "other_guests").alias("similarity"))
    mirrored = known.select(
        F.col("competitor_id").alias("listing_id"), F.col("listing_id").alias("competitor_id"), "shared_guests", "similarity"
    )
    found = known.unionByName(mirrored).unionByName(_through_frequent_guests(listings, k))
    # A pair found both ways counts with all its guests.
    whole = found.groupBy("listing_id", "competitor_id").agg(F.max("shared_guests").alias("shared_guests"), F.max("similarity").alias("similarity"))
    return _best(whole, "listing_id", "competitor_id", k).select("listing_id", "position", "competitor_id", "shared_guests", "similarity")


WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
MASK = "[name]"


def _comparable(word: str) -> str:
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", word).lower())


def mask_names(text: str | None, names: list[str | None]) -> str | None:
    """The text with each whole word that occurs in one of the names replaced by a mask.

    Case and the way accents are written make no difference; all else in the text stays.
    """
    if text is None:
        return None
    words = {_comparable(w) for name in names if name for w in WORD.findall(name)}
    return WORD.sub(lambda m: MASK if _comparable(m[0]) in words else m[0], text)


def anonymous_reviews(raw_reviews: DataFrame, raw_listings: DataFrame, secret: bytes | None = None) -> DataFrame:
    """Each review once, its guest under a pseudonym and the names of guest and hosts masked in the text.

    A pseudonym is a keyed hash of the guest's id. Who lacks the secret cannot
    compute it, even with a list of all ids. Without a `secret` a new one is drawn
    and forgotten, so guests cannot be followed from one publication to the
    next. It travels inside the function, not in the query plan or its logs.
    """
    key = secret or secrets.token_bytes(32)

    @F.pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: None if i is None else hmac.new(key, i.encode(), hashlib.sha256).hexdigest()[:32])

    @F.pandas_udf("string")
    def masked(texts: pd.Series, guests: pd.Series, hosts: pd.Series) -> pd.Series:
        return pd.Series([mask_names(t, [g, *(() if h is None else h)]) for t, g, h in zip(texts, guests, hosts)], dtype=object)

    hosts = raw_listings.select(strict_integer("id").alias("listing_id"), "host_name").groupBy("listing_id").agg(
        F.collect_set("host_name").alias("hosts")
    )
    return first_sightings(raw_reviews, "reviewer_name", "comments").join(hosts, "listing_id", "left").select(
        "review_id", "listing_id", "review_date", pseudonym(F.col("reviewer_id").cast("string")).alias("guest"),
        masked("comments", "reviewer_name", "hosts").alias("comments"),
    )
