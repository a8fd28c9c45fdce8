"""Businesses behind host accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions import strict_integer
from snapmart.operators.groups import linked_groups
from snapmart.plans.staging import snapshot_of


def licence_number(text: Column | str) -> Column:
    """A licence text without white space and in upper case, NULL if it has fewer than five digits."""
    number = F.upper(F.regexp_replace(text, r"[\s\x0B\x{85}\p{Z}]", ""))
    return F.when(F.length(F.regexp_replace(number, "[^0-9]", "")) >= 5, number)


def linked_host_accounts(raw_listings: DataFrame) -> DataFrame:
    """Each host with its operator: all hosts that share a licence number, directly or through others.

    Each number links its hosts to the smallest of them, so a licence held by
    very many hosts adds one link per host, not one per pair.
    """
    rows = raw_listings.where(F.col("host_id").isNotNull()).select(
        strict_integer("host_id").alias("host_id"), strict_integer("id").alias("listing_id"),
        snapshot_of(raw_listings).alias("snapshot_date"), licence_number("license").alias("number"),
    )
    held = rows.where(F.col("number").isNotNull()).select("host_id", "number").distinct()
    smallest = held.groupBy("number").agg(F.min("host_id").alias("smallest"))
    links = held.join(smallest, "number").select("host_id", "smallest")
    groups = linked_groups(links).select(F.col("node").alias("host_id"), "first")
    hosts = rows.select("host_id").distinct().join(groups, "host_id", "left").select(
        "host_id", F.coalesce("first", "host_id").alias("operator_id")
    )
    newest = raw_listings.agg(F.max(snapshot_of(raw_listings))).first()[0]
    current = rows.where(F.col("snapshot_date") == F.lit(newest)).select("host_id", "listing_id").distinct()
    listings = current.join(hosts, "host_id").groupBy("operator_id").agg(F.count_distinct("listing_id").alias("listings"))
    sizes = hosts.groupBy("operator_id").agg(F.count(F.lit(1)).alias("operator_hosts"))
    totals = sizes.join(listings, "operator_id", "left")
    return hosts.join(totals, "operator_id").select(
        "host_id", "operator_id", "operator_hosts", F.coalesce("listings", F.lit(0)).cast("bigint").alias("operator_listings")
    )
