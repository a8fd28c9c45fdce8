"""Stable assignment of documents to output shards.

Jump consistent hashing (Lamping and Veach, 2014) maps a key to one of n shards
with no ring or table. Going from n to n + 1 shards moves about 1 / (n + 1) of
the keys, all of them into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.common import stored


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key, all keys stepped together."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    jump = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        jump[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column | str, shards: int) -> Column:
    """Shard number of a key column; a NULL key counts as one fixed key."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def assign(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return assign(F.xxhash64(key))


def assign_shards(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its size and checksum, its shard out of `shards`,
    its place in that shard, and its shard once one more is appended.

    `size` is the text's UTF-8 bytes plus 8 for the id (NULL text: 8) and
    `text_crc32` its checksum (NULL text: that of an empty one). Equal keys,
    repeated rows included, share a shard. `slot` numbers the rows of a shard
    from 0 without gaps. Slots are counted per (stored partition, shard) and
    moved by the rows before that partition, so no task holds a whole shard.
    """
    rows = stored(
        documents.select(
            F.col(key),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
            shard_of(key, shards).alias("shard"),
            shard_of(key, shards + 1).alias("grown_shard"),
            F.spark_partition_id().alias("part"),
        ),
        "shard-assignment",
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("shard", "part").orderBy(key, "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(inside) - 1)
        .join(offsets, ["shard", "part"])
        .select(
            key, "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("offset") + F.col("place")).cast("long").alias("slot"), "grown_shard",
        )
    )
