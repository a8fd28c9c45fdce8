"""Pick one row per key by an explicit order.

The rows are shuffled before they are sorted. Left to itself, Spark would sort
what each task read in order to drop rows before the shuffle, and a task may read
very many rows of a well compressed file. They stay in as many tasks as the session
has shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.session import shuffle_tasks


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], near: Sequence[Column] = ()) -> DataFrame:
    """Keep, for each distinct `keys` tuple, the row that sorts first by `order`.

    NULL key values form a group of their own. Ties beyond `order` pick any
    one of the tied rows, so `order` should end in columns that tell copies
    apart only when they are true copies.

    `near` holds expressions of the keys. Rows that agree in them go to the same
    task; if such rows also lie together in the input, the shuffle compresses
    them far better than rows scattered by their keys.
    """
    rank = "__first_per_key_rank"
    groups = {f"__near_{i}": column for i, column in enumerate(near)}
    together = df.withColumns(groups).repartition(shuffle_tasks(df.sparkSession), *(groups or keys))
    window = Window.partitionBy(*groups, *keys).orderBy(*order)
    return together.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank, *groups)
