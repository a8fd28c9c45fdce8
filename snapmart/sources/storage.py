"""Stored tables: full replacement, per-partition merge, partition removal and
clustered writes, all through Spark's own writers and SQL.

Tables are plain Parquet folders, partitioned where a job rewrites or prunes
by a column. Nothing here deletes files directly: replacing or dropping data
is an overwrite that Spark commits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

#: Keys made of hexadecimal digits take half the room that they take under Spark's default.
COMPRESSION = "zstd"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at `path`."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at `path`, or an empty frame of `schema` when none exists yet."""
    if table_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as the whole content of the table at `path` and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _clustered(df: DataFrame, columns: Sequence[str], derived: Mapping[str, Column], tasks: int | None) -> DataFrame:
    """`df` in ranges of `columns`, sorted; `derived` columns are computed after the shuffle."""
    names, count = df.columns, () if tasks is None else (tasks,)
    ordered = df.drop(*derived).repartitionByRange(*count, *columns).sortWithinPartitions(*columns)
    return ordered.withColumns(dict(derived)).select(*names)


def write_clustered(
    df: DataFrame, path: str, partition_by: str, cluster_by: Sequence[str], mode: str = "overwrite",
    derived: Mapping[str, Column] | None = None, tasks: int | None = None,
) -> None:
    """Write partitioned by `partition_by`, rows sorted by `cluster_by` inside.

    Range partitioning on all these columns gives each task a contiguous slice, so
    every file holds a narrow range of the first cluster column and its Parquet
    min/max statistics let filters skip it. The last cluster column should have
    many values, so that a large group of equal leading ones can be split.

    `derived` gives columns of `df` that follow from its others, with how: they
    are computed where they are written, so that no shuffle carries them.

    `tasks` is the number of slices, for tables so large that each is worth a file;
    without it Spark chooses by compressed size.
    """
    ordered = _clustered(df, (partition_by, *cluster_by), derived or {}, tasks)
    ordered.write.mode(mode).option("compression", COMPRESSION).partitionBy(partition_by).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], cluster_by: Sequence[str] = (),
    derived: Mapping[str, Column] | None = None, tasks: int | None = None,
) -> None:
    """Replace exactly the partitions that `df` has rows for; others stay.

    Spark writes the new files to a staging folder and swaps each touched
    partition in at commit, so a failed run leaves the old partitions intact
    and a rerun is idempotent. The partitions may be read by `df` itself.
    `derived` and `tasks` are those of `write_clustered`.
    """
    if cluster_by:
        df = _clustered(df, (*partition_by, *cluster_by), derived or {}, tasks)
    # The write option takes precedence over the session setting, so
    # concurrent jobs in one session do not affect each other.
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _sql_literal(value) -> str:
    if value is None:
        return "null"
    text = str(value).replace("'", "''")
    return f"'{text}'"


def drop_partitions(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str],
    values: Iterable,
) -> None:
    """Remove every partition whose first partition column equals one of
    `values`, or whose leading columns equal it where a value is a tuple.

    The folder is registered as a temporary external catalog table (with
    static partition overwrite as its own option) and each matching partition
    is overwritten with no rows
    (`INSERT OVERWRITE ... PARTITION (first = v, rest...)`), which Spark
    commits by removing the matching folders. A value with no partition
    changes nothing, so dropping twice equals dropping once.
    """
    values = [v if isinstance(v, tuple) else (v,) for v in values if v is not None]
    if not values or not table_exists(spark, path):
        return
    schema = spark.read.parquet(path).schema
    name = f"snapmart_drop_{uuid.uuid4().hex[:12]}"
    cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    spark.sql(
        f"CREATE TABLE `{name}` ({cols_ddl}) USING parquet OPTIONS (partitionOverwriteMode 'static') "
        f"PARTITIONED BY ({parts}) LOCATION '{path}'"
    )
    try:
        spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")
        data_cols = [f for f in schema.fields if f.name not in partition_cols]
        for value in values:
            rest = partition_cols[len(value):]
            projection = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in [*data_cols, *[schema[c] for c in rest]]
            )
            spec = [f"`{c}` = {_sql_literal(v)}" for c, v in zip(partition_cols, value)] + [f"`{c}`" for c in rest]
            spark.sql(
                f"INSERT OVERWRITE TABLE `{name}` PARTITION ({', '.join(spec)}) SELECT {projection} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
