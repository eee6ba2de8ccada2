"""Salting to spread the rows of hot keys across multiple tasks.

Adaptive query execution splits partitions by size in bytes, so it misses skew from duplicate
rows, which compress very well. This module therefore also detects hot keys by row count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.columns import content_hash
from cabstand.session import get_shuffle_partitions

SALT = "_salt"

# Groups with at least this fraction of the rows are salted.
HOT_KEY_FRACTION = 0.05
MIN_ROWS_PER_SALT = 2_000
MAX_COUNTED_GROUPS = 1_000

# Row counts of a table's largest groups, keyed by ``hash_group_key``.
GroupSizes = Mapping[int, int]


def with_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    """Add a salt from 0 to ``num_salts`` - 1 that is stable across task retries.

    The salt is a hash of the row's content and its partition id, which separates duplicate rows.
    """
    with_origin_df = df.withColumn("_origin", F.spark_partition_id())
    salt = F.when(
        num_salts > 1, F.pmod(content_hash(with_origin_df), num_salts)
    ).otherwise(0)
    return with_origin_df.withColumn(SALT, salt).drop("_origin")


def hash_group_key(*columns: Column | str) -> Column:
    """Hash grouping columns of any type, including nulls, into a single 64-bit key."""
    return F.xxhash64(*columns)


def repartition_salted(
    df: DataFrame, columns: Sequence[str], group_sizes: GroupSizes | None = None
) -> DataFrame:
    """Repartition by ``columns``, salting hot keys in proportion to their row counts.

    The largest groups are counted unless ``group_sizes`` is given. The sizes only affect
    partitioning, so estimates are sufficient.
    """
    group_key = hash_group_key(*columns)
    if group_sizes is None:
        group_sizes = dict(
            df.groupBy(group_key)
            .count()
            .orderBy(F.desc("count"))
            .take(MAX_COUNTED_GROUPS)
        )
    total_rows = sum(group_sizes.values())
    # Salted keys are hash-partitioned, so several per task balance the load better than one.
    rows_per_salt = max(
        total_rows / get_shuffle_partitions(df.sparkSession) / 4, MIN_ROWS_PER_SALT
    )
    salt_counts = [
        F.when(group_key == key_hash, math.ceil(row_count / rows_per_salt))
        for key_hash, row_count in group_sizes.items()
        if row_count >= total_rows * HOT_KEY_FRACTION
    ]
    salted_df = with_salt(df, F.coalesce(*salt_counts, F.lit(1)))
    return salted_df.hint("rebalance", *columns, SALT).drop(SALT)


def repartition_salted_single_pass(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`repartition_salted`, for input that is read once and cannot be counted first.

    Each group is spread over up to half of the partitions, based on its rows' source partition ids.
    A hot key spans many source partitions and is spread widely, while a group from a single source
    partition stays together.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    salt_offset = F.spark_partition_id() % math.ceil(num_partitions / 2)
    salted_df = df.withColumn(
        SALT, F.pmod(F.hash(*columns), F.lit(num_partitions)) + salt_offset
    )
    return salted_df.repartitionById(num_partitions, SALT).drop(SALT)
