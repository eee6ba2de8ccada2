"""Running totals and as-of sums that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cabstand.operators.lookup import Lookup
from cabstand.scratch import materialize
from cabstand.session import get_shuffle_partitions


def running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: str, sum_columns: Sequence[str]
) -> DataFrame:
    """Sum ``sum_columns`` per group and ``order_by`` value, and add exclusive running totals.

    The running totals are named ``<column>_before``. The sums are range-partitioned, accumulated
    within each partition, and then offset by the group's totals from the preceding partitions.
    """
    sum_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sum_columns]

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(name)

    partitioned_df = materialize(
        df.groupBy(*group_by, order_by)
        .agg(*sum_exprs)
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *group_by, order_by
        )
        .withColumn("_range", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*group_by).orderBy("_range")
    partition_totals_df = partitioned_df.groupBy(*group_by, "_range").agg(*sum_exprs)
    offsets_df = partition_totals_df.select(
        *group_by,
        "_range",
        F.row_number().over(group_window).alias("_place"),
        *(
            sum_preceding(name, group_window).alias(f"_start_{name}")
            for name in sum_columns
        ),
    )
    # Only a group continuing from the previous partition needs an offset: at most one per partition.
    joined_df = Lookup.compute(offsets_df.filter("_place > 1")).join_to(
        partitioned_df, [*group_by, "_range"], "left"
    )
    partition_window = Window.partitionBy(*group_by, "_range").orderBy(order_by)
    prior_totals = (
        F.nvl(F.col(f"_start_{name}"), F.lit(0)) + sum_preceding(name, partition_window)
        for name in sum_columns
    )
    aliased_totals = (
        total.alias(f"{name}_before") for name, total in zip(sum_columns, prior_totals)
    )
    return joined_df.select(*group_by, order_by, *sum_columns, *aliased_totals)


def with_prior_totals(
    df: DataFrame,
    events_df: DataFrame,
    group_by: Sequence[str],
    time_column: str,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add to each row the totals of ``sum_columns`` over its group's strictly earlier events.

    Rows and events are unioned and accumulated in time order to avoid a range join. Rows with a
    null time or group key get null totals.
    """
    keys = [*group_by, time_column]
    probe_df = df.select(*keys, F.lit(1).alias("_asked"))
    union_df = probe_df.unionByName(
        events_df.select(*keys, *sum_columns), allowMissingColumns=True
    )
    totals_df = running_totals(
        union_df.dropna(subset=keys), group_by, time_column, [*sum_columns, "_asked"]
    )
    prior_totals_df = totals_df.filter("_asked > 0").select(
        *keys, *(f"{name}_before" for name in sum_columns)
    )
    return Lookup.compute(prior_totals_df.toDF(*keys, *sum_columns)).join_to(
        df, keys, "left"
    )
