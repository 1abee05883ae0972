"""Distributed ranks, running sums and medians over groups too large for one task.

A window sorts each group in a single task, which doesn't scale to groups such as all accounts in a month. Here the
rows are range partitioned on the group *and* the sort key, which splits any group evenly. Windows run within each
partition, and a summary table with one row per partition and group supplies the offsets across partitions.

Range boundaries are sampled and differ between evaluations, so the partitioned rows are materialised before reuse.
These operators therefore trigger Spark jobs when they are called.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.operators.skew import join_lookup
from tallycast.sources.scratch import materialise

_SLICE_KEYS = ["_group", "_slice"]

# The sketch's relative rank error is at most 1 / accuracy, a hundredth of the distance from the median to either bound.
_SKETCH_ACCURACY = 10_000
_MEDIAN_BOUND_QUANTILES = [0.49, 0.51]


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    key_columns = {"_group": F.struct(*group_by), "_slice": F.spark_partition_id()}
    return df.repartitionByRange(*group_by, *order_by).withColumns(key_columns)


def add_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add each amount's running sum within the group as ``<name>``, and the group total as ``final_<name>``.

    ``order_by`` must be unique within each group. The running sum of ``lit(1)`` gives a 1-based row number.
    """
    running_window = (
        Window.partitionBy(*_SLICE_KEYS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = _range_partition(df, group_by, order_by).withColumns(
        {f"_own_{name}": amount for name, amount in amounts.items()}
    )
    partitioned = materialise(
        partitioned.withColumns(
            {name: F.sum(f"_own_{name}").over(running_window) for name in amounts}
        )
    )

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned.groupBy(*_SLICE_KEYS).agg(
        *(F.sum(f"_own_{name}").alias(name) for name in amounts)
    )
    offsets = partition_totals.select(
        *_SLICE_KEYS,
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"final_{name}") for name in amounts),
    )
    return partitioned.join(offsets, _SLICE_KEYS).select(
        *df.columns,
        *((F.col(f"_before_{name}") + F.col(name)).alias(name) for name in amounts),
        *(f"final_{name}" for name in amounts),
    )


def rank_descending(
    df: DataFrame, group_by: Sequence[str], measure: str, *, identity: str, name: str
) -> DataFrame:
    """Rank rows within each group by a non-null measure, descending. Ties share a rank and leave a gap.

    ``identity`` must be unique within each group. It doesn't affect the rank, but lets a large tie span partitions.
    """
    local_rank = F.rank().over(
        Window.partitionBy(*_SLICE_KEYS).orderBy(F.desc(measure))
    )
    partitioned = materialise(
        _range_partition(df, group_by, [F.desc(measure), identity]).withColumn(
            "_rank", local_rank
        )
    )

    offset_window = Window.partitionBy("_group").orderBy("_slice")
    tie_window = Window.partitionBy("_group", "_last_value")
    offsets = (
        partitioned.groupBy(*_SLICE_KEYS)
        .agg(
            F.count("*").alias("_rows"),
            F.min(measure).alias("_last_value"),
            F.max("_rank").alias("_last_rank"),
        )
        .withColumn("_before", F.sum("_rows").over(offset_window) - F.col("_rows"))
        .withColumn(
            "_last_rank", F.min(F.col("_before") + F.col("_last_rank")).over(tie_window)
        )
        .select(
            *_SLICE_KEYS,
            "_before",
            F.lag("_last_value").over(offset_window).alias("_open_value"),
            F.lag("_last_rank").over(offset_window).alias("_open_rank"),
        )
    )
    is_boundary_tie = F.col(measure) == F.col("_open_value")
    rank = F.when(is_boundary_tie, F.col("_open_rank")).otherwise(
        F.col("_before") + F.col("_rank")
    )
    return partitioned.join(offsets, _SLICE_KEYS).select(
        *df.columns, rank.cast("int").alias(name)
    )


def exact_median(
    df: DataFrame, group_by: Sequence[str], measure: str, *, name: str
) -> DataFrame:
    """Compute each group's exact median, averaging the middle two for an even count. Keys and values must be non-null.

    Spark's ``median`` holds all values of a group in one task. Here a quantile sketch first bounds the median. Clamping
    values to those bounds preserves the median and leaves about 2% of them to shuffle and sort.
    The input is scanned twice.
    """
    quantiles = F.percentile_approx(measure, _MEDIAN_BOUND_QUANTILES, _SKETCH_ACCURACY)
    bounds = df.groupBy(*group_by).agg(
        quantiles[0].alias("_low"), quantiles[1].alias("_high")
    )
    clamped = F.least(F.greatest(measure, "_low"), "_high").alias(measure)
    histogram = join_lookup(df, bounds, group_by).groupBy(*group_by, clamped).count()
    cumulative_counts = add_running_sums(
        histogram, group_by, [measure], seen=F.col("count")
    )

    midpoint_offset = 2 * F.col("seen") - F.col("final_seen")
    lower = F.min(F.when(midpoint_offset >= 0, F.col(measure)))
    upper = F.min(F.when(midpoint_offset > 0, F.col(measure)))
    return cumulative_counts.groupBy(*group_by).agg((lower / 2 + upper / 2).alias(name))
