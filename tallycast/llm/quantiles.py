"""Mergeable quantile sketches with a bounded relative error (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a set of rows that count the values in buckets of geometrically growing width. Sketches merge by adding
their counts, so they can be built per task or per batch and combined later, and no result depends on row order.
A sketch has a few hundred rows regardless of the input size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build_sketch(
    df: DataFrame, group: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Return a ``count`` per ``group`` and ``bucket``. Values must be finite and non-negative; nulls are ignored."""
    bucket = F.coalesce(
        F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)), F.lit(_ZERO_BUCKET)
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, group: Sequence[str]) -> DataFrame:
    """Combine sketches into one per ``group``, exactly as if its values had been sketched together."""
    return sketches.groupBy(*group, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group: Sequence[str], **levels: float
) -> DataFrame:
    """Return one row per group with its value ``count`` and one quantile column per keyword in ``levels``."""
    group_window = Window.partitionBy(*group)
    cumulative_counts = merge(sketches, group).withColumns(
        {
            "seen": F.sum("count").over(group_window.orderBy("bucket")),
            "total": F.sum("count").over(group_window),
        }
    )
    bucket_value = F.pow(_BUCKET_GROWTH_FACTOR, "bucket") * (
        2 / (1 + _BUCKET_GROWTH_FACTOR)
    )
    return cumulative_counts.groupBy(*group).agg(
        F.max("total").alias("count"),
        *(
            F.min(F.when(F.col("seen") >= F.col("total") * level, bucket_value)).alias(
                name
            )
            for name, level in levels.items()
        ),
    )
