"""Run a NumPy solver on complete time series in Arrow batches.

Spark packs each series into one row, so a batch sends thousands of series to Python at once and only the numeric
arrays are serialised. Keys and other columns stay in the JVM. Series of equal length are then stacked into matrices
and solved together, which amortises NumPy's per-call overhead.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast import forecasting
from tallycast.functions.dates import month_number
from tallycast.operators.series import Keys
from tallycast.schemas import Schema, to_ddl

# Pickle the solvers by value so that executors need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(forecasting)

# Monthly data points per solver call, across all stacked series. This bounds the solver's memory usage.
_MAX_POINTS_PER_BATCH = 20_000


def pack(series: DataFrame, keys: Keys) -> DataFrame:
    """Collect each series into one row with its keys and time-ordered ``months`` (month numbers) and ``values``.

    Partial aggregation doesn't reduce the size of lists, so repartition first and collect once.
    """
    points = F.sort_array(
        F.collect_list(F.struct(month_number("ds").alias("month"), "y"))
    )
    finite_df = series.filter(F.abs("y") < float("inf"))
    packed_df = finite_df.repartition(*keys).groupBy(*keys).agg(points.alias("points"))
    return packed_df.select(
        *keys, F.col("points.month").alias("months"), F.col("points.y").alias("values")
    )


def apply_solver(
    solver: Callable[..., dict],
    result_schema: Schema,
    *inputs: Column | str,
    **solver_kwargs,
) -> Column:
    """Apply the solver to each row's ``inputs`` (``months`` and ``values`` by default) and return a struct column.

    The first input must be an array, and other array inputs must match its length. The solver takes and returns NumPy
    arrays with one row per series. Masked values become null in scalar results and are dropped from array results.
    """
    fields = list(result_schema)

    def to_numpy(column: pa.Array) -> np.ndarray:
        if column.type.num_fields:
            return (
                column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
            )
        return column.to_numpy(zero_copy_only=False)

    def to_arrow(values: np.ndarray) -> pa.Array:
        if values.ndim == 1:
            return pa.array(values)
        return pa.ListArray.from_arrays(
            np.r_[0, np.ma.count(values, axis=1).cumsum()], np.ma.compressed(values)
        )

    def solve_batch(*columns: pa.Array) -> pa.Array:
        lengths = columns[0].value_lengths().to_numpy()
        order = np.argsort(lengths, kind="stable")
        chunks = []
        length_breaks = np.diff(lengths[order])
        size_breaks = np.diff(lengths[order].cumsum() // _MAX_POINTS_PER_BATCH)
        for indices in np.split(order, np.flatnonzero(length_breaks | size_breaks) + 1):
            result = solver(
                *(to_numpy(column.take(indices)) for column in columns), **solver_kwargs
            )
            chunks.append(
                pa.StructArray.from_arrays(
                    [to_arrow(result[name]) for name in fields], fields
                )
            )
        return pa.concat_arrays(chunks).take(np.argsort(order))

    # Solvers are deterministic, but this flag stops Spark from re-evaluating the UDF for a filter on its result.
    return F.arrow_udf(solve_batch, to_ddl(result_schema)).asNondeterministic()(
        *(inputs or ("months", "values"))
    )
