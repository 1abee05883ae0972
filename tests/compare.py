"""Order-independent comparison of Spark results with DuckDB results or other Spark results."""

import math
from datetime import date, datetime
from operator import itemgetter

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tallycast.queries.inputs import INPUT_TABLES
from tallycast.queries.inputs_sql import SERIES_CTE


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _to_sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (1, value.timestamp() if isinstance(value, datetime) else value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort by non-float columns first, so rows align even if their floats differ slightly."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(zip(*(map(_to_sort_key, column.to_pylist()) for column in columns)))


def _is_close(left: tuple, right: tuple, tolerance: float) -> bool:
    return left == right or (
        isinstance(left[-1], float)
        and isinstance(right[-1], float)
        and abs(left[-1] - right[-1]) <= tolerance
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removesuffix("_view"))
        for field in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance: float = 0.0
) -> None:
    """Assert that columns, types and rows match, including duplicates. Floats may differ by ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        ), f"{left} != {right}"


def month_number(day: date) -> int:
    return day.year * 12 + day.month - 1


def group_by_series(df: DataFrame, *extra_keys: str) -> dict[str | tuple, list[Row]]:
    """Collect rows grouped by series key, in chronological order."""
    time_columns = [name for name in ("date", "ds") if name in df.columns]
    get_key = itemgetter("product", *extra_keys)
    groups = {}
    for row in sorted(
        df.collect(), key=lambda row: [row[name] for name in time_columns]
    ):
        groups.setdefault(get_key(row), []).append(row)
    return groups


def collect_series_arrays(
    series_df: DataFrame, *extra_keys: str
) -> dict[str | tuple, tuple[np.ndarray, np.ndarray]]:
    """Collect the month numbers and values of each series as NumPy arrays."""
    return {
        key: (
            np.array([month_number(row.ds) for row in rows]),
            np.array([row.y for row in rows]),
        )
        for key, rows in group_by_series(series_df, *extra_keys).items()
    }


def load_revenue_series(
    data_dir: str, min_history: int = 1
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Load the month numbers and values of each revenue ledger series using DuckDB."""
    sql = f"WITH {SERIES_CTE} SELECT product, list(t - 1 ORDER BY t), list(y ORDER BY t) FROM series GROUP BY product"
    rows = zip(*run_sql(sql, data_dir).to_pydict().values())
    return {
        product: (np.array(months), np.array(values))
        for product, months, values in rows
        if len(months) >= min_history
    }
