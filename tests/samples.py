"""Test data builders. All data is synthetic, including the deliberately corrupted text."""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallycast import schemas
from tallycast.queries.inputs import INPUT_TABLES

NAN, INF = math.nan, math.inf
RUN_DATE = date(2024, 12, 31)
HEADER = ",".join(schemas.RAW_SALES)
LINE = "A,2024-03-05,ALPHA,EYE,PANEL,FIELD,ZIP1,ACC1,10,100.0,1000.0,NY,REP1"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow(rows, schema: schemas.Schema) -> pa.Table:
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_df(
    spark: SparkSession, rows, schema: schemas.Schema = schemas.BRONZE
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples, using the bronze schema by default."""
    return spark.createDataFrame(to_arrow(rows, schema))


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def list_data_files(table_dir: str, suffix: str = "parquet") -> set[str]:
    """Return the paths of a table's data files, relative to the table directory."""
    paths = (
        path.relative_to(table_dir) for path in Path(table_dir).rglob(f"*.{suffix}")
    )
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def at(day: int, hour: int = 12) -> datetime:
    """Return a UTC ingestion timestamp, where day 1 is 2024-12-01."""
    return datetime(2024, 11, 30, hour, tzinfo=UTC) + timedelta(days=day)


def sale(record_id: str | None = "A", **overrides) -> dict:
    """Build a valid bronze row and apply any column overrides."""
    values = [
        "2024-03-05",
        "ALPHA",
        "EYE",
        "PANEL",
        "FIELD",
        "ZIP1",
        "ACC1",
        10,
        100.0,
        1000.0,
        "NY",
        "REP1",
    ]
    return (
        dict(zip(schemas.BRONZE, [record_id, *values, at(1), "a.csv", "1.0.0"]))
        | overrides
    )


def month(month_index: int) -> date:
    """Return the first day of a month, where index 0 is January 2019."""
    return date(2019 + month_index // 12, month_index % 12 + 1, 1)


def seasonal_trend(month_index: int) -> float:
    """Evaluate a noise-free linear trend with sinusoidal yearly seasonality."""
    return (
        10_000
        + 50 * month_index
        + 1_500 * math.sin(2 * math.pi * (month_index + 1.3) / 12)
    )


def create_series_df(spark: SparkSession, **series: dict[int, float]) -> DataFrame:
    """Create a DataFrame of monthly time series, each given as a mapping from :func:`month` index to value."""
    rows = [
        (name, month(index), float(y))
        for name, values in series.items()
        for index, y in values.items()
    ]
    return create_df(spark, rows, schemas.BOOKINGS)


def generate_dirty_sales(num_rows: int, seed: int) -> list[dict]:
    """Generate bronze rows from small value pools so duplicates, ties and all kinds of invalid values are common."""
    rng = random.Random(seed)

    def sample(typical_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical_values)

    dates = [
        f"{year}-{mon:02}-{day}"
        for year in (2023, 2024)
        for mon in (1, 2, 4, 7, 12)
        for day in ("01", "28")
    ]
    edge_dates = [
        None,
        "",
        "junk",
        "2023-02-30",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05 10:00:00",
        "+12024-01-01",
    ]
    edge_dates += [
        "0000-01-01",
        "2024-02-29",
        "2024-12-31",
        "2025-01-01",
        "2025-01-31",
        "2025-02-01",
        "1999-09-09",
    ]
    edge_products = [
        None,
        "",
        "  ",
        " alpha ",
        "\tALPHA",
        "Crème",
        'SAY "HI", 2\\',
        "GAMMA ",
        "ΩMEGA 倉庫 " * 300,
    ]
    return [
        sale(
            sample(
                [f"id{rng.randrange(num_rows)}"],
                [None, "", "hot", "hot", "hot", "hot", "ID1", " id1"],
            ),
            sale_date=sample(dates, edge_dates),
            product=sample(["ALPHA", "BETA", "GAMMA", "DELTA"], edge_products),
            category=sample(
                ["EYE", "BONE/JOINT"], [None, "", " ", "eye ", "007", "R&D 100%+x=y"]
            ),
            subject_area=sample(["PANEL", "FEED"], [None, "", " panel"]),
            sales_team=sample(
                ["FIELD", "INSIDE", "TENDER"], [None, " ", "Field", "unknown"]
            ),
            zip_code=sample(["ZIP1", "ZIP2"], [None, "", "zip1", "ZIP\\3"]),
            account_id=sample(
                [f"ACC{i}" for i in range(25)], [None, "", "acc1", "😀", "￮"]
            ),
            units_sold=sample([1, 2, 4, 10], [None, 0, -1, 2**31 - 1, 3]),
            sales_amount=sample([10.0, 20.0], [None, NAN, -0.0, 0.0, -INF]),
            revenue=sample(
                [100.0, 100.0, 2.01, 0.1, 250.5],
                [None, NAN, INF, -INF, 0.0, -5.0, 0.004, 0.005, 98765432.1],
            ),
            region=sample(["NY", "CA"], [None, " ", "ny"]),
            rep_id=sample(["REP1", "REP2", "REP3"], [None, "rep1", " REP1", "UNKNOWN"]),
            ingested_at=at(rng.choice([-400, 1, 2, 31, 32, 45]), rng.choice([0, 23])),
            source_file=rng.choice(["a.csv", "b.csv", "B.csv"]),
            job_version=rng.choice(["1.0.0", "1.1.0"]),
        )
        for _ in range(num_rows)
    ]


def csv_line(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    non_finite_literals = {"nan": "NaN", "inf": "Inf", "-inf": "-Inf"}
    buffer = io.StringIO()
    cells = [
        non_finite_literals.get(str(row[name]), row[name]) for name in schemas.RAW_SALES
    ]
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(cells)
    return buffer.getvalue()


def number_lines(**files: list[str]) -> list[tuple]:
    return [
        (name, line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]


def _generate_dirty_lines() -> list[tuple]:
    edge_numbers = [
        "6.0",
        "3000000000",
        "n/a",
        "$9.00",
        '"12,480.50"',
        "1.25e5",
        " 7",
        "7 ",
        "1d",
        "0x10",
        "+7",
        "-0",
    ]
    edge_numbers += [
        "Infinity",
        "nan",
        ".5",
        "5.",
        '""',
        "٣",
        "1e",
        "2147483648",
        "-2147483648",
    ]
    numeric_cases = [
        LINE.replace(cell, f",{text},")
        for text in edge_numbers
        for cell in (",10,", ",100.0,", ",1000.0,")
    ]
    structural_cases = [
        "",
        "  ",
        HEADER,
        "B,2024-01-01",
        LINE + ",extra",
        LINE + ",",
        "," * 12,
        "," * 11,
        "#" + LINE,
        '""',
    ]
    structural_cases.append(LINE + ",x" * 30_000)
    files = {
        "plain.csv": [HEADER, *map(csv_line, generate_dirty_sales(300, seed=3))],
        "quoted 100%+é.csv": [
            HEADER.upper(),
            *(csv_line(row, csv.QUOTE_ALL) for row in generate_dirty_sales(60, seed=4)),
        ],
        "_sub/folder.csv": [HEADER, *numeric_cases, *structural_cases],
        "007": [HEADER + ",remark", LINE],
        "padded_header.csv": [" " + HEADER, LINE],
        "blank_header.csv": ["", LINE, LINE],
        "header_only.csv": [HEADER],
        "": [HEADER, LINE],
    }
    return [*number_lines(**files), ("no_first_line.csv", 5, LINE)]


def _generate_dirty_bookings() -> list[tuple]:
    rng = random.Random(5)
    series = {
        "exact": {n: seasonal_trend(n) for n in range(48)},
        "constant": dict.fromkeys(range(30), 100.005),
        "zero": dict.fromkeys(range(26), 0.0),
        "quarterly": {
            n: seasonal_trend(n) + rng.gauss(0, 90) for n in range(-30, 72, 3)
        },
        "januaries": {n: 500 + n + rng.gauss(0, 9) for n in range(-240, 72, 12)},
        "": {3: 1.005},
        ' "two", é ': {3: -5.0, 9: 7.0},
    }
    for length in (3, 4, 11, 12, 13, 14, 23, 24, 25, 31, 40, 60):
        months = rng.sample(range(length + length // 8), length)
        series[f"noisy {length}"] = {
            n: seasonal_trend(n) + 120 * max(n - 20, 0) + rng.gauss(0, 300)
            for n in months
        }
    rows = [
        (name, month(n), round(y, 3))
        for name, values in series.items()
        for n, y in values.items()
    ]
    rows += [("noisy 40", month(7) + timedelta(days=27), 9_000.25)] * 2
    rows += [
        (None, month(1), 1.0),
        ("exact", None, 1.0),
        *(("unusable", month(2), y) for y in (None, NAN, INF, -INF)),
    ]
    rng.shuffle(rows)
    return rows


def generate_dirty_tables() -> dict[str, list]:
    """Generate all input tables with unusually dirty data. Daily batches even duplicate history rows ingested later."""
    bronze_rows = generate_dirty_sales(900, seed=1)
    return {
        "landed_sales": bronze_rows + bronze_rows[:40],
        "daily_deliveries": generate_dirty_sales(300, seed=2) + bronze_rows[100:130],
        "csv_lines": _generate_dirty_lines(),
        "revenue_history": _generate_dirty_bookings(),
        "product_catalog": [
            ("EYE", ["ALPHA", " alpha", None, "UNSOLD"]),
            ("bone/joint ", ["BETA"]),
            ("NONE", []),
        ],
    }
