import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallycast import schemas
from tallycast.plans import intake
from tallycast.queries import ingestion
from tallycast.sources import forecast_files
from tallycast.sources.csv_lines import write_landing_files, read_lines
from tallycast.sources.raw_sales import read_raw_sales, write_raw_sales
from tests.compare import assert_same_rows
from tests.samples import (
    HEADER,
    INF,
    LINE,
    NAN,
    list_data_files,
    create_df,
    number_lines,
    sale,
    write_tables,
)

# Synthetic strings that CSV dialects commonly mishandle.
EDGE_CASE_TEXTS = [
    " a ",
    "  ",
    "\ta\t",
    'a"b',
    '"',
    '""',
    "a,b",
    "a\\",
    '\\"',
    "#a",
    "﻿a",
    "é倉😀",
    "x" * 50_000,
]
MULTILINE_TEXTS = ["a\nb", "a\r\nb", "a\rb", "\n", "a\r"]


def test_raw_files_round_trip_losslessly(spark, lake):
    text_rows = [
        sale(text, product=text, rep_id=text)
        for text in (*EDGE_CASE_TEXTS, *MULTILINE_TEXTS)
    ]
    numeric_rows = [
        sale(revenue=value)
        for value in (NAN, INF, -INF, -0.0, 5e-324, 1.7976931348623157e308, 0.1 + 0.2)
    ]
    df = create_df(
        spark,
        [*text_rows, *numeric_rows, sale(units_sold=-(2**31)), {}],
        schemas.RAW_SALES,
    ).coalesce(2)
    write_raw_sales(df, lake.raw)
    assert_same_rows(
        read_raw_sales(spark, lake.raw, multiline=True).drop("source_file"), df
    )


def test_raw_files_are_standard_csv_and_overwritten_on_rerun(spark, lake):
    write_raw_sales(create_df(spark, [sale("old")]), lake.raw)
    write_raw_sales(
        create_df(
            spark, [sale(text) for text in (*EDGE_CASE_TEXTS, *MULTILINE_TEXTS)]
        ).repartition(3),
        lake.raw,
    )
    record_ids = []
    for name in list_data_files(lake.raw, "csv"):
        with Path(lake.raw, name).open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == list(schemas.RAW_SALES)
        record_ids += [row[0] for row in rows]
    assert sorted(record_ids) == sorted([*EDGE_CASE_TEXTS, *MULTILINE_TEXTS])


def test_export_does_not_overwrite_source_files(spark, tmp_path):
    (tmp_path / "delivered.csv").write_text(f"{HEADER}\n{LINE}\n")
    with pytest.raises(FileExistsError, match="delivered.csv"):
        write_raw_sales(create_df(spark, [sale()]), str(tmp_path))
    assert list_data_files(str(tmp_path), "csv") == {"delivered.csv"}


def test_parses_cells_by_position_and_nulls_only_malformed_values(spark, tmp_path):
    lines = [
        "any,header",
        LINE.replace(",10,", ",6.0,"),
        "",
        "  ",
        "B,2024-01-01",
        LINE + ",extra",
    ]
    (tmp_path / "a 100%+é.csv").write_text("\r\n".join(lines))
    rows = read_raw_sales(spark, str(tmp_path)).collect()
    assert [
        (row.record_id, row.units_sold, row.revenue, row.rep_id) for row in rows
    ] == [
        ("A", None, 1000.0, "REP1"),
        ("B", None, None, None),
        ("A", 10, 1000.0, "REP1"),
    ]
    assert {row.source_file for row in rows} == {"a 100%+é.csv"}


def test_large_file_is_written_in_parts_and_read_as_one_source_file(spark, lake):
    lines = number_lines(big=[HEADER, *(f"{n}{LINE}" for n in range(100))])
    write_landing_files(
        create_df(spark, lines[::-1], schemas.CSV_LINES), lake.raw, lines_per_part=10
    )
    rows = read_raw_sales(spark, lake.raw).collect()
    assert len(list_data_files(lake.raw, "txt")) == 11
    assert sorted((row.source_file, row.record_id) for row in rows) == sorted(
        ("big", f"{n}A") for n in range(100)
    )


def test_lines_are_numbered_across_input_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "long é.csv": [f"line {n}" * (n % 4) for n in range(1, 500)],
        "short.csv": ["one", "two"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    lines = read_lines(spark, str(tmp_path))
    expected_df = create_df(spark, number_lines(**files), schemas.CSV_LINES)
    assert_same_rows(lines, expected_df)
    for condition in ("line_text != ''", "file_name = 'short.csv'"):
        assert_same_rows(lines.filter(condition), expected_df.filter(condition))


@pytest.fixture
def lines(spark):
    numbered_lines = number_lines(
        good=[HEADER, LINE, LINE],
        swapped=["b,a", LINE],
        ragged=[HEADER, LINE, "", "x,y"],
    )
    return create_df(spark, numbered_lines, schemas.CSV_LINES)


def test_only_valid_files_are_loaded_to_bronze(lake, lines):
    assert intake.load_validated_files(lake, lines) == 2
    assert [row.source_file for row in lake.bronze.read().collect()] == ["good", "good"]


def test_strict_load_reports_rejected_files_and_writes_nothing(lake, lines):
    with pytest.raises(intake.FileValidationError, match="ragged, swapped"):
        intake.load_validated_files(lake, lines, strict=True)
    assert not lake.bronze.exists()
    assert (
        intake.load_validated_files(
            lake, lines.filter("file_name = 'good'"), strict=True
        )
        == 2
    )


def test_every_data_line_is_loaded_to_bronze_or_quarantined(lake, lines):
    assert intake.load_with_quarantine(lake, lines) == (4, 1)
    assert lake.bronze.read().count() == 4
    assert lake.faulty_lines.read().collect() == [("ragged", 4, "x,y", "too_few_cells")]


@pytest.fixture
def forecast(spark):
    rows = [
        (date(2025, 1, 1), 123456789.25, None, -0.01, name)
        for name in ("", *EDGE_CASE_TEXTS, *MULTILINE_TEXTS)
    ]
    return create_df(spark, rows, schemas.FORECAST)


def test_republishing_overwrites_forecast_at_fixed_uri(spark, lake, forecast, tmp_path):
    for export_df in (forecast.withColumn("lower_bound", F.lit(1.0)), forecast):
        forecast_files.write_forecast(export_df, lake.forecast_export)
        target_uri = forecast_files.publish_forecast(
            spark, lake.forecast_export, tmp_path.as_uri() + "/"
        )
    assert target_uri == f"{tmp_path.as_uri()}/outputs/sales_forecast.csv"
    assert_same_rows(forecast_files.read_forecast(spark, target_uri), forecast)


def test_publish_fails_on_incomplete_copy(spark, lake, forecast, monkeypatch):
    original_write = forecast_files.write_forecast
    original_write(forecast, lake.forecast_export)
    monkeypatch.setattr(
        forecast_files,
        "write_forecast",
        lambda df, uri: original_write(df.filter("product != ''"), uri),
    )
    with pytest.raises(forecast_files.PublishError):
        forecast_files.publish_forecast(
            spark, lake.forecast_export, lake.uri("published")
        )


def test_unreadable_export_leaves_published_forecast_unchanged(spark, lake, forecast):
    forecast_files.write_forecast(forecast, lake.forecast_export)
    target_uri = forecast_files.publish_forecast(
        spark, lake.forecast_export, lake.uri("published")
    )
    # Simulate a corrupt part file: plain text with a .gz extension.
    Path(lake.forecast_export, "part-damaged.csv.gz").write_text("not compressed")
    with pytest.raises(Exception, match="part-damaged"):
        forecast_files.publish_forecast(
            spark, lake.forecast_export, lake.uri("published")
        )
    assert_same_rows(forecast_files.read_forecast(spark, target_uri), forecast)


def test_preview_orders_raw_lines_by_position_and_bronze_by_content(spark, tmp_path):
    numbered_lines = number_lines(
        b=[HEADER, f"1{LINE}", f"1{LINE}"], a=[HEADER, " ", LINE[1:], f"2{LINE}"]
    )
    rows = ingestion.raw_bronze_preview(
        spark, write_tables(tmp_path, {"csv_lines": numbered_lines})
    ).collect()
    assert sorted((*row[:4], row.source_file, row.job_version) for row in rows) == [
        ("bronze", 1, 4, "1A", "b", "1.0.0"),
        ("bronze", 2, 4, "1A", "b", "1.0.0"),
        ("bronze", 3, 4, "2A", "a", "1.0.0"),
        ("raw", 1, 4, None, "a", None),
        ("raw", 2, 4, "2A", "a", None),
        ("raw", 3, 4, "1A", "b", None),
    ]
