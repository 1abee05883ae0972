import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallycast.operators import audit, marts, series
from tallycast.operators.cleaning import clean_sales
from tallycast.plans import reporting
from tests.samples import RUN_DATE, create_df, generate_dirty_sales, sale


@pytest.fixture
def sales(spark):
    """Return sales covering a rank tie, a missing month, a year boundary, unequal units and half-cent rounding."""
    rows = [
        ("2023-01-05", "A", "PANEL", 1, 100.0),
        ("2023-01-20", "A", "PANEL", 9, 100.0),
        ("2023-01-10", "B", "PANEL", 2, 200.0),
        ("2023-01-15", "A", "FEED", 5, 50.0),
        ("2023-03-01", "A", "PANEL", 3, 300.0),
        ("2024-01-31", "A", "PANEL", 2, 2.01),
    ]
    columns = ("sale_date", "product", "subject_area", "units_sold", "revenue")
    return clean_sales(
        create_df(spark, [sale(row[0], **dict(zip(columns, row))) for row in rows]),
        RUN_DATE,
    )


def test_product_mart(sales):
    assert sorted(
        marts.product_monthly(marts.tally(sales)).drop("category").collect()
    ) == [
        (2023, 1, "A", "FEED", 50.0, 5, 1, 10.0, 3, None, None),
        (2023, 1, "A", "PANEL", 200.0, 10, 2, 55.56, 1, None, None),
        (2023, 1, "B", "PANEL", 200.0, 2, 1, 100.0, 1, None, None),
        (2023, 3, "A", "PANEL", 300.0, 3, 1, 100.0, 1, 200.0, 50.0),
        (2024, 1, "A", "PANEL", 2.01, 2, 1, 1.01, 1, 300.0, -99.33),
    ]


def test_team_mart_averages_over_sales_not_over_products(sales):
    assert min(marts.team_monthly(marts.tally(sales)).collect()) == (
        2023,
        1,
        "FIELD",
        "EYE",
        450.0,
        17,
        4,
        55.28,
    )


def test_series_skip_months_without_sales(sales):
    monthly_df = series.from_mart(marts.aggregate_product_measures(marts.tally(sales)))
    assert sorted(
        series.select_series(monthly_df, ["A"]).drop("product").collect()
    ) == [
        (date(2023, 1, 1), 250.0),
        (date(2023, 3, 1), 300.0),
        (date(2024, 1, 1), 2.01),
    ]


def test_reconciliation_detects_missing_modified_and_extra_rows(sales):
    products_df = marts.aggregate_product_measures(marts.tally(sales))
    teams_df = marts.team_monthly(marts.tally(sales))

    def get_unbalanced_months(*dfs):
        return sorted(
            row[:2]
            for row in audit.reconcile_marts(*dfs).filter("NOT balanced").collect()
        )

    assert get_unbalanced_months(sales, products_df, teams_df) == []
    assert get_unbalanced_months(
        sales, products_df.filter("product != 'B'"), teams_df
    ) == [(2023, 1)]
    assert get_unbalanced_months(
        sales.filter("sale_year = 2023"), products_df, teams_df
    ) == [(2024, 1)]
    assert (
        len(
            get_unbalanced_months(
                sales,
                products_df,
                teams_df.withColumn("total_revenue", F.col("total_revenue") + 0.02),
            )
        )
        == 3
    )


def test_totals_too_large_for_cent_precision_still_reconcile(spark):
    rows = [
        sale(
            str(n), product=f"P{n % 7}", sales_team=f"T{n % 3}", revenue=1e14 / (n + 3)
        )
        for n in range(500)
    ]
    sales_df = clean_sales(create_df(spark, rows), RUN_DATE)
    products_df = marts.aggregate_product_measures(marts.tally(sales_df))
    teams_df = marts.team_monthly(marts.tally(sales_df))
    assert audit.reconcile_marts(sales_df, products_df, teams_df).first().balanced
    inflated_df = teams_df.withColumn(
        "total_revenue", F.col("total_revenue") * (1 + 1e-10)
    )
    assert (
        not audit.reconcile_marts(sales_df, products_df, inflated_df).first().balanced
    )


def test_report_rows_are_sorted_across_files(spark, lake, many_tasks):
    products_df = marts.aggregate_product_measures(
        marts.tally(
            clean_sales(create_df(spark, generate_dirty_sales(800, seed=1)), RUN_DATE)
        )
    )
    reporting.export_product_report(lake, products_df)
    files = sorted(Path(lake.product_report).glob("*.csv"))
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]
    sort_keys = [
        (
            int(r["sale_year"]),
            int(r["sale_month"]),
            r["product"],
            r["category"],
            r["subject_area"],
        )
        for r in rows
    ]
    assert len(files) > 1
    assert [int(row["row_no"]) for row in rows] == list(
        range(1, products_df.count() + 1)
    )
    assert sort_keys == sorted(sort_keys)
