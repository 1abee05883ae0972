"""Test reports on small sales datasets against hand-calculated values."""

import pytest

from tallycast import schemas
from tallycast.forecasting import linear
from tallycast.operators import audit, catalog, marts, quality, reports, series
from tallycast.operators.cleaning import clean_sales
from tests.samples import RUN_DATE, at, create_df, month, sale, create_series_df


@pytest.fixture
def sold(spark):
    """Return a factory that builds cleaned sales from per-row overrides of the default sale."""

    def build_sales_df(columns: str, *rows: tuple):
        records = [
            sale(str(i), **dict(zip(columns.split(), row)))
            for i, row in enumerate(rows)
        ]
        return clean_sales(create_df(spark, records), RUN_DATE)

    return build_sales_df


def collect_row_set(df, columns: str) -> set[tuple]:
    rows = df.select(columns.split()).collect()
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_year_over_year(sold):
    rows = [
        ("2023-01-05", 10.0),
        ("2023-03-05", 40.0),
        ("2024-02-05", 5.0),
        ("2024-03-05", 50.0),
    ]
    yoy_df = reports.year_over_year(sold("sale_date revenue", *rows))
    assert collect_row_set(
        yoy_df, "total_revenue last_year_revenue yoy_change ytd_revenue last_year_ytd"
    ) == {
        (10, None, None, 10, 0),
        (40, None, None, 50, 0),
        (5, None, None, 5, 10),
        (50, 40, 25, 55, 50),
    }


def test_price_volume_bridge(sold):
    sales_df = sold(
        "sale_date units_sold revenue",
        ("2024-01-05", 10, 100.0),
        ("2024-04-05", 15, 180.0),
    )
    assert collect_row_set(
        reports.price_volume_bridge(sales_df), "sale_month volume_effect price_effect"
    ) == {(4, 50, 30)}


def test_tied_reps_share_rank_and_product_ties_break_by_name(sold):
    rows = [
        ("R1", "B", "X", 5.0),
        ("R1", "A", "Y", 5.0),
        ("R2", "C", None, 10.0),
        ("R3", "A", "X", 1.0),
    ]
    rankings_df = reports.rep_rankings(sold("rep_id product account_id revenue", *rows))
    assert collect_row_set(
        rankings_df, "rep_id total_revenue record_count accounts team_rank top_product"
    ) == {
        ("R1", 10, 2, 2, 1, "A"),
        ("R2", 10, 1, 0, 1, "C"),
        ("R3", 1, 1, 1, 3, "A"),
    }


def test_territories(sold):
    rows = [
        ("NY", "Z1", "X", 10.0),
        ("NY", "Z1", "X", 20.0),
        ("NY", None, "Y", 10.0),
        ("CA", "Z1", None, 7.0),
    ]
    territories_df = reports.territory_monthly(
        sold("region zip_code account_id revenue", *rows)
    )
    assert collect_row_set(
        territories_df, "region zip_code total_revenue accounts region_share"
    ) == {
        ("NY", "Z1", 30, 1, 0.75),
        ("NY", None, 10, 1, 0.25),
        ("CA", "Z1", 7, 0, 1),
    }


def test_rollup_averages_per_sale_prices_at_every_level(sold):
    rows = [("2024-01-05", 1, 10.0), ("2024-02-05", 1, 20.0), ("2024-04-05", 2, 120.0)]
    sales_df = sold("sale_date units_sold revenue", *rows)
    by_quarter = [(1, 30, 2, 2, 15), (2, 120, 2, 1, 60)]
    columns = "rollup_level sale_quarter total_revenue total_units record_count avg_unit_price"
    assert collect_row_set(reports.quarterly_rollup(sales_df), columns) == {
        *(
            (level, *row)
            for level in ("product", "category", "quarter")
            for row in by_quarter
        ),
        *((level, None, 150, 4, 3, 30) for level in ("year", "total")),
    }


def test_account_concentration(sold):
    sales_df = sold(
        "account_id revenue", ("B", 20.0), ("C", 60.0), ("A", 20.0), (None, 500.0)
    )
    assert collect_row_set(
        reports.account_concentration(sales_df), "row_no account_id cumulative_share"
    ) == {
        (1, "C", 0.6),
        (2, "A", 0.8),
        (3, "B", 1),
    }


def test_cohorts_include_inactive_months_and_count_returning_accounts(sold):
    rows = [
        ("A", "2024-09-05"),
        ("B", "2024-09-09"),
        ("A", "2024-11-01"),
        ("A", "2024-11-02"),
        ("C", "2024-12-01"),
    ]
    cohorts_df = reports.cohort_retention(sold("account_id sale_date", *rows), RUN_DATE)
    september, december = month(68), month(71)
    assert set(cohorts_df.collect()) == {
        (september, 0, 2, 2, 1, 2000),
        (september, 1, 2, 0, 0, 0),
        (september, 2, 2, 1, 0.5, 2000),
        (september, 3, 2, 0, 0, 0),
        (december, 0, 1, 1, 1, 1000),
    }


def test_catalog_mismatches(spark, sold):
    sales_df = sold("category product", ("EYE", "A"), ("SKIN", "A"), ("EYE", "NEW"))
    catalog_df = create_df(spark, [("eye", [" a", "B"])], schemas.CATALOG)
    assert set(catalog.find_catalog_mismatches(sales_df, catalog_df).collect()) == {
        ("SKIN", "A", "wrong_category", 1, 1000),
        ("EYE", "NEW", "unknown_product", 1, 1000),
        ("EYE", "B", "unsold", 0, 0),
    }


def test_column_profile(spark):
    landed_df = create_df(
        spark, [sale(product=product) for product in ("AB", "AB", " ab", "  ", None)]
    )
    profile_df = quality.profile_columns(landed_df).filter(
        "column_name IN ('product', 'revenue')"
    )
    columns = "column_name row_count null_count distinct_count blank_count unstandardised_count max_length"
    assert collect_row_set(profile_df, columns) == {
        ("product", 5, 1, 3, 1, 2, 3),
        ("revenue", 5, 0, 1, None, None, None),
    }


def test_restates_only_months_changed_by_late_arriving_sales(spark):
    landed_df = create_df(spark, [sale("A"), sale("B", sale_date="2024-04-05")])
    late_df = create_df(
        spark,
        [
            sale("C", revenue=0.25, ingested_at=at(40)),
            sale("B", revenue=9.0, ingested_at=at(40)),
        ],
    )
    columns = "sale_month records_before records_after revenue_before revenue_after revenue_delta"
    assert collect_row_set(
        audit.find_restatements(landed_df, late_df, RUN_DATE), columns
    ) == {(3, 1, 2, 1000, 1000.25, 0.25)}


@pytest.mark.parametrize(
    "revenue, loss", [(1000.01, 0.05), (123_456_789_012_345.67, 1.0)]
)
def test_reconciliation_detects_small_discrepancy_at_any_magnitude(sold, revenue, loss):
    sales_df = sold("product revenue", ("A", revenue), ("B", revenue / 3))
    products_df = marts.product_monthly(marts.tally(sales_df))
    teams_df = marts.team_monthly(marts.tally(sales_df))
    understated_df = teams_df.withColumn("total_revenue", teams_df.total_revenue - loss)
    assert [
        audit.reconcile_marts(sales_df, products_df, df).first().balanced
        for df in (teams_df, understated_df)
    ] == [True, False]


def test_trailing_totals_count_missing_month_as_zero(spark):
    totals_df = series.compute_trailing_totals(
        create_series_df(spark, A={0: 1, 1: 2, 3: 8})
    )
    assert collect_row_set(totals_df, "ds observed revenue trailing_3 trailing_12") == {
        (month(0), True, 1, None, None),
        (month(1), True, 2, None, None),
        (month(2), False, 0, 3, None),
        (month(3), True, 8, 10, None),
    }


def test_rolling_backtest_on_linear_series_with_final_spike(spark):
    history_df = create_series_df(spark, A={i: 10 * i for i in range(25)} | {25: 256})
    assert collect_row_set(
        linear.rolling_origin_errors(history_df),
        "horizon trials model_mae last_value_mae last_year_mae",
    ) == {
        (1, 2, 3, 13, 123),
        (2, 1, 6, 26, 126),
    }
