"""Tests for the physical plan properties that determine performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tallycast.operators import bloom, merging
from tallycast.plans import models
from tallycast.queries import forecasts, gold, inputs, quality, reports, silver
from tests.samples import at, create_df, sale


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, messy_data):
    operators = get_plan_operators(inputs.get_year_end_sales(spark, messy_data))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_reports_prune_unused_columns_and_push_down_filters(spark, messy_data):
    plan = get_physical_plan(gold.monthly_revenue_rank(spark, messy_data))
    assert not re.search("rep_id|source_file|job_version", plan)
    assert re.search(r"PushedFilters: .*IsNotNull\(record_id\)", plan)


def test_silver_slice_read_prunes_partitions(spark, messy_data):
    plan = get_physical_plan(silver.silver_slice_read(spark, messy_data))
    assert re.search("PartitionFilters: .*category.*sale_year", plan)
    assert "Filter" not in re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (gold.monthly_revenue_rank, 4),
        (quality.duplicate_conflicts, 1),
        (reports.top_products_monthly, 3),
        (reports.quarterly_rollup, 3),
        (reports.year_over_year, 3),
        (reports.approx_frequent_accounts, 2),
    ],
)
def test_query_has_one_scan_expected_shuffles_and_no_joins_or_python_udfs(
    spark, messy_data, query, shuffles
):
    operators = get_plan_operators(query(spark, messy_data))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not [
        name for name in operators if re.search("Join|Cartesian|Python|Pandas", name)
    ]


@pytest.mark.parametrize(
    "query", [forecasts.forecast_tail, forecasts.history_anomalies]
)
def test_each_series_is_fitted_once_in_arrow_batches(spark, messy_data, query):
    result_df = query(spark, messy_data)
    operators = get_plan_operators(result_df.dropna())
    assert [name for name in operators if re.search("Join|Python|Pandas", name)] == [
        "ArrowEvalPython"
    ]
    assert operators.count("Exchange") == 2


def test_scoring_saved_models_requires_no_shuffle_or_python_udf(
    spark, lake, messy_data
):
    models.train_models(lake, inputs.get_portfolio_series(spark, messy_data))
    assert not [
        name
        for name in get_plan_operators(models.score_models(lake))
        if re.search("Exchange|Python", name)
    ]


def test_merge_prunes_columns_and_filters_existing_sales_before_shuffle(
    spark, messy_data
):
    existing_df = inputs.build_silver_lake(spark, messy_data).kept_copies().read()
    plan = get_physical_plan(
        merging.compute_changes(
            existing_df,
            inputs.read(spark, messy_data, "daily_deliveries"),
            inputs.JANUARY_END,
        )
    )
    scans = [
        node
        for node in plan.split("\n\n")
        if "ReadSchema" in node and "landing_day" in node
    ]
    wide_scans = [scan for scan in scans if "revenue" in scan]
    assert len(scans) == len(wide_scans) + 1
    assert all(
        re.search(
            r"PartitionFilters: .*= early|PushedFilters: .*OrEqual\(landing_day", scan
        )
        for scan in wide_scans
    )
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}


def test_bloom_filter_avoids_shuffling_existing_ids_for_large_batch(spark):
    existing_df, batch_df = (
        spark.range(0, 9_000_000, step).selectExpr("string(id) AS record_id")
        for step in (1, 3)
    )
    filtered_df = bloom.apply_bloom_filter(
        existing_df, batch_df, "record_id", 3_000_000
    )
    assert get_plan_operators(filtered_df).count(
        "Exchange"
    ) == 1 and "BroadcastHashJoin" in get_plan_operators(filtered_df)
    assert 3_000_000 <= filtered_df.count() < 3_060_000


def test_outlier_ingestion_time_does_not_widen_scanned_date_ranges(spark, messy_data):
    existing_df = inputs.build_silver_lake(spark, messy_data).kept_copies().read()
    batch_df = create_df(
        spark, [sale(str(day), ingested_at=at(day)) for day in (-3000, 40, 41)]
    )
    plan = get_physical_plan(
        merging.compute_changes(existing_df, batch_df, inputs.JANUARY_END)
    )
    date_ranges = re.findall(
        r"GreaterThanOrEqual\(landing_day,([-\d]+)\),LessThanOrEqual\(landing_day,([-\d]+)",
        plan,
    )
    assert date_ranges == [("2016-09-13", "2016-09-13"), ("2025-01-09", "2025-01-10")]


def test_bronze_is_written_without_a_shuffle(spark, lake):
    assert "Exchange" not in get_plan_operators(
        lake.bronze.arranged(create_df(spark, [sale()]))
    )
