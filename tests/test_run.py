from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallycast.plans import stages
from tallycast.plans.run import PipelineRun, StageFailedError, rebuild
from tallycast.sources.forecast_files import read_forecast
from tallycast.sources.raw_sales import write_raw_sales
from tests.samples import RUN_DATE, list_data_files, create_df, sale


def test_retries_stage_until_it_succeeds(lake):
    run = PipelineRun(lake, "run")
    run.execute({"flaky": Mock(side_effect=[OSError, OSError, None])})
    assert (run.attempts("flaky"), run.is_finished("flaky")) == (3, True)


def test_run_stops_after_third_failure_and_resumes_on_restart(lake):
    steps = {
        "first": Mock(),
        "broken": Mock(side_effect=OSError("disk")),
        "last": Mock(),
    }
    with pytest.raises(StageFailedError, match="'broken'") as exc_info:
        PipelineRun(lake, "run").execute(steps)
    assert isinstance(exc_info.value.__cause__, OSError)
    assert [step.call_count for step in steps.values()] == [1, 3, 0]

    steps["broken"].side_effect = None
    PipelineRun(lake, "run").execute(steps)
    assert [step.call_count for step in steps.values()] == [1, 4, 1]
    assert PipelineRun(lake, "run").attempts("broken") == 4


def test_stages_report_row_counts(spark, lake):
    write_raw_sales(
        create_df(spark, [sale("A"), sale("A"), sale("B", revenue=0.0)]), lake.raw
    )
    assert stages.ingest_bronze(lake) == 3
    assert stages.build_silver(lake, RUN_DATE) == stages.CleaningCounts(
        before=3, after=1
    )


def test_rebuild_leaves_no_stale_rows_from_previous_run(spark, lake):
    future_sale = sale("B", product="BETA", sale_date="2025-01-15")
    write_raw_sales(
        create_df(spark, [sale("A", category="WITHDRAWN"), future_sale]), lake.raw
    )
    rebuild(lake, RUN_DATE)
    write_raw_sales(create_df(spark, [future_sale]), lake.raw)
    rebuild(lake, date(2025, 1, 31))
    stale_files = [
        lake.uri(name) for name in list_data_files(lake.root.uri) if "WITHDRAWN" in name
    ]
    assert not any(pq.read_metadata(file).num_rows for file in stale_files)
    assert [
        row.product for row in read_forecast(spark, lake.forecast_export).collect()
    ] == ["BETA"] * 7


def test_publish_failure_fails_run_and_restart_skips_completed_stages(spark, lake):
    write_raw_sales(create_df(spark, [sale()]), lake.raw)
    with pytest.raises(StageFailedError) as exc_info:
        rebuild(lake, RUN_DATE, destination="unreachable://bucket")
    assert exc_info.value.stage == "publish"

    files_before = list_data_files(lake.root.uri)
    run = rebuild(
        lake, RUN_DATE, destination=lake.uri("published"), run_id=exc_info.value.run_id
    )
    assert list_data_files(lake.root.uri) == files_before
    assert (run.attempts("gold"), run.attempts("publish")) == (1, 4)


def test_missing_raw_files_fail_bronze_stage(lake):
    with pytest.raises(StageFailedError, match="'bronze'"):
        rebuild(lake, RUN_DATE, retries=0)
    assert not lake.silver.exists()


def test_preserves_long_category_and_embedded_newline_in_every_layer(spark, lake):
    # Synthetic edge cases: a long note pasted into the category and a newline in the product.
    sales = [
        sale("A", category="NOTE " * 999 + "ENDS."),
        sale("B", product="TWO\nLINES"),
    ]
    write_raw_sales(create_df(spark, sales), lake.raw)
    rebuild(lake, RUN_DATE, retries=0)
    for table in (lake.bronze, lake.silver, lake.product_monthly):
        actual = table.read().select("category", "product").collect()
        assert sorted(actual) == sorted(
            (row["category"], row["product"]) for row in sales
        )
    assert lake.silver.read_partition(sales[0]["category"], 2024).count() == 1


def test_failed_stage_leaves_existing_data_readable(spark, lake):
    write_raw_sales(create_df(spark, [sale("A")]), lake.raw)
    rebuild(lake, RUN_DATE)
    create_df(spark, [sale("B")]).write.parquet(lake.uri("landed"))
    error_expr = F.raise_error("made-up failure").cast("string")
    failing_df = spark.read.parquet(lake.uri("landed")).withColumn("rep_id", error_expr)
    for write in (
        lake.bronze.overwrite,
        lambda df: stages.build_silver(lake, RUN_DATE, landed=df),
    ):
        with pytest.raises(Exception, match="made-up failure"):
            write(failing_df)
    assert [table.read().first().record_id for table in (lake.bronze, lake.silver)] == [
        "A",
        "A",
    ]


def test_forecast_can_exclude_open_month(spark, lake):
    closed_month_sales = [
        sale(str(month), sale_date=f"2024-{month:02}-10") for month in range(1, 12)
    ]
    landed_df = create_df(
        spark, [*closed_month_sales, sale("open", sale_date="2024-12-02", revenue=10.0)]
    )
    rebuild(lake, date(2024, 12, 3), landed=landed_df, closed_months_only=True)
    assert [
        row.forecasted_revenue
        for row in read_forecast(spark, lake.forecast_export).collect()
    ] == [1000.0] * 17
    stages.export_forecast(lake, closed_by=date(2024, 12, 31))
    assert read_forecast(spark, lake.forecast_export).count() == 18
