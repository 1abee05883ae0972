"""Test every CLI command against a small generated data lake."""

from datetime import timedelta
from pathlib import Path

import pytest

from tallycast import schemas
from tallycast.cli import main
from tallycast.plans.reporting import REPORTS
from tallycast.sources.forecast_files import published_uri, read_forecast
from tallycast.sources.lake import Lake
from tests.samples import HEADER, LINE, at, list_data_files, create_df, month, sale


def run_cli(lake: Lake, command: str, *options: str) -> None:
    assert main([*command.split(), "--root", lake.root.uri, *options]) == 0


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    run_cli(lake, "generate --count 3000")
    run_cli(lake, "run --run-date 2024-12-31")
    create_df(spark, [("EYE CARE", ["UNSOLD"])], schemas.CATALOG).write.parquet(
        lake.uri("catalog")
    )
    return lake


def test_run_on_generated_sales_publishes_thirty_months_for_eight_products(
    spark, built
):
    assert built.silver.read().count() == 3000
    assert read_forecast(spark, published_uri(built.uri("published"))).count() == 8 * 30


@pytest.mark.parametrize("report", REPORTS)
def test_every_report_can_be_exported(built, report, tmp_path):
    run_cli(
        built,
        f"report {report} --run-date 2024-12-31",
        "--output",
        str(tmp_path / "out"),
    )
    assert list_data_files(str(tmp_path / "out"), "csv")


def test_auxiliary_jobs(built, capsys):
    for command in (
        "audit",
        "accounts",
        "export-mart",
        "backfill --year 2023",
        "train",
        "backtest",
    ):
        run_cli(built, command)
    run_cli(built, "score --horizon 2", "--product", "NEUROLOGY A")
    assert capsys.readouterr().out.count("NEUROLOGY") == 2
    run_cli(built, "report forecast-tail", "--product", "NEUROLOGY A")
    assert capsys.readouterr().out.count("NEUROLOGY") == 8
    assert dict(built.row_counts.read().collect())["forecast"] == 8 * 30
    assert built.account_monthly.read().select("account_id").distinct().count() == 200


def test_report_filters_by_product_or_fails_without_product_column(
    spark, built, tmp_path, caplog
):
    run_cli(
        built,
        "report year-over-year",
        "--product",
        "NEUROLOGY A",
        "--output",
        str(tmp_path / "out"),
    )
    assert {
        row.product
        for row in spark.read.csv(str(tmp_path / "out"), header=True).collect()
    } == {"NEUROLOGY A"}
    assert (
        main(["report", "teams", "--product", "NEUROLOGY A", "--root", built.root.uri])
        == 1
    )
    assert "no product column" in caplog.text


@pytest.fixture
def delivered(lake):
    Path(lake.raw).mkdir(parents=True)
    Path(lake.raw, "good.csv").write_text(f"{HEADER}\n{LINE}\n")
    Path(lake.raw, "ragged.csv").write_text(f"{HEADER}\nB{LINE}\nC,2024-01-01\n")
    return lake


def test_stages_run_individually_and_batch_merge_updates_marts(spark, delivered):
    for command in (
        "bronze",
        "silver",
        "gold",
        "forecast --horizon 2 --level 0.8",
        "publish",
    ):
        run_cli(delivered, command)
    assert read_forecast(spark, published_uri(delivered.uri("published"))).count() == 3

    create_df(spark, [sale("new", ingested_at=at(9))]).write.parquet(
        delivered.uri("batch")
    )
    run_cli(delivered, "merge", "--batch", delivered.uri("batch"))
    assert [
        mart.read().first().record_count
        for mart in (delivered.product_monthly, delivered.team_monthly)
    ] == [3, 3]


def test_maintenance_commands(spark, delivered, capsys):
    for command in (
        "bronze",
        "compact bronze",
        "withdraw --files rag",
        "compact silver",
    ):
        run_cli(delivered, command)
    assert [row.source_file for row in delivered.silver.read().collect()] == [
        "good.csv"
    ]
    batch_df = create_df(
        spark, [sale(product="EARLIER"), sale(product="LATER", ingested_at=at(9))]
    )
    batch_df.write.parquet(delivered.uri("batch"))
    run_cli(delivered, "record-versions", "--batch", delivered.uri("batch"))
    run_cli(delivered, "versions --at 2024-12-05T00:00Z")
    stdout = capsys.readouterr().out
    assert "EARLIER" in stdout and "LATER" not in stdout


def test_on_fault_modes_for_malformed_file(delivered):
    for mode, expected_count in (("null", 3), ("quarantine", 2), ("skip-file", 1)):
        run_cli(delivered, f"bronze --on-fault {mode}")
        assert delivered.bronze.read().count() == expected_count
    assert delivered.faulty_lines.read().collect() == [
        ("ragged.csv", 3, "C,2024-01-01", "too_few_cells")
    ]
    assert main(["bronze", "--on-fault", "fail", "--root", delivered.root.uri]) == 1


def test_chained_streams_populate_downstream_tables(spark, delivered):
    create_df(spark, [("A", month(0), 1.0)], schemas.BOOKINGS).write.parquet(
        delivered.uri("bookings")
    )
    for table in ("bronze", "silver", "product-mart", "marts", "quality", "trends"):
        run_cli(delivered, f"stream {table}")
    assert (
        delivered.silver.read().count()
        == delivered.product_monthly.read().first().record_count
        == 2
    )
    assert delivered.team_monthly.read().first().record_count == 2
    counts_df = delivered.daily_quality.read().select("subject_area", "row_count")
    assert dict(counts_df.collect()) == {"PANEL": 2, "UNKNOWN": 1}
    assert delivered.trend_updates.read().count() == 1


def test_run_generates_input_and_merge_reuses_its_deduplication_policy(spark, lake):
    run_cli(lake, "run --generate 50 --keep last")
    bronze_rows = lake.bronze.read().toArrow().to_pylist()
    cancellation = bronze_rows[0] | {
        "revenue": 0.0,
        "ingested_at": bronze_rows[0]["ingested_at"] + timedelta(hours=1),
    }
    create_df(spark, [cancellation]).write.parquet(lake.uri("batch"))
    run_cli(lake, "merge", "--batch", lake.uri("batch"))
    assert (len(bronze_rows), lake.silver.read().count()) == (50, 49)


def test_refresh_without_silver_exits_with_clear_error(lake, caplog):
    assert main(["refresh", "--root", lake.root.uri]) == 1
    assert "run the silver stage first" in caplog.text


def test_failed_run_exits_nonzero_and_logs_failed_stage(lake, caplog):
    assert main(["run", "--retries", "0", "--root", lake.root.uri]) == 1
    assert "stage 'bronze' failed" in caplog.text
