"""Command-line interface with one subcommand per job, each operating on the data lake under ``--root``."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast import schemas
from tallycast.operators import series, versions
from tallycast.plans import incremental, intake, models, reporting, stages, upkeep
from tallycast.plans.run import MAX_RETRIES, StageFailedError, rebuild
from tallycast.session import session_builder
from tallycast.sources.csv_files import write_csv
from tallycast.sources.csv_lines import read_lines
from tallycast.sources.forecast_files import PublishError
from tallycast.sources.lake import Lake
from tallycast.sources.raw_sales import stream_raw_sales
from tallycast.sources.synthetic import create_seed_inputs
from tallycast.sources.table import Table
from tallycast.streaming import jobs

log = logging.getLogger(__name__)

# Mart refresh steps for each stream that maintains silver.
_REFRESH_STEPS = {
    "silver": [],
    "product-mart": [incremental.refresh_product_mart],
    "marts": [incremental.refresh_product_mart, incremental.refresh_team_mart],
}

_OPTIONS = {
    "--run-date": dict(
        type=date.fromisoformat, help="last sale date that counts (default: today)"
    ),
    "--raw": dict(help="folder of raw CSV files (default: <root>/raw)"),
    "--multiline": dict(
        action="store_true", help="allow line breaks inside quoted cells"
    ),
    "--destination": dict(
        help="storage URI to publish under (default: <root>/published)"
    ),
    "--generate": dict(
        type=int,
        metavar="COUNT",
        help="first fill <root>/raw with so many invented sales",
    ),
    "--run-id": dict(help="id of a stopped run, whose finished stages are skipped"),
    "--retries": dict(
        type=int, default=MAX_RETRIES, help="retries per stage (default: %(default)s)"
    ),
    "--pause": dict(type=float, default=0.0, help="seconds to wait before a retry"),
    "--count": dict(
        type=int, default=10_000, help="sales to generate (default: %(default)s)"
    ),
    "--seed": dict(
        type=int, default=42, help="seed of the random draws (default: %(default)s)"
    ),
    "--catalog": dict(help="Parquet table of category and products"),
    "--examples": dict(help="Parquet table of sales whose labels to draw from"),
    "--on-fault": dict(
        choices=["null", "quarantine", "skip-file", "fail"],
        default="null",
        help="null a bad cell (default), set its line aside, leave its file out, or fail the load",
    ),
    "--strict-dates": dict(
        action="store_true",
        help="fail on a malformed sale_date instead of dropping the row",
    ),
    "--bookings": dict(
        help="Parquet table of product, ds and y (default: series come from the product mart)"
    ),
    "--horizon": dict(
        type=int,
        default=series.HORIZON,
        help="months to forecast (default: %(default)s)",
    ),
    "--level": dict(
        type=float,
        default=series.CONFIDENCE_LEVEL,
        help="width of the bounds (default: %(default)s)",
    ),
    "--product": dict(
        action="append",
        help="only the rows of this product, by its cleaned name; may be repeated",
    ),
    "--closed-months-only": dict(
        action="store_true", help="don't learn from the run date's unfinished month"
    ),
    "--files": dict(
        required=True,
        metavar="PREFIX",
        help="how the names of the files to withdraw begin",
    ),
    "--file-size": dict(
        type=float,
        default=upkeep.TARGET_FILE_SIZE_MB,
        help="megabytes per file (default: %(default)s)",
    ),
    "--at": dict(
        type=datetime.fromisoformat,
        help="only the versions in force then, such as 2025-01-15T12:00Z",
    ),
    "--batch": dict(
        required=True, help="Parquet table of newly landed rows, in the bronze schema"
    ),
    "--keep": dict(
        choices=["first", "last"],
        default="first",
        help="copy of a sale that wins, in later merges too",
    ),
    "--year": dict(type=int, required=True, help="sale year to replace"),
    "--output": dict(
        help="new folder for the result as CSV (default: print the first rows)"
    ),
    "--every": dict(
        help="keep running, with a batch at this interval, such as '5 minutes' (default: catch up, stop)"
    ),
    "report": dict(choices=sorted(reporting.REPORTS)),
    "layer": dict(choices=["bronze", "silver"]),
    "table": dict(choices=["bronze", *_REFRESH_STEPS, "quality", "trends"]),
}


class InvalidOptionError(ValueError):
    """Raised when an option is not valid for the requested operation."""


def _cmd_run(lake: Lake, args: Namespace) -> None:
    """Rebuild every layer from the raw files, forecast and publish."""
    option_names = (
        "generate",
        "raw",
        "multiline",
        "keep",
        "closed_months_only",
        "run_id",
        "retries",
        "pause",
    )
    rebuild(
        lake,
        args.run_date,
        destination=_resolve_destination(lake, args),
        **{name: getattr(args, name) for name in option_names},
    )


def _cmd_generate(lake: Lake, args: Namespace) -> None:
    """Write synthetic sales as raw files, replacing any previously generated files."""
    catalog_df, examples_df = create_seed_inputs(lake.spark)
    if args.catalog:
        catalog_df = Table(lake.spark, args.catalog, schemas.CATALOG).read()
    if args.examples:
        examples_df = Table(lake.spark, args.examples, schemas.RAW_SALES).read()
    stages.generate_raw(lake, args.count, catalog_df, examples_df, args.seed)


def _cmd_bronze(lake: Lake, args: Namespace) -> None:
    """Rebuild bronze from the raw files."""
    if args.on_fault == "null":
        stages.ingest_bronze(lake, args.raw, multiline=args.multiline)
    elif args.multiline:
        raise InvalidOptionError(
            "files are checked line by line, so --multiline needs --on-fault null"
        )
    elif args.on_fault == "quarantine":
        intake.load_with_quarantine(lake, read_lines(lake.spark, args.raw or lake.raw))
    else:
        intake.load_validated_files(
            lake,
            read_lines(lake.spark, args.raw or lake.raw),
            strict=args.on_fault == "fail",
        )


def _cmd_silver(lake: Lake, args: Namespace) -> None:
    """Overwrite silver with cleaned sales from bronze."""
    stages.build_silver(
        lake, args.run_date, keep=args.keep, strict_dates=args.strict_dates
    )


def _cmd_gold(lake: Lake, _: Namespace) -> None:
    """Rebuild the product and team marts."""
    stages.build_gold(lake)


def _cmd_forecast(lake: Lake, args: Namespace) -> None:
    """Rebuild the forecast export."""
    closed_by = (args.run_date or date.today()) if args.closed_months_only else None
    stages.export_forecast(
        lake,
        args.horizon,
        args.level,
        history=_read_history(lake, args),
        closed_by=closed_by,
    )


def _cmd_publish(lake: Lake, args: Namespace) -> None:
    """Publish the forecast export and verify the copy."""
    stages.publish(lake, _resolve_destination(lake, args))


def _cmd_merge(lake: Lake, args: Namespace) -> None:
    """Merge a batch into silver and refresh both marts."""
    batch_df = Table(lake.spark, args.batch, schemas.BRONZE).read()
    incremental.merge_into_silver(lake, batch_df, args.run_date)
    _cmd_refresh(lake, args)


def _cmd_refresh(lake: Lake, _: Namespace) -> None:
    """Incrementally refresh both marts from silver, aggregating only the months that changed."""
    for refresh in _REFRESH_STEPS["marts"]:
        refresh(lake)


def _cmd_backfill(lake: Lake, args: Namespace) -> None:
    """Rebuild one sale year of silver from bronze."""
    incremental.backfill_silver_year(lake, lake.bronze.read(), args.year, args.run_date)


def _cmd_withdraw(lake: Lake, args: Namespace) -> None:
    """Remove ingested files from bronze, and rebuild silver, the marts and the forecast without them."""
    if not args.files:
        raise InvalidOptionError(
            "--files must not be empty, which would withdraw every file"
        )
    upkeep.roll_back_files(
        lake, F.col("source_file").startswith(args.files), args.run_date
    )


def _cmd_compact(lake: Lake, args: Namespace) -> None:
    """Compact a layer's small files without changing its data."""
    upkeep.compact(
        lake.bronze if args.layer == "bronze" else lake.kept_copies(), args.file_size
    )


def _cmd_record_versions(lake: Lake, args: Namespace) -> None:
    """Add a batch to the sales version history."""
    upkeep.update_version_history(
        lake, Table(lake.spark, args.batch, schemas.BRONZE).read()
    )


def _cmd_versions(lake: Lake, args: Namespace) -> None:
    """Show all recorded sale versions, or those valid as of a given timestamp."""
    _write_or_show(versions.get_versions(lake.sale_versions.read(), args.at), args)


def _cmd_audit(lake: Lake, args: Namespace) -> None:
    """Record row counts per rule and layer, and quarantine the rows rejected during cleaning."""
    reporting.record_row_counts(lake, lake.bronze.read(), args.run_date)
    reporting.quarantine_rejects(lake, lake.bronze.read(), args.run_date)


def _cmd_accounts(lake: Lake, _: Namespace) -> None:
    """Rebuild the account mart."""
    reporting.build_account_mart(lake, lake.silver.read())


def _cmd_export_mart(lake: Lake, _: Namespace) -> None:
    """Export the product mart's totals as an ordered report."""
    reporting.export_product_report(lake, lake.product_monthly.read())


def _cmd_report(lake: Lake, args: Namespace) -> None:
    """Compute a report from the stored layers."""
    catalog = Table(lake.spark, args.catalog or lake.uri("catalog"), schemas.CATALOG)
    run_date = args.run_date or date.today()
    sources = reporting.ReportSources(
        lake,
        lambda: _filter_by_product(_read_history(lake, args), args),
        catalog.read,
        run_date,
        args.raw or lake.raw,
    )
    _write_or_show(
        _filter_by_product(reporting.REPORTS[args.report](sources), args), args
    )


def _cmd_train(lake: Lake, args: Namespace) -> None:
    """Fit and store one model per product."""
    models.train_models(lake, _read_history(lake, args))


def _cmd_score(lake: Lake, args: Namespace) -> None:
    """Forecast from the stored models without reading the history."""
    _write_or_show(
        _filter_by_product(models.score_models(lake, args.horizon, args.level), args),
        args,
    )


def _cmd_backtest(lake: Lake, args: Namespace) -> None:
    """Backtest the forecaster on each product's latest months and store the accuracy metrics."""
    models.backtest(lake, _read_history(lake, args), args.horizon, args.level)
    lake.holdout_accuracy.read().filter("is_overall").show()


def _cmd_stream(lake: Lake, args: Namespace) -> None:
    """Update a table from a streaming source: raw files for bronze, bookings for trends, bronze for the others."""
    if args.table == "bronze":
        raw_stream = stream_raw_sales(
            lake.spark, args.raw or lake.raw, multiline=args.multiline
        )
        query = jobs.start_bronze_stream(lake, raw_stream, every=args.every)
    elif args.table == "trends":
        bookings = Table(
            lake.spark, args.bookings or lake.uri("bookings"), schemas.BOOKINGS
        )
        query = jobs.track_trends(lake, bookings.read_stream(), every=args.every)
    elif args.table == "quality":
        query = jobs.monitor_quality(lake, lake.bronze.read_stream(), every=args.every)
    else:
        bronze_stream = lake.bronze.read_stream()
        refresh_steps = _REFRESH_STEPS[args.table]
        query = jobs.start_silver_stream(
            lake,
            bronze_stream,
            args.run_date,
            refreshes=refresh_steps,
            every=args.every,
        )
    query.awaitTermination()


def _resolve_destination(lake: Lake, args: Namespace) -> str:
    return args.destination or lake.uri("published")


def _read_history(lake: Lake, args: Namespace) -> DataFrame:
    if args.bookings:
        return series.from_bookings(
            Table(lake.spark, args.bookings, schemas.BOOKINGS).read()
        )
    return series.from_mart(lake.product_monthly.read())


def _filter_by_product(df: DataFrame, args: Namespace) -> DataFrame:
    if args.product and "product" not in df.columns:
        raise InvalidOptionError(
            "--product doesn't apply here, since the result has no product column"
        )
    return series.select_series(df, args.product) if args.product else df


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_csv(df, args.output, replace=False)
    else:
        df.show()


_COMMANDS: dict[str, tuple[Callable[[Lake, Namespace], None], str]] = {
    "run": (
        _cmd_run,
        "--run-date --generate --raw --multiline --keep --closed-months-only --destination --run-id --retries --pause",
    ),
    "generate": (_cmd_generate, "--count --seed --catalog --examples"),
    "bronze": (_cmd_bronze, "--raw --multiline --on-fault"),
    "silver": (_cmd_silver, "--run-date --keep --strict-dates"),
    "gold": (_cmd_gold, ""),
    "forecast": (
        _cmd_forecast,
        "--bookings --horizon --level --closed-months-only --run-date",
    ),
    "publish": (_cmd_publish, "--destination"),
    "merge": (_cmd_merge, "--batch --run-date"),
    "refresh": (_cmd_refresh, ""),
    "backfill": (_cmd_backfill, "--year --run-date"),
    "withdraw": (_cmd_withdraw, "--files --run-date"),
    "compact": (_cmd_compact, "layer --file-size"),
    "record-versions": (_cmd_record_versions, "--batch"),
    "versions": (_cmd_versions, "--at --output"),
    "audit": (_cmd_audit, "--run-date"),
    "accounts": (_cmd_accounts, ""),
    "export-mart": (_cmd_export_mart, ""),
    "report": (
        _cmd_report,
        "report --run-date --bookings --product --catalog --raw --output",
    ),
    "train": (_cmd_train, "--bookings"),
    "score": (_cmd_score, "--horizon --level --product --output"),
    "backtest": (_cmd_backtest, "--bookings --horizon --level"),
    "stream": (_cmd_stream, "table --every --raw --multiline --bookings --run-date"),
}


_EXPECTED_ERRORS = (
    StageFailedError,
    intake.FileValidationError,
    incremental.SilverStateError,
    PublishError,
    FileExistsError,
    InvalidOptionError,
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallycast",
        description="Sales analytics and revenue forecasting on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--root", required=True, help="URI under which all layers are stored"
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Master and resources come from the deployment's Spark settings."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallycast").setLevel(logging.INFO)

    active_session = SparkSession.getActiveSession()
    spark = active_session or session_builder(args.command).getOrCreate()
    try:
        args.job(Lake(spark, args.root), args)
    except _EXPECTED_ERRORS as exc:
        log.error("%s", exc, exc_info=exc.__cause__)
        return 1
    finally:
        if active_session is None:
            spark.stop()
    return 0
