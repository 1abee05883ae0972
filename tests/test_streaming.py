"""Test streaming output after each micro-batch and sink idempotency when a batch is replayed."""

from pathlib import Path

import pytest

from tallycast import schemas
from tallycast.plans import stages
from tallycast.sources.raw_sales import stream_raw_sales
from tallycast.streaming import jobs, replay
from tests.samples import (
    HEADER,
    LINE,
    RUN_DATE,
    at,
    list_data_files,
    create_df,
    generate_dirty_sales,
    month,
    sale,
)


def delete_last_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash after the sink wrote the last batch."""
    (commits_dir,) = Path(lake.root.uri).rglob("_checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


def test_ingests_each_file_exactly_once_across_restarts(spark, lake, tmp_path):
    def run_stream():
        jobs.start_bronze_stream(
            lake, stream_raw_sales(spark, str(source_dir), max_files_per_batch=1)
        ).awaitTermination()
        return sorted(row.source_file for row in lake.bronze.read().collect())

    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    for name in ("a.csv", "b.csv"):
        (source_dir / name).write_text(f"{HEADER}\n{LINE}\n")
    assert run_stream() == ["a.csv", "b.csv"]
    delete_last_commit(lake)
    (source_dir / "c.csv").write_text(f"{HEADER}\n{LINE}\n{LINE}\n")
    assert run_stream() == ["a.csv", "b.csv", "c.csv", "c.csv"]


def test_full_load_between_stream_runs_does_not_drop_or_duplicate_files(spark, lake):
    def run_stream():
        jobs.start_bronze_stream(
            lake, stream_raw_sales(spark, lake.raw)
        ).awaitTermination()

    Path(lake.raw).mkdir(parents=True)
    for name, load in {
        "a.csv": run_stream,
        "b.csv": lambda: stages.ingest_bronze(lake),
        "c.csv": run_stream,
    }.items():
        Path(lake.raw, name).write_text(f"{HEADER}\n{LINE}\n")
        load()
    assert sorted(row.source_file for row in lake.bronze.read().collect()) == [
        "a.csv",
        "b.csv",
        "c.csv",
    ]


FIRST_SALES = [sale("A"), sale("B", units_sold=0)]
LATER_SALES = [sale("A", ingested_at=at(900)), sale("C", revenue=0.5)]

STREAMS = {
    "silver": (
        lambda lake, stream: jobs.start_silver_stream(lake, stream, RUN_DATE),
        lambda lake: lake.silver.read().select("record_id"),
        schemas.BRONZE,
        [(FIRST_SALES, [("A",)]), (LATER_SALES, [("A",), ("C",)])],
    ),
    "product mart": (
        lambda lake, stream: jobs.start_product_mart_stream(lake, stream, RUN_DATE),
        lambda lake: lake.product_monthly.read().select(
            "record_count", "total_revenue"
        ),
        schemas.BRONZE,
        [(FIRST_SALES, [(1, 1000.0)]), (LATER_SALES, [(2, 1000.5)])],
    ),
    "quality": (
        jobs.monitor_quality,
        lambda lake: lake.daily_quality.read().select("row_count", "bad_units"),
        schemas.BRONZE,
        [(FIRST_SALES, [(2, 1)]), (LATER_SALES, [(1, 0), (3, 1)])],
    ),
    "trends": (
        jobs.track_trends,
        lambda lake: jobs.read_latest_trends(lake).select(
            "product", "slope", "next_month_revenue"
        ),
        schemas.BOOKINGS,
        [
            (
                [("A", month(5), 10.0), ("B", month(1), 3.0)],
                [("A", 0.0, 10.0), ("B", 0.0, 3.0)],
            ),
            (
                [("A", month(3), 2.0), ("A", month(5), 2.0)],
                [("A", 5.0, 17.0), ("B", 0.0, 3.0)],
            ),
        ],
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_sink_is_updated_after_each_batch_and_replay_is_idempotent(spark, lake, name):
    start_job, read_result, schema, steps = STREAMS[name]
    source_table = lake.table("inbox", schema)
    for rows, expected in steps:
        replay.replay_batches(
            [create_df(spark, rows, schema)],
            source_table,
            lambda stream: start_job(lake, stream),
        )
        assert sorted(read_result(lake).collect()) == expected
    delete_last_commit(lake)
    restarted_query = start_job(lake, source_table.read_stream())
    restarted_query.awaitTermination()
    assert restarted_query.lastProgress.batchId == 1
    assert sorted(read_result(lake).collect()) == expected


def test_first_batch_does_not_write_one_file_per_state_partition(spark, lake):
    landed_df = create_df(spark, [sale(ingested_at=at(-day)) for day in range(100)])
    replay.replay_batches(
        [landed_df],
        lake.table("inbox", schemas.BRONZE),
        lambda stream: jobs.monitor_quality(lake, stream),
    )
    assert (
        lake.daily_quality.read().count(),
        len(list_data_files(lake.daily_quality.path)),
    ) == (100, 1)


def test_trend_batch_writes_only_changed_products(spark, lake):
    batches = [[(f"P{i}", month(0), 1.0) for i in range(200)], [("P7", month(1), 2.0)]]
    batch_dfs = (create_df(spark, rows, schemas.BOOKINGS) for rows in batches)
    replay.replay_batches(
        batch_dfs,
        lake.table("inbox", schemas.BOOKINGS),
        lambda stream: jobs.track_trends(lake, stream),
    )
    assert dict(lake.trend_updates.read().groupBy("batch").count().collect()) == {
        0: 200,
        1: 1,
    }
    assert jobs.read_latest_trends(lake).count() == 200


def test_long_running_trend_stream_reuses_partitions_and_retains_all_products(
    spark, lake
):
    def run_stream():
        jobs.track_trends(
            lake, source_table.read_stream(max_files_per_batch=1), fold_every=2
        ).awaitTermination()
        return dict(
            jobs.read_latest_trends(lake).select("product", "observed_months").collect()
        )

    source_table = lake.table("inbox", schemas.BOOKINGS)
    for i in range(6):
        bookings = [(f"P{i}", month(0), 1.0), ("STEADY", month(i), 1.0)]
        source_table.append(create_df(spark, bookings, schemas.BOOKINGS).coalesce(1))
    expected = {"STEADY": 6, **{f"P{i}": 1 for i in range(6)}}
    assert run_stream() == expected
    delete_last_commit(lake)
    assert run_stream() == expected
    assert len(list(Path(lake.trend_updates.path).glob("tier=*/slot=*"))) == 3


def test_stream_with_trigger_interval_keeps_running(spark, lake):
    source_table = lake.table("inbox", schemas.BRONZE)
    source_table.append(create_df(spark, [sale()]))
    query = jobs.monitor_quality(
        lake, source_table.read_stream(), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        source_table.append(create_df(spark, [sale()]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert lake.daily_quality.read().first().row_count == 2


def test_replay_assigns_each_row_to_exactly_one_batch(spark):
    landed_df = create_df(spark, generate_dirty_sales(200, seed=2))
    for batches in (
        replay.split_by_ingestion_time(landed_df, 3),
        replay.split_by_key(landed_df, 3),
    ):
        assert sum(batch.count() for batch in batches) == 200
