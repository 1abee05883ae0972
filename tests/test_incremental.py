"""Test that incremental merges and refreshes match full rebuilds under replays, reordering and failures."""

from datetime import UTC, date, datetime
from unittest.mock import Mock

import pytest

from tallycast.operators import bloom, marts
from tallycast.operators.cleaning import clean_sales
from tallycast.plans import incremental, stages
from tallycast.plans.incremental import merge_into_silver
from tallycast.sources.folders import Folder
from tallycast.sources.table import Table
from tests.compare import assert_same_rows
from tests.samples import (
    RUN_DATE,
    at,
    list_data_files,
    create_df,
    generate_dirty_sales,
    sale,
)


def merge(lake, *rows, run_date=RUN_DATE, keep="first"):
    merge_into_silver(lake, create_df(lake.spark, rows), run_date, keep=keep)


def refresh_marts(lake):
    incremental.refresh_product_mart(lake)
    incremental.refresh_team_mart(lake)


def read_revenues(lake):
    return sorted((row.record_id, row.revenue) for row in lake.silver.read().collect())


def assert_equals_rebuild(lake, rows, keep):
    sales_df = clean_sales(create_df(lake.spark, rows), RUN_DATE, keep=keep).replace(
        "", None, "category"
    )
    assert_same_rows(lake.silver.read().drop("silver_processed_at"), sales_df)
    assert_same_rows(
        lake.product_monthly.read(), marts.product_monthly(marts.tally(sales_df))
    )
    assert_same_rows(
        lake.team_monthly.read(), marts.team_monthly(marts.tally(sales_df))
    )


@pytest.mark.parametrize("keep", ["first", "last"])
def test_out_of_order_batches_match_full_rebuild(lake, keep):
    rows = [
        row | {"record_id": f"id{i % 97}"}
        for i, row in enumerate(generate_dirty_sales(800, seed=11))
    ]
    for start in (2, 0, 3, 1):
        merge(lake, *rows[start::4], keep=keep)
        if start != 3:
            refresh_marts(lake)
    assert_equals_rebuild(lake, rows, keep)


def test_replayed_batch_and_refresh_write_no_data_files(lake):
    batch = [sale("A", revenue=5.0, ingested_at=at(2)), sale("B")]
    merge(lake, sale("A"), keep="last")
    merge(lake, *batch, keep="last")
    refresh_marts(lake)
    files = list_data_files(lake.root.uri)
    merge(lake, *batch, keep="last")
    refresh_marts(lake)
    assert list_data_files(lake.root.uri) == files


def test_new_sales_are_appended_without_rewriting_other_partitions(lake):
    merge(
        lake, sale("A"), sale("B", category="SKIN"), sale("C", sale_date="2023-01-01")
    )
    files_before = list_data_files(lake.silver.path)
    merge(
        lake,
        sale("late", sale_date="2023-06-01"),
        sale("B", category="SKIN", ingested_at=at(2)),
    )
    added_files = list_data_files(lake.silver.path) - files_before
    assert files_before <= list_data_files(lake.silver.path)
    assert [name.rpartition("/")[0] for name in added_files] == [
        "category=EYE/sale_year=2023"
    ]


def test_correction_rewrites_only_affected_month_partition(lake):
    merge(lake, sale("A"), sale("B"), sale("C", sale_date="2024-04-01"), keep="last")
    files_before = list_data_files(lake.silver.path)
    merge(lake, sale("A", revenue=5.0, ingested_at=at(2)), keep="last")
    changed_files = files_before ^ list_data_files(lake.silver.path)
    assert {name.rpartition("/")[0] for name in changed_files} == {
        "category=EYE/sale_year=2024/sale_month=3"
    }
    assert read_revenues(lake) == [("A", 5.0), ("B", 1000.0), ("C", 1000.0)]


def test_silver_can_be_rebuilt_with_different_deduplication_policy(spark, lake):
    rows = [sale("A"), sale("A", revenue=5.0, ingested_at=at(2))]
    for keep, revenue in (("first", 1000.0), ("last", 5.0), ("first", 1000.0)):
        stages.build_silver(lake, RUN_DATE, landed=create_df(spark, rows), keep=keep)
        assert read_revenues(lake) == [("A", revenue)]


def test_invalid_first_record_suppresses_later_duplicates(lake):
    merge(lake, sale("A", units_sold=0), sale("B", product=None))
    merge(lake, sale("A", ingested_at=at(2)), sale("B", ingested_at=at(2)))
    assert read_revenues(lake) == [("B", 1000.0)]


def test_future_dated_sale_is_deferred_until_sale_date(lake):
    merge(lake, sale("A", sale_date="2025-01-10"))
    assert read_revenues(lake) == []
    for _ in range(2):
        merge(lake, run_date=date(2025, 1, 10))
        assert read_revenues(lake) == [("A", 1000.0)]


def test_corrections_move_or_delete_sales_and_clear_stale_partitions(lake):
    history = [
        sale("moved", category="OLD"),
        sale("cancelled", category="GONE", sale_date="2024-02-01"),
        sale("same"),
    ]
    later_ingestion = {"ingested_at": at(2)}
    batch = [
        sale("moved", sale_date="2023-05-05", **later_ingestion),
        sale("cancelled", revenue=0.0, **later_ingestion),
        sale("same", product=None, **later_ingestion),
    ]
    for rows in (history, batch, history):
        merge(lake, *rows, keep="last")
        refresh_marts(lake)
    assert [record_id for record_id, _ in read_revenues(lake)] == ["moved", "same"]
    assert_equals_rebuild(lake, history + batch, "last")


# Write steps in a merge and refresh, as (class, method, target table or metadata file).
WRITE_STEPS = [
    (Folder, "write_note", "silver_changes/2"),
    (Table, "append", "silver"),
    (Table, "_stage", "silver"),
    (Folder, "write_note", "silver/_upsert/rows/_state ready"),
    (Table, "replace_partitions", "silver"),
    (Folder, "write_note", "silver/_upsert/rows/_state applied"),
    (Folder, "write_note", "product_monthly/_upsert/rows/_state ready"),
    (Folder, "write_note", "product_monthly/_upsert/rows/_state applied"),
    (Folder, "write_note", "product_monthly/_changes_seen"),
]


def inject_failure_before(patch, cls, method, target):
    def write_or_fail(
        self, first_arg, *args, original_write=getattr(cls, method), **kwargs
    ):
        if (
            self.path.endswith(target)
            if cls is Table
            else target in " ".join([f"{self.uri}/{first_arg}", *args])
        ):
            raise OSError("stopped")
        return original_write(self, first_arg, *args, **kwargs)

    patch.setattr(cls, method, write_or_fail)


@pytest.mark.parametrize("step", WRITE_STEPS, ids=lambda step: " ".join(step[1:]))
def test_retry_recovers_from_failure_at_any_write_step(lake, monkeypatch, step):
    history = [
        sale("A"),
        sale("B"),
        sale("C", category="SKIN", sale_date="2024-04-01"),
        sale("moved"),
    ]
    history.append(sale("early", category="SKIN", sale_date="2024-12-31"))
    batch = [sale("A", revenue=7.0, ingested_at=at(2)), sale("D", category="SKIN")]
    batch.append(sale("moved", category="NEW", ingested_at=at(2)))
    merge(lake, *history, run_date=date(2024, 12, 30), keep="last")
    refresh_marts(lake)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_failure_before(patch, *step)
        merge(lake, *batch, keep="last")
        refresh_marts(lake)
    merge(lake, *batch, keep="last")
    refresh_marts(lake)
    assert_equals_rebuild(lake, history + batch, "last")


@pytest.mark.parametrize(
    "step", [(Folder, "write_note", "silver_changes/1"), (Table, "append", "silver")]
)
def test_retry_recovers_from_failed_initial_merge(lake, monkeypatch, step):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_failure_before(patch, *step)
        merge(lake, sale("A"))
    merge(lake, sale("A"))
    assert read_revenues(lake) == [("A", 1000.0)]


def test_sales_with_sentinel_dates_or_edge_case_categories_can_be_cancelled(lake):
    old_timestamp = datetime(1, 1, 2, tzinfo=UTC)
    history = [
        sale(day, sale_date=day, ingested_at=old_timestamp)
        for day in ("0001-01-01", "1582-10-10", "9999-12-31")
    ]
    history += [
        sale(name, category=name)
        for name in ("..", "a:b*[c]{d}?#", "\ta\nb", 'a\\"', "L" * 5000)
    ]
    cancellations = [row | {"revenue": 0.0, "ingested_at": at(2)} for row in history]
    for rows in ([sale()], history, cancellations):
        merge(lake, *rows, keep="last")
        refresh_marts(lake)
    assert_equals_rebuild(lake, [sale()], "last")


def test_ties_across_batches_are_broken_by_raw_labels(lake):
    history = [
        sale("A", product="alpha"),
        sale("B", region=None),
        sale("C", category="", units_sold=0),
    ]
    batch = [sale("A", product="BETA"), sale("B", region="WY"), sale("C")]
    for rows in (history, batch):
        merge(lake, *rows)
    refresh_marts(lake)
    assert_equals_rebuild(lake, history + batch, "first")


def test_merge_with_saturated_bloom_filter_matches_full_rebuild(
    lake, monkeypatch, settings
):
    monkeypatch.setattr(bloom, "_MAX_WORDS", 1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = generate_dirty_sales(300, seed=12)
    for start in (0, 1):
        merge(lake, *rows[start::2])
    refresh_marts(lake)
    assert_equals_rebuild(lake, rows, "first")


def test_refresh_aggregates_only_changed_months(spark, lake, monkeypatch):
    history = [
        sale(day, sale_date=day) for day in ("2024-01-05", "2024-02-05", "2024-03-05")
    ]
    stages.build_silver(lake, RUN_DATE, landed=create_df(spark, history))
    stages.build_gold(lake)
    late_sale = sale("late", sale_date="2024-02-09")
    merge(lake, late_sale)
    with monkeypatch.context() as patch:
        patch.setattr(marts, "tally", tally_spy := Mock(wraps=marts.tally))
        refresh_marts(lake)
    assert [
        [row.sale_month for row in call.args[0].collect()]
        for call in tally_spy.call_args_list
    ] == [[2, 2]] * 2
    assert_equals_rebuild(lake, [*history, late_sale], "first")


def test_merges_and_full_rebuilds_can_alternate(spark, lake):
    for record_id in ("A", "X"):
        lake.bronze.overwrite(create_df(spark, [sale(record_id, category=record_id)]))
        stages.build_silver(lake, RUN_DATE)
        merge(lake, sale("B"))
        refresh_marts(lake)
        assert_equals_rebuild(
            lake, [sale(record_id, category=record_id), sale("B")], "first"
        )


def test_incremental_jobs_reject_incompatible_or_incomplete_tables(spark, lake):
    merge(lake, sale())
    with pytest.raises(ValueError, match="keep='last'"):
        merge(lake, sale(), keep="last")

    with pytest.raises(Exception, match="malformed sale_date"):
        raw_table = lake.table("landed", lake.bronze.schema)
        raw_table.overwrite(create_df(spark, [sale(sale_date="soon")]))
        stages.build_silver(lake, RUN_DATE, landed=raw_table.read(), strict_dates=True)
    with pytest.raises(ValueError, match="no finished build"):
        merge(lake, sale("B"))
    with pytest.raises(ValueError, match="no finished build"):
        refresh_marts(lake)
    with pytest.raises(ValueError, match="no finished build"):
        incremental.backfill_silver_year(lake, create_df(spark, [sale()]), 2024)


def test_backfill_between_merges_propagates_to_marts(spark, lake):
    rows = [
        sale("A"),
        sale("backfilled", sale_date="2024-07-07"),
        sale("void", units_sold=0),
    ]
    merge(lake, rows[0])
    refresh_marts(lake)
    incremental.backfill_silver_year(lake, create_df(spark, rows), 2024, RUN_DATE)
    batch = [
        sale(record_id, ingested_at=at(2))
        for record_id in ("backfilled", "void", "new")
    ]
    merge(lake, *batch)
    refresh_marts(lake)
    assert_equals_rebuild(lake, rows + batch, "first")


def test_backfill_overwrites_only_target_year(spark, lake):
    history = [
        sale("old", sale_date="2023-01-01"),
        sale("displaced", category="SKIN", ingested_at=at(5)),
    ]
    late_sales = [
        sale("displaced"),
        sale("new", revenue=5.0),
        sale("ignored", sale_date="2023-02-02"),
    ]
    stages.build_silver(lake, RUN_DATE, landed=create_df(spark, history))
    other_year_files = {
        name for name in list_data_files(lake.silver.path) if "sale_year=2023" in name
    }
    for _ in range(2):
        assert (
            incremental.backfill_silver_year(
                lake, create_df(spark, history + late_sales), 2024, RUN_DATE
            )
            == 2
        )
        assert read_revenues(lake) == [
            ("displaced", 1000.0),
            ("new", 5.0),
            ("old", 1000.0),
        ]
    assert {
        name for name in list_data_files(lake.silver.path) if "sale_year=2023" in name
    } == other_year_files
