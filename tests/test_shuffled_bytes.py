"""Test that jobs updating a few sales do not shuffle the entire dataset. All data is synthetic."""

import math
from hashlib import sha512

import pytest

from tallycast.operators import versions
from tallycast.plans import stages, upkeep
from tallycast.queries.upkeep import bad_delivery_rollback
from tallycast.sources.lake import Lake
from tests.samples import (
    RUN_DATE,
    at,
    create_df,
    generate_dirty_tables,
    sale,
    write_tables,
)

# Long random IDs don't compress, so one full shuffle of these sales writes at least ID_BYTES.
IDS = [
    "".join(sha512(f"{i} {part}".encode()).hexdigest() for part in range(4))
    for i in range(3000)
]
ID_BYTES = sum(map(len, IDS))


@pytest.fixture
def shuffled(spark, settings):
    """Return a getter for the session's total shuffle write bytes. Disable auto-broadcast to mimic large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty(120_000)
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    return get_shuffle_write_bytes


def test_rollback_shuffles_only_duplicate_or_rolled_back_sales(
    spark, tmp_path, shuffled
):
    bad_lineage = {"source_file": "bad.csv", "ingested_at": at(0)}
    bad_sales = [
        sale(IDS[0], **bad_lineage),
        sale(IDS[1], revenue=-1.0, **bad_lineage),
        sale("only", **bad_lineage),
    ]
    data_dir = write_tables(
        tmp_path, {"landed_sales": list(map(sale, IDS)), "daily_deliveries": bad_sales}
    )
    bytes_before = shuffled()
    effects = (
        bad_delivery_rollback(spark, data_dir, "bad")
        .select("record_id", "effect", "source_file")
        .collect()
    )
    assert shuffled() - bytes_before < ID_BYTES / 4
    changed = [
        (IDS[0], "replaced", "a.csv"),
        (IDS[1], "restored", "a.csv"),
        ("only", "removed", None),
    ]
    assert sorted(effects) == sorted(
        [*changed, *((record_id, "unchanged", "a.csv") for record_id in IDS[2:])]
    )


@pytest.mark.parametrize("keep", ["first", "last"])
def test_silver_from_large_bronze_files_matches_full_shuffle(
    spark, lake, tmp_path, keep
):
    def read_deduplicated_rows(lake: Lake) -> list[str]:
        return sorted(
            lake.kept_copies().read().drop("silver_processed_at").toJSON().collect()
        )

    bulk_sales = [
        sale(record_id, category=("EYE", " eye", "%" * 65)[i % 3])
        for i, record_id in enumerate(IDS)
    ]
    duplicates = [
        sale(IDS[day], category="SMALL", ingested_at=at(day)) for day in range(3)
    ]
    edge_cases = [
        sale("void", revenue=math.inf),
        sale("early", sale_date="2030-01-01"),
        sale(None),
        bulk_sales[9],
    ]
    lake.bronze.overwrite(
        create_df(
            spark,
            [
                *bulk_sales,
                *duplicates,
                *edge_cases,
                *generate_dirty_tables()["landed_sales"],
            ],
        ).coalesce(1)
    )
    baseline_lake = Lake(spark, str(tmp_path / "plain"))
    expected_counts = stages.build_silver(
        baseline_lake, RUN_DATE, landed=lake.bronze.read(), keep=keep
    )
    assert stages.build_silver(lake, RUN_DATE, keep=keep) == expected_counts
    assert read_deduplicated_rows(lake) == read_deduplicated_rows(baseline_lake)
    with pytest.raises(Exception, match="malformed sale_date"):
        stages.build_silver(lake, RUN_DATE, keep=keep, strict_dates=True)


def test_version_history_is_fully_shuffled_only_on_initial_load(spark, lake, shuffled):
    initial_batch = [
        *map(sale, IDS),
        sale(IDS[0]),
        sale(IDS[1], revenue=2.0, ingested_at=at(2)),
    ]
    corrections = [
        sale(record_id, revenue=3.0, ingested_at=at(40)) for record_id in IDS[1:3]
    ]
    for batch, max_bytes in [
        (initial_batch, 1.5 * ID_BYTES),
        (corrections, ID_BYTES / 4),
        (corrections, ID_BYTES / 4),
    ]:
        bytes_before = shuffled()
        upkeep.update_version_history(lake, create_df(spark, batch))
        assert shuffled() - bytes_before < max_bytes
    history_df = versions.get_versions(lake.sale_versions.read()).select(
        "record_id", "version_no", "revenue", "valid_to"
    )
    expired = [
        (IDS[1], 1, 1000.0, at(2)),
        (IDS[1], 2, 2.0, at(40)),
        (IDS[2], 1, 1000.0, at(40)),
    ]
    corrected = [(IDS[1], 3, 3.0, None), (IDS[2], 2, 3.0, None)]
    unchanged = [(record_id, 1, 1000.0, None) for record_id in [IDS[0], *IDS[3:]]]
    rows = [tuple(row.values()) for row in history_df.toArrow().to_pylist()]
    assert sorted(rows) == sorted([*expired, *corrected, *unchanged])
