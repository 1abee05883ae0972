from collections import Counter

from pyspark.sql import functions as F

from tallycast.operators import versions
from tallycast.plans import stages, upkeep
from tallycast.queries import inputs
from tallycast.queries.upkeep import bronze_compaction
from tallycast.sources.forecast_files import read_forecast
from tests.samples import RUN_DATE, at, create_df, sale


def test_compaction_preserves_rows_and_leaves_one_file_per_category(spark, data):
    landed_counts = Counter(
        category or None
        for (category,) in inputs.read_all_landed(spark, data)
        .select("category")
        .collect()
    )
    rows = bronze_compaction(spark, data).collect()
    assert {row.category: row[1:4] for row in rows} == {
        name: (count, count, 0) for name, count in landed_counts.items()
    }
    assert all(
        row.files_before >= row.files_after == 1 and row.bytes_before > 0
        for row in rows
    )


def test_rollback_restores_superseded_record_in_every_layer_and_is_idempotent(
    spark, lake
):
    bad_fields = {
        "source_file": "bad.csv",
        "ingested_at": at(2),
        "product": "WRONG",
        "category": "WRONG",
    }
    lake.bronze.overwrite(
        create_df(spark, [sale("A"), sale("A", **bad_fields), sale("B", **bad_fields)])
    )
    stages.build_silver(lake, RUN_DATE, keep="last")
    stages.build_gold(lake)
    for _ in range(2):
        upkeep.roll_back_files(lake, F.col("source_file") == "bad.csv", RUN_DATE)
        layers = [lake.bronze, lake.silver, lake.product_monthly, lake.team_monthly]
        assert [
            [row.category for row in layer.read().collect()] for layer in layers
        ] == [["EYE"]] * 4
        assert {
            row.product for row in read_forecast(spark, lake.forecast_export).collect()
        } == {"ALPHA"}
    assert lake.keep_rule() == "last"


def test_late_batch_splits_version_and_replay_is_idempotent(spark, lake):
    initial_batch = [sale(ingested_at=at(1)), sale(ingested_at=at(60))]
    late_batch = [sale(revenue=0.0, ingested_at=at(5))]
    for batch in (initial_batch, late_batch, late_batch):
        upkeep.update_version_history(lake, create_df(spark, batch))
    history = (
        versions.get_versions(lake.sale_versions.read())
        .orderBy("version_no")
        .toArrow()
        .to_pylist()
    )
    assert [
        (row["valid_from"], row["valid_to"], row["is_void"]) for row in history
    ] == [
        (at(1), at(5), False),
        (at(5), at(60), True),
        (at(60), None, False),
    ]
    assert [
        row.version_no
        for row in versions.get_versions(lake.sale_versions.read(), at(5)).collect()
    ] == [2]
