"""Test the code paths for hot keys and large lookup tables by lowering their thresholds on small data."""

import pytest
from pyspark.sql import functions as F

from tallycast.operators import skew
from tallycast.queries import quality, quality_sql, reports, reports_sql
from tests.compare import assert_same_rows, run_sql
from tests.samples import create_df


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch, settings, many_tasks):
    monkeypatch.setattr(skew, "_HOT_ROWS", 20)
    monkeypatch.setattr(skew, "_BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def rows(spark):
    keys = ["hot"] * 900 + ["warm"] * 50 + [None] * 30 + ["cold", "unlisted"]
    return create_df(spark, zip(keys, range(len(keys))), {"key": "string", "id": "int"})


@pytest.fixture
def lookup(spark):
    return create_df(
        spark,
        [("hot", 1), ("cold", 2), ("unused", 3), (None, 4)],
        {"key": "string", "value": "int"},
    )


def test_detects_hot_keys(rows):
    assert {row.key for row in rows.filter(skew.is_hot_key(rows, "key")).collect()} == {
        "hot",
        "warm",
        None,
    }


def test_sampling_detects_all_hot_keys_in_high_cardinality_data(spark, monkeypatch):
    monkeypatch.setattr(skew, "_HOT_ROWS", 10_000)
    df = spark.range(300_000).selectExpr("if(id < 200000, id % 20, id) AS key")
    assert {
        row.key for row in df.filter(skew.is_hot_key(df, "key")).distinct().collect()
    } == set(range(20))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    assert_same_rows(
        skew.join_lookup(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


def test_salted_join_supports_map_columns_and_dotted_names(rows, lookup):
    rows = rows.withColumn("crawl.headers", F.create_map(F.lit("number"), "id"))
    joined_rows = skew.join_lookup(rows, lookup, ["key"]).collect()
    assert len(joined_rows) == 901 and all(
        row["crawl.headers"] == {"number": row.id} for row in joined_rows
    )


def test_salted_join_distributes_hot_key_across_partitions(rows, lookup):
    joined_df = skew.join_lookup(rows, lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        max(row["count"] for row in joined_df.groupBy("task").count().collect()) < 200
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (quality.silver_rejects, quality_sql.REJECTED_ROWS),
        (quality.duplicate_conflicts, quality_sql.DUPLICATE_CONFLICTS),
        (reports.unit_price_outliers, reports_sql.PRICE_OUTLIERS),
    ],
    ids=["rejects", "conflicts", "outliers"],
)
def test_skew_handling_does_not_change_query_results(spark, messy_data, query, sql):
    assert_same_rows(query(spark, messy_data), run_sql(sql, messy_data), tolerance=1e-6)
