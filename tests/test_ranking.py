"""Compare the ranking operators against built-in window functions on groups and ties that span many partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallycast.operators import ranking
from tests.compare import assert_same_rows
from tests.samples import create_df

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(params=[0.0, 0.6, 1.0], ids=["few ties", "one hot value", "all tied"])
def rows(spark, request):
    rng = random.Random(3)
    records = [
        (
            rng.choices(["hot", "warm", None], [8, 2, 1])[0],
            row_id,
            50.0 if rng.random() < request.param else float(rng.randrange(200)),
        )
        for row_id in range(3000)
    ]
    return create_df(
        spark,
        [*records, ("single", -1, 5.0)],
        {"group": "string", "id": "int", "value": "double"},
    )


def test_rank(rows):
    ranked_df = ranking.rank_descending(
        rows, ["group"], "value", identity="id", name="rank"
    )
    window = Window.partitionBy("group").orderBy(F.desc("value"))
    assert_same_rows(ranked_df, rows.withColumn("rank", F.rank().over(window)))


@pytest.mark.parametrize("group", [["group"], []])
def test_running_sums(rows, group):
    order_by = [F.desc("value"), "id"]
    group_window = Window.partitionBy(*group)
    expected = rows.withColumns(
        {
            "place": F.row_number()
            .over(group_window.orderBy(*order_by))
            .cast("bigint"),
            "sum": F.sum("value").over(group_window.orderBy(*order_by)),
            "final_place": F.count("*").over(group_window),
            "final_sum": F.sum("value").over(group_window),
        }
    )
    assert_same_rows(
        ranking.add_running_sums(
            rows, group, order_by, place=F.lit(1), sum=F.col("value")
        ),
        expected,
    )


def test_median(rows):
    rows = rows.dropna()
    expected = rows.groupBy("group").agg(F.median("value").alias("median"))
    assert_same_rows(
        ranking.exact_median(rows, ["group"], "value", name="median"), expected
    )


def test_median_is_exact_for_small_groups_and_beyond_sketch_accuracy(spark):
    value = (F.pmod(F.xxhash64("id"), F.lit(10**9)) / 8).alias("value")
    small_groups_df = spark.range(200 * 201 // 2).select(
        F.round(F.sqrt(2 * F.col("id") + 2)).alias("group"), value
    )
    df = small_groups_df.union(spark.range(0, 400_000, 1, 16).select(F.lit(0.0), value))
    expected = df.groupBy("group").agg(F.median("value").alias("median"))
    assert_same_rows(
        ranking.exact_median(df, ["group"], "value", name="median"), expected
    )
