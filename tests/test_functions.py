import math
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycast.functions import dates, money, text
from tallycast.functions.student_t import t_critical
from tests import brute_force
from tests.samples import INF, create_df


def evaluate(spark, expression, values, sql_type):
    df = create_df(spark, [(value,) for value in values], {"x": sql_type})
    return [result for (result,) in df.select(expression).collect()]


def to_cents(amount: Decimal) -> float:
    return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


amounts = st.decimals(-(10**7), 10**7, places=3)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(amounts, min_size=1, max_size=8), min_size=20, max_size=40))
def test_sums_match_decimal_arithmetic(spark, groups):
    rows = [
        (key, float(amount)) for key, group in enumerate(groups) for amount in group
    ]
    sums_df = (
        create_df(spark, rows, {"key": "int", "x": "double"})
        .groupBy("key")
        .agg(money.total("x"), money.exact_sum("x"))
    )
    assert sorted(sums_df.collect()) == [
        (key, to_cents(sum(g)), float(sum(g))) for key, g in enumerate(groups)
    ]


def test_unit_price_matches_decimal_arithmetic_on_rounding_ties(spark):
    rng = random.Random(1)
    sales = [
        (
            Decimal(rng.randrange(1, 10**10)) / 100,
            rng.choice([2, 4, 6, 8, 10, 2**31 - 1]),
        )
        for _ in range(5000)
    ]
    df = create_df(
        spark,
        [(float(revenue), units) for revenue, units in sales],
        {"revenue": "double", "units": "int"},
    )
    prices = [
        price for (price,) in df.select(money.unit_price("revenue", "units")).collect()
    ]
    assert prices == [to_cents(revenue / units) for revenue, units in sales]


def test_round_cents_matches_spark_round_for_ties_and_non_ties(spark):
    random_amount = F.xxhash64("id") % 10**9 / F.pow(F.lit(10), F.col("id") % 12)
    df = spark.range(200_000).select(random_amount.alias("x"))
    assert df.filter(
        money.round_cents("x").cast("string") != F.round("x", 2).cast("string")
    ).isEmpty()
    assert evaluate(
        spark, money.round_cents("x"), [1.005, -1.005, 1e308, None], "double"
    ) == [1.01, -1.01, 1e308, None]


def test_total_is_independent_of_partitioning_and_partial_aggregation(spark):
    amount = (F.col("id") % 977 * 0.1 + 0.005).alias("x")
    single_partition_df, multi_partition_df = (
        spark.range(0, 100_001, 1, num_partitions).select("id", amount)
        for num_partitions in (1, 13)
    )
    subtotals_df = multi_partition_df.groupBy(F.col("id") % 7).agg(
        money.subtotal("x").alias("part")
    )
    assert (
        single_partition_df.agg(money.total("x")).first()
        == multi_partition_df.agg(money.total("x")).first()
    )
    assert (
        single_partition_df.agg(money.total("x")).first()
        == subtotals_df.agg(money.sum_subtotals("part")).first()
    )


def test_totals_exceeding_double_precision_are_independent_of_partitioning(spark):
    exact_cents = sum(987_654_321_987 + 7 * i for i in range(100_001))
    for num_partitions in (1, 13):
        df = spark.range(0, 100_001, 1, num_partitions).select(
            ((987_654_321_987 + 7 * F.col("id")) / 100).alias("x")
        )
        assert df.agg(money.total("x")).first()[0] == float(exact_cents) / 100 > 1e14


def test_large_offsetting_amounts_preserve_cent_precision(spark):
    amounts = [9e15, 0.01, -9e15, 2**40 / 100, -0.03, -(2**40) / 100, 2**20 / 100]
    assert evaluate(spark, money.total("x"), amounts * 20, "double") == [
        (2**20 - 2) * 20 / 100
    ]


def test_extreme_amounts_lose_precision_without_failing(spark):
    assert evaluate(spark, money.total("x"), [1e300, 5.0], "double") == [
        pytest.approx(1e300)
    ]
    assert evaluate(spark, money.unit_price("x", F.lit(4)), [1e300], "double") == [
        pytest.approx(2.5e299)
    ]


def test_percent_change_is_null_for_zero_or_null_baseline(spark):
    assert evaluate(
        spark, money.percent_change(F.lit(3.0), "x"), [2.0, 0.0, None], "double"
    ) == [50.0, None, None]


def test_parse_iso_date_accepts_only_valid_dates(spark):
    invalid = [
        "junk",
        "2023-02-29",
        "2023-1-5",
        " 2023-01-05",
        "2023-01-05\n",
        "2023-01-05T00",
        "0000-01-01",
        "",
        None,
    ]
    parsed = evaluate(
        spark, dates.parse_iso_date("x"), ["2024-02-29", *invalid], "string"
    )
    assert parsed == [date(2024, 2, 29), *[None] * len(invalid)]


def test_utc_day_truncates_timestamp_to_utc_date(spark):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert evaluate(spark, dates.utc_day("x"), timestamps, "timestamp") == [
        date(2024, 1, 31),
        date(1969, 12, 31),
    ]


def test_month_number_round_trip(spark):
    round_trip = dates.month_from_number(dates.month_number("x"))
    days = [date(2023, 12, 31), date(2024, 1, 15)]
    assert evaluate(spark, round_trip, days, "date") == [
        day.replace(day=1) for day in days
    ]


def test_numbers_parse_strictly(spark):
    integers = {
        "7": 7,
        "-7": -7,
        "+07": 7,
        "6.0": None,
        " 7": None,
        "2147483648": None,
        "1e3": None,
    }
    doubles = {
        "1.25e5": 125000.0,
        ".5": 0.5,
        "-Inf": -INF,
        "1d": None,
        "0x1p3": None,
        "1 ": None,
        "inf": None,
    }
    assert evaluate(spark, text.parse_int("x"), integers, "string") == list(
        integers.values()
    )
    assert evaluate(spark, text.parse_double("x"), doubles, "string") == list(
        doubles.values()
    )


def test_format_double_avoids_scientific_notation_when_lossless(spark):
    cases = {
        66357146.67: "66357146.67",
        -1e7: "-10000000.00",
        10000000.125: "1.0000000125E7",
        1e300: "1.0E300",
    }
    assert evaluate(spark, text.format_double("x"), [*cases, 2.5, -INF], "double") == [
        *cases.values(),
        "2.5",
        "-Inf",
    ]


def test_standardise_trims_only_spaces_and_uppercases_unicode(spark):
    labels = {
        "  alpha  ": "ALPHA",
        "\talpha\xa0": "\tALPHA\xa0",
        "straße é": "STRASSE É",
        "  ": "",
    }
    assert evaluate(spark, text.standardise("x"), labels, "string") == list(
        labels.values()
    )


@pytest.mark.parametrize("level", [0.8, 0.95, 0.99])
def test_t_critical_matches_reference_values(spark, level):
    degrees_of_freedom = [1, 2, 3, 10, 83, 160, 161, 1000]
    values = evaluate(
        spark, t_critical("x", level), [-1, 0, *degrees_of_freedom], "int"
    )
    assert values[:2] == [None, None]
    assert values[2] == pytest.approx(math.tan(math.pi * level / 2), rel=1e-12)
    assert values[2:] == [
        pytest.approx(brute_force.t_critical(dof, level), rel=1e-9)
        for dof in degrees_of_freedom
    ]


def test_t_critical_rejects_invalid_confidence_level():
    with pytest.raises(ValueError, match="level"):
        t_critical("x", 95)
