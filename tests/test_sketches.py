"""Compare sketch estimates against exact results on the input tables and on data that saturates the sketches."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.operators import sketches
from tallycast.queries import inputs, reports


@pytest.fixture(scope="module")
def crowd(spark):
    """Return sales for one product with a long tail of accounts and a few near the 1% frequency threshold."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(200_000))
    account = (
        F.when(bucket < 60_000, "third")
        .when(bucket < 62_200, "just over")
        .when(bucket < 63_100, "just under half")
    )
    return spark.range(0, 300_000, 1, 12).select(
        F.lit("P").alias("product"),
        F.lit("C").alias("category"),
        (2023 + F.col("id") % 2).alias("sale_year"),
        (1 + F.col("id") % 5).alias("sale_month"),
        F.coalesce(account, bucket.cast("string")).alias("account_id"),
        F.exp(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10**6)) / 10**5).alias(
            "revenue"
        ),
        (1 + F.col("id") % 7).alias("units_sold"),
    )


@pytest.fixture(params=["sample_data", "messy_data", "empty_data", "crowd"])
def run(spark, request):
    """Return a function that collects cleaned sales and estimates, via the query for a directory, else the operator."""
    source = request.getfixturevalue(request.param)

    def collect_sales_and_estimates(query, operator):
        is_dir = isinstance(source, str)
        sales_df = inputs.get_year_end_sales(spark, source) if is_dir else source
        return (
            sales_df.toArrow().to_pandas(),
            (query(spark, source) if is_dir else operator(source)).collect(),
        )

    return collect_sales_and_estimates


def test_active_accounts(run):
    sales, estimates = run(reports.approx_active_accounts, sketches.active_accounts)
    exact_counts = {}
    for level, period_cols in {
        "month": ["sale_year", "sale_month"],
        "year": ["sale_year"],
        "all": [],
    }.items():
        for (product, *period), account_ids in sales.dropna(
            subset="account_id"
        ).groupby(["product", *period_cols])["account_id"]:
            exact_counts[product, level, *period, *[None] * (2 - len(period))] = (
                len(account_ids),
                account_ids.nunique(),
            )
    assert len(estimates) == len(exact_counts)
    for *key, record_count, estimate in estimates:
        expected_count, distinct_count = exact_counts[tuple(key)]
        assert record_count == expected_count
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_price_quantiles(run):
    sales, estimates = run(reports.approx_price_quantiles, sketches.price_quantiles)
    groups = (sales["revenue"] / sales["units_sold"]).groupby(
        [sales["product"], sales["sale_year"]]
    )
    assert len(estimates) == len(groups)
    for product, year, count, *quantiles in estimates:
        prices = groups.get_group((product, year)).to_numpy()
        assert count == len(prices)
        assert np.all(np.diff([prices.min(), *quantiles, prices.max()]) >= 0)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            assert (prices < estimate).sum() <= (probability + 0.002) * count + 1
            assert (prices > estimate).sum() <= (1.002 - probability) * count + 1


def test_frequent_accounts(run):
    sales, estimates = run(reports.approx_frequent_accounts, sketches.frequent_accounts)
    counts = sales.groupby(["category", "account_id"]).size()
    totals = counts.groupby("category").sum()
    assert {key for key, count in counts.items() if count >= 0.01 * totals[key[0]]} <= {
        row[:2] for row in estimates
    }
    for category, account, estimate, total in estimates:
        assert total == totals[category]
        assert counts[category, account] >= 0.005 * total
        assert abs(estimate - counts[category, account]) <= 0.0025 * total
