"""Approximate aggregations using fixed-size sketches, where exact results would shuffle every account or price."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.schemas import MONTH


def active_accounts(sales: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate the distinct account count for each product per month, per year and overall.

    HyperLogLog sketches are built once at the monthly grain and merged for longer periods. The standard error
    is about ``1.04 / sqrt(2 ** precision)``, 1.1% by default.
    """
    # Hash account_id first, because the sketch ignores empty strings.
    account_sketch = F.hll_sketch_agg(F.xxhash64("account_id"), precision).alias(
        "buyers"
    )
    monthly_df = (
        sales.filter(F.isnotnull("account_id"))
        .groupBy("product", *MONTH)
        .agg(F.count("*").alias("sales"), account_sketch)
    )
    grouping_sets = [["product", *MONTH], ["product", "sale_year"], ["product"]]
    estimates_df = monthly_df.groupingSets(grouping_sets, "product", *MONTH).agg(
        F.get(F.lit(["month", "year", "all"]), F.bit_count(F.grouping_id())).alias(
            "period_level"
        ),
        F.sum("sales").alias("record_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_accounts"),
    )
    return estimates_df.select(
        "product", "period_level", *MONTH, "record_count", "active_accounts"
    )


def price_quantiles(sales: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 5th, 50th and 95th unit price percentiles per product and year, each within ``rank_error``."""
    quantiles = {"price_p05": 0.05, "price_p50": 0.5, "price_p95": 0.95}
    unit_price = F.col("revenue") / F.col("units_sold")
    estimates = F.percentile_approx(
        unit_price, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return sales.groupBy("product", "sale_year").agg(
        F.count("*").alias("record_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles))
    )


def frequent_accounts(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every account with at least ``min_share`` of a category's sales records, and none below half of that.

    A frequent-items sketch with ``12 / min_share`` counters has an error below ``min_share / 4``, so a threshold
    of ``0.75 * min_share`` satisfies both guarantees.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("account_id"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(12 / min_share)),
    )
    by_category = sales.filter(F.isnotnull("account_id")).groupBy("category")
    top_k_df = by_category.agg(
        top_k.alias("top"), F.count("*").alias("category_records")
    )
    accounts_df = top_k_df.select(
        "category",
        F.inline("top").alias("account_id", "estimated_records"),
        "category_records",
    )
    return accounts_df.filter(
        F.col("estimated_records") >= 0.75 * min_share * F.col("category_records")
    )
