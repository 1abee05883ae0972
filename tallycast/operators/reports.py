"""Reports over clean sales, by product, team, account, territory and representative.

Each report aggregates first and applies window functions to the result. Products, teams and territories have low
cardinality, so a regular window ranks them. Accounts and representatives grow with the business, so they use
:mod:`tallycast.operators.ranking` instead.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions import money
from tallycast.functions.dates import month_from_number, month_number, sale_month_number
from tallycast.operators import marts, ranking, skew
from tallycast.schemas import ACCOUNT_MONTHLY, MEASURES, MONTH
from tallycast.sources.scratch import materialise


def _aggregate_revenue(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(money.total("revenue").alias("total_revenue"))


def _revenue_share(keys: Sequence[str]) -> Column:
    revenue = money.to_cents("total_revenue")
    return F.try_divide(revenue, F.sum(revenue).over(Window.partitionBy(*keys)))


def top_products(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top products by revenue per category and month, including ties, with their category share."""
    category_keys = [*MONTH, "category"]
    ranked = marts.add_revenue_rank(
        _aggregate_revenue(sales, *category_keys, "product"), category_keys
    )
    return ranked.withColumn("category_share", _revenue_share(category_keys)).filter(
        F.col("revenue_rank") <= top_n
    )


def team_rankings(sales: DataFrame) -> DataFrame:
    """Return each team's monthly revenue and rank, along with those of its previous month with sales."""
    team_window = Window.partitionBy("sales_team").orderBy(*MONTH)
    ranked = marts.add_revenue_rank(_aggregate_revenue(sales, *MONTH, "sales_team"))
    return marts.add_revenue_change(ranked, team_window).withColumn(
        "prev_rank", F.lag("revenue_rank").over(team_window)
    )


def account_monthly(sales: DataFrame) -> DataFrame:
    """Build the account mart: each non-null account's monthly totals, rank and change since its last active month."""
    account_window = Window.partitionBy("account_id").orderBy(*MONTH)
    month = sale_month_number()
    accounts = (
        sales.filter(F.isnotnull("account_id"))
        .groupBy(*MONTH, "account_id")
        .agg(*marts.total_aggregates())
    )
    accounts = marts.add_revenue_change(accounts, account_window)
    accounts = accounts.withColumn(
        "months_since_prev", month - F.lag(month).over(account_window)
    )
    ranked = ranking.rank_descending(
        accounts,
        list(MONTH),
        "total_revenue",
        identity="account_id",
        name="revenue_rank",
    )
    return ranked.select(*ACCOUNT_MONTHLY)


def account_concentration(sales: DataFrame) -> DataFrame:
    """Number each year's non-null accounts by descending revenue and compute their cumulative revenue share."""
    accounts = _aggregate_revenue(
        sales.filter(F.isnotnull("account_id")), "sale_year", "account_id"
    )
    order_by = [F.desc("total_revenue"), "account_id"]
    cumulative = ranking.add_running_sums(
        accounts,
        ["sale_year"],
        order_by,
        row_no=F.lit(1),
        cents=money.to_cents("total_revenue"),
    )
    return cumulative.select(
        *accounts.columns,
        "row_no",
        F.try_divide("cents", "final_cents").alias("cumulative_share"),
    )


def cohort_retention(sales: DataFrame, closed_month: date) -> DataFrame:
    """Compute monthly account retention and revenue for each first-purchase cohort, through ``closed_month``."""
    account_months = sales.filter(F.isnotnull("account_id")).groupBy(
        "account_id", sale_month_number().alias("month")
    )
    cohort_activity = (
        account_months.agg(money.subtotal("revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("account_id")))
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("accounts"),
            money.sum_subtotals("revenue").alias("revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    month = F.col("month")
    month_offset = F.col("step")
    inactive_months = (
        F.coalesce(
            F.lead(month).over(cohort_window) - 1, month_number(F.lit(closed_month))
        )
        - month
    )
    active_accounts = F.when(month_offset == 0, F.col("accounts")).otherwise(0)
    return (
        cohort_activity.filter(month <= month_number(F.lit(closed_month)))
        .withColumns(
            {
                "cohort_accounts": F.first("accounts").over(cohort_window),
                "quiet_months": inactive_months,
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), "quiet_months")))
        .select(
            month_from_number("cohort").alias("cohort_month"),
            (month + month_offset - F.col("cohort")).alias("months_since"),
            "cohort_accounts",
            active_accounts.alias("active_accounts"),
            (active_accounts / F.col("cohort_accounts")).alias("retention"),
            F.when(month_offset == 0, F.col("revenue"))
            .otherwise(0.0)
            .alias("total_revenue"),
        )
    )


def territory_monthly(sales: DataFrame) -> DataFrame:
    """Return monthly totals, distinct account count and share of regional revenue for each zip code territory."""
    region_keys = [*MONTH, "region"]
    territories = sales.groupBy(*region_keys, "zip_code").agg(
        *marts.total_aggregates(), F.count_distinct("account_id").alias("accounts")
    )
    return territories.withColumn("region_share", _revenue_share(region_keys))


def rep_rankings(sales: DataFrame) -> DataFrame:
    """Return each representative's quarterly revenue, account count, rank within the team and top product.

    Grouping sets aggregate by product and by account in one pass, avoiding a second scan and a join.
    """
    team_keys = ["sale_year", "sale_quarter", "sales_team"]
    rep_keys = [*team_keys, "rep_id"]
    subtotals = sales.groupingSets(
        [[*rep_keys, "product"], [*rep_keys, "account_id"]],
        *rep_keys,
        "product",
        "account_id",
    ).agg(
        (F.grouping("product") == 0).alias("by_product"),
        money.subtotal("revenue").alias("revenue"),
        money.total("revenue").alias("rounded_revenue"),
        F.count("*").alias("sales"),
    )

    def when_product_row(value: Column) -> Column:
        return F.when(F.col("by_product"), value)

    rep_totals = subtotals.groupBy(*rep_keys).agg(
        money.sum_subtotals(when_product_row(F.col("revenue"))).alias("total_revenue"),
        F.sum(when_product_row(F.col("sales"))).alias("record_count"),
        F.count("account_id").alias("accounts"),
        F.min(when_product_row(F.struct(-F.col("rounded_revenue"), "product")))[
            "product"
        ].alias("top_product"),
    )
    ranked = ranking.rank_descending(
        rep_totals, team_keys, "total_revenue", identity="rep_id", name="team_rank"
    )
    return ranked.select(
        *rep_keys,
        "total_revenue",
        "record_count",
        "accounts",
        "team_rank",
        "top_product",
    )


def quarterly_rollup(sales: DataFrame) -> DataFrame:
    """Roll up the four measures by product and quarter, with category, quarter and year subtotals and a grand total."""
    grain = ["sale_year", "sale_quarter", "category", "product"]
    levels = F.lit(["product", "category", "quarter", "year", "total"])
    level = F.get(levels, F.bit_count(F.grouping_id())).alias("rollup_level")
    rolled_up = (
        marts.tally(sales, grain).rollup(*grain).agg(level, *marts.measure_aggregates())
    )
    return rolled_up.select("rollup_level", *grain, *MEASURES)


def year_over_year(sales: DataFrame) -> DataFrame:
    """Compare each product's monthly and year-to-date revenue with the same period of the previous year."""
    product_window = Window.partitionBy("product").orderBy("month")
    monthly_revenue = _aggregate_revenue(sales, "product", *MONTH).withColumn(
        "month", sale_month_number()
    )
    revenue_entry = F.struct(
        "sale_year", money.to_cents("total_revenue").alias("cents")
    )
    monthly_revenue = monthly_revenue.withColumns(
        {
            "last_year_revenue": F.max("total_revenue").over(
                product_window.rangeBetween(-12, -12)
            ),
            "latest_twelve": F.collect_list(revenue_entry).over(
                product_window.rangeBetween(-11, 0)
            ),
            "twelve_before": F.collect_list(revenue_entry).over(
                product_window.rangeBetween(-23, -12)
            ),
        }
    )

    def sum_revenue_for_year(array_column: str, year: Column) -> Column:
        year_entries = F.filter(array_column, lambda entry: entry["sale_year"] == year)
        return money.from_cents(
            F.aggregate(
                year_entries, F.lit(0.0), lambda acc, entry: acc + entry["cents"]
            )
        )

    return monthly_revenue.select(
        "product",
        *MONTH,
        "total_revenue",
        "last_year_revenue",
        money.percent_change("total_revenue", "last_year_revenue").alias("yoy_change"),
        sum_revenue_for_year("latest_twelve", F.col("sale_year")).alias("ytd_revenue"),
        sum_revenue_for_year("twelve_before", F.col("sale_year") - 1).alias(
            "last_year_ytd"
        ),
    )


def price_volume_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each product's revenue change since its previous month with sales into volume and price effects.

    The volume effect is the change in units multiplied by the previous price. The price effect is the remainder.
    """
    product_window = Window.partitionBy("product").orderBy(*MONTH)
    monthly_totals = sales.groupBy("product", *MONTH).agg(*marts.total_aggregates())
    with_previous = monthly_totals.select(
        "product",
        *MONTH,
        "total_units",
        "total_revenue",
        F.lag("total_units").over(product_window).alias("prev_units"),
        F.lag("total_revenue").over(product_window).alias("prev_revenue"),
    ).filter(F.isnotnull("prev_units"))
    volume_effect = (F.col("total_units") - F.col("prev_units")) * (
        F.col("prev_revenue") / F.col("prev_units")
    )
    price_effect = F.col("total_revenue") - F.col("prev_revenue") - volume_effect
    return with_previous.withColumns(
        {"volume_effect": volume_effect, "price_effect": price_effect}
    )


def unit_price_outliers(sales: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below the exact median for their product and year."""
    if factor < 1:
        raise ValueError(f"factor must be at least 1, got {factor}")
    group_keys = ["product", "sale_year"]
    unit_price = (F.col("revenue") / F.col("units_sold")).alias("unit_price")
    prices = materialise(sales.select("record_id", *group_keys, unit_price))
    medians = ranking.exact_median(
        prices, group_keys, "unit_price", name="median_price"
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        skew.join_lookup(prices, medians, group_keys)
        .select("record_id", *group_keys, price, median, direction.alias("direction"))
        .filter(F.isnotnull("direction"))
    )
