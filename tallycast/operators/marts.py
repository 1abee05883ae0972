"""The monthly product and team marts.

Sales are first reduced to partial aggregates that can be re-aggregated without loss, so one scan of the sales can
feed marts of different grains. Window functions run on the aggregated marts, whose row count per month is bounded by
the number of products and teams, not by the number of sales.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallycast.functions import money
from tallycast.functions.dates import sale_month_number
from tallycast.operators.ranking import add_running_sums
from tallycast.schemas import MONTH, PRODUCT_GRAIN, PRODUCT_MONTHLY, TEAM_GRAIN, TOTALS

# The combined grain from which both marts can be aggregated.
SHARED_GRAIN = tuple({**PRODUCT_GRAIN, **TEAM_GRAIN})

# Display order of each mart.
PRODUCT_ORDER = (*MONTH, "product", "category", "subject_area")
TEAM_ORDER = tuple(TEAM_GRAIN)


def total_aggregates() -> list[Column]:
    """Return aggregate expressions over sales: total revenue rounded to cents, total units and record count."""
    return [
        money.total("revenue").alias("total_revenue"),
        F.sum("units_sold").alias("total_units"),
        F.count("*").alias("record_count"),
    ]


def tally(sales: DataFrame, grain: Collection[str] = SHARED_GRAIN) -> DataFrame:
    """Reduce clean sales to partial aggregates at the given grain."""
    return sales.groupBy(*grain).agg(
        money.subtotal("revenue").alias("revenue"),
        F.sum("units_sold").alias("units"),
        F.count("*").alias("sales"),
        money.subtotal("avg_unit_price").alias("prices"),
    )


def measure_aggregates() -> list[Column]:
    """Return expressions that merge partial aggregates into :func:`total_aggregates` columns and ``avg_unit_price``.

    ``avg_unit_price`` is the unweighted mean of the sales' rounded unit prices, not total revenue over total units.
    """
    return [
        money.sum_subtotals("revenue").alias("total_revenue"),
        F.sum("units").alias("total_units"),
        F.sum("sales").alias("record_count"),
        money.from_cents(money.sum_subtotal_cents("prices") / F.sum("sales")).alias(
            "avg_unit_price"
        ),
    ]


def add_revenue_rank(
    df: DataFrame, partition_by: Collection[str] = tuple(MONTH)
) -> DataFrame:
    """Add ``revenue_rank`` by descending ``total_revenue``. Ties share a rank and leave a gap."""
    return df.withColumn(
        "revenue_rank",
        F.rank().over(
            Window.partitionBy(*partition_by).orderBy(F.desc("total_revenue"))
        ),
    )


def add_revenue_change(df: DataFrame, history: WindowSpec) -> DataFrame:
    """Add ``prev_revenue`` from the previous row in the ``history`` window, and ``revenue_change`` as a percentage.

    A month without sales has no row, so the previous row is not necessarily the previous calendar month.
    """
    df = df.withColumn("prev_revenue", F.lag("total_revenue").over(history))
    return df.withColumn(
        "revenue_change",
        F.round(money.percent_change("total_revenue", "prev_revenue"), 2),
    )


def _product_history_window() -> WindowSpec:
    """Return the product history window. Category breaks ties, as a product can have several in one month."""
    return Window.partitionBy("product", "subject_area").orderBy(*MONTH, "category")


def aggregate_product_measures(partial_aggregates: DataFrame) -> DataFrame:
    """Aggregate the four measures by month, category, product and subject area."""
    return partial_aggregates.groupBy(*PRODUCT_GRAIN).agg(*measure_aggregates())


def product_monthly(partial_aggregates: DataFrame) -> DataFrame:
    """Build the product mart: :func:`aggregate_product_measures` plus monthly revenue rank and revenue change."""
    return add_revenue_change(
        add_revenue_rank(aggregate_product_measures(partial_aggregates)),
        _product_history_window(),
    )


def team_monthly(partial_aggregates: DataFrame) -> DataFrame:
    """Build the team mart: the four measures by month, sales team and category."""
    return partial_aggregates.groupBy(*TEAM_GRAIN).agg(*measure_aggregates())


def revised_product_rows(
    mart: DataFrame, partial_aggregates: DataFrame, months: Collection[int]
) -> DataFrame:
    """Return the product mart rows to write, given new ``partial_aggregates`` for the month numbers in ``months``.

    The result contains those months' re-ranked rows, plus rows of other months whose ``prev_revenue`` changed.
    """
    is_revised_month = sale_month_number().isin(*months)
    other_months = mart.filter(~is_revised_month).withColumnRenamed(
        "prev_revenue", "stored_prev_revenue"
    )
    combined = other_months.unionByName(
        add_revenue_rank(aggregate_product_measures(partial_aggregates)),
        allowMissingColumns=True,
    )
    combined = add_revenue_change(combined, _product_history_window())
    prev_revenue_changed = ~F.col("prev_revenue").eqNullSafe(
        F.col("stored_prev_revenue")
    )
    return combined.filter(is_revised_month | prev_revenue_changed).select(
        *PRODUCT_MONTHLY
    )


def build_product_report(products: DataFrame) -> DataFrame:
    """Return the product mart's totals, sorted by month and product, with a 1-based ``row_no``."""
    numbered = add_running_sums(
        products.select(*PRODUCT_ORDER, *TOTALS), [], PRODUCT_ORDER, row_no=F.lit(1)
    )
    return numbered.select("row_no", *PRODUCT_ORDER, *TOTALS).orderBy("row_no")


def get_first_rows(
    df: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows in sort order, with a ``row_no``. Each task emits at most ``count`` rows."""
    first_rows = df.orderBy(*order_by).limit(count)
    return first_rows.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*order_by))
    )


def preview_marts(products: DataFrame, teams: DataFrame, count: int = 5) -> DataFrame:
    """Union the first rows of both marts, labelled by the ``mart`` column. Columns missing from a mart are null."""
    combined = products.withColumn("mart", F.lit("product_monthly")).unionByName(
        teams.withColumn("mart", F.lit("team_monthly")), allowMissingColumns=True
    )
    order_by = [*MONTH, "product", "sales_team", "category", "subject_area"]
    row_no = (
        F.row_number()
        .over(Window.partitionBy("mart").orderBy(*order_by))
        .alias("row_no")
    )
    return combined.select(
        "mart", row_no, *order_by, "total_revenue", "record_count"
    ).filter(F.col("row_no") <= count)
