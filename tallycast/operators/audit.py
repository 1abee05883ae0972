"""Reconciliation checks across layers, and the impact of late-arriving sales on previously reported figures."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions import money
from tallycast.functions.dates import month_from_number, month_number, utc_day
from tallycast.operators import cleaning, marts
from tallycast.operators.series import HORIZON
from tallycast.schemas import MONTH, PRODUCT_GRAIN, TEAM_GRAIN

# The relative error of a total that was stored as a double and read back as cents.
_RELATIVE_TOLERANCE = 2.0**-50


def layer_row_counts(
    landed: DataFrame, run_date: date | None = None, horizon: int = HORIZON
) -> DataFrame:
    """Return ``(stage, row_count)``: the rows left after each cleaning rule and expected in each downstream layer."""
    before_deduplication = cleaning.parse_sale_date(landed).agg(
        F.count("*").alias("bronze"),
        F.count_if(cleaning.is_complete()).alias("complete"),
    )

    violations = cleaning.value_violations(run_date)
    deduplicated = cleaning.deduplicate_records(
        cleaning.filter_complete_rows(landed),
        tie_break=cleaning.get_tie_break_columns(marts.SHARED_GRAIN),
    )
    counts = (
        cleaning.conform(deduplicated)
        .withColumns(violations)
        .groupBy(*violations, *marts.SHARED_GRAIN)
        .count()
    )
    has_revenue = ~F.col("bad_revenue")
    has_units = has_revenue & ~F.col("bad_units")
    is_valid = has_units & ~F.col("future_date")

    def count_rows(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    def count_groups(*keys: str) -> Column:
        return F.count_distinct(F.when(is_valid, F.struct(*keys)))

    after_deduplication = counts.agg(
        count_rows(F.lit(True)).alias("deduplicated"),
        count_rows(has_revenue).alias("positive_revenue"),
        count_rows(has_units).alias("positive_units"),
        count_rows(is_valid).alias("silver"),
        count_groups(*PRODUCT_GRAIN).alias("product_monthly"),
        count_groups(*TEAM_GRAIN).alias("team_monthly"),
        count_groups(*MONTH, "product").alias("series"),
        (count_groups(*MONTH, "product") + horizon * count_groups("product")).alias(
            "forecast"
        ),
    )
    before_df, after_df = (
        df.unpivot([], None, "stage", "row_count")
        for df in (before_deduplication, after_deduplication)
    )
    return before_df.unionByName(after_df)


def reconcile_marts(
    silver: DataFrame, product_mart: DataFrame, team_mart: DataFrame
) -> DataFrame:
    """Reconcile each mart's record counts, units and revenue against silver, per month and category.

    A row is ``balanced`` if the record and unit counts match and each mart's revenue is within tolerance of silver's.
    The tolerance is one cent per mart row for rounding, plus a relative term because the marts store doubles, which
    lose the 16th digit. A source with no rows counts as zero, so both missing and stale rows are detected.
    """
    keys = [*MONTH, "category"]
    sources = {
        "silver": silver.groupBy(keys).agg(*marts.total_aggregates()),
        "product": product_mart,
        "team": team_mart,
    }
    silver_totals, *mart_totals = (
        df.select(
            *keys,
            F.lit(source).alias("side"),
            "record_count",
            "total_units",
            "total_revenue",
        )
        for source, df in sources.items()
    )
    combined = silver_totals.unionByName(mart_totals[0]).unionByName(mart_totals[1])

    def sum_metric(source: str, metric: Column) -> Column:
        return F.sum(F.when(F.col("side") == source, metric).otherwise(0))

    def sum_revenue(source: str) -> Column:
        return money.total(
            F.when(F.col("side") == source, F.col("total_revenue")).otherwise(0.0)
        )

    records = F.col("record_count")
    units = F.col("total_units")

    def matches_silver(mart: str) -> Column:
        expected = money.to_cents(sum_revenue("silver"))
        return (
            (sum_metric(mart, records) == sum_metric("silver", records))
            & (sum_metric(mart, units) == sum_metric("silver", units))
            & (
                F.abs(money.to_cents(sum_revenue(mart)) - expected)
                <= sum_metric(mart, F.lit(1)) + expected * _RELATIVE_TOLERANCE
            )
        )

    return combined.groupBy(keys).agg(
        *(sum_metric(source, records).alias(f"{source}_records") for source in sources),
        *(sum_metric(source, units).alias(f"{source}_units") for source in sources),
        *(sum_revenue(source).alias(f"{source}_revenue") for source in sources),
        (matches_silver("product") & matches_silver("team")).alias("balanced"),
    )


def compute_arrival_delays(sales: DataFrame) -> DataFrame:
    """Summarise ingestion delay in days per month and data source. A sale is late if ingested in a later month."""
    ingestion_date = utc_day("ingested_at")
    delay = F.datediff(ingestion_date, "sale_date")
    is_late = month_number(ingestion_date) > month_number("sale_date")
    return sales.groupBy(*MONTH, "subject_area").agg(
        F.count("*").alias("record_count"),
        F.count_if(is_late).alias("late_count"),
        money.total(F.when(is_late, F.col("revenue")).otherwise(0.0)).alias(
            "late_revenue"
        ),
        F.avg(delay).alias("mean_delay_days"),
        F.max(delay).alias("max_delay_days"),
    )


def nowcast(sales: DataFrame, closed_month: date) -> DataFrame:
    """Estimate final revenue per month and data source, including late-arriving sales, as of a month's close.

    ``completeness`` is the share of a month's final revenue that has typically arrived by its ``age_months``, and
    ``expected_revenue`` is ``reported_revenue`` divided by it. This is the chain-ladder method: the share that arrives
    with a given delay is estimated from the months old enough to show that delay. Aggregating revenue once by delay and
    once by age lets running sums replace the full development triangle of months and delays.
    """
    as_of_month = month_number(F.lit(closed_month))
    sale_month = month_number("sale_date")
    delay = F.greatest(month_number(utc_day("ingested_at")) - sale_month, F.lit(0))
    observed = sales.withColumns(
        {"delay": delay, "age": as_of_month - sale_month}
    ).filter("delay <= age")
    subtotals = observed.groupBy("subject_area", "delay", "age").agg(
        money.subtotal("revenue").alias("revenue")
    )

    def revenue_by(measure: str) -> Column:
        return F.when(F.col("measure") == measure, F.col("revenue"))

    period_totals = (
        subtotals.unpivot(
            ["subject_area", "revenue"], ["delay", "age"], "measure", "age_months"
        )
        .groupBy("subject_area", "age_months")
        .agg(
            F.zeroifnull(money.sum_subtotal_cents(revenue_by("delay"))).alias(
                "cents_of_delay"
            ),
            F.zeroifnull(money.sum_subtotal_cents(revenue_by("age"))).alias(
                "cents_of_age"
            ),
            money.sum_subtotals(revenue_by("age")).alias("reported_revenue"),
        )
    )
    window = Window.partitionBy("subject_area")
    delay_cents = F.col("cents_of_delay")
    age_cents = F.col("cents_of_age")
    cumulative_cents = (
        F.sum(delay_cents - age_cents).over(window.orderBy("age_months")) + age_cents
    )
    later_periods = window.orderBy(F.desc("age_months")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        period_totals.withColumn(
            "landed_earlier", 1 - F.try_divide(delay_cents, cumulative_cents)
        )
        .withColumn(
            "completeness",
            F.coalesce(F.product("landed_earlier").over(later_periods), F.lit(1.0)),
        )
        .filter(F.isnotnull("reported_revenue"))
        .select(
            "subject_area",
            month_from_number(as_of_month - F.col("age_months")).alias("month"),
            "age_months",
            "reported_revenue",
            "completeness",
            money.round_cents(F.try_divide("reported_revenue", "completeness")).alias(
                "expected_revenue"
            ),
        )
    )


def find_restatements(
    landed: DataFrame, new_records: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Return the monthly product totals that change when ``new_records`` are cleaned together with ``landed``.

    Each input is deduplicated separately, then the existing and incoming versions of each sale are ranked to pick the
    one to keep. This gives the before and after totals from a single scan of the history.
    """
    tie_break = cleaning.get_tie_break_columns(["product"])
    existing, incoming = (
        cleaning.deduplicate_records(
            cleaning.filter_complete_rows(df), tie_break=tie_break
        ).withColumn("before", F.lit(is_existing))
        for df, is_existing in ((landed, True), (new_records, False))
    )
    dedup_window = Window.partitionBy("record_id").orderBy(
        *cleaning.dedup_order(tie_break=tie_break)
    )
    versions = existing.unionByName(incoming).withColumn(
        "after", F.row_number().over(dedup_window) == 1
    )
    sales = cleaning.conform(versions.filter(cleaning.is_valid(run_date)))

    states = ("before", "after")
    totals = sales.groupBy(*MONTH, "product").agg(
        *(F.count_if(state).alias(f"records_{state}") for state in states),
        *(
            money.total(F.when(F.col(state), F.col("revenue")).otherwise(0.0)).alias(
                f"revenue_{state}"
            )
            for state in states
        ),
    )
    delta = money.from_cents(
        money.to_cents("revenue_after") - money.to_cents("revenue_before")
    )
    return totals.withColumn("revenue_delta", delta).filter(
        "records_before != records_after OR revenue_before != revenue_after"
    )
