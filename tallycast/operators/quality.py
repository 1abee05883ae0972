"""Data quality reports on bronze rows: rejected rows, duplicate conflicts, column profiles and violation counts.

Every operator takes its rules from :mod:`tallycast.operators.cleaning`, so the reports can't drift from the job.
"""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions import first_matching_condition
from tallycast.functions.dates import utc_day
from tallycast.functions.text import is_blank, standardise
from tallycast.operators import cleaning, skew
from tallycast.schemas import BRONZE, RAW_SALES


def find_rejected_rows(landed: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return every bronze row that cleaning drops, unchanged, with the first rule it violates as ``reason``.

    The rejected and clean row counts add up exactly to the input row count.
    """
    df = cleaning.parse_sale_date(landed.withColumn("landed_date", F.col("sale_date")))
    incomplete = df.filter(~cleaning.is_complete())
    incomplete = incomplete.withColumn(
        "reason", first_matching_condition(cleaning.completeness_violations())
    )

    violations = {"duplicate": ~F.col("kept"), **cleaning.value_violations(run_date)}
    complete = cleaning.flag_surviving_records(
        df.filter(cleaning.is_complete()), skew.is_hot_key(landed, "record_id")
    )
    rejected = (
        complete.withColumn("reason", first_matching_condition(violations))
        .filter(F.isnotnull("reason"))
        .drop("kept")
    )

    return (
        incomplete.unionByName(rejected)
        .withColumn("sale_date", F.col("landed_date"))
        .select(*BRONZE, "reason")
    )


def summarise_quality_by_file(
    landed: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Count the incomplete, duplicate, invalid and clean rows in each source file.

    Duplicates are not counted directly but derived as complete rows minus surviving rows. ``defaulted_rows`` counts
    the clean rows in which a null label is filled with ``UNKNOWN``.
    """
    input_counts = (
        cleaning.parse_sale_date(landed)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(cleaning.is_complete()).alias("complete"),
        )
    )
    is_valid = cleaning.is_valid(run_date)
    is_defaulted = reduce(or_, map(F.isnull, cleaning.FILL_UNKNOWN_COLUMNS))
    deduplicated_counts = (
        cleaning.deduplicate_records(cleaning.filter_complete_rows(landed))
        .groupBy("source_file")
        .agg(
            F.count("*").alias("kept"),
            F.count_if(is_valid).alias("clean_rows"),
            F.count_if(is_valid & is_defaulted).alias("defaulted_rows"),
        )
    )
    counts = input_counts.join(deduplicated_counts, "source_file", "left").fillna(0)
    return counts.select(
        "source_file",
        "row_count",
        (F.col("row_count") - F.col("complete")).alias("incomplete_rows"),
        (F.col("complete") - F.col("kept")).alias("duplicate_rows"),
        (F.col("kept") - F.col("clean_rows")).alias("invalid_rows"),
        "clean_rows",
        "defaulted_rows",
        (F.col("clean_rows") / F.col("row_count")).alias("clean_share"),
    )


def find_duplicate_conflicts(
    landed: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Summarise each ``record_id`` that has more than one complete row.

    ``versions`` counts the distinct versions of the record. ``valid_copy_lost`` is true when the surviving record
    fails the value rules but a duplicate would have passed, leaving the sale missing from silver.

    Non-hot keys are shuffled once for a window count, which filters out the many ids without duplicates. Hot keys
    bypass that window and are aggregated directly, so map-side aggregation reduces them before the shuffle.
    """
    df = cleaning.filter_complete_rows(landed)
    is_hot = skew.is_hot_key(landed, "record_id")
    with_counts = df.filter(~is_hot).withColumn(
        "copies", F.count("*").over(Window.partitionBy("record_id"))
    )
    return _aggregate_conflicts(with_counts.filter("copies > 1"), run_date).unionByName(
        _aggregate_conflicts(df.filter(is_hot), run_date)
    )


def _aggregate_conflicts(df: DataFrame, run_date: date | None) -> DataFrame:
    versions = df.groupBy(*RAW_SALES).agg(
        F.count("*").alias("copies"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
    )
    is_valid = cleaning.is_valid(run_date)
    nulls_last_keys = (
        field
        for name in cleaning.get_tie_break_columns(["revenue"])
        for field in (F.isnull(name), F.col(name))
    )
    survivor = F.min(F.struct("first", *nulls_last_keys, is_valid.alias("valid")))
    return (
        versions.groupBy("record_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
            survivor["revenue"].alias("kept_revenue"),
            (F.bool_or(is_valid) & ~survivor["valid"]).alias("valid_copy_lost"),
        )
        .filter("copies > 1")
    )


def profile_columns(landed: DataFrame) -> DataFrame:
    """Return one row per sales column with its null count and exact distinct count.

    String columns also report blank values, unstandardised values and maximum length. A single scan computes the value
    frequencies of all columns, and the metrics are derived from those.
    """
    string_columns = [
        name for name, sql_type in RAW_SALES.items() if sql_type == "string"
    ]
    # Adding zero normalises -0.0 to 0.0 before the cast to string.
    as_strings = [
        name if name in string_columns else (F.col(name) + 0).cast("string").alias(name)
        for name in RAW_SALES
    ]
    unpivoted = landed.select(as_strings).unpivot(
        [], list(RAW_SALES), "column_name", "value"
    )
    frequencies = unpivoted.groupBy("column_name", "value").count()
    # Add a zero count per column so that every column is reported even when the table is empty.
    zero_counts = landed.sparkSession.range(1).select(
        F.explode(F.lit(list(RAW_SALES))).alias("column_name"), F.lit(0).alias("count")
    )

    def count_rows_where(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value = F.col("value")
    is_string = F.col("column_name").isin(string_columns)
    return (
        frequencies.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.when(is_string, count_rows_where(is_blank(value))).alias("blank_count"),
            F.when(is_string, count_rows_where(value != standardise(value))).alias(
                "unstandardised_count"
            ),
            F.when(is_string, F.max(F.length(value))).alias("max_length"),
        )
    )


def count_daily_violations(landed: DataFrame) -> DataFrame:
    """Count rows and rule violations by UTC landing day and subject area, for batch or streaming input.

    A row counts towards every rule it violates. A sale is future-dated if its date is after the landing day.
    """
    df = cleaning.parse_sale_date(landed).withColumn(
        "landing_day", utc_day("ingested_at")
    )
    df = cleaning.standardise_labels(cleaning.fill_unknown(df))
    completeness_violations = cleaning.completeness_violations()
    has_bad_date = completeness_violations.pop("bad_date")
    value_violations = cleaning.value_violations(F.col("landing_day"))
    return df.groupBy("landing_day", "subject_area").agg(
        F.count("*").alias("row_count"),
        F.count_if(reduce(or_, completeness_violations.values())).alias(
            "missing_required"
        ),
        F.count_if(has_bad_date).alias("bad_date"),
        *(
            F.count_if(value_violations[rule]).alias(rule)
            for rule in ("future_date", "bad_revenue", "bad_units")
        ),
    )
