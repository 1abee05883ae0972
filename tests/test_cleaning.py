from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from tallycast.operators import cleaning, quality, skew
from tallycast.operators.cleaning import clean_sales
from tallycast.operators.lineage import add_lineage, stamp_processed
from tests.compare import assert_same_rows
from tests.samples import INF, NAN, RUN_DATE, at, create_df, generate_dirty_sales, sale


def clean_and_collect(spark, *rows, **options):
    return {
        row.record_id: row
        for row in clean_sales(create_df(spark, rows), RUN_DATE, **options).collect()
    }


def test_each_validation_rule_rejects_rows_with_its_reason(spark):
    cases = [
        ("missing_record_id", {"record_id": None}),
        *(
            ("bad_date", {"sale_date": value})
            for value in (None, "junk", "2023-02-30", "2023-1-5", " 2023-01-05")
        ),
        ("missing_product", {"product": None}),
        ("missing_category", {"category": None}),
        *(("missing_revenue", {"revenue": revenue}) for revenue in (None, NAN)),
        *(
            ("bad_revenue", {"revenue": revenue})
            for revenue in (0.0, -100.0, INF, -INF)
        ),
        *(("bad_units", {"units_sold": units}) for units in (None, 0, -1)),
        ("future_date", {"sale_date": "2025-01-01"}),
    ]
    rows = [
        sale(str(i), rep_id=f"{i:02}") | overrides
        for i, (_, overrides) in enumerate(cases)
    ]
    rows.append(sale("on the run date", sale_date="2024-12-31"))
    rejected_rows = (
        quality.find_rejected_rows(create_df(spark, rows), RUN_DATE)
        .orderBy("rep_id")
        .collect()
    )
    assert list(clean_and_collect(spark, *rows)) == ["on the run date"]
    assert [row.reason for row in rejected_rows] == [reason for reason, _ in cases]


def test_deduplicates_on_exact_record_id(spark):
    assert sorted(
        clean_and_collect(spark, sale("A"), sale("A"), sale("a"), sale(" A"))
    ) == [" A", "A", "a"]


@pytest.mark.parametrize(("keep", "revenue"), [("first", 9.0), ("last", 7.0)])
def test_deduplication_orders_by_ingestion_time(spark, keep, revenue):
    duplicates = [
        sale(ingested_at=at(day), revenue=amount)
        for day, amount in ((2, 1.0), (1, 9.0), (3, 7.0), (3, 8.0))
    ]
    assert clean_and_collect(spark, *duplicates, keep=keep)["A"].revenue == revenue


def test_deduplication_breaks_ties_by_raw_values_ascending_nulls_last(spark):
    cleaned = clean_and_collect(
        spark,
        sale("A", product="b"),
        sale("A", product=" z"),
        sale("B", region=None),
        sale("B", region="ZZ"),
    )
    assert (cleaned["A"].product, cleaned["B"].region) == ("Z", "ZZ")


def test_deduplication_runs_after_completeness_checks_and_before_validation(spark):
    later = {"ingested_at": at(2)}
    rows = [
        sale("A", revenue=-1.0),
        sale("A", **later),
        sale("B", product=None),
        sale("B", **later),
    ]
    assert list(clean_and_collect(spark, *rows)) == ["B"]
    assert (
        quality.find_duplicate_conflicts(create_df(spark, rows), RUN_DATE)
        .first()
        .valid_copy_lost
    )


def test_fills_and_normalizes_labels_without_changing_ids(spark):
    dirty_row = sale(
        product="  alpha  ",
        category="eye",
        subject_area=None,
        sales_team=" ",
        region=None,
        rep_id=" rep1",
    )
    row = clean_and_collect(spark, dirty_row | {"zip_code": None, "account_id": None})[
        "A"
    ]
    assert (row.product, row.category, row.subject_area, row.sales_team) == (
        "ALPHA",
        "EYE",
        "UNKNOWN",
        "",
    )
    assert (row.region, row.rep_id, row.zip_code, row.account_id) == (
        "UNKNOWN",
        " rep1",
        None,
        None,
    )


def test_derived_columns(spark):
    rows = clean_and_collect(
        spark,
        sale("A", revenue=5000.0, sale_date="2023-11-30"),
        sale("B", revenue=2.01, units_sold=2),
    )
    assert (rows["A"].sale_year, rows["A"].sale_month, rows["A"].sale_quarter) == (
        2023,
        11,
        4,
    )
    assert (rows["A"].avg_unit_price, rows["B"].avg_unit_price) == (500.0, 1.01)


def test_run_date_defaults_to_today(spark):
    rows = [
        sale(name, sale_date=str(date.today() + timedelta(days)))
        for name, days in (("past", -2), ("future", 3))
    ]
    assert [row.record_id for row in clean_sales(create_df(spark, rows)).collect()] == [
        "past"
    ]


def test_strict_dates_raises_on_malformed_dates_but_not_nulls(spark):
    assert clean_and_collect(spark, sale(sale_date=None), strict_dates=True) == {}
    with pytest.raises(PySparkException, match="malformed sale_date: soon"):
        clean_and_collect(spark, sale(sale_date="soon"), strict_dates=True)


@pytest.mark.parametrize(
    "columns",
    [["record_id", "product"], ["record_id", "revenue", "region"], ["source_file"]],
)
def test_column_pruning_preserves_values(spark, columns):
    bronze_df = create_df(spark, generate_dirty_sales(600, seed=7))
    assert_same_rows(
        clean_sales(bronze_df, RUN_DATE, columns=columns),
        clean_sales(bronze_df, RUN_DATE).select(columns),
    )


@pytest.mark.parametrize(
    "hot_rows", [1, 50, 1000], ids=["all repeats hot", "one hot id", "none hot"]
)
def test_survivor_flags_match_deduplication_across_partitions(
    spark, many_tasks, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "_HOT_ROWS", hot_rows)
    df = cleaning.filter_complete_rows(
        create_df(
            spark, generate_dirty_sales(400, seed=8) + [sale("hot")] * 300
        ).repartition(7)
    )
    flagged_df = cleaning.flag_surviving_records(df)
    assert flagged_df.count() == df.count()
    assert_same_rows(
        flagged_df.filter("kept").drop("kept"), cleaning.deduplicate_records(df)
    )


def test_rejected_and_clean_row_counts_sum_to_input_count(spark):
    bronze_df = create_df(spark, generate_dirty_sales(500, seed=9))
    assert (
        quality.find_rejected_rows(bronze_df, RUN_DATE).count()
        + clean_sales(bronze_df, RUN_DATE).count()
        == 500
    )


def test_audit_timestamps_can_be_set_explicitly(spark):
    row = (
        stamp_processed(add_lineage(create_df(spark, [sale()]), at(5), "2.0"), at(6))
        .toArrow()
        .to_pylist()[0]
    )
    assert (row["ingested_at"], row["job_version"], row["silver_processed_at"]) == (
        at(5),
        "2.0",
        at(6),
    )
