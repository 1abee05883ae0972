"""Test the nowcast of incomplete months against a reference chain ladder and a feed with known reporting delays."""

from collections import defaultdict
from datetime import UTC, datetime

import pytest

from tallycast.operators import audit
from tallycast.operators.cleaning import clean_sales
from tallycast.queries import inputs, quality
from tests.compare import month_number
from tests.samples import RUN_DATE, create_df, sale


def chain_ladder(sales: list[dict]) -> dict[tuple[str, int], tuple[float, float]]:
    """Compute reported revenue and completeness by source and age from the full age-by-delay run-off triangle."""
    triangles = defaultdict(lambda: defaultdict(float))
    for row in sales:
        sale_month = month_number(row["sale_date"])
        age, delay = month_number(RUN_DATE) - sale_month, max(
            month_number(row["ingested_at"].astimezone(UTC)) - sale_month, 0
        )
        if delay <= age:
            triangles[row["subject_area"]][age, delay] += row["revenue"]

    estimates = {}
    for source, cells in triangles.items():
        for target_age in {age for age, _ in cells}:
            completeness = 1.0
            for lag in {delay for _, delay in cells if delay > target_age}:
                prior_total = sum(
                    revenue
                    for (age, delay), revenue in cells.items()
                    if delay < lag <= age
                )
                completeness *= prior_total / sum(
                    revenue
                    for (age, delay), revenue in cells.items()
                    if delay <= lag <= age
                )
            reported = sum(
                revenue for (age, _), revenue in cells.items() if age == target_age
            )
            estimates[source, target_age] = reported, completeness
    return estimates


def test_nowcast_matches_reference_chain_ladder(spark, data):
    expected = chain_ladder(
        inputs.get_year_end_sales(spark, data).toArrow().to_pylist()
    )
    rows = quality.late_sales_nowcast(spark, data).collect()
    assert sorted((row.subject_area, row.age_months) for row in rows) == sorted(
        expected
    )
    for row in rows:
        reported, completeness = expected[row.subject_area, row.age_months]
        assert month_number(row.month) + row.age_months == month_number(RUN_DATE)
        assert row.reported_revenue == pytest.approx(reported, abs=0.0051)
        assert row.completeness == pytest.approx(completeness, abs=1e-4)


def test_nowcast_is_exact_for_constant_delay_distribution(spark):
    def get_ingestion_time(month: int) -> datetime:
        return datetime(2024 + (month - 1) // 12, (month - 1) % 12 + 1, 20, tzinfo=UTC)

    rows = [
        sale(
            f"{n}+{delay}",
            sale_date=f"2024-{n:02}-10",
            revenue=share * n,
            ingested_at=get_ingestion_time(n + delay),
        )
        for n in range(1, 13)
        for delay, share in {0: 70.0, 1: 20.0, 3: 10.0}.items()
    ]
    estimates = (
        audit.nowcast(clean_sales(create_df(spark, rows), RUN_DATE), RUN_DATE)
        .orderBy("month")
        .collect()
    )
    assert [row.expected_revenue for row in estimates] == [
        100.0 * month for month in range(1, 13)
    ]
    assert [row.completeness for row in estimates[-4:]] == pytest.approx(
        [1.0, 0.9, 0.9, 0.7]
    )
