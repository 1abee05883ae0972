import math
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallycast import schemas
from tallycast.operators.cleaning import clean_sales
from tallycast.operators.lineage import add_lineage
from tallycast.queries import ingestion, inputs
from tallycast.sources import synthetic
from tests.compare import assert_same_rows
from tests.samples import RUN_DATE, create_df, sale

COUNT = 40_000


@pytest.fixture(scope="module")
def domains(spark):
    catalog = [("EYE", ["A", "A", " a", None]), ("SKIN", ["A"]), ("NONE", [])]
    examples = [
        sale(region=region) for region in ("NY", " ny", "CA", " ", None, *["NY"] * 20)
    ]
    return create_df(spark, catalog, schemas.CATALOG), create_df(spark, examples)


@pytest.fixture(scope="module")
def sales(domains):
    return synthetic.generate_sales(COUNT, *domains).toArrow().to_pandas()


def assert_uniform(values, cardinality: int):
    counts = Counter(values)
    expected = COUNT / cardinality
    assert len(counts) == cardinality
    assert all(
        abs(count - expected) <= 6 * math.sqrt(expected * (1 - 1 / cardinality)) + 3
        for count in counts.values()
    )


def test_samples_uniformly_from_distinct_values(sales):
    assert set(zip(sales["category"], sales["product"])) == {
        ("EYE", "A"),
        ("EYE", " a"),
        ("SKIN", "A"),
    }
    assert set(sales["region"]) == {"NY", "CA"}
    assert_uniform(
        zip(
            sales["category"],
            sales["product"],
            sales["region"],
            sales["units_sold"] % 10,
        ),
        3 * 2 * 10,
    )


@pytest.mark.parametrize(
    ("column", "lowest", "highest", "options"),
    [
        ("sale_date", "2023-01-01", "2024-12-31", 731),
        ("zip_code", "ZIP001", "ZIP050", 50),
        ("account_id", "ACC0001", "ACC0200", 200),
        ("rep_id", "REP100", "REP999", 900),
        ("units_sold", 1, 100, 100),
    ],
)
def test_ranges_are_uniform_with_inclusive_bounds(
    sales, column, lowest, highest, options
):
    assert (sales[column].min(), sales[column].max()) == (lowest, highest)
    assert_uniform(sales[column], options)


def test_ids_are_unique_uuids_and_amounts_are_in_range(sales):
    factor = sales["revenue"] / sales["sales_amount"] / sales["units_sold"]
    assert sales["record_id"].is_unique
    assert all(
        str(uuid.UUID(record_id, version=4)) == record_id
        for record_id in sales["record_id"]
    )
    assert sales["sales_amount"].between(1000, 50000).all()
    assert (factor.min(), factor.mean(), factor.max()) == pytest.approx(
        (0.8, 1.0, 1.2), abs=0.003
    )
    assert (sales["revenue"].round(2) == sales["revenue"]).all()
    assert not sales.isna().any(axis=None)


def test_output_depends_on_seed_but_not_on_partitioning_or_config(
    domains, settings, monkeypatch
):
    baseline = synthetic.generate_sales(500, *domains).toArrow()
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(synthetic, "_BROADCAST_BYTES", 0)
    assert_same_rows(
        synthetic.generate_sales(500, *(df.repartition(3) for df in domains)), baseline
    )
    reseeded = synthetic.generate_sales(500, *domains, seed=1).toArrow()
    assert not set(reseeded["record_id"]) & set(baseline["record_id"])


def test_empty_domain_raises_unless_zero_rows_are_requested(spark, domains, empty_data):
    catalog_df, examples_df = domains
    with pytest.raises(ValueError, match="product"):
        synthetic.generate_sales(1, catalog_df.where("category = 'NONE'"), examples_df)
    assert ingestion.synthetic_sales_source(spark, empty_data).isEmpty()


def test_generated_sales_are_valid_and_match_landed_row_count(spark, messy_data):
    raw_df = ingestion.synthetic_sales_source(spark, messy_data).withColumn(
        "source_file", F.lit("generated")
    )
    assert (
        clean_sales(add_lineage(raw_df), RUN_DATE).count()
        == inputs.read(spark, messy_data, "landed_sales").count()
    )
