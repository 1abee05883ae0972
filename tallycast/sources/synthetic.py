"""Generate valid synthetic sales in the raw schema on the executors, for trial runs and load tests."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.draws import UniformSampler
from tallycast.functions.money import round_cents
from tallycast.functions.text import standardise
from tallycast.operators.catalog import explode_catalog
from tallycast.operators.ranking import add_running_sums
from tallycast.schemas import CATALOG, RAW_SALES, to_ddl

_LABEL_COLUMNS = ("subject_area", "sales_team", "region")
_CATEGORICAL_COLUMNS = ("product", *_LABEL_COLUMNS)

# Broadcast lookup tables up to this size. Larger ones use a shuffle join, where uniform sampling avoids skew.
_BROADCAST_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 48

# Limits recomputation when an executor is lost.
_SALES_PER_TASK = 5_000_000


@dataclass(frozen=True)
class SalesRanges:
    """Inclusive sampling ranges for the dates, IDs and numeric values of synthetic sales."""

    days: tuple[date, date] = (date(2023, 1, 1), date(2024, 12, 31))
    zip_codes: tuple[int, int] = (1, 50)
    accounts: tuple[int, int] = (1, 200)
    reps: tuple[int, int] = (100, 999)
    units: tuple[int, int] = (1, 100)
    base_price: tuple[float, float] = (1000.0, 50000.0)
    price_factor: tuple[float, float] = (0.8, 1.2)


def generate_sales(
    count: int,
    catalog: DataFrame,
    examples: DataFrame,
    *,
    seed: int = 42,
    ranges: SalesRanges = SalesRanges(),
) -> DataFrame:
    """Generate ``count`` independent sales with unique IDs, reproducible on any cluster from the same inputs and seed.

    Products are sampled from the distinct category-product pairs in ``catalog``. Subject area, team and region are
    sampled from the distinct standardised values of those columns in ``examples``. All sampling is uniform.
    """
    spark = catalog.sparkSession
    choices_df = _index_distinct_choices(catalog, examples)
    row_bytes = (
        F.octet_length(F.concat_ws("", "label", "category")) + _ROW_OVERHEAD_BYTES
    )
    stats = (
        choices_df.groupBy("field")
        .agg(F.count("*").alias("options"), F.sum(row_bytes).alias("bytes"))
        .collect()
    )
    if missing := set(_CATEGORICAL_COLUMNS) - {row.field for row in stats}:
        if count:
            raise ValueError(f"no values to draw from for {sorted(missing)}")
        return spark.createDataFrame([], to_ddl(RAW_SALES))

    sampler = UniformSampler(seed, F.col("id"))
    sales_df = spark.range(
        count,
        numPartitions=max(
            spark.sparkContext.defaultParallelism, count // _SALES_PER_TASK
        ),
    )
    for field, cardinality, size_in_bytes in stats:
        extra_cols = ["category"] if field == "product" else []
        lookup_df = choices_df.filter(F.col("field") == field).select(
            "position", F.col("label").alias(field), *extra_cols
        )
        lookup_df = (
            F.broadcast(lookup_df) if size_in_bytes <= _BROADCAST_BYTES else lookup_df
        )
        sales_df = sales_df.withColumn(
            "position", sampler.integer(field, 1, cardinality)
        ).join(lookup_df, "position")

    first_day, last_day = ranges.days
    sale_date = F.date_add(
        F.lit(first_day),
        sampler.integer("sale_date", 0, (last_day - first_day).days).cast("int"),
    )
    units = sampler.integer("units_sold", *ranges.units).cast("int")
    base_price = sampler.real("base_price", *ranges.base_price)
    return sales_df.withColumns(
        {
            "record_id": sampler.uuid("record_id"),
            "sale_date": sale_date.cast("string"),
            "zip_code": _generate_prefixed_id(
                sampler, "ZIP", ranges.zip_codes, digits=3
            ),
            "account_id": _generate_prefixed_id(
                sampler, "ACC", ranges.accounts, digits=4
            ),
            "rep_id": _generate_prefixed_id(sampler, "REP", ranges.reps, digits=3),
            "units_sold": units,
            "sales_amount": round_cents(base_price),
            "revenue": round_cents(
                base_price * units * sampler.real("price_factor", *ranges.price_factor)
            ),
        }
    ).select(*RAW_SALES)


def create_seed_inputs(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Create a synthetic catalog and example labels to bootstrap a deployment that has no data yet."""
    catalog = [
        (category, [f"{category} {letter}" for letter in "ABCD"])
        for category in ("EYE CARE", "NEUROLOGY")
    ]
    examples = [
        ("PHARMACY", "FIELD", "NORTH"),
        ("PHARMACY", "FIELD", "EAST"),
        ("DISTRIBUTOR", "KEY ACCOUNTS", "SOUTH"),
        ("DISTRIBUTOR", "KEY ACCOUNTS", "WEST"),
    ]
    return spark.createDataFrame(catalog, to_ddl(CATALOG)), spark.createDataFrame(
        examples, list(_LABEL_COLUMNS)
    )


def _index_distinct_choices(catalog: DataFrame, examples: DataFrame) -> DataFrame:
    """Return ``(field, label, category, position)`` rows, with each field's distinct values numbered from 1."""
    products_df = explode_catalog(catalog).selectExpr(
        "'product' AS field", "product AS label", "category"
    )
    labels_df = examples.select(
        [standardise(name).alias(name) for name in _LABEL_COLUMNS]
    )
    labels_df = labels_df.unpivot([], list(_LABEL_COLUMNS), "field", "label").filter(
        F.col("label") != ""
    )
    choices_df = (
        products_df.dropna(subset="label")
        .unionByName(labels_df, allowMissingColumns=True)
        .distinct()
    )
    return add_running_sums(
        choices_df, ["field"], ["label", "category"], position=F.lit(1)
    )


def _generate_prefixed_id(
    sampler: UniformSampler, prefix: str, bounds: Sequence[int], digits: int
) -> Column:
    width = max(digits, len(str(bounds[1])))
    return F.concat(
        F.lit(prefix),
        F.lpad(sampler.integer(prefix, *bounds).cast("string"), width, "0"),
    )
