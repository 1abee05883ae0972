"""Operators for flattening the product catalog and reconciling sales against it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.operators.cleaning import standardise_labels
from tallycast.operators.marts import total_aggregates

_PAIR_COLUMNS = ["category", "product"]


def explode_catalog(catalog: DataFrame) -> DataFrame:
    """Return one row per listed product, with its original spelling, category and 1-based list position."""
    exploded = catalog.select(
        "category", F.posexplode("products").alias("offset", "product")
    )
    return exploded.select(
        "category", (F.col("offset") + 1).alias("list_position"), "product"
    )


def find_catalog_mismatches(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the category and product pairs that appear in the sales or the catalog, but not both.

    ``status`` is ``unsold`` for a catalog pair with no sales, ``wrong_category`` for a sold product that is listed
    under another category, and ``unknown_product`` for a sold product that is not in the catalog.
    """
    catalog_pairs = standardise_labels(
        explode_catalog(catalog).select(_PAIR_COLUMNS).dropna(), _PAIR_COLUMNS
    ).distinct()
    sales_totals = sales.groupBy(_PAIR_COLUMNS).agg(*total_aggregates())
    joined = sales_totals.join(
        catalog_pairs.withColumn("listed", F.lit(True)), _PAIR_COLUMNS, "full"
    )
    status = (
        F.when(F.isnull("record_count"), "unsold")
        .when(F.bool_or("listed").over(Window.partitionBy("product")), "wrong_category")
        .otherwise("unknown_product")
    )
    return (
        joined.withColumn("status", status)
        .filter(F.isnull("record_count") | F.isnull("listed"))
        .select(*_PAIR_COLUMNS, "status", "record_count", "total_revenue")
        .fillna(0)
    )
