"""Repair and maintenance queries on a lake containing all data ingested through the end of January."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions import first_matching_condition
from tallycast.operators import bloom, versions
from tallycast.plans import stages, upkeep
from tallycast.queries import inputs
from tallycast.schemas import BRONZE
from tallycast.sources.scratch import materialise
from tallycast.streaming.replay import split_by_ingestion_time


def bad_delivery_rollback(
    spark: SparkSession, sf_dir: str, prefix: str = "wholesale_202411"
) -> DataFrame:
    """Build all layers, roll back the files whose names start with ``prefix``, and return the effect on each sale."""
    lake = inputs.create_lake(spark)
    lake.bronze.overwrite(inputs.read_all_landed(spark, sf_dir))
    stages.build_silver(lake, inputs.JANUARY_END)
    stages.build_gold(lake)
    stages.export_forecast(lake)

    # Only sales with a record in those files can change, so the rest can skip the join to their previous state.
    is_bad_file = F.col("source_file").startswith(prefix)
    affected_ids = materialise(
        lake.bronze.read().filter(is_bad_file).select("record_id")
    )
    id_count = affected_ids.count()
    earlier_file = F.col("source_file").alias("earlier_file")
    before = bloom.apply_bloom_filter(
        lake.silver.read(), affected_ids, "record_id", id_count
    )
    before = materialise(before.select("record_id", earlier_file))

    upkeep.roll_back_files(lake, is_bad_file, inputs.JANUARY_END)
    effect_conditions = {
        "removed": F.isnull("source_file"),
        "restored": F.isnull("earlier_file"),
        "replaced": F.col("source_file") != F.col("earlier_file"),
        "unchanged": F.lit(True),
    }
    output_columns = [
        "sale_date",
        "product",
        "category",
        "units_sold",
        "revenue",
        "source_file",
    ]
    after = bloom.flag_possible_matches(
        lake.silver.read(), affected_ids, "record_id", id_count
    )
    may_differ = F.col(bloom.MAY_MATCH_COLUMN)
    joined = after.filter(may_differ).join(before, "record_id", "full")
    all_sales = joined.unionByName(after.filter(~may_differ).select("*", earlier_file))
    return all_sales.select(
        "record_id",
        first_matching_condition(effect_conditions).alias("effect"),
        *output_columns
    )


def bronze_compaction(
    spark: SparkSession, sf_dir: str, file_megabytes: float = upkeep.TARGET_FILE_SIZE_MB
) -> DataFrame:
    """Append the landed rows to bronze in six batches, compact it, and return row and file counts per category."""
    bronze = inputs.create_lake(spark).bronze
    landed = inputs.read_all_landed(spark, sf_dir)
    for batch in split_by_ingestion_time(landed, 6):
        bronze.append(batch)
    before = materialise(bronze.files()).toDF(
        "category", "rows_before", "files_before", "bytes_before"
    )
    upkeep.compact(bronze, file_megabytes)
    after = bronze.files().drop("bytes").toDF("category", "rows_after", "files_after")

    expected = landed.replace("", None, "category").withColumn("surplus", F.lit(-1))
    grouped = expected.union(bronze.read().withColumn("surplus", F.lit(1))).groupBy(
        *BRONZE
    )
    mismatches = grouped.agg(F.abs(F.sum("surplus")).alias("differing_rows")).select(
        "category", "differing_rows"
    )
    metrics = before.unionByName(after, allowMissingColumns=True).unionByName(
        mismatches, allowMissingColumns=True
    )
    metric_columns = [
        "rows_before",
        "rows_after",
        "differing_rows",
        "files_before",
        "files_after",
        "bytes_before",
    ]
    return metrics.groupBy("category").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_columns)
    )


def sale_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the history of the landed sales, apply January's deliveries in two batches, and return all versions."""
    lake = inputs.create_lake(spark)
    deliveries = split_by_ingestion_time(
        inputs.read(spark, sf_dir, "daily_deliveries"), 2
    )
    for batch in [inputs.read(spark, sf_dir, "landed_sales"), *deliveries]:
        upkeep.update_version_history(lake, batch)
    return versions.get_versions(lake.sale_versions.read())
