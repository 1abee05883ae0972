"""Intermediate tables in shared scratch storage, and skew-tolerant joins and aggregations."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallycast.sources.scratch import new_scratch_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row may hold megabytes of packed numbers, so Parquet must check its buffer size after every row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_table(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back. Upstream shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            output_dir, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(output_dir)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and persist it to a scratch table that survives executor loss."""
    return write_table(df, new_scratch_dir(df.sparkSession, label))


@contextmanager
def stored_briefly(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the table on exit. Use for large tables only read inside the block."""
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(spark, label)
    try:
        yield write_table(df, scratch_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def null_safe_key(*columns: Column | str) -> Column:
    """Build a non-null composite join key as a string, so that groups with null values can be joined."""
    values = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    return F.to_json(F.array(*(value.cast("string") for value in values)))


def row_as_struct(docs: DataFrame) -> Column:
    """Nest all columns in a ``document`` struct to avoid name collisions with intermediate columns."""
    return F.struct(docs["*"]).alias("document")


def with_group_representative(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``leader`` and ``group_size``: the minimum ``doc_id`` and the row count of each group of non-null keys.

    Keys are salted by ``doc_id`` to handle skew. Only one partial aggregate per salt reaches the task that totals a
    group, and the totals are joined back to the rows on the same salted key.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.hash("doc_id"), F.lit(shuffle_partitions(df.sparkSession)))
    )
    partials = salted.groupBy(*keys, "salt").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("group_size")
    )
    window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {
            "leader": F.min("leader").over(window),
            "group_size": F.sum("group_size").over(window),
        }
    )
    return salted.join(totals.hint("merge"), [*keys, "salt"]).drop("salt")
