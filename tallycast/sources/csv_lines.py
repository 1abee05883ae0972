"""Convert between CSV files and a table of numbered lines: ``(file_name, line_no, line_text)``.

A delivery is either a single file or a folder ``file_name=<name>/part=<n>/`` of parts that each start with a
header. The partitioned layout avoids writing a very large file from a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallycast.schemas import RAW_SALES

# The folder name that Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _unescape(text: Column, times: int = 1) -> Column:
    decoded = text
    for _ in range(times):
        decoded = F.url_decode(F.replace(decoded, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def source_file_name() -> Column:
    """Return each row's source file name from file scan metadata. Avoids regexes because it is evaluated per row."""
    folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -3), "/", 1
    )
    return (
        F.when(
            ~folder.startswith("file_name="), _unescape(F.col("_metadata.file_name"))
        ).when(folder == f"file_name={_HIVE_DEFAULT_PARTITION}", "")
        # The name is escaped twice: as a partition value and again as a URI.
        .otherwise(_unescape(F.substring_index(folder, "=", -1), times=2))
    )


def write_landing_files(
    lines: DataFrame, folder: str, lines_per_part: int = 250_000
) -> None:
    """Append the lines to a landing folder as CSV files, split into parts of bounded size."""
    lines = lines.withColumn("part", F.floor(F.col("line_no") / lines_per_part))
    is_header = F.col("line_no") == 1
    # The CSV reader skips a blank first line and would then treat the first data row as the header.
    source_header = F.when(
        is_header & F.col("line_text").rlike(r"[^\x00-\x20]"), F.col("line_text")
    )
    headers = lines.groupBy("file_name", "part").agg(
        F.lit(None).cast("bigint").alias("line_no"),
        F.coalesce(F.max(source_header), F.lit(",".join(RAW_SALES))).alias("line_text"),
    )
    (
        headers.unionByName(lines.filter(~is_header))
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .mode("append")
        .text(folder)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unpartitioned files in a folder as numbered lines.

    Spark reads large files in blocks. The first pass counts the lines in each block to find its starting line number;
    the second adds that offset to each line's position in its block. No task has to process a whole file.
    """
    lines = spark.read.text(folder).select(
        _unescape(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("scan_position"),
        F.col("value").alias("line_text"),
    )
    blocks = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("size"), F.min("scan_position").alias("first")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("size")
    offsets = blocks.select(
        "file_name", "block", (lines_before + 1 - F.col("first")).alias("shift")
    )
    return lines.join(offsets, ["file_name", "block"]).select(
        "file_name",
        (F.col("scan_position") + F.col("shift")).alias("line_no"),
        "line_text",
    )
