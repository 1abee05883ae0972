"""Data skew handling for hot keys, such as a placeholder id, a best-selling product or one very large file.

Both public functions compute statistics on their input, so calling them triggers Spark jobs. The statistics only
affect how work is distributed, never the query result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.sources.scratch import materialise

# A key is hot if it has at least _HOT_ROWS rows and at least a quarter of an average task's rows.
# A key with _HOT_ROWS rows appears about _HOT_KEY_SAMPLE_THRESHOLD times in the sample.
_HOT_ROWS = 100_000
_HOT_KEY_SAMPLE_THRESHOLD = 100

_BROADCAST_BYTES = 32 * 2**20
_FIELD_BYTES = 16
_SALT_BUCKETS = 1024


def is_hot_key(df: DataFrame, *keys: str) -> Column:
    """Return a predicate for keys frequent enough in ``df`` to cause straggler tasks, based on a 0.1% sample.

    At most eight keys per shuffle partition can qualify. There is no top-N cutoff, so hot keys never displace
    each other.
    """
    key_hash = F.xxhash64(*keys)
    fraction = min(1.0, _HOT_KEY_SAMPLE_THRESHOLD / _HOT_ROWS)
    counts_df = materialise(
        df.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    expected_hot_count = max(
        _HOT_ROWS * fraction,
        counts_df.select(F.zeroifnull(F.sum("count"))).first()[0]
        / (4 * num_partitions),
    )
    return key_hash.isin(
        [
            row.key_hash
            for row in counts_df.filter(
                F.col("count") > expected_hot_count / 2
            ).collect()
        ]
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a flat lookup table with one row per key (inner, left, semi or anti).

    A small lookup table is broadcast. Otherwise hot keys are salted with a hash of each row's content to spread
    them across tasks, and their lookup rows are replicated to every salt bucket.
    """
    lookup = materialise(lookup)
    if _estimate_size_bytes(lookup) <= _BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), list(join_keys), how)
    # Spark can't hash map columns, so cast the row to a string first. The cast only runs for rows with hot keys.
    is_hot = is_hot_key(df, *join_keys)
    row_hash = F.hash(F.struct("*").cast("string"))
    salted_df = df.withColumn(
        "_salt", F.when(is_hot, F.pmod(row_hash, _SALT_BUCKETS)).otherwise(0)
    )
    replicated_df = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, _SALT_BUCKETS - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _estimate_size_bytes(df: DataFrame) -> int:
    string_columns = [name for name, sql_type in df.dtypes if sql_type == "string"]
    row_bytes = F.octet_length(F.concat_ws("", *string_columns)) + _FIELD_BYTES * len(
        df.columns
    )
    return df.select(F.zeroifnull(F.sum(row_bytes))).first()[0]
