"""Join pre-filtering: a blocked Bloom filter of one side drops most of the other's unmatched rows before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.sources.scratch import materialise

# Name of the boolean column that is false for rows that definitely have no match.
MAY_MATCH_COLUMN = "_may_match"

# With this many keys per 64-bit word, the false positive rate is below 1%.
_KEYS_PER_WORD = 4

# Cap the filter's size because it is broadcast. Additional keys saturate it and raise the false positive rate.
_MAX_WORDS = 2**23


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, key: str, num_keys: int
) -> DataFrame:
    """Keep all rows whose ``key`` occurs in ``build_df``, plus a few false positives, without shuffling ``df``."""
    return df.join(*_build_bloom_filter(build_df, key, num_keys), "semi")


def flag_possible_matches(
    df: DataFrame, build_df: DataFrame, key: Column | str, num_keys: int
) -> DataFrame:
    """Keep every row, and set :data:`MAY_MATCH_COLUMN` on those that :func:`apply_bloom_filter` would return."""
    joined = df.join(*_build_bloom_filter(build_df, key, num_keys), "left")
    return joined.withColumn(MAY_MATCH_COLUMN, F.isnotnull("_bits")).drop(
        "_word", "_bits"
    )


def flag_possible_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Set :data:`MAY_MATCH_COLUMN` on all rows with a duplicate ``key``, plus a few false positives.

    Counting triggers a Spark job, which shuffles only a hash of each key. ``df`` must be deterministic across reads.
    """
    hashed = df.withColumn("_hash", F.xxhash64(key))
    duplicate_hashes = materialise(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    return flag_possible_matches(
        hashed, duplicate_hashes, "_hash", duplicate_hashes.count()
    ).drop("_hash")


def _build_bloom_filter(
    build_df: DataFrame, key: Column | str, num_keys: int
) -> tuple[DataFrame, Column]:
    """Return the filter's 64-bit words and a join condition that matches each passing row to exactly one word."""
    word_index = F.pmod(
        F.hash(key), F.lit(min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS))
    )
    bit_positions = (
        F.shiftright(F.xxhash64(key), shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(
        lambda left, right: left.bitwiseOR(right), map(_bit_mask, bit_positions)
    )
    filter_df = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return F.broadcast(filter_df), (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
