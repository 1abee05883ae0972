"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998), scored with sharded joins on its counts.

The counts stay in a DataFrame. They are sharded by the previous word, which the bigram and trigram contexts share, so
one join serves both orders. The documents' n-grams are partitioned by the same key. To handle skew, each shard is
replicated across a number of partitions (lanes) proportional to the frequency of its words.
"""

from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm import parcels
from tallycast.llm.tables import shuffle_partitions, materialise
from tallycast.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    iter_rows,
    rebatch_by_text_size,
    select_texts,
)
from tallycast.llm.vocabulary import BOUNDARY_ID, trigrams, with_boundaries
from tallycast.llm.words import Words

# Log probabilities are summed as fixed-point integers so that the result doesn't depend on row order.
_FIXED_POINT_SCALE = 10**6

# Size of the two-word context bitmap, and the multiplier used to hash a context into it. Both are prime.
_CONTEXT_BITS = 16_777_213
_CONTEXT_FACTOR = 10_368_889


@dataclass(frozen=True)
class Unigrams:
    """The broadcast part of a model: vocabulary, word frequencies and probabilities, discounts and a context bitmap.

    Word ``words[i]`` has id ``i + 1``. All out-of-vocabulary words share the id after the last word's. ``contexts``
    has a bit set for every two-word context seen in training.
    """

    words: pa.Array
    frequencies: np.ndarray
    probabilities: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray
    contexts: np.ndarray


@dataclass(frozen=True)
class Model:
    """Unigram statistics and a trigram count table with columns ``word``, ``previous``, ``oldest`` and ``count``."""

    unigrams: Unigrams
    counts: DataFrame


def estimate_discounts(count_of_counts: dict[int, int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with each count from 1 to 4.

    Falls back to half the count when sparse data leaves an estimate undefined or out of range.
    """
    n = [count_of_counts.get(count, 0) for count in range(5)]
    discounts = [0.0]
    for count in (1, 2, 3):
        estimate = 0.0
        if n[1] and n[count]:
            estimate = (
                count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
            )
        discounts.append(estimate if 0 < estimate < count else count / 2)
    return np.array(discounts)


def _context_bit(
    oldest: Column | np.ndarray, previous: Column | np.ndarray
) -> Column | np.ndarray:
    return (oldest * _CONTEXT_FACTOR + previous) % _CONTEXT_BITS


def _tokenize(texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, lower=True)
    ids = pc.index_in(words.dictionary, known).fill_null(len(known)).to_numpy() + 1
    return with_boundaries(ids[words.codes], words.offsets), words.lengths + 1


def _count_words_task(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        words = Words.of(batch["text"], lower=True)
        yield pa.record_batch(
            {"word": words.dictionary, "count": np.bincount(words.codes)}
        )


def _trigrams_task(batches: Batches, known) -> Batches:
    for batch in rebatch_by_text_size(batches):
        yield pa.record_batch(
            list(trigrams(_tokenize(batch["text"], known.value)[0])),
            ["word", "previous", "oldest"],
        )


def train(sample: DataFrame) -> Model:
    """Train a model on a sample of documents. The sample must be bounded because its vocabulary is broadcast."""
    texts = select_texts(sample)
    word_counts = map_batches(texts, _count_words_task, "word string, count long")
    word_counts = word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    word_counts = word_counts.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    vocab_bc = sample.sparkSession.sparkContext.broadcast(
        word_counts["word"].combine_chunks().cast(pa.string())
    )
    ngrams = map_batches(
        texts, _trigrams_task, "word int, previous int, oldest int", known=vocab_bc
    )
    counts = materialise(ngrams.groupBy(*ngrams.columns).count(), "trigram-counts")

    def compute_discounts(ngram_counts: DataFrame) -> np.ndarray:
        return estimate_discounts(
            dict(
                ngram_counts.where("count <= 4")
                .groupBy("count")
                .agg(F.count("*"))
                .collect()
            )
        )

    # Lower orders use continuation counts: the number of distinct words that precede an n-gram.
    # Nothing precedes the start of a text, so raw counts are used there.
    at_start = F.col("previous") == BOUNDARY_ID
    weight = F.when(at_start, F.col("count")).otherwise(1)
    bigrams = counts.groupBy("word", "previous").agg(F.sum(weight).alias("count"))
    predecessor_counts = bigrams.groupBy("word").count().toArrow()
    continuations = np.zeros(len(word_counts) + 2, np.int64)
    continuations[predecessor_counts["word"].to_numpy()] = predecessor_counts[
        "count"
    ].to_numpy()

    discounts = estimate_discounts(dict(enumerate(np.bincount(continuations)[:5])))[
        np.minimum(continuations, 3)
    ]
    discounted_probs = (continuations - discounts) / max(continuations.sum(), 1)
    context_bitmap = np.zeros(_CONTEXT_BITS, bool)
    bit_index = _context_bit(F.col("oldest").cast("long"), F.col("previous"))
    context_bitmap[counts.select(bit_index.cast("int")).toArrow()[0].to_numpy()] = True
    frequencies = word_counts["count"].to_numpy()
    unigrams = Unigrams(
        vocab_bc.value,
        np.concatenate(
            [[texts.count()], frequencies, [np.count_nonzero(frequencies == 1)]]
        ),
        discounted_probs + (1 - discounted_probs.sum()) / len(discounted_probs),
        compute_discounts(bigrams),
        compute_discounts(counts.where(~at_start)),
        np.packbits(context_bitmap, bitorder="little"),
    )
    return Model(unigrams, counts)


class _NgramCountTable:
    """One shard's counts for a single n-gram order, indexed as the build side of a hash join."""

    def __init__(
        self,
        contexts: np.ndarray,
        words: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
    ):
        context_ids, distinct_contexts = pd.factorize(contexts)
        ngram_ids, distinct_ngrams = pd.factorize(context_ids << 32 | words)
        self._contexts = pd.Index(distinct_contexts)
        self._ngrams = pd.Index(distinct_ngrams)
        context_ids = distinct_ngrams >> 32
        counts = np.bincount(ngram_ids, counts).astype(np.int64)
        totals = np.bincount(context_ids, counts)
        discounts = discounts[np.minimum(counts, 3)]
        # A lookup miss returns index -1, which selects the appended default: an unseen context backs off entirely.
        self._own = np.append((counts - discounts) / totals[context_ids], 0.0)
        self._left_over = np.append(np.bincount(context_ids, discounts) / totals, 1.0)

    def interpolate(
        self, contexts: np.ndarray, words: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        context_ids = self._contexts.get_indexer(contexts)
        return (
            self._own[self._ngrams.get_indexer(context_ids << 32 | words)]
            + self._left_over[context_ids] * lower_order_probs
        )


class Shard:
    """Probability lookup for the trigrams whose previous word belongs to one shard."""

    def __init__(
        self,
        unigrams: Unigrams,
        previous: np.ndarray,
        word: np.ndarray,
        oldest: np.ndarray,
        count: np.ndarray,
    ):
        has_previous = previous != BOUNDARY_ID
        self._unigrams = unigrams.probabilities
        self._bigrams = _NgramCountTable(
            previous, word, np.where(has_previous, 1, count), unigrams.bigram_discounts
        )
        self._trigrams = _NgramCountTable(
            (oldest << 32 | previous)[has_previous],
            word[has_previous],
            count[has_previous],
            unigrams.trigram_discounts,
        )

    def probability(
        self, word: np.ndarray, previous: np.ndarray, oldest: np.ndarray
    ) -> np.ndarray:
        bigram_probs = self._bigrams.interpolate(previous, word, self._unigrams[word])
        return self._trigrams.interpolate(oldest << 32 | previous, word, bigram_probs)


def _partition_counts_task(batches: Batches, shards: int) -> Batches:
    for batch in batches:
        word, previous, oldest, count = (column.to_numpy() for column in batch.columns)
        yield parcels.pack_entries(
            "counts", previous % shards, previous, word, oldest, count
        )


def _partition_queries_task(
    batches: Batches, unigrams, shards: int, lanes: parcels.ShardPartitioner
) -> Batches:
    unknown_id = len(unigrams.value.words) + 1
    for batch in rebatch_by_text_size(batches, 2 * SLICE_BYTES):
        tokens, lengths = _tokenize(batch["text"], unigrams.value.words)
        word, previous, oldest = trigrams(tokens)
        # The oldest word of an unseen context can't affect the result, so mask it to reduce shuffle size.
        bit_index = _context_bit(oldest.astype(np.int64), previous)
        oldest[unigrams.value.contexts[bit_index >> 3] >> (bit_index & 7) & 1 == 0] = (
            unknown_id
        )
        token_doc_ids = np.repeat(batch["doc_id"].to_numpy(), lengths)
        yield parcels.pack_entries(
            "queries",
            lanes.choose(previous % shards, token_doc_ids),
            token_doc_ids,
            word,
            previous,
            oldest,
        )


def _join_task(batches: Batches, unigrams, parts: int) -> Batches:
    """Hash join one partition's queries to its counts. The counts must sort first so the queries can be streamed."""
    shard = Shard(unigrams.value, *parcels.unpack_entries([], 3))
    for kind, rows in groupby(iter_rows(batches), itemgetter("kind")):
        if kind == "counts":
            shard = Shard(unigrams.value, *parcels.unpack_entries(rows, 3))
            continue
        for token_doc_ids, *ngrams in parcels.unpack_entries_in_batches(rows, 3):
            neg_log_probs = np.rint(
                -np.log10(shard.probability(*ngrams)) * _FIXED_POINT_SCALE
            ).astype(np.int64)
            yield parcels.pack_partial_sums(
                parts,
                token_doc_ids,
                ngrams[0] != BOUNDARY_ID,
                ngrams[0] == BOUNDARY_ID,
                neg_log_probs,
            )


def compute_cross_entropy(docs: DataFrame, model: Model, shards: int = 16) -> DataFrame:
    """Return ``n_words``, ``n_tokens`` and ``cross_entropy`` (log10 perplexity) for each ``doc_id``.

    Tokens are the ASCII-lowercased words plus an end-of-text token. Rows that share an id are scored separately and
    then aggregated.
    """
    spark = docs.sparkSession
    frequencies = model.unigrams.frequencies
    unigrams_bc = spark.sparkContext.broadcast(model.unigrams)
    num_partitions = shuffle_partitions(spark)
    partitioner = parcels.ShardPartitioner(
        np.bincount(np.arange(len(frequencies)) % shards, frequencies, shards),
        num_partitions,
    )

    sorted_counts = model.counts.sortWithinPartitions(
        F.col("previous") % shards, "previous", "word"
    )
    counts = map_batches(
        sorted_counts, _partition_counts_task, parcels.PACKED_SCHEMA, shards=shards
    )
    partition_offsets = F.lit(partitioner.firsts.tolist())
    shard_partitions = F.sequence(
        partition_offsets[counts.part], partition_offsets[counts.part + 1] - 1
    )
    counts = counts.withColumn("part", F.explode(shard_partitions))
    texts = parcels.select_texts_with_filled_ids(docs)
    queries = map_batches(
        texts,
        _partition_queries_task,
        parcels.PACKED_SCHEMA,
        unigrams=unigrams_bc,
        shards=shards,
        lanes=partitioner,
    )

    copartitioned = (
        counts.union(queries)
        .repartitionById(partitioner.total, "part")
        .sortWithinPartitions("kind")
    )
    partial_sums = map_batches(
        copartitioned,
        _join_task,
        parcels.PACKED_SCHEMA,
        unigrams=unigrams_bc,
        parts=num_partitions,
    )
    doc_totals = parcels.merge_partial_sums(
        partial_sums, num_partitions, "n_words", "ends", "cost"
    ).withColumn("n_tokens", F.expr("n_words + ends"))
    cross_entropy = (F.col("cost") / F.col("n_tokens") / _FIXED_POINT_SCALE).alias(
        "cross_entropy"
    )
    return doc_totals.select(
        parcels.restore_null_id("doc_id"), "n_words", "n_tokens", cross_entropy
    )
