"""Score documents with a trigram model stored as sharded, memory-mapped Elias-Fano tries.

The model keeps every n-gram of its training texts, and smooths each order towards the next lower one::

    P(w)     = (c(w) + 0.5) / (N + 0.5 (V + 1))
    P(w | h) = backoff(h) (P(w | h without its oldest word) + c(h w) / prior(h))
    backoff(h) = prior(h) / (c(h) + prior(h))

Like its number of distinct successors, a context's prior grows with its expected count given its word frequencies.
The tries store n-grams in reverse, starting from the predicted word, and trigrams are sharded by their last two words.
A bigram's backoff weight is applied one token early, when the bigram is looked up, so that each token needs only one
shard. Queries are shuffled to the shards; no machine ever holds the full model or vocabulary.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm import files, parcels, trie, vocabulary
from tallycast.llm.arrays import lengths_to_offsets, segment_sums, unpack_ints
from tallycast.llm.elias_fano import join_sections, split_sections
from tallycast.llm.tables import shuffle_partitions, materialise, stored_briefly
from tallycast.llm.tasks import Batches, map_batches, iter_rows
from tallycast.llm.vocabulary import BOUNDARY_ID
from tallycast.sources.folders import Folder

# A bigram above this fraction of all tokens is a hot key, and its trigrams are salted across all shards.
_HOT_KEY_THRESHOLD = 1 / 1024

# Number of most frequent words whose counts come from a lookup table instead of a binary search.
_WORD_LOOKUP_SIZE = 2**18

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class Model:
    """Metadata for a stored model, broadcast to every task.

    Word ids are ordered by count, so unigrams are stored as the distinct counts and the first id with each. This stays
    small: N tokens have under sqrt(2N) distinct counts, under 1,024 bigrams can be hot, and shards also grow as sqrt(N).
    """

    class_counts: list[int]
    class_starts: list[int]
    prior_strength: float
    hot_pairs: list[list[int]]
    shards: int
    shard_files: list[str]

    @property
    def unknown(self) -> int:
        """The id shared by all out-of-vocabulary words."""
        return self.class_starts[-1]

    @cached_property
    def tokens(self) -> int:
        """N, the number of training tokens."""
        return int(np.dot(self.class_counts[:-1], np.diff(self.class_starts)))

    @cached_property
    def _first_counts(self) -> np.ndarray:
        return np.repeat(
            self.class_counts,
            np.diff(np.minimum([*self.class_starts, 2**62], _WORD_LOOKUP_SIZE)),
        )

    @cached_property
    def _hot_table(self) -> np.ndarray:
        hot_pairs = np.array(self.hot_pairs, np.int64).reshape(-1, 3)
        table = np.zeros([hot_pairs[:, :2].max(initial=0) + 2] * 2, bool)
        table[hot_pairs[:, 0], hot_pairs[:, 1]] = True
        return table

    def count(self, ids: np.ndarray) -> np.ndarray:
        counts = self._first_counts.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= _WORD_LOOKUP_SIZE)
        counts[rare_indices] = np.take(
            self.class_counts,
            np.searchsorted(self.class_starts, ids[rare_indices], side="right") - 1,
        )
        return counts

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        vocab_size = self.unknown if self.tokens else 0
        return (counts + 0.5) / (self.tokens + 0.5 * (vocab_size + 1))

    def prior(self, *counts: np.ndarray) -> np.ndarray:
        """Return the prior for a one- or two-word context, given the count of each word."""
        expected_count = (
            counts[0]
            if len(counts) == 1
            else counts[0] / max(self.tokens, 1) * counts[1]
        )
        return self.prior_strength * (1 + expected_count) ** 0.75

    def shard_of(
        self, word: np.ndarray, previous: np.ndarray, oldest: np.ndarray
    ) -> np.ndarray:
        sentinel_index = len(self._hot_table) - 1
        salt = (
            oldest
            * self._hot_table[
                np.minimum(word, sentinel_index), np.minimum(previous, sentinel_index)
            ]
        )
        return parcels.hash_partition(word << 42 ^ previous << 21 ^ salt, self.shards)


def build_shard(
    model: Model, ngrams: list[np.ndarray], counts: np.ndarray
) -> np.ndarray:
    """Build a serialised trie from trigrams (last word first) and their counts. Every shard includes the hot bigrams."""
    hot_pairs = np.array(model.hot_pairs, np.int64).reshape(-1, 3)
    hot_ngrams = [
        hot_pairs[:, 0],
        hot_pairs[:, 1],
        np.full(len(hot_pairs), BOUNDARY_ID),
    ]
    unigrams, bigrams, trigrams = trie.distinct_paths(
        [np.concatenate(arrays) for arrays in zip(ngrams, hot_ngrams)]
    )
    trigram_counts = np.bincount(
        trigrams.of_ngram[: len(counts)], counts, len(trigrams.words)
    )
    bigram_counts = np.bincount(trigrams.parents, trigram_counts, len(bigrams.words))
    bigram_counts[bigrams.of_ngram[len(counts) :]] = hot_pairs[:, 2]

    word_counts = model.count(unigrams.words)[bigrams.parents]
    previous_counts = model.count(bigrams.words)
    prior = model.prior(previous_counts)
    bigram_probs = (bigram_counts + prior * model.unigram(word_counts)) / (
        previous_counts + prior
    )
    prior = model.prior(previous_counts, word_counts)
    backoff = np.where(
        unigrams.words[bigrams.parents] == BOUNDARY_ID,
        1,
        prior / (bigram_counts + prior),
    )

    trigram_counts[bigrams.words[trigrams.parents] == BOUNDARY_ID] = 0
    prior = model.prior(model.count(trigrams.words), previous_counts[trigrams.parents])
    trigram_scores = bigram_probs[trigrams.parents] + trigram_counts / prior
    return join_sections(
        [
            trie.Level.encode(unigrams, 1),
            trie.Level.encode(
                bigrams,
                len(unigrams.words),
                trie.quantise(bigram_probs),
                trie.quantise(backoff),
            ),
            trie.Level.encode(
                trigrams, len(bigrams.words), trie.quantise(trigram_scores)
            ),
        ]
    )


def query_shard(
    model: Model, levels: list[trie.Level], ngrams: list[np.ndarray]
) -> np.ndarray:
    """Return the contribution of each trigram's last token to its text's log probability, in quantisation steps."""
    unigrams, bigrams, trigrams = trie.distinct_paths(ngrams)
    unigram_nodes = levels[0].find(unigrams.parents, unigrams.words)
    bigram_nodes = levels[1].find(unigram_nodes[bigrams.parents], bigrams.words)
    trigram_nodes = levels[2].find(bigram_nodes[trigrams.parents], trigrams.words)

    previous_counts = model.count(bigrams.words)
    prior = model.prior(previous_counts)
    unseen_probs = (
        prior
        / (previous_counts + prior)
        * model.unigram(model.count(unigrams.words))[bigrams.parents]
    )
    bigram_scores = levels[1].values(0, bigram_nodes, trie.quantise(unseen_probs))
    backoff = levels[1].values(1, bigram_nodes, 0)
    return (
        levels[2].values(0, trigram_nodes, bigram_scores[trigrams.parents])
        + backoff[trigrams.parents]
    )[trigrams.of_ngram]


def _decode_blocks(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, ``learn`` flags, per-document token counts and tokens of each encoded block."""
    for block in iter_rows(batches):
        tokens = unpack_ints(block["tokens"])
        lengths = np.diff(np.flatnonzero(tokens == BOUNDARY_ID), prepend=-1)
        yield np.array(block["doc_ids"]), np.array(block["learn"]), lengths, tokens


def _training_trigrams(batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
    return (
        vocabulary.trigrams(tokens[np.repeat(is_training, lengths)])
        for _, is_training, lengths, tokens in _decode_blocks(batches)
    )


def _frequent_pairs_task(batches: Batches, limit: int) -> Batches:
    for word, previous, _ in _training_trigrams(batches):
        keys, counts = np.unique(
            (word * limit + previous)[np.maximum(word, previous) < limit],
            return_counts=True,
        )
        yield pa.record_batch(
            {"word": keys // limit, "previous": keys % limit, "count": counts}
        )


def _find_hot_pairs(encoded_blocks: DataFrame, model: Model) -> list[list[int]]:
    """Find bigrams above the hot key threshold. Both words must also exceed it, so only the lowest ids are counted."""
    threshold = model.tokens * _HOT_KEY_THRESHOLD
    id_limit = next(
        start
        for start, count in zip(model.class_starts[1:], model.class_counts[1:])
        if count <= threshold
    )
    partial_counts = map_batches(
        encoded_blocks,
        _frequent_pairs_task,
        "word long, previous long, count long",
        limit=id_limit,
    )
    totals = partial_counts.groupBy("word", "previous").agg(
        F.sum("count").alias("count")
    )
    return sorted(map(list, totals.filter(F.col("count") > threshold).collect()))


def _count_trigrams_task(batches: Batches, model) -> Batches:
    for ngrams in _training_trigrams(batches):
        unigrams, bigrams, trigrams = trie.distinct_paths(ngrams)
        distinct_ngrams = (
            unigrams.words[bigrams.parents][trigrams.parents],
            bigrams.words[trigrams.parents],
            trigrams.words,
        )
        yield parcels.pack_entries(
            "counts",
            model.value.shard_of(*distinct_ngrams),
            *distinct_ngrams,
            np.bincount(trigrams.of_ngram),
        )


def _build_shard_task(batches: Batches, model, folder: str) -> Batches:
    *ngrams, counts = parcels.unpack_entries(iter_rows(batches), 3)
    shard_id = TaskContext.get().partitionId()
    file_name = files.attempt_file_name(shard_id, ".trie")
    with files.create(f"{folder}/tries/{file_name}") as file:
        file.write(build_shard(model.value, ngrams, counts))
    yield pa.record_batch({"shard": [shard_id], "file": [file_name]})


def _estimate_load_task(batches: Batches, model) -> Batches:
    """Estimate each shard's query load from a sample. This only affects how many tasks serve each shard."""
    for *_, tokens in _decode_blocks(batches):
        shard_ids = model.value.shard_of(
            *(column[::37] for column in vocabulary.trigrams(tokens))
        )
        yield pa.record_batch(
            list(np.unique(shard_ids, return_counts=True)), ["shard", "load"]
        )


def _partition_queries_task(
    batches: Batches, model, lanes: parcels.ShardPartitioner
) -> Batches:
    for doc_ids, _, lengths, tokens in _decode_blocks(batches):
        ngrams = vocabulary.trigrams(tokens)
        token_doc_ids = np.repeat(doc_ids, lengths)
        yield parcels.pack_entries(
            "queries",
            lanes.choose(model.value.shard_of(*ngrams), token_doc_ids),
            token_doc_ids,
            *ngrams,
        )


def _query_shard_task(
    batches: Batches, model, lanes: parcels.ShardPartitioner, folder: str, parts: int
) -> Batches:
    shard_id = (
        np.searchsorted(lanes.firsts, TaskContext.get().partitionId(), side="right") - 1
    )
    with files.open_random_access(
        f"{folder}/tries/{model.value.shard_files[shard_id]}"
    ) as file:
        levels = list(
            map(trie.Level, split_sections(np.frombuffer(file.read_buffer(), np.uint8)))
        )
        for token_doc_ids, *ngrams in parcels.unpack_entries_in_batches(
            iter_rows(batches), 3
        ):
            yield parcels.pack_partial_sums(
                parts, token_doc_ids, -query_shard(model.value, levels, ngrams)
            )


def _unigram_task(batches: Batches, model) -> Batches:
    for doc_ids, _, lengths, tokens in _decode_blocks(batches):
        counts = model.value.count(tokens)
        offsets = lengths_to_offsets(lengths)
        base_scores = np.add.reduceat(
            np.log10(model.value.unigram(counts)), offsets[:-1]
        )
        n_known = segment_sums(counts > 0, offsets)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": lengths,
                "n_known": n_known,
                "base_score": base_scores,
            }
        )


def _train(
    docs: DataFrame, is_training: Column, folder: str, prior_strength: float
) -> tuple[Model, DataFrame]:
    """Train and save a model, and return it along with all documents encoded as blocks of token ids."""
    spark = docs.sparkSession
    layout = parcels.Layout.of(docs)
    texts = parcels.select_texts_with_filled_ids(
        docs, F.coalesce(is_training, F.lit(False)).alias("learn")
    )
    with stored_briefly(
        vocabulary.split_into_blocks(texts, layout.block_bytes), "word-blocks"
    ) as blocks:
        vocab_df = vocabulary.write_vocabulary(blocks, f"{folder}/vocabulary")
        num_training_docs = blocks.select(
            F.zeroifnull(F.sum(F.size(F.array_remove("learn", False))))
        ).first()[0]
        class_counts, class_sizes = zip(
            (num_training_docs, 1),
            *sorted(
                vocab_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
            ),
        )
        model = Model(
            [*class_counts, 0],
            lengths_to_offsets(class_sizes).tolist(),
            prior_strength,
            [],
            layout.parts,
            [],
        )
        encoded_blocks = materialise(
            vocabulary.encode_blocks(blocks, vocab_df, model.unknown), "numbered-blocks"
        )

    model = replace(model, hot_pairs=_find_hot_pairs(encoded_blocks, model))
    model_bc = spark.sparkContext.broadcast(model)
    trigram_counts = map_batches(
        encoded_blocks, _count_trigrams_task, parcels.PACKED_SCHEMA, model=model_bc
    ).repartitionById(model.shards, "part")
    shard_files = map_batches(
        trigram_counts,
        _build_shard_task,
        "shard long, file string",
        model=model_bc,
        folder=folder,
    )
    model = replace(
        model,
        shard_files=[
            row.file for row in sorted(materialise(shard_files, "trie-files").collect())
        ],
    )
    Folder(spark, folder).write_note(_METADATA_FILE, json.dumps(asdict(model)))
    return model, encoded_blocks


def _score_blocks(encoded_blocks: DataFrame, model: Model, folder: str) -> DataFrame:
    spark = encoded_blocks.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    num_partitions = shuffle_partitions(spark)
    shard_loads = (
        map_batches(
            encoded_blocks, _estimate_load_task, "shard long, load long", model=model_bc
        )
        .groupBy("shard")
        .sum("load")
    )
    partitioner = parcels.ShardPartitioner(
        np.bincount(*map(np.asarray, shard_loads.toArrow().columns), model.shards),
        model.shards,
    )
    task_kwargs = {"model": model_bc, "lanes": partitioner}
    queries = map_batches(
        encoded_blocks, _partition_queries_task, parcels.PACKED_SCHEMA, **task_kwargs
    ).repartitionById(partitioner.total, "part")
    partial_sums = map_batches(
        queries,
        _query_shard_task,
        parcels.PACKED_SCHEMA,
        **task_kwargs,
        folder=folder,
        parts=num_partitions,
    )

    schema = "doc_id long, n_tokens long, n_known long, base_score double"
    unigram_scores = map_batches(encoded_blocks, _unigram_task, schema, model=model_bc)
    unigram_scores = unigram_scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in unigram_scores.columns[1:])
    )
    return unigram_scores.join(
        parcels.merge_partial_sums(partial_sums, num_partitions, "cost"), "doc_id"
    ).select(
        parcels.restore_null_id("doc_id"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-F.col("cost") * trie.QUANTISATION_STEP).alias("score"),
    )


def train(docs: DataFrame, folder: str, prior_strength: float = 16.0) -> Model:
    """Train on all documents and save the model to a new folder. The metadata file is written last."""
    return _train(
        docs, F.lit(True), files.qualify_path(docs.sparkSession, folder), prior_strength
    )[0]


def score(docs: DataFrame, folder: str) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each ``doc_id``.

    Tokens are the ASCII-lowercased words plus an end-of-text token, which is the only token of a null or empty text.
    ``score`` is the text's log10 probability under the stored model, and ``base_score`` uses only its unigrams.
    Rows that share an id are scored separately and summed. A model trained on no data scores every text 0.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    vocab_df = spark.read.parquet(f"{folder}/vocabulary")
    model = Model(**json.loads(Folder(spark, folder).read_note(_METADATA_FILE)))
    texts = parcels.select_texts_with_filled_ids(docs, F.lit(False).alias("learn"))
    with stored_briefly(
        vocabulary.split_into_blocks(texts, parcels.Layout.of(docs).block_bytes),
        "word-blocks",
    ) as blocks:
        encoded_blocks = materialise(
            vocabulary.encode_blocks(blocks, vocab_df, model.unknown), "numbered-blocks"
        )
    return _score_blocks(encoded_blocks, model, folder)


def train_and_score(
    docs: DataFrame, is_training: Column, folder: str, prior_strength: float = 16.0
) -> DataFrame:
    """Run :func:`train` on the rows where ``is_training`` is true and :func:`score` on all rows, tokenizing once."""
    folder = files.qualify_path(docs.sparkSession, folder)
    model, encoded_blocks = _train(docs, is_training, folder, prior_strength)
    return _score_blocks(encoded_blocks, model, folder)
