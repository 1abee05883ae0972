import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycast.llm import language_model, parcels, queries, trie
from tallycast.llm.elias_fano import EliasFano
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)

END_TOKEN = " "


class ReferenceModel:
    """Dict-based reference implementation of the language model's smoothing, without quantisation."""

    def __init__(self, texts: list):
        self.counts = Counter()
        for text in texts:
            tokens = [END_TOKEN, *split_words(text, lower=True), END_TOKEN]
            self.counts.update(
                [
                    *zip(tokens[1:]),
                    *zip(tokens, tokens[1:]),
                    *zip(tokens, tokens[1:], tokens[2:]),
                ]
            )
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[(word,)] for word in self.vocabulary)

    def probability(self, *ngram: str) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.total + 0.5 * (len(self.vocabulary) + 1)
            )
        expected_count = self.total * math.prod(
            self.counts[(word,)] / self.total for word in ngram[:-1]
        )
        prior = 16 * (1 + expected_count) ** 0.75
        return (self.counts[ngram] + prior * self.probability(*ngram[1:])) / (
            self.counts[ngram[:-1]] + prior
        )

    def assert_agrees(self, row, text: str | None) -> None:
        tokens = [END_TOKEN, *split_words(text, lower=True), END_TOKEN]
        num_known = sum(self.counts[(token,)] > 0 for token in tokens[1:])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens) - 1,
            num_known,
            self.total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(self.probability(token)) for token in tokens[1:])
        )
        exact_score = sum(
            math.log10(self.probability(*tokens[max(i - 2, 0) : i + 1]))
            for i in range(1, len(tokens))
        )
        assert row.score == pytest.approx(
            exact_score, abs=row.n_tokens * trie.QUANTISATION_STEP
        )


def test_query_matches_reference_model(spark, corpus):
    scores = collect_by_doc_id(queries.language_model_scores(spark, corpus))
    rows = read_table_rows(corpus)
    held_out = {
        row["doc_id"]: zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1 for row in rows
    }
    assert {doc_id: row.held_out for doc_id, row in scores.items()} == held_out
    model = ReferenceModel([row["text"] for row in rows if not held_out[row["doc_id"]]])
    for row in rows:
        model.assert_agrees(scores[row["doc_id"]], row["text"])
    assert (
        sum(row.score - row.base_score for row in scores.values() if row.held_out) > 0
    )


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel(["a b a b c", "a b b", "", "c a b"])
    for context in [
        (),
        (END_TOKEN,),
        ("a",),
        ("new",),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("c", "c"),
        ("new", "b"),
    ]:
        assert sum(
            model.probability(*context, word) for word in [*model.vocabulary, "new"]
        ) == pytest.approx(1)


def test_saved_model_scores_new_texts_and_balances_shards_under_bigram_skew(
    spark, tmp_path, many_tasks
):
    rng = random.Random(0)
    texts = [" of the ".join(generate_text(rng, 40).split()) for _ in range(300)]
    language_model.train(create_documents_df(spark, texts), str(tmp_path))
    shard_sizes = [file.stat().st_size for file in (tmp_path / "tries").iterdir()]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.3 * min(shard_sizes)

    eval_texts = [
        texts[0],
        " ".join(reversed(texts[0].split())),
        "never seen of the unheard",
        None,
    ]
    scores = collect_by_doc_id(
        language_model.score(
            create_documents_df(spark, eval_texts, ids=[0, 1, 2, None]), str(tmp_path)
        )
    )
    model = ReferenceModel(texts)
    for doc_id, text in zip([0, 1, 2, None], eval_texts):
        model.assert_agrees(scores[doc_id], text)
    assert scores[0].score > scores[0].base_score > scores[1].score


def test_rare_word_counts_are_derived_from_word_ids():
    model = language_model.Model(
        [7, 9, 2, 1, 0], [0, 1, 3, 300_000, 900_000], 16.0, [], 1, []
    )
    assert model.count(
        np.array([0, 2, 3, 299_999, 300_000, 899_999, 900_000])
    ).tolist() == [7, 9, 2, 2, 1, 1, 0]


def test_partitioner_allocates_partitions_in_proportion_to_shard_load():
    shards = np.r_[np.zeros(30_000, int), np.arange(60_000) % 30]
    partitioner = parcels.ShardPartitioner(np.bincount(shards), 45)
    partition_sizes = np.bincount(
        partitioner.choose(shards, np.arange(len(shards)) // 10)
    )
    assert (
        len(partition_sizes) == partitioner.total == 45
        and partition_sizes.max() < 1.3 * partition_sizes.mean()
    )


def test_duplicate_rows_are_aggregated_and_untrained_model_scores_zero(spark, tmp_path):
    docs_df = create_documents_df(spark, ["a b", "a b"], ids=[1, 1])
    assert language_model.train_and_score(
        docs_df, F.lit(False), str(tmp_path)
    ).collect() == [(1, 6, 0, 0, 0.0, 0.0)]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**60), min_size=1),
    st.lists(st.integers(0, 2**61)),
)
def test_elias_fano_finds_values_and_successors(values, extra_targets):
    values = np.array(sorted(values))
    sequence = EliasFano(EliasFano.encode(values))
    targets = np.array([*values, *(values + 1), 0, *extra_targets])
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 12.1


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.integers(-(2**63), 2**63 - 1),
            st.integers(0, 2**63 - 1),
        )
    )
)
def test_pack_unpack_round_trip_preserves_entries(entries):
    packed = parcels.pack_entries(
        "test", *np.array(entries, np.int64).reshape(-1, 3).T
    ).to_pylist()
    unpacked = [
        (row["part"], *entry)
        for row in packed
        for entry in zip(*parcels.unpack_entries([row], 1))
    ]
    assert unpacked == sorted(entries, key=lambda entry: entry[0])
