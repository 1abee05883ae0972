import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallycast.llm import kneser_ney, quality_classifier, queries
from tallycast.llm.sampling import bounded_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)

START, END = " start", " end"


def extract_ngrams(text: str | None) -> list[tuple]:
    tokens = [START, *split_words(text, lower=True), END]
    return [tuple(tokens[max(i - 2, 0) : i + 1]) for i in range(1, len(tokens))]


class ReferenceModel:
    """Textbook reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts: list):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for order in (3, 2):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == order])
        self.after, self.discount = defaultdict(dict), {}
        for ngram, count in counts.items():
            self.after[ngram[:-1]][ngram[-1]] = count
        for order in (1, 2, 3):
            count_of_counts = Counter(
                count for ngram, count in counts.items() if len(ngram) == order
            )
            ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            self.discount[order] = [
                0,
                *(
                    k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ),
            ]

    def probability(self, *ngram: str) -> float:
        if not ngram:
            return 1 / (len(self.after[()]) + 1)
        lower_order_prob = self.probability(*ngram[1:])
        next_word_counts = self.after[ngram[:-1]]
        discount = self.discount[len(ngram)]
        if not next_word_counts:
            return lower_order_prob
        count, backoff_mass = next_word_counts.get(ngram[-1], 0), sum(
            discount[min(count, 3)] for count in next_word_counts.values()
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())


def test_cross_entropy_matches_reference_model_regardless_of_shard_count(
    spark, many_tasks
):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60)))
        for _ in range(230)
    ]
    reference = ReferenceModel(texts[:200])
    model = kneser_ney.train(create_documents_df(spark, texts[:200]))
    assert sum(
        reference.probability("w1", "w2", word)
        for word in [*reference.after[()], "new"]
    ) == pytest.approx(1)
    eval_texts = texts[190:] + EDGE_CASE_TEXTS
    expected = [
        -np.mean(
            [
                math.log10(reference.probability(*ngram))
                for ngram in extract_ngrams(text)
            ]
        )
        for text in eval_texts
    ]
    for num_shards in (1, 16):
        results = collect_by_doc_id(
            kneser_ney.compute_cross_entropy(
                create_documents_df(spark, eval_texts), model, num_shards
            )
        )
        assert [
            results[doc_id].cross_entropy for doc_id in range(len(eval_texts))
        ] == pytest.approx(expected, abs=1e-6)


def test_keeps_held_out_quality_documents_and_drops_symbol_heavy_text(
    spark, sample_data
):
    results = collect_by_doc_id(queries.perplexity_verdicts(spark, sample_data))
    symbol_heavy_kept = [
        results[row["doc_id"]].kept
        for row in read_table_rows(sample_data)
        if row["text"].count("***") > 5
    ]
    assert (
        np.mean([row.kept for row in results.values() if row.role == "calibration"])
        > 0.98
    )
    assert len(symbol_heavy_kept) > 10 and np.mean(symbol_heavy_kept) < 0.1


def test_threshold_is_computed_per_language(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices(["ja", "nein", "doch"], k=80)) for _ in range(99)]
    texts += [generate_text(rng, 80) for _ in range(101)]
    docs_df = create_documents_df(
        spark, [*texts, "", None], langs=["simple"] * 100 + [None] * 102
    )
    results = collect_by_doc_id(
        quality_classifier.classify(docs_df, docs_df.filter("doc_id != 99"))
    )
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {99, 200, 201}
    assert results[0].threshold < results[99].perplexity < results[100].threshold


def test_bounded_sample_respects_row_and_byte_limits(spark):
    docs_df = create_documents_df(spark, ["ten bytes."] * 100)
    class_dfs = [docs_df.filter("doc_id < 3"), docs_df.filter("doc_id >= 3")]
    for limits, expected in (((20, 10_000), {0: 3, 1: 20}), ((20, 55), {0: 3, 1: 5})):
        assert (
            Counter(
                row.label
                for row in bounded_sample(docs_df, class_dfs, *limits).collect()
            )
            == expected
        )
