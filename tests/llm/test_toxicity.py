import random

import numpy as np
import pyarrow as pa
import pytest

from tallycast.llm import gru, queries, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_table_rows,
)


def with_insults(rng: random.Random, text: str, count: int) -> str:
    """Insert synthetic insults (one stem with varying suffixes) at random positions in the text."""
    words = text.split()
    for _ in range(count):
        words.insert(
            rng.randrange(len(words)),
            "grumph" + rng.choice(["er", "ish", "o", "en", "y"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    rng, labels = random.Random(0), np.arange(200) % 2
    texts = [
        with_insults(rng, generate_text(rng, rng.randint(10, 200)), 2 * label)
        for label in labels
    ]
    return toxicity.fit(pa.array(texts), labels)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in gru.init_weights(rng, 3, 2).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0, 1, 1, 0])
    weight_grads, input_grads = gru.compute_gradients(weights, inputs, labels)
    for values, expected in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses, original = [], values[index]
            for delta in (1e-6, -1e-6, 0):
                values[index] = original + delta
                logits = gru.compute_logits(weights, inputs)
                losses.append(np.mean(np.logaddexp(0, logits) - labels * logits))
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                expected[index], abs=1e-7
            )


def test_held_out_accuracy(spark, sample_data):
    data_dir = sample_data.replace("sf0.01", "sf0.1")
    results = collect_by_doc_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in results.values()
    )
    predictions = {0: [], 1: []}
    for label in read_table_rows(data_dir, "labels"):
        if results[label["doc_id"]].held_out:
            predictions[label["toxic"]].append(results[label["doc_id"]].predicted)
    assert np.mean(predictions[1]) > 0.93 and np.mean(predictions[0]) < 0.02


def test_detects_unseen_inflection_at_any_position_in_long_text(spark, model):
    words = generate_text(random.Random(1), 20_000).split()
    positions = [0, 95, 96, 9_999, 20_000]
    texts = [
        " ".join([*words[:pos], "Grumphalot!", *words[pos:]]) for pos in positions
    ] + [" ".join(words)]
    results = collect_by_doc_id(
        toxicity.score(create_documents_df(spark, texts), model)
    )
    for doc_id, pos in enumerate(positions):
        assert (
            results[doc_id].score > 0.7
            and 0 <= pos - results[doc_id].worst_window_start < toxicity.WINDOW
        )
    assert results[5].score < 0.3 and results[5].n_windows == 278


def test_edge_case_texts_score_low_regardless_of_adjacent_rows(spark, model):
    baseline = collect_by_doc_id(
        toxicity.score(create_documents_df(spark, EDGE_CASE_TEXTS, parts=8), model)
    )
    mixed_texts = [
        text
        for edge_case in EDGE_CASE_TEXTS
        for text in (edge_case, "grumpher grumpho")
    ]
    mixed_results = collect_by_doc_id(
        toxicity.score(create_documents_df(spark, mixed_texts, parts=1), model)
    )
    for doc_id, row in baseline.items():
        assert row.score < 0.3 and row.score == pytest.approx(
            mixed_results[2 * doc_id].score, abs=1e-5
        )


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([0, 0], 0.25), ([1], 2 / 3)])
def test_scores_are_constant_when_training_data_lacks_a_class(spark, labels, expected):
    constant_model = toxicity.fit(
        pa.array(["word"] * len(labels), pa.string()), np.array(labels, int)
    )
    assert [
        row.score
        for row in toxicity.score(
            create_documents_df(spark, ["word", None]), constant_model
        ).collect()
    ] == pytest.approx([expected] * 2)
