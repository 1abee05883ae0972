"""Document toxicity scoring with a bidirectional GRU over word and character features.

A word's input is the sum of learned embeddings for the word itself and for each of its character n-grams. The network
applies attention pooling to overlapping windows that cover the whole text, and a document's score is its maximum
window score. Training runs in NumPy on a bounded sample. Scoring is one pass over the corpus without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm import gru
from tallycast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tallycast.llm.sampling import bounded_sample
from tallycast.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    rebatch_by_text_size,
    select_texts,
)
from tallycast.llm.word_features import (
    extract_normalised_words,
    extract_features,
    score_features,
)
from tallycast.llm.words import Words

# Measured in words. A window is long enough to distinguish one ambiguous word from several.
WINDOW = 96
STRIDE = 72

_INPUT_SIZE, _HIDDEN_SIZE = 8, 12
_CUES = 4096
_CUE_GAIN = 2.0
_COMMON_FEATURES = 256
_EPOCHS = 4
_STEPS_PER_EPOCH = 80
_TEXTS_PER_STEP = 48
_WINDOW_BATCH_SIZE = 1000

# Scale of the Gaussian noise added to training inputs, to avoid overfitting to weak signals from benign words.
_INPUT_NOISE = 0.05


@dataclass(frozen=True)
class Model:
    """A fixed-size, picklable model: the feature keys, their embeddings and the GRU weights."""

    keys: pd.Index
    vectors: np.ndarray
    network: gru.Weights


class Windows:
    """Sliding windows over texts. A text's last window is aligned to its end; a short text gets one padded window."""

    def __init__(self, words: Words, keys: pd.Index):
        counts = np.maximum(-((WINDOW - words.lengths) // STRIDE), 0) + 1
        self.offsets = lengths_to_offsets(counts)
        text_ids = lengths_to_segment_ids(counts)
        self.first_words = np.minimum(
            concat_ranges(0, counts) * STRIDE,
            np.maximum(words.lengths - WINDOW, 0)[text_ids],
        )
        positions = (words.offsets[text_ids] + self.first_words)[:, None] + np.arange(
            WINDOW
        )
        positions[positions >= words.offsets[1:][text_ids, None]] = -1
        self.codes = np.append(words.codes, np.int32(len(words.dictionary)))[positions]

        lookups = [
            (word_ids, keys.get_indexer(batch))
            for word_ids, batch in extract_features(words.dictionary)
        ]
        word_ids, feature_ids = (
            np.concatenate([pair[i][pair[1] >= 0] for pair in lookups]) for i in (0, 1)
        )
        self._rows = feature_ids[np.argsort(word_ids, kind="stable")]
        self._row_offsets = lengths_to_offsets(
            np.bincount(word_ids, minlength=len(words.dictionary) + 1)
        )

    def features_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``codes`` and the embedding row for each known feature of the given words."""
        counts = self._row_offsets[codes + 1] - self._row_offsets[codes]
        return (
            lengths_to_segment_ids(counts),
            self._rows[concat_ranges(self._row_offsets[codes], counts)],
        )

    def embed(self, model: Model, codes: np.ndarray) -> np.ndarray:
        """Compute the input embedding of each word in ``codes``."""
        word_indices, feature_ids = self.features_of(codes)
        sums = [
            np.bincount(word_indices, component[feature_ids], len(codes))
            for component in model.vectors.T
        ]
        return np.tanh(np.stack(sums, axis=1, dtype=np.float32))

    def worst(self, model: Model) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and logit of each text's highest-scoring window. Ties go to the earliest window."""
        inputs = self.embed(model, np.arange(len(self._row_offsets) - 1))
        batches = np.split(
            self.codes, range(_WINDOW_BATCH_SIZE, len(self.codes), _WINDOW_BATCH_SIZE)
        )
        logits = np.concatenate(
            [
                gru.compute_logits(
                    model.network, inputs.take(codes.T, 0).swapaxes(1, 2)
                )
                for codes in batches
            ]
        )
        top_windows = np.lexsort(
            (-logits, lengths_to_segment_ids(np.diff(self.offsets)))
        )[self.offsets[:-1]]
        return top_windows, logits[top_windows]


def _init_model(words: Words, labels: np.ndarray, rng: np.random.Generator) -> Model:
    """Initialise each embedding's first component from its cue strength, which is hard to learn from a small sample."""
    stats = score_features(words, labels)
    cues = stats[stats.strength > 1e-3].strength.nlargest(_CUES)
    common = stats.occurrences.nlargest(_COMMON_FEATURES)
    keys = cues.index.union(common.index)
    embeddings = np.zeros((len(keys), _INPUT_SIZE), np.float32)
    embeddings[:, 0] = _CUE_GAIN * stats.strength.loc[keys]
    return Model(keys, embeddings, gru.init_weights(rng, _INPUT_SIZE, _HIDDEN_SIZE))


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> Model:
    """Train on texts labelled 0 or 1, using backpropagation through time.

    This is multiple-instance learning: a toxic text has at least one toxic window, and a clean text has none. Each
    epoch samples from every text's highest-scoring window (initially ranked by cue strength) and from random windows
    of clean texts.
    """
    rng = np.random.default_rng(seed)
    words = extract_normalised_words(texts)
    model = _init_model(words, labels, rng)
    if len(set(labels)) < 2:
        model.network["output"][:] = 0
        model.network["bias"][:] = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        return model

    windows = Windows(words, model.keys)
    window_text_ids = lengths_to_segment_ids(np.diff(windows.offsets))
    window_labels = labels[window_text_ids]
    cue_scores = windows.embed(model, np.arange(len(words.dictionary) + 1))[:, 0][
        windows.codes
    ].sum(axis=1)
    top_windows = np.lexsort((-cue_scores, window_text_ids))[windows.offsets[:-1]]
    gru_optimiser = gru.Adam(model.network, 0.02)
    embedding_optimiser = gru.Adam({"vectors": model.vectors}, 0.0001)
    for epoch in range(_EPOCHS):
        if epoch:
            top_windows, _ = windows.worst(model)
        pools = (
            top_windows[labels == 1],
            top_windows[labels == 0],
            np.flatnonzero(window_labels == 0),
        )
        for _ in range(_STEPS_PER_EPOCH):
            batch = np.concatenate(
                [rng.choice(pool, _TEXTS_PER_STEP) for pool in pools]
            )
            codes = windows.codes[batch].T.ravel()
            inputs = windows.embed(model, codes)
            noisy_inputs = inputs + _INPUT_NOISE * rng.standard_normal(
                inputs.shape, np.float32
            )
            sequences = noisy_inputs.reshape(WINDOW, len(batch), -1).swapaxes(1, 2)
            gradients, d_sequences = gru.compute_gradients(
                model.network, sequences, window_labels[batch]
            )
            word_indices, feature_ids = windows.features_of(codes)
            d_sums = (
                d_sequences.swapaxes(1, 2).reshape(inputs.shape) * (1 - inputs**2)
            )[word_indices]
            gru_optimiser.step(gradients)
            embedding_optimiser.step(
                {
                    "vectors": np.stack(
                        [
                            np.bincount(feature_ids, grad, len(model.keys))
                            for grad in d_sums.T
                        ],
                        axis=1,
                    )
                }
            )
    return model


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 1500,
    max_bytes: int = 4 * 2**20,
    seed: int = 0,
) -> Model:
    """Fit a model to the documents whose ``toxic`` value in ``labels`` is 0 or 1, using only their text as input.

    For each class, the sample holds at most ``max_documents`` whole texts and ``max_bytes``. Null labels are ignored.
    If a class has no examples, the model predicts a constant score, which is 0.5 if both classes are empty.
    """
    labels_by_class = [labels.where(F.col("toxic") == label) for label in (0, 1)]
    sample = bounded_sample(docs, labels_by_class, max_documents, max_bytes).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), seed)


def _score_task(batches: Batches, model: Model) -> Batches:
    for batch in rebatch_by_text_size(batches, 2 * SLICE_BYTES):
        windows = Windows(extract_normalised_words(batch["text"]), model.keys)
        top_windows, logits = windows.worst(model)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": gru.sigmoid(logits.astype(np.float64)),
                "n_windows": np.diff(windows.offsets),
                "worst_window_start": windows.first_words[top_windows],
            }
        )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for every input row, including duplicates.

    ``n_windows`` is the number of windows scored, and ``worst_window_start`` is the word offset of the highest-scoring
    one. A null or empty text is scored as a single window of padding.
    """
    schema = "doc_id long, score double, n_windows long, worst_window_start long"
    return map_batches(select_texts(docs), _score_task, schema, model=model)
