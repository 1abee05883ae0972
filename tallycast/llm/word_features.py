"""Word and character features for text classification, with initial estimates of which predict the positive class."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallycast.llm.arrays import get_string_buffers, lengths_to_segment_ids, mix64
from tallycast.llm.words import Words

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…"
_CHAR_NGRAM_SIZES = range(3, 6)
_PREFIX_LENGTHS = range(6, 11)

# Pseudo-count of negative occurrences added to every feature, so that rare features don't score highly by chance.
_PRIOR_OCCURRENCES = 4.0
_CUE_ITERATIONS = 150


def extract_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words with leading and trailing punctuation stripped."""
    words = Words.of(texts, lower=True)
    normalised = pc.utf8_lower(
        pc.utf8_trim(words.dictionary, _PUNCTUATION)
    ).dictionary_encode()
    return Words(
        normalised.dictionary, normalised.indices.to_numpy()[words.codes], words.offsets
    )


def extract_features(dictionary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of features as indices into ``dictionary`` and 64-bit hash keys.

    A word's features are the whole word, its n-grams of 3 to 5 bytes and its longer prefixes, with a space marking
    each end. The character n-grams let a model recognise unseen inflections and compounds.
    """
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(" ", dictionary, " ", "")
    )
    word_ids = lengths_to_segment_ids(np.diff(offsets))
    byte_values = data.astype(np.uint64)
    positions = np.arange(len(data)) - offsets[word_ids]
    remaining = np.diff(offsets)[word_ids] - positions
    yield word_ids[offsets[:-1]], np.add.reduceat(
        mix64(positions << 8 | data), offsets[:-1]
    )

    keys = np.ones(len(data), np.uint64)
    for width in range(1, _PREFIX_LENGTHS.stop):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + np.roll(byte_values, 1 - width)
        if width in _CHAR_NGRAM_SIZES:
            yield word_ids[remaining >= width], keys[remaining >= width]
        elif width in _PREFIX_LENGTHS:
            starts = offsets[:-1][np.diff(offsets) >= width]
            yield word_ids[starts], keys[starts]


def score_features(words: Words, labels: np.ndarray) -> pd.DataFrame:
    """Return the ``occurrences`` and cue ``strength`` of each feature found in positive texts, indexed by key.

    Labels apply to whole texts, and most words in a positive text are benign. This therefore uses expectation
    maximisation to fit a noisy-OR model, in which a text is negative with probability exp(-sum of its feature
    strengths). Features that merely co-occur with a real cue are explained away, and their strengths decay.
    """
    text_word_pairs = np.unique(words.owners.astype(np.int64) << 32 | words.codes)
    text_ids = text_word_pairs >> 32
    codes = text_word_pairs & 0xFFFFFFFF
    vocab_size = len(words.dictionary)
    doc_freq = np.bincount(codes, minlength=vocab_size)
    text_ids, codes = text_ids[labels[text_ids] == 1], codes[labels[text_ids] == 1]

    candidates, codes = np.unique(codes, return_inverse=True)
    candidate_ids, keys = map(
        np.concatenate, zip(*extract_features(words.dictionary.take(candidates)))
    )
    feature_ids, keys = pd.factorize(keys)
    keys, occurrences = pd.Index(keys), np.zeros(len(keys))
    for word_ids, batch_keys in extract_features(words.dictionary):
        occurrences += np.bincount(
            keys.get_indexer(batch_keys) + 1, doc_freq[word_ids], len(keys) + 1
        )[1:]

    strength = np.full(len(keys), 1e-3)
    for _ in range(_CUE_ITERATIONS):
        text_scores = np.bincount(
            text_ids,
            np.bincount(candidate_ids, strength[feature_ids], len(candidates))[codes],
        )
        weights = np.bincount(
            codes, -1 / np.expm1(-1e-3 - text_scores)[text_ids], len(candidates)
        )
        strength *= np.bincount(feature_ids, weights[candidate_ids], len(keys)) / (
            occurrences + _PRIOR_OCCURRENCES
        )
        is_active = strength[feature_ids] > 1e-9
        candidate_ids = candidate_ids[is_active]
        feature_ids = feature_ids[is_active]
    return pd.DataFrame({"occurrences": occurrences, "strength": strength}, keys)
