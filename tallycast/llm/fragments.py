"""Batch tokenization that encodes each distinct text fragment only once.

A byte-level tokenizer pre-tokenizes text into words before applying merges, and no token spans two words. Some word
boundaries can be detected from a few adjacent bytes. The fragments between them repeat so often that only a few
percent need the tokenizer; the rest reuse cached token ids.
"""

import json
import os
import string
from collections.abc import Callable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallycast.llm.arrays import get_string_buffers, to_list_array

_MAX_CACHED_FRAGMENT_BYTES = 32
_FRAGMENT_BATCH_SIZE = 4096

_INK = 1
_BLANK = 2
_SPACE = 4
_LETTER = 8
_STOP = 16

_BYTES_BY_CHAR_CLASS = {
    # Bytes that start a non-whitespace character: visible ASCII, and UTF-8 lead bytes that no whitespace uses.
    _INK: bytes(
        [*range(ord("!"), ord("~") + 1), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    ),
    _BLANK: b" \t\n\r",
    _SPACE: b" ",
    _LETTER: string.ascii_letters.encode(),
    # All punctuation except "|", which follows letters inside special tokens.
    _STOP: string.punctuation.replace("|", "").encode(),
}
_CHAR_CLASS_TABLE = bytes(
    sum(flag for flag, members in _BYTES_BY_CHAR_CLASS.items() if byte in members)
    for byte in range(256)
)

# A fragment with one of these prefixes can be appended to any other without changing the tokens of either.
SAFE_STARTS = frozenset(bytes([ord(" "), byte]) for byte in _BYTES_BY_CHAR_CLASS[_INK])


def read_tokenizer_json(path: str | None = None) -> str:
    """The JSON of a byte-level BPE tokenizer, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Raises ValueError for tokenizers that can't be applied fragment by fragment.
    """
    raw_json = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text("utf-8")
    config = json.loads(raw_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if config["normalizer"] or not is_supported or config["model"].get("dropout"):
        raise ValueError(
            "the tokenizer must be byte-level, without a normalizer, a prefix space or dropout"
        )
    for token in config["added_tokens"]:
        is_exact_match = not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if not is_exact_match or len(
            _fragment_starts(np.frombuffer(token["content"].encode(), np.uint8), [])
        ):
            raise ValueError(
                f"the added token {token['content']!r} reaches beyond one fragment"
            )
    return raw_json


def _fragment_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find guaranteed word boundaries: before the last whitespace in a run, and between a letter and punctuation."""
    flags = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_offsets] = True
    is_last_whitespace = (
        (flags[:-1] & _BLANK > 0) & (flags[1:] & _INK > 0) & ~is_start[1:-1]
    )
    # U+00C0 to U+00FF are all letters, except the multiplication and division signs.
    is_letter = flags & _LETTER > 0
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] |= is_last_whitespace & (flags[:-1] & _SPACE == 0) | is_letter[
        :-1
    ] & (flags[1:] & _STOP > 0)
    return np.flatnonzero(is_start)


class FragmentEncoder:
    """Encodes texts with ``encode_fragments``, which returns the token ids and offsets for a list of fragments.

    Caches up to ``cache_size`` short fragments. Frequent fragments appear early, so eviction keeps the older half.
    """

    def __init__(
        self,
        encode_fragments: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        cache_size: int,
    ):
        self._encode_fragments = encode_fragments
        self._capacity = cache_size
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the int32 token ids of each text. The texts must not be null."""
        data, text_offsets = get_string_buffers(texts)
        starts = _fragment_starts(data, text_offsets)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        dict_encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ).dictionary_encode()
        packed_ids, byte_offsets = get_string_buffers(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(
            byte_offsets[np.searchsorted(starts, text_offsets)] // 4,
            packed_ids.view(np.int32),
        )

    def _look_up(self, distinct_fragments: pa.Array) -> pa.Array:
        fragments = distinct_fragments.to_numpy(zero_copy_only=False).tolist()
        encodings = list(map(self._known.get, fragments))
        cache_misses = [
            index for index, token_ids in enumerate(encodings) if token_ids is None
        ]
        for batch_start in range(0, len(cache_misses), _FRAGMENT_BATCH_SIZE):
            batch_indices = cache_misses[
                batch_start : batch_start + _FRAGMENT_BATCH_SIZE
            ]
            token_ids, offsets = self._encode_fragments(
                [fragments[index] for index in batch_indices]
            )
            packed_ids = token_ids.astype(np.int32).tobytes()
            byte_offsets = (4 * offsets).tolist()
            if len(self._known) + len(batch_indices) > self._capacity:
                self._known = dict(islice(self._known.items(), self._capacity // 2))
            for index, start, stop in zip(
                batch_indices, byte_offsets, byte_offsets[1:]
            ):
                encodings[index] = packed_ids[start:stop]
                if len(fragments[index]) <= _MAX_CACHED_FRAGMENT_BYTES:
                    self._known[fragments[index]] = encodings[index]
        return pa.array(encodings, pa.large_binary())
