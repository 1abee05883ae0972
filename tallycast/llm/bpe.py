"""Byte-level BPE encoding and decoding of documents, matching the output of the ``tokenizers`` library.

:class:`~tallycast.llm.merges.MergeTable` applies the merges. The library is used only to pre-tokenise fragments that
aren't plain Latin letters, which keeps Unicode letter classification consistent with it. No shuffle is required.
"""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tallycast.llm.arrays import get_string_buffers, lengths_to_offsets, segment_sums
from tallycast.llm.fragments import FragmentEncoder, read_tokenizer_json
from tallycast.llm.merges import MergeTable
from tallycast.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    spans,
    rebatch_by_text_size,
    select_texts,
)

_REMEMBERED_FRAGMENTS = 300_000

_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to code points from U+0100.
_PRINTABLE_BYTES = [
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
]
_CODEPOINT_TO_BYTE = {
    256 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


class BpeTokenizer:
    """A byte-level BPE tokenizer built from the output of :func:`~tallycast.llm.fragments.read_tokenizer_json`."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        if any(
            model.get(option)
            for option in (
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ):
            raise ValueError(
                "the tokenizer must be plain BPE, without word affixes or skipped merges"
            )
        vocabulary = {
            _token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.table = MergeTable(
            vocabulary,
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in merges],
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)

        id_to_bytes = {token_id: token for token, token_id in vocabulary.items()}
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in self._added.items()
        }
        decode_table = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._spellings = pa.array(decode_table, pa.large_binary())

    def encoder(self) -> FragmentEncoder:
        """Create a text encoder with its own fragment cache. Added tokens found in the text map to their ids."""
        return FragmentEncoder(self._encode_fragments, _REMEMBERED_FRAGMENTS)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to strings, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        data, offsets = get_string_buffers(
            self._spellings.take(
                np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
            )
        )
        raw, offsets = (
            data.tobytes(),
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ].tolist(),
        )
        return pa.array(
            [
                raw[start:stop].decode(errors="replace")
                for start, stop in pairwise(offsets)
            ],
            pa.string(),
        )

    def _words_of(self, fragment: str) -> list[str]:
        if _SINGLE_WORD_PATTERN.fullmatch(fragment) and not self._added_pattern.search(
            fragment
        ):
            return [fragment]
        words = []
        for piece in self._added_pattern.split(fragment):
            if piece in self._added:
                words.append(piece)
            else:
                words += [
                    piece[start:stop]
                    for _, (start, stop) in self._splitter.pre_tokenize_str(piece)
                ]
        return words

    def _encode_fragments(
        self, fragments: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        word_lists = [
            self._words_of(fragment.decode(errors="replace")) for fragment in fragments
        ]
        words = [word for word_list in word_lists for word in word_list]
        added_ids = np.array([self._added.get(word, -1) for word in words], np.int64)
        regular_words = pa.array(
            ["" if word in self._added else word for word in words], pa.large_string()
        )
        ids, offsets = self.table.encode(*get_string_buffers(regular_words))
        ids = np.insert(ids, offsets[:-1][added_ids >= 0], added_ids[added_ids >= 0])
        return ids, lengths_to_offsets(
            segment_sums(
                np.diff(offsets) + (added_ids >= 0),
                lengths_to_offsets(list(map(len, word_lists))),
            )
        )


def _encode_task(batches: Batches, definition, decode_again: bool) -> Batches:
    tokenizer = BpeTokenizer(definition.value)
    encoder = tokenizer.encoder()
    for batch in rebatch_by_text_size(batches, 2 * SLICE_BYTES):
        columns = {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
        yield pa.record_batch(
            columns
            | ({"decoded": tokenizer.decode(columns["ids"])} if decode_again else {})
        )


def _decode_task(batches: Batches, definition) -> Batches:
    tokenizer = BpeTokenizer(definition.value)
    for batch in batches:
        for span in spans(
            pc.list_value_length(batch["ids"]).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][span],
                    "text": tokenizer.decode(batch["ids"][span]),
                }
            )


def encode(
    docs: DataFrame, tokenizer_file: str | None = None, decode_again: bool = False
) -> DataFrame:
    """Tokenise documents, returning ``doc_id`` and token ``ids`` for every input row, including duplicates.

    No special tokens, padding or truncation are applied, so null and empty texts have no ids. With ``decode_again``,
    the same task also decodes the ids into a ``decoded`` column, which can be used to verify a lossless round trip.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_file)
    )
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return map_batches(
        select_texts(docs),
        _encode_task,
        schema,
        definition=definition,
        decode_again=decode_again,
    )


def decode(encoded_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text`` with special tokens preserved.

    A null list decodes to an empty string. Null and unknown ids are skipped.
    """
    definition = encoded_df.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_file)
    )
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_batches(
        ids_df, _decode_task, "doc_id long, text string", definition=definition
    )
