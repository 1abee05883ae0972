"""Vectorised byte-pair encoding (BPE) using greedy longest-match tokenization followed by verification.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023; van Antwerpen and Neubeck, 2024). All words are therefore tokenized greedily and all
adjacent pairs are checked in bulk. Only words with an invalid pair fall back to applying the merges one at a time.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from tallycast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """A BPE vocabulary that maps byte strings to token ids, with its merges in rank order.

    Raises ValueError unless every byte is a token and every other token results from one merge of earlier tokens.
    """

    def __init__(
        self, vocabulary: dict[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        self._size = max(vocabulary.values()) + 1
        defined_tokens = {bytes([byte]) for byte in range(256)}
        if not defined_tokens <= vocabulary.keys():
            raise ValueError("every byte must be a token")
        self._byte_ids = [vocabulary[bytes([byte])] for byte in range(256)]
        self._rank_of: dict[int, int] = {}
        self._results: list[int] = []
        for left, right in merges:
            if (
                left not in defined_tokens
                or right not in defined_tokens
                or left + right in defined_tokens
            ):
                raise ValueError(f"the merge of {left!r} and {right!r} is out of order")
            defined_tokens.add(left + right)
            self._rank_of[vocabulary[left] * self._size + vocabulary[right]] = len(
                self._results
            )
            self._results.append(vocabulary[left + right])

        pair_keys = np.fromiter(self._rank_of, np.int64)
        merged_ids = np.array(self._results, np.int64)
        self._pairs = pd.Index(pair_keys)
        self._born, self._left, self._right = np.full((3, self._size), -1)
        self._born[merged_ids] = np.arange(len(merged_ids))
        self._left[merged_ids], self._right[merged_ids] = np.divmod(
            pair_keys, self._size
        )
        reachable = self._reachable(merged_ids)
        self._build_trie(
            {
                token: token_id
                for token, token_id in vocabulary.items()
                if token_id in reachable
            }
        )

    def _reachable(self, merged_ids: np.ndarray) -> set[int]:
        """Return the ids of tokens that are the encoding of their own bytes. No other token can appear in the output."""
        left = self._left[merged_ids]
        right = self._right[merged_ids]
        reachable = set(self._byte_ids)
        is_compatible = self.compatible(left, right, self._born[merged_ids])
        for token_id, left_id, right_id in zip(
            *(column[is_compatible].tolist() for column in (merged_ids, left, right))
        ):
            if left_id in reachable and right_id in reachable:
                reachable.add(token_id)
        return reachable

    def _build_trie(self, tokens: dict[bytes, int]) -> None:
        """Build the token trie. Edge ``n`` is keyed by parent and byte, leads to node ``n + 1`` and may end a token."""
        nodes = {b"": 0}
        for token in tokens:
            for length in range(1, len(token) + 1):
                nodes.setdefault(token[:length], len(nodes))
        prefixes = list(nodes)[1:]
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._completed = np.array([tokens.get(prefix, -1) for prefix in prefixes])

    def propose(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the words delimited by ``word_offsets`` by greedy longest match. Return tokens and their offsets."""
        word_ends = np.repeat(word_offsets[1:], np.diff(word_offsets))
        longest_matches, match_ends = np.zeros((2, len(data)), np.int64)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(positions):
            edges = self._edges.get_indexer(nodes * 256 + data[positions + depth])
            depth += 1
            is_match = (edges >= 0) & (self._completed[edges] >= 0)
            longest_matches[positions[is_match]] = self._completed[edges[is_match]]
            match_ends[positions[is_match]] = positions[is_match] + depth
            can_extend = (edges >= 0) & (positions + depth < word_ends[positions])
            positions = positions[can_extend]
            nodes = edges[can_extend] + 1

        is_token_start = np.zeros(len(data), bool)
        positions = word_offsets[:-1][np.diff(word_offsets) > 0]
        while len(positions):
            is_token_start[positions] = True
            positions = match_ends[positions][
                match_ends[positions] < word_ends[positions]
            ]
        return (
            longest_matches[is_token_start],
            lengths_to_offsets(is_token_start)[word_offsets],
        )

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check for each token pair that no merge ranked below ``rank_limit`` crosses the boundary between the two.

        The merges that produced the two tokens are undone in reverse order. At no step may the tokens on either side of
        the boundary have a merge that ranks ahead of the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            ranks = self._pairs.get_indexer(left * self._size + right)
            crosses_boundary = (ranks >= 0) & (ranks < rank_limit)
            is_compatible[pending[crosses_boundary]] = False
            undecided = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pending = pending[undecided]
            left = left[undecided]
            right = right[undecided]
            undo_left = self._born[left] > self._born[right]
            rank_limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge(self, word: bytes) -> list[int]:
        """Apply the merges to one word by rank, leftmost first. A heap keeps this fast for words of any length."""
        tokens = [self._byte_ids[byte] for byte in word]
        num_bytes = len(tokens)
        vocab_size = self._size
        get_rank = self._rank_of.get
        prev_pos = list(range(-1, num_bytes))
        next_pos = list(range(1, num_bytes + 1))
        ranks = [
            get_rank(left * vocab_size + right)
            for left, right in zip(tokens, tokens[1:])
        ] + [None]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos], ranks[removed_pos], ranks[pos] = (
                self._results[rank],
                -1,
                None,
                None,
            )
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[removed_pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < num_bytes:
                    ranks[left] = rank = get_rank(
                        tokens[left] * vocab_size + tokens[next_pos[left]]
                    )
                    if rank is not None:
                        heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token >= 0]

    def encode(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact BPE tokens of the words delimited by ``word_offsets``, and their offsets."""
        candidates, offsets = self.propose(data, word_offsets)
        starts = offsets[:-1].copy()
        lengths = np.diff(offsets)
        word_indices = lengths_to_segment_ids(lengths)
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        fallback_words = np.unique(
            word_indices[
                pair_starts[
                    ~self.compatible(
                        candidates[pair_starts], candidates[pair_starts + 1]
                    )
                ]
            ]
        )

        raw_bytes = data.tobytes()
        spans = zip(
            word_offsets[fallback_words].tolist(),
            word_offsets[fallback_words + 1].tolist(),
        )
        merged = [self.merge(raw_bytes[start:stop]) for start, stop in spans]
        lengths[fallback_words] = [len(tokens) for tokens in merged]
        starts[fallback_words] = (
            len(candidates) + lengths_to_offsets(lengths[fallback_words])[:-1]
        )
        token_buffer = np.concatenate(
            [
                candidates,
                np.array([token for tokens in merged for token in tokens], np.int64),
            ]
        )
        return token_buffer[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
