"""BPE encoding in three stages: greedy tokenisation, validation, and exact merging as a fallback.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
encoding the pair's bytes yields the same two tokens. A cheap greedy result can therefore be validated without merging.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from factloom.llm.arrays import to_byte_buffer, get_segment_indices

_NO_TOKEN = -1
# Each vectorised step processes all words at once. Cap the chunk length so that one long word cannot stall the batch.
_STEP_BYTES = 128


class MergeRules:
    """BPE merge table. `vocab` maps token bytes to token ids; `merges` lists pairs of token bytes in rank order."""

    def __init__(self, vocab: dict[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        merge_ids = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left_ids, right_ids, merged_ids = np.array(merge_ids, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged_ids))
        self._size = max(vocab.values()) + 1
        self._byte_tokens = np.array([vocab[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(left_ids * self._size + right_ids)
        self._made = merged_ids.copy()
        self._never = len(merged_ids)

        self._birth = np.full(self._size, -1)
        self._left_part, self._right_part = np.arange(self._size), np.arange(self._size)
        (
            self._birth[merged_ids],
            self._left_part[merged_ids],
            self._right_part[merged_ids],
        ) = (ranks, left_ids, right_ids)
        if (self._birth[merged_ids] != ranks).any() or (
            np.maximum(self._birth[left_ids], self._birth[right_ids]) >= ranks
        ).any():
            raise ValueError(
                "Each token must be made by one merge, which comes after the merges of its parts"
            )

        reachable = set(self._byte_tokens.tolist())
        for (left, right, token), is_compatible in zip(
            merge_ids, self.compatible(left_ids, right_ids, ranks)
        ):
            if is_compatible and left in reachable and right in reachable:
                reachable.add(token)
        self._steps, self._token_at = _build_trie(
            {text: token for text, token in vocab.items() if token in reachable}
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token ids. Words must be non-empty."""
        data, offsets = to_byte_buffer(words)
        token_at_byte = self.propose(data, offsets)
        invalid_words = self.refute(token_at_byte, offsets)
        starts = offsets[invalid_words]
        ends = offsets[invalid_words + 1]
        is_short = ends - starts <= _STEP_BYTES
        self._merge_in_step(data, starts[is_short], ends[is_short], token_at_byte)
        for start, end in zip(starts[~is_short], ends[~is_short]):
            token_at_byte[start:end] = self._merge_by_queue(data[start:end])
        positions = np.flatnonzero(token_at_byte != _NO_TOKEN)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(positions, offsets), token_at_byte[positions]
        )

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenise by greedy longest match and return the candidate token starting at each byte, or `_NO_TOKEN`."""
        word_indices, chunk_indices = get_segment_indices(
            -(-np.diff(offsets) // _STEP_BYTES)
        )
        starts = offsets[word_indices] + chunk_indices * _STEP_BYTES
        ends = np.minimum(starts + _STEP_BYTES, offsets[word_indices + 1])
        token_at_byte = np.full(len(data), _NO_TOKEN, np.int32)
        while len(starts):
            token_at_byte[starts], match_ends = self._longest_matches(
                data, starts, ends
            )
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        return token_at_byte

    def refute(self, token_at_byte: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words whose candidate tokenisation contains an incompatible adjacent pair."""
        positions = np.flatnonzero(token_at_byte != _NO_TOKEN)
        tokens = token_at_byte[positions].astype(np.int64)
        word_indices = np.searchsorted(offsets, positions, side="right") - 1
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_compatible = self.compatible(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), self._never),
        )
        return np.unique(word_indices[pair_starts[~is_compatible]])

    def compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below `rank_limits`.

        Merges on both sides are undone in reverse rank order. The two subtokens now at the boundary conflict if their
        own merge would have been applied before the one just undone. For equal ranks, the left merge is applied first.
        """
        is_compatible = np.ones(len(left_ids), bool)
        pair_indices = np.arange(len(left_ids))
        while len(pair_indices):
            has_conflict = self._ranks(left_ids, right_ids) < rank_limits
            is_compatible[pair_indices[has_conflict]] = False
            is_pending = ~has_conflict & (
                np.maximum(self._birth[left_ids], self._birth[right_ids]) >= 0
            )
            pair_indices = pair_indices[is_pending]
            left_ids = left_ids[is_pending]
            right_ids = right_ids[is_pending]
            left_is_later = self._birth[left_ids] > self._birth[right_ids]
            rank_limits = np.where(
                left_is_later, self._birth[left_ids], self._birth[right_ids] + 1
            )
            left_ids = np.where(left_is_later, self._right_part[left_ids], left_ids)
            right_ids = np.where(left_is_later, right_ids, self._left_part[right_ids])
        return is_compatible

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left_ids * self._size + right_ids)
        return np.where(ranks < 0, self._never, ranks)

    def _longest_matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest matching token at each start and its end offset, using a vectorised trie traversal."""
        tokens = np.empty_like(starts)
        match_ends = np.empty_like(starts)
        active_indices = np.arange(len(starts))
        nodes = np.zeros_like(starts)
        cursors = starts
        while len(active_indices):
            nodes = self._steps.get_indexer(nodes * 256 + data[cursors]) + 1
            cursors = cursors + 1
            is_match = self._token_at[nodes] != _NO_TOKEN
            tokens[active_indices[is_match]], match_ends[active_indices[is_match]] = (
                self._token_at[nodes[is_match]],
                cursors[is_match],
            )
            is_active = (nodes > 0) & (cursors < ends[active_indices])
            active_indices = active_indices[is_active]
            nodes = nodes[is_active]
            cursors = cursors[is_active]
        return tokens, match_ends

    def _merge_in_step(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        token_at_byte: np.ndarray,
    ) -> None:
        """Run exact BPE on short words, updating `token_at_byte` in place.

        Each iteration applies the lowest-ranked merge in every word.
        """
        word_indices, positions = get_segment_indices(ends - starts)
        positions += starts[word_indices]
        token_at_byte[positions] = _NO_TOKEN
        tokens = self._byte_tokens[data[positions]]
        lengths = ends - starts
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        while len(lengths):
            last_indices = np.cumsum(lengths) - 1
            ranks[last_indices] = self._never
            best_pairs = (
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(ranks)), last_indices - lengths + 1
                )
                & 0xFFFFFFFF
            )
            can_merge = ranks[best_pairs] < self._never
            is_active = np.repeat(can_merge, lengths)
            best_pairs = best_pairs[can_merge]
            token_at_byte[positions[~is_active]] = tokens[~is_active]

            tokens[best_pairs], is_active[best_pairs + 1] = (
                self._made[ranks[best_pairs]],
                False,
            )
            ranks[best_pairs - 1] = self._ranks(
                tokens[best_pairs - 1], tokens[best_pairs]
            )
            ranks[best_pairs] = self._ranks(
                tokens[best_pairs], tokens.take(best_pairs + 2, mode="clip")
            )
            tokens = tokens[is_active]
            ranks = ranks[is_active]
            positions = positions[is_active]
            lengths = lengths[can_merge] - 1

    def _merge_by_queue(self, word: np.ndarray) -> list[int]:
        """Run exact BPE on one long word in O(n log n) and return the token starting at each byte, or `_NO_TOKEN`."""
        tokens = self._byte_tokens[word].tolist()
        end = len(word)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap: list[tuple[int, int]] = []

        def get_pair_key(pos: int) -> int:
            return (
                tokens[pos] * self._size + tokens[next_pos[pos]]
                if pos >= 0 and next_pos[pos] < end
                else -1
            )

        def push_candidate(pos: int) -> None:
            if (pair_key := get_pair_key(pos)) in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair_key), pos))

        for pos in range(end):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_key(pos) == self._pairs[rank]:
                tokens[pos], tokens[next_pos[pos]] = int(self._made[rank]), _NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens


def _build_trie(vocab: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Build a byte trie and return its transitions and the token id at each node.

    Transitions are keyed by `node * 256 + byte`. The transition at index n leads to node n + 1.
    """
    transitions: dict[int, int] = {}
    terminal_nodes = []
    for token_bytes in vocab:
        node = 0
        for byte in token_bytes:
            node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
        terminal_nodes.append(node)
    token_at_node = np.full(len(transitions) + 1, _NO_TOKEN, np.int32)
    token_at_node[terminal_nodes] = list(vocab.values())
    return pd.Index(np.array(list(transitions))), token_at_node
