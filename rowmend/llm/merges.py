"""Byte-pair encoding (BPE) using speculative tokenisation and verification.

A token sequence matches the output of rank-ordered BPE if and only if each token's bytes encode to that
token, and no merge across a token boundary would be applied before the merges that produce the two tokens.
The encoder therefore runs a vectorised greedy longest match over all words, validates all adjacent pairs at
once, and falls back to step-by-step merging only for words with an incompatible pair.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from rowmend.llm.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_offsets,
)

NO_TOKEN = -1
_LONG_WORD_SYMBOLS = 64


class MergeTable:
    """BPE ``rules`` as ``(left, right, merged)`` token ids in rank order. *Symbols* are tokens that no rule produces."""

    def __init__(self, rules: np.ndarray, vocabulary_size: int):
        self._size = vocabulary_size
        left, right, merged = rules.astype(np.int64).T
        ranks = np.arange(len(rules))
        self._pairs = pd.Index(left * vocabulary_size + right)
        self._rank_of_pair = dict(zip(self._pairs.tolist(), ranks.tolist()))
        self._merged = merged
        self._made_at, self._left, self._right = np.full((3, vocabulary_size), -1)
        self._made_at[merged], self._left[merged], self._right[merged] = (
            ranks,
            left,
            right,
        )
        if np.any(
            (self._made_at[merged] != ranks)
            | (self._made_at[left] >= ranks)
            | (self._made_at[right] >= ranks)
        ):
            raise ValueError(
                "each token must be made by one merge, of tokens that were made before it"
            )
        self._build_trie(rules[self.are_compatible(left, right, before=ranks)])

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets`` into token ids and token offsets. Words must be non-empty."""
        tokens = self.longest_matches(symbols, offsets)
        word_indices = list_parent_indices(offsets)
        positions = np.flatnonzero(tokens != NO_TOKEN)
        is_same_word = word_indices[positions[:-1]] == word_indices[positions[1:]]
        left = positions[:-1][is_same_word]
        right = positions[1:][is_same_word]
        fallback_words = np.unique(
            word_indices[left[~self.are_compatible(tokens[left], tokens[right])]]
        )

        sizes = np.diff(offsets)[fallback_words]
        fallback_positions = concat_ranges(offsets[fallback_words], sizes)
        tokens[fallback_positions] = self.merge_exactly(
            symbols[fallback_positions], sizes_to_offsets(sizes)
        )
        return (
            tokens[tokens != NO_TOKEN].astype(np.int32),
            sizes_to_offsets(tokens != NO_TOKEN)[offsets],
        )

    def longest_matches(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenise by greedy longest match, storing each token at the position of its first symbol."""
        ends = offsets[1:][list_parent_indices(offsets)]
        tokens = symbols.astype(np.int64)
        lengths = np.ones(len(symbols), np.int64)
        starts = np.arange(len(symbols))
        nodes = tokens.copy()
        depth = 1
        while len(starts):
            in_bounds = starts + depth < ends[starts]
            starts = starts[in_bounds]
            edges = self._edges.get_indexer(
                nodes[in_bounds] * self._size + symbols[starts + depth]
            )
            starts = starts[edges >= 0]
            edges = edges[edges >= 0]
            depth = depth + 1
            nodes = edges + self._size
            matches = self._token_at_edge[edges]
            tokens[starts[matches >= 0]], lengths[starts[matches >= 0]] = (
                matches[matches >= 0],
                depth,
            )

        is_token_start = np.zeros(len(symbols), bool)
        positions = offsets[:-1]
        while len(positions):
            is_token_start[positions] = True
            next_positions = positions + lengths[positions]
            positions = next_positions[next_positions < ends[positions]]
        return np.where(is_token_start, tokens, NO_TOKEN)

    def are_compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the pairs whose boundary no merge would cross, counting only ranks below ``before`` if set.

        Merges are undone on both sides of the boundary, most recent first. For equal ranks, BPE merges leftmost first.
        """
        compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = np.full(len(left), len(self._merged)) if before is None else before
        while len(pair_indices):
            rank = self._pairs.get_indexer(left * self._size + right)
            crosses_boundary = (rank >= 0) & (rank < rank_limit)
            compatible[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._made_at[left], self._made_at[right]) >= 0
            )
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
            left_merged_later = self._made_at[left] > self._made_at[right]
            rank_limit = np.where(
                left_merged_later, self._made_at[left], self._made_at[right] + 1
            )
            left = np.where(left_merged_later, self._right[left], left)
            right = np.where(left_merged_later, right, self._left[right])
        return compatible

    def merge_exactly(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges in rank order, storing each token at the position of its first symbol.

        Each iteration applies the lowest-rank merge in every word. Words with no merges left leave the active set.
        """
        tokens = symbols.astype(np.int64)
        word_indices = list_parent_indices(offsets)
        is_long = np.diff(offsets) > _LONG_WORD_SYMBOLS
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            tokens[start:end] = self._merge_long_word(symbols[start:end].tolist())
        positions = np.flatnonzero(~is_long[word_indices])
        no_rank = len(self._merged)
        while len(positions):
            active = tokens[positions]
            word_offsets = run_offsets(word_indices[positions])
            ranks = self._pairs.get_indexer(active * self._size + np.roll(active, -1))
            ranks[ranks < 0] = ranks[word_offsets[1:] - 1] = no_rank
            min_ranks, leftmost = np.divmod(
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(active)), word_offsets[:-1]
                ),
                2**32,
            )
            has_merge = min_ranks < no_rank
            tokens[positions[leftmost[has_merge]]] = self._merged[min_ranks[has_merge]]
            tokens[positions[leftmost[has_merge] + 1]] = NO_TOKEN
            positions = positions[
                np.repeat(has_merge, np.diff(word_offsets))
                & (tokens[positions] != NO_TOKEN)
            ]
        return tokens

    def _merge_long_word(self, symbols: Sequence[int]) -> list[int]:
        """Merge one word in near-linear time using a heap and a linked list. One pass per merge would be quadratic."""
        get_rank = self._rank_of_pair.get
        vocabulary_size = self._size
        end = len(symbols)
        tokens = list(symbols)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        ranks = [
            get_rank(left * vocabulary_size + right) for left, right in pairwise(tokens)
        ] + [None]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = int(self._merged[rank]), NO_TOKEN
            ranks[pos] = ranks[removed_pos] = None
            next_pos[pos] = successor = next_pos[removed_pos]
            prev_pos[successor] = pos
            for left, right in ((prev_pos[pos], pos), (pos, successor)):
                if left >= 0 and right < end:
                    ranks[left] = rank = get_rank(
                        tokens[left] * vocabulary_size + tokens[right]
                    )
                    if rank is not None:
                        heapq.heappush(heap, (rank, left))
        return tokens

    def _build_trie(self, valid_rules: np.ndarray) -> None:
        """Build a trie of the tokens whose symbols encode to the token itself. Each symbol and edge target is a node."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._made_at < 0).tolist()
        }
        token_to_node = {symbol: symbol for symbol in token_symbols}
        edges: dict[int, int] = {}
        for left, right, merged in valid_rules.tolist():
            if left in token_symbols and right in token_symbols:
                node = token_to_node[left]
                for symbol in token_symbols[right]:
                    node = edges.setdefault(
                        node * self._size + symbol, self._size + len(edges)
                    )
                token_symbols[merged], token_to_node[merged] = (
                    token_symbols[left] + token_symbols[right],
                    node,
                )
        self._edges = pd.Index(list(edges), dtype=np.int64)
        node_to_token = np.full(self._size + len(edges), -1)
        node_to_token[list(token_to_node.values())] = list(token_to_node)
        self._token_at_edge = node_to_token[self._size :]
