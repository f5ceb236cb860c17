"""Vectorized byte-pair encoding: tokenize greedily, verify, and fall back to exact merging where that fails.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own
concatenated text. A cheap candidate encoding can therefore be verified by checking adjacent pairs alone.

Token ids are assigned in creation order: first the alphabet symbols, then one per merge. A lower id therefore
means an earlier merge. A batch of words is stored as one flat array with a parallel array of word indices.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

NO_TOKEN = np.iinfo(np.int32).max

# All words advance in lockstep, one array operation per step. Longer words are greedily tokenized in chunks of this
# many symbols, and fall back to heap-based merging one word at a time.
LOCKSTEP_SYMBOLS = 64


class Merges:
    """BPE merge table built from ``pairs`` in merge order. Both tokens of a pair must be defined before it."""

    def __init__(self, alphabet_size: int, pairs: Sequence[tuple[int, int]]):
        self.alphabet = alphabet_size
        self.size = alphabet_size + len(pairs)
        self.left, self.right = np.array(pairs, np.int64).reshape(-1, 2).T
        self._pairs = pd.Index(self.left * self.size + self.right)
        self._trie_edges, self._trie_tokens = self._trie(pairs)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets``; return the tokens and the word index of each token."""
        lengths = np.diff(offsets)
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        candidates, starts = self.propose(symbols, offsets)
        token_word_ids = word_ids[starts]

        pair_idx = np.flatnonzero(token_word_ids[:-1] == token_word_ids[1:])
        failed = np.zeros(len(lengths), bool)
        failed[
            token_word_ids[
                pair_idx[
                    ~self.compatible(candidates[pair_idx], candidates[pair_idx + 1])
                ]
            ]
        ] = True

        valid = ~failed[token_word_ids]
        retry = (failed & (lengths <= LOCKSTEP_SYMBOLS))[word_ids]
        parts = [
            (candidates[valid], token_word_ids[valid]),
            *self._merge_in_lockstep(symbols[retry], word_ids[retry]),
        ]
        for word_id in np.flatnonzero(failed & (lengths > LOCKSTEP_SYMBOLS)):
            tokens = self._merge_with_heap(
                symbols[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            parts.append((np.array(tokens), np.full(len(tokens), word_id)))
        tokens, token_word_ids = map(np.concatenate, zip(*parts))
        sort_order = np.argsort(token_word_ids, kind="stable")
        return tokens[sort_order], token_word_ids[sort_order]

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match; return the tokens and their start offsets."""
        positions = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
        starts = np.flatnonzero(positions % LOCKSTEP_SYMBOLS == 0)
        ends = np.append(starts, len(symbols))[1:]
        token_at = np.full(len(symbols), NO_TOKEN)
        while starts.size:
            token_at[starts], match_ends = self._longest_matches(symbols, starts, ends)
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        starts = np.flatnonzero(token_at != NO_TOKEN)
        return token_at[starts], starts

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the concatenated text of each token pair encodes to exactly that pair.

        Merges on both sides of the token boundary are undone, latest first. The pair is incompatible if, at any
        step, the two tokens at the boundary would have been merged before the merge that was just undone.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        rank_limit = np.full(len(left), NO_TOKEN)
        while active.size:
            crosses_boundary = self._merged(left, right) < rank_limit
            is_compatible[active[crosses_boundary]] = False
            remaining = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= self.alphabet)
            )
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
            on_left = left > right
            merge = np.maximum(left, right) - self.alphabet
            # Equal-rank merges apply left to right, so a boundary merge also wins a tie with a merge on its right.
            rank_limit = np.where(on_left, left, right + 1)
            left = np.where(on_left, self.right[merge], left)
            right = np.where(on_left, right, self.left[merge])
        return is_compatible

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self.size + right)
        return np.where(ranks < 0, NO_TOKEN, ranks + self.alphabet)

    def _longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens, match_ends = symbols[starts], starts + 1
        active = np.flatnonzero(match_ends < ends)
        nodes, pos = tokens[active], match_ends[active]
        while active.size:
            edges = self._trie_edges.get_indexer(nodes * self.alphabet + symbols[pos])
            edge_tokens = self._trie_tokens[edges]
            pos = pos + 1
            matched = np.flatnonzero(edge_tokens != NO_TOKEN)
            tokens[active[matched]], match_ends[active[matched]] = (
                edge_tokens[matched],
                pos[matched],
            )
            remaining = np.flatnonzero((edges >= 0) & (pos < ends[active]))
            active = active[remaining]
            nodes = edges[remaining] + self.alphabet
            pos = pos[remaining]
        return tokens, match_ends

    def _merge_in_lockstep(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Repeatedly apply each word's lowest-rank merge. Return ``(tokens, word_ids)`` batches in completion order."""
        finished = []
        pair_tokens = np.full(len(tokens), NO_TOKEN)
        stale = np.arange(len(tokens))
        while tokens.size:
            stale = stale[(stale >= 0) & (stale < len(tokens) - 1)]
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            pair_tokens[stale] = self._merged(tokens[stale], tokens[stale + 1])

            starts = np.flatnonzero(np.append(True, word_ids[1:] != word_ids[:-1]))
            best_merges = np.minimum.reduceat(
                pair_tokens << 32 | np.arange(len(tokens)), starts
            )
            can_merge = best_merges >> 32 != NO_TOKEN
            pos = best_merges[can_merge] & 0xFFFFFFFF
            active = np.repeat(can_merge, np.diff(starts, append=len(tokens)))
            finished.append((tokens[~active], word_ids[~active]))

            tokens[pos], pair_tokens[pos], active[pos + 1] = (
                pair_tokens[pos],
                NO_TOKEN,
                False,
            )
            pos = np.cumsum(active)[pos] - 1
            active = np.flatnonzero(active)
            tokens = tokens[active]
            word_ids = word_ids[active]
            pair_tokens = pair_tokens[active]
            stale = np.concatenate([pos - 1, pos])
        return finished

    def _merge_with_heap(self, tokens: list[int]) -> list[int]:
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_pair(pos: int) -> None:
            if (
                pos >= 0
                and next_pos[pos] < end
                and (pair := (tokens[pos], tokens[next_pos[pos]]))
                in self._token_of_pair
            ):
                heapq.heappush(heap, (self._token_of_pair[pair], pos, pair))

        for pos in range(end):
            push_pair(pos)
        while heap:
            token, pos, pair = heapq.heappop(heap)
            if (right_pos := next_pos[pos]) < end and (
                tokens[pos],
                tokens[right_pos],
            ) == pair:
                tokens[pos], tokens[right_pos] = token, NO_TOKEN
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [token for token in tokens if token != NO_TOKEN]

    @cached_property
    def _token_of_pair(self) -> dict[tuple[int, int], int]:
        return dict(
            zip(
                zip(self.left.tolist(), self.right.tolist()),
                range(self.alphabet, self.size),
            )
        )

    def _trie(self, pairs: Sequence[tuple[int, int]]) -> tuple[pd.Index, np.ndarray]:
        """Build a trie; return its edges and the token each edge leads to, plus a final sentinel for missing edges.

        A token whose own text encodes differently never occurs in any encoding, so it is excluded.
        """
        token_symbols = [(symbol,) for symbol in range(self.alphabet)]
        for left, right in pairs:
            token_symbols.append(token_symbols[left] + token_symbols[right])
        source_ids = np.repeat(np.arange(self.size), list(map(len, token_symbols)))
        encodings = self._merge_in_lockstep(np.concatenate(token_symbols), source_ids)
        reachable = np.concatenate(
            [tokens[tokens == word_ids] for tokens, word_ids in encodings]
        )

        edges, token_by_edge = {}, {}
        for token in reachable[reachable >= self.alphabet].tolist():
            node, *rest = token_symbols[token]
            for symbol in rest:
                node = self.alphabet + edges.setdefault(
                    node * self.alphabet + symbol, len(edges)
                )
            token_by_edge[node - self.alphabet] = token
        tokens = np.array(
            [token_by_edge.get(edge, NO_TOKEN) for edge in range(len(edges) + 1)]
        )
        return pd.Index(list(edges), np.int64), tokens
