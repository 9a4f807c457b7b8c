"""Vectorized fuzzy matching of words against a lexicon, by intersecting Levenshtein automata with a trie.

A word's automaton has a state for each combination of characters consumed and edits made, stored as one bit vector
per edit count (Wu and Manber, 1992). Many automata traverse the trie together from its root, so an edit may occur at
any position. A branch is pruned as soon as the automaton has no active state or no term in it has a compatible length.

Nothing can be pruned near the root, so words that cannot match are filtered out first. If a word is within k edits of
a term, their first 6 + k characters, padded if necessary, share a subsequence of length six, called a signature.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    code_points,
    sequence_indices,
    chunk_slices,
    concat_ranges,
)

MAX_EDITS = 2

# A bit vector needs one bit per character of the word, plus one for the start state.
MAX_TERM_LENGTH = 63 - MAX_EDITS

_WORDS_PER_CHUNK = 1024

# Process each trie level's transitions in chunks that fit in the CPU cache.
_STEPS_PER_CHUNK = 2**14

# Signature hash collisions cost time but do not affect results.
_SIGNATURE_LETTERS, _SIGNATURE_BITS = 6, 23


class LexiconTrie:
    """A trie of distinct `terms`, each with a maximum distance in `edit_limits`. Nodes are numbered breadth-first."""

    def __init__(self, terms: Sequence[str], edit_limits: Sequence[int]):
        if not all(
            0 < len(term) <= MAX_TERM_LENGTH and 0 <= limit <= MAX_EDITS
            for term, limit in zip(terms, edit_limits)
        ):
            raise ValueError(
                f"A term has 1 to {MAX_TERM_LENGTH} characters and allows up to {MAX_EDITS} edits"
            )
        prefixes = sorted(
            {term[:end] for term in terms for end in range(1, len(term) + 1)},
            key=lambda p: (len(p), p),
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(["", *prefixes])}
        alphabet = sorted({ord(prefix[-1]) for prefix in prefixes})
        self._symbol_of = np.zeros(max(alphabet, default=0) + 2, np.int64)
        self._symbol_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._symbol = self._symbol_of[[0, *(ord(prefix[-1]) for prefix in prefixes)]]
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes], np.int64
        )
        self._children = np.bincount(parents, minlength=len(node_by_prefix))
        self._first_child = lengths_to_offsets(self._children) + 1
        self._symbols = len(alphabet) + 1

        self._edits = np.array(edit_limits, np.int64)
        self._term = np.full(len(node_by_prefix), -1)
        self._slack = np.zeros(len(node_by_prefix), np.int64)
        # Per-node bitmask of the word lengths that could match a term in the node's subtree.
        self._fitting = np.zeros(len(node_by_prefix), np.uint64)
        for term_idx, (term, limit) in enumerate(zip(terms, edit_limits)):
            path = np.array(
                [node_by_prefix[term[:end]] for end in range(len(term) + 1)]
            )
            self._term[path[-1]] = term_idx
            self._slack[path] = np.maximum(self._slack[path], limit)
            self._fitting[path] |= np.uint64(
                (2 << len(term) + limit) - (1 << max(len(term) - limit, 0))
            )

        self._edits_by_signature = np.full(1 << _SIGNATURE_BITS, -1, np.int8)
        for skipped, hashes in _signatures(pa.array(terms, pa.string())):
            allowed = self._edits >= skipped
            np.maximum.at(
                self._edits_by_signature,
                hashes[allowed],
                self._edits[allowed].astype(np.int8),
            )

    def search(self, words: pa.Array) -> np.ndarray:
        """Return an array with one column per match and three rows: word index, term index and edit distance."""
        signature_hits = [
            self._edits_by_signature.take(hashes) >= skipped
            for skipped, hashes in _signatures(words)
        ]
        candidates = np.flatnonzero(np.any(signature_hits, axis=0))
        matches = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(candidates), _WORDS_PER_CHUNK):
            chunk = candidates[start : start + _WORDS_PER_CHUNK]
            chunk_matches = self._walk(*code_points(words.take(chunk)))
            matches += (
                [chunk[word_idx], term_idx, distance]
                for word_idx, term_idx, distance in chunk_matches
            )
        return np.hstack(matches)

    def _walk(self, chars: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        symbols = self._symbol_of.take(chars, mode="clip")
        one = np.uint64(1)
        char_masks = np.zeros((len(lengths), self._symbols), np.uint64)
        bits = one << concat_ranges(1, lengths).view(np.uint64)
        np.add.at(
            char_masks.ravel(),
            sequence_indices(lengths) * char_masks.shape[1] + symbols,
            bits,
        )
        accept_masks = one << lengths.astype(np.uint64)

        word_idx = np.flatnonzero(lengths <= MAX_TERM_LENGTH + MAX_EDITS)
        states = [
            np.full(len(word_idx), (2 << edits) - 1, np.uint64)
            for edits in range(MAX_EDITS + 1)
        ]
        stack = list(self._portions(word_idx, np.zeros_like(word_idx), states))
        while stack:
            word_idx, node, states = stack.pop()
            parent, node = sequence_indices(self._children[node]), concat_ranges(
                self._first_child[node], self._children[node]
            )
            length_matches = np.flatnonzero(
                self._fitting[node] & accept_masks[word_idx][parent] != 0
            )
            parent, node = parent[length_matches], node[length_matches]
            word_idx = word_idx[parent]
            states = _advance_states(
                [row[parent] for row in states],
                char_masks.take(word_idx * self._symbols + self._symbol[node]),
            )
            active = np.flatnonzero(
                np.choose(self._slack[node], states)
                & (accept_masks[word_idx] << one) - one
                != 0
            )
            word_idx, node, states = (
                word_idx[active],
                node[active],
                [row[active] for row in states],
            )
            stack += self._portions(word_idx, node, states)

            terminal = np.flatnonzero(self._term[node] >= 0)
            distance = sum(
                (row[terminal] & accept_masks[word_idx[terminal]]) == 0
                for row in states
            )
            is_match = distance <= self._edits[self._term[node[terminal]]]
            yield word_idx[terminal[is_match]], self._term[
                node[terminal[is_match]]
            ], distance[is_match]

    def _portions(
        self, word_idx: np.ndarray, node: np.ndarray, states: list[np.ndarray]
    ) -> Iterator[tuple]:
        for chunk in chunk_slices(self._children[node], _STEPS_PER_CHUNK):
            yield word_idx[chunk], node[chunk], [row[chunk] for row in states]


def _signatures(words: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the number of skipped characters and the per-word hashes for each combination of signature positions."""
    prefix_length = _SIGNATURE_LETTERS + MAX_EDITS
    prefixes, _ = code_points(
        pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, prefix_length), prefix_length)
    )
    chars = prefixes.reshape(-1, prefix_length).T.astype(np.uint64, order="C")
    for positions in combinations(range(prefix_length), _SIGNATURE_LETTERS):
        hashes = np.zeros(len(words), np.uint64)
        for position in positions:
            hashes += chars[position]
            hashes *= GOLDEN_RATIO
        yield positions[-1] + 1 - _SIGNATURE_LETTERS, (
            hashes >> np.uint64(64 - _SIGNATURE_BITS)
        ).view(np.int64)


def _advance_states(
    states: list[np.ndarray], char_masks: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one term character, allowing a match, insertion, substitution or deletion.

    `char_masks` marks the positions of that character in each word.
    """
    next_states = [states[0] << 1 & char_masks]
    for prev_row, row in zip(states, states[1:]):
        next_states.append(
            row << 1 & char_masks | prev_row | (prev_row | next_states[-1]) << 1
        )
    return next_states
