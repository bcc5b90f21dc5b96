"""Fuzzy lexicon matching by intersecting each word's Levenshtein automaton with a trie of the lexicon."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.functions.batches import to_numpy_vector
from foldwise.llm.arrays import (
    lengths_to_offsets,
    decode_code_points,
    flatten_strings,
    offsets_to_segment_ids,
    concat_ranges,
)

# An automaton has one state per prefix of its word, and all states must fit in a 64-bit mask.
MAX_TERM_LENGTH = 60
# Minimum length of the term or the word to allow one edit and two edits, respectively.
MIN_LENGTHS_FOR_EDITS = (4, 9)
# Digits and these symbols are used to obfuscate letters, as in `l0s3r` and `id**t`.
MASK_CHARS = "!@#$*|"
_SUBSTITUTION_CHARS = f"0123456789{MASK_CHARS}"
_WORD_BATCH_SIZE = 2048


def _is_obfuscated_match(word: str, term: str) -> bool:
    return len(word) == len(term) and all(
        char == term_char or char in _SUBSTITUTION_CHARS
        for char, term_char in zip(word, term)
    )


class LexiconTrie:
    """A trie with nodes numbered in breadth-first order, so each node's children have consecutive ids."""

    def __init__(self, terms: Iterable[str]):
        self.terms = sorted(set(terms))
        self.lengths = np.array([len(term) for term in self.terms], np.int64)
        self.longest = max(map(len, self.terms), default=0)
        if self.longest > MAX_TERM_LENGTH:
            raise ValueError(f"a term has at most {MAX_TERM_LENGTH} characters")
        prefixes = {
            term[:length] for term in self.terms for length in range(len(term) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes | {""}, key=lambda p: (len(p), p))
            )
        }
        self.children = np.bincount(
            [nodes[prefix[:-1]] for prefix in nodes if prefix], minlength=len(nodes)
        )
        self.first_child = lengths_to_offsets(self.children)[:-1] + 1
        self.alphabet, self.letters = np.unique(
            [ord(p[-1]) if p else 0 for p in nodes], return_inverse=True
        )
        self.term_at = np.full(len(nodes), -1)
        self.term_at[[nodes[term] for term in self.terms]] = np.arange(len(self.terms))

    def nearest(
        self, words: pa.Array, max_edits: int = 2
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term (-1 if none) and the edit distance to it.

        An edit is an insertion, deletion, substitution or adjacent transposition. The longer of the word and the term
        determines how many edits are allowed. Where the limit is one, two letters may also be replaced by digits or
        mask characters. Ties go to the term with the lower index.
        """
        lengths = to_numpy_vector(pc.utf8_length(words))
        is_obfuscated = to_numpy_vector(
            pc.match_substring_regex(
                words, f"[{_SUBSTITUTION_CHARS}].*[{_SUBSTITUTION_CHARS}]"
            )
        )
        is_obfuscated = is_obfuscated & (lengths >= MIN_LENGTHS_FOR_EDITS[0])
        # Lower the length thresholds, since each edit allows matching a term that is one character longer.
        edit_limits = np.searchsorted(
            np.subtract(MIN_LENGTHS_FOR_EDITS, (1, 2)), lengths, "right"
        )
        edit_limits = np.minimum(np.where(is_obfuscated, 2, edit_limits), max_edits)
        no_match = np.iinfo(np.int64).max
        best = np.full(len(words), no_match)
        for edit_limit in np.unique(edit_limits).tolist():
            selected = np.flatnonzero(
                (edit_limits == edit_limit) & (lengths <= self.longest + edit_limit)
            )
            for start in range(0, len(selected), _WORD_BATCH_SIZE):
                batch = selected[start : start + _WORD_BATCH_SIZE]
                for word_ids, term_ids, distances in self._intersect(
                    words.take(batch), lengths[batch], edit_limit
                ):
                    word_ids = batch[word_ids]
                    max_lengths = np.maximum(lengths[word_ids], self.lengths[term_ids])
                    is_match = distances <= np.searchsorted(
                        MIN_LENGTHS_FOR_EDITS, max_lengths, "right"
                    )
                    for i in np.flatnonzero(~is_match & is_obfuscated[word_ids]):
                        is_match[i] = _is_obfuscated_match(
                            words[word_ids[i]].as_py(), self.terms[term_ids[i]]
                        )
                    np.minimum.at(
                        best, word_ids[is_match], (distances << 32 | term_ids)[is_match]
                    )
        return np.where(best == no_match, -1, best & 0xFFFFFFFF), best >> 32

    def _letter_masks(
        self, words: pa.Array, lengths: np.ndarray, dtype: np.dtype
    ) -> np.ndarray:
        """Return, for each word and trie letter, a bitmask of the states the letter leads to without an edit."""
        code_points = decode_code_points(flatten_strings(words)[0])
        offsets = lengths_to_offsets(lengths)
        word_ids = offsets_to_segment_ids(offsets)
        letter_ids = np.searchsorted(self.alphabet, code_points) % len(self.alphabet)
        states = (self.alphabet[letter_ids] == code_points) * (
            2 << np.arange(len(code_points)) - offsets[word_ids]
        )
        masks = np.zeros(len(words) * len(self.alphabet), dtype)
        np.add.at(
            masks, word_ids * len(self.alphabet) + letter_ids, states.astype(dtype)
        )
        return masks

    def _intersect(
        self, words: pa.Array, lengths: np.ndarray, max_edits: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the word indices, term indices and edit distances of matches, one trie level at a time.

        Bit i of `states[d]` is set if the path to the node is within d edits of the word's first i letters
        (Wu and Manber 1992). `swap_states` holds the states reached if the next letter completes a transposition.
        A (word, node) pair is pruned once it has no active states.
        """
        dtype = np.min_scalar_type(1 << self.longest + max_edits + 1)
        masks = self._letter_masks(words, lengths, dtype)
        accept_masks = (1 << lengths.astype(np.int64)).astype(dtype)
        word_ids, node_ids = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << num_edits) - 1, dtype)
            for num_edits in range(max_edits + 1)
        ]
        swap_states = [np.zeros(len(words), dtype)] * max_edits
        while len(word_ids):
            fanout = self.children[node_ids]
            word_ids, node_ids = np.repeat(word_ids, fanout), concat_ranges(
                self.first_child[node_ids], fanout
            )
            prev_states = [np.repeat(state, fanout) for state in states]
            match_masks = masks[word_ids * len(self.alphabet) + self.letters[node_ids]]
            states = [prev_states[0] << 1 & match_masks]
            for lower_state, state, pending_swap in zip(
                prev_states, prev_states[1:], swap_states
            ):
                swapped = np.repeat(pending_swap, fanout) & match_masks << 1
                states.append(
                    state << 1 & match_masks
                    | lower_state
                    | (lower_state | states[-1]) << 1
                    | swapped
                )
            active = np.flatnonzero(states[-1] > 0)
            swap_states = [
                lower_state[active] << 2 & match_masks[active]
                for lower_state in prev_states[:-1]
            ]
            word_ids, node_ids, states = (
                word_ids[active],
                node_ids[active],
                [state[active] for state in states],
            )
            hits = np.flatnonzero(
                (self.term_at[node_ids] >= 0)
                & (states[-1] & accept_masks[word_ids] > 0)
            )
            yield word_ids[hits], self.term_at[node_ids[hits]], sum(
                state[hits] & accept_masks[word_ids[hits]] == 0 for state in states
            )
