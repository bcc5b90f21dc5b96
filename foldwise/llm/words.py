"""Vectorised word tokenization over the UTF-8 bytes of a batch of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from foldwise.functions.batches import to_numpy_vector
from foldwise.llm.arrays import to_string_array, flatten_strings, offsets_to_segment_ids


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table mapping each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    indexed_patterns = list(enumerate(patterns, 1))
    return bytes(
        next(
            (n for n, pattern in indexed_patterns if re.match(pattern, bytes([byte]))),
            0,
        )
        for byte in range(256)
    )


NON_SPACE = build_byte_class_table(rb"\S")
LETTERS = build_byte_class_table(rb"[A-Za-z\x80-\xff]")
LETTERS_AND_DIGITS = build_byte_class_table(rb"[A-Za-z0-9\x80-\xff]")
WORDS_AND_PUNCTUATION = build_byte_class_table(rb"[A-Za-z0-9\x80-\xff]", rb"\S")

_LOWERCASE_TABLE = bytes(range(256)).lower()
# UTF-8 lead byte and sequence length for the punctuation and symbol ranges U+0080-00BF and U+2000-2FFF.
_MULTIBYTE_PUNCTUATION = ((0xC2, 2), (0xE2, 3))


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order and with A-Z lowercased.

    `bounds` holds each text's offsets into `strings`. `starts` and `ends` are byte offsets into the concatenated texts.
    """

    strings: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    @property
    def joints(self) -> np.ndarray:
        """A mask of the n + 1 word boundaries, true where two words of the same text have no separator between them."""
        is_contiguous = np.zeros(len(self.starts) + 1, bool)
        is_contiguous[1:-1] = self.starts[1:] == self.ends[:-1]
        is_contiguous[self.bounds] = False
        return is_contiguous

    def owners_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the text index for each of the given word indices."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, to_numpy_vector(encoded.indices).astype(np.int64)


def split_words(
    texts: pa.Array, class_table: bytes, wide_marks: bool = False
) -> TokenizedTexts:
    """Split texts into words, where a word is a run of bytes of the same class and class 0 is a separator.

    If `wide_marks` is set, multibyte quotes, dashes and symbols are treated as ASCII punctuation.
    """
    data, text_offsets = flatten_strings(texts)
    byte_classes = translate_bytes(data, class_table)
    for lead_byte, length in _MULTIBYTE_PUNCTUATION if wide_marks else ():
        byte_classes[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            class_table[ord("!")]
        )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] > 0)
    words = to_string_array(translate_bytes(data, _LOWERCASE_TABLE), boundaries).take(
        word_runs
    )
    starts = boundaries[word_runs]
    return TokenizedTexts(
        words, np.searchsorted(starts, text_offsets), starts, boundaries[word_runs + 1]
    )
