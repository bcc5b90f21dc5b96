"""SentencePiece BPE encoding and decoding, with merges vectorised across all the words in a chunk."""

import heapq
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from foldwise.functions.batches import to_list_array, to_numpy_vector
from foldwise.llm.arrays import (
    to_string_array,
    lengths_to_offsets,
    decode_code_points,
    is_continuation_byte,
    flatten_strings,
    flatten_lists,
    concat_ranges,
    segment_sums,
)
from foldwise.llm.columns import (
    ColumnOrName,
    to_struct_array,
    chunked_udf,
    to_column,
    sanitize_text,
)

# Vectorised merging takes up to one round per symbol, so longer words (e.g. a line of dashes) use a heap instead.
MAX_VECTORIZED_WORD_LENGTH = 256

_SPACE_MARK = "▁"
_NO_RANK = np.iinfo(np.int32).max
_NO_SYMBOL = -1
# Used to check that a model handles spaces, compatibility characters and unknown characters as this module does.
_PROBE_TEXT = (
    "  The ﬁrst\tunbelievably   Ｗide 𐍈 interrelationships of 1234 thoughtlessnesses "
)


@dataclass(frozen=True)
class _MergeTable:
    """BPE merge rules, keyed by `_pair_keys`. The last rank and result are sentinels for pairs with no rule."""

    pairs: pd.Index
    ranks: np.ndarray
    results: np.ndarray

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(_pair_keys(left, right))

    def in_rounds(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges in place to the words given by their symbol `positions` and `lengths`.

        Each round merges the leftmost best-ranked pair of every word, then drops words with no merges left.
        """
        while len(positions):
            current = symbols[positions]
            offsets = lengths_to_offsets(lengths)
            rules = self.of(current, np.roll(current, -1))
            rules[offsets[1:] - 1] = -1
            best = np.minimum.reduceat(
                self.ranks[rules] << 32 | np.arange(len(rules)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_RANK
            left = best[has_merge] & 0xFFFFFFFF
            symbols[positions[left]], symbols[positions[left + 1]] = (
                self.results[rules[left]],
                _NO_SYMBOL,
            )
            is_active = np.repeat(has_merge, lengths)
            is_active[left + 1] = False
            positions = positions[is_active]
            lengths = lengths[has_merge] - 1

    def from_heap(self, word: list[int]) -> list[int]:
        """Apply BPE merges to one long word using a heap, in the same order as `in_rounds`."""
        next_pos = list(range(1, len(word) + 1))
        prev_pos = list(range(-1, len(word)))
        heap = []

        def push_pair(left: int) -> None:
            if (
                left >= 0
                and next_pos[left] < len(word)
                and (key := word[left] << 32 | word[next_pos[left]]) in self.pairs
            ):
                rule = self.pairs.get_loc(key)
                heapq.heappush(
                    heap, (int(self.ranks[rule]), left, key, int(self.results[rule]))
                )

        for position in range(len(word)):
            push_pair(position)
        while heap:
            _, left, key, merged_id = heapq.heappop(heap)
            right = next_pos[left]
            if right < len(word) and word[left] << 32 | word[right] == key:
                word[left], word[right] = merged_id, _NO_SYMBOL
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left])
                push_pair(left)
        return word


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class PieceTokenizer:
    """A BPE tokenizer with byte fallback and no normalisation.

    The model is stored as lookup tables, so tasks can use it without the sentencepiece library.
    """

    merges: _MergeTable
    characters: pd.Series
    neighbours: pd.Index
    byte_ids: np.ndarray
    surfaces: pa.Array
    opens_word: np.ndarray
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, model_file: str) -> "PieceTokenizer":
        """Load a local `.model` file. Raises `ValueError` if the model type is unsupported."""
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            index
            for index in range(len(model))
            if not any(check(index) for check in special_checks)
        ]
        vocab = {
            model.id_to_piece(index).replace(_SPACE_MARK, " "): index
            for index in regular_ids
        }
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        is_valid_vocab = all(
            " " not in piece.lstrip(" ") and vocab.keys() >= set(piece)
            for piece in vocab
        )
        if not is_valid_vocab or not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} lacks byte fallback, or has pieces that span words"
            )

        splits = (
            (piece[:i], piece[i:]) for piece in vocab for i in range(1, len(piece))
        )
        left, right, results = np.array(
            [
                (vocab[a], vocab[b], vocab[a + b])
                for a, b in splits
                if a in vocab and b in vocab
            ]
        ).T
        _, ranks = np.unique(
            [-model.get_score(index) for index in results.tolist()], return_inverse=True
        )
        char_bigrams = np.array(
            sorted(
                {(vocab[a], vocab[b]) for piece in vocab for a, b in pairwise(piece)}
            )
        )
        surfaces = {index: piece.encode() for piece, index in vocab.items()}
        surfaces |= {index: bytes([byte]) for byte, index in enumerate(byte_ids)}
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        tokenizer = cls(
            _MergeTable(
                pd.Index(_pair_keys(left, right)),
                np.append(ranks, _NO_RANK),
                np.append(results, _NO_SYMBOL),
            ),
            pd.Series(
                {
                    ord(piece): index
                    for piece, index in vocab.items()
                    if len(piece) == 1
                },
                dtype=np.int32,
            ),
            pd.Index(_pair_keys(*char_bigrams.T)),
            np.array(byte_ids, np.int32),
            pa.array(
                [surfaces.get(index, b"") for index in range(len(model))],
                pa.large_binary(),
            ),
            np.isin(
                np.arange(len(model)),
                [index for piece, index in vocab.items() if piece.startswith(" ")],
            ),
            model.bos_id(),
            model.eos_id(),
        )
        if tokenizer.encode_batch(
            pa.array([_PROBE_TEXT]), framed=False
        ).to_pylist() != [model.encode(_PROBE_TEXT)]:
            raise ValueError(f"{model_file} normalises its input or is no BPE model")
        return tokenizer

    def encode(self, text: ColumnOrName, framed: bool = True) -> Column:
        """Encode each full text as token ids, matching the sentencepiece library. `framed` adds BOS and EOS ids.

        Null or empty text produces no pieces. Rank ties are broken by merging the leftmost pair first. Rows are
        encoded independently, so duplicate rows get the same ids and no shuffle is needed.
        """
        return chunked_udf(
            lambda texts: self.encode_batch(texts, framed), "array<int>"
        )(sanitize_text(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode each array of token ids to text, matching the sentencepiece library.

        Null arrays and null ids produce no text, and each invalid UTF-8 byte is replaced with U+FFFD. An
        out-of-vocabulary id fails the job.
        """
        return chunked_udf(self.decode_batch, "string")(
            to_column(ids).cast("array<int>")
        )

    def encode_and_verify(self, text: ColumnOrName) -> Column:
        """Return a struct of `ids` (with BOS and EOS) and `round_trips`, true if they decode to the original text.

        The round trip fails only for text that contains the space marker ▁ itself.
        """

        def check_round_trip(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_batch(texts)
            return to_struct_array(
                ids=ids, round_trips=pc.equal(self.decode_batch(ids), texts)
            )

        return chunked_udf(
            check_round_trip, "struct<ids:array<int>,round_trips:boolean>"
        )(sanitize_text(text))

    def encode_batch(self, texts: pa.Array, framed: bool = True) -> pa.ListArray:
        """Encode an Arrow array of texts. Each distinct word is encoded only once."""
        data, offsets = flatten_strings(pc.replace_substring(texts, _SPACE_MARK, " "))
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_string_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        if framed:
            ids = np.insert(
                ids,
                np.repeat(offsets, 2)[1:-1],
                np.tile([self.begin_id, self.end_id], len(texts)),
            )
        return to_list_array(pa.array(ids), np.diff(offsets) + 2 * framed)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_strings(words)
        is_lead_byte = ~is_continuation_byte(data)
        char_indices = self.characters.index.get_indexer(
            decode_code_points(data).astype(np.int64)
        )
        symbols = np.where(
            char_indices >= 0, self.characters.to_numpy()[char_indices], _NO_SYMBOL
        )

        # Characters that are never adjacent in any piece cannot merge, so words can be split between them too.
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer(_pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        char_offsets = lengths_to_offsets(is_lead_byte)
        is_boundary[char_offsets[offsets]] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        is_short = lengths <= MAX_VECTORIZED_WORD_LENGTH
        self.merges.in_rounds(
            symbols,
            concat_ranges(starts[is_short], lengths[is_short]),
            lengths[is_short],
        )
        for start, end in zip(starts[~is_short], boundaries[1:][~is_short]):
            symbols[start:end] = self.merges.from_heap(symbols[start:end].tolist())

        # Store each piece's id at the position of its first byte. Unknown characters fall back to byte ids.
        ids = np.where(
            (char_indices < 0)[char_offsets[1:] - 1], self.byte_ids[data], _NO_SYMBOL
        )
        ids[np.flatnonzero(is_lead_byte)[char_indices >= 0]] = symbols[
            char_indices >= 0
        ]
        return to_list_array(pa.array(ids[ids >= 0]), segment_sums(ids >= 0, offsets))

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of token id lists."""
        flat_ids = pc.list_flatten(id_lists)
        lengths = to_numpy_vector(pc.list_value_length(id_lists).fill_null(0))
        ids = to_numpy_vector(flat_ids.drop_null())
        offsets = lengths_to_offsets(
            segment_sums(
                to_numpy_vector(flat_ids.is_valid()), lengths_to_offsets(lengths)
            )
        )
        data, piece_offsets = flatten_strings(self.surfaces.take(ids))
        starts = piece_offsets[offsets[:-1]]
        ends = piece_offsets[offsets[1:]]
        non_empty = ends > starts
        # Strip the leading space that encoding added from the first non-empty piece.
        starts[non_empty] += self.opens_word[
            ids[np.searchsorted(piece_offsets, starts[non_empty], "right") - 1]
        ]
        # Control ids produce no bytes, but a UTF-8 sequence cannot span one, so decode each side separately.
        breaks = piece_offsets[:-1][np.diff(piece_offsets) == 0]
        buffer = data.tobytes()
        lows = np.searchsorted(breaks, starts, "right")
        highs = np.searchsorted(breaks, ends)
        row_splits = (
            [start, *breaks[low:high], end]
            for start, end, low, high in zip(starts, ends, lows, highs)
        )
        return pa.array(
            [
                "".join(_decode_utf8_lossy(buffer[a:b]) for a, b in pairwise(splits))
                for splits in row_splits
            ],
            pa.large_string(),
        )


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
