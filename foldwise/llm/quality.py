"""Document quality scoring with a factorisation machine (Rendle 2010) over hashed words, structure and metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import to_list_array, to_numpy_vector
from foldwise.llm.arrays import (
    flatten_strings,
    flatten_lists,
    offsets_to_segment_ids,
    segment_sums,
    hash_to_buckets,
)
from foldwise.llm.columns import (
    ColumnOrName,
    to_struct_array,
    chunked_udf,
    to_column,
    sanitize_text,
)
from foldwise.llm.training import (
    Adam,
    scatter_add_rows,
    sample_labelled_docs,
    mini_batches,
    sigmoid,
)
from foldwise.llm.words import (
    WORDS_AND_PUNCTUATION,
    TokenizedTexts,
    build_byte_class_table,
    split_words,
    translate_bytes,
)

# Feature index order: statistics from `_structural_features`, word buckets, metadata buckets.
STATISTICS = 13
WORD_BUCKETS = 2**14
METADATA_BUCKETS = 2**10
NUM_FEATURES = STATISTICS + WORD_BUCKETS + METADATA_BUCKETS

# Uppercase letters, digits, newlines, other whitespace, common punctuation, and all other symbols.
_CHARACTER_CLASSES = build_byte_class_table(
    rb"[A-Z]", rb"[0-9]", rb"\n", rb"\s", rb"[.,;:?'\"()-]", rb"[^a-z\x80-\xff]"
)
_FEATURES_SCHEMA = "struct<indices:array<smallint>,values:array<float>>"
# Statistics are clipped to this many standard deviations from the mean.
_MAX_Z_SCORE = 6
_BATCH_ROWS, _LEAST_STEPS = 64, 300


def _count_pairs(
    row_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row id, code) pairs and their counts. Codes are truncated to 44 bits."""
    pairs, counts = np.unique(row_ids << 44 | codes & 2**44 - 1, return_counts=True)
    return pairs >> 44, pairs & 2**44 - 1, counts


def _structural_features(
    texts: pa.Array, tokens: TokenizedTexts, token_ids: np.ndarray
) -> np.ndarray:
    """Compute one row of length, character class and repetition statistics per text."""
    (data, offsets), num_texts = flatten_strings(texts), len(texts)
    char_classes = translate_bytes(data, _CHARACTER_CLASSES)
    byte_lengths = np.maximum(np.diff(offsets), 1)
    char_ratios = [
        np.diff(np.searchsorted(np.flatnonzero(char_classes == class_id), offsets))
        / byte_lengths
        for class_id in range(1, 7)
    ]

    is_word = translate_bytes(data[tokens.starts], WORDS_AND_PUNCTUATION) == 1
    row_ids = tokens.owners[is_word]
    word_ids = token_ids[is_word]
    word_lengths = (tokens.ends - tokens.starts)[is_word]
    num_words = np.maximum(np.bincount(row_ids, minlength=num_texts), 1)
    unigram_rows, _, unigram_counts = _count_pairs(row_ids, word_ids)
    bigram_starts = np.flatnonzero(row_ids[1:] == row_ids[:-1])
    bigram_rows, _, bigram_counts = _count_pairs(
        row_ids[bigram_starts],
        word_ids[bigram_starts] << 22 ^ word_ids[bigram_starts + 1],
    )
    (
        short_word_ratio,
        dup_word_ratio,
        adjacent_dup_ratio,
        dup_bigram_ratio,
        mean_length,
    ) = (
        np.bincount(rows, weights, num_texts) / num_words
        for rows, weights in [
            (row_ids, word_lengths <= 3),
            (unigram_rows, unigram_counts - 1),
            (
                row_ids[bigram_starts],
                word_ids[bigram_starts] == word_ids[bigram_starts + 1],
            ),
            (bigram_rows, bigram_counts - 1),
            (row_ids, word_lengths),
        ]
    )
    punct_ratio = np.bincount(tokens.owners, ~is_word, num_texts) / np.maximum(
        tokens.counts, 1
    )
    log_sizes = np.log1p([num_words, mean_length])
    return np.column_stack(
        [
            *char_ratios,
            short_word_ratio,
            dup_word_ratio,
            adjacent_dup_ratio,
            dup_bigram_ratio,
            punct_ratio,
            *log_sizes,
        ]
    )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> pa.StructArray:
    """Build a sparse feature vector per text. Word features and metadata features are L2-normalised separately."""
    tokens = split_words(texts, WORDS_AND_PUNCTUATION, wide_marks=True)
    num_texts = len(texts)
    distinct, token_ids = tokens.distinct()
    word_rows, word_buckets, word_counts = _count_pairs(
        tokens.owners, hash_to_buckets(distinct, WORD_BUCKETS)[token_ids]
    )
    parent_rows = to_numpy_vector(pc.list_parent_indices(metadata))
    meta_rows, meta_buckets, meta_counts = _count_pairs(
        parent_rows, hash_to_buckets(pc.list_flatten(metadata), METADATA_BUCKETS)
    )
    feature_groups = [
        (
            *np.divmod(np.arange(num_texts * STATISTICS), STATISTICS),
            _structural_features(texts, tokens, token_ids).ravel(),
        ),
        (
            word_rows,
            STATISTICS + word_buckets,
            np.sqrt(word_counts / tokens.counts[word_rows]),
        ),
        (
            meta_rows,
            STATISTICS + WORD_BUCKETS + meta_buckets,
            np.sqrt(meta_counts / np.bincount(parent_rows)[meta_rows]),
        ),
    ]
    rows, columns, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(rows, kind="stable")
    lengths = np.bincount(rows, minlength=num_texts)
    columns = pa.array(columns[order].astype(np.int16))
    values = pa.array(values[order].astype(np.float32))
    return to_struct_array(
        indices=to_list_array(columns, lengths), values=to_list_array(values, lengths)
    )


def _metadata_array(metadata: Sequence[ColumnOrName]) -> Column:
    entries = (
        F.concat_ws("=", F.lit(i), to_column(column).cast("string"))
        for i, column in enumerate(metadata)
    )
    return F.array(*entries).cast("array<string>")


def log2_bucket(column: ColumnOrName) -> Column:
    """Bucket a numeric column as floor(log2(x)) for use as metadata. Non-positive values map to null."""
    return F.floor(F.log2(column))


@dataclass(frozen=True)
class FactorisationMachine:
    """A bias, per-feature weights, and latent factors whose dot products weight pairwise feature interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(
        self, indices: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logit and the weighted sum of factors for each sparse row.

        Pairwise interactions are computed in linear time as 0.5 * (square of the sum - sum of the squares).
        """
        terms = self.factors.take(indices, axis=0) * values[:, None]
        sums = segment_sums(terms, offsets)
        per_feature = self.weights[indices] * values - 0.5 * np.einsum(
            "ij,ij->i", terms, terms
        )
        return (
            self.bias
            + segment_sums(per_feature, offsets)
            + 0.5 * np.einsum("ij,ij->i", sums, sums),
            sums,
        )

    def gradients(
        self,
        indices: np.ndarray,
        values: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> list:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        (logits, sums), row_ids = self.logits(
            indices, values, offsets
        ), offsets_to_segment_ids(offsets)
        errors = ((sigmoid(logits) - labels) / len(labels)).astype(self.factors.dtype)
        weighted_errors = errors[row_ids] * values
        num_features = len(self.weights)
        factor_grad = (
            self.factors
            * -np.bincount(indices, weighted_errors * values, num_features).astype(
                errors.dtype
            )[:, None]
        )
        scatter_add_rows(
            factor_grad, indices, sums.take(row_ids, axis=0) * weighted_errors[:, None]
        )
        return [
            errors.sum(),
            np.bincount(indices, weighted_errors, num_features),
            factor_grad,
        ]


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine, with the means and standard deviations used to standardise its features."""

    machine: FactorisationMachine
    means: np.ndarray
    spreads: np.ndarray

    def score(
        self, text: ColumnOrName, metadata: Sequence[ColumnOrName] = ()
    ) -> Column:
        """Return the probability that each full text is high quality. Pass the same `metadata` columns as in training.

        Null or blank texts score 0, and null metadata values form their own category. Rows are scored independently,
        so duplicate rows get the same score and no shuffle is needed.
        """
        return chunked_udf(self._score, "double")(
            sanitize_text(text), _metadata_array(metadata)
        )

    def _score(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        logits, _ = self.machine.logits(
            *self._standardised(_extract_features(texts, metadata))
        )
        return pa.array(
            sigmoid(logits.astype(np.float64))
            * to_numpy_vector(pc.match_substring_regex(texts, r"[^\s\v\pZ]"))
        )

    def _standardised(
        self, features: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (indices, offsets), (values, _) = map(flatten_lists, features.flatten())
        indices = indices.astype(np.int64)
        return (
            indices,
            np.clip(
                (values - self.means[indices]) / self.spreads[indices],
                -_MAX_Z_SCORE,
                _MAX_Z_SCORE,
            ),
            offsets,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[ColumnOrName] = (),
    text: str = "text",
    max_examples: int = 12_000,
    rank: int = 8,
    epochs: int = 3,
    l2_penalty: float = 1e-3,
    seed: int = 0,
) -> QualityModel:
    """Fit on the full documents for up to `max_examples` rows of `labels` (`doc_id`, `label`; 1 is high quality).

    Each `metadata` column is treated as categorical, so pass numeric columns through `log2_bucket`. Features are
    computed on the executors, and only those of the sample are collected to the driver. Null ids, null labels and
    other columns are ignored. With no training examples there is no basis for rejecting anything, so every non-blank
    text scores close to 1.
    """
    sample_df = sample_labelled_docs(
        docs,
        labels,
        max_examples,
        text=sanitize_text(text),
        facts=_metadata_array(metadata),
    )
    examples = sample_df.select(
        "doc_id",
        "label",
        chunked_udf(_extract_features, _FEATURES_SCHEMA)("text", "facts").alias("row"),
    ).toArrow()
    means = np.zeros(NUM_FEATURES, np.float32)
    stds = np.ones(NUM_FEATURES, np.float32)
    rng = np.random.default_rng(seed)
    bias, weights, factors = (
        np.zeros(shape, np.float32) for shape in (1, NUM_FEATURES, (NUM_FEATURES, rank))
    )
    model = QualityModel(FactorisationMachine(bias, weights, factors), means, stds)
    if not len(examples):
        bias += 10
        return model

    order = to_numpy_vector(pc.sort_indices(examples["doc_id"]))
    targets = to_numpy_vector(examples["label"])
    features = examples["row"].combine_chunks()
    statistics = flatten_lists(pc.list_slice(features.field("values"), 0, STATISTICS))[
        0
    ].reshape(-1, STATISTICS)
    means[:STATISTICS], stds[:STATISTICS] = (
        statistics.mean(axis=0),
        statistics.std(axis=0) + 0.05,
    )
    factors += rng.normal(0, 0.01, factors.shape)
    optimiser = Adam([bias, weights, factors], rate=0.03, damping=1e-3)
    steps = max(epochs * len(features) // _BATCH_ROWS, _LEAST_STEPS)
    for batch in mini_batches(len(features), _BATCH_ROWS, steps, rng):
        inputs = model._standardised(features.take(order[batch]))
        bias_grad, weight_grad, factor_grad = model.machine.gradients(
            *inputs, targets[order[batch]]
        )
        optimiser.step(
            [
                bias_grad,
                weight_grad + l2_penalty * weights,
                factor_grad + 10 * l2_penalty * factors,
            ]
        )
    return model
