"""Document scoring by masked pseudo-likelihood (Salazar et al. 2020), using a model trained on the corpus itself.

Tokens are words and runs of punctuation, with A-Z lower-cased. The most frequent tokens get their own ids in the
network, and the rest share ids as hashed classes (Brown et al. 1992). A hashed token's probability is its class
probability times its relative frequency within the class. Token counts stay in a Spark DataFrame, so the vocabulary
covers the whole corpus. Each class reserves probability mass for out-of-vocabulary (OOV) tokens, and only those are
scored with a byte bigram model.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import to_list_array, to_numpy_vector
from foldwise.llm.arrays import (
    flatten_strings,
    lookup_indices,
    segment_sums,
    hash_to_buckets,
)
from foldwise.llm.columns import (
    CHUNK_BYTES,
    to_struct_array,
    chunked_udf,
    iter_chunk_slices,
    unique_column_name,
    sanitize_text,
)
from foldwise.llm.training import Adam
from foldwise.llm.window_network import (
    PAD_ID,
    NUM_PARAMETERS,
    REACH,
    VOCAB_SIZE,
    WindowNetwork,
)
from foldwise.llm.words import WORDS_AND_PUNCTUATION, TokenizedTexts, split_words
from foldwise.runtime import staged

NUM_HASH_BUCKETS = 256
NUM_FREQUENT_TOKENS = VOCAB_SIZE - NUM_HASH_BUCKETS
# Limits on entry count and token length that keep each task's count cache within about 12 MB for any corpus.
_HELD_TOKENS, _HELD_TOKEN_BYTES = 2**18, 24
_CONTEXT_OFFSETS = [offset for offset in range(-REACH, REACH + 1) if offset]
_TOKEN_BATCH_SIZE = 2048
# Pack several values into each row, since groupBy cost depends far more on rows than on columns.
_SUMS_PER_ROW = 16
_PARTIAL_SCORE_SCHEMA = "struct<n_tokens:bigint,partial:double,classed:array<struct<token:string,times:int,unseen:float>>>"


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, WORDS_AND_PUNCTUATION, wide_marks=True)


def _byte_bigrams(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded byte bigrams of each space-padded token, and the per-token offsets."""
    data, offsets = flatten_strings(tokens)
    first_bytes, second_bytes = (
        np.insert(data, positions, ord(" "))
        for positions in (offsets[:-1], offsets[1:])
    )
    return first_bytes.astype(np.int64) << 8 | second_bytes, offsets + np.arange(
        len(offsets)
    )


def _encode_tokens(tokens: pa.Array, frequent_tokens: pa.Array) -> np.ndarray:
    indices = lookup_indices(tokens, frequent_tokens)
    return np.where(
        indices >= 0,
        indices,
        NUM_FREQUENT_TOKENS + hash_to_buckets(tokens, NUM_HASH_BUCKETS),
    ).astype(np.int16)


def _summed(
    rows: DataFrame,
    measure: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the vectors that `measure` computes per partition. Shuffles by index, so no task receives every vector."""
    value_cols = [f"value{i}" for i in range(_SUMS_PER_ROW)]
    padding = -size % _SUMS_PER_ROW

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = np.append(measure(batches), np.zeros(padding)).reshape(
            -1, _SUMS_PER_ROW
        )
        nonzero_rows = np.flatnonzero(values.any(axis=1)).astype(np.int32)
        yield pa.record_batch(
            [nonzero_rows, *values[nonzero_rows].T], ["index", *value_cols]
        )

    schema = ", ".join(["index int", *(f"{name} double" for name in value_cols)])
    index, *column_sums = map(
        to_numpy_vector,
        rows.mapInArrow(compute_partial_sums, schema)
        .groupBy("index")
        .sum(*value_cols)
        .toArrow()
        .columns,
    )
    sums = np.zeros(size + padding)
    sums.reshape(-1, _SUMS_PER_ROW)[index] = np.column_stack(column_sums)
    return sums[:size]


def _hashes(tokens: pa.Array) -> np.ndarray:
    return hash_to_buckets(tokens, 2**63)


@dataclass(frozen=True)
class _HeldCounts:
    """A size-bounded cache of counts for frequent tokens, sorted by token hash."""

    hashes: np.ndarray
    tokens: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, counts_df: DataFrame) -> "_HeldCounts":
        """Cache short tokens above the lowest count threshold that fits the size limit, avoiding a top-k sort."""
        short_tokens_df = counts_df.filter(F.octet_length("token") <= _HELD_TOKEN_BYTES)
        frequencies, num_tokens = map(
            to_numpy_vector,
            short_tokens_df.groupBy("n")
            .count()
            .toArrow()
            .sort_by([("n", "descending")])
            .columns,
        )
        cached = short_tokens_df.filter(
            F.col("n")
            > int(frequencies[num_tokens.cumsum() > _HELD_TOKENS].max(initial=0))
        ).toArrow()
        tokens = cached["token"].combine_chunks()
        hashes, indices = np.unique(_hashes(tokens), return_index=True)
        return cls(hashes, tokens.take(indices), to_numpy_vector(cached["n"])[indices])

    def look_up(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's count, or 0 on a cache miss. Compares token text to rule out hash collisions."""
        if not len(self.hashes):
            return np.zeros(len(tokens), np.int64)
        indices = np.searchsorted(self.hashes[:-1], _hashes(tokens))
        return self.counts[indices] * to_numpy_vector(
            pc.equal(self.tokens.take(indices), tokens)
        )


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: token counts (`token`, `n`), the tokens with their own ids, and network parameters.

    `class_sizes` holds each hashed class's total count, including the pseudo-count in `reserves` for OOV tokens.
    `spelling` holds the conditional log-probabilities of the byte bigram model.
    """

    counts: DataFrame
    commonest: pa.Array
    class_sizes: np.ndarray
    reserves: np.ndarray
    spelling: np.ndarray
    values: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace the text column with the `n_tokens`, `log_likelihood` and `pseudo_perplexity` of each full text.

        The log-likelihood is the sum of each token's natural log-probability given two tokens on either side. Null
        or blank texts have no tokens, a log-likelihood of 0 and a null perplexity. All rows and other columns are
        preserved, and duplicate rows get the same score up to single precision. Frequent tokens would be hot join
        keys, so their counts are cached in every task. Each text's remaining distinct tokens are shuffled and joined
        with their counts.
        """
        partial_col, row_id_col = (
            f"{unique_column_name(docs)}_{name}" for name in ("part", "row")
        )
        score_udf = chunked_udf(
            self._scorer(_HeldCounts.of(self.counts)), _PARTIAL_SCORE_SCHEMA
        )
        temp_cols = {
            partial_col: score_udf(sanitize_text(text)),
            row_id_col: F.monotonically_increasing_id(),
        }
        # Materialise so that both sides of the join see the same row ids.
        partial_df = staged(docs.withColumns(temp_cols).drop(text))
        uncached_df = partial_df.select(
            row_id_col, F.inline(f"{partial_col}.classed")
        ).join(self.counts.hint("merge"), "token", "left")
        sums_df = uncached_df.groupBy(row_id_col).agg(
            F.sum(F.col("times") * F.coalesce(F.log("n"), "unseen")).alias("counted")
        )
        n_tokens = partial_df[partial_col]["n_tokens"]
        log_likelihood = partial_df[partial_col]["partial"] + F.coalesce(
            sums_df["counted"], F.lit(0.0)
        )
        return partial_df.join(sums_df.hint("merge"), row_id_col, "left").select(
            *(
                partial_df[name]
                for name in partial_df.columns
                if name not in (partial_col, row_id_col)
            ),
            n_tokens.alias("n_tokens"),
            log_likelihood.alias("log_likelihood"),
            F.when(
                n_tokens > 0, F.exp(F.least(-log_likelihood / n_tokens, F.lit(700.0)))
            ).alias("pseudo_perplexity"),
        )

    def _scorer(self, count_cache: _HeldCounts) -> Callable[[pa.Array], pa.StructArray]:
        """Build a function that computes each text's log-likelihood, excluding log-counts of uncached hashed tokens.

        Those tokens are listed in `classed`, each with an `unseen` value that replaces its log-count if it is OOV.
        """
        frequent_tokens = self.commonest
        bigram_log_probs = self.spelling
        params = self.values
        log_sizes, log_reserves = (
            np.pad(np.log(array), (NUM_FREQUENT_TOKENS, 0))
            for array in (self.class_sizes, self.reserves)
        )

        def score_batch(texts: pa.Array) -> pa.StructArray:
            tokens = _tokenize(texts)
            network = WindowNetwork(params)
            distinct, indices = tokens.distinct()
            token_ids = _encode_tokens(distinct, frequent_tokens)
            counts = np.where(
                token_ids < NUM_FREQUENT_TOKENS, 1, count_cache.look_up(distinct)
            )
            targets = token_ids[indices]
            log_probs = (np.log(np.maximum(counts, 1)) - log_sizes[token_ids])[indices]
            windows = _build_context_windows(targets, tokens)
            order = np.argsort(targets, kind="stable")
            for start in range(0, len(order), _TOKEN_BATCH_SIZE):
                batch = order[start : start + _TOKEN_BATCH_SIZE]
                log_probs[batch] += network.log_chances(
                    windows.take(batch, axis=0), targets[batch]
                )
            cache_misses = np.flatnonzero((counts == 0)[indices])
            pair_keys, pair_counts = np.unique(
                tokens.owners_at(cache_misses) << 32 | indices[cache_misses],
                return_counts=True,
            )
            row_ids = pair_keys >> 32
            rare_indices = pair_keys & 0xFFFFFFFF
            rare_tokens = distinct.take(rare_indices)
            bigrams, offsets = _byte_bigrams(rare_tokens)
            oov_log_counts = log_reserves[token_ids[rare_indices]] + segment_sums(
                bigram_log_probs[bigrams], offsets
            )
            uncached = to_struct_array(
                token=rare_tokens,
                times=pair_counts,
                unseen=oov_log_counts.astype(np.float32),
            )
            uncached = to_list_array(
                uncached, np.bincount(row_ids, minlength=len(texts))
            )
            return to_struct_array(
                n_tokens=tokens.counts,
                partial=segment_sums(log_probs, tokens.bounds),
                classed=uncached,
            )

        return score_batch

    def _trained(
        self,
        texts_df: DataFrame,
        mask_rate: float,
        batch_rows: int,
        rate: float,
        seed: int,
    ) -> "MaskedModel":
        """Train one network replica per partition and average the replicas, weighted by masked token count."""
        frequent_tokens = self.commonest
        params = self.values

        def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            network = WindowNetwork(params.copy())
            rng = np.random.default_rng(seed)
            num_masked = 0
            optimiser = Adam([network.values], rate, damping=1e-5)
            grad_buffer = WindowNetwork(np.empty_like(params))
            for tokens in (
                _tokenize(batch["text"][rows])
                for batch in batches
                for rows in iter_chunk_slices(batch["text"])
            ):
                distinct, indices = tokens.distinct()
                targets = _encode_tokens(distinct, frequent_tokens)[indices]
                windows = _build_context_windows(targets, tokens)
                masked_positions = rng.permutation(
                    np.flatnonzero(rng.random(len(targets)) < mask_rate)
                )
                for mini_batch in filter(
                    len,
                    np.array_split(
                        masked_positions, len(masked_positions) // batch_rows + 1
                    ),
                ):
                    mini_batch = mini_batch[
                        targets.take(mini_batch).argsort(kind="stable")
                    ]
                    optimiser.step(
                        [
                            network.gradient(
                                windows.take(mini_batch, axis=0),
                                targets.take(mini_batch),
                                grad_buffer,
                            )
                        ]
                    )
                num_masked += len(masked_positions)
            return np.append((network.values - params) * num_masked, num_masked)

        sums = _summed(texts_df, train_partition, NUM_PARAMETERS + 1)
        return replace(
            self, values=(self.values + sums[:-1] / max(sums[-1], 1)).astype(np.float32)
        )


def _build_context_windows(token_ids: np.ndarray, tokens: TokenizedTexts) -> np.ndarray:
    """Return a row of surrounding token ids for each token, padded with `PAD_ID` at text boundaries."""
    positions = np.arange(len(token_ids)) + REACH * (tokens.owners + 1)
    padded_ids = np.full(len(token_ids) + REACH * len(tokens.bounds), PAD_ID, np.int16)
    padded_ids[positions] = token_ids
    return np.stack(
        [padded_ids.take(positions + offset) for offset in _CONTEXT_OFFSETS], axis=1
    )


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"], 4 * CHUNK_BYTES)
        ):
            tokens, counts = _tokenize(chunk).strings.value_counts().flatten()
            yield pa.record_batch([tokens.cast(pa.string()), counts], ["token", "n"])

    return (
        texts_df.mapInArrow(count_partition, "token string, n bigint")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )


def _init_model_from_counts(texts_df: DataFrame, seed: int) -> MaskedModel:
    """Initialise a model from corpus token counts, before any training on context windows."""
    counts_df = staged(_count_tokens(texts_df))
    frequent_tokens = (
        counts_df.orderBy(F.desc("n"), "token")
        .limit(NUM_FREQUENT_TOKENS)
        .toArrow()["token"]
        .combine_chunks()
    )

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        unigram_counts = np.zeros(VOCAB_SIZE)
        singleton_counts = np.zeros(VOCAB_SIZE)
        bigram_counts = np.zeros(2**16)
        for batch in batches:
            token_ids, (bigrams, offsets) = _encode_tokens(
                batch["token"], frequent_tokens
            ), _byte_bigrams(batch["token"])
            counts = to_numpy_vector(batch["n"])
            unigram_counts += np.bincount(token_ids, counts, VOCAB_SIZE)
            singleton_counts += np.bincount(token_ids, counts == 1, VOCAB_SIZE)
            bigram_counts += np.bincount(
                bigrams,
                np.repeat(
                    counts * (token_ids >= NUM_FREQUENT_TOKENS), np.diff(offsets)
                ),
                2**16,
            )
        return np.concatenate([unigram_counts, singleton_counts, bigram_counts])

    unigram_counts, singleton_counts, bigram_counts = np.split(
        _summed(counts_df, aggregate_counts, 2 * VOCAB_SIZE + 2**16),
        [VOCAB_SIZE, 2 * VOCAB_SIZE],
    )
    smoothed = bigram_counts.reshape(256, 256) + 0.1
    bigram_log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).ravel()
    # Good-Turing estimate: OOV tokens occur about as often as tokens seen exactly once (Good 1953).
    oov_counts = singleton_counts[NUM_FREQUENT_TOKENS:] + 1
    params = WindowNetwork.from_counts(unigram_counts, seed).values
    return MaskedModel(
        counts_df,
        frequent_tokens,
        unigram_counts[NUM_FREQUENT_TOKENS:] + oov_counts,
        oov_counts,
        bigram_log_probs,
        params,
    )


def fit_masked_model(
    docs: DataFrame,
    text: str = "text",
    mask_rate: float = 1.0,
    passes: int = 3,
    batch_rows: int = 1024,
    rate: float = 0.02,
    seed: int = 0,
) -> MaskedModel:
    """Fit a masked language model on every document in the corpus, without sampling documents.

    All tokens are counted first. Documents are then split by hash into `passes` shards, which together make up one
    epoch. Each token is a prediction target once, unless `mask_rate` selects only a fraction of them. The network
    replicas from all tasks are averaged after each pass (McDonald et al. 2010), so the result depends slightly on
    partitioning. Null texts are treated as empty, rows are not deduplicated, and other columns are ignored. An empty
    corpus gives a model that is uniform over token ids.
    """
    texts_df = docs.select(sanitize_text(text).alias("text"))
    model = _init_model_from_counts(texts_df, seed)
    for pass_index in range(passes):
        shard_df = texts_df.filter(F.pmod(F.xxhash64("text"), passes) == pass_index)
        model = model._trained(
            shard_df,
            mask_rate,
            batch_rows,
            rate * (1 - pass_index / (passes + 1)),
            seed + pass_index,
        )
    return model
