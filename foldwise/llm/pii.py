"""PII detection using weak supervision (Ratner et al. 2016), with no labelled data required.

Labelers vote on candidate spans. Expectation-maximisation over the votes from the whole corpus estimates each
labeler's reliability, and the resulting probabilistic labels are used to train a span classifier.
"""

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.batches import to_list_array, to_numpy_vector
from foldwise.llm.arrays import flatten_lists, offsets_to_segment_ids, segment_sums
from foldwise.llm.columns import (
    ColumnOrName,
    to_struct_array,
    chunked_udf,
    replace_spans,
    sanitize_text,
)
from foldwise.llm.pii_labelers import CONTEXT_CHARACTERS, PII_TYPES, LABELERS, PiiType
from foldwise.llm.training import Adam, sigmoid
from foldwise.runtime import checkpoint_to_shared_dir

FEATURE_BUCKETS = 2**16
# Prior pseudo-counts of correct and incorrect votes for each labeler.
_PRIOR_RIGHT, _PRIOR_WRONG = 16, 4
# Clip reliabilities so that labelers that always agree (e.g. on a corpus with one span type) cannot dominate the rest.
_RELIABILITY_RANGE = (0.55, 0.95)
# Fraction of votes dropped at each training step, so the model also learns to rely on shape and context features.
_VOTE_DROPOUT_RATE = 0.3
# Use large chunks: the `gate` prefilters need no intermediate arrays and are recompiled for every chunk.
_CHUNK_BYTES = 8 * 2**20

_EVIDENCE_SCHEMA = "array<struct<kind:string,votes:array<tinyint>,features:array<int>>>"
_SPANS_SCHEMA = (
    "array<struct<kind:string,start:bigint,end:bigint,certain:boolean,chance:double>>"
)


class _Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool
    votes: tuple[int, ...]
    features: list[int]


_CANDIDATE_FIELD_TYPES = [
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.bool_(),
    pa.list_(pa.int8()),
    pa.list_(pa.int32()),
]
_CANDIDATE_LIST_TYPE = pa.list_(
    pa.struct(list(zip(_Candidate._fields, _CANDIDATE_FIELD_TYPES)))
)


def _propose_spans(text: str, pii_type: PiiType) -> Iterator[_Candidate]:
    """Yield candidates of one PII type, with votes and hashed features (shape, length and two preceding words)."""
    for start, end in pii_type.spans(text):
        span = text[start:end]
        context = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        votes = pii_type.votes(span, context)
        shape = re.sub("[0-9]+", "9", re.sub(r"[^\W0-9]+", "a", span))
        raw_features = [
            f"shape {shape}",
            f"size {len(span).bit_length()}",
            *re.findall(r"\w+", context.lower())[-2:],
        ]
        features = [
            zlib.crc32(f"{pii_type.name} {feature}".encode()) % FEATURE_BUCKETS
            for feature in raw_features
        ]
        yield _Candidate(pii_type.name, start, end, votes[0] == 1, votes, features)


def _drop_covered_spans(candidates: list[_Candidate]) -> list[_Candidate]:
    """Drop uncertain spans that are fully contained in a certain span."""
    certain = sorted((span.start, span.end) for span in candidates if span.certain)
    starts = [start for start, _ in certain]
    max_ends = [0, *accumulate((end for _, end in certain), max)]
    return [
        span
        for span in candidates
        if span.certain or max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _extract_candidates(texts: pa.Array) -> pa.ListArray:
    """Return each text's candidates, ordered by type and start. Only texts matching a type's `gate` are searched."""
    gate_matches = np.column_stack(
        [
            to_numpy_vector(pc.match_substring_regex(texts, pii_type.gate))
            for pii_type in PII_TYPES
        ]
    )
    candidates = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(gate_matches.any(axis=1)):
        text = texts[row].as_py()
        candidates[row] = _drop_covered_spans(
            [
                span
                for i in np.flatnonzero(gate_matches[row])
                for span in _propose_spans(text, PII_TYPES[i])
            ]
        )
    return pa.array(candidates, _CANDIDATE_LIST_TYPE)


def _vote_matrix(votes: pa.Array) -> np.ndarray:
    return flatten_lists(votes)[0].reshape(-1, len(LABELERS))


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, from distinct vote patterns and their counts."""
    reliabilities = np.full(
        votes.shape[1], _PRIOR_RIGHT / (_PRIOR_RIGHT + _PRIOR_WRONG)
    )
    total_votes = counts @ (votes != 0) + _PRIOR_RIGHT + _PRIOR_WRONG
    delta = 1.0
    while delta > 1e-7:
        probs = sigmoid(votes @ _log_odds(reliabilities))
        expected_correct = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (
            votes < 0
        )
        updated = np.clip(
            (expected_correct + _PRIOR_RIGHT) / total_votes, *_RELIABILITY_RANGE
        )
        reliabilities, delta = updated, np.abs(updated - reliabilities).max()
    return reliabilities


@dataclass(frozen=True)
class PiiModel:
    """Labeler reliabilities and the logistic span classifier's weights for votes and hashed features."""

    reliabilities: dict[str, float]
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def _chances(
        self, votes: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            votes @ self.vote_weights
            + segment_sums(self.feature_weights[buckets], offsets)
        )

    def spans(self, text: ColumnOrName, threshold: float = 0.7) -> Column:
        """Return the PII spans in each full text as structs of `kind`, `start`, `end`, `certain` and `chance`.

        Valid emails, IP addresses, card numbers and international phone numbers are `certain` and always included;
        invalid ones never are. Other types are included if their probability (`chance`) is at least `threshold`.
        Spans are ordered by type and then start, and spans of different types may overlap. Offsets are in code points
        with exclusive ends. Null or empty texts have no spans. Rows are processed independently, so duplicate rows
        get identical spans and no shuffle is needed.
        """
        return chunked_udf(
            lambda texts: self._spans(texts, threshold), _SPANS_SCHEMA, _CHUNK_BYTES
        )(sanitize_text(text))

    def redacted(self, text: ColumnOrName, threshold: float = 0.7) -> Column:
        """Replace each of the text's `spans` with a type placeholder such as `[EMAIL]`, merging overlapping spans."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            return replace_spans(
                texts,
                self._spans(texts, threshold),
                lambda span: f"[{span['kind'].upper()}]",
            )

        return F.coalesce(
            chunked_udf(redact_batch, "string", _CHUNK_BYTES)(sanitize_text(text)), text
        )

    def _spans(self, texts: pa.Array, threshold: float) -> pa.ListArray:
        candidates = _extract_candidates(texts)
        unvalidated_types = pa.array(
            [pii_type.name for pii_type in PII_TYPES if pii_type.valid is None]
        )
        kind, start, end, certain, votes, features = pc.list_flatten(
            candidates
        ).flatten()
        probs = self._chances(_vote_matrix(votes), *flatten_lists(features))
        is_pii = to_numpy_vector(certain) | to_numpy_vector(
            pc.is_in(kind, unvalidated_types)
        ) & (probs >= threshold)
        spans = to_struct_array(
            kind=kind, start=start, end=end, certain=certain, chance=probs
        ).filter(is_pii)
        return to_list_array(
            spans, segment_sums(is_pii, to_numpy_vector(candidates.offsets))
        )


def _sample_candidates(
    counts_df: DataFrame, strata: pa.Table, max_examples: int
) -> pa.Table:
    """Sample up to `max_examples` distinct candidates by hash, round-robin across the (kind, votes) `strata`."""
    sizes = to_numpy_vector(strata["size"])
    hash_col = F.xxhash64("kind", "votes", "features")
    num_rounds = bisect_right(
        range(max_examples),
        max_examples,
        key=lambda quota: np.minimum(sizes, quota).sum(),
    )
    joined_df = counts_df.join(
        F.broadcast(counts_df.sparkSession.createDataFrame(strata)), ["kind", "votes"]
    )
    # Downsample large strata to about twice their quota before the shuffle, so no task has to rank one in full.
    downsampled_df = joined_df.filter(
        (hash_col / 2.0**64 + 0.5) * F.col("size") < 2 * num_rounds + 64
    )
    stratum_rank = F.row_number().over(
        Window.partitionBy("kind", "votes").orderBy(hash_col)
    )
    return (
        downsampled_df.withColumn("turn", stratum_rank)
        .orderBy("turn", hash_col)
        .limit(max_examples)
        .toArrow()
    )


def fit_pii_model(
    docs: DataFrame,
    text: str = "text",
    max_examples: int = 50_000,
    l2_penalty: float = 0.03,
    steps: int = 150,
    seed: int = 0,
) -> PiiModel:
    """Fit a PII model on an unlabelled corpus.

    Reliabilities are estimated from the votes on every candidate in the corpus, aggregated in Spark into at most 3^6
    distinct vote patterns. The classifier is trained on up to `max_examples` equally weighted distinct candidates.
    These are sampled by hash and stratified evenly by type and vote pattern, so duplicates are not oversampled and
    rare types stay represented. The classifier is initialised to the weighted vote and falls back to it for cases
    with no training examples, as with an empty corpus. Null texts are treated as empty, and other columns are ignored.
    """

    def extract_evidence(texts: pa.Array) -> pa.ListArray:
        candidates = _extract_candidates(texts)
        kind, *_, votes, features = pc.list_flatten(candidates).flatten()
        return pa.ListArray.from_arrays(
            candidates.offsets,
            to_struct_array(kind=kind, votes=votes, features=features),
        )

    candidates_df = docs.select(
        F.inline(
            chunked_udf(extract_evidence, _EVIDENCE_SCHEMA, _CHUNK_BYTES)(
                sanitize_text(text)
            )
        )
    )
    counts_df = checkpoint_to_shared_dir(
        candidates_df.groupBy("kind", "votes", "features").count()
    )
    patterns = (
        counts_df.groupBy("kind", "votes")
        .agg(F.sum("count").alias("count"), F.count("*").alias("size"))
        .toArrow()
    )
    examples = _sample_candidates(
        counts_df, patterns.drop_columns("count"), max_examples
    )
    reliabilities = estimate_reliabilities(
        _vote_matrix(patterns["votes"]), to_numpy_vector(patterns["count"])
    )

    votes, (buckets, offsets) = _vote_matrix(examples["votes"]), flatten_lists(
        examples["features"]
    )
    initial_weights = _log_odds(reliabilities)
    example_ids = offsets_to_segment_ids(offsets)
    rng = np.random.default_rng(seed)
    model = PiiModel(
        dict(zip(LABELERS, reliabilities.tolist())),
        initial_weights.copy(),
        np.zeros(FEATURE_BUCKETS),
    )
    targets = sigmoid(votes @ initial_weights)
    optimiser = Adam([model.vote_weights, model.feature_weights], 0.03, 1e-3)
    for _ in range(steps if len(targets) else 0):
        masked_votes = votes * (rng.random(votes.shape) >= _VOTE_DROPOUT_RATE)
        errors = (model._chances(masked_votes, buckets, offsets) - targets) / len(
            targets
        )
        vote_grad = errors @ masked_votes
        feature_grad = np.bincount(buckets, errors[example_ids], FEATURE_BUCKETS)
        optimiser.step(
            [
                vote_grad + l2_penalty * (model.vote_weights - initial_weights),
                feature_grad + l2_penalty * model.feature_weights,
            ]
        )
    return model


def redact(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Redact PII in the text column, keeping all rows. Other columns, nulls and texts without PII are unchanged."""
    return docs.withColumn(text, model.redacted(text))
