"""Language identification using averaged subword embeddings and a linear softmax (Joulin et al. 2017)."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import to_list_array, to_numpy_vector
from foldwise.llm.arrays import (
    lengths_to_offsets,
    decode_code_points,
    flatten_strings,
    flatten_lists,
    splitmix64,
    segment_sums,
)
from foldwise.llm.columns import (
    ColumnOrName,
    to_struct_array,
    chunked_udf,
    iter_chunk_slices,
    sanitize_text,
)
from foldwise.llm.training import scatter_add_rows, hash_sample, mini_batches, softmax
from foldwise.llm.words import LETTERS, split_words
from foldwise.operators.lookups import lookup_join

UNDETERMINED = "und"
# Subwords are character n-grams of a space-padded word, up to this length. Bucket 0 is reserved for "no subword".
LONGEST_SUBWORD, BUCKETS = 4, 2**17
# Maximum passage lengths in characters. Training texts are split into passages, at whitespace where possible.
PASSAGE_LENGTHS = (16, 48, 144)

_BATCH_ROWS, _LEAST_STEPS = 64, 400
# For each language, sample one document per this many requested passages.
_MAX_PASSAGES_PER_DOCUMENT = 40
# One fold of the documents is held out from training and used for calibration.
_CALIBRATION_FOLDS = 5


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the subword hash buckets (one row per length, one column per start character) and the word offsets."""
    words = pc.utf8_lower(words)
    lengths = to_numpy_vector(pc.utf8_length(words))
    code_points = np.insert(
        decode_code_points(flatten_strings(words)[0]),
        np.repeat(lengths_to_offsets(lengths), 2)[1:-1],
        ord(" "),
    )
    offsets = lengths_to_offsets(lengths + 2)
    remaining_chars = np.repeat(offsets[1:], lengths + 2) - np.arange(len(code_points))
    hashes = np.zeros(len(code_points), np.uint64)
    buckets = np.empty((LONGEST_SUBWORD, len(code_points)), np.int32)
    for shift in range(LONGEST_SUBWORD):
        hashes = splitmix64(hashes + np.roll(code_points, -shift))
        buckets[shift] = np.maximum(hashes & BUCKETS - 1, 1) * (remaining_chars > shift)
    buckets[0, code_points == ord(" ")] = 0
    return buckets, offsets


def _extract_subword_features(texts: pa.Array) -> pa.ListArray:
    """Return the hash buckets of all subwords in each text."""
    words = split_words(texts, LETTERS, wide_marks=True)
    buckets, offsets = _hash_subwords(words.strings)
    return to_list_array(
        pa.array(buckets.T[buckets.T > 0]),
        segment_sums((buckets > 0).sum(axis=0), offsets[words.bounds]),
    )


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings and softmax weights, with a calibrated temperature and rejection threshold (`least_score`)."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.5

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of each full text's most likely `lang`, its calibrated `score` and a `rejected` flag.

        Text that is null or has no letters, or any text if the model is untrained, is labelled `und`, scores 0 and
        is rejected. Ties are broken alphabetically. Duplicate rows get identical results, and no shuffle is needed.
        """
        return chunked_udf(
            self._identify, "struct<lang:string,score:double,rejected:boolean>"
        )(sanitize_text(text))

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, LETTERS, wide_marks=True)
        vocabulary, indices = words.distinct()
        buckets, offsets = _hash_subwords(vocabulary)
        word_vectors = segment_sums(
            sum(self.embeddings.take(row, axis=0) for row in buckets), offsets
        )
        counts = segment_sums(
            segment_sums((buckets > 0).sum(axis=0), offsets)[indices], words.bounds
        )
        means = (
            segment_sums(word_vectors.take(indices, axis=0), words.bounds)
            / np.maximum(counts, 1)[:, None]
        )
        probs = softmax(means @ self.weights / self.temperature)
        is_classifiable = to_numpy_vector(
            pc.match_substring_regex(texts, r"\pL")
        ) & bool(self.languages)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            (probs.argmax(axis=1) + 1) * is_classifiable
        )
        scores = probs.max(axis=1) * is_classifiable
        return to_struct_array(
            lang=predictions, score=scores, rejected=scores < self.least_score
        )

    def _means(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        counts = np.maximum(np.diff(offsets), 1).astype(np.float32)
        return (
            segment_sums(self.embeddings.take(buckets, axis=0), offsets)
            / counts[:, None]
        )

    def _descend(self, features: pa.ListArray, labels: np.ndarray, rate: float) -> None:
        """Run one step of stochastic gradient descent on the log loss."""
        buckets, offsets = flatten_lists(features)
        means = self._means(buckets, offsets)
        counts = np.diff(offsets)
        logit_grads = softmax(means @ self.weights)
        logit_grads[np.arange(len(labels)), labels] -= 1
        embedding_grads = (
            logit_grads
            @ self.weights.T
            / np.maximum(counts, 1).astype(np.float32)[:, None]
        )
        scatter_add_rows(
            self.embeddings, buckets, np.repeat(-rate * embedding_grads, counts, axis=0)
        )
        self.weights[:] -= rate / len(labels) * means.T @ logit_grads


def calibrate(
    logits: np.ndarray, labels: np.ndarray, precision: float
) -> tuple[float, float]:
    """Return the temperature that minimises log loss and the lowest score threshold that achieves `precision`.

    Labels are smoothed with one uniform pseudo-observation, so a few easy passages do not make the model
    overconfident. The threshold is at least 0.5, so a prediction less likely than all others combined is rejected.
    """
    num_classes = logits.shape[1]
    targets = (np.eye(num_classes)[labels] * len(labels) + 1 / num_classes) / (
        len(labels) + 1
    )
    losses = {
        t: -(targets * np.log(softmax(logits / t) + 1e-300)).sum()
        for t in np.geomspace(1 / 16, 16, 81)
    }
    temperature = min(losses, key=losses.get)
    probs = softmax(logits / temperature)
    order = np.argsort(-probs.max(axis=1))
    precision_at_k = np.cumsum((probs.argmax(axis=1) == labels)[order]) / np.arange(
        1, len(order) + 1
    )
    return float(temperature), max(
        float(probs.max(axis=1)[order][precision_at_k >= precision].min(initial=1)), 0.5
    )


def _sample_passages(
    docs: DataFrame, text_col: str, label_col: str, max_passages: int
) -> pa.Table:
    """Sample up to `max_passages` passages from any position in roughly equally many distinct texts per language."""
    labelled = docs.select(
        F.col(label_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).dropna()
    text_hash = F.xxhash64("text")
    # Duplicate texts have the same hash, so they are counted once and split into passages once.
    lang_counts = labelled.groupBy("lang").agg(
        F.count_distinct(text_hash).alias("size")
    )
    is_sampled = (
        F.pmod(text_hash, 2**40) / 2**40 * F.col("size")
        < max_passages / _MAX_PASSAGES_PER_DOCUMENT
    )
    sampled_docs = (
        lookup_join(labelled, lang_counts, "lang", "text")
        .filter(is_sampled)
        .select("lang", "text")
        .distinct()
    )
    patterns = F.array(
        *(
            F.lit(rf"(?s)\S.{{0,{max_len - 1}}}(?!\S)|\S{{{max_len}}}")
            for max_len in PASSAGE_LENGTHS
        )
    )
    passage_array = F.regexp_extract_all(
        "text", F.get(patterns, F.pmod(text_hash, len(PASSAGE_LENGTHS)).cast("int")), 0
    )
    is_calibration = F.pmod(text_hash, _CALIBRATION_FOLDS) == 0
    passages = sampled_docs.select(
        "lang", is_calibration.alias("calibrates"), passage_array.alias("passages")
    )
    passages = passages.select(
        "lang", "calibrates", F.explode_outer("passages").alias("text")
    )
    return hash_sample(
        passages.filter(F.col("text").rlike(r"\p{L}")).distinct(),
        max_passages,
        *passages.columns,
    ).toArrow()


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_passages: int = 40_000,
    dimensions: int = 16,
    epochs: int = 3,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on at most `max_passages` distinct short passages of the labelled documents.

    Using passages bounds the sample size in bytes and trains the model to handle short texts. A fifth of the
    documents is held out to calibrate the temperature and the lowest score threshold that achieves `precision`.
    Rows with a null label or no letters are ignored, as are any other columns.
    """
    sample = _sample_passages(docs, text_col, label_col, max_passages)
    rng = np.random.default_rng(seed)
    languages, labels = np.unique(to_numpy_vector(sample["lang"]), return_inverse=True)
    weights = rng.normal(0, 0.5, (dimensions, max(len(languages), 1))).astype(
        np.float32
    )
    model = LanguageModel(
        languages.tolist(), np.zeros((BUCKETS, dimensions), np.float32), weights
    )
    if not len(sample):
        return model

    texts = sample["text"].combine_chunks()
    is_calibration = to_numpy_vector(sample["calibrates"])
    features = pa.concat_arrays(
        [
            _extract_subword_features(texts[rows])
            for rows in iter_chunk_slices(texts, 2**17)
        ]
    )
    is_calibration = is_calibration & np.isin(labels, labels[~is_calibration])
    train_rows = np.flatnonzero(~is_calibration)
    calibration_rows = np.flatnonzero(is_calibration)
    num_steps = max(epochs * len(train_rows) // _BATCH_ROWS, _LEAST_STEPS)
    for step, batch in enumerate(
        mini_batches(len(train_rows), _BATCH_ROWS, num_steps, rng)
    ):
        model._descend(
            features.take(train_rows[batch]),
            labels[train_rows[batch]],
            rate=1 - step / num_steps,
        )
    if not len(calibration_rows):
        return model
    means = [
        model._means(*flatten_lists(features.take(rows)))
        for rows in np.array_split(calibration_rows, len(calibration_rows) // 1024 + 1)
    ]
    temperature, min_score = calibrate(
        np.vstack(means).astype(np.float64) @ weights,
        labels[calibration_rows],
        precision,
    )
    return replace(model, temperature=temperature, least_score=min_score)
