"""Shared training utilities for the corpus models: bounded sampling of labelled rows and gradient descent."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.runtime import staged

# Sized so that a block of parameters, with its gradients and moments, stays in the CPU cache during an update.
_PARAMETER_BLOCK_SIZE = 2**15


def _prefilter_sample(
    df: DataFrame, key_hash: Column, size: int, total: int
) -> DataFrame:
    """Filter by a `key_hash` threshold that keeps at least `size` rows, aiming for about twice as many.

    Falls back to all rows if no such threshold is found.
    """
    target_size = 2 * size + 64
    fraction = target_size / max(total, 1)
    while fraction < 1:
        filtered_df = staged(df.filter(key_hash < int(fraction * 2**64) - 2**63))
        if (row_count := filtered_df.count()) >= size:
            return filtered_df
        fraction *= target_size / (row_count + 1)
    return df


def hash_sample(df: DataFrame, size: int, *keys: str, total: int = 0) -> DataFrame:
    """Sample at most `size` rows by a hash of their keys, so the result is independent of file layout.

    For a large table, pass its exact or estimated row count as `total`. Most rows are then filtered out at the scan,
    before any grouping by the keys; otherwise every task sends `size` rows to a single partition. The sample is the
    same either way.
    """
    key_hash = F.xxhash64(*keys)
    return (
        _prefilter_sample(df, key_hash, size, total)
        .orderBy(key_hash, *keys)
        .limit(size)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, size: int, **inputs: Column
) -> DataFrame:
    """Return the `doc_id`, `label` and named inputs of at most `size` labelled ids. Only sampled text is shuffled.

    `labels` holds `doc_id` and `label`. Rows with a null id or a label other than 0 or 1 are ignored, and
    conflicting labels resolve to 1. Documents that share an id are deduplicated by keeping the maximum inputs.
    """
    valid_labels_df = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    unique_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sample_df = hash_sample(
        unique_labels_df, size, "doc_id", total=valid_labels_df.count()
    )
    inputs_df = docs.select(
        "doc_id",
        F.struct(*(column.alias(name) for name, column in inputs.items())).alias(
            "inputs"
        ),
    )
    examples_df = (
        inputs_df.join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("inputs").alias("inputs"))
    )
    return examples_df.select("doc_id", "label", "inputs.*").repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )


def mini_batches(
    num_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield a mini-batch of row indices for each step, reshuffling every epoch."""
    pending = np.empty(0, np.int64)
    for _ in range(steps):
        if len(pending) < batch_size:
            pending = np.concatenate([pending, rng.permutation(num_rows)])
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        yield batch


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def scatter_add_rows(matrix: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add `rows` to `matrix` at `indices` in place, accumulating over duplicate indices."""
    width = matrix.shape[1]
    np.add.at(
        matrix.reshape(-1),
        (indices[:, None] * width + np.arange(width)).ravel(),
        rows.ravel(),
    )


class Adam:
    """The Adam optimiser (Kingma and Ba 2015). Updates the parameter arrays in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, damping: float = 1e-8
    ):
        self.parameters = parameters
        self.rate = rate
        self.damping = damping
        self.steps = 0
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step, given a gradient for each parameter array."""
        self.steps += 1
        rate = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for param, exp_avg, exp_avg_sq, gradient in zip(
            self.parameters, self.means, self.squares, gradients, strict=True
        ):
            grad = (
                gradient
                if np.shape(gradient) == param.shape
                else np.broadcast_to(gradient, param.shape)
            )
            block_rows = max(
                1, _PARAMETER_BLOCK_SIZE // (math.prod(param.shape[1:]) or 1)
            )
            for start in range(0, len(param), block_rows):
                self._move(
                    rate,
                    *[
                        array[start : start + block_rows]
                        for array in (param, exp_avg, exp_avg_sq, grad)
                    ],
                )

    def _move(
        self,
        rate: float,
        param: np.ndarray,
        exp_avg: np.ndarray,
        exp_avg_sq: np.ndarray,
        grad: np.ndarray,
    ) -> None:
        delta = grad - exp_avg
        delta *= 0.1
        exp_avg += delta
        np.square(grad, out=delta)
        delta -= exp_avg_sq
        delta *= 0.01
        exp_avg_sq += delta
        denom = np.sqrt(
            exp_avg_sq, out=delta if delta.dtype == exp_avg_sq.dtype else None
        )
        denom += self.damping
        param -= np.divide(rate * exp_avg, denom, out=denom)
