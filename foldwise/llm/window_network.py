"""A small neural network that predicts a masked token from its left and right context."""

import math
from collections.abc import Sequence
from functools import cache
from itertools import accumulate, pairwise

import numpy as np

# Two-level hierarchical softmax: predict a token group, then a member of that group.
GROUPS = MEMBERS = 64
VOCAB_SIZE = GROUPS * MEMBERS
# Padding token for window positions before the start or after the end of the text.
PAD_ID = VOCAB_SIZE
REACH, EMBEDDING, HIDDEN = 2, 16, 32

_PARAMETER_SHAPES = [
    (VOCAB_SIZE + 1, EMBEDDING),
    (2 * REACH * EMBEDDING, HIDDEN),
    (HIDDEN,),
    (HIDDEN, GROUPS),
    (GROUPS,),
    (GROUPS, HIDDEN, MEMBERS),
    (GROUPS, MEMBERS),
]
NUM_PARAMETERS = sum(map(math.prod, _PARAMETER_SHAPES))
_PARAMETER_SLICES = [
    slice(*bounds)
    for bounds in pairwise(accumulate(map(math.prod, _PARAMETER_SHAPES), initial=0))
]
_GROUP_OFFSETS = np.arange(0, VOCAB_SIZE + 1, MEMBERS, np.int16)
# Clipping keeps exp() within float32 range and is cheaper than subtracting each row's maximum logit.
_MAX_LOGIT = 70


def _exp_and_sum_inplace(logits: np.ndarray) -> np.ndarray:
    """Exponentiate the logits in place and return the row sums."""
    return np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype)


def _flat_target_indices(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each row's target in the flattened logits."""
    return np.arange(0, logits.size, logits.shape[1]) + targets


def _log_softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log probability of each row's target. Overwrites `logits`."""
    return logits.take(_flat_target_indices(logits, targets)) - np.log(
        _exp_and_sum_inplace(logits)
    )


def _cross_entropy_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute, in place, the gradient of each row's cross-entropy loss with respect to its logits."""
    logits /= _exp_and_sum_inplace(logits)[:, None]
    logits.reshape(-1)[_flat_target_indices(logits, targets)] -= 1
    return logits


def _add_bias_and_clip(logits: np.ndarray, bias: np.ndarray) -> np.ndarray:
    logits += bias
    return logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)


def _split_by_group(targets: np.ndarray, *arrays: np.ndarray) -> list[list[np.ndarray]]:
    """Split each array's rows into one view per token group. `targets` must be sorted."""
    offsets = targets.searchsorted(_GROUP_OFFSETS).tolist()
    group_slices = list(map(slice, offsets, offsets[1:]))
    return [[array[group_slice] for group_slice in group_slices] for array in arrays]


def _grouped_matmul(
    lefts: Sequence[np.ndarray],
    rights: Sequence[np.ndarray],
    outputs: Sequence[np.ndarray],
) -> None:
    """Write each group's matrix product to `outputs`. Call overhead dominates, so only this step loops over groups."""
    for left, right, out in zip(lefts, rights, outputs):
        left.dot(right, out)


@cache
def _flat_index_grid(shape: tuple[int, int]) -> np.ndarray:
    return np.arange(math.prod(shape)).reshape(shape)


def _scatter_add(table: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    """Add `updates` to the table rows at `indices` in place, using a complex view to add two values at a time."""
    complex_view = table.view(np.complex64 if table.itemsize == 4 else np.complex128)
    np.add.at(
        complex_view.ravel(),
        _flat_index_grid(complex_view.shape).take(indices, axis=0).ravel(),
        updates.view(complex_view.dtype).ravel(),
    )


class WindowNetwork:
    """A context-window network whose weights are named views into one flat parameter vector.

    Methods take a window of `2 * REACH` tokens per target. Targets must be sorted so that each
    group's members can be scored with a single matrix multiplication.
    """

    def __init__(self, values: np.ndarray):
        self.values = values
        params = (
            values[param_slice].reshape(shape)
            for param_slice, shape in zip(_PARAMETER_SLICES, _PARAMETER_SHAPES)
        )
        self.embeddings, self.mixing, self.mixing_bias, *output_params = params
        self.group_weights, self.group_bias, self.member_weights, self.member_bias = (
            output_params
        )
        self._to_members, self._from_members = list(self.member_weights), list(
            self.member_weights.mT
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, seed: int) -> "WindowNetwork":
        """Initialise an untrained network that predicts the smoothed unigram distribution regardless of context."""
        network = cls(np.zeros(NUM_PARAMETERS, np.float32))
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        network.mixing[:] = rng.normal(
            0, len(network.mixing) ** -0.5, network.mixing.shape
        )
        smoothed = counts.reshape(GROUPS, MEMBERS) + 0.01
        network.group_bias[:] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        network.member_bias[:] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        return network

    def _hidden(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated embeddings and the hidden activations for each window."""
        inputs = self.embeddings.take(windows.ravel(), axis=0).reshape(len(windows), -1)
        hidden = inputs @ self.mixing
        hidden += self.mixing_bias
        return inputs, np.tanh(hidden, out=hidden)

    def _group_logits(self, hidden: np.ndarray) -> np.ndarray:
        return _add_bias_and_clip(hidden @ self.group_weights, self.group_bias)

    def log_chances(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target given its context window."""
        hidden, (groups, members) = self._hidden(windows)[1], np.divmod(
            targets, MEMBERS
        )
        logits = self._group_logits(hidden)
        group_log_probs = _log_softmax(logits, groups)
        hidden_by_group, logits_by_group = _split_by_group(targets, hidden, logits)
        _grouped_matmul(hidden_by_group, self._to_members, logits_by_group)
        return group_log_probs + _log_softmax(
            _add_bias_and_clip(logits, self.member_bias.take(groups, axis=0)), members
        )

    def gradient(
        self,
        windows: np.ndarray,
        targets: np.ndarray,
        out: "WindowNetwork | None" = None,
    ) -> np.ndarray:
        """Return the gradient of the mean log loss with respect to all parameters. Overwrites `out` if provided."""
        grad = out or WindowNetwork(np.empty_like(self.values))
        (inputs, hidden), (groups, members) = self._hidden(windows), np.divmod(
            targets.astype(np.intp), MEMBERS
        )
        # Reuse one buffer for both softmax levels so that it stays in the CPU cache.
        d_logits = _cross_entropy_gradient(self._group_logits(hidden), groups)
        hidden.T.dot(d_logits, grad.group_weights)
        np.add.reduce(d_logits, out=grad.group_bias)
        d_hidden = d_logits @ self.group_weights.T
        d_hidden_member = np.empty_like(hidden)
        hidden_by_group, d_logits_by_group, d_hidden_by_group = _split_by_group(
            targets, hidden, d_logits, d_hidden_member
        )
        _grouped_matmul(hidden_by_group, self._to_members, d_logits_by_group)
        _cross_entropy_gradient(
            _add_bias_and_clip(d_logits, self.member_bias.take(groups, axis=0)), members
        )
        grad.member_bias.fill(0)
        _scatter_add(grad.member_bias, groups, d_logits)
        _grouped_matmul(d_logits_by_group, self._from_members, d_hidden_by_group)
        _grouped_matmul(
            [group_hidden.T for group_hidden in hidden_by_group],
            d_logits_by_group,
            grad._to_members,
        )
        d_hidden += d_hidden_member
        d_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        inputs.T.dot(d_hidden, grad.mixing)
        np.add.reduce(d_hidden, out=grad.mixing_bias)
        grad.embeddings.fill(0)
        _scatter_add(
            grad.embeddings,
            windows.ravel(),
            np.matmul(d_hidden, self.mixing.T, out=inputs),
        )
        grad.values /= len(targets)
        return grad.values
