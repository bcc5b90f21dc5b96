"""Damped Newton solver for many small convex problems at once.

Each pass over the data computes the loss, gradient and Hessian of every unconverged problem. A whole
grid of candidates and folds therefore takes about six passes, where a first-order solver would need
dozens per model. The Hessian is n_features x n_features, so this suits up to a few hundred features.
"""

from collections.abc import Callable, Sequence

import numpy as np

# Maps margins and targets to each row's loss and its first two derivatives with respect to the margin.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

MAX_PASSES = 200


def expit(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    exp_neg_abs = np.exp(-np.abs(margin))
    return np.where(margin > 0, 1.0, exp_neg_abs) / (1 + exp_neg_abs)


def logistic_loss(margin: np.ndarray, target: np.ndarray):
    """Log loss against targets in [0, 1]."""
    exp_neg_abs = np.exp(-np.abs(margin))
    max_prob = 1 / (1 + exp_neg_abs)
    error = (margin > 0) - target
    min_prob = exp_neg_abs * max_prob
    return (
        np.log1p(exp_neg_abs) + error * margin,
        error + np.where(margin > 0, -min_prob, min_prob),
        min_prob * max_prob,
    )


def squared_hinge_loss(margin: np.ndarray, target: np.ndarray):
    """Squared hinge loss, with targets 0 and 1 mapped to -1 and +1."""
    sign = 2 * target - 1
    hinge = np.maximum(1 - sign * margin, 0)
    return hinge * hinge, -2 * sign * hinge, 2.0 * (hinge > 0)


def pseudo_huber_loss(margin: np.ndarray, target: np.ndarray):
    """Pseudo-Huber loss: quadratic for errors below 1 and linear for large ones."""
    error = margin - target
    norm = np.hypot(1.0, error)
    return norm - 1, error / norm, norm**-3


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Prepend a column of ones to the features."""
    return np.column_stack([np.ones(len(features)), features])


def loss_sums(
    design: np.ndarray,
    target: np.ndarray,
    sample_weight,
    loss: Loss,
    coefficients: np.ndarray,
) -> np.ndarray:
    """Return the weighted loss, gradient and Hessian at `coefficients` as one vector that can be summed over batches."""
    losses, first_deriv, second_deriv = loss(design @ coefficients, target)
    scaled = design * np.sqrt(sample_weight * second_deriv)[:, None]
    return np.concatenate(
        [
            [np.sum(sample_weight * losses)],
            (sample_weight * first_deriv) @ design,
            (scaled.T @ scaled).ravel(),
        ]
    )


def ridge_penalty(n_features: int, c: float) -> np.ndarray:
    """Return the L2 penalty vector: 0 for the intercept, then 1/c for each feature weight."""
    return np.concatenate([[0.0], np.full(n_features, 1 / c)])


class _NewtonState:
    """Solver state for one problem. `point` is the next iterate to evaluate, or the solution once converged."""

    def __init__(self, penalty: np.ndarray, tolerance: float):
        self.penalty, self.tolerance = penalty, tolerance
        self.point = np.zeros(len(penalty))
        self.step = np.zeros(len(penalty))
        self.objective = np.inf
        self.stiffness = np.inf
        self.settled = False
        self.origin, self.stride = self.point, 1.0

    def advance(self, sums: np.ndarray) -> None:
        n_params = len(self.point)
        objective = sums[0] + 0.5 * self.penalty @ self.point**2
        if not objective <= self.objective * (1 + 1e-13):
            self.step = self.step / 2
            # If even a negligible step fails, an extreme outlier is blocking it, so stop at the last accepted iterate.
            self.settled = (
                self.stride > 1 and self.stiffness @ self.step**2 <= self.tolerance**2
            )
            self.point = self.origin if self.settled else self.origin + self.step
            return
        if not np.isfinite(sums).all():
            raise OverflowError(
                "the features are too large to fit on; scale them first"
            )
        gradient = sums[1 : n_params + 1] + self.penalty * self.point
        hessian = sums[n_params + 1 :].reshape(n_params, n_params) + np.diag(
            self.penalty
        )
        hessian_diag = np.diag(hessian)
        scale = np.sqrt(np.where(hessian_diag > 0, hessian_diag, 1.0))
        self.step = (
            -np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        # An extreme outlier stalls progress until its curvature decays, so keep doubling the step size to get past it.
        is_decaying = hessian_diag < self.stiffness / 2
        is_stalled = -gradient @ self.step <= self.tolerance * (objective + 1e-3)
        self.settled = is_stalled and not is_decaying.any()
        if is_stalled and is_decaying.any() and np.isfinite(self.objective):
            self.stride *= 2
            self.step = np.where(is_decaying, self.stride * self.step, self.step)
        self.origin, self.objective, self.stiffness = (
            self.point,
            objective,
            hessian_diag,
        )
        self.point = self.origin + self.step


def minimise(
    evaluate: Callable[[dict[int, np.ndarray]], Sequence[np.ndarray]],
    penalties: Sequence[np.ndarray],
    tolerance: float = 1e-9,
) -> list[np.ndarray]:
    """Minimise `loss + 0.5 * sum(penalty * coefficients^2)` for each problem.

    `evaluate` maps {problem index: coefficients} to their `loss_sums`. A problem converges once a
    step's predicted relative improvement is below `tolerance`; that step is still applied, so the
    solution's relative error is of about the same size. A step that overshoots is halved. Raises
    `ArithmeticError` if any problem fails to converge.
    """
    states = [_NewtonState(penalty, tolerance) for penalty in penalties]
    for _ in range(MAX_PASSES):
        iterates = {
            index: state.point
            for index, state in enumerate(states)
            if not state.settled
        }
        if not iterates:
            break
        for index, sums in zip(iterates, evaluate(iterates), strict=True):
            states[index].advance(sums)
    else:
        raise ArithmeticError(f"some fits had not settled after {MAX_PASSES} passes")
    return [state.point for state in states]


def minimise_block(
    design: np.ndarray,
    target: np.ndarray,
    sample_weight,
    loss: Loss,
    penalty: np.ndarray,
) -> np.ndarray:
    """Solve one problem on a bounded in-memory block of rows."""
    return minimise(
        lambda iterates: [loss_sums(design, target, sample_weight, loss, iterates[0])],
        [penalty],
        1e-11,
    )[0]
