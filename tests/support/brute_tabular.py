"""In-memory reference implementations of the splits, models and metrics, written for clarity rather than speed."""

from hashlib import md5

import numpy as np
import pandas as pd

from tests.support.tables import Tables

FEATURES = [f"feature{index}" for index in range(1, 13)]
CONTINUOUS_FIELDS = ["temperature", "humidity", "wind"]


def is_complete(df: pd.DataFrame, columns=FEATURES) -> pd.Series:
    return np.isfinite(df[list(columns)]).all(axis=1)


def read_valid_training_rows(tables: Tables) -> pd.DataFrame:
    df = tables.frame("training_rows")
    return df[is_complete(df) & df.target.isin([0, 1])].sort_values(
        "row_id", ignore_index=True
    )


def split_features_labels(df: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return df[FEATURES].to_numpy(), df.target.to_numpy(int)


def scoring(tables: Tables) -> tuple[list[int], np.ndarray, list[int]]:
    """Return the IDs and features of complete scoring rows, sorted by ID, and the IDs of incomplete rows."""
    df = tables.frame("scoring_rows").sort_values("t_id")
    complete_mask = is_complete(df)
    return (
        df.t_id[complete_mask].tolist(),
        df[FEATURES][complete_mask].to_numpy(),
        df.t_id[~complete_mask].tolist(),
    )


def split_demand_by_date(tables: Tables) -> tuple[pd.DataFrame, pd.DataFrame]:
    df = tables.frame("demand_log").drop_duplicates("obs_id").sort_values("obs_id")
    df = df[is_complete(df, [*CONTINUOUS_FIELDS, "demand"]) & df.observed_at.notna()]
    df = df.assign(
        days=(df.observed_at - pd.Timestamp("2018-01-01")) / pd.Timedelta(days=1)
    )
    return df[df.observed_at < "2020-06-01"], df[df.observed_at >= "2020-06-01"]


def shuffle_key(seed: int, key) -> str:
    return md5(f"{seed}:{key}".encode()).hexdigest()


def shuffle_rows(df: pd.DataFrame, seed: int) -> pd.DataFrame:
    return df.iloc[np.argsort([shuffle_key(seed, key) for key in df.row_id])]


def assign_stratified_folds(labels: np.ndarray, num_folds: int) -> np.ndarray:
    folds = np.zeros(len(labels), int)
    for label in np.unique(labels):
        for fold, indices in enumerate(
            np.array_split(np.flatnonzero(labels == label), num_folds)
        ):
            folds[indices] = fold
    return folds


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


def fit_logistic(x, y, c=1.0, balanced=False):
    """Fit L2-regularised logistic regression with damped Newton steps and return its probability function."""
    design = np.c_[x, np.ones(len(x))]
    weight = len(y) / (2 * np.bincount(y))[y] if balanced else np.ones(len(y))
    ridge, beta = np.diag([1 / c] * x.shape[1] + [0]), np.zeros(design.shape[1])
    for _ in range(60):
        p = sigmoid(design @ beta)
        hessian = design.T @ (design * (weight * p * (1 - p))[:, None]) + ridge
        beta -= 0.5 * np.linalg.solve(
            hessian, design.T @ (weight * (p - y)) + ridge @ beta
        )
    return lambda rows: sigmoid((rows * beta[:-1]).sum(axis=1) + beta[-1])


def fit_naive_bayes(x, y):
    """Fit Gaussian naive Bayes and return a function that maps rows to class probabilities."""

    def predict_proba(rows):
        log_scores = []
        for label in np.unique(y):
            x_class = x[y == label]
            variance = x_class.var(axis=0) + 1e-9 * x.var(axis=0).max()
            deviance = np.log(variance) + (rows - x_class.mean(axis=0)) ** 2 / variance
            log_scores.append(np.log(len(x_class)) - deviance.sum(axis=1) / 2)
        unnormalised = np.exp(log_scores - np.max(log_scores, axis=0))
        return (unnormalised / unnormalised.sum(axis=0)).T

    return predict_proba


def scaler(name: str, x: np.ndarray):
    def safe_divisor(divisor):
        return np.where(divisor == 0, 1, divisor)

    q1, median, q3 = np.quantile(x, [0.25, 0.5, 0.75], axis=0)
    return {
        "none": lambda rows: rows,
        "max_abs": lambda rows: rows / safe_divisor(abs(x).max(axis=0)),
        "min_max": lambda rows: (rows - x.min(axis=0))
        / safe_divisor(np.ptp(x, axis=0)),
        "robust": lambda rows: (rows - median) / safe_divisor(q3 - q1),
        "standard": lambda rows: (rows - x.mean(axis=0)) / safe_divisor(x.std(axis=0)),
        "l1": lambda rows: rows / safe_divisor(abs(rows).sum(axis=1))[:, None],
        "l2": lambda rows: rows / safe_divisor(np.sqrt((rows**2).sum(axis=1)))[:, None],
        "max": lambda rows: rows / safe_divisor(abs(rows).max(axis=1))[:, None],
    }[name]


def log_loss(y, p) -> float:
    p = np.clip(p, 1e-15, 1 - 1e-15)
    return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))


def auc(y, p) -> float:
    positives = np.sum(y == 1)
    negatives = np.sum(y == 0)
    rank_sum = pd.Series(np.asarray(p)).rank()[np.asarray(y) == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / positives / negatives


def fit_platt(score, y):
    """Return a Platt scaling calibrator, or None if there are fewer than two distinct labels or scores."""
    if len(set(y)) < 2 or len(set(score)) < 2:
        return None
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    predict_proba = fit_logistic(
        ((score - score.mean()) / score.std())[:, None], target, c=np.inf
    )
    return lambda new_scores: predict_proba(
        ((new_scores - score.mean()) / score.std())[:, None]
    )


def fit_isotonic(score, y):
    """Return an isotonic regression calibrator, or None if the input is empty."""
    if not len(score):
        return None
    points = pd.Series(y).groupby(score).agg(["sum", "size"])
    blocks = []
    for total, size in points.to_numpy():
        blocks.append(np.array([total, size, 1]))
        while (
            len(blocks) > 1
            and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]
        ):
            blocks.append(blocks.pop() + blocks.pop())
    fitted_values = [
        total / size for total, size, width in blocks for _ in range(int(width))
    ]
    return lambda new_scores: np.interp(new_scores, points.index, fitted_values)


def nearest(
    x_train: np.ndarray, x_query: np.ndarray, k: int, decimals: int = 9
) -> np.ndarray:
    """Return the indices of the k nearest training rows for each query row, breaking ties by lowest index."""
    return np.array(
        [
            np.argsort(
                ((x_train - row) ** 2).sum(axis=1).round(decimals), kind="stable"
            )[:k]
            for row in x_query
        ]
    )
