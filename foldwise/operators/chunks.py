"""An ensemble that selects and calibrates one member model per chunk of the training data.

Chunks have a fixed size, so each member is fitted in memory within one task and all chunks run in parallel.
Members are stored as rows of a DataFrame. For every model type, the log odds are an intercept plus a weighted
sum of the features and their squares, so a single matrix multiplication evaluates many members.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from foldwise.functions.batches import to_numpy_matrix, to_numpy_vector
from foldwise.functions.losses import EPSILON
from foldwise.operators.bayes import GaussianBayes
from foldwise.operators.calibration import fit_sigmoid_block
from foldwise.operators.linear import Logistic
from foldwise.operators.newton import expit
from foldwise.operators.splits import with_chunk_split
from foldwise.runtime import choose_partition_count

CANDIDATE_LEARNERS = (Logistic(1.0), Logistic(0.1), Logistic(10.0), GaussianBayes())

MEMBER_SCHEMA = pa.schema(
    {
        "chunk_id": pa.int64(),
        "n_train": pa.int32(),
        "n_calibrate": pa.int32(),
        "n_test": pa.int32(),
        "model": pa.string(),
        "calibrated": pa.bool_(),
        "test_log_loss": pa.float64(),
        "coefficients": pa.list_(pa.float64()),
        "sigmoid": pa.list_(pa.float64()),
    }
)

# Number of members and rows processed per task, and per matrix multiplication.
PAGE_MEMBERS, BLOCK_ROWS = 100_000, 100_000
_PRODUCT_MEMBERS, _PRODUCT_ROWS = 32, 8192
# Features up to this magnitude can be squared and summed over a chunk without overflow.
_MAX_SAFE_MAGNITUDE = 1e100
_SELECTION_FOLDS = 3
# Logit magnitude large enough for the logistic function to return exactly 0 or 1.
_SATURATED_LOGIT = 1000.0


def _clipped_features(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the features for both fitting and scoring, clipping each row's max norm so squaring cannot overflow."""
    features = to_numpy_matrix(rows["features"])
    return features / (np.abs(features) / _MAX_SAFE_MAGNITUDE).max(
        axis=1, keepdims=True, initial=1.0
    )


def _quadratic_features(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features, features * features])


def _chances(
    design_matrix: np.ndarray,
    coefficients: np.ndarray,
    sigmoid_params: np.ndarray | None = None,
) -> np.ndarray:
    """Return class 1 probabilities of shape (rows, members). Members with NaN sigmoid parameters stay uncalibrated."""
    raw_probs = expit(design_matrix @ coefficients.T)
    if sigmoid_params is None:
        return raw_probs
    origin, offset, slope = sigmoid_params.T
    return np.where(
        np.isnan(slope), raw_probs, expit(offset + slope * (raw_probs - origin))
    )


def _log_loss_sum(probabilities: np.ndarray, labels: np.ndarray) -> float:
    clipped = np.clip(probabilities.ravel(), EPSILON, 1 - EPSILON)
    return float(-np.log(np.where(labels == 1, clipped, 1 - clipped)).sum())


def _fit_coefficients(learner, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a member and return its coefficients as a single-row matrix. Single-class data yields a constant model."""
    if labels.min() == labels.max():
        return np.r_[
            _SATURATED_LOGIT if labels[0] else -_SATURATED_LOGIT,
            np.zeros(2 * features.shape[1]),
        ][None]
    return np.hstack(learner.fit_block(features, labels).log_odds_polynomial())[None]


def _select_best_learner(
    candidates: Sequence, features: np.ndarray, labels: np.ndarray
):
    """Return the candidate with the lowest cross-validated log loss on the chunk's training rows."""
    fold_ids = np.arange(len(labels)) % _SELECTION_FOLDS
    design_matrix = _quadratic_features(features)

    def compute_cv_loss(learner) -> float:
        validation_masks = (fold_ids == fold for fold in np.unique(fold_ids))
        return sum(
            _log_loss_sum(
                _chances(
                    design_matrix[mask],
                    _fit_coefficients(learner, features[~mask], labels[~mask]),
                ),
                labels[mask],
            )
            for mask in validation_masks
        )

    return min(candidates, key=compute_cv_loss)


def _fit_member(chunk: pa.Table, candidates: Sequence) -> dict:
    sorted_chunk = chunk.sort_by("place")
    features = _clipped_features(sorted_chunk)
    labels = to_numpy_vector(sorted_chunk["label"])
    is_train, is_calibration, is_test = (
        to_numpy_vector(sorted_chunk["split"]) == name
        for name in ("train", "calibrate", "test")
    )
    member = {"chunk_id": chunk["chunk_id"][0].as_py(), "calibrated": False}
    member |= {
        "n_train": is_train.sum(),
        "n_calibrate": is_calibration.sum(),
        "n_test": is_test.sum(),
    }
    if not is_train.any():
        return member
    learner = (
        _select_best_learner(candidates, features[is_train], labels[is_train])
        if np.ptp(labels[is_train])
        else None
    )
    coefficients = _fit_coefficients(learner, features[is_train], labels[is_train])
    design_matrix = _quadratic_features(features)
    raw_probs = expit((design_matrix[is_calibration] * coefficients).sum(axis=1))
    calibration = fit_sigmoid_block(
        raw_probs, labels[is_calibration], 1 - labels[is_calibration]
    )
    sigmoid_params = np.array([calibration or (np.nan,) * 3])
    return member | {
        "model": str(learner) if learner else f"Constant(label={labels[is_train][0]})",
        "calibrated": calibration is not None,
        "test_log_loss": _log_loss_sum(
            _chances(design_matrix[is_test], coefficients, sigmoid_params),
            labels[is_test],
        )
        / is_test.sum(),
        "coefficients": coefficients[0],
        "sigmoid": sigmoid_params[0],
    }


def fit_chunk_members(
    rows: DataFrame,
    chunk_size: int,
    seed: int = 42,
    candidates: Sequence = CANDIDATE_LEARNERS,
) -> DataFrame:
    """Fit one member per chunk of consecutive ids, returning its split sizes, selected `model`, test loss and parameters.

    A model stays uncalibrated if its calibration split is missing a class or has fewer than two distinct
    scores. A chunk too small to have training rows gets a null model.
    """

    def fit_chunk(chunk: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([_fit_member(chunk, candidates)], MEMBER_SCHEMA)

    chunks_df = with_chunk_split(
        rows.select("id", "features", "label"), chunk_size, seed
    )
    return chunks_df.groupBy("chunk_id").applyInArrow(
        fit_chunk, from_arrow_schema(MEMBER_SCHEMA)
    )


def _sum_probabilities(rows: pa.Table, page: pa.Table) -> pa.Table:
    """Sum each row's predicted probabilities over one page of members into a `total` column."""
    if not len(rows) or not len(page):
        return pa.table({"id": rows["id"], "total": np.zeros(len(rows))})
    coefficients, sigmoid_params = (
        to_numpy_matrix(page.sort_by("chunk_id")[name])
        for name in ("coefficients", "sigmoid")
    )
    member_slices = [
        slice(start, start + _PRODUCT_MEMBERS)
        for start in range(0, len(page), _PRODUCT_MEMBERS)
    ]
    totals = []
    for design_matrix in (
        _quadratic_features(_clipped_features(batch))
        for batch in rows.to_batches(_PRODUCT_ROWS)
    ):
        totals.append(
            sum(
                _chances(design_matrix, coefficients[idx], sigmoid_params[idx]).sum(
                    axis=1
                )
                for idx in member_slices
            )
        )
    return pa.table({"id": rows["id"], "total": np.concatenate(totals)})


def _explode_range_sql(count: int) -> str:
    return f"explode(sequence(0L, {count - 1}L))"


def predict_ensemble(
    members_df: DataFrame,
    rows: DataFrame,
    output_col: str = "p1",
    members_per_page: int = PAGE_MEMBERS,
) -> tuple[DataFrame, int]:
    """Return the ensemble's mean class 1 probability for each `id`, and the number of members used.

    Both the rows and the members grow with the data, so scoring is a blocked cross join: each block of rows is
    cogrouped with each page of members, and the partial sums are aggregated by id.
    """
    fitted_df = members_df.where(F.col("model").isNotNull()).select(
        "chunk_id", "coefficients", "sigmoid"
    )
    num_members = fitted_df.count()
    num_blocks = max(
        choose_partition_count(rows.sparkSession), -(-rows.count() // BLOCK_ROWS)
    )
    num_pages = max(-(-num_members // members_per_page), 1)
    replicated_dfs = (
        rows.selectExpr(
            "id",
            "features",
            f"pmod(xxhash64(id), {num_blocks}) AS block",
            f"{_explode_range_sql(num_pages)} AS page",
        ),
        fitted_df.selectExpr(
            "*",
            f"{_explode_range_sql(num_blocks)} AS block",
            f"pmod(chunk_id, {num_pages}) AS page",
        ),
    )
    grouped_rows, grouped_members = (
        df.repartition(num_blocks * num_pages, "block", "page").groupBy("block", "page")
        for df in replicated_dfs
    )
    partial_sums_df = grouped_rows.cogroup(grouped_members).applyInArrow(
        _sum_probabilities, f"id {dict(rows.dtypes)['id']}, total double"
    )
    totals_df = (
        partial_sums_df
        if num_pages == 1
        else partial_sums_df.groupBy("id").agg(F.sum("total").alias("total"))
    )
    return (
        totals_df.select(
            "id", F.try_divide("total", F.lit(num_members)).alias(output_col)
        ),
        num_members,
    )
