"""Predictive modelling and scan jobs on Spark.

Re-exports every job in a single namespace. The CLI exposes exactly the jobs listed in `__all__`.
"""

from foldwise.plans.demand.features import (
    cluster_feature,
    factor_one_hot,
    growth_trend,
    mixed_feature_union,
    tag_multi_hot,
)
from foldwise.plans.demand.regression import (
    elastic_net_regression,
    knn_regression,
    linear_regression,
    regression_stack,
    robust_regression,
    tree_regressors,
)
from foldwise.plans.members.calibration import isotonic_calibration, sigmoid_calibration
from foldwise.plans.members.scorecards import (
    member_auc_approx,
    member_roc_curve,
    member_scorecard,
)
from foldwise.plans.members.votes import hard_vote, rank_weighted_vote, soft_vote
from foldwise.plans.points import (
    decision_regions,
    linear_svc_margins,
    multiclass_calibration_check,
    multiclass_vote,
    one_against_rest_report,
)
from foldwise.plans.questions.pairs import (
    pair_prior_submission,
    pair_profile,
    question_counts_approx,
    question_frequency,
    question_frequency_histogram,
)
from foldwise.plans.questions.text import (
    ngram_counts,
    text_classifier,
    text_length_misspellings,
    tf_idf_weights,
)
from foldwise.plans.scans.lungs import (
    lung_crop_boxes,
    lung_masked_renormalize,
    lung_segmentation,
)
from foldwise.plans.tabular.features import (
    feature_scaling,
    mean_impute,
    polynomial_features,
    robust_scaler_approx,
    row_normalize,
)
from foldwise.plans.tabular.scoring import (
    cross_validated_calibration,
    gaussian_nb_scores,
    knn_classify,
    nb_combiner,
    nearest_neighbours_approx,
    pca_logistic,
)
from foldwise.plans.tabular.splits import (
    chunk_three_way_split,
    holdout_split,
    stratified_folds,
)
from foldwise.plans.tabular.stored import stored_model_scoring
from foldwise.plans.tabular.submissions import (
    chunk_ensemble_submission,
    chunk_member_report,
    logistic_submission,
    tuned_submission,
)
from foldwise.sources.ingest import (
    ingest_tensor_stacks,
    ingest_training_csv,
    ingest_volumes,
)
from foldwise.streaming.jobs import (
    stream_chunk_members,
    stream_daily_log_loss,
    stream_patient_regions,
    stream_question_frequency,
    stream_soft_vote,
)

__all__ = [
    "chunk_ensemble_submission",
    "chunk_member_report",
    "chunk_three_way_split",
    "cluster_feature",
    "cross_validated_calibration",
    "decision_regions",
    "elastic_net_regression",
    "factor_one_hot",
    "feature_scaling",
    "gaussian_nb_scores",
    "growth_trend",
    "hard_vote",
    "holdout_split",
    "ingest_tensor_stacks",
    "ingest_training_csv",
    "ingest_volumes",
    "isotonic_calibration",
    "knn_classify",
    "knn_regression",
    "linear_regression",
    "linear_svc_margins",
    "logistic_submission",
    "lung_crop_boxes",
    "lung_masked_renormalize",
    "lung_segmentation",
    "mean_impute",
    "member_auc_approx",
    "member_roc_curve",
    "member_scorecard",
    "mixed_feature_union",
    "multiclass_calibration_check",
    "multiclass_vote",
    "nb_combiner",
    "nearest_neighbours_approx",
    "ngram_counts",
    "one_against_rest_report",
    "pair_prior_submission",
    "pair_profile",
    "pca_logistic",
    "polynomial_features",
    "question_counts_approx",
    "question_frequency",
    "question_frequency_histogram",
    "rank_weighted_vote",
    "regression_stack",
    "robust_regression",
    "robust_scaler_approx",
    "row_normalize",
    "sigmoid_calibration",
    "soft_vote",
    "stored_model_scoring",
    "stratified_folds",
    "stream_chunk_members",
    "stream_daily_log_loss",
    "stream_patient_regions",
    "stream_question_frequency",
    "stream_soft_vote",
    "tag_multi_hot",
    "text_classifier",
    "text_length_misspellings",
    "tf_idf_weights",
    "tree_regressors",
    "tuned_submission",
]
