"""Test that jobs without a unique solution still learn a simple rule from small edge-case datasets."""

import numpy as np
import pytest

from foldwise import jobs
from tests.support import brute_tabular as brute
from tests.support.tables import Tables, collect_to_pandas


@pytest.fixture(scope="module")
def learnable(odd, tmp_path_factory) -> Tables:
    """Provide the edge-case dataset with each valid target replaced by `feature7 > 0.5`."""
    rows = odd.records("training_rows")
    for row in rows:
        if row["target"] in (0, 1):
            row["target"] = int((row["feature7"] or 0) > 0.5)
    tables = Tables(tmp_path_factory.mktemp("learnable"))
    return tables.write("training_rows", rows).write(
        "scoring_rows", odd.arrow("scoring_rows")
    )


@pytest.mark.parametrize(
    ("job", "chance"),
    [("nb_combiner", "probability"), ("chunk_ensemble_submission", "p1")],
)
def test_classifiers_learn_threshold_rule(spark, learnable, job, chance):
    ids, features, _ = brute.scoring(learnable)
    result = collect_to_pandas(getattr(jobs, job)(spark, learnable)).set_index("t_id")
    assert brute.auc(features[:, 6] > 0.5, result[chance][ids]) > 0.85


@pytest.mark.parametrize("job", ["tree_regressors", "regression_stack"])
def test_regressors_outperform_mean_baseline(spark, odd, job):
    (training, holdout), result = brute.split_demand_by_date(odd), collect_to_pandas(
        getattr(jobs, job)(spark, odd)
    )
    assert set(result.obs_id) == set(holdout.obs_id)
    assert (result.prediction - result.demand).pow(2).mean() < (
        holdout.demand - training.demand.mean()
    ).pow(2).mean()
