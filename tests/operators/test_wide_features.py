"""Test min-max scaling of wide feature vectors."""

import numpy as np

from foldwise.operators import moments
from foldwise.operators.transforms import fit_transform
from foldwise.runtime import create_local_df


def test_wide_features_are_scaled_in_one_expression_using_only_min_and_max(
    spark, monkeypatch
):
    monkeypatch.delattr(moments, "describe_features")
    x = np.random.default_rng(0).normal(size=(20, 91))
    df = create_local_df(spark, enumerate(x.tolist()), "id int, features array<double>")
    scaled_df = fit_transform(df, "min_max").transform(df)
    assert [row.features for row in sorted(scaled_df.collect())] == (
        (x - x.min(axis=0)) / np.ptp(x, axis=0)
    ).tolist()
    assert scaled_df._jdf.queryExecution().analyzed().toString().count(" / ") == 1
