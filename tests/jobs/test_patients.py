"""Test the likelihood-stack jobs against a flood-fill reference, and the diagnosis jobs by holdout accuracy."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from foldwise import jobs
from tests.support import brute_imaging as brute
from tests.support.brute_tabular import auc, assign_stratified_folds, log_loss
from tests.support.tables import assert_rows_equal

ROUNDING_TOLERANCE = {"atol": 1.1e-5}


def test_stream_patient_regions(spark, tables):
    expected = []
    for path, slices in brute.find_stack_nodules(tables).items():
        nodules = [region for slice_regions in slices for region in slice_regions]
        areas = list(map(len, nodules))
        centroid = np.vstack(nodules).mean(axis=0) if nodules else (None, None)
        aggregates = len(slices), len(areas), sum(areas), max(areas, default=None)
        expected.append((path, *aggregates, *centroid, len(areas) / len(slices)))
    assert_rows_equal(jobs.stream_patient_regions(spark, tables), expected)
