"""Test the lung scan jobs against per-pixel reference implementations."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from foldwise import jobs
from tests.support import brute_imaging as brute
from tests.support.tables import assert_rows_equal


def pixel_stats(image: np.ndarray) -> tuple:
    return image.min(), image.max(), np.abs(image).sum()


def describe_slices(tables, stats_fn) -> list[tuple]:
    return [(path, z, *stats_fn(image)) for path, z, image in brute.read_slices(tables)]


def test_lung_segmentation(spark, tables):
    masks = brute.compute_lung_masks(tables)
    expected = [
        (*key, n_regions, n_retained, *brute.area_and_checksum(mask))
        for key, (n_regions, n_retained, mask) in masks.items()
    ]
    assert any(n_retained for _, n_retained, _ in masks.values())
    assert_rows_equal(jobs.lung_segmentation(spark, tables), expected)


def test_lung_crop_boxes(spark, tables):
    expected = []
    for key, (_, _, mask) in brute.compute_lung_masks(tables).items():
        box = brute.bounding_square(mask) if mask.any() else (None,) * 4
        expected.append((*key, *box, bool(mask.any() and box[2] - box[0] >= 5)))
    assert_rows_equal(jobs.lung_crop_boxes(spark, tables), expected)


def test_lung_masked_renormalize(spark, tables):
    expected = []
    for path, z, image in brute.read_slices(tables):
        mask = brute.compute_lung_masks(tables)[path, z][2]
        stats = [None] * 6
        if mask.any():
            stats[:3] = (
                image[mask].mean(),
                image[mask].std(),
                np.sum(image * mask == (image * mask).min()),
            )
        if stats[1]:
            stats[3:] = pixel_stats(brute.renormalize(image, mask))
        expected.append((path, z, *stats))
    assert_rows_equal(jobs.lung_masked_renormalize(spark, tables), expected)
