"""Test per-slice raster operations against pixel-by-pixel reference implementations on random masks."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from foldwise.functions.raster import (
    box_means,
    find_connected_regions,
    dilate,
    erode,
    encode_mask_runs,
    decode_mask_runs,
    resize,
)
from tests.support import brute_imaging as brute

SHAPES = array_shapes(min_dims=2, max_dims=2, max_side=14)
MASKS = arrays(bool, SHAPES, fill=st.nothing())
hypothesis_settings = settings(deadline=None, derandomize=True, database=None)


@hypothesis_settings
@given(MASKS, st.integers(1, 11))
def test_morphology(mask, kernel_size):
    np.testing.assert_array_equal(
        dilate(mask, kernel_size), brute.dilated(mask, kernel_size)
    )
    np.testing.assert_array_equal(
        erode(mask, kernel_size), brute.eroded(mask, kernel_size)
    )


def test_even_sized_kernels_extend_down_and_right():
    block_mask, pixel_mask = np.zeros((2, 24, 24), bool)
    block_mask[4:8, 4:8] = pixel_mask[10, 10] = True
    assert np.argwhere(erode(block_mask, 4)).tolist() == [[5, 5]]
    assert encode_mask_runs(dilate(pixel_mask, 10)).tolist() == [
        [row, 5, 14] for row in range(5, 15)
    ]


@hypothesis_settings
@given(MASKS)
def test_run_length_round_trip_and_connected_regions(mask):
    np.testing.assert_array_equal(
        decode_mask_runs(encode_mask_runs(mask), *mask.shape), mask
    )
    regions = [
        np.argwhere(decode_mask_runs(runs, *mask.shape)).tolist()
        for runs in find_connected_regions(mask)
    ]
    assert regions == sorted(region.tolist() for region in brute.find_regions(mask))


@hypothesis_settings
@given(arrays(np.int16, SHAPES), SHAPES, st.integers(0, 5))
def test_resampling_and_box_means(image, shape, radius):
    np.testing.assert_allclose(
        resize(image, shape), brute.resized(image, shape), atol=1e-9
    )
    expected = brute.squares(image, 2 * radius + 1, mode="edge").mean(axis=(2, 3))
    np.testing.assert_allclose(box_means(image, [radius])[0], expected, atol=1e-9)
