"""NumPy neighbourhood operations on a single image slice. Column expressions would need one row per pixel."""

import numpy as np


def dilate(image: np.ndarray, size: int) -> np.ndarray:
    """Apply a square maximum filter over offsets -((size-1)//2) to size//2, truncated at the image border."""
    for _ in range(2):
        window_max = image[
            np.clip(
                np.arange(len(image) + size - 1) - (size - 1) // 2, 0, len(image) - 1
            )
        ]
        window_size = 1
        while window_size < size:
            shift = min(window_size, size - window_size)
            window_max = np.maximum(window_max[:-shift], window_max[shift:])
            window_size = window_size + shift
        image = window_max.T
    return image


def erode(mask: np.ndarray, size: int) -> np.ndarray:
    """Keep pixels whose square window, truncated at the image border, lies entirely within the mask."""
    return ~dilate(~mask, size)


def box_means(image: np.ndarray, radii: list[int]) -> list[np.ndarray]:
    """Apply a square mean filter for each radius, padding the image by replicating edge pixels."""
    padding, (height, width) = max(radii) + 1, image.shape
    integral_image = (
        np.pad(image, padding, mode="edge")
        .cumsum(axis=0, dtype=np.float64)
        .cumsum(axis=1)
    )
    means = []
    for radius in radii:
        start = padding - radius - 1
        end = padding + radius
        band_sums = (
            integral_image[end : end + height] - integral_image[start : start + height]
        )
        means.append(
            (band_sums[:, end : end + width] - band_sums[:, start : start + width])
            / (2 * radius + 1) ** 2
        )
    return means


def resize(image: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Resize with bilinear interpolation: index i samples position (i + 0.5) * in / out - 0.5, clamped to the edges."""
    for size in reversed(shape):
        image = np.ascontiguousarray(image.T, np.float64)
        position = np.clip(
            (np.arange(size) + 0.5) * len(image) / size - 0.5, 0, len(image) - 1
        )
        floor_idx = position.astype(int)
        slopes = np.diff(image, axis=0, append=image[-1:])
        image = image[floor_idx] + slopes[floor_idx] * (position - floor_idx)[:, None]
    return image


def encode_mask_runs(mask: np.ndarray) -> np.ndarray:
    """Run-length encode a mask as (row, first column, last column) triples in row-major order."""
    padded = np.zeros((len(mask), mask.shape[1] + 2), bool)
    padded[:, 1:-1] = mask
    rows, columns = np.divmod(
        np.flatnonzero(padded.ravel()[1:] != padded.ravel()[:-1]), padded.shape[1]
    )
    return np.column_stack([rows[::2], columns[::2], columns[1::2] - 1])


def decode_mask_runs(runs: np.ndarray, height: int, width: int) -> np.ndarray:
    """Decode disjoint runs into a boolean mask."""
    deltas = np.zeros(height * width + 1, np.int8)
    deltas[runs[:, 0] * width + runs[:, 1]] += 1
    deltas[runs[:, 0] * width + runs[:, 2] + 1] -= 1
    return deltas[:-1].cumsum(dtype=np.int8).reshape(height, width) > 0


def find_connected_regions(mask: np.ndarray) -> list[np.ndarray]:
    """Return the runs of each 8-connected region. Regions, and the runs within them, are in row-major order."""
    runs = encode_mask_runs(mask)
    if not len(runs):
        return []
    stride = mask.shape[1] + 2
    starts = runs[:, 0] * stride + runs[:, 1]
    ends = runs[:, 0] * stride + runs[:, 2]
    first_above = np.searchsorted(ends, starts - stride - 1, "left")
    n_adjacent = np.searchsorted(starts, ends - stride + 1, "right") - first_above
    lower = np.repeat(np.arange(len(runs)), n_adjacent)
    upper = np.arange(len(lower)) + np.repeat(
        first_above + n_adjacent - np.cumsum(n_adjacent), n_adjacent
    )
    root = np.arange(len(runs))
    while (root[upper] != root[lower]).any():
        np.minimum.at(
            root,
            np.maximum(root[upper], root[lower]),
            np.minimum(root[upper], root[lower]),
        )
        while (root[root] != root).any():
            root = root[root]
    order = np.argsort(root, kind="stable")
    return np.split(runs[order], np.flatnonzero(np.diff(root[order])) + 1)
