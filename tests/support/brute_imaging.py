"""Pixel-by-pixel reference implementations of scan and map processing, written for clarity rather than speed."""

import math
from fractions import Fraction
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tests.support.tables import Tables


class Scan(NamedTuple):
    status: str
    voxels: np.ndarray = None
    origin: list = None
    spacing: list = None


def read_scan(header: str | None, voxels: bytes | None) -> Scan:
    pairs = (line.split("=", 1) for line in (header or "").split("\n") if "=" in line)
    fields = {key.strip(): value.strip() for key, value in pairs}
    try:
        sizes = [int(token) for token in fields["DimSize"].split()]
        origin, spacing = (
            [float(token) for token in fields[key].split()]
            for key in ("Offset", "ElementSpacing")
        )
    except (KeyError, ValueError):
        return Scan("bad_header")
    in_range = (
        min(sizes + spacing, default=0) > 0 and np.isfinite(origin + spacing).all()
    )
    if {len(sizes), len(origin), len(spacing)} != {3} or not in_range:
        return Scan("bad_header")
    if (
        fields.get("ElementType") != "MET_SHORT"
        or fields.get("CompressedData") == "True"
    ):
        return Scan("unsupported")
    if voxels is None or len(voxels) != 2 * math.prod(sizes):
        return Scan("bad_voxels")
    dtype = ">i2" if fields.get("BinaryDataByteOrderMSB") == "True" else "<i2"
    return Scan(
        "ok",
        np.frombuffer(voxels, dtype).reshape(sizes[::-1]).astype(int),
        origin,
        spacing,
    )


@cache
def read_scans(tables: Tables) -> dict[str, Scan]:
    return {
        row["path"]: read_scan(row["header"], row["voxels"])
        for row in tables.records("scan_files")
    }


def read_slices(tables: Tables) -> list[tuple[str, int, np.ndarray]]:
    valid_scans = {
        path: scan for path, scan in read_scans(tables).items() if scan.status == "ok"
    }
    return [
        (path, z, image)
        for path, scan in valid_scans.items()
        for z, image in enumerate(scan.voxels)
    ]


def window(image: np.ndarray) -> np.ndarray:
    span = slice(100 * len(image) // 512, 400 * len(image) // 512)
    return image[span, span]


def weighted_checksum(image: np.ndarray):
    rows, columns = np.indices(image.shape)
    return (image * (1 + rows + 2 * columns)).sum()


def area_and_checksum(mask: np.ndarray) -> tuple[int, int]:
    return mask.sum(), np.flatnonzero(mask).sum()


def squares(image: np.ndarray, size: int, **pad_kwargs) -> np.ndarray:
    return sliding_window_view(
        np.pad(image, ((size - 1) // 2, size // 2), **pad_kwargs), (size, size)
    )


def eroded(mask: np.ndarray, kernel_size: int) -> np.ndarray:
    return squares(mask, kernel_size, constant_values=True).all(axis=(2, 3))


def dilated(mask: np.ndarray, kernel_size: int) -> np.ndarray:
    return squares(mask, kernel_size, constant_values=False).any(axis=(2, 3))


def find_regions(mask: np.ndarray) -> list[np.ndarray]:
    """Return the (row, column) coordinates of each 8-connected region, using flood fill."""
    unvisited = set(map(tuple, np.argwhere(mask).tolist()))
    regions = []
    while unvisited:
        region = [unvisited.pop()]
        for row, column in region:
            neighbours = unvisited.intersection(
                product((row - 1, row, row + 1), (column - 1, column, column + 1))
            )
            unvisited -= neighbours
            region += neighbours
        regions.append(np.array(sorted(region)))
    return regions


def eccentricity(region: np.ndarray) -> float:
    if len(region) == 1:
        return 0.0
    min_eigenvalue, max_eigenvalue = np.linalg.eigvalsh(np.cov(region.T, bias=True))
    return math.sqrt(1 - min_eigenvalue / max_eigenvalue)


def find_tissue_threshold(image: np.ndarray) -> tuple:
    """Return the low and high cluster centres, the threshold and the mask of pixels below it.

    Evaluates every two-cluster split in exact arithmetic.
    """
    empty_result = None, None, None, np.zeros(image.shape, bool)
    if not window(image).size:
        return empty_result
    extremes = (image.min(), image.max())
    fill_value = Fraction(int(window(image).sum()), window(image).size)
    counts = {}
    for value, count in zip(
        *(array.tolist() for array in np.unique(window(image), return_counts=True))
    ):
        value = fill_value if value in extremes else Fraction(value)
        counts[value] = counts.get(value, 0) + count
    if len(counts) < 2:
        return empty_result
    prefix_sums = np.cumsum(
        [
            [count, count * value, count * value**2]
            for value, count in sorted(counts.items())
        ],
        axis=0,
    )
    splits = [(sums, prefix_sums[-1] - sums) for sums in prefix_sums[:-1]]
    best_split = min(
        splits,
        key=lambda clusters: sum(
            sum_sq - total**2 / count for count, total, sum_sq in clusters
        ),
    )
    low, high = (total / count for count, total, _ in best_split)
    threshold = (low + high) / 2
    mask = np.where(
        np.isin(image, extremes), fill_value < threshold, image < math.ceil(threshold)
    )
    return float(low), float(high), float(threshold), mask


@cache
def compute_lung_masks(
    tables: Tables,
) -> dict[tuple[str, int], tuple[int, int, np.ndarray]]:
    """Return the total region count, retained region count and lung mask for each slice."""
    result = {}
    for path, z, image in read_slices(tables):
        scaled = {
            length: length * len(image) // 512 for length in (4, 10, 40, 472, 475)
        }
        regions = find_regions(
            dilated(
                eroded(find_tissue_threshold(image)[3], max(2, scaled[4])),
                max(3, scaled[10]),
            )
        )
        mask = np.zeros(image.shape, bool)
        num_retained = 0
        for region in regions:
            (top, left), (bottom, right) = region.min(axis=0), region.max(axis=0) + 1
            if (
                max(bottom - top, right - left) < scaled[475]
                and top > scaled[40]
                and bottom < scaled[472]
            ):
                mask[tuple(region.T)], num_retained = True, num_retained + 1
        result[path, z] = len(regions), num_retained, dilated(mask, max(3, scaled[10]))
    return result


def bounding_square(mask: np.ndarray) -> tuple[int, int, int, int]:
    pixels = np.argwhere(mask)
    (top, left), side = pixels.min(axis=0), np.ptp(pixels, axis=0).max() + 1
    return top, left, top + side, left + side


def renormalize(image: np.ndarray, mask: np.ndarray) -> np.ndarray:
    mean = image[mask].mean()
    std = image[mask].std()
    masked = (image * mask).astype(float)
    masked[masked == masked.min()] = mean - 1.2 * std
    return (masked - mean) / std


def resized(image: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    def resample_1d(values: np.ndarray, size: int) -> np.ndarray:
        return np.interp(
            (np.arange(size) + 0.5) * len(values) / size - 0.5,
            np.arange(len(values)),
            values,
        )

    return np.apply_along_axis(
        resample_1d, 1, np.apply_along_axis(resample_1d, 0, image, shape[0]), shape[1]
    )


def predict_by_contrast(image: np.ndarray) -> np.ndarray:
    local_mean, background_mean = (
        squares(image, size, mode="edge").mean(axis=(2, 3)) for size in (3, 9)
    )
    return np.exp(-np.logaddexp(0, -(local_mean - background_mean - 300) / 25))


def build_nodule_spheres(tables: Tables):
    """Yield (annotation, scan path, scan, 3D sphere mask) for each valid nodule annotation."""
    for nodule in tables.records("nodule_annotations"):
        *centre, diameter = geometry = [
            nodule[name] for name in ("coord_x", "coord_y", "coord_z", "diameter_mm")
        ]
        series_uid = nodule["seriesuid"]
        path = min(
            (path for path in read_scans(tables) if series_uid and series_uid in path),
            default=None,
        )
        if (
            path is None
            or None in geometry
            or not np.isfinite(geometry).all()
            or read_scans(tables)[path].status != "ok"
        ):
            continue
        scan = read_scans(tables)[path]
        axes = np.indices(scan.voxels.shape, sparse=True)[::-1]
        with np.errstate(over="ignore"):
            squared_offsets = [
                (scan.origin[i] + axes[i] * scan.spacing[i] - centre[i]) ** 2
                for i in range(3)
            ]
        yield nodule, path, scan, np.sqrt(sum(squared_offsets)) <= diameter


@cache
def extract_nodule_layers(tables: Tables) -> list[tuple]:
    """Return (nodule ID, layer, path, z, image, mask) for each extracted slice."""
    result = []
    for nodule, path, scan, sphere in build_nodule_spheres(tables):
        centre_z = round((nodule["coord_z"] - scan.origin[2]) / scan.spacing[2])
        for layer in range(3):
            z = min(max(centre_z - 1 + layer, 0), len(sphere) - 1)
            result.append(
                (nodule["nodule_id"], layer, path, z, scan.voxels[z], sphere[z].copy())
            )
    return result


@cache
def read_valid_maps(tables: Tables) -> dict[tuple[str, int], np.ndarray]:
    result = {}
    for row in tables.records("patient_maps"):
        shape = (row["height"], row["width"])
        pixels = np.array(row["pixels"] or [], float)
        if (
            min(shape) > 0
            and pixels.size == math.prod(shape)
            and np.isfinite(pixels).all()
        ):
            result[row["path"], row["slice_no"]] = pixels.reshape(shape)
    return result


@cache
def find_stack_nodules(tables: Tables) -> dict[str, list[list[np.ndarray]]]:
    """Return the regions small enough to be nodules, grouped by stack and slice."""
    result = {}
    for (path, _), image in read_valid_maps(tables).items():
        small_regions = [
            region
            for region in find_regions(image > image.mean())
            if 10 * len(region) <= image.size
        ]
        result.setdefault(path, []).append(small_regions)
    return result


def patient_id(path: str) -> int | None:
    token = [*path.split("_"), "", ""][2]
    return (
        int(token) if token.isascii() and token.isdigit() and len(token) <= 18 else None
    )
