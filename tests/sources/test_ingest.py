"""Test the ingest jobs on input directories. The corrupt files are synthetic test data."""

import numpy as np
from numpy.lib.format import write_array

from foldwise import jobs
from foldwise.sources.tables import Inputs
from tests.support import brute_imaging as brute
from tests.support.tables import assert_rows_equal


def decode_pixels(image) -> list:
    return (
        np.frombuffer(image.data, image.dtype)
        .reshape(image.height, image.width)
        .tolist()
    )


def test_training_csv_ingest_is_idempotent_and_quarantines_invalid_rows(
    spark, tmp_path, output
):
    lines = "row_id,a,b,target 1,0.1,-7e3,1 2,,NaN, 3,,NaN,0 4,Infinity,1,0 5,oops,1,1 6,0.1,-7e3,1 7,1,1,2".split()
    (tmp_path / "training_rows.csv").write_text("\n".join(lines))
    for _ in range(2):
        clean_df, quarantine_df = jobs.ingest_training_csv(
            spark, Inputs(str(tmp_path), features=("a", "b")), output
        )
    assert sorted(clean_df.collect()) == [
        (1, [0.1, -7000.0], 1),
        (6, [0.1, -7000.0], 1),
    ]
    reasons = {
        2: "bad_target",
        3: "missing_feature",
        4: "non_finite_feature",
        5: "missing_feature",
        7: "bad_target",
    }
    assert_rows_equal(quarantine_df.select("row_id", "status"), list(reasons.items()))


def test_valid_scans_round_trip_and_invalid_scans_are_quarantined(
    spark, odd, tmp_path, output
):
    input_dir, expected = tmp_path / "scans in", {}
    for row in odd.records("scan_files"):
        if row["path"].endswith(".mhd"):
            header_path, expected[row["path"]] = (
                input_dir / row["path"],
                brute.read_scans(odd)[row["path"]],
            )
            header_path.parent.mkdir(parents=True, exist_ok=True)
            header_path.write_bytes((row["header"] or "").encode())
            if row["voxels"] is not None:
                header_path.with_suffix(".raw").write_bytes(row["voxels"])
    for _ in range(2):
        volumes_df, slices_df, quarantine_df = jobs.ingest_volumes(
            spark, input_dir, output
        )
    valid = {path: scan for path, scan in expected.items() if scan.status == "ok"}
    assert_rows_equal(
        quarantine_df,
        [(path, scan.status) for path, scan in expected.items() if path not in valid],
    )
    assert_rows_equal(
        volumes_df,
        [
            (path, *scan.voxels.shape[::-1], *scan.origin, *scan.spacing)
            for path, scan in valid.items()
        ],
    )
    actual_slices = sorted(
        (row.path, row.z, decode_pixels(row.image)) for row in slices_df.collect()
    )
    assert actual_slices == sorted(
        (path, z, image.tolist())
        for path, z, image in brute.read_slices(odd)
        if path in valid
    )


def test_valid_stacks_round_trip_and_invalid_files_are_quarantined(
    spark, tmp_path, output
):
    input_dir = tmp_path / "in_box_9"
    values = np.random.default_rng(0).random((40, 1, 3, 5))
    (input_dir / "sub").mkdir(parents=True)
    valid_stacks = {
        "a_b_007_v1.npy": values.astype("<f4"),
        "sub/a_b_x.npy": values[:2, 0].astype(">f8"),
        "a_b_8_.npy": values[:1] > 0.5,
    }
    for version, (name, stack) in enumerate(valid_stacks.items(), 1):
        with open(input_dir / name, "wb") as file:
            write_array(file, stack, (version, 0))
    np.save(input_dir / "objects.npy", np.array([{"any": "object"}]))
    np.save(input_dir / "flat.npy", values.ravel())
    np.save(input_dir / "columns.npy", np.asfortranarray(values))
    payload = (input_dir / "a_b_007_v1.npy").read_bytes()
    bad_files = {
        "short.npy": payload[:-1],
        "head.npy": payload[:30],
        "empty.npy": b"",
        "text.npy": b"hi",
        "notes.txt": payload,
    }
    for name, content in bad_files.items():
        (input_dir / name).write_bytes(content)
    for _ in range(2):
        slices_df, quarantine_df = jobs.ingest_tensor_stacks(spark, input_dir, output)
    reasons = {
        "objects": "pickled",
        "flat": "unsupported",
        "columns": "unsupported",
        "text": "not_npy",
    }
    reasons |= dict.fromkeys(["short", "head", "empty"], "cut_off")
    assert_rows_equal(
        quarantine_df, [(f"{name}.npy", reason) for name, reason in reasons.items()]
    )
    assert sorted(
        (row.path, row.slice_index, row.patient_id, decode_pixels(row.image))
        for row in slices_df.collect()
    ) == sorted(
        (name, index, patient_id, image.tolist())
        for (name, stack), patient_id in zip(valid_stacks.items(), (7, None, 8))
        for index, image in enumerate(stack.reshape(-1, 3, 5))
    )


def test_malformed_lines_and_missing_keys_are_quarantined(spark, tmp_path):
    (tmp_path / "training_rows.csv").write_text(
        "row_id,a,target\n1,0.5,1\nxx,0.5,1\n3,0.5,1,8,9\n,0.5,0\n"
    )
    clean_df, quarantine_df = jobs.ingest_training_csv(
        spark, Inputs(str(tmp_path), features=("a",))
    )
    assert clean_df.collect() == [(1, [0.5], 1)]
    expected = [
        (None, "malformed", "xx,0.5,1"),
        (3, "malformed", "3,0.5,1,8,9"),
        (None, "missing_key", None),
    ]
    assert_rows_equal(
        quarantine_df.select("row_id", "status", "malformed_line"), expected
    )


def test_ingests_stack_with_long_npy_header(spark, tmp_path):
    header = (
        b"{'descr': '<f4',"
        + b" " * 6000
        + b"'fortran_order': False, 'shape': (1, 1, 2)}"
    )
    content = (
        b"\x93NUMPY\x01\x00"
        + len(header).to_bytes(2, "little")
        + header
        + np.array([3, 4], "<f4").tobytes()
    )
    (tmp_path / "long.npy").write_bytes(content)
    (row,) = jobs.ingest_tensor_stacks(spark, tmp_path).clean.collect()
    assert [decode_pixels(row.image)] == np.load(tmp_path / "long.npy").tolist()
