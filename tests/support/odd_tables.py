"""Small edge-case tables for tests. All data, including the malformed headers, is synthetic."""

from datetime import datetime, timedelta
from math import inf, nan

import numpy as np

from tests.support.tables import Tables

HUGE_ID = 2**60


def _generate_features(chance: np.random.Generator, num_rows: int) -> list[list]:
    correlated = chance.random((num_rows, 4)) @ chance.dirichlet([0.4] * 4, 12).T
    values = (correlated + chance.normal(0, 0.03, (num_rows, 12))).round(4)
    values[:, 10], values[:, 11] = values[:, 10].round(1), np.where(
        np.arange(num_rows) % 9, 0.5, values[:, 11]
    )
    rows = values.tolist()
    for index, invalid_value in enumerate([None, nan, inf, -inf, -0.25, 1.5]):
        rows[3 + 5 * index][index] = invalid_value
    rows[1], rows[2] = [None] * 12, [0.0] * 12
    return rows


def _write_tabular_tables(tables: Tables, chance: np.random.Generator) -> None:
    features = _generate_features(chance, 480)
    training_rows = features[:420]
    scoring_rows = features[:30] + features[420:]
    # A third of the training rows share the same feature vector.
    training_rows[280:] = [training_rows[0]] * 140
    ids = [-2001, -1000, -1, *range(0, 3 * 410, 3), *range(HUGE_ID, HUGE_ID + 7)]
    targets = [
        int(chance.random() < np.nan_to_num(row[6] or 0.5)) for row in training_rows
    ]
    targets[40:43] = [None, -1, 2]
    tables.write(
        "training_rows",
        [(key, *row, target) for key, row, target in zip(ids, training_rows, targets)][
            ::-1
        ],
    )
    tables.write(
        "scoring_rows",
        [(HUGE_ID - 7 * index, *row) for index, row in enumerate(scoring_rows)],
    )

    def make_scores(model_name: str, keys, values) -> list[tuple]:
        return [
            (
                key,
                model_name,
                value,
                datetime(2021, 3, 13, 23, 30) + timedelta(minutes=20 * index),
            )
            for index, (key, value) in enumerate(zip(keys, values))
        ]

    signal = np.clip(
        0.3 * np.array([target == 1 for target in targets]) + 0.7 * chance.random(420),
        0,
        1,
    )
    positive_ids = [key for key, target in zip(ids, targets) if target == 1]
    rows = (
        make_scores("lr_01", ids, signal)
        + make_scores("LR_01", ids, 1 - signal)
        + make_scores("lrx", ids, signal)
    )
    rows += make_scores("coarse", ids, signal.round()) + make_scores(
        "crowded", ids, 0.5 + 1e-9 * signal.round(2)
    )
    rows += make_scores("constant", ids[:50], [0.5] * 50) + make_scores(
        "one_class", positive_ids[:9], signal
    )
    rows += make_scores(
        "separable",
        ids[50:90],
        [0.1 + 0.8 * (target == 1) for target in targets[50:90]],
    )
    rows += make_scores("unlabelled", [7, 8, ids[40]], [0.2, 0.9, 0.4]) + make_scores(
        "", ids[:1], [1.0]
    )
    rows += make_scores("invalid", ids, [None, nan, inf, -0.1, 1.1])
    tables.write("member_scores", rows + rows[::11] + rows[:1] * 300)


def _write_points_table(tables: Tables, chance: np.random.Generator) -> None:
    centres = {"b": (0, 0), "B": (6, 0), "é ": (0, 6)}
    labels = [list(centres)[index] for index in chance.integers(0, 3, 150)]
    rows = [
        (5 * key, *chance.normal(centres[label], 1.5).round(3), label)
        for key, label in enumerate(labels)
    ]
    rows += [
        (1, None, 1.0, "b"),
        (2, nan, 1.0, "b"),
        (3, 1.0, inf, "b"),
        (4, 1.0, 1.0, None),
    ]
    rows.append((HUGE_ID, *rows[0][1:3], "B"))
    tables.write("class_points", rows)


def _write_demand_table(tables: Tables, chance: np.random.Generator) -> None:
    weather_values = ["clear", "clear", "CLEAR", "rain ", None, 'it\'s \\ "wet"']
    districts = ["côte", "", "🙂", "ｚ"]
    tags = [None, [], ["a", "a", None], ["", " a", "A"], ["ｚ", "🙂", "a"]]
    rows = []
    for index in range(240):
        timestamp = datetime(2018, 1, 1) + timedelta(
            hours=109 * index, microseconds=index
        )
        features = (
            chance.normal([12, 60, 10], [8, 15, 4]).round(2).tolist()
            if index % 3
            else [10.0, 50.0, 5.0]
        )
        demand = round(100 + 3 * features[0] + index / 4 + chance.normal(0, 10), 1)
        rows.append(
            [
                3 * index,
                timestamp,
                *features,
                weather_values[index % 6],
                districts[index % 4],
                tags[index % 5],
                demand,
            ]
        )
    rows[1][1], rows[2][2], rows[4][3], rows[5][8], rows[7][8], rows[8][2:5] = (
        None,
        nan,
        None,
        inf,
        None,
        [0.0] * 3,
    )
    rows[10][1], rows[11][1] = datetime(2019, 3, 10, 2, 30), datetime(2020, 6, 1)
    rows[238][5], rows[238][7], rows[239][0] = "sleet", ["late"], HUGE_ID
    tables.write("demand_log", rows + rows[::7] + rows[:1] * 80)


def _write_text_tables(tables: Tables, chance: np.random.Generator) -> None:
    texts = [
        None,
        "",
        " \t",
        "a b c",
        'Bo, "bo"\nBO x bo',
        "élan ÉLAN мир ゆろ 🙂 x_1 42 ½¾",
        "back\\slash\r\nend\\",
    ]
    texts += [
        " ".join(chance.choice(["bo", "ka", "zu", "mirr", "élan"], size))
        for size in (3, 5, 8, 3000)
    ]
    index_pairs = chance.integers(0, len(texts), (90, 2)).tolist()
    rows = [
        [key, 7 if key % 3 else key, key // 2, texts[a], texts[b], key % 2]
        for key, (a, b) in enumerate(index_pairs)
    ]
    rows[1][1], rows[2][2], rows[4][1:3], rows[8][1:3] = (
        None,
        None,
        [None, None],
        [9, 9],
    )
    rows[5][5], rows[7][5] = None, -1
    tables.write("question_pairs", rows)
    test_rows = [
        (key, text, "unseen words" if key % 2 else None)
        for key, text in enumerate(texts)
    ]
    tables.write("question_tests", test_rows + test_rows[:4])
    tables.write(
        "lexicon",
        [
            (word,)
            for word in ["bo", " BO ", "Ka", "\tzu", "ÉLAN", None, "", "  ", "words"]
        ],
    )
    tables.write("documents", list(enumerate(texts + texts[4:6])))


def generate_chest_volume(
    chance: np.random.Generator, depth: int, height: int, width: int
) -> np.ndarray:
    """Generate a chest CT volume: a body surrounded by air, with two lungs and a bright nodule in the first."""
    rows, columns = np.mgrid[0 : 1 : height * 1j, 0 : 1 : width * 1j]
    image = np.where(np.hypot(rows - 0.5, columns - 0.5) < 0.46, 40, -1000)
    image[np.hypot(rows - 0.5, 2 * (abs(columns - 0.5) - 0.19)) < 0.22] = -800
    image[np.hypot(rows - 0.5, columns - 0.31) < 0.04] = 30
    return (image + chance.integers(-20, 21, (depth, height, width))).astype("<i2")


def make_scan_row(
    path: str, volume: np.ndarray, extra_header: str = "", line_ending: str = "\n"
) -> tuple:
    """Build a `scan_files` row. Lines in `extra_header` are appended last, so they override the defaults."""
    depth, height, width = volume.shape
    lines = [
        f"DimSize = {width} {height} {depth}",
        "Offset = -10 2e1 -5.",
        "ElementSpacing = 1 1 2.5",
    ]
    return (
        path,
        line_ending.join([*lines, "ElementType=MET_SHORT", *extra_header.split("\n")]),
        volume.tobytes(),
    )


def _write_scan_tables(tables: Tables, chance: np.random.Generator) -> None:
    base_volume = generate_chest_volume(chance, 4, 64, 64)
    base_volume[3] = -7
    quantized_volume = np.where(
        base_volume[:2] < -900, -1000, np.where(base_volume[:2] < -400, -800, 40)
    ).astype("<i2")
    quantized_volume[:, 0, :2] = -32768, 32767
    invalid_header_lines = [
        "DimSize = 64 64",
        "DimSize = 64 64 4.0",
        "DimSize = 64 0 4",
        "DimSize = 64 64 99999999999",
        "Offset = 1 2 NaN",
        "Offset = 1 2 1e999",
        "Offset = 1 2 3d",
        "ElementSpacing = 1 -1 1",
        "ElementType = MET_FLOAT",
        "CompressedData = True",
    ]
    rows = [
        make_scan_row(
            "a/1.2.3.mhd",
            base_volume,
            "Comment = old DimSize = 1 1 1\ndimsize = 2 2 2\nno equals sign",
        ),
        make_scan_row("b/1.2.3.mhd", generate_chest_volume(chance, 1, 64, 64)),
        make_scan_row(
            "a/1.2.34 é+%_.mhd",
            generate_chest_volume(chance, 3, 96, 80).astype(">i2"),
            " BinaryDataByteOrderMSB\t= True ",
            "\r\n",
        ),
        make_scan_row("a/narrow.mhd", generate_chest_volume(chance, 2, 64, 9)),
        make_scan_row(
            "a/levels.mhd", quantized_volume, "BinaryDataByteOrderMSB = true"
        ),
        make_scan_row("_a/../dot", np.ones((1, 1, 1), "<i2")),
        *(
            make_scan_row(f"bad/{index}.mhd", base_volume, line)
            for index, line in enumerate(invalid_header_lines)
        ),
        ("bad/headless.mhd", None, base_volume.tobytes()),
        (*make_scan_row("bad/empty.mhd", base_volume)[:2], None),
        (*make_scan_row("bad/cut.mhd", base_volume)[:2], base_volume.tobytes()[:-1]),
    ]
    tables.write("scan_files", rows)
    annotations = [
        ("1.2.3", 10.0, 52.0, z, 3.0) for z in (-5.0, -3.75, -1.25, 0.0, 400.0, -1e300)
    ]
    annotations += [
        ("1.2.3", 10.0, 52.0, -2.5, size) for size in (0.0, -1.0, 2.0, 500.0, nan, None)
    ]
    annotations += [
        ("1.2.34", 14.3, 67.9, -2.0, 5.5),
        ("1.2.34", -12.0, 18.0, -2.0, 6.0),
    ]
    annotations.append(("1.2.3", 1e300, 52.0, 0.0, 3.0))
    edge_case_series_ids = (
        None,
        "",
        " 1.2.3",
        "1_2",
        "%",
        ".",
        "cut",
        "bad/8",
        "levels",
        "narrow",
    )
    annotations += [
        (series_id, 10.0, 52.0, -5.0, 3.0) for series_id in edge_case_series_ids
    ]
    annotations += [annotations[0]] * 12
    tables.write(
        "nodule_annotations",
        [(HUGE_ID - key, *annotation) for key, annotation in enumerate(annotations)],
    )


def _write_map_tables(tables: Tables, chance: np.random.Generator) -> None:
    ring = np.zeros((20, 20))
    serpentine = np.zeros((21, 30))
    ring[3:9, 3:9], ring[4:8, 4:8] = 1, 0
    serpentine[::2], serpentine[1::4, -1], serpentine[3::4, 0] = 0.7, 0.7, 0.7
    checkerboard = np.indices((12, 12)).sum(axis=0) % 2
    images = [
        ring,
        serpentine,
        np.eye(20),
        np.full((5, 7), 0.1),
        np.zeros((1, 1)),
        1 - ring,
        checkerboard,
    ]

    def make_map_row(path: str, slice_index: int, image: np.ndarray) -> tuple:
        return path, slice_index, *image.shape, image.ravel().astype(float).tolist()

    rows = [
        make_map_row("m_s_1_v1.npy", 2 * index, image)
        for index, image in enumerate(images)
    ]
    id_tokens = [
        "0002",
        "2",
        "3",
        "4",
        "5",
        "6",
        "7",
        "8",
        "9",
        "x9",
        "٣",
        "1234567890123456789",
        "",
    ]
    for index, token in enumerate(id_tokens):
        rows += [
            make_map_row(
                f"m_s_{token}_v1.npy",
                slice_index,
                chance.random((16, 24)) ** (1 + 3 * index),
            )
            for slice_index in (5, -1)
        ]
    rows += [
        make_map_row("m_s_10", 0, np.zeros((6, 6))),
        make_map_row("plain.npy", 0, ring),
    ]
    invalid_maps = [(2, 2, None), (2, 2, [0.0] * 3), (0, 0, []), (-1, -1, [1.0])]
    invalid_maps += [
        (1, 2, [0.5, invalid_value]) for invalid_value in (None, nan, inf, -inf)
    ]
    for path in ("m_s_3_v1.npy", "m_s_11_v1.npy"):
        rows += [
            (path, 100 + index, *invalid_map)
            for index, invalid_map in enumerate(invalid_maps)
        ]
    tables.write("patient_maps", rows + rows[::4] + rows[:1] * 20)
    tables.write(
        "patient_truth",
        [
            (1, 1),
            (2, 0),
            (3, 1),
            (4, None),
            (6, 0),
            (7, 1),
            (8, 0),
            (9, 0),
            (10, 0),
            (11, 1),
        ],
    )


def write_edge_case_tables(tables: Tables) -> Tables:
    for seed, write in enumerate(
        (
            _write_tabular_tables,
            _write_points_table,
            _write_demand_table,
            _write_text_tables,
            _write_scan_tables,
            _write_map_tables,
        )
    ):
        write(tables, np.random.default_rng(seed))
    return tables
