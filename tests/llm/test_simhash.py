"""Test SimHash fingerprints, anchor assignment and connected components against brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from foldwise import runtime
from foldwise.llm import components, covering, jobs, simhash
from foldwise.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from foldwise.operators import lookups
from foldwise.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column, documents, generate_text
from tests.support.tables import assert_rows_equal


def brute_force_fingerprint(text, shingle=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle, 0) + 1 if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in starts],
        np.uint64,
    )
    value = sum(
        int(2 * (hashes >> bit & 1).sum() > len(hashes)) << bit for bit in range(64)
    )
    return value - (value >> 63 << 64)


def brute_force_components(labels, fingerprints, distance=3):
    labels = np.array(labels)
    fingerprints = np.array(fingerprints).view(np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def generate_fingerprint_chains(seed, num_chains, chain_length, num_bits=64):
    """Generate chains in which consecutive fingerprints differ by 1 to 4 bits; return the sorted distinct values."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(num_chains):
        value = rng.getrandbits(64)
        for _ in range(chain_length):
            value ^= sum(
                1 << bit for bit in rng.sample(range(num_bits), rng.randint(1, 4))
            )
            fingerprints.add(value - (value >> 63 << 64))
    return sorted(fingerprints)


def assert_components_match_brute_force(spark, fingerprints, distance):
    edges_df = covering.find_hamming_edges(
        create_local_df(spark, zip(fingerprints), "fingerprint bigint"), distance
    )
    expected = [
        pair
        for pair in zip(
            fingerprints, brute_force_components(fingerprints, fingerprints, distance)
        )
        if pair[0] != pair[1]
    ]
    assert_rows_equal(components.connected_components(edges_df), expected)


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "four words tie bits",
        generate_text(random.Random(0), 500),
    ]
    assert evaluate_column(spark, texts, fingerprint("text")) == list(
        map(brute_force_fingerprint, texts)
    )
    assert evaluate_column(
        spark,
        ["One\ttwo  three"],
        fingerprint("text") == F.xxhash64(F.lit("one two three")),
    ) == [True]


def test_fingerprint_is_replicated_to_anchors_within_six_bits_with_one_home_anchor(
    spark,
):
    fingerprints = generate_fingerprint_chains(1, 20, 1)
    replicas = covering.replicate_to_anchors(
        create_local_df(spark, zip(fingerprints), "fingerprint bigint"), 3
    ).collect()
    codewords = np.zeros(1, np.int64)
    for shift in range(12):
        codewords = np.append(codewords, codewords ^ 0b110001110101 << shift)
    for value in fingerprints:
        distances = np.bitwise_count(codewords ^ value % 2**23)
        expected = sorted(
            zip(codewords[distances <= 6], distances[distances <= 6] <= 3)
        )
        assert (
            sorted(
                (row.anchor, row.home) for row in replicas if row.fingerprint == value
            )
            == expected
        )
        assert sum(is_home for _, is_home in expected) == 1


@pytest.mark.parametrize("distance, bits", [(3, 64), (3, 23), (4, 30)])
def test_components_match_brute_force(spark, distance, bits):
    assert_components_match_brute_force(
        spark, generate_fingerprint_chains(distance, 20, 15, bits), distance
    )


@pytest.mark.parametrize("distance", range(covering.MAX_HAMMING_DISTANCE + 1))
@pytest.mark.parametrize("homes_at_once", [1, 32])
def test_banded_comparison_components_match_brute_force(
    monkeypatch, distance, homes_at_once
):
    monkeypatch.setattr(covering, "_HOMES_AT_ONCE", homes_at_once)
    monkeypatch.setattr(covering, "_LINKS_AT_ONCE", 100)
    fingerprints = np.unique(
        [
            *generate_fingerprint_chains(distance, 60, 15),
            -(2**63),
            -2,
            -1,
            0,
            1,
            2**63 - 1,
        ]
    )
    anchors = np.random.default_rng(0).integers(3, size=len(fingerprints))
    is_probe = np.ones(len(fingerprints), bool)
    blocks = (
        pa.table(
            {
                "fingerprint": fingerprints,
                "hosts": anchors == anchor,
                "visits": is_probe,
            }
        )
        for anchor in range(3)
    )
    edges = pa.concat_tables(
        covering._find_block_edges(distance, block) for block in blocks
    )
    expected = [
        list(pair)
        for pair in zip(
            fingerprints, brute_force_components(fingerprints, fingerprints, distance)
        )
        if pair[0] != pair[1]
    ]
    assert (
        components.to_star_edges(
            np.stack([column.to_numpy() for column in edges.columns])
        ).T.tolist()
        == expected
    )


def test_comparisons_per_home_fingerprint_do_not_grow_with_anchor_size():
    def count_comparisons_per_home(num_homes):
        probes = np.random.default_rng(num_homes).integers(
            2**64, size=71 * num_homes, dtype=np.uint64
        )
        return (
            sum(
                len(home_tile) * len(probe_tile)
                for home_tile, probe_tile in covering._iter_comparison_tiles(
                    probes[:num_homes], probes, 16
                )
            )
            / num_homes
        )

    assert count_comparisons_per_home(20_000) < 1.2 * count_comparisons_per_home(200)


def test_components_match_brute_force_with_two_codewords(spark, monkeypatch):
    monkeypatch.setattr(covering, "FINGERPRINTS_PER_CODE_WORD", 0)
    assert_components_match_brute_force(
        spark, generate_fingerprint_chains(2, 5, 15, 46), 3
    )


def test_skewed_anchors_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(covering, "BLOCK_ROWS", 40)
    skewed_fingerprints = {
        value >> 40 << 40 | value & 3
        for value in generate_fingerprint_chains(3, 1, 200)
    }
    assert_components_match_brute_force(spark, sorted(skewed_fingerprints), 3)


def test_connects_long_chains_and_large_stars_across_partitions(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookups, "ROWS_PER_KEY", 50)
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 10)
    chain = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(100, 400)
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]
    assert_rows_equal(
        components.connected_components(
            create_local_df(spark, edges, components.EDGE_SCHEMA)
        ),
        expected,
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    original = generate_text(random.Random(1), 3000)
    rows = [
        (7, original),
        (3, original + " end"),
        (None, original.upper()),
        (5, None),
        (4, ""),
        (6, " "),
    ]
    rows += [
        (8, "twice over"),
        (8, "twice over"),
        (8, "same id, other text"),
        (None, "has no id"),
    ]
    docs_df = documents(spark, *reversed(list(zip(*rows))))
    docs_df = docs_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("fingerprint", "component_id", "id", "_work0", "a.b")
        }
    )
    groups_df = near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_rows_equal(
        groups_df,
        list(zip([doc_id for doc_id, _ in rows], [3, 3, 3, 4, 4, 4, 8, 8, 8, None])),
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "_work0"),
        [(*rows[i], "mine") for i in (1, 4, 6, 8, 9)],
    )


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(
    spark, many_partitions, monkeypatch
):
    rng, shuffled_ids = random.Random(2), []
    rows = [(doc_id, generate_text(rng, 40)) for doc_id in range(200)]
    docs_df = documents(spark, *reversed(list(zip(*rows, *[rows[0]] * 100, rows[1]))))

    def record_shuffle_input(df, name):
        shuffled_ids.extend(row.doc_id for row in df.collect())
        return runtime.dealt(df, name)

    monkeypatch.setattr(simhash, "dealt", record_shuffle_input)
    assert_rows_equal(drop_near_duplicates(docs_df).select("doc_id", "text"), rows)
    assert shuffled_ids.count(0) == 1
    groups_df = near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_rows_equal(
        groups_df, [(doc_id, doc_id) for doc_id in [*range(200), *[0] * 100, 1]]
    )


def test_skips_window_sort_without_duplicate_rows(spark, capsys):
    deduplicated_df = drop_near_duplicates(
        documents(spark, ["a copy of a text", "a copy of a text", "something else"])
    )
    deduplicated_df.explain()
    assert "Window" not in capsys.readouterr().out
    assert_rows_equal(deduplicated_df.select("doc_id"), [(0,), (2,)])


def test_empty_input_has_no_groups(spark):
    docs_df = documents(spark, [])
    assert (
        near_duplicate_groups(docs_df).count()
        == drop_near_duplicates(docs_df).count()
        == 0
    )


def test_job_matches_brute_force(spark, sample):
    docs = sample.records("documents")
    ids = [row["doc_id"] for row in docs]
    fingerprints = [brute_force_fingerprint(row["text"]) for row in docs]
    expected = zip(
        ids,
        [f"{value % 2**64:016x}" for value in fingerprints],
        brute_force_components(ids, fingerprints),
    )
    assert_rows_equal(jobs.simhash_components(spark, str(sample)), list(expected))
