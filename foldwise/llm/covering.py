"""Hamming-distance similarity join of 64-bit fingerprints using anchor points (Afrati et al. 2012).

The anchors are the code words of the binary Golay code, which covers all 23-bit strings with radius 3. Each
fingerprint has one home anchor, the code word nearest to its lowest 23 bits. Any fingerprint within distance d of it
is within 3 + d of that anchor on those bits, so replicating each fingerprint to all anchors in that range misses no
pair. A code over all 64 bits would need thousands of replicas per fingerprint, whereas this one needs 71 for d = 3.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.batches import to_list_array, to_numpy_vector
from foldwise.llm.components import EDGE_SCHEMA, to_star_edges
from foldwise.runtime import prepare_lookup_table, choose_partition_count

CODE_BITS, CHECK_BITS, RADIUS = 23, 11, 3
MAX_HAMMING_DISTANCE = 6
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101
# Above this many fingerprints, two concatenated code words (2^24 anchors, 302 replicas for d = 3) are cheaper.
FINGERPRINTS_PER_CODE_WORD = 2**28
_REPLICATED_BYTES_PER_ROW = {1: 71 * 16, 2: 302 * 16}
# Target number of fingerprints on each side of the comparison in one task.
BLOCK_ROWS = 50_000
_HOMES_AT_ONCE, _LINKS_AT_ONCE = 32, 2**19


def _parity_check_masks() -> list[int]:
    """Return one mask per syndrome bit (remainder modulo the generator polynomial), selecting the word bits to XOR."""
    remainders = [1]
    while len(remainders) < CODE_BITS:
        shifted = remainders[-1] << 1
        remainders.append(
            shifted ^ _GENERATOR_POLYNOMIAL if shifted >> CHECK_BITS else shifted
        )
    return [
        sum((value >> bit & 1) << pos for pos, value in enumerate(remainders))
        for bit in range(CHECK_BITS)
    ]


def _build_syndrome_table(spark: SparkSession, distance: int) -> DataFrame:
    """Map each `syndrome` and `slack` to the error patterns (`flips`) of at most radius + slack bits that correct it."""
    patterns = np.arange(2**CODE_BITS, dtype=np.int32)
    patterns = patterns[np.bitwise_count(patterns) <= RADIUS + distance]
    parities = (
        (np.bitwise_count(patterns & mask) & 1).astype(np.int32)
        for mask in _parity_check_masks()
    )
    syndromes = sum(parity << bit for bit, parity in enumerate(parities))
    order = np.argsort(syndromes, kind="stable")
    tables = []
    for slack in range(distance + 1):
        in_range = order[np.bitwise_count(patterns[order]) <= RADIUS + slack]
        flips = to_list_array(
            pa.array(patterns[in_range]), np.bincount(syndromes[in_range])
        )
        keys = np.arange(len(flips), dtype=np.int32)
        tables.append(
            pa.table(
                {"syndrome": keys, "slack": np.full_like(keys, slack), "flips": flips}
            )
        )
    return spark.createDataFrame(pa.concat_tables(tables))


def replicate_to_anchors(
    fingerprints: DataFrame, distance: int, code_words: int = 1
) -> DataFrame:
    """Replicate each `fingerprint` to every `anchor` within the covering radius plus `distance`, flagging its `home`.

    With two code words, an anchor is a pair of them spanning 46 bits, and both share the same distance budget.
    """
    # Safe to broadcast: 2,048 rows per slack value, regardless of the input size.
    syndrome_table = F.broadcast(
        _build_syndrome_table(fingerprints.sparkSession, distance)
    )
    replicas = fingerprints.selectExpr(
        "fingerprint", "0L AS anchor", f"{distance} AS slack"
    )
    for word_index in range(code_words):
        word = (
            f"(shiftright(fingerprint, {word_index * CODE_BITS}) & {2**CODE_BITS - 1})"
        )
        parities = (
            f"shiftleft(bit_count({word} & {mask}) & 1, {bit})"
            for bit, mask in enumerate(_parity_check_masks())
        )
        joined = replicas.withColumn("syndrome", F.expr(" + ".join(parities))).join(
            syndrome_table, ["syndrome", "slack"]
        )
        replicas = joined.withColumn("flip", F.explode("flips")).selectExpr(
            "fingerprint",
            f"shiftleft(anchor, {CODE_BITS}) | ({word} ^ flip) AS anchor",
            f"slack - greatest(bit_count(flip) - {RADIUS}, 0) AS slack",
        )
    return replicas.selectExpr("fingerprint", "anchor", f"slack = {distance} AS home")


def _split_skewed_anchors(replicas: DataFrame) -> DataFrame:
    """Salt each skewed anchor into a grid of `block`s, so that each (home row, replica) pair shares exactly one block."""
    grid_dims = [
        F.ceil(count / BLOCK_ROWS) for count in (F.count_if("home"), F.count("*"))
    ]
    skewed = (
        replicas.groupBy("anchor")
        .agg(*grid_dims)
        .toDF("anchor", "height", "width")
        .filter("width > 1")
    )
    height = F.greatest("height", F.lit(1))
    width = F.col("width")
    row = F.pmod(F.xxhash64("fingerprint"), height)
    column = F.pmod(F.xxhash64("fingerprint"), width)

    def make_cell(block: Column, is_home: bool) -> Column:
        return F.struct(block.alias("block"), F.lit(is_home).alias("hosts"))

    candidate_cells = F.transform(
        F.sequence(F.lit(0), height - 1),
        lambda i: make_cell(i * width + column, is_home=False),
    )
    home_cells = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda j: make_cell(row * width + j, is_home=True),
    )
    cells = F.when(
        width.isNotNull(),
        F.when(F.col("home"), F.concat(candidate_cells, home_cells)).otherwise(
            candidate_cells
        ),
    )
    salted = replicas.join(prepare_lookup_table(skewed), "anchor", "left").withColumn(
        "place", F.explode_outer(cells)
    )
    return salted.selectExpr(
        "anchor",
        "coalesce(place.block, 0) AS block",
        "fingerprint",
        "coalesce(place.hosts, home) AS hosts",
        "coalesce(NOT place.hosts, true) AS visits",
    )


def _rotate_left(fingerprints: np.ndarray, bits: int) -> np.ndarray:
    return fingerprints << bits % 64 | fingerprints >> -bits % 64


def _iter_comparison_tiles(
    homes: np.ndarray, candidates: np.ndarray, band_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of sorted home fingerprints, each with the slice of candidates to compare it against.

    The slice includes every candidate that is larger than one in the batch and shares its leading `band_bits` bits.
    """
    homes = np.sort(homes)
    candidates = np.sort(candidates)
    starts, ends = np.searchsorted(
        candidates, [homes, homes | 2 ** (64 - band_bits) - 1], "right"
    )
    for offset in range(0, len(homes), _HOMES_AT_ONCE):
        batch = homes[offset : offset + _HOMES_AT_ONCE]
        yield batch, candidates[starts[offset] : ends[offset + len(batch) - 1]]


def _find_block_edges(distance: int, block: pa.Table) -> pa.Table:
    """Match a block's home fingerprints to its candidates, keeping only the edges needed to preserve connectivity.

    Fingerprints within `distance` agree on at least one of `distance` + 1 bit bands, so sorting by each band in turn
    avoids an all-pairs comparison. Each member of a pair is replicated to the other's home anchor, so only the
    smaller one has to search for the larger.
    """
    fingerprints = to_numpy_vector(block["fingerprint"]).view(np.uint64)
    band_bits = 64 // (distance + 1)
    homes, candidates = (
        fingerprints[to_numpy_vector(block[role])] for role in ("hosts", "visits")
    )
    edges = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for rotation in range(0, band_bits * (distance + 1), band_bits):
        for left, right in _iter_comparison_tiles(
            _rotate_left(homes, rotation), _rotate_left(candidates, rotation), band_bits
        ):
            matches = np.flatnonzero(
                np.bitwise_count(left[:, None] ^ right) <= distance
            )
            if len(matches):
                pairs = np.stack(
                    [left[matches // len(right)], right[matches % len(right)]]
                )
                edges.append(_rotate_left(pairs, -rotation).view(np.int64))
            if (num_buffered := num_buffered + len(matches)) > _LINKS_AT_ONCE:
                edges = [to_star_edges(np.hstack(edges))]
                num_buffered = 0
    return pa.table(list(to_star_edges(np.hstack(edges))), ["node", "root"])


def find_hamming_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return edges from a `node` to a smaller `root` that connect all distinct `fingerprint`s within `distance`."""
    if not 0 <= distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_HAMMING_DISTANCE} bits")
    count = fingerprints.count()
    code_words = 1 if count <= FINGERPRINTS_PER_CODE_WORD else 2
    num_partitions = choose_partition_count(
        fingerprints.sparkSession, count * _REPLICATED_BYTES_PER_ROW[code_words]
    )
    replicas = replicate_to_anchors(
        fingerprints.select("fingerprint").repartition(num_partitions, "fingerprint"),
        distance,
        code_words,
    )
    blocks = _split_skewed_anchors(replicas).repartition(
        num_partitions, "anchor", "block"
    )
    return blocks.groupBy("anchor", "block").applyInArrow(
        lambda block: _find_block_edges(distance, block), EDGE_SCHEMA
    )
