"""Near-duplicate detection with SimHash fingerprints, joined on pigeonhole blocks (Manku et al., 2007)."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

from stockloom.llm.arrays import (
    slice_by_weight,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)
from stockloom.llm.components import with_component_ids
from stockloom.llm.corpus import (
    ascii_lower,
    index_range,
    exclude_keyed_rows,
    repartition_if_small,
    stored,
    text_key,
    select_texts,
)
from stockloom.llm.tiles import TILE_ROWS, build_tiles
from stockloom.operators.dedup import first_per_key
from stockloom.operators.graph import find_local_roots
from stockloom.operators.joins import lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FINGERPRINT_BITS = 64

# Approximate cost of shuffling one entry, measured in pair comparisons.
PAIRS_PER_ENTRY = 1

HASHES_PER_BATCH = 1 << 16
PAIRS_PER_BATCH = 1 << 19


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_id`, `text_key` and a `fingerprint` of the bits set in over half of the shingles' XXH64 hashes.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than `shingle_words` forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words, n_words = col("words"), size("words")
    starts = index_range(greatest(n_words - shingle_words + 1, least(n_words, lit(1))))
    hashes = transform(
        starts,
        lambda start: xxhash64(
            concat_ws(" ", F.slice(words, start + 1, shingle_words))
        ),
    )
    tokenized = repartition_if_small(select_texts(docs)).withColumn(
        "words", regexp_extract_all(ascii_lower("text"), lit(WORD_PATTERN), 0)
    )
    hashed = tokenized.select("doc_id", text_key(), hashes.alias("hashes"))
    return hashed.mapInArrow(
        _majority_bits, "doc_id long, text_key long, fingerprint long"
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the output of `compute_fingerprints` with the `component_id` assigned by `link_fingerprints`.

    Null and empty texts all have fingerprint 0, so they share a component. Duplicate rows each get a result; rows
    with a null id are dropped.
    """
    return link_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each connected component of similar fingerprints.

    Each distinct `fingerprint` is a node, and nodes within Hamming distance `max_distance` are connected. Nodes are
    bucketed using `build_block_masks`; each tile of a bucket verifies the distances and emits only a spanning forest
    of its edges.
    """
    fingerprints = stored(fingerprints)
    nodes = stored(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("least_id")
        )
    )
    masks = (
        np.array(build_block_masks(nodes.count(), max_distance), np.uint64)
        .view(np.int64)
        .tolist()
    )
    masked = nodes.select("node", explode(lit(masks).cast("array<long>")).alias("mask"))
    bucket = xxhash64("mask", col("node").bitwiseAND(col("mask")))
    entries = masked.select(bucket.alias("bucket"), "node", lit(True).alias("at_home"))
    edges = build_tiles(entries, tile_rows=tile_rows).mapInArrow(
        partial(_find_close_pairs, max_distance), "a long, b long"
    )
    components = with_component_ids(nodes, edges).select(
        col("node").alias("fingerprint"), "component_id"
    )
    return lookup(fingerprints, stored(components), ["fingerprint"], "inner").select(
        *fingerprints.columns, "component_id"
    )


def deduplicate(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per `near_duplicates` component: the document with the smallest id, with all its columns."""
    duplicates = near_duplicates(docs, shingle_words, max_distance).where(
        "doc_id <> component_id"
    )
    return first_per_key(
        exclude_keyed_rows(docs, duplicates), ["doc_id", "text_key"], ["doc_id"]
    ).select("document.*")


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` are equal under at least one mask.

    The bits are split into blocks. At most `max_distance` blocks can differ, so there is one mask for each way of
    excluding that many blocks. More blocks mean more masks but fewer false positives per bucket. The block count
    minimizes the estimated cost for `n_fingerprints` and does not affect the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits")

    def estimate_cost(n_blocks: int) -> float:
        false_positives = n_fingerprints / 2 ** (
            FINGERPRINT_BITS * (n_blocks - max_distance) / n_blocks
        )
        return comb(n_blocks, max_distance) * (PAIRS_PER_ENTRY + false_positives)

    n = min(range(max_distance + 1, FINGERPRINT_BITS + 1), key=estimate_cost)
    blocks = [
        (1 << FINGERPRINT_BITS * (i + 1) // n) - (1 << FINGERPRINT_BITS * i // n)
        for i in range(n)
    ]
    return [sum(selected) for selected in combinations(blocks, n - max_distance)]


def _majority_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_weight(
            batch["hashes"].value_lengths().to_numpy(), HASHES_PER_BATCH
        ):
            hashes, counts = flatten_lists(batch["hashes"][chunk])
            hashes, non_empty = hashes.to_numpy(), counts > 0
            starts, fingerprint = lengths_to_offsets(counts)[:-1][non_empty], np.zeros(
                len(counts), np.int64
            )

            # Count two bit positions at once, one in each 32-bit half of a 64-bit sum.
            sums = np.stack(
                [
                    np.add.reduceat(hashes >> bit & 0x1_0000_0001, starts)
                    for bit in range(FINGERPRINT_BITS // 2)
                ]
            )
            bit_counts = np.concatenate([sums & 0xFFFFFFFF, sums >> 32])
            fingerprint[non_empty] = (
                (2 * bit_counts > counts[non_empty])
                << np.arange(FINGERPRINT_BITS)[:, None]
            ).sum(axis=0)
            yield batch[chunk].drop_columns("hashes").append_column(
                "fingerprint", pa.array(fingerprint)
            )


def _find_close_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (probes, n_probes), (candidates, n_candidates) = flatten_lists(
            batch["visitors"]
        ), flatten_lists(batch["residents"])
        probes = probes.field("node").to_numpy()
        candidates = candidates.field("node").to_numpy()
        starts = lengths_to_offsets(n_candidates)[:-1].repeat(n_probes)
        counts = n_candidates.repeat(n_probes)
        for chunk in slice_by_weight(counts, PAIRS_PER_BATCH):
            a = probes[chunk].repeat(counts[chunk])
            b = candidates[concat_ranges(starts[chunk], counts[chunk])]
            is_close = (a < b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            )
            yield pa.record_batch(
                list(find_local_roots(a[is_close], b[is_close])), names=["a", "b"]
            )
