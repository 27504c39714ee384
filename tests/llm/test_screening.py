"""Test the sketch filter against brute-force pairwise comparison within each bucket."""

import numpy as np
import pyarrow as pa
import pytest

from stockloom.llm import parcels
from stockloom.llm.cross_polytope import (
    CrossPolytopeHash,
    max_sketch_distance,
    normalize_rows,
)
from stockloom.llm.screening import HOT_BUCKET_THRESHOLD, SketchFilter
from tests.support import rows


def pack_in_batches(sketch_filter, buckets, sketches, n_batches):
    node_batches = np.array_split(np.arange(len(buckets)), n_batches)
    return pa.concat_tables(
        sketch_filter.pack(nodes, buckets[nodes], sketches[nodes])
        for nodes in node_batches
    )


@pytest.mark.parametrize("direct_receivers", [1000, 2])
def test_keeps_exactly_the_entries_with_a_similar_sketch_in_their_bucket(
    spark, monkeypatch, direct_receivers
):
    monkeypatch.setattr(parcels, "MAX_DIRECT_RECEIVERS", direct_receivers)
    rng = np.random.default_rng(0)
    buckets = np.stack(
        [rng.choice(600, (2, 3), replace=False) - 300 for _ in range(300)]
    )
    sketches = rng.integers(0, 1 << 12, 300, np.uint64) << 52
    entries = [
        (int(bucket), node, probe == 0)
        for (node, _, probe), bucket in np.ndenumerate(buckets)
    ]

    def is_candidate_pair(a, b):
        return (
            a[0] == b[0]
            and a != b
            and (a[2] or b[2])
            and int(sketches[a[1]] ^ sketches[b[1]]).bit_count() <= 4
        )

    expected = sorted(
        a for a in entries if any(is_candidate_pair(a, b) for b in entries)
    )
    sketch_filter = SketchFilter(buckets.size, max_bits=4, entries_per_task=200)
    assert 0 < len(expected) < len(entries) / 2
    assert (
        rows(
            sketch_filter.entries(
                spark.createDataFrame(
                    pack_in_batches(sketch_filter, buckets, sketches, 10)
                )
            )
        )
        == expected
    )


def test_hot_buckets_keep_all_entries_without_skewing_tasks(spark):
    # Bucket -1 fills the first batches and is sparse in the rest. Bucket -2 is hot only across all batches combined.
    nodes = np.arange(6000)
    buckets = np.select(
        [(nodes < 2000) | (nodes % 500 == 0), nodes % 10 == 1], [-1, -2], nodes
    )
    assert (buckets == -2).sum() > HOT_BUCKET_THRESHOLD
    sketch_filter = SketchFilter(len(nodes), max_bits=0, entries_per_task=300)
    packed = pack_in_batches(
        sketch_filter, buckets.reshape(-1, 1, 1), nodes.astype(np.uint64), 100
    )
    entries_per_receiver = np.bincount(
        packed["receiver"], [len(payload) for payload in packed["at_home"].to_pylist()]
    )
    assert entries_per_receiver.max() < 1000
    expected = sorted((buckets[node], node, True) for node in nodes[buckets < 0])
    assert rows(sketch_filter.entries(spark.createDataFrame(packed))) == expected


@pytest.mark.parametrize("length", [24, 64, 300])
def test_sketches_accept_similar_pairs_and_reject_orthogonal_pairs(length):
    base, orthogonal = np.random.default_rng(length).normal(size=(2, 5000, length))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    compute_sketches = CrossPolytopeHash(tables=1, polytopes=1, probes=1).sketches
    similar = 0.95 * base + (1 - 0.95**2) ** 0.5 * orthogonal
    assert np.bitwise_count(
        compute_sketches(base) ^ compute_sketches(similar)
    ).max() <= max_sketch_distance(0.95)
    assert (
        np.bitwise_count(compute_sketches(base) ^ compute_sketches(orthogonal))
        <= max_sketch_distance(0.95)
    ).mean() < 0.01


def test_buckets_are_independent_of_batching_even_with_tied_vertices():
    vectors = np.vstack(
        [np.eye(16), normalize_rows(np.random.default_rng(1).normal(size=(20, 16)))]
    )
    hasher = CrossPolytopeHash(tables=3, polytopes=2, probes=4)
    batch_buckets = hasher.buckets(vectors)
    assert (
        batch_buckets
        == np.concatenate([hasher.buckets(vector[None]) for vector in vectors])
    ).all()
    assert all(
        len(np.unique(vector_buckets)) == vector_buckets.size
        for vector_buckets in batch_buckets
    )
