"""Test SimHash and embedding near-duplicate detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from stockloom.llm import embedding_dedup, queries, simhash
from stockloom.llm.cross_polytope import rotate, normalize_rows
from stockloom.llm.tiles import build_tiles
from tests.llm.corpora import (
    documents,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    label_connected_components,
    read_table_rows,
    with_conflicting_columns,
    with_ids,
)
from tests.support import rows


def fingerprint(text):
    words = text.encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_fingerprints(ids, fingerprints, max_distance=4):
    pairs = combinations(range(len(ids)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return label_connected_components(ids, edges)


def embeddings(spark, pairs):
    return make_dataframe(
        spark, list(pairs), vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )


def test_simhash_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    ids, texts = zip(
        *with_ids(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    )
    fingerprints = list(map(fingerprint, texts))
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        cluster_fingerprints(ids, fingerprints),
    )
    assert rows(queries.simhash_groups(spark, sample_dir)) == sorted(expected)


def test_fingerprints_match_reference_for_edge_case_and_short_texts(spark):
    docs = [
        *make_edge_case_rows(),
        (1, "One"),
        (2, "A b\tC"),
        (3, "a b c d e"),
        (4, "É a a a a a a"),
    ]
    actual = [
        (doc_id, value % 2**64)
        for doc_id, _, value in rows(
            simhash.compute_fingerprints(documents(spark, docs))
        )
    ]
    assert sorted(actual) == sorted(
        (doc_id, fingerprint(text)) for doc_id, text in with_ids(docs)
    )


@pytest.mark.parametrize("count", [10, 10**5, 10**7, 10**10])
def test_similar_fingerprints_share_a_block_at_any_corpus_size(count):
    masks = simhash.build_block_masks(count, 4)
    rng = random.Random(count)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    )
    assert all(
        any(mask & difference == 0 for mask in masks) for difference in differences
    )


@pytest.mark.parametrize("distance, tile_rows", [(4, 256), (4, 7), (0, 256)])
def test_fingerprint_components_match_brute_force_for_chains_and_dense_clusters(
    spark, distance, tile_rows
):
    rng = random.Random(5)
    fingerprints = [2**64 - 1, 12345]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(rng.choice([fingerprints[0], fingerprints[-1]]) ^ flip_mask)
    ids = rng.sample(range(-500, 500), len(fingerprints))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = make_dataframe(
        spark,
        list(zip(ids, signed_fingerprints)),
        doc_id=pa.int64(),
        fingerprint=pa.int64(),
    )
    actual = rows(
        simhash.link_fingerprints(df, distance, tile_rows), "doc_id", "component_id"
    )
    assert actual == sorted(zip(ids, cluster_fingerprints(ids, fingerprints, distance)))


def test_deduplicate_keeps_one_document_per_cluster_and_preserves_schema(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [*make_edge_case_rows(), (3, generate_text("other", 60).replace("a", "A"))],
        )
    )
    deduplicated = simhash.deduplicate(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in rows(deduplicated, "doc_id")] == [
        -7,
        3,
        900,
        903,
        904,
        905,
        906,
    ]
    assert rows(deduplicated.where("doc_id IN (900, 906)"), "text") == [
        (generate_text("one", 60),),
        (None,),
    ]
    assert rows(simhash.deduplicate(documents(spark, []))) == []


def test_skewed_bucket_is_split_into_small_tiles_covering_each_pair_once(spark):
    entries = spark.range(300).selectExpr(
        "if(id < 299, 0, 1) AS bucket", "id AS node", "id % 3 = 0 AS at_home"
    )
    tiles = (
        build_tiles(entries, tile_rows=20)
        .select(col("visitors.node"), col("residents.node"))
        .collect()
    )
    assert max(len(side) for tile in tiles for side in tile) <= 40
    candidate_pairs = sorted(
        (a, b)
        for probe_nodes, index_nodes in tiles
        for a in probe_nodes
        for b in index_nodes
    )
    assert candidate_pairs == [(a, b) for a in range(299) for b in range(0, 299, 3)]


def test_fast_rotation_matches_hadamard_matrix_product():
    rng = np.random.default_rng(0)
    hadamard = np.ones((1, 1))
    for _ in range(6):
        hadamard = np.kron([[1, 1], [1, -1]], hadamard) / 2**0.5
    columns = rng.normal(size=(64, 5))
    signs = rng.choice([-1.0, 1.0], (2, 64, 1))
    assert rotate(columns, signs) == pytest.approx(
        hadamard @ (signs[1] * (hadamard @ (signs[0] * columns)))
    )


@pytest.mark.parametrize("length", [24, 200])
def test_high_recall_just_above_cosine_threshold_and_no_matches_just_below(
    spark, length
):
    base, orthogonal = np.random.default_rng(length).normal(size=(2, 600, length))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosine = np.repeat([0.9501, 0.9499], 300)[:, None]
    vectors = np.vstack(
        [base, 7 * (cosine * base + np.sqrt(1 - cosine**2) * orthogonal)]
    )
    actual = rows(
        embedding_dedup.find_near_duplicates(
            embeddings(spark, enumerate(vectors.tolist()))
        )
    )
    link_counts = np.array([n_links for _, n_links, _, _ in actual])
    assert (
        link_counts[:300].mean() >= 0.95
        and link_counts[:300].max() == 1
        and not link_counts[300:600].any()
    )
    assert [row[1:] for row in actual[600:]] == [
        (n, i if n else i + 600, not n) for i, n in enumerate(link_counts[:600])
    ]


@pytest.mark.parametrize("tile_rows", [256, 16])
def test_counts_each_link_once_in_dense_clusters_with_exact_duplicates(
    spark, tile_rows
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3, 64))[
        rng.choice(3, 150, p=[0.8, 0.1, 0.1])
    ] + 0.03 * rng.normal(size=(150, 64))
    vectors = np.vstack(
        [vectors, vectors[[0] * 40 + [1, 2]], rng.normal(size=(50, 64))]
    ).astype(np.float32)
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    labels = label_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result = embedding_dedup.find_near_duplicates(
        embeddings(spark, enumerate(vectors.tolist())), tile_rows=tile_rows
    )
    assert rows(result) == [
        (n, adjacency[n].sum() - 1, label, n == label) for n, label in enumerate(labels)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, 1.0]),
        (22, [1e-44, 0.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    df = embeddings(
        spark, [*enumerate(invalid_vectors * 2), *valid_rows, (None, [1.0, 0.0])]
    )
    assert rows(embedding_dedup.find_near_duplicates(with_conflicting_columns(df))) == [
        *((n, 0, n, True) for n in range(12)),
        *((n, 3, 20, n == 20) for n in (20, 20, 21, 22)),
        (23, 0, 23, True),
    ]
    assert rows(embedding_dedup.find_near_duplicates(embeddings(spark, []))) == []
