"""Near-duplicate embedding detection: cross-polytope LSH candidates, verified by exact cosine similarity."""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from stockloom.llm.arrays import (
    slice_by_weight,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    runs,
)
from stockloom.llm.components import with_component_ids
from stockloom.llm.corpus import stored
from stockloom.llm.cross_polytope import (
    CrossPolytopeHash,
    probes_home_bucket,
    max_sketch_distance,
    normalize_rows,
)
from stockloom.llm.screening import SketchFilter
from stockloom.llm.tiles import TILE_ROWS, build_tiles
from stockloom.operators.graph import find_local_roots
from stockloom.operators.joins import lookup

VALUES_PER_BATCH = 1 << 17
PAIRS_PER_BATCH = 1 << 18


class _Members(NamedTuple):
    """The query or indexed side of a batch of tiles, as flat arrays. All vectors have the same dimension."""

    offsets: np.ndarray
    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, side: pa.Array, hashing: CrossPolytopeHash) -> "_Members":
        members, counts = flatten_lists(side)
        vectors, buckets = (
            members.field(name).flatten().to_numpy()
            for name in ("embedding", "buckets")
        )
        return cls(
            lengths_to_offsets(counts),
            members.field("node").to_numpy(),
            members.field("copies").to_numpy(),
            normalize_rows(vectors.reshape(len(members), -1)),
            buckets.reshape(len(members), hashing.tables, -1),
        )


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    *,
    recall: float = 0.99,
    probes: int = 4,
    seed: int = 0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link vectors (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `min_cosine`.

    There are no false positives. Pairs at the threshold are found with probability `recall`, more similar pairs with
    higher probability, and identical vectors always. Links are counted during verification, in tiles of bounded size,
    and the full pair list is never materialized. A vector is only shuffled to buckets that contain a sketch similar
    to its own (see `screening`).

    Returns `vec_id`, `n_links` (directly linked rows), `component_id` (the minimum reachable id) and `kept`.
    Null, empty or zero vectors, and vectors with null or non-finite elements, are never linked. Vectors of different
    dimensions are never linked to each other. Duplicate rows each get a result; rows with a null id are dropped.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "The cosine must be above 0 and up to 1, and the recall between 0 and 1"
        )
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = coalesce(is_finite & exists("embedding", lambda x: x != 0), lit(False))
    rows = embeddings.where(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"), "embedding"
    )

    # Join results back to exact duplicates on a 128-bit hash to avoid shuffling the vectors again.
    digest = struct(
        xxhash64("embedding").alias("high"), xxhash64(lit(1), "embedding").alias("low")
    )
    vectors = rows.where(is_valid).withColumn("digest", digest)
    deduped = vectors.groupBy("digest", "embedding").agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("copies")
    )
    nodes = stored(deduped.withColumn("node", monotonically_increasing_id()))
    hashing = CrossPolytopeHash.for_recall(
        nodes.count(), min_cosine, recall, probes, seed
    )
    links = stored(
        _find_links(
            nodes.select("node", "copies", "embedding"), hashing, min_cosine, tile_rows
        )
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    edges = links.select(col("node").alias("a"), col("root").alias("b"))
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    node_results = with_component_ids(nodes, edges).join(degrees, "node", "left")
    node_results = stored(
        node_results.select("digest", n_links.alias("n_links"), "component_id")
    )
    valid_rows = lookup(
        vectors.select("vec_id", "digest"), node_results, ["digest"], "inner"
    ).drop("digest")
    invalid_rows = rows.where(~is_valid).select(
        "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
    )
    return valid_rows.unionByName(invalid_rows).withColumn(
        "kept", col("vec_id") == col("component_id")
    )


def _find_links(
    nodes: DataFrame, hashing: CrossPolytopeHash, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return rows of a `node`, a partial count of its `links`, and the `root` those links connect it to.

    `nodes` is materialized, so a retried task packs the same batches. Nodes that pass the sketch filter are hashed
    a second time, which avoids storing the buckets of all other nodes.
    """
    screen = SketchFilter(
        nodes.count() * hashing.tables * hashing.probes, max_sketch_distance(min_cosine)
    )
    entries = stored(
        screen.entries(
            nodes.mapInArrow(partial(_probe, hashing, screen), screen.parcels.schema)
        )
    )
    candidates = nodes.join(entries.select("node"), "node", "left_semi")
    hashed_schema = candidates.withColumn(
        "buckets", lit(None).cast("array<long>")
    ).schema
    hashed = candidates.mapInArrow(partial(_with_buckets, hashing), hashed_schema)
    tiles = build_tiles(entries, hashed, tile_rows).where(
        (size("visitors") > 0) & (size("residents") > 0)
    )
    tiles = tiles.withColumn("length", size(get("residents", 0)["embedding"]))
    return tiles.mapInArrow(
        partial(_verify, hashing, min_cosine), "node long, root long, links long"
    )


def _group_by_length(
    batch: pa.RecordBatch, lengths: np.ndarray
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(lengths, kind="stable")
    for run_start, count in zip(*runs(lengths[order])):
        yield (
            batch
            if count == len(batch)
            else batch.take(order[run_start : run_start + count])
        )


def _normalize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of rows with the same embedding dimension, along with their L2-normalized vectors."""
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for chunk in slice_by_weight(lengths, VALUES_PER_BATCH):
            for rows in _group_by_length(batch[chunk], lengths[chunk]):
                yield rows, normalize_rows(
                    rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)
                )


def _probe(
    hashing: CrossPolytopeHash, screen: SketchFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        parts = [
            (rows["node"], hashing.buckets(vectors), hashing.sketches(vectors))
            for rows, vectors in _normalize_batches([batch])
        ]
        yield from screen.pack(*map(np.concatenate, zip(*parts))).to_batches()


def _with_buckets(
    hashing: CrossPolytopeHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, vectors in _normalize_batches(batches):
        buckets = hashing.buckets(vectors)
        yield rows.append_column(
            "buckets", list_array(buckets.ravel(), np.full(len(rows), buckets[0].size))
        )


def _verify(
    hashing: CrossPolytopeHash, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_queries, n_indexed = (
            batch[side].value_lengths().to_numpy() for side in ("visitors", "residents")
        )
        lengths = batch["length"].to_numpy()
        for chunk in slice_by_weight(
            n_queries * n_indexed + (n_queries + n_indexed) * lengths, PAIRS_PER_BATCH
        ):
            for tiles in _group_by_length(batch[chunk], lengths[chunk]):
                yield _verify_tiles(hashing, min_cosine, tiles)


def _verify_tiles(
    hashing: CrossPolytopeHash, min_cosine: float, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    queries = _Members.of(tiles["visitors"], hashing)
    indexed = _Members.of(tiles["residents"], hashing)
    similar_pairs = []
    for tile, bucket in enumerate(tiles["bucket"].to_numpy()):
        (a_start, a_end), (b_start, b_end) = (
            queries.offsets[tile : tile + 2],
            indexed.offsets[tile : tile + 2],
        )
        a, b = np.nonzero(
            queries.vectors[a_start:a_end] @ indexed.vectors[b_start:b_end].T
            >= min_cosine
        )
        similar_pairs.append((a + a_start, b + b_start, np.full(len(a), bucket)))
    a, b = _deduplicate_pairs(
        queries, indexed, *map(np.concatenate, zip(*similar_pairs))
    )

    nodes, roots = find_local_roots(queries.nodes[a], indexed.nodes[b])
    endpoints = np.searchsorted(nodes, np.append(queries.nodes[a], indexed.nodes[b]))
    link_counts = np.bincount(
        endpoints, np.append(indexed.copies[b], queries.copies[a])
    ).astype(np.int64)
    return pa.record_batch({"node": nodes, "root": roots, "links": link_counts})


def _deduplicate_pairs(
    queries: _Members,
    indexed: _Members,
    a: np.ndarray,
    b: np.ndarray,
    bucket: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep each pair only in the first hash table where it collides, and in one direction if it collides in both.

    Each vector carries all its bucket ids, so tiles can deduplicate independently and no link is counted twice.
    """
    unique_pairs = []
    for table in range(queries.buckets.shape[1]):
        a_probes = queries.buckets[a, table]
        b_probes = indexed.buckets[b, table]
        forward_hit = probes_home_bucket(a_probes, b_probes)
        reverse_hit = probes_home_bucket(b_probes, a_probes)
        is_canonical = (b_probes[:, 0] == bucket) & (
            ~reverse_hit | (queries.nodes[a] < indexed.nodes[b])
        )
        unique_pairs.append((a[is_canonical], b[is_canonical]))
        no_collision = ~(forward_hit | reverse_hit)
        a = a[no_collision]
        b = b[no_collision]
        bucket = bucket[no_collision]
    return tuple(map(np.concatenate, zip(*unique_pairs)))
