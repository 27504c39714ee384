"""Remove text that already occurs in an earlier document, using one suffix array per shard of the corpus."""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from stockloom.llm.arrays import (
    sliding_uint64,
    slice_by_weight,
    list_array,
    concat_ranges,
    raw_bytes,
    runs,
)
from stockloom.llm.lyndon_sort import build_suffix_array
from stockloom.llm.repeats import (
    MATCHES_SCHEMA,
    SLAB_BYTES,
    RepeatCandidates,
    Windows,
    merge_windows_into_matches,
    get_remaining_documents,
)
from stockloom.llm.units import Bytes

SHARD_BYTES = 16 << 10
TASK_BYTES = 8 << 20
SORT_BYTES = 1 << 19


def cut_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    shard_bytes: int = SHARD_BYTES,
    slab_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Repeats are detected on the original input and never cross document boundaries. Equal substrings are routed to the
    same shard (see `repeats`) and are adjacent in its suffix array. `shard_bytes` and `slab_bytes` only bound the
    memory used per task.

    Returns one row per document with `doc_id`, its other `fields`, `n_bytes`, the removed byte `spans`, the `kept`
    bytes, and `kept_text`, which also omits partially removed characters. Nothing is removed from null, empty or short
    texts, and repeats confined to one document or to rows with the same id are kept. Rows with a null id are dropped.
    """
    candidates = RepeatCandidates(
        docs,
        Windows(Bytes, min_bytes, keep_first=True, shard_units=shard_bytes),
        slab_bytes,
    )
    reference_bytes = candidates.reference_units
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        1,
        ceil(reference_bytes / TASK_BYTES),
        min(parallelism, reference_bytes // SORT_BYTES),
    )
    shards = candidates.reference.withColumn(
        "task", pmod(xxhash64("shard"), lit(n_tasks))
    ).groupBy("task")
    matched = shards.applyInArrow(
        lambda passages: _match_shards(min_bytes, passages),
        f"digest binary, {MATCHES_SCHEMA}",
    )
    result = candidates.cut(
        candidates.with_copies(matched),
        _concat_kept_text,
        "kept binary, kept_text string",
    )
    return result.withColumnRenamed("n_units", "n_bytes")


def deduplicate(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Apply `cut_repeats`, preserving the input columns and dropping documents that the removal leaves blank."""
    return get_remaining_documents(docs, cut_repeats(docs, min_bytes))


def _match_shards(length: int, passages: pa.Table) -> pa.Table:
    """Match shards in batches of similar size, since the largest shard determines a batch's number of sort steps."""
    _, shard_idx = np.unique(passages["shard"].to_numpy(), return_inverse=True)
    shard_sizes = np.bincount(shard_idx, passages["units"].to_numpy()).astype(np.int64)
    order = np.lexsort((shard_idx, shard_sizes[shard_idx]))
    passages, shard_idx = passages.take(order), shard_idx[order]
    shard_starts, counts = runs(shard_idx)
    shard_sizes = shard_sizes[shard_idx[shard_starts]]
    return pa.concat_tables(
        _match_passages(
            length,
            passages.slice(shard_starts[chunk.start], counts[chunk].sum()),
            shard_sizes[chunk],
        )
        for chunk in slice_by_weight(shard_sizes, SORT_BYTES)
    )


def _match_passages(
    length: int, passages: pa.Table, shard_sizes: np.ndarray
) -> pa.Table:
    """Return the repeated spans of each passage, with the first document that contains each span."""
    data, offsets = raw_bytes(passages["passage"])
    sizes = np.diff(offsets)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], sizes - length + 1)] = True

    suffixes = build_suffix_array(data, shard_sizes)
    suffixes = suffixes[is_window_start[suffixes]]
    group_starts, group_sizes = runs(
        np.cumsum(~_shares_prefix_with_previous(data, suffixes, length))
    )
    passage_idx = np.arange(len(passages)).repeat(sizes)[suffixes]
    first_doc = np.zeros(len(data), np.int64)
    is_repeated = np.zeros(len(data), bool)
    first_doc[suffixes] = np.minimum.reduceat(
        passages["first_doc"].to_numpy()[passage_idx], group_starts
    ).repeat(group_sizes)
    is_repeated[suffixes] = (
        np.add.reduceat(passages["copies"].to_numpy()[passage_idx], group_starts) > 1
    ).repeat(group_sizes)

    matched_idx, matches = merge_windows_into_matches(
        offsets, np.flatnonzero(is_repeated), length, first_doc[is_repeated]
    )
    return pa.table(
        {"digest": passages["digest"].take(matched_idx), "matches": matches}
    )


def _shares_prefix_with_previous(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    blocks = sliding_uint64(data)
    matching_idx = np.arange(1, len(suffixes))
    for offset in range(0, length, 8):
        difference = (
            blocks[suffixes[matching_idx] + offset]
            ^ blocks[suffixes[matching_idx - 1] + offset]
        )
        matching_idx = matching_idx[difference << 8 * max(0, offset + 8 - length) == 0]
    shares_prefix = np.zeros(len(suffixes), bool)
    shares_prefix[matching_idx] = True
    return shares_prefix


def _concat_kept_text(kept: pa.Array, counts: np.ndarray) -> dict[str, pa.Array]:
    decoded = pa.array(
        [substring.decode(errors="ignore") for substring in kept.to_pylist()],
        pa.string(),
    )
    return {
        "kept": pc.binary_join(list_array(kept, counts), b""),
        "kept_text": pc.binary_join(list_array(decoded, counts), ""),
    }
