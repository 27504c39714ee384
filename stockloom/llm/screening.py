"""Filter out false-positive bucket collisions with bit sketches before shuffling any vectors (Aumüller et al., 2019).

Most probes collide with nothing, or only with a dissimilar vector. They are shuffled once, packed and with a 64-bit
sketch in place of their vector, and only those that collide with a similar sketch go on to verification.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockloom.llm.arrays import slice_by_weight, mix64, concat_ranges, runs
from stockloom.llm.parcels import ShuffleCodec

ENTRIES_PER_TASK = 1 << 18
PAIRS_PER_BATCH = 1 << 19

# A bucket is hot if its entry count exceeds the per-batch or the overall threshold.
BATCH_HOT_BUCKET_THRESHOLD = 8
HOT_BUCKET_THRESHOLD = 256


class SketchFilter:
    """Keeps pairs of entries in a bucket whose sketches are within Hamming distance `max_bits`.

    At least one entry of a pair must be in its home bucket. Hot buckets are kept unfiltered, so their entries need
    not be co-located: each batch sends one entry to the bucket's task to flag it as hot, and distributes the rest
    across all tasks.
    """

    def __init__(
        self, n_entries: int, max_bits: int, entries_per_task: int = ENTRIES_PER_TASK
    ):
        self.tasks = max(1, ceil(n_entries / entries_per_task))
        self.max_bits = max_bits
        self.parcels = ShuffleCodec(
            self.tasks,
            bucket=np.int64,
            node=np.int64,
            sketch=np.uint64,
            at_home=bool,
            crowded=bool,
        )

    def pack(
        self, nodes: np.ndarray, buckets: np.ndarray, sketches: np.ndarray
    ) -> pa.Table:
        """Pack a batch of nodes for shuffling, given their buckets per table and probe. Probe 0 is the home bucket."""
        order = np.argsort(buckets.ravel(), kind="stable")
        row, _, probe = np.unravel_index(order, buckets.shape)
        bucket, node = buckets.ravel()[order], nodes[row]
        bucket_starts, bucket_sizes = runs(bucket)
        is_hot = (bucket_sizes > BATCH_HOT_BUCKET_THRESHOLD).repeat(bucket_sizes)
        partition_keys = np.where(is_hot, node, bucket)
        partition_keys[bucket_starts] = bucket[bucket_starts]
        records = {
            "bucket": bucket,
            "node": node,
            "sketch": sketches[row],
            "at_home": probe == 0,
            "crowded": is_hot,
        }
        return self.parcels.pack(
            self._task(nodes[:1])[0], self._task(partition_keys), **records
        )

    def entries(self, packed: DataFrame) -> DataFrame:
        """Return `bucket`, `node` and `at_home` for the packed entries that pass the filter."""
        grouped = self.parcels.deliver(packed)
        return grouped.applyInArrow(
            lambda group: self._keep(group), "bucket long, node long, at_home boolean"
        )

    def _task(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys.view(np.uint64)) % self.tasks).astype(np.int64)

    def _keep(self, packed: pa.Table) -> pa.Table:
        _, records = self.parcels.unpack(packed)
        order = np.argsort(records["bucket"])
        bucket, node, sketch, at_home, is_hot = (
            values[order] for values in records.values()
        )
        bucket_starts, bucket_sizes = runs(bucket)
        keep_mask = (
            np.logical_or.reduceat(is_hot, bucket_starts)
            | (bucket_sizes > HOT_BUCKET_THRESHOLD)
        ).repeat(bucket_sizes)

        home_idx = np.flatnonzero(at_home & ~keep_mask)
        bucket_starts = bucket_starts.repeat(bucket_sizes)[home_idx]
        bucket_sizes = bucket_sizes.repeat(bucket_sizes)[home_idx]
        for chunk in slice_by_weight(bucket_sizes, PAIRS_PER_BATCH):
            a = home_idx[chunk].repeat(bucket_sizes[chunk])
            b = concat_ranges(bucket_starts[chunk], bucket_sizes[chunk])
            is_similar = (a != b) & (
                np.bitwise_count(sketch[a] ^ sketch[b]) <= self.max_bits
            )
            keep_mask[a[is_similar]] = keep_mask[b[is_similar]] = True
        return pa.table(
            {
                "bucket": bucket[keep_mask],
                "node": node[keep_mask],
                "at_home": at_home[keep_mask],
            }
        )
