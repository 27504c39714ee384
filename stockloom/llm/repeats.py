"""Shard a corpus so that identical substrings are co-located and a bounded per-shard index finds every repeat.

A window is a fixed number of consecutive units of a document. Its anchor is the smallest hash among the shorter
n-grams inside it (a minimizer), so equal windows have equal anchors. The shard of a window depends only on its anchor:

- An anchor that occurs once gets no shard, as none of its windows can repeat. This filters out most text.
- An anchor that occurs a few times is sharded by the text segment in which it first occurs. The windows of a copied
  paragraph therefore stay together as one passage, and are not indexed many times over.
- A hot anchor gets a dedicated shard, in which identical passages are deduplicated and counted.

Hashes are used only for routing. Repeats are detected on the text itself, by the index an operator builds per shard.
Documents are processed in slabs (partitions of a few megabytes), and positions are unit offsets within a slab.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockloom.llm.arrays import (
    GOLDEN,
    MIX_A,
    flatten_lists,
    list_array,
    mix64,
    lengths_to_offsets,
    find_segment_indices,
    concat_ranges,
    raw_bytes,
    runs,
    struct_array,
)
from stockloom.llm.corpus import stored, select_texts
from stockloom.llm.parcels import ShuffleCodec
from stockloom.llm.units import Bytes, Words
from stockloom.operators.joins import lookup

SLAB_BYTES = 4 << 20
TEXT_BYTES_PER_BUCKET = 8 << 20
SEGMENT_UNITS = 512
HOT_ANCHOR_THRESHOLD = 12
OWN_SHARD = -1

# Anchors are computed in chunks that fit the CPU cache. An n-gram's offset in its chunk breaks ties between hashes.
CHUNK_UNITS = 1 << 15

# Spans of a passage that are covered by repeated windows. They are removed from documents with an id greater than
# `kept_by`, or from all documents if `kept_by` is null.
MATCHES_SCHEMA = "matches array<struct<start: long, end: long, kept_by: long>>"


@dataclass(frozen=True)
class Windows:
    """Window settings: unit type, length, whether the first document keeps a repeat, and maximum shard size."""

    units: type[Bytes] | type[Words]
    length: int
    keep_first: bool
    shard_units: int

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("A window holds at least one unit")


class RepeatCandidates:
    """The passages of a corpus that may contain repeated windows.

    `passages` has one row per slab and distinct `passage`, with its `digest`, `shard` and start offsets (`places`).
    `reference` has one row per distinct passage of the corpus, with its length in `units`, its number of `copies` and
    the `first_doc` that contains it. `reference_units` is the total length of the reference passages.

    A shard can exceed its size limit only when one n-gram occurs in very many different contexts. An oversized shard
    is split into individual windows, which only need to be counted, not indexed.
    """

    def __init__(self, docs: DataFrame, windows: Windows, slab_bytes: int = SLAB_BYTES):
        self.docs, self.windows = docs, windows
        total_bytes = (
            select_texts(docs).agg(F.sum(octet_length("text") + 8)).first()[0] or 1
        )
        n_slabs = ceil(total_bytes / slab_bytes)
        n_buckets = ceil(total_bytes / TEXT_BYTES_PER_BUCKET)
        self.slab = pmod(xxhash64(col("doc_id").cast("long")), lit(n_slabs)).alias(
            "slab"
        )

        passages = stored(self._passages(n_slabs, n_buckets))
        distinct = stored(
            passages.groupBy("shard", "digest", "passage", "units").agg(
                *_occurrence_aggregates()
            )
        )
        shard_sizes = distinct.groupBy("shard").agg(F.sum("units").alias("units"))
        too_large = col("units") > windows.shard_units
        units, n_oversized = shard_sizes.agg(
            F.sum(when(~too_large, col("units"))), count_if(too_large)
        ).first()

        self.passages = passages
        self.reference = distinct
        self.reference_units = units or 0
        self._crowded = None
        if n_oversized:
            oversized = stored(shard_sizes.where(too_large).select("shard"))
            self.passages = lookup(
                passages,
                oversized,
                ["shard"],
                "left_anti",
                spread_by=["slab", "digest"],
            )
            self.reference = lookup(
                distinct, oversized, ["shard"], "left_anti", spread_by=["digest"]
            )
            self._crowded = stored(
                lookup(
                    passages,
                    oversized,
                    ["shard"],
                    "left_semi",
                    spread_by=["slab", "digest"],
                )
            )

    def _passages(self, n_slabs: int, n_buckets: int) -> DataFrame:
        windows = self.windows
        slabs = select_texts(self.docs, self.slab)
        anchor_codec = ShuffleCodec(
            n_buckets, keys=np.uint32, counts=np.uint8, segments=np.uint16
        )
        route_codec = ShuffleCodec(n_slabs, keys=np.uint32, shards=np.int64)
        anchors = slabs.groupBy("slab").applyInArrow(
            lambda slab: _emit_anchors(windows, n_buckets, anchor_codec, slab),
            anchor_codec.schema,
        )
        routes = anchor_codec.deliver(anchors).applyInArrow(
            lambda bucket: _route_anchors(anchor_codec, route_codec, bucket),
            route_codec.schema,
        )
        cogrouped = slabs.groupBy("slab").cogroup(route_codec.deliver(routes))
        return cogrouped.applyInArrow(
            lambda slab, slab_routes: _extract_passages(
                windows, n_buckets, route_codec, slab, slab_routes
            ),
            "slab long, shard long, passage binary, units long, first_doc long, places array<long>",
        ).withColumn("digest", _digest("passage"))

    def with_copies(self, matched: DataFrame) -> DataFrame:
        """Join the `matches` found in the reference back to all `passages` on `digest`."""
        return lookup(
            self.passages.select("slab", "digest", "places"),
            stored(matched),
            ["digest"],
            "inner",
        )

    def cut(
        self,
        matched: DataFrame,
        build_columns: Callable[..., dict[str, pa.Array]],
        schema: str,
    ) -> DataFrame:
        """Remove the passages' `matches`, located by `slab` and `places`, from the documents.

        Returns one row per document with `doc_id`, its `fields` (where `text` is replaced by a not-null flag),
        `n_units`, the merged `spans` that were removed, and the columns in `schema`. These are computed by
        `build_columns(kept, counts)` from the retained substrings and their count per document.
        """
        removals = matched.select("slab", "places", "matches")
        if self._crowded is not None:
            removals = removals.unionByName(self._single_window_matches())
        removals = stored(
            removals.select(col("slab").alias("to_slab"), "places", inline("matches"))
        )
        slabs = select_texts(
            self.docs,
            self.slab,
            struct("*").withField("text", isnotnull("text")).alias("fields"),
        )
        added_fields = StructType.fromDDL(
            f"n_units long, spans array<struct<start: long, end: long>>, {schema}"
        )
        output_schema = StructType(
            [slabs.schema["doc_id"], slabs.schema["fields"], *added_fields]
        )
        windows = self.windows
        cogrouped = slabs.groupBy("slab").cogroup(removals.groupBy("to_slab"))
        return cogrouped.applyInArrow(
            lambda slab, slab_removals: _remove_document_spans(
                windows, build_columns, slab, slab_removals
            ),
            output_schema,
        )

    def _single_window_matches(self) -> DataFrame:
        """Find matches in oversized shards by counting windows, deduplicated per partition before the shuffle."""
        windows, units = self.windows, col("units")
        total_window_bytes = F.sum(
            (units - windows.length + 1) * windows.length * F.length("passage") / units
        )
        n_partitions = ceil(
            self._crowded.agg(total_window_bytes).first()[0] / TEXT_BYTES_PER_BUCKET
        )
        partitions = self._crowded.withColumn(
            "part", pmod(xxhash64("slab", "digest"), lit(n_partitions))
        ).groupBy("part")
        entries_schema = (
            "entries array<struct<window: binary, copies: long, first_doc: long>>"
        )
        window_counts = partitions.applyInArrow(
            lambda partition: _emit_windows(windows, n_partitions, partition),
            f"bucket long, from_part long, {entries_schema}",
        )
        repeated = window_counts.groupBy("bucket").applyInArrow(
            _find_repeated_windows, f"to_part long, {entries_schema}"
        )
        return partitions.cogroup(repeated.groupBy("to_part")).applyInArrow(
            lambda partition, repeated_windows: _match_windows(
                windows, partition, repeated_windows
            ),
            f"slab long, places array<long>, {MATCHES_SCHEMA}",
        )


def merge_windows_into_matches(
    offsets: np.ndarray,
    window_starts: np.ndarray,
    length: int,
    kept_by: np.ndarray | None,
) -> tuple[np.ndarray, pa.Array]:
    """Merge consecutive repeated windows, given their sorted start offsets, into `MATCHES_SCHEMA` spans.

    Returns the indices of the passages that have matches, and the matches of each.
    """
    passage_idx = find_segment_indices(offsets, window_starts)
    run_starts, n_windows = runs(
        passage_idx,
        window_starts - np.arange(len(window_starts)),
        *([] if kept_by is None else [kept_by]),
    )
    start = window_starts[run_starts] - offsets[passage_idx[run_starts]]
    kept_by = (
        pa.nulls(len(run_starts), pa.int64())
        if kept_by is None
        else kept_by[run_starts]
    )
    group_starts, n_matches = runs(passage_idx[run_starts])
    matches = struct_array(
        start=start, end=start + n_windows + length - 1, kept_by=kept_by
    )
    return passage_idx[run_starts[group_starts]], list_array(matches, n_matches)


def count_removed_units(spans: str = "spans") -> Column:
    """Return the total length of a document's removed spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def get_remaining_documents(docs: DataFrame, cut_result: DataFrame) -> DataFrame:
    """Restore the columns of `docs` from `cut_result`, dropping documents that span removal left blank.

    `text` is replaced by `kept_text`. If there is an `n_chars` column, it is recomputed for modified documents.
    """
    changed = size("spans") > 0
    columns = {name: col("fields")[name] for name in docs.columns}
    columns["text"] = when(columns["text"], col("kept_text"))
    if "n_chars" in columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(changed, length).otherwise(columns["n_chars"])
    remaining = cut_result.where(~changed | col("kept_text").rlike(r"\S"))
    return remaining.select(*(value.alias(name) for name, value in columns.items()))


def _digest(column: str) -> Column:
    return unhex(substring(sha2(column, 256), 1, 32))


def _occurrence_aggregates() -> list[Column]:
    return [
        F.sum(size("places")).alias("copies"),
        F.min("first_doc").alias("first_doc"),
    ]


def _find_anchor_runs(
    units: Bytes | Words, length: int, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the start offset, window count, anchor and n-gram occurrences of each run of windows sharing an anchor.

    An anchor is encoded with its bucket in the high 32 bits and a key in the low 32 bits. Anchors that collide on both
    are treated as one, which costs a little time but does not affect the result.
    """
    codes = units.codes()
    ngram_size = 1 << (max(1, 2 * length // 3).bit_length() - 1)
    tail_lengths = np.minimum(np.diff(units.starts), length - 1)
    is_window_start = np.ones(len(codes), bool)
    is_window_start[concat_ranges(units.starts[1:] - tail_lengths, tail_lengths)] = (
        False
    )

    positions = np.arange(CHUNK_UNITS + length, dtype=np.uint64)
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
    anchor_runs = [np.empty((4, 0), np.int64)]
    for chunk_start in range(0, len(codes) - length + 1, CHUNK_UNITS):
        hashes = _hash_ngrams(
            codes[chunk_start : chunk_start + CHUNK_UNITS + length - 1], ngram_size
        )
        minimizers = _sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)], length - ngram_size + 1
        )
        run_starts, n_windows = runs(
            minimizers, is_window_start[chunk_start : chunk_start + len(minimizers)]
        )
        is_valid = is_window_start[chunk_start + run_starts]
        mixed_hashes = mix64(hashes[minimizers[run_starts] & position_mask])
        anchors = (
            (mixed_hashes >> 32) % n_buckets << 32 | mixed_hashes & 0xFFFFFFFF
        ).view(np.int64)
        group_starts, occurrences = runs(anchors, is_valid)
        merged = (
            chunk_start + run_starts[group_starts],
            np.add.reduceat(n_windows, group_starts),
            anchors[group_starts],
            occurrences,
        )
        anchor_runs.append(np.stack(merged)[:, is_valid[group_starts]])
    return tuple(np.concatenate(anchor_runs, axis=1))


def _hash_ngrams(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram by combining the hashes of its halves. `ngram_size` must be a power of two."""
    hashes, covered = codes.astype(np.uint64), 1
    while covered < ngram_size:
        hashes = (
            hashes[:-covered] * np.uint64(pow(GOLDEN, covered, 1 << 64))
            + hashes[covered:]
        )
        covered *= 2
    return hashes * np.uint64(MIX_A)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _emit_anchors(
    windows: Windows, n_buckets: int, out: ShuffleCodec, slab: pa.Table
) -> pa.Table:
    """Emit a slab's distinct anchors to their buckets, each with its capped occurrence count and first segment."""
    starts, _, anchors, occurrences = _find_anchor_runs(
        windows.units(_sort_slab(slab)["text"]), windows.length, n_buckets
    )
    order = np.argsort(anchors)
    group_starts, _ = runs(anchors[order])
    distinct = anchors[order[group_starts]]
    counts = np.minimum(
        np.add.reduceat(occurrences[order], group_starts), HOT_ANCHOR_THRESHOLD + 1
    )
    segments = np.minimum.reduceat(starts[order], group_starts) // SEGMENT_UNITS
    return out.pack(
        slab["slab"][0].as_py(),
        distinct >> 32,
        keys=distinct,
        counts=counts,
        segments=segments,
    )


def _route_anchors(
    out: ShuffleCodec, route_codec: ShuffleCodec, bucket: pa.Table
) -> pa.Table:
    """Assign a shard to each repeated anchor in a bucket, and emit the assignment to every slab that contains it."""
    slabs, records = out.unpack(bucket)
    keys = records["keys"]
    counts = records["counts"]
    segments = slabs << 16 | records["segments"]

    order = np.argsort(keys, kind="stable")
    group_starts, group_sizes = runs(keys[order])
    totals = np.add.reduceat(counts[order].astype(np.int64), group_starts)
    shards = np.empty(len(keys), np.int64)
    is_repeated = np.empty(len(keys), bool)
    shards[order] = np.where(
        totals > HOT_ANCHOR_THRESHOLD,
        OWN_SHARD,
        np.minimum.reduceat(segments[order], group_starts),
    ).repeat(group_sizes)
    is_repeated[order] = (totals > 1).repeat(group_sizes)
    return route_codec.pack(
        bucket["receiver"][0].as_py(),
        slabs[is_repeated],
        keys=keys[is_repeated],
        shards=shards[is_repeated],
    )


def _extract_passages(
    windows: Windows,
    n_buckets: int,
    route_codec: ShuffleCodec,
    slab: pa.Table,
    routes: pa.Table,
) -> pa.Table:
    """Merge adjacent windows of the same shard into passages, and deduplicate the passages within the slab."""
    slab = _sort_slab(slab)
    units = windows.units(slab["text"])
    starts, n_windows, anchors, _ = _find_anchor_runs(units, windows.length, n_buckets)
    source_buckets, records = route_codec.unpack(routes)
    routed_anchors = source_buckets << 32 | records["keys"]
    routed_shards = records["shards"]
    route_idx = pc.index_in(anchors, pa.array(routed_anchors)).fill_null(-1).to_numpy()
    starts, n_windows, anchors, route_idx = (
        values[route_idx >= 0] for values in (starts, n_windows, anchors, route_idx)
    )
    shard_ids = np.where(
        routed_shards[route_idx] == OWN_SHARD, ~anchors, routed_shards[route_idx]
    )

    run_starts, _ = runs(
        shard_ids,
        starts - lengths_to_offsets(n_windows)[:-1],
        find_segment_indices(units.starts, starts),
    )
    starts, n_windows, shard_ids = (
        starts[run_starts],
        np.add.reduceat(n_windows, run_starts),
        shard_ids[run_starts],
    )
    max_windows = 2 * SEGMENT_UNITS
    n_splits = -(-n_windows // max_windows)
    split_offsets = concat_ranges(0, n_splits) * max_windows
    starts, shard_ids = starts.repeat(n_splits) + split_offsets, shard_ids.repeat(
        n_splits
    )
    lengths = (
        np.minimum(n_windows.repeat(n_splits) - split_offsets, max_windows)
        + windows.length
        - 1
    )

    encoded = units.excerpts(starts, starts + lengths).dictionary_encode()
    order = np.argsort(encoded.indices.to_numpy(), kind="stable")
    group_starts, copies = runs(encoded.indices.to_numpy()[order])
    first_idx = order[group_starts]
    return pa.table(
        {
            "slab": np.full(len(group_starts), slab["slab"][0].as_py()),
            "shard": shard_ids[first_idx],
            "passage": encoded.dictionary,
            "units": lengths[first_idx],
            "first_doc": slab["doc_id"].to_numpy()[
                find_segment_indices(units.starts, starts[first_idx])
            ],
            "places": list_array(starts[order], copies),
        }
    )


def _extract_windows(
    windows: Windows, passages: pa.Table
) -> tuple[Bytes | Words, np.ndarray, pa.Array]:
    units = windows.units(passages["passage"])
    starts = concat_ranges(
        units.starts[:-1], np.diff(units.starts) - windows.length + 1
    )
    return units, starts, units.excerpts(starts, starts + windows.length)


def _aggregate_windows(
    window_texts: pa.Array, copies: np.ndarray, first_doc: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return one entry per distinct window, with its total copies and first document, and each input's entry index."""
    encoded = window_texts.dictionary_encode()
    entry_idx = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, entry_idx, first_doc)
    total_copies = np.bincount(entry_idx, copies).astype(np.int64)
    return (
        struct_array(
            window=encoded.dictionary, copies=total_copies, first_doc=min_doc_ids
        ),
        entry_idx,
    )


def _emit_windows(windows: Windows, n_buckets: int, passages: pa.Table) -> pa.Table:
    units, starts, window_texts = _extract_windows(windows, passages)
    passage_idx = find_segment_indices(units.starts, starts)
    entries, entry_idx = _aggregate_windows(
        window_texts,
        flatten_lists(passages["places"])[1][passage_idx],
        passages["first_doc"].to_numpy()[passage_idx],
    )
    ngram_size = 1 << windows.length.bit_length() - 1
    hashes = _hash_ngrams(units.codes(), ngram_size)
    bucket = np.empty(len(entries), np.int64)
    bucket[entry_idx] = (
        mix64(mix64(hashes[starts]) + hashes[starts + windows.length - ngram_size])
        % n_buckets
    )
    order = np.argsort(bucket, kind="stable")
    group_starts, group_sizes = runs(bucket[order])
    partition_ids = np.full(len(group_starts), passages["part"][0].as_py())
    bucket_entries = list_array(entries.take(order), group_sizes)
    return pa.table(
        {
            "bucket": bucket[order[group_starts]],
            "from_part": partition_ids,
            "entries": bucket_entries,
        }
    )


def _find_repeated_windows(bucket: pa.Table) -> pa.Table:
    partial_entries, sizes = flatten_lists(bucket["entries"])
    window_texts, copies, first_doc = partial_entries.flatten()
    entries, entry_idx = _aggregate_windows(
        window_texts, copies.to_numpy(), first_doc.to_numpy()
    )
    is_repeated = entries.field("copies").to_numpy()[entry_idx] > 1
    partition_ids = bucket["from_part"].to_numpy().repeat(sizes)[is_repeated]
    group_starts, sizes = runs(partition_ids)
    return pa.table(
        {
            "to_part": partition_ids[group_starts],
            "entries": list_array(entries.take(entry_idx[is_repeated]), sizes),
        }
    )


def _match_windows(
    windows: Windows, passages: pa.Table, repeated_windows: pa.Table
) -> pa.Table:
    units, starts, window_texts = _extract_windows(windows, passages)
    entries, _ = flatten_lists(repeated_windows["entries"])
    entry_idx = (
        pc.index_in(window_texts, entries.field("window")).fill_null(-1).to_numpy()
    )
    kept_by = (
        entries.field("first_doc").to_numpy()[entry_idx[entry_idx >= 0]]
        if windows.keep_first
        else None
    )
    matched_idx, matches = merge_windows_into_matches(
        units.starts, starts[entry_idx >= 0], windows.length, kept_by
    )
    return (
        passages.select(["slab", "places"])
        .take(matched_idx)
        .append_column("matches", matches)
    )


def _remove_document_spans(
    windows: Windows, build_columns: Callable, slab: pa.Table, removals: pa.Table
) -> pa.Table:
    slab = _sort_slab(slab)
    units = windows.units(slab["text"])
    doc_idx, start, end = _merge_removed_spans(
        units.starts, slab["doc_id"].to_numpy(), removals
    )
    n_spans = np.bincount(doc_idx, minlength=len(slab))
    spans = struct_array(
        start=start - units.starts[doc_idx], end=end - units.starts[doc_idx]
    )
    kept = units.excerpts(
        np.sort(np.append(units.starts[:-1], end)),
        np.sort(np.append(start, units.starts[1:])),
    )
    return pa.table(
        {
            "doc_id": slab["doc_id"],
            "fields": slab["fields"],
            "n_units": np.diff(units.starts),
            "spans": list_array(spans, n_spans),
            **build_columns(kept, n_spans + 1),
        }
    )


def _merge_removed_spans(
    doc_offsets: np.ndarray, doc_ids: np.ndarray, removals: pa.Table
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent removals, and return each span's document index, start and end in slab order."""
    passage_starts, copies = flatten_lists(removals["places"])
    passage_starts = passage_starts.to_numpy()
    removals = removals.select(["start", "end", "kept_by"]).take(
        np.arange(len(removals)).repeat(copies)
    )
    doc_idx = find_segment_indices(doc_offsets, passage_starts)
    applicable_idx = np.flatnonzero(
        pc.greater(doc_ids[doc_idx], removals["kept_by"]).fill_null(True).to_numpy()
    )

    # Insert a one-unit gap between documents so that spans are not merged across document boundaries.
    start, end = (
        passage_starts + removals[name].to_numpy() + doc_idx
        for name in ("start", "end")
    )
    order = applicable_idx[np.argsort(start[applicable_idx])]
    doc_idx, start, max_end = (
        doc_idx[order],
        start[order],
        np.maximum.accumulate(end[order]),
    )
    group_starts, group_sizes = runs(np.cumsum(start > np.roll(max_end, 1)))
    return (
        doc_idx[group_starts],
        start[group_starts] - doc_idx[group_starts],
        max_end[group_starts + group_sizes - 1] - doc_idx[group_starts],
    )


def _sort_slab(slab: pa.Table) -> pa.Table:
    """Sort a slab deterministically so that its offsets do not depend on shuffle order."""
    return slab.sort_by([("doc_id", "ascending"), ("text", "ascending")])
