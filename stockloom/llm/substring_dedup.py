"""Remove every occurrence of long repeated word sequences, using suffix automata built from reference shards.

The reference holds each distinct passage that may repeat in the corpus, with its number of copies (see `repeats`).
It is partitioned into automata of bounded size, and the documents' passages are streamed through the automaton that
contains their shard.
"""

import pickle
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from stockloom.llm.arrays import (
    split_batches_by_bytes,
    list_array,
    find_segment_indices,
    runs,
    struct_array,
)
from stockloom.llm.repeats import MATCHES_SCHEMA, SLAB_BYTES, RepeatCandidates, Windows
from stockloom.llm.suffix_automaton import SuffixAutomaton
from stockloom.llm.units import Words

AUTOMATON_WORDS = 100_000
BROADCAST_BYTES = 128 << 20

# An automaton has under 2 states of 9 bytes and 3 transitions of 12 bytes per symbol, and an offset per word.
BYTES_PER_SYMBOL = 2 * 9 + 3 * 12 + 4


def remove_repeats(
    docs: DataFrame,
    min_words: int = 35,
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
    automaton_words: int = AUTOMATON_WORDS,
    slab_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Remove every sequence of `min_words` words that occurs more than once, including within a single document.

    Words are split on ASCII whitespace and compared without normalization. Repeats are detected on the original input.

    The automata are built on the executors and broadcast if their worst-case total size fits in `broadcast_bytes`.
    Otherwise, matching runs in the tasks that built them. Both strategies give the same result.

    Returns one row per document with `doc_id`, its other `fields`, `n_words`, the removed word `spans`, and
    `kept_text`, the remaining words joined by single spaces. Nothing is removed from null, empty or short texts.
    Identical rows count as copies of each other. Rows with a null id are dropped.
    """
    candidates = RepeatCandidates(
        docs,
        Windows(Words, min_words, keep_first=False, shard_units=automaton_words),
        slab_bytes,
    )
    automaton_id = pmod(
        xxhash64("shard"),
        lit(max(1, ceil(candidates.reference_units / automaton_words))),
    )
    reference = candidates.reference.withColumn("number", automaton_id)
    estimated_bytes = (
        reference.agg(
            F.sum((col("units") + 1) * BYTES_PER_SYMBOL + length("passage"))
        ).first()[0]
        or 0
    )

    if estimated_bytes <= broadcast_bytes:
        serialized = reference.groupBy("number").applyInArrow(
            _serialize_automaton, "number long, automaton binary"
        )
        automata = {
            row.number: pickle.loads(row.automaton) for row in serialized.collect()
        }
        match_batches = partial(
            _match_with_broadcast_automata,
            min_words,
            docs.sparkSession.sparkContext.broadcast(automata),
        )
        passages = candidates.passages.select(
            automaton_id.alias("number"), "slab", "places", "passage"
        )
        matched = passages.mapInArrow(
            match_batches, f"slab long, places array<long>, {MATCHES_SCHEMA}"
        )
    else:
        partitions = reference.groupBy("number")
        schema = f"digest binary, {MATCHES_SCHEMA}"
        matched = candidates.with_copies(
            partitions.applyInArrow(
                lambda partition: _match_with_local_automaton(min_words, partition),
                schema,
            )
        )
    return candidates.cut(
        matched, _concat_kept_text, "kept_text string"
    ).withColumnRenamed("n_units", "n_words")


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        Words(reference["passage"]), reference["copies"].to_numpy()
    )


def _serialize_automaton(reference: pa.Table) -> pa.Table:
    return pa.table(
        {
            "number": reference["number"][:1],
            "automaton": [pickle.dumps(tuple(_build_automaton(reference)))],
        }
    )


def _match_with_broadcast_automata(
    min_words: int, automata: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "passage"):
        batch = batch.sort_by("number")
        automaton_ids = batch["number"].to_numpy()
        for start, count in zip(*runs(automaton_ids)):
            automaton = SuffixAutomaton(*automata.value[automaton_ids[start]])
            yield _with_matches(min_words, automaton, batch.slice(start, count)).select(
                ["slab", "places", "matches"]
            )


def _match_with_local_automaton(min_words: int, reference: pa.Table) -> pa.Table:
    return _with_matches(min_words, _build_automaton(reference), reference).select(
        ["digest", "matches"]
    )


def _with_matches(
    min_words: int, automaton: SuffixAutomaton, passages: pa.Table | pa.RecordBatch
):
    """Add each passage's maximal `matches` of at least `min_words` words, dropping passages that have none."""
    words = Words(passages["passage"])
    lengths = automaton.matching_statistics(words)
    last_word_idx = np.flatnonzero(
        (lengths >= min_words) & (np.append(lengths[1:], 0) <= lengths)
    )
    passage_idx = find_segment_indices(words.starts, last_word_idx)
    end = last_word_idx + 1 - words.starts[passage_idx]
    matches = struct_array(
        start=end - lengths[last_word_idx],
        end=end,
        kept_by=pa.nulls(len(end), pa.int64()),
    )
    group_starts, counts = runs(passage_idx)
    return passages.take(passage_idx[group_starts]).append_column(
        "matches", list_array(matches, counts)
    )


def _concat_kept_text(kept: pa.Array, counts: np.ndarray) -> dict[str, pa.Array]:
    joined = pc.binary_join(list_array(kept, counts), b"").cast(pa.string())
    return {"kept_text": pc.ascii_rtrim(joined, " ")}
