"""Detect benchmark items in training documents, including edited copies, using seed-and-extend alignment.

The seed at each word position of an item is the shortest rare n-gram starting there: one whose words are unlikely to
co-occur by chance, given their corpus-wide frequencies. An item that has leaked into many documents therefore keeps
its seeds. The passage around each seed hit is aligned with the item. Candidate documents are filtered during the
scan, so no other text is shuffled for alignment.

Word matching ignores case and punctuation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from stockloom.llm.alignment import MATCH, align
from stockloom.llm.arrays import (
    GOLDEN,
    split_batches_by_bytes,
    slice_by_weight,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    find_segment_indices,
    runs,
    struct_array,
)
from stockloom.llm.corpus import (
    join_by_document,
    repartition_if_small,
    stored,
    text_key,
    select_texts,
    exclude_documents,
)
from stockloom.llm.units import Words
from stockloom.operators.joins import FIXED_TABLE_BYTES, lookup

ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"

SEED_WORDS = range(2, 7)

# Added to the corpus word count to smooth frequencies, so that no word appears common in a small corpus.
UNSEEN_WORDS = 100_000

# Bloom filters are capped at 32 MB. An overfull filter only passes more false positives to the exact join.
BLOOM_BITS_PER_HASH = 1 << 12
MAX_BLOOM_INDEX_BITS = 28
PROBE_SHIFTS = (0, MAX_BLOOM_INDEX_BITS)

CELLS_PER_BATCH = 1 << 16


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    *,
    min_words: int = 8,
    enough_words: int = 20,
    seed_bits: float = 30,
) -> DataFrame:
    """Find (document, item) pairs where the document contains a copy of a benchmark item (`item_id`, `text`).

    `similarity` is the best local alignment score (match 2, mismatch and gap -1) divided by the item's self-alignment
    score. A pair must reach `min_similarity` and score at least as much as `min_words` exact matches, or the whole
    item if it is shorter. The score of `enough_words` exact matches qualifies regardless of similarity. An n-gram is
    rare if it carries at least `seed_bits` bits of information.

    Returns `doc_id`, `text_key`, `item_id`, `similarity`, and the `start` and `end` word offsets in the document.
    Null or empty texts and single-word items never match. Identical rows are deduplicated, and rows with a null id
    are dropped.
    """
    docs = repartition_if_small(select_texts(docs, text_key()))
    items = (
        select_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
        .distinct()
        .toDF("item_id", "text")
    )
    items = items.mapInArrow(_hash_item_words, "item_id long, words array<long>").where(
        size("words") >= SEED_WORDS[0]
    )
    items = stored(items.withColumn("item", monotonically_increasing_id()))

    seeds = stored(_select_seeds(docs, items, seed_bits))
    candidates = stored(_find_candidate_docs(docs, seeds))
    hits = candidates.select("doc_id", "text_key", inline("hits"))
    seed_matches = lookup(hits, seeds, ["seed"], "inner", max_bytes=FIXED_TABLE_BYTES)

    # Seeds that imply a similar item offset share a passage, padded by the item's length to allow for insertions.
    item_offset = col("at") - col("item_at")
    item_len = col("item_words")
    passages = seed_matches.groupBy(
        "doc_id", "text_key", "item", floor(item_offset / item_len)
    ).agg(
        F.min(item_offset - item_len).alias("low"),
        F.max(item_offset + 2 * item_len).alias("high"),
    )
    passages = lookup(
        passages,
        items,
        ["item"],
        "inner",
        spread_by=["doc_id"],
        max_bytes=FIXED_TABLE_BYTES,
    )
    passage_list = collect_list(
        struct("item", "item_id", "words", "low", "high")
    ).alias("passages")
    passages = passages.groupBy("doc_id", "text_key").agg(passage_list)
    aligned = join_by_document(candidates.drop("hits"), passages, "inner").mapInArrow(
        _align_passages,
        "doc_id long, text_key long, item_id long, item_words long, score long, start long, end long",
    )

    min_matches = least(
        item_len,
        greatest(lit(min_words), least(item_len * min_similarity, lit(enough_words))),
    )
    alignment = struct(
        (col("score") / (MATCH * item_len)).alias("similarity"), "start", "end"
    )
    matches_by_pair = aligned.where(col("score") >= MATCH * min_matches).groupBy(
        "doc_id", "text_key", "item_id"
    )
    return matches_by_pair.agg(F.max(alignment).alias("fit")).select(
        "doc_id", "text_key", "item_id", "fit.*"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best `find_leaks` match (nulls if none) per document."""
    best_match = max_by(
        struct("item_id", "similarity", "start", "end"),
        struct("similarity", -col("item_id")),
    )
    leaks_by_doc = find_leaks(docs, benchmark, min_similarity).groupBy(
        "doc_id", "text_key"
    )
    leaks_by_doc = leaks_by_doc.agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    n_items = coalesce("n_items", lit(0))
    flagged = select_texts(docs, text_key()).join(
        leaks_by_doc, ["doc_id", "text_key"], "left"
    )
    return flagged.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Drop documents matched by `find_leaks`, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, min_similarity))


def _select_seeds(docs: DataFrame, items: DataFrame, seed_bits: float) -> DataFrame:
    item_words = items.select("item", posexplode("words").alias("at", "word"))
    counts = docs.select("text").mapInArrow(
        partial(_count_words, _build_bloom_filter(item_words, "word")),
        "word long, count long",
    )
    counts = stored(counts.groupBy("word").agg(F.sum("count").alias("count")))
    total_words = counts.agg(F.sum("count")).first()[0] or 0
    surprisal = log2((total_words + UNSEEN_WORDS) / (coalesce("count", lit(0)) + 1))
    scored = lookup(item_words, counts, ["word"], max_bytes=FIXED_TABLE_BYTES).groupBy(
        "item"
    )
    scored = scored.agg(
        sort_array(collect_list(struct("at", "word", surprisal.alias("bits")))).alias(
            "words"
        )
    )
    return scored.mapInArrow(
        partial(_select_rare_ngrams, seed_bits),
        "item long, item_words long, item_at long, seed long",
    )


def _find_candidate_docs(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return documents with n-grams that pass the seed Bloom filter, listing those n-grams in a `hits` column."""
    output_schema = docs.withColumn(
        "hits", lit(None).cast("array<struct<seed: long, at: long>>")
    ).schema
    return docs.mapInArrow(
        partial(_find_seed_hits, _build_bloom_filter(seeds, "seed")), output_schema
    )


def _build_bloom_filter(df: DataFrame, hash_col: str) -> Broadcast:
    """Build and broadcast a size-capped Bloom filter. Each probe sets one bit, indexed by a bit range of the hash."""
    index_bits = min(
        MAX_BLOOM_INDEX_BITS, ((df.count() + 1) * BLOOM_BITS_PER_HASH).bit_length()
    )
    probes = (
        shiftrightunsigned(shiftleft(hash_col, shift), 64 - index_bits)
        for shift in PROBE_SHIFTS
    )
    slots = df.select(explode(array(*probes)).alias("slot"))
    cells = slots.groupBy(shiftright("slot", 6).alias("cell"))
    cells = cells.agg(
        bit_or(expr("shiftleft(1L, int(slot & 63))")).alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << index_bits - 6, "<i8")
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _probe_bloom_filter(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    indices = np.arange(len(hashes))
    for shift in PROBE_SHIFTS:
        slots = (hashes << shift >> 62 - len(sieve).bit_length()).view(np.int64)
        hits = np.flatnonzero(sieve[slots >> 3])
        hits = hits[sieve[slots[hits] >> 3] >> (slots[hits] & 7) & 1 == 1]
        indices, hashes = indices[hits], hashes[hits]
    return indices


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    words = Words(
        pc.utf8_lower(pc.replace_substring_regex(texts, OTHER_SEPARATORS, " ")),
        ASCII_SEPARATORS,
    )
    return words.codes(), words.starts


def _hash_ngrams(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each seed length n with the hashes of the n-grams starting at every word position."""
    hashes = words
    for n in SEED_WORDS:
        hashes = hashes[:-1] * np.uint64(GOLDEN) + words[n - 1 :]
        yield n, hashes


def _hash_item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        words, starts = _hash_words(batch["text"])
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "words": list_array(words.view(np.int64), np.diff(starts)),
            }
        )


def _count_words(
    sieve: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each word that passes the benchmark Bloom filter. All other words are counted under a null key."""
    for batch in split_batches_by_bytes(batches, "text"):
        words, _ = _hash_words(batch["text"])
        distinct, counts = np.unique(
            words[_probe_bloom_filter(sieve.value, words)].view(np.int64),
            return_counts=True,
        )
        yield pa.record_batch({"word": distinct, "count": counts})
        yield pa.record_batch(
            {"word": pa.nulls(1, pa.int64()), "count": [len(words) - counts.sum()]}
        )


def _select_rare_ngrams(
    seed_bits: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select the shortest rare n-gram at each position, falling back to the longest so that every item has seeds."""
    for batch in batches:
        words, lengths = flatten_lists(batch["words"])
        positions = words.field("at").to_numpy().astype(np.int64)
        item_lens = lengths.repeat(lengths)
        items = batch["item"].to_numpy().repeat(lengths)
        cumulative_bits = np.append(0, np.cumsum(words.field("bits")))
        needs_seed = np.ones(len(words), bool)
        for n, hashes in _hash_ngrams(words.field("word").to_numpy().view(np.uint64)):
            starts = np.flatnonzero(needs_seed & (positions + n <= item_lens))
            is_rare = cumulative_bits[starts + n] - cumulative_bits[starts] >= seed_bits
            starts = starts[
                is_rare | (n == np.minimum(item_lens[starts], SEED_WORDS[-1]))
            ]
            needs_seed[starts] = False
            seeds = (
                items[starts],
                item_lens[starts],
                positions[starts],
                hashes[starts].view(np.int64),
            )
            yield pa.record_batch(
                list(seeds), names=["item", "item_words", "item_at", "seed"]
            )


def _find_seed_hits(
    sieve: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        words, starts = _hash_words(batch["text"])
        matches = []
        for n, hashes in _hash_ngrams(words):
            positions = _probe_bloom_filter(sieve.value, hashes)
            positions = positions[
                positions + n <= starts[find_segment_indices(starts, positions) + 1]
            ]
            matches.append((positions, hashes[positions].view(np.int64)))
        positions, seeds = map(np.concatenate, zip(*matches))
        order = np.argsort(positions)
        row_idx = find_segment_indices(starts, positions[order])
        hits = struct_array(seed=seeds[order], at=positions[order] - starts[row_idx])
        run_starts, counts = runs(row_idx)
        yield batch.take(row_idx[run_starts]).append_column(
            "hits", list_array(hits, counts)
        )


def _align_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        words, starts = _hash_words(batch["text"])
        passages, counts = flatten_lists(batch["passages"])
        row_idx = np.arange(len(batch)).repeat(counts)
        offsets = starts[row_idx] + np.maximum(passages.field("low").to_numpy(), 0)
        widths = (
            np.minimum(
                starts[row_idx] + passages.field("high").to_numpy(), starts[row_idx + 1]
            )
            - offsets
        )
        item_words, item_lens = flatten_lists(passages.field("words"))
        item_words = item_words.to_numpy().view(np.uint64)
        item_starts = lengths_to_offsets(item_lens)

        items = passages.field("item").to_numpy()
        item_order = np.argsort(items)
        alignments = np.zeros((3, len(row_idx)), np.int64)
        for run_start, count in zip(*runs(items[item_order])):
            group = item_order[run_start : run_start + count]
            item = item_words[item_starts[group[0]] : item_starts[group[0] + 1]]
            for chunk in (
                group[part] for part in slice_by_weight(widths[group], CELLS_PER_BATCH)
            ):
                columns = np.arange(widths[chunk].max())
                padded = words.take(offsets[chunk, None] + columns, mode="clip") * (
                    columns < widths[chunk, None]
                )
                alignments[:, chunk] = align(item, padded)

        keys = batch.select(["doc_id", "text_key"]).take(row_idx).columns
        result = [
            *keys,
            passages.field("item_id"),
            item_lens,
            alignments[0],
            *(alignments[1:] + offsets - starts[row_idx]),
        ]
        yield pa.record_batch(
            result,
            names=[
                "doc_id",
                "text_key",
                "item_id",
                "item_words",
                "score",
                "start",
                "end",
            ],
        )
