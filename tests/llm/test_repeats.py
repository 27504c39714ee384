"""Test substring and suffix-array deduplication against brute-force references that index every sliding window."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from stockloom.llm import parcels, queries, repeats, substring_dedup, suffix_array_dedup
from stockloom.llm.definitions import REPEATED_WORDS_SQL
from stockloom.llm.lyndon_sort import build_suffix_array
from stockloom.llm.repeats import RepeatCandidates, Windows, count_removed_units
from stockloom.llm.suffix_automaton import SuffixAutomaton
from stockloom.llm.units import Bytes, Words
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    replace_every_nth_word,
    make_edge_case_rows,
    generate_text,
    run_duckdb_query,
    read_table_rows,
    with_conflicting_columns,
    with_ids,
)
from tests.support import rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def make_corpus_with_duplicates():
    """Build a corpus with exact and near duplicates, a shared passage, within-document repeats and edge cases."""
    base = generate_text("base", 400)
    shared = generate_text("shared", 45)
    texts = [
        base,
        base,
        replace_every_nth_word(base, 60),
        replace_every_nth_word(base, 37, seed=1),
        base[: len(base) // 2],
        base.replace(" ", "\n "),
    ]
    texts += [
        f"{generate_text(n, 40)} {shared} {generate_text(1000 + n, 40)}"
        for n in range(1, 40)
    ]
    texts += [generate_text("popular", 80)] * 30
    texts += [
        f"{generate_text('loop', 36)} between {generate_text('loop', 36)}",
        "la " * 36,
        "lo " * 35,
        "ab" * 3000,
        "ab" * 40,
    ]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def remove_repeated_ngrams(docs, length):
    tokenized = [(doc_id, text.encode().split()) for doc_id, text in with_ids(docs)]
    ngram_counts = Counter(
        tuple(words[pos : pos + length])
        for _, words in tokenized
        for pos in range(len(words) - length + 1)
    )
    for doc_id, words in tokenized:
        removal_mask = np.zeros(len(words), bool)
        for pos in range(len(words) - length + 1):
            removal_mask[pos : pos + length] |= (
                ngram_counts[tuple(words[pos : pos + length])] > 1
            )
        kept_text = b" ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        yield doc_id, len(words), int(removal_mask.sum()), kept_text.decode()


def remove_previously_seen_bytes(docs, length):
    encoded = sorted((doc_id, text.encode()) for doc_id, text in with_ids(docs))
    first_doc_ids = {}
    for doc_id, data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - length + 1):
            if first_doc_ids.setdefault(data[pos : pos + length], doc_id) < doc_id:
                removal_mask[pos : pos + length] = True
        n_spans = sum(is_removed for is_removed, _ in groupby(removal_mask.tolist()))
        yield doc_id, len(data), int(removal_mask.sum()), n_spans, np.frombuffer(
            data, np.uint8
        )[~removal_mask].tobytes()


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_sorted_suffixes(segments):
    starts = np.cumsum([0, *map(len, segments)])
    suffix_orders = [
        sorted(range(len(segment)), key=lambda pos, segment=segment: segment[pos:])
        for segment in segments
    ]
    actual = build_suffix_array(
        np.frombuffer(b"".join(segments), np.uint8), np.diff(starts)
    )
    assert actual.tolist() == [
        start + pos for start, order in zip(starts, suffix_orders) for pos in order
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.text("abc", max_size=15), st.integers(1, 2)),
        min_size=1,
        max_size=4,
    ),
    st.lists(st.text("abcd", max_size=15), max_size=3),
)
def test_matching_statistics_match_brute_force(passages, texts):
    substring_counts = Counter()
    for passage, copies in passages:
        substring_counts.update(
            [
                passage[start:end]
                for end in range(len(passage) + 1)
                for start in range(end)
            ]
            * copies
        )
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if substring_counts[text[start:end]] > 1
            ),
            default=0,
        )
        for text in texts
        for end in range(1, len(text) + 1)
    ]

    def to_words(strings):
        return Words(pa.array(map(" ".join, strings), pa.string()))

    automaton = SuffixAutomaton.of(
        to_words(text for text, _ in passages), np.array([n for _, n in passages])
    )
    assert automaton.matching_statistics(to_words(texts)).tolist() == expected


def test_shuffling_anchors_through_relays_removes_same_spans(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_DIRECT_RECEIVERS", 2)
    monkeypatch.setattr(repeats, "TEXT_BYTES_PER_BUCKET", 30_000)
    docs = make_corpus_with_duplicates()
    deduped_df = suffix_array_dedup.cut_repeats(
        documents(spark, docs), 50, slab_bytes=20_000
    )
    actual = rows(
        deduped_df, "doc_id", "n_bytes", count_removed_units(), size("spans"), "kept"
    )
    assert actual == sorted(remove_previously_seen_bytes(docs, 50))


@pytest.mark.parametrize(
    "length, sizes",
    [
        (35, {}),
        (35, {"broadcast_bytes": 0, "automaton_words": 300, "slab_bytes": 20_000}),
        (2, {"automaton_words": 1_000}),
    ],
)
def test_word_dedup_removes_all_occurrences(spark, length, sizes):
    docs = make_corpus_with_duplicates()
    deduped_df = substring_dedup.remove_repeats(
        with_conflicting_columns(documents(spark, docs)), length, **sizes
    )
    assert rows(
        deduped_df, "doc_id", "n_words", count_removed_units(), "kept_text"
    ) == sorted(remove_repeated_ngrams(docs, length))


@pytest.mark.parametrize(
    "length, sizes",
    [(50, {}), (50, {"shard_bytes": 700, "slab_bytes": 20_000}), (13, {})],
)
def test_byte_dedup_keeps_repeats_in_first_document(spark, length, sizes):
    docs = make_corpus_with_duplicates()
    deduped_df = suffix_array_dedup.cut_repeats(
        with_conflicting_columns(documents(spark, docs)), length, **sizes
    )
    actual = rows(
        deduped_df, "doc_id", "n_bytes", count_removed_units(), size("spans"), "kept"
    )
    assert actual == sorted(remove_previously_seen_bytes(docs, length))


def test_repeats_require_min_length_and_do_not_cross_document_boundaries(spark):
    docs = [(1, "a b c d"), (2, "e f x b c d"), (3, "c d e f"), (4, "y y y y")]
    deduped_df = substring_dedup.remove_repeats(documents(spark, docs), min_words=3)
    assert rows(deduped_df, "doc_id", "kept_text") == [
        (1, "a"),
        (2, "e f x"),
        (3, "c d e f"),
        (4, ""),
    ]


def test_deduplicate_preserves_columns_and_valid_utf8(spark):
    docs_df = documents(
        spark,
        [
            (1, "0123456789é"),
            (2, "<0123456789è>"),
            (3, " 0123456789 "),
            (4, None),
            (5, " "),
        ],
    )
    docs_df = with_conflicting_columns(docs_df.withColumn("n_chars", lit(99)))
    deduped_df = suffix_array_dedup.deduplicate(docs_df, min_bytes=10)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = rows(deduped_df, "doc_id", "text", "n_chars")
    assert actual == [(1, "0123456789é", 99), (2, "<>", 2), (4, None, 99), (5, " ", 99)]
    assert rows(deduped_df.select(CONFLICTING_COLUMNS).distinct()) == [
        tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
    ]


def test_indexes_only_repeated_text_within_shard_size_limit(spark):
    docs = [
        (
            n,
            f"{generate_text(n, 300)} {generate_text('shared', 20)} {generate_text(1000 + n, 300)}",
        )
        for n in range(1, 200)
    ]
    candidates = RepeatCandidates(
        documents(spark, docs), Windows(Bytes, 50, keep_first=True, shard_units=2_000)
    )
    assert candidates.reference_units < sum(len(text) for _, text in docs) / 20
    assert (
        candidates.reference.groupBy("shard")
        .agg(F.sum("units").alias("units"))
        .where("units > 2000")
        .isEmpty()
    )


def test_empty_input_produces_empty_output(spark):
    assert rows(substring_dedup.remove_repeats(documents(spark, []))) == []
    assert rows(suffix_array_dedup.deduplicate(documents(spark, []))) == []


def test_queries_match_reference_on_sample_documents(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected_word_rows = [
        (*counts, sha256(kept_text.encode()).hexdigest())
        for *counts, kept_text in remove_repeated_ngrams(docs, 35)
    ]
    expected_byte_rows = [
        (*counts, sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in remove_previously_seen_bytes(docs, 50)
    ]
    assert rows(queries.repeated_word_spans(spark, sample_dir)) == sorted(
        expected_word_rows
    )
    assert run_duckdb_query(REPEATED_WORDS_SQL, sample_dir, "documents") == sorted(
        expected_word_rows
    )
    assert rows(queries.repeated_byte_spans(spark, sample_dir)) == sorted(
        expected_byte_rows
    )
