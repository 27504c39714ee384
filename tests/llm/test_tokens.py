"""Test token counts against tokenizer libraries on unsplit text, and packing against a serial deficit round-robin."""

import json
import os
from collections import Counter, defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockloom.llm import packing, queries
from stockloom.llm.encoding import Encoder, TokenizerFile
from stockloom.llm.token_counts import count_tokens
from tests.llm.corpora import (
    documents,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    with_ids,
)
from tests.support import rows

BYTE_BPE, WORD_BPE, PIECE_BPE = TOKENIZERS = (
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
)

# Characters and fragments that exercise the boundaries where texts are split.
EDGE_CASE_CHARS = [
    *" \t\n\r\v\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301.,!?'aZ7éßÿİΣ日🙂▁"
]
EDGE_CASE_CHARS += ["  ", "'s", "word", "<|endoftext|>", "<s>"]


@cache
def library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECE_BPE:
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    return Encoder(TokenizerFile.read(name))


def make_documents_with_source(spark, records):
    return make_dataframe(
        spark, records, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def serial_round_robin(tokens_by_source, shares, window, min_piece):
    """Run a serial deficit round-robin and return the source of each token in the output stream."""
    quanta = {
        source: round(share * window * packing.PARTS_PER_TOKEN)
        for source, share in sorted(shares.items())
    }
    deficits = Counter()
    spent_credit = Counter()
    emitted_counts = Counter()
    stream = []
    while emitted_counts != tokens_by_source:
        for source, quantum in quanta.items():
            deficits[source] += quantum
            if deficits[source] >= (
                cost := max(quantum, min_piece * packing.PARTS_PER_TOKEN)
            ):
                deficits[source] -= cost
                spent_credit[source] += cost
                n_tokens = (
                    min(
                        spent_credit[source] // packing.PARTS_PER_TOKEN,
                        tokens_by_source[source],
                    )
                    - emitted_counts[source]
                )
                emitted_counts[source] += n_tokens
                stream += [source] * n_tokens
    return stream


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_splitting_preserves_token_ids(name, texts):
    expected = list(map(library(name), texts))
    column = pa.array(texts)
    ids, offsets = encoder(name).ids(column)
    assert encoder(name).splits
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert encoder(name).lengths(column).tolist() == list(map(len, expected))


def test_skips_splitting_when_unsafe_for_tokenizer():
    config = json.loads(TokenizerFile.read(BYTE_BPE).content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    content = json.dumps(config).encode()
    text = "One, two\nthree."
    ids, _ = Encoder(TokenizerFile(".json", content)).ids(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_buffer(content).encode(text).ids


@pytest.mark.parametrize("name", [BYTE_BPE, PIECE_BPE])
def test_count_tokens_handles_edge_case_rows(spark, name):
    expected = [
        (doc_id, len(text.encode()), len(library(name)(text)))
        for doc_id, text in with_ids(make_edge_case_rows())
    ]
    assert rows(
        count_tokens(
            with_conflicting_columns(documents(spark, make_edge_case_rows())), name
        )
    ) == sorted(expected)
    assert rows(count_tokens(documents(spark, []), name)) == []


def test_queries_match_reference_on_sample_documents(spark, sample_dir):
    docs = dict(with_ids(read_table_rows(sample_dir, "documents", "doc_id", "text")))
    counts = {doc_id: len(library(BYTE_BPE)(text)) for doc_id, text in docs.items()}
    actual = rows(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == sorted(
        (doc_id, count, count > 1024) for doc_id, count in counts.items()
    )

    ids = {
        doc_id: np.array([*library(WORD_BPE)(text), 1], "<u4")
        for doc_id, text in docs.items()
    }
    packed_counts, position = Counter(), 0
    for doc_id, start, length, checksum, doc_tokens, *sequence_and_offset, _ in sorted(
        rows(queries.packed_pieces(spark, sample_dir)), key=lambda piece: piece[5:7]
    ):
        assert (start, doc_tokens, *sequence_and_offset) == (
            packed_counts[doc_id],
            len(ids[doc_id]),
            *divmod(position, 2048),
        )
        assert (
            checksum == crc32(ids[doc_id][start : start + length])
            and 0 < length <= 2048 - sequence_and_offset[1]
        )
        packed_counts[doc_id] += length
        position += length
    assert packed_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("weights", [{}, {"web": 0.25, "books": 0.7}])
def test_packing_across_partitions_matches_serial_scheduler(spark, weights):
    docs = [
        (n, generate_text(n, n % 50), "web" if n % 3 else "books" if n % 45 else "code")
        for n in range(300)
    ]
    tokens_by_source = Counter()
    for _, text, source in docs:
        tokens_by_source[source] += len(library(WORD_BPE)(text)) + 1
    shares = (
        weights | {"code": 0.05}
        if weights
        else {
            source: n / tokens_by_source.total()
            for source, n in tokens_by_source.items()
        }
    )

    pieces_df = packing.pack(
        make_documents_with_source(spark, docs).repartition(5),
        WORD_BPE,
        1,
        128,
        weights,
        min_piece=8,
    )
    stream = [
        source
        for *_, source, n in rows(
            pieces_df, "sequence_id", "offset", "source", "length"
        )
        for _ in range(n)
    ]
    assert stream == serial_round_robin(tokens_by_source, shares, 128, 8)
    first_exhausted_pos = min(
        len(stream) - stream[::-1].index(source) for source in tokens_by_source
    )
    for start in range(0, first_exhausted_pos - 256, 128):
        assert all(
            abs(stream[start : start + 128].count(source) - 128 * shares[source]) <= 10
            for source in shares
        )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    docs = [
        (doc_id, text, f"source {n}" if n else None)
        for n, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    pieces_df = packing.pack(
        with_conflicting_columns(make_documents_with_source(spark, docs)),
        WORD_BPE,
        end_id=70_000,
        window=512,
    )
    sequences = {
        row[0]: (row[1], unpack_token_ids(row[2]))
        for row in rows(packing.assemble_sequences(pieces_df, 512, pad_id=7))
    }
    ids_by_source = defaultdict(list)
    for sequence_id, offset, length, source in rows(
        pieces_df, "sequence_id", "offset", "length", "source"
    ):
        ids_by_source[source] += sequences[sequence_id][1][offset : offset + length]
    assert ids_by_source == {
        source or "": [*library(WORD_BPE)(text or ""), 70_000]
        for _, text, source in docs[:-1]
    }
    n_tokens, last_sequence = sequences.pop(len(sequences) - 1)
    assert last_sequence[n_tokens:] == [7] * (512 - n_tokens) and {
        n for n, _ in sequences.values()
    } == {512}
    assert rows(packing.pack(make_documents_with_source(spark, []), WORD_BPE, 1)) == []
