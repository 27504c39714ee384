"""Tokenize Arrow batches, producing exactly the same token ids as encoding each text whole.

Texts are split into roughly word-sized pieces at boundaries that no token can span. Each task encodes a distinct piece
once, in batches of a fixed byte size, so texts of any length are supported and most words cost only a cache lookup.
"""

import os
import re
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockloom.llm.arrays import (
    binary_array,
    slice_by_weight,
    flatten_lists,
    lengths_to_offsets,
    raw_bytes,
)

TOKENIZER_DIR = "TOKENIZER_DIR"

BYTES_PER_CALL = 32 << 10
MAX_CACHE_BYTES = 32 << 20

# Byte classes: ASCII alphanumeric, clause-ending punctuation, and two classes of whitespace. All other bytes map to 0.
# Carriage return has its own class because some vocabularies merge it with the preceding punctuation.
ALPHANUMERIC, MARK, RETURN, BLANK = 1, 2, 3, 4
CHAR_CLASS_MEMBERS = {
    ALPHANUMERIC: ascii_letters + digits,
    MARK: ".,;:!?",
    RETURN: "\r",
    BLANK: " \t\n\v\f",
}
BYTE_CLASSES = bytes(
    sum(
        char_class
        for char_class, chars in CHAR_CLASS_MEMBERS.items()
        if chr(byte) in chars
    )
    for byte in range(256)
)

LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)

# A fast path is enabled only if the tokenizer produces the same ids for these texts with and without it.
VALIDATION_TEXTS = (
    "It's 3.14, isn't it?  Yes... e.g. (maybe!) we'll see;\n\n\tdone.\r\nNext: a,b a.b x;y 1,000 \n 7",
    "  Été à Köln  ΟΔΟΣ é ́x 日本語　 テキスト 🙂 <|endoftext|> a <s> b</s> HTTPServer  ",
    " ".join(LATIN_LETTERS) + " " + LATIN_LETTERS,
)


class TokenizerFile(NamedTuple):
    """The contents of a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read the tokenizer file on the driver. A bare file name is resolved against `TOKENIZER_DIR`."""
        file = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ.get(TOKENIZER_DIR, ""), path)
        )
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"Not a .json or .model tokenizer: {path}")
        return cls(file.suffix, file.read_bytes())


class Encoder:
    """A per-task tokenizer that does not add special tokens, truncate or pad."""

    def __init__(self, file: TokenizerFile):
        self._library = (_Tokenizers if file.suffix == ".json" else _SentencePiece)(
            file.content
        )
        self.id_type = np.dtype("<u2" if self._library.size <= 1 << 16 else "<u4")
        self._lengths = _PieceCache(self._library.lengths, pa.int32())
        self._ids = _PieceCache(
            self._library.ids, pa.list_(pa.from_numpy_dtype(self.id_type))
        )

        pieces, _ = _split_texts(self._library.prepared(pa.array(VALIDATION_TEXTS)))
        piecewise_ids = [
            token for ids in self._library.ids(pieces.to_pylist()) for token in ids
        ]
        self.splits = piecewise_ids == [
            token
            for text in VALIDATION_TEXTS
            for token in self._library.whole_ids(text)
        ]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        if not self.splits:
            return np.diff(self.ids(texts)[1])
        pieces, piece_offsets = _split_texts(self._library.prepared(texts))
        return np.diff(
            lengths_to_offsets(self._lengths.of(pieces).to_numpy())[piece_offsets]
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if self.splits:
            pieces, piece_offsets = _split_texts(self._library.prepared(texts))
            ids, counts = flatten_lists(self._ids.of(pieces))
            return ids.to_numpy(), lengths_to_offsets(counts)[piece_offsets]
        ids, counts = flatten_lists(
            pa.array(
                map(self._library.whole_ids, texts.to_pylist()), self._ids.values.type
            )
        )
        return ids.to_numpy(), lengths_to_offsets(counts)


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before a `BLANK` byte that follows non-whitespace, and before a `MARK` that follows an ASCII alphanumeric.

    Returns the pieces and each text's offset into them.
    """
    data, offsets = raw_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (classes[1:] == BLANK) & (classes[:-1] < RETURN) | (
        classes[1:] == MARK
    ) & (classes[:-1] == ALPHANUMERIC)

    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class _PieceCache:
    """Memoizes a function per distinct piece. No more entries are added once the cache reaches `MAX_CACHE_BYTES`."""

    def __init__(self, function: Callable[[list[str]], list], result_type: pa.DataType):
        self.function = function
        self.keys = pa.array([], pa.string())
        self.values = pa.array([], result_type)

    def of(self, pieces: pa.Array) -> pa.Array:
        encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self.keys, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.keys) + np.arange(len(misses))
        batches = slice_by_weight(pc.binary_length(misses).to_numpy(), BYTES_PER_CALL)
        results = (
            pa.array(self.function(misses[batch].to_pylist()), self.values.type)
            for batch in batches
        )
        values = pa.concat_arrays([self.values, *results])
        if self.keys.nbytes + self.values.nbytes < MAX_CACHE_BYTES:
            self.keys, self.values = pa.concat_arrays([self.keys, misses]), values

        # The cache arrays never have the same size twice, so Arrow's memory pool would retain buffers it cannot reuse.
        pa.default_memory_pool().release_unused()
        return values.take(cache_indices).take(encoded.indices)


class _Tokenizers:
    def __init__(self, content: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()

        # Normalization and pre-tokenization dominate the library's runtime. For plain Latin words they only map each
        # character, so precompute that mapping and pass such words directly to the model.
        self.spelling = {
            ord(letter): self._as_model_reads(letter) for letter in f" {LATIN_LETTERS}"
        }
        self.is_plain = re.compile(f" ?[{LATIN_LETTERS}]+").fullmatch
        words = [
            word for text in VALIDATION_TEXTS for word in re.findall(r" ?\w+", text)
        ]
        if self.ids(words) != list(map(self.whole_ids, words)):
            self.is_plain = lambda piece: False

    def _as_model_reads(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    def whole_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def lengths(self, pieces: list[str]) -> list[int]:
        return list(
            map(len, self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False))
        )

    def ids(self, pieces: list[str]) -> list[list[int]]:
        plain_mask = list(map(self.is_plain, pieces))
        tokenize = self.tokenizer.model.tokenize
        char_map = self.spelling
        fallback = [
            piece for piece, is_plain in zip(pieces, plain_mask) if not is_plain
        ]
        fallback = iter(
            self.tokenizer.encode_batch_fast(fallback, add_special_tokens=False)
        )
        return [
            (
                [token.id for token in tokenize(piece.translate(char_map))]
                if is_plain
                else next(fallback).ids
            )
            for piece, is_plain in zip(pieces, plain_mask)
        ]


class _SentencePiece:
    """SentencePiece backend. The model prepends a space to its input, which must happen per text, not per piece.

    The space is therefore added before splitting, and each piece is encoded with a newline prefix whose ids are dropped.
    """

    def __init__(self, content: bytes):
        processor = SentencePieceProcessor(model_proto=content, num_threads=1)
        self.whole_ids = processor.encode
        self.size = processor.vocab_size()
        self.lead = len(processor.encode("\n"))

    def prepared(self, texts: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )

    def lengths(self, pieces: list[str]) -> list[int]:
        return list(map(len, self.ids(pieces)))

    def ids(self, pieces: list[str]) -> list[list[int]]:
        return [
            ids[self.lead :]
            for ids in self.whole_ids([f"\n{piece}" for piece in pieces])
        ]
