"""Count tokens in Arrow batches. The tokenizer returns only the counts, not the tokens."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from stockloom.llm.arrays import split_batches_by_bytes
from stockloom.llm.corpus import resize_partitions, select_texts
from stockloom.llm.encoding import Encoder, TokenizerFile


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each full text, using a `.json` or `.model` tokenizer file.

    Batches are balanced by byte size, and texts are split only at boundaries no token can span (see `encoding`). No
    special tokens are added; special-token strings in a text follow the tokenizer library's default behavior. Null
    and empty texts have no tokens. Duplicate rows each get a result; rows with a null id are dropped.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(TokenizerFile.read(tokenizer_path))
    )
    texts = resize_partitions(select_texts(docs)).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    return texts.mapInArrow(
        partial(_count_batch_tokens, tokenizer_broadcast),
        "doc_id long, n_bytes long, n_tokens long",
    )


def _count_batch_tokens(
    file: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches_by_bytes(batches, "text"):
        encoder = encoder or Encoder(TokenizerFile(*file.value))
        yield batch.drop_columns("text").append_column(
            "n_tokens", pa.array(encoder.lengths(batch["text"]))
        )
