"""Pack documents into training windows that each mix the sources in fixed proportions.

Each source is a token queue with its documents ordered by hash. The queues are scheduled by deficit round-robin
(Shreedhar and Varghese, 1996): in each round a source's deficit grows by its quantum (its share of a window), and it
emits as many whole tokens as the deficit covers. Rounds are concatenated into one stream, which is split into windows.

Unused deficit carries over to the next round, so after r rounds a source has emitted floor(r * quantum) tokens. A task
therefore needs only a document's queue offset to derive the exact deficit that a sequential scheduler would have at
that point. No task holds an entire queue, and the result is independent of the partitioning.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stockloom.llm.arrays import (
    binary_array,
    split_batches_by_bytes,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
)
from stockloom.llm.corpus import (
    resize_partitions,
    literal_table,
    stored,
    text_key,
    select_texts,
)
from stockloom.llm.encoding import Encoder, TokenizerFile
from stockloom.operators.joins import lookup
from stockloom.operators.ordering import BLOCK_COLUMN, running
from stockloom.settings import get_rows_per_group

# Fixed-point scale for quanta and deficits, which keeps the arithmetic exact.
PARTS_PER_TOKEN = 1 << 14


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
    *,
    min_piece: int = 16,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`, `source`), append `end_id`, and split them into pieces that fill windows.

    A source's target proportion is its share of all tokens unless overridden in `weights`; unlisted sources share the
    remainder. Every token is packed exactly once: when a queue is exhausted, the other sources fill the windows
    proportionally. Only the last window can be partial. A source whose quantum is below `min_piece` tokens accumulates
    deficit until it can emit that many, to avoid fragmenting its documents.

    Returns one row per piece: `doc_id`, `source`, its `start` and `length` within the document's `doc_tokens`, its
    `ids` as little-endian uint32 values, and its `sequence_id` and `offset` within that sequence.

    A null or empty text yields only the end id, and a null source is treated as "".
    Duplicate rows are packed once per occurrence; rows with a null id are dropped.
    """
    if window < 1 or min_piece < 1:
        raise ValueError("Windows and pieces hold at least one token")
    file = TokenizerFile.read(tokenizer_path)
    id_type = np.promote_types(Encoder(file).id_type, np.min_scalar_type(end_id))
    encode = partial(
        _encode, docs.sparkSession.sparkContext.broadcast(tuple(file)), end_id, id_type
    )
    texts = resize_partitions(
        select_texts(
            docs,
            text_key(),
            coalesce(col("source").cast("string"), lit("")).alias("source"),
        )
    )
    encoded = texts.mapInArrow(
        encode,
        "doc_id long, text_key long, source string, doc_tokens long, tokens binary",
    )
    encoded = stored(encoded.withColumn("row", monotonically_increasing_id()))

    pieces = _schedule_pieces(encoded.drop("tokens"), window, weights or {}, min_piece)
    pieces_by_row = pieces.groupBy("row").agg(
        collect_list(struct("start", "length", "position")).alias("pieces")
    )
    sliced = (
        encoded.join(stored(pieces_by_row), "row")
        .select("doc_id", "source", "doc_tokens", "tokens", "pieces")
        .mapInArrow(
            partial(_slice_tokens, id_type),
            "doc_id long, source string, doc_tokens long, start long, length long, position long, ids binary",
        )
    )
    position = col("position")
    return sliced.withColumns(
        {"sequence_id": _div(position, lit(window)), "offset": position % window}
    ).drop("position")


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences: `sequence_id`, `n_tokens`, `input_ids`, and the pieces' start `offsets`.

    A sequence is padded to the window size unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    input_ids = rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias(
        "input_ids"
    )
    return sequences.select(
        "sequence_id", "n_tokens", input_ids, col("pieces.offset").alias("offsets")
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _compute_quanta(
    doc_sizes: DataFrame, window: int, weights: Mapping[str, float]
) -> DataFrame:
    """Compute each source's `quantum`, in tokens scaled by `PARTS_PER_TOKEN`."""
    if min(weights.values(), default=1) <= 0 or round(sum(weights.values()), 9) > 1:
        raise ValueError("Weights are positive shares that add up to at most 1")
    overrides = (
        {"source": source, "weight": weight} for source, weight in weights.items()
    )
    overrides = literal_table(
        doc_sizes.sparkSession, overrides, "source: string, weight: double"
    )
    sources = stored(
        doc_sizes.groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .join(overrides, "source", "left")
    )
    unweighted_tokens = (
        sources.where(col("weight").isNull()).agg(F.sum("tokens")).first()[0] or 1
    )
    share = coalesce(
        "weight", col("tokens") / unweighted_tokens * (1 - sum(weights.values()))
    )
    return sources.select(
        "source",
        greatest(F.round(share * window * PARTS_PER_TOKEN), lit(1))
        .cast("long")
        .alias("quantum"),
    )


def _schedule_pieces(
    doc_sizes: DataFrame, window: int, weights: Mapping[str, float], min_piece: int
) -> DataFrame:
    """Return the pieces of each document `row`: `start`, `length`, and `position` in the global token stream."""
    block_rows = get_rows_per_group(doc_sizes.sparkSession)
    n_blocks = max(
        doc_sizes.count() // block_rows,
        int(doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    hashed = doc_sizes.withColumn("lot", xxhash64("doc_id", "text_key"))
    hashed = hashed.withColumn(
        BLOCK_COLUMN, shiftright("lot", 63 - n_blocks.bit_length())
    )
    queued = running(
        hashed,
        ["source"],
        ["lot", "doc_id", "row"],
        totals={"queue_end": col("doc_tokens")},
    )
    queued = stored(queued.select("row", "source", "doc_tokens", "queue_end"))
    quanta = _compute_quanta(doc_sizes, window, weights)

    # A source's nth turn (1-based) ends at n * turn_size in its queue, in the first round whose total quanta cover that.
    quantum = col("quantum")
    turn = col("turn")
    doc_end = col("queue_end")
    doc_start = doc_end - col("doc_tokens")
    turn_size = greatest(quantum, lit(min_piece * PARTS_PER_TOKEN))
    first_turn, last_turn = (
        _div(tokens * PARTS_PER_TOKEN + turn_size - 1, turn_size)
        for tokens in (doc_start + 1, doc_end)
    )
    piece_start = greatest(
        doc_start, _div((turn - 1) * turn_size, lit(PARTS_PER_TOKEN))
    )
    piece_end = least(doc_end, _div(turn * turn_size, lit(PARTS_PER_TOKEN)))
    turns = lookup(queued, quanta, ["source"], "inner").withColumn(
        "turn", explode(sequence(first_turn, last_turn))
    )
    turns = turns.select(
        _div(turn * turn_size + quantum - 1, quantum).alias("round"),
        "source",
        piece_start.alias("queue_at"),
        "row",
        (piece_start - doc_start).alias("start"),
        (piece_end - piece_start).alias("length"),
    )

    # Compute positions separately for each block of rounds, offset by the token count of all preceding blocks.
    blocks = turns.withColumn(
        BLOCK_COLUMN, _div(col("round"), lit(max(1, block_rows * min_piece // window)))
    )
    scheduled = running(
        blocks, [], ["round", "source", "queue_at"], totals={"sent": col("length")}
    )
    stream_end = col("sent")
    window_size = lit(window)
    stream_start = stream_end - col("length")
    pieces = scheduled.withColumn(
        "sequence",
        explode(
            sequence(_div(stream_start, window_size), _div(stream_end - 1, window_size))
        ),
    )
    piece_start = greatest(stream_start, col("sequence") * window_size)
    piece_end = least(stream_end, (col("sequence") + 1) * window_size)
    return pieces.select(
        "row",
        (col("start") + piece_start - stream_start).alias("start"),
        (piece_end - piece_start).alias("length"),
        piece_start.alias("position"),
    )


def _encode(
    file: Broadcast, end_id: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches_by_bytes(batches, "text"):
        encoder = encoder or Encoder(TokenizerFile(*file.value))
        ids, offsets = encoder.ids(batch["text"])
        tokens = binary_array(
            np.insert(ids.astype(id_type), offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )
        with_counts = batch.drop_columns("text").append_column(
            "doc_tokens", pa.array(np.diff(offsets) + 1)
        )
        yield with_counts.append_column("tokens", tokens)


def _slice_tokens(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "tokens"):
        data, offsets = raw_bytes(batch["tokens"])
        pieces, counts = flatten_lists(batch["pieces"])
        row_indices = np.arange(len(batch)).repeat(counts)
        start = pieces.field("start").to_numpy()
        length = pieces.field("length").to_numpy()
        ids = data.view(id_type)[
            concat_ranges(offsets[row_indices] // id_type.itemsize + start, length)
        ].astype("<u4")
        doc_metadata = batch.drop_columns(["tokens", "pieces"]).take(row_indices)
        yield pa.record_batch(
            [
                *doc_metadata.columns,
                *pieces.flatten(),
                binary_array(ids, lengths_to_offsets(length)),
            ],
            names=[*doc_metadata.schema.names, "start", "length", "position", "ids"],
        )
