"""Repartition large, wide DataFrames with less shuffle I/O by packing rows into compressed Parquet payloads."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

PAYLOAD_COLUMN = "_parcel"

# Each task buffers this many bytes before packing. Small groups of rows are not worth the Parquet metadata overhead.
MAX_BUFFER_BYTES = 32 << 20
MIN_ROWS_TO_PACK = 200

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def repartition_packed(df: DataFrame, num_partitions: int, target: str) -> DataFrame:
    """Like `repartitionById` on the `target` column, but shuffle each partition's rows as compressed Parquet.

    Small groups stay unpacked, so the shuffle is no larger than a plain one regardless of input order.
    """
    packed = df.mapInArrow(
        partial(_pack, target), df.schema.toNullable().add(PAYLOAD_COLUMN, "binary")
    )
    return packed.repartitionById(num_partitions, col(target)).mapInArrow(
        _unpack, df.schema.toNullable()
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= MAX_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack(target: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for buffered in _buffer_batches(batches):
        table = buffered.sort_by(target)
        schema = pa.schema(
            [
                *zip(table.schema.names, table.schema.types),
                (PAYLOAD_COLUMN, pa.binary()),
            ]
        )
        partition_ids, offsets, counts = np.unique(
            table[target].to_numpy(), return_index=True, return_counts=True
        )
        should_pack = counts >= MIN_ROWS_TO_PACK
        for partition_id, offset, count in zip(
            partition_ids[should_pack], offsets[should_pack], counts[should_pack]
        ):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        target: partition_id,
                        PAYLOAD_COLUMN: _parcel(table.slice(offset, count)),
                    }
                ],
                schema,
            )
        passthrough = table.filter(np.repeat(~should_pack, counts))
        yield from pa.table(
            [*passthrough.columns, pa.nulls(len(passthrough), pa.binary())],
            schema=schema,
        ).to_batches()


def _parcel(table: pa.Table) -> bytes:
    delta_cols = [
        field.name
        for field in table.schema
        if pa.types.is_timestamp(field.type) or field.type == pa.int64()
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=[name for name in table.schema.names if name not in delta_cols],
        column_encoding=dict.fromkeys(delta_cols, "DELTA_BINARY_PACKED"),
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.filter(batch[PAYLOAD_COLUMN].is_null()).drop_columns(
            PAYLOAD_COLUMN
        )
        yield passthrough
        for payload in batch[PAYLOAD_COLUMN].drop_null():
            table = pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(
                use_threads=False
            )
            yield from table.cast(passthrough.schema).to_batches()
