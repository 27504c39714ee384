"""Replay extracts through a stream for backfills and testing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from stockloom.operators.frames import union_by_name
from stockloom.operators.parallel import run_concurrently
from stockloom.sources.extracts import Extracts
from stockloom.sources.scratch import write_compact

REPLAY_BATCHES = 3


def _arrival_micros(table: str) -> Column:
    return unix_micros("created_at" if table == "baskets" else "captured_at")


def replay(
    sources: Extracts,
    tables: Sequence[str],
    inbox: str,
    run_stream: Callable[[], None],
    batches: int = REPLAY_BATCHES,
) -> None:
    """Write every row of the tables, unchanged, to the inbox in batches of roughly equal size.

    Batches are split by arrival time across all tables, and rows with the same timestamp stay in the same batch.
    After each batch, `run_stream` is called to process all available input.
    """
    if batches < 2:
        raise ValueError("A replay takes at least two batches")
    arrivals = union_by_name(
        sources[table].select(_arrival_micros(table).alias("arrival"))
        for table in tables
    )
    [cutoffs] = arrivals.agg(
        percentile_approx("arrival", [i / batches for i in range(1, batches)], 100)
    ).first()

    def write_batch(table: str, batch_id: int) -> None:
        row_batch_id = sum(
            ((_arrival_micros(table) > cutoff).cast("int") for cutoff in cutoffs or []),
            lit(0),
        )
        write_compact(
            sources[table].where(row_batch_id == batch_id),
            f"{inbox}/{table}",
            mode="append",
        )

    for batch_id in range(batches):
        run_concurrently(
            sources.spark, *(partial(write_batch, table, batch_id) for table in tables)
        )
        run_stream()
