"""Status reporting for the refresh scheduler, including its next and last run times."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    make_dt_interval,
    struct,
    unix_seconds,
    when,
)

from stockloom.operators.frames import single_row_df, union_by_name
from stockloom.operators.ordering import blocks_by_number, running
from stockloom.sources.extracts import Extracts
from stockloom.streaming.schedule import SILENCE_SECONDS, Schedule, next_trigger_time

REGISTRATION_SCHEMA = """
    as_of timestamp, interval_seconds int, heartbeat_at timestamp, due_at timestamp, is_stopped boolean"""


def with_latest_runs(df: DataFrame, runs: DataFrame, **filters: Column) -> DataFrame:
    """Add a (`run_at`, `triggered_by`) struct per named filter for the latest matching run at or before `as_of`."""
    run_structs = (
        when(condition, struct("run_at", "triggered_by")).alias(name)
        for name, condition in filters.items()
    )
    run_events = runs.select(col("run_at").alias("as_of"), "sync_no", *run_structs)
    timeline = union_by_name([df, run_events]).withColumn(
        "second", unix_seconds("as_of")
    )
    order_by = ["as_of", isnull("sync_no"), "sync_no"]
    forward_filled = running(
        blocks_by_number(timeline, "second"),
        [],
        order_by,
        latest={name: col(name) for name in filters},
    )
    return forward_filled.where("sync_no IS NULL").select(*df.columns, *filters)


def build_status_report(registrations: DataFrame, runs: DataFrame) -> DataFrame:
    """Derive the scheduler status at each `as_of` from its registration snapshot (all null if unregistered)."""
    is_alive = col("heartbeat_at") > col("as_of") - make_dt_interval(
        secs=lit(SILENCE_SECONDS)
    )
    status = (
        when(isnull("interval_seconds"), "never started")
        .when(col("is_stopped"), "stopped")
        .when(is_alive, "running")
        .otherwise("not running")
    )
    return with_latest_runs(registrations, runs, done=col("status") == "done").select(
        "as_of",
        status.alias("scheduler_status"),
        "interval_seconds",
        when(status == "running", col("due_at")).alias("next_sync_at"),
        col("done.run_at").alias("last_sync_at"),
        col("done.triggered_by").alias("last_sync_trigger"),
    )


def current_status(sources: Extracts, output: str, as_of: datetime) -> DataFrame:
    """Return the scheduler status, interval, and next and last refresh for an output directory."""
    snapshot = Schedule(sources.spark, output).status()
    registration = {
        "as_of": as_of,
        "interval_seconds": snapshot.interval_seconds,
        "heartbeat_at": snapshot.heartbeat_at,
        "due_at": snapshot.heartbeat_at
        and next_trigger_time(
            snapshot.interval_seconds, snapshot.heartbeat_at.timestamp()
        ),
        "is_stopped": snapshot.state == "stopped",
    }
    return build_status_report(
        single_row_df(sources.spark, registration, REGISTRATION_SCHEMA),
        sources["sync_runs"],
    )
