"""File-based registration and heartbeats for stream instances, visible to any process that reads the output folder."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from stockloom.sources import files

HEARTBEAT_SECONDS = 5

# Heartbeat timeout: an instance with no heartbeat for this long is considered dead.
SILENCE_SECONDS = 30


class AlreadyRunningError(RuntimeError):
    """Another stream is writing to the same output."""


@dataclass(frozen=True)
class ScheduleStatus:
    """`state` is `never started`, `running`, `stopped`, or `not running` if the last instance died."""

    state: str
    interval_seconds: int | None = None
    heartbeat_at: datetime | None = None
    next_due_at: datetime | None = None


def next_trigger_time(interval_seconds: int, after: float) -> datetime:
    """Return the next trigger time. Spark aligns triggers to multiples of the interval since the Unix epoch."""
    return datetime.fromtimestamp(
        (after // interval_seconds + 1) * interval_seconds, UTC
    )


class Schedule:
    """Track stream instances through heartbeat files. Sequential ids ensure that only one can succeed the last."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = f"{output_dir}/_schedule"

    def status(self) -> ScheduleStatus:
        """Return the status of the latest instance."""
        return self._status_of(files.find_last_file_number(self._spark, self._folder))

    def request_stop(self) -> bool:
        """Ask the running instance to stop at its next heartbeat. Return False if none is running."""
        instance_id = files.find_last_file_number(self._spark, self._folder)
        is_running = self._status_of(instance_id).state == "running"
        if is_running:
            files.create_json_if_absent(
                self._spark, self._file(instance_id, ".stop"), {}
            )
        return is_running

    @contextmanager
    def registered(self, interval_seconds: int) -> Iterator[Callable[[], bool]]:
        """Register as the running instance for the block, or raise `AlreadyRunningError` if there already is one.

        Yields a heartbeat function that returns False when a stop is requested or another instance has taken over.
        """
        instance_id = files.find_last_file_number(self._spark, self._folder) + 1
        can_register = self._status_of(instance_id - 1).state != "running"
        if not (
            can_register
            and files.create_json_if_absent(
                self._spark,
                self._file(instance_id),
                {"interval_seconds": interval_seconds},
            )
        ):
            raise AlreadyRunningError(
                f"A running stream is registered in {self._folder}"
            )

        def send_heartbeat() -> bool:
            now = datetime.now(UTC)
            payload = {
                "heartbeat_at": str(now),
                "next_due_at": str(
                    next_trigger_time(interval_seconds, now.timestamp())
                ),
            }
            files.write_json(
                self._spark, self._file(instance_id, ".heartbeat"), payload
            )
            stop_signal_paths = self._file(instance_id, ".stop"), self._file(
                instance_id + 1
            )
            return not any(
                files.exists(self._spark, path) for path in stop_signal_paths
            )

        try:
            yield send_heartbeat
        finally:
            files.create_json_if_absent(
                self._spark, self._file(instance_id, ".stopped"), {}
            )

    def _file(self, instance_id: int, suffix: str = "") -> str:
        return files.numbered_file_path(self._folder, instance_id) + suffix

    def _status_of(self, instance_id: int) -> ScheduleStatus:
        if not instance_id:
            return ScheduleStatus("never started")
        interval = files.read_json(self._spark, self._file(instance_id))[
            "interval_seconds"
        ]
        modified_times = (
            files.get_modification_time(self._spark, self._file(instance_id, suffix))
            for suffix in ("", ".heartbeat")
        )
        heartbeat_at = max(filter(None, modified_times))
        if files.exists(self._spark, self._file(instance_id, ".stopped")):
            return ScheduleStatus("stopped", interval, heartbeat_at)
        if time.time() - heartbeat_at.timestamp() >= SILENCE_SECONDS:
            return ScheduleStatus("not running", interval, heartbeat_at)
        return ScheduleStatus(
            "running", interval, heartbeat_at, next_trigger_time(interval, time.time())
        )
