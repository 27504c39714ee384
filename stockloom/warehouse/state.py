"""Warehouse snapshots for reporting, read from stored tables or derived directly from the extracts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from stockloom.functions.amounts import zero_if_null, total
from stockloom.operators.ordering import number_rows
from stockloom.operators.parallel import run_concurrently
from stockloom.sources.extracts import Extracts
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import TableSet
from stockloom.warehouse import dimensions, load, refreshes, staging
from stockloom.warehouse.balances import get_current_balances
from stockloom.warehouse.events import (
    ARRIVAL_ORDER,
    SHELF_KEY,
    compute_shelf_balances,
    to_events,
)
from stockloom.warehouse.validation import has_status, validate


class Warehouse(ABC):
    """Read interface to the warehouse tables and the source tables (`sources`) that some reports reconcile against."""

    sources: Extracts

    def pinned(self) -> Self:
        """Return this snapshot with shared results materialized so multiple reports can reuse them."""
        return self

    def narrowed(self, *columns: str) -> Self:
        """Return a snapshot whose events may be pruned to `columns` plus the ID and movement columns."""
        return self

    @property
    @abstractmethod
    def products(self) -> DataFrame:
        """The product dimension."""

    @property
    @abstractmethod
    def stores(self) -> DataFrame:
        """The store dimension, including the online channel."""

    @property
    def shops(self) -> DataFrame:
        """The code and name of each physical store."""
        return dimensions.physical(self.stores).select("store_code", "store_name")

    @abstractmethod
    def staged(self, feed: str) -> DataFrame:
        """Return the staged records for a feed."""

    @property
    @abstractmethod
    def rejected(self) -> DataFrame:
        """The records that failed validation, with their rejection reasons."""

    @abstractmethod
    def outcomes_of(self, source_system: str) -> DataFrame:
        """Return a source system's load outcomes: `load_status`, `reason`, `note`, `pickup_store_code`, `event_id`."""

    @property
    @abstractmethod
    def events(self) -> DataFrame:
        """The stock events, for callers that do not need `event_id`."""

    @property
    @abstractmethod
    def numbered_events(self) -> DataFrame:
        """The stock events with their `event_id`."""

    @property
    @abstractmethod
    def balances(self) -> DataFrame:
        """The in-store stock, reserved stock and last event time for each store-product pair with events."""

    @property
    @abstractmethod
    def load_order(self) -> Column:
        """A sort key that puts `events` in `event_id` order."""

    @property
    @abstractmethod
    def refresh_runs(self) -> DataFrame:
        """The finished website refreshes with their event ID ranges."""

    @property
    @abstractmethod
    def refresh_lines(self) -> DataFrame:
        """The website quantities before and after each refresh, including both loaded and skipped lines."""

    @property
    def finished_refreshes(self) -> DataFrame:
        """The `sync_id`, `sync_no` and `run_at` of finished refreshes, for callers that do not need event coverage."""
        return self.refresh_runs

    @abstractmethod
    def refresh_changes(self, sync_no: int) -> DataFrame:
        """Return store and website quantities before and after a refresh, with its `events_processed` on each row."""

    @property
    @abstractmethod
    def since_last_refresh(self) -> Column:
        """A predicate matching rows of `events` not yet covered by a refresh."""


class DerivedWarehouse(Warehouse):
    """The equivalent of a single load of the extracts, as lazy query plans that Spark prunes for each report.

    Only `numbered_events` requires sorting the full history. Once computed, its result is reused by `events`.
    """

    def __init__(self, sources: Extracts, event_columns: Sequence[str] = ("*",)):
        self.sources = sources
        self._event_columns = event_columns
        self._numbered: DataFrame | None = None

    def narrowed(self, *columns: str) -> Self:
        required_columns = list(
            dict.fromkeys([*ARRIVAL_ORDER, *refreshes.MOVEMENT_COLUMNS, *columns])
        )
        return (
            DerivedWarehouse(self.sources, required_columns)
            if self._numbered is None
            else self
        )

    def pinned(self) -> Self:
        def materialize_table(table: str) -> None:
            setattr(self, table, materialize(getattr(self, table)))

        def materialize_events_and_refreshes() -> None:
            self._number_events()
            materialize_table("refresh_runs")

        table_tasks = (
            partial(materialize_table, table)
            for table in ("products", "stores", "rejected", "refresh_lines")
        )
        run_concurrently(
            self.sources.spark, materialize_events_and_refreshes, *table_tasks
        )
        return self

    @cached_property
    def products(self) -> DataFrame:
        return dimensions.get_current_products(self.sources)

    @cached_property
    def stores(self) -> DataFrame:
        return dimensions.get_current_stores(self.sources)

    def staged(self, feed: str) -> DataFrame:
        return staging.STAGING_CONFIGS[feed].records(self.sources)

    @cached_property
    def outcomes(self) -> DataFrame:
        """All staged records with their validation outcomes."""
        # Any catalogue row makes a listed item a product, so there is no need to select the latest version.
        product_codes = self.sources["product_changes"].selectExpr(
            "item_no AS product_code"
        )
        return validate(
            staging.read_all_records(self.sources),
            self.sources,
            product_codes,
            self.stores,
        )

    @cached_property
    def rejected(self) -> DataFrame:
        return self.outcomes.where(has_status("rejected"))

    def outcomes_of(self, source_system: str) -> DataFrame:
        source_filter = col("source_system") == source_system
        event_ids = (
            self.narrowed("source_system")
            .numbered_events.where(source_filter)
            .select("source_ref", "event_id")
        )
        return self.outcomes.where(source_filter).join(event_ids, "source_ref", "left")

    @property
    def events(self) -> DataFrame:
        return (
            to_events(self.outcomes).select(*self._event_columns)
            if self._numbered is None
            else self._numbered
        )

    @property
    def numbered_events(self) -> DataFrame:
        return self._number_events()

    def _number_events(self) -> DataFrame:
        if self._numbered is None:
            self._numbered = number_rows(
                self.events, ARRIVAL_ORDER, "event_id", compact=True
            )
        return self._numbered

    @property
    def balances(self) -> DataFrame:
        return compute_shelf_balances(
            self.events, F.max("event_ts").alias("last_event_at")
        )

    @property
    def load_order(self) -> Column:
        return struct(*ARRIVAL_ORDER)

    @cached_property
    def coverage(self) -> refreshes.RefreshCoverage:
        """The finished refreshes and the movements that each covers."""
        return refreshes.compute_initial_coverage(
            refreshes.get_finished_runs(self.sources), self.events
        )

    @cached_property
    def refresh_runs(self) -> DataFrame:
        return self.coverage.runs

    @cached_property
    def refresh_lines(self) -> DataFrame:
        return refreshes.validate_refresh_lines(
            refreshes.get_finished_lines(self.sources), self.products
        )

    @property
    def finished_refreshes(self) -> DataFrame:
        return refreshes.assign_sync_ids(refreshes.get_finished_runs(self.sources))

    def refresh_changes(self, sync_no: int) -> DataFrame:
        refresh_filter = col("sync_no") == sync_no
        run_at = unix_micros("run_at")
        captured_at = unix_micros("captured_at")
        intervals = self.finished_refreshes.withColumn(
            "since", lag(run_at).over(Window.orderBy("sync_id"))
        )
        since, until = (
            intervals.where(refresh_filter).agg(F.max("since"), F.max(run_at)).first()
        )

        # Group all earlier refreshes together so one scan of the events yields at most two rows per store and product.
        is_covered = coalesce(captured_at > lit(since), lit(True))
        refresh_keys = is_covered.cast("int").alias("sync_id"), when(
            is_covered, sync_no
        ).cast("long").alias("sync_no")
        aggregations = (
            F.sum(name).alias(name) for name in ("quantity_change", "reserved_change")
        )
        captured_events = self.events.where(captured_at <= lit(until))
        totals = materialize(
            captured_events.groupBy(*SHELF_KEY, *refresh_keys).agg(
                *aggregations, count("*").alias("events")
            )
        )
        changes = refreshes.compute_store_changes(totals).union(
            refreshes.to_website_changes(self.refresh_lines.where(refresh_filter))
        )
        return changes.withColumn(
            "events_processed",
            totals.agg(total("events", where=refresh_filter)).scalar(),
        )

    @property
    def since_last_refresh(self) -> Column:
        last_run_at = (
            refreshes.get_finished_runs(self.sources).agg(F.max("run_at")).scalar()
        )
        return coalesce(col("captured_at") > last_run_at, lit(True))


class StoredWarehouse(Warehouse):
    """A warehouse snapshot backed by a `TableSet`. Commits by other jobs after the set was opened are not visible."""

    def __init__(self, tables: TableSet, sources: Extracts):
        self.tables = tables
        self.sources = load.with_steward_changes(tables, sources)

    @property
    def products(self) -> DataFrame:
        return self.tables.read(dimensions.DIM_PRODUCT).drop("product_key")

    @property
    def stores(self) -> DataFrame:
        return self.tables.read(dimensions.DIM_STORE).drop("store_key")

    def staged(self, feed: str) -> DataFrame:
        return self.tables.read(staging.STAGING_CONFIGS[feed].table)

    @property
    def rejected(self) -> DataFrame:
        return self.tables.read(load.REJECTED)

    def outcomes_of(self, source_system: str) -> DataFrame:
        return load.get_latest_outcomes(self.tables, "pickup_store_code").where(
            col("source_system") == source_system
        )

    @property
    def events(self) -> DataFrame:
        return self.tables.read(load.FACT_TABLE)

    @property
    def numbered_events(self) -> DataFrame:
        return self.events

    @property
    def balances(self) -> DataFrame:
        return get_current_balances(self.tables, self.events)

    @property
    def load_order(self) -> Column:
        return col("event_id")

    @property
    def refresh_runs(self) -> DataFrame:
        return self.tables.read(refreshes.REFRESH_RUNS)

    @property
    def refresh_lines(self) -> DataFrame:
        return self.tables.read(refreshes.REFRESH_LINES)

    def refresh_changes(self, sync_no: int) -> DataFrame:
        refresh_filter = col("sync_no") == sync_no
        events_processed = (
            self.refresh_runs.where(refresh_filter).select("events_processed").scalar()
        )
        return (
            self.tables.read(refreshes.REFRESH_CHANGES)
            .where(refresh_filter)
            .withColumn("events_processed", events_processed)
        )

    @property
    def since_last_refresh(self) -> Column:
        return (
            col("event_id")
            > self.refresh_runs.agg(zero_if_null(F.max("to_event_id"))).scalar()
        )


def from_extracts(spark: SparkSession, source_dir: str) -> DerivedWarehouse:
    """Derive a warehouse from the extracts in `source_dir` without writing warehouse tables."""
    return DerivedWarehouse(Extracts(spark, source_dir))
